"""Every symbol's daily returns as a lasting table, kept current from arriving downloads.

The table is divided by calendar quarter. Each quarter holds a symbol's first and last rows
of the quarter apart from the rows between them (``edge=true`` and ``edge=false``). A
micro-batch reads the quarters that its downloads touch and, of all others, only the
edges: these have the prices before and after the touched quarters, however long the gap. It
writes the touched quarters anew, and the edges of any quarter whose first return changed.

Nothing stored is changed; readers take each part of a quarter from the latest finished merge
that wrote it. The table depends only on which downloads have been merged, not on their
order or number, so a micro-batch that is run again after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quoteflow.operators.quotes import current_quotes, select_price
from quoteflow.operators.returns import by_instrument, with_returns
from quoteflow.session import materialize
from quoteflow.sources import periods
from quoteflow.streaming.runner import start_foreach_batch

RETURN_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("return_pct", T.DoubleType()),
    ]
)
DOWNLOAD = ["symbol", "trade_date", "price", "fetched_at"]
EDGES = "edge=true"


def _parts(spark: SparkSession, store: str) -> dict[tuple[str, str], str]:
    """The folder that holds each part of each stored quarter."""
    held = {}
    for _, merge in periods.finished_merges(spark, store):
        for quarter in periods.folders(spark, f"{store}/{merge}"):
            if quarter.startswith("quarter="):
                for part in periods.folders(spark, f"{store}/{merge}/{quarter}"):
                    held[quarter[len("quarter=") :], part] = f"{store}/{merge}/{quarter}/{part}"
    return held


def _read(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.read.schema(RETURN_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], RETURN_SCHEMA)


def merge_returns(spark: SparkSession, downloads: DataFrame, store: str) -> list[str]:
    """Merge landed bars into the returns table; return the quarters that they touch."""
    quarter = periods.quarter_of(F.col("trade_date"))
    touched = [r[0] for r in downloads.select(quarter).distinct().orderBy(F.lit(1)).collect()]
    if not touched:
        return []
    held = _parts(spark, store)
    stored = _read(spark, [path for (q, _), path in held.items() if q in touched]).select(DOWNLOAD)
    merged = current_quotes(stored.unionByName(select_price(downloads)), "price").withColumn("price", F.coalesce("price", F.lit(0.0)))
    edges = _read(spark, [path for (q, part), path in held.items() if q not in touched and part == EDGES])

    rows = merged.withColumns({"touched": F.lit(True), "stored_pct": F.lit(None).cast("double")}).unionByName(
        edges.withColumnRenamed("return_pct", "stored_pct").withColumn("touched", F.lit(False))
    )
    in_quarter = by_instrument(("symbol", "quarter"))
    placed = (
        with_returns(rows).withColumn("quarter", quarter)
        .withColumn("first", F.lag("trade_date").over(in_quarter).isNull())
        .withColumn("edge", F.col("first") | F.lead("trade_date").over(in_quarter).isNull())
        # A stored last row follows rows that were not read: its return stands.
        .withColumn("return_pct", F.when(F.col("touched") | F.col("first"), F.col("return_pct")).otherwise(F.col("stored_pct")))
    )
    placed = materialize(placed)
    changed = placed.where(~F.col("touched") & ~F.col("return_pct").eqNullSafe(F.col("stored_pct"))).select("quarter").distinct()
    rewritten = touched + [r[0] for r in changed.collect()]
    (
        placed.where(F.col("quarter").isin(rewritten)).select(*RETURN_SCHEMA.fieldNames(), "quarter", "edge")
        .hint("rebalance", "quarter").write.partitionBy("quarter", "edge").parquet(periods.new_merge(spark, store))
    )
    return touched


def start_returns(downloads: DataFrame, store: str, checkpoint_dir: str, **trigger) -> StreamingQuery:
    """Start keeping the returns table at ``store`` current from arriving downloads."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_returns(batch.sparkSession, batch, store)

    return start_foreach_batch(downloads, handle, checkpoint_dir, **trigger)


def read_returns(spark: SparkSession, store: str) -> DataFrame:
    """The returns table: one row per symbol and date."""
    return _read(spark, list(_parts(spark, store).values())).select("symbol", "trade_date", "price", "return_pct")
