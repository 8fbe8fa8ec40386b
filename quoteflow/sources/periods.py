"""The quote history as a lasting table, divided by calendar quarter.

A merge reads the stored rows of only those quarters that its downloads touch, and writes
these quarters anew under ``<store>/merge=<n>-<id>``; nothing stored is changed. Readers take each
quarter from the latest finished merge that wrote it, and open no other folder. A merge
that stops midway is never finished, so running it again starts from the same table.
One merge runs at a time. Folders of earlier merges may be archived by the operator.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow import schemas
from quoteflow.operators.quotes import missing_as_null
from quoteflow.sources.records import path_exists

KEYS = ["symbol", "trade_date"]
PRICES = ["open", "high", "low", "close", "adj_close"]


def folders(spark: SparkSession, path: str) -> list[str]:
    """The names of the folders in ``path``."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    statuses = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hpath)
    return [s.getPath().getName() for s in statuses if s.isDirectory()]


def finished_merges(spark: SparkSession, store: str) -> list[tuple[int, str]]:
    """The finished merges, oldest first."""
    found = [name for name in folders(spark, store) if name.startswith("merge=")] if path_exists(spark, store) else []
    return sorted((int(name[len("merge=") :].split("-")[0]), name) for name in found if path_exists(spark, f"{store}/{name}/_SUCCESS"))


def _quarters(spark: SparkSession, store: str) -> dict[str, str]:
    """The folder that holds each stored quarter, by the quarter's first day."""
    held = {}
    for _, merge in finished_merges(spark, store):
        held |= {name[len("quarter=") :]: f"{store}/{merge}/{name}" for name in folders(spark, f"{store}/{merge}") if name.startswith("quarter=")}
    return held


def new_merge(spark: SparkSession, store: str) -> str:
    """The folder for the next merge into ``store``."""
    number = max([0, *(n for n, _ in finished_merges(spark, store))]) + 1
    return f"{store}/merge={number}-{uuid.uuid4().hex[:12]}"


def quarter_of(date: Column) -> Column:
    """The first day of the date's quarter, as text."""
    return F.trunc(date, "quarter").cast("string")


def _next_quarter(first_day: str) -> str:
    year, month = int(first_day[:4]), int(first_day[5:7]) + 3
    return f"{year + month // 13:04d}-{(month - 1) % 12 + 1:02d}-01"


def latest_downloads(quotes: DataFrame) -> DataFrame:
    """One whole row per symbol and date: the latest download, with NaN prices as NULL."""
    values = [c for c in schemas.DAILY_QUOTES.fieldNames() if c not in (*KEYS, "fetched_at")]
    row = F.struct("fetched_at", *[(missing_as_null(F.col(c)) if c in PRICES else F.col(c)).alias(c) for c in values])
    latest = quotes.groupBy(*KEYS).agg(F.max(row).alias("row"))
    return latest.select(*[F.col(c) if c in KEYS else F.col(f"row.{c}").alias(c) for c in schemas.DAILY_QUOTES.fieldNames()])


def read_quotes(spark: SparkSession, store: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """The stored quotes with ``start <= trade_date < end`` (ISO dates); only the quarters between them are opened."""
    held = _quarters(spark, store)
    paths = [held[q] for q in sorted(held) if (end is None or q < end) and (start is None or _next_quarter(q) > start)]
    quotes = spark.read.schema(schemas.DAILY_QUOTES).parquet(*paths) if paths else spark.createDataFrame([], schemas.DAILY_QUOTES)
    if start:
        quotes = quotes.where(F.col("trade_date") >= F.lit(start).cast("date"))
    return quotes.where(F.col("trade_date") < F.lit(end).cast("date")) if end else quotes


def merge_downloads(spark: SparkSession, downloads: DataFrame, store: str) -> list[str]:
    """Merge landed bars into the store; return the quarters that were written."""
    touched = [r[0] for r in downloads.select(quarter_of(F.col("trade_date"))).distinct().orderBy(F.lit(1)).collect()]
    if not touched:
        return []
    held = _quarters(spark, store)
    stored = [held[q] for q in touched if q in held]
    rows = downloads.select(schemas.DAILY_QUOTES.fieldNames())
    if stored:
        rows = rows.unionByName(spark.read.schema(schemas.DAILY_QUOTES).parquet(*stored))
    merged = latest_downloads(rows).withColumn("quarter", quarter_of(F.col("trade_date")))
    merged.hint("rebalance", "quarter").write.partitionBy("quarter").parquet(new_merge(spark, store))
    return touched
