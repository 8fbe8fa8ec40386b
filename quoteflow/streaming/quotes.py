"""Arriving daily-bar downloads merged into a current-quote table.

The stream keeps no state: each micro-batch reduces its downloads to one row per
``(symbol, trade_date)`` and appends them to the table's batch folders. Reading the
table keeps, per key, the row with the latest ``fetched_at``, so a stored quote is
replaced only by a later download and repeats change nothing. ``compact`` writes
the resolved table as a snapshot so readers need not merge many small batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quoteflow.operators.quotes import current_quotes
from quoteflow.streaming import sinks
from quoteflow.streaming.runner import start_foreach_batch

QUOTE_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)
KEYS = ["symbol", "trade_date"]


def start_quote_upsert(downloads: DataFrame, table_dir: str, checkpoint_dir: str, **trigger) -> StreamingQuery:
    """Start merging arriving downloads into the current-quote table at ``table_dir``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(current_quotes(batch).select(*QUOTE_SCHEMA.fieldNames()), table_dir, batch_id)

    return start_foreach_batch(downloads, handle, checkpoint_dir, **trigger)


def read_current_quotes(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current-quote table: per key, the download with the latest ``fetched_at``."""
    batches = sinks.read_batches(spark, table_dir, QUOTE_SCHEMA)
    return sinks.resolve_latest(batches, KEYS, order=("fetched_at", sinks.BATCH_COLUMN))


def compact(spark: SparkSession, table_dir: str) -> int | None:
    """Snapshot the current-quote table up to its latest micro-batch."""
    return sinks.compact(
        spark,
        table_dir,
        QUOTE_SCHEMA,
        lambda rows: sinks.resolve_latest(rows, KEYS, order=("fetched_at", sinks.BATCH_COLUMN)),
    )
