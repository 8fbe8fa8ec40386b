"""A keyed Parquet table that only ever inserts keys it does not hold yet.

Used for the report outbox: a run inserts the messages whose key is new and leaves
every stored message unchanged. Inserting is an anti-join against the stored keys
followed by an append, so rerunning the same input inserts nothing, and rerunning
after a stopped run inserts exactly what the stopped run did not commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quoteflow.sources.records import path_exists


def read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The stored table; empty when no run has committed any rows yet."""
    return spark.read.schema(schema).parquet(path)


def merge_new(spark: SparkSession, rows: DataFrame, path: str, key: str | list[str]) -> DataFrame:
    """Append the rows whose key the table does not hold; return the rows inserted."""
    keys = [key] if isinstance(key, str) else list(key)
    fresh = rows.dropDuplicates(keys)
    if path_exists(spark, path):
        fresh = fresh.join(read(spark, path, rows.schema).select(*keys), keys, "left_anti")
    fresh.write.mode("append").parquet(path)
    return fresh
