"""Replay-safe stream outputs: one folder per micro-batch, resolved by key on read.

Each micro-batch writes its rows to ``<path>/batch_id=<n>``, replacing that folder.
A micro-batch that is run again after a failure (same id, same input, same state)
therefore rewrites the same folder instead of adding rows, which together with the
query's checkpoint gives exactly-once output. Readers resolve the folders into a
table: append-only outputs are read as they are; keyed outputs keep, per key, the
row of the latest micro-batch or the row with the greatest ordering value.

``compact`` keeps reads proportional to the table rather than to the number of
micro-batches: it writes the rows merged up to the latest batch ``m`` into a new
``<path>/_snapshots/upto=<m>-<id>`` folder (never over an existing one). Readers then take the newest snapshot plus
only the batches after it. Merges are associative, so a snapshot is itself a valid
batch. Nothing is deleted; old batch folders can be archived by the operator.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteflow.sources.records import path_exists

BATCH_COLUMN = "batch_id"
SNAPSHOTS = "_snapshots"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType())])


def _latest_snapshot(spark: SparkSession, path: str) -> tuple[int, str] | None:
    folder = f"{path}/{SNAPSHOTS}"
    if not path_exists(spark, folder):
        return None
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith("upto=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            done.append((int(name[len("upto="):].split("-")[0]), name))
    return max(done) if done else None


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows written so far, with their ``batch_id``; empty when nothing was written.

    When a snapshot exists, its rows (tagged with the snapshot's batch id) replace
    the batches it covers.
    """
    full = _with_batch(schema)
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    batches = spark.read.schema(full).parquet(path)
    latest = _latest_snapshot(spark, path)
    if latest is None:
        return batches
    upto, folder = latest
    snapshot = spark.read.schema(schema).parquet(f"{path}/{SNAPSHOTS}/{folder}")
    return snapshot.withColumn(BATCH_COLUMN, F.lit(upto).cast("long")).unionByName(
        batches.where(F.col(BATCH_COLUMN) > upto)
    )


def compact(
    spark: SparkSession, path: str, schema: T.StructType, merge: Callable[[DataFrame], DataFrame]
) -> int | None:
    """Write the merged rows up to the latest batch as a new snapshot; return its batch id.

    ``merge`` maps rows of ``schema`` (plus ``batch_id``) to merged rows of ``schema``.
    """
    rows = read_batches(spark, path, schema)
    upto = rows.agg(F.max(BATCH_COLUMN)).first()[0]
    if upto is None:
        return None
    merged = merge(rows.where(F.col(BATCH_COLUMN) <= upto))
    merged.select(*schema.fieldNames()).write.parquet(f"{path}/{SNAPSHOTS}/upto={upto}-{uuid.uuid4().hex[:12]}")
    return upto


def resolve_latest(batches: DataFrame, keys: Sequence[str], order: Sequence[str] = (BATCH_COLUMN,)) -> DataFrame:
    """Per key, the row with the greatest ``order`` (by default the latest micro-batch)."""
    values = [c for c in batches.columns if c not in keys and c != BATCH_COLUMN]
    latest = F.max_by(F.struct(*values), F.struct(*order)).alias("_row")
    return batches.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])
