"""Session-level helpers: the shared work folder and size-checked broadcasts.

Jobs never pick a machine-local folder on a cluster. Intermediate tables, stream
checkpoints and sink folders live under the folder the cluster names in
``spark.checkpoint.dir``. Only a local-mode session that does not name one gets a
fresh temporary folder, which is then also registered as that session's checkpoint
folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest measured size (rows, or array elements for tables of arrays) of a derived
# lookup table (day index, per-date cells, per-symbol chart arrays) that is shipped
# to every task as a broadcast. Beyond it the joins fall back to shuffle joins.
BROADCAST_ROW_LIMIT = 2_000_000


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """Return the shared work folder of the session (``spark.checkpoint.dir``).

    A local-mode session without the setting gets a new temporary folder; a cluster
    session without it is refused, since a node-local folder would not survive the
    loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder shared by the cluster; "
                "intermediate tables and stream checkpoints are written there."
            )
        root = tempfile.mkdtemp(prefix="quoteflow-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the work root for one run of one job."""
    return f"{work_root(spark)}/quoteflow/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_within(df: DataFrame, size: int, limit: int | None = None) -> DataFrame:
    """Hint ``df`` for broadcast when its measured ``size`` is within ``limit``
    (by default ``BROADCAST_ROW_LIMIT``); otherwise leave the join to the planner."""
    return F.broadcast(df) if size <= (BROADCAST_ROW_LIMIT if limit is None else limit) else df

