"""Comma-separated exchange of the wide price panel.

The panel is written with a header row (``Date`` then one column per series) and
read back either with a declared schema, which is checked against the header, or
with types inferred from the values. A missing folder fails the read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteflow.functions import column

DATE_COLUMN = "Date"


def panel_schema(series: Sequence[str]) -> T.StructType:
    """Declared schema of a panel folder: ``Date`` then one DOUBLE column per series."""
    return T.StructType(
        [T.StructField(DATE_COLUMN, T.DateType())] + [T.StructField(s, T.DoubleType()) for s in series]
    )


def write_panel_csv(wide: DataFrame, path: str) -> None:
    """Write the wide panel in date order with a header, replacing earlier output.

    The sort is a range-partitioned sort, so each part file holds a run of dates in
    order without funnelling the panel through one task.
    """
    wide.orderBy(DATE_COLUMN).write.mode("overwrite").option("header", True).csv(path)


def read_panel_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a panel folder. With ``schema`` the header must name its columns, in order;
    without it types are inferred (ISO dates as DATE, prices as DOUBLE)."""
    reader = spark.read.option("header", True)
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema).option("enforceSchema", False)
    return reader.csv(path)


def to_long(wide: DataFrame) -> DataFrame:
    """``(trade_date, series, price)`` with one row per file row and series column."""
    series = [c for c in wide.columns if c != DATE_COLUMN]
    return wide.unpivot(
        [F.col(DATE_COLUMN).cast("date").alias("trade_date")],
        [column(s).cast("double").alias(s) for s in series],
        "series",
        "price",
    )
