"""Approximate aggregates: sketches merged map-side, never a full sort or set."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rank error of the percentile sketch is about n / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def return_percentiles(returns: DataFrame, by: str = "symbol") -> DataFrame:
    """Approximate 1st, 50th and 99th percentiles of non-NULL returns per group."""
    values = returns.where(F.col("return_pct").isNotNull())
    q = F.percentile_approx("return_pct", [0.01, 0.5, 0.99], PERCENTILE_ACCURACY)
    return (
        values.groupBy(by)
        .agg(F.count(F.lit(1)).alias("n_returns"), q.alias("_q"))
        .select(by, "n_returns", F.col("_q")[0].alias("p01"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p99"))
    )


def recipient_key(recipient):
    """Address without leading or trailing white space (any Unicode space), lower-cased;
    NULL when nothing is left."""
    key = F.lower(F.regexp_replace(recipient, r"(?U)^\s+|\s+$", ""))
    return F.when(key != "", key)


def distinct_recipients_by_month(requests: DataFrame) -> DataFrame:
    """Approximate distinct recipients per month of submission."""
    keyed = requests.select(
        F.trunc("submitted_at", "month").cast("date").alias("month"), recipient_key(F.col("recipient")).alias("key")
    ).where(F.col("key").isNotNull())
    return keyed.groupBy("month").agg(F.approx_count_distinct("key", DISTINCT_RSD).alias("n_recipients"))


def active_symbols_by_day(ticks: DataFrame) -> DataFrame:
    """Approximate distinct traded symbols per calendar date of ``ts``."""
    priced = ticks.where(F.col("price").isNotNull())
    return priced.groupBy(F.to_date("ts").alias("trade_date")).agg(
        F.approx_count_distinct("symbol", DISTINCT_RSD).alias("n_symbols")
    )
