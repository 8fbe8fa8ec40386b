"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.session import materialize


def _smaller(links: DataFrame) -> DataFrame:
    """Distinct links from a larger node ``a`` to a smaller node ``b``."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node of its component (``node``, ``root``).

    Alternates two steps until nothing changes: every node hands its larger neighbours,
    then its smaller ones, to the smallest of all. Paths shorten by a constant factor
    each time, and no step gathers a node's neighbours in one place. Each round is
    checkpointed in the shared folder, so that a lost executor costs one round.
    """
    links, before = materialize(_smaller(links.select("a", "b"))), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = _smaller(large)
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select("b", "least").union(least.select("a", "least")).toDF("a", "b")
        links = materialize(_smaller(small))
