"""Mixing sources to target weights: how much of each document to take, so that every source has its share.

Weights share out the words of all documents. A source that would have to be read more than
``most_epochs`` times stops there, and what it can't fill goes to the others by weight. Every
document is then taken a whole number of times, and a seeded part of them once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.session import broadcast_within, materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Each source's documents are dealt over so many buckets; one of them is taken in part.
BUCKETS = 1024
MIXED = ["size", "source_size", "target", "taken"]


def repeated_weights(documents: DataFrame, weights: list[float]) -> DataFrame:
    """``source, weight`` for the sources by code point, null last: ``weights`` in order, over and over.

    The sources are sorted over many tasks; only the number of sources in each reaches the driver.
    """
    ordered = documents.select("source").distinct().orderBy(F.asc_nulls_last("source"))
    placed = materialize(ordered.select("source", F.monotonically_increasing_id().alias("place")))
    task = F.shiftright("place", 33)
    before, offsets = 0, []
    for row in placed.groupBy(task.alias("task")).count().orderBy("task").collect():
        offsets.append((row.task, before))
        before += row["count"]
    starts = documents.sparkSession.createDataFrame(offsets, "task long, before long")
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int"))
    return placed.withColumn("task", task).join(F.broadcast(starts), "task").select("source", weight.alias("weight"))


def _level(sources: DataFrame, total: int) -> float:
    """The words for each unit of weight at which the targets add up to ``total``.

    Clamping a source leaves more for the others, which may then have to be clamped too.
    So the level rises until no further source is above its cap. Only sums reach the driver.
    """
    level, clamped = 0.0, -1
    while True:
        over = F.col("cap") <= F.col("weight") * level
        n, held, weight = sources.agg(
            F.count_if(over), F.coalesce(F.sum(F.when(over, F.col("cap"))), F.lit(0.0)), F.coalesce(F.sum(F.when(~over, F.col("weight"))), F.lit(0.0))
        ).first()
        if n == clamped or not weight:
            return level if weight else float("inf")
        level, clamped = (total - held) / weight, n


def source_targets(sizes: DataFrame, weights: DataFrame, most_epochs: float) -> DataFrame:
    """``source, source_size, target`` from the sources' sizes and ``weights`` (``source, weight``).

    A source without a weight, or with one that isn't above 0, has the target 0.
    """
    known = weights.select(F.col("source").alias("_source"), F.col("weight").cast("double").alias("weight"))
    weight = F.when(F.col("weight") > 0, F.col("weight")).otherwise(F.lit(0.0))
    cap = (F.col("source_size") * F.lit(float(most_epochs))).alias("cap")
    sources = materialize(sizes.join(known, F.col("source").eqNullSafe(F.col("_source")), "left").select("source", "source_size", weight.alias("weight"), cap))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level = _level(sources.where("weight > 0 AND cap > 0"), total)
    share = F.when(F.col("weight") > 0, F.least("cap", F.col("weight") * F.lit(level))).otherwise(F.lit(0.0))
    return sources.select("source", "source_size", share.alias("target"))


def _cuts(masses: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source, how often all is taken, and the bucket up to which there is once more, with that one's part.

    ``masses`` holds at most ``BUCKETS`` rows for each source, in an array that one row carries.
    """
    per_source = masses.groupBy("source").agg(F.array_sort(F.collect_list(F.struct("bucket", "mass"))).alias("masses"))
    times = F.coalesce(F.floor(F.try_divide(F.col("target"), F.col("source_size"))), F.lit(0))
    found = (
        per_source.withColumnRenamed("source", "_source").join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
        .withColumn("times", times).withColumn("left", F.col("target") - F.col("times") * F.col("source_size"))
    )

    def step(state: Column, x: Column) -> Column:
        here = (state["cut"] < 0) & (state["before"] + x["mass"] > F.col("left"))
        return F.struct(
            (state["before"] + x["mass"]).alias("before"),
            F.when(here, x["bucket"]).otherwise(state["cut"]).alias("cut"),
            F.when(here, (F.col("left") - state["before"]) / x["mass"]).otherwise(state["part"]).alias("part"),
        )

    start = F.struct(F.lit(0).cast("long").alias("before"), F.lit(-1).cast("long").alias("cut"), F.lit(0.0).alias("part"))
    cut = F.aggregate("masses", start, step)
    return found.select("source", "source_size", "target", "times", cut["cut"].alias("cut"), cut["part"].alias("part"))


def mix(documents: DataFrame, weights: DataFrame, most_epochs: float = 3, seed: int = 0) -> DataFrame:
    """All documents with ``size`` (words), ``source_size``, ``target`` (of the source) and ``taken`` (words taken, repeats counted).

    A document is taken whole a number of times, then perhaps once more, or its first words
    only where a source's target ends within a bucket. So each source comes within a few
    words of its target, and no document is taken more than ``most_epochs`` times. A null
    text has no words; a null source is a source; rows that share an id are taken alike.
    The choice depends on ``seed`` and ``doc_id`` alone. Input columns named like a result are replaced.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    bucket = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(BUCKETS))
    sized = documents.select(F.struct("*").alias("row"), F.col("source").alias("_of"), size.alias("size"), bucket.alias("bucket"))
    masses = materialize(sized.groupBy(F.col("_of").alias("source"), "bucket").agg(F.sum("size").alias("mass")))
    targets = source_targets(masses.groupBy("source").agg(F.sum("mass").alias("source_size")), weights, most_epochs)
    cuts = materialize(_cuts(masses, targets))
    more = F.when(F.col("bucket") < F.col("cut"), F.col("size")).when(F.col("bucket") == F.col("cut"), F.round(F.col("part") * F.col("size"))).otherwise(F.lit(0))
    joined = sized.join(broadcast_within(cuts, cuts.count()), F.col("_of").eqNullSafe(F.col("source")))
    kept = [F.col("row").getField(c).alias(c) for c in documents.columns if c not in MIXED]
    return joined.select(*kept, "size", "source_size", "target", (F.col("times") * F.col("size") + more).cast("long").alias("taken"))


def mixed_texts(mixed: DataFrame) -> DataFrame:
    """The training rows: each document's text as often as ``mix`` takes it, numbered by ``copy``; the last may be its first words only."""
    copies = F.ceil(F.try_divide(F.col("taken"), F.col("size")))
    each = mixed.where("taken > 0").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), copies)))
    left = (F.col("taken") - (F.col("copy") - 1) * F.col("size")).cast("int")
    first = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.lit(1), left), " ")
    return each.withColumn("text", F.when(left < F.col("size"), first).otherwise(F.col("text")))
