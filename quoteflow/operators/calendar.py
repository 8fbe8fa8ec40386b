"""Calendar ordinals and the day index that answers date ranges with equi-joins.

A request asks for the calendar dates in ``[start, end)``. Instead of a range join
(which plans as a nested loop) or exploding every request into its days, each
calendar date gets an ordinal ``k`` (0-based, ascending), and a *day index* maps
every day from the first calendar date to the day after the last one to ``c``, the
number of calendar dates strictly before that day. A request's dates are then the
ordinals ``[c(start), c(end))``: two equi-joins on a small table give its size and
its last date, whatever the number of requests.

Both tables are bounded by the number of days the calendar spans (366 per year of
history), not by the size of the quote history. Ordinals come from the returns
window (partitioned by instrument) or from ``calendar_ordinals``, which ranks bare
calendar dates within each year; no step sorts the calendar in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def calendar_ordinals(calendar: DataFrame) -> DataFrame:
    """``(trade_date, k)`` with ``k`` the 0-based rank of the date in the calendar.

    Dates are ranked within their year (a window partitioned by year), then shifted
    by the number of calendar dates in earlier years. Those offsets come from
    spreading each year's count onto every later year and summing per year, so no
    step orders the whole calendar in one task.
    """
    year = F.year("trade_date")
    ranked = calendar.select(
        "trade_date",
        year.alias("_year"),
        (F.row_number().over(Window.partitionBy(year).orderBy("trade_date")) - 1).alias("_rank"),
    )
    counts = calendar.groupBy(year.alias("_from")).agg(F.count(F.lit(1)).alias("_n"))
    last_year = counts.select(F.max("_from")).scalar()
    spread = counts.select(
        F.explode(F.sequence(F.col("_from") + 1, F.greatest(F.col("_from") + 1, last_year))).alias("_year"), "_n"
    ).where(F.col("_year") <= last_year)
    offsets = spread.groupBy("_year").agg(F.sum("_n").alias("_offset"))
    return ranked.join(offsets, "_year", "left").select(
        "trade_date", (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_rank")).cast("int").alias("k")
    )


def day_index(calendar: DataFrame) -> DataFrame:
    """``(day, c)`` for every day from the first calendar date to the day after the last.

    ``calendar`` holds ``(trade_date, k)``. Days in ``(d_k, d_k+1]`` have ``c = k + 1``
    and the first calendar date has ``c = 0``; the next date of each ordinal comes
    from an equi-join on ``k + 1``.
    """
    following = calendar.select((F.col("k") - 1).alias("k"), F.col("trade_date").alias("next_date"))
    ordered = calendar.join(following, "k", "left")
    after = F.date_add(F.col("trade_date"), 1)
    days = F.sequence(after, F.coalesce(F.col("next_date"), after))
    counted = F.transform(days, lambda d: F.struct(d.alias("day"), (F.col("k") + 1).alias("c")))
    first = F.array(F.struct(F.col("trade_date").alias("day"), F.lit(0).alias("c")))
    return ordered.select(F.inline(F.when(F.col("k") == 0, F.concat(first, counted)).otherwise(counted)))


def lookup_range(requests: DataFrame, index: DataFrame, start: Column, end: Column) -> DataFrame:
    """Add ``c_start``, ``c_end`` and ``n_rows`` (calendar dates in ``[start, end)``).

    Bounds outside the index are clamped to it first (the index bounds come from a
    scalar subquery). ``n_rows`` is 0 for empty and reversed periods, and for
    requests whose dates are NULL.
    """
    lo = index.select(F.min("day")).scalar()
    hi = index.select(F.max("day")).scalar()

    def clamp(d: Column) -> Column:
        return F.least(F.greatest(d, lo), hi)

    starts = index.select(F.col("day").alias("_s"), F.col("c").alias("c_start"))
    ends = index.select(F.col("day").alias("_e"), F.col("c").alias("c_end"))
    return (
        requests.withColumn("_s", clamp(start))
        .withColumn("_e", clamp(end))
        .join(starts, "_s", "left")
        .join(ends, "_e", "left")
        .withColumn("n_rows", F.greatest(F.coalesce(F.col("c_end") - F.col("c_start"), F.lit(0)), F.lit(0)))
        .withColumn("n_rows", F.col("n_rows").cast("long"))
        .drop("_s", "_e")
    )
