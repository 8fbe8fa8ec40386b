"""Report figures as they stood when each request was submitted.

Only downloads fetched at or before a request's submission time ``T`` are visible
to it. A calendar date becomes visible at ``f``, the first download of any report
instrument for that date. For a request with period ``[s, e)`` submitted on day
``D`` (at time ``T``):

- dates ``d <= D`` are visible unless still *pending* (``f > T``); a pending date
  has ``d <= D <= date(f)``;
- dates ``d > D`` are visible only when fetched *early* (``f <= T``), which means
  ``date(f) <= D < d``.

So the visible dates are the full range ``[s, min(e, D + 1))`` of the calendar
(two day-index lookups) minus its pending dates, plus the early dates in
``[s, e)``. Pending and early dates are looked up in an *exceptions* table keyed by
day. Consecutive dates that were first fetched on one day are pending together, as one
run of ordinals, so a whole history downloaded at once has one entry per day. Each
request then needs one equi-join on its submission day; its last two visible dates
are found between its pending runs, and the prices on them are picked from the
versions of those dates with ``fetched_at <= T``. Nothing is exploded per request
day and the request side is never shuffled after its de-duplication.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.functions.labels import percent_label
from quoteflow.operators.calendar import calendar_ordinals, day_index, lookup_range
from quoteflow.operators.quotes import ReportInstrument, missing_as_null
from quoteflow.operators.returns import percent_change
from quoteflow.session import broadcast_within, materialize


def report_versions(quotes: DataFrame, report: Sequence[ReportInstrument]) -> DataFrame:
    """Every distinct download of the report instruments: ``symbol, trade_date, fetched_at, price``."""
    rows = quotes.where(F.col("symbol").isin([i.symbol for i in report]))
    return rows.groupBy("symbol", "trade_date", "fetched_at").agg(
        missing_as_null(F.any_value("adj_close")).alias("price")
    )


def _runs(points: DataFrame, by: Column) -> DataFrame:
    """Runs of consecutive ordinals ``k`` with one value ``by``: their ends, first date and first fetch."""
    run = F.col("k") - F.row_number().over(Window.partitionBy("_by").orderBy("k"))
    return (
        points.withColumn("_by", by).withColumn("_run", run).groupBy("_by", "_run")
        .agg(F.min("k").alias("k"), F.max("k").alias("k_last"), F.min("trade_date").alias("trade_date"), F.min("first_fetch").alias("first_fetch"))
    )


def _exceptions(points: DataFrame) -> DataFrame:
    """Per ``day``, the runs of dates that are, or may be, pending on it, and the early dates."""
    fetch_day = F.to_date("first_fetch")

    def listed(runs: DataFrame, days: Column, pending: bool) -> DataFrame:
        return runs.select(days.alias("day"), F.struct("k", "k_last", "trade_date", "first_fetch", F.lit(pending).alias("pending")).alias("x"))

    late = points.where(fetch_day >= F.col("trade_date"))
    before = _runs(late, fetch_day).where(fetch_day > F.col("trade_date"))
    early = points.where(fetch_day < F.col("trade_date")).withColumn("k_last", F.col("k"))
    rows = (
        listed(before, F.explode(F.sequence("trade_date", F.date_sub(fetch_day, 1))), True)
        .unionByName(listed(_runs(late, F.col("first_fetch")), fetch_day, True))
        .unionByName(listed(early, F.explode(F.sequence(fetch_day, F.date_sub("trade_date", 1))), False))
    )
    return rows.groupBy("day").agg(F.collect_list("x").alias("exceptions"))


class AsOfPanel:
    """Lookup tables for as-of answers, each broadcast only within the size limit.

    The downloads and the dated calendar points are checkpointed and measured; the
    exact sizes of the lookups follow from them (date span, number of exceptions,
    number of downloads).

    ``index``: the day index of the full calendar; ``exceptions``: per day, the
    runs of dates pending on it and the early dates; ``versions``: per calendar ordinal, its date and
    every download of it.
    """

    def __init__(self, versions: DataFrame):
        versions = materialize(versions)
        per_date = versions.groupBy("trade_date").agg(
            F.min("fetched_at").alias("first_fetch"), F.count(F.lit(1)).alias("n_versions")
        )
        points = materialize(calendar_ordinals(per_date.select("trade_date")).join(per_date, "trade_date"))
        n_points, first, last, n_versions = points.agg(
            F.count(F.lit(1)),
            F.min("trade_date"),
            F.max("trade_date"),
            F.coalesce(F.sum("n_versions"), F.lit(0)),
        ).first()
        days = (last - first).days + 2 if n_points else 0
        exceptions = materialize(_exceptions(points))
        n_exceptions = exceptions.agg(F.coalesce(F.sum(F.size("exceptions")), F.lit(0))).first()[0]
        by_k = versions.join(points.select("trade_date", "k"), "trade_date").groupBy("k", "trade_date").agg(
            F.collect_list(F.struct("symbol", "fetched_at", "price")).alias("versions")
        )
        self.index = broadcast_within(materialize(day_index(points.select("trade_date", "k"))), days)
        self.exceptions = broadcast_within(exceptions, n_exceptions)
        self.versions = broadcast_within(by_k, n_versions)


def _price_as_of(versions: Column, symbol: str, cutoff: Column) -> Column:
    seen = F.filter(versions, lambda v: (v["symbol"] == F.lit(symbol)) & (v["fetched_at"] <= cutoff))
    latest = F.array_max(F.transform(seen, lambda v: F.struct(v["fetched_at"].alias("f"), v["price"].alias("p"))))
    return F.coalesce(latest["p"], F.lit(0.0))


def as_of_summaries(parsed: DataFrame, panel: AsOfPanel, report: Sequence[ReportInstrument]) -> DataFrame:
    """One row per request with a non-empty visible calendar and report instrument.

    ``parsed`` holds ``request_id, submitted_at, start_date, end_date, error``.
    """
    cutoff = F.col("submitted_at")
    valid = parsed.where(F.col("error").isNull()).withColumn("_day", F.to_date(cutoff))
    a_end = F.least(F.col("end_date"), F.date_add(F.col("_day"), 1))
    ranged = lookup_range(valid, panel.index, F.col("start_date"), a_end)
    empty = F.array().cast(panel.exceptions.schema["exceptions"].dataType.simpleString())
    exc = panel.exceptions.withColumnRenamed("day", "_day")
    with_exc = ranged.join(exc, "_day", "left").withColumn("exceptions", F.coalesce("exceptions", empty))

    clipped = F.transform(
        F.filter("exceptions", lambda x: x["pending"] & (x["first_fetch"] > cutoff)),
        lambda x: F.struct(F.greatest(x["k"], "c_start").alias("k"), F.least(x["k_last"], F.col("c_end") - 1).alias("k_last")),
    )
    hidden = F.sort_array(F.filter(clipped, lambda x: x["k"] <= x["k_last"]), asc=False)
    early = F.transform(
        F.filter(
            "exceptions",
            lambda x: ~x["pending"]
            & (x["first_fetch"] <= cutoff)
            & (x["trade_date"] >= F.col("start_date"))
            & (x["trade_date"] < F.col("end_date")),
        ),
        lambda x: x["k"],
    )
    figured = with_exc.withColumn("_hidden", hidden).withColumn("_early", early)
    n_hidden = F.aggregate("_hidden", F.lit(0), lambda n, x: n + (x["k_last"] - x["k"] + 1).cast("int"))
    # Visible dates lie between the runs: each gap reaches from below one run down to the next.
    tops = F.concat(F.array(F.col("c_end") - 1), F.transform("_hidden", lambda x: x["k"] - 1))
    bottoms = F.concat(F.transform("_hidden", lambda x: x["k_last"] + 1), F.array("c_start"))
    top_a = F.flatten(F.zip_with(tops, bottoms, lambda top, bottom: F.filter(F.array(top, top - 1), lambda k: k >= bottom)))
    top2 = F.slice(F.sort_array(F.concat(F.slice(top_a, 1, 2), F.col("_early")), asc=False), 1, 2)
    figured = (
        figured.withColumn("n_rows", (F.col("n_rows") - n_hidden + F.size("_early")).cast("long"))
        .where(F.col("n_rows") > 0)
        .withColumn("_top", top2)
        .withColumn("_last_k", F.try_element_at("_top", F.lit(1)))
        .withColumn("_prev_k", F.try_element_at("_top", F.lit(2)))
    )
    last = panel.versions.select(
        F.col("k").alias("_last_k"), F.col("trade_date").alias("last_date"), F.col("versions").alias("_last_v")
    )
    prev = panel.versions.select(F.col("k").alias("_prev_k"), F.col("versions").alias("_prev_v"))
    joined = figured.join(last, "_last_k").join(prev, "_prev_k", "left")

    if not report:
        schema = "request_id bigint, symbol string, last_date date, n_rows bigint, return_pct double, return_label string"
        return parsed.sparkSession.createDataFrame([], schema)
    cells = F.array(
        *[
            F.struct(
                F.lit(i.symbol).alias("symbol"),
                _price_as_of(F.col("_last_v"), i.symbol, cutoff).alias("price"),
                _price_as_of(F.coalesce(F.col("_prev_v"), F.col("_last_v")), i.symbol, cutoff).alias("prev_price"),
            )
            for i in report
        ]
    )
    single = F.col("n_rows") == 1
    out = joined.select("request_id", "last_date", "n_rows", F.inline(cells))
    ret = F.when(single, F.lit(None).cast("double")).otherwise(percent_change(F.col("price"), F.col("prev_price")))
    return out.select(
        "request_id", "symbol", "last_date", "n_rows", ret.alias("return_pct"), percent_label(ret).alias("return_label")
    )
