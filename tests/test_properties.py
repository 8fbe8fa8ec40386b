"""Column expressions against the Python libraries whose behaviour they restate."""

from __future__ import annotations

import datetime as dt

import numpy as np
from dateutil.relativedelta import relativedelta
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quoteflow.functions import calendar_span, parse_day_first, percent_label

DATES = st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2100, 12, 31))


def _strptime_day_first(text: str):
    """Day-first parsing with the shape rules: digits only, 4-digit year, year >= 1."""
    parts = text.split("/")
    if len(parts) != 3 or not all(p.isascii() and p.isdigit() for p in parts):
        return None
    if not (1 <= len(parts[0]) <= 2 and 1 <= len(parts[1]) <= 2 and len(parts[2]) == 4):
        return None
    try:
        return dt.datetime.strptime(text, "%d/%m/%Y").date()
    except ValueError:
        return None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(0, 14), st.integers(0, 2100), st.booleans()), min_size=1, max_size=40))
def test_parsing_matches_strptime(spark, rows):
    texts = [f"{d:02d}/{m}/{y:04d}" if pad else f"{d}/{m:02d}/{y:04d}" for d, m, y, pad in rows]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_day_first(F.col("t")).alias("d"))
    for r in got.collect():
        assert r.d == _strptime_day_first(r.t), r.t


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(DATES, DATES), min_size=1, max_size=40))
def test_spans_match_relativedelta(spark, pairs):
    df = spark.createDataFrame(pairs, "s date, e date")
    got = df.select("s", "e", calendar_span(F.col("s"), F.col("e")).alias("x")).collect()
    for r in got:
        delta = relativedelta(r.e, r.s)
        assert (r.x.years, r.x.months, r.x.days) == (delta.years, delta.months, delta.days), (r.s, r.e)


def _numpy_label(x: float) -> str:
    if x is None or np.isnan(x):
        return "nan%"
    text = f"{np.round(np.float64(x), 2):.2f}"
    if text.endswith("0"):
        text = text[:-1]
    return text + "%"


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(min_value=-1e9, max_value=1e9, allow_nan=False), min_size=1, max_size=60))
def test_labels_match_numpy_rounding(spark, values):
    got = spark.createDataFrame([(v,) for v in values], "x double").select("x", percent_label(F.col("x")).alias("l"))
    for r in got.collect():
        assert r.l == _numpy_label(r.x), r.x


def test_results_do_not_depend_on_partitioning(spark, sf_small):
    from quoteflow.plans import reports

    baseline = sorted(map(tuple, reports.report_summaries(spark, sf_small).collect()))
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        again = sorted(map(tuple, reports.report_summaries(spark, sf_small).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert again == baseline
