"""Worked examples on small hand-built tables: gaps, policies, requests, spans, labels."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quoteflow import schemas
from quoteflow.functions import calendar_span, parse_day_first, percent_label
from quoteflow.plans import panel, reports, requests

D = dt.date

# Two report instruments and one unlisted symbol; prices are invented.
PRICES = {
    D(2024, 1, 10): (5.0, 4000.0),
    D(2024, 1, 11): (5.1, 4100.0),
    D(2024, 1, 12): (5.1, 4059.0),
    D(2024, 1, 15): (4.845, None),
    D(2024, 1, 16): (5.0, 4200.0),
    D(2024, 1, 17): (None, 4200.0),
    D(2024, 1, 18): (4.8, 4199.9),
    D(2024, 1, 19): (4.86, 4262.9),
}

# Requests typed into the form; the addresses are made up for the test.
REQUESTS = [
    (1, "10/01/2024", "20/01/2024"),
    (2, "10/01/2024", "19/01/2024"),
    (3, "10/1/2024", "16/1/2024"),
    (4, "11/01/2024", "12/01/2024"),
    (5, "15/03/2022", "20/07/2024"),
    (6, "13/01/2024", "15/01/2024"),
    (7, "10/03/2024", "05/01/2024"),
    (8, "29/02/2023", "20/01/2024"),
]


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("golden"))
    instruments = [
        ("BRL=X", "DOLAR", "USD/BRL", 1, "fx", "BRL", "FXQ", D(2003, 12, 1), None),
        ("^GSPC", "S&P500", "S&P 500", 2, "index", "USD", "XNYS", D(1957, 3, 4), None),
        ("OTHER", "OTHER", "Other", None, "equity", "USD", "XNYS", D(2000, 1, 3), None),
    ]
    fetched = dt.datetime(2024, 2, 1, 12, 0)
    quotes = []
    for day, (dollar, index) in PRICES.items():
        for symbol, price in (("BRL=X", dollar), ("^GSPC", index)):
            if price is not None:
                quotes.append((symbol, day, price, price, price, price, price, 100, fetched))
    quotes.append(("OTHER", D(2024, 1, 13), 1.0, 1.0, 1.0, 1.0, 1.0, 100, fetched))
    reqs = [
        (rid, dt.datetime(2024, 2, 2, 9, 0), s, e, f"user{rid}@example.com") for rid, s, e in REQUESTS
    ]
    reqs.append(reqs[0])
    for name, rows in (("instruments", instruments), ("daily_quotes", quotes), ("report_requests", reqs)):
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(f"{root}/{name}.parquet")
    return root


def _labels(df, key):
    return {tuple(r[k] for k in key): r["label"] for r in df.collect()}


def test_zero_policy_returns(spark, golden):
    got = panel.aligned_returns(spark, golden).select(
        "symbol", "trade_date", percent_label(F.col("return_pct")).alias("label")
    )
    labels = _labels(got, ["symbol", "trade_date"])
    dollar = ["nan%", "2.0%", "0.0%", "-5.0%", "3.2%", "-100.0%", "nan%", "1.25%"]
    index = ["nan%", "2.5%", "-1.0%", "-100.0%", "nan%", "0.0%", "-0.0%", "1.5%"]
    days = sorted(PRICES)
    assert [labels[("BRL=X", d)] for d in days] == dollar
    assert [labels[("^GSPC", d)] for d in days] == index
    assert len(labels) == 16


def test_drop_policy_returns(spark, golden):
    got = panel.drop_policy_returns(spark, golden).select(
        "symbol", "trade_date", percent_label(F.col("return_pct")).alias("label")
    )
    labels = _labels(got, ["symbol", "trade_date"])
    kept = [d for d in sorted(PRICES) if d not in (D(2024, 1, 15), D(2024, 1, 17))]
    assert [labels[("BRL=X", d)] for d in kept] == ["nan%", "2.0%", "0.0%", "-1.96%", "-4.0%", "1.25%"]
    assert [labels[("^GSPC", d)] for d in kept] == ["nan%", "2.5%", "-1.0%", "3.47%", "-0.0%", "1.5%"]


def test_gap_cells_and_count(spark, golden):
    gaps = {(r.symbol, r.trade_date): r.reason for r in panel.gap_cells(spark, golden).collect()}
    assert gaps == {("^GSPC", D(2024, 1, 15)): "no_quote", ("BRL=X", D(2024, 1, 17)): "no_quote"}
    assert [tuple(r) for r in panel.count_records(spark, golden).collect()] == [(2024, 8)]


def test_request_figures(spark, golden):
    got = reports.report_summaries(spark, golden).collect()
    figures = {(r.request_id, r.symbol): (r.n_rows, r.return_label) for r in got}
    expected = {
        1: (8, "1.25%", "1.5%"),
        2: (7, "nan%", "-0.0%"),
        3: (4, "-5.0%", "-100.0%"),
        4: (1, "nan%", "nan%"),
        5: (8, "1.25%", "1.5%"),
    }
    assert len(got) == 10
    for rid, (n, dollar, index) in expected.items():
        assert figures[(rid, "BRL=X")] == (n, dollar)
        assert figures[(rid, "^GSPC")] == (n, index)
    rejects = {r.request_id: r.reason for r in reports.report_rejects(spark, golden).collect()}
    assert rejects == {6: "empty_range", 7: "empty_range", 8: "bad_date"}


def test_report_message(spark, golden):
    messages = {r.request_id: r for r in reports.market_reports(spark, golden).collect()}
    assert sorted(messages) == [1, 2, 3, 4, 5]
    first = messages[1]
    assert first.recipient == "user1@example.com"
    assert first.span_label == "0 anos, 0 meses, e 10 dias"
    assert first.body == "\n".join(
        [
            "Hello, here is your market report:",
            "* USD/BRL (BRL=X) returned 1.25%.",
            "* S&P 500 (^GSPC) returned 1.5%.",
            "* 8 records found.",
            "Attached is the performance of the assets over the last 0 anos, 0 meses, e 10 dias.",
            "Regards,",
        ]
    )


def test_request_charts(spark, golden):
    charts = {(r.request_id, r.symbol): r for r in reports.report_charts(spark, golden).collect()}
    points = charts[(3, "^GSPC")].points
    assert [p.trade_date for p in points] == sorted(PRICES)[:4]
    assert [p.return_pct for p in points][:1] == [None]
    assert points[3].return_pct == -100.0
    assert charts[(3, "^GSPC")].title == "S&P500"
    attachments = {r.request_id: r.attachments for r in reports.attach_charts(spark, golden).collect()}
    assert [(a.name, a.n_points) for a in attachments[3]] == [("DOLAR.json", 4), ("S&P500.json", 4)]


def test_slices_cover_each_request_date(spark, golden):
    rows = reports.slice_by_request(spark, golden).where("request_id = 3").collect()
    assert len(rows) == 8
    assert {(r.symbol, r.trade_date): r.price for r in rows}[("^GSPC", D(2024, 1, 15))] == 0.0


SPANS = [
    (D(2024, 1, 10), D(2024, 1, 19), (0, 0, 9)),
    (D(2024, 1, 1), D(2024, 7, 1), (0, 6, 0)),
    (D(2024, 1, 31), D(2024, 2, 29), (0, 1, 0)),
    (D(2024, 1, 31), D(2024, 3, 1), (0, 1, 1)),
    (D(2024, 2, 29), D(2024, 3, 31), (0, 1, 2)),
    (D(2023, 12, 30), D(2024, 2, 29), (0, 2, 0)),
    (D(2020, 2, 29), D(2021, 2, 28), (1, 0, 0)),
    (D(2022, 3, 15), D(2024, 7, 20), (2, 4, 5)),
    (D(2024, 3, 10), D(2024, 1, 5), (0, -2, -5)),
]


def test_calendar_spans(spark):
    df = spark.createDataFrame([(s, e) for s, e, _ in SPANS], "s date, e date")
    got = df.select(calendar_span(F.col("s"), F.col("e")).alias("x")).collect()
    assert [(r.x.years, r.x.months, r.x.days) for r in got] == [x for _, _, x in SPANS]


LABELS = [
    (0.125, "0.12%"),
    (0.545, "0.55%"),
    (1.015, "1.01%"),
    (2.675, "2.68%"),
    (1.5, "1.5%"),
    (10.0, "10.0%"),
    (-0.001, "-0.0%"),
    (12345678.9, "12345678.9%"),
    (None, "nan%"),
    (float("nan"), "nan%"),
]


def test_percent_labels(spark):
    df = spark.createDataFrame([(v,) for v, _ in LABELS], "x double")
    got = [r[0] for r in df.select(percent_label(F.col("x"))).collect()]
    assert got == [label for _, label in LABELS]


def test_day_first_parsing(spark):
    accepted = {"05/03/2024": D(2024, 3, 5), "5/3/2024": D(2024, 3, 5), "29/02/2024": D(2024, 2, 29)}
    rejected = [
        "29/02/2023", "31/04/2024", "12/31/2024", "2024-03-05", "05/03/24", "05.03.2024",
        "05/03/2024x", "", " 5/3/2024", "5/3/2024 ", "01/01/0000", "０５/03/2024", "05/03/2024\n", None,
    ]
    rows = [(t,) for t in list(accepted) + rejected]
    got = spark.createDataFrame(rows, "t string").select("t", parse_day_first(F.col("t")).alias("d")).collect()
    parsed = {r.t: r.d for r in got}
    for text, day in accepted.items():
        assert parsed[text] == day
    for text in rejected:
        assert parsed[text] is None, text


def test_span_labels_render_every_part(spark, golden):
    labels = {r.request_id: r.label for r in requests.span_label(spark, golden).collect()}
    assert labels[7] == "0 anos, -2 meses, e -5 dias"
    assert 8 not in labels


def test_single_form_request(spark, golden):
    # The address is made up for the test.
    answer = reports.answer_form(spark, golden, "10/01/2024", "20/01/2024", "someone@example.com").collect()
    assert len(answer) == 1 and answer[0].reason is None
    assert answer[0].recipient == "someone@example.com"
    assert "* USD/BRL (BRL=X) returned 1.25%." in answer[0].body
    rejected = reports.answer_form(spark, golden, "29/02/2023", "20/01/2024", "someone@example.com").collect()
    assert [(r.reason, r.body) for r in rejected] == [("bad_date", None)]


def test_no_report_instruments_gives_empty_reports(spark, golden, tmp_path):
    root = str(tmp_path / "unlisted")
    instruments = spark.read.parquet(f"{golden}/instruments.parquet")
    instruments.withColumn("position", F.lit(None).cast("int")).write.parquet(f"{root}/instruments.parquet")
    for name in ("daily_quotes", "report_requests"):
        spark.read.parquet(f"{golden}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    assert reports.report_summaries(spark, root).count() == 0
    assert reports.as_of_report_summaries(spark, root).count() == 0
    reasons = {r.request_id: r.reason for r in reports.report_rejects(spark, root).collect()}
    assert sorted(reasons) == list(range(1, 9)) and reasons[8] == "bad_date"
    assert panel.pivot_wide(spark, root).columns == ["trade_date"]
