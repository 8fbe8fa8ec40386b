"""Complete mails and corrected messages, against the jobs that make their parts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quoteflow.operators import reports as R
from quoteflow.plans import reports


@pytest.mark.parametrize("which", ["sf_small", "odd"])
def test_mails_hold_message_and_charts(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    messages = {r.request_id: tuple(r)[1:] for r in reports.write_reports(spark, tables_dir).collect()}
    charts = {}
    order = ["USD_NVL", "TQX500", "MRB50"]
    for r in reports.report_charts(spark, tables_dir).collect():
        charts.setdefault(r.request_id, {})[r.title] = r.points
    rows = reports.mail_messages(spark, tables_dir).collect()
    assert len(rows) == len(messages)
    for r in rows:
        assert (r.recipient, r.subject, r.body) == messages[r.request_id]
        mine = charts[r.request_id]
        assert [(a.name, a.points) for a in r.attachments] == [(f"{s}.json", mine[s]) for s in order if s in mine]


def test_a_missing_chart_does_not_hold_back_the_mail(spark, sf_small):
    run = reports.answer_requests(spark, sf_small)
    rendered = R.render(run.figures)
    one = R.mail_messages(rendered, run.panel.charts.where("symbol = '^TQX'"))
    assert {tuple(a.name for a in r.attachments) for r in one.collect()} == {("TQX500.json",)}
    none = R.mail_messages(rendered, run.panel.charts.where(F.lit(False)))
    assert none.count() == rendered.count() and none.where("size(attachments) <> 0").count() == 0


def test_requests_are_not_shuffled_again_for_their_attachments(spark, sf_small):
    run = reports.answer_requests(spark, sf_small)
    plan = R.mail_messages(R.render(run.figures), run.panel.charts)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(request_id") == 1
    gathering = [line for line in plan.splitlines() if "Aggregate(keys=[request_id" in line and "collect_list" in line]
    assert not gathering  # such rows hold whole charts, and sorting them spills more than the mails take


@pytest.mark.parametrize("which", ["sf_small", "odd"])
def test_corrections_are_the_messages_that_changed(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    figures = {}
    for name, job in (("then", reports.as_of_report_summaries), ("now", reports.report_summaries)):
        for r in job(spark, tables_dir).collect():
            figures.setdefault(r.request_id, {}).setdefault(name, set()).add((r.symbol, r.n_rows, r.return_label))
    expected = {i: "changed" if "then" in f else "new" for i, f in figures.items() if "now" in f and f["now"] != f.get("then")}
    messages = {r.request_id: (r.recipient, r.subject, r.body) for r in reports.write_reports(spark, tables_dir).collect()}
    rows = reports.corrected_reports(spark, tables_dir).collect()
    assert {r.request_id: r.kind for r in rows} == expected and len(rows) == len(expected)
    assert all((r.recipient, r.subject, r.body) == messages[r.request_id] for r in rows)


def test_only_changed_figures_make_a_correction(spark):
    cells = "array<struct<position: int, symbol: string, series: string, display_name: string, return_pct: double, return_label: string>>"
    day = dt.date(2024, 1, 2)
    rows = [(k, "someone@example.com", day, dt.date(2024, 2, 2), 5, [(1, "A", "a", "A", 1.0, "1.0%")]) for k in (1, 2, 3, 4)]
    figures = spark.createDataFrame(rows, f"request_id long, recipient string, start_date date, end_date date, n_rows long, cells {cells}")
    earlier = spark.createDataFrame([(1, "A", day, 5, 1.001, "1.0%"), (2, "A", day, 4, 1.0, "1.0%"), (3, "A", day, 5, 2.0, "2.0%")], "request_id long, symbol string, last_date date, n_rows long, return_pct double, return_label string")
    assert {(r.request_id, r.kind) for r in R.corrections(figures, earlier).collect()} == {(2, "changed"), (3, "changed"), (4, "new")}
