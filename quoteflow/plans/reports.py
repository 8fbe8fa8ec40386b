"""Report jobs: from the request table and the quote history to figures, charts,
messages, rejects and the outbox, for every request at once."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow import schemas
from quoteflow.functions.labels import percent_label
from quoteflow.operators import asof
from quoteflow.operators import performance
from quoteflow.operators import reports as R
from quoteflow.operators.requests import dedupe_requests, parse_requests
from quoteflow.plans.common import DEFAULT_PERIOD, report_list, returns_panel
from quoteflow.session import materialize, new_work_dir
from quoteflow.sources import keyed as outbox_sink
from quoteflow.sources import records
from quoteflow.sources import tables


@dataclass
class RequestRun:
    """Parsed, range-checked requests and the panel they were answered against."""

    ranged: DataFrame
    panel: R.ReportPanel

    @property
    def figures(self) -> DataFrame:
        return R.request_figures(self.ranged, self.panel)


def parsed_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The request table, one row per request id, with parsed dates and ``error``."""
    return parse_requests(dedupe_requests(tables.read_report_requests(spark, tables_dir)))


def answer_requests(
    spark: SparkSession, tables_dir: str, policy: str = "zero", requests: DataFrame | None = None
) -> RequestRun:
    """Answer the request table of ``tables_dir``, or the given ``requests`` rows."""
    rp = returns_panel(spark, tables_dir, policy)
    panel = R.prepare_report_panel(rp.returns)
    parsed = parsed_requests(spark, tables_dir) if requests is None else parse_requests(dedupe_requests(requests))
    return RequestRun(R.with_ranges(parsed, panel), panel)


def answer_form(
    spark: SparkSession, tables_dir: str, start_text: str, end_text: str, recipient: str, request_id: int = 0
) -> DataFrame:
    """Answer one request typed into the report form.

    Returns one row: the addressed message (``recipient, subject, body``) with a NULL
    ``reason``, or, for a request that cannot produce a report, its ``reason``.
    """
    row = [(request_id, datetime.now(), start_text, end_text, recipient)]
    run = answer_requests(spark, tables_dir, requests=spark.createDataFrame(row, schemas.REPORT_REQUESTS))
    message = R.render(run.figures).select(
        "request_id", "recipient", "subject", "body", F.lit(None).cast("string").alias("reason")
    )
    rejected = run.ranged.where(F.col("reason").isNotNull()).select(
        "request_id", "recipient", F.lit(None).cast("string").alias("subject"),
        F.lit(None).cast("string").alias("body"), "reason",
    )
    return message.unionByName(rejected)


def report_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each accepted request's latest return per report instrument, with its record count."""
    return R.summaries(answer_requests(spark, tables_dir).figures)


def report_summaries_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``report_summaries`` on the calendar of dates where every instrument has a price."""
    return R.summaries(answer_requests(spark, tables_dir, policy="drop").figures)


def report_rejects(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the requests that cannot produce a report, and why; return the written table."""
    out_dir = out_dir or new_work_dir(spark, "rejects")
    records.write_parquet(R.rejects(answer_requests(spark, tables_dir).ranged), out_dir)
    return records.read_parquet(spark, out_dir)


def report_charts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the chart points of each accepted request and report instrument; return the written table."""
    out_dir = out_dir or new_work_dir(spark, "request-charts")
    run = answer_requests(spark, tables_dir)
    records.write_parquet(R.charts(run.figures, run.panel), out_dir)
    return records.read_parquet(spark, out_dir)


def report_charts_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart points per accepted request and instrument under the drop policy: only
    dates on which every report instrument has a price are plotted."""
    run = answer_requests(spark, tables_dir, policy="drop")
    return R.charts(run.figures, run.panel)


def slice_by_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zero-filled prices of every calendar date of each accepted request."""
    run = answer_requests(spark, tables_dir)
    return R.slices(run.figures, run.panel)


def render_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subject and body of each accepted request's message, in the default template."""
    return R.render(answer_requests(spark, tables_dir).figures).select("request_id", "subject", "body")


def attach_charts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each accepted request's chart attachments, in instrument order."""
    return answer_requests(spark, tables_dir).figures.select("request_id", R.attachments().alias("attachments"))


def _messages(run: RequestRun) -> DataFrame:
    return R.render(run.figures)


def write_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one message per accepted request to an outbox folder and read it back."""
    out_dir = out_dir or new_work_dir(spark, "outbox")
    messages = _messages(answer_requests(spark, tables_dir)).select("request_id", "recipient", "subject", "body")
    records.write_parquet(messages, out_dir)
    return records.read_parquet(spark, out_dir)


def mail_messages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each accepted request's complete mail, charts included, to an outbox folder and read it back."""
    out_dir = out_dir or new_work_dir(spark, "mail")
    run = answer_requests(spark, tables_dir)
    records.write_parquet(R.mail_messages(_messages(run), run.panel.charts), out_dir)
    return records.read_parquet(spark, out_dir)


def corrected_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The messages to send again: downloads after a request was submitted changed its figures, or made them possible."""
    return R.corrections(answer_requests(spark, tables_dir).figures, as_of_report_summaries(spark, tables_dir))


def period_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total return, volatility and deepest fall of each report instrument over each request's whole period."""
    run = answer_requests(spark, tables_dir, policy="drop")
    return performance.period_performance(run.ranged, run.panel.by_day)


def market_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The request-to-mail job for a whole request table.

    Writes, under ``out_dir``: ``rejects/`` (request_id, reason); ``charts/``, one record
    with all points per request and series; and ``outbox/``, one message per accepted
    request with the names of its charts. The range-checked requests are checkpointed
    once and feed all three outputs. Returns the outbox read back.
    """
    out_dir = out_dir or new_work_dir(spark, "market-reports")
    run = answer_requests(spark, tables_dir)
    run = RequestRun(materialize(run.ranged), run.panel)
    records.write_parquet(R.rejects(run.ranged), f"{out_dir}/rejects")
    records.write_parquet(R.charts(run.figures, run.panel), f"{out_dir}/charts")
    outbox = _messages(run).withColumn("attachments", R.attachments()).select(
        "request_id", "recipient", "start_date", "end_date", "n_rows", "span_label", "subject", "body", "attachments"
    )
    records.write_parquet(outbox, f"{out_dir}/outbox")
    return records.read_parquet(spark, f"{out_dir}/outbox").drop("attachments")


def outbox_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """This run's messages as outbox rows: addressee, figures, subject and body."""
    return _messages(answer_requests(spark, tables_dir)).select(
        "request_id", "recipient", "n_rows", "span_label", "subject", "body"
    )


def outbox_merge(spark: SparkSession, tables_dir: str, outbox_dir: str | None = None) -> DataFrame:
    """Merge this run's reports into a persistent outbox keyed by ``request_id``.

    A request already in the outbox is left as it is; new ones are inserted. A rerun
    on the same input, or a rerun after a stopped run, adds nothing twice.
    """
    outbox_dir = outbox_dir or new_work_dir(spark, "outbox-merge")
    messages = outbox_messages(spark, tables_dir)
    outbox_sink.merge_new(spark, messages, outbox_dir, key="request_id")
    return outbox_sink.read(spark, outbox_dir, messages.schema).select("request_id", "recipient", "n_rows", "span_label")


def latest_returns(spark: SparkSession, tables_dir: str, period: tuple[str, str] = DEFAULT_PERIOD) -> DataFrame:
    """For one period: each report instrument's latest return and the record count.

    The period filter runs before alignment and lag, so the period's first date has
    no previous price; ``n_rows`` is the calendar size, the same for every instrument.
    """
    rp = returns_panel(spark, tables_dir, period=period)
    r = rp.returns
    return (
        r.groupBy("symbol")
        .agg(
            F.max("trade_date").alias("last_date"),
            F.count(F.lit(1)).alias("n_rows"),
            F.max_by("return_pct", "trade_date").alias("return_pct"),
        )
        .withColumn("return_label", percent_label(F.col("return_pct")))
        .select("symbol", "last_date", "n_rows", "return_pct", "return_label")
    )


def as_of_report_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report figures as they stood at each request's submission time."""
    report = report_list(spark, tables_dir)
    panel = asof.AsOfPanel(asof.report_versions(tables.read_daily_quotes(spark, tables_dir), report))
    return asof.as_of_summaries(parsed_requests(spark, tables_dir), panel, report)
