"""Report requests answered against the aligned panel, for any number of requests.

A request's calendar is the run of panel calendar dates in ``[start, end)``, so it
is a contiguous slice ``[c_start, c_end)`` of calendar ordinals (see
``operators.calendar``). On that slice the zero-filled price and the return of each
date equal the panel's, except on the request's first date, whose previous date
lies outside the request: its return is NULL. Hence

- the summary of a request is the panel row of ordinal ``c_end - 1`` (one
  equi-join), with the return nulled when the request has a single date;
- its chart is ``slice(points, c_start + 1, n_rows)`` of each instrument's full
  chart array, with the first return nulled.

Nothing is exploded per request day unless the output itself has one row per day
(``slice_by_request``), and the request side is never shuffled after its
de-duplication: the panel-side tables are small and broadcast after a size check.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.functions.labels import DEFAULT_SPAN_TEMPLATE, percent_label
from quoteflow.operators.calendar import day_index, lookup_range
from quoteflow.operators.requests import span_label_of
from quoteflow.session import broadcast_within, materialize


@dataclass(frozen=True)
class ReportTemplate:
    """Subject and body lines of a report message.

    ``instrument_line`` takes display name, symbol and return label; ``count_line``
    the record count; ``span_line`` the period text; ``span_template`` renders the
    period from years, months and days.
    """

    subject: str = "Market report"
    greeting: str = "Hello, here is your market report:"
    instrument_line: str = "* %s (%s) returned %s."
    count_line: str = "* %d records found."
    span_line: str = "Attached is the performance of the assets over the last %s."
    sign_off: str = "Regards,"
    span_template: str = DEFAULT_SPAN_TEMPLATE


DEFAULT_TEMPLATE = ReportTemplate()


@dataclass
class ReportPanel:
    """The panel prepared for request lookups.

    ``index``: day index ``(day, c)``; ``by_day``: one row per calendar ordinal with
    every instrument's cell; ``charts``: one row per instrument with its full,
    date-ordered points ``(trade_date, return_pct)``.
    """

    index: DataFrame
    by_day: DataFrame
    charts: DataFrame


def prepare_report_panel(panel_returns: DataFrame, keep_cells: bool = False) -> ReportPanel:
    """Build the lookup tables from a returns panel with ordinals ``k``.

    ``panel_returns`` has one row per instrument and calendar date with columns
    ``symbol, series, display_name, position, trade_date, k, price, return_pct``.
    The panel is checkpointed once and measured with one aggregate: its row count
    is the number of cells of ``by_day`` and of points of ``charts``, and its date
    span bounds the day index, which is checkpointed too since every request looks
    it up twice. ``keep_cells`` also checkpoints the per-date cells, for callers that
    use them many times (a long-running stream). The tables are broadcast only when
    those sizes are within the limit.
    """
    panel = materialize(
        panel_returns.select("symbol", "series", "display_name", "position", "trade_date", "k", "price", "return_pct")
    )
    cells, first, last = panel.agg(F.count(F.lit(1)), F.min("trade_date"), F.max("trade_date")).first()
    days = (last - first).days + 2 if cells else 0
    cell = F.struct("position", "symbol", "series", "display_name", "price", "return_pct")
    by_day = panel.groupBy("k", "trade_date").agg(F.array_sort(F.collect_list(cell)).alias("cells"))
    charts = panel.groupBy("symbol").agg(
        F.first("series").alias("title"),
        F.first("position").alias("position"),
        F.array_sort(F.collect_list(F.struct("trade_date", "return_pct"))).alias("points"),
    )
    calendar = panel.select("trade_date", "k").distinct()
    return ReportPanel(
        index=broadcast_within(materialize(day_index(calendar)), days),
        by_day=broadcast_within(materialize(by_day) if keep_cells else by_day, cells),
        charts=broadcast_within(charts, cells),
    )


def with_ranges(parsed: DataFrame, panel: ReportPanel) -> DataFrame:
    """Add ``c_start``, ``c_end``, ``n_rows`` and ``reason`` (NULL when accepted).

    ``reason`` is ``bad_date`` for unreadable dates, else ``empty_range`` when the
    period holds no calendar date (reversed, weekend, outside the history).
    """
    ranged = lookup_range(parsed, panel.index, F.col("start_date"), F.col("end_date"))
    return ranged.withColumn(
        "reason",
        F.coalesce(F.col("error"), F.when(F.col("n_rows") <= 0, F.lit("empty_range"))),
    )


def rejects(ranged: DataFrame) -> DataFrame:
    """Requests that cannot produce a report, with ``bad_date`` or ``empty_range``."""
    return ranged.where(F.col("reason").isNotNull()).select("request_id", "reason")


def request_figures(ranged: DataFrame, panel: ReportPanel) -> DataFrame:
    """One row per accepted request with ``last_date`` and its instruments' cells.

    The cells carry the return on the last date (NULL for a single-date request)
    and its label, ordered by position then symbol.
    """
    accepted = ranged.where(F.col("reason").isNull()).withColumn("k", (F.col("c_end") - 1).cast("int"))
    joined = accepted.join(panel.by_day.withColumnRenamed("trade_date", "last_date"), "k")
    single = F.col("n_rows") == 1

    def finish(c):
        ret = F.when(single, F.lit(None).cast("double")).otherwise(c["return_pct"])
        return F.struct(
            c["position"].alias("position"),
            c["symbol"].alias("symbol"),
            c["series"].alias("series"),
            c["display_name"].alias("display_name"),
            ret.alias("return_pct"),
            percent_label(ret).alias("return_label"),
        )

    return joined.withColumn("cells", F.transform("cells", finish)).drop("k")


def summaries(figures: DataFrame) -> DataFrame:
    """One row per accepted request and instrument: last date, record count, return and label."""
    return figures.select("request_id", "last_date", "n_rows", F.inline("cells")).select(
        "request_id", "symbol", "last_date", "n_rows", "return_pct", "return_label"
    )


def charts(figures: DataFrame, panel: ReportPanel) -> DataFrame:
    """Each accepted request's chart per instrument: ``request_id, symbol, title, points``.

    The first point's return is NULL, since its previous date lies outside the request;
    the rest is a plain slice of the instrument's full chart.
    """
    rows = figures.select("request_id", "c_start", "n_rows", F.explode(F.col("cells.symbol")).alias("symbol"))
    return rows.join(panel.charts, "symbol").select("request_id", "symbol", "title", _request_points(F.col("points")).alias("points"))


def _request_points(points: Column) -> Column:
    """The points of a request's chart, from those of the instrument's full chart."""
    first = F.element_at(points, F.col("c_start") + 1)
    head = F.array(F.struct(first["trade_date"].alias("trade_date"), F.lit(None).cast("double").alias("return_pct")))
    return F.concat(head, F.slice(points, F.col("c_start") + 2, (F.col("n_rows") - 1).cast("int")))


def slices(figures: DataFrame, panel: ReportPanel) -> DataFrame:
    """One row per accepted request, instrument and calendar date of the request.

    Each request's ordinals ``[c_start, c_end)`` are generated on its own row and
    matched to the per-date cells by ordinal, so only the small cells of each date
    are copied, never a whole chart array.
    """
    ordinals = figures.select(
        "request_id",
        F.explode(F.sequence(F.col("c_start"), (F.col("c_start") + F.col("n_rows") - 1).cast("int"))).alias("k"),
    )
    days = ordinals.join(panel.by_day, "k")
    cells = days.select("request_id", "trade_date", F.inline("cells"))
    return cells.select("request_id", "symbol", "trade_date", "price")


def render(figures: DataFrame, template: ReportTemplate = DEFAULT_TEMPLATE) -> DataFrame:
    """Add ``span_label``, ``subject`` and ``body`` to each accepted request."""
    lines = F.transform(
        "cells",
        lambda c: F.format_string(template.instrument_line, c["display_name"], c["symbol"], c["return_label"]),
    )
    label = span_label_of(F.col("start_date"), F.col("end_date"), template.span_template)
    body = F.array_join(
        F.concat(
            F.array(F.lit(template.greeting)),
            lines,
            F.array(
                F.format_string(template.count_line, F.col("n_rows")),
                F.format_string(template.span_line, F.col("span_label")),
                F.lit(template.sign_off),
            ),
        ),
        "\n",
    )
    return (
        figures.withColumn("span_label", label)
        .withColumn("subject", F.lit(template.subject))
        .withColumn("body", body)
    )


def attachments() -> Column:
    """The name and number of points of each chart of a request's figures, in report order.

    Every instrument that the figures list has a chart, with one point per record.
    """
    return F.transform(
        "cells",
        lambda c: F.struct(
            F.concat(c["series"], F.lit(".json")).alias("name"), F.col("n_rows").cast("int").alias("n_points")
        ),
    )


def mail_messages(rendered: DataFrame, charts: DataFrame) -> DataFrame:
    """Each rendered request's complete mail: addressee, subject, body and the charts' points as attachments.

    ``charts`` has each instrument's full chart (``symbol, title, points``). An
    instrument without a chart is left out, and a request without any still gets its mail.
    All full charts together are no larger than one mail about the whole history, so every
    task gets them as one row and cuts each request's attachments on the request's own row.
    """
    entries = F.collect_list(F.struct("symbol", F.struct("title", "points")))
    full = charts.agg(F.map_from_entries(entries).alias("charts"))

    def attach(cell: Column) -> Column:
        chart = F.element_at("charts", cell["symbol"])
        return F.when(chart.isNotNull(), F.struct(F.concat(chart["title"], F.lit(".json")).alias("name"), _request_points(chart["points"]).alias("points")))

    attachments = F.filter(F.transform("cells", attach), lambda a: a.isNotNull())
    return rendered.crossJoin(F.broadcast(full)).select("request_id", "recipient", "subject", "body", attachments.alias("attachments"))


def corrections(figures: DataFrame, earlier: DataFrame, template: ReportTemplate = DEFAULT_TEMPLATE) -> DataFrame:
    """The messages that differ from those sent with the ``earlier`` summaries, or that could not be sent then.

    A message depends on the quotes through its record count and return labels alone, so
    these are compared, and only requests for which they changed are rendered.
    """
    label = F.struct("symbol", "return_label")
    before = earlier.groupBy("request_id").agg(F.first("n_rows").alias("n_before"), F.array_sort(F.collect_list(label)).alias("labels_before"))
    now = F.array_sort(F.transform("cells", lambda c: F.struct(c["symbol"].alias("symbol"), c["return_label"].alias("return_label"))))
    same = (F.col("n_rows") == F.col("n_before")) & (now == F.col("labels_before"))
    changed = figures.join(before, "request_id", "left").where(~F.coalesce(same, F.lit(False)))
    kind = F.when(F.col("n_before").isNull(), F.lit("new")).otherwise(F.lit("changed"))
    return render(changed.withColumn("kind", kind), template).select("request_id", "recipient", "kind", "subject", "body")
