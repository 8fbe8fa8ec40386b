"""Report requests answered as they arrive, against the static quote history.

Redelivered requests are dropped by ``request_id`` (the state holds one entry per
request id and no watermark, so a late request is still answered). Each micro-batch
is then answered with the same batch operators as the request table: parse, look up
its calendar range in the broadcast day index, and take its figures from the
per-date panel. Summaries and rejects go to two batch-folder outputs, so a replayed
micro-batch rewrites its own folders and nothing is answered twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quoteflow.operators import reports as R
from quoteflow.operators.requests import parse_requests
from quoteflow.streaming import sinks
from quoteflow.streaming.runner import start_foreach_batch

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("last_date", T.DateType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("return_pct", T.DoubleType()),
        T.StructField("return_label", T.StringType()),
    ]
)
REJECT_SCHEMA = T.StructType(
    [T.StructField("request_id", T.LongType()), T.StructField("reason", T.StringType())]
)
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("recipient", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("span_label", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)


def start_request_answers(
    requests: DataFrame,
    panel: R.ReportPanel,
    out_dir: str,
    checkpoint_dir: str,
    messages: bool = False,
    template: R.ReportTemplate = R.DEFAULT_TEMPLATE,
    **trigger,
) -> StreamingQuery:
    """Write ``summaries/`` and ``rejects/`` under ``out_dir`` for every new request,
    and with ``messages`` also its addressed message under ``messages/``.

    Build ``panel`` with ``prepare_report_panel(..., keep_cells=True)`` so that the
    micro-batches of a long-running stream reuse its per-date lookup.
    """
    fresh = requests.dropDuplicates(["request_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        ranged = R.with_ranges(parse_requests(batch), panel).persist()
        try:
            figures = R.request_figures(ranged, panel)
            sinks.write_batch(R.summaries(figures), f"{out_dir}/summaries", batch_id)
            sinks.write_batch(R.rejects(ranged), f"{out_dir}/rejects", batch_id)
            if messages:
                addressed = R.render(figures, template).select(*MESSAGE_SCHEMA.fieldNames())
                sinks.write_batch(addressed, f"{out_dir}/messages", batch_id)
        finally:
            ranged.unpersist()

    return start_foreach_batch(fresh, handle, checkpoint_dir, **trigger)


def read_summaries(spark: SparkSession, out_dir: str) -> DataFrame:
    """Report figures written so far."""
    batches = sinks.read_batches(spark, f"{out_dir}/summaries", SUMMARY_SCHEMA)
    return batches.drop(sinks.BATCH_COLUMN)


def read_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rejected requests written so far, with the reason."""
    batches = sinks.read_batches(spark, f"{out_dir}/rejects", REJECT_SCHEMA)
    return batches.drop(sinks.BATCH_COLUMN)


def read_messages(spark: SparkSession, out_dir: str) -> DataFrame:
    """Addressed messages written so far."""
    batches = sinks.read_batches(spark, f"{out_dir}/messages", MESSAGE_SCHEMA)
    return batches.drop(sinks.BATCH_COLUMN)
