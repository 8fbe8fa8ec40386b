"""Sinks: CSV panel folders, chart records and the insert-only outbox."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from quoteflow.plans import panel, reports
from quoteflow.sources import keyed


def test_panel_csv_has_header_and_replaces_earlier_output(spark, sf_small, scratch):
    folder = os.path.join(scratch, "panel")
    first = panel.ingest_market_panel(spark, sf_small, folder).count()
    again = panel.ingest_market_panel(spark, sf_small, folder).count()
    assert first == again > 0
    parts = sorted(glob.glob(os.path.join(folder, "part-*.csv")))
    assert parts
    with open(parts[0], encoding="utf-8") as f:
        assert f.readline().strip() == "Date,USD_NVL,TQX500,MRB50"


def test_missing_panel_folder_fails(spark, scratch):
    with pytest.raises(AnalysisException):
        panel.read_panel_long(spark, os.path.join(scratch, "nowhere")).count()


def test_chart_records_keep_nulls_explicit(spark, sf_small, scratch):
    folder = os.path.join(scratch, "charts")
    back = panel.write_charts(spark, sf_small, folder)
    text = "".join(open(p, encoding="utf-8").read() for p in glob.glob(os.path.join(folder, "part-*.json")))
    assert '"return_pct":null' in text
    nulls = back.select(F.explode("points").alias("p")).where("p.return_pct IS NULL").count()
    assert nulls > 0


def test_outbox_merge_is_idempotent_and_resumes(spark, sf_small, scratch):
    outbox = os.path.join(scratch, "outbox")
    accepted = reports.report_summaries(spark, sf_small).select("request_id").distinct().count()
    once = reports.outbox_merge(spark, sf_small, outbox)
    assert once.count() == once.select("request_id").distinct().count() == accepted
    twice = reports.outbox_merge(spark, sf_small, outbox)
    assert twice.count() == accepted


def test_outbox_merge_after_a_stopped_run(spark, sf_small, scratch):
    outbox = os.path.join(scratch, "outbox")
    messages = reports.outbox_messages(spark, sf_small)
    # A stopped run that had committed only the messages of its earliest requests.
    first_ids = messages.orderBy("request_id").select("request_id").limit(10)
    keyed.merge_new(spark, messages.join(first_ids, "request_id", "left_semi"), outbox, key="request_id")
    stored_before = {r.request_id for r in keyed.read(spark, outbox, messages.schema).collect()}
    after = reports.outbox_merge(spark, sf_small, outbox)
    ids = [r.request_id for r in after.collect()]
    assert len(ids) == len(set(ids)) == messages.count()
    assert stored_before <= set(ids)


def test_outbox_merge_after_a_run_that_committed_nothing(spark, sf_small, scratch):
    outbox = os.path.join(scratch, "outbox")
    os.makedirs(os.path.join(outbox, "_temporary", "0"))
    assert reports.outbox_merge(spark, sf_small, outbox).count() == reports.outbox_messages(spark, sf_small).count()


def test_mail_job_writes_every_charts_points(spark, sf_small, scratch):
    out = os.path.join(scratch, "mail")
    reports.market_reports(spark, sf_small, out).count()
    stored = spark.read.parquet(os.path.join(out, "charts"))
    direct = reports.report_charts(spark, sf_small, os.path.join(scratch, "charts"))
    assert spark.read.parquet(os.path.join(scratch, "charts")).count() == direct.count() == stored.count()
    assert stored.exceptAll(direct.select(*stored.columns)).count() == 0
    named = spark.read.parquet(os.path.join(out, "outbox")).select("request_id", F.inline("attachments"))
    points = stored.select("request_id", F.concat("title", F.lit(".json")).alias("name"), F.size("points").alias("n_points"))
    assert named.exceptAll(points).count() == points.exceptAll(named).count() == 0


def test_rejects_are_written(spark, sf_small, scratch):
    returned = reports.report_rejects(spark, sf_small, os.path.join(scratch, "rejects"))
    assert spark.read.parquet(os.path.join(scratch, "rejects")).count() == returned.count() > 0
