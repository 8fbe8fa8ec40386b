"""Session helpers: the shared work folder and the measured broadcast hint."""

from __future__ import annotations

from quoteflow import session


def test_work_folder_comes_from_the_session(spark):
    configured = spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert session.work_root(spark) == configured
    first = session.new_work_dir(spark, "job")
    second = session.new_work_dir(spark, "job")
    assert first != second and first.startswith(configured + "/quoteflow/job-")


def test_broadcast_hint_only_within_the_limit(spark):
    df = spark.range(10)

    def hinted(frame) -> bool:
        return "broadcast" in frame._jdf.queryExecution().analyzed().toString()

    assert hinted(session.broadcast_within(df, 10, limit=10))
    assert not hinted(session.broadcast_within(df, 11, limit=10))


def test_materialized_frames_keep_their_rows(spark):
    df = spark.range(100).withColumnRenamed("id", "n")
    kept = session.materialize(df)
    assert sorted(r.n for r in kept.collect()) == list(range(100))
