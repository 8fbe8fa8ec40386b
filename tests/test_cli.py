"""The command-line runner writes a job's result as Parquet."""

from __future__ import annotations

import os

import pytest

from quoteflow.__main__ import main
from quoteflow.plans.catalog import JOBS


def test_runner_writes_job_output(spark, sf_small, scratch):
    out = os.path.join(scratch, "records")
    main(["count_records", sf_small, out])
    assert spark.read.parquet(out).columns == ["year", "n_rows"]
    assert spark.read.parquet(out).count() > 0


def test_runner_lists_every_job(capsys):
    main(["--list"])
    listed = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert listed == list(JOBS)


def test_runner_refuses_unknown_jobs(sf_small, scratch):
    with pytest.raises(SystemExit):
        main(["no_such_job", sf_small, scratch])
