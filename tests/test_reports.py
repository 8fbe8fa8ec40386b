"""Report figures and rejects against reference SQL, at two scales and on odd rows."""

import pytest

from quoteflow.plans import reports
from tests.oracle import assert_same_rows, reference_sql, run_duckdb


@pytest.mark.parametrize("which", ["sf_small", "sf_mid", "odd"])
def test_as_of_summaries_match_reference(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    expected = run_duckdb(reference_sql("as_of_report_summaries"), tables_dir)
    got = reports.as_of_report_summaries(spark, tables_dir)
    assert_same_rows(got, expected, ["request_id", "symbol"])
