"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from importlib import resources

import duckdb
import numpy as np
import pandas as pd

TABLES = ("instruments", "daily_quotes", "ticks", "report_requests")


def reference_sql(name: str) -> str:
    return resources.files("quoteflow.plans").joinpath("sql", f"{name}.sql").read_text()


def run_duckdb(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.sql(sql).df()


def _canon(series: pd.Series) -> pd.Series:
    """Comparable values: dates and timestamps as ISO text, missing values as None, lists as tuples."""
    if pd.api.types.is_datetime64_any_dtype(series):
        ts = pd.to_datetime(series)
        midnight = ts.dt.normalize() == ts
        text = ts.dt.strftime("%Y-%m-%dT%H:%M:%S.%f")
        return text.where(~midnight, ts.dt.strftime("%Y-%m-%d")).where(ts.notna(), None)
    out = []
    for v in series.tolist():
        if isinstance(v, (list, np.ndarray)):
            out.append(tuple(_canon(pd.Series(v))))
        elif v is None or v is pd.NaT or v is pd.NA or (isinstance(v, float) and math.isnan(v)):
            out.append(None)
        elif isinstance(v, dt.datetime):
            t = pd.Timestamp(v)
            out.append(t.strftime("%Y-%m-%d") if t == t.normalize() else t.strftime("%Y-%m-%dT%H:%M:%S.%f"))
        elif isinstance(v, dt.date):
            out.append(v.isoformat())
        elif hasattr(v, "item") and not isinstance(v, (str, bytes)):
            out.append(v.item())
        else:
            out.append(v)
    return pd.Series(out, index=series.index, dtype=object)


def _equal(a: pd.Series, b: pd.Series, rel: float = 1e-9) -> pd.Series:
    both_missing = a.isna() & b.isna()
    numeric = a.map(lambda v: isinstance(v, (int, float)) and not isinstance(v, bool)) & b.map(
        lambda v: isinstance(v, (int, float)) and not isinstance(v, bool)
    )
    close = pd.Series(False, index=a.index, dtype=bool)
    if numeric.any():
        x = a[numeric].astype(float)
        y = b[numeric].astype(float)
        close.loc[numeric] = ((x - y).abs() <= (rel * y.abs()).clip(lower=1e-9)).to_numpy(dtype=bool)
    exact = (a == b) & ~numeric
    return both_missing | close | exact


def assert_same_rows(spark_df, expected: pd.DataFrame, key: list[str], columns: list[str] | None = None) -> None:
    """Rows must match one to one on ``key``; floats within a relative tolerance."""
    columns = columns or list(expected.columns)
    got = spark_df.select(*columns).toPandas()
    exp = expected[columns]
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    g = pd.DataFrame({c: _canon(got[c]) for c in columns})
    e = pd.DataFrame({c: _canon(exp[c]) for c in columns})
    assert not g.duplicated(subset=key).any(), "duplicate keys in result"
    merged = e.merge(g, on=key, how="left", suffixes=("_exp", ""), indicator=True)
    missing = merged[merged["_merge"] != "both"]
    assert missing.empty, f"keys missing from result, e.g. {missing[key].head(3).values.tolist()}"
    bad = []
    for c in columns:
        if c in key:
            continue
        ok = _equal(merged[c], merged[f"{c}_exp"])
        if not ok.all():
            rows = merged.loc[~ok, [*key, c, f"{c}_exp"]].head(5).values.tolist()
            bad.append((c, int((~ok).sum()), rows))
    assert not bad, f"mismatching cells: {bad}"


def assert_same_multiset(spark_df, expected: pd.DataFrame) -> None:
    """Same rows with the same multiplicities, for results without a key."""
    columns = list(expected.columns)
    got = spark_df.select(*columns).toPandas()
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"

    def rows(df: pd.DataFrame):
        canon = pd.DataFrame({c: _canon(df[c]) for c in columns})
        return sorted(tuple("\0" if v is None else repr(v) for v in r) for r in canon.itertuples(index=False))

    assert rows(got) == rows(expected[columns])
