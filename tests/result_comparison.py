"""Running reference SQL with DuckDB and comparing its rows with Spark's."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import pandas as pd
from pyspark.sql import DataFrame


def duck(sql: str, root: str) -> pd.DataFrame:
    """Run ``sql`` with DuckDB over every table in ``root``, registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(root)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(root, f)}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "isoformat") and not isinstance(v, str):
        try:
            return pd.Timestamp(v).to_pydatetime()
        except (TypeError, ValueError):
            return v
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    return v


def rows_of(pdf: pd.DataFrame) -> tuple[list[tuple], list[str]]:
    cols = list(pdf.columns)
    out = []
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r)), cols


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same_rows(actual: DataFrame | pd.DataFrame, expected: pd.DataFrame, ordered: bool = False) -> None:
    """Assert equal rows and column names, ignoring order unless ``ordered``."""
    a_pdf = actual.toPandas() if isinstance(actual, DataFrame) else actual
    assert list(a_pdf.columns) == list(expected.columns), (list(a_pdf.columns), list(expected.columns))
    if ordered:
        a_rows = [tuple(_norm(v) for v in r) for r in a_pdf.astype(object).itertuples(index=False, name=None)]
        e_rows = [tuple(_norm(v) for v in r) for r in expected.astype(object).itertuples(index=False, name=None)]
    else:
        a_rows, _ = rows_of(a_pdf)
        e_rows, _ = rows_of(expected)
    assert len(a_rows) == len(e_rows), (len(a_rows), len(e_rows))
    for i, (ra, re_) in enumerate(zip(a_rows, e_rows)):
        ok = all(_close(x, y) for x, y in zip(ra, re_))
        assert ok, f"row {i} differs:\n spark:  {ra}\n duckdb: {re_}"
