"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["ledger", "postings_raw", "app_users", "signups", "budgets", "training_runs",
          "categories", "labelled_phrases"]


def data_dir(scale: str) -> str:
    """Folder of one scale (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    return v


def _rows(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, (int, float)) else v)
                 for v in row)


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def compare(spark_df, con, sql, rel=1e-9, abs_=1e-9, max_report=5):
    """Return a list of differences (empty when the results agree)."""
    columns = spark_df.columns
    got = _rows([r.asDict() for r in spark_df.collect()], columns)
    ref_df = con.execute(sql).fetchdf()
    missing = [c for c in columns if c not in ref_df.columns]
    if missing or len(ref_df.columns) != len(columns):
        return [f"columns differ: spark {columns} vs reference {list(ref_df.columns)}"]
    ref_df = ref_df.astype(object).where(pd.notna(ref_df), None)
    want = _rows(ref_df.to_dict("records"), columns)
    problems = []
    if len(got) != len(want):
        problems.append(f"row count {len(got)} vs reference {len(want)}")
    got.sort(key=_sort_key)
    want.sort(key=_sort_key)
    for g, w in zip(got, want):
        if not all(_close(a, b, rel, abs_) for a, b in zip(g, w)):
            problems.append(f"spark {g}\n   ref {w}")
            if len(problems) >= max_report:
                break
    return problems
