"""Comparing a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("packets", "telemetry_history", "slot_analytics", "stations")


def duckdb_views(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC") if v.tzinfo else v.tz_localize("UTC")
    if isinstance(v, datetime.datetime):
        return _norm(pd.Timestamp(v))
    if isinstance(v, datetime.date):
        return pd.Timestamp(v).tz_localize("UTC")
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _same(a, b, rel: float, abs_tol: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, pd.Timestamp) or isinstance(b, pd.Timestamp):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def to_pandas_utc(df) -> pd.DataFrame:
    """``toPandas`` gives naive timestamps in the session time zone; make them
    UTC instants."""
    zone = df.sparkSession.conf.get("spark.sql.session.timeZone")
    pdf = df.toPandas()
    for c in pdf.columns:
        if pd.api.types.is_datetime64_any_dtype(pdf[c]):
            s = pdf[c]
            pdf[c] = s.dt.tz_localize(zone).dt.tz_convert("UTC") if s.dt.tz is None else s.dt.tz_convert("UTC")
    return pdf


def mismatches(spark_pdf: pd.DataFrame, ref_pdf: pd.DataFrame, keys, rel=1e-9, abs_tol=1e-9, tolerant=()):
    """Rows that differ between the two results, matched on ``keys``.
    ``tolerant`` maps column names to an absolute tolerance (one unit of a
    rounded last place)."""
    tolerant = dict(tolerant)
    problems = []
    assert list(spark_pdf.columns) == list(ref_pdf.columns), (list(spark_pdf.columns), list(ref_pdf.columns))
    if len(spark_pdf) != len(ref_pdf):
        problems.append(f"row count {len(spark_pdf)} != {len(ref_pdf)}")
    def key_of(r):
        out = []
        for k in keys:
            v = _norm(r[k])
            if isinstance(v, float) and v.is_integer():
                v = int(v)
            out.append(str(v))
        return tuple(out)

    ref = {}
    for r in ref_pdf.to_dict("records"):
        ref.setdefault(key_of(r), []).append(r)
    for r in spark_pdf.to_dict("records"):
        cands = ref.get(key_of(r))
        if not cands:
            problems.append(f"extra row {key_of(r)}")
            continue
        o = cands.pop()
        for c in spark_pdf.columns:
            tol = tolerant.get(c, abs_tol)
            if not _same(r[c], o[c], rel, tol):
                problems.append(f"{key_of(r)} {c}: spark={r[c]!r} ref={o[c]!r}")
    for k, left in ref.items():
        for _ in left:
            problems.append(f"missing row {k}")
    return problems
