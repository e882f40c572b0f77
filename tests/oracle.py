"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def _norm(v, digits=7):
    if v is None:
        return (0,)
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        if math.isinf(v):
            return (1, "inf" if v > 0 else "-inf")
        if abs(v) < 1e-9:
            v = 0.0
        return (1, float(f"{v:.{digits}g}"))
    if isinstance(v, dict):
        return (1, tuple(sorted((k, _norm(x, digits)) for k, x in v.items())))
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return (1, tuple(_norm(x, digits) for x in list(v)))
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item(), digits)
        except (ValueError, AttributeError):
            pass
    if type(v).__name__ == "Timestamp":
        v = v.to_pydatetime()
    return (1, v)


def duck(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    out = []
    for r in rows:
        vals = []
        for v in r:
            if hasattr(v, "asDict"):
                v = tuple(v)
            vals.append(v)
        out.append(tuple(vals))
    return df.columns, out


def assert_matches(df, data_dir: str, sql: str, digits: int = 7) -> int:
    """Assert equal column names and equal multisets of rows (doubles to ``digits``)."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck(data_dir, sql)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    a = sorted(s_rows, key=lambda r: tuple(_norm(v, 4) for v in r))
    b = sorted(d_rows, key=lambda r: tuple(_norm(v, 4) for v in r))
    for x, y in zip(a, b):
        assert _close(x, y, 10.0 ** -(digits - 1)), (x, y)
    return len(a)


def _close(x, y, tol) -> bool:
    x, y = _norm(x, 15), _norm(y, 15)
    return _close_norm(x, y, tol)


def _close_norm(x, y, tol) -> bool:
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close_norm(a, b, tol) for a, b in zip(x, y))
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=tol, abs_tol=1e-9)
    if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
        return math.isclose(float(x), float(y), rel_tol=tol, abs_tol=1e-9)
    return x == y
