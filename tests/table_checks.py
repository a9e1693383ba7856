"""Table folders for tests, and comparison of results with DuckDB's answers."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str = "sf0.01") -> str:
    return os.path.join(data_root(), name)


def _canon(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted((k, _canon(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_canon(x, digits) for x in v)
    if isinstance(v, bool):
        return v
    return v


def _sort_key(row):
    return tuple((x is None, repr(type(x)), repr(x)) for x in row)


def duck_rows(root: str, sql: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _close(a, b, rel):
    if isinstance(a, float) and isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_matches_sql(df, root: str, sql: str, rel: float = 1e-6, digits: int = 6):
    """The DataFrame holds the same multiset of rows as DuckDB's answer to `sql`."""
    cols, expected = duck_rows(root, sql)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    got = [tuple(_canon(v, 17) for v in r) for r in df.collect()]
    exp = [tuple(_canon(v, 17) for v in r) for r in expected]
    assert len(got) == len(exp), f"row counts differ: {len(got)} vs {len(exp)}"
    got.sort(key=lambda r: _sort_key(_canon(r, digits)))
    exp.sort(key=lambda r: _sort_key(_canon(r, digits)))
    for g, e in zip(got, exp):
        assert _close(g, e, rel), f"row differs:\n got {g}\n exp {e}"
