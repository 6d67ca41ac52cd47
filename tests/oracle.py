"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb


def duck_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, Decimal):
        return ("d", v.normalize() if v != 0 else Decimal(0))
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return ("d", Decimal(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, dt.date):
        return ("D", v)
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return ("m", tuple(sorted((k, norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(norm(x) for x in v))
    return v


def _key(row):
    return tuple(repr(x) for x in row)


def assert_same(df, sql: str, root: str, ignore: tuple[str, ...] = ()) -> int:
    """Assert the Spark DataFrame and the SQL give the same multiset of rows; return the count."""
    s_cols = [c for c in df.columns if c not in ignore]
    s_rows = [tuple(norm(r[c]) for c in s_cols) for r in df.collect()]
    d_cols, d_raw = duck_rows(sql, root)
    idx = [d_cols.index(c) for c in s_cols]
    d_rows = [tuple(norm(r[i]) for i in idx) for r in d_raw]
    s_sorted = sorted(s_rows, key=_key)
    d_sorted = sorted(d_rows, key=_key)
    if s_sorted != d_sorted:
        s_set, d_set = set(map(_key, s_sorted)), set(map(_key, d_sorted))
        only_s = [r for r in s_sorted if _key(r) not in d_set][:5]
        only_d = [r for r in d_sorted if _key(r) not in s_set][:5]
        raise AssertionError(
            f"rows differ: spark {len(s_rows)} duckdb {len(d_rows)}\ncolumns {s_cols}\n"
            f"only spark: {only_s}\nonly duckdb: {only_d}"
        )
    return len(s_rows)
