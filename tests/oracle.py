"""Compare a Spark result with a DuckDB statement over the same Parquet tables.

Both results are turned into sorted lists of normalised rows: floats rounded
to 6 significant digits, NaN and NULL made equal, timestamps as ISO text,
maps and arrays as sorted JSON text.
"""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import json
import math
import os

import duckdb


def data_root(sf: str) -> str:
    """Folder of one scale's tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return _norm(float(v))
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat(sep=" ") if isinstance(v, dt.datetime) else v.isoformat()
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, dict):
        return json.dumps(sorted((str(k), _norm(x)) for k, x in v.items()), default=str)
    if isinstance(v, (list, tuple)):
        return json.dumps([_norm(x) for x in v], default=str)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def duck_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, (int, float)) or isinstance(y, float) and isinstance(x, int):
        return math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-9)
    return x == y


def _same(a: list[tuple], b: list[tuple]) -> bool:
    return len(a) == len(b) and all(len(r) == len(s) and all(_close(x, y) for x, y in zip(r, s))
                                    for r, s in zip(a, b))


def diff(spark_df, con, sql: str, limit: int = 5) -> str:
    """'' when both give the same rows (as a multiset, floats within a relative
    1e-6), else a short report."""
    a = spark_rows(spark_df)
    b = duck_rows(con, sql)
    if a == b or _same(a, b):
        return ""
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return (f"spark {len(a)} rows, duckdb {len(b)} rows\n only spark: {only_a}\n only duckdb: {only_b}")
