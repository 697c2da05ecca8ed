"""Helpers that compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "posts", "airports", "routes", "link_lines", "point_lines", "players", "teams",
    "allstar_picks", "patients", "temp_readings", "post_arrivals",
)


def data_dir(sf: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``odd``...) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalized(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def _close(x, y, rel: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return x == y or math.isclose(x, y, rel_tol=rel, abs_tol=1e-12) or (math.isnan(x) and math.isnan(y))
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, rel) for a, b in zip(x, y))
    return x == y


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(_norm(v, 4))) for v in row)


def assert_same(spark_df, sql: str, folder: str, digits: int = 9, rel: float = 1e-9) -> None:
    """The Spark rows equal the DuckDB rows as a multiset, floats within ``rel``."""
    names, expected = duck(sql, folder)
    got = spark_df.collect()
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    a, b = normalized(got, digits), normalized(expected, digits)
    if a == b:
        return
    # Summation order can move the last digits; pair rows in a coarse order and
    # compare floats with a relative tolerance.
    left = sorted((tuple(_norm(v, 17) for v in r) for r in got), key=_sort_key)
    right = sorted((tuple(_norm(v, 17) for v in r) for r in expected), key=_sort_key)
    if len(left) == len(right) and all(_close(x, y, rel) for x, y in zip(left, right)):
        return
    missing = list((b - a).items())[:5]
    extra = list((a - b).items())[:5]
    raise AssertionError(f"rows differ: {len(got)} vs {len(expected)}; missing {missing}; extra {extra}")
