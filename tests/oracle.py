"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_rows(sql: str, data_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(value, digits):
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    return value


def same_rows(spark_rows, duck_rows, digits: int = 6) -> bool:
    left = Counter(tuple(_norm(v, digits) for v in r) for r in spark_rows)
    right = Counter(tuple(_norm(v, digits) for v in r) for r in duck_rows)
    return left == right


def assert_same(df, sql: str, data_dir: str, digits: int = 6):
    got = [tuple(r) for r in df.collect()]
    want = duckdb_rows(sql, data_dir)
    if not same_rows(got, want, digits):
        extra = Counter(map(tuple, got)) - Counter(map(tuple, want))
        missing = Counter(map(tuple, want)) - Counter(map(tuple, got))
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; extra {list(extra)[:5]}; missing {list(missing)[:5]}"
        )
