"""Compare a Spark result with DuckDB rows as multisets, tolerant of float rounding."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from pyspark.sql import DataFrame


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def spark_rows(df: DataFrame) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql: str) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


def assert_same(df: DataFrame, con, sql: str, *, columns: list[str] | None = None) -> None:
    """The Spark result equals the SQL result row for row (as multisets)."""
    if columns is not None:
        assert df.columns == columns, (df.columns, columns)
    got, want = spark_rows(df), duck_rows(con, sql)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows only in SQL, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows only in Spark, e.g. {list(extra)[:3]}"
    )
