"""Join helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def time_range_join(
    events: DataFrame, windows: DataFrame, ts: str, start: str, end: str, *, bucket_seconds: int = 60
) -> DataFrame:
    """Events joined to the windows with ``start < ts <= end`` (start null = open).

    Each window is expanded into the time buckets it touches, so this is an equality
    join whose method Spark picks from the sizes. Buckets tile the time axis: the
    expanded side has about (time span / bucket) + windows rows whatever the event
    volume. Events before every bound share the first bucket, where open windows begin.
    """

    def bucket(c: Column) -> Column:
        return F.floor(F.unix_micros(c) / F.lit(bucket_seconds * 1_000_000)).cast("long")

    def first() -> Column:
        return windows.agg(F.min(bucket(F.least(start, end)))).scalar()

    touched = F.sequence(F.coalesce(bucket(F.col(start)), first()), bucket(F.col(end)))
    expanded = windows.withColumn("_bucket", F.explode(touched))
    keyed = events.withColumn("_bucket", F.greatest(bucket(F.col(ts)), first()))
    inside = (F.col(start).isNull() | (F.col(ts) > F.col(start))) & (F.col(ts) <= F.col(end))
    return keyed.join(expanded, on="_bucket").filter(inside).drop("_bucket")


def null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    """Join condition equal on every column, null equal to null."""
    cond = None
    for c in cols:
        part = left[c].eqNullSafe(right[c])
        cond = part if cond is None else cond & part
    return cond
