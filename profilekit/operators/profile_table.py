"""The profile table keyed by email: upsert, merge, point-in-time view, history, reconcile.

The latest kept message of an email wins whole, nulls included. Its order
is (msg_offset, msg_partition), highest first. ``row_number() == 1`` over
that order plans with a partial ``WindowGroupLimit`` before the shuffle, so
an email with millions of messages sends one row per map task, not all of
them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profilekit import schema as S
from profilekit.session import shared_dir

TABLE_COLUMNS = [*S.FLAT_COLUMNS, "msg_partition", "msg_offset"]
ORDER = ("msg_offset", "msg_partition")


def latest_per_key(
    rows: DataFrame, key: Sequence[str] = ("email",), order: Sequence[str] = ORDER
) -> DataFrame:
    """The row with the highest ``order`` per key (ties between identical copies are harmless)."""
    w = Window.partitionBy(*key).orderBy(*[F.col(c).desc() for c in order])
    return rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def upsert_table(flat: DataFrame) -> DataFrame:
    """One row per exact email: the flat columns of its latest kept message."""
    return latest_per_key(flat.select(*TABLE_COLUMNS))


def table_as_of(flat: DataFrame, as_of: str | Column) -> DataFrame:
    """The table as it stood at ``as_of``: only messages with msg_ts before it count.

    A text ``as_of`` should carry its zone (``2026-03-15T00:00:00Z``); without
    one it is read in the session time zone.
    """
    cutoff = F.lit(as_of).cast("timestamp") if isinstance(as_of, str) else as_of
    return upsert_table(flat.filter(F.col("msg_ts") < cutoff))


def merge_into_stored(latest: DataFrame, stored: DataFrame) -> DataFrame:
    """The stored table after the upsert: message rows replace stored rows whole.

    A full outer join on email; both sides hold one row per email, so no key
    is hot.
    """
    m = latest.select(*S.FLAT_COLUMNS).withColumn("_m", F.lit(True))
    s = stored.select(*S.FLAT_COLUMNS).withColumn("_s", F.lit(True))
    cols = [c for c in S.FLAT_COLUMNS if c != "email"]
    joined = m.alias("m").join(s.alias("s"), on="email", how="full_outer")
    from_msg = F.col("m._m").isNotNull()
    out = [
        F.when(from_msg, F.col(f"m.{c}")).otherwise(F.col(f"s.{c}")).alias(c) for c in cols
    ]
    source = F.when(from_msg, F.lit("message")).otherwise(F.lit("stored")).alias("source")
    return joined.select(*out, "email", source).select(*S.FLAT_COLUMNS, "source")


def differing_columns(left: str, right: str, columns: Sequence[str]) -> Column:
    """Names of ``columns`` whose values differ between two aliases (null equals null)."""
    return F.array_compact(
        F.array(
            *[
                F.when(~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")), F.lit(c))
                for c in columns
            ]
        )
    )


def reconcile_tables(
    expected: DataFrame,
    stored: DataFrame,
    key: str = "email",
    columns: Sequence[str] = S.PROFILE_VALUE_COLUMNS,
) -> DataFrame:
    """Keys with a status: missing (expected only), extra (stored only), differs or same."""
    e = expected.select(key, *columns).withColumn("_e", F.lit(True))
    s = stored.select(key, *columns).withColumn("_s", F.lit(True))
    joined = e.alias("e").join(s.alias("s"), on=key, how="full_outer")
    diff = differing_columns("e", "s", columns)
    in_e, in_s = F.col("e._e").isNotNull(), F.col("s._s").isNotNull()
    status = (
        F.when(~in_s, F.lit("missing"))
        .when(~in_e, F.lit("extra"))
        .when(F.size(diff) > 0, F.lit("differs"))
        .otherwise(F.lit("same"))
    )
    empty = F.array().cast("array<string>")
    return joined.select(
        key,
        status.alias("status"),
        F.when(in_e & in_s, diff).otherwise(empty).alias("diff_columns"),
    )


def key_segments(rows: DataFrame, key: str, order: Sequence[str], segments: int) -> DataFrame:
    """Adds ``seg``: rows range-partitioned on (key, order) into ``segments`` parts.

    Segments hold about equal numbers of rows, so a key with many rows spans
    several consecutive segments. Materialise the result (checkpoint or
    write) before using ``seg`` twice: the ranges come from a sample.
    """
    return rows.repartitionByRange(segments, key, *order).withColumn("seg", F.spark_partition_id())


def profile_versions(flat: DataFrame, segments: int | None = None) -> DataFrame:
    """Change history per email: a new version whenever the profile values change.

    Messages of one email are ordered by (msg_offset, msg_partition). A
    message opens a version when it is the email's first or any of the 11
    non-email columns differs from the previous message (null equals null).

    No step holds all messages of one email in one task, so an email with a
    large share of the topic is split like any other:

    1. rows are range-partitioned on (email, offset) into ``segments``; an
       email with many messages spans several segments. The segmentation is
       checkpointed so every later step sees the same one;
    2. inside each (email, segment) a message is compared with its
       predecessor; the first message of a segment is compared, instead,
       with the last message of the email's previous segment, taken from a
       summary with one row per (email, segment);
    3. the version number is the count of version starts in earlier
       segments plus the running count inside the segment;
    4. versions are aggregated by (email, version) with a partial step, and
       each version finds its successor by a join on (email, version + 1).
    """
    spark = flat.sparkSession
    shared_dir(spark)
    values = S.PROFILE_VALUE_COLUMNS
    order = ["msg_offset", "msg_partition"]
    n = segments or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = flat.select("email", *order, "msg_ts", F.struct(*values).alias("v"))
    segmented = key_segments(rows, "email", order, n).checkpoint()
    w = Window.partitionBy("email", "seg").orderBy(*order)
    prev = F.lag("v").over(w)
    # The first row of a segment is settled below, against the previous segment.
    changed = F.when(prev.isNull(), 0).otherwise((~F.col("v").eqNullSafe(prev)).cast("int"))
    local = segmented.withColumn("_changed", changed).withColumn(
        "_inner", F.sum("_changed").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    key = F.struct(*order)
    bounds = local.groupBy("email", "seg").agg(
        F.min_by("v", key).alias("_first_v"),
        F.max_by("v", key).alias("_last_v"),
        F.sum("_changed").alias("_inner_starts"),
    )
    # One row per (email, segment): an email spans at most ``segments`` rows here.
    wb = Window.partitionBy("email").orderBy("seg")
    prev_last = F.lag("_last_v").over(wb)
    first_opens = F.when(prev_last.isNull(), 1).otherwise(
        (~F.col("_first_v").eqNullSafe(prev_last)).cast("int")
    )
    bounds = bounds.withColumn("_first_opens", first_opens).withColumn(
        "_starts", F.col("_first_opens") + F.col("_inner_starts")
    )
    bounds = bounds.withColumn(
        "_base",
        F.coalesce(F.sum("_starts").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("email", "seg", "_first_opens", "_base")
    numbered = local.join(bounds, ["email", "seg"]).withColumn(
        "version", (F.col("_base") + F.col("_first_opens") + F.col("_inner")).cast("int")
    )
    versions = numbered.groupBy("email", "version").agg(
        F.min_by(F.struct("msg_offset", "msg_ts", "v"), key).alias("f"),
        F.count(F.lit(1)).alias("messages"),
    )
    successors = versions.select(
        "email",
        (F.col("version") - 1).alias("version"),
        F.col("f.msg_offset").alias("next_offset"),
    )
    return versions.join(successors, ["email", "version"], "left").select(
        "email",
        "version",
        F.col("f.msg_offset").alias("first_offset"),
        F.col("f.msg_ts").alias("first_ts"),
        "next_offset",
        "messages",
        *[F.col(f"f.v.{c}").alias(c) for c in values],
    )


def field_changes(versions: DataFrame) -> DataFrame:
    """Per profile column: version transitions that changed it, and emails with any.

    Each version is joined to its successor on (email, version + 1), so no
    step gathers one email's history in one task.
    """
    values = S.PROFILE_VALUE_COLUMNS
    cur = versions.select("email", "version", *values)
    nxt = versions.select(
        "email", (F.col("version") - 1).alias("version"), *[F.col(c).alias(f"_next_{c}") for c in values]
    )
    pairs = cur.join(nxt, ["email", "version"])
    changed = F.array_compact(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_next_{c}")), F.lit(c)) for c in values])
    )
    per_change = pairs.select("email", F.explode(changed).alias("column_name"))
    counts = per_change.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("changes"), F.count_distinct("email").alias("emails")
    )
    names = versions.sparkSession.createDataFrame([(c,) for c in values], "column_name string")
    return names.join(counts, "column_name", "left").select(
        "column_name",
        F.coalesce("changes", F.lit(0)).cast("long").alias("changes"),
        F.coalesce("emails", F.lit(0)).cast("long").alias("emails"),
    )
