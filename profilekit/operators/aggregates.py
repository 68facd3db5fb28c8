"""Message aggregates: mean age, nationality and domain counts, and their variants.

Each takes flat profile rows (one per distinct kept message) and optional
grouping columns, so one function serves a whole table, a micro-batch, or a
replay grouped by ``batch_day``. Counts are plain hash aggregates with a
map-side partial step, so a hot nationality or domain never lands whole in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profilekit.functions import columns as C


def ratio(total: Column | str, count: Column | str) -> Column:
    """``total / count`` as a double, null when count is 0 or null."""
    t = F.col(total) if isinstance(total, str) else total
    c = F.col(count) if isinstance(count, str) else count
    return F.try_divide(t.cast("double"), c.cast("double"))


def age_summary(flat: DataFrame, by: Sequence[str] = (), *, with_messages: bool = False) -> DataFrame:
    """Mean age with the sum and count that let partial results merge.

    Null ages are skipped. Ungrouped input always gives one row.
    """
    aggs = []
    if with_messages:
        aggs.append(F.count(F.lit(1)).alias("messages"))
    aggs += [
        F.coalesce(F.sum("age"), F.lit(0)).cast("long").alias("age_sum"),
        F.count("age").alias("age_count"),
    ]
    out = flat.groupBy(*by).agg(*aggs) if by else flat.agg(*aggs)
    return out.withColumn("avg_age", ratio("age_sum", "age_count"))


def average_age(flat: DataFrame) -> DataFrame:
    """One row: avg_age, age_sum, age_count."""
    return age_summary(flat).select("avg_age", "age_sum", "age_count")


def count_by(flat: DataFrame, keys: Sequence[Column | str], name: str) -> DataFrame:
    """Rows per key combination, as ``name``."""
    return flat.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def nationality_counts(flat: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Messages per nationality code (exact text)."""
    return count_by(flat, [*by, "nat"], "user_count")


def domain_counts(flat: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Messages per email domain (text after the last '@', case kept)."""
    with_domain = flat.withColumn("email_domain", C.email_domain("email"))
    return count_by(with_domain, [*by, "email_domain"], "domain_count")


def with_batch_day(flat: DataFrame) -> DataFrame:
    """Adds ``batch_day``, the UTC date of ``msg_ts``: one replay batch per day."""
    return flat.withColumn("batch_day", C.utc_day("msg_ts"))


def average_age_by_day(flat: DataFrame) -> DataFrame:
    out = age_summary(with_batch_day(flat), ["batch_day"], with_messages=True)
    return out.select("batch_day", "messages", "age_sum", "age_count", "avg_age")


def nationality_counts_by_day(flat: DataFrame) -> DataFrame:
    return nationality_counts(with_batch_day(flat), ["batch_day"])


def domain_counts_by_day(flat: DataFrame) -> DataFrame:
    return domain_counts(with_batch_day(flat), ["batch_day"])


def nationality_average_age(flat: DataFrame) -> DataFrame:
    out = age_summary(flat, ["nat"], with_messages=True)
    return out.select("nat", "messages", "age_sum", "age_count", "avg_age")


def nationality_domain_counts(flat: DataFrame) -> DataFrame:
    with_domain = flat.withColumn("email_domain", C.email_domain("email"))
    return count_by(with_domain, ["nat", "email_domain"], "n")


def distinct_emails_by(rows: DataFrame, key: str, name: str = "profiles") -> DataFrame:
    """Exact number of distinct emails per key.

    De-duplicates (key, email) pairs first, with a map-side partial step, so
    one email sending a large share of all messages shrinks to one row per
    task before the shuffle.
    """
    pairs = rows.select(key, "email").distinct()
    return pairs.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def approx_distinct_emails_by(
    rows: DataFrame, key: str, name: str = "profiles_estimate", rsd: float = 0.01
) -> DataFrame:
    """Approximate distinct emails per key with a HyperLogLog++ sketch.

    The sketch is fixed-size per key, so neither state nor shuffle grows with
    the number of emails; repeats of a message do not change it.
    """
    est = F.approx_count_distinct("email", rsd=rsd)
    return rows.groupBy(key).agg(F.greatest(est, F.lit(1)).cast("long").alias(name))


def top_k(counts: DataFrame, value: str, label: str, k: int) -> DataFrame:
    """The ``k`` rows with the largest ``value``, ties by ``label`` ascending.

    ``orderBy().limit()`` plans as a per-partition top-k merged once, so no
    task sees more than ``k`` rows per input partition.
    """
    return counts.orderBy(F.col(value).desc(), F.col(label).asc_nulls_last()).limit(k)


def age_quantiles(
    flat: DataFrame, by: str = "nat", accuracy: int = 10_000
) -> DataFrame:
    """Quartiles and 90th percentile of stated age per key (values in the data).

    ``percentile_approx`` keeps a bounded summary per key; rank error is
    about 1/accuracy.
    """
    q = F.percentile_approx("age", [0.25, 0.5, 0.75, 0.9], accuracy)
    out = (
        flat.filter(F.col("age").isNotNull())
        .groupBy(by)
        .agg(F.count("age").alias("ages"), q.alias("q"))
    )
    return out.select(
        by,
        "ages",
        *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(["p25", "p50", "p75", "p90"])],
    )


def domain_case_variants(flat: DataFrame) -> DataFrame:
    """Email domains seen under more than one spelling of case, with messages per spelling.

    Counts per exact domain first (a partial aggregate), then compares the
    spellings of each lower-cased domain on those few rows.
    """
    counts = domain_counts(flat)
    keyed = counts.withColumn("domain_key", F.lower("email_domain"))
    spellings = keyed.groupBy("domain_key").agg(F.count(F.lit(1)).alias("_spellings"))
    return (
        keyed.join(spellings.filter(F.col("_spellings") > 1), "domain_key")
        .select("domain_key", "email_domain", F.col("domain_count").alias("messages"))
    )


# Offsets of one partition that are put in order together.
LATENESS_SPAN = 100_000


def lateness_by_day(arrivals: DataFrame, *, span: int = LATENESS_SPAN) -> DataFrame:
    """Per UTC day: messages, how many came late by how much, and the greatest lateness.

    A message is late by the time between the newest message so far in its partition
    and itself. Partitions are cut into spans of offsets, whose newest times are
    carried forward first, so no task holds a whole partition.
    """
    rows = arrivals.distinct().withColumn("span", F.floor(F.col("msg_offset") / span))
    partition = ["topic", "msg_partition"]
    earlier = Window.partitionBy(*partition).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = rows.groupBy(*partition, "span").agg(F.max("msg_ts").alias("newest")).select(
        *partition, "span", F.max("newest").over(earlier).alias("before")
    )
    so_far = Window.partitionBy(*partition, "span").orderBy("msg_offset").rowsBetween(Window.unboundedPreceding, 0)
    late = rows.withColumn("newest", F.max("msg_ts").over(so_far)).join(spans, [*partition, "span"]).select(
        C.utc_day("msg_ts").alias("day"),
        (F.unix_micros(F.greatest("newest", "before")) - F.unix_micros("msg_ts")).alias("late"),
    )
    hour = 3_600_000_000
    limits = {"late_1h": hour, "late_1d": 24 * hour, "late_7d": 7 * 24 * hour, "late_30d": 30 * 24 * hour}
    return late.groupBy("day").agg(
        F.count(F.lit(1)).alias("messages"),
        *[F.count_if(F.col("late") > limit).alias(name) for name, limit in limits.items()],
        F.max("late").alias("max_lateness_us"),
    )
