"""Stored aggregate documents: de-duplicate, roll up for the dashboard, reconcile.

The documents are small next to the topic (a few per batch), but every
roll-up is still a grouped aggregate rather than a driver-side loop, and
the grand total behind a share is a one-row aggregate joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profilekit import schema as S
from profilekit.functions import columns as C
from profilekit.operators.aggregates import ratio, top_k
from profilekit.operators.joins import null_safe_on, time_range_join
from profilekit.sources.stores import metric_rows

GROUP = ["collection", "run_id", "batch_id", "nat", "email_domain"]


def dedupe_docs(docs: DataFrame) -> DataFrame:
    """Keep the latest write of each batch's document; legacy documents all stay.

    A batch written again after a failure repeats its documents under new ids.
    Documents match on (collection, run, batch, nat, domain), nulls equal.
    """
    tracked = docs.filter(F.col("run_id").isNotNull() & F.col("batch_id").isNotNull())
    legacy = docs.filter(F.col("run_id").isNull() | F.col("batch_id").isNull())
    w = Window.partitionBy(*GROUP).orderBy(F.col("written_at").desc(), F.col("doc_id").desc())
    latest = tracked.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
    return latest.unionByName(legacy)


def compacted_docs(docs: DataFrame) -> DataFrame:
    """One document per collection, UTC day and label in place of one per batch.

    ``docs`` are de-duplicated, as a batch written twice cannot be told once merged. An
    average without its sum and count has no weight to merge by and stays a document of its own.
    Totals, shares and the overall average over the result are those over ``docs``.
    """
    is_avg = F.col("collection") == S.AVERAGE_AGE
    alone = is_avg & (F.col("age_sum").isNull() | F.col("age_count").isNull())
    label = F.when(F.col("collection") == S.NATIONALITY_COUNTS, F.col("nat")).when(
        F.col("collection") == S.DOMAIN_COUNTS, F.col("email_domain")
    )
    merged = docs.groupBy(
        "collection", C.utc_day("written_at").alias("day"), label.alias("label"), F.when(alone, F.col("doc_id")).alias("doc_id")
    ).agg(
        F.count(F.lit(1)).alias("documents"),
        F.coalesce(F.sum(F.coalesce("user_count", "domain_count")), F.lit(0)).alias("n"),
        F.sum("age_sum").alias("age_sum"),
        F.sum("age_count").alias("age_count"),
        F.max(F.when(alone, F.col("avg_age"))).alias("stored"),
    )
    return merged.select(
        "collection", "day", "label", "doc_id", "documents",
        F.when(~is_avg, F.col("n")).alias("n"),
        F.when(is_avg, F.col("age_sum")).alias("age_sum"),
        F.when(is_avg, F.col("age_count")).alias("age_count"),
        F.when(F.col("doc_id").isNotNull(), F.col("stored")).when(is_avg, ratio("age_sum", "age_count")).alias("avg_age"),
    )


def as_documents(compacted: DataFrame) -> DataFrame:
    """Compacted documents with the columns of stored ones, to be read together with newer batches."""
    of = lambda collection, value: F.when(F.col("collection") == collection, F.col(value))
    return compacted.select(
        F.coalesce("doc_id", F.concat_ws(":", "day", "label")).alias("doc_id"),
        "collection",
        F.col("day").cast("timestamp").alias("written_at"),
        F.lit(None).cast("string").alias("run_id"),
        F.lit(None).cast("long").alias("batch_id"),
        of(S.NATIONALITY_COUNTS, "label").alias("nat"),
        of(S.NATIONALITY_COUNTS, "n").alias("user_count"),
        of(S.DOMAIN_COUNTS, "label").alias("email_domain"),
        of(S.DOMAIN_COUNTS, "n").alias("domain_count"),
        "avg_age", "age_sum", "age_count",
    )


def nationality_totals(docs: DataFrame) -> DataFrame:
    """Bar-chart data: summed user_count per nationality over every stored document."""
    nat = docs.filter(F.col("collection") == S.NATIONALITY_COUNTS)
    return nat.groupBy("nat").agg(
        F.coalesce(F.sum("user_count"), F.lit(0)).cast("long").alias("user_count")
    )


def average_age_overall(docs: DataFrame) -> DataFrame:
    """Headline age: the weighted mean over all stored batches and the first batch's mean."""
    avg = docs.filter(F.col("collection") == S.AVERAGE_AGE)
    weighted = F.col("age_sum").isNotNull() & F.col("age_count").isNotNull()
    out = avg.agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if(weighted).alias("weighted_docs"),
        F.sum(F.when(weighted, F.col("age_sum"))).alias("_sum"),
        F.sum(F.when(weighted, F.col("age_count"))).alias("_count"),
        F.min_by("avg_age", F.struct("written_at", "doc_id")).alias("first_avg"),
    )
    return out.select(
        "documents", "weighted_docs", ratio("_sum", "_count").alias("overall_avg"), "first_avg"
    )


def domain_shares(docs: DataFrame) -> DataFrame:
    """Pie-chart data: summed domain_count per domain and its share of the grand total."""
    dom = docs.filter(F.col("collection") == S.DOMAIN_COUNTS)
    totals = dom.groupBy("email_domain").agg(
        F.coalesce(F.sum("domain_count"), F.lit(0)).cast("long").alias("domain_count")
    )
    grand = totals.agg(F.sum("domain_count").alias("_grand"))
    # One-row side: a broadcast of a single aggregate row is bounded by construction.
    return totals.crossJoin(F.broadcast(grand)).select(
        "email_domain", "domain_count", ratio("domain_count", "_grand").alias("share")
    )


def top_email_domains(docs: DataFrame, k: int = 10) -> DataFrame:
    """The k largest domains by stored count, ranked 1..k (ties by domain, nulls last)."""
    top = top_k(domain_shares(docs), "domain_count", "email_domain", k)
    w = Window.orderBy(F.col("domain_count").desc(), F.col("email_domain").asc_nulls_last())
    # At most k rows reach this window.
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "email_domain", "domain_count", "share"
    )


def dashboard_rollup(docs: DataFrame) -> DataFrame:
    """Stored documents summed per (collection, label): the state behind the dashboard.

    One grouped aggregate that runs the same on a batch of documents or on a
    stream of them, with one row per nationality, per domain and one for
    the average-age collection.
    """
    is_avg = F.col("collection") == S.AVERAGE_AGE
    weighted = is_avg & F.col("age_sum").isNotNull() & F.col("age_count").isNotNull()
    label = (
        F.when(F.col("collection") == S.NATIONALITY_COUNTS, F.col("nat"))
        .when(F.col("collection") == S.DOMAIN_COUNTS, F.col("email_domain"))
    )
    return docs.groupBy("collection", label.alias("label")).agg(
        F.sum(F.coalesce("user_count", "domain_count")).alias("total"),
        F.sum(F.when(weighted, F.col("age_sum"))).alias("age_sum"),
        F.sum(F.when(weighted, F.col("age_count"))).alias("age_count"),
        F.min(F.when(is_avg, F.struct("written_at", "doc_id", "avg_age"))).alias("first"),
    )


def dashboard_from_rollup(rollup: DataFrame) -> DataFrame:
    """Bar, headline and pie rows (chart, label, value) from the per-label roll-up."""
    spark = rollup.sparkSession
    bars = rollup.filter(F.col("collection") == S.NATIONALITY_COUNTS).select(
        F.lit("nationality").alias("chart"),
        "label",
        F.coalesce(F.col("total"), F.lit(0)).cast("double").alias("value"),
    )
    domains = rollup.filter(F.col("collection") == S.DOMAIN_COUNTS).select(
        "label", F.coalesce(F.col("total"), F.lit(0)).alias("total")
    )
    grand = domains.agg(F.sum("total").alias("_grand"))
    # One-row side: the grand total of all domain counts.
    pie = domains.crossJoin(F.broadcast(grand)).select(
        F.lit("domain_share").alias("chart"), "label", ratio("total", "_grand").alias("value")
    )
    avg = rollup.filter(F.col("collection") == S.AVERAGE_AGE).select(
        F.lit(1).alias("_k"), "age_sum", "age_count", F.col("first.avg_age").alias("first_avg")
    )
    # A one-row anchor: the two headline rows exist even when no document does.
    anchor = spark.createDataFrame([(1,)], "_k int")
    headline = (
        anchor.join(avg, "_k", "left")
        .select(
            F.lit("average_age").alias("chart"),
            F.explode(
                F.array(
                    F.struct(F.lit("overall").alias("label"), ratio("age_sum", "age_count").alias("value")),
                    F.struct(F.lit("first_batch").alias("label"), F.col("first_avg").alias("value")),
                )
            ).alias("p"),
        )
        .select("chart", "p.label", "p.value")
    )
    return bars.unionByName(pie).unionByName(headline)


def dashboard_datasets(docs: DataFrame) -> DataFrame:
    """Bar, headline and pie data of one dashboard refresh, as (chart, label, value)."""
    return dashboard_from_rollup(dashboard_rollup(docs))


def batch_key() -> Column:
    """Stored batch of a document: run and batch id, or its write minute (UTC epoch) if legacy."""
    minute = F.floor(F.unix_seconds("written_at") / F.lit(60)).cast("string")
    legacy = F.concat(F.lit("legacy:"), minute)
    tracked = F.concat(F.col("run_id"), F.lit(":"), F.col("batch_id").cast("string"))
    return F.coalesce(tracked, legacy)


def stored_batches(docs: DataFrame) -> DataFrame:
    """Distinct stored batches with the span of message time each one covers.

    A batch covers kept messages after the previous batch's first write, up
    to its own first write; the earliest batch has no lower bound.
    """
    firsts = docs.groupBy(batch_key().alias("batch")).agg(F.min("written_at").alias("covers_to"))
    # A window over stored batches (a few per day of stream), not over messages.
    w = Window.orderBy("covers_to", "batch")
    return firsts.select("batch", F.lag("covers_to").over(w).alias("covers_from"), "covers_to")


def reconcile_docs(docs: DataFrame, flat: DataFrame) -> DataFrame:
    """Compare each stored batch's documents with the aggregates its messages imply.

    One row per (batch, collection, label): stored and expected counts
    (messages per label; ages counted for average_age), mean ages, and a status
    of missing (expected only), extra (stored only), differs or same. The sum of
    ages is compared too. Legacy documents hold a mean age without its count and
    sum, so only the mean is compared. Only the latest write of a re-written
    batch counts.
    """
    latest = dedupe_docs(docs)
    stored = latest.select(
        batch_key().alias("batch"),
        "collection",
        F.when(F.col("collection") == S.NATIONALITY_COUNTS, F.col("nat"))
        .when(F.col("collection") == S.DOMAIN_COUNTS, F.col("email_domain"))
        .alias("label"),
        F.coalesce("user_count", "domain_count", "age_count").alias("stored_n"),
        "age_sum",
        F.col("avg_age").alias("stored_avg"),
        F.lit(True).alias("_in_stored"),
    )
    windowed = time_range_join(flat, stored_batches(latest), "msg_ts", "covers_from", "covers_to")
    expected = metric_rows(windowed, ["batch"]).select(
        "batch",
        "collection",
        "label",
        F.when(F.col("collection") == S.AVERAGE_AGE, F.col("age_count"))
        .otherwise(F.col("n"))
        .alias("expected_n"),
        "age_sum",
        F.col("avg_age").alias("expected_avg"),
        F.lit(True).alias("_in_expected"),
    )
    keys = ["batch", "collection", "label"]
    joined = expected.alias("e").join(
        stored.alias("s"), null_safe_on(expected, stored, keys), "full_outer"
    )
    in_e, in_s = F.col("e._in_expected").isNotNull(), F.col("s._in_stored").isNotNull()
    untold = (F.col("s.collection") == S.AVERAGE_AGE) & F.col("s.stored_n").isNull() & F.col("s.age_sum").isNull()
    figures = F.col("e.expected_n").eqNullSafe(F.col("s.stored_n")) & F.col("e.age_sum").eqNullSafe(F.col("s.age_sum"))
    means = F.round("e.expected_avg", 9).eqNullSafe(F.round("s.stored_avg", 9))
    status = (
        F.when(~in_s, F.lit("missing"))
        .when(~in_e, F.lit("extra"))
        .when(~((untold | figures) & means), F.lit("differs"))
        .otherwise(F.lit("same"))
    )
    return joined.select(
        *[F.coalesce(F.col(f"e.{k}"), F.col(f"s.{k}")).alias(k) for k in keys],
        F.col("s.stored_n").alias("stored_n"),
        F.col("e.expected_n").alias("expected_n"),
        F.col("s.stored_avg").alias("stored_avg"),
        F.col("e.expected_avg").alias("expected_avg"),
        status.alias("status"),
    )
