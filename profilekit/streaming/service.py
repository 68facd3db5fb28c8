"""The continuous profile job: topic to keyed table and aggregate collections, with dashboard figures.

Started with ``python -m profilekit serve settings.json``. The settings hold

* ``work``: folder for checkpoint, figures and, unless set otherwise, both stores;
* ``source``: ``{"folder": path}`` for a landed topic, or ``{"kafka": servers, "topic": name}``. With
  ``"max_bytes"`` for a folder or ``"max_messages"`` for Kafka, a large backlog is taken in several micro-batches;
* ``erasure_requests``: optional, a table of requests. What their emails send is not stored;
* ``suppressed_emails``: optional, a folder with the ``suppression`` list that an erasure wrote, which holds
  a person's other emails as well. Both are read again for every micro-batch;
* ``table``: optional, ``{"keyspace": ..., "table": ...}`` to keep profiles in Cassandra;
* ``collections``: optional, ``{"uri": ..., "database": ...}`` to keep the aggregates in MongoDB;
* ``refresh_seconds``: between micro-batches and dashboard refreshes, 60 by default.

The job runs until it is stopped. Started again with the same ``work`` folder it goes
on where it was: a batch that was under way is written again in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilekit import schema as S
from profilekit.operators.aggregates import ratio
from profilekit.sources.connectors import CassandraTable, MongoLogs
from profilekit.sources.tables import read_erasure_requests
from profilekit.sources.topic import TOPIC, read_kafka_stream, read_messages_stream
from profilekit.streaming import pipeline as SP

FIGURES_SCHEMA = "chart string, label string, value double, refreshed_at timestamp"


def open_source(spark: SparkSession, source: dict) -> DataFrame:
    if "kafka" in source:
        limit = {"maxOffsetsPerTrigger": str(source["max_messages"])} if "max_messages" in source else {}
        return read_kafka_stream(spark, source["kafka"], source.get("topic", TOPIC), **limit)
    return read_messages_stream(spark, source["folder"], max_bytes_per_trigger=source.get("max_bytes"))


def open_sinks(spark: SparkSession, settings: dict) -> SP.ProfileSinks:
    table, collections, work = settings.get("table"), settings.get("collections"), settings["work"]
    return SP.ProfileSinks(
        spark,
        None if table else f"{work}/table",
        None if collections else f"{work}/collections",
        table=CassandraTable(spark, **table) if table else None,
        logs=MongoLogs(spark, **collections) if collections else None,
    )


def figures(log: DataFrame) -> DataFrame:
    """``chart, label, value``: messages per nationality, share per email domain, mean age."""
    totals = log.groupBy("collection", "label").agg(
        F.sum("n").alias("n"), F.sum("age_sum").alias("age_sum"), F.sum("age_count").alias("age_count")
    )
    overall = log.filter(F.col("collection") == S.AVERAGE_AGE).agg(
        F.sum("n").alias("everyone"), F.sum("age_sum").alias("age_sum"), F.sum("age_count").alias("age_count")
    )
    by_nationality = totals.filter(F.col("collection") == S.NATIONALITY_COUNTS).select(
        F.lit("nationality").alias("chart"), "label", F.col("n").cast("double").alias("value")
    )
    # One-row side: the overall sums.
    by_domain = totals.filter(F.col("collection") == S.DOMAIN_COUNTS).select("label", "n").crossJoin(
        F.broadcast(overall.select("everyone"))
    ).select(F.lit("domain_share"), "label", F.col("n") / F.col("everyone"))
    age = overall.select(F.lit("average_age"), F.lit("overall"), ratio("age_sum", "age_count"))
    return by_nationality.union(by_domain).union(age)


def refresh(sinks: SP.ProfileSinks, work: str) -> None:
    """Add the present figures to those of earlier refreshes."""
    present = figures(sinks.logs.scan()).withColumn("refreshed_at", F.current_timestamp())
    present.write.mode("append").parquet(f"{work}/figures")


def latest_figures(spark: SparkSession, settings: dict) -> DataFrame:
    """The figures of the last refresh."""
    kept = spark.read.schema(FIGURES_SCHEMA).parquet(f"{settings['work']}/figures")
    newest = kept.agg(F.max("refreshed_at").alias("refreshed_at"))
    return kept.join(F.broadcast(newest), "refreshed_at").select("chart", "label", "value")


def serve(spark: SparkSession, settings: dict, *, until_consumed: bool = False) -> None:
    """Run the job until it is stopped or, with ``until_consumed``, to the present end of the topic."""
    seconds, work = settings.get("refresh_seconds", 60), settings["work"]
    sinks = open_sinks(spark, settings)
    requests, suppressed = settings.get("erasure_requests"), settings.get("suppressed_emails")
    query = SP.start_profile_job(
        open_source(spark, settings["source"]),
        sinks,
        f"{work}/checkpoint",
        trigger=None if until_consumed else {"processingTime": f"{seconds} seconds"},
        partitions=settings.get("state_partitions", spark.sparkContext.defaultParallelism),
        requests=requests and (lambda: read_erasure_requests(spark, requests)),
        suppressed=suppressed and (lambda: spark.read.schema("email string").parquet(suppressed)),
        deduplicate="kafka" not in settings["source"],
    )
    try:
        while not query.awaitTermination(seconds):
            refresh(sinks, work)
        refresh(sinks, work)
    finally:
        query.stop()
