"""Named stream and topic jobs: each runs to the end of the landed topic and
returns its sink read back.

Stream jobs use an ``availableNow`` trigger here (process everything, then
stop); in service they run with ``trigger={"processingTime": "60 seconds"}``
and the same checkpoint, so a restart continues from the recorded position.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from profilekit import schema as S
from profilekit.operators import parse as P
from profilekit.operators.aggregates import lateness_by_day
from profilekit.plans.messages import PARSED_MESSAGES_SQL, REJECTED_MESSAGES_SQL
from profilekit.plans.privacy import ERASABLE_EMAILS_CTE, normalized_email_sql
from profilekit.plans.tables import METRIC_LOG_APPEND_SQL, PROFILE_UPSERT_SQL
from profilekit.session import run_dir
from profilekit.sources import topic as TP
from profilekit.sources.stores import KeyedTable, MetricLog
from profilekit.sources.tables import Tables
from profilekit.streaming import pipeline as SP
from profilekit.streaming import service

# Target partitions of a re-keyed or published topic.
TOPIC_PARTITIONS = 12
# Partitions of the topic that messages move to when one outgrows its own.
MIGRATED_PARTITIONS = 24


def _state_partitions(spark: SparkSession) -> int:
    """State partitions of a new stream: one per core of the cluster."""
    return spark.sparkContext.defaultParallelism


def topic_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landed topic from its earliest position into a copy, one row per position."""
    out = run_dir(spark, "topic_scan")
    q = SP.start_topic_copy(
        Tables(spark, folder).messages_stream(), f"{out}/copy", f"{out}/checkpoint",
        partitions=_state_partitions(spark),
    )
    SP.run(q)
    return SP.read_topic_copy(spark, f"{out}/copy")


def stream_late_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, how many messages reached the stream late and by how much."""
    out = run_dir(spark, "stream_late_messages")
    SP.run(SP.start_arrival_log(Tables(spark, folder).messages_stream(), f"{out}/arrivals", f"{out}/checkpoint"))
    columns = [f for f in S.MESSAGE_SCHEMA.fields if f.name in (*S.POSITION, "msg_ts")]
    return lateness_by_day(spark.read.schema(T.StructType(columns)).parquet(f"{out}/arrivals"))


def profile_service(spark: SparkSession, folder: str) -> DataFrame:
    """The continuous job over the landed topic, ended once it has consumed all of it: its dashboard figures."""
    settings = {"source": {"folder": Tables(spark, folder).path("profile_messages")}, "work": run_dir(spark, "profile_service")}
    service.serve(spark, settings, until_consumed=True)
    return service.latest_figures(spark, settings)


def topic_consumer_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition: messages, rows, offset range and unreadable payloads; no payload text."""
    messages = Tables(spark, folder).messages()
    parsed = P.parse_payloads(
        messages, (), carry=("msg_partition", "msg_offset"), keep_required=False
    )
    per_position = parsed.groupBy("msg_partition", "msg_offset").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(F.col(P.DOC).isNull().cast("int")).alias("unreadable"),
    )
    return per_position.groupBy("msg_partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("rows").alias("rows"),
        F.min("msg_offset").alias("min_offset"),
        F.max("msg_offset").alias("max_offset"),
        F.sum("unreadable").cast("long").alias("unreadable"),
    )


def profile_topic_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish stored profiles as keyed JSON messages to a landed topic folder."""
    out = run_dir(spark, "profile_topic_publish")
    messages = TP.profile_messages_from_table(Tables(spark, folder).stored_profiles())
    TP.write_landed(messages, out, partitions=TOPIC_PARTITIONS)
    return TP.read_landed(spark, out, messages.schema).select("key", "value", "topic")


def topic_rekey(spark: SparkSession, folder: str) -> DataFrame:
    """Republish the topic keyed by payload email; one partition per key, offset order kept."""
    out = run_dir(spark, "topic_rekey")
    rekeyed = TP.rekeyed_messages(Tables(spark, folder).messages()).withColumnRenamed("new_key", "key")
    TP.write_landed(rekeyed, out, partitions=TOPIC_PARTITIONS, order=["src_offset", "src_partition"])
    return TP.read_landed(spark, out, rekeyed.schema).select(
        "src_partition", "src_offset", F.col("key").alias("new_key"), "value"
    )


def topic_migration(spark: SparkSession, folder: str, partitions: int = MIGRATED_PARTITIONS) -> DataFrame:
    """Move the topic to one with more partitions, keyed by email, that every job can replay.

    Fails if a message was lost or doubled on the way.
    """
    out = f"{run_dir(spark, 'topic_migration')}/profile_messages.parquet"
    messages = Tables(spark, folder).messages()
    moved = TP.rekeyed_messages(messages).withColumnRenamed("new_key", "key")
    TP.write_landed(moved, out, partitions=partitions, order=["src_offset", "src_partition"])
    written = TP.read_landed(spark, out, moved.schema)
    TP.check_complete(messages.select(F.col("msg_partition").alias("src_partition"), F.col("msg_offset").alias("src_offset")), written)
    return written.select("src_partition", "src_offset", "topic", "msg_partition", "msg_offset", "msg_ts", "key", "value")


def _profile_job(spark: SparkSession, folder: str, job: str, *, table: bool, logs: bool,
                 requests: Callable[[], DataFrame] | None = None) -> tuple[KeyedTable | None, MetricLog | None]:
    out = run_dir(spark, job)
    sinks = SP.ProfileSinks(
        spark, f"{out}/table" if table else None, f"{out}/logs" if logs else None
    )
    q = SP.start_profile_job(
        Tables(spark, folder).messages_stream(), sinks, f"{out}/checkpoint", requests=requests,
        partitions=_state_partitions(spark),
    )
    SP.run(q)
    return sinks.table, sinks.logs


def profile_stream_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """The table branch: stream, validate, flatten, upsert per micro-batch."""
    table, _ = _profile_job(spark, folder, "profile_stream_to_table", table=True, logs=False)
    return table.read()


def profile_stream_batch_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The aggregate branch: per-day mean age, nationality and domain counts in three logs."""
    _, logs = _profile_job(spark, folder, "profile_stream_batch_metrics", table=False, logs=True)
    return logs.read()


def profile_stream_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """One stream read feeding the keyed table and the three logs; returns the table."""
    table, _ = _profile_job(spark, folder, "profile_stream_fanout", table=True, logs=True)
    return table.read()


class StoppedBetweenSinks(RuntimeError):
    """Raised on purpose to stop a job after its first sink."""


def profile_stream_resume(spark: SparkSession, folder: str) -> DataFrame:
    """A recovery drill: stop the job after the table of its first batch was written and
    its logs were not, restart it from its checkpoint, and return the logs."""
    logs, _ = _stop_and_resume(spark, folder)
    return logs


def _stop_and_resume(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The logs and the table after the drill; fails if there was a batch but no stop."""
    out = run_dir(spark, "profile_stream_resume")
    sinks = SP.ProfileSinks(spark, f"{out}/table", f"{out}/logs")
    stopped = []

    def stop(batch_id: int, sink: str) -> None:
        stopped.append(batch_id)
        raise StoppedBetweenSinks(f"stopped after the {sink} sink of batch {batch_id}")

    for between in (stop, None):
        q = SP.start_profile_job(
            Tables(spark, folder).messages_stream(), sinks, f"{out}/checkpoint", between=between,
            partitions=_state_partitions(spark),
        )
        try:
            SP.run(q)
        except Exception as err:  # the query reports the stop as its own failure
            if between is None or "StoppedBetweenSinks" not in str(err):
                raise
    if not stopped and not sinks.table.changes().isEmpty():
        raise RuntimeError("the job was not stopped between its sinks")
    return sinks.logs.read(), sinks.table.read()


def suppressed_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ingest into the keyed table that drops erased subjects before storing."""
    table, _ = _profile_job(
        spark, folder, "suppressed_stream_ingest", table=True, logs=False, requests=Tables(spark, folder).erasure_requests
    )
    return table.read()


def stream_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running nationality and domain counts and overall mean age, from the stream."""
    out = run_dir(spark, "stream_running_totals")
    q = SP.start_running_totals(
        Tables(spark, folder).messages_stream(), f"{out}/totals", f"{out}/checkpoint",
        partitions=_state_partitions(spark),
    )
    SP.run(q)
    totals = SP.RunningTable(spark, f"{out}/totals", ["metric", "label"], SP.RUNNING_TOTALS_SCHEMA).read()
    # The headline row exists from the start, at zero, before any message arrives.
    start = spark.createDataFrame([("average_age", None, 0, 0, 0)], SP.RUNNING_TOTALS_SCHEMA)
    totals = totals.unionByName(start.join(totals, ["metric"], "left_anti"))
    is_age = F.col("metric") == "average_age"
    return totals.select(
        "metric",
        "label",
        "n",
        F.when(is_age, F.coalesce(F.col("age_sum"), F.lit(0))).alias("age_sum"),
        F.when(is_age, F.col("age_count")).alias("age_count"),
        F.when(is_age, F.try_divide(F.col("age_sum").cast("double"), F.col("age_count"))).alias("avg_age"),
    )


def stream_distinct_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Running exact count of distinct emails per nationality."""
    out = run_dir(spark, "stream_distinct_profiles")
    q = SP.start_distinct_profiles(
        Tables(spark, folder).messages_stream(), f"{out}/counts", f"{out}/checkpoint",
        partitions=_state_partitions(spark),
    )
    SP.run(q)
    return SP.RunningTable(spark, f"{out}/counts", ["nat"], SP.DISTINCT_PROFILES_SCHEMA).read()


def approx_stream_distinct_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Running approximate distinct emails per nationality with a fixed-size sketch."""
    out = run_dir(spark, "approx_stream_distinct_profiles")
    q = SP.start_approx_distinct_profiles(
        Tables(spark, folder).messages_stream(), f"{out}/counts", f"{out}/checkpoint",
        partitions=_state_partitions(spark),
    )
    SP.run(q)
    return SP.RunningTable(spark, f"{out}/counts", ["nat"], SP.APPROX_PROFILES_SCHEMA).read()


def stream_rejected_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Stream quarantine: each rejected message with its reason, once per position."""
    out = run_dir(spark, "stream_rejected_messages")
    q = SP.start_quarantine(
        Tables(spark, folder).messages_stream(), f"{out}/quarantine", f"{out}/table", f"{out}/checkpoint",
        partitions=_state_partitions(spark),
    )
    SP.run(q)
    return SP.read_quarantine(spark, f"{out}/quarantine").select(
        "msg_partition", "msg_offset", "msg_ts", "reason", "missing_fields"
    )


# Reference SQL (DuckDB) over the input tables registered as views by name.

TOPIC_SCAN_SQL = """
SELECT DISTINCT key, value, topic, msg_partition, msg_offset, msg_ts FROM profile_messages
"""

TOPIC_CONSUMER_AUDIT_SQL = PARSED_MESSAGES_SQL + """
, raw_rows AS (SELECT msg_partition, count(*) AS n FROM profile_messages GROUP BY msg_partition)
SELECT p.msg_partition, count(*) AS messages, any_value(r.n) AS rows,
       min(msg_offset) AS min_offset, max(msg_offset) AS max_offset,
       count(*) FILTER (WHERE j IS NULL) AS unreadable
FROM parsed p JOIN raw_rows r ON r.msg_partition = p.msg_partition
GROUP BY p.msg_partition
"""

TOPIC_REKEY_SQL = PARSED_MESSAGES_SQL + """
SELECT msg_partition AS src_partition, msg_offset AS src_offset,
       CASE WHEN json_type(j, '$.email') = 'VARCHAR' THEN encode(j->>'$.email') ELSE key END AS new_key,
       value
FROM parsed
"""

STREAM_RUNNING_TOTALS_SQL = PARSED_MESSAGES_SQL + """
SELECT 'average_age' AS metric, NULL::VARCHAR AS label, count(*) AS n,
       coalesce(sum(age), 0)::BIGINT AS age_sum, count(age) AS age_count,
       sum(age)::BIGINT / nullif(count(age), 0)::DOUBLE AS avg_age
FROM flat
UNION ALL SELECT 'nationality', nat, count(*), NULL, NULL, NULL FROM flat GROUP BY nat
UNION ALL SELECT 'email_domain', email_domain, count(*), NULL, NULL, NULL FROM flat GROUP BY email_domain
"""

STREAM_DISTINCT_PROFILES_SQL = PARSED_MESSAGES_SQL + """
SELECT nat, count(DISTINCT email) AS profiles FROM flat GROUP BY nat
"""

SUPPRESSED_STREAM_INGEST_SQL = PARSED_MESSAGES_SQL + f"""
, {ERASABLE_EMAILS_CTE}
, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY email ORDER BY msg_offset DESC, msg_partition DESC) AS rn
    FROM flat WHERE NOT coalesce({normalized_email_sql('email')} IN (SELECT e FROM erasable), false)
)
SELECT {", ".join(S.FLAT_COLUMNS)}, msg_partition, msg_offset FROM ranked WHERE rn = 1
"""

STREAM_REJECTED_MESSAGES_SQL = REJECTED_MESSAGES_SQL
PROFILE_STREAM_TO_TABLE_SQL = PROFILE_UPSERT_SQL
PROFILE_STREAM_FANOUT_SQL = PROFILE_UPSERT_SQL
PROFILE_STREAM_BATCH_METRICS_SQL = METRIC_LOG_APPEND_SQL

# The resumed run's logs equal one uninterrupted run, which equals the per-day logs.
PROFILE_STREAM_RESUME_SQL = METRIC_LOG_APPEND_SQL

STREAM_LATE_MESSAGES_SQL = """
WITH rows AS (SELECT DISTINCT topic, msg_partition, msg_offset, msg_ts FROM profile_messages), late AS (
    SELECT CAST(timezone('UTC', msg_ts) AS DATE) AS day,
           epoch_us(max(msg_ts) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset)) - epoch_us(msg_ts) AS us
    FROM rows
)
SELECT day, count(*), count(*) FILTER (us > 3600000000), count(*) FILTER (us > 24 * 3600000000),
       count(*) FILTER (us > 7 * 24 * 3600000000), count(*) FILTER (us > 30 * 24 * 3600000000), max(us)
FROM late GROUP BY day
"""

PROFILE_SERVICE_SQL = PARSED_MESSAGES_SQL + """
SELECT 'nationality' AS chart, nat AS label, count(*)::DOUBLE AS value FROM flat GROUP BY nat
UNION ALL
SELECT 'domain_share', email_domain, count(*) / (SELECT count(*) FROM flat)::DOUBLE FROM flat GROUP BY email_domain
UNION ALL
SELECT 'average_age', 'overall', sum(age)::BIGINT / nullif(count(age), 0)::DOUBLE FROM flat
"""
