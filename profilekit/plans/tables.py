"""Named jobs on the keyed profile table and the stored aggregate documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilekit import schema as S
from profilekit.functions import columns as C
from profilekit.operators import aggregates as A
from profilekit.operators import audience as AU
from profilekit.operators import metric_docs as M
from profilekit.operators import parse as P
from profilekit.operators import profile_table as PT
from profilekit.plans.messages import PARSED_MESSAGES_SQL, PROFILE_FLATTEN_SQL
from profilekit.session import run_dir
from profilekit.sources.stores import KeyedTable, MetricLog, metric_rows
from profilekit.sources.tables import Tables

# Moment of the point-in-time view of the profile table.
AS_OF = "2026-03-15T00:00:00Z"


def _latest(spark: SparkSession, folder: str) -> DataFrame:
    # Latest row per email: repeats of a message are identical, so no position de-duplication.
    flat = P.kept_profiles(Tables(spark, folder).messages(), S.FLAT_COLUMNS, distinct=False)
    return PT.upsert_table(flat)


def profile_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Build the keyed table from the topic: create it, upsert, and read it back.

    The whole topic is written as one batch; writing it again leaves the
    table unchanged (the batch's partition is replaced).
    """
    flat = P.kept_profiles(Tables(spark, folder).messages(), S.FLAT_COLUMNS, distinct=False)
    table = KeyedTable(spark, f"{run_dir(spark, 'profile_upsert')}/table")
    table.create_if_absent()
    table.upsert(flat, 0)
    return table.read().select(*PT.TABLE_COLUMNS)


def profile_table_as_of(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """The keyed table as it stood at ``as_of`` (messages before it only)."""
    flat = P.kept_profiles(Tables(spark, folder).messages(), S.FLAT_COLUMNS, distinct=False)
    return PT.table_as_of(flat, as_of)


def profile_table_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Stored table after the upsert, written as a new table in place of the old one."""
    t = Tables(spark, folder)
    merged = PT.merge_into_stored(_latest(spark, folder), t.stored_profiles())
    target = f"{run_dir(spark, 'profile_table_merge')}/profiles"
    merged.write.mode("overwrite").parquet(target)
    return spark.read.schema(merged.schema).parquet(target)


def profile_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Change history of each email's profile."""
    flat = P.kept_profiles(Tables(spark, folder).messages(), S.FLAT_COLUMNS)
    return PT.profile_versions(flat)


def profile_field_changes(spark: SparkSession, folder: str) -> DataFrame:
    """How often each profile column changes between versions, and for how many emails."""
    flat = P.kept_profiles(Tables(spark, folder).messages(), S.FLAT_COLUMNS)
    return PT.field_changes(PT.profile_versions(flat))


def profile_sink_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Stored table against the table the topic implies: missing, extra, differing rows."""
    return PT.reconcile_tables(_latest(spark, folder), Tables(spark, folder).stored_profiles())


def distinct_profiles_by_nationality(spark: SparkSession, folder: str) -> DataFrame:
    """People (rows of the keyed table) per current nationality."""
    return A.count_by(_latest(spark, folder), ["nat"], "profiles")


def distinct_profiles_by_domain(spark: SparkSession, folder: str) -> DataFrame:
    """People (rows of the keyed table) per email domain."""
    return A.count_by(
        _latest(spark, folder).withColumn("email_domain", C.email_domain("email")),
        ["email_domain"],
        "profiles",
    )


def metric_log_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append each day's three aggregates to the logs, then write days again; read back.

    Every day is written, then written a second time as a replay: each
    day's partition is replaced, never duplicated.
    """
    flat = P.kept_profiles(Tables(spark, folder).messages(), ["email", "age", "nat"])
    rows = metric_rows(A.with_batch_day(flat)).persist()
    try:
        log = MetricLog(spark, f"{run_dir(spark, 'metric_log_append')}/logs")
        log.create_if_absent()
        log.append(rows)
        # Replay: every day written a second time replaces its own partition.
        log.append(rows)
    finally:
        rows.unpersist()
    return log.read()


def metric_log_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored aggregate document with its declared column types."""
    return Tables(spark, folder).metric_docs()


def metric_log_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Stored documents without the copies left by re-written batches."""
    return M.dedupe_docs(Tables(spark, folder).metric_docs())


def metric_log_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Roll the aggregate collections up to one document per day and label, written by collection.

    A dashboard refresh reads these through ``metric_docs.as_documents`` with the batches stored since.
    """
    out = run_dir(spark, "metric_log_compaction")
    compacted = M.compacted_docs(M.dedupe_docs(Tables(spark, folder).metric_docs()))
    compacted.write.partitionBy("collection").parquet(out)
    return spark.read.schema(compacted.schema).parquet(out).select(*compacted.columns)


def audience_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """People active per nationality in the day, week and month up to each date, from stored daily summaries."""
    out = run_dir(spark, "audience_by_period")
    kept = P.kept_profiles(Tables(spark, folder).messages(), ["email", "nat", "age"])
    summaries = AU.daily_summaries(kept)
    summaries.write.partitionBy("day").parquet(out)
    return AU.audience(spark.read.schema(summaries.schema).parquet(out))


def metric_log_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Stored batches against the aggregates their messages imply."""
    t = Tables(spark, folder)
    flat = P.kept_profiles(t.messages(), ["email", "age", "nat"])
    return M.reconcile_docs(t.metric_docs(), flat)


def nationality_totals(spark: SparkSession, folder: str) -> DataFrame:
    return M.nationality_totals(Tables(spark, folder).metric_docs())


def average_age_overall(spark: SparkSession, folder: str) -> DataFrame:
    return M.average_age_overall(Tables(spark, folder).metric_docs())


def domain_shares(spark: SparkSession, folder: str) -> DataFrame:
    return M.domain_shares(Tables(spark, folder).metric_docs())


def top_email_domains(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return M.top_email_domains(Tables(spark, folder).metric_docs(), k)


def dashboard_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """One dashboard refresh: bar, headline and pie data from the stored documents."""
    return M.dashboard_datasets(Tables(spark, folder).metric_docs())


def load_topic(messages: DataFrame, target: str) -> DataFrame:
    """Validate and flatten landed messages in one pass into ``target``.

    One job reads and parses the topic and writes both outputs, as the two
    ``status`` partitions of one folder: ``status=profile`` holds the flat
    rows, ``status=quarantine`` the rejects with their raw key and value and
    reason. Returns the written rows; ``target/counts`` holds the number of
    messages per status, and as ``read`` the rows read, repeats included.
    """
    spark = messages.sparkSession
    kept = F.col("kept")
    classified = (
        P.classified_messages(messages, S.FLAT_LEAVES)
        .select(
            F.when(kept, F.lit("profile")).otherwise(F.lit("quarantine")).alias("status"),
            "msg_partition", "msg_offset", "msg_ts",
            *[F.when(kept, P.flat_column(c)).alias(c) for c in S.FLAT_COLUMNS],
            # Raw bytes are only kept for rejects, which go to quarantine as they arrived.
            F.when(~kept, F.col("key")).alias("key"),
            F.when(~kept, F.col("value")).alias("value"),
            "topic", "reason", "missing_fields",
        )
        .distinct()
    )
    classified.write.mode("overwrite").partitionBy("status").parquet(f"{target}/load")
    written = spark.read.schema(classified.schema).parquet(f"{target}/load")
    counts = written.groupBy("status").agg(F.count(F.lit(1)).alias("messages"))
    read = messages.agg(F.count(F.lit(1)).alias("messages")).select(F.lit("read").alias("status"), "messages")
    counts.unionByName(read).write.mode("overwrite").json(f"{target}/counts")
    return written


def profile_batch_load(spark: SparkSession, folder: str) -> DataFrame:
    """Batch job: validate and flatten the whole topic once; write profile rows and
    quarantine rejects; return the profile rows."""
    written = load_topic(Tables(spark, folder).messages(), run_dir(spark, "profile_batch_load"))
    return written.filter(F.col("status") == "profile").select(
        "msg_partition", "msg_offset", "msg_ts", *S.FLAT_COLUMNS
    )


# Reference SQL (DuckDB) over the input tables registered as views by name.

_FLAT = ", ".join(S.FLAT_COLUMNS)
_VALUES = S.PROFILE_VALUE_COLUMNS

UPSERT_TABLE_SQL = PARSED_MESSAGES_SQL + f"""
, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY email ORDER BY msg_offset DESC, msg_partition DESC) AS rn
    FROM flat
), upserted AS (
    SELECT {_FLAT}, msg_partition, msg_offset FROM ranked WHERE rn = 1
)
"""

PROFILE_UPSERT_SQL = UPSERT_TABLE_SQL + "SELECT * FROM upserted"

PROFILE_TABLE_AS_OF_SQL = PARSED_MESSAGES_SQL + f"""
, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY email ORDER BY msg_offset DESC, msg_partition DESC) AS rn
    FROM flat WHERE msg_ts < TIMESTAMPTZ '{AS_OF}'
)
SELECT {_FLAT}, msg_partition, msg_offset FROM ranked WHERE rn = 1
"""

DISTINCT_PROFILES_BY_NATIONALITY_SQL = UPSERT_TABLE_SQL + (
    "SELECT nat, count(*) AS profiles FROM upserted GROUP BY nat"
)

DISTINCT_PROFILES_BY_DOMAIN_SQL = UPSERT_TABLE_SQL + (
    "SELECT split_part(email, '@', -1) AS email_domain, count(*) AS profiles FROM upserted GROUP BY 1"
)

PROFILE_TABLE_MERGE_SQL = UPSERT_TABLE_SQL + f"""
SELECT {", ".join(f"coalesce(m.email, s.email) AS email" if c == "email" else
                  f"CASE WHEN m.email IS NOT NULL THEN m.{c} ELSE s.{c} END AS {c}"
                  for c in S.FLAT_COLUMNS)},
       CASE WHEN m.email IS NOT NULL THEN 'message' ELSE 'stored' END AS source
FROM upserted m FULL OUTER JOIN stored_profiles s ON m.email = s.email
"""

_CHANGED = " OR ".join(
    f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in _VALUES
)
VERSION_HISTORY_SQL = PARSED_MESSAGES_SQL + f"""
, marked AS (
    SELECT *, CASE WHEN row_number() OVER w = 1 OR {_CHANGED} THEN 1 ELSE 0 END AS opens
    FROM flat WINDOW w AS (PARTITION BY email ORDER BY msg_offset, msg_partition)
), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY email ORDER BY msg_offset, msg_partition
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version
    FROM marked
), versions AS (
    SELECT email, CAST(version AS INTEGER) AS version,
           arg_min(msg_offset, (msg_offset, msg_partition)) AS first_offset,
           arg_min(msg_ts, (msg_offset, msg_partition)) AS first_ts,
           count(*) AS messages,
           {", ".join(f"arg_min({c}, (msg_offset, msg_partition)) AS {c}" for c in _VALUES)}
    FROM numbered GROUP BY email, version
)
, history AS (
    SELECT email, version, first_offset, first_ts,
           lead(first_offset) OVER (PARTITION BY email ORDER BY version) AS next_offset,
           messages, {", ".join(_VALUES)}
    FROM versions
)
"""
PROFILE_VERSIONS_SQL = VERSION_HISTORY_SQL + "SELECT * FROM history"

PROFILE_SINK_RECONCILE_SQL = UPSERT_TABLE_SQL + f"""
, joined AS (
    SELECT coalesce(e.email, s.email) AS email, e.email IS NOT NULL AS in_e, s.email IS NOT NULL AS in_s,
           list_filter([{", ".join(f"CASE WHEN e.{c} IS DISTINCT FROM s.{c} THEN '{c}' END" for c in _VALUES)}],
                       lambda x: x IS NOT NULL) AS diff
    FROM upserted e FULL OUTER JOIN stored_profiles s ON e.email = s.email
)
SELECT email,
       CASE WHEN NOT in_s THEN 'missing' WHEN NOT in_e THEN 'extra'
            WHEN len(diff) > 0 THEN 'differs' ELSE 'same' END AS status,
       CASE WHEN in_e AND in_s THEN diff ELSE []::VARCHAR[] END AS diff_columns
FROM joined
"""

_LOG_ROWS_SQL = PARSED_MESSAGES_SQL + """
, days AS (SELECT *, CAST(timezone('UTC', msg_ts) AS DATE) AS batch_day FROM flat)
SELECT 'average_age' AS collection, batch_day, NULL::VARCHAR AS label, count(*) AS n,
       coalesce(sum(age), 0)::BIGINT AS age_sum, count(age) AS age_count,
       sum(age)::BIGINT / nullif(count(age), 0)::DOUBLE AS avg_age
FROM days GROUP BY batch_day
UNION ALL
SELECT 'user_count_by_nationality', batch_day, nat, count(*), NULL, NULL, NULL FROM days GROUP BY 2, 3
UNION ALL
SELECT 'common_email_domains', batch_day, email_domain, count(*), NULL, NULL, NULL FROM days GROUP BY 2, 3
"""
METRIC_LOG_APPEND_SQL = _LOG_ROWS_SQL

METRIC_LOG_SCAN_SQL = """
SELECT doc_id, collection, written_at, run_id, batch_id, nat, user_count, email_domain, domain_count,
       avg_age, age_sum, age_count
FROM metric_docs
"""

METRIC_LOG_DEDUPE_SQL = """
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY collection, run_id, batch_id, nat, email_domain
                                 ORDER BY written_at DESC, doc_id DESC) AS rn
    FROM metric_docs WHERE run_id IS NOT NULL AND batch_id IS NOT NULL
)
SELECT doc_id, collection, written_at, run_id, batch_id, nat, user_count, email_domain, domain_count,
       avg_age, age_sum, age_count
FROM ranked WHERE rn = 1
UNION ALL
SELECT doc_id, collection, written_at, run_id, batch_id, nat, user_count, email_domain, domain_count,
       avg_age, age_sum, age_count
FROM metric_docs WHERE run_id IS NULL OR batch_id IS NULL
"""

METRIC_LOG_COMPACTION_SQL = f"""
WITH docs AS ({METRIC_LOG_DEDUPE_SQL}),
keyed AS (
    SELECT *, written_at::DATE AS day, collection = 'average_age' AS is_avg,
           CASE collection WHEN 'user_count_by_nationality' THEN nat WHEN 'common_email_domains' THEN email_domain END AS label,
           CASE WHEN collection = 'average_age' AND (age_sum IS NULL OR age_count IS NULL) THEN doc_id END AS alone
    FROM docs
)
SELECT collection, day, label, alone AS doc_id, count(*) AS documents,
       CASE WHEN NOT is_avg THEN coalesce(sum(coalesce(user_count, domain_count)), 0) END::BIGINT AS n,
       CASE WHEN is_avg THEN sum(age_sum) END::BIGINT AS age_sum,
       CASE WHEN is_avg THEN sum(age_count) END::BIGINT AS age_count,
       CASE WHEN alone IS NOT NULL THEN max(avg_age) WHEN is_avg THEN sum(age_sum)::DOUBLE / nullif(sum(age_count), 0) END AS avg_age
FROM keyed GROUP BY collection, is_avg, day, label, alone
"""

NATIONALITY_TOTALS_SQL = """
SELECT nat, coalesce(sum(user_count), 0)::BIGINT AS user_count
FROM metric_docs WHERE collection = 'user_count_by_nationality' GROUP BY nat
"""

AVERAGE_AGE_OVERALL_SQL = """
SELECT count(*) AS documents,
       count(*) FILTER (WHERE age_sum IS NOT NULL AND age_count IS NOT NULL) AS weighted_docs,
       sum(age_sum) FILTER (WHERE age_sum IS NOT NULL AND age_count IS NOT NULL)::DOUBLE
         / nullif(sum(age_count) FILTER (WHERE age_sum IS NOT NULL AND age_count IS NOT NULL), 0)
           AS overall_avg,
       arg_min(avg_age, (written_at, doc_id)) AS first_avg
FROM metric_docs WHERE collection = 'average_age'
"""

_SHARES_SQL = """
WITH totals AS (
    SELECT email_domain, coalesce(sum(domain_count), 0)::BIGINT AS domain_count
    FROM metric_docs WHERE collection = 'common_email_domains' GROUP BY email_domain
), shares AS (
    SELECT email_domain, domain_count,
           domain_count / nullif(sum(domain_count) OVER (), 0)::DOUBLE AS share
    FROM totals
)
"""
DOMAIN_SHARES_SQL = _SHARES_SQL + "SELECT * FROM shares"

TOP_EMAIL_DOMAINS_SQL = _SHARES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY domain_count DESC, email_domain ASC NULLS LAST) AS INTEGER)
           AS rank, email_domain, domain_count, share
FROM shares ORDER BY rank LIMIT 10
"""

DASHBOARD_DATASETS_SQL = _SHARES_SQL + """
SELECT 'nationality' AS chart, nat AS label, coalesce(sum(user_count), 0)::DOUBLE AS value
FROM metric_docs WHERE collection = 'user_count_by_nationality' GROUP BY nat
UNION ALL
SELECT 'domain_share', email_domain, share FROM shares
UNION ALL
SELECT 'average_age', 'overall',
       sum(age_sum) FILTER (WHERE age_sum IS NOT NULL AND age_count IS NOT NULL)::DOUBLE
         / nullif(sum(age_count) FILTER (WHERE age_sum IS NOT NULL AND age_count IS NOT NULL), 0)
FROM metric_docs WHERE collection = 'average_age'
UNION ALL
SELECT 'average_age', 'first_batch', arg_min(avg_age, (written_at, doc_id))
FROM metric_docs WHERE collection = 'average_age'
"""

PROFILE_BATCH_LOAD_SQL = PROFILE_FLATTEN_SQL

PROFILE_FIELD_CHANGES_SQL = VERSION_HISTORY_SQL + f"""
, changes AS (
    SELECT a.email,
           unnest(list_filter([{", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in _VALUES)}],
                              lambda x: x IS NOT NULL)) AS column_name
    FROM history a JOIN history b ON a.email = b.email AND b.version = a.version + 1
), names AS (SELECT unnest([{", ".join(f"'{c}'" for c in _VALUES)}]) AS column_name)
SELECT n.column_name, count(c.email) AS changes, count(DISTINCT c.email) AS emails
FROM names n LEFT JOIN changes c ON c.column_name = n.column_name
GROUP BY n.column_name
"""
