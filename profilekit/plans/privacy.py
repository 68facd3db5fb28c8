"""Named jobs on personal data: register, scans, purge, erasure and linkage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilekit import schema as S
from profilekit.operators import linkage as L
from profilekit.operators import minimise as MI
from profilekit.operators import positions as PO
from profilekit.operators import privacy as PR
from profilekit.operators import subjects as SU
from profilekit.operators.lake_scan import personal_data_paths
from profilekit.plans.messages import PARSED_MESSAGES_SQL
from profilekit.session import run_dir
from profilekit.sources.tables import Tables

# Stored rows last written before this moment have outlived their retention.
PURGE_CUTOFF = "2026-03-08T00:00:00Z"
# The moment at which the retention period of every stored value is judged.
RETENTION_AS_OF = "2028-03-16T00:00:00Z"


def personal_data_register(spark: SparkSession, folder: str) -> DataFrame:
    return PR.personal_data_register(Tables(spark, folder).retention_rules())


def personal_data_scan(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return PR.personal_data_scan(t.messages(), t.retention_rules())


def stored_personal_data_scan(spark: SparkSession, folder: str) -> DataFrame:
    return PR.stored_personal_data_scan(Tables(spark, folder).stored_profiles())


def lake_personal_data_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Where personal data lies in all tables of the folder, by table, path and category."""
    tables = Tables(spark, folder)
    scans = [
        personal_data_paths(spark.read.parquet(tables.path(name))).select(F.lit(name).alias("table_name"), "*")
        for name in tables.names()
    ]
    return reduce(DataFrame.unionAll, scans)


def document_personal_data_scan(spark: SparkSession, folder: str) -> DataFrame:
    return PR.documents_with_emails(Tables(spark, folder).documents())


def erasure_request_match(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return PR.erasure_request_match(t.erasure_requests(), t.stored_profiles(), t.messages())


def personal_data_purge(spark: SparkSession, folder: str, cutoff: str = PURGE_CUTOFF) -> DataFrame:
    """Classify stored rows; rewrite the store with kept rows; write counts and the suppression list.

    Of erased and expired profiles only the email and class are written.
    """
    t = Tables(spark, folder)
    out = run_dir(spark, "personal_data_purge")
    classes = PR.purge_classes(t.stored_profiles(), t.erasure_requests(), cutoff)
    classes.select("email", "class").write.parquet(f"{out}/classified")
    classes.filter(F.col("class") == "kept").drop("class").write.parquet(f"{out}/stored_profiles")
    written = spark.read.parquet(f"{out}/classified")
    written.groupBy("class").count().write.mode("overwrite").json(f"{out}/class_counts")
    PR.erasable_emails(t.erasure_requests()).write.mode("overwrite").parquet(f"{out}/suppression")
    return written.select("email", "class")


def retention_column_purge(spark: SparkSession, folder: str, as_of: str = RETENTION_AS_OF) -> DataFrame:
    """Rewrite the stored table without values that are not needed or older than their
    retention period; write how many were emptied per column and how many rows went."""
    t = Tables(spark, folder)
    out = run_dir(spark, "retention_column_purge")
    marked = PR.due_columns(t.stored_profiles(), t.retention_rules(), as_of)
    PR.without_due_columns(marked).write.parquet(f"{out}/stored_profiles")
    PR.emptied_counts(marked).write.json(f"{out}/emptied")
    return spark.read.schema(S.STORED_PROFILE_SCHEMA).parquet(f"{out}/stored_profiles")


def message_log_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the landed topic without any message of an erased subject.

    Nothing of an erased message is written but its position and its subjects' emails,
    with the number of messages removed for each.
    """
    t = Tables(spark, folder)
    out = run_dir(spark, "message_log_erasure")
    PR.erased_messages(t.messages(), t.erasure_requests()).write.parquet(f"{out}/removed")
    removed = spark.read.parquet(f"{out}/removed")
    removed.groupBy("subject").agg(F.count(F.lit(1)).alias("removed")).write.parquet(f"{out}/removed_counts")
    remaining = t.messages().join(removed, S.POSITION, "left_anti").select(*S.MESSAGE_SCHEMA.fieldNames())
    remaining.distinct().write.parquet(f"{out}/topic")
    return spark.read.schema(remaining.schema).parquet(f"{out}/topic")


def subject_linkage(spark: SparkSession, folder: str) -> DataFrame:
    return L.connected_emails(Tables(spark, folder).messages())


def data_subject_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """Erase every requested person from the stored table and the topic, under all their emails.

    Rewrites both without them, writes their emails as the suppression list for ingest,
    and reports per request what was removed.
    """
    t = Tables(spark, folder)
    out = run_dir(spark, "data_subject_erasure")
    requests = PR.open_erasures(t.erasure_requests())
    asked, idents = SU.requested_subjects(requests, SU.linked_identifiers(SU.identified_messages(t.messages())))
    asked.write.parquet(f"{out}/subjects")
    idents.write.parquet(f"{out}/identifiers")
    asked, idents = spark.read.parquet(f"{out}/subjects"), spark.read.parquet(f"{out}/identifiers")

    emails = idents.filter(F.col("email").isNotNull())
    emails.select("email").distinct().write.parquet(f"{out}/suppression")
    stored = t.stored_profiles()
    stored.withColumn("ident", SU.email_ident("email")).join(emails, "ident", "left_anti").select(
        *stored.columns
    ).write.parquet(f"{out}/stored_profiles")
    SU.message_positions_of(t.messages(), idents, kept_only=False).write.parquet(f"{out}/removed")
    removed = spark.read.parquet(f"{out}/removed")
    t.messages().join(removed, S.POSITION, "left_anti").select(*S.MESSAGE_SCHEMA.fieldNames()).distinct().write.parquet(
        f"{out}/topic"
    )

    counts = (
        emails.groupBy("subject").agg(F.sort_array(F.collect_set("email")).alias("emails"))
        .join(SU.stored_rows_of(stored, emails).groupBy("subject").agg(F.count(F.lit(1)).alias("stored_rows")), "subject", "left")
        .join(removed.groupBy("subject").agg(F.count(F.lit(1)).alias("messages")), "subject", "left")
    )
    return requests.select("request_id").join(asked.join(counts, "subject"), "request_id", "left").select(
        "request_id",
        F.coalesce("emails", F.array().cast("array<string>")).alias("emails"),
        F.coalesce("stored_rows", F.lit(0)).cast("long").alias("stored_rows"),
        F.coalesce("messages", F.lit(0)).cast("long").alias("messages"),
    )


def subject_access_export(spark: SparkSession, folder: str) -> DataFrame:
    """A copy of all stored rows and kept messages of every person who asked for one.

    The topic is parsed once, for identifiers; of the full payloads, only those to export are parsed and moved.
    """
    t = Tables(spark, folder)
    out = run_dir(spark, "subject_access_export")
    landed = PO.with_address(t.messages())
    SU.identified_messages(landed, [*S.POSITION, *PO.ADDRESS]).write.parquet(f"{out}/identified")
    identified = spark.read.parquet(f"{out}/identified")
    asked, idents = SU.requested_subjects(t.access_requests(), SU.linked_identifiers(identified))
    asked.write.parquet(f"{out}/subjects")
    idents.write.parquet(f"{out}/identifiers")
    asked, idents = spark.read.parquet(f"{out}/subjects"), spark.read.parquet(f"{out}/identifiers")

    stored = SU.stored_rows_of(t.stored_profiles(), idents).withColumnRenamed("written_at", "held_at")
    SU.places_of(identified, idents).write.parquet(f"{out}/places")
    places = spark.read.parquet(f"{out}/places")
    PO.address_bitmaps(places).write.parquet(f"{out}/addresses")  # its size is known when the rows are picked
    messages = PO.at_addresses(landed, spark.read.parquet(f"{out}/addresses"))
    positions = places.select(*S.POSITION, "subject").distinct()
    held = stored.withColumn("source", F.lit("stored_profile")).unionByName(
        SU.exported_messages(messages, positions).withColumn("source", F.lit("message")), allowMissingColumns=True
    )
    values = [c for c in S.FLAT_COLUMNS if c != "email"]
    return asked.join(held, "subject").select(
        "request_id", "source", "email", "msg_partition", "msg_offset", "held_at", *values, "value"
    )


def topic_data_minimisation(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the topic without personal data that the processing does not need; replays give the same profiles."""
    t = Tables(spark, folder)
    out = run_dir(spark, "topic_data_minimisation")
    rows = MI.minimised_messages(t.messages(), MI.needless_leaves(t.retention_rules()))
    rows.select("topic", "msg_partition", "msg_offset", "msg_ts", "key", "value", "emptied").write.parquet(out)
    return spark.read.parquet(out)


# Reference SQL (DuckDB) over the input tables registered as views by name.

_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"


def normalized_email_sql(expr: str) -> str:
    return f"nullif(lower(trim({expr}, {_WS})), '')"


# Whole-value patterns in RE2 syntax, as used by regexp_full_match.
_RE2 = {
    "email": r"[^@\s]+@[^@\s]+\.[^@\s]+",
    "phone": r"[ +\-.()]*(?:[0-9][ +\-.()]*){7,}",
    "birth_date": r"(?s)[0-9]{4}-[0-9]{2}-[0-9]{2}.*|[0-9]{2}/[0-9]{2}/[0-9]{4}",
}


def _match_sql(value: str) -> str:
    return (
        "CASE category "
        + " ".join(f"WHEN '{c}' THEN regexp_full_match({value}, '{p}')" for c, p in _RE2.items())
        + " END"
    )


PERSONAL_DATA_REGISTER_SQL = f"""
SELECT field_path, category, personal, needed, retention_days,
       field_path IN ({", ".join(f"'{p}'" for p in S.FLAT_LEAVES)}) AS stored,
       field_path IN ({", ".join(f"'{p}'" for p in S.FLAT_LEAVES)}) AND personal AND NOT needed AS needless
FROM retention_rules
"""

_LIMITS_SQL = ", ".join(
    f"min(days) FILTER (field_path = '{p}' OR starts_with(field_path, '{p}.')) AS {c}" for c, p in PR.COLUMN_LEAVES.items()
)


def _due_sql(column: str) -> str:
    passed = f"written_at < TIMESTAMPTZ '{RETENTION_AS_OF}' - to_hours(24 * l.{column})"
    return f"coalesce(l.{column} <= 0 OR {passed}, false)"


RETENTION_COLUMN_PURGE_SQL = f"""
WITH limits AS (
    SELECT {_LIMITS_SQL}
    FROM (SELECT field_path, CASE WHEN personal AND NOT needed THEN 0 ELSE retention_days END AS days FROM retention_rules)
)
SELECT s.email, {", ".join(f"CASE WHEN NOT {_due_sql(c)} THEN s.{c} END AS {c}" for c in S.PROFILE_VALUE_COLUMNS)}, s.written_at
FROM stored_profiles s, limits l WHERE NOT {_due_sql("email")}
"""

_CATEGORIES_SQL = "(SELECT unnest(['email', 'phone', 'birth_date']) AS category)"

STORED_PERSONAL_DATA_SCAN_SQL = (
    "WITH cols AS (SELECT unnest(["
    + ", ".join(
        f"{{'column_name': '{f.name}', 'v': CAST({f.name} AS VARCHAR), 'skip': {str(f.name == 'written_at').lower()}}}"
        for f in S.STORED_PROFILE_SCHEMA.fields
    )
    + "], recursive := true) FROM stored_profiles)\n"
    + f"SELECT column_name, category, count(v) AS rows, "
    + f"count(*) FILTER (WHERE v IS NOT NULL AND NOT skip AND {_match_sql('v')}) AS matches "
    + f"FROM cols CROSS JOIN {_CATEGORIES_SQL} GROUP BY ALL"
)


def _leaf_text_sql(path: str, dtype: str) -> str:
    if dtype == "int":
        return (
            f"CASE WHEN json_type(j, '$.{path}') IN ('BIGINT', 'UBIGINT') "
            f"THEN CAST(TRY_CAST(j->>'$.{path}' AS INTEGER) AS VARCHAR) END"
        )
    return f"j->>'$.{path}'"


PERSONAL_DATA_SCAN_SQL = (
    PARSED_MESSAGES_SQL
    + ", leaves AS (SELECT unnest(["
    + ", ".join(
        f"{{'field_path': '{p}', 'v': {_leaf_text_sql(p, t.simpleString())}}}" for p, t in S.PAYLOAD_LEAVES
    )
    + "], recursive := true) FROM flat)\n"
    + "SELECT l.field_path, category, count(v) AS rows, "
    + f"count(*) FILTER (WHERE v IS NOT NULL AND {_match_sql('v')}) AS matches, "
    + "any_value(r.personal) AS declared_personal "
    + f"FROM leaves l CROSS JOIN {_CATEGORIES_SQL} "
    + "LEFT JOIN (SELECT field_path, personal FROM retention_rules) r ON r.field_path = l.field_path "
    + "GROUP BY l.field_path, category"
)

ERASABLE_EMAILS_CTE = f"""
erasable AS (
    SELECT DISTINCT {normalized_email_sql('email')} AS e FROM erasure_requests
    WHERE action = 'erase' AND status <> 'rejected' AND {normalized_email_sql('email')} IS NOT NULL
)
"""

PERSONAL_DATA_PURGE_SQL = f"""
WITH {ERASABLE_EMAILS_CTE}
SELECT email,
       CASE WHEN {normalized_email_sql('email')} IN (SELECT e FROM erasable) THEN 'erased'
            WHEN written_at < TIMESTAMPTZ '{PURGE_CUTOFF}' THEN 'expired'
            ELSE 'kept' END AS class
FROM stored_profiles
"""

ERASURE_REQUEST_MATCH_SQL = PARSED_MESSAGES_SQL + f"""
, req AS (SELECT request_id, {normalized_email_sql('email')} AS normalized_email FROM erasure_requests)
SELECT request_id, normalized_email,
       (SELECT count(*) FROM stored_profiles s WHERE {normalized_email_sql('s.email')} = req.normalized_email)
           AS stored_rows,
       (SELECT count(*) FROM flat f WHERE {normalized_email_sql('f.email')} = req.normalized_email)
           AS kept_messages
FROM req
"""

MESSAGE_LOG_ERASURE_SQL = PARSED_MESSAGES_SQL + f"""
, {ERASABLE_EMAILS_CTE}
SELECT key, value, topic, msg_partition, msg_offset, msg_ts FROM parsed
WHERE NOT coalesce({normalized_email_sql('try(decode(key))')} IN (SELECT e FROM erasable), false)
  AND NOT coalesce({normalized_email_sql("j->>'$.email'")} IN (SELECT e FROM erasable), false)
"""

DOCUMENT_PERSONAL_DATA_SCAN_SQL = r"""
WITH found AS (
    SELECT doc_id, regexp_extract_all(text, '[A-Za-z0-9._%+\-]+@[A-Za-z0-9.\-]*\.[A-Za-z]{2,}') AS a
    FROM documents
)
SELECT doc_id, len(a) AS addresses, len(list_distinct(list_transform(a, lambda x: lower(x))))
           AS distinct_addresses
FROM found WHERE len(a) > 0
"""


def _idents_sql(email: str, payload: str) -> list[str]:
    leaves = {"login": "login.uuid", "phone": "phone", "cell": "cell"}
    return [f"'email:' || {normalized_email_sql(email)}"] + [
        f"'{kind}:' || nullif({payload}->>'$.{path}', '')" for kind, path in leaves.items()
    ]


def _subjects_sql(requests: str) -> str:
    """Every identifier that a request reaches, as ``reach(request_id, ident)``."""
    return PARSED_MESSAGES_SQL.replace("WITH", "WITH RECURSIVE", 1) + f"""
, records AS MATERIALIZED (
    SELECT row_number() OVER () AS record, idents
    FROM (SELECT DISTINCT [{", ".join(_idents_sql("j->>'$.email'", "j"))}] AS idents FROM flat)
), edges AS MATERIALIZED (
    SELECT record, ident FROM (SELECT record, unnest(idents) AS ident FROM records) WHERE ident IS NOT NULL
), requests AS ({requests}), reach AS (
    SELECT request_id, 'email:' || {normalized_email_sql('email')} AS ident FROM requests
    WHERE {normalized_email_sql('email')} IS NOT NULL
    UNION
    SELECT r.request_id, b.ident FROM reach r JOIN edges a ON a.ident = r.ident JOIN edges b ON b.record = a.record
)"""


DATA_SUBJECT_ERASURE_SQL = _subjects_sql(
    "SELECT request_id, email FROM erasure_requests WHERE action = 'erase' AND status <> 'rejected'"
) + f"""
, held AS (
    SELECT topic, msg_partition, msg_offset, unnest([{", ".join(_idents_sql("j->>'$.email'", "j"))},
        'email:' || {normalized_email_sql("try(decode(key))")}]) AS ident FROM parsed
)
SELECT q.request_id,
       coalesce((SELECT list(substr(ident, 7) ORDER BY ident) FROM reach r
                 WHERE r.request_id = q.request_id AND starts_with(ident, 'email:')), []) AS emails,
       (SELECT count(*) FROM stored_profiles s JOIN reach r ON r.ident = 'email:' || {normalized_email_sql("s.email")}
        WHERE r.request_id = q.request_id) AS stored_rows,
       (SELECT count(DISTINCT (topic, msg_partition, msg_offset)) FROM held h JOIN reach r ON r.ident = h.ident
        WHERE r.request_id = q.request_id) AS messages
FROM requests q
"""

_VALUES = [c for c in S.FLAT_COLUMNS if c != "email"]
SUBJECT_ACCESS_EXPORT_SQL = _subjects_sql("SELECT request_id, email FROM access_requests") + f"""
, held AS (
    SELECT DISTINCT topic, msg_partition, msg_offset, unnest([{", ".join(_idents_sql("j->>'$.email'", "j"))}]) AS ident
    FROM flat
), hits AS (SELECT DISTINCT request_id, topic, msg_partition, msg_offset FROM held JOIN reach USING (ident))
SELECT request_id, 'message' AS source, email, msg_partition, msg_offset, msg_ts AS held_at, {", ".join(_VALUES)}, value
FROM hits JOIN flat USING (topic, msg_partition, msg_offset)
UNION ALL
SELECT request_id, 'stored_profile', email, NULL, NULL, written_at, {", ".join(_VALUES)}, NULL
FROM stored_profiles s JOIN reach r ON r.ident = 'email:' || {normalized_email_sql("s.email")}
"""
