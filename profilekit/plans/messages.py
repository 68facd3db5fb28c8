"""Named jobs over the landed topic: decode, validate, flatten and aggregate.

Each job takes a session and the folder holding the input tables, and
returns a DataFrame. Only rows that are distinct positions count; a producer
retry at a new offset counts again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilekit import schema as S
from profilekit.functions import columns as C
from profilekit.operators import aggregates as A
from profilekit.operators import checks as CK
from profilekit.operators import parse as P
from profilekit.operators.duplicates import retried_messages
from profilekit.session import run_dir
from profilekit.sources.tables import Tables


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).messages()


def payload_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Each message's payload as UTF-8 text, with its position and timestamp."""
    return P.decoded_payloads(Tables(spark, folder).messages(distinct=True))


def profile_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct message with its payload parsed against the declared schema.

    ``data`` is the nested profile, or null when the payload is not valid
    UTF-8 holding exactly one JSON object; a mistyped leaf is null, the rest
    of the profile stays.
    """
    parsed = P.parse_payloads(Tables(spark, folder).messages(distinct=True), None, keep_required=False)
    return parsed.select("msg_partition", "msg_offset", "msg_ts", F.col(P.DOC).alias("data"))


def profile_expand(spark: SparkSession, folder: str) -> DataFrame:
    """The 12 top-level payload fields as columns, for every message holding a profile object."""
    parsed = P.parse_payloads(Tables(spark, folder).messages(distinct=True), None, keep_required=False)
    return parsed.filter(F.col(P.DOC).isNotNull()).select(
        "msg_partition", "msg_offset", "msg_ts", *[P.field(f).alias(f) for f in S.TOP_LEVEL_FIELDS]
    )


def profile_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Positions of the kept messages: every required top-level field present."""
    return P.kept_messages(_messages(spark, folder))


def profile_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """The 12 flat profile columns of every kept message."""
    return P.flat_profiles(_messages(spark, folder))


def profile_flatten_text_postcode(spark: SparkSession, folder: str) -> DataFrame:
    """Flat profiles with the postcode kept as its JSON text."""
    return P.flat_profiles(_messages(spark, folder), text_postcode=True)


def _one_column(spark: SparkSession, folder: str, column: str) -> DataFrame:
    rows = P.kept_profiles(_messages(spark, folder), [column])
    return rows.select("msg_partition", "msg_offset", column)


def full_name(spark: SparkSession, folder: str) -> DataFrame:
    return _one_column(spark, folder, "full_name")


def street_line(spark: SparkSession, folder: str) -> DataFrame:
    return _one_column(spark, folder, "street")


def timezone_label(spark: SparkSession, folder: str) -> DataFrame:
    return _one_column(spark, folder, "timezone")


def email_domain(spark: SparkSession, folder: str) -> DataFrame:
    rows = P.kept_profiles(_messages(spark, folder), ["email"])
    return rows.select(
        "msg_partition", "msg_offset", "email", C.email_domain("email").alias("email_domain")
    )


def full_address(spark: SparkSession, folder: str) -> DataFrame:
    """One address line from street, city, state, postcode and country."""
    cols = ["street", "city", "state", "postcode", "country"]
    rows = P.kept_profiles(_messages(spark, folder), cols)
    return rows.select(
        "msg_partition",
        "msg_offset",
        C.full_address(*cols).alias("address"),
    )


def age_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute each kept message's age and flag disagreement with the stated one."""
    rows = P.kept_profiles(_messages(spark, folder), ["email", "birthdate", "age"])
    return CK.age_checks(rows).select(
        "msg_partition", "msg_offset", "email", "birthdate", "age", "computed_age", "age_matches"
    )


def age_mismatch_by_nationality(spark: SparkSession, folder: str) -> DataFrame:
    """Per nationality: messages, age mismatches and unusable birth dates."""
    rows = P.kept_profiles(_messages(spark, folder), ["birthdate", "age", "nat"])
    return CK.age_mismatch_by(CK.age_checks(rows), "nat")


def postcode_text_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per nationality: postcodes that are JSON numbers, JSON text, or missing."""
    return CK.postcode_kinds(_messages(spark, folder))


def rejected_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every message that is not kept, with the first failing rule and missing fields.

    The rejects are written to a quarantine folder with their raw key and
    value, as they arrived; the result is read back from it.
    """
    rejects = P.rejected_messages(_messages(spark, folder), with_raw=True)
    target = f"{run_dir(spark, 'rejected_messages')}/quarantine"
    rejects.write.mode("overwrite").parquet(target)
    return spark.read.schema(rejects.schema).parquet(target).select(
        "msg_partition", "msg_offset", "msg_ts", "reason", "missing_fields"
    )


def reject_rate_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily ingest quality: messages, kept, and rejects per reason, per UTC day of msg_ts."""
    return CK.reject_rate_by_day(_messages(spark, folder))


def required_field_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Per top-level field: parsed objects and how many lack it."""
    return P.field_completeness(_messages(spark, folder))


def _kept(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    return P.kept_profiles(_messages(spark, folder), columns)


def average_age(spark: SparkSession, folder: str) -> DataFrame:
    return A.average_age(_kept(spark, folder, ["age"]))


def nationality_counts(spark: SparkSession, folder: str) -> DataFrame:
    return A.nationality_counts(_kept(spark, folder, ["nat"]))


def domain_counts(spark: SparkSession, folder: str) -> DataFrame:
    return A.domain_counts(_kept(spark, folder, ["email"]))


def average_age_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return A.average_age_by_day(_kept(spark, folder, ["age"]))


def nationality_counts_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return A.nationality_counts_by_day(_kept(spark, folder, ["nat"])).select(
        "batch_day", "nat", "user_count"
    )


def domain_counts_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return A.domain_counts_by_day(_kept(spark, folder, ["email"])).select(
        "batch_day", "email_domain", "domain_count"
    )


def domain_case_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Email domains kept apart only by letter case, with kept messages per spelling."""
    return A.domain_case_variants(_kept(spark, folder, ["email"]))


def nationality_average_age(spark: SparkSession, folder: str) -> DataFrame:
    return A.nationality_average_age(_kept(spark, folder, ["age", "nat"]))


def nationality_domain_counts(spark: SparkSession, folder: str) -> DataFrame:
    return A.nationality_domain_counts(_kept(spark, folder, ["email", "nat"]))


def _nat_email(spark: SparkSession, folder: str) -> DataFrame:
    # Distinct-email counts ignore repeated messages, so no position de-duplication.
    return P.kept_profiles(_messages(spark, folder), ["email", "nat"], distinct=False)


def approx_distinct_profiles_by_nationality(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_distinct_emails_by(_nat_email(spark, folder), "nat")


def approx_top_email_domains(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k most frequent email domains with their counts.

    Exact counts from a partially aggregated shuffle are cheaper here than a
    sketch: state is one row per domain and the top-k merge holds k rows.
    """
    counts = A.domain_counts(_kept(spark, folder, ["email"]))
    top = A.top_k(counts, "domain_count", "email_domain", k)
    return top.select("email_domain", F.col("domain_count").alias("count_estimate"))


def approx_age_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return A.age_quantiles(_kept(spark, folder, ["age", "nat"]))


def message_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Producer retries: same partition, key and payload as an earlier message."""
    return retried_messages(_messages(spark, folder))


# Reference SQL (DuckDB) over the input tables registered as views by name.
# It parses with DuckDB's own JSON functions, so it checks the Spark parser
# rather than sharing it.

_REQUIRED_PRESENT = " AND ".join(
    f"coalesce(json_type(j, '$.{f}'), 'NULL') <> 'NULL'" for f in S.REQUIRED_FIELDS
)
_MISSING_LIST = ", ".join(
    f"CASE WHEN coalesce(json_type(j, '$.{f}'), 'NULL') = 'NULL' THEN '{f}' END"
    for f in S.REQUIRED_FIELDS
)


def _int_leaf(path: str) -> str:
    return (
        f"CASE WHEN json_type(j, '$.{path}') IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(j->>'$.{path}' AS INTEGER) END"
    )


PARSED_MESSAGES_SQL = f"""
WITH msgs AS (
    SELECT DISTINCT topic, msg_partition, msg_offset, msg_ts, key, value FROM profile_messages
), texts AS (
    SELECT *, try(decode(value)) AS t FROM msgs
), docs AS (
    SELECT *, TRY_CAST(t AS JSON) AS jv FROM texts
), parsed AS (
    SELECT *, CASE WHEN json_type(jv) = 'OBJECT' THEN jv END AS j FROM docs
), classified AS (
    SELECT *,
        j IS NOT NULL AND {_REQUIRED_PRESENT} AS kept,
        CASE WHEN value IS NULL THEN 'null_value'
             WHEN t IS NULL THEN 'invalid_utf8'
             WHEN jv IS NULL THEN 'invalid_json'
             WHEN j IS NULL THEN 'not_object'
             ELSE 'missing_required' END AS reason,
        CASE WHEN j IS NOT NULL THEN list_filter([{_MISSING_LIST}], lambda x: x IS NOT NULL) END
            AS missing_fields
    FROM parsed
), flat AS (
    SELECT topic, msg_partition, msg_offset, msg_ts, key, value, j,
        j->>'$.gender' AS gender,
        (j->>'$.name.title') || ' ' || (j->>'$.name.first') || ' ' || (j->>'$.name.last') AS full_name,
        j->>'$.dob.date' AS birthdate,
        {_int_leaf('dob.age')} AS age,
        CAST({_int_leaf('location.street.number')} AS VARCHAR) || ' ' || (j->>'$.location.street.name')
            AS street,
        j->>'$.location.city' AS city,
        j->>'$.location.state' AS state,
        j->>'$.location.country' AS country,
        {_int_leaf('location.postcode')} AS postcode,
        j->>'$.location.postcode' AS postcode_text,
        (j->>'$.location.timezone.offset') || ' ' || (j->>'$.location.timezone.description') AS timezone,
        j->>'$.email' AS email,
        split_part(j->>'$.email', '@', -1) AS email_domain,
        j->>'$.nat' AS nat
    FROM classified WHERE kept
)
"""

AVERAGE_AGE_SQL = PARSED_MESSAGES_SQL + """
SELECT sum(age)::BIGINT / nullif(count(age), 0)::DOUBLE AS avg_age,
       coalesce(sum(age), 0)::BIGINT AS age_sum, count(age) AS age_count
FROM flat
"""

NATIONALITY_COUNTS_SQL = PARSED_MESSAGES_SQL + """
SELECT nat, count(*) AS user_count FROM flat GROUP BY nat
"""

DOMAIN_COUNTS_SQL = PARSED_MESSAGES_SQL + """
SELECT email_domain, count(*) AS domain_count FROM flat GROUP BY email_domain
"""

AVERAGE_AGE_BY_DAY_SQL = PARSED_MESSAGES_SQL + """
SELECT CAST(timezone('UTC', msg_ts) AS DATE) AS batch_day, count(*) AS messages,
       coalesce(sum(age), 0)::BIGINT AS age_sum, count(age) AS age_count,
       sum(age)::BIGINT / nullif(count(age), 0)::DOUBLE AS avg_age
FROM flat GROUP BY 1
"""

NATIONALITY_COUNTS_BY_DAY_SQL = PARSED_MESSAGES_SQL + """
SELECT CAST(timezone('UTC', msg_ts) AS DATE) AS batch_day, nat, count(*) AS user_count
FROM flat GROUP BY 1, 2
"""

DOMAIN_COUNTS_BY_DAY_SQL = PARSED_MESSAGES_SQL + """
SELECT CAST(timezone('UTC', msg_ts) AS DATE) AS batch_day, email_domain, count(*) AS domain_count
FROM flat GROUP BY 1, 2
"""

NATIONALITY_AVERAGE_AGE_SQL = PARSED_MESSAGES_SQL + """
SELECT nat, count(*) AS messages, coalesce(sum(age), 0)::BIGINT AS age_sum, count(age) AS age_count,
       sum(age)::BIGINT / nullif(count(age), 0)::DOUBLE AS avg_age
FROM flat GROUP BY nat
"""

NATIONALITY_DOMAIN_COUNTS_SQL = PARSED_MESSAGES_SQL + """
SELECT nat, email_domain, count(*) AS n FROM flat GROUP BY nat, email_domain
"""

PAYLOAD_DECODE_SQL = """
SELECT DISTINCT msg_partition, msg_offset, msg_ts, try(decode(value)) AS value_text
FROM profile_messages
"""

PROFILE_FILTER_SQL = PARSED_MESSAGES_SQL + """
SELECT msg_partition, msg_offset, msg_ts, email FROM flat
"""

PROFILE_FLATTEN_SQL = PARSED_MESSAGES_SQL + """
SELECT msg_partition, msg_offset, msg_ts, gender, full_name, birthdate, age, street, city, state,
       country, postcode, timezone, email, nat
FROM flat
"""

PROFILE_FLATTEN_TEXT_POSTCODE_SQL = PARSED_MESSAGES_SQL + """
SELECT msg_partition, msg_offset, msg_ts, gender, full_name, birthdate, age, street, city, state,
       country, postcode_text AS postcode, timezone, email, nat
FROM flat
"""

FULL_NAME_SQL = PARSED_MESSAGES_SQL + "SELECT msg_partition, msg_offset, full_name FROM flat"
STREET_LINE_SQL = PARSED_MESSAGES_SQL + "SELECT msg_partition, msg_offset, street FROM flat"
TIMEZONE_LABEL_SQL = PARSED_MESSAGES_SQL + "SELECT msg_partition, msg_offset, timezone FROM flat"
EMAIL_DOMAIN_SQL = PARSED_MESSAGES_SQL + (
    "SELECT msg_partition, msg_offset, email, email_domain FROM flat"
)

FULL_ADDRESS_SQL = PARSED_MESSAGES_SQL + """
SELECT msg_partition, msg_offset,
       array_to_string(list_filter([street, city, state, CAST(postcode AS VARCHAR), country],
                                   lambda x: x IS NOT NULL), ', ') AS address
FROM flat
"""

_AGE_CHECK_SQL = PARSED_MESSAGES_SQL + """
, born AS (
    SELECT *, CASE WHEN regexp_full_match(substr(birthdate, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   THEN TRY_CAST(substr(birthdate, 1, 10) AS DATE) END AS bd,
           CAST(timezone('UTC', msg_ts) AS DATE) AS as_of
    FROM flat
), checked AS (
    SELECT *, CAST(floor(((year(as_of) * 10000 + month(as_of) * 100 + day(as_of))
                          - (year(bd) * 10000 + month(bd) * 100 + day(bd))) / 10000) AS INTEGER)
                  AS computed_age
    FROM born
)
"""

AGE_VALIDATE_SQL = _AGE_CHECK_SQL + """
SELECT msg_partition, msg_offset, email, birthdate, age, computed_age,
       coalesce(age = computed_age, age IS NULL AND computed_age IS NULL) AS age_matches
FROM checked
"""

AGE_MISMATCH_BY_NATIONALITY_SQL = _AGE_CHECK_SQL + """
SELECT nat, count(*) AS messages,
       count(*) FILTER (WHERE NOT coalesce(age = computed_age, age IS NULL AND computed_age IS NULL))
           AS mismatched,
       count(*) FILTER (WHERE computed_age IS NULL) AS unparseable
FROM checked GROUP BY nat
"""

POSTCODE_TEXT_AUDIT_SQL = PARSED_MESSAGES_SQL + """
SELECT nat, count(*) AS messages,
       count(*) FILTER (WHERE json_type(j, '$.location.postcode') IN ('BIGINT', 'UBIGINT')) AS numeric,
       count(*) FILTER (WHERE json_type(j, '$.location.postcode') = 'VARCHAR') AS text,
       count(*) FILTER (WHERE coalesce(json_type(j, '$.location.postcode'), 'NULL') = 'NULL')
           AS missing
FROM flat GROUP BY nat
"""

REJECTED_MESSAGES_SQL = PARSED_MESSAGES_SQL + """
SELECT msg_partition, msg_offset, msg_ts, reason, missing_fields FROM classified WHERE NOT kept
"""

_FIELD_ROWS = " UNION ALL ".join(
    f"SELECT '{f}' AS field, {'false' if f == 'registered' else 'true'} AS required, "
    f"count(*) AS objects, "
    f"count(*) FILTER (WHERE coalesce(json_type(j, '$.{f}'), 'NULL') = 'NULL') AS missing "
    f"FROM classified WHERE j IS NOT NULL"
    for f in S.TOP_LEVEL_FIELDS
)
REQUIRED_FIELD_COMPLETENESS_SQL = PARSED_MESSAGES_SQL + _FIELD_ROWS

MESSAGE_DUPLICATES_SQL = """
WITH msgs AS (
    SELECT DISTINCT topic, msg_partition, msg_offset, key, value
    FROM profile_messages WHERE value IS NOT NULL
), grouped AS (
    SELECT msg_partition, msg_offset,
           min(msg_offset) OVER (PARTITION BY msg_partition, key, value) AS first_offset,
           count(*) OVER (PARTITION BY msg_partition, key, value) AS copies
    FROM msgs
)
SELECT msg_partition, msg_offset, first_offset, copies FROM grouped WHERE msg_offset <> first_offset
"""

REJECT_RATE_BY_DAY_SQL = PARSED_MESSAGES_SQL + """
SELECT CAST(timezone('UTC', msg_ts) AS DATE) AS batch_day, count(*) AS messages,
       count(*) FILTER (WHERE kept) AS kept,
       count(*) FILTER (WHERE NOT kept AND reason = 'null_value') AS null_value,
       count(*) FILTER (WHERE NOT kept AND reason = 'invalid_utf8') AS invalid_utf8,
       count(*) FILTER (WHERE NOT kept AND reason = 'invalid_json') AS invalid_json,
       count(*) FILTER (WHERE NOT kept AND reason = 'not_object') AS not_object,
       count(*) FILTER (WHERE NOT kept AND reason = 'missing_required') AS missing_required
FROM classified GROUP BY 1
"""

DOMAIN_CASE_VARIANTS_SQL = PARSED_MESSAGES_SQL + """
, counts AS (SELECT email_domain, count(*) AS messages FROM flat GROUP BY email_domain)
SELECT lower(email_domain) AS domain_key, email_domain, messages FROM counts
WHERE lower(email_domain) IN (
    SELECT lower(email_domain) FROM counts GROUP BY 1 HAVING count(*) > 1
)
"""
