"""Personal data: register, value-pattern scans, erasure and retention purge.

Scans run as one aggregate per table: every (column, category) count is a
``count_if`` in the same pass, then the wide row is unpivoted. Erasure
matching compares emails trimmed and lower-cased; the erasable list joins
the data with a size-checked broadcast, and beyond that a shuffle join that
adaptive execution splits when one email is hot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profilekit import schema as S
from profilekit.functions import columns as C
from profilekit.functions.patterns import CATEGORIES, EMAIL_IN_TEXT, matches
from profilekit.operators import parse as P


def personal_data_register(rules: DataFrame) -> DataFrame:
    """Each payload leaf's declared rule, whether it reaches the stored table, and
    whether it is stored personal data the processing does not need."""
    stored = F.col("field_path").isin(S.FLAT_LEAVES)
    return rules.select(
        "field_path", "category", "personal", "needed", "retention_days",
        stored.alias("stored"),
        (stored & F.col("personal") & ~F.col("needed")).alias("needless"),
    )


def _as_text(c: Column, dtype: str) -> Column:
    return c.cast("string") if dtype != "string" else c


def _pattern_counts(
    rows: DataFrame, columns: Sequence[tuple[str, Column]], *, skip_match: Sequence[str] = ()
) -> DataFrame:
    """Non-null rows and pattern matches per (name, category), from one aggregate."""
    aggs = []
    for name, value in columns:
        aggs.append(F.count(value).alias(f"{name}|rows"))
        for cat in CATEGORIES:
            hit = F.lit(False) if name in skip_match else matches(value, cat)
            aggs.append(F.count_if(value.isNotNull() & hit).alias(f"{name}|{cat}"))
    wide = rows.agg(*aggs)
    entries = []
    for name, _ in columns:
        for cat in CATEGORIES:
            entries.append(
                F.struct(
                    F.lit(name).alias("name"),
                    F.lit(cat).alias("category"),
                    F.col(f"`{name}|rows`").alias("rows"),
                    F.col(f"`{name}|{cat}`").alias("matches"),
                )
            )
    return wide.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def payload_leaf_values(doc: str = P.DOC) -> list[tuple[str, Column]]:
    """Every payload leaf of the parsed document as text, by dotted path."""
    out = []
    for path, dtype in S.PAYLOAD_LEAVES:
        out.append((path, _as_text(P.field(path, doc), dtype.simpleString())))
    return out


def personal_data_scan(messages: DataFrame, rules: DataFrame) -> DataFrame:
    """Per payload leaf and category: kept messages with the leaf set and with a match.

    Each message is reduced to bit flags (set, and matching per category)
    packed into a few longs before de-duplication, so the shuffle that
    removes rows landed twice carries 32 bytes per message, not its text.
    """
    parsed = P.parse_payloads(messages, None).filter(P.is_kept())
    leaves = payload_leaf_values()
    bits: list[Column] = []
    for _, value in leaves:
        bits.append(value.isNotNull())
        for cat in CATEGORIES:
            bits.append(value.isNotNull() & matches(value, cat))
    words = []
    for w in range(0, len(bits), 63):
        terms = [
            F.when(b, F.lit(1 << i).cast("long")).otherwise(F.lit(0).cast("long"))
            for i, b in enumerate(bits[w : w + 63])
        ]
        while len(terms) > 1:  # a balanced OR tree keeps the expression shallow
            terms = [
                terms[i].bitwiseOR(terms[i + 1]) if i + 1 < len(terms) else terms[i]
                for i in range(0, len(terms), 2)
            ]
        words.append(terms[0].alias(f"w{w // 63}"))
    flags = parsed.select(*S.POSITION, *words).distinct()
    aggs = []
    for j in range(len(bits)):
        word, bit = divmod(j, 63)
        aggs.append(
            F.count_if(F.col(f"w{word}").bitwiseAND(F.lit(1 << bit).cast("long")) != 0).alias(f"b{j}")
        )
    totals = flags.agg(*aggs)
    entries = []
    j = 0
    for path, _ in leaves:
        rows_bit = j
        j += 1
        for cat in CATEGORIES:
            entries.append(
                F.struct(
                    F.lit(path).alias("field_path"),
                    F.lit(cat).alias("category"),
                    F.coalesce(F.col(f"b{rows_bit}"), F.lit(0)).cast("long").alias("rows"),
                    F.coalesce(F.col(f"b{j}"), F.lit(0)).cast("long").alias("matches"),
                )
            )
            j += 1
    scan = totals.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    declared = rules.select("field_path", F.col("personal").alias("declared_personal"))
    return scan.join(declared, "field_path", "left")


def stored_personal_data_scan(stored: DataFrame) -> DataFrame:
    """Per stored column and category: non-null rows and whole-value pattern matches."""
    cols = [(f.name, _as_text(F.col(f.name), f.dataType.simpleString())) for f in S.STORED_PROFILE_SCHEMA.fields]
    out = _pattern_counts(stored, cols, skip_match=["written_at"])
    return out.select(F.col("name").alias("column_name"), "category", "rows", "matches")


def open_erasures(requests: DataFrame) -> DataFrame:
    """Erase requests that were not rejected."""
    return requests.filter((F.col("action") == "erase") & (F.col("status") != "rejected"))


def erasable_emails(requests: DataFrame) -> DataFrame:
    """Normalised emails of erase requests that were not rejected, each once."""
    return (
        open_erasures(requests)
        .select(C.normalized_email("email").alias("norm_email"))
        .filter(F.col("norm_email").isNotNull())
        .distinct()
    )


def _flag_erasable(df: DataFrame, norm: Column, flag: str, erasable: DataFrame) -> DataFrame:
    """Adds boolean ``flag``: the row's normalised email is erasable."""
    marked = erasable.select(F.col("norm_email").alias(f"_{flag}_key"), F.lit(True).alias(flag))
    keyed = df.withColumn(f"_{flag}_norm", norm)
    joined = keyed.join(
        marked,
        keyed[f"_{flag}_norm"] == F.col(f"_{flag}_key"),
        "left",
    )
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False))).drop(
        f"_{flag}_norm", f"_{flag}_key"
    )


def purge_classes(stored: DataFrame, requests: DataFrame, cutoff: str | Column) -> DataFrame:
    """Each stored row with class erased, expired (written before cutoff) or kept."""
    cut = F.lit(cutoff).cast("timestamp") if isinstance(cutoff, str) else cutoff
    flagged = _flag_erasable(stored, C.normalized_email("email"), "_erase", erasable_emails(requests))
    cls = (
        F.when(F.col("_erase"), F.lit("erased"))
        .when(F.col("written_at") < cut, F.lit("expired"))
        .otherwise(F.lit("kept"))
    )
    return flagged.withColumn("class", cls).drop("_erase")


def erasure_request_match(
    requests: DataFrame, stored: DataFrame, messages: DataFrame
) -> DataFrame:
    """Per request: its normalised email, stored rows and kept messages of that subject.

    Stored rows and kept messages are counted per normalised email first, so
    the join sees one row per subject however many messages it sent.
    """
    stored_n = (
        stored.select(C.normalized_email("email").alias("norm_email"))
        .filter(F.col("norm_email").isNotNull())
        .groupBy("norm_email")
        .agg(F.count(F.lit(1)).alias("stored_rows"))
    )
    kept = P.kept_profiles(messages, ["email"])
    msg_n = (
        kept.select(C.normalized_email("email").alias("norm_email"))
        .filter(F.col("norm_email").isNotNull())
        .groupBy("norm_email")
        .agg(F.count(F.lit(1)).alias("kept_messages"))
    )
    req = requests.select("request_id", C.normalized_email("email").alias("normalized_email"))
    joined = (
        req.join(stored_n, req.normalized_email == stored_n.norm_email, "left")
        .drop("norm_email")
        .join(msg_n, req.normalized_email == msg_n.norm_email, "left")
        .drop("norm_email")
    )
    return joined.select(
        "request_id",
        "normalized_email",
        F.coalesce("stored_rows", F.lit(0)).cast("long").alias("stored_rows"),
        F.coalesce("kept_messages", F.lit(0)).cast("long").alias("kept_messages"),
    )


def erased_messages(messages: DataFrame, requests: DataFrame) -> DataFrame:
    """Position and normalised email (``subject``) of each message whose key or payload
    email is erasable, once per email that matches."""
    parsed = P.parse_payloads(messages, ["email"], carry=["key", *S.POSITION], keep_required=False)
    key_text = F.when(F.is_valid_utf8(F.col("key").cast("string")), F.col("key").cast("string"))
    emails = F.array_compact(F.array(C.normalized_email(key_text), C.normalized_email(P.field("email"))))
    candidates = parsed.select(*S.POSITION, F.explode(emails).alias("subject"))
    erasable = erasable_emails(requests).withColumnRenamed("norm_email", "subject")
    return candidates.join(erasable, "subject", "left_semi").select(*S.POSITION, "subject").distinct()


# The payload leaves that feed each column of the stored table; a whole object stands for its leaves.
COLUMN_LEAVES = {
    "email": "email",
    "gender": "gender",
    "full_name": "name",
    "birthdate": "dob.date",
    "age": "dob.age",
    "street": "location.street",
    "city": "location.city",
    "state": "location.state",
    "country": "location.country",
    "postcode": "location.postcode",
    "timezone": "location.timezone",
    "nat": "nat",
}


def due_columns(stored: DataFrame, rules: DataFrame, as_of: str) -> DataFrame:
    """Stored rows with ``due``: per column, whether its value may no longer be kept at ``as_of``.

    A column is due when a rule of any of its leaves is personal and not needed, allows
    no days, or allows fewer days than have passed since the row was written. Without a
    rule, a limit or a time of writing nothing is due.
    """
    days = F.when(F.col("personal") & ~F.col("needed"), F.lit(0)).otherwise(F.col("retention_days"))
    path = F.col("field_path")
    limits = rules.agg(
        *[F.min(F.when((path == p) | path.startswith(f"{p}."), days)).alias(c) for c, p in COLUMN_LEAVES.items()]
    ).select(F.struct(*COLUMN_LEAVES).alias("limits"))
    age = F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros("written_at")

    def due(column: str) -> Column:
        limit = F.col("limits")[column].cast("long")
        return F.coalesce((limit <= 0) | (age > limit * F.lit(86_400_000_000)), F.lit(False)).alias(column)

    # One-row side: the limits are a single aggregate row.
    return stored.crossJoin(F.broadcast(limits)).withColumn("due", F.struct(*map(due, COLUMN_LEAVES))).drop("limits")


def without_due_columns(marked: DataFrame) -> DataFrame:
    """The rows of ``due_columns`` with due values emptied; a row whose email is due goes whole."""
    kept = marked.filter(~F.col("due.email"))
    values = {c: F.when(~F.col("due")[c], F.col(c)) for c in COLUMN_LEAVES if c != "email"}
    return kept.withColumns(values).drop("due")


def emptied_counts(marked: DataFrame) -> DataFrame:
    """One row: ``removed_rows``, and per column the values emptied in rows that stay."""
    gone = F.col("due.email")
    return marked.agg(
        F.count_if(gone).alias("removed_rows"),
        *[F.count_if(~gone & F.col("due")[c] & F.col(c).isNotNull()).alias(c) for c in COLUMN_LEAVES if c != "email"],
    )


def documents_with_emails(documents: DataFrame) -> DataFrame:
    """Documents containing email addresses: count and distinct (lower-cased) count."""
    found = documents.select("doc_id", F.regexp_extract_all("text", F.lit(EMAIL_IN_TEXT), 0).alias("a"))
    return found.filter(F.size("a") > 0).select(
        "doc_id",
        F.size("a").cast("long").alias("addresses"),
        F.size(F.array_distinct(F.transform("a", F.lower))).cast("long").alias("distinct_addresses"),
    )
