"""Decode, parse, validate and flatten landed profile messages.

One JSON parse per message. The payload text is wrapped as ``[text, end mark]``
and parsed as an array of profiles: exactly one JSON value gives two elements
with the mark last, so trailing junk, a closing bracket too many, truncation and
a second value all fail inside the same parse. The parse sits inside a one-row generator, which stops Catalyst
from copying ``from_json`` into every pushed-down predicate (the plain
``select("data.*")`` then ``filter`` shape parses each message once per
required field).

Rows landed twice share a position and are identical, so de-duplication is
``distinct()`` over a narrow projection that includes the position; it runs
after the parse, on the smallest rows a job needs. Jobs that return whole payloads
read the topic without copies instead (:mod:`profilekit.operators.positions`).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from profilekit import schema as S
from profilekit.functions import columns as C

# Standard JSON only: no single quotes, no NaN or Infinity.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# Payload leaves behind each flat column.
FLAT_SOURCES: dict[str, list[str]] = {
    "gender": ["gender"],
    "full_name": ["name.title", "name.first", "name.last"],
    "birthdate": ["dob.date"],
    "age": ["dob.age"],
    "street": ["location.street.number", "location.street.name"],
    "city": ["location.city"],
    "state": ["location.state"],
    "country": ["location.country"],
    "postcode": ["location.postcode"],
    "timezone": ["location.timezone.offset", "location.timezone.description"],
    "email": ["email"],
    "nat": ["nat"],
}

DOC = "doc"


def payload_text(value: Column | str = "value") -> Column:
    """Payload bytes as UTF-8 text; null when null or not valid UTF-8."""
    text = (F.col(value) if isinstance(value, str) else value).cast("string")
    return F.when(F.is_valid_utf8(text), text)


# Stands behind the payload in the parsed array; a name that no profile has.
END_MARK = "end of payload"


def _wrapped(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit(f',{{"{END_MARK}":true}}]'))


def parse_payloads(
    messages: DataFrame,
    leaves: Iterable[str] | None = S.FLAT_LEAVES,
    *,
    carry: Sequence[str] = ("topic", "msg_partition", "msg_offset", "msg_ts"),
    postcode_type: T.DataType = T.IntegerType(),
    keep_required: bool = True,
    with_text: bool = False,
) -> DataFrame:
    """Parse each message once; adds ``doc``, the profile object or null.

    ``doc`` is null unless the payload is valid UTF-8 holding exactly one JSON
    value that is an object. Only ``leaves`` (and, with ``keep_required``, the
    required top-level fields) are materialised. ``carry`` lists the message
    columns kept beside it; ``with_text`` also keeps the decoded ``text``.
    """
    doc_schema = S.payload_schema(leaves, postcode_type=postcode_type, keep_required=keep_required)
    text = payload_text("value")
    marked = T.StructType([*doc_schema.fields, T.StructField(END_MARK, T.BooleanType())])
    docs = F.from_json(_wrapped(text), T.ArrayType(marked), JSON_OPTIONS)
    fields = [docs.alias("_docs")]
    if with_text:
        fields.append(text.alias("text"))
    parsed = messages.select(*carry, F.inline(F.array(F.struct(*fields))))
    whole = (F.size("_docs") == 2) & F.col("_docs")[1][END_MARK] & F.col("_docs")[0][END_MARK].isNull()
    first = F.col("_docs")[0]
    fields = F.struct(*[first[name].alias(name) for name in doc_schema.fieldNames()])
    one = F.when(whole & first.isNotNull(), fields if doc_schema.fields else first)
    out = [*carry, one.alias(DOC)]
    if with_text:
        out.append("text")
    return parsed.select(*out)


def field(path: str, doc: str = DOC) -> Column:
    """A payload leaf or object of the parsed document by dotted path."""
    return F.col(f"{doc}.{path}")


def is_kept(doc: str = DOC) -> Column:
    """The keep rule: an object whose required top-level fields are all non-null."""
    cond = F.col(doc).isNotNull()
    for name in S.REQUIRED_FIELDS:
        cond = cond & field(name, doc).isNotNull()
    return cond


def missing_required(doc: str = DOC) -> Column:
    """Names of the absent or null required fields, in report order."""
    return F.array_compact(
        F.array(*[F.when(field(n, doc).isNull(), F.lit(n)) for n in S.REQUIRED_FIELDS])
    )


def flat_column(name: str, doc: str = DOC) -> Column:
    """One flat profile column computed from the parsed document."""

    def f(path: str) -> Column:
        return field(path, doc)

    builders = {
        "gender": lambda: f("gender"),
        "full_name": lambda: C.full_name(f("name.title"), f("name.first"), f("name.last")),
        "birthdate": lambda: f("dob.date"),
        "age": lambda: f("dob.age"),
        "street": lambda: C.street_line(f("location.street.number"), f("location.street.name")),
        "city": lambda: f("location.city"),
        "state": lambda: f("location.state"),
        "country": lambda: f("location.country"),
        "postcode": lambda: f("location.postcode"),
        "timezone": lambda: C.timezone_label(
            f("location.timezone.offset"), f("location.timezone.description")
        ),
        "email": lambda: f("email"),
        "nat": lambda: f("nat"),
    }
    return builders[name]().alias(name)


def leaves_for(columns: Iterable[str], extra: Iterable[str] = ()) -> list[str]:
    """Payload leaves needed for the given flat columns plus extra leaves."""
    need: list[str] = []
    for c in columns:
        need.extend(FLAT_SOURCES[c])
    need.extend(extra)
    return [p for p in S.LEAF_PATHS if p in set(need)]


def kept_profiles(
    messages: DataFrame,
    columns: Sequence[str] = S.FLAT_COLUMNS,
    *,
    extra_leaves: Sequence[str] = (),
    postcode_type: T.DataType = T.IntegerType(),
    distinct: bool = True,
) -> DataFrame:
    """Kept messages with their position, ``msg_ts`` and the chosen flat columns.

    ``extra_leaves`` are added as columns named by their dotted path with dots
    replaced by underscores. With ``distinct`` each position appears once;
    jobs whose result ignores repeats (latest row per key, distinct counts)
    pass ``distinct=False`` and skip that shuffle.
    """
    parsed = parse_payloads(
        messages, leaves_for(columns, extra_leaves), postcode_type=postcode_type
    )
    kept = parsed.filter(is_kept())
    out = [
        "topic", "msg_partition", "msg_offset", "msg_ts",
        *[flat_column(c) for c in columns],
        *[field(p).alias(p.replace(".", "_")) for p in extra_leaves],
    ]
    rows = kept.select(*out)
    return rows.distinct() if distinct else rows


def flat_profiles(messages: DataFrame, *, text_postcode: bool = False) -> DataFrame:
    """One row per kept message: position, ``msg_ts`` and the 12 flat columns."""
    pc = T.StringType() if text_postcode else T.IntegerType()
    rows = kept_profiles(messages, S.FLAT_COLUMNS, postcode_type=pc)
    return rows.select("msg_partition", "msg_offset", "msg_ts", *S.FLAT_COLUMNS)


def kept_messages(messages: DataFrame) -> DataFrame:
    """Positions of kept messages with their timestamp and exact email."""
    rows = kept_profiles(messages, ["email"])
    return rows.select("msg_partition", "msg_offset", "msg_ts", "email")


def decoded_payloads(messages: DataFrame) -> DataFrame:
    """Each message with its payload as UTF-8 text (null if not UTF-8)."""
    return messages.select("msg_partition", "msg_offset", "msg_ts", payload_text("value").alias("value_text"))


def reject_reason(doc: str = DOC, text: str = "text") -> Column:
    """Why a message is not kept: the first rule that applies.

    Evaluated only on rows already known not to be kept, so the extra
    validity check of the text runs on rejects alone.
    """
    value = F.col("value")
    raw = value.cast("string")
    single_value = F.json_array_length(_wrapped(F.col(text))) == 2
    return (
        F.when(value.isNull(), F.lit("null_value"))
        .when(~F.is_valid_utf8(raw), F.lit("invalid_utf8"))
        .when(F.col(doc).isNotNull(), F.lit("missing_required"))
        .when(single_value, F.lit("not_object"))
        .otherwise(F.lit("invalid_json"))
    )


def classified_messages(messages: DataFrame, leaves: Iterable[str] | None = ()) -> DataFrame:
    """Every message with ``kept`` and, for rejects, ``reason`` and ``missing_fields``.

    Keeps the raw ``key`` and ``value`` so rejects can be quarantined as
    they arrived. Not de-duplicated.
    """
    carry = ("key", "value", "topic", "msg_partition", "msg_offset", "msg_ts")
    parsed = parse_payloads(messages, leaves, carry=carry, with_text=True)
    kept = is_kept()
    return parsed.select(
        *carry,
        DOC,
        kept.alias("kept"),
        F.when(~kept, reject_reason()).alias("reason"),
        F.when(~kept & F.col(DOC).isNotNull(), missing_required()).alias("missing_fields"),
    )


def rejected_messages(messages: DataFrame, *, with_raw: bool = False) -> DataFrame:
    """One row per distinct message that is not kept, with its reason."""
    cls = classified_messages(messages).filter(~F.col("kept"))
    cols = ["topic", "msg_partition", "msg_offset", "msg_ts", "reason", "missing_fields"]
    if with_raw:
        cols = ["key", "value", *cols]
    out = cls.select(*cols).distinct()
    if not with_raw:
        out = out.drop("topic")
    return out


def field_completeness(messages: DataFrame) -> DataFrame:
    """Per top-level field: parsed objects, and how many lack the field."""
    parsed = parse_payloads(messages, S.TOP_LEVEL_FIELDS)
    flags = [
        F.when(field(n).isNull(), 1).otherwise(0).cast("tinyint").alias(n)
        for n in S.TOP_LEVEL_FIELDS
    ]
    objects = (
        parsed.filter(F.col(DOC).isNotNull())
        .select("topic", "msg_partition", "msg_offset", *flags)
        .distinct()
    )
    totals = objects.agg(
        F.count(F.lit(1)).alias("objects"),
        *[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in S.TOP_LEVEL_FIELDS],
    )
    stack = ", ".join(f"'{n}', `{n}`" for n in S.TOP_LEVEL_FIELDS)
    long = totals.selectExpr(
        "objects", f"stack({len(S.TOP_LEVEL_FIELDS)}, {stack}) as (field, missing)"
    )
    return long.select(
        "field",
        (F.col("field") != "registered").alias("required"),
        "objects",
        F.col("missing").cast("long").alias("missing"),
    )
