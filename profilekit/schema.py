"""Schemas of the profile pipeline, declared once.

The payload is one JSON profile per message. Every leaf is nullable. Eleven
top-level fields must be present and non-null for a message to be kept;
``registered`` is optional. The flat profile keeps 16 of the 34 leaves.

Parsing uses a schema pruned to the leaves a job needs: unneeded required
objects are parsed as empty structs, which keeps their null test while
skipping the work of building their members.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import types as T

# Landed topic: Kafka's record columns, with the position renamed.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_ts", T.TimestampType()),
    ]
)

POSITION = ["topic", "msg_partition", "msg_offset"]

# Every payload leaf in document order, with its type.
PAYLOAD_LEAVES: list[tuple[str, T.DataType]] = [
    ("gender", T.StringType()),
    ("name.title", T.StringType()),
    ("name.first", T.StringType()),
    ("name.last", T.StringType()),
    ("location.street.number", T.IntegerType()),
    ("location.street.name", T.StringType()),
    ("location.city", T.StringType()),
    ("location.state", T.StringType()),
    ("location.country", T.StringType()),
    ("location.postcode", T.IntegerType()),
    ("location.coordinates.latitude", T.StringType()),
    ("location.coordinates.longitude", T.StringType()),
    ("location.timezone.offset", T.StringType()),
    ("location.timezone.description", T.StringType()),
    ("email", T.StringType()),
    ("login.uuid", T.StringType()),
    ("login.username", T.StringType()),
    ("login.password", T.StringType()),
    ("login.salt", T.StringType()),
    ("login.md5", T.StringType()),
    ("login.sha1", T.StringType()),
    ("login.sha256", T.StringType()),
    ("dob.date", T.StringType()),
    ("dob.age", T.IntegerType()),
    ("registered.date", T.StringType()),
    ("registered.age", T.IntegerType()),
    ("phone", T.StringType()),
    ("cell", T.StringType()),
    ("id.name", T.StringType()),
    ("id.value", T.StringType()),
    ("picture.large", T.StringType()),
    ("picture.medium", T.StringType()),
    ("picture.thumbnail", T.StringType()),
    ("nat", T.StringType()),
]
LEAF_PATHS = [path for path, _ in PAYLOAD_LEAVES]

TOP_LEVEL_FIELDS = [
    "gender", "name", "location", "email", "login", "dob",
    "registered", "phone", "cell", "id", "picture", "nat",
]
# Top-level fields that must be non-null for a message to be kept, in report order.
REQUIRED_FIELDS = [
    "gender", "name", "location", "email", "login", "dob",
    "phone", "cell", "id", "picture", "nat",
]
# Top-level fields that hold objects rather than scalars.
OBJECT_FIELDS = {"name", "location", "login", "dob", "registered", "id", "picture"}

# Leaves feeding the flat profile columns.
FLAT_LEAVES = [
    "gender", "name.title", "name.first", "name.last", "dob.date", "dob.age",
    "location.street.number", "location.street.name", "location.city",
    "location.state", "location.country", "location.postcode",
    "location.timezone.offset", "location.timezone.description", "email", "nat",
]

FLAT_COLUMNS = [
    "gender", "full_name", "birthdate", "age", "street", "city",
    "state", "country", "postcode", "timezone", "email", "nat",
]
# The flat columns compared between versions of one person's profile.
PROFILE_VALUE_COLUMNS = [c for c in FLAT_COLUMNS if c != "email"]

FLAT_SCHEMA = T.StructType(
    [
        T.StructField("gender", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("birthdate", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("street", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("postcode", T.IntegerType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("nat", T.StringType()),
    ]
)

STORED_PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("email", T.StringType()),
        *[f for f in FLAT_SCHEMA.fields if f.name != "email"],
        T.StructField("written_at", T.TimestampType()),
    ]
)

METRIC_DOC_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.StringType()),
        T.StructField("collection", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("nat", T.StringType()),
        T.StructField("user_count", T.LongType()),
        T.StructField("email_domain", T.StringType()),
        T.StructField("domain_count", T.LongType()),
        T.StructField("avg_age", T.DoubleType()),
        T.StructField("age_sum", T.LongType()),
        T.StructField("age_count", T.LongType()),
    ]
)

ERASURE_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("email", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("channel", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)

ACCESS_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("email", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("channel", T.StringType()),
    ]
)

RETENTION_RULE_SCHEMA = T.StructType(
    [
        T.StructField("field_path", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("personal", T.BooleanType()),
        T.StructField("needed", T.BooleanType()),
        T.StructField("retention_days", T.IntegerType()),
    ]
)

# The three aggregate logs, in one long layout: one row per (collection, batch, label).
METRIC_LOG_SCHEMA = T.StructType(
    [
        T.StructField("collection", T.StringType()),
        T.StructField("batch_day", T.DateType()),
        T.StructField("label", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("age_sum", T.LongType()),
        T.StructField("age_count", T.LongType()),
        T.StructField("avg_age", T.DoubleType()),
    ]
)

AVERAGE_AGE = "average_age"
NATIONALITY_COUNTS = "user_count_by_nationality"
DOMAIN_COUNTS = "common_email_domains"
COLLECTIONS = [AVERAGE_AGE, NATIONALITY_COUNTS, DOMAIN_COUNTS]


def payload_schema(
    leaves: Iterable[str] | None = None,
    *,
    postcode_type: T.DataType = T.IntegerType(),
    keep_required: bool = True,
) -> T.StructType:
    """Payload schema holding ``leaves`` (all 34 when None).

    ``leaves`` may also name top-level fields, which are then present even
    when none of their members is wanted.

    With ``keep_required`` every required top-level field is present, so the
    keep rule can be tested; required objects with no wanted leaf become empty
    structs. ``postcode_type`` may be ``StringType`` to keep text postcodes, or
    ``VariantType`` to see which JSON type a postcode had.
    """
    wanted = list(LEAF_PATHS if leaves is None else leaves)
    unknown = set(wanted) - set(LEAF_PATHS) - set(TOP_LEVEL_FIELDS)
    if unknown:
        raise ValueError(f"unknown payload leaves: {sorted(unknown)}")
    types = dict(PAYLOAD_LEAVES)
    types["location.postcode"] = postcode_type

    tree: dict = {}
    for path in LEAF_PATHS:  # document order
        if path not in wanted:
            continue
        node = tree
        parts = path.split(".")
        for part in parts[:-1]:
            node = node.setdefault(part, {})
        node[parts[-1]] = types[path]
    tops = [t for t in TOP_LEVEL_FIELDS if t in wanted]
    if keep_required:
        tops += REQUIRED_FIELDS
    for top in tops:
        if top not in tree:
            tree[top] = {} if top in OBJECT_FIELDS else T.StringType()

    def build(node: dict) -> T.StructType:
        return T.StructType(
            [
                T.StructField(name, build(v) if isinstance(v, dict) else v)
                for name, v in node.items()
            ]
        )

    ordered = {k: tree[k] for k in TOP_LEVEL_FIELDS if k in tree}
    return build(ordered)
