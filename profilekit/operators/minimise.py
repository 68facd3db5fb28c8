"""Messages without the personal data that the processing does not need."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from profilekit import schema as S
from profilekit.operators import parse as P


def needless_leaves(rules: DataFrame) -> list[str]:
    """Payload leaves that are personal and not needed; the email stays, as it keys the table."""
    due = rules.filter(F.col("personal") & ~F.col("needed") & F.col("field_path").isin(S.LEAF_PATHS))
    return sorted({r["field_path"] for r in due.select("field_path").collect()} - {"email"})  # leaves of the layout only


def minimised_messages(messages: DataFrame, needless: list[str]) -> DataFrame:
    """Each message once, with ``needless`` leaves of its payload emptied and listed in ``emptied``.

    A leaf becomes empty text, or null where the layout has a number. Messages that
    are not kept feed no profile, so their payload goes whole.
    """
    # A variant keeps a postcode as the number or text that it was.
    parsed = P.parse_payloads(
        messages, None, carry=("key", *S.POSITION, "msg_ts"), postcode_type=T.VariantType()
    )
    kinds = dict(S.PAYLOAD_LEAVES)

    def held(path: str) -> Column:
        value = P.field(path)
        if path == "location.postcode":
            value = F.try_variant_get(value, "$", "string")
        return value.isNotNull() & (value.cast("string") != "")

    def rest(fields: T.StructType, prefix: str = "") -> Column:
        """The parsed object again, needless leaves emptied; an object that is null stays null."""
        columns = []
        for member in fields:
            path = prefix + member.name
            value = P.field(path)
            if isinstance(member.dataType, T.StructType):
                value = F.when(value.isNotNull(), rest(member.dataType, f"{path}."))
            elif path in needless:
                empty = F.lit("") if kinds[path] == T.StringType() else F.lit(None).cast(member.dataType)
                value = F.when(held(path), empty).otherwise(value)
            columns.append(value.alias(member.name))
        return F.struct(*columns)

    doc = rest(parsed.schema[P.DOC].dataType)
    listed = F.array_compact(F.array(*[F.when(held(p), F.lit(p)) for p in needless])) if needless else F.array()
    none = F.array().cast("array<string>")
    return parsed.select(
        *S.POSITION,
        "msg_ts",
        "key",
        F.when(P.is_kept(), F.encode(F.to_json(doc), "UTF-8")).alias("value"),
        F.when(P.is_kept(), listed.cast("array<string>")).otherwise(none).alias("emptied"),
    ).distinct()
