"""Data checks on messages: stated age against birth date, postcode JSON types,
and daily ingest quality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from profilekit.functions import columns as C
from profilekit.operators import parse as P

# Variant type names of a JSON integer: whole numbers, however wide.
INTEGER_VARIANT_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(\d+,0\))$"

REJECT_REASONS = ["null_value", "invalid_utf8", "invalid_json", "not_object", "missing_required"]


def age_checks(flat: DataFrame) -> DataFrame:
    """Adds ``computed_age`` (completed years from the birth date to the UTC day of
    ``msg_ts``) and ``age_matches`` (stated and computed equal, or both null)."""
    born = C.birth_date("birthdate")
    computed = C.completed_years(born, C.utc_day("msg_ts"))
    matches = F.coalesce(F.col("age") == computed, F.col("age").isNull() & computed.isNull())
    return flat.withColumn("computed_age", computed).withColumn("age_matches", matches)


def age_mismatch_by(checked: DataFrame, key: str = "nat") -> DataFrame:
    """Per key: messages, age mismatches and birth dates that are not usable dates."""
    return checked.groupBy(key).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(~F.col("age_matches")).alias("mismatched"),
        F.count_if(F.col("computed_age").isNull()).alias("unparseable"),
    )


def postcode_kinds(messages: DataFrame) -> DataFrame:
    """Per nationality: kept messages whose postcode is a JSON integer, JSON text, or missing.

    The postcode is parsed as a variant, so its JSON type survives the parse.
    """
    parsed = P.parse_payloads(messages, ["nat", "location.postcode"], postcode_type=T.VariantType())
    pc = P.field("location.postcode")
    kind = F.schema_of_variant(pc)
    rows = (
        parsed.filter(P.is_kept())
        .select(
            "topic", "msg_partition", "msg_offset",
            P.field("nat").alias("nat"),
            F.when(pc.isNull() | F.is_variant_null(pc), "missing")
            .when(kind.rlike(INTEGER_VARIANT_TYPES), "numeric")
            .when(kind == "STRING", "text")
            .otherwise("other")
            .alias("kind"),
        )
        .distinct()
    )
    return rows.groupBy("nat").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("kind") == "numeric").alias("numeric"),
        F.count_if(F.col("kind") == "text").alias("text"),
        F.count_if(F.col("kind") == "missing").alias("missing"),
    )


def reject_rate_by_day(messages: DataFrame) -> DataFrame:
    """Per UTC day of msg_ts: distinct messages, kept, and rejects per reason."""
    cls = P.classified_messages(messages)
    per_message = cls.select(
        "topic", "msg_partition", "msg_offset", C.utc_day("msg_ts").alias("batch_day"), "kept", "reason"
    ).distinct()
    return per_message.groupBy("batch_day").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if("kept").alias("kept"),
        *[F.count_if(F.col("reason") == r).alias(r) for r in REJECT_REASONS],
    )
