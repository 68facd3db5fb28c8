"""All data held about one person, found through every identifier they used.

A person is known by emails, login ids, phone and cell numbers. Each kept message
links the identifiers it holds, and links are followed to the end. Only digests
of identifiers, and the emails, are shuffled or written on the way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profilekit import schema as S
from profilekit.functions import columns as C
from profilekit.operators import parse as P
from profilekit.operators.linkage import LINK_LEAVES, smallest_linked
from profilekit.session import shared_dir

LEAVES = ["email", *LINK_LEAVES]


def _digest(kind: str, value: Column) -> Column:
    return F.when(value != "", F.unhex(F.sha2(F.concat(F.lit(f"{kind}:"), value), 256)))


def email_ident(email: Column | str) -> Column:
    """The identifier of an email in any case, with or without surrounding space."""
    return _digest("email", C.normalized_email(email))


def payload_idents() -> list[Column]:
    """Identifiers in a parsed payload; null where it has none."""
    return [email_ident(P.field("email")), *[_digest(kind, P.field(path)) for path, kind in LINK_LEAVES.items()]]


def identified_messages(messages: DataFrame, carry: Sequence[str] = S.POSITION) -> DataFrame:
    """The columns ``carry`` of kept messages, with their ``idents`` and normalised ``email``."""
    kept = P.parse_payloads(messages, LEAVES, carry=carry).filter(P.is_kept())
    return kept.select(
        *carry, F.array_compact(F.array(*payload_idents())).alias("idents"), C.normalized_email(P.field("email")).alias("email")
    )


def linked_identifiers(identified: DataFrame) -> DataFrame:
    """``ident, email, subject`` for every identifier in kept messages; ``email`` is null for other kinds."""
    shared_dir(identified.sparkSession)  # makes sure reliable checkpoints have a folder
    records = identified.select("idents", "email").distinct()
    edges = records.select(
        F.unhex(F.sha2(F.array_join(F.transform("idents", F.hex), ""), 256)).alias("node"),
        F.explode("idents").alias("via"),
        "email",
    ).checkpoint()
    labels = smallest_linked(edges.select("node", "via"))
    named = F.when(F.col("via") == email_ident("email"), F.col("email"))
    return edges.join(labels, "node").select(F.col("via").alias("ident"), named.alias("email"), F.col("label").alias("subject")).distinct()


def requested_subjects(requests: DataFrame, linked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``request_id, subject`` of each request with an email, and ``ident, email, subject`` of these subjects.

    An email that no kept message holds is a subject of its own.
    """
    asked = requests.select("request_id", C.normalized_email("email").alias("email"), email_ident("email").alias("ident"))
    asked = asked.filter(F.col("ident").isNotNull())
    found = asked.join(linked.select("ident", "subject"), "ident", "left").withColumn("subject", F.coalesce("subject", "ident"))
    subjects = found.select("subject").distinct()
    idents = linked.join(subjects, "subject", "left_semi").select("ident", "email", "subject")
    return found.select("request_id", "subject"), idents.union(found.select("ident", "email", "subject")).distinct()


def stored_rows_of(stored: DataFrame, idents: DataFrame) -> DataFrame:
    """Stored rows whose email belongs to a subject, with that ``subject``."""
    return stored.withColumn("ident", email_ident("email")).join(idents.select("ident", "subject"), "ident").drop("ident")


def places_of(identified: DataFrame, idents: DataFrame) -> DataFrame:
    """Each message of ``identified`` that holds an identifier of a subject, without its identifiers but with that ``subject``."""
    place = [c for c in identified.columns if c not in ("idents", "email")]
    held = identified.select(*place, F.explode(F.array_distinct("idents")).alias("ident"))
    return held.join(idents.select("ident", "subject"), "ident").select(*place, "subject").distinct()


def message_positions_of(messages: DataFrame, idents: DataFrame, *, kept_only: bool) -> DataFrame:
    """Distinct position and ``subject`` of messages that hold an identifier of a subject.

    With ``kept_only`` the payloads of kept messages count; otherwise those of all
    messages, and their keys as well.
    """
    if kept_only:
        return places_of(identified_messages(messages), idents)
    parsed = P.parse_payloads(messages, LEAVES, carry=("key", *S.POSITION), keep_required=False)
    own = F.array_compact(F.array(email_ident(P.payload_text("key")), *payload_idents()))
    return places_of(parsed.select(*S.POSITION, own.alias("idents")), idents)


def exported_messages(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """The flat columns and payload of kept messages at ``positions``, each once per subject."""
    parsed = P.parse_payloads(messages, S.FLAT_LEAVES, carry=("value", *S.POSITION, "msg_ts")).filter(P.is_kept())
    flat = parsed.select(*S.POSITION, F.col("msg_ts").alias("held_at"), *[P.flat_column(c) for c in S.FLAT_COLUMNS], "value")
    return flat.join(positions, S.POSITION).dropDuplicates([*S.POSITION, "subject"])
