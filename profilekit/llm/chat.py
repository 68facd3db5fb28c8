"""Chat formatting with typed content parts.

A message is a list of parts: text, image, audio or document. A visitor turns
them into one text in which every attachment stands as a numbered placeholder,
and records what each placeholder refers to and how many tokens it will expand
to. Turns are then marked with control strings::

    <|turn|>role<|body|>text<|end|>

Control strings are the only places where ``<`` and ``|`` meet. A text that
holds ``<|`` gets an ampersand in between, and one that already holds ``<&|``
one more, so every text can be restored exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, BODY, END = "<|turn|>", "<|body|>", "<|end|>"

# Tokens that one unit of an attachment expands to: image tiles, seconds of audio, document pages.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 800}

PART = "struct<type:string,text:string,ref:string,units:int>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(&*)\|", r"<&$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<&(&*)\|", r"<$1|")


def text_part(text: Column) -> Column:
    """A plain text as the parts of a message."""
    nothing = F.lit(None)
    part = F.struct(F.lit("text").alias("type"), text.alias("text"), nothing.alias("ref"), nothing.alias("units"))
    return F.array(part.cast(PART))


def _placeholder(part: Column, number: Column) -> Column:
    plain = F.regexp_replace(part["type"], "[<|>&]", "_")
    return F.concat(F.lit("<|"), plain, F.lit(":"), number.cast("string"), F.lit("|>"))


def format_chats(
    messages: DataFrame,
    *,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    parts_col: str = "parts",
    trained_role: str = "assistant",
) -> DataFrame:
    """One row per conversation: ``conv_id, segments, attachments``.

    ``segments`` holds the formatted text in order as ``(text, trained)``; joined it is
    the training text, and the trained segments are the loss mask. ``attachments`` holds
    ``(turn, number, type, ref, tokens)`` for every placeholder; numbers count within a
    turn. Turns go by number, null last, then by role and content; repeated rows stay.
    Null roles, texts and part lists are empty, an unknown part type expands to no
    tokens, a null number of units is one. An empty table gives an empty result.
    """
    parts = F.coalesce(F.col(parts_col), F.array().cast(f"array<{PART}>"))
    attached = F.filter(parts, lambda p: p["type"] != "text")
    # The visitor: the n-th attachment becomes placeholder n. Texts between two attachments are
    # escaped as one, as a control string could be spread over them.
    body = F.aggregate(
        parts,
        F.struct(F.lit("").alias("done"), F.lit("").alias("open"), F.lit(0).alias("seen")),
        lambda now, p: F.when(
            F.coalesce(p["type"], F.lit("text")) == "text",
            F.struct(now["done"].alias("done"), F.concat(now["open"], F.coalesce(p["text"], F.lit(""))).alias("open"), now["seen"].alias("seen")),
        ).otherwise(
            F.struct(
                F.concat(now["done"], escape(now["open"]), _placeholder(p, now["seen"] + 1)).alias("done"),
                F.lit("").alias("open"),
                (now["seen"] + 1).alias("seen"),
            )
        ),
        lambda now: F.concat(now["done"], escape(now["open"])),
    )
    per_unit = F.create_map(*[F.lit(x) for pair in TOKENS_PER_UNIT.items() for x in pair])
    references = F.transform(
        attached,
        lambda p, i: F.struct(
            (i + 1).alias("number"),
            p["type"].alias("type"),
            p["ref"].alias("ref"),
            (F.coalesce(F.try_element_at(per_unit, p["type"]), F.lit(0)) * F.coalesce(p["units"], F.lit(1))).alias("tokens"),
        ),
    )
    turns = messages.select(
        F.col(conv_col).alias("conv_id"),
        F.struct(
            F.col(turn_col).isNull().alias("unnumbered"),
            F.col(turn_col).alias("turn"),
            F.coalesce(F.col(role_col), F.lit("")).alias("role"),
            body.alias("body"),
            references.alias("references"),
        ).alias("turn"),
    )
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    def segment(text: Column, trained: Column) -> Column:
        return F.struct(text.alias("text"), trained.alias("trained"))

    segments = F.flatten(
        F.transform(
            "turns",
            lambda t: F.array(
                segment(F.concat(F.lit(TURN), escape(t["role"]), F.lit(BODY)), F.lit(False)),
                segment(t["body"], t["role"] == trained_role),
                segment(F.lit(END), F.lit(False)),
            ),
        )
    )
    attachments = F.flatten(
        F.transform("turns", lambda t: F.transform(t["references"], lambda r: F.struct(t["turn"].alias("turn"), r["number"].alias("number"), r["type"].alias("type"), r["ref"].alias("ref"), r["tokens"].alias("tokens"))))
    )
    return ordered.select("conv_id", segments.alias("segments"), attachments.alias("attachments"))


def read_chats(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: ``conv_id, text, turns (role, text), trained_text``.

    Turns come from the joined text alone, the trained text from the loss mask.
    Placeholders of attachments stay in the texts as they are.
    """
    text = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    joined = formatted.select("conv_id", "segments", text.alias("text"))
    pieces = F.split("text", r"<\|turn\|>")
    turns = F.transform(
        F.filter(pieces, lambda _, i: i > 0),
        lambda p: F.struct(
            unescape(F.substring_index(p, BODY, 1)).alias("role"),
            unescape(F.substring_index(F.substring_index(p, BODY, -1), END, 1)).alias("text"),
        ),
    )
    trained = F.transform(F.filter("segments", lambda s: s["trained"]), lambda s: unescape(s["text"]))
    return joined.select("conv_id", "text", turns.alias("turns"), F.array_join(trained, "").alias("trained_text"))


def chat_digests(formatted: DataFrame) -> DataFrame:
    """What a formatted conversation holds, in figures and digests computed from reading it back."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_chats(formatted).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("trained_text").cast("long").alias("loss_chars"),
        F.sha2("trained_text", 256).alias("loss_sha256"),
        F.char_length("text").cast("long").alias("formatted_chars"),
    )
