"""Formatted conversations read back as they were, control strings inside texts included."""

from __future__ import annotations

import hashlib
import random

from profilekit.llm.chat import PART, chat_digests, format_chats, read_chats, text_part

# All made up for the test: fragments that make control strings once they stand together.
FRAGMENTS = ["<", "|", "<|", "|end|>", "end", "|>", "&", "<&|", "<|turn|>", "user", "<|body|>", "plain words", "\n", "é", ""]


def messages(spark, rows):
    return spark.createDataFrame(rows, f"conv_id long, turn int, role string, parts array<{PART}>")


def test_texts_spread_over_parts_read_back(spark):
    pick = random.Random(6)
    rows = []
    for conv in range(60):
        for turn in range(pick.randrange(1, 4)):
            parts = [("text", "".join(pick.choices(FRAGMENTS, k=3)), None, None) for _ in range(pick.randrange(5))]
            rows.append((conv, turn, pick.choice(["user", "assistant", "<|end|>"]), parts))
    rows += [(90, 0, None, None), (90, None, "assistant", [("text", None, None, None)])]
    got = {r.conv_id: r for r in read_chats(format_chats(messages(spark, rows))).collect()}
    for conv in {r[0] for r in rows}:
        turns = sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is None, r[1]))
        want = [(r[2] or "", "".join(p[1] or "" for p in r[3] or [])) for r in turns]
        assert [tuple(t) for t in got[conv].turns] == want
        assert got[conv].trained_text == "".join(t for role, t in want if role == "assistant")


def test_attachments(spark):
    parts = [("text", "see <", None, None), ("image", None, "a.png", 2), ("text", "|end|> and", None, None), ("audio", None, "b.wav", None), ("odd|><|end|>", None, "c", 1)]
    formatted = format_chats(messages(spark, [(1, 0, "user", parts)]))
    assert [tuple(a) for a in formatted.first().attachments] == [(0, 1, "image", "a.png", 512), (0, 2, "audio", "b.wav", 25), (0, 3, "odd|><|end|>", "c", 0)]
    assert read_chats(formatted).first().turns[0].text == "see <<|image:1|>|end|> and<|audio:2|><|odd____end__:3|>"


def test_digests_over_the_table(spark, odd):
    rows = spark.read.parquet(f"{odd}/conversations.parquet").select("conv_id", "turn", "role", "text")
    got = {r.conv_id: r for r in chat_digests(format_chats(rows.withColumn("parts", text_part(rows["text"])))).collect()}
    found = rows.collect()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert set(got) == {r.conv_id for r in found}
    for conv, digests in got.items():
        own = sorted((r for r in found if r.conv_id == conv), key=lambda r: (r.turn is None, r.turn, r.role or "", r.text or ""))
        trained = "".join(r.text or "" for r in own if r.role == "assistant")
        assert digests.n_turns == len(own) and digests.turns_sha256 == sha("".join(f"{r.role or ''}\n{r.text or ''}\n" for r in own))
        assert (digests.loss_chars, digests.loss_sha256) == (len(trained), sha(trained))


def test_empty_table(spark):
    assert chat_digests(format_chats(messages(spark, []))).collect() == []
