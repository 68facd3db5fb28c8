"""Packed pieces carry the token ids that a model trains on."""

from __future__ import annotations

from collections import defaultdict

from tokenizers import Tokenizer

from profilekit.llm import packing
from profilekit.llm.tokens import tokenizer_path


def test_sequences_hold_the_ids_of_every_document(spark, monkeypatch):
    # Texts made up for the test: empty, null, short and longer than several sequences.
    texts = [None, "", "One short text.", "Counting words, one after the other. " * 40, "again and again " * 90]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").coalesce(1)
    monkeypatch.setattr(packing, "HELD_IDS", 64)
    rows = packing.pack(docs, tokenizer_path(), capacity=32, end_id=0).collect()

    tokenizer = Tokenizer.from_file(tokenizer_path())
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: r.start):
        assert len(r.ids) == r.length
        documents[r.doc_id] += r.ids
    for r in sorted(rows, key=lambda r: r.offset):
        assert len(sequences[r.sequence_id]) == r.offset
        sequences[r.sequence_id] += r.ids
    assert documents == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    assert max(map(len, sequences.values())) <= 32
