"""Toxic documents are dropped by their own text."""

from __future__ import annotations

import time
import tracemalloc

import numpy as np
import pyarrow as pa

from profilekit.llm.toxicity import SIZE, Model, Restorer, _scored, drop_toxic


def test_rows_that_share_or_lack_an_id_are_judged_apart(spark):
    # Texts and labels made up for the test; "blorgfest" stands for an insult.
    clean, toxic = "The garden was quiet in the morning, number {}.", "You are a blorgfest and nothing else, number {}."
    rows = [(i, (toxic if i % 2 else clean).format(i), i) for i in range(200)]
    known = spark.createDataFrame([(i, i % 2) for i, _, _ in rows], "doc_id long, toxic int")
    twins = [(None, toxic.format(500), 500), (None, clean.format(501), 501), (900, toxic.format(502), 502), (900, clean.format(503), 503)]
    docs = spark.createDataFrame(rows + twins, "doc_id long, text string, place int")
    kept = drop_toxic(docs, known)
    assert kept.schema == docs.schema
    assert sorted(map(tuple, kept.collect()), key=lambda r: r[2]) == [r for r in rows if r[0] % 2 == 0] + [twins[1], twins[3]]


def test_spaced_spelling_with_digits_is_restored():
    # Made up for the test; each text is restored alone and beside others.
    restorer = Restorer(np.ones((SIZE, SIZE, SIZE), np.float32))
    restorer.decode = lambda span: "<>"
    texts = ["1 d 1 0 t", "so 1 d 1 0 t", "é 1 é", "“a b c”", "a b c", "Plain words at a time", "1 2", "", "x"]
    want = [restorer.restore(t.lower()) for t in texts]
    assert want[:5] == ["<>", "so <>", "<>", "“<>”", "<>"]
    assert restorer.column(pa.array(texts)).to_pylist() == want
    assert [restorer.column(pa.array([t]))[0].as_py() for t in texts] == want


def test_very_long_unbroken_texts_are_restored_in_linear_time():
    # Letters without a disguise, with one at the end, and spaced ones; all made up for the test.
    restorer = Restorer(np.ones((SIZE, SIZE, SIZE), np.float32))
    plain = "abcdefghij" * 50_000
    texts = [plain, plain + "xxx", "a " * 100_000 + "b"]
    begin = time.process_time()
    assert restorer.column(pa.array([*texts, "sooo"])).to_pylist() == [plain, plain + "x", "ab", "so"]
    assert time.process_time() - begin < 60


def test_scoring_needs_little_memory_beside_a_large_batch():
    # Made up for the test: a batch of 8 MB and evidence at arbitrary places.
    places = np.arange(5, 8_000_000, 1_601)
    model = Model(np.ones((SIZE, SIZE, SIZE), np.float32), 0.1, places, np.full(len(places), 9), np.zeros(len(places), np.int64))
    batch = pa.RecordBatch.from_pydict({"text": [f"The garden was quiet in the morning, number {i}. " * 40 for i in range(4_000)]})
    tracemalloc.start()
    try:
        rows = sum(len(score) for _, score in _scored(model, iter([batch]), 0))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == len(batch)
    assert peak < 64_000_000
