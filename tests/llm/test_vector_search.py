"""Exact vector search over many shards and blocks of queries."""

from __future__ import annotations

import numpy as np

from profilekit.llm import vector_search as V


def test_blocks_meet_shards_without_the_driver(spark, monkeypatch):
    monkeypatch.setattr(V, "SHARD_ROWS", 40)
    monkeypatch.setattr(V, "QUERY_ROWS", 5)
    vectors = np.random.default_rng(2).integers(-3, 4, (300, 3))
    vectors[7] = 300_000  # beyond 16 bits once quantized
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    found = V.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), every=10, k=4)
    want = []
    for q in range(0, 300, 10):
        best = sorted((-int(vectors[q] @ v) * 256 * 256, i) for i, v in enumerate(vectors) if i != q)[:4]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    # A broadcast would collect a copy of all queries for every shard.
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, found.collect())) == want
