"""Ranked search against scores worked out term by term in plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from profilekit.llm import lexical_search as S
from profilekit.llm import queries as Q

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text: str | None) -> Counter:
    return Counter(re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or ""))


def plain_ranks(docs: list[tuple], items: list[tuple], k: int = 20) -> list[tuple]:
    bags = [(i, terms_of(t)) for i, t in docs]
    total, length = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    held = Counter(t for _, b in bags for t in b)
    found = []
    for item, text in items:
        scores = []
        for i, bag in bags:
            m = 100 - 25 + 25 * bag.total() * total // max(1, length)
            score = sum(
                n * math.floor(1000 * math.log((2 * total + 2) / (2 * held[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 12 * m))
                for t, n in terms_of(text).items() if bag[t]
            )
            if score > 0:
                scores.append((-score, i is None, i))
        found += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scores)[:k], 1)]
    return found


def test_over_the_tables(spark, sf_mid, odd):
    for folder in (sf_mid, odd):
        docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
        items = spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()
        got = Q.benchmark_search(spark, folder)
        assert got.dtypes == [("item_id", "bigint"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
        assert sorted(map(tuple, got.collect())) == sorted(plain_ranks(docs, items))


@pytest.mark.parametrize("block", [3, 2000])
def test_ties_odd_rows_and_blocks(spark, block, monkeypatch):
    monkeypatch.setattr(S, "BLOCK_QUERIES", block)
    monkeypatch.setattr(S, "COLUMNS", 7)
    pick = random.Random(8)
    vocabulary = [f"t{i}" for i in range(30)] + ["É", "é", "Ab", "aB"]
    text = lambda n: pick.choice([" ", "-", "\n"]).join(pick.choices(vocabulary, k=n))
    docs = [(i, text(pick.randrange(12))) for i in range(150)] + [(i, "tie tie") for i in range(200, 240)]
    docs += [(None, "tie tie"), (500, None), (501, ""), (502, " .,;"), (503, "lone " * 50_000)]
    items = [(i, text(pick.randrange(1, 9))) for i in range(12)] + [(20, "tie"), (21, None), (22, "?!"), (23, "absent"), (24, "Lone t1 t1")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("1 as query", "text", "doc_id", "2 as score").repartition(4)
    asked = spark.createDataFrame(items, "item_id long, text string").selectExpr("text", "item_id", "3 as doc_id")
    got = S.rank_documents(frame, asked, k=5).collect()
    assert sorted(map(tuple, got)) == sorted(plain_ranks(docs, items, 5))


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert S.rank_documents(empty, asked).collect() == []
    assert S.rank_documents(asked.withColumnRenamed("item_id", "doc_id"), asked.limit(0)).collect() == []


def test_shared_terms_are_added_once():
    common = {b"a": 1, b"b": 1, b"c": 2, b"d": 1}
    shared = S.share_sums([Counter(common | {bytes([200 + i]): 1}) for i in range(40)])
    # The four common terms make three sums for all queries, and each query adds its own term.
    assert sum(len(a) for a, _ in shared.steps) == 3 + 40
