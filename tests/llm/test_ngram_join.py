"""Similar n-gram sets against all pairs in plain Python."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest

from profilekit.llm import ngram_join as J


def plain_sets(rows: list[tuple], words: int) -> list[frozenset]:
    found = []
    for _, text in rows:
        own = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        found.append(frozenset(tuple(own[i : i + words]) for i in range(max(1, len(own) - words + 1))) if own else frozenset())
    return found


def plain_classes(rows: list[tuple], words: int, percent: int) -> list[tuple]:
    sets = plain_sets(rows, words)
    label = [i for i, _ in rows]
    links = [(a, b) for a, b in combinations(range(len(rows)), 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while any(label[a] != label[b] for a, b in links):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return sorted((i, len(s), c) for (i, _), s, c in zip(rows, sets, label))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Near copies of one text, a passage that many texts share, and odd rows; all words are made up."""
    pick = random.Random(5)
    word = lambda: "".join(pick.choices("abcdefgh", k=4))
    text = lambda n: [word() for _ in range(n)]
    base, passage = text(90), text(40)
    texts = []
    for _ in range(60):
        copy = list(base)
        for _ in range(pick.randrange(5)):
            copy[pick.randrange(90)] = word()
        texts.append(" ".join(copy))
    texts += [" ".join(text(pick.randrange(30)) + passage + text(pick.randrange(4))) for _ in range(60)]
    texts += [None, "", " \n\t ", "One", "one", "one two", "ONE\x0btwo", "one two", "É é", "é é", " ".join(text(30_000)), base[0] * 50]
    return list(enumerate(texts, 100))


@pytest.mark.parametrize("words,percent", [(4, 85), (5, 80), (1, 95)])
def test_classes(spark, rows, words, percent, monkeypatch):
    monkeypatch.setattr(J, "BLOCK_SETS", 16)
    monkeypatch.setattr(J, "FREQUENT", 8)
    monkeypatch.setattr(J, "VERY_FREQUENT", 24)
    monkeypatch.setattr(J, "BUCKET_ENTRIES", 500)
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("text", "doc_id", "1 as name", "2 as size")
    got = J.ngram_classes(docs.repartition(5), words=words, percent=percent).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == plain_classes(rows, words, percent)


def test_empty_table_and_missing_ids(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert J.ngram_classes(docs).collect() == []
    rows = [(None, "a b c"), (7, "A B C"), (7, "A B C"), (None, None), (None, "x")]
    got = J.ngram_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(
        map(str, [(None, 1, 7, 3), (7, 1, 7, 3), (7, 1, 7, 3), (None, 0, None, 1), (None, 1, None, 1)])
    )


def test_few_frequent_ngrams_known(spark, rows, monkeypatch):
    monkeypatch.setattr(J, "KNOWN_FREQUENT", 10)
    monkeypatch.setattr(J, "FREQUENT", 8)
    got = J.ngram_classes(spark.createDataFrame(rows, "doc_id long, text string"), words=4, percent=85).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == plain_classes(rows, 4, 85)


def test_similar_sets_share_a_key():
    pick = np.random.default_rng(3)
    held = pick.choice([1, 2, 20, 100, 900], 5000, p=[0.05, 0.05, 0.1, 0.5, 0.3])
    tried = 0
    for _ in range(800):
        grams = pick.choice(5000, pick.integers(1, 120), replace=False)
        other = np.unique(np.append(pick.permutation(grams)[: int(len(grams) * 0.95)], pick.choice(5000, len(grams) // 20)))
        held[np.intersect1d(grams, other)] = np.maximum(held[np.intersect1d(grams, other)], 2)
        common = len(np.intersect1d(grams, other))
        if len(other) and common < len(grams) and 100 * common >= 80 * (len(grams) + len(other) - common):
            tried += 1
            shared = [s[held[s] > 1] for s in (grams, other)]
            keys = [J.index_keys(len(s), own.astype(np.uint64), held[own], 80) for s, own in zip((grams, other), shared)]
            assert len(np.intersect1d(*keys))
    assert tried > 300


@pytest.mark.parametrize("common,linked", [(850_006, 1), (850_005, 0)])
def test_long_texts_at_the_limit(common, linked):
    union = 1_000_007  # 85% of it are 850,005.95
    sizes = np.array([common, union])
    grams = np.concatenate([np.arange(common), np.arange(union)])
    assert len(J.similar(sizes, np.repeat([0, 1], sizes), grams, 85)[0]) == linked
