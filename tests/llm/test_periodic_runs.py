"""Runs of repeated words against a search over every period in plain Python."""

from __future__ import annotations

import hashlib
import random
import re
from fractions import Fraction

import pytest

from profilekit.llm.periodic_runs import find_runs, strongest_runs


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_runs(words: list[str], shortest: int = 6, repeats: int = 4) -> list[tuple]:
    found = {}
    for period in range(1, len(words) // repeats + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                length = i - start + period
                if i > start and length >= max(shortest, repeats * period):
                    found.setdefault((start, length), period)  # the smallest period comes first
                start = i + 1
    return sorted((s, n, p) for (s, n), p in found.items())


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Texts over few words in which random stretches are made to repeat, and odd rows."""
    pick = random.Random(4)
    texts = []
    for _ in range(300):
        words = pick.choices([["a"], ["a", "b"], ["a", "b", "c"], [f"w{i}" for i in range(40)]][pick.randrange(4)], k=pick.randrange(1, 150))
        for _ in range(pick.randrange(3)):
            a, b = sorted(pick.choices(range(len(words) + 1), k=2))
            period = pick.randrange(1, (b - a) // 4 + 2)
            for i in range(a, b):
                words[i] = words[a + (i - a) % period]
        texts.append(pick.choice([" ", "\n", " \t "]).join(words))
    texts += [None, "", " \v\f ", "x", "A a A a A a A a", "né " * 9, " ".join(["one", "two", "three"] * 40_000), "  " * 7]
    return list(enumerate(texts))


def test_runs(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("text", "text as collapsed", "doc_id", "1 as runs")
    got = {r.doc_id: r for r in find_runs(docs.repartition(3)).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        words, want = words_of(text), plain_runs(words_of(text)) if len(text or "") < 9999 else [(0, 120_000, 3)]
        assert [tuple(r) for r in got[i].runs] == want, text
        dropped = {k for s, n, p in want for k in range(s + p, s + n)}
        assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)


def test_strongest_run_and_digests(spark, rows):
    docs = spark.createDataFrame(rows[:300], "doc_id long, text string")
    got = {r.doc_id: r for r in strongest_runs(find_runs(docs)).collect()}
    for i, text in rows[:300]:
        want = plain_runs(words_of(text))
        best = min(want, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None, None, None))
        assert (got[i].n_runs, got[i].start, got[i].length, got[i].period) == (len(want), *best)
        assert got[i].exponent_milli == (1000 * best[1] // best[2] if want else None)
        assert got[i].runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in sorted(want, key=lambda r: (r[0], r[2]))).encode()).hexdigest()


def test_empty_table(spark):
    assert find_runs(spark.createDataFrame([], "doc_id string, text string")).collect() == []
