"""The stages that drop duplicates keep one row of each group, whatever ids the rows have."""

from __future__ import annotations

from collections import Counter

import pytest

from profilekit.llm.exact_dedup import drop_copies
from profilekit.llm.simhash import drop_near_duplicates

LONG = " ".join(f"word{i}" for i in range(400))
ROWS = [
    (1, "Same text", "a"), (2, "same text", "b"), (2, "same text", "b"),  # the last two are equal rows
    (2, "another text, same id", "c"), (None, "without an id", "d"), (None, "Without an id", "e"),
    (None, "alone without an id", "f"), (3, None, "g"), (4, "", "h"), (5, LONG, "i"), (6, LONG.upper(), "j"),
]


@pytest.mark.parametrize("unique", [True, False])
@pytest.mark.parametrize("drop,last", [(drop_copies, True), (drop_near_duplicates, False)])
def test_one_row_of_each_group_stays(spark, drop, last, unique):
    rows = [(i, t, s) for i, (_, t, s) in enumerate(ROWS)] if unique else ROWS
    docs = spark.createDataFrame(rows, "doc_id long, text string, count string").repartition(3)
    kept = drop(docs)
    assert kept.schema == docs.schema
    got = [tuple(r) for r in kept.collect()]
    assert not Counter(got) - Counter(rows)
    lower = lambda text: (text or "").lower()
    assert sorted(lower(r[1]) for r in got) == sorted({lower(r[1]) for r in rows})
    for i, text, _ in got:
        ids = [r[0] for r in rows if lower(r[1]) == lower(text) and r[0] is not None]
        assert i == ((max if last else min)(ids) if ids else None)


@pytest.mark.parametrize("drop", [drop_copies, drop_near_duplicates])
def test_empty_table(spark, drop):
    assert drop(spark.createDataFrame([], "doc_id long, text string")).collect() == []
