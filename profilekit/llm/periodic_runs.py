"""Passages in which a text repeats itself: every maximal run of a short period.

The suffixes of a batch of texts are sorted by prefix doubling, which ranks all
blocks of 1, 2, 4, ... words on the way. A run of period ``q`` holds an aligned
block of at least ``q`` words whose next occurrence lies exactly ``q`` further, in
the window beside it: its occurrences there form a progression with that
difference. So every repeated dyadic block asks a wavelet tree over the suffix
array for its next occurrence, and a distance within the block's length is a
candidate period. The ranks then tell how far the period reaches both ways.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilekit.llm.text import small_batches, split_words

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class WaveletTree:
    """Whole numbers below their count; finds the next greater one within a range of places."""

    def __init__(self, values: np.ndarray):
        self.bits = range(max(1, int(len(values) - 1).bit_length()) - 1, -1, -1)
        self.ones = []
        for bit in self.bits:
            one = (values >> bit & 1).astype(bool)
            self.ones.append(np.append(np.int32(0), np.cumsum(one, dtype=np.int32)))
            values = np.concatenate([values[~one], values[one]])

    def successor(self, low: np.ndarray, high: np.ndarray, above: np.ndarray) -> np.ndarray:
        """The smallest value greater than ``above`` at places ``low`` up to ``high``, or -1."""
        order = self._up_to(low, high, above)
        none = order >= high - low
        return np.where(none, -1, self._smallest(low, high, np.where(none, 0, order)))

    def _up_to(self, low: np.ndarray, high: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many values in the range are at most ``most``."""
        count = np.zeros(len(low), np.int64)
        for bit, ones in zip(self.bits, self.ones):
            low_ones, high_ones, zeros = ones[low], ones[high], len(ones) - 1 - ones[-1]
            right = (most >> bit & 1).astype(bool)
            count += np.where(right, (high - low) - (high_ones - low_ones), 0)
            low = np.where(right, zeros + low_ones, low - low_ones)
            high = np.where(right, zeros + high_ones, high - high_ones)
        return count + (high - low)

    def _smallest(self, low: np.ndarray, high: np.ndarray, order: np.ndarray) -> np.ndarray:
        """The value with ``order`` smaller ones in the range."""
        value = np.zeros(len(low), np.int64)
        for bit, ones in zip(self.bits, self.ones):
            low_ones, high_ones, zeros = ones[low], ones[high], len(ones) - 1 - ones[-1]
            left = (high - low) - (high_ones - low_ones)
            right = order >= left
            order = np.where(right, order - left, order)
            value |= right.astype(np.int64) << bit
            low = np.where(right, zeros + low_ones, low - low_ones)
            high = np.where(right, zeros + high_ones, high - high_ones)
        return value


class Blocks:
    """Ranks of all blocks of 1, 2, 4, ... words, equal for equal blocks of one text, and the suffix array."""

    def __init__(self, rows: np.ndarray, words: np.ndarray):
        count = len(words)
        self.begin = np.repeat(rows[:-1], np.diff(rows))
        self.end = np.repeat(rows[1:], np.diff(rows))
        self.suffixes = np.argsort(self.begin * np.int64(words.max() + 1) + words, kind="stable")
        keys = self.begin[self.suffixes] * np.int64(words.max() + 1) + words[self.suffixes]
        rank, places, members = np.zeros(count, np.int64), np.arange(count), self.suffixes
        self.ranks: list[np.ndarray] = []
        # For each length, the places in the suffix array whose block occurs again, and the size of its group.
        self.repeated: list[tuple[np.ndarray, np.ndarray]] = []
        size = 1
        while True:
            first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            held = np.diff(np.append(first, len(keys)))
            rank[members] = np.repeat(places[first], held)
            self.ranks.append(rank.astype(np.int32))
            again = np.repeat(held > 1, held)
            places, members = places[again], members[again]
            self.repeated.append((places, np.repeat(held, held)[again]))
            if not len(places):
                return
            after = members + size
            behind = np.where(after < self.end[members], rank[np.minimum(after, count - 1)] + 1, 0)
            keys = rank[members] * np.int64(count + 1) + behind
            order = np.argsort(keys, kind="stable")
            keys, members = keys[order], members[order]
            self.suffixes[places] = members
            size *= 2

    def reach(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from ``a`` and from ``b > a`` on are the same."""
        start = b
        for level in range(len(self.ranks) - 1, -1, -1):
            size, rank = 1 << level, self.ranks[level]
            room = b + size <= self.end[start]
            same = room & (rank[a] == rank[np.where(room, b, 0)])
            a, b = a + size * same, b + size * same
        return b - start

    def reach_back(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words before ``a`` and before ``b > a`` are the same."""
        start, begin = a, self.begin[a]
        for level in range(len(self.ranks) - 1, -1, -1):
            size, rank = 1 << level, self.ranks[level]
            room = a - size >= begin
            same = room & (rank[np.where(room, a - size, 0)] == rank[np.where(room, b - size, 0)])
            a, b = a - size * same, b - size * same
        return start - a


def runs(rows: np.ndarray, words: np.ndarray, shortest: int, repeats: int) -> np.ndarray:
    """``(start, length, period)`` of every run in word numbers of the whole batch, sorted."""
    found = [np.zeros((0, 3), np.int64)]
    blocks = Blocks(rows, words) if len(words) else None
    if blocks and len(blocks.repeated) > 1 and len(blocks.repeated[1][0]):
        # The tree holds what two-word blocks need: those that occur again, numbered by position.
        places = blocks.repeated[1][0]
        positions = np.sort(blocks.suffixes[places])
        tree = WaveletTree(np.searchsorted(positions, blocks.suffixes[places]))
        for level in range(1, len(blocks.repeated)):
            size, (own, held) = 1 << level, blocks.repeated[level]
            at = blocks.suffixes[own]
            aligned = at % (size // 2) == 0
            at, held = at[aligned], held[aligned]
            low = np.searchsorted(places, blocks.ranks[level][at])
            after = tree.successor(low, low + held, np.searchsorted(positions, at))
            period = np.where(after < 0, 0, positions[after] - at)
            near = (period <= size) & (period > (size // 2 if level > 1 else 0))
            at, period = at[near], period[near]
            start = at - blocks.reach_back(at, at + period)
            length = at + period + blocks.reach(at, at + period) - start
            long = (length >= shortest) & (length >= repeats * period)
            found.append(np.stack([start, length, period], axis=1)[long])
    return np.unique(np.concatenate(found)[:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]


def find_runs(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shortest: int = 6, repeats: int = 4
) -> DataFrame:
    """``doc_id, runs, collapsed`` for every document.

    ``runs`` lists ``(start, length, period)`` in words, by start and period, of every
    stretch with smallest period ``period`` that no word beside it extends, of ``shortest`` words
    and ``repeats`` periods at least (4 or more). ``collapsed`` is the text with
    only the first period of each run, its words joined by single spaces. Null, empty and
    blank texts have no run and collapse to an empty text. Repeated rows each return a row.
    An empty table gives an empty result. A task needs about 200 bytes for each word of
    4 MB of text, or of a single longer one.
    """
    if repeats < 4:
        raise ValueError("repeats must be 4 or more: shorter runs need not hold an aligned block")
    narrow = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            rows, entry, distinct = split_words(batch.column(1), lower=False)
            found = runs(rows, entry.astype(np.int64), shortest, repeats)
            start, length, period = found.T
            change = np.zeros(len(entry) + 1, np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, start + length, -1)
            kept = np.cumsum(change)[:-1] == 0
            texts = [b" ".join([distinct[w] for w in entry[a:b][kept[a:b]].tolist()]) for a, b in itertools.pairwise(rows.tolist())]
            ends = np.searchsorted(start, rows)
            first = np.repeat(rows[:-1], np.diff(ends))
            values = pa.StructArray.from_arrays([pa.array(start - first), pa.array(length), pa.array(period)], fields=list(RUN))
            listed = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
            yield pa.RecordBatch.from_arrays([batch.column(0), listed, pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    kind = narrow.schema["doc_id"].dataType.simpleString()
    return narrow.mapInArrow(run, f"doc_id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def strongest_runs(found: DataFrame) -> DataFrame:
    """How many runs a document has, the one that repeats most often, and digests of all runs and of the collapsed text.

    Repetitions compare exactly, as fractions; of equal ones the first run counts.
    """
    better = lambda best, r: F.when(best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"]), r).otherwise(best)
    best = F.reduce("runs", F.lit(None).cast("struct<start:long,length:long,period:long>"), better)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
