"""Packing tokenised documents into sequences of equal length and equal cost.

Training a sequence costs an amount linear in its tokens plus attention that is
quadratic in the length of each piece. Every document is cut into full
sequences first. What remains of a group of documents is then dealt out, most
costly first, each to the sequence with the lowest cost that still has room; a
piece that fits nowhere whole is cut over the sequences with room. A group gets
no more sequences than its tokens need, so its padding stays under one
sequence. Tasks pack the documents they read, in groups of up to 8,192, so no
text or id is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilekit.llm.text import small_batches
from profilekit.llm.tokens import UnitEncoder

GROUP_ROWS = 8192
# Cost of a piece of n tokens: n + n^2 / QUADRATIC.
QUADRATIC = 4096
# Ids of full sequences that a task gathers before it hands them on, a bound on its memory.
HELD_IDS = 2_000_000

PIECE = "start long, length long, ids array<int>, doc_tokens long, sequence_id long, offset long"


def deal(lengths: list[int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place pieces shorter than ``capacity``: ``(piece, start in it, length, sequence, offset there)``.

    Uses ``ceil(sum / capacity)`` sequences, the fewest possible.
    """
    count = -(-sum(lengths) // capacity)
    room, cost = np.full(count, capacity), np.zeros(count)
    placed = []
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        start, left = 0, lengths[piece]
        while left:
            open_ = room >= left
            if open_.any():
                to = int(np.where(open_, cost, np.inf).argmin())
            else:
                to = int(room.argmax())
            size = min(left, int(room[to]))
            placed.append((piece, start, size, to, capacity - int(room[to])))
            room[to] -= size
            cost[to] += size + size * size / QUADRATIC
            start, left = start + size, left - size
    return placed


def pack(
    docs: DataFrame,
    tokenizer: str,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 1024,
    end_id: int = 0,
) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    A document is its token ids and then ``end_id``, so null and empty texts are one
    token. ``ids`` are the piece's own, ``start`` counts the document's ids before them
    and ``offset`` the sequence's: a sequence is the ids of its pieces by ``offset``.
    Repeated rows are packed each on their own. An empty table gives an empty result.
    """
    narrow = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = narrow.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", *(c.split()[0] for c in PIECE.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = UnitEncoder(tokenizer)
        next_id = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []
        parts: list[np.ndarray] = []
        tails: list[tuple] = []
        id_type = pa.int64()

        def piece(doc, ids, start, size, total, sequence, offset, base=0):
            parts.append(ids[start : start + size])
            rows.append((doc, base + start, size, total, sequence, offset))

        def ready() -> pa.RecordBatch:
            nonlocal rows, parts
            doc, *numbers = list(zip(*rows)) or [()] * 6
            start, size, *rest = (pa.array(c, pa.int64()) for c in numbers)
            ends = np.cumsum([0, *map(len, parts)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *parts], dtype=np.int32, casting="unsafe"))
            rows, parts = [], []
            return pa.RecordBatch.from_arrays([pa.array(doc, id_type), start, size, ids, *rest], names)

        def flush() -> pa.RecordBatch:
            nonlocal next_id, tails
            placed = deal([len(t[1]) for t in tails], capacity)
            for i, start, size, to, offset in placed:
                doc, ids, base, total = tails[i]
                piece(doc, ids, start, size, total, next_id + to, offset, base)
            next_id += 1 + max((p[3] for p in placed), default=-1)
            tails = []
            return ready()

        for batch in small_batches(batches, 1):
            id_type = batch.schema.field(0).type
            for doc, ids in zip(batch.column(0).to_pylist(), encoder.ids(batch.column(1))):
                ids = np.append(ids, np.uint32(end_id))
                full = len(ids) // capacity * capacity
                for start in range(0, full, capacity):
                    piece(doc, ids, start, capacity, len(ids), next_id, 0)
                    next_id += 1
                    if len(rows) * capacity >= HELD_IDS:
                        yield ready()
                if full < len(ids):
                    tails.append((doc, ids[full:].copy(), full, len(ids)))
                if len(tails) >= GROUP_ROWS:
                    yield flush()
        yield flush()

    return narrow.mapInArrow(run, f"doc_id {kind}, {PIECE}")
