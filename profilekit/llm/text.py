"""Text helpers shared by the corpus operators."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """Null as empty, and A-Z alone lower-cased: other letters stay as they are."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def utf8_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """An Arrow text column as (row offsets, all bytes), null as empty, without copying the text."""
    column = column.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or column.buffers()[2] is None:
        return np.zeros(len(column) + 1, np.int64), np.zeros(0, np.uint8)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return offsets - offsets[0], data


def small_batches(batches: Iterator[pa.RecordBatch], column: int, most_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut batches so that their texts hold about ``most_bytes``, or are a single text."""
    for batch in batches:
        offsets, start = utf8_buffer(batch.column(column))[0], 0
        while start < len(batch):
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most_bytes, "right")) - 1)
            yield batch.slice(start, end - start)
            start = end


def span_mask(accepts: str) -> np.ndarray:
    """Which of the 256 byte values belong to words, by a regular expression over single ASCII characters."""
    return np.array([b >= 128 or bool(re.fullmatch(accepts, chr(b))) for b in range(256)])


WORD_BYTES = span_mask(WORD)


def split_words(texts: pa.Array, inside: np.ndarray = WORD_BYTES, lower: bool = True) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Words of a batch of texts: ``(first word of each row and the end, entry of each word, distinct words)``.

    A word is a longest run of bytes that ``inside`` accepts; with ``lower``, A-Z alone are lower-cased.
    """
    offsets, data = utf8_buffer(texts)
    kept = inside[data]
    starts = kept.copy()
    starts[1:] &= ~kept[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    starts[edges] = kept[edges]  # rows stand next to each other without a gap
    rows = np.searchsorted(np.flatnonzero(starts), offsets)
    packed = data[kept]
    if lower:
        packed = packed + 32 * ((packed >= 65) & (packed <= 90)).astype(np.uint8)
    spans = np.append(np.flatnonzero(starts[kept]), len(packed))
    words = pa.Array.from_buffers(pa.large_binary(), len(spans) - 1, [None, pa.py_buffer(spans), pa.py_buffer(packed)])
    found = words.dictionary_encode()
    return rows, found.indices.to_numpy(), found.dictionary.to_pylist()
