"""Token counts and ids of whole texts, by a tokenizer file of the ``tokenizers`` library.

Texts are cut at places where a byte-level BPE tokenizer never joins what stands
on both sides: before white space that follows something else, and after an
ASCII letter that no letter follows. Each batch of about 4 MB is cut into such
units whatever its rows are, so a very long text is as good as many short
ones. Every distinct unit is encoded once and remembered, which is far less
work than encoding every text, with the same ids.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilekit.llm.text import small_batches, utf8_buffer

BATCH_BYTES = 4_000_000
# Memory for units and their ids that a worker remembers, and what an entry takes besides them.
REMEMBERED_BYTES, ENTRY_BYTES = 100_000_000, 200

SPACE = np.isin(np.arange(256), [*b" \t\n\r\v\f"])
LETTER = np.isin(np.arange(256), [*b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"])
# Bytes before the last one of white space beyond ASCII.
WIDE_SPACE = np.isin(np.arange(256), [0xC2, 0x9A, 0x80, 0x81])


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class UnitEncoder:
    """Token ids of texts, unit by unit. Added tokens inside texts count as the library has it."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task, one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        added = self.tokenizer.get_added_tokens_decoder()
        self.special = re.compile(b"|".join(re.escape(t.content.encode()) for t in added.values()) or b"(?!)")
        # Text on either side of an added token is encoded apart, so one can stand between units.
        self.border = next(iter(added.items()), None)
        self.known: dict[bytes, bytes] = {}  # ids as 32-bit numbers
        self.used = 0

    def _cuts(self, offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
        cut = np.zeros(len(data) + 1, bool)
        if len(data) > 1:
            space, letter = SPACE[data], LETTER[data]
            cut[1:-1] = letter[:-1] & ~letter[1:] & (data[1:] < 128) | space[1:] & ~space[:-1]
            cut[2:-1] &= ~(WIDE_SPACE[data[:-2]] & (data[1:-1] >= 128))
            for m in self.special.finditer(data):
                cut[m.start() + 1 : m.end()] = False
        cut[offsets] = True
        return np.flatnonzero(cut)

    def _learn(self, units: list[bytes]) -> None:
        if self.used > REMEMBERED_BYTES:
            self.known, self.used = {}, 0
        units = [u for u in units if u not in self.known]
        plain = [u for u in units if self.border and not self.special.search(u)]
        for at in range(0, len(plain), 50_000):
            part = plain[at : at + 50_000]
            number, token = self.border
            text = token.content.encode().join(part).decode(errors="replace")
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
            ends = np.append(np.flatnonzero(ids == number), len(ids)) * 4
            starts, packed = np.append(0, ends[:-1] + 4), ids.tobytes()
            self.known.update(zip(part, (packed[a:b] for a, b in zip(starts.tolist(), ends.tolist()))))
        rest = [u for u in units if u not in self.known]
        for u, e in zip(rest, self.tokenizer.encode_batch([u.decode(errors="replace") for u in rest], add_special_tokens=False)):
            self.known[u] = np.array(e.ids, np.uint32).tobytes()
        self.used += sum(ENTRY_BYTES + len(u) + len(self.known[u]) for u in units)

    def _units(self, cuts: np.ndarray, data: np.ndarray) -> Iterator[tuple[int, np.ndarray, list[bytes]]]:
        """For about ``BATCH_BYTES`` at a time: the first unit, each unit's entry, and the entries' ids."""
        first, last = 0, len(cuts) - 1
        while first < last:
            end = min(last, max(first + 1, int(np.searchsorted(cuts, cuts[first] + BATCH_BYTES))))
            spans = pa.py_buffer(np.ascontiguousarray(cuts[first : end + 1], np.int64))
            found = pa.Array.from_buffers(pa.large_binary(), end - first, [None, spans, pa.py_buffer(data)]).dictionary_encode()
            words = found.dictionary.to_pylist()
            if not all(map(self.known.__contains__, words)):
                self._learn(words)
            yield first, found.indices.to_numpy(), [self.known[w] for w in words]
            first = end

    def counts(self, texts: pa.Array) -> np.ndarray:
        offsets, data = utf8_buffer(texts)
        cuts = self._cuts(offsets, data)
        before = np.zeros(len(cuts), np.int64)
        for first, entry, ids in self._units(cuts, data):
            before[first + 1 : first + 1 + len(entry)] = (np.array([len(i) for i in ids]) // 4)[entry]
        before = before.cumsum()
        return np.diff(before[np.searchsorted(cuts, offsets)])

    def ids(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Each text's ids in turn; holds no more than one text and one batch of ids."""
        offsets, data = utf8_buffer(texts)
        cuts = self._cuts(offsets, data)
        row_ends = np.searchsorted(cuts, offsets)[1:].tolist()
        row, waiting = 0, []
        while row < len(row_ends) and row_ends[row] == 0:
            yield np.zeros(0, np.uint32)
            row += 1
        for first, entry, ids in self._units(cuts, data):
            sizes = np.array([len(i) for i in ids]) // 4
            flat, starts = np.frombuffer(b"".join(ids), np.uint32), np.cumsum(sizes) - sizes
            size = sizes[entry]
            ends = np.append(0, size.cumsum())
            got = flat[np.repeat(starts[entry] - ends[:-1], size) + np.arange(ends[-1])]
            at = 0
            while row < len(row_ends) and row_ends[row] <= first + len(entry):
                end = int(ends[row_ends[row] - first])
                yield np.concatenate([*waiting, got[at:end]]) if waiting else got[at:end]
                row, at, waiting = row + 1, end, []
            if at < len(got):
                waiting.append(got[at:])


def token_counts(
    docs: DataFrame, tokenizer: str, *, id_col: str = "doc_id", text_col: str = "text", limit: int = 512
) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every document; only lengths leave the tasks.

    Null and empty texts have none. Repeated rows each return a row. An empty
    table gives an empty result. ``tokenizer`` is a byte-level BPE file that every
    executor can read.
    """
    narrow = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = UnitEncoder(tokenizer)
        for batch in small_batches(batches, 1, BATCH_BYTES):
            counts = encoder.counts(batch.column(1))
            sizes = np.diff(utf8_buffer(batch.column(1))[0])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), pa.array(counts), pa.array(counts > limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    kind = narrow.schema["doc_id"].dataType.simpleString()
    return narrow.mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")
