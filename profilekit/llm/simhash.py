"""Near-duplicate detection by SimHash fingerprints, compared exactly.

Equal fingerprints are joined first, so copies cost one comparison. The distinct
ones are then sorted into tiles by the population counts of their four 16-bit
quarters. Two fingerprints that differ in r bits have counts that differ by at
most r in all, so tile pairs further apart are skipped and the others compared
in full by exclusive-or and bit counts. A tile too large for one task is split.
Every task reports the groups it finds, not their pairs.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from profilekit.llm.components import smallest_reachable
from profilekit.session import run_dir, shared_dir

# Fingerprints of a tile that one task compares with all their neighbours.
TILE_ROWS = 16_384


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """A bit is set if more than half of the shingles' hashes have it; no words: zero."""
    words = (text or "").encode(errors="surrogatepass").lower().split()  # bytes: A-Z and ASCII white space only
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(shingle_words, len(words))
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - size + 1].tolist()
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, ends[size - 1 :].tolist())], np.uint64)
    votes = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65_536 + 1):
        votes += np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``doc_id, bits``: the 64 bits as a signed long."""
    narrow = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return narrow.mapInArrow(run, f"doc_id {narrow.schema['doc_id'].dataType.simpleString()}, bits long")


def _groups(own: np.ndarray, others: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is within the radius of an ``own`` fingerprint, at most one for each fingerprint."""
    every = np.concatenate([own, others])
    label = np.arange(len(every))
    for at in range(0, len(own), 256):
        a, b = np.nonzero(np.bitwise_count(own[at : at + 256, None] ^ every[None, :]) <= radius)
        a += at
        while len(a := a[apart := label[a] != label[b]]):
            b = b[apart]
            np.minimum.at(label, np.maximum(label[a], label[b]), np.minimum(label[a], label[b]))
            while (label != label[label]).any():
                label = label[label]
    linked = np.flatnonzero(label != np.arange(len(every)))
    return every[linked], every[label[linked]]


def near_links(bits: DataFrame, radius: int, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links ``(a, b)`` that connect the distinct fingerprints ``bits`` exactly as all pairs within the radius would."""
    quarters = [F.bit_count(F.shiftrightunsigned("bits", 16 * q).bitwiseAND(F.lit(0xFFFF))) for q in range(4)]
    tiled = bits.select("bits", *[c.cast("int").alias(f"q{i}") for i, c in enumerate(quarters)])
    keys = ["q0", "q1", "q2", "q3"]
    # At most 17^4 tiles, however many fingerprints there are.
    tiles = tiled.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / tile_rows).cast("int").alias("parts")).checkpoint()
    near = [d for d in itertools.product(range(-radius, radius + 1), repeat=4) if sum(map(abs, d)) <= radius and d >= (0, 0, 0, 0)]
    steps = F.array(*[F.struct(*[F.lit(x).alias(k) for k, x in zip(keys, d)]) for d in near])
    # A fingerprint is compared in its own tile and visits those after it within reach.
    visits = (
        tiled.withColumn("step", F.explode(steps))
        .select("bits", *[(F.col(k) + F.col(f"step.{k}")).alias(k) for k in keys], F.expr("step = named_struct('q0', 0, 'q1', 0, 'q2', 0, 'q3', 0)").alias("own"))
        .join(F.broadcast(tiles), keys)
        .withColumn("home", F.pmod(F.xxhash64("bits"), F.col("parts")).cast("int"))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("bits", *keys, "part", (F.col("own") & (F.col("home") == F.col("part"))).alias("own"))
    )

    def compare(tile: pa.Table) -> pa.Table:
        values = tile.column("bits").to_numpy().view(np.uint64)
        own = tile.column("own").to_numpy()
        a, b = _groups(values[own], values[~own], radius)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return visits.groupBy(*keys, "part").applyInArrow(compare, "a long, b long")


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, radius: int) -> DataFrame:
    """``doc_id, bits, label, component_id, component_size``; ``label`` tells the groups apart."""
    spark = docs.sparkSession
    shared_dir(spark)
    folder = run_dir(spark, "simhash")
    fingerprints(docs, id_col=id_col, text_col=text_col, shingle_words=shingle_words).write.parquet(folder)
    marked = spark.read.parquet(folder)
    distinct = marked.groupBy("bits").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies")).checkpoint()
    labels = smallest_reachable(near_links(distinct.select("bits"), radius))
    grouped = distinct.join(labels.withColumnRenamed("node", "bits"), "bits", "left").withColumn("label", F.coalesce("label", "bits"))
    sizes = grouped.groupBy("label").agg(F.min("first_id").alias("component_id"), F.sum("copies").alias("component_size"))
    found = grouped.join(sizes, "label").select("bits", "label", "component_id", "component_size")
    return marked.join(found, "bits").select("doc_id", "bits", "label", "component_id", "component_size")


def near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """``doc_id, fingerprint, component_id, component_size`` for every document.

    ``component_id`` is the smallest id that a chain of links reaches; documents whose
    fingerprints differ in at most ``radius`` bits are linked. Null, empty and blank
    texts have fingerprint zero and link like any other. Rows that repeat an id each
    return a row. An empty table gives an empty result.
    """
    return _grouped(docs, id_col, text_col, shingle_words, radius).select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """One document of each group, with the smallest id, all columns unchanged.

    Rows whose id is null or repeated are told apart by their fingerprints; of those that
    agree in both, any one stays.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "drop_near_duplicates")
    _grouped(docs, id_col, text_col, shingle_words, radius).select("doc_id", "bits", "label").write.parquet(folder)
    marked = spark.read.parquet(folder)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "bits")).alias("first")
    kept = marked.groupBy("label").agg(first).select(F.col("first.doc_id").alias("_id"), F.col("first.bits").alias("_bits"))
    unclear = marked.groupBy("doc_id").count().filter("count > 1 or doc_id is null").select(F.col("doc_id").alias("_unclear")).checkpoint()
    if unclear.isEmpty():
        return docs.join(kept, docs[id_col] == kept["_id"], "left_semi")
    same = docs[id_col].eqNullSafe(unclear["_unclear"])
    clear = docs.join(unclear, same, "left_anti").join(kept, docs[id_col] == kept["_id"], "left_semi")
    whole = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    others = docs.join(unclear, same, "left_semi").select(whole)
    text = docs.columns.index(text_col)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(t.as_py(), shingle_words) for t in batch.column(0).field(text)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(bits, np.uint64).view(np.int64))], ["row", "bits"])

    told = others.mapInArrow(mark, T.StructType([*others.schema, T.StructField("bits", T.LongType())]))
    found = told.join(kept, told["row"][id_col].eqNullSafe(kept["_id"]) & (told["bits"] == kept["_bits"]))
    return clear.union(found.dropDuplicates(["_id", "_bits"]).select("row.*"))
