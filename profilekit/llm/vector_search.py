"""Exact top-k search by inner product with one KD-tree per shard.

All vectors are dealt into shards of bounded size, and each shard builds a tree:
median splits along the widest dimension, and for every node the tightest box
around its vectors. The largest product a query can reach inside a box follows
from the box alone. A query walks each tree from the most promising box on and
stops where no box can beat its k-th best score so far. It first searches one
shard, and carries that k-th score into all others.

Queries travel in blocks, so every task holds one tree and one block. Each block has
to meet each tree. Tasks read both from storage for that; collecting either on the
driver, or shuffling a copy of the queries for every shard, would not scale.
"""

from __future__ import annotations

import heapq
import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profilekit.session import run_dir

SHARD_ROWS = 16_384
QUERY_ROWS = 4_096
LEAF_ROWS = 512


def quantize(vector: Column) -> Column:
    """floor(256 x) for every component; null for a vector that is null or holds a null, NaN or infinity."""
    sound = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    return F.when(sound, F.transform(vector, lambda x: F.floor(x.cast("double") * 256).cast("long")))


def _matrix(vectors: list, width: int = 0) -> np.ndarray:
    """Rows padded with zeros to one width, which changes no inner product."""
    width = max([width, *map(len, vectors)])
    if all(len(v) == width for v in vectors):
        return np.array(vectors, np.int64).reshape(len(vectors), width)
    return np.array([[*v, *[0] * (width - len(v))] for v in vectors], np.int64).reshape(len(vectors), width)


class Tree:
    """A KD-tree over integer vectors: leaves are slices of the reordered rows."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.lexsort((ids,))
        self.spans, self.children, low, high = [], [], [], []
        todo = [(0, len(ids), None)]
        while todo:
            start, end, parent = todo.pop()
            node, inside = len(self.spans), vectors[order[start:end]]
            if parent is not None:
                self.children[parent].append(node)
            self.spans.append((start, end))
            self.children.append([])
            low.append(inside.min(0))
            high.append(inside.max(0))
            if end - start > LEAF_ROWS and (high[-1] > low[-1]).any():
                widest, middle = int((high[-1].astype(float) - low[-1]).argmax()), (end - start) // 2
                order[start:end] = order[start:end][np.argpartition(inside[:, widest], middle)]
                todo += [(start, start + middle, node), (start + middle, end, node)]
        self.ids, self.vectors = ids[order], vectors[order]
        self.low, self.high = np.array(low), np.array(high)

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, floors: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """``(query row, vec_id, score)`` of up to k best for each query, leaving out scores below its floor."""
        width = max(queries.shape[1], self.vectors.shape[1])

        def pad(m: np.ndarray) -> np.ndarray:
            return np.pad(m, ((0, 0), (0, width - m.shape[1])))

        queries, rows, low, high = pad(queries), pad(self.vectors), pad(self.low), pad(self.high)
        largest = float(np.abs(queries).max(initial=0)) * float(np.abs(rows.astype(float)).max(initial=0)) * width
        if largest < 2**53:  # then floating-point products and sums are exact, and faster
            queries, rows, low, high = (m.astype(float) for m in (queries, rows, low, high))
        # Largest product within each box: every component at its better end.
        up, down = np.maximum(queries, 0).astype(float), np.minimum(queries, 0).astype(float)
        bounds = up @ high.T.astype(float) + down @ low.T.astype(float)
        bounds += np.abs(bounds) * 1e-9
        for row in range(len(queries)):
            best: list[tuple[int, int]] = []  # (score, -vec_id), the worst first
            floor, bound = floors[row], bounds[row]
            frontier = [(-bound[0], 0)]
            while frontier:
                most, node = heapq.heappop(frontier)
                if -most < floor:
                    break
                if self.children[node]:
                    for child in self.children[node]:
                        if bound[child] >= floor:
                            heapq.heappush(frontier, (-bound[child], child))
                    continue
                start, end = self.spans[node]
                scores = rows[start:end] @ queries[row]
                near = np.flatnonzero(scores >= floor)
                if len(near) > 4 * k:  # keep the k best and their ties
                    near = near[scores[near] >= np.partition(scores[near], -k - 1)[-k - 1]]
                found = [(int(scores[i]), -int(self.ids[start + i])) for i in near if self.ids[start + i] != ids[row]]
                best = heapq.nlargest(k, best + found)
                if len(best) == k:
                    floor = max(floor, best[-1][0])
            for score, vec_id in best:
                yield row, -vec_id, score


def _packed(ids: np.ndarray, vectors: np.ndarray) -> bytes:
    """Ids and vectors as bytes, vectors in the narrowest integers that hold them."""
    low, high = int(vectors.min(initial=0)), int(vectors.max(initial=0))
    narrow = next(t for t in (np.int16, np.int32, np.int64) if np.iinfo(t).min <= low and high <= np.iinfo(t).max)
    out = io.BytesIO()
    np.savez(out, ids=ids, vectors=vectors.astype(narrow))
    return out.getvalue()


def _unpacked(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    data = np.load(io.BytesIO(packed))
    return data["ids"], data["vectors"].astype(np.int64)


def top_k(
    vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", every: int = 50, k: int = 5
) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each id divisible by ``every`` the k best other vectors.

    Scores are inner products of ``quantize``d vectors, ties go to the smaller id.
    Unsound vectors take no part, nor do rows without an id; of vectors of different
    lengths the shorter is filled up with zeros. Rows that repeat an id stand for one
    candidate each, but never for their own query. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    folder = run_dir(spark, "vector_search")
    sound = vectors.select(F.col(id_col).cast("long").alias("vec_id"), quantize(F.col(vector_col)).alias("vector")).dropna()
    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    dealt = sound.withColumn("shard", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(shards)).cast("int"))
    is_query = F.col("vec_id") % every == 0
    blocks = max(1, -(-sound.filter(is_query).count() // QUERY_ROWS))
    asked = sound.filter(is_query).distinct().withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int"))

    def pack(group: str, kind: str):
        def run(rows: pa.Table) -> pa.Table:
            ids = rows.column("vec_id").to_numpy()
            packed = _packed(ids, _matrix(rows.column("vector").to_pylist()))
            return pa.table({group: rows.column(group)[:1], kind: pa.array([packed], pa.binary())})

        return run

    def store(packed: DataFrame, name: str) -> None:
        """A file for each row, so that tasks can share them out."""
        packed.write.option("maxRecordsPerFile", 1).parquet(f"{folder}/{name}")

    store(dealt.groupBy("shard").applyInArrow(pack("shard", "rows"), "shard int, rows binary"), "shards")
    store(asked.groupBy("block").applyInArrow(pack("block", "queries"), "block int, queries binary"), "queries")
    trees, queries = spark.read.parquet(f"{folder}/shards"), spark.read.parquet(f"{folder}/queries")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        built, tree = None, None
        for batch in batches:
            for shard, rows, asked, floors in zip(*(batch.column(i) for i in range(4))):
                if shard != built:
                    built, tree = shard, Tree(*_unpacked(rows.as_py()))
                ids, wanted = _unpacked(asked.as_py())
                known = dict(floors.as_py() or [])
                floor = np.array([known.get(i, -np.inf) for i in ids.tolist()], float)
                found = list(tree.search(ids, wanted, k, floor))
                columns = list(zip(*found)) or [(), (), ()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[list(columns[0])] if found else [], pa.int64()), *(pa.array(c, pa.int64()) for c in columns[1:])],
                    ["query_id", "vec_id", "score"],
                )

    result = "query_id long, vec_id long, score long"
    no_floor = F.lit(None).cast("map<long,long>")
    # Each block starts in one shard, and takes the k-th scores it finds there to the others.
    started = queries.withColumn("shard", F.col("block") % shards).join(trees.hint("merge"), "shard")
    started.select("shard", "rows", "queries", no_floor.alias("floors")).mapInArrow(search, result).write.parquet(f"{folder}/first")
    first = spark.read.parquet(f"{folder}/first")
    floors = first.groupBy("query_id").agg(F.count(F.lit(1)).alias("found"), F.min("score").alias("floor")).filter(F.col("found") == k)
    by_block = floors.withColumn("block", F.pmod(F.xxhash64("query_id", F.lit(1)), F.lit(blocks)).cast("int")).groupBy("block").agg(
        F.map_from_entries(F.collect_list(F.struct("query_id", "floor"))).alias("floors")
    )
    store(queries.join(by_block.hint("merge"), "block", "left"), "floored")
    floored = spark.read.parquet(f"{folder}/floored").hint("shuffle_replicate_nl")
    others = trees.join(floored, F.col("shard") != F.col("block") % shards)
    found = first.union(others.select("shard", "rows", "queries", "floors").mapInArrow(search, result))
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
