"""Ranking all documents for many queries at once, sharing what the queries have in common.

A document's score for a query is a sum over the query's terms. The terms of
all queries stand in one order in which those of the same queries are
neighbours. Sums over pairs, quadruples, ... of neighbouring places form a graph:
a set of terms that several queries hold in such a stretch is one node, added
up once per document, and every query ends in a single node. Tasks read whole
texts, add along the graph for some hundred documents at a time, and keep only the best
documents of each query.

Queries are taken in blocks of bounded size, each against all documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from profilekit.llm.text import small_batches, span_mask, split_words

# Letters, digits and everything beyond ASCII.
TERM_BYTES = span_mask(r"[0-9A-Za-z]")
# Queries that one pass over the documents ranks for.
BLOCK_QUERIES = 2000
# Documents whose sums a task holds at a time.
COLUMNS = 256


@dataclass
class SharedSums:
    """How to add up the scores of a block of queries.

    ``terms`` are the distinct terms; leaf ``i`` is ``times[i]`` times the part of term
    ``leaf_term[i]``. ``steps`` hold ``(a, b)`` per level: node ``a + b`` follows the nodes so
    far. ``roots`` is each query's node, -1 for one without terms.
    """

    terms: list[bytes]
    leaf_term: np.ndarray
    times: np.ndarray
    steps: list[tuple[np.ndarray, np.ndarray]]
    roots: np.ndarray


def share_sums(queries: list[Counter]) -> SharedSums:
    """Mine the sets of terms that queries share, from single terms upwards."""
    holders: dict[tuple[bytes, int], list[int]] = {}
    for number, query in enumerate(queries):
        for leaf in query.items():
            holders.setdefault(leaf, []).append(number)
    # Terms of many queries first, terms of the same queries side by side.
    leaves = sorted(holders, key=lambda leaf: (-len(holders[leaf]), holders[leaf], leaf))
    terms = sorted({t for t, _ in leaves})
    number_of = {t: i for i, t in enumerate(terms)}
    owner = np.array([q for leaf in leaves for q in holders[leaf]], np.int64)
    place = np.repeat(np.arange(len(leaves)), [len(holders[leaf]) for leaf in leaves])
    order = np.lexsort((place, owner))
    owner, place = owner[order], place[order]
    node, nodes, steps = place.copy(), len(leaves), []
    while len(node) > len(np.unique(owner)):
        place = place // 2
        pair = np.flatnonzero((owner[1:] == owner[:-1]) & (place[1:] == place[:-1]))
        both, made = np.unique(np.stack([node[pair], node[pair + 1]], axis=1), axis=0, return_inverse=True)
        node[pair] = nodes + made.reshape(-1)
        nodes += len(both)
        steps.append((both[:, 0], both[:, 1]))
        owner, place, node = (np.delete(x, pair + 1) for x in (owner, place, node))
    roots = np.full(len(queries), -1)
    roots[owner] = node
    return SharedSums(terms, np.array([number_of[t] for t, _ in leaves], np.int64), np.array([n for _, n in leaves], np.int64), steps, roots)


def term_weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def _counted(texts: pa.Array, terms: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms per text, then ``(row, term, times)`` of those that queries ask for."""
    rows, entry, distinct = split_words(texts, TERM_BYTES)
    asked = {t: i for i, t in enumerate(terms)}
    number = np.array([asked.get(w, -1) for w in distinct], np.int64)[entry] if distinct else np.zeros(0, np.int64)
    row = np.repeat(np.arange(len(texts)), np.diff(rows))
    pairs, times = np.unique((row * len(terms) + number)[number >= 0], return_counts=True)
    return np.diff(rows), pairs // max(1, len(terms)), pairs % max(1, len(terms)), times


def corpus_statistics(narrow: DataFrame, terms: list[bytes]) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and how many documents hold each of ``terms``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, documents, length = np.zeros(len(terms), np.int64), 0, 0
        for batch in small_batches(batches, 1):
            sizes, _, term, _ = _counted(batch.column(1), terms)
            held += np.bincount(term, minlength=len(terms))
            documents, length = documents + int((sizes > 0).sum()), length + int(sizes.sum())
        # Places behind the terms: the number of documents, then of all terms.
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(terms) + 2)), pa.array(np.append(held, [documents, length]))], ["place", "number"])

    totals = dict(map(tuple, narrow.mapInArrow(count, "place long, number long").groupBy("place").agg(F.sum("number")).collect()))
    return totals.get(len(terms), 0), totals.get(len(terms) + 1, 0), np.array([totals.get(i, 0) for i in range(len(terms))], np.int64)


def _rank_block(narrow: DataFrame, query_ids: pa.Array, texts: pa.Array, k: int, id_type: str) -> DataFrame:
    rows, entry, distinct = split_words(texts, TERM_BYTES)
    shared = share_sums([Counter(distinct[w] for w in entry[a:b].tolist()) for a, b in zip(rows, rows[1:])])
    documents, length, held = corpus_statistics(narrow, shared.terms)
    weights = np.array([term_weight(documents, h) for h in held.tolist()], np.int64)
    sent = narrow.sparkSession.sparkContext.broadcast((shared, weights))
    asked = np.flatnonzero(shared.roots >= 0)

    def best(found: pa.Table) -> pa.Table:
        """The k best documents of each query; ties by id, a missing id last."""
        found = found.sort_by([("query", "ascending"), ("score", "descending"), ("doc_id", "ascending")])
        query = found.column("query").to_numpy()
        first = np.searchsorted(query, query)
        return found.filter(pa.array(np.arange(len(query)) - first < k))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared, weights = sent.value
        kept: list[pa.Table] = []
        waiting, floor = 0, np.ones(len(asked), np.int64)
        for batch in small_batches(batches, 1):
            sizes, row, term, times = _counted(batch.column(1), shared.terms)
            norm = 75 + 25 * sizes.astype(np.int64) * documents // max(1, length)
            part = weights[term] * ((1_000_000_000 * times) // (1000 * times + 12 * norm[row]))
            for start in range(0, len(batch), COLUMNS):
                own = slice(*np.searchsorted(row, [start, start + COLUMNS]))
                parts = np.zeros((len(shared.terms), COLUMNS), np.int64)
                parts[term[own], row[own] - start] = part[own]
                sums = np.empty((len(shared.leaf_term) + sum(len(a) for a, _ in shared.steps), COLUMNS), np.int64)
                done = len(shared.leaf_term)
                np.multiply(parts[shared.leaf_term], shared.times[:, None], out=sums[:done])
                for a, b in shared.steps:
                    np.add(sums[a], sums[b], out=sums[done : done + len(a)])
                    done += len(a)
                scores = sums[shared.roots[asked]]
                query, column = np.nonzero(scores >= floor[:, None])
                ids = batch.column(0).take(pa.array(start + column))
                kept.append(pa.table({"query": query, "doc_id": ids, "score": scores[query, column]}))
                waiting += len(query)
                if waiting > 4 * k * len(asked):
                    kept = [best(pa.concat_tables(kept))]
                    waiting = 0
                    number, last = np.unique(kept[0].column("query").to_numpy()[::-1], return_index=True)
                    full = np.bincount(kept[0].column("query").to_numpy(), minlength=len(asked))[number] == k
                    floor[number[full]] = kept[0].column("score").to_numpy()[::-1][last[full]]
        if kept:
            yield from best(pa.concat_tables(kept)).combine_chunks().to_batches()

    if not len(asked):
        return narrow.sparkSession.createDataFrame([], f"item_id {id_type}, rank int, doc_id {narrow.schema['doc_id'].dataType.simpleString()}, score long")
    kind = narrow.schema["doc_id"].dataType.simpleString()
    found = narrow.mapInArrow(score, f"query long, doc_id {kind}, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    names = narrow.sparkSession.createDataFrame(pa.table({"query": np.arange(len(asked)), "item_id": query_ids.take(pa.array(asked))}))
    return (
        found.withColumn("rank", rank).filter(F.col("rank") <= k).join(F.broadcast(names), "query")
        .select(F.col("item_id").cast(id_type).alias("item_id"), "rank", "doc_id", "score")
    )


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "item_id",
    query_text_col: str = "text",
    k: int = 20,
) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents of every query with a score above 0.

    Terms are runs of ASCII letters, digits and other characters beyond ASCII, A-Z lower-cased. A query's repeated
    terms count as often. Ties go to the smaller id, a missing id last. Null, empty and blank texts match
    nothing, on either side. Queries that repeat an id are one query with all their terms; rows of documents that repeat an id are
    ranked each. An empty table on either side gives an empty result.
    """
    narrow = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    texts = F.array_join(F.sort_array(F.collect_list(F.col(query_text_col))), " ")
    asked = queries.groupBy(F.col(query_id_col).alias("item_id")).agg(texts.alias("text"))
    id_type = asked.schema["item_id"].dataType.simpleString()
    blocks = -(-asked.count() // BLOCK_QUERIES) or 1
    dealt = asked.withColumn("block", F.pmod(F.xxhash64("item_id"), F.lit(blocks)))
    found = []
    for number in range(blocks):
        block = dealt.filter(F.col("block") == number).select("item_id", "text").toArrow().combine_chunks()
        found.append(_rank_block(narrow, block.column(0).combine_chunks(), block.column(1).combine_chunks(), k, id_type))
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result
