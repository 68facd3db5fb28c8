"""Linking texts whose sets of word n-grams overlap, exactly, by Jaccard similarity.

A set of ``n`` n-grams can miss only a few of a similar one's, so the first
n-grams of both in any common order must agree somewhere. That prefix is used
twice. First all sets index a prefix by hash: a set that shares too little of it
with any other has no partner and is done, which leaves little of most
corpora. The others order their n-grams from rare to frequent. A rare one is an
index key by itself. Frequent ones come from passages that many texts hold, so
the prefix is extended and combinations of two or three of them are the keys.

Sets with a common key form clusters. Each is compared in full, in blocks that
fit one task, and every block reports the links that connect its sets rather
than all pairs, so a large group of near copies costs no large result.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilekit.llm.components import smallest_reachable, spanning_links
from profilekit.llm.text import small_batches, split_words
from profilekit.session import run_dir, shared_dir

# Prefix entries that one task looks through for shared n-grams.
BUCKET_ENTRIES = 1_000_000
# Sets that hold an n-gram before it counts as frequent, and as very frequent.
FREQUENT, VERY_FREQUENT = 32, 512
# Frequent n-grams that every task knows. With more, only the most frequent are treated as such.
KNOWN_FREQUENT = 2_000_000
# Sets that may have a partner, up to which their ids are sent to all tasks (24 bytes each).
SHORT_LIST = 2_000_000
# Sets of a cluster in one block; a task compares two blocks.
BLOCK_SETS = 1024

MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * MIX[0]
    values = (values ^ (values >> np.uint64(29))) * MIX[1]
    return values ^ (values >> np.uint64(32))


def ngram_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each text's distinct n-grams as sorted 64-bit hashes; a shorter text is one n-gram, a blank one none."""
    rows, entry, distinct = split_words(texts)
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in distinct], np.uint64)[entry] if distinct else np.zeros(0, np.uint64)
    joined = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for k in range(words):
        joined = _mixed(joined + hashes[k : k + len(joined)] + np.uint64(k + 1))
    for a, b in itertools.pairwise(rows.tolist()):
        if b - a >= words:
            yield np.unique(joined[a : b - words + 1])
        elif b > a:
            yield np.array([xxhash.xxh64_intdigest(hashes[a:b].tobytes())], np.uint64)
        else:
            yield np.zeros(0, np.uint64)


def set_name(grams: np.ndarray) -> int | None:
    """64 bits that stand for a set. Among 10^9 different sets, two share a name with a chance of 3%."""
    return int(np.uint64(xxhash.xxh64_intdigest(grams.tobytes())).view(np.int64)) if len(grams) else None


def most_missing(size, percent: int):
    """How many of a set's n-grams a similar set can lack."""
    return size - -(-percent * size // 100)


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, parts)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64))


def _entries(bucket, grams: list[np.ndarray], names: list[np.ndarray]) -> pa.RecordBatch:
    columns = [pa.array(bucket, pa.int64()), _lists(grams), _lists([n.view(np.uint64) for n in names])]
    return pa.RecordBatch.from_arrays(columns, ["bucket", "grams", "names"])


def _dealt(grams: np.ndarray, names: np.ndarray, buckets: int) -> pa.RecordBatch:
    """One row for each bucket that n-grams go to, by their hash."""
    where = (grams % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(where, kind="stable")
    cuts = np.flatnonzero(np.diff(where[order], prepend=-1))
    return _entries(where[order][cuts], np.split(grams[order], cuts[1:]), np.split(names[order], cuts[1:]))


def sets_with_partners(narrow: DataFrame, named: DataFrame, words: int, percent: int) -> DataFrame:
    """The rows of ``named`` whose set may have a similar one, and few others.

    A prefix of about 30% of a set goes to buckets by n-gram. One that stands in two
    sets counts for both; a set with too few of them is left out. An n-gram that
    several sets of a batch hold is sent once for all of them, so a very common one
    makes one entry per batch.
    """
    total = named.agg(F.sum("size")).first()[0] or 0
    buckets = 1 + total // 3 // BUCKET_ENTRIES

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1, 8_000_000):
            sets = {set_name(s): s for s in ngram_sets(batch.column(1), words) if len(s)}
            heads = [s[: 2 * most_missing(len(s), percent) + 1] for s in sets.values()]
            names = np.repeat(np.fromiter(sets, np.int64, len(sets)), [len(h) for h in heads])
            grams = np.concatenate([np.zeros(0, np.uint64), *heads])
            order = np.argsort(grams)
            grams, names = grams[order], names[order]
            again = np.append(False, grams[1:] == grams[:-1])
            several = again | np.append(again[1:], False)
            if several.any():  # known to be shared: a bucket of their own, not to meet anyone
                yield _entries([-1 - int(grams[0] >> np.uint64(2))], [grams[:0]], [names[several]])
            # Where several sets of the batch hold it, the entry is for others to see, under no set's name.
            names[several] = 0
            grams, names = grams[~again], names[~again]
            if len(grams):
                yield _dealt(grams, names, buckets)

    def shared(bucket: pa.Table) -> pa.Table:
        names = bucket.column("names").combine_chunks().flatten().to_numpy()
        if bucket.column("bucket")[0].as_py() >= 0:
            grams = bucket.column("grams").combine_chunks().flatten().to_numpy()
            order = np.lexsort((names, grams))
            grams, names = grams[order], names[order]
            first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
            last = np.append(first[1:], len(grams)) - 1
            # Sorted by name within an n-gram: two names, or the zero of a batch that had several.
            many = (names[first] != names[last]) | (np.minimum.reduceat(np.abs(names), first) == 0)
            names = names[np.repeat(many, last - first + 1)]
            names = names[names != 0]
        return pa.table({"name": names})

    posted = narrow.mapInArrow(prefixes, "bucket long, grams array<long>, names array<long>")
    found = posted.groupBy("bucket").applyInArrow(shared, "name long").groupBy("name").agg(F.count(F.lit(1)).alias("times"))
    least = F.expr(f"ceil({percent} * size / 100)")  # the smallest size of a partner
    needed = F.floor(least - F.ceil(least * percent / 100)) + 1
    return named.join(found, "name").filter(F.col("times") >= needed)


def index_keys(size: int, grams: np.ndarray, held: np.ndarray, percent: int) -> np.ndarray:
    """The keys of a set of ``size`` n-grams, of which ``grams`` are held by ``held`` sets and the others by it alone.

    Whatever n-grams a similar set lacks, one key is left in both. A set takes n-grams
    in order, those of fewest sets first, until the ones it can lack cannot break every key. One that
    no other set holds makes no key. A frequent one makes keys in combination with one or
    two others of its group; groups keep combinations few, and their number goes by the size of the set. One that
    can have a partner of the next larger class of sizes has keys of that class too. Sets
    too small for a combination are similar to equal ones alone.
    """
    lacks = most_missing(size, percent)
    alone = size - len(grams)
    if alone > lacks:
        return grams[:0]
    order = np.lexsort((grams, held))
    grams, held = grams[order], held[order]
    if (held[: lacks + 1 - alone] <= FREQUENT).all():
        return grams[: lacks + 1 - alone]
    makes = 1 + (held > FREQUENT) + (held > VERY_FREQUENT)
    found = []
    for scale in {size.bit_length(), (size * 100 // percent).bit_length()}:
        group_count = 1 + most_missing(1 << scale, percent) // 4
        groups: dict[tuple[int, int], list[int]] = {}
        breaks = alone  # n-grams to take away before no key is left
        for gram, k in zip(grams.tolist(), makes.tolist()):
            if k == 1:
                found.append([gram])
                breaks += 1
            else:
                group = groups.setdefault((k, gram % group_count), [])
                found += [[scale, gram, *others] for others in itertools.combinations(group, k - 1)]
                group.append(gram)
                breaks += len(group) >= k
            if breaks > lacks:
                break
    return np.unique(np.array([f[0] if len(f) == 1 else xxhash.xxh64_intdigest(np.array(f, np.uint64).tobytes()) for f in found], np.uint64))


def frequent_ngrams(sets: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of more than ``FREQUENT`` sets in hash order, and how many hold them."""
    counts = sets.select(F.explode("grams").alias("gram")).groupBy("gram").count().filter(F.col("count") > FREQUENT).checkpoint()
    by_size = counts.groupBy(F.floor(F.log2("count")).alias("power")).count().orderBy(F.desc("power")).collect()
    known, above = 0, 0
    for power, count in by_size:  # a row for each power of two
        known += count
        if known > KNOWN_FREQUENT:
            above = 2 ** (power + 1)
            break
    table = counts.filter(F.col("count") >= above).toArrow()
    order = np.argsort(grams := table.column("gram").to_numpy().view(np.uint64))
    return grams[order], table.column("count").to_numpy()[order]


def shared_ngrams(sets: DataFrame) -> DataFrame:
    """``name, grams, held``: each set's n-grams that others hold too, in several rows, with the number of holders.

    Every task knows the frequent ones; the others meet in buckets, where none has many holders.
    """
    frequent = sets.sparkSession.sparkContext.broadcast(frequent_ngrams(sets))
    buckets = 1 + (sets.agg(F.sum(F.size("grams"))).first()[0] or 0) // BUCKET_ENTRIES

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = frequent.value[0]
        for batch in batches:
            lists = batch.column("grams")
            grams = lists.flatten().to_numpy().view(np.uint64)
            names = np.repeat(batch.column("name").to_numpy(), np.diff(lists.offsets.to_numpy()))
            often = known[np.searchsorted(known, grams).clip(max=len(known) - 1)] == grams if len(known) else np.zeros(len(grams), bool)
            if often.any():  # a bucket of their own, not to meet anyone
                yield _entries([-1 - int(grams[0] >> np.uint64(2))], [grams[often]], [names[often]])
            if not often.all():
                yield _dealt(grams[~often], names[~often], buckets)

    def count(bucket: pa.Table) -> pa.Table:
        grams = bucket.column("grams").combine_chunks().flatten().to_numpy().view(np.uint64)
        names = bucket.column("names").combine_chunks().flatten().to_numpy()
        if bucket.column("bucket")[0].as_py() < 0:
            held = frequent.value[1][np.searchsorted(frequent.value[0], grams)]
        else:
            order = np.lexsort((names, grams))
            grams, names = grams[order], names[order]
            new = np.append(True, (grams[1:] != grams[:-1]) | (names[1:] != names[:-1]))  # a set may come twice
            grams, names = grams[new], names[new]
            first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
            held = np.repeat(holders := np.diff(np.append(first, len(grams))), holders)
        order = np.argsort(names, kind="stable")
        order = order[held[order] > 1]
        cuts = np.flatnonzero(np.append(True, np.diff(names[order]) != 0)) if len(order) else order
        split = lambda values: np.split(values[order], cuts[1:]) if len(order) else []
        return pa.table({"name": names[order][cuts], "grams": _lists(split(grams)), "held": _lists([h.view(np.uint64) for h in split(held)])})

    met = sets.select("name", "grams").mapInArrow(deal, "bucket long, grams array<long>, names array<long>")
    return met.groupBy("bucket").applyInArrow(count, "name long, grams array<long>, held array<long>")


def clusters(sets: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """``name, cluster``: sets that a chain of common keys connects. Sets without one are left out."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column("size").to_pylist(), batch.column("grams"), batch.column("held"))
            lists = []
            for size, grams, held in rows:
                own, first = np.unique(grams.values.to_numpy().view(np.uint64), return_index=True)
                lists.append(index_keys(size, own, held.values.to_numpy()[first], percent))
            yield pa.RecordBatch.from_arrays([batch.column("name"), _lists(lists)], ["name", "keys"])

    gathered = shared_ngrams(sets).groupBy("name").agg(*[F.flatten(F.collect_list(c)).alias(c) for c in ("grams", "held")])
    posted = gathered.join(sizes, "name").select("name", "size", "grams", "held").mapInArrow(keys, "name long, keys array<long>")
    posted = posted.select("name", F.explode("keys").alias("key")).checkpoint()
    first = posted.groupBy("key").agg(F.min("name").alias("b"), F.max("name").alias("last")).filter("b <> last").select("key", "b")
    joined = posted.join(first, "key").select(F.col("name").alias("a"), "b")
    return smallest_reachable(joined).select(F.col("node").alias("name"), F.col("label").alias("cluster"))


def similar(sizes: np.ndarray, owner: np.ndarray, grams: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """All similar pairs of a few thousand sets, given as ``(owner, gram)``.

    N-grams held by few sets add to the common counts pair by pair, the others by
    matrix products over indicator columns.
    """
    many = len(sizes)
    exact = np.float32 if sizes.max(initial=0) < 2**24 else np.float64  # for whole numbers up to the largest size
    common = np.zeros((many, many), exact)
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], owner[order]
    first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
    held = np.diff(np.append(first, len(grams)))
    few = np.repeat(held <= FREQUENT, held)
    rare, rare_owner = grams[few], owner[few]
    for step in range(1, min(FREQUENT, many)):
        same = np.flatnonzero(rare[step:] == rare[:-step])
        if not len(same):
            break
        pairs, times = np.unique(rare_owner[same] * many + rare_owner[same + step], return_counts=True)
        common.reshape(-1)[pairs] += times
    common += common.T
    columns = np.repeat(np.cumsum(held > FREQUENT) - 1, held)[~few]
    for start in range(0, int((held > FREQUENT).sum()), 2048):
        inside = (columns >= start) & (columns < start + 2048)
        has = np.zeros((many, 2048), exact)
        has[owner[~few][inside], columns[inside] - start] = 1
        common += has @ has.T
    found = []
    for row in range(many):
        near = np.flatnonzero(common[row, row + 1 :].astype(np.int64) * (100 + percent) >= percent * (sizes[row] + sizes[row + 1 :]))
        found.append((np.full(len(near), row), near + row + 1))
    return tuple(np.concatenate(side) for side in zip(*found))


def links_within(sets: DataFrame, clustered: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect the sets of each cluster as all similar pairs would.

    Places are worked out on narrow rows, so the sets themselves move twice at most.
    """
    parts = clustered.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / BLOCK_SETS).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("name"), F.col("parts")).cast("int")
    places = (
        clustered.join(parts, "cluster")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("name", F.struct("cluster", F.least("own", "other"), F.greatest("own", "other")).alias("place"))
        .groupBy("name").agg(F.collect_list("place").alias("places"))
    )
    blocks = sets.join(places, "name").select(F.explode("places").alias("place"), "name", "grams")

    def compare(block: pa.Table) -> pa.Table:
        names, lists = block.column("name").to_numpy(), block.column("grams").combine_chunks()
        sizes = np.diff(lists.offsets.to_numpy()).astype(np.int64)
        a, b = similar(sizes, np.repeat(np.arange(len(sizes)), sizes), lists.flatten().to_numpy(), percent)
        a, b = spanning_links(a, b, len(sizes))
        return pa.table({"a": names[a], "b": names[b]})

    return blocks.groupBy("place").applyInArrow(compare, "a long, b long")


def ngram_classes(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """``doc_id, n_shingles, component_id, component_size`` for every document.

    Two documents are linked when their sets of distinct ``words``-grams, A-Z lower-cased,
    have at least ``percent`` hundredths of their union in common (80 or more). A text with fewer words is one
    n-gram. ``component_id`` is the smallest id that a chain of links reaches. Null,
    empty and blank texts have an empty set and are linked with nothing: each such row is
    its own component. Rows that repeat an id each return a row; a null id names a
    component only where no document of it has one. An empty table gives an empty result.
    """
    if percent < 80:
        raise ValueError("percent must be 80 or more: smaller sets would need keys of their own")
    spark = docs.sparkSession
    shared_dir(spark)
    folder = run_dir(spark, "ngram_join")
    narrow = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = narrow.schema["doc_id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            found = [(set_name(s), len(s)) for s in ngram_sets(batch.column(1), words)]
            name, size = zip(*found)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(name, pa.int64()), pa.array(size, pa.int64())], ["doc_id", "name", "size"])

    narrow.mapInArrow(describe, f"doc_id {kind}, name long, size long").write.parquet(f"{folder}/named")
    marked = spark.read.parquet(f"{folder}/named")
    named = marked.filter("size > 0").groupBy("name").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.min("size").alias("size"))
    sets_with_partners(narrow, named, words, percent).select("name", "first_id", "size").write.parquet(f"{folder}/partners")
    partners = spark.read.parquet(f"{folder}/partners")

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 0):
            sets = list(ngram_sets(batch.column(0), words))
            yield pa.RecordBatch.from_arrays([pa.array(map(set_name, sets), pa.int64()), _lists(sets)], ["name", "grams"])

    # A short list goes to the texts; only a long one is worth moving them for.
    ids = F.broadcast(partners) if partners.count() <= SHORT_LIST else partners
    texts = narrow.join(ids, F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi").select("text")
    texts.mapInArrow(whole, "name long, grams array<long>").write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    links = links_within(sets, clusters(sets, partners.select("name", "size"), percent), percent)
    labels = smallest_reachable(links).withColumnRenamed("node", "name")
    grouped = named.join(labels, "name", "left").withColumn("label", F.coalesce("label", "name"))
    sizes = grouped.groupBy("label").agg(F.min("first_id").alias("component_id"), F.sum("copies").alias("component_size"))
    found = grouped.join(sizes, "label").select("name", "component_id", "component_size")
    return marked.join(found, "name", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.when(F.col("size") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.coalesce("component_size", F.lit(1)).alias("component_size"),
    )
