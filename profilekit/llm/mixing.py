"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order. A document's
virtual finish time is the number of words its source has sent up to and
including it, divided by the source's target; passing through the source again
continues the count. Serving documents by finish time keeps all sources in
step with their targets, and the mix ends where the total budget is spent.

Running totals never gather a source, or the whole corpus, in one task: a
source's shuffled order is cut into 4,096 ranges whose sums are added up
first, and the finish times are cut into ranges in the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profilekit.llm.text import word_count

# Ranges of the shuffled order per source, and of the finish times per unit of target.
ORDER_RANGES = 4096
TIME_RANGES = 4096


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """``source_key, source_size`` -> plus ``target``, shares of the total by weight.

    Sources in key order take the weights in turn. A target stops at
    ``max_repeats`` times its source's size and the rest is shared again by
    weight. With sources sorted by size per weight those that stop come first,
    so one pass of running sums finds the common level of the others. One row
    per source: the window holds the sources, never the documents.
    """
    everything = Window.orderBy("source_key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    by_room = Window.orderBy("room", "source_key")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    turns = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sizes.withColumn("turn", F.count(F.lit(1)).over(everything)).select(
        "source_key",
        "source_size",
        F.element_at(turns, ((F.col("turn") - 1) % len(weights) + 1).cast("int")).alias("weight"),
        (F.col("source_size") * float(max_repeats)).alias("most"),
    )
    total = F.sum("source_size").over(Window.partitionBy())
    levels = (
        ranked.withColumn("room", F.col("most") / F.col("weight"))
        .withColumn("total", total)
        .withColumn(
            "level",
            (F.col("total") - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(onwards),
        )
    )
    fits = F.min(F.when(F.col("level") <= F.col("room") * (1 + 1e-12), F.struct("room", "source_key", "level")))
    return levels.withColumn("common", fits.over(Window.partitionBy())["level"]).select(
        "source_key", "source_size", F.least("most", F.col("weight") * F.col("common")).alias("target")
    )


def mix_sources(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[int, ...] = (5, 2, 1),
    max_repeats: int = 3,
    seed: int = 17,
) -> DataFrame:
    """How often the mix takes each document, and when.

    Returns one row per document: ``row`` (all its columns), ``size`` in words
    (null text: 0), ``source_size``, ``target`` and ``times`` (finish times of the
    passes that the mix takes, none if left out). The total budget is the size
    of the corpus. A null source is a source of its own, last in order. Ties and
    repeated rows are ordered by id, and rows that agree in both are taken
    together or left together. Documents without words are taken once their
    source's turn comes and cost nothing. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    shuffled = F.xxhash64(F.col(id_col), F.lit(seed))
    # The null source sorts behind all others: '0' + name < '1'.
    key = F.when(F.col(source_col).isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), F.col(source_col)))
    sized = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"),
        F.col(id_col).alias("mix_id"),
        key.alias("source_key"),
        word_count(F.col(text_col)).alias("size"),
        shuffled.alias("place"),
        F.floor(shuffled / F.lit(2**64 // ORDER_RANGES)).cast("int").alias("range"),
    )
    ranges = sized.groupBy("source_key", "range").agg(F.sum("size").alias("range_size")).checkpoint()
    earlier = Window.partitionBy("source_key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    targets = source_targets(ranges.groupBy("source_key").agg(F.sum("range_size").alias("source_size")), weights, max_repeats)
    starts = ranges.withColumn("sent", F.coalesce(F.sum("range_size").over(earlier), F.lit(0))).join(
        targets, "source_key"
    ).drop("range_size").checkpoint()

    within = Window.partitionBy("source_key", "range").orderBy("place", "mix_id")
    timed = (
        sized.join(starts, ["source_key", "range"])
        .withColumn("sent", F.col("sent") + F.sum("size").over(within))
        .withColumn(
            "all_times",
            F.transform(
                F.sequence(F.lit(0), F.lit(max_repeats - 1)),
                lambda k: F.coalesce(
                    F.try_divide(k * F.col("source_size") + F.col("sent"), F.col("target")), k.cast("double")
                ),
            ),
        )
    )
    until = last_time(timed.select("size", F.explode("all_times").alias("time")), _total(ranges))
    return timed.select(
        "row", "size", "source_size", "target",
        F.filter("all_times", lambda t: t <= F.lit(until)).alias("times"),
    )


def _total(ranges: DataFrame) -> int:
    return ranges.agg(F.sum("range_size")).first()[0] or 0


def last_time(queue: DataFrame, budget: int) -> float:
    """The latest finish time at which the running total of ``size`` keeps within the budget.

    Sums per range of times (a bounded table) show in which range the budget is
    spent; only that range is then ordered exactly.
    """
    span: Column = F.least(F.floor(F.col("time") * TIME_RANGES), F.lit(4 * TIME_RANGES)).cast("int")
    ranged = queue.select("size", "time", span.alias("span"))
    running = F.sum("size").over(Window.orderBy("span"))
    spent = (
        ranged.groupBy("span").agg(F.sum("size").alias("size"))
        .select("span", "size", running.alias("total"))
        .filter(F.col("total") > budget).orderBy("span").limit(1).collect()
    )
    if not spent:
        return float("inf")
    span_id, left = spent[0]["span"], budget - (spent[0]["total"] - spent[0]["size"])
    inside = (
        ranged.filter(F.col("span") == span_id).groupBy("time").agg(F.sum("size").alias("size"))
        .select("time", F.sum("size").over(Window.orderBy("time")).alias("total"))
        .filter(F.col("total") <= left).agg(F.max("time")).first()[0]
    )
    # None of the range fits: stop just before it begins.
    return inside if inside is not None else span_id / TIME_RANGES - 1e-9


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: documents in serving order, one row for each time one is taken."""
    taken = mix_sources(docs, **options).select("row", F.explode("times").alias("time"))
    return taken.repartitionByRange("time").sortWithinPartitions("time").select("row.*")
