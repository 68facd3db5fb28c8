"""Connected components of a large, sparse graph."""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilekit.session import run_dir


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node, label`` for every node of the links ``(a, b)``: the smallest node it reaches.

    Each round a node takes the smallest label among its neighbours, or among those of
    the nodes that share its label, then the label of that label. So whole groups join
    at once, and long chains take few rounds. Minimums are taken before the shuffle, so
    a node with very many links costs no more than others. Rounds are stored as tables:
    a checkpoint would keep the size estimates of its joins, which multiply round by round.
    """
    spark = links.sparkSession
    folder = run_dir(spark, "components")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    both = stored(links.select("a", "b").union(links.select("b", "a")).filter("a <> b").distinct(), "links")
    nearest = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
    labels = stored(nearest.select("node", F.least("node", "near").alias("label")), "labels")
    for turn in itertools.count(1):
        offered = both.join(labels.select(F.col("node").alias("b"), "label"), "b").groupBy(F.col("a").alias("node")).agg(
            F.min("label").alias("offer")
        )
        nearer = stored(labels.join(offered, "node").select("node", "label", F.least("label", "offer").alias("next")), f"nearer{turn}")
        if nearer.filter("next < label").isEmpty():
            return labels
        heard = nearer.filter("next < label").groupBy(F.col("label").alias("node")).agg(F.min("next").alias("heard"))
        told = nearer.join(heard, "node", "left").select("node", F.least("next", "heard").alias("next"))
        onward = told.select(F.col("node").alias("next"), F.col("next").alias("label"))
        labels = stored(told.join(onward, "next").select("node", "label"), f"labels{turn}")


def spanning_links(a: np.ndarray, b: np.ndarray, nodes: int) -> tuple[np.ndarray, np.ndarray]:
    """At most one link for each of the nodes 0, 1, ... that connect them as all links ``(a, b)`` do."""
    label = np.arange(nodes)
    while len(a := a[apart := label[a] != label[b]]):
        b = b[apart]
        np.minimum.at(label, np.maximum(label[a], label[b]), np.minimum(label[a], label[b]))
        while (label != label[label]).any():
            label = label[label]
    linked = np.flatnonzero(label != np.arange(nodes))
    return linked, label[linked]
