"""Exact de-duplication by content-defined chunk recipes.

A text is cut where its content says so (a sentence end after a least length),
so equal texts are cut alike. Its recipe is the ordered list of its chunks'
64-bit digests. One shuffle moves every distinct chunk once and verifies the
digests: where different chunks share a digest, each gets its own number
beside it. Documents are then equal exactly when their identifier lists are,
and only those short lists are grouped and joined, however long the texts and
however large a group of copies.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profilekit.llm.text import ascii_lower
from profilekit.session import run_dir

# At least 1,024 characters up to a sentence end or line break, 8,192 at most.
CHUNK = r"(?s).{1024,8191}?[.!?\n]|.{1,8192}"


def find_copies(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """One row per document with the copy that stays: the largest id among equal texts.

    Texts are equal when identical after lower-casing A-Z; null counts as empty.
    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. Rows that repeat an
    id with an equal text each count and share the decision; a null id stays only
    in a group without any other id. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "exact_dedup")
    chunked = docs.select(F.col(id_col).alias("doc_id"), ascii_lower(F.col(text_col)).alias("norm")).select(
        "doc_id", "norm", F.regexp_extract_all("norm", F.lit(CHUNK), F.lit(0)).alias("chunks")
    )
    chunked.select(
        "doc_id",
        F.sha2("norm", 256).alias("text_sha256"),
        F.transform("chunks", lambda c: digest(c).cast("long")).alias("recipe"),
    ).write.parquet(f"{folder}/recipes")
    recipes = spark.read.parquet(f"{folder}/recipes")

    parts = chunked.select("doc_id", "norm", F.posexplode("chunks").alias("pos", "chunk")).withColumn(
        "id", digest(F.col("chunk")).cast("long")
    )
    # Expected rows: (distinct chunks)^2 / 2^65, so none in practice and few at any size.
    shared = parts.select("id", "chunk").distinct().groupBy("id").count().filter("count > 1").select("id").checkpoint()
    unsure = parts.join(F.broadcast(shared), "id")
    numbered = unsure.select("id", "chunk").distinct().select(
        "id", "chunk", F.dense_rank().over(_by("id", "chunk")).alias("number")
    )
    numbers = (
        unsure.select("doc_id", F.sha2("norm", 256).alias("text_sha256"), "pos", "id", "chunk")
        .distinct()
        .join(numbered, ["id", "chunk"])
        .groupBy("doc_id", "text_sha256")
        .agg(F.sort_array(F.collect_list(F.struct("pos", "number"))).alias("numbers"))
    )
    same = (recipes["doc_id"].eqNullSafe(numbers["doc_id"])) & (recipes["text_sha256"] == numbers["text_sha256"])
    listed = recipes.join(numbers, same, "left").select(
        recipes["doc_id"],
        recipes["text_sha256"],
        "recipe",
        F.coalesce("numbers", F.array().cast("array<struct<pos:int,number:int>>")).alias("numbers"),
    )
    groups = listed.groupBy("recipe", "numbers").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    return listed.join(groups, ["recipe", "numbers"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def _by(group: str, order: str):
    from pyspark.sql import Window

    return Window.partitionBy(group).orderBy(order)


def drop_copies(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group of equal texts, with the largest id, all columns unchanged.

    Of rows that share that id and text, or all lack an id, any one stays.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "drop_copies")
    staying = find_copies(docs, id_col=id_col, text_col=text_col).filter("kept")
    staying.groupBy(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha")).count().write.parquet(folder)
    kept = spark.read.parquet(folder)
    sha = F.sha2(ascii_lower(docs[text_col]), 256)

    def rows(which: DataFrame) -> DataFrame:
        return docs.join(which, docs[id_col].eqNullSafe(which["_id"]) & (sha == which["_sha"]), "left_semi")

    repeated = kept.filter("count > 1")
    if repeated.isEmpty():
        return rows(kept)
    whole = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    one_each = rows(repeated).select(whole, docs[id_col].alias("_id"), sha.alias("_sha")).dropDuplicates(["_id", "_sha"])
    return rows(kept.filter("count = 1")).union(one_each.select("row.*"))
