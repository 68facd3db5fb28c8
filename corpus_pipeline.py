"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)``, works on all documents that the one
before it kept, and is written as Parquet before the next begins, so a lost
executor never repeats more than one stage. ``folder`` holds the labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from profilekit.llm.exact_dedup import drop_copies
from profilekit.llm.mixing import mixed_documents
from profilekit.llm.packing import pack
from profilekit.llm.simhash import drop_near_duplicates
from profilekit.llm.tokens import tokenizer_path
from profilekit.llm.toxicity import drop_toxic
from profilekit.session import run_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic"))


def remove_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_copies(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in training order; one that the mix repeats stands there as often."""
    return mixed_documents(docs, weights=(5, 2, 1), max_repeats=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return pack(docs, tokenizer_path(), capacity=1024, end_id=0)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact dedup", remove_copies),
    ("near-duplicates", remove_near_duplicates),
    ("source mix", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    work = run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
