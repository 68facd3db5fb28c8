"""The corpus operators applied to the tables of a folder, with production settings.

Every function takes ``(spark, folder)`` and works on whole tables and whole texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from profilekit.llm.exact_dedup import find_copies
from profilekit.llm.lexical_search import rank_documents
from profilekit.llm.licenses import scan_licenses
from profilekit.llm.mixing import mix_sources
from profilekit.llm.ngram_join import ngram_classes
from profilekit.llm.packing import pack
from profilekit.llm.simhash import near_duplicates
from profilekit.llm.tokens import token_counts, tokenizer_path
from profilekit.llm.toxicity import score_toxicity
from profilekit.llm.vector_search import top_k
from profilekit.llm.warc import page_records, read_archives, sha1_base32, write_archives
from profilekit.session import run_dir


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are a known licence text, or declare one in a line of their own."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))


def exact_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding, by inner product."""
    return top_k(spark.read.parquet(f"{folder}/embeddings.parquet"), every=50, k=5)


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints over three-word shingles differ in at most two bits."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), shingle_words=3, radius=2)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 512."""
    return token_counts(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_path(), limit=512)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays among those with an equal text."""
    return find_copies(spark.read.parquet(f"{folder}/documents.parquet"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix of sources weighted 5, 2, 1 in turn."""
    mixed = mix_sources(spark.read.parquet(f"{folder}/documents.parquet"), weights=(5, 2, 1), max_repeats=3)
    return mixed.select(
        "row.doc_id", "size", "source_size", "target", (F.size("times") * F.col("size")).cast("long").alias("taken")
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learnt from the labelled ones that are not held out."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    return score_toxicity(spark.read.parquet(f"{folder}/documents.parquet"), labels)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1,024 tokens.

    ``ids_crc32`` is over the piece's ids as little-endian 32-bit numbers.
    """
    packed = pack(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_path(), capacity=1024, end_id=0)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            data, ends = ids.values.to_numpy().astype("<i4", copy=False), ids.offsets.to_pylist()
            sums = pa.array([zlib.crc32(data[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())
            yield batch.set_column(batch.schema.get_field_index("ids"), "ids_crc32", sums)

    kind = packed.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return packed.mapInArrow(digest, schema)


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, by terms in common."""
    return rank_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"), k=20)


def similar_ngram_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose four-word shingles overlap by 85% or more of their union."""
    return ngram_classes(spark.read.parquet(f"{folder}/documents.parquet"), words=4, percent=85)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives, equal payloads once, and report what the archives hold."""
    archives = f"{run_dir(spark, 'archives')}/warc"
    write_archives(page_records(spark.read.parquet(f"{folder}/pages.parquet")), archives)
    revisit = F.col("type") == "revisit"

    def page(uri: str) -> Column:
        return F.regexp_extract(uri, r"^urn:page:(-?[0-9]+)$", 1).try_cast("long")

    # A revisit repeats the length and digest of the payload that it refers to.
    stated = F.regexp_extract("http_headers", r"(?im)^content-length:\s*([0-9]+)", 1).try_cast("long")
    return read_archives(spark, archives).select(
        page("record_id").alias("page_id"),
        F.when(revisit, stated).otherwise(F.octet_length("payload")).alias("payload_bytes"),
        F.when(revisit, F.regexp_replace("payload_digest", "^sha1:", "")).otherwise(sha1_base32(F.col("payload"))).alias("payload_digest"),
        F.col("type").alias("record_type"),
        page("refers_to").alias("refers_to"),
    )
