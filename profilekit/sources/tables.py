"""The stored tables: profile store, aggregate documents, requests and rules.

Every read declares its schema, so an empty or drifting export still gives
typed columns and no file is sampled for inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from profilekit import schema as S
from profilekit.sources.topic import read_messages, read_messages_stream


def read_stored_profiles(spark: SparkSession, path: str) -> DataFrame:
    """Export of the keyed profile table, one row per email."""
    return spark.read.schema(S.STORED_PROFILE_SCHEMA).parquet(path)


def read_metric_docs(spark: SparkSession, path: str) -> DataFrame:
    """Export of the three aggregate collections, one row per document."""
    return spark.read.schema(S.METRIC_DOC_SCHEMA).parquet(path)


def read_erasure_requests(spark: SparkSession, path: str) -> DataFrame:
    """Data-subject requests, one row per request."""
    return spark.read.schema(S.ERASURE_REQUEST_SCHEMA).parquet(path)


def read_access_requests(spark: SparkSession, path: str) -> DataFrame:
    """Requests for a copy of one's data, one row per request."""
    return spark.read.schema(S.ACCESS_REQUEST_SCHEMA).parquet(path)


def read_retention_rules(spark: SparkSession, path: str) -> DataFrame:
    """Declared category and retention per payload leaf."""
    return spark.read.schema(S.RETENTION_RULE_SCHEMA).parquet(path)


class Tables:
    """Paths of the input tables inside one folder of Parquet tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def names(self) -> list[str]:
        """All tables of the folder, whatever they hold."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.folder)
        files = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
        found = [f.getPath().getName() for f in files]
        return sorted(name.removesuffix(".parquet") for name in found if name.endswith(".parquet"))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def messages(self, *, distinct: bool = False) -> DataFrame:
        return read_messages(self.spark, self.path("profile_messages"), distinct=distinct)

    def messages_stream(self, max_files_per_trigger: int | None = None) -> DataFrame:
        return read_messages_stream(
            self.spark, self.path("profile_messages"), max_files_per_trigger=max_files_per_trigger
        )

    def stored_profiles(self) -> DataFrame:
        return read_stored_profiles(self.spark, self.path("stored_profiles"))

    def metric_docs(self) -> DataFrame:
        return read_metric_docs(self.spark, self.path("metric_docs"))

    def erasure_requests(self) -> DataFrame:
        return read_erasure_requests(self.spark, self.path("erasure_requests"))

    def access_requests(self) -> DataFrame:
        return read_access_requests(self.spark, self.path("access_requests"))

    def retention_rules(self) -> DataFrame:
        return read_retention_rules(self.spark, self.path("retention_rules"))

    def documents(self) -> DataFrame:
        return self.spark.read.parquet(self.path("documents")).select("doc_id", "text")
