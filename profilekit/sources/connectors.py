"""Adapters for external stores, for deployments that keep the profile table in
Cassandra and the aggregate collections in MongoDB instead of Parquet.

Each adapter only chooses a Spark data source and its options; the jobs and
their results are the same. They need the Spark Cassandra connector or the
MongoDB Spark connector (10.x) on the classpath and are not exercised by the
tests here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from profilekit import schema as S
from profilekit.operators.profile_table import TABLE_COLUMNS, latest_per_key

CASSANDRA = "org.apache.spark.sql.cassandra"
MONGODB = "mongodb"


def upsert_cassandra(rows: DataFrame, keyspace: str, table: str, **options: str) -> None:
    """Write the latest row per email of a batch to a Cassandra table keyed by email.

    Cassandra writes are upserts on the primary key, so a replayed batch
    leaves the table as it was. Each row is written with its message position as
    the write time, so an older message in a later batch never replaces a newer one.
    """
    winners = latest_per_key(rows.select(*TABLE_COLUMNS))
    position = (F.col("msg_offset") * 4096 + F.col("msg_partition")).alias("write_time")
    (
        winners.select(*S.FLAT_COLUMNS, position)
        .write.format(CASSANDRA)
        .options(keyspace=keyspace, table=table, writetime="write_time", **options)
        .mode("append")
        .save()
    )


def read_cassandra(spark: SparkSession, keyspace: str, table: str, **options: str) -> DataFrame:
    """The profile table from Cassandra, with the flat columns."""
    return (
        spark.read.format(CASSANDRA)
        .options(keyspace=keyspace, table=table, **options)
        .load()
        .select(*S.FLAT_COLUMNS)
    )


def upsert_mongodb(
    rows: DataFrame,
    uri: str,
    database: str,
    collection: str,
    id_fields: tuple[str, ...] = ("batch_id", "label"),
) -> None:
    """Write aggregate rows to a MongoDB collection, replacing documents with the same id.

    The id is built from ``id_fields`` (batch and label), so writing a batch
    again replaces its documents instead of adding copies.
    """
    (
        rows.write.format(MONGODB)
        .option("connection.uri", uri)
        .option("database", database)
        .option("collection", collection)
        .option("operationType", "replace")
        .option("idFieldList", ",".join(id_fields))
        .option("upsertDocument", "true")
        .mode("append")
        .save()
    )


def read_mongodb(
    spark: SparkSession,
    uri: str,
    database: str,
    collection: str,
    schema: T.StructType = S.METRIC_DOC_SCHEMA,
) -> DataFrame:
    """A whole MongoDB collection with a declared schema (no sampling)."""
    return (
        spark.read.format(MONGODB)
        .schema(schema)
        .option("connection.uri", uri)
        .option("database", database)
        .option("collection", collection)
        .load()
    )


class CassandraTable:
    """The keyed profile table in Cassandra, as a sink of the processing job."""

    def __init__(self, spark: SparkSession, keyspace: str, table: str, **options: str):
        self.spark, self.place, self.options = spark, (keyspace, table), options

    def create_if_absent(self) -> None:
        """The keyspace and table are set up by whoever runs the database."""

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        upsert_cassandra(rows, *self.place, **self.options)

    def read(self) -> DataFrame:
        return read_cassandra(self.spark, *self.place, **self.options)


class MongoLogs:
    """The three aggregate collections in MongoDB, as a sink of the processing job."""

    schema = T.StructType([*S.METRIC_LOG_SCHEMA.fields, T.StructField("batch_id", T.LongType())])

    def __init__(self, spark: SparkSession, uri: str, database: str):
        self.spark, self.uri, self.database = spark, uri, database

    def create_if_absent(self) -> None:
        """MongoDB creates collections on the first write."""

    def append(self, rows: DataFrame) -> None:
        named = rows.withColumn("label", F.coalesce("label", F.lit("overall")))
        for collection in S.COLLECTIONS:
            upsert_mongodb(
                named.filter(F.col("collection") == collection), self.uri, self.database, collection,
                id_fields=("batch_id", "batch_day", "label"),
            )

    def scan(self) -> DataFrame:
        parts = [read_mongodb(self.spark, self.uri, self.database, c, self.schema) for c in S.COLLECTIONS]
        return parts[0].unionByName(parts[1]).unionByName(parts[2])
