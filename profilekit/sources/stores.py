"""Idempotent Parquet stores: the keyed profile table and the aggregate logs.

Both are written one batch at a time into their own partition, with
dynamic partition overwrite, so writing a batch again replaces exactly that
batch. Neither needs a table format beyond Parquet.

* :class:`KeyedTable` keeps, per batch, the latest row of each key in that
  batch, and resolves the latest row per key across batches on read
  (merge on read). The winner is decided by the row order columns, never by
  batch number, so the result does not depend on how input was split. A long-running
  writer folds the changes into a base now and then, so that reads stay cheap.
* :class:`MetricLog` keeps the three aggregate collections in one long
  layout, partitioned by collection and batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from profilekit import schema as S
from profilekit.functions.columns import email_domain
from profilekit.operators.aggregates import ratio
from profilekit.operators.profile_table import TABLE_COLUMNS, latest_per_key
from profilekit.sources.base import BucketedBase, merge_changes


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Spark can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


class KeyedTable:
    """A table keyed by ``key`` where the row with the highest ``order`` wins whole."""

    BATCH = "batch_id"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        columns: Sequence[str] = TABLE_COLUMNS,
        key: Sequence[str] = ("email",),
        order: Sequence[str] = ("msg_offset", "msg_partition"),
        schema: T.StructType | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.columns = list(columns)
        self.key = list(key)
        self.order = list(order)
        self.schema = schema or _table_schema(self.columns)
        self.base = BucketedBase(spark, f"{self.path}_base", self.key[0], self.schema) if len(self.key) == 1 else None

    def create_if_absent(self) -> None:
        """An empty table, so readers see a typed result before the first batch."""
        if not path_exists(self.spark, self.path):
            empty = self.spark.createDataFrame([], self.schema).withColumn(
                self.BATCH, F.lit(None).cast("long")
            )
            empty.write.mode("overwrite").partitionBy(self.BATCH).parquet(self.path)

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Write one batch: the latest row per key within it, replacing any earlier write."""
        self.create_if_absent()
        winners = latest_per_key(rows.select(*self.columns), self.key, self.order)
        _overwrite_partitions(
            winners.withColumn(self.BATCH, F.lit(batch_id).cast("long")), self.path, [self.BATCH]
        )

    def changes(self) -> DataFrame:
        """Every stored batch row, with its ``batch_id``."""
        schema = T.StructType([*self.schema.fields, T.StructField(self.BATCH, T.LongType())])
        return self.spark.read.schema(schema).parquet(self.path)

    def read(self, *, before: int | None = None) -> DataFrame:
        """The current table, or as the batches ``before`` one left it: the latest row per key over them.

        Batches that a base holds are read from there, and only later ones are resolved.
        """
        changes = self.changes()
        if before is not None:
            changes = changes.filter(F.col(self.BATCH) < before)
        folded = self.base.newest(before) if self.base else None
        if folded is None:
            return latest_per_key(changes.select(*self.columns), self.key, self.order)
        since = changes.filter(F.col(self.BATCH) >= folded[0]).select(*self.columns)
        return merge_changes(self.base.read(*folded), latest_per_key(since, self.key, self.order), self.key[0], self.order)

    def fold(self, batch_id: int, buckets: int | None = None) -> None:
        """Write a base of all batches before this one, which must not be written again.

        For tables with one key column that is never null. ``buckets`` is the session's
        number of shuffle partitions by default; choose it so that a bucket fits a task.
        """
        buckets = buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        self.base.write(self.read(before=batch_id), batch_id, buckets)

    def compact(self, target: str) -> None:
        """Write the resolved table as a single batch under ``target``."""
        KeyedTable(
            self.spark, target, columns=self.columns, key=self.key, order=self.order,
            schema=self.schema,
        ).upsert(self.read(), 0)


def _table_schema(columns: Sequence[str]) -> T.StructType:
    known = {f.name: f for f in S.FLAT_SCHEMA.fields}
    known["msg_partition"] = T.StructField("msg_partition", T.IntegerType())
    known["msg_offset"] = T.StructField("msg_offset", T.LongType())
    return T.StructType([known[c] for c in columns])


class MetricLog:
    """The three aggregate logs, one row per (collection, batch, batch_day, label).

    ``batch`` names the write unit: ``batch_day`` for replays by day, or
    ``batch_id`` for stream micro-batches (several may touch one day; the
    read view adds them up).
    """

    def __init__(self, spark: SparkSession, path: str, *, batch: str = "batch_day"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.batch = batch

    @property
    def _schema(self) -> T.StructType:
        fields = list(S.METRIC_LOG_SCHEMA.fields)
        if self.batch != "batch_day":
            fields.append(T.StructField(self.batch, T.LongType()))
        return T.StructType(fields)

    def create_if_absent(self) -> None:
        if not path_exists(self.spark, self.path):
            empty = self.spark.createDataFrame([], self._schema)
            empty.write.mode("overwrite").partitionBy("collection", self.batch).parquet(self.path)

    def append(self, rows: DataFrame) -> None:
        """Write the long-layout rows of one or more batches, replacing those batches."""
        self.create_if_absent()
        cols = [f.name for f in self._schema.fields]
        # One file per (collection, batch) folder. An explicit task count keeps the
        # files written in parallel rather than coalesced into one writing task.
        tasks = self.spark.sparkContext.defaultParallelism
        clustered = rows.select(*cols).repartition(tasks, "collection", self.batch)
        _overwrite_partitions(clustered, self.path, ["collection", self.batch])

    def scan(self) -> DataFrame:
        return self.spark.read.schema(self._schema).parquet(self.path)

    def read(self) -> DataFrame:
        """One row per (collection, batch_day, label), summed over write units."""
        raw = self.scan()
        if self.batch == "batch_day":
            return raw.select(*S.METRIC_LOG_SCHEMA.fieldNames())
        summed = raw.groupBy("collection", "batch_day", "label").agg(
            F.sum("n").alias("n"),
            F.sum("age_sum").alias("age_sum"),
            F.sum("age_count").alias("age_count"),
        )
        return summed.select(
            "collection", "batch_day", "label", "n", "age_sum", "age_count",
            F.when(F.col("collection") == S.AVERAGE_AGE, ratio("age_sum", "age_count")).alias(
                "avg_age"
            ),
        )


def metric_rows(flat: DataFrame, by: Sequence[str] = ("batch_day",)) -> DataFrame:
    """The three per-batch aggregates of flat rows, in the long log layout.

    One aggregate with three grouping sets - (batch), (batch, nat) and
    (batch, domain) - so the rows are read, parsed and shuffled once for all
    three collections, with a partial step before the shuffle.
    """
    keys = list(by)
    rows = flat.select(*keys, "nat", email_domain("email").alias("email_domain"), "age")
    sets = [keys, [*keys, "nat"], [*keys, "email_domain"]]
    agg = rows.groupingSets(sets, *keys, "nat", "email_domain").agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum("age"), F.lit(0)).cast("long").alias("age_sum"),
        F.count("age").alias("age_count"),
        F.grouping_id().alias("_gid"),
    )
    # grouping_id bits: nat is the higher bit, email_domain the lower; a set bit is "not grouped".
    is_avg = F.col("_gid") == 3
    is_nat = F.col("_gid") == 1
    collection = (
        F.when(is_avg, F.lit(S.AVERAGE_AGE))
        .when(is_nat, F.lit(S.NATIONALITY_COUNTS))
        .otherwise(F.lit(S.DOMAIN_COUNTS))
    )
    label = F.when(is_avg, F.lit(None).cast("string")).when(is_nat, F.col("nat")).otherwise(
        F.col("email_domain")
    )
    return agg.select(
        collection.alias("collection"),
        *keys,
        label.alias("label"),
        "n",
        F.when(is_avg, F.col("age_sum")).alias("age_sum"),
        F.when(is_avg, F.col("age_count")).alias("age_count"),
        F.when(is_avg, ratio("age_sum", "age_count")).alias("avg_age"),
    )
