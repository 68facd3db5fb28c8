"""Resolved states of a keyed table, bucketed by key so that reading one shuffles nothing.

A table that only appends changes gets slower to read with every batch. A base holds the
winning rows up to some batch; readers join the few changes since then to it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class BucketedBase:
    """Bases of one table under ``path``, each in a folder named for its end and number of buckets.

    Spark keeps bucketing in its catalog. Each base is therefore registered as an external
    table, again if a new session's catalog does not know it.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, schema: T.StructType):
        self.spark, self.path, self.key, self.schema = spark, path.rstrip("/"), key, schema
        self._written: list[tuple[int, int]] = []  # by this object, oldest first

    def _folders(self):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def newest(self, before: int | None = None) -> tuple[int, int] | None:
        """End and number of buckets of the last complete base that ends at ``before`` or earlier."""
        fs, path = self._folders()
        if not fs.exists(path):
            return None
        names = [s.getPath().getName() for s in fs.listStatus(path)]
        bases = sorted((tuple(int(n) for n in name.split("-")) for name in names if name[0].isdigit()), reverse=True)
        for end, buckets in bases:
            done = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{end}-{buckets}/_SUCCESS")
            if (before is None or end <= before) and fs.exists(done):
                return end, buckets
        return None

    def _table(self, end: int, buckets: int) -> str:
        return f"base_{hashlib.sha256(self.path.encode()).hexdigest()[:24]}_{end}_{buckets}"

    def write(self, rows: DataFrame, end: int, buckets: int) -> None:
        """Write the rows that hold at the start of batch ``end``.

        Of the bases that this object wrote, the last two stay, so that readers can finish.
        Those of earlier runs stay until the store's own retention removes them.
        """
        name, folder = self._table(end, buckets), f"{self.path}/{end}-{buckets}"
        (
            rows.repartition(buckets, self.key)
            .write.mode("overwrite")
            .bucketBy(buckets, self.key)
            .option("path", folder)
            .saveAsTable(name)
        )
        self._written = [b for b in self._written if b != (end, buckets)] + [(end, buckets)]
        if len(self._written) > 2:
            old = self._written.pop(0)
            self.spark.sql(f"DROP TABLE IF EXISTS {self._table(*old)}")
            fs, _ = self._folders()
            fs.delete(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{old[0]}-{old[1]}"), True)

    def read(self, end: int, buckets: int) -> DataFrame:
        name = self._table(end, buckets)
        if not self.spark.catalog.tableExists(name):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)
            self.spark.sql(
                f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (`{self.key}`) INTO {buckets} BUCKETS "
                f"LOCATION '{self.path}/{end}-{buckets}'"
            )
        return self.spark.table(name)


def merge_changes(base: DataFrame, changes: DataFrame, key: str, order: list[str]) -> DataFrame:
    """``base`` with the ``changes`` that come later in ``order``; both hold a (non-null) key once.

    Only the changes are shuffled, to the buckets of the base, as long as those are at least
    as many as the session's shuffle partitions.
    """
    columns = base.columns
    old = base.select(F.col(key), F.struct(*columns).alias("_old"))
    new = changes.select(F.col(key), F.struct(*columns).alias("_new"))

    def rank(row: str):
        return F.struct(*[F.col(f"{row}.{c}") for c in order])

    later = F.col("_old").isNull() | (F.col("_new").isNotNull() & (rank("_new") >= rank("_old")))
    return old.join(new, key, "full").select(F.when(later, F.col("_new")).otherwise(F.col("_old")).alias("_row")).select("_row.*")
