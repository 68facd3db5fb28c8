"""The landed topic: read it in batch or as a stream, publish and re-key it.

A landed topic is a Parquet folder (or file) with Kafka's record columns and
the position renamed (``msg_partition``, ``msg_offset``, ``msg_ts``). With
the Kafka connector on the classpath the same jobs can read the live topic
through :func:`read_kafka_stream`; that adapter only maps columns.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from profilekit import schema as S
from profilekit.operators.parse import parse_payloads
from profilekit.operators.positions import address_bitmaps, later_copies, with_address, without_addresses
from profilekit.session import discard_run_dir, run_dir

TOPIC = "user_profiles"


def stream_path(path: str) -> str:
    """A path the file stream source accepts: a single local file becomes a glob."""
    if os.path.isfile(path):
        head, last = path[:-1], path[-1]
        return f"{head}[{last}]"
    return path


def read_messages(spark: SparkSession, path: str, *, spread: bool = True, distinct: bool = False) -> DataFrame:
    """Landed messages as a batch DataFrame, with the declared column types.

    With ``distinct``, rows landed twice are left out as they are read: the positions
    are read first, and no payload is shuffled to compare it. Jobs that need only a few
    small columns drop copies among those instead, and read the topic once.

    Parsing is the costly step, and Parquet splits by row group: a topic
    landed as a few large files would be parsed by a few tasks. With
    ``spread``, input with fewer splits than the cluster has cores is
    redistributed round-robin first; a large topic has far more splits than
    cores and is read as it lies.
    """
    df = spark.read.schema(S.MESSAGE_SCHEMA).parquet(path).select(*S.MESSAGE_SCHEMA.fieldNames())
    if distinct:
        landed = with_address(df)
        one_each = without_addresses(landed, address_bitmaps(later_copies(landed)))
    else:
        one_each = df
    if not spread:
        return one_each
    try:
        cores = spark.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:  # sessions without access to the cluster context read as is
        return one_each
    return one_each.repartition(cores) if splits < cores else one_each


def read_messages_stream(
    spark: SparkSession, path: str, *, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """Landed messages as a stream from the earliest file, with no rate limit by default.

    A limit in files or bytes cuts a large backlog into several micro-batches.
    """
    reader = spark.readStream.schema(S.MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(stream_path(path)).select(*S.MESSAGE_SCHEMA.fieldNames())


def read_kafka_stream(
    spark: SparkSession, bootstrap_servers: str, topic: str = TOPIC, **options: str
) -> DataFrame:
    """The live topic from its earliest offset, in the landed column layout.

    Needs the Spark Kafka connector on the classpath.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .options(**options)
        .load()
    )
    return raw.select(
        "key", "value", "topic",
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_ts"),
    )


def key_partition(key: Column, partitions: int) -> Column:
    """Target partition of a key: equal keys always share one."""
    return F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int")


def profile_messages_from_table(profiles: DataFrame, topic: str = TOPIC) -> DataFrame:
    """Keyed JSON messages for flat profile rows, one per row, keyed by email.

    Nulls are written as JSON null; ints stay JSON numbers.
    """
    payload = F.to_json(
        F.struct(*[F.col(c) for c in S.FLAT_COLUMNS]), {"ignoreNullFields": "false"}
    )
    return profiles.select(
        F.encode(F.col("email"), "UTF-8").alias("key"),
        F.encode(payload, "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
    )


def write_landed(
    messages: DataFrame, path: str, *, partitions: int, order: list[str] | None = None
) -> None:
    """Write keyed messages as a landed topic in which each has a position.

    Messages with equal keys, or without one, share a partition and stand in ``order`` there. Offsets run 0, 1, 2, ... in every partition, and
    ``msg_ts`` is the present time where the messages bring none. Columns besides
    those of a landed topic are kept.

    Rows are range-partitioned on (partition, order...), so a hot key is split over
    several tasks. Their sorted rows are written once to the shared work folder; the
    number of rows before each task's first one in a partition then gives every
    offset without another shuffle.
    """
    spark = messages.sparkSession
    order = order or ["value"]
    if "msg_ts" not in messages.columns:
        messages = messages.withColumn("msg_ts", F.current_timestamp())
    keyed = messages.withColumn("msg_partition", key_partition(F.col("key"), partitions))
    staged = run_dir(spark, "publish")
    (
        keyed.repartitionByRange("msg_partition", *order)
        .sortWithinPartitions("msg_partition", *order)
        .withColumn("_row", F.monotonically_increasing_id())
        .write.parquet(staged)
    )
    rows = spark.read.parquet(staged).withColumn("_task", F.shiftright("_row", 33))
    runs = rows.groupBy("msg_partition", "_task").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    # One row per task and partition it holds.
    earlier = Window.partitionBy("msg_partition").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select("msg_partition", "_task", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    (
        rows.join(starts, ["msg_partition", "_task"])
        .withColumn("msg_offset", F.col("_row") + F.col("_shift"))
        .drop("_row", "_task", "_shift")
        .write.mode("overwrite")
        .partitionBy("msg_partition")
        .parquet(path)
    )
    discard_run_dir(spark, "publish", staged)  # no second copy of people's data stays behind


def read_landed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A landed folder written by :func:`write_landed`: a topic's columns and further ones of ``schema``."""
    more = [f for f in schema.fields if f.name not in S.MESSAGE_SCHEMA.fieldNames()]
    return spark.read.schema(T.StructType([*S.MESSAGE_SCHEMA.fields, *more])).parquet(path)


def check_complete(source: DataFrame, written: DataFrame) -> None:
    """Raise unless both hold the same distinct ``(src_partition, src_offset)``, and ``written`` each once."""
    place = F.xxhash64("src_partition", "src_offset").cast("decimal(38,0)")
    figures = [F.count(F.lit(1)), F.sum(place)]
    want = source.select("src_partition", "src_offset").distinct().agg(*figures).first()
    got = written.agg(*figures).first()
    if tuple(want) != tuple(got):
        raise RuntimeError(f"the new topic holds {got[0]} messages where {want[0]} were read, or not the same ones")


def write_kafka(messages: DataFrame, bootstrap_servers: str, topic: str = TOPIC) -> None:
    """Publish keyed messages to a live topic (needs the Kafka connector)."""
    (
        messages.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )


def rekeyed_messages(messages: DataFrame) -> DataFrame:
    """Each distinct message keyed by its payload's email (else its original key), with its former position."""
    parsed = parse_payloads(
        messages, ["email"], carry=("key", "value", *S.POSITION, "msg_ts"), keep_required=False
    )
    email = F.col("doc.email")
    new_key = F.when(email.isNotNull(), F.encode(email, "UTF-8")).otherwise(F.col("key"))
    return (
        parsed.select(
            "topic",
            F.col("msg_partition").alias("src_partition"),
            F.col("msg_offset").alias("src_offset"),
            new_key.alias("new_key"),
            "value",
            "msg_ts",
        )
        .distinct()
    )
