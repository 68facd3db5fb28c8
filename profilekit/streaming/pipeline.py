"""Structured Streaming jobs of the profile pipeline.

The processing job reads the topic from its earliest position, parses each
micro-batch once and feeds two sinks: the keyed profile table and the three
aggregate logs. Both sinks are idempotent per micro-batch (dynamic
partition overwrite of that batch), so a batch replayed after a failure,
whichever sink it had reached, is written again without double counting,
and one checkpoint serves both.

Rows landed twice share a position; :class:`~profilekit.streaming.seen.SeenPositions`
drops the later copy, however late it or any other message arrives. It keeps one short row
for up to 64 offsets beside the checkpoint, where a removed checkpoint takes it along. Sinks that
keep only the latest row per email need no such step.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from profilekit import schema as S
from profilekit.functions import columns as C
from profilekit.operators import metric_docs as MD
from profilekit.operators import parse as P
from profilekit.operators import positions as PO
from profilekit.operators.privacy import erasable_emails
from profilekit.sources.connectors import CassandraTable, MongoLogs
from profilekit.sources.stores import KeyedTable, MetricLog, metric_rows, path_exists
from profilekit.streaming.seen import SeenPositions

BatchHook = Callable[[int, str], None]


def seen_positions(spark: SparkSession, checkpoint: str) -> SeenPositions:
    """The positions that the stream of this checkpoint has had."""
    return SeenPositions(spark, f"{checkpoint}/positions")


def flat_stream(messages: DataFrame) -> DataFrame:
    """Kept messages of a stream as flat rows with position and time; copies are still there."""
    return P.kept_profiles(messages, S.FLAT_COLUMNS, distinct=False)


@contextmanager
def state_partitions(spark: SparkSession, n: int | None):
    """Start streams inside this block with ``n`` state partitions.

    A stream's stateful operators keep the shuffle partition count in force
    when its checkpoint is created; this sets it for the start only and puts
    the session setting back. ``None`` leaves the session setting.
    """
    if n is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _start(
    df: DataFrame,
    fn,
    checkpoint: str,
    *,
    trigger: dict | None = None,
    output_mode: str = "append",
    name: str | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    writer = (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(fn)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )
    if name:
        writer = writer.queryName(name)
    with state_partitions(df.sparkSession, partitions):
        return writer.start()


def run(query: StreamingQuery) -> None:
    """Wait for a query started with an ``availableNow`` trigger to finish."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


class ProfileSinks:
    """The keyed table and the aggregate logs, written together per micro-batch."""

    def __init__(self, spark: SparkSession, table_path: str | None = None, log_path: str | None = None, *,
                 table: CassandraTable | None = None, logs: MongoLogs | None = None, fold_every: int = 500):
        """Parquet stores at the given paths, or stores of another kind.

        Every ``fold_every`` micro-batches the changes of the Parquet table go into its base.
        """
        self.fold_every = fold_every
        self.table = KeyedTable(spark, table_path) if table_path else table
        self.logs = MetricLog(spark, log_path, batch="batch_id") if log_path else logs

    def write_batch(
        self, flat: DataFrame, batch_id: int, between: BatchHook | None = None, seen: SeenPositions | None = None
    ) -> None:
        """Write one micro-batch to every sink; errors propagate and fail the batch.

        The logs count each position once if ``seen`` is given; the table keeps the
        latest row per email, to which copies add nothing. An empty micro-batch writes
        nothing, which is what writing it would leave.
        """
        flat = flat.persist()
        try:
            if flat.isEmpty():
                return
            if self.table is not None:
                if isinstance(self.table, KeyedTable) and batch_id and batch_id % self.fold_every == 0:
                    self.table.fold(batch_id)
                self.table.upsert(flat, batch_id)
                if between is not None:
                    between(batch_id, "table")
            if self.logs is not None:
                counted = flat.select(*S.POSITION, C.utc_day("msg_ts").alias("batch_day"), "nat", "email", "age")
                if seen is not None:
                    seen.add(counted, batch_id)
                    counted = seen.unseen(counted, batch_id)
                rows = metric_rows(counted)
                self.logs.append(rows.withColumn("batch_id", F.lit(batch_id).cast("long")))
                if between is not None:
                    between(batch_id, "logs")
        finally:
            flat.unpersist()

    def create(self) -> None:
        if self.table is not None:
            self.table.create_if_absent()
        if self.logs is not None:
            self.logs.create_if_absent()


def start_profile_job(
    messages: DataFrame,
    sinks: ProfileSinks,
    checkpoint: str,
    *,
    trigger: dict | None = None,
    partitions: int | None = None,
    between: BatchHook | None = None,
    requests: Callable[[], DataFrame] | None = None,
    suppressed: Callable[[], DataFrame] | None = None,
    deduplicate: bool = True,
) -> StreamingQuery:
    """Start the processing job: one read and one parse per micro-batch, both sinks.

    ``requests`` reads the erasure requests; it is called for every micro-batch, so
    one that lands while the job runs takes effect in the next batch. Messages of
    erased subjects are dropped before any sink sees them. ``suppressed`` reads a list of
    further emails (column ``email``) in the same way, such as the linked ones that the
    erasure of a person found. ``deduplicate=False`` is
    for sources that deliver each position once, such as Kafka read directly.
    ``between`` is called after each sink of each batch (for monitoring).
    """
    sinks.create()
    seen = seen_positions(messages.sparkSession, checkpoint) if deduplicate and sinks.logs is not None else None

    def write(batch: DataFrame, batch_id: int) -> None:
        if seen is not None:
            seen.fold(batch_id)
        if requests is not None:
            batch = without_erased(batch, erasable_emails(requests()))
        if suppressed is not None:
            listed = suppressed().select(C.normalized_email("email").alias("norm_email")).distinct()
            batch = without_erased(batch, listed)
        sinks.write_batch(batch, batch_id, between, seen)

    return _start(
        flat_stream(messages),
        write,
        checkpoint,
        trigger=trigger,
        partitions=partitions,
    )


def without_erased(flat: DataFrame, erasable: DataFrame) -> DataFrame:
    """Rows whose normalised email is not on the suppression list."""
    keyed = flat.withColumn("_norm", C.normalized_email("email"))
    out = keyed.join(
        erasable.select(F.col("norm_email").alias("_norm")), on="_norm", how="left_anti"
    )
    return out.drop("_norm")


def start_running_totals(
    messages: DataFrame,
    table_path: str,
    checkpoint: str,
    *,
    trigger: dict | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Keep dashboard figures current: running counts per nationality and domain, and the mean age.

    Each micro-batch adds its new messages to the totals that earlier batches left, by
    (metric, label), and upserts the changed ones. A batch that runs again starts from
    the same earlier totals, so it counts nothing twice.
    """
    spark = messages.sparkSession
    table = RunningTable(spark, table_path, ["metric", "label"], RUNNING_TOTALS_SCHEMA)
    table.create_if_absent()
    seen = seen_positions(spark, checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        seen.fold(batch_id)
        rows = batch.select(*S.POSITION, "nat", C.email_domain("email").alias("email_domain"), "age").persist()
        try:
            added = running_totals(seen.unseen(rows, batch_id))
            table.write(sum_totals(added.unionByName(table.before(batch_id))), batch_id)
            seen.add(rows, batch_id)
        finally:
            rows.unpersist()

    return _start(flat_stream(messages), write, checkpoint, trigger=trigger, partitions=partitions)


def running_totals(rows: DataFrame) -> DataFrame:
    """Messages per nationality and email domain, and the sum and number of ages, in one pass."""
    none = F.lit(None)
    entries = F.array(
        F.struct(F.lit("average_age").alias("metric"), none.cast("string").alias("label"), F.col("age").alias("age")),
        F.struct(F.lit("nationality").alias("metric"), F.col("nat").alias("label"), none.cast("int").alias("age")),
        F.struct(F.lit("email_domain").alias("metric"), F.col("email_domain").alias("label"), none.cast("int").alias("age")),
    )
    return rows.select(F.inline(entries)).groupBy("metric", "label").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("age").cast("long").alias("age_sum"),
        F.count("age").alias("age_count"),
    )


def sum_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("metric", "label").agg(*[F.sum(c).alias(c) for c in ("n", "age_sum", "age_count")])


RUNNING_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("metric", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("age_sum", T.LongType()),
        T.StructField("age_count", T.LongType()),
    ]
)
DISTINCT_PROFILES_SCHEMA = T.StructType(
    [T.StructField("nat", T.StringType()), T.StructField("profiles", T.LongType())]
)
APPROX_PROFILES_SCHEMA = T.StructType(
    [T.StructField("nat", T.StringType()), T.StructField("profiles_estimate", T.LongType())]
)


class RunningTable:
    """Keyed table of a streaming aggregate in update mode: the newest batch wins per key."""

    def __init__(self, spark: SparkSession, path: str, key: list[str], schema: T.StructType):
        self.columns = schema.fieldNames()
        full = T.StructType([*schema.fields, T.StructField("_batch", T.LongType())])
        self.table = KeyedTable(
            spark, path, columns=[*self.columns, "_batch"], key=key, order=["_batch"], schema=full
        )

    def create_if_absent(self) -> None:
        self.table.create_if_absent()

    def write(self, updates: DataFrame, batch_id: int) -> None:
        if updates.isEmpty():
            return
        self.table.upsert(updates.withColumn("_batch", F.lit(batch_id).cast("long")), batch_id)

    def read(self) -> DataFrame:
        return self.table.read().select(*self.columns)

    def before(self, batch_id: int) -> DataFrame:
        """The table as the batches before this one left it."""
        return self.table.read(before=batch_id).select(*self.columns)


def start_distinct_profiles(
    messages: DataFrame,
    table_path: str,
    checkpoint: str,
    *,
    trigger: dict | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Running exact count of distinct emails per nationality.

    State holds each (nationality, email) pair once, which an exact count
    needs; repeats of a message never change it, so no position state.
    """
    flat = P.kept_profiles(messages, ["email", "nat"], distinct=False)
    counts = flat.dropDuplicates(["nat", "email"]).groupBy("nat").agg(
        F.count(F.lit(1)).alias("profiles")
    )
    table = RunningTable(messages.sparkSession, table_path, ["nat"], DISTINCT_PROFILES_SCHEMA)
    table.create_if_absent()
    return _start(counts, table.write, checkpoint, trigger=trigger, output_mode="update", partitions=partitions)


def start_approx_distinct_profiles(
    messages: DataFrame,
    table_path: str,
    checkpoint: str,
    *,
    rsd: float = 0.02,
    trigger: dict | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Running approximate distinct emails per nationality, with a fixed-size sketch per key.

    ``rsd`` is the sketch's relative standard error; 2% keeps each key's
    state near 3 KB and a 10% error five standard deviations away.
    """
    flat = P.kept_profiles(messages, ["email", "nat"], distinct=False)
    est = flat.groupBy("nat").agg(
        F.greatest(F.approx_count_distinct("email", rsd=rsd), F.lit(1)).cast("long").alias(
            "profiles_estimate"
        )
    )
    table = RunningTable(messages.sparkSession, table_path, ["nat"], APPROX_PROFILES_SCHEMA)
    table.create_if_absent()
    return _start(est, table.write, checkpoint, trigger=trigger, output_mode="update", partitions=partitions)


def start_quarantine(
    messages: DataFrame,
    quarantine_path: str,
    table_path: str,
    checkpoint: str,
    *,
    trigger: dict | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Route each message as it arrives: rejects with their raw bytes and reason to a
    quarantine, kept messages to the profile table."""
    spark = messages.sparkSession
    table = KeyedTable(spark, table_path)
    table.create_if_absent()
    if not path_exists(spark, quarantine_path):
        empty = spark.createDataFrame([], QUARANTINE_SCHEMA)
        empty.write.mode("overwrite").partitionBy("batch_id").parquet(quarantine_path)
    classified = P.classified_messages(messages, S.FLAT_LEAVES)
    # A micro-batch is held for both sinks: raw bytes of rejects alone, and flat columns of kept messages.
    raw = [F.when(~F.col("kept"), F.col(c)).alias(c) for c in ("key", "value")]
    flat = [F.when(F.col("kept"), P.flat_column(c)).alias(c) for c in S.FLAT_COLUMNS]
    routed = classified.select(*S.POSITION, "msg_ts", "kept", "reason", "missing_fields", *raw, *flat)
    seen = seen_positions(spark, checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        seen.fold(batch_id)
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            rejected = batch.filter(~F.col("kept")).drop("kept", *S.FLAT_COLUMNS)
            seen.add(rejected, batch_id)
            rejects = seen.unseen(rejected, batch_id).select(
                "key", "value", "topic", "msg_partition", "msg_offset", "msg_ts",
                "reason", "missing_fields", F.lit(batch_id).cast("long").alias("batch_id"),
            )
            (
                rejects.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .parquet(quarantine_path)
            )
            kept = batch.filter(F.col("kept")).select(*S.POSITION, "msg_ts", *S.FLAT_COLUMNS)
            table.upsert(kept, batch_id)
        finally:
            batch.unpersist()

    return _start(routed, write, checkpoint, trigger=trigger, partitions=partitions)


QUARANTINE_SCHEMA = (
    "key binary, value binary, topic string, msg_partition int, msg_offset bigint, "
    "msg_ts timestamp, reason string, missing_fields array<string>, batch_id bigint"
)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(path)


def start_arrival_log(
    messages: DataFrame, path: str, checkpoint: str, *, trigger: dict | None = None
) -> StreamingQuery:
    """Log position and time of every landed row; copies are left to the reader, so no state is held."""
    return (
        messages.select(*S.POSITION, "msg_ts")
        .writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def start_topic_copy(
    messages: DataFrame, path: str, checkpoint: str, *,
    trigger: dict | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Copy the topic stream to a Parquet folder, one row per position (exactly once).

    ``messages`` is a stream of landed files. Which rows to leave out is found from
    positions and row addresses; payloads go from the scan to the copy without a shuffle.
    """
    seen = seen_positions(messages.sparkSession, checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        seen.fold(batch_id)
        places = batch.select(*S.POSITION, *PO.ADDRESS)
        earlier = seen.mark(places, batch_id).filter("_seen").select(*PO.ADDRESS)
        left_out = PO.address_bitmaps(PO.later_copies(places).union(earlier)).persist()
        try:
            left_out.count()  # with their size known, they are sent to the payloads and not both shuffled
            PO.without_addresses(batch, left_out).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        finally:
            left_out.unpersist()
        seen.add(places, batch_id)

    return _start(PO.with_address(messages), write, checkpoint, trigger=trigger, partitions=partitions)


def read_topic_copy(spark: SparkSession, path: str) -> DataFrame:
    """The messages that :func:`start_topic_copy` has copied so far."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], S.MESSAGE_SCHEMA)
    return spark.read.schema(S.MESSAGE_SCHEMA).parquet(path).select(*S.MESSAGE_SCHEMA.fieldNames())


DASHBOARD_ROLLUP_SCHEMA = T.StructType(
    [
        T.StructField("collection", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("total", T.LongType()),
        T.StructField("age_sum", T.LongType()),
        T.StructField("age_count", T.LongType()),
        T.StructField(
            "first",
            T.StructType(
                [
                    T.StructField("written_at", T.TimestampType()),
                    T.StructField("doc_id", T.StringType()),
                    T.StructField("avg_age", T.DoubleType()),
                ]
            ),
        ),
    ]
)


def start_dashboard_refresh(
    docs: DataFrame,
    table_path: str,
    checkpoint: str,
    *,
    trigger: dict | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Keep the dashboard's roll-up current as aggregate documents land.

    ``docs`` is a stream of stored documents; every trigger (60 seconds in
    service: ``{"processingTime": "60 seconds"}``) folds the new documents
    into one row per (collection, label). Read the charts with
    :func:`read_dashboard`.
    """
    rollup = MD.dashboard_rollup(docs)
    table = RunningTable(docs.sparkSession, table_path, ["collection", "label"], DASHBOARD_ROLLUP_SCHEMA)
    table.create_if_absent()
    return _start(rollup, table.write, checkpoint, trigger=trigger, output_mode="update", partitions=partitions)


def read_dashboard(spark: SparkSession, table_path: str) -> DataFrame:
    """Bar, headline and pie rows from the refreshed roll-up."""
    table = RunningTable(spark, table_path, ["collection", "label"], DASHBOARD_ROLLUP_SCHEMA)
    return MD.dashboard_from_rollup(table.read())
