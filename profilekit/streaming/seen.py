"""Which positions of the topic a stream has had, in rows of 64 offsets.

A row landed again, in a later micro-batch or the same one, must not count twice,
however late it comes. Each micro-batch therefore writes which offsets it had, and
reads those of the batches before it. A batch that runs again after a failure reads
the same earlier ones, so its own rows are never taken for copies.

Offsets may lie close together or far apart. One bit for each of 64 neighbours makes rows
of a fixed, small size, so a topic with wide gaps costs one short row a message at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilekit import schema as S
from profilekit.operators.positions import BITMAP_BITS
from profilekit.sources.stores import path_exists

BITS = "topic string, msg_partition int, bucket bigint, word int, whole boolean, bits bigint, batch_id bigint"
KEY = ["topic", "msg_partition", "bucket"]
# Offsets that share one row.
WORD_BITS = 64


def _placed(rows: DataFrame) -> DataFrame:
    """``rows`` with the ``bucket`` of their offset, its ``word`` there and its ``bit`` in that."""
    place = F.bitmap_bit_position("msg_offset")
    return rows.withColumns({
        "bucket": F.bitmap_bucket_number("msg_offset"),
        "word": F.floor(place / WORD_BITS).cast("int"),
        "bit": (place % WORD_BITS).cast("int"),
    })


class SeenPositions:
    """Offsets by topic, partition, bucket of 32,768 offsets and word of 64 in it, in a folder of slots.

    A batch's offsets go into the slot of its number, and slots are used again in turn.
    Every ``fold_every`` batches all earlier ones are folded into one row for each word,
    so a batch reads a bounded number of slots. A bucket whose offsets have all been seen
    keeps no bits, only a mark: a topic without gaps costs one short row for 32,768 messages.

    Call :meth:`fold` first in every micro-batch, empty ones included. A slot is written
    over only after two rounds of folding, when no batch that may run again needs it.
    """

    def __init__(self, spark: SparkSession, path: str, *, fold_every: int = 50):
        self.spark, self.path, self.fold_every = spark, path.rstrip("/"), fold_every

    def _write(self, bits: DataFrame, slot: int, batch_id: int) -> None:
        rows = bits.withColumn("batch_id", F.lit(batch_id).cast("long"))
        rows.write.mode("overwrite").parquet(f"{self.path}/slot={slot}")

    def _fold_slot(self, batch_id: int) -> int:
        return 2 * self.fold_every + (batch_id // self.fold_every) % 2

    def _stored(self, folded: int, end: int) -> DataFrame:
        """The offsets folded at batch ``folded`` and those of the batches from it up to ``end``."""
        slots = {self._fold_slot(folded): folded} if folded else {}
        slots |= {batch % (2 * self.fold_every): batch for batch in range(folded, end)}
        paths = [f"{self.path}/slot={slot}" for slot in slots]
        present = [p for p in paths if path_exists(self.spark, p)]
        if not present:
            return self.spark.createDataFrame([], BITS).limit(0)  # the optimiser then drops the whole join
        # A slot not written in this turn still holds an older batch, which the fold has.
        return self.spark.read.schema(BITS).parquet(*present).filter(F.col("batch_id") >= folded)

    @staticmethod
    def _merged(bits: DataFrame) -> DataFrame:
        return bits.groupBy(*KEY, "word", "whole").agg(F.bit_or("bits").alias("bits"))

    def fold(self, batch_id: int) -> None:
        """Bring the offsets of all earlier batches together if this batch's turn has come."""
        if batch_id and batch_id % self.fold_every == 0:
            earlier = self._merged(self._stored(batch_id - self.fold_every, batch_id))
            full = F.bool_or("whole") | (F.sum(F.bit_count("bits")) == BITMAP_BITS)
            whole = earlier.groupBy(*KEY).agg(full.alias("whole")).filter("whole")
            parts = earlier.join(whole, KEY, "left_anti")
            self._write(parts.unionByName(whole, allowMissingColumns=True), self._fold_slot(batch_id), batch_id)

    def before(self, batch_id: int) -> DataFrame:
        """Offsets seen before this batch: the ``bits`` of each word, and a row for each ``whole`` bucket."""
        return self._merged(self._stored(batch_id - batch_id % self.fold_every, batch_id))

    def unseen(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """One row for each position of the batch that no earlier batch had."""
        return self.mark(rows.dropDuplicates(S.POSITION), batch_id).filter(~F.col("_seen")).drop("_seen")

    def mark(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """``rows`` with ``_seen``: whether an earlier batch had their position."""
        before = self.before(batch_id)
        words = before.filter(~F.col("whole")).select(*KEY, "word", "bits")
        whole = before.filter("whole").select(*KEY, "whole")
        marked = _placed(rows).join(words, [*KEY, "word"], "left").join(whole, KEY, "left")
        seen = F.coalesce(F.col("whole") | (F.getbit("bits", "bit") == 1), F.lit(False))
        return marked.select(*rows.columns, seen.alias("_seen"))

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Remember the positions of this batch, in place of what an earlier run of it wrote."""
        bits = _placed(rows.select(*S.POSITION)).groupBy(*KEY, "word").agg(
            F.lit(False).alias("whole"), F.expr("bit_or(shiftleft(1L, bit))").alias("bits")
        )
        self._write(bits, batch_id % (2 * self.fold_every), batch_id)
