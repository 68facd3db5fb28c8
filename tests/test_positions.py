"""Positions landed twice: seen offsets across micro-batches, and copies left out as files are read."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from profilekit import schema as S
from profilekit.operators.positions import address_bitmaps, at_addresses, bitmap_of, in_bitmap, with_address
from profilekit.sources.topic import read_messages
from profilekit.streaming.seen import SeenPositions


def positions(spark, *offsets):
    return spark.createDataFrame([("t", 0, o) for o in offsets], "topic string, msg_partition int, msg_offset bigint")


def offsets(rows):
    return sorted(r.msg_offset for r in rows.collect())


def test_bitmap_holds_exactly_its_numbers(spark):
    numbers = [1, 8, 9, 4000, 32768]
    bits = spark.createDataFrame([(n,) for n in numbers], "n bigint").agg(bitmap_of("n").alias("bits"))
    found = spark.range(1, 32769).join(F.broadcast(bits)).filter(in_bitmap("bits", "id"))
    assert [r.id for r in found.orderBy("id").select("id").collect()] == numbers


def test_late_copies_are_seen_through_folds_and_replays(spark, tmp_path):
    seen = SeenPositions(spark, f"{tmp_path}/positions", fold_every=2)
    batches = [[0, 1, 1], [1, 2, 40000], [0, 3], None, [40000, 4], [2, 4, 5], [1, 5, 6]]
    new = [[0, 1], [2, 40000], [3], None, [4], [5], [6]]
    for number, (landed, expected) in enumerate(zip(batches, new)):
        for _ in range(2 if number in (2, 5) else 1):  # these batches fail once after they were remembered
            seen.fold(number)
            if landed is not None:
                rows = positions(spark, *landed)
                seen.add(rows, number)
                assert offsets(seen.unseen(rows, number)) == expected


def test_a_bucket_seen_whole_keeps_no_bits(spark, tmp_path):
    seen = SeenPositions(spark, f"{tmp_path}/positions", fold_every=1)
    every = spark.range(1, 32769).select(F.lit("t").alias("topic"), F.lit(0).alias("msg_partition"), F.col("id").alias("msg_offset"))
    seen.add(every, 0)
    seen.fold(1)
    assert [(r.whole, r.bits) for r in seen.before(1).collect()] == [(True, None)]
    assert offsets(seen.unseen(positions(spark, 1, 32768, 32769), 1)) == [32769]


def test_offsets_far_apart_take_little_room(spark, tmp_path):
    seen = SeenPositions(spark, f"{tmp_path}/positions", fold_every=1)
    far = [n * 10**7 for n in range(200)]
    seen.add(positions(spark, *far, far[7]), 0)
    seen.fold(1)
    stored = seen.before(1)
    assert stored.count() == 200
    assert dict(stored.dtypes)["bits"] == "bigint"  # not a bitmap of the whole bucket for each message
    assert offsets(seen.unseen(positions(spark, far[3], far[3] + 1, far[3] + 64), 1)) == [far[3] + 1, far[3] + 64]


@pytest.mark.parametrize("files", [1, 3])
def test_copies_are_left_out_without_shuffling_payloads(spark, tmp_path, files):
    rows = [(None, bytearray(b"%d" % o), "t", 0, o, None) for o in [0, 1, 1, 2, 0, 0, 3]]
    spark.createDataFrame(rows, S.MESSAGE_SCHEMA).repartition(files).write.parquet(f"{tmp_path}/topic")
    read = read_messages(spark, f"{tmp_path}/topic", spread=False, distinct=True)
    assert sorted((r.msg_offset, bytes(r.value)) for r in read.collect()) == [(o, b"%d" % o) for o in range(4)]
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert all("value" not in line for line in plan.splitlines() if "hashpartitioning" in line)


def test_rows_at_marked_addresses_are_picked_as_they_are_read(spark, tmp_path):
    rows = [(None, bytearray(b"%d" % o), "t", 0, o, None) for o in range(6)]
    spark.createDataFrame(rows, S.MESSAGE_SCHEMA).repartition(2).write.parquet(f"{tmp_path}/topic")
    landed = with_address(read_messages(spark, f"{tmp_path}/topic"))
    address_bitmaps(landed.filter("msg_offset in (1, 4)")).write.parquet(f"{tmp_path}/marked")
    picked = at_addresses(landed, spark.read.parquet(f"{tmp_path}/marked"))
    assert sorted((r.msg_offset, bytes(r.value)) for r in picked.collect()) == [(1, b"1"), (4, b"4")]
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan
