"""Published and migrated topics are whole topics: every job can read them again."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from profilekit import schema as S
from profilekit.plans import messages as M
from profilekit.plans import streams as ST
from profilekit.plans import tables as TB
from profilekit.session import run_dir
from profilekit.sources import topic as TP
from profilekit.streaming import service
from tests.compare import spark_rows


def assert_gapless(rows) -> None:
    offsets = defaultdict(list)
    for r in rows:
        offsets[r.msg_partition].append(r.msg_offset)
    assert all(sorted(found) == list(range(len(found))) for found in offsets.values())


@pytest.mark.parametrize("name", ["sf_small", "odd"])
def test_migrated_topic_gives_the_same_profiles(spark, name, request):
    folder = request.getfixturevalue(name)
    moved = ST.topic_migration(spark, folder)
    rows = moved.collect()
    assert_gapless(rows)
    source = {(r.msg_partition, r.msg_offset): (r.topic, r.value, r.msg_ts)
              for r in spark.read.parquet(f"{folder}/profile_messages.parquet").collect()}
    assert {(r.src_partition, r.src_offset): (r.topic, r.value, r.msg_ts) for r in rows} == source and len(rows) == len(source)
    by_key = defaultdict(list)
    for r in rows:
        if r.key is not None:
            by_key[bytes(r.key)].append((r.msg_offset, r.src_offset, r.src_partition, r.msg_partition))
    for found in by_key.values():
        assert len({r[3] for r in found}) == 1
        assert [r[1:3] for r in sorted(found)] == sorted(r[1:3] for r in found)
    assert {r.msg_partition for r in rows} <= set(range(24))

    # A job pointed at the folder of the new topic.
    new = moved.inputFiles()[0].split("/profile_messages.parquet/")[0]
    for job in (TB.profile_upsert, M.profile_flatten):
        assert spark_rows(job(spark, new).select(*S.FLAT_COLUMNS)) == spark_rows(job(spark, folder).select(*S.FLAT_COLUMNS))


def test_published_profiles_have_positions_and_times(spark, sf_small):
    published = ST.profile_topic_publish(spark, sf_small)
    landed = TP.read_messages(spark, published.inputFiles()[0].split("/msg_partition=")[0])
    rows = landed.collect()
    assert_gapless(rows)
    assert landed.columns == S.MESSAGE_SCHEMA.fieldNames() and all(r.msg_ts is not None for r in rows)
    assert len(rows) == spark.read.parquet(f"{sf_small}/stored_profiles.parquet").count()


def test_a_lost_or_doubled_message_is_noticed(spark):
    source = spark.createDataFrame([(0, 1), (0, 1), (0, 2)], "src_partition int, src_offset long")
    TP.check_complete(source, source.distinct())
    for wrong in (source, source.filter("src_offset = 1").distinct(), source.filter("src_offset = 1")):
        with pytest.raises(RuntimeError):
            TP.check_complete(source, wrong)


def test_service_stores_nothing_of_suppressed_people(spark, sf_small):
    """The suppression list of an erasure keeps a person out under every listed email, in small micro-batches too."""
    table = TB.profile_upsert(spark, sf_small)
    emails = [r.email for r in table.select("email").orderBy("email").limit(5).collect()]
    work = run_dir(spark, "service-test")
    spark.createDataFrame([(f" {e.upper()} ",) for e in emails], "email string").write.parquet(f"{work}/suppression")
    settings = {
        "source": {"folder": f"{sf_small}/profile_messages.parquet", "max_bytes": 65_536},
        "work": f"{work}/run", "suppressed_emails": f"{work}/suppression",
    }
    service.serve(spark, settings, until_consumed=True)
    stored = {r.email for r in service.open_sinks(spark, settings).table.read().select("email").collect()}
    gone = {e.strip().lower() for e in emails}
    assert stored == {r.email for r in table.select("email").collect() if r.email.strip().lower() not in gone}
