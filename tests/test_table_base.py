"""A keyed table with a bucketed base gives the rows that resolving every batch gives."""

from __future__ import annotations

from pyspark.sql import types as T

from profilekit import schema as S
from profilekit.operators.profile_table import latest_per_key
from profilekit.sources.stores import KeyedTable
from profilekit.streaming import pipeline as SP
from tests.test_hard_payloads import PROFILE, message

SCHEMA = "email string, msg_partition int, msg_offset bigint, city string"


def table(spark, path):
    return KeyedTable(spark, path, columns=["email", "msg_partition", "msg_offset", "city"],
                      schema=T.StructType.fromDDL(SCHEMA))


def test_base_and_changes_equal_all_batches(spark, tmp_path):
    store = table(spark, f"{tmp_path}/people")
    batches = [
        [("a@x", 0, 5, "Rome"), ("b@x", 0, 6, "Oslo"), ("c@x", 1, 6, None)],
        [("a@x", 0, 7, None), ("d@x", 0, 8, "Bern")],
        [("b@x", 0, 2, "late, loses"), ("c@x", 2, 6, "Lima"), ("e@x", 0, 9, "Kyiv")],
        [("d@x", 0, 10, "Riga"), ("a@x", 0, 7, None)],
    ]
    for number, rows in enumerate(batches):
        if number >= 1:
            store.fold(number, buckets=3)
        store.upsert(spark.createDataFrame(rows, SCHEMA), number)
        everything = latest_per_key(store.changes().select(*store.columns), store.key, store.order)
        assert sorted(store.read().collect()) == sorted(everything.collect())
    # A reader with no knowledge of the base in its catalog finds it by its folder.
    spark.sql(f"DROP TABLE {store.base._table(3, 3)}")
    again = table(spark, f"{tmp_path}/people")
    assert sorted(r.email for r in again.read().collect()) == ["a@x", "b@x", "c@x", "d@x", "e@x"]


def test_reading_does_not_shuffle_the_base(spark, tmp_path):
    store = table(spark, f"{tmp_path}/people")
    store.upsert(spark.createDataFrame([(f"{n}@x", 0, n, "Rome") for n in range(50)], SCHEMA), 0)
    store.fold(1)
    store.upsert(spark.createDataFrame([("7@x", 0, 99, "Oslo")], SCHEMA), 1)
    plan = store.read()._jdf.queryExecution().executedPlan().toString()
    join, base = plan.index("SortMergeJoin"), plan.index("Bucketed: true")
    assert join < base and "Exchange" not in plan[join:base]


def test_stream_folds_its_table(spark, tmp_path):
    for number in range(4):
        part = spark.createDataFrame([message(PROFILE, number, 1)], S.MESSAGE_SCHEMA)
        part.write.parquet(f"{tmp_path}/topic/{number}")
    stream = spark.readStream.schema(S.MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/topic/*")
    sinks = SP.ProfileSinks(spark, f"{tmp_path}/table", fold_every=2)
    SP.run(SP.start_profile_job(stream, sinks, f"{tmp_path}/checkpoint"))
    assert sinks.table.base.newest() is not None
    assert [r.msg_offset for r in sinks.table.read().collect()] == [3]
