"""Payloads, texts and arrival orders that once went wrong. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from profilekit import schema as S
from profilekit.functions.patterns import EMAIL_IN_TEXT, matches
from profilekit.operators import parse as P
from profilekit.streaming import pipeline as SP

PROFILE = (
    b'{"gender":"x","name":{},"location":{},"email":"a@b.example","login":{},"dob":{"age":30},'
    b'"phone":"1","cell":"2","id":{},"picture":{},"nat":"DE"}'
)


def message(value: bytes, offset: int, day: int = 1) -> tuple:
    return (b"a@b.example", value, "user_profiles", 0, offset, dt.datetime(2026, 3, 1) + dt.timedelta(days=day))


@pytest.mark.parametrize(
    "value, reason",
    [(PROFILE, None), (PROFILE + b"]", "invalid_json"), (PROFILE + b"] junk", "invalid_json"),
     (PROFILE + b"]x[" + PROFILE, "invalid_json"), (PROFILE + b"," + PROFILE, "invalid_json"),
     (b"1] junk", "invalid_json"), (b"null]", "invalid_json"), (b"null", "not_object"), (b"1", "not_object")],
)
def test_exactly_one_json_value(spark, value, reason):
    rows = P.classified_messages(spark.createDataFrame([message(value, 0)], S.MESSAGE_SCHEMA)).collect()
    assert [(r.kept, r.reason) for r in rows] == [(reason is None, reason)]


def test_patterns_on_very_long_texts(spark):
    long = spark.createDataFrame([("7" * 100_000,), ("7" * 100_000 + "x",), ("12 34-56 7",), ("123456",)], "v string")
    assert [r[0] for r in long.select(matches(F.col("v"), "phone")).collect()] == [True, False, True, False]
    text = spark.createDataFrame([("a" * 100_000 + " a@b.org_c@d.org",)], "v string")
    assert text.select(F.regexp_extract_all("v", F.lit(EMAIL_IN_TEXT), 0)).first()[0] == ["a@b.org", "_c@d.org"]


def test_late_messages_count_whatever_the_batches(spark, tmp_path):
    for number, day in enumerate([60, 1, 59, 1]):
        part = spark.createDataFrame([message(PROFILE, number if number < 3 else 1, day)], S.MESSAGE_SCHEMA)
        part.write.parquet(f"{tmp_path}/topic/{number}")
    counts = []
    for files in (1, 100):
        stream = spark.readStream.schema(S.MESSAGE_SCHEMA).option("maxFilesPerTrigger", files).parquet(f"{tmp_path}/topic/*")
        sinks = SP.ProfileSinks(spark, None, f"{tmp_path}/logs{files}")
        SP.run(SP.start_profile_job(stream, sinks, f"{tmp_path}/checkpoint{files}", partitions=2))
        logs = sinks.logs.read().filter(F.col("collection") == S.AVERAGE_AGE)
        counts.append(sorted((r.batch_day, r.n) for r in logs.collect()))
    assert counts[0] == counts[1] and sum(n for _, n in counts[0]) == 3
