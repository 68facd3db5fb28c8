"""Edge cases on small invented messages (all values below are made up for the test)."""

from __future__ import annotations

import copy
from collections import Counter
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from profilekit import schema as S
from profilekit.functions import columns as C
from profilekit.operators import aggregates as A
from profilekit.operators import parse as P
from profilekit.operators import profile_table as PT
from profilekit.session import run_dir
from profilekit.sources.stores import KeyedTable, MetricLog, metric_rows

BASE = {
    "gender": "female",
    "name": {"title": "Ms", "first": "Ada", "last": "Stone"},
    "location": {
        "street": {"number": 12, "name": "Mill Road"},
        "city": "Lyon", "state": "Rhone", "country": "France", "postcode": 69001,
        "coordinates": {"latitude": "45.76", "longitude": "4.83"},
        "timezone": {"offset": "+1:00", "description": "Paris"},
    },
    "email": "ada@example.com",
    "login": {"uuid": "u0", "username": "ada", "password": "x", "salt": "s",
              "md5": "m", "sha1": "s1", "sha256": "s2"},
    "dob": {"date": "1990-06-15T08:00:00.000Z", "age": 33},
    "registered": {"date": "2015-03-01T00:00:00.000Z", "age": 8},
    "phone": "01-00", "cell": "06-00",
    "id": {"name": "ID", "value": "1"},
    "picture": {"large": "l", "medium": "m", "thumbnail": "t"},
    "nat": "FR",
}


def variant(**changes):
    doc = copy.deepcopy(BASE)
    for path, value in changes.items():
        node = doc
        parts = path.split("__")
        for p in parts[:-1]:
            node = node[p]
        if value is _DROP:
            node.pop(parts[-1], None)
        else:
            node[parts[-1]] = value
    return json.dumps(doc).encode()


_DROP = object()


def cases():
    wrapped = json.dumps({"results": [BASE], "info": {"seed": "x"}}).encode()
    return [
        variant(),
        variant(email="b@example.com", nat="GB", dob__age=40, location__postcode="AB1 2CD"),
        variant(email="c@example.org", nat="US", dob__age=50, location__postcode="01234"),
        variant(email="d@example.com", name__title=None),
        variant(email="e@example.com", registered=_DROP),
        variant(email="f@example.org", id={"name": "", "value": None}, picture={}),
        variant(email="no-at-sign", nat="US", dob__age=None),
        variant(email="g@h@Example.COM", nat="GB", dob__age=20),
        variant(location__city="Nice", dob__age=34),
        variant(email=_DROP),
        variant(email="i@example.com", login=None),
        b"null",
        b'{"gender":"female","name":',
        None,
        wrapped,
        b"[" + variant() + b"]",
        variant(email="j@example.com")[:-1] + b"} trailing",
        b"",
        variant(email="k@example.com").replace(b"Stone", b"St\xf6ne"),
    ]


@pytest.fixture(scope="module")
def messages(spark):
    ts0 = dt.datetime(2026, 3, 1, 12, 0, 0)
    rows = [
        (b"user", v, "user_profiles", 0, i, ts0 + dt.timedelta(days=i // 3))
        for i, v in enumerate(cases())
    ]
    rows.append(rows[0])  # the same record landed twice
    return spark.createDataFrame(rows, S.MESSAGE_SCHEMA)


def test_kept_and_flat_columns(messages):
    flat = {r["msg_offset"]: r for r in P.flat_profiles(messages).collect()}
    assert sorted(flat) == list(range(9))
    assert flat[0]["full_name"] == "Ms Ada Stone"
    assert flat[0]["street"] == "12 Mill Road"
    assert flat[0]["timezone"] == "+1:00 Paris"
    assert flat[1]["postcode"] is None and flat[2]["postcode"] is None
    assert flat[3]["full_name"] is None
    assert flat[0]["postcode"] == 69001


def test_text_postcode_keeps_letters_and_zeros(messages):
    flat = {r["msg_offset"]: r for r in P.flat_profiles(messages, text_postcode=True).collect()}
    assert [flat[i]["postcode"] for i in range(3)] == ["69001", "AB1 2CD", "01234"]


def test_reject_reasons(messages):
    got = {r["msg_offset"]: (r["reason"], r["missing_fields"]) for r in P.rejected_messages(messages).collect()}
    assert got[9] == ("missing_required", ["email"])
    assert got[10] == ("missing_required", ["login"])
    assert got[11] == ("not_object", None)
    assert got[12] == ("invalid_json", None)
    assert got[13] == ("null_value", None)
    assert got[14] == ("missing_required", S.REQUIRED_FIELDS)
    assert got[15] == ("not_object", None)
    assert got[16] == ("invalid_json", None)
    assert got[17] == ("invalid_json", None)
    assert got[18] == ("invalid_utf8", None)
    assert sorted(got) == list(range(9, 19))


def test_aggregates(messages):
    flat = P.flat_profiles(messages)
    avg = A.average_age(flat).first()
    assert (avg["age_sum"], avg["age_count"], avg["avg_age"]) == (276, 8, 34.5)
    nat = {r["nat"]: r["user_count"] for r in A.nationality_counts(flat).collect()}
    assert nat == {"FR": 5, "GB": 2, "US": 2}
    dom = {r["email_domain"]: r["domain_count"] for r in A.domain_counts(flat).collect()}
    assert dom == {"example.com": 5, "example.org": 2, "Example.COM": 1, "no-at-sign": 1}
    by_day = {r["batch_day"].day: r["avg_age"] for r in A.average_age_by_day(flat).collect()}
    assert by_day == {1: 41.0, 2: 33.0, 3: 27.0}


def test_empty_input_gives_one_average_row(spark):
    empty = spark.createDataFrame([], S.MESSAGE_SCHEMA)
    row = A.average_age(P.flat_profiles(empty)).collect()
    assert len(row) == 1 and row[0]["avg_age"] is None and row[0]["age_count"] == 0


def test_upsert_latest_row_wins_whole(messages):
    table = {r["email"]: r for r in PT.upsert_table(P.flat_profiles(messages)).collect()}
    assert len(table) == 8
    assert table["ada@example.com"]["city"] == "Nice"
    assert table["ada@example.com"]["age"] == 34


def test_keyed_table_replay_changes_nothing(spark, messages):
    flat = P.flat_profiles(messages)
    table = KeyedTable(spark, f"{run_dir(spark, 'replay-test')}/t")
    table.upsert(flat.filter("msg_offset < 5"), 0)
    table.upsert(flat.filter("msg_offset >= 5"), 1)
    once = Counter(map(tuple, table.read().collect()))
    table.upsert(flat.filter("msg_offset >= 5"), 1)
    assert Counter(map(tuple, table.read().collect())) == once
    assert once == Counter(map(tuple, PT.upsert_table(flat).collect()))


def test_metric_log_rewrite_replaces_batch(spark, messages):
    flat = A.with_batch_day(P.flat_profiles(messages))
    rows = metric_rows(flat)
    log = MetricLog(spark, f"{run_dir(spark, 'log-test')}/logs")
    log.append(rows)
    first = Counter(map(tuple, log.read().collect()))
    log.append(rows.filter(F.dayofmonth("batch_day") == 2))
    assert Counter(map(tuple, log.read().collect())) == first
    avg = {r["batch_day"].day: r["avg_age"] for r in log.read().filter("collection = 'average_age'").collect()}
    assert avg == {1: 41.0, 2: 33.0, 3: 27.0}


def test_computed_age_rules(spark):
    rows = [
        ("2000-02-29T00:00:00.000Z", dt.date(2025, 2, 28), 24),
        ("2000-02-29T00:00:00.000Z", dt.date(2025, 3, 1), 25),
        ("1990-06-15T08:00:00.000Z", dt.date(2026, 6, 15), 36),
        ("15/06/1990", dt.date(2026, 6, 15), None),
        ("2023-02-29", dt.date(2026, 1, 1), None),
        ("", dt.date(2026, 1, 1), None),
    ]
    df = spark.createDataFrame(rows, "birthdate string, as_of date, want int")
    out = df.select(C.completed_years(C.birth_date("birthdate"), F.col("as_of")).alias("got"), "want")
    for r in out.collect():
        assert r["got"] == r["want"]


def test_normalized_email(spark):
    df = spark.createDataFrame([("  A@B.Test ",), ("",), ("   ",), (None,)], "e string")
    got = [r[0] for r in df.select(C.normalized_email("e")).collect()]
    assert got == ["a@b.test", None, None, None]


def test_versions_across_many_segments(spark):
    """One email with changes on and off segment boundaries, split into many segments."""
    values = ["a", "a", "b", "b", "b", None, None, "a", "a", "c"]
    rows = []
    for i, city in enumerate(values):
        rows.append(("hot@x.test", 10 * i, 0, dt.datetime(2026, 3, 1) + dt.timedelta(hours=i), city))
    rows.append(("cold@x.test", 5, 1, dt.datetime(2026, 3, 2), "z"))
    schema = "email string, msg_offset bigint, msg_partition int, msg_ts timestamp, city string"
    flat = spark.createDataFrame(rows, schema)
    for c in S.PROFILE_VALUE_COLUMNS:
        if c != "city":
            flat = flat.withColumn(c, F.lit(None).cast("int" if c in ("age", "postcode") else "string"))
    for segments in (1, 3, 7, 12):
        got = {
            (r["email"], r["version"]): (r["first_offset"], r["next_offset"], r["messages"], r["city"])
            for r in PT.profile_versions(flat, segments).collect()
        }
        assert got == {
            ("hot@x.test", 1): (0, 20, 2, "a"),
            ("hot@x.test", 2): (20, 50, 3, "b"),
            ("hot@x.test", 3): (50, 70, 2, None),
            ("hot@x.test", 4): (70, 90, 2, "a"),
            ("hot@x.test", 5): (90, None, 1, "c"),
            ("cold@x.test", 1): (5, None, 1, "z"),
        }, segments


def test_linkage_follows_long_chains(spark):
    """Email i shares a phone with email i+1 (even i) or a cell (odd i): one group of 50."""
    from profilekit.operators.linkage import connected_emails

    rows = []
    for i in range(50):
        phone = f"p{i // 2}" if i % 2 == 0 else f"p{(i - 1) // 2}"
        cell = f"c{(i + 1) // 2}" if i % 2 == 0 else f"c{(i + 1) // 2}"
        payload = variant(email=f"e{i:02d}@x.test", phone=phone, cell=cell, login__uuid=f"u{i}")
        rows.append((b"k", payload, "user_profiles", 0, i, dt.datetime(2026, 3, 1)))
    rows.append((b"k", variant(email="alone@y.test", phone="solo", cell="solo2", login__uuid="solo3"),
                 "user_profiles", 1, 0, dt.datetime(2026, 3, 1)))
    out = {r["email"]: (r["subject"], r["emails"]) for r in connected_emails(
        spark.createDataFrame(rows, S.MESSAGE_SCHEMA)).collect()}
    assert out["alone@y.test"] == ("alone@y.test", 1)
    assert all(out[f"e{i:02d}@x.test"] == ("e00@x.test", 50) for i in range(50))


@pytest.mark.parametrize(
    "value,category,expected",
    [
        ("ada@example.com", "email", True),
        (" ada@example.com", "email", False),
        ("ada@example.com\n", "email", False),
        ("ada@@example.com", "email", False),
        ("ada@example", "email", False),
        ("(271) 651-7197", "phone", True),
        ("+33 1 23 45 67 89", "phone", True),
        ("123-456", "phone", False),
        ("12a-4567-890", "phone", False),
        ("1990-06-15T08:00:00.000Z", "birth_date", True),
        ("15/06/1990", "birth_date", True),
        ("15/06/1990 ", "birth_date", False),
        ("1990-6-15", "birth_date", False),
    ],
)
def test_personal_data_patterns(spark, value, category, expected):
    from profilekit.functions.patterns import matches

    got = spark.createDataFrame([(value,)], "v string").select(matches(F.col("v"), category)).first()[0]
    assert got is expected


def test_keyed_table_compaction_keeps_the_current_table(spark, messages):
    flat = P.flat_profiles(messages)
    root = run_dir(spark, "compact-test")
    table = KeyedTable(spark, f"{root}/changes")
    table.upsert(flat.filter("msg_offset < 4"), 0)
    table.upsert(flat.filter("msg_offset >= 4"), 1)
    table.compact(f"{root}/compacted")
    compacted = KeyedTable(spark, f"{root}/compacted")
    assert Counter(map(tuple, compacted.read().collect())) == Counter(map(tuple, table.read().collect()))
    assert compacted.changes().select("batch_id").distinct().count() == 1


def test_address_and_domain_rules(spark):
    rows = [
        ("1 Road", "Lyon", None, 69001, "France", "a@b.test"),
        ("", None, "", None, None, "x@"),
        (None, None, None, None, None, " x@y"),
        ("2 Lane", "Oslo", "Viken", None, "Norway", "no-at-sign"),
    ]
    df = spark.createDataFrame(
        rows, "street string, city string, state string, postcode int, country string, email string"
    )
    got = df.select(
        C.full_address("street", "city", "state", "postcode", "country").alias("a"),
        C.email_domain("email").alias("d"),
    ).collect()
    assert [r["a"] for r in got] == ["1 Road, Lyon, 69001, France", ", ", "", "2 Lane, Oslo, Viken, Norway"]
    assert [r["d"] for r in got] == ["b.test", "", "y", "no-at-sign"]


def test_keyed_table_ignores_batch_order(spark, messages):
    """Later offsets written first, earlier ones in a later batch: the same table."""
    flat = P.flat_profiles(messages)
    table = KeyedTable(spark, f"{run_dir(spark, 'order-test')}/t")
    table.upsert(flat.filter("msg_offset >= 5"), 0)
    table.upsert(flat.filter("msg_offset < 5"), 1)
    assert Counter(map(tuple, table.read().collect())) == Counter(map(tuple, PT.upsert_table(flat).collect()))
