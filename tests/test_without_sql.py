"""Queries with no exact SQL twin: approximations against exact answers, linkage
against a brute-force union-find, publishing by round trip, reconcile by its invariants."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from profilekit.plans import messages as M
from profilekit.plans import privacy as PR
from profilekit.plans import streams as ST
from profilekit.plans import tables as TB
from profilekit import schema as S
from tests.conftest import duck


def _exact(con, sql):
    return {r[0]: r[1:] for r in con.execute(sql).fetchall()}


def test_approx_distinct_profiles_within_ten_percent(spark, sf_mid):
    con = duck(sf_mid)
    exact = _exact(con, M.PARSED_MESSAGES_SQL + "SELECT nat, count(DISTINCT email) FROM flat GROUP BY nat")
    for job in (M.approx_distinct_profiles_by_nationality, ST.approx_stream_distinct_profiles):
        got = {r["nat"]: r["profiles_estimate"] for r in job(spark, sf_mid).collect()}
        assert set(got) == set(exact)
        for nat, (n,) in exact.items():
            assert got[nat] >= 1 and abs(got[nat] - n) <= 0.1 * n, (nat, got[nat], n)


def test_approx_top_domains_within_bounds(spark, sf_mid):
    con = duck(sf_mid)
    counts = _exact(con, M.DOMAIN_COUNTS_SQL)
    total = sum(v[0] for v in counts.values())
    ranked = sorted((v[0] for v in counts.values()), reverse=True)
    tenth = ranked[min(9, len(ranked) - 1)]
    got = {r["email_domain"]: r["count_estimate"] for r in M.approx_top_email_domains(spark, sf_mid).collect()}
    assert len(got) == min(10, len(counts))
    for d, est in got.items():
        assert abs(est - counts[d][0]) <= 0.001 * total
    for d, (c,) in counts.items():
        if c > tenth + 0.002 * total:
            assert d in got


def test_approx_age_quantiles_rank_error(spark, sf_mid):
    con = duck(sf_mid)
    ages: dict[str, list[int]] = {}
    for nat, age in con.execute(M.PARSED_MESSAGES_SQL + "SELECT nat, age FROM flat WHERE age IS NOT NULL").fetchall():
        ages.setdefault(nat, []).append(age)
    rows = M.approx_age_quantiles(spark, sf_mid).collect()
    assert {r["nat"] for r in rows} == set(ages)
    for r in rows:
        values = ages[r["nat"]]
        assert r["ages"] == len(values)
        for q, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")]:
            v = r[col]
            assert v in values
            below = sum(1 for a in values if a < v) / len(values)
            at_or_below = sum(1 for a in values if a <= v) / len(values)
            assert below <= q + 0.01 and at_or_below >= q - 0.01, (r["nat"], col, v)


def _union_find_groups(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_ident: dict = {}
    for email, ident in pairs:
        if ident in by_ident:
            a, b = find(email), find(by_ident[ident])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_ident[ident] = email
    groups: dict = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    out = {}
    for members in groups.values():
        for m in members:
            out[m] = (min(members), len(members))
    return out


def test_subject_linkage_equals_union_find(spark, odd):
    con = duck(odd)
    rows = con.execute(
        M.PARSED_MESSAGES_SQL
        + "SELECT email, j->>'$.login.uuid', j->>'$.phone', j->>'$.cell' FROM flat"
    ).fetchall()
    nodes = {r[0] for r in rows}
    pairs = set()
    for email, uuid, phone, cell in rows:
        for kind, v in (("login", uuid), ("phone", phone), ("cell", cell)):
            if v is not None:
                pairs.add((email, (kind, v)))
    want = _union_find_groups(sorted(pairs), nodes)
    got = {r["email"]: (r["subject"], r["emails"]) for r in PR.subject_linkage(spark, odd).collect()}
    assert got == want
    assert any(size > 1 for _, size in want.values())


def test_profile_topic_publish_round_trips(spark, odd):
    published = ST.profile_topic_publish(spark, odd)
    stored = spark.read.parquet(f"{odd}/stored_profiles.parquet")
    parsed = published.select(
        F.col("key").cast("string").alias("key_text"),
        F.col("topic"),
        F.from_json(F.col("value").cast("string"), S.FLAT_SCHEMA).alias("p"),
        F.col("value").cast("string").alias("text"),
    )
    rows = parsed.collect()
    assert len(rows) == stored.count()
    assert all(r["topic"] == "user_profiles" for r in rows)
    assert all(r["key_text"] == r["p"]["email"] for r in rows)
    assert all(set(json.loads(r["text"])) == set(S.FLAT_COLUMNS) for r in rows)
    back = {tuple(r["p"]) for r in rows}
    want = {tuple(r) for r in stored.select(*S.FLAT_COLUMNS).collect()}
    assert back == want


def test_topic_rekey_keeps_one_partition_per_key(spark, sf_small):
    from profilekit.session import run_dir
    from profilekit.sources.topic import rekeyed_messages, write_landed
    from profilekit.sources.tables import Tables

    out = run_dir(spark, "rekey-test")
    rekeyed = rekeyed_messages(Tables(spark, sf_small).messages())
    write_landed(rekeyed.withColumnRenamed("new_key", "key"), out, partitions=4,
                 order=["src_offset", "src_partition"])
    landed = spark.read.parquet(out)
    per_key = landed.groupBy("key").agg(F.countDistinct("msg_partition").alias("n"))
    assert per_key.filter("n > 1").count() == 0


def test_metric_log_reconcile_statuses(spark, sf_small):
    out = TB.metric_log_reconcile(spark, sf_small)
    rows = out.collect()
    assert rows
    assert {r["status"] for r in rows} <= {"missing", "extra", "differs", "same"}
    for r in rows:
        if r["status"] == "missing":
            assert r["stored_n"] is None and r["expected_n"] is not None
        if r["status"] == "extra":
            assert r["expected_n"] is None
    keys = [(r["batch"], r["collection"], r["label"]) for r in rows]
    assert len(keys) == len(set(keys))


def test_time_range_join_finds_every_window(spark):
    import datetime as dt

    from profilekit.operators.joins import time_range_join

    base = dt.datetime(2026, 3, 1)
    events = spark.createDataFrame(
        [(i, base + dt.timedelta(minutes=37 * i)) for i in range(300)], "id int, ts timestamp"
    )
    windows = spark.createDataFrame(
        [
            ("w0", None, base + dt.timedelta(hours=20)),
            ("w1", base + dt.timedelta(hours=20), base + dt.timedelta(hours=75)),
            ("w2", base + dt.timedelta(hours=75), base + dt.timedelta(hours=190)),
        ],
        "w string, start timestamp, stop timestamp",
    )
    found = time_range_join(events, windows, "ts", "start", "stop")
    stops = [("w0", 20 * 60), ("w1", 75 * 60), ("w2", 190 * 60)]
    expected = [(i, next(w for w, m in stops if 37 * i <= m)) for i in range(300) if 37 * i <= 190 * 60]
    assert sorted((r["id"], r["w"]) for r in found.collect()) == expected
    assert "NestedLoop" not in found._jdf.queryExecution().executedPlan().toString()


def test_reconcile_sees_a_wrong_mean(spark):
    import datetime as dt

    from profilekit.operators.metric_docs import reconcile_docs

    at = dt.datetime(2026, 3, 1, 12)
    flat = spark.createDataFrame(
        [("a@x.test", age, "NL", at) for age in (20, 40)], "email string, age int, nat string, msg_ts timestamp"
    )

    def status(mean, total, count, run="r"):
        doc = {"doc_id": "1", "collection": S.AVERAGE_AGE, "written_at": at + dt.timedelta(minutes=1), "run_id": run,
               "batch_id": 0 if run else None, "avg_age": mean, "age_sum": total, "age_count": count}
        docs = spark.createDataFrame([doc], S.METRIC_DOC_SCHEMA)
        return {r["collection"]: r["status"] for r in reconcile_docs(docs, flat).collect()}[S.AVERAGE_AGE]

    assert status(30.0, 60, 2) == "same"
    assert status(31.0, 60, 2) == "differs"
    assert status(30.0, 61, 2) == "differs"
    assert status(30.0, None, None, run=None) == "same"  # legacy


def test_retention_purge_empties_only_what_is_due(spark):
    import datetime as dt

    from profilekit.operators.privacy import due_columns, emptied_counts, without_due_columns

    rules = spark.createDataFrame(
        [("name.first", "name", True, False, None), ("location.city", "address", True, True, 10), ("nat", "origin", True, True, None)],
        S.RETENTION_RULE_SCHEMA,
    )
    rows = [
        {"email": e, "full_name": "Ann", "city": "Ede", "nat": "NL", "written_at": t}
        for e, t in [("old", dt.datetime(2026, 3, 1)), ("new", dt.datetime(2026, 3, 15)), ("edge", dt.datetime(2026, 3, 10)), ("none", None)]
    ]
    marked = due_columns(spark.createDataFrame(rows, S.STORED_PROFILE_SCHEMA), rules, "2026-03-20T00:00:00Z")
    left = {r["email"]: (r["full_name"], r["city"], r["nat"]) for r in without_due_columns(marked).collect()}
    stays = (None, "Ede", "NL")  # the name is not needed
    assert left == {"old": (None, None, "NL"), "new": stays, "edge": stays, "none": stays}
    counts = emptied_counts(marked).first()
    assert (counts["removed_rows"], counts["full_name"], counts["city"], counts["nat"]) == (0, 4, 1, 0)


def test_parse_and_expand_agree_with_filter(spark, odd):
    from profilekit import schema as S

    parsed = M.profile_parse(spark, odd)
    expanded = M.profile_expand(spark, odd)
    kept = M.profile_filter(spark, odd)
    assert parsed.count() == spark.read.parquet(f"{odd}/profile_messages.parquet").select(
        "topic", "msg_partition", "msg_offset").distinct().count()
    assert expanded.count() == parsed.filter("data IS NOT NULL").count()
    cond = " AND ".join(f"{f} IS NOT NULL" for f in S.REQUIRED_FIELDS)
    assert expanded.filter(cond).count() == kept.count()
