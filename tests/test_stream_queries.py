"""Stream and topic jobs against DuckDB reference SQL, on one file and on many."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from profilekit.plans import streams as ST
from profilekit.session import run_dir
from tests.compare import assert_same
from tests.conftest import duck

CASES = [
    ("topic_scan", ST.topic_scan, ST.TOPIC_SCAN_SQL),
    ("stream_late_messages", ST.stream_late_messages, ST.STREAM_LATE_MESSAGES_SQL),
    ("profile_service", ST.profile_service, ST.PROFILE_SERVICE_SQL),
    ("topic_consumer_audit", ST.topic_consumer_audit, ST.TOPIC_CONSUMER_AUDIT_SQL),
    ("topic_rekey", ST.topic_rekey, ST.TOPIC_REKEY_SQL),
    ("stream_running_totals", ST.stream_running_totals, ST.STREAM_RUNNING_TOTALS_SQL),
    ("stream_distinct_profiles", ST.stream_distinct_profiles, ST.STREAM_DISTINCT_PROFILES_SQL),
    ("suppressed_stream_ingest", ST.suppressed_stream_ingest, ST.SUPPRESSED_STREAM_INGEST_SQL),
    ("stream_rejected_messages", ST.stream_rejected_messages, ST.STREAM_REJECTED_MESSAGES_SQL),
    ("profile_stream_to_table", ST.profile_stream_to_table, ST.PROFILE_STREAM_TO_TABLE_SQL),
    ("profile_stream_fanout", ST.profile_stream_fanout, ST.PROFILE_STREAM_FANOUT_SQL),
    ("profile_stream_batch_metrics", ST.profile_stream_batch_metrics, ST.PROFILE_STREAM_BATCH_METRICS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder), sql)


@pytest.fixture(scope="module")
def split_topic(spark, odd):
    """The odd tables with the topic split into one file per UTC day, in day order,
    so streams run as many micro-batches; the other tables are copied as they are."""
    import os
    import shutil

    folder = run_dir(spark, "split_topic")
    os.makedirs(folder, exist_ok=True)
    for name in os.listdir(odd):
        if name != "profile_messages.parquet":
            shutil.copy(os.path.join(odd, name), os.path.join(folder, name))
    messages = spark.read.parquet(os.path.join(odd, "profile_messages.parquet"))
    days = [r[0] for r in messages.select(F.to_date("msg_ts")).distinct().orderBy(1).collect()]
    target = os.path.join(folder, "profile_messages.parquet")
    for i, d in enumerate(days):
        part = messages.filter(F.to_date("msg_ts") == F.lit(d)).coalesce(1)
        part.write.mode("append").parquet(target)
    return folder


STREAM_CASES = [c for c in CASES if c[0] not in ("topic_consumer_audit", "topic_rekey")]


@pytest.mark.parametrize("name,job,sql", STREAM_CASES, ids=[c[0] for c in STREAM_CASES])
def test_many_micro_batches_give_the_same_result(spark, split_topic, odd, name, job, sql, monkeypatch):
    from profilekit.sources import tables

    original = tables.Tables.messages_stream
    monkeypatch.setattr(
        tables.Tables, "messages_stream", lambda self, max_files_per_trigger=None: original(self, 2)
    )
    assert_same(job(spark, split_topic), duck(odd), sql)


def test_running_state_survives_restart(spark, split_topic, odd):
    """Run on the first half of the day files, stop, land the rest, resume from the checkpoint."""
    import os
    import shutil

    from profilekit.sources.topic import read_messages_stream
    from profilekit.streaming import pipeline as SP

    files = sorted(
        (os.path.getmtime(p), p)
        for p in (os.path.join(split_topic, "profile_messages.parquet", f)
                  for f in os.listdir(os.path.join(split_topic, "profile_messages.parquet")))
        if p.endswith(".parquet")
    )
    out = run_dir(spark, "restart-test")
    landing = os.path.join(out, "landing")
    os.makedirs(landing)
    half = len(files) // 2

    def land(batch):
        for _, p in batch:
            shutil.copy(p, landing)

    def run_all():
        stream = read_messages_stream(spark, landing, max_files_per_trigger=3)
        SP.run(SP.start_running_totals(stream, f"{out}/totals", f"{out}/ck_totals"))
        stream = read_messages_stream(spark, landing, max_files_per_trigger=3)
        SP.run(SP.start_distinct_profiles(stream, f"{out}/profiles", f"{out}/ck_profiles"))

    land(files[:half])
    run_all()
    land(files[half:])
    run_all()

    con = duck(odd)
    totals = SP.RunningTable(spark, f"{out}/totals", ["metric", "label"], SP.RUNNING_TOTALS_SCHEMA).read()
    got = {(r["metric"], r["label"]): r["n"] for r in totals.collect()}
    want = {(r[0], r[1]): r[2] for r in con.execute(ST.STREAM_RUNNING_TOTALS_SQL).fetchall()}
    assert got == want
    profiles = SP.RunningTable(spark, f"{out}/profiles", ["nat"], SP.DISTINCT_PROFILES_SCHEMA).read()
    assert_same(profiles, con, ST.STREAM_DISTINCT_PROFILES_SQL)


def test_dashboard_refresh_stream_equals_one_refresh(spark, odd):
    from profilekit import schema as S
    from profilekit.sources.topic import stream_path
    from profilekit.streaming import pipeline as SP
    from profilekit.plans.tables import DASHBOARD_DATASETS_SQL

    out = run_dir(spark, "dashboard-test")
    docs = spark.readStream.schema(S.METRIC_DOC_SCHEMA).parquet(stream_path(f"{odd}/metric_docs.parquet"))
    SP.run(SP.start_dashboard_refresh(docs, f"{out}/rollup", f"{out}/checkpoint"))
    assert_same(SP.read_dashboard(spark, f"{out}/rollup"), duck(odd), DASHBOARD_DATASETS_SQL)


def test_service_refreshes_on_a_timer_and_resumes(spark, odd):
    """Two refreshes of a running job, then a stop, and a second start that counts nothing twice."""
    import threading
    import time

    from profilekit.streaming import service

    work = run_dir(spark, "service-test")
    settings = {"source": {"folder": f"{odd}/profile_messages.parquet"}, "work": work, "refresh_seconds": 2}
    runner = threading.Thread(target=service.serve, args=(spark, settings))
    runner.start()
    deadline = time.time() + 120
    while time.time() < deadline:
        time.sleep(2)
        try:
            kept = spark.read.schema(service.FIGURES_SCHEMA).parquet(f"{work}/figures")
            if kept.filter("chart = 'nationality'").select("refreshed_at").distinct().count() >= 2:
                break
        except Exception:  # no refresh has been written yet
            continue
    for query in spark.streams.active:
        query.stop()
    runner.join(60)
    assert not runner.is_alive()
    service.serve(spark, settings, until_consumed=True)
    assert_same(service.latest_figures(spark, settings), duck(odd), ST.PROFILE_SERVICE_SQL)


def test_stores_of_another_kind_are_chosen_by_setting(spark):
    from profilekit.sources.connectors import CassandraTable, MongoLogs
    from profilekit.streaming.service import open_sinks

    sinks = open_sinks(spark, {
        "work": "unused", "table": {"keyspace": "people", "table": "profiles"},
        "collections": {"uri": "mongodb://db.example", "database": "figures"},
    })
    assert isinstance(sinks.table, CassandraTable) and isinstance(sinks.logs, MongoLogs)
