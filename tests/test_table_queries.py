"""Keyed-table and stored-document queries against DuckDB reference SQL."""

from __future__ import annotations

import pytest

from profilekit.plans import tables as TB
from tests.compare import assert_same
from tests.conftest import duck

CASES = [
    ("profile_upsert", TB.profile_upsert, TB.PROFILE_UPSERT_SQL),
    ("profile_table_as_of", TB.profile_table_as_of, TB.PROFILE_TABLE_AS_OF_SQL),
    ("distinct_profiles_by_nationality", TB.distinct_profiles_by_nationality,
     TB.DISTINCT_PROFILES_BY_NATIONALITY_SQL),
    ("distinct_profiles_by_domain", TB.distinct_profiles_by_domain, TB.DISTINCT_PROFILES_BY_DOMAIN_SQL),
    ("profile_table_merge", TB.profile_table_merge, TB.PROFILE_TABLE_MERGE_SQL),
    ("profile_versions", TB.profile_versions, TB.PROFILE_VERSIONS_SQL),
    ("profile_sink_reconcile", TB.profile_sink_reconcile, TB.PROFILE_SINK_RECONCILE_SQL),
    ("profile_field_changes", TB.profile_field_changes, TB.PROFILE_FIELD_CHANGES_SQL),
    ("metric_log_append", TB.metric_log_append, TB.METRIC_LOG_APPEND_SQL),
    ("metric_log_scan", TB.metric_log_scan, TB.METRIC_LOG_SCAN_SQL),
    ("metric_log_dedupe", TB.metric_log_dedupe, TB.METRIC_LOG_DEDUPE_SQL),
    ("metric_log_compaction", TB.metric_log_compaction, TB.METRIC_LOG_COMPACTION_SQL),
    ("nationality_totals", TB.nationality_totals, TB.NATIONALITY_TOTALS_SQL),
    ("average_age_overall", TB.average_age_overall, TB.AVERAGE_AGE_OVERALL_SQL),
    ("domain_shares", TB.domain_shares, TB.DOMAIN_SHARES_SQL),
    ("top_email_domains", TB.top_email_domains, TB.TOP_EMAIL_DOMAINS_SQL),
    ("dashboard_datasets", TB.dashboard_datasets, TB.DASHBOARD_DATASETS_SQL),
    ("profile_batch_load", TB.profile_batch_load, TB.PROFILE_BATCH_LOAD_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder), sql)


def test_batch_load_quarantine_equals_rejects(spark, odd):
    from profilekit.plans.messages import REJECTED_MESSAGES_SQL
    from profilekit.session import run_dir
    from profilekit.sources.tables import Tables

    target = run_dir(spark, "load-test")
    written = TB.load_topic(Tables(spark, odd).messages(), target)
    quarantine = written.filter("status = 'quarantine'").select(
        "msg_partition", "msg_offset", "msg_ts", "reason", "missing_fields"
    )
    assert_same(quarantine, duck(odd), REJECTED_MESSAGES_SQL)
    raw = written.filter("status = 'quarantine' AND value IS NOT NULL").count()
    assert raw == quarantine.filter("reason <> 'null_value'").count()
    counts = {r["status"]: r["messages"] for r in spark.read.json(f"{target}/counts").collect()}
    assert counts["profile"] + counts["quarantine"] == written.count()
