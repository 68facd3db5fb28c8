"""Plan shape: one JSON parse per message, no Python in the plan, pruning and pushdown."""

from __future__ import annotations

from profilekit.plans import messages as M
from profilekit.plans import tables as TB


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_flatten_parses_once(spark, sf_small):
    plan = _optimized(M.profile_flatten(spark, sf_small))
    assert plan.count("from_json") == 1, plan


def test_rejects_parse_once(spark, sf_small):
    from profilekit.operators import parse as P
    from profilekit.sources.tables import Tables

    plan = _optimized(P.rejected_messages(Tables(spark, sf_small).messages(), with_raw=True))
    assert plan.count("from_json") == 1, plan


def test_no_python_evaluation(spark, sf_small):
    for job in (M.profile_flatten, M.nationality_counts, M.rejected_messages, TB.profile_versions):
        plan = _plan(job(spark, sf_small))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, plan


def test_scan_reads_only_needed_columns(spark, sf_small):
    plan = _plan(M.nationality_counts(spark, sf_small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "key:" not in scan and "value:" in scan, scan


def test_time_filter_reaches_the_scan(spark, sf_small):
    plan = _plan(TB.profile_table_as_of(spark, sf_small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "msg_ts" in scan.split("PushedFilters")[1], scan


def test_latest_row_uses_partial_group_limit(spark, sf_small):
    plan = _plan(TB.profile_table_as_of(spark, sf_small))
    assert "WindowGroupLimit" in plan, plan


def test_hot_email_spreads_over_segments(spark, sf_mid):
    """The busiest email's messages are cut into several balanced segments."""
    from pyspark.sql import functions as F

    from profilekit.operators import parse as P
    from profilekit.operators.profile_table import key_segments
    from profilekit.sources.tables import Tables

    flat = P.kept_profiles(Tables(spark, sf_mid).messages(), ["email"])
    seg = key_segments(flat, "email", ["msg_offset", "msg_partition"], 32).checkpoint()
    total = seg.count()
    sizes = [r["count"] for r in seg.groupBy("seg").count().collect()]
    hot = seg.groupBy("email").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("seg").alias("segs"))
    top = hot.orderBy(F.desc("n")).first()
    assert top["n"] > total / 32 * 2
    assert top["segs"] >= 2
    assert max(sizes) < 3 * total / 32
