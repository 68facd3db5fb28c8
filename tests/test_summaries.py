"""Figures from stored summaries against the same figures from every message or document."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from profilekit.operators import metric_docs as MD
from profilekit.operators import parse as P
from profilekit.plans import tables as TB
from profilekit.sources.tables import Tables
from tests.compare import spark_rows


@pytest.mark.parametrize("name", ["sf_small", "odd"])
def test_audience_by_period(spark, name, request):
    folder = request.getfixturevalue(name)
    days = defaultdict(list)
    for r in P.kept_profiles(Tables(spark, folder).messages(), ["email", "nat", "age"]).selectExpr("date(msg_ts) as day", "nat", "email", "age").collect():
        days[r.day].append(r)
    want = {}
    for i in range((max(days) - min(days)).days + 1):
        day = min(days) + dt.timedelta(i)
        for span in (1, 7, 30):
            for k in range(span):
                for r in days.get(day - dt.timedelta(k), []):
                    want.setdefault((day, span, r.nat), []).append(r)
    got = {(r.day, r.span_days, r.nat): r for r in TB.audience_by_period(spark, folder).collect()}
    assert set(got) == set(want)
    for key, rows in want.items():
        people, ages, found = len({r.email for r in rows}), [r.age for r in rows if r.age is not None], got[key]
        assert found.messages == len(rows)
        assert found.people >= 1 and abs(found.people - people) <= max(1, people / 10)
        if not ages:
            assert found.median_age is None
        else:
            below, up_to = sum(a < found.median_age for a in ages), sum(a <= found.median_age for a in ages)
            assert found.median_age in ages and below <= 0.53 * len(ages) and up_to >= 0.47 * len(ages)


def test_dashboard_figures_stay_the_same_after_compaction(spark, odd):
    kept = MD.dedupe_docs(Tables(spark, odd).metric_docs())
    compacted = MD.as_documents(TB.metric_log_compaction(spark, odd))
    for figures in (MD.nationality_totals, MD.domain_shares):
        assert spark_rows(figures(compacted)) == spark_rows(figures(kept))
    assert MD.average_age_overall(compacted).first().overall_avg == pytest.approx(MD.average_age_overall(kept).first().overall_avg)
