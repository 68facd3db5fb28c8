"""Every named job runs on empty tables and returns typed results."""

from __future__ import annotations

import inspect
import os

import pytest

from profilekit.plans import messages, privacy, streams, tables
from profilekit.session import run_dir


def _jobs():
    out = []
    for module in (messages, tables, privacy, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "folder"]:
                out.append((name, fn))
    return out


@pytest.fixture(scope="module")
def empty_tables(spark, sf_small):
    folder = run_dir(spark, "empty-tables")
    for name in os.listdir(sf_small):
        df = spark.read.parquet(os.path.join(sf_small, name))
        df.limit(0).coalesce(1).write.parquet(os.path.join(folder, name))
    return folder


ALWAYS_ONE_ROW = {"average_age", "average_age_overall", "stream_running_totals"}


@pytest.mark.parametrize("name,job", _jobs(), ids=[n for n, _ in _jobs()])
def test_empty_input(spark, empty_tables, name, job):
    rows = job(spark, empty_tables).collect()
    if name in ALWAYS_ONE_ROW:
        assert len(rows) == 1
    elif name in {"required_field_completeness"}:
        assert len(rows) == 12 and all(r["objects"] == 0 for r in rows)
    elif name in {"personal_data_scan", "stored_personal_data_scan"}:
        assert rows and all(r["rows"] == 0 for r in rows)
    elif name == "profile_field_changes":
        assert len(rows) == 11 and all(r["changes"] == 0 for r in rows)
    elif name == "profile_service":
        assert [tuple(r) for r in rows] == [("average_age", "overall", None)]
    elif name == "dashboard_datasets":
        assert {(r["chart"], r["label"]) for r in rows} == {("average_age", "overall"), ("average_age", "first_batch")}
    else:
        assert rows == []


def test_command_line_runs_a_job(spark, sf_small):
    from profilekit.__main__ import jobs, main

    assert set(jobs()) == {n for n, _ in _jobs()}
    out = run_dir(spark, "cli-test")
    assert main(["nationality_counts", sf_small, out], spark=spark) == 0
    assert spark.read.parquet(out).count() > 0
