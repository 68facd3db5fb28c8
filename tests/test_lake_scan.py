"""Personal data is found at any depth of any schema. All people and numbers here are made up for the test."""

from __future__ import annotations

import pyarrow as pa

from profilekit.operators import lake_scan
from profilekit.operators.lake_scan import json_texts, opened_texts, personal_data_paths
from profilekit.plans.privacy import lake_personal_data_scan

SCHEMA = (
    "id int, note string, raw binary, people array<struct<name: string, ways: array<string>>>, "
    "`by.team` map<string, struct<born: string>>, numbers array<double>"
)


def found(rows):
    return {(r.path, r.category): (r.rows, r.matches) for r in rows.collect()}


def test_every_depth_of_an_unknown_schema(spark):
    json = '{"results":[{"email":"a@example.org","email":"b"},{"email":"c@example.org"}],"n":[1,null,"020 7946 0000"]}'
    rows = [
        (1, "write to a@example.org", bytearray(json.encode()), [("Ann", ["x@example.org", "y@example.org"]), ("Bo", None)], {"red": ("1990-01-02",)}, [1.0]),
        (1, "write to a@example.org", bytearray(b"\xff a@example.org"), [("Cy", ["none"])], {"red": (None,), "blue": ("?",)}, None),
        (2, '["2001-02-03", {}] ', None, None, None, None),
        (3, '{"broken": "a@example.org"', bytearray(b'"a@example.org"'), [], {}, []),
        (4, None, bytearray(b'{"half": "\\ud800 a@example.org", "big": 1' + b"0" * 5000 + b"}"), [None], None, None),
        (5, "", None, None, None, None),
    ]
    assert found(personal_data_paths(spark.createDataFrame(rows, SCHEMA))) == {
        ("note", "email"): (4, 3),
        ("note[]", "birth_date"): (1, 1),
        ("note[]", "phone"): (1, 1),
        ("raw", "email"): (1, 1),
        ("raw.results[].email", "email"): (1, 1),
        ("raw.n[]", "phone"): (1, 1),
        ("raw.half", "email"): (1, 1),
        ("people[].ways[]", "email"): (2, 1),
        ("by.team.red.born", "birth_date"): (1, 1),
        ("by.team.red.born", "phone"): (1, 1),
    }


def test_tables_without_texts_or_rows(spark):
    assert found(personal_data_paths(spark.range(3))) == {}
    assert found(personal_data_paths(spark.createDataFrame([], SCHEMA))) == {}


def test_only_one_object_or_array_is_opened():
    assert json_texts('{"a": {"b": ["x", {"c": "y"}]}}') == [(".a.b[].c", "y"), (".a.b[]", "x")]
    for text in (None, "", '"x"', "[NaN]", '["x"] ["y"]', "[" * 100_000):
        assert json_texts(text) is None


def test_all_tables_of_a_folder(spark, odd, sf_small):
    for folder in (odd, sf_small):
        rows = lake_personal_data_scan(spark, folder).collect()
        assert len({(r.table_name, r.path, r.category) for r in rows}) == len(rows)
        where = {(r.table_name, r.path, r.category) for r in rows}
        assert {("stored_profiles", "email", "email"), ("profile_messages", "value.email", "email")} <= where
        stored = next(r for r in rows if (r.table_name, r.path) == ("stored_profiles", "email"))
        assert stored.rows == spark.read.parquet(f"{folder}/stored_profiles.parquet").filter("email is not null").count()


def test_one_python_step_opens_all_columns(spark):
    rows = spark.createDataFrame([('["a@b.example"]', '{"x": "c@d.example"}', "plain")], "a string, b string, c string")
    found = personal_data_paths(rows)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    assert sorted(r.path for r in found.collect()) == ["a[]", "b.x"]


def test_opened_texts_in_small_portions(monkeypatch):
    monkeypatch.setattr(lake_scan, "OPENED_AT_ONCE", 2)
    texts = pa.array(["[]", None, '["a", "b"]', "{", '{"k": ["v"]}'])
    assert opened_texts(texts).to_pylist() == [
        [], None, [{"path": "[]", "text": "b"}, {"path": "[]", "text": "a"}], None, [{"path": ".k[]", "text": "v"}]
    ]
    assert opened_texts(texts[:0]).to_pylist() == []
