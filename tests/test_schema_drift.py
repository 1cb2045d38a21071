"""Field paths and value types of made-up landing bodies, some of them deliberately broken."""

from __future__ import annotations

import datetime as dt
from starforge.sources.values import declared_paths, schema_drift, value_types


def test_types_of_one_body():
    body = '{"id": "7", "n": 1e400, "x": {"a.b": [[true], null]}, "tag": 1, "tag": "b", "\\u0061": {}, "d": []}'
    assert value_types(body) == {
        ("id", "string"), ("n", "number"), ("x", "object"), ("x.a.b", "array"), ("x.a.b[]", "array"), ("x.a.b[]", "null"),
        ("x.a.b[][]", "boolean"), ("tag", "number"), ("tag", "string"), ("a", "object"), ("d", "array"),
    }
    for broken in (None, "", "12", "[1]", '[{"a": 1}, 2]', '{"a": 1}\n{"a": 1}', '{"a": 1', '{"a": NaN}', "[" * 100_000):
        assert value_types(broken) == set()
    assert value_types('{"long": ' + "9" * 10_000 + "}") == {("long", "number")}


def test_files_and_times(spark):
    day = [dt.datetime(2020, 1, d) for d in (1, 2, 3)]
    rows = [
        ("landing/jobs/a.json", day[1], '[{"applicants": [{"age": 1}, {"age": "2"}]}, {"applicants": [{"age": 3}]}]'),
        ("landing/jobs/b.json", day[0], '{"applicants": [{"age": 4, "pay": 1}]}'),
        ("landing/jobs/_c.json", day[2], '{"id": 1}'),
        ("landing/jobs/old/d.json", day[2], '{"id": 1}'),
        ("landing/jobs/e.json", day[2], "[]"),
    ]
    got = schema_drift(spark.createDataFrame(rows, "file_path string, modified_at timestamp_ntz, body string"))
    assert {tuple(r) for r in got.collect()} == {
        ("applicants", "array", 2, day[0], day[1], True),
        ("applicants[]", "object", 2, day[0], day[1], True),
        ("applicants[].age", "number", 2, day[0], day[1], True),
        ("applicants[].age", "string", 1, day[1], day[1], True),
        ("applicants[].pay", "number", 1, day[0], day[0], False),
    }
    assert len(declared_paths()) == 17
