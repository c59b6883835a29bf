"""Fields and types of messages."""

import json
from collections import Counter

import pytest

from pulsegrid.operators.shapes import message_shapes, shape_of
from pulsegrid.plans.quality import topic_schema_report


def shape(raw):
    return {(tuple(s["path"]), s["type"]) for s in json.loads(shape_of(raw))}


@pytest.mark.parametrize("raw", [None, b"", b" ", b"{", b"{'a': 1}", b"[NaN]", b"{} {}", b"\xff", b"01", b'"\t"'])
def test_what_is_no_json(raw):
    assert shape(raw) == {((), "invalid")}


def test_every_depth_and_type():
    raw = '{"a": [1, 2.0, {"b": null}, []], "a b": "x", "e": 1e3, "t": true, "t": {"\\u00e9": -0}}'.encode()
    assert shape(raw) == {
        ((), "object"), (("a",), "array"), (("a", "[]"), "integer"), (("a", "[]"), "number"), (("a", "[]"), "object"),
        (("a", "[]", "b"), "null"), (("a", "[]"), "array"), (("a b",), "string"), (("e",), "number"),
        (("t",), "object"), (("t", "é"), "integer")}
    assert shape(b"9" * 9000) == {((), "integer")}
    assert len(shape(b"[" * 900 + b"]" * 900)) == 900


def test_counts(spark):
    rows = [("x", b'{"a":[1,1]}', 5), ("x", b'{"a":[1,1]}', 5), ("x", b'{"a":"1"}', 2), ("x", None, 3), ("y", b"1", 9),
            ("y", b'{"\\ud800":1}', 9)]
    table = spark.createDataFrame(rows, "topic string, value binary, s long").selectExpr(
        "topic", "value", "timestamp_seconds(s) AS timestamp")
    got = {(r["topic"], tuple(r["path"]), r["type"]): (r["messages"], r["first"], r["last"]) for r in message_shapes(
        table).selectExpr("*", "unix_seconds(first_seen) AS first", "unix_seconds(last_seen) AS last").collect()}
    assert got.pop(("x", ("a",), "array")) == (2, 5, 5) and got.pop(("x", (), "object")) == (3, 2, 5)
    assert got.pop(("x", ("a", "[]"), "integer")) == (2, 5, 5) and got.pop(("x", (), "invalid")) == (1, 3, 3)
    assert got.pop(("x", ("a",), "string")) == (1, 2, 2) and got.pop(("y", (), "integer")) == (1, 9, 9)
    assert sorted(kind for _, _, kind in got) == ["integer", "object"]
    assert message_shapes(table.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_whole_messages_add_up(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    found = Counter()
    for r in topic_schema_report(spark, root).where("size(path) = 0").collect():
        found[r["topic"]] += r["messages"]
    assert found == {r["topic"]: r["count"] for r in
                     spark.read.parquet(f"{root}/topic_records.parquet").groupBy("topic").count().collect()}
