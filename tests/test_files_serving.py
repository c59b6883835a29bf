"""File ingest, form decoding, serving tables and slices.

Parsers are checked against brute-force Python versions; producers by exact
round trips; relational jobs against reference SQL.
"""

import math
import re
import urllib.parse
from datetime import datetime

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pulsegrid.plans.alerting import patient_averages
from pulsegrid.plans import files as Fi
from pulsegrid.plans import serving as S
from pulsegrid.schemas import FLIGHT_SCHEMA, INDICATOR_V25_FIELDS, READING_SCHEMA

from frames import as_sent, assert_same, duck

SCALES = ["sf0.01", "odd"]

SQL_CASES = [
    (S.serving_transcripts_job, S.SERVING_TRANSCRIPTS_SQL, ["transcripts"]),
    (S.serving_flights_job, S.SERVING_FLIGHTS_SQL, ["flights"]),
    (S.orders_with_users, S.ORDERS_WITH_USERS_SQL, ["orders", "customer"]),
    (S.flight_slice_count, S.FLIGHT_SLICE_COUNT_SQL, ["flights"]),
    (S.transcript_slice_count, S.TRANSCRIPT_SLICE_COUNT_SQL, ["transcripts"]),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql,tables", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_reference_sql(spark, data_dir, scale, job, sql, tables):
    root = data_dir / scale
    assert_same(job(spark, str(root)), duck(sql, root, tables))


def _py_int(text):
    if text is None or not re.fullmatch(r"\s*[+-]?[0-9]+\s*", text):
        return None
    return int(text)


def _py_float(text):
    if text is None or text == "":
        return None
    try:
        return float(text)
    except ValueError:
        return None


def _py_time(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", text):
        return None
    try:
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S").isoformat()
    except ValueError:
        return None


def _py_field(text, kind):
    if text is None or text == "":
        return None
    if kind == "string":
        return text
    if kind in ("int", "bigint"):
        value = _py_int(text)
        limit = 2**31 if kind == "int" else 2**63
        return value if value is not None and -limit <= value < limit else None
    if kind == "timestamp":
        return _py_time(text)
    return _py_float(text)


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, (datetime, pd.Timestamp)):
        return v.isoformat()
    return v


@pytest.mark.parametrize("scale", SCALES)
def test_csv_lines_bound_by_position(spark, data_dir, scale):
    root = data_dir / scale
    lines = pq.read_table(root / "indicator_lines.parquet").to_pylist()
    expected = []
    for r in lines:
        parts = r["line"].split(",")
        row = [r["file"], r["line_no"]]
        for i, (_, kind) in enumerate(INDICATOR_V25_FIELDS):
            row.append(_py_field(parts[i] if i < len(parts) else None, kind))
        expected.append(tuple(_norm(v) for v in row))
    got = [tuple(_norm(v) for v in row) for row in Fi.csv_file_ingest_job(spark, str(root)).collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, expected))


@pytest.mark.parametrize("scale", SCALES)
def test_indicator_line_rejects(spark, data_dir, scale):
    root = data_dir / scale
    assert_same(Fi.indicator_line_rejects(spark, str(root)),
                duck(Fi.INDICATOR_LINE_REJECTS_SQL, root, ["indicator_lines"]))


@pytest.mark.parametrize("scale", SCALES)
def test_json_ingest_round_trip(spark, data_dir, scale):
    root = data_dir / scale
    msgs = Fi.json_file_ingest_job(spark, str(root))
    assert msgs.where(F.col("topic") != "patient-data").count() == 0
    assert patient_averages(msgs).count() > 0  # the alert stream understands these messages
    back = msgs.select(F.from_json("value", READING_SCHEMA).alias("r"), "key").select("r.*", "key")
    keys_ok = back.where(~F.col("key").eqNullSafe(F.col("id").cast("string"))).count()
    assert keys_ok == 0
    original = as_sent(spark.read.parquet(str(root / "readings.parquet")))
    assert back.drop("key").exceptAll(original).count() == 0
    assert original.exceptAll(back.drop("key")).count() == 0


def _py_form(body):
    """Brute-force decoding of a form body: first occurrence of a field wins."""
    seen = {}
    if body:
        for part in body.split("&"):
            name, sep, value = part.partition("=")
            try:
                name = urllib.parse.unquote_to_bytes(name.replace("+", " ")).decode("utf-8")
            except UnicodeDecodeError:
                continue
            if name not in seen:
                seen[name] = value if sep else None

    def decoded(v):
        if v is None:
            return None
        try:
            return urllib.parse.unquote_to_bytes(v.replace("+", " ")).decode("utf-8")
        except UnicodeDecodeError:
            return None

    ident = _py_field(decoded(seen.get("id")), "bigint")
    bpm = _py_field(decoded(seen.get("bpm")), "int")
    return ident, decoded(seen.get("name")), bpm


@pytest.mark.parametrize("scale", SCALES)
def test_form_posts_decoded(spark, data_dir, scale):
    root = data_dir / scale
    posts = pq.read_table(root / "form_posts.parquet").to_pylist()
    expected = sorted((p["post_id"], *_py_form(p["body"])) for p in posts)
    got = sorted(tuple(r) for r in Fi.heartbeat_form_job(spark, str(root)).collect())
    assert got == expected


def test_form_decoding_edge_cases(spark):
    # Made-up form bodies covering repeats, reordering, bad escapes and emptiness.
    bodies = ["id=7&name=Ana+Cl%C3%A1udia&bpm=80", "bpm=90&id=8&id=9&name=x", "name=%FF&id=1&bpm=1",
              "id=2&name=50%25+off&bpm=1.5", "", "id=&name=&bpm=", "name=a%2", "id=99999999999999999999"]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "post_id long, body string")
    from pulsegrid.operators.heartbeat import decode_form
    got = [tuple(r) for r in decode_form(df, keep=["post_id"]).orderBy("post_id").collect()]
    assert got == [(i, *_py_form(b)) for i, b in enumerate(bodies)]


@pytest.mark.parametrize("scale", SCALES)
def test_flight_replay_round_trip(spark, data_dir, scale):
    root = data_dir / scale
    msgs = S.avro_replay_job(spark, str(root))
    assert msgs.select("topic").distinct().collect()[0][0] == "kafka3-flights-realtime"
    assert msgs.where(F.col("key").isNotNull()).count() == 0
    back = msgs.select(F.from_json("value", FLIGHT_SCHEMA).alias("f")).select("f.*")
    original = spark.read.parquet(str(root / "flights.parquet"))
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_table_sync_copies_everything(spark, data_dir, scale):
    root = data_dir / scale
    copy = S.table_sync_job(spark, str(root))
    original = spark.read.parquet(str(root / "readings.parquet"))
    assert copy.exceptAll(original).count() == 0 and original.exceptAll(copy).count() == 0


def test_streamed_serving_ingest_keeps_retained_rows(spark, data_dir, tmp_path):
    from pulsegrid.sinks.serving import apply_retention, serving_ingest

    root = data_dir / "sf0.01"
    schema = spark.read.parquet(str(root / "transcripts.parquet")).schema
    stream = (spark.readStream.schema(schema).option("pathGlobFilter", "transcripts.parquet")
              .parquet(str(root)))
    table = str(tmp_path / "serving")
    serving_ingest(stream, table, str(tmp_path / "cp"), "timestamp", "epoch_millis",
                   as_of="2022-03-31 00:00:00", days=5)
    full = S.transcript_rows(spark.read.parquet(str(root / "transcripts.parquet")))
    kept = full.where(F.col("event_time") >= F.lit("2022-03-26 00:00:00").cast("timestamp"))
    got = apply_retention(spark, table, spark.read.parquet(table).schema, "2022-03-31 00:00:00", 5)
    assert got.select(*kept.columns).exceptAll(kept.select(*kept.columns)).count() == 0
    assert kept.exceptAll(got.select(*kept.columns)).count() == 0
