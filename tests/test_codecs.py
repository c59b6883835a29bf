"""Message encoding and decoding on made-up edge cases."""

import json
from datetime import datetime

from frames import as_sent
from pyspark.sql import functions as F

from pulsegrid.functions.time import parse_wire_time, utc_date, utc_hour, utc_text
from pulsegrid.operators.alerts import alert_messages, any_rule_fires, summary_line
from pulsegrid.operators.heartbeat import decode_heartbeats
from pulsegrid.operators.messages import (decode_averages, encode_averages, encode_record,
                                          parse_payload, unwrap_envelope)
from pulsegrid.schemas import READING_FIELDS, READING_SCHEMA


def test_averages_round_trip_with_awkward_names(spark):
    # Made-up names with quotes, backslashes and non-ASCII letters.
    names = ['Ana "Bia"', "back\\slash", "Çuca Nuçu", "tab\there", None]
    rows = [(datetime(2022, 3, 1, 10, 5), n, 120.0, None, 15.0, 90.0, 12.0, 97.0) for n in names]
    df = spark.createDataFrame(rows, "eventTime timestamp, nome string, avgbpm double, avgtemp double, "
                                     "avgrespiracao double, avgglicemia double, avgpressao double, "
                                     "avgsaturacao_oxigenio double")
    msgs = encode_averages(df)
    assert {r.key for r in msgs.collect()} == {"2022-03-01 10:05:00"}
    values = [json.loads(r.value) for r in msgs.collect()]
    assert all("avgtemp" in v and v["avgtemp"] is None for v in values)
    back = decode_averages(msgs)
    assert sorted(back.collect(), key=lambda r: str(r.nome)) == sorted(df.collect(), key=lambda r: str(r.nome))


def test_wrong_types_and_broken_json_give_nulls(spark):
    # Made-up message values: wrong JSON types, truncation, non-objects.
    values = ['{"nome": "a", "bpm": "92", "idade": 3.0, "timestampstr": "2022-03-01 00:00:01"}',
              '{"nome": 5, "bpm": 92, "timestampstr": "2022-03-01T00:00:01"}',
              '{"nome": "b", "bpm": 1e2, "timestampstr": "2022-02-30 00:00:01"}',
              '{"nome": "c", "bpm": 9', "[1, 2]", "", "null", '{"nome": null}']
    df = spark.createDataFrame([(i, v.encode()) for i, v in enumerate(values)], "i int, value binary")
    got = {r.i: r for r in parse_payload(df, READING_FIELDS, keep=["i"]).collect()}
    assert got[0].nome == "a" and got[0].bpm is None and got[0].idade is None
    assert got[0].timestampstr == datetime(2022, 3, 1, 0, 0, 1)
    assert got[1].nome is None and got[1].bpm == 92.0 and got[1].timestampstr is None
    assert got[2].bpm == 100.0 and got[2].timestampstr is None
    for i in (3, 4, 5, 6, 7):
        assert all(got[i][c] is None for c in ("nome", "bpm", "timestampstr"))


def test_reading_record_round_trip(spark, data_dir):
    readings = as_sent(spark.read.parquet(str(data_dir / "odd" / "readings.parquet")))
    msgs = encode_record(readings, "id")
    back = msgs.select(F.from_json("value", READING_SCHEMA).alias("r")).select("r.*")
    assert back.exceptAll(readings).count() == 0 and readings.exceptAll(back).count() == 0


def test_time_helpers_ignore_session_zone(spark):
    df = spark.createDataFrame([("2022-03-01 23:30:00",)], "t string").select(parse_wire_time(F.col("t")).alias("ts"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        row = df.select(utc_text(F.col("ts")).alias("text"), utc_date(F.col("ts")).alias("d"),
                        utc_hour(F.col("ts")).alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.text == "2022-03-01 23:30:00" and str(row.d) == "2022-03-01" and row.h == 23


def test_rules_at_thresholds_and_all_breaching(spark):
    cols = "avgbpm double, avgtemp double, avgpressao double, avgrespiracao double, avgglicemia double, " \
           "avgsaturacao_oxigenio double"
    at = (130.0, 39.0, 14.0, 20.0, 160.0, 93.0)
    under = (129.9, 38.9, 13.9, 19.9, 159.9, 93.1)
    nan = (float("nan"), None, None, None, None, None)
    df = spark.createDataFrame([at, under, nan], cols)
    assert [r[0] for r in df.select(any_rule_fires("current")).collect()] == [True, False, False]
    assert [r[0] for r in df.select(any_rule_fires("csv")).collect()] == [True, True, False]
    strict = spark.createDataFrame([(100.0, 38.0, 0.0, 0.0, 0.0, 100.0)], cols)
    assert strict.select(any_rule_fires("csv")).first()[0] is False
    assert alert_messages(df.limit(1), "current").count() == 6


def test_summary_line_marks_nulls(spark):
    row = spark.range(1).select(summary_line([("a", F.lit(1.5)), ("b", F.lit(None).cast("double")),
                                              ("c", F.lit("x"))]).alias("s")).first()
    assert row.s == "a:1.5 / b:null / c:x"


def test_envelope_ids_from_text(spark):
    # Made-up trip envelopes: id as text, as a number, as junk; a broken value.
    values = ['{"schema": {}, "payload": {"id": "161", "ori_city": "A", "dest_city": "B"}}',
              '{"schema": {}, "payload": {"id": 7, "ori_city": "A"}}',
              '{"schema": {}, "payload": {"id": "7a", "dest_city": 3}}', '{"payload": ']
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value string")
    got = [tuple(r) for r in unwrap_envelope(df, [("id", "bigint"), ("ori_city", "string"),
                                                 ("dest_city", "string")], keep=["i"]).orderBy("i").collect()]
    assert got == [(0, 161, "A", "B"), (1, None, "A", None), (2, None, None, None), (3, None, None, None)]


def test_heartbeats_and_envelopes_are_strict(spark):
    beats = ['{"id": 1, "name": ["a"], "bpm": "60"}', '{"id": 1} x', "{'id': 1}", '{"id": 1}{"id": 2}', "[]", None]
    df = spark.createDataFrame([(v,) for v in beats], "value string")
    assert [tuple(r) for r in decode_heartbeats(df).collect()] == [(1, "a", 60)] + [(None,) * 3] * 5
    trips = ['{"payload": {"id": "12", "to": "x"}}', '{"payload": {"id": 12, "to": 5}}', '{"payload": {"id": "12"}} x',
             '{"payload": 3}', "{", None]
    df = spark.createDataFrame([(v,) for v in trips], "value string")
    got = [tuple(r) for r in unwrap_envelope(df, [("id", "bigint"), ("to", "string")]).collect()]
    assert got == [(12, "x")] + [(None, None)] * 5


def test_records_hold_only_what_json_can(spark):
    row = spark.sql("SELECT 7L AS id, double('NaN') AS a, double('-Infinity') AS b, 1.5D AS c, "
                    "timestamp'2022-03-01 10:00:05.75Z' AS t, 2.5BD AS d")
    assert encode_record(row).collect() == [("7", '{"id":7,"c":1.5,"t":"2022-03-01 10:00:05","d":2.5}')]
