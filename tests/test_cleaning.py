"""Clean readings: copies, mended fields and unusable messages."""

import json
import re
import uuid
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest
from frames import _cell

from pulsegrid.operators.cleaning import mended_readings
from pulsegrid.plans.topics import CLEAN_READING_SCHEMA, clean_readings_job
from pulsegrid.schemas import READING_FIELDS

LIMITS = {"int": 2**31, "bigint": 2**63}
EPOCH = datetime(1970, 1, 1)


def number(value, kind):
    if kind == "double":
        return float(value) if type(value) in (int, float) else None
    return value if type(value) is int and -LIMITS[kind] <= value < LIMITS[kind] else None


def clean(raw, names):
    """One message, cleaned field by field; None if it is unusable."""
    try:
        sent = json.loads(raw.decode("utf-8"))
    except (AttributeError, ValueError):
        return None
    if not isinstance(sent, dict):
        return None
    row, mended = {}, []
    for name, kind in READING_FIELDS:
        value = sent.get(name)
        if kind == "string":
            row[name] = value if isinstance(value, str) else None
        elif kind == "timestamp":
            fits = isinstance(value, str) and re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", value)
            try:
                row[name] = datetime.fromisoformat(value) if fits else None
            except ValueError:
                row[name] = None
        else:
            row[name] = number(value, kind)
            if isinstance(value, str):
                try:
                    row[name] = number(json.loads(value), kind)
                except ValueError:
                    pass
                mended += [name] * (row[name] is not None)
    if row["nome"] is None and names.get(row["id"]):
        row["nome"] = names[row["id"]]
        mended.append("nome")
    if row["timestampstr"] is None and re.fullmatch(r"-?\d+", row["timestamp_epoch"] or ""):
        row["timestampstr"] = EPOCH + timedelta(seconds=int(row["timestamp_epoch"]))
        mended.append("timestampstr")
    if row["nome"] is None or row["timestampstr"] is None:
        return None
    return [*row.values(), sorted(mended)]


def expected_rows(root):
    names = {p["id"]: f"{p['first_name'].strip(' ')} {p['last_name'].strip(' ')}"
             for p in pq.read_table(f"{root}/population.parquet").to_pylist()
             if p["first_name"] is not None and p["last_name"] is not None}
    first = {}
    for r in pq.read_table(f"{root}/topic_records.parquet").to_pylist():
        if r["topic"] == "patient-data":
            place = (r["timestamp"], r["partition"], r["offset"])
            first[r["key"], r["value"]] = min(place, first.get((r["key"], r["value"]), place))
    cleaned = [(place[1:], clean(raw, names)) for (_, raw), place in first.items()]
    return sorted(repr(_cell([*place, *row], 9)) for place, row in cleaned if row), sum(not row for _, row in cleaned)


def found_rows(df):
    return sorted(repr(_cell([v.astimezone(timezone.utc) if isinstance(v, datetime) else v for v in r], 9))
                  for r in df.collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_clean_readings(spark, data_dir, scale):
    root, run = f"{data_dir}/{scale}", uuid.uuid4().hex
    readings = clean_readings_job(spark, root, run)
    rows, rejected = expected_rows(root)
    assert readings.schema.names == CLEAN_READING_SCHEMA.names
    assert found_rows(readings) == rows
    quarantine = readings.inputFiles()[0].split("/readings/")[0] + "/quarantine"
    assert spark.read.parquet(quarantine).count() == rejected


def test_every_mend(spark):
    # Made-up messages, each with another fault.
    good = '"nome":"A","timestampstr":"2022-03-01 00:00:00"'
    sent = [
        f'{{"id":"7","bpm":" 71.5 ","idade":"4.0","altura":"099","peso":"1e2","sexo":"NaN",{good}}}',
        '{"id":"7","nome":3,"timestampstr":"soon","timestamp_epoch":"60"}',
        '{"id":8,"timestampstr":"2022-03-01 00:00:00"}',
        '{"id":7,"timestamp_epoch":60}',
        '{"id":7,"timestamp_epoch":"99999999999999999"}',
        f'{{"id":7,{good}', f'{{"id":7,{good}}} x', "[1]", None,
    ]
    rows = [(0, i, None, None if s is None else s.encode()) for i, s in enumerate(sent)]
    messages = spark.createDataFrame(rows, "partition int, offset long, key binary, value binary")
    people = spark.createDataFrame([(7, " Ann ", "Lee"), (7, " Ann ", "Lee"), (8, None, "X"), (None, "N", "N")],
                                   "id long, first_name string, last_name string")
    got = {r["offset"]: r for r in mended_readings(messages, people).collect()}
    assert len(got) == len(sent)
    assert [got[i]["reason"] for i in range(9)] == [
        None, None, "no_name", "no_event_time", "no_event_time", "not_json", "not_json", "not_json", "not_json"]
    r = got[0]
    assert (r["id"], r["bpm"], r["idade"], r["altura"], r["peso"], r["sexo"]) == (7, 71.5, None, None, 100.0, None)
    assert r["mended"] == ["bpm", "id", "peso"]
    assert got[1]["nome"] == "Ann Lee" and got[1]["mended"] == ["id", "nome", "timestampstr"]


def test_copies_in_later_batches_and_a_restart_add_nothing(spark, data_dir, tmp_path):
    root, run = f"{data_dir}/sf0.001", uuid.uuid4().hex
    records = spark.read.parquet(f"{root}/topic_records.parquet").where("topic = 'patient-data'").persist()
    spark.read.parquet(f"{root}/population.parquet").write.parquet(f"{tmp_path}/population.parquet")
    path = f"{tmp_path}/topic_records.parquet"
    records.coalesce(1).write.parquet(path)
    first = found_rows(clean_readings_job(spark, str(tmp_path), run))
    assert first == expected_rows(root)[0]
    records.withColumn("offset", records["offset"] + 10**6).coalesce(1).write.mode("append").parquet(path)
    for _ in range(2):
        assert found_rows(clean_readings_job(spark, str(tmp_path), run)) == first


def test_each_batch_is_kept_once(spark, data_dir, monkeypatch):
    frame, kept = type(spark.range(0)), []
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda self, *level: kept.append(self.columns) or persist(self, *level))
    clean_readings_job(spark, f"{data_dir}/sf0.001")
    assert len(kept) == 1 and "mended" in kept[0]
