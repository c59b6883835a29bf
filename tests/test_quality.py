"""Topic delivery quality reports."""

from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest

from pulsegrid.plans import quality as Q

from frames import assert_same, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_resent_messages(spark, data_dir, scale):
    root = data_dir / scale
    assert_same(Q.resent_messages(spark, str(root)), duck(Q.RESENT_MESSAGES_SQL, root, ["topic_records"]))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lateness_against_exact_values(spark, data_dir, scale):
    import json
    import re

    root = data_dir / scale
    rows = pq.read_table(root / "topic_records.parquet").to_pylist()
    by_topic = {}
    for r in rows:
        lat = None
        try:
            obj = json.loads(r["value"].decode("utf-8")) if r["value"] else None
        except (UnicodeDecodeError, ValueError):
            obj = None
        t = obj.get("timestampstr") if isinstance(obj, dict) else None
        if isinstance(t, str) and re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", t):
            ev = datetime.strptime(t, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)
            lat = (r["timestamp"] - ev).total_seconds()
        by_topic.setdefault(r["topic"], []).append(lat)
    got = {r.topic: r for r in Q.message_lateness_report(spark, str(root)).collect()}
    assert set(got) == set(by_topic)
    for topic, lats in by_topic.items():
        known = sorted(x for x in lats if x is not None)
        row = got[topic]
        assert row.messages == len(lats) and row.with_event_time == len(known)
        if not known:
            continue
        assert abs(row.max_sec - known[-1]) < 1e-6
        assert abs(row.late_5min - sum(x > 300 for x in known) / len(known)) < 1e-9
        rank = sum(x <= row.p90_sec for x in known) / len(known)
        assert abs(rank - 0.9) <= 0.02 + 1 / len(known)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_pressure_unit_report(spark, data_dir, scale):
    root = data_dir / scale
    assert_same(Q.pressure_unit_report(spark, str(root)),
                duck(Q.PRESSURE_UNIT_REPORT_SQL, root, ["readings"]))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_file_copies_and_register(spark, data_dir, scale):
    root = data_dir / scale
    assert_same(Q.indicator_file_copies(spark, str(root)), duck(Q.INDICATOR_FILE_COPIES_SQL, root, ["indicator_lines"]))
    assert_same(Q.patient_register_match(spark, str(root)),
                duck(Q.PATIENT_REGISTER_MATCH_SQL, root, ["readings", "population"]))


def test_copies_have_the_same_lines_at_the_same_numbers(spark, tmp_path):
    files = {"b": "x,y|z", "a": "x,y|z", "c": "z|x,y", "d": "x,y|z ", "e": "x,y", "f": "|", "g": ""}
    rows = [(f, i, line) for f, text in files.items() for i, line in enumerate(text.split("|"), 1)]
    spark.createDataFrame(rows, "file string, line_no int, line string").repartition(3).write.parquet(
        f"{tmp_path}/indicator_lines.parquet")
    got = {r["file"]: (r["copies"], r["original"]) for r in Q.indicator_file_copies(spark, str(tmp_path)).collect()}
    assert got == {"a": (2, "a"), "b": (2, "a")} | {f: (1, f) for f in "cdefg"}


def test_names_are_compared_without_surplus_white_space(spark, tmp_path):
    readings = [(1, "　Ana   Sá\x85"), (1, "ana sá"), (1, "ana sa"), (1, None), (2, "x"), (4, None), (None, "y")]
    people = [(1, " ANA", "Sá "), (3, "Bo", "Li"), (4, None, "Li")]
    spark.createDataFrame(readings, "id long, nome string").write.parquet(f"{tmp_path}/readings.parquet")
    spark.createDataFrame(people, "id long, first_name string, last_name string").write.parquet(f"{tmp_path}/population.parquet")
    assert sorted(tuple(r) for r in Q.patient_register_match(spark, str(tmp_path)).collect()) == [
        (1, True, 4, 2, 1), (2, False, 1, 1, None), (3, True, 0, 0, 0), (4, True, 1, 0, None)]
