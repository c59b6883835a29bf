"""Notes beside vital signs, and departures from a patient's own baseline."""

from datetime import datetime, timedelta, timezone

import pytest
from frames import assert_same, duck
from pyspark.sql import functions as F

from pulsegrid.operators.history import departures, latest_before, window_moments
from pulsegrid.plans import history

START = datetime(2022, 3, 1, tzinfo=timezone.utc)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_jobs_match_the_reference(spark, data_dir, scale):
    root = data_dir / scale
    assert_same(history.notes_with_vitals(spark, str(root)),
                duck(history.NOTES_WITH_VITALS_SQL, root, ["notes", "readings"]))
    assert_same(history.baseline_alert_job(spark, str(root)), duck(history.BASELINE_ALERT_SQL, root, ["readings"]))


def test_the_latest_fact_at_or_before_each_event(spark):
    facts = [(1, m, m) for m in (0, 59, 61, 500)] + [(2, 70, 70)]
    events = [(k, m, i) for i, (k, m) in enumerate([(1, 0), (1, 58), (1, 59), (1, 60), (1, 499), (1, 500), (1, 9000),
                                                    (2, 69), (2, 70), (3, 1), (None, 1), (1, 59), (1, -1)])]

    def table(rows, name):
        rows = [(k, START + timedelta(minutes=m), (v,)) for k, m, v in rows]
        return spark.createDataFrame(rows, f"key long, at timestamp, {name} struct<v:long>").repartition(3)

    got = {r["event"]["v"]: r["fact"] and r["fact"]["v"] for r in latest_before(table(events, "event"), table(facts, "fact")).collect()}
    expected = {i: max((v for k2, m2, v in facts if k2 == k and m2 <= m), default=None) for k, m, i in events}
    assert got == expected


def test_neither_units_nor_order_change_what_departs(spark):
    # A tenth of the first 30 values is 1, so the 1 that follows lies exactly 3 deviations off.
    ones = [1.0 if i % 10 == 0 else 0.0 for i in range(30)] + [1.0, 1.01]
    rows = [(1, START + timedelta(minutes=5 * i), x) for i, x in enumerate(ones)]
    rows += [(2, START + timedelta(minutes=5 * i), 37.0 if i < 40 else 39.0) for i in range(50)]
    readings = spark.createDataFrame(rows, "id long, timestampstr timestamp, bpm double")
    keys = []
    for factor in (1.0, 0.1, 7.3, 1e6):
        scaled = readings.withColumn("bpm", F.col("bpm") * factor).select(
            "*", *[F.lit(float("nan")).alias(v) for v in ("pressao", "respiracao", "temperatura", "glicemia")],
            F.lit(float("inf")).alias("saturacao_oxigenio"))
        found = departures(window_moments(scaled.orderBy(F.rand(int(factor))))).collect()
        keys.append(sorted((r["id"], (r["eventTime"].replace(tzinfo=timezone.utc) - START) // timedelta(minutes=5)) for r in found))
    # Patient 2 had one value only until the first 39; the second one is then far off.
    assert keys[0] == [(2, 41), (2, 42), (2, 43), (2, 44)] and keys == [keys[0]] * 4
