"""Readings seen against the patient's past: notes beside the vital signs of their time,
and windows that depart from the patient's own baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.operators.history import departures, latest_before, window_moments
from pulsegrid.operators.vitals import mean
from pulsegrid.schemas import VITALS
from pulsegrid.sources.tables import read_table


def timed_readings(spark: SparkSession, root: str) -> DataFrame:
    """Vital signs of the readings that have a patient id and an event time."""
    return read_table(spark, root, "readings", ["id", "timestampstr", *VITALS]).where(
        "id IS NOT NULL AND timestampstr IS NOT NULL")


def notes_with_vitals(spark: SparkSession, root: str) -> DataFrame:
    """Each patient note beside the patient's latest vital signs at the time of writing:
    the means of the readings at the latest time at or before it, however long ago."""
    fact = F.struct(F.col("timestampstr").alias("reading_time"), *VITALS)
    facts = (timed_readings(spark, root).groupBy("id", "timestampstr").agg(*[mean(F.col(v)).alias(v) for v in VITALS])
             .select(F.col("id").alias("key"), F.col("timestampstr").alias("at"), fact.alias("fact")))
    notes = read_table(spark, root, "notes", ["note_id", "patient_id", "written_at"])
    events = notes.select(F.col("patient_id").alias("key"), F.col("written_at").alias("at"),
                          F.struct("note_id").alias("event"))
    return latest_before(events, facts).select(
        "event.note_id", F.col("key").alias("patient_id"), F.col("at").alias("written_at"), "fact.*")


def baseline_alert_job(spark: SparkSession, root: str) -> DataFrame:
    """5-minute windows in which a patient's vital sign departs from that patient's own
    history, which fixed thresholds miss or, for devices in other units, always report."""
    return departures(window_moments(timed_readings(spark, root)))


# Reference SQL (DuckDB dialect) over views ``readings`` and ``notes``.
NOTES_WITH_VITALS_SQL = f"""
WITH r AS (SELECT id, timestampstr AS t, {', '.join(
    f'avg(CASE WHEN isnan({v}) THEN NULL ELSE {v} END) AS {v}' for v in VITALS)}
           FROM readings WHERE id IS NOT NULL AND timestampstr IS NOT NULL GROUP BY 1, 2)
SELECT note_id, patient_id, timezone('UTC', written_at) AS written_at,
       timezone('UTC', t) AS reading_time, {', '.join(VITALS)}
FROM notes ASOF LEFT JOIN r ON patient_id = id AND written_at >= t
"""

_VALUES = " UNION ALL ".join(
    f"SELECT id, epoch_us(timestampstr) // 300000000 AS w, '{v}' AS vital, {v} AS x FROM readings "
    f"WHERE id IS NOT NULL AND timestampstr IS NOT NULL AND isfinite({v})" for v in VITALS)

BASELINE_ALERT_SQL = f"""
WITH v AS ({_VALUES}),
b AS (SELECT id, w, vital, x, count(*) OVER h AS n, avg(x) OVER h AS m, stddev_pop(x) OVER h AS sd,
             min(x) OVER h AS low, max(x) OVER h AS high
      FROM v WINDOW h AS (PARTITION BY id, vital ORDER BY w RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT id, make_timestamp(w * 300000000) AS eventTime, vital, avg(x) AS value, any_value(n) AS baseline_values,
       any_value(m) AS baseline_mean, any_value(sd) AS baseline_sd
FROM b GROUP BY id, w, vital
HAVING any_value(n) >= 30 AND any_value(low) < any_value(high)
       AND abs(avg(x) - any_value(m)) > 3 * (1 + 1e-9) * any_value(sd)
"""
