"""Reports over the landed patient readings table.

Each job reads ``<root>/readings.parquet``; Catalyst prunes the scan to the
columns a job uses. Readings without an event time fall out of every windowed
report; repeated readings count each time they were landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.functions.time import utc_date
from pulsegrid.operators import reports
from pulsegrid.operators.alerts import PROFILES, any_rule_fires
from pulsegrid.operators.vitals import (as_message_averages, global_window_avg, project_vitals,
                                        vitals_window_avg, window_event_count)
from pulsegrid.sources.tables import read_table

READINGS = "readings"


def readings(spark: SparkSession, root: str) -> DataFrame:
    """The landed readings table under ``root``."""
    return read_table(spark, root, READINGS)


def events(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    """Event time (as ``eventTime``) and the named columns of each reading."""
    return readings(spark, root).select(F.col("timestampstr").alias("eventTime"), *cols)


def project_vitals_job(spark: SparkSession, root: str) -> DataFrame:
    """Event time, name and the six vital signs of every reading, unchanged."""
    return project_vitals(readings(spark, root))


def vitals_window_avg_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-name 5-minute averages of the six vitals; namesakes are merged."""
    return vitals_window_avg(project_vitals(readings(spark, root)))


def vitals_window_avg_by_patient(spark: SparkSession, root: str) -> DataFrame:
    """Per-patient 5-minute averages, keeping namesakes apart by id."""
    vitals = project_vitals(readings(spark, root), keys=("id", "nome"))
    return vitals_window_avg(vitals, keys=["id", "nome"])


def global_window_avg_job(spark: SparkSession, root: str) -> DataFrame:
    """Mean temperature and heart rate over all patients per 5-minute window."""
    return global_window_avg(project_vitals(readings(spark, root)))


def window_event_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Readings per name and 10-minute window."""
    return window_event_count(events(spark, root, "nome"))


def patient_summary_report(spark: SparkSession, root: str) -> DataFrame:
    """Per patient id and name: counts, means, maxima and minima of vitals,
    ordered by name."""
    return reports.patient_summary(readings(spark, root)).orderBy("nome", "id")


def global_avg_bpm(spark: SparkSession, root: str) -> DataFrame:
    """Mean heart rate over the whole reading table."""
    return reports.global_avg(readings(spark, root), "bpm")


def window_totals_job(spark: SparkSession, root: str) -> DataFrame:
    """Per 10-minute window: readings and distinct names."""
    return reports.window_totals(events(spark, root, "nome"))


def hourly_avg_pressure(spark: SparkSession, root: str) -> DataFrame:
    """Mean blood pressure by UTC hour of day (units are not converted)."""
    return reports.hourly_avg(events(spark, root, "pressao"), "pressao")


def latest_window_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-name reading counts in the newest 10-minute window."""
    return reports.latest_window_counts(events(spark, root, "nome"))


def patient_names_latest_window(spark: SparkSession, root: str) -> DataFrame:
    """Up to ten distinct names in the newest 10-minute window, by name descending."""
    return reports.names_latest_window(events(spark, root, "nome"))


def top_patients_latest_window(spark: SparkSession, root: str) -> DataFrame:
    """The ten names with most readings in the newest 10-minute window."""
    return reports.top_keys_latest_window(events(spark, root, "nome"))


def patient_window_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Distinct names per 10-minute window, newest first."""
    return reports.window_distinct_keys(events(spark, root, "nome"))


def latest_readings_preview(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most recent readings by event time."""
    src = readings(spark, root).where(F.col("timestampstr").isNotNull())
    top = reports.preview(src.select("timestampstr", "id", "nome", "bpm", "pressao"), 20,
                          [F.desc("timestampstr"), F.asc_nulls_last("id"), F.asc_nulls_last("nome")])
    return top


def vitals_report_ordered(spark: SparkSession, root: str) -> DataFrame:
    """The per-name 5-minute averages ordered by window, then name (null first)."""
    return reports.ordered_report(vitals_window_avg_job(spark, root),
                                  [F.asc("eventTime"), F.asc_nulls_first("nome")])


def message_averages(spark: SparkSession, root: str) -> DataFrame:
    """Per-name 5-minute averages of readings in message layout (``avgtemp``)."""
    return as_message_averages(vitals_window_avg_job(spark, root))


def alert_windows_by_profile(spark: SparkSession, root: str) -> DataFrame:
    """For each rule profile, the windows in which any of its rules fires.

    The averages are computed once; each window row is exploded into the
    profiles that fire on it.
    """
    avgs = message_averages(spark, root)
    fired = F.array_compact(F.array(*[F.when(any_rule_fires(name), F.lit(name))
                                      for name in PROFILES]))
    return avgs.select(F.explode(fired).alias("profile"), "eventTime", "nome")


def alert_rule_breaches(spark: SparkSession, root: str,
                        profiles: tuple[str, ...] = ("current", "notebook_messages")) -> DataFrame:
    """One row per profile, window, name and fired rule, with the average that fired."""
    avgs = message_averages(spark, root)
    fired = F.array_compact(F.array(*[
        F.when(rule.fires(), F.struct(F.lit(p).alias("profile"), F.lit(rule.column).alias("rule"),
                                      F.col(rule.column).alias("value")))
        for p in profiles for rule in PROFILES[p]]))
    return (avgs.select("eventTime", "nome", F.explode(fired).alias("f"))
            .select("f.profile", "eventTime", "nome", "f.rule", "f.value"))


def patient_latest_status(spark: SparkSession, root: str) -> DataFrame:
    """Per name: its newest window's averages and whether a current rule fires."""
    avgs = message_averages(spark, root)
    cols = ["eventTime", "avgbpm", "avgtemp", "avgrespiracao", "avgglicemia", "avgpressao",
            "avgsaturacao_oxigenio"]
    latest = avgs.groupBy("nome").agg(F.max_by(F.struct(*cols), F.col("eventTime")).alias("s"))
    flat = latest.select("nome", *[F.col(f"s.{c}").alias(c) for c in cols])
    return flat.withColumn("alert", any_rule_fires("current"))


# Per-rule window counters of the daily breach report, by rule column.
DAILY_RULE_COUNTERS = {
    "avgbpm": "bpm_windows", "avgtemp": "temp_windows", "avgpressao": "pressao_windows",
    "avgrespiracao": "respiracao_windows", "avgglicemia": "glicemia_windows",
    "avgsaturacao_oxigenio": "saturacao_windows",
}


def patient_daily_breach_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per name and UTC day: windows, windows breaching any current rule, and
    windows breaching each rule."""
    avgs = message_averages(spark, root)
    rules = PROFILES["current"]
    return (avgs.groupBy("nome", utc_date(F.col("eventTime")).alias("day"))
            .agg(F.count(F.lit(1)).alias("windows"),
                 F.count_if(any_rule_fires("current")).alias("alert_windows"),
                 *[F.count_if(r.fires()).alias(DAILY_RULE_COUNTERS[r.column]) for r in rules]))


# Reference SQL (DuckDB dialect) stating what the reports above return, over a
# view ``readings``. Timestamps come out as UTC wall-clock TIMESTAMP values.
_W5 = "timezone('UTC', to_timestamp((epoch_us(timestampstr) // 300000000) * 300))"
_W10 = "timezone('UTC', to_timestamp((epoch_us(timestampstr) // 600000000) * 600))"
_W10_END = "timezone('UTC', to_timestamp((epoch_us(timestampstr) // 600000000) * 600 + 600))"


def _clean(col: str) -> str:
    return f"CASE WHEN isnan({col}) THEN NULL ELSE {col} END"


PROJECT_VITALS_SQL = """
SELECT timezone('UTC', timestampstr) AS eventTime, nome, bpm, pressao, respiracao, temperatura,
       glicemia, saturacao_oxigenio
FROM readings
"""

VITALS_WINDOW_AVG_SQL = f"""
SELECT {_W5} AS eventTime, nome,
       avg({_clean('temperatura')}) AS avgtemperature, avg({_clean('bpm')}) AS avgbpm,
       avg({_clean('pressao')}) AS avgpressao, avg({_clean('respiracao')}) AS avgrespiracao,
       avg({_clean('glicemia')}) AS avgglicemia,
       avg({_clean('saturacao_oxigenio')}) AS avgsaturacao_oxigenio
FROM readings WHERE timestampstr IS NOT NULL
GROUP BY 1, 2
"""

VITALS_WINDOW_AVG_BY_PATIENT_SQL = f"""
SELECT {_W5} AS eventTime, id, nome,
       avg({_clean('temperatura')}) AS avgtemperature, avg({_clean('bpm')}) AS avgbpm,
       avg({_clean('pressao')}) AS avgpressao, avg({_clean('respiracao')}) AS avgrespiracao,
       avg({_clean('glicemia')}) AS avgglicemia,
       avg({_clean('saturacao_oxigenio')}) AS avgsaturacao_oxigenio
FROM readings WHERE timestampstr IS NOT NULL
GROUP BY 1, 2, 3
"""

GLOBAL_WINDOW_AVG_SQL = f"""
SELECT {_W5} AS eventTime, avg({_clean('temperatura')}) AS avgtemperature,
       avg({_clean('bpm')}) AS avgbpm
FROM readings WHERE timestampstr IS NOT NULL
GROUP BY 1
"""

WINDOW_EVENT_COUNT_SQL = f"""
SELECT {_W10} AS window_start, {_W10_END} AS window_end, nome, count(*) AS count
FROM readings WHERE timestampstr IS NOT NULL
GROUP BY 1, 2, 3
"""

PATIENT_SUMMARY_SQL = f"""
SELECT id, nome, count(*) AS registros,
       avg({_clean('bpm')}) AS avg_bpm, avg({_clean('pressao')}) AS avg_pressao,
       avg({_clean('temperatura')}) AS avg_temperatura, avg({_clean('respiracao')}) AS avg_respiracao,
       count(passos) AS count_passos,
       max({_clean('bpm')}) AS max_bpm, max({_clean('temperatura')}) AS max_temperatura,
       max({_clean('respiracao')}) AS max_respiracao,
       min({_clean('bpm')}) AS min_bpm, min({_clean('pressao')}) AS min_pressao
FROM readings WHERE id IS NOT NULL
GROUP BY id, nome
ORDER BY nome NULLS FIRST, id
"""

GLOBAL_AVG_BPM_SQL = f"SELECT avg({_clean('bpm')}) AS avg_bpm FROM readings"

WINDOW_TOTALS_SQL = f"""
SELECT {_W10} AS window_start, {_W10_END} AS window_end, count(*) AS qty_lines,
       count(DISTINCT nome) AS qty_users
FROM readings WHERE timestampstr IS NOT NULL
GROUP BY 1, 2
"""

HOURLY_AVG_PRESSURE_SQL = f"""
SELECT CAST((epoch_us(timestampstr) // 3600000000) % 24 AS INTEGER) AS hour,
       avg({_clean('pressao')}) AS avg_pressao
FROM readings WHERE timestampstr IS NOT NULL
GROUP BY 1
"""

_LATEST_10 = f"""
latest AS (SELECT (epoch_us(max(timestampstr)) // 600000000) * 600 AS s FROM readings),
win AS (
  SELECT timezone('UTC', to_timestamp(s)) AS window_start,
         timezone('UTC', to_timestamp(s + 600)) AS window_end, r.nome
  FROM readings r, latest
  WHERE r.timestampstr IS NOT NULL AND epoch_us(r.timestampstr) >= s * 1000000
)"""

LATEST_WINDOW_COUNTS_SQL = f"""
WITH {_LATEST_10}
SELECT window_start, window_end, nome, count(*) AS count FROM win GROUP BY 1, 2, 3
"""

PATIENT_NAMES_LATEST_WINDOW_SQL = f"""
WITH {_LATEST_10}
SELECT DISTINCT window_start, window_end, nome FROM win
ORDER BY nome DESC NULLS LAST LIMIT 10
"""

TOP_PATIENTS_LATEST_WINDOW_SQL = f"""
WITH {_LATEST_10}
SELECT window_start, window_end, nome, count(*) AS count FROM win GROUP BY 1, 2, 3
ORDER BY count DESC, nome ASC NULLS LAST LIMIT 10
"""

PATIENT_WINDOW_DISTINCT_SQL = f"""
SELECT {_W10} AS window_start, {_W10_END} AS window_end, count(DISTINCT nome) AS qty_users
FROM readings WHERE timestampstr IS NOT NULL
GROUP BY 1, 2 ORDER BY window_start DESC
"""

LATEST_READINGS_PREVIEW_SQL = """
SELECT timezone('UTC', timestampstr) AS timestampstr, id, nome, bpm, pressao
FROM readings WHERE timestampstr IS NOT NULL
ORDER BY timestampstr DESC, id ASC NULLS LAST, nome ASC NULLS LAST LIMIT 20
"""

VITALS_REPORT_ORDERED_SQL = VITALS_WINDOW_AVG_SQL + "ORDER BY eventTime, nome NULLS FIRST\n"

_MESSAGE_AVERAGES = f"""
avgs AS (
  SELECT {_W5} AS eventTime, nome,
         avg({_clean('bpm')}) AS avgbpm, avg({_clean('temperatura')}) AS avgtemp,
         avg({_clean('respiracao')}) AS avgrespiracao, avg({_clean('glicemia')}) AS avgglicemia,
         avg({_clean('pressao')}) AS avgpressao,
         avg({_clean('saturacao_oxigenio')}) AS avgsaturacao_oxigenio
  FROM readings WHERE timestampstr IS NOT NULL GROUP BY 1, 2
)"""

_CURRENT = ("(avgbpm >= 130 OR avgtemp >= 39 OR avgpressao >= 14 OR avgrespiracao >= 20 "
            "OR avgglicemia >= 160 OR avgsaturacao_oxigenio <= 93)")

ALERT_WINDOWS_BY_PROFILE_SQL = f"""
WITH {_MESSAGE_AVERAGES}
SELECT 'current' AS profile, eventTime, nome FROM avgs WHERE {_CURRENT}
UNION ALL
SELECT 'notebook_messages', eventTime, nome FROM avgs
WHERE avgbpm >= 120 OR avgtemp >= 38 OR avgpressao >= 13 OR avgrespiracao >= 20
   OR avgglicemia >= 100 OR avgsaturacao_oxigenio <= 94
UNION ALL
SELECT 'notebook_gate', eventTime, nome FROM avgs WHERE avgbpm >= 120 OR avgtemp >= 39
UNION ALL
SELECT 'backup_gate', eventTime, nome FROM avgs WHERE avgbpm >= 120 OR avgtemp >= 38
UNION ALL
SELECT 'csv', eventTime, nome FROM avgs WHERE avgbpm > 100 OR avgtemp > 38
"""

_RULE_ROWS = """
SELECT '{p}' AS profile, eventTime, nome, '{col}' AS rule, {col} AS value
FROM avgs WHERE {col} {op} {t}"""

ALERT_RULE_BREACHES_SQL = f"WITH {_MESSAGE_AVERAGES}\n" + "\nUNION ALL".join(
    _RULE_ROWS.format(p=p, col=col, op=op, t=t)
    for p, rules in (
        ("current", [("avgbpm", ">=", 130), ("avgtemp", ">=", 39), ("avgpressao", ">=", 14),
                     ("avgrespiracao", ">=", 20), ("avgglicemia", ">=", 160),
                     ("avgsaturacao_oxigenio", "<=", 93)]),
        ("notebook_messages", [("avgbpm", ">=", 120), ("avgtemp", ">=", 38), ("avgpressao", ">=", 13),
                               ("avgrespiracao", ">=", 20), ("avgglicemia", ">=", 100),
                               ("avgsaturacao_oxigenio", "<=", 94)]),
    ) for col, op, t in rules)

PATIENT_LATEST_STATUS_SQL = f"""
WITH {_MESSAGE_AVERAGES},
ranked AS (SELECT *, row_number() OVER (PARTITION BY nome ORDER BY eventTime DESC) AS rn FROM avgs)
SELECT nome, eventTime, avgbpm, avgtemp, avgrespiracao, avgglicemia, avgpressao,
       avgsaturacao_oxigenio, coalesce({_CURRENT}, false) AS alert
FROM ranked WHERE rn = 1
"""

PATIENT_DAILY_BREACH_COUNTS_SQL = f"""
WITH {_MESSAGE_AVERAGES}
SELECT nome, CAST(eventTime AS DATE) AS day, count(*) AS windows,
       count(*) FILTER (WHERE {_CURRENT}) AS alert_windows,
       count(*) FILTER (WHERE avgbpm >= 130) AS bpm_windows,
       count(*) FILTER (WHERE avgtemp >= 39) AS temp_windows,
       count(*) FILTER (WHERE avgpressao >= 14) AS pressao_windows,
       count(*) FILTER (WHERE avgrespiracao >= 20) AS respiracao_windows,
       count(*) FILTER (WHERE avgglicemia >= 160) AS glicemia_windows,
       count(*) FILTER (WHERE avgsaturacao_oxigenio <= 93) AS saturacao_windows
FROM avgs GROUP BY 1, 2
"""
