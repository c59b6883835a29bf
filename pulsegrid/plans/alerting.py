"""Readings to alerts: the patient-data stream averaged per name and 5-minute
window, checked against the alert rules and routed to the alert topics.

The batch function and the streaming job share one plan (decode, window,
average, rule check) with a single shuffle, on (window, name).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.operators.alerts import (alert_filter, alert_messages, any_rule_fires,
                                        average_summary, email_route, fan_out)
from pulsegrid.operators.episodes import track_episodes
from pulsegrid.operators.messages import decode_averages, encode_averages, encode_record, parse_payload
from pulsegrid.operators.silence import standing_silences, track_silences
from pulsegrid.operators.vitals import (as_message_averages, global_window_avg, project_vitals,
                                        vitals_window_avg)
from pulsegrid.functions.time import utc_text
from pulsegrid.plans.reference_sql import json_field_sql, messages_sql
from pulsegrid.schemas import VITALS
from pulsegrid.session import job_dir
from pulsegrid.sinks.lake import read_batches
from pulsegrid.sinks.topics import publish, read_published, stream_published
from pulsegrid.sources.tables import table_path
from pulsegrid.sources.topics import read_topic, stream_topic
from pulsegrid.streaming.runner import cached_batches, rocksdb_state, run_stream

PATIENT_TOPIC = "patient-data"
INDICATOR_TOPIC = "national-health-indicators"
RECORDS_TABLE = "topic_records"

# Only the fields the averages need are parsed from each message.
VITAL_FIELDS = [("nome", "string")] + [(v, "double") for v in VITALS] + [("timestampstr", "timestamp")]

AVERAGE_COLUMNS = ["eventTime", "nome", "avgbpm", "avgtemp", "avgrespiracao", "avgglicemia",
                   "avgpressao", "avgsaturacao_oxigenio"]


def patient_averages(records: DataFrame, delay: str | None = "5 minutes") -> DataFrame:
    """Per-name 5-minute averages of patient-data messages, in message layout."""
    readings = parse_payload(records, VITAL_FIELDS)
    return as_message_averages(vitals_window_avg(project_vitals(readings), delay=delay))


def patient_records(spark: SparkSession, root: str) -> DataFrame:
    """Patient-data records of the ``topic_records`` dump under ``root``, as a batch."""
    return read_topic(spark, table_path(root, RECORDS_TABLE), PATIENT_TOPIC)


def patient_record_stream(spark: SparkSession, root: str, glob: str | None = None,
                          fail_on_data_loss: bool = True,
                          options: dict[str, str] | None = None,
                          transport: str = "files") -> DataFrame:
    """Patient-data records of the topic files under ``root`` (by default the
    ``topic_records`` dump), read once each as a stream. Over Kafka,
    ``fail_on_data_loss=False`` lets a consumer skip offsets that expired.
    ``options`` go to the source, e.g. ``maxFilesPerTrigger`` or
    ``maxOffsetsPerTrigger`` to bound the size of each micro-batch. With
    ``transport="kafka"``, ``root`` is the broker list."""
    return stream_topic(spark, root, PATIENT_TOPIC, transport=transport,
                        glob=glob or f"{RECORDS_TABLE}.parquet",
                        fail_on_data_loss=fail_on_data_loss, options=options)


def newest_versions(df: DataFrame, keys: list[str], version: str = "batch_id") -> DataFrame:
    """Keep the newest version of each key, as emitted by an update-mode stream."""
    others = [c for c in df.columns if c not in keys and c != version]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(version)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in others])


def of_newest_batch(df: DataFrame, versions: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of ``df`` from the newest ``batch_id`` that ``versions`` has for their
    keys: what an earlier version said is withdrawn, also when the newest says nothing."""
    newest = versions.groupBy(*keys).agg(F.max("batch_id").alias("newest")).select(
        *[F.col(k).alias(f"newest_{k}") for k in keys], "newest")
    same = F.col("batch_id") == F.col("newest")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"newest_{k}"))
    return df.join(newest, same, "left_semi")


def published_averages(spark: SparkSession, target: str, topic: str) -> DataFrame:
    """The newest version of each window average published to ``topic``."""
    msgs = decode_averages(read_published(spark, target, topic), keep=["batch_id"])
    return newest_versions(msgs, ["eventTime", "nome"]).select(*AVERAGE_COLUMNS)


def vitals_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Batch form: windows of patient-data messages where any current rule fires."""
    return alert_filter(patient_averages(patient_records(spark, root)), "current")


def run_alert_stream(spark: SparkSession, root: str, work: str, rules: str = "current",
                     transport: str = "files", target: str | None = None,
                     trigger: str | None = "availableNow", glob: str | None = None,
                     source_options: dict[str, str] | None = None,
                     source_transport: str = "files", lateness: str | None = None) -> str:
    """Stream patient-data into window averages; publish every average to
    ``avg-data`` and each alerting window, unchanged, to ``NOTIFICATION``.

    Update mode emits a window whenever its average changes, however late the reading
    that changes it, so the result does not depend on how the stream is cut into batches.
    Every window therefore stays in the state store. To bound it, set ``lateness``, e.g.
    "30 days": older readings are dropped then, and so is the state they would revise.
    Returns the topic target.
    """
    target = target or f"{work}/topics"

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        publish(encode_averages(batch), target, "avg-data", batch_id, transport)
        publish(encode_averages(alert_filter(batch, rules)), target, "NOTIFICATION", batch_id,
                transport)

    # The aggregating consumer tolerates expired offsets; scoring consumers do not.
    records = patient_record_stream(spark, root, glob, fail_on_data_loss=False, options=source_options,
                                    transport=source_transport)
    run_stream(patient_averages(records, lateness), f"{work}/checkpoint",
               cached_batches(publish_batch), mode="update", trigger=trigger)
    return target


def vitals_alert_job(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Patient-data messages to per-name 5-minute averages, keeping the windows
    where any current alert rule fires.

    Runs the stream over the backlog (resuming ``run_id`` if given), then
    returns the final alert state: the newest average of each window, where it
    fires a rule.
    """
    work = job_dir(spark, "vitals_alert_job", run_id)
    target = run_alert_stream(spark, root, work)
    return alert_filter(published_averages(spark, target, "avg-data"), "current")


def vitals_average_feed(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Every per-name 5-minute average published to ``avg-data``, keyed by
    window start text, as the messages read back."""
    work = job_dir(spark, "vitals_average_feed", run_id)
    target = f"{work}/topics"

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        publish(encode_averages(batch), target, "avg-data", batch_id)

    run_stream(patient_averages(patient_record_stream(spark, root), None), f"{work}/checkpoint",
               cached_batches(publish_batch), mode="update")
    msgs = read_published(spark, target, "avg-data")
    text = msgs.select(F.col("key").cast("string").alias("key"),
                       F.col("value").cast("string").alias("value"), "batch_id")
    fields = [("eventTime", "string"), ("nome", "string")] + [(c, "double") for c in AVERAGE_COLUMNS[2:]]
    decoded = parse_payload(text, fields, keep=["key", "batch_id"])
    return newest_versions(decoded, ["eventTime", "nome"]).select("key", *[n for n, _ in fields])


def alert_notification_job(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """One notification per fired rule of each window whose newest average alerts.

    The alert stream publishes alerting windows to ``NOTIFICATION``; a second
    stream, with its own checkpoint, consumes that topic and turns each window
    into one message per rule that fires (``rule`` names the average column).
    """
    work = job_dir(spark, "alert_notification_job", run_id)
    target = run_alert_stream(spark, root, work)
    alerts = decode_averages(stream_published(spark, target, "NOTIFICATION"), keep=["batch_id"])

    def messages_of(batch: DataFrame) -> DataFrame:
        return alert_messages(batch, "current", keep=["eventTime", "nome", "batch_id"])

    def deliver(batch: DataFrame, batch_id: int) -> None:
        messages_of(batch).write.mode("overwrite").parquet(f"{work}/notifications/batch={batch_id}")

    run_stream(alerts, f"{work}/checkpoint-notify", deliver, mode="append")
    delivered = read_batches(spark, f"{work}/notifications", messages_of(alerts).schema)
    averages = decode_averages(read_published(spark, target, "avg-data"), keep=["batch_id"])
    return of_newest_batch(delivered, averages, ["eventTime", "nome"]).select("eventTime", "nome", "rule", "value")


def email_forward_job(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Every window average forwarded to the topic ``EMAIL`` with a one-line summary.

    The e-mail router consumes ``avg-data`` with a checkpoint of its own, so it
    sees every average whatever other routers read. A message carries the batch of
    its average as ``version``; the result holds the newest one of each window.
    """
    work = job_dir(spark, "email_forward_job", run_id)
    target = run_alert_stream(spark, root, work)
    averages = decode_averages(stream_published(spark, target, "avg-data"), keep=["batch_id"])

    def forward(batch: DataFrame, batch_id: int) -> None:
        body = F.struct(utc_text(F.col("eventTime")).alias("eventTime"), "nome",
                        average_summary(batch).alias("summary"), F.col("batch_id").alias("version"))
        publish(email_route(batch).select(F.col("nome").alias("key"), F.to_json(body).alias("value"), "topic"),
                target, None, batch_id)

    run_stream(averages, f"{work}/checkpoint-email", forward, mode="append")
    fields = [("eventTime", "timestamp"), ("nome", "string"), ("summary", "string"), ("version", "bigint")]
    sent = parse_payload(read_published(spark, target, "EMAIL"), fields)
    return newest_versions(sent, ["eventTime", "nome"], "version").select(
        "eventTime", "nome", F.lit("EMAIL").alias("topic"), "summary")


def alert_episodes_job(spark: SparkSession, root: str, run_id: str | None = None,
                       source_options: dict[str, str] | None = None) -> DataFrame:
    """Each patient name's back-to-back alerting windows as one episode, so that staff get
    one alert per episode and not one every five minutes.

    The alert stream publishes window averages, and a second stream, with its own
    checkpoint and state, turns those into episodes. Late readings extend, join, split or
    withdraw episodes; every revision goes to the topic ``alert-episodes``. The result
    holds the newest revision of each episode that still stands.
    """
    work = job_dir(spark, "alert_episodes_job", run_id)
    target = run_alert_stream(spark, root, work, source_options=source_options)
    revised = track_episodes(decode_averages(stream_published(spark, target, "avg-data"), keep=["batch_id"]))

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        body = F.struct("nome", *[utc_text(F.col(c)).alias(c) for c in ("episode_start", "episode_end")],
                        "windows", F.array_join("rules", ",").alias("rules"))
        publish(batch.select(F.col("nome").alias("key"), F.to_json(body).alias("value")), target,
                "alert-episodes", batch_id)

    with rocksdb_state(spark):
        run_stream(revised, f"{work}/checkpoint-episodes", publish_batch, mode="update")
    fields = [("nome", "string"), ("episode_start", "timestamp"), ("episode_end", "timestamp"),
              ("windows", "bigint"), ("rules", "string")]
    sent = parse_payload(read_published(spark, target, "alert-episodes"), fields, keep=["batch_id"])
    return newest_versions(sent, ["nome", "episode_start"]).where("windows > 0").withColumn(
        "rules", F.split("rules", ","))


def device_silence_job(spark: SparkSession, root: str, run_id: str | None = None, limit: int = 600,
                       source_options: dict[str, str] | None = None) -> DataFrame:
    """Stretches of more than ``limit`` seconds without a reading from a patient's device.
    Alerts fire only on data that arrive, so a dead sensor looks like a healthy patient.

    A silence that still lasts has no ``silent_until``. Late readings split, end or withdraw
    silences; every revision goes to the topic ``device-silences``. A run that is resumed
    must keep its ``limit``.
    """
    work = job_dir(spark, "device_silence_job", run_id)
    target = f"{work}/topics"
    events = parse_payload(patient_record_stream(spark, root, options=source_options),
                           [("id", "bigint"), ("timestampstr", "timestamp")])
    revised = track_silences(events.withColumnRenamed("timestampstr", "eventTime"), limit)

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        publish(encode_record(batch), target, "device-silences", batch_id)

    with rocksdb_state(spark):
        run_stream(revised, f"{work}/checkpoint", publish_batch, mode="update")
    fields = [("id", "bigint"), ("silent_from", "timestamp"), ("silent_until", "timestamp"), ("stands", "boolean")]
    sent = parse_payload(read_published(spark, target, "device-silences"), fields, keep=["batch_id"])
    return standing_silences(newest_versions(sent, ["id", "silent_from"]), limit)


def global_vitals_alert_job(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Mean temperature and heart rate over all patients per 5-minute window of
    indicator messages; every window goes to ``EMAIL`` and, when heart rate is
    above 100 or temperature above 38 (the strict ``csv`` rules), also to
    ``NOTIFICATION``.

    The averages are published to ``avgdata`` and routed in the same micro-batch.
    """
    work = job_dir(spark, "global_vitals_alert_job", run_id)
    target = f"{work}/topics"
    stream = stream_topic(spark, root, INDICATOR_TOPIC, glob=f"{RECORDS_TABLE}.parquet")
    readings = parse_payload(stream, [("temperatura", "double"), ("bpm", "double"),
                                      ("timestampstr", "timestamp")])
    averages = global_window_avg(readings.select(F.col("timestampstr").alias("eventTime"),
                                                 "temperatura", "bpm"))
    averages = averages.select("eventTime", F.col("avgtemperature").alias("avgtemp"), "avgbpm")
    routes = [("EMAIL", None), ("NOTIFICATION", any_rule_fires("csv"))]
    message = [utc_text(F.col("eventTime")).alias("key"),
               F.to_json(F.struct(utc_text(F.col("eventTime")).alias("eventTime"), "avgtemp", "avgbpm"),
                         {"ignoreNullFields": "false"}).alias("value")]

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        publish(batch.select(*message), target, "avgdata", batch_id)
        publish(fan_out(batch, routes).select(*message, "topic"), target, None, batch_id)

    run_stream(averages, f"{work}/checkpoint", cached_batches(publish_batch), mode="update")
    fields = [("eventTime", "timestamp"), ("avgtemp", "double"), ("avgbpm", "double")]
    email, alerts = (parse_payload(read_published(spark, target, topic), fields, keep=["batch_id"])
                     .withColumn("topic", F.lit(topic)) for topic in ("EMAIL", "NOTIFICATION"))
    # Every window goes to EMAIL, so its newest batch there settles both topics.
    return (of_newest_batch(email.unionByName(alerts), email, ["eventTime"])
            .select("eventTime", "avgtemp", "avgbpm", "topic"))


# Reference SQL (DuckDB dialect) over a view ``topic_records``, stating what the
# jobs above return. Timestamps come out as UTC wall-clock TIMESTAMP values.
def _avg_sql(col: str) -> str:
    return f"avg(CASE WHEN isnan({col}) THEN NULL ELSE {col} END)"


_PATIENT_AVERAGES = f"""
m AS ({messages_sql('patient-data')}),
r AS (SELECT {', '.join(f'{json_field_sql(n, t)} AS {n}' for n, t in VITAL_FIELDS)} FROM m),
avgs AS (
  SELECT time_bucket(INTERVAL 5 MINUTE, timestampstr, TIMESTAMP '1970-01-01') AS eventTime, nome,
         {_avg_sql('bpm')} AS avgbpm, {_avg_sql('temperatura')} AS avgtemp,
         {_avg_sql('respiracao')} AS avgrespiracao, {_avg_sql('glicemia')} AS avgglicemia,
         {_avg_sql('pressao')} AS avgpressao, {_avg_sql('saturacao_oxigenio')} AS avgsaturacao_oxigenio
  FROM r WHERE timestampstr IS NOT NULL GROUP BY 1, 2)"""

_CURRENT_RULES = [("avgbpm", ">=", 130), ("avgtemp", ">=", 39), ("avgpressao", ">=", 14),
                  ("avgrespiracao", ">=", 20), ("avgglicemia", ">=", 160),
                  ("avgsaturacao_oxigenio", "<=", 93)]
_ANY_CURRENT = " OR ".join(f"{c} {op} {t}" for c, op, t in _CURRENT_RULES)

VITALS_ALERT_SQL = f"WITH {_PATIENT_AVERAGES}\nSELECT * FROM avgs WHERE {_ANY_CURRENT}\n"

VITALS_AVERAGE_FEED_SQL = f"""
WITH {_PATIENT_AVERAGES}
SELECT strftime(eventTime, '%Y-%m-%d %H:%M:%S') AS key, strftime(eventTime, '%Y-%m-%d %H:%M:%S') AS eventTime,
       nome, avgbpm, avgtemp, avgrespiracao, avgglicemia, avgpressao, avgsaturacao_oxigenio
FROM avgs
"""

ALERT_NOTIFICATION_SQL = f"WITH {_PATIENT_AVERAGES}\n" + "\nUNION ALL\n".join(
    f"SELECT eventTime, nome, '{c}' AS rule, {c} AS value FROM avgs WHERE {c} {op} {t}"
    for c, op, t in _CURRENT_RULES)

_FIRED = ", ".join(f"CASE WHEN {c} {op} {t} THEN '{c}' END" for c, op, t in _CURRENT_RULES)

ALERT_EPISODES_SQL = f"""
WITH {_PATIENT_AVERAGES},
fired AS (SELECT *, [{_FIRED}] AS rules FROM avgs WHERE {_ANY_CURRENT}),
runs AS (SELECT *, eventTime - INTERVAL 5 MINUTE * row_number() OVER (PARTITION BY nome ORDER BY eventTime) AS run
         FROM fired)
SELECT nome, min(eventTime) AS episode_start, max(eventTime) + INTERVAL 5 MINUTE AS episode_end,
       count(*) AS windows, list_sort(list_distinct(flatten(list(rules)))) AS rules
FROM runs GROUP BY nome, run
"""

DEVICE_SILENCE_SQL = f"""
WITH m AS ({messages_sql('patient-data')}),
r AS (SELECT DISTINCT {json_field_sql('id', 'bigint')} AS id, {json_field_sql('timestampstr', 'timestamp')} AS t FROM m),
gaps AS (
  SELECT id, t AS silent_from, lead(t) OVER (PARTITION BY id ORDER BY t) AS silent_until, max(t) OVER () AS clock
  FROM r WHERE id IS NOT NULL AND t IS NOT NULL)
SELECT id, silent_from, silent_until FROM gaps
WHERE coalesce(silent_until, clock) - silent_from > INTERVAL 10 MINUTE
"""

GLOBAL_VITALS_ALERT_SQL = f"""
WITH m AS ({messages_sql('national-health-indicators')}),
r AS (SELECT {json_field_sql('temperatura', 'double')} AS temperatura, {json_field_sql('bpm', 'double')} AS bpm,
             {json_field_sql('timestampstr', 'timestamp')} AS timestampstr FROM m),
avgs AS (
  SELECT time_bucket(INTERVAL 5 MINUTE, timestampstr, TIMESTAMP '1970-01-01') AS eventTime,
         {_avg_sql('temperatura')} AS avgtemp, {_avg_sql('bpm')} AS avgbpm
  FROM r WHERE timestampstr IS NOT NULL GROUP BY 1)
SELECT eventTime, avgtemp, avgbpm, 'EMAIL' AS topic FROM avgs
UNION ALL
SELECT eventTime, avgtemp, avgbpm, 'NOTIFICATION' FROM avgs WHERE avgbpm > 100 OR avgtemp > 38
"""
