"""Jobs over message topics: decoding, quarantine of bad messages, routing,
the indicator lake and the patient serving table.

Inputs are read from a topic dump with the Kafka source's columns
(``<root>/topic_records.parquet``); the topic filter is pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsegrid.functions.json import is_json_object, parse_object, string_of_variant, utf8_text
from pulsegrid.functions.time import lake_time_columns, parse_wire_time, utc_date
from pulsegrid.operators import reports
from pulsegrid.operators.alerts import fan_out
from pulsegrid.operators.cleaning import first_copies, mended_readings
from pulsegrid.operators.heartbeat import decode_heartbeats
from pulsegrid.operators.messages import drop_null_keys, encode_json, parse_payload, unwrap_envelope
from pulsegrid.schemas import INDICATOR_LAKE_FIELDS, READING_COLUMNS, READING_FIELDS, schema_of, struct
from pulsegrid.session import job_dir
from pulsegrid.sinks.lake import append_table, land_stream, read_batches, read_lake
from pulsegrid.sinks.serving import retention_start
from pulsegrid.sinks.topics import publish_new
from pulsegrid.sources.tables import read_table, table_path
from pulsegrid.sources.topics import read_topic, stream_topic
from pulsegrid.streaming.runner import cached_batches, run_stream
from pulsegrid.plans.reference_sql import (INTEGER_JSON, DUCK_TYPES, json_field_sql,
                                           messages_sql)

RECORDS_TABLE = "topic_records"


def topic_records(spark: SparkSession, root: str, topic: str) -> DataFrame:
    """Records of one topic from the ``topic_records`` dump under ``root``."""
    return read_topic(spark, table_path(root, RECORDS_TABLE), topic)


# Patient-data messages -------------------------------------------------------

def decode_readings(records: DataFrame) -> DataFrame:
    """Patient-data messages as typed 37-field readings with their position
    (``partition``, ``offset``) and key text."""
    keyed = records.select("partition", "offset", utf8_text(F.col("key")).alias("key"), "value")
    return parse_payload(keyed, READING_FIELDS, keep=["partition", "offset", "key"])


def decode_parse_readings(spark: SparkSession, root: str) -> DataFrame:
    """Typed readings of every patient-data message that has a name."""
    return drop_null_keys(decode_readings(topic_records(spark, root, "patient-data")), "nome")


def rejected_readings(records: DataFrame) -> DataFrame:
    """Messages that give no usable reading, with the first reason that applies:
    ``not_json``, ``no_name`` or ``no_event_time``."""
    text = utf8_text(F.col("value"))
    probe = struct([("nome", "string"), ("timestampstr", "string")])
    staged = records.select("partition", "offset", "key", "value", text.alias("text"))
    staged = staged.select("partition", "offset", "key", "value",
                           is_json_object(F.col("text")).alias("is_object"),
                           F.inline(F.array(F.struct(parse_object(F.col("text"), probe).alias("p")))))
    nome = string_of_variant(F.col("p.nome"))
    when = parse_wire_time(string_of_variant(F.col("p.timestampstr")))
    reason = (F.when(~F.col("is_object"), F.lit("not_json"))
              .when(nome.isNull(), F.lit("no_name"))
              .when(when.isNull(), F.lit("no_event_time")))
    return (staged.select("partition", "offset", reason.alias("reason"), "key", "value")
            .where(F.col("reason").isNotNull()))


def reading_parse_rejects(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Quarantine patient-data messages that yield no usable reading: the
    quarantine table keeps each message (key and value) with its reason; the
    result lists the message positions and reasons."""
    work = job_dir(spark, "reading_parse_rejects", run_id)
    path = f"{work}/quarantine"
    records = stream_topic(spark, root, "patient-data", glob=f"{RECORDS_TABLE}.parquet")
    land_stream(rejected_readings(records), path, f"{work}/checkpoint")
    return spark.read.parquet(path).select("partition", "offset", "reason")


CLEAN_READING_SCHEMA = schema_of([("partition", "int"), ("offset", "bigint"), *READING_FIELDS,
                                  ("mended", T.ArrayType(T.StringType()))])


def clean_readings_job(spark: SparkSession, root: str, run_id: str | None = None,
                       source_options: dict[str, str] | None = None) -> DataFrame:
    """The patient-data topic as one clean table: each reading once, with faulty fields
    mended from the rest of the message and the patient register.

    Unusable messages go to a quarantine table beside it, with the reason. Both tables are
    written once per micro-batch; a copy that comes later, or a restart, adds nothing.
    """
    work = job_dir(spark, "clean_readings_job", run_id)
    people = read_table(spark, root, "population", ["id", "first_name", "last_name"])
    records = stream_topic(spark, root, "patient-data", glob=f"{RECORDS_TABLE}.parquet", options=source_options)

    def land(readings: DataFrame, batch_id: int) -> None:
        usable = readings.where("reason IS NULL").select(*CLEAN_READING_SCHEMA.names)
        usable.write.mode("overwrite").parquet(f"{work}/readings/batch={batch_id}")
        rejected = readings.where("reason IS NOT NULL").select("partition", "offset", "reason", "key", "value")
        rejected.write.mode("overwrite").parquet(f"{work}/quarantine/batch={batch_id}")

    def mend(batch: DataFrame, batch_id: int) -> None:
        # Both tables come from the mended readings, so the messages need not be kept as well.
        cached_batches(land)(mended_readings(batch, people), batch_id)

    run_stream(first_copies(records), f"{work}/checkpoint", mend)
    return read_batches(spark, f"{work}/readings", CLEAN_READING_SCHEMA)


# Heartbeats ------------------------------------------------------------------

def heartbeat_decode(spark: SparkSession, root: str) -> DataFrame:
    """Typed heartbeats of the inference topic, sent typed or as one-element lists."""
    return decode_heartbeats(topic_records(spark, root, "INFERENCE"), keep=["partition", "offset"])


def heartbeat_fan_out(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Every inference message routed to both the notification and e-mail topics."""
    records = topic_records(spark, root, "INFERENCE")
    routed = fan_out(records.select("partition", "offset", "key",
                                    utf8_text(F.col("value")).alias("value")),
                     [("NOTIFICATION", None), ("EMAIL", None)])
    publish_new(routed.select("key", "value", "topic"), f"{job_dir(spark, 'heartbeat_fan_out', run_id)}/topics")
    return routed.select("partition", "offset", "topic", "value")


# Trip envelopes --------------------------------------------------------------

TRIP_FIELDS = [("id", "bigint"), ("ori_city", "string"), ("dest_city", "string")]


def envelope_sink_job(spark: SparkSession, root: str, run_id: str | None = None,
                      jdbc_url: str | None = None, table: str = "trips") -> DataFrame:
    """Trip payloads unwrapped from schema-plus-payload messages and appended to
    a relational table (JDBC when ``jdbc_url`` is given, else a Parquet table).

    Delivery is at least once; ``partition`` and ``offset`` identify a row.
    """
    trips = unwrap_envelope(topic_records(spark, root, "trips"), TRIP_FIELDS,
                            keep=["partition", "offset"])
    if jdbc_url:
        from pulsegrid.sinks.jdbc import jdbc_append
        jdbc_append(trips, jdbc_url, table)
        return trips
    path = f"{job_dir(spark, 'envelope_sink_job', run_id)}/{table}"
    append_table(trips, path)
    return spark.read.parquet(path)


# Indicator lake --------------------------------------------------------------

INDICATOR_LAKE_COLUMNS = (["event_key", "event_topic", "event_timestamp"]
                          + [n for n, _ in INDICATOR_LAKE_FIELDS]
                          + ["change_timestamp", "change_timestamp_date", "change_timestamp_str"])
INDICATOR_LAKE_SCHEMA = schema_of(
    [("event_key", "string"), ("event_topic", "string"), ("event_timestamp", "timestamp")]
    + INDICATOR_LAKE_FIELDS
    + [("change_timestamp", "timestamp"), ("change_timestamp_date", "date"),
       ("change_timestamp_str", "string")])


def flatten_readings(records: DataFrame) -> DataFrame:
    """Indicator messages as 29 flat lake columns: message metadata, reading
    fields (``$schema`` as ``schema``), and the event time three ways."""
    wire = [("$schema" if n == "schema" else n, t) for n, t in INDICATOR_LAKE_FIELDS]
    meta = records.select(utf8_text(F.col("key")).alias("event_key"), F.col("topic").alias("event_topic"),
                          F.col("timestamp").alias("event_timestamp"), "value")
    parsed = parse_payload(meta, wire + [("timestampstr", "string")],
                           keep=["event_key", "event_topic", "event_timestamp"])
    return parsed.select(
        "event_key", "event_topic", "event_timestamp", F.col("$schema").alias("schema"),
        *[n for n, _ in INDICATOR_LAKE_FIELDS if n != "schema"],
        *lake_time_columns(parse_wire_time(F.col("timestampstr"))),
        F.col("timestampstr").alias("change_timestamp_str"))


def indicator_lake_job(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Indicator messages landed as a Parquet lake partitioned by date and name.

    The file sink records each committed micro-batch in its log, so a batch
    replayed after a failure adds no rows. Returns the lake as read back.
    """
    work = job_dir(spark, "indicator_lake_job", run_id)
    stream = stream_topic(spark, root, "national-health-indicators", glob=f"{RECORDS_TABLE}.parquet")
    folders = ["change_timestamp_date", "nome"]
    land_stream(flatten_readings(stream), f"{work}/lake", f"{work}/checkpoint",
                folders, clustered=True)
    return read_lake(spark, f"{work}/lake", INDICATOR_LAKE_SCHEMA, folders).select(*INDICATOR_LAKE_COLUMNS)


def patient_summary_job(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Per patient id and name over indicator messages: counts, means, maxima
    and minima of vitals, published as JSON keyed by id to ``aggregated_data``."""
    summary = reports.patient_summary(flatten_readings(
        topic_records(spark, root, "national-health-indicators")))
    publish_new(encode_json(summary, F.col("id"), ["*"]),
                f"{job_dir(spark, 'patient_summary_job', run_id)}/topics", "aggregated_data")
    return summary


# Patient serving table -------------------------------------------------------

SERVING_AS_OF = "2022-03-31 00:00:00"
SERVING_COLUMNS = [n for n, _ in READING_FIELDS] + ["event_date"]


def serving_patient_rows(records: DataFrame, as_of: str = SERVING_AS_OF, days: int = 5) -> DataFrame:
    """Decoded patient messages with an event time inside the retention period."""
    readings = parse_payload(records, READING_FIELDS)
    kept = readings.where(F.col("timestampstr") >= retention_start(as_of, days))
    return kept.withColumn("event_date", utc_date(F.col("timestampstr")))


def serving_patients_job(spark: SparkSession, root: str, as_of: str = SERVING_AS_OF,
                         days: int = 5, run_id: str | None = None) -> DataFrame:
    """Patient-data messages from the first offset into a date-partitioned
    serving table keeping ``days`` days before ``as_of``.

    Rows older than the retention period are never written, and readers prune
    to the retained dates, so reads keep working as dates expire.
    """
    work = job_dir(spark, "serving_patients_job", run_id)
    stream = stream_topic(spark, root, "patient-data", glob=f"{RECORDS_TABLE}.parquet")
    land_stream(serving_patient_rows(stream, as_of, days), f"{work}/table", f"{work}/checkpoint",
                ["event_date"], clustered=True)
    table = read_lake(spark, f"{work}/table", schema_of(READING_FIELDS + [("event_date", "date")]))
    return table.where(F.col("timestampstr") >= retention_start(as_of, days)).select(*SERVING_COLUMNS)


def serving_slice_count(spark: SparkSession, root: str, as_of: str = SERVING_AS_OF) -> DataFrame:
    """Dashboard slice of the patient serving table: rows per day and name."""
    rows = serving_patient_rows(topic_records(spark, root, "patient-data"), as_of)
    return reports.slice_count(rows, ["event_date", "nome"])


# Reference SQL (DuckDB dialect) over a view ``topic_records``, stating what the
# jobs above return. Timestamps come out as UTC wall-clock TIMESTAMP values.
DECODE_PARSE_READINGS_SQL = f"""
WITH m AS ({messages_sql('patient-data')}),
r AS (SELECT partition, "offset", TRY(decode(key)) AS key,
        {', '.join(f'{json_field_sql(n, t)} AS {n}' for n, t in READING_FIELDS)}
      FROM m)
SELECT * FROM r WHERE nome IS NOT NULL
"""

READING_PARSE_REJECTS_SQL = f"""
WITH m AS ({messages_sql('patient-data')})
SELECT partition, "offset", reason FROM (
  SELECT partition, "offset",
         CASE WHEN v IS NULL THEN 'not_json'
              WHEN {json_field_sql('nome', 'string')} IS NULL THEN 'no_name'
              WHEN {json_field_sql('timestampstr', 'timestamp')} IS NULL THEN 'no_event_time' END
           AS reason
  FROM m) WHERE reason IS NOT NULL
"""


def _heartbeat_field(name: str, kind: str) -> str:
    path, first = f"'$.{name}'", f"'$.{name}[0]'"
    is_list = f"json_type(v, {path}) = 'ARRAY'"
    jtype = f"CASE WHEN {is_list} THEN json_type(v, {first}) ELSE json_type(v, {path}) END"
    text = f"CASE WHEN {is_list} THEN v ->> {first} ELSE v ->> {path} END"
    if kind == "string":
        return f"CASE WHEN {jtype} = 'VARCHAR' THEN {text} END"
    duck = DUCK_TYPES[kind]
    return (f"CASE WHEN {jtype} IN {INTEGER_JSON} THEN TRY_CAST({text} AS {duck}) "
            f"WHEN {jtype} = 'VARCHAR' AND regexp_full_match({text}, '\\s*[+-]?[0-9]+\\s*') "
            f"THEN TRY_CAST(trim({text}) AS {duck}) END")


HEARTBEAT_DECODE_SQL = f"""
WITH m AS ({messages_sql('INFERENCE')})
SELECT partition, "offset", {_heartbeat_field('id', 'bigint')} AS id,
       {_heartbeat_field('name', 'string')} AS name, {_heartbeat_field('bpm', 'int')} AS bpm
FROM m
"""

HEARTBEAT_FAN_OUT_SQL = """
SELECT partition, "offset", t.topic, TRY(decode(value)) AS value
FROM topic_records, (VALUES ('NOTIFICATION'), ('EMAIL')) AS t(topic)
WHERE topic_records.topic = 'INFERENCE'
"""

ENVELOPE_SINK_SQL = f"""
WITH m AS ({messages_sql('trips')})
SELECT partition, "offset",
       CASE WHEN json_type(v, '$.payload.id') = 'VARCHAR'
                 AND regexp_full_match(trim(v ->> '$.payload.id'), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(v ->> '$.payload.id') AS BIGINT) END AS id,
       CASE WHEN json_type(v, '$.payload.ori_city') = 'VARCHAR' THEN v ->> '$.payload.ori_city' END
         AS ori_city,
       CASE WHEN json_type(v, '$.payload.dest_city') = 'VARCHAR' THEN v ->> '$.payload.dest_city' END
         AS dest_city
FROM m
"""

_INDICATOR_ROWS = f"""
m AS ({messages_sql('national-health-indicators')}),
lake AS (
  SELECT TRY(decode(key)) AS event_key, topic AS event_topic,
         timezone('UTC', "timestamp") AS event_timestamp,
         {json_field_sql('$schema', 'string')} AS schema,
         {', '.join(f'{json_field_sql(n, t)} AS {n}' for n, t in INDICATOR_LAKE_FIELDS if n != 'schema')},
         {json_field_sql('timestampstr', 'timestamp')} AS change_timestamp,
         CAST({json_field_sql('timestampstr', 'timestamp')} AS DATE) AS change_timestamp_date,
         {json_field_sql('timestampstr', 'string')} AS change_timestamp_str
  FROM m)"""

INDICATOR_LAKE_SQL = f"WITH {_INDICATOR_ROWS}\nSELECT * FROM lake\n"

PATIENT_SUMMARY_JOB_SQL = f"""
WITH {_INDICATOR_ROWS}
SELECT id, nome, count(*) AS registros, avg(bpm) AS avg_bpm, avg(pressao) AS avg_pressao,
       avg(temperatura) AS avg_temperatura, avg(respiracao) AS avg_respiracao,
       count(passos) AS count_passos, max(bpm) AS max_bpm, max(temperatura) AS max_temperatura,
       max(respiracao) AS max_respiracao, min(bpm) AS min_bpm, min(pressao) AS min_pressao
FROM lake WHERE id IS NOT NULL GROUP BY id, nome
"""

_SERVING_ROWS = f"""
m AS ({messages_sql('patient-data')}),
r AS (SELECT {', '.join(f'{json_field_sql(n, t)} AS {n}' for n, t in READING_FIELDS)} FROM m),
s AS (SELECT *, CAST(timestampstr AS DATE) AS event_date FROM r
      WHERE timestampstr >= TIMESTAMP '{SERVING_AS_OF}' - INTERVAL 5 DAY)"""

SERVING_PATIENTS_SQL = f"WITH {_SERVING_ROWS}\nSELECT * FROM s\n"

SERVING_SLICE_COUNT_SQL = f"""
WITH {_SERVING_ROWS}
SELECT event_date, nome, count(*) AS count FROM s GROUP BY 1, 2
"""
