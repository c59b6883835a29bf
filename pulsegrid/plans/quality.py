"""Data quality: how late messages arrive relative to their event time (to
choose watermark delays), how many are re-sent, which patients' devices report
pressure in mmHg-like rather than cmHg-like units, which indicator files were
delivered twice, how readings agree with the patient register, and which fields
and types messages hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.functions.health import clean
from pulsegrid.functions.json import parse_object, string_of_variant
from pulsegrid.functions.time import parse_wire_time
from pulsegrid.operators.shapes import message_shapes
from pulsegrid.schemas import struct
from pulsegrid.sources.tables import read_table, table_path
from pulsegrid.sources.topics import read_topic

# Watermark delays in use, in seconds, whose drop rates the report shows.
DELAYS = {"late_5min": 300, "late_10min": 600}


def message_lateness_report(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Per topic: messages, messages with an event time, and the distribution of
    lateness (append time minus event time, seconds): approximate median, 90th
    and 99th percentiles, the maximum, and the share of messages a 5- or
    10-minute watermark would treat as late."""
    records = read_topic(spark, table_path(root, "topic_records"))
    probe = parse_object(records["value"].cast("string"), struct([("timestampstr", "string")]))
    staged = records.select("topic", "timestamp", F.inline(F.array(F.struct(probe.alias("p")))))
    event = parse_wire_time(string_of_variant(F.col("p.timestampstr")))
    lateness = (F.unix_micros(F.col("timestamp")) - F.unix_micros(event)) / 1e6
    rows = staged.select("topic", lateness.alias("lateness"))
    late = F.col("lateness")
    return rows.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(late).alias("with_event_time"),
        F.percentile_approx(late, 0.5, accuracy).alias("p50_sec"),
        F.percentile_approx(late, 0.9, accuracy).alias("p90_sec"),
        F.percentile_approx(late, 0.99, accuracy).alias("p99_sec"),
        F.max(late).alias("max_sec"),
        *[F.try_divide(F.count(F.when(late > seconds, 1)), F.count(late)).alias(name)
          for name, seconds in DELAYS.items()])


def topic_schema_report(spark: SparkSession, root: str) -> DataFrame:
    """Which fields and types the messages of each topic really hold, at any depth, how many
    messages have them, and since when until when. A producer that drops a field or changes
    its type otherwise causes nulls that nobody notices."""
    return message_shapes(read_topic(spark, table_path(root, "topic_records")))


def resent_messages(spark: SparkSession, root: str) -> DataFrame:
    """Per topic: messages, distinct (key, value) contents, and copies re-sent
    under a new offset.

    Contents are compared by SHA-256 digests of key and value, so the shuffle
    carries 64 bytes per message rather than the payload; copies are also
    combined map-side, so a hot message costs one row per task.
    """
    records = read_topic(spark, table_path(root, "topic_records"))
    digests = records.select("topic", F.sha2(F.col("key"), 256).alias("k"),
                             F.sha2(F.col("value"), 256).alias("v"))
    per_content = digests.groupBy("topic", "k", "v").agg(F.count(F.lit(1)).alias("n"))
    return per_content.groupBy("topic").agg(
        F.sum("n").cast("long").alias("messages"),
        F.count(F.lit(1)).alias("distinct_messages"),
        (F.sum("n") - F.count(F.lit(1))).cast("long").alias("resent"))


# Reference SQL (DuckDB dialect) over a view ``topic_records``.
RESENT_MESSAGES_SQL = """
SELECT topic, CAST(sum(n) AS BIGINT) AS messages, count(*) AS distinct_messages,
       CAST(sum(n) - count(*) AS BIGINT) AS resent
FROM (SELECT topic, key, value, count(*) AS n FROM topic_records GROUP BY topic, key, value)
GROUP BY topic
"""


# Pressures above this are taken as mmHg-like: cmHg-like readings stay near
# 6-20, mmHg-like ones near 60-200.
MMHG_FLOOR = 40.0


def pressure_unit_report(spark: SparkSession, root: str) -> DataFrame:
    """Per patient id: readings, readings with a pressure, how many look like
    mmHg (above 40) and their share, the mean pressure, and the apparent unit.

    The pressure alert threshold is in cmHg-like units, so a device reporting
    mmHg-like values breaches it on every window; this report finds them.
    """
    pressure = clean(F.col("pressao"))
    rows = read_table(spark, root, "readings", ["id", "pressao"]).where(F.col("id").isNotNull())
    per_patient = rows.groupBy("id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(pressure).alias("pressure_readings"),
        F.count(F.when(pressure > MMHG_FLOOR, 1)).alias("mmhg_like"),
        F.avg(pressure).alias("avg_pressao"))
    share = F.try_divide(F.col("mmhg_like"), F.col("pressure_readings"))
    return per_patient.select(
        "id", "readings", "pressure_readings", "mmhg_like", share.alias("mmhg_share"), "avg_pressao",
        F.when(share >= 0.5, F.lit("mmHg")).when(share.isNotNull(), F.lit("cmHg")).alias("unit"))


# Reference SQL (DuckDB dialect) over a view ``readings``.
PRESSURE_UNIT_REPORT_SQL = """
WITH r AS (SELECT id, CASE WHEN isnan(pressao) THEN NULL ELSE pressao END AS p
           FROM readings WHERE id IS NOT NULL),
g AS (SELECT id, count(*) AS readings, count(p) AS pressure_readings,
             count(*) FILTER (WHERE p > 40) AS mmhg_like, avg(p) AS avg_pressao
      FROM r GROUP BY id)
SELECT id, readings, pressure_readings, mmhg_like,
       CASE WHEN pressure_readings > 0 THEN mmhg_like / pressure_readings END AS mmhg_share,
       avg_pressao,
       CASE WHEN pressure_readings = 0 THEN NULL
            WHEN mmhg_like / pressure_readings >= 0.5 THEN 'mmHg' ELSE 'cmHg' END AS unit
FROM g
"""


# Text that is one Unicode white-space character or more.
WHITE_SPACE = r"[\u0009-\u000D\u0020\u0085\u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]+"


def indicator_file_copies(spark: SparkSession, root: str) -> DataFrame:
    """Per indicator file: its lines, the number of files with the same content, and the
    smallest name among those, so that lines delivered again are not counted twice.

    A file's digest adds up SHA-256 parts of its numbered lines. It does not depend on
    their order, is combined before the shuffle, and no file is gathered anywhere.
    """
    lines = read_table(spark, root, "indicator_lines", ["file", "line_no", "line"])
    hashed = F.sha2(F.concat_ws(":", "line_no", "line"), 256)
    lines = lines.select("file", hashed.alias("digest"))
    parts = [F.sum(F.conv(F.substring("digest", at, 15), 16, 10).cast("decimal(20,0)")).alias(f"part{at}")
             for at in range(1, 61, 15)]
    files = lines.groupBy("file").agg(F.count(F.lit(1)).alias("lines"), *parts)
    content = [c for c in files.columns if c != "file"]
    known = files.groupBy(*content).agg(F.count(F.lit(1)).alias("copies"), F.min("file").alias("original"))
    return files.join(known, content).select("file", "lines", "copies", "original")


def tidy_name(name: Column) -> Column:
    """A name in lower case, with single blanks between its words and none around them."""
    return F.lower(F.trim(F.regexp_replace(name, WHITE_SPACE, " ")))


def patient_register_match(spark: SparkSession, root: str) -> DataFrame:
    """Per patient id of the readings or the register: whether it is registered, its
    readings, how many names they carry, and how many carry another than the registered
    one (null if that is unknown).

    Readings are counted per id and name before names are compared or joined.
    """
    named = read_table(spark, root, "readings", ["id", "nome"]).where("id IS NOT NULL")
    named = named.groupBy("id", "nome").agg(F.count(F.lit(1)).alias("n"))
    named = named.groupBy("id", tidy_name(F.col("nome")).alias("name")).agg(F.sum("n").alias("n"))
    people = read_table(spark, root, "population", ["id", "first_name", "last_name"]).select(
        F.col("id").alias("person"), tidy_name(F.concat("first_name", F.lit(" "), "last_name")).alias("known_as"))
    both = named.join(people, named["id"] == people["person"], "full")
    return both.groupBy(F.coalesce("id", "person").alias("id")).agg(
        F.max(F.col("person").isNotNull()).alias("registered"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("readings"), F.count("name").alias("names"),
        F.sum(F.when(F.col("known_as").isNotNull(), F.when(F.col("name") != F.col("known_as"), F.col("n"))
                     .otherwise(0))).alias("other_name_readings"))


# Reference SQL (DuckDB dialect) over views ``indicator_lines``, ``readings`` and ``population``.
INDICATOR_FILE_COPIES_SQL = """
WITH f AS (SELECT file, count(*) AS lines, list((line_no, line) ORDER BY line_no, line) AS content
           FROM indicator_lines GROUP BY file)
SELECT file, lines, count(*) OVER same AS copies, min(file) OVER same AS original
FROM f WINDOW same AS (PARTITION BY content)
"""

_TIDY_SQL = r"lower(trim(regexp_replace({}, '[\x09-\x0D\x20\x85\xA0\x{{1680}}\x{{2000}}-\x{{200A}}\x{{2028}}\x{{2029}}" \
            r"\x{{202F}}\x{{205F}}\x{{3000}}]+', ' ', 'g')))"

PATIENT_REGISTER_MATCH_SQL = f"""
WITH r AS (SELECT id, {_TIDY_SQL.format('nome')} AS name FROM readings WHERE id IS NOT NULL),
p AS (SELECT id, {_TIDY_SQL.format("first_name || ' ' || last_name")} AS known_as FROM population)
SELECT coalesce(r.id, p.id) AS id, bool_or(p.id IS NOT NULL) AS registered, count(r.id) AS readings,
       count(DISTINCT name) AS names,
       CASE WHEN any_value(known_as) IS NOT NULL THEN count(*) FILTER (name <> known_as) END AS other_name_readings
FROM r FULL JOIN p ON r.id = p.id GROUP BY 1
"""
