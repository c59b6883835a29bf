"""Serving tables, table copies and dashboard slices over example datasets
(transcripts, flights) and the shared order tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.functions.time import (epoch_days_to_date, epoch_days_to_seconds, parse_wire_time,
                                      utc_date)
from pulsegrid.operators import reports
from pulsegrid.operators.messages import encode_json
from pulsegrid.session import job_dir
from pulsegrid.sinks.lake import land_stream, read_lake
from pulsegrid.sinks.serving import serving_rows
from pulsegrid.sinks.topics import publish_new, read_published
from pulsegrid.sources.tables import read_table, stream_table, table_path

SERVING_AS_OF = "2022-03-31 00:00:00"


def transcript_rows(transcripts: DataFrame) -> DataFrame:
    """Transcript rows with a time: epoch-millisecond ``timestamp`` read as
    ``event_time`` and its UTC date; ``score`` widened to double."""
    rows = serving_rows(transcripts, "timestamp", "epoch_millis")
    return rows.select("studentID", "firstName", "lastName", "gender", "subject",
                       F.col("score").cast("double").alias("score"), "timestamp",
                       "event_time", "event_date")


def serving_transcripts_job(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Transcript rows appended to a date-partitioned serving table."""
    work = job_dir(spark, "serving_transcripts_job", run_id)
    path = f"{work}/transcripts"
    rows = transcript_rows(stream_table(spark, root, "transcripts"))
    land_stream(rows, path, f"{work}/checkpoint", ["event_date"])
    return read_lake(spark, path, rows.schema).select(*rows.columns)


def retained_days_start(as_of: str, days: int) -> F.Column:
    """First retained epoch day: the UTC date of ``as_of`` minus ``days``."""
    return F.unix_date(utc_date(parse_wire_time(F.lit(as_of)))) - days


def flight_rows(flights: DataFrame, as_of: str = SERVING_AS_OF, days: int | None = 5) -> DataFrame:
    """Flights with computed ``SecondsSinceEpoch`` and ``event_date``; with
    ``days``, only days on or after the UTC date of ``as_of`` minus ``days``."""
    kept = flights if days is None else flights.where(
        F.col("DaysSinceEpoch") >= retained_days_start(as_of, days))
    return kept.select("flight_id", "DaysSinceEpoch", "Carrier", "Origin", "Dest", "FlightNum",
                       "ArrDelay", "Cancelled", "Distance", "RandomAirports",
                       epoch_days_to_seconds(F.col("DaysSinceEpoch")).alias("SecondsSinceEpoch"),
                       epoch_days_to_date(F.col("DaysSinceEpoch")).alias("event_date"))


def serving_flights_job(spark: SparkSession, root: str, as_of: str = SERVING_AS_OF, days: int = 5,
                        run_id: str | None = None) -> DataFrame:
    """Flights appended to a day-partitioned serving table keeping ``days`` days.

    Expired days are never written, and readers prune to the retained days.
    """
    work = job_dir(spark, "serving_flights_job", run_id)
    path = f"{work}/flights"
    rows = flight_rows(stream_table(spark, root, "flights"), as_of, days)
    land_stream(rows, path, f"{work}/checkpoint", ["event_date"])
    table = read_lake(spark, path, rows.schema)
    return (table.where(F.col("event_date") >= F.date_from_unix_date(retained_days_start(as_of, days)))
            .select(*rows.columns))


def avro_replay_job(spark: SparkSession, root: str, run_id: str | None = None,
                    path: str | None = None, fmt: str = "parquet",
                    topic: str = "kafka3-flights-realtime") -> DataFrame:
    """Publish the rows of a flight data file to a topic as JSON messages.

    ``fmt`` is the file's format ("avro" needs Spark's Avro package on the
    classpath); every column is written under its own name, lists in order.
    Returns the published messages.
    """
    flights = spark.read.format(fmt).load(path or table_path(root, "flights"))
    target = f"{job_dir(spark, 'avro_replay_job', run_id)}/topics"
    publish_new(encode_json(flights, None, ["*"]), target, topic)
    return read_published(spark, target, topic).select(
        "topic", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def table_sync(spark: SparkSession, source: str, target: str, fmt: str = "parquet",
               mode: str = "overwrite", target_fmt: str = "parquet") -> DataFrame:
    """Copy a source table to a destination (a scheduler runs it daily)."""
    spark.read.format(fmt).load(source).write.mode(mode).format(target_fmt).save(target)
    return spark.read.format(target_fmt).load(target)


def table_sync_job(spark: SparkSession, root: str, run_id: str | None = None,
                   table: str = "readings") -> DataFrame:
    """Copy the configured table (the readings table by default) to the
    job's destination, overwriting what a previous run copied there."""
    target = f"{job_dir(spark, 'table_sync_job', run_id)}/{table}"
    return table_sync(spark, table_path(root, table), target)


def orders_with_users(spark: SparkSession, root: str) -> DataFrame:
    """Every order joined to the user who placed it: user id, name, order id
    and total. Both sides grow with the data, so the join is left to the
    planner (sort-merge, or broadcast when adaptive execution measures a small
    side)."""
    orders = read_table(spark, root, "orders").select("o_orderkey", "o_custkey", "o_totalprice")
    users = read_table(spark, root, "customer").select("c_custkey", "c_name")
    joined = orders.join(users, orders["o_custkey"] == users["c_custkey"], "inner")
    return joined.select(F.col("c_custkey").alias("user_id"), F.col("c_name").alias("name"),
                         F.col("o_orderkey").alias("order_id"), F.col("o_totalprice").alias("total"))


def flight_slice_count(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard slice of flights: flights flown per day and carrier."""
    flights = flight_rows(read_table(spark, root, "flights"), days=None)
    return reports.slice_count(flights, ["event_date", "Carrier"], F.col("Cancelled") == 0)


def transcript_slice_count(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard slice of transcripts: rows per subject and gender as written."""
    return reports.slice_count(read_table(spark, root, "transcripts"), ["subject", "gender"])


# Reference SQL (DuckDB dialect) over views of the tables, stating what the
# jobs above return. Timestamps come out as UTC wall-clock TIMESTAMP values.
SERVING_TRANSCRIPTS_SQL = """
SELECT studentID, firstName, lastName, gender, subject, CAST(score AS DOUBLE) AS score, "timestamp",
       make_timestamp("timestamp" * 1000) AS event_time,
       CAST(make_timestamp("timestamp" * 1000) AS DATE) AS event_date
FROM transcripts WHERE "timestamp" IS NOT NULL
"""

SERVING_FLIGHTS_SQL = f"""
SELECT *, DaysSinceEpoch * 86400 AS SecondsSinceEpoch,
       CAST(DATE '1970-01-01' + CAST(DaysSinceEpoch AS INTEGER) AS DATE) AS event_date
FROM flights
WHERE DaysSinceEpoch >= (DATE '{SERVING_AS_OF[:10]}' - DATE '1970-01-01') - 5
"""

ORDERS_WITH_USERS_SQL = """
SELECT c_custkey AS user_id, c_name AS name, o_orderkey AS order_id, o_totalprice AS total
FROM orders JOIN customer ON o_custkey = c_custkey
"""

FLIGHT_SLICE_COUNT_SQL = """
SELECT CAST(DATE '1970-01-01' + CAST(DaysSinceEpoch AS INTEGER) AS DATE) AS event_date, Carrier,
       count(*) AS count
FROM flights WHERE Cancelled = 0 GROUP BY 1, 2
"""

TRANSCRIPT_SLICE_COUNT_SQL = """
SELECT subject, gender, count(*) AS count FROM transcripts GROUP BY 1, 2
"""
