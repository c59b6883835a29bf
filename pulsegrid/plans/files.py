"""Ingest jobs for landed files: indicator CSV lines, JSON reading files and
device form posts, each published to its topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.operators.heartbeat import decode_form
from pulsegrid.operators.indicators import bind_by_position, field_count
from pulsegrid.operators.messages import encode_json, encode_record
from pulsegrid.schemas import INDICATOR_V25_FIELDS, READING_FIELDS, READING_SCHEMA
from pulsegrid.session import job_dir
from pulsegrid.sinks.lake import land_stream
from pulsegrid.sinks.topics import publish, publish_new, read_published, topic_sink
from pulsegrid.sources.tables import read_table, stream_table
from pulsegrid.streaming.runner import run_stream

INDICATOR_COLUMNS = [n for n, _ in INDICATOR_V25_FIELDS]


def indicator_records(lines: DataFrame, version: str = "v25") -> DataFrame:
    """Indicator lines bound by position to the named schema version."""
    return bind_by_position(lines, "line", version, keep=["file", "line_no"])


def csv_file_ingest_job(spark: SparkSession, root: str, run_id: str | None = None,
                        version: str = "v25") -> DataFrame:
    """Read headerless indicator CSV lines by position and publish each as a
    typed reading message keyed by id to ``national-health-indicators``.

    The lines are read as a file stream whose checkpoint lives in the job
    folder, outside the input folder. Returns the typed records.
    """
    work = job_dir(spark, "csv_file_ingest_job", run_id)
    stream = stream_table(spark, root, "indicator_lines")

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        publish(encode_record(batch.select(*INDICATOR_COLUMNS), "id"), f"{work}/topics",
                "national-health-indicators", batch_id)

    run_stream(indicator_records(stream, version), f"{work}/checkpoint", publish_batch, mode="append")
    return indicator_records(read_table(spark, root, "indicator_lines", parse_heavy=True), version)


def indicator_line_rejects(spark: SparkSession, root: str, run_id: str | None = None,
                           expected: int = 25) -> DataFrame:
    """Quarantine indicator lines that do not have exactly ``expected`` fields.
    The quarantine table keeps each line with its field count; the result lists
    the line positions and counts."""
    lines = stream_table(spark, root, "indicator_lines")
    rejects = (lines.select("file", "line_no", field_count(F.col("line")).alias("n_fields"), "line")
               .where(F.col("n_fields") != expected))
    work = job_dir(spark, "indicator_line_rejects", run_id)
    path = f"{work}/quarantine"
    land_stream(rejects, path, f"{work}/checkpoint")
    return spark.read.parquet(path).select("file", "line_no", "n_fields")


def json_file_ingest_job(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Pick up landed reading files with the fixed 37-field schema and publish
    each reading to ``patient-data`` keyed by its id.

    The file stream logs which files it has read in its checkpoint, outside the
    input folder, and the topic sink replaces a replayed batch, so a restart
    publishes no file twice. Returns the published messages.
    """
    work = job_dir(spark, "json_file_ingest_job", run_id)
    target = f"{work}/topics"
    stream = stream_table(spark, root, "readings", READING_SCHEMA)
    topic_sink(encode_record(stream.select(*[n for n, _ in READING_FIELDS]), "id"), target, "patient-data",
               f"{work}/checkpoint")
    msgs = read_published(spark, target, "patient-data")
    return msgs.select(F.col("key").cast("string").alias("key"),
                       F.col("value").cast("string").alias("value"), "topic")


def heartbeat_form_job(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Decode URL-encoded heartbeat form posts into typed ``id, name, bpm``
    records and publish them as typed JSON to ``INFERENCE``."""
    posts = read_table(spark, root, "form_posts", ["post_id", "body"], parse_heavy=True)
    beats = decode_form(posts, "body", keep=["post_id"])
    publish_new(encode_json(beats, None, ["id", "name", "bpm"]),
                f"{job_dir(spark, 'heartbeat_form_job', run_id)}/topics", "INFERENCE")
    return beats


# Reference SQL (DuckDB dialect) over a view ``indicator_lines``.
INDICATOR_LINE_REJECTS_SQL = """
SELECT file, line_no, CAST(len(string_split(line, ',')) AS INTEGER) AS n_fields
FROM indicator_lines WHERE len(string_split(line, ',')) <> 25
"""
