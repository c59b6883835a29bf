"""Streaming views of the readings table: final and updating window averages,
update-mode alerts, approximate distinct counts, stream progress, and a
bounded poll of the notification topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsegrid.operators.alerts import alert_filter
from pulsegrid.operators.reports import window_distinct_approx
from pulsegrid.operators.vitals import as_message_averages, project_vitals, vitals_window_avg
from pulsegrid.plans.alerting import newest_versions, run_alert_stream
from pulsegrid.schemas import READING_SCHEMA
from pulsegrid.session import job_dir
from pulsegrid.sinks.lake import land_stream, read_batches, read_lake
from pulsegrid.sinks.topics import stream_published
from pulsegrid.sources.tables import stream_table
from pulsegrid.streaming.progress import stream_progress
from pulsegrid.streaming.runner import run_stream


def reading_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Landed reading files as a stream with the fixed 37-field schema."""
    return stream_table(spark, root, "readings", READING_SCHEMA, max_files)


def vitals_window_avg_final(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Final per-name 5-minute averages, emitted once per window in append mode
    after the window closes under a 5-minute lateness allowance.

    A window is final once the watermark (latest event time minus 5 minutes)
    passes its end; Spark then emits it and drops its state. Windows still
    open when the backlog ends are withheld.
    """
    work = job_dir(spark, "vitals_window_avg_final", run_id)
    avgs = as_message_averages(vitals_window_avg(project_vitals(reading_stream(spark, root)),
                                                 delay="5 minutes"))
    land_stream(avgs, f"{work}/final", f"{work}/checkpoint")
    return read_lake(spark, f"{work}/final", avgs.schema).select(*avgs.columns)


def vitals_alert_updates(spark: SparkSession, root: str, run_id: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """Alerts as update mode emits them: each time a window's average changes
    and fires a current rule, one row with the micro-batch that emitted it.
    Prompt, but an alert may rest on a partial average."""
    work = job_dir(spark, "vitals_alert_updates", run_id)
    avgs = as_message_averages(vitals_window_avg(project_vitals(reading_stream(spark, root, max_files)),
                                                 delay="5 minutes"))

    def emit(batch: DataFrame, batch_id: int) -> None:
        (alert_filter(batch, "current").withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(f"{work}/alerts/batch={batch_id}"))

    run_stream(avgs, f"{work}/checkpoint", emit, mode="update")
    return read_batches(spark, f"{work}/alerts", avgs.schema.add("batch_id", T.LongType()))


def window_distinct_patients_approx(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Streaming estimate of distinct names per 10-minute window (HyperLogLog++,
    2% relative standard deviation), where exact distinct counts are not
    supported on a stream. Update-mode versions are resolved to the newest."""
    work = job_dir(spark, "window_distinct_patients_approx", run_id)
    events = reading_stream(spark, root).select(F.col("timestampstr").alias("eventTime"), "nome")
    estimates = window_distinct_approx(events, "nome", "10 minutes", "10 minutes")

    def write_versions(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(f"{work}/estimates/batch={batch_id}"))

    run_stream(estimates, f"{work}/checkpoint", write_versions, mode="update")
    versions = read_batches(spark, f"{work}/estimates", estimates.schema.add("batch_id", T.LongType()))
    return newest_versions(versions, ["window_start", "window_end"])


def stream_progress_report(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Per micro-batch of the running vitals aggregation: batch time, watermark,
    total and updated state rows, and state memory in MB."""
    work = job_dir(spark, "stream_progress_report", run_id)
    avgs = vitals_window_avg(project_vitals(reading_stream(spark, root)), delay="5 minutes")
    query = run_stream(avgs, f"{work}/checkpoint", mode="update", fmt="noop")
    return stream_progress(spark, query)


def poll_topic(spark: SparkSession, target: str, topic: str, checkpoint: str, out: str) -> DataFrame:
    """A bounded read of a topic: everything after the position committed by
    the previous poll with the same checkpoint, then stop. Returns the message
    values read by this poll (none when nothing is pending)."""
    written: list[int] = []

    def keep(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
        written.append(batch_id)

    values = stream_published(spark, target, topic).select(F.col("value").cast("string").alias("value"))
    run_stream(values, checkpoint, keep, mode="append")
    if not written:
        return spark.createDataFrame([], "value string")
    return spark.read.parquet(*[f"{out}/batch={b}" for b in written]).select("value")


def notification_poll_job(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Pending alert notifications: the alert stream publishes to
    ``NOTIFICATION``, then one poll reads the backlog and commits its position."""
    work = job_dir(spark, "notification_poll_job", run_id)
    target = run_alert_stream(spark, root, work)
    return poll_topic(spark, target, "NOTIFICATION", f"{work}/checkpoint-poll", f"{work}/poll-0")


# Reference SQL (DuckDB dialect) over a view ``readings``: windows whose end is
# at or before the latest event time minus the 5-minute allowance.
VITALS_WINDOW_AVG_FINAL_SQL = """
WITH avgs AS (
  SELECT time_bucket(INTERVAL 5 MINUTE, timezone('UTC', timestampstr), TIMESTAMP '1970-01-01') AS eventTime,
         nome,
         avg(CASE WHEN isnan(bpm) THEN NULL ELSE bpm END) AS avgbpm,
         avg(CASE WHEN isnan(temperatura) THEN NULL ELSE temperatura END) AS avgtemp,
         avg(CASE WHEN isnan(respiracao) THEN NULL ELSE respiracao END) AS avgrespiracao,
         avg(CASE WHEN isnan(glicemia) THEN NULL ELSE glicemia END) AS avgglicemia,
         avg(CASE WHEN isnan(pressao) THEN NULL ELSE pressao END) AS avgpressao,
         avg(CASE WHEN isnan(saturacao_oxigenio) THEN NULL ELSE saturacao_oxigenio END)
           AS avgsaturacao_oxigenio
  FROM readings WHERE timestampstr IS NOT NULL GROUP BY 1, 2)
SELECT * FROM avgs
WHERE eventTime + INTERVAL 5 MINUTE
      <= (SELECT max(timezone('UTC', timestampstr)) FROM readings) - INTERVAL 5 MINUTE
"""
