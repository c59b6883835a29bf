"""Date-partitioned serving tables with a retention period.

A serving table keeps ``days`` days before an ``as_of`` time. Rows older than
that are never written, and :func:`apply_retention` gives readers the retained
view, pruned to the retained date partitions. Expired partitions are left for
the storage lifecycle rules to remove: deleting folders under a streaming
sink would break its commit log, and this library removes only what it made in
the same run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsegrid.functions.time import parse_time_column, parse_wire_time, utc_date
from pulsegrid.sinks.lake import land_stream, read_lake


def retention_start(as_of: str, days: int) -> Column:
    """First retained instant: ``as_of`` ('yyyy-MM-dd HH:mm:ss' UTC) minus ``days``."""
    return F.timestamp_micros(F.unix_micros(parse_wire_time(F.lit(as_of))) - days * 86_400_000_000)


def serving_rows(df: DataFrame, time_col: str, fmt: str | None = None, as_of: str | None = None,
                 days: int | None = None) -> DataFrame:
    """Rows with ``event_time`` (read from ``time_col`` in ``fmt``) and
    ``event_date``, without rows that have no time or fall before retention."""
    event_time = F.col(time_col) if fmt is None else parse_time_column(F.col(time_col), fmt)
    rows = df.withColumn("event_time", event_time).where(F.col("event_time").isNotNull())
    if as_of is not None and days is not None:
        rows = rows.where(F.col("event_time") >= retention_start(as_of, days))
    return rows.withColumn("event_date", utc_date(F.col("event_time")))


def serving_ingest(stream: DataFrame, path: str, checkpoint: str, time_col: str,
                   fmt: str | None = None, as_of: str | None = None, days: int | None = None,
                   max_records_per_file: int = 50_000, trigger: str | None = "availableNow"):
    """Append a decoded stream to a date-partitioned serving table, flushing
    files of at most ``max_records_per_file`` rows."""
    return land_stream(serving_rows(stream, time_col, fmt, as_of, days), path, checkpoint,
                       ["event_date"], trigger, max_records_per_file)


def apply_retention(spark: SparkSession, path: str, schema: T.StructType, as_of: str,
                    days: int = 5, time_col: str = "event_time") -> DataFrame:
    """The retained rows of a serving table: date partitions before the
    retention start are pruned from the scan."""
    start = retention_start(as_of, days)
    table = read_lake(spark, path, schema)
    return table.where((F.col("event_date") >= utc_date(start)) & (F.col(time_col) >= start))
