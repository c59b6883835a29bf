"""Activity reports: counts, distinct counts, summaries, newest-window views,
ordered reports and dashboard slices.

The newest window is found with a scalar subquery (the maximum event time),
so finding it costs one aggregate over the time column and the rows of that
window are then selected with a plain range filter; no join is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.functions.health import clean
from pulsegrid.functions.time import utc_hour
from pulsegrid.operators.vitals import mean, window_event_count

_UNITS_US = {"second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000,
             "day": 86_400_000_000}


def duration_us(size: str) -> int:
    """'10 minutes' -> microseconds."""
    n, unit = size.split()
    return int(n) * _UNITS_US[unit.rstrip("s")]


def window_start_of(ts: Column, size: str) -> Column:
    """Start of the epoch-aligned window holding ``ts``."""
    us = duration_us(size)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / us) * us)


def latest_window(df: DataFrame, time_col: str = "eventTime", size: str = "10 minutes") -> DataFrame:
    """Rows in the newest window, with ``window_start`` and ``window_end``.

    The newest window is the one holding the greatest event time; every row at
    or after its start lies in it.
    """
    latest = df.agg(F.max(time_col).alias("m")).select(window_start_of(F.col("m"), size))
    start = latest.scalar()
    us = duration_us(size)
    return (df.where(F.col(time_col) >= start)
            .withColumn("window_start", start)
            .withColumn("window_end", F.timestamp_micros(F.unix_micros(start) + us)))


def latest_window_counts(df: DataFrame, key: str = "nome", time_col: str = "eventTime",
                         size: str = "10 minutes") -> DataFrame:
    """Events per key in the newest window."""
    rows = latest_window(df.select(time_col, key), time_col, size)
    return rows.groupBy("window_start", "window_end", key).count()


def top_keys_latest_window(df: DataFrame, key: str = "nome", k: int = 10,
                           time_col: str = "eventTime", size: str = "10 minutes") -> DataFrame:
    """The ``k`` keys with most events in the newest window; ties by key
    ascending, null last."""
    counts = latest_window_counts(df, key, time_col, size)
    return counts.orderBy(F.desc("count"), F.asc_nulls_last(key)).limit(k)


def names_latest_window(df: DataFrame, key: str = "nome", k: int = 10,
                        time_col: str = "eventTime", size: str = "10 minutes") -> DataFrame:
    """Up to ``k`` distinct keys seen in the newest window, by key descending
    (byte-wise), null last."""
    rows = latest_window(df.select(time_col, key), time_col, size)
    return (rows.select("window_start", "window_end", key).distinct()
            .orderBy(F.desc_nulls_last(key)).limit(k))


def window_distinct_keys(df: DataFrame, key: str = "nome", size: str = "10 minutes",
                         time_col: str = "eventTime") -> DataFrame:
    """Distinct non-null keys per window as ``qty_users``, newest window first."""
    w = F.window(time_col, size)
    agg = df.groupBy(w.alias("w")).agg(F.count_distinct(F.col(key)).alias("qty_users"))
    return (agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                       "qty_users").orderBy(F.desc("window_start")))


def window_totals(df: DataFrame, key: str = "nome", size: str = "10 minutes",
                  time_col: str = "eventTime") -> DataFrame:
    """Per window: events (``qty_lines``) and distinct non-null keys (``qty_users``)."""
    w = F.window(time_col, size)
    agg = df.groupBy(w.alias("w")).agg(F.count(F.lit(1)).alias("qty_lines"),
                                       F.count_distinct(F.col(key)).alias("qty_users"))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "qty_lines", "qty_users")


def window_distinct_approx(df: DataFrame, key: str = "nome", size: str = "10 minutes",
                           delay: str | None = "10 minutes", time_col: str = "eventTime",
                           rsd: float = 0.02) -> DataFrame:
    """Estimated distinct non-null keys per window (HyperLogLog++), usable on a
    stream where exact distinct counts are not."""
    src = df.withWatermark(time_col, delay) if delay else df
    agg = src.groupBy(F.window(time_col, size).alias("w")).agg(
        F.approx_count_distinct(F.col(key), rsd).alias("qty_users"))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "qty_users")


def patient_summary(df: DataFrame, keys: tuple[str, ...] = ("id", "nome")) -> DataFrame:
    """Per patient: row count, means, count of step readings, maxima and minima.

    NaN values are skipped like nulls. All aggregates are algebraic, so Spark
    combines them map-side and a patient with a third of the rows costs one
    partial row per task.
    """
    agg = df.where(F.col(keys[0]).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("registros"),
        mean(F.col("bpm")).alias("avg_bpm"),
        mean(F.col("pressao")).alias("avg_pressao"),
        mean(F.col("temperatura")).alias("avg_temperatura"),
        mean(F.col("respiracao")).alias("avg_respiracao"),
        F.count("passos").alias("count_passos"),
        F.max(clean(F.col("bpm"))).alias("max_bpm"),
        F.max(clean(F.col("temperatura"))).alias("max_temperatura"),
        F.max(clean(F.col("respiracao"))).alias("max_respiracao"),
        F.min(clean(F.col("bpm"))).alias("min_bpm"),
        F.min(clean(F.col("pressao"))).alias("min_pressao"),
    )
    return agg


def global_avg(df: DataFrame, col: str = "bpm", alias: str | None = None) -> DataFrame:
    """Mean of one column over the whole table (NaN and null skipped)."""
    return df.agg(mean(F.col(col)).alias(alias or f"avg_{col}"))


def row_count(df: DataFrame, alias: str = "qty") -> DataFrame:
    """Number of rows."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def hourly_avg(df: DataFrame, col: str = "pressao", time_col: str = "eventTime") -> DataFrame:
    """Mean of ``col`` by UTC hour of day."""
    return (df.where(F.col(time_col).isNotNull())
            .groupBy(utc_hour(F.col(time_col)).alias("hour"))
            .agg(mean(F.col(col)).alias(f"avg_{col}")))


def slice_count(df: DataFrame, dims: list[str | Column], where: Column | None = None) -> DataFrame:
    """Row count by any dimensions under any filter."""
    src = df.where(where) if where is not None else df
    return src.groupBy(*dims).count()


def ordered_report(df: DataFrame, by: list[Column]) -> DataFrame:
    """The rows sorted for reading (a range shuffle; sort at read time, not per
    micro-batch)."""
    return df.orderBy(*by)


def preview(df: DataFrame, n: int, order_by: list[Column]) -> DataFrame:
    """The first ``n`` rows in a stated order (a top-k, not a full sort)."""
    return df.orderBy(*order_by).limit(n)


__all__ = [
    "global_avg", "hourly_avg", "latest_window", "latest_window_counts", "names_latest_window",
    "ordered_report", "patient_summary", "preview", "row_count", "slice_count",
    "top_keys_latest_window", "window_distinct_approx", "window_distinct_keys",
    "window_event_count", "window_totals",
]
