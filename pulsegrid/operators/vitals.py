"""Vital-sign projections and event-time window aggregates.

Windows are epoch-aligned ``[start, start + size)`` buckets. Every aggregate is
algebraic (sum, count, min, max), so Spark combines it map-side before the
shuffle: a patient with a third of all readings still sends one partial row per
window from each task, not its raw readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.functions.health import clean
from pulsegrid.schemas import VITALS

# Output name of each vital's window average, in report order.
AVERAGE_NAMES = {
    "temperatura": "avgtemperature",
    "bpm": "avgbpm",
    "pressao": "avgpressao",
    "respiracao": "avgrespiracao",
    "glicemia": "avgglicemia",
    "saturacao_oxigenio": "avgsaturacao_oxigenio",
}

# Column order of averages as messages carry them (temperature as ``avgtemp``).
MESSAGE_AVERAGES = ["avgbpm", "avgtemp", "avgrespiracao", "avgglicemia", "avgpressao",
                    "avgsaturacao_oxigenio"]


def mean(x: Column) -> Column:
    """Mean of non-null, non-NaN values; null when none remain."""
    return F.avg(clean(x))


def project_vitals(df: DataFrame, time_col: str = "timestampstr",
                   keys: tuple[str, ...] = ("nome",)) -> DataFrame:
    """Event time, the key columns (the name) and the six vitals, unchanged."""
    return df.select(F.col(time_col).cast("timestamp").alias("eventTime"), *keys, *VITALS)


def late_data_cutoff(df: DataFrame, time_col: str, delay: str | None) -> DataFrame:
    """Declare how late an event may arrive (a no-op on a batch DataFrame)."""
    return df.withWatermark(time_col, delay) if delay else df


def time_window(time_col: str, size: str, slide: str | None = None) -> Column:
    """The epoch-aligned window of each row; rows with a null time get none."""
    return F.window(time_col, size, slide) if slide else F.window(time_col, size)


def vitals_window_avg(df: DataFrame, keys: list[str] | None = None, size: str = "5 minutes",
                      delay: str | None = "5 minutes", time_col: str = "eventTime",
                      measures: list[str] | None = None) -> DataFrame:
    """Per key and window, the mean of each vital.

    Output: ``eventTime`` (window start), the keys, then ``avgtemperature``,
    ``avgbpm``, ``avgpressao``, ``avgrespiracao``, ``avgglicemia``,
    ``avgsaturacao_oxigenio`` (or the requested ``measures``).
    """
    keys = ["nome"] if keys is None else keys
    measures = measures or list(AVERAGE_NAMES)
    windowed = late_data_cutoff(df, time_col, delay)
    agg = windowed.groupBy(time_window(time_col, size).alias("w"), *keys).agg(
        *[mean(F.col(m)).alias(AVERAGE_NAMES.get(m, f"avg{m}")) for m in measures])
    return agg.select(F.col("w.start").alias("eventTime"), *keys,
                      *[AVERAGE_NAMES.get(m, f"avg{m}") for m in measures])


def as_message_averages(df: DataFrame) -> DataFrame:
    """Rename ``avgtemperature`` to ``avgtemp`` and order columns as messages do."""
    keys = [c for c in df.columns if c not in AVERAGE_NAMES.values() and c != "eventTime"]
    return df.select("eventTime", *keys, "avgbpm", F.col("avgtemperature").alias("avgtemp"),
                     "avgrespiracao", "avgglicemia", "avgpressao", "avgsaturacao_oxigenio")


def global_window_avg(df: DataFrame, size: str = "5 minutes", delay: str | None = "5 minutes",
                      time_col: str = "eventTime") -> DataFrame:
    """Mean temperature and heart rate over all patients per window.

    With no grouping key, each window is a single group; partial aggregation
    keeps the shuffle to one row per window per task.
    """
    return vitals_window_avg(df, keys=[], size=size, delay=delay, time_col=time_col,
                             measures=["temperatura", "bpm"])


def window_event_count(df: DataFrame, key: str | None = "nome", size: str = "10 minutes",
                       delay: str | None = "10 minutes", time_col: str = "eventTime") -> DataFrame:
    """Events per window and key: ``window_start, window_end, <key>, count``."""
    keys = [key] if key else []
    windowed = late_data_cutoff(df, time_col, delay)
    agg = windowed.groupBy(time_window(time_col, size).alias("w"), *keys).count()
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      *keys, "count")
