"""Looking back along one patient's readings without gathering them in one task.

One patient can send a large share of all readings. Rows are therefore spread by key and
stretch of time, and what came before a stretch travels as one summary row per stretch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.functions.health import finite
from pulsegrid.schemas import VITALS

STRETCH_SECONDS = 3600
MIN_VALUES = 30
DEVIATIONS = 3.0
# Two ways to add up the same values may differ in the last digits. A value that lies
# exactly on the limit must not depend on that.
ROUNDING = 1e-9


def latest_before(events: DataFrame, facts: DataFrame, stretch: int = STRETCH_SECONDS) -> DataFrame:
    """Every row of ``events`` (key, at, event) with ``fact``, the newest of ``facts`` (key,
    at, fact) of its key at or before its time; null when there is none.

    ``at`` is a timestamp, ``event`` and ``fact`` are structs, and facts have one row per
    key and time. No event is repeated, however many facts came before it. A null key is a
    key like any other.
    """
    def placed(df: DataFrame, event: Column, fact: Column) -> DataFrame:
        part = F.floor(F.unix_micros("at") / (stretch * 1_000_000)).alias("part")
        return df.select("key", part, "at", event.alias("event"), fact.alias("fact"))

    no_event, no_fact = F.lit(None).cast(events.schema["event"].dataType), F.lit(None).cast(facts.schema["fact"].dataType)
    rows = placed(events, F.col("event"), no_fact).unionByName(placed(facts, no_event, F.col("fact")))
    inside = F.last("fact", ignorenulls=True).over(Window.partitionBy("key", "part").orderBy("at"))
    found = rows.select("key", "part", "at", "event", inside.alias("inside")).where("event IS NOT NULL")
    parts = rows.groupBy("key", "part").agg(F.max_by("fact", F.when(F.col("fact").isNotNull(), F.col("at"))).alias("last"))
    earlier = F.last("last", ignorenulls=True).over(
        Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select(F.col("key").alias("own_key"), F.col("part").alias("own_part"), earlier.alias("earlier"))
    same = F.col("key").eqNullSafe(F.col("own_key")) & (F.col("part") == F.col("own_part"))
    return found.join(parts, same).select("key", "at", "event", F.coalesce("inside", "earlier").alias("fact"))


def window_moments(readings: DataFrame, size: str = "5 minutes") -> DataFrame:
    """Per id, window and vital sign with values: their number ``n``, mean ``value``,
    population variance, and least and greatest value. Combined before the shuffle."""
    measures = []
    for v in VITALS:
        x = finite(F.col(v))
        measures.append(F.struct(F.lit(v).alias("vital"), F.count(x).alias("n"), F.avg(x).alias("value"),
                                 F.var_pop(x).alias("variance"), F.min(x).alias("low"), F.max(x).alias("high")))
    windows = readings.groupBy("id", F.window("timestampstr", size).alias("w")).agg(F.array(*measures).alias("m"))
    return windows.select("id", F.col("w.start").alias("eventTime"), F.inline("m")).where("n > 0")


def departures(moments: DataFrame, min_values: int = MIN_VALUES, deviations: float = DEVIATIONS) -> DataFrame:
    """Windows of :func:`window_moments` whose mean lies more than so many standard
    deviations from the mean of all earlier values of the same id and vital sign, with the
    count, mean and population standard deviation of those.

    There must be ``min_values`` earlier values, not all equal. What is sorted per patient
    is one row per window, so its size follows the time covered, not the readings. Values
    are taken relative to the patient's usual one, which keeps small variances exact.
    """
    patient = Window.partitionBy("id", "vital")
    before = patient.orderBy("eventTime").rowsBetween(Window.unboundedPreceding, -1)
    usual = moments.withColumn("usual", F.avg("value").over(patient))
    off = F.col("value") - F.col("usual")
    sums = usual.select(
        "*", F.sum("n").over(before).alias("count"), F.sum(F.col("n") * off).over(before).alias("total"),
        F.sum(F.col("n") * (F.col("variance") + off * off)).over(before).alias("squares"),
        F.min("low").over(before).alias("least"), F.max("high").over(before).alias("most"))
    sums = sums.where((F.col("count") >= min_values) & (F.col("least") < F.col("most")))
    mean_off = F.col("total") / F.col("count")
    sd = F.sqrt(F.greatest(F.col("squares") / F.col("count") - mean_off * mean_off, F.lit(0.0)))
    found = sums.select("id", "eventTime", "vital", "value", F.col("count").alias("baseline_values"),
                        (F.col("usual") + mean_off).alias("baseline_mean"), sd.alias("baseline_sd"))
    apart = F.abs(F.col("value") - F.col("baseline_mean"))
    return found.where(apart > deviations * (1 + ROUNDING) * F.col("baseline_sd"))
