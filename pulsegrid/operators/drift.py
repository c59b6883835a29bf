"""How far two samples of the same fields differ in distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.functions.health import clean

RANGES = 100  # value ranges that are ranked apart


def distribution_distance(left: DataFrame, right: DataFrame, fields: list[str]) -> DataFrame:
    """One row per field: how many values ``left`` and ``right`` have, their means, and
    ``distance``, the largest difference between the shares of values at or below any
    number (the two-sample Kolmogorov-Smirnov statistic). Null and NaN are ignored.

    Equal values are counted before they are ranked, so ties are exact and a frequent
    value is one row. The ranking is cut into value ranges at approximate quantiles: each
    task ranks one range, and range totals give what lies below it.
    """
    def values(df: DataFrame, side: int) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(f).alias("field"), clean(F.col(f)).alias("value")) for f in fields])
        return df.select(F.inline(pairs), F.lit(1 - side).alias("a"), F.lit(side).alias("b")).where("value IS NOT NULL")

    both = values(left, 0).unionByName(values(right, 1))
    steps = [i / RANGES for i in range(1, RANGES)]
    cuts = both.groupBy("field").agg(F.percentile_approx("value", steps, 10 * RANGES).alias("cuts"))
    counts = both.groupBy("field", "value").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    ranged = (counts.join(F.broadcast(cuts), "field")  # a row per field
              .withColumn("range", F.size(F.filter("cuts", lambda c: c < F.col("value")))).drop("cuts"))
    inside = Window.partitionBy("field", "range").orderBy("value")
    ranked = ranged.select("*", F.sum("a").over(inside).alias("upto_a"), F.sum("b").over(inside).alias("upto_b"))
    edges = ranked.groupBy("field", "range").agg(
        F.sum("a").alias("a"), F.sum("b").alias("b"),
        F.sum(F.col("value") * F.col("a")).alias("sum_a"), F.sum(F.col("value") * F.col("b")).alias("sum_b"))
    below = Window.partitionBy("field").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("field")
    edges = edges.select(
        "field", "range", *[F.coalesce(F.sum(s).over(below), F.lit(0)).alias(f"below_{s}") for s in "ab"],
        *[F.sum(s).over(whole).alias(f"all_{s}") for s in "ab"],
        *[F.sum(f"sum_{s}").over(whole).alias(f"total_{s}") for s in "ab"])
    share_a, share_b = (F.try_divide(F.col(f"below_{s}") + F.col(f"upto_{s}"), F.col(f"all_{s}")) for s in "ab")
    found = ranked.join(F.broadcast(edges), ["field", "range"]).groupBy("field").agg(  # a row per field and range
        F.first("all_a").alias("n_left"), F.first("all_b").alias("n_right"),
        F.try_divide(F.first("total_a"), F.first("all_a")).alias("mean_left"),
        F.try_divide(F.first("total_b"), F.first("all_b")).alias("mean_right"),
        F.max(F.abs(share_a - share_b)).alias("distance"))
    names = left.sparkSession.createDataFrame([(f,) for f in fields], "field string")
    return names.join(found, "field", "left").fillna(0, ["n_left", "n_right"])
