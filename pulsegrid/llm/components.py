"""Connected components of a link table, without gathering any of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm.storage import stored


def _stars(links: DataFrame, larger_only: bool) -> DataFrame:
    """Point the neighbours of each node at its smallest one: all larger neighbours
    (with ``larger_only``), or all smaller ones and the node itself."""
    back = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    ends = links.unionByName(back) if larger_only else links
    least = ends.groupBy("a").agg(F.min("b").alias("m")).select(
        F.col("a").alias("node"), F.least("a", "m").alias("m"))
    met = ends.join(least, ends["a"] == least["node"])
    if larger_only:
        out = met.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = met.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b")).where("a > b")
    return out.distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node reachable from it, ``component``, for every
    linked node of ``links`` (a, b: any ordered type, no nulls). Repeated links and
    links of a node to itself change nothing.

    Alternates the large-star and small-star steps of Kiveris et al. (2014) until
    every component is a star; each step only needs minima and joins, so a node
    with very many links is combined before it is shuffled.
    """
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    state, seen = stored(pairs.where("a > b").distinct(), "links"), None
    while True:
        now = state.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen or not now[0]:
            return state.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                state.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        seen = now
        state = stored(_stars(_stars(state, True), False), "links")
