"""Mixing the sources of a corpus to target weights.

Each source is cut into blocks of documents. With weights in whole parts of a
period, block ``i`` of a source with ``w`` of ``q`` parts is released at slot
``floor(i * q / w)`` and due by slot ``ceil((i + 1) * q / w)``. Taking the
released block with the earliest deadline in every slot meets all deadlines, so
at any point each source is less than one block away from its share. The order
repeats after ``q`` slots: one period is worked out as a small table, and every
document finds its place from its number within its source.

Sources of equal size have equal weights. They share the slots of their size and
take turns in them, which keeps each within one block of its own share. The
period so has to tell sizes apart, not sources, of which there may be millions.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsegrid.llm.storage import stored
from pulsegrid.sources.tables import read_table

OTHER = "(other)"


def period_slots(parts: dict[str, int]) -> list[tuple[str, int, int]]:
    """(source, block, slot) for one period of ``sum(parts.values())`` slots:
    earliest deadline first among released blocks, ties by name."""
    total = sum(parts.values())
    waiting = [(0, name, 0) for name in parts]
    heapq.heapify(waiting)
    ready: list[tuple[int, str, int]] = []
    slots = []
    for slot in range(total):
        while waiting and waiting[0][0] <= slot:
            _, name, block = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(block + 1) * total // parts[name]), name, block))
        _, name, block = heapq.heappop(ready)
        slots.append((name, block, slot))
        if block + 1 < parts[name]:
            heapq.heappush(waiting, ((block + 1) * total // parts[name], name, block + 1))
    return slots


def balanced_parts(sizes: dict[int, int], exponent: float = 0.5, period: int = 1000) -> dict[str, int]:
    """Target weights that lift small sources: in proportion to a source's number of
    documents to the power ``exponent``.

    ``sizes`` gives the number of sources of each size. All sources of a size together
    get whole parts of a period of about ``period``, or of 50 parts a size if that is more.
    """
    weights = {size: n * size ** exponent for size, n in sizes.items()}
    scale = max(period, 50 * len(sizes)) / max(1, sum(weights.values()))
    return {str(size): max(1, round(weight * scale)) for size, weight in weights.items()}


def _offsets(rows: DataFrame, key: str) -> DataFrame:
    """For every ``key`` and ``part`` of ``rows`` their number ``n``, and how many rows
    of the key are in the parts before, ``start``."""
    before = Window.partitionBy(key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return rows.groupBy(key, "part").agg(F.count(F.lit(1)).alias("n")).select(
        key, "part", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))


def _balanced(counts: DataFrame, group_rows: int) -> tuple[DataFrame, dict[str, int]]:
    """Every ``share`` of ``counts`` (share, n) with its ``kind``, which is its size, the
    number of ``members`` of that kind and its ``turn_in_kind`` among them; and the parts
    of each kind."""
    sources = counts.groupBy("share").agg(F.sum("n").alias("size"))
    sizes = {r["size"]: r["count"] for r in sources.groupBy("size").count().collect()}  # at most sqrt(2 * documents)
    groups = max(1, sum(sizes.values()) // group_rows)
    sources = sources.withColumn("part", F.pmod(F.xxhash64("share"), F.lit(groups)))
    members = counts.sparkSession.createDataFrame(list(sizes.items()), "size long, members long")
    within = Window.partitionBy("size", "part").orderBy("share")
    return (sources.withColumn("row", F.row_number().over(within) - 1)
            .join(_offsets(sources, "size").drop("n"), ["size", "part"]).join(F.broadcast(members), "size")
            .select("share", F.col("size").cast("string").alias("kind"), "members",
                    (F.col("start") + F.col("row")).alias("turn_in_kind")), balanced_parts(sizes))


def _placed(docs: DataFrame, parts: dict[str, int] | None, block: int, group_rows: int) -> DataFrame:
    """Every row of ``docs`` as a struct ``doc``, with its ``number`` and ``position``."""
    if parts is None:  # a source of its own for null, which no name can equal
        share = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    else:
        parts = {OTHER: 1} | parts
        share = F.when(F.col("source").isin([name for name in parts if name != OTHER]), F.col("source")).otherwise(OTHER)
    rows = docs.select(F.struct(*docs.columns).alias("doc"), share.alias("share"))
    # Numbering a source that may hold a third of all rows: count small hash
    # groups, add up the groups before each one, number rows within their group.
    groups = max(1, docs.count() // group_rows)
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc.doc_id"), F.lit(groups)))
    starts = stored(_offsets(rows, "share"), "source-offsets")
    if parts is None:
        kinds, parts = _balanced(starts, group_rows)
        starts = starts.join(kinds, "share")
    else:
        starts = starts.select("*", F.col("share").alias("kind"), F.lit(1).alias("members"), F.lit(0).alias("turn_in_kind"))
    total = sum(parts.values())
    weights = docs.sparkSession.createDataFrame(list(parts.items()), "kind string, weight long")
    slots = docs.sparkSession.createDataFrame(period_slots(parts), "kind string, turn long, slot long")
    within = Window.partitionBy("share", "part").orderBy(F.xxhash64("doc.doc_id", F.lit(1)), "doc.doc_id")
    return (rows.withColumn("row", F.row_number().over(within) - 1)
            .join(starts.join(F.broadcast(weights), "kind").drop("n"), ["share", "part"])
            .withColumn("number", F.col("start") + F.col("row"))
            .withColumn("block", F.floor(F.col("number") / block) * F.col("members") + F.col("turn_in_kind"))
            .withColumn("turn", F.col("block") % F.col("weight"))
            .join(F.broadcast(slots), ["kind", "turn"])  # one row per part
            .select("doc", "number",
                    ((F.floor(F.col("block") / F.col("weight")) * total + F.col("slot")) * block
                     + F.col("number") % block).alias("position")))


def mixed_order(docs: DataFrame, parts: dict[str, int] | None = None, block: int = 8,
                group_rows: int = 10_000) -> DataFrame:
    """doc_id, source, the document's ``number`` within its source, and its
    ``position`` in the mixed order; every document is placed.

    ``parts`` gives each source its whole-numbered share; sources that it does
    not name, and null, follow the share of ``OTHER`` (1 part if not given). Without
    ``parts`` every source, and null, has a weight of its own by :func:`balanced_parts`.
    Positions have gaps where a source has run out: what a source holds beyond
    its share comes at the end. Within a source the order is pseudo-random by
    doc_id; rows that repeat a doc_id get places of their own.
    """
    return _placed(docs.select("doc_id", "source"), parts, block, group_rows).select(
        "doc.doc_id", "doc.source", "number", "position")


def mixed_documents(docs: DataFrame, parts: dict[str, int] | None = None, block: int = 8,
                    group_rows: int = 1000, place: str | None = None) -> DataFrame:
    """``docs`` in the mixed order, with their own columns: written out, the files
    follow one another in that order and each is sorted. No row is dropped. A column
    named ``place`` is added for the position, if a name is given.

    Whole rows are numbered, in groups of about ``group_rows``, so that texts need no
    join with their places."""
    placed = _placed(docs, parts, block, group_rows)
    return placed.orderBy("position").select("doc.*", *([F.col("position").alias(place)] if place else []))


def source_mix_job(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document in a training order that mixes the sources by
    the square root of their sizes."""
    return mixed_order(read_table(spark, root, "documents", ["doc_id", "source"]))
