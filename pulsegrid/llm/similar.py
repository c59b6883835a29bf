"""Fingerprints of whole documents and search among them, in DataFrame functions alone.

SimHash: every pair of neighbouring words votes with its hash, bit by bit, for or
against each bit of the fingerprint; longer words, which are rarer, weigh more.
Like documents get like fingerprints. For search the bits are cut into more blocks
than the radius, so two fingerprints within it agree on some of them: each choice of
blocks gets a table keyed by their bits, and only rows that meet are compared.
"""

from __future__ import annotations

from itertools import combinations, pairwise
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HALVES = 2  # 64-bit halves of a fingerprint
BITS = 64 * HALVES


def _votes(half: int, bit: int) -> Column:
    """Weights for one bit of the upper and one of the lower 32 bits, summed side by
    side in one long: a document may hold 2**31 letters."""
    return F.sum(F.shiftrightunsigned(F.col(f"hash{half}"), bit).bitwiseAND(0x0000000100000001) * F.col("weight"))


def with_fingerprints(docs: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """One row per row of ``docs`` with its ``keys``, which must tell rows apart, and
    ``fingerprint``: an array of two longs.

    Rows with equal keys are one document. A null or empty text has fingerprint 0;
    equal texts have equal ones. Words end at white space and are taken as they are.
    """
    words = F.split(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+")
    pairs = (docs.select(*keys, words.alias("words"))
             .select(*keys, F.explode(F.arrays_zip(F.col("words"), F.slice("words", 2, F.size("words")).alias("next"))))
             .select(*keys, F.col("col.words").alias("word"), F.coalesce("col.next", F.lit("")).alias("next"))
             .withColumn("weight", F.length("word") + F.length("next"))
             .withColumn("hash0", F.xxhash64("word", "next")).withColumn("hash1", F.xxhash64("next", "hash0")))
    sums = [_votes(h, b).alias(f"votes{h}_{b}") for h in range(HALVES) for b in range(32)]
    counted = pairs.groupBy(*keys).agg(F.sum("weight").alias("total"), *sums)

    def half(h: int) -> Column:
        result = F.lit(0).cast("long")
        for b in range(32):
            votes = F.col(f"votes{h}_{b}")
            for shift, part in ((b, votes.bitwiseAND(0xFFFFFFFF)), (b + 32, F.shiftrightunsigned(votes, 32))):
                bit = F.shiftleft(F.lit(1).cast("long"), shift)
                result = result.bitwiseOR(F.when(2 * part > F.col("total"), bit).otherwise(F.lit(0).cast("long")))
        return result

    return counted.select(*keys, F.array(*[half(h) for h in range(HALVES)]).alias("fingerprint"))


def bits_apart(a: Column, b: Column) -> Column:
    """The number of bits in which two fingerprints differ."""
    return sum((F.bit_count(a[h].bitwiseXOR(b[h])) for h in range(HALVES)), F.lit(0))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal bits, from 0 to 1."""
    return 1 - bits_apart(a, b) / BITS


def as_text(fingerprint: Column) -> Column:
    """32 hexadecimal digits."""
    return F.lower(F.concat(*[F.lpad(F.hex(fingerprint[h]), 16, "0") for h in range(HALVES)]))


def block_masks(radius: int, rows: int) -> list[int]:
    """The bits of each block table's key, as a number with those bits set.

    The bits are cut into blocks, and a table's key joins one or more of them. However the
    differing bits fall, fingerprints within the radius agree on the key of some table. Keys
    get longer, and tables more, with the number of ``rows``, so that by chance about a
    thousand fingerprints share a key at most, up to 2**48 rows at a radius of 7.
    """
    agree = 1
    while BITS * agree // (radius + agree) < log2(max(rows, 2)) - 10 and agree < 3:
        agree += 1
    edges = [BITS * i // (radius + agree) for i in range(radius + agree + 1)]
    blocks = [(1 << end) - (1 << start) for start, end in pairwise(edges)]
    return [sum(chosen) for chosen in combinations(blocks, agree)]


def _block_tables(fingerprints: DataFrame, masks: list[int]) -> DataFrame:
    """``fingerprints`` once for each table, with the table's number and key."""
    def kept(mask: int, half: int) -> Column:
        bits = (mask >> 64 * half) % 2**64
        return F.col("fingerprint")[half].bitwiseAND(F.lit(bits - 2**64 if bits >= 2**63 else bits).cast("long"))

    keys = [F.struct(F.lit(i).alias("block"), *[kept(mask, h).alias(f"bits{h}") for h in range(HALVES)])
            for i, mask in enumerate(masks)]
    return fingerprints.select("*", F.inline(F.array(*keys)))


def within_radius(queries: DataFrame, documents: DataFrame, radius: int = 7) -> DataFrame:
    """For every distinct ``fingerprint`` of ``queries``: ``n_near``, the number of rows
    of ``documents`` whose fingerprint differs in at most ``radius`` bits.

    Equal fingerprints are compared once, whatever their number. ``documents`` is read
    twice, first to count its rows.
    """
    masks = block_masks(radius, documents.count())
    asked = _block_tables(queries.select("fingerprint").distinct(), masks).withColumnRenamed("fingerprint", "query")
    found = _block_tables(documents.groupBy("fingerprint").count(), masks)
    met = (asked.join(found, ["block", *[f"bits{h}" for h in range(HALVES)]])
           .where(bits_apart(F.col("query"), F.col("fingerprint")) <= radius)
           .select("query", "fingerprint", "count").distinct())
    return met.groupBy(F.col("query").alias("fingerprint")).agg(F.sum("count").alias("n_near"))
