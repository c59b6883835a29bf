"""Near-duplicate documents by SimHash, compared as bit planes.

A fingerprint takes the majority, bit by bit, of the hashes of a document's word
shingles. Two fingerprints within the radius agree on at least one of radius + 1
bands, so only fingerprints that share a band's bits are compared. The comparison
holds bit k of 64 fingerprints in one machine word, adds up differing bits in
carry-save counters, 64 distances at a time, and gives up on words whose
distances are all beyond the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm.components import components
from pulsegrid.llm.storage import stored
from pulsegrid.sources.tables import read_table

BITS = 64
SHINGLE_WORDS = 4
MAX_BITS_APART = 4
ONE = np.uint64(1)
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: bytes, shingle: int) -> int:
    """Majority bits of the XXH64 (seed 42) of all word shingles of a UTF-8 text."""
    words = text.lower().split()  # on bytes: A-Z alone, and white space from 0x09 to 0x0D and 0x20
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    shingles = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) > shingle else [words]
    hashes = np.array([digest(b" ".join(s), 42) for s in shingles], "<u8")
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 100_000):
        bits = np.unpackbits(hashes[at:at + 100_000].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and 64-bit ``fingerprint`` (as a signed long) of every row of ``docs``
    (doc_id, text). A text without words, or null, has fingerprint 0."""
    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text or b"", shingle) for text in batch.column(1).cast(pa.binary()).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(np.array(found, np.uint64).view(np.int64))],
                                  names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(marked, "doc_id long, fingerprint long")


def bands(radius: int, keys: int) -> list[list[int]]:
    """The bits of each table's key. The bits are cut into groups so that any two
    fingerprints within the radius agree on all groups of some table; more groups
    give longer keys and more tables. The number follows ``keys``, the number of
    fingerprints, so that a key is shared by about a thousand at most by chance."""
    agree = 1
    while BITS * agree // (radius + agree) < np.log2(max(keys, 2)) - 10 and agree < 4:
        agree += 1
    groups = np.array_split(np.arange(BITS), radius + agree)
    return [np.concatenate(chosen).tolist() for chosen in combinations(groups, agree)]


def hits(codes: np.ndarray, group: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions with codes at most ``radius`` bits apart in the same group
    (``group`` is sorted), in portions of bounded size."""
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    sizes = np.diff(np.r_[starts, len(codes)])
    words = -(-sizes // 64)  # 64 fingerprints of a group to a word
    first_word = np.cumsum(words) - words
    member = np.arange(len(codes)) - np.repeat(starts, sizes)
    slot = np.repeat(first_word, sizes) + member // 64
    lane = (member % 64).astype(np.uint64)
    word_starts = np.flatnonzero(np.r_[True, slot[1:] != slot[:-1]])
    present = np.bitwise_or.reduceat(ONE << lane, word_starts)
    planes = [np.bitwise_or.reduceat(((codes >> np.uint64(k)) & ONE) << lane, word_starts) for k in range(BITS)]
    # One row per fingerprint and word of its group, from its own word on.
    own = member // 64
    rows = np.repeat(words, sizes) - own
    portion = np.searchsorted(np.cumsum(rows), np.arange(0, rows.sum(), 50_000), side="left")
    for a, b in zip(portion, np.r_[portion[1:], len(codes)], strict=True):
        if a == b:
            continue
        one = np.repeat(np.arange(a, b), rows[a:b])
        word = slot[one] + np.arange(len(one)) - np.repeat(np.cumsum(rows[a:b]) - rows[a:b], rows[a:b])
        alive = present[word]
        counters = [np.zeros(len(one), np.uint64) for _ in range((radius + 1).bit_length())]
        over = np.zeros(len(one), np.uint64)
        for k in range(BITS):
            carry = planes[k][word] ^ (-((codes[one] >> np.uint64(k)) & ONE).astype(np.int64)).view(np.uint64)
            for c in counters:
                carry_out = c & carry
                c ^= carry
                carry = carry_out
            over |= carry
            if k % 8 == 7:  # leave words behind in which nothing can be near any more
                beyond = over.copy()
                equal = np.full(len(one), ALL)  # distances equal to the radius in the bits looked at so far
                for i in reversed(range(len(counters))):
                    if radius >> i & 1:
                        equal &= counters[i]
                    else:
                        beyond |= equal & counters[i]
                        equal &= ~counters[i]
                near = alive & ~beyond
                keep = np.flatnonzero(near)
                if len(keep) < 0.7 * len(one) or k == BITS - 1:
                    one, word, over, alive = one[keep], word[keep], over[keep], near[keep]
                    counters = [c[keep] for c in counters]
                if not len(one):
                    break
        if len(one):
            row, bit = np.nonzero(np.unpackbits(alive.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1,
                                                bitorder="little"))
            left = one[row]
            right = starts[np.searchsorted(starts, left, side="right") - 1] + 64 * (word[row] - slot[left] + own[left]) + bit
            yield left[right > left], right[right > left]


def join_roots(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets of ``a[i]`` and ``b[i]``; ``parent`` always names roots."""
    while True:
        low, high = np.minimum(parent[a], parent[b]), np.maximum(parent[a], parent[b])
        apart = low != high
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        parent[high[apart]] = low[apart]
        while not np.array_equal(up := parent[parent], parent):
            parent[:] = up


def _linked(codes: np.ndarray, group: np.ndarray, radius: int) -> pa.RecordBatch:
    """Links that connect all near fingerprints of each group: one for each but the first."""
    parent = np.arange(len(codes))
    for a, b in hits(codes, group, radius):
        join_roots(parent, a, b)
    child = np.flatnonzero(parent != np.arange(len(codes)))
    signed = codes.view(np.int64)
    return pa.record_batch([pa.array(signed[child]), pa.array(signed[parent[child]])], names=["a", "b"])


def near_links(codes: DataFrame, radius: int, slice_rows: int = 8192) -> DataFrame:
    """Links (a, b) between the distinct fingerprints ``code`` of ``codes`` that join
    all those within ``radius`` bits of one another, directly or through others.

    Fingerprints meet in one group per table and key. A group with more than
    ``slice_rows`` is cut into slices by hash, and every pair of slices becomes a
    group of its own, so no task holds more than two slices.
    """
    tables = bands(radius, codes.count())
    keys = [F.struct(F.lit(i).alias("band"), F.col("code").bitwiseAND(
        F.lit(int(np.array(sum(1 << k for k in bits), np.uint64).view(np.int64)))).alias("bits"))
        for i, bits in enumerate(tables)]
    keyed = codes.select("code", F.inline(F.array(*keys)))
    large = (keyed.groupBy("band", "bits").count().where(F.col("count") > slice_rows)
             .select("band", "bits", F.ceil(F.col("count") * 2 / slice_rows).cast("int").alias("slices")))
    own = F.pmod(F.xxhash64("code"), F.col("slices")).cast("int")
    tiles = F.transform(F.sequence(F.lit(0), F.col("slices") - 1),
                        lambda other: F.struct(F.least(own, other).alias("i"), F.greatest(own, other).alias("j")))
    met = (keyed.join(large, ["band", "bits"], "left").fillna(1, ["slices"])
           .select("code", "band", "bits", F.inline(tiles)))
    grouped = (met.select("code", F.xxhash64("band", "bits", "i", "j").alias("tile"))
               .repartition("tile").sortWithinPartitions("tile"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.empty(0, np.int64), np.empty(0, np.int64)]
        for batch in batches:
            kept = [np.concatenate([k, c.to_numpy()]) for k, c in zip(kept, batch.columns, strict=True)]
            whole = int(np.searchsorted(kept[1], kept[1][-1])) if len(kept[1]) else 0
            if whole > 100_000:  # the last tile may go on in the next batch
                yield _linked(kept[0][:whole].view(np.uint64), kept[1][:whole], radius)
                kept = [k[whole:] for k in kept]
        if len(kept[0]):
            yield _linked(kept[0].view(np.uint64), kept[1], radius)

    return grouped.mapInArrow(compare, "a long, b long").distinct()


def near_copies(docs: DataFrame, shingle: int = SHINGLE_WORDS, radius: int = MAX_BITS_APART) -> DataFrame:
    """doc_id, ``fingerprint`` as a signed long, and ``component_id`` for every row of
    ``docs`` (doc_id, text): the smallest doc_id that links reach, itself included.

    Documents are linked when their fingerprints differ in at most ``radius`` bits;
    all without words share fingerprint 0. Rows that repeat a doc_id are judged one
    by one. Null doc_ids never name a component, unless it has no other.
    """
    marked = stored(fingerprints(docs, shingle), "fingerprints")
    codes = stored(marked.groupBy(F.col("fingerprint").alias("code")).agg(F.min("doc_id").alias("least")), "codes")
    groups = components(near_links(codes.select("code"), radius))
    named = codes.join(groups, codes["code"] == groups["node"], "left").select(
        "code", "least", F.coalesce("component", "code").alias("component"))
    named = stored(named, "components")
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    names = stored(named.join(least, "component").select("code", "component_id"), "component-names")
    return marked.join(names, marked["fingerprint"] == names["code"]).select(
        "doc_id", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, shingle: int = SHINGLE_WORDS, radius: int = MAX_BITS_APART) -> DataFrame:
    """The rows of ``docs`` with the smallest doc_id of their near copies, in full. Rows
    with the same doc_id, or with none, all stay if one of them does."""
    found = near_copies(docs, shingle, radius)
    first = stored(found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(
        F.col("doc_id").alias("kept_id")).distinct(), "first-copies")
    return docs.join(first, docs["doc_id"].eqNullSafe(first["kept_id"]), "left_semi")


def near_copies_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its group of near copies."""
    found = near_copies(read_table(spark, root, "documents", ["doc_id", "text"]))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        "component_id")
