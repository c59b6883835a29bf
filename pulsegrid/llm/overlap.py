"""Documents that share nearly all their word shingles, found without missing a pair.

Two steps keep the work small. First, the shingles of a document are dealt by hash into
one part more than a similar document can differ in, so similar documents agree on all
of some part and meet through it. Then those that met are compared in a token-group
matrix: similar documents form small groups, each kept as the union of its shingles. A
document opens a group, and compares itself with the members one by one, only if enough
of its shingles lie in the union.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm.components import components
from pulsegrid.llm.storage import stored
from pulsegrid.sources.tables import read_table

SHINGLE_WORDS = 5
PERCENT = 80
GROUP_DOCS = 16         # documents that share a column of the matrix
BLOCK_SHINGLES = 250_000  # compared at once, so that the matrix stays small
BLOCK_DOCS = 2_000
PILOTS = 64             # documents of a large group that all its slices see
PORTION_BYTES = 4_000_000


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit numbers scattered one to one (the last steps of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def places(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` successive numbers from ``starts[i]`` on, for every i."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text, as hashes in ascending order, one text after
    another, and their number for each text. A text with fewer words has one shingle."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    flat, lengths = split.flatten(), pc.list_value_length(split).to_numpy(zero_copy_only=False)
    is_word = pc.binary_length(flat).to_numpy(zero_copy_only=False) > 0
    ends = np.r_[0, np.cumsum(is_word)][np.cumsum(lengths)]
    n = np.diff(np.r_[0, ends])
    coded = flat.filter(pa.array(is_word)).dictionary_encode()
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in coded.dictionary.cast(pa.binary()).to_pylist()], np.uint64)
    words = np.r_[hashes[coded.indices.to_numpy()], np.zeros(size, np.uint64)]
    counts = np.where(n < size, n > 0, n - size + 1)
    at, text = places(ends - n, counts), np.repeat(np.arange(len(n)), counts)
    width = np.minimum(n, size)[text]
    found = width.astype(np.uint64)
    for i in range(size):
        found = np.where(i < width, mixed(found + words[at + i]), found)
    order = np.lexsort((found, text))
    found, text = found[order], text[order]
    new = np.r_[True, (found[1:] != found[:-1]) | (text[1:] != text[:-1])][:len(found)]
    return found[new], np.bincount(text[new], minlength=len(n))


def size_bands(percent: int, largest: int) -> tuple[np.ndarray, np.ndarray]:
    """The least set size of each band, and the number of parts its sets are dealt into.

    Sets that share ``percent`` of their union lie in the same band or in neighbouring
    ones, and differ in fewer shingles than the smaller one's band has parts."""
    least = [1]
    while least[-1] <= largest:
        least.append(100 * least[-1] // percent + 1)
    edges = np.array(least)
    return edges[:-1], (edges[1:] - 1) * (100 - percent) // percent + 1


def part_keys(shingles: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """A key for every part of every set, in its own band and the one below, and the
    position of its set. Sets of a band with one part have none: they equal their like."""
    least, parts = size_bands(percent, int(sizes.max(initial=0)))
    own = np.searchsorted(least, sizes, side="right") - 1
    keys, owners = [], []
    for band in (own, own - 1):
        dealt = np.where(band >= 0, parts[np.maximum(band, 0)], 1) if len(parts) else np.ones_like(sizes)
        dealt = np.where((sizes > 0) & (dealt > 1), dealt, 0)
        used = np.repeat(dealt > 0, sizes)
        mine, total = shingles[used], np.zeros(dealt.sum(), np.uint64)
        part = (mine >> np.uint64(32)) % np.repeat(dealt, sizes)[used].astype(np.uint64)
        np.add.at(total, np.repeat(np.cumsum(dealt) - dealt, sizes)[used] + part.astype(np.int64), mine)
        name = np.repeat(band, dealt) * 2**32 + places(np.zeros_like(dealt), dealt)
        keys.append(mixed(mixed(total) + mixed(name.astype(np.uint64))))
        owners.append(np.repeat(np.arange(len(sizes)), dealt))
    return np.concatenate(keys), np.concatenate(owners)


def portions(batch: pa.RecordBatch, texts: int) -> Iterator[pa.RecordBatch]:
    """A batch in runs of rows with a few megabytes of text each."""
    ends = np.cumsum(pc.binary_length(batch.column(texts)).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(batch):
        limit = PORTION_BYTES + (ends[start - 1] if start else 0)
        stop = max(start + 1, int(np.searchsorted(ends, limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def described(rows: DataFrame, words: int, percent: int) -> DataFrame:
    """For every row of ``rows`` (doc_id, mark, text): doc_id, mark, the number of shingles
    ``n``, a ``code`` that only equal sets share, and the keys of its parts."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (p for b in batches for p in portions(b, 2)):
            shingles, n = shingle_sets(batch.column(2), words)
            whole = np.r_[np.uint64(0), np.cumsum(mixed(shingles ^ np.uint64(words)), dtype=np.uint64)]
            ends = np.cumsum(n)
            code = mixed(whole[ends] - whole[ends - n] + n.astype(np.uint64))
            keys, owners = part_keys(shingles, n, percent)
            keys = keys[np.argsort(owners, kind="stable")].view(np.int64)
            offsets = np.r_[0, np.cumsum(np.bincount(owners, minlength=len(n)))].astype(np.int32)
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(n), pa.array(code.view(np.int64)),
                                   pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys))],
                                  names=["doc_id", "mark", "n", "code", "keys"])

    return rows.select("doc_id", "mark", "text").mapInArrow(
        describe, "doc_id long, mark long, n long, code long, keys array<long>")


def matrix_links(shingles: np.ndarray, sizes: np.ndarray, label: np.ndarray, asks: np.ndarray,
                 percent: int) -> Iterator[tuple[int, int]]:
    """Pairs of similar sets that join all those with different ``label`` which are similar,
    directly or through others. Each set that ``asks`` looks at those before it."""
    starts = np.cumsum(sizes) - sizes
    group = np.arange(len(sizes)) // GROUP_DOCS
    known, shingle = np.unique(shingles, return_inverse=True)
    matrix = np.zeros((len(known), group[-1] + 1), bool)
    matrix[shingle, np.repeat(group, sizes)] = True
    label, mine = label.copy(), np.zeros(len(known), bool)
    needed = -(-percent * sizes // 100)  # a similar set shares at least that many
    for first in range(0, len(sizes), GROUP_DOCS):
        own = slice(first, min(first + GROUP_DOCS, len(sizes)))
        rows = slice(starts[first], starts[own.stop - 1] + sizes[own.stop - 1])
        seen = matrix[shingle[rows], :group[first] + 1]
        shared = np.add.reduceat(seen, starts[own] - starts[first], axis=0, dtype=np.int64)
        for i in first + np.flatnonzero(asks[own]):
            groups = np.flatnonzero(shared[i - first] >= needed[i])
            mine[shingle[starts[i]:starts[i] + sizes[i]]] = True
            for low in groups * GROUP_DOCS:
                high = min(low + GROUP_DOCS, i)
                if low == high or (label[low:high] == label[i]).all():
                    continue
                members = shingle[starts[low]:starts[high - 1] + sizes[high - 1]]
                common = np.add.reduceat(mine[members], starts[low:high] - starts[low], dtype=np.int64)
                for j in low + np.flatnonzero(100 * common >= percent * (sizes[i] + sizes[low:high] - common)):
                    if label[j] != label[i]:
                        label[label == label[j]] = label[i]
                        yield i, j
            mine[shingle[starts[i]:starts[i] + sizes[i]]] = False


def links_of_tiles(tiles: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) between the codes of similar documents within each tile of ``tiles``
    (tile, asks, component, code, text); see :func:`matrix_links`."""
    rows = (tiles.select("tile", "asks", "component", "code", "text")
            .repartition("tile").sortWithinPartitions("tile", "asks"))

    def linked(kept: list[tuple]) -> pa.RecordBatch:
        _, asks, label, code, sizes, shingles = (np.concatenate(c) for c in zip(*kept, strict=True))
        pairs = np.array(list(matrix_links(shingles, sizes, label, asks, percent)), np.int64).reshape(-1, 2)
        return pa.record_batch([pa.array(code[pairs[:, 0]]), pa.array(code[pairs[:, 1]])], names=["a", "b"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, shingles, docs = [], 0, 0
        for batch in (p for b in batches for p in portions(b, 4)):
            found, n = shingle_sets(batch.column(4), words)
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns[:4]] + [n]
            tile, ends = columns[0], np.cumsum(n)
            cuts = np.flatnonzero(np.r_[True, tile[1:] != tile[:-1]])
            for low, high in zip(cuts, np.r_[cuts[1:], len(tile)], strict=True):
                if kept and kept[-1][0][-1] != tile[low] and (shingles > BLOCK_SHINGLES or docs > BLOCK_DOCS):
                    yield linked(kept)
                    kept, shingles, docs = [], 0, 0
                kept.append((*(c[low:high] for c in columns), found[ends[low] - n[low]:ends[high - 1]]))
                shingles, docs = shingles + len(kept[-1][-1]), docs + high - low
        if kept:
            yield linked(kept)

    return rows.mapInArrow(compare, "a long, b long")


def _pieces(by: str) -> DataFrame:
    """Into how many pieces a group goes so that each fits a block."""
    return F.ceil(F.greatest(F.sum("n") / BLOCK_SHINGLES, F.count(F.lit(1)) / BLOCK_DOCS)).cast("int").alias(by)


def similar_sets(sets: DataFrame, codes: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that join all similar sets of ``codes`` (code, n, source), whose keys
    are in ``sets`` (code, keys) and whose texts are in ``texts`` (doc_id, mark, text).

    The sets that share a key with others form a group around the smallest code among
    them. A group too large for a block is cut into slices that share some pilots. Most
    of it is then one component, and only the rest has to look at the other slices.
    """
    # Both uses of the keys read one shuffle. A set has many keys, so no key has many of all rows.
    keyed = sets.select("code", F.explode("keys").alias("key")).repartition("key")
    heads = keyed.groupBy("key").agg(F.min("code").alias("head"), F.max("code").alias("last")).where("head < last")
    groups = stored(keyed.join(heads, "key").select("head", "code").distinct(), "shingle-groups")
    members = groups.join(codes.select("code", "n", "source"), "code")
    large = (members.groupBy("head").agg(_pieces("slices"), F.count(F.lit(1)).alias("docs")).where("slices > 1"))
    members = members.join(large, "head", "left").fillna(1, ["slices", "docs"])
    own = F.pmod(F.xxhash64("code"), F.col("slices")).cast("int")
    every = F.sequence(F.lit(0), F.col("slices") - 1)
    is_pilot = F.pmod(F.xxhash64("code", F.lit(1)), F.col("docs")) < PILOTS
    tiles = members.select("*", own.alias("home"), F.explode(
        F.when((F.col("slices") > 1) & is_pilot, every).otherwise(F.array(own))).alias("slice"))
    same = tiles["source.doc_id"].eqNullSafe(texts["doc_id"]) & (tiles["source.mark"] == texts["mark"])
    # Both sides grow with the documents. Written, so that texts are fetched once.
    tiles = stored(tiles.hint("merge").join(texts, same).select(
        "head", "slices", "slice", "home", "code", "n", "text"), "shingle-tiles")
    links = stored(links_of_tiles(tiles.select(
        F.xxhash64("head", "slice").alias("tile"), F.lit(True).alias("asks"), F.col("code").alias("component"),
        "code", "text"), words, percent), "shingle-links")

    cut = tiles.where("slices > 1 AND slice = home")
    if cut.isEmpty():
        return links
    named = components(links)
    cut = cut.join(named, cut["code"] == named["node"], "left").withColumn("component", F.coalesce("component", "code"))
    cut = stored(cut.drop("node", "slice", "home"), "shingle-slices")
    main = (cut.groupBy("head", "component").count().groupBy("head")
            .agg(F.max(F.struct("count", "component"))["component"].alias("main")))
    rest = stored(cut.join(main, "head").where("component != main").drop("main"), "shingle-rest")
    chunks = rest.groupBy("head").agg(_pieces("chunks"))
    chunk = F.pmod(F.xxhash64("code", F.lit(2)), F.col("chunks")).cast("int")
    asking = rest.join(chunks, "head").select("*", F.lit(True).alias("asks"), chunk.alias("chunk"),
                                              F.explode(every).alias("slice"))
    asked = cut.join(chunks, "head").select("*", F.lit(False).alias("asks"), F.explode(
        F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"), own.alias("slice"))
    tiles = asking.unionByName(asked).withColumn("tile", F.xxhash64("head", "chunk", "slice"))
    return links.unionByName(stored(links_of_tiles(tiles, words, percent), "shingle-links"))


def similar_documents(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """doc_id, the number of distinct shingles ``n_shingles``, and ``component_id`` for every
    row of ``docs`` (doc_id, text): the smallest doc_id that links reach, itself included.

    Documents are linked when their sets share at least ``percent`` of their union. A
    shingle is a run of ``words`` words in lower case (A-Z alone), parted by ASCII white
    space; a shorter text is one shingle. Texts without words, and null, have none and are
    linked with nothing. Rows that repeat a doc_id are judged one by one. Null doc_ids
    never name a component, unless it has no other. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("mark", F.xxhash64("text"))
    sets = stored(described(texts, words, percent), "shingle-sets")
    codes = stored(sets.where("n > 0").groupBy("code").agg(
        F.min("doc_id").alias("least"), F.max(F.struct("doc_id", "mark")).alias("source"),
        F.max("n").alias("n")), "shingle-codes")
    groups = components(similar_sets(sets, codes, texts, words, percent))
    named = stored(codes.join(groups, codes["code"] == groups["node"], "left").select(
        "code", "least", F.coalesce("component", "code").alias("component")), "shingle-components")
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    names = named.join(least, "component").select(F.col("code").alias("named"), "component_id")
    found = sets.select("doc_id", "n", F.when(F.col("n") > 0, F.col("code")).alias("code"))
    return found.join(names, F.col("code") == F.col("named"), "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def similar_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its number of three-word shingles and its group of documents
    that share nine tenths of theirs."""
    return similar_documents(read_table(spark, root, "documents", ["doc_id", "text"]), words=3, percent=90)
