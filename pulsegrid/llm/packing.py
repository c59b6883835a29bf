"""Packing tokenised documents into training sequences of a fixed length.

Documents become pieces of at most one sequence. Each task packs its own pieces
best-fit, largest first, and gives out the sequences that are nearly full.
Underfull ones travel on as items: fewer and fewer tasks pack them again until
one is left or packing no longer helps. Documents that stand in an order are
packed with their neighbours, and their sequences are numbered in that order.
"""

from __future__ import annotations

import base64
import json
import math
import os
import re
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm.storage import stored
from pulsegrid.sources.tables import read_table

SEQUENCE = 2048
NEAR = 64  # documents in an order are packed within runs that fill this many sequences

# How the vocabulary cuts a text before it merges bytes. Without two white-space
# characters in a row the last part comes to a plain \s, which is much faster.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|"
RUN = re.compile(r"\s\s")


class Encoder:
    """Token ids of a byte-level BPE vocabulary, given as a file of base64 tokens and
    ranks. Beside it lies the tokenizer's JSON file, which names the added tokens: each
    of them is one id wherever it stands in a text."""

    def __init__(self, path: str):
        import tiktoken

        with open(os.path.splitext(path)[0] + ".json", encoding="utf-8") as described:
            added = {token["content"]: token["id"] for token in json.load(described)["added_tokens"]}
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.plain, self.full = (
            partial(tiktoken.Encoding("bytes", pat_str=SPLIT + end, mergeable_ranks=ranks, special_tokens=added).encode,
                    allowed_special=set(added), disallowed_special=())
            for end in (r"\s", r"\s+(?!\S)|\s+"))

    def __call__(self, text: str) -> list[int]:
        return (self.full if RUN.search(text) else self.plain)(text)


@lru_cache(maxsize=1)
def _encoder(path: str) -> Encoder:
    return Encoder(path)


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE, end: int = 0,
                 order: str | None = None) -> DataFrame:
    """Pieces of every document of ``docs`` (doc_id, text): doc_id, piece, start,
    length, the token ``ids`` as little-endian 32-bit integers, and the document's
    ``place``, which is its value of the column ``order``, or null.

    A document is its text's ids and the id ``end``. One longer than ``capacity``
    is cut into full pieces, of which only the first may be shorter. A null text
    counts as empty and gives one piece; repeated rows are separate documents.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows: list[tuple] = []
                for doc, text, place in zip(*(c.to_pylist() for c in batch.slice(at, 500).columns), strict=True):
                    ids = np.array([*encode(text or ""), end], "<u4")
                    n = len(ids)
                    ends = range((n - 1) % capacity + 1, n + 1, capacity)
                    start = 0
                    for piece, stop in enumerate(ends):
                        rows.append((doc, piece, start, stop - start, ids[start:stop].tobytes(), place))
                        start = stop
                names = ["doc_id", "piece", "start", "length", "ids", "place"]
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64()]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                                      names=names)

    place = F.col(order) if order else F.lit(None)
    return docs.select(F.col("doc_id").cast("long"), "text", place.cast("long").alias("place")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary, place long")


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, int]:
    """The bin of each item, largest first into the fullest bin with room, and the
    number of bins."""
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = bins = 0  # bit r of open_rooms: some bin has room r
    where = np.empty(len(sizes), np.int64)
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fits = open_rooms >> size
        if fits:
            left = (fits & -fits).bit_length() - 1
            bin_ = room[left + size].pop()
            if not room[left + size]:
                open_rooms ^= 1 << (left + size)
        else:
            bin_, left, bins = bins, capacity - size, bins + 1
        room[left].append(bin_)
        open_rooms |= 1 << left
        where[i] = bin_
    return where, bins


def _starts(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)])


def _packed(batches: Iterator[pa.RecordBatch], capacity: int, ordered: bool) -> Iterator[pa.RecordBatch]:
    """One best-fit round over a task's items; see :func:`pack`."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    items = pa.Table.from_batches(batches)
    if not ordered:
        yield from _filled(items.combine_chunks(), capacity)
        return
    items = items.sort_by("place").combine_chunks()
    runs = np.cumsum(items["size"].to_numpy()) // (NEAR * capacity)
    cuts = [0, *(np.flatnonzero(np.diff(runs)) + 1).tolist(), len(items)]
    for first, end in pairwise(cuts):
        yield from _filled(items.slice(first, end - first), capacity)


def _filled(items: pa.Table, capacity: int) -> Iterator[pa.RecordBatch]:
    """The bins that best fit makes of ``items``, as items."""
    sizes = items["size"].to_numpy()
    where, bins = best_fit(sizes, capacity)
    order = np.argsort(where, kind="stable")
    filled = np.bincount(where, sizes, bins).astype(np.int64)
    members, offsets = items["members"].chunk(0), items["offsets"].chunk(0)
    count = np.diff(members.offsets.to_numpy())
    base = _starts(sizes[order])[:-1] - _starts(filled)[where[order]]
    first = (members.offsets.to_numpy()[:-1] - members.offsets[0].as_py())[order]
    taken = count[order]
    flat = np.repeat(first - _starts(taken)[:-1], taken) + np.arange(taken.sum())
    ends = pa.array(_starts(np.bincount(where, count, bins).astype(np.int64)), pa.int32())
    placed = offsets.flatten().to_numpy()[flat] + np.repeat(base, taken)
    table = pa.table({
        "size": pa.array(filled, pa.int64()),
        "place": pa.array(np.bincount(where, items["place"].to_numpy() * sizes, bins) / filled),
        "members": pa.ListArray.from_arrays(ends, members.flatten().take(pa.array(flat))),
        "offsets": pa.ListArray.from_arrays(ends, pa.array(placed, pa.int64()))})
    yield from table.to_batches(max_chunksize=5_000)


def pack(pieces: DataFrame, capacity: int = SEQUENCE, slack: int = SEQUENCE // 128, fan_in: int = 8,
         task_items: int = 200_000, order: str | None = None) -> DataFrame:
    """``pieces`` with the ``sequence_id`` each is put into and its ``offset`` there.

    ``length`` must be between 1 and ``capacity``. A sequence with at most
    ``slack`` free places is final; others are packed again by a ``fan_in``-th of
    the tasks, each with about ``task_items`` items, until one task has packed
    all that is left or a round saves less than one sequence in a hundred.

    With ``order``, a column of numbers, pieces are packed with those near them, and
    ``sequence_id`` rises with the mean ``order`` of a sequence's tokens.
    """
    item = F.struct(*[pieces[c] for c in pieces.columns])
    items = pieces.select(F.col("length").alias("size"),
                          (F.col(order) if order else F.lit(0)).cast("double").alias("place"), F.array(item).alias("members"),
                          F.array(F.lit(0).cast("long")).alias("offsets"))
    kind = items.schema
    done = [items.where(F.col("size") == capacity)]
    items = items.where(F.col("size") < capacity)
    tasks, before = items.rdd.getNumPartitions(), math.inf
    if order:
        items = items.repartitionByRange(tasks, "place")
    while True:
        bins = stored(items.mapInArrow(lambda rows: _packed(rows, capacity, order is not None), kind), "sequences")
        done.append(bins.where(F.col("size") >= capacity - slack))
        items = bins.where(F.col("size") < capacity - slack)
        left = items.count()
        if tasks == 1 or left > 0.99 * before or not left:
            break
        tasks, before = max(math.ceil(tasks / fan_in), math.ceil(left / task_items)), left
        items = items.repartitionByRange(tasks, "place") if order else items.repartition(tasks)
    done.append(items)
    sequences = done[0]
    for more in done[1:]:
        sequences = sequences.unionByName(more)
    if order:
        sequences = sequences.orderBy("place")
    return (sequences.withColumn("sequence_id", F.monotonically_increasing_id())
            .select("sequence_id", F.inline(F.arrays_zip("members", "offsets")))
            .select("members.*", "sequence_id", F.col("offsets").alias("offset")))


def packed_documents(docs: DataFrame, vocabulary: str, order: str | None = None) -> DataFrame:
    """Every document of ``docs`` packed into sequences of 2,048 tokens: one row per
    piece with doc_id, piece, start, length, the CRC-32 of its ids, and its place.
    Sequences are numbered in the order of the column ``order``, if one is given."""
    pieces = token_pieces(docs, vocabulary, order=order).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "place")
    return pack(stored(pieces if order else pieces.drop("place"), "pieces"), order=order and "place").drop("place")


def vocabulary_path(folder: str | None = None) -> str:
    """The byte-level BPE ranks in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_sequences_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into as few sequences of 2,048 tokens as the rounds find."""
    return packed_documents(read_table(spark, root, "documents", ["doc_id", "text"]), vocabulary_path())
