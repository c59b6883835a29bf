"""Passages that repeat across documents, found by seeding and extending.

In every window of consecutive words the five-word run with the smallest hash is
the anchor, so equal windows always choose equal anchors: about one word in five
is kept as a seed. Joining documents on anchors leaves the few places that may
repeat. There a match is extended both ways, to all windows that share the
anchor: at once where the anchor has the same surroundings everywhere, window by
window where they differ. No pairs of documents are formed, so a passage that a
third of all documents share costs no more than its occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm.storage import stored
from pulsegrid.sources.tables import read_table

WINDOW = 13
ANCHOR = 5
CHUNK_BYTES = 1 << 20
STEP = np.uint64(0x9E3779B97F4A7C15)
VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
GAP = np.zeros(256, bool)
GAP[[0x20, *range(0x09, 0x0E)]] = True


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=1)
def _powers(size: int) -> np.ndarray:
    return np.cumprod(np.full(size, STEP))


def word_hashes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and a 64-bit hash of every word in a row of UTF-8 bytes."""
    gap = GAP[text]
    starts = np.flatnonzero(~gap & np.r_[True, gap[:-1]])
    if not len(starts):
        return starts, np.empty(0, np.uint64)
    sizes = np.diff(np.r_[starts, len(text)])
    place = np.arange(starts[0], len(text)) - np.repeat(starts, sizes)
    powers = _powers(1 << int(sizes.max()).bit_length())
    values = np.where(gap[starts[0]:], np.uint64(0), VALUES[text[starts[0]:]]) * powers[place]
    return starts, _mix(np.add.reduceat(values, starts - starts[0]))


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive words."""
    total = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for i in range(size if len(total) else 0):
        total = total * STEP + words[i:i + len(total)]
    return _mix(total)


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Portions of a batch (id, text) of about CHUNK_BYTES: first and last row, and the
    row and hash of every word."""
    texts = batch.column(1).cast(pa.binary()).fill_null(b"")
    ends = np.cumsum(np.array([0, *pa.compute.binary_length(texts).to_pylist()]))
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + CHUNK_BYTES)) - 1)
        rows = texts.slice(first, last - first).to_pylist()
        starts, words = word_hashes(np.frombuffer(b" ".join(rows) + b" ", np.uint8))
        row = np.searchsorted(np.cumsum([len(r) + 1 for r in rows]), starts, side="right")
        yield first, last, row, words
        first = last


def seeds(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """One row for each stretch of windows that share an anchor: doc_id, ``anchor``,
    ``context`` (a hash of all words in those windows), the first window's ``start``
    in words, and their number ``n``."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, _, row, words in _chunks(batch):
                windows = run_hashes(words, window)
                whole = np.flatnonzero(row[:len(windows)] == row[window - 1:])
                if not len(whole):
                    continue
                runs = run_hashes(words, anchor)
                near = np.lib.stride_tricks.sliding_window_view(runs, window - anchor + 1)
                chosen = (near.argmin(axis=1) + np.arange(len(near)))[whole]
                new = np.flatnonzero(np.r_[True, (chosen[1:] != chosen[:-1]) | (np.diff(whole) != 1)])
                n = np.diff(np.r_[new, len(whole)])
                start, end = whole[new], whole[new + n - 1]
                context = _mix(windows[start] * STEP + windows[end] + n.astype(np.uint64))
                begins = np.searchsorted(row, row[start])
                yield pa.record_batch([
                    pa.array(ids[first + row[start]]), pa.array(runs[chosen[new]].view(np.int64)),
                    pa.array(context.view(np.int64)), pa.array((start - begins).astype(np.int32)),
                    pa.array(n.astype(np.int32))], names=["doc_id", "anchor", "context", "start", "n"])

    return _identified(docs).mapInArrow(find, "doc_id long, anchor long, context long, start int, n int")


def _identified(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")


def _windows(places: DataFrame, window: int) -> DataFrame:
    """doc_id, ``start`` and ``content`` hash of every window in ``places``
    (doc_id, text, stretches: array of start and n)."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, last, row, words in _chunks(batch):
                windows = run_hashes(words, window)
                part = batch.column(2).slice(first, last - first)
                stretches, owner = part.flatten(), np.repeat(np.arange(len(part)), part.value_lengths())
                n = stretches.field("n").to_numpy()
                owner = np.repeat(owner, n)
                start = np.repeat(stretches.field("start").to_numpy() - np.cumsum(n) + n, n) + np.arange(n.sum())
                content = windows[np.searchsorted(row, owner) + start].view(np.int64)
                yield pa.record_batch([pa.array(ids[first + owner]), pa.array(start.astype(np.int32)),
                                       pa.array(content)], names=["doc_id", "start", "content"])

    return places.select("doc_id", "text", "stretches").mapInArrow(cut, "doc_id long, start int, content long")


def repeated_stretches(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """doc_id, ``start`` and ``n``: stretches of ``n`` windows of ``window`` words, each
    of which also occurs in a document with a smaller doc_id."""
    found = seeds(docs, window, anchor)
    shared = (found.groupBy("anchor")
              .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"),
                   (F.min("context") == F.max("context")).alias("alike"))
              .where("last > first").select("anchor", "first", "alike"))
    met = stored(found.drop("context").join(stored(shared, "anchors"), "anchor")
                 .where("NOT alike OR doc_id > first").select("doc_id", "start", "n", "alike"), "anchor-matches")
    unsure = (met.where("NOT alike").groupBy("doc_id")
              .agg(F.collect_list(F.struct("start", "n")).alias("stretches"))  # within one document
              .withColumnRenamed("doc_id", "found_id"))
    texts = _identified(docs)
    windows = stored(_windows(texts.join(unsure, texts["doc_id"] == unsure["found_id"]), window), "windows")
    firsts = (windows.groupBy("content").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
              .where("last > first").select("content", "first"))
    again = windows.join(stored(firsts, "first-windows"), "content").where("doc_id > first")
    return stored(met.where("alike").select("doc_id", "start", "n")
                  .unionByName(again.select("doc_id", "start", F.lit(1).alias("n"))), "repeats")


def without_repeats(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) without its repeated passages: doc_id,
    ``n_words``, ``n_removed``, the remaining words joined by spaces as ``kept``, and
    the removed ``passages`` (start and end in words), each as long as it can be.

    A word goes when a window of ``window`` consecutive words around it also occurs
    in a document with a smaller doc_id. Windows are compared by 64-bit hashes.
    Words are runs of bytes other than 0x20 and 0x09 to 0x0D. A null text has none.
    Documents without a doc_id stay whole; rows that repeat a doc_id must repeat its
    text too, and lose the same words.
    """
    repeats = (repeated_stretches(docs, window, anchor).groupBy("doc_id")
               .agg(F.collect_list(F.struct("start", "n")).alias("stretches"))  # within one document
               .withColumnRenamed("doc_id", "found_id"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                rows = []
                texts = part.column(1).cast(pa.binary())
                for text, stretches in zip(texts.to_pylist(), part.column(2), strict=True):
                    words = (text or b"").split()
                    edges = np.zeros(len(words) + 1, np.int64)
                    if stretches.is_valid:
                        start = stretches.values.field("start").to_numpy()
                        np.add.at(edges, start, 1)
                        np.add.at(edges, start + stretches.values.field("n").to_numpy() + window - 1, -1)
                    gone = np.r_[False, np.cumsum(edges[:-1]) > 0, False]
                    turns = np.flatnonzero(gone[1:] != gone[:-1]).tolist()
                    passages = [{"start": a, "end": b} for a, b in zip(turns[::2], turns[1::2], strict=True)]
                    keep = [w for a, b in zip([0, *turns[1::2]], [*turns[::2], len(words)], strict=True)
                            for w in words[a:b]]
                    rows.append((len(words), len(words) - len(keep), b" ".join(keep), passages))
                kinds = [pa.int64(), pa.int64(), pa.binary(),
                         pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))]
                columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                columns[2] = columns[2].cast(pa.string())
                yield pa.record_batch([part.column(0), *columns],
                                      names=["doc_id", "n_words", "n_removed", "kept", "passages"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return (texts.join(repeats, texts["doc_id"] == repeats["found_id"], "left")
            .select("doc_id", "text", "stretches")
            .mapInArrow(remove, "doc_id long, n_words long, n_removed long, kept string, "
                                "passages array<struct<start: long, end: long>>"))


def repeated_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's words, how many of them repeat earlier passages of 13 words or
    more, and the SHA-256 of what remains."""
    found = without_repeats(read_table(spark, root, "documents", ["doc_id", "text"]))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"), "passages")
