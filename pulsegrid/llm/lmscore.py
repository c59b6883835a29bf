"""Language-model scores: how much more a document looks like a target than like the
whole corpus.

Two models of word pairs over one vocabulary, that of all documents, are counted: a
target model from the documents marked as good, a background model from every one,
with its counts scaled to the size of the target so that smoothing weighs the same on
both. A document's score is its mean difference in cross-entropy per word, in bits
(Moore and Lewis, 2010): the lower, the more it resembles the target.

Every word and every pair counts, however rare: a word known from good documents alone
tells most. Most pairs occur once or twice, so a table of them would be larger than the
texts, and to join it with the documents would take as much again. Instead, all places
of a pair meet in one group, which counts them and returns a sum for each document. Only
words and pairs that make up at least one in ``2**14`` of all words, which are ``2**14``
at most, are sent to the tasks, so no group is large. The pairs are dealt with in
``PASSES`` passes over the texts, which keeps the shuffled places small beside the texts.
Words are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm.storage import release_shuffles, stored
from pulsegrid.sources.tables import read_table

CHUNK_BYTES = 1 << 22
PORTION_ROWS = 1 << 15
SHARE = 1 << 14
PASSES = 2
BUCKET_WORDS = 1 << 20  # words, on average, whose pairs meet in one group
SMOOTHING = 4.0  # words' worth of trust in the single-word model within every context
END = 0  # stands for the end of a text, which is also what comes before its first word


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For every word of ``texts``, and an END after the last of each text that has any,
    the number of its text and its 64-bit hash. Words end at ASCII white space."""
    lists = pc.ascii_split_whitespace(texts)
    words, rows = lists.flatten(), pc.list_parent_indices(lists).to_numpy()
    filled = pc.greater(pc.binary_length(words), 0)
    words, rows = words.filter(filled).dictionary_encode(), rows[filled.to_numpy(zero_copy_only=False)]
    if not len(rows):
        return rows, np.empty(0, np.int64)
    names = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = pd.util.hash_array(names, categorize=False).view(np.int64)[words.indices.to_numpy()]
    ends = np.flatnonzero(np.diff(rows, append=-1)) + 1
    return np.insert(rows, ends, rows[ends - 1]), np.insert(hashes, ends, END)


def word_pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every word of ``texts``, ends included, the number of its text, the hash of the
    word before it and its own."""
    rows, hashes = word_hashes(texts)
    return rows, np.append(END, hashes)[:-1], hashes


def joint(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One hash for each pair of words."""
    return (before << 1 | (before.view(np.uint64) >> np.uint64(63)).view(np.int64)) ^ word


def _portions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of PORTION_ROWS at most whose ``text`` takes about CHUNK_BYTES."""
    ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(ends):
        done = ends[first - 1] if first else 0
        last = max(first + 1, min(first + PORTION_ROWS, int(np.searchsorted(ends, done + CHUNK_BYTES, "right"))))
        yield batch.slice(first, last - first)
        first = last


def places(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Where each of ``hashes`` stands in ``known``, which is sorted; -1 if nowhere."""
    if not len(known):
        return np.full(len(hashes), -1)
    place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[place] == hashes, place, -1)


def pair_numbers(words: np.ndarray, before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """A number for every pair of two of ``words``, which are sorted; -1 for other pairs."""
    first, second = places(words, before), places(words, word)
    return np.where((first >= 0) & (second >= 0), first * len(words) + second, -1)


def counts(docs: DataFrame, words: np.ndarray | None = None) -> DataFrame:
    """How often each word (``key``, its hash) occurs in ``docs`` (text, target): in all
    texts, ``n``, and in those of the target, ``n_target``. Given ``words``, the same for
    pairs of two of them, by number."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _portions(batch):
                rows, before, key = word_pairs(part.column("text"))
                if words is not None:
                    key = pair_numbers(words, before, key)
                    rows, key = rows[key >= 0], key[key >= 0]
                if not len(rows):
                    continue
                order = np.argsort(key)
                key, target = key[order], _flags(part.column("target"))[rows[order]]
                starts = _starts(key)
                yield pa.record_batch([pa.array(key[starts]), pa.array(np.diff(starts, append=len(key))),
                                       pa.array(np.add.reduceat(target, starts))], names=["key", "n", "n_target"])

    return (docs.select("text", "target").mapInArrow(count, "key long, n long, n_target long")
            .groupBy("key").agg(F.sum("n").alias("n"), F.sum("n_target").alias("n_target")))


def _flags(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False).astype(np.int64)


def _starts(*keys: np.ndarray) -> np.ndarray:
    """Where runs of equal ``keys`` start."""
    return np.flatnonzero(np.append(True, np.any([np.diff(k) != 0 for k in keys], axis=0)))


def _frequent(found: DataFrame, share: int, total: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys, sorted, and counts of what makes up one in ``share`` of all words: ``share`` rows at most."""
    rows = found.where(F.col("n") * share >= total).toPandas().sort_values("key")
    return tuple(rows[name].to_numpy(np.int64) for name in ("key", "n", "n_target"))


class Models(NamedTuple):
    """Sizes of both models, and their frequent words and pairs."""

    kinds: int
    total: int
    target: int
    words: np.ndarray
    word_n: np.ndarray
    word_n_target: np.ndarray
    pairs: np.ndarray
    pair_bits: np.ndarray

    def bits(self, n: np.ndarray, n_target: np.ndarray, word_n: np.ndarray, word_n_target: np.ndarray) -> np.ndarray:
        """The bits that the target model needs for a pair beyond those of the background model.

        A chance is divided by the count of the word before. Here the pair's second word
        stands in for it: texts begin and end with END, so over a text both give the same sum.
        """
        def chance(n: np.ndarray, word_n: np.ndarray, share: float) -> np.ndarray:
            alone = (word_n * share + 1) / (self.target + self.kinds)
            return (n * share + SMOOTHING * alone) / (word_n * share + SMOOTHING)

        return np.log2(chance(n, word_n, self.target / max(1, self.total)) / chance(n_target, word_n_target, 1.0))


def learn(docs: DataFrame, share: int) -> Models:
    """The models of ``docs`` (text, target), without rare words and pairs."""
    found = stored(counts(docs), "word-counts")
    kinds, total, target = (x or 0 for x in found.agg(F.count("key"), F.sum("n"), F.sum("n_target")).first())
    words, word_n, word_n_target = _frequent(found, share, total)
    none = np.empty(0, np.int64)
    models = Models(kinds, total, target, words, word_n, word_n_target, none, none)
    if not len(words):
        return models
    pairs, n, n_target = _frequent(counts(docs, words), share, total)  # both words of a frequent pair are frequent
    second = pairs % len(words)
    return models._replace(pairs=pairs, pair_bits=models.bits(n, n_target, word_n[second], word_n_target[second]))


def _lists(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(starts, len(values)), pa.int32()), pa.array(values))


def _table(schema: pa.Schema, size: int, **columns: pa.Array) -> pa.RecordBatch:
    """``size`` rows of ``schema``, null where ``columns`` has nothing."""
    return pa.record_batch([columns[f.name].cast(f.type) if f.name in columns else pa.nulls(size, f.type)
                            for f in schema], schema=schema)


# A row holds either documents of a portion of texts, or places of word pairs in it.
SUMS = pa.schema([("portion", pa.int64()), ("doc_id", pa.list_(pa.int64())), ("mark", pa.list_(pa.int64())),
                  ("n_words", pa.list_(pa.int32())), ("row", pa.list_(pa.int16())), ("bits", pa.list_(pa.float64()))])
PLACES = pa.schema([("bucket", pa.int64()), *SUMS, ("before", pa.list_(pa.int64())), ("word", pa.list_(pa.int64())),
                    ("target", pa.list_(pa.bool_()))])
SUMS_TYPE = ("portion long, doc_id array<long>, mark array<long>, n_words array<int>, row array<short>, "
             "bits array<double>")
PLACES_TYPE = f"bucket long, {SUMS_TYPE}, before array<long>, word array<long>, target array<boolean>"


def pair_places(docs: DataFrame, models: Models, turn: int) -> DataFrame:
    """Every portion of ``docs`` (doc_id, mark, text, target) as a row with its documents
    and rows with the places of its pairs, a row for each ``bucket`` of this ``turn``.
    Frequent pairs are summed at once, in the first turn."""
    buckets = PASSES * (models.total // (PASSES * BUCKET_WORDS) + 1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        portion = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in _portions(batch):
                portion += 1
                rows, before, word = word_pairs(part.column("text"))
                at = places(models.pairs, pair_numbers(models.words, before, word))
                known = np.zeros(len(part))
                if turn == 0 and len(models.pairs):
                    known = np.bincount(rows[at >= 0], models.pair_bits[at[at >= 0]], len(part))
                whole = np.zeros(1, int)
                yield _table(PLACES, 1, bucket=pa.array([portion * PASSES + turn]), portion=pa.array([portion]),
                             doc_id=pa.ListArray.from_arrays([0, len(part)], part.column("doc_id")),
                             mark=pa.ListArray.from_arrays([0, len(part)], part.column("mark")),
                             n_words=_lists(np.bincount(rows, minlength=len(part)), whole), bits=_lists(known, whole))
                # A rare word's pairs meet in one bucket, which so can count the word as well.
                key = np.where(places(models.words, word) >= 0, joint(before, word), word)
                bucket = (key.view(np.uint64) % np.uint64(buckets)).astype(np.int64)
                chosen = np.flatnonzero((at < 0) & (bucket % PASSES == turn))
                if not len(chosen):
                    continue
                order = chosen[np.lexsort((before[chosen], word[chosen], bucket[chosen]))]
                starts = _starts(bucket[order])
                yield _table(PLACES, len(starts), bucket=pa.array(bucket[order][starts]),
                             portion=pa.array(np.full(len(starts), portion)),
                             row=_lists(rows[order].astype(np.int16), starts), before=_lists(before[order], starts),
                             word=_lists(word[order], starts),
                             target=_lists(_flags(part.column("target"))[rows[order]].astype(bool), starts))

    return docs.mapInArrow(place, PLACES_TYPE)


def pair_sums(found: DataFrame, models: Models) -> DataFrame:
    """The rows of ``pair_places`` with the sums over pairs, ``bits``, in place of the pairs."""
    def add(table: pa.Table) -> pa.Table:
        own = table.filter(pc.is_valid(table["doc_id"])).select(SUMS.names)
        table = table.filter(pc.is_valid(table["word"])).combine_chunks()
        if not len(table):
            return own
        before, word, target, row = (pc.list_flatten(table[name]).to_numpy()
                                     for name in ("before", "word", "target", "row"))
        source = pc.list_parent_indices(table["word"]).to_numpy()
        order = np.lexsort((before, word))
        before, word, target = before[order], word[order], target[order].astype(np.int64)
        starts, word_starts = _starts(word, before), _starts(word)
        n, n_target = np.diff(starts, append=len(word)), np.add.reduceat(target, starts)
        of = np.searchsorted(word_starts, starts, "right") - 1
        word_n, word_n_target = np.diff(word_starts, append=len(word))[of], np.add.reduceat(target, word_starts)[of]
        at = places(models.words, word[starts])
        word_n[at >= 0], word_n_target[at >= 0] = models.word_n[at[at >= 0]], models.word_n_target[at[at >= 0]]
        bits = np.repeat(models.bits(n, n_target, word_n, word_n_target), n)
        cells, cell = np.unique((source.astype(np.int64) << 16 | row)[order], return_inverse=True)
        starts = _starts(cells >> 16)
        sums = _table(SUMS, len(starts), portion=table["portion"].take(pa.array(cells[starts] >> 16)).combine_chunks(),
                      row=_lists((cells & 0xFFFF).astype(np.int16), starts),
                      bits=_lists(np.bincount(cell, bits), starts))
        return pa.concat_tables([own, pa.Table.from_batches([sums])])

    return found.groupBy("bucket").applyInArrow(add, SUMS_TYPE)


def document_sums(sums: DataFrame) -> DataFrame:
    """doc_id, mark, ``n_words`` and ``bits`` of every document, from all rows of its portion."""
    def add(table: pa.Table) -> pa.Table:
        own, others = (table.filter(f(table["doc_id"])) for f in (pc.is_valid, pc.is_null))
        ids, bits = pc.list_flatten(own["doc_id"]), pc.list_flatten(own["bits"]).to_numpy()
        rows, more = (pc.list_flatten(others[name]).to_numpy() for name in ("row", "bits"))
        return pa.table({"doc_id": ids, "mark": pc.list_flatten(own["mark"]),
                         "n_words": pc.list_flatten(own["n_words"]),
                         "bits": bits + np.bincount(rows, more, len(ids))})

    return sums.groupBy("portion").applyInArrow(add, "doc_id long, mark long, n_words int, bits double")


def score_documents(docs: DataFrame, good: DataFrame, share: int = SHARE) -> DataFrame:
    """doc_id, number of words ``n_words`` and ``score`` of every row of ``docs``
    (doc_id, text); ``good`` (doc_id) names the documents of the target.

    A null or empty text scores 0, as does everything when no document is good.
    Counts cover every text in full. Rows that repeat a doc_id count and are scored
    one by one. Words and pairs that make up one in ``share`` or more of all words are
    sent to every task; this does not change the scores.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    good = good.select(F.col("doc_id").cast("long").alias("good_id")).distinct()
    # Merged whatever the number of labels, and kept, so that the texts are shuffled once for all passes.
    marked = stored(texts.join(good.hint("merge"), F.col("doc_id") == F.col("good_id"), "left").select(
        "doc_id", F.xxhash64("text").alias("mark"), "text", F.col("good_id").isNotNull().alias("target")),
        "marked-texts")
    models = learn(marked, share)
    turns = []
    for turn in range(PASSES):
        release_shuffles(docs.sparkSession)  # of the turn before
        turns.append(stored(document_sums(pair_sums(pair_places(marked, models, turn), models)), "pair-sums"))
    return (reduce(DataFrame.unionByName, turns).groupBy("doc_id", "mark")
            .agg(F.sum("bits").alias("bits"), F.first("n_words").alias("words"),
                 (F.count(F.lit(1)) / PASSES).cast("int").alias("copies"))
            .select("doc_id", F.greatest(F.col("words") - 1, F.lit(0)).cast("long").alias("n_words"),
                    (F.col("bits") / F.col("copies") / F.greatest("words", F.lit(1))).alias("score"),
                    F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
            .drop("copy"))


def target_likeness_job(spark: SparkSession, root: str) -> DataFrame:
    """How much more every document looks like those labelled as good than like all."""
    good = read_table(spark, root, "labels", ["doc_id", "quality"]).where("quality = 1")
    return score_documents(read_table(spark, root, "documents", ["doc_id", "text"]), good)
