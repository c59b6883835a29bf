"""Toxic passages and document scores from a linear-chain conditional random field.

Labels mark whole documents, so the words to learn from are found first: words
and word beginnings that toxic documents use far more often than chance allows.
They label the tokens of a bounded sample. The field is trained on those tokens
and gives every word of every text its probability of being toxic, seen together
with its neighbours. A document's score follows from its words' probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.sources.tables import read_table

WORD = re.compile(r"[^\W\d_]+")
BETWEEN_WORDS = r"[^\p{L}\p{Nl}\p{No}]+"  # the same characters make up words, in Arrow's notation
STRETCH = 128  # words tagged at once
CONTEXT = 32   # words before and after them that are looked at too
WEIGHTS = 1 << 20
STARTS = (4, 5, 6)  # lengths of word beginnings that may tell toxic words


def _words(text: str) -> list[str]:
    return [w.lower() for w in WORD.findall(text)]


def _features(word: str, common: frozenset[str]) -> list[int]:
    """A common or short word speaks for itself, others through their beginnings."""
    parts = [word] if word in common or len(word) <= STARTS[0] else [f"{word[:n]}-" for n in STARTS if len(word) > n]
    return [crc32(p.encode("utf-8", "surrogatepass")) % WEIGHTS for p in parts]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


@dataclass
class Tagger:
    """Scores are log-odds of toxic against clean."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(WEIGHTS))
    # From clean to clean, clean to toxic, toxic to clean, toxic to toxic.
    moves: np.ndarray = field(default_factory=lambda: np.zeros(4))
    outcome: np.ndarray = field(default_factory=lambda: np.array([-3.0, 1.0, 3.0]))
    common: frozenset[str] = frozenset()

    def word_score(self, word: str) -> float:
        return float(sum(self.weights[f] for f in _features(word, self.common)))

    def messages(self, words: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward and backward odds for stretches of word scores, one a row; ``real``
        marks the places that hold a word."""
        # Odds need no logarithm at each step, and cannot overflow: training bounds all weights.
        cc, ct, tc, tt = np.exp(self.moves)
        words, real = np.exp(np.ascontiguousarray(words.T)), np.ascontiguousarray(real.T)
        ahead, back = words.copy(), np.ones_like(words)
        for t in range(1, len(words)):
            before = ahead[t - 1]
            ahead[t] *= np.where(real[t - 1], (before * tt + ct) / (before * tc + cc), 1)
        for t in range(len(words) - 2, -1, -1):
            after = words[t + 1] * back[t + 1]
            back[t] = np.where(real[t + 1], (after * tt + tc) / (after * ct + cc), 1)
        return ahead.T, back.T

    def probabilities(self, scores: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The probability of each word to be toxic; ``sizes`` counts each text's words."""
        # Longer texts are tagged in stretches that overlap, so that no word lacks its
        # neighbours. What lies beyond the context hardly changes a word's odds.
        text, real = stretches(sizes)
        starts = np.cumsum(sizes) - sizes
        row = np.arange(len(text)) - np.searchsorted(text, text)
        place = row[:, None] * STRETCH + np.arange(-CONTEXT, STRETCH + CONTEXT)
        seen = (place >= 0) & (place < sizes[text][:, None])
        words = np.zeros(seen.shape)
        words[seen] = scores[(starts[text][:, None] + place)[seen]]
        ahead, back = self.messages(words, seen)
        odds = (ahead * back)[:, CONTEXT:-CONTEXT][real]
        return odds / (1 + odds)

    def score(self, probabilities: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Document scores from 0 to 1."""
        return _sigmoid(_evidence(probabilities, sizes) @ self.outcome)


def stretches(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How texts of ``sizes`` words fill rows of STRETCH places, none shared by two
    texts: the text of each row, and which places hold a word."""
    rows = -(-sizes // STRETCH)
    text = np.repeat(np.arange(len(sizes)), rows)
    row = np.arange(len(text)) - np.repeat(np.cumsum(rows) - rows, rows)
    filled = np.minimum(sizes[text] - row * STRETCH, STRETCH)
    return text, np.arange(STRETCH) < filled[:, None]


def _evidence(probabilities: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Per text: 1, the expected number of toxic words among those likely to be toxic
    (as a logarithm; small probabilities would add up in a long text), and the highest
    probability of any word."""
    text = np.repeat(np.arange(len(sizes)), sizes)
    most = np.zeros(len(sizes))
    np.maximum.at(most, text, probabilities)
    likely = np.where(probabilities > 0.5, probabilities, 0.0)
    return np.stack([np.ones(len(sizes)), np.log1p(np.bincount(text, likely, len(sizes))), most], axis=1)


def telling_words(texts: list[list[str]], toxic: np.ndarray) -> set[str]:
    """Words, and word beginnings with a trailing hyphen, that mark toxic texts.

    Occurrences after the same word count once, so copied passages don't make
    their words telling; for a beginning, the different words that have it count.
    It is telling when at least 4 in 5 of them are in toxic texts and chance would
    hardly do that for any word.
    """
    tokens = pd.DataFrame({
        "word": [w for t in texts for w in t], "before": [b for t in texts for b in ["", *t[:-1]]],
        "toxic": np.repeat(toxic, [len(t) for t in texts])})
    found: set[str] = set()
    if tokens.empty:
        return found
    tokens = tokens.drop_duplicates()
    different = tokens[["word", "toxic"]].drop_duplicates()
    for n in (None, *STARTS):
        part = tokens
        if n:
            part = different[different["word"].str.len() > n]
            part = part.assign(word=part["word"].str[:n] + "-")
        if part.empty:
            continue
        base = min(max(part["toxic"].mean(), 1e-6), 1 - 1e-6)
        uses = part.groupby("word")["toxic"].agg(["sum", "size"])
        share = (uses["sum"] / uses["size"]).clip(1e-9, 1 - 1e-9)
        surprise = uses["size"] * (share * np.log(share / base) + (1 - share) * np.log((1 - share) / (1 - base)))
        found.update(uses.index[(share >= 0.8) & (surprise > np.log(len(uses)) + 3)])
    return found


def train(texts: list[str], toxic: np.ndarray, rounds: int = 30) -> Tagger:
    """Find telling words in three quarters of the labelled texts, fit the field on the
    toxic ones and as many clean ones, and learn from the last quarter how document
    scores follow from it."""
    words = [_words(t) for t in texts]
    fit = np.arange(len(texts)) % 4 != 0
    telling = telling_words([w for w, f in zip(words, fit, strict=True) if f], toxic[fit])
    marked, clean = np.flatnonzero(fit & (toxic == 1)), np.flatnonzero(fit & (toxic != 1))
    chosen = np.concatenate([marked, clean[:max(len(marked), 100)]])
    tagger = Tagger()
    number: dict[str, int] = {}
    ids = np.array([number.setdefault(w, len(number)) for i in chosen for w in words[i]], np.int64)
    if not len(ids) or not telling:  # nothing to go by: no text is called toxic
        tagger.outcome = np.array([-3.0, 0.0, 0.0])
        return tagger
    tagger.common = frozenset(w for w, n in zip(number, np.bincount(ids), strict=True) if n >= 20)
    features = [_features(w, tagger.common) for w in number]
    owner = np.repeat(np.arange(len(features)), [len(f) for f in features])
    flat = np.concatenate(features)
    marks = np.array([w in telling or any(w[:n] + "-" in telling for n in STARTS if len(w) > n) for w in number])
    sizes = np.array([len(words[i]) for i in chosen])
    wanted = marks[ids] & np.repeat(toxic[chosen] == 1, sizes)
    _, real = stretches(sizes)
    truth = np.zeros(real.shape, bool)
    truth[real] = wanted
    pairs = real[:, 1:]
    moved = (2 * truth[:, :-1] + truth[:, 1:])[pairs]
    seen = np.bincount(moved, minlength=4)
    squares, squares_moves = np.full(WEIGHTS, 1e-3), np.full(4, 1e-3)
    padded = np.zeros(real.shape)
    for _ in range(rounds):  # AdaGrad on the likelihood of the marked tokens
        scores = np.bincount(owner, tagger.weights[flat], len(number))
        padded[real] = scores[ids]
        ahead, back = map(np.log, tagger.messages(padded, real))
        error = np.bincount(ids, wanted - _sigmoid((ahead + back)[real]), len(number))
        slope = np.bincount(flat, error[owner], WEIGHTS) - 0.01 * tagger.weights
        squares += slope ** 2
        tagger.weights += 0.5 * slope / np.sqrt(squares)
        before, after = ahead[:, :-1][pairs], (padded + back)[:, 1:][pairs]
        odds = np.stack([np.zeros_like(before), after, before, before + after]) + tagger.moves[:, None]
        odds = np.exp(odds - odds.max(axis=0))
        slope = seen - (odds / odds.sum(axis=0)).sum(axis=1) - 0.01 * tagger.moves
        squares_moves += slope ** 2
        tagger.moves += 0.2 * slope / np.sqrt(squares_moves)
    rest = [w for w, f in zip(words, fit, strict=True) if not f]
    sizes = np.array([len(t) for t in rest])
    known = {w: tagger.word_score(w) for w in {w for t in rest for w in t}}
    scores = np.array([known[w] for t in rest for w in t])
    evidence, target = _evidence(tagger.probabilities(scores, sizes), sizes), toxic[~fit]
    for _ in range(30):  # logistic regression by Newton's method, held near the defaults
        p = _sigmoid(evidence @ tagger.outcome)
        curve = (evidence * (p * (1 - p))[:, None]).T @ evidence + 0.1 * np.eye(3)
        step = np.linalg.solve(curve, evidence.T @ (target - p) - 0.1 * (tagger.outcome - Tagger().outcome))
        tagger.outcome = tagger.outcome + np.clip(step, -1, 1)
    return tagger


def trained_tagger(docs: DataFrame, labels: DataFrame, toxic_rows: int = 1000, clean_rows: int = 3000) -> Tagger:
    """A tagger from at most ``toxic_rows`` toxic and ``clean_rows`` clean documents of
    ``labels`` (doc_id, toxic), drawn by hash. Null labels and texts are left out."""
    chosen = [labels.where(F.col("toxic") == value).select(F.col("doc_id").alias("labelled_id"), "toxic")
              .distinct().orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(rows)
              for value, rows in ((1, toxic_rows), (0, clean_rows))]
    sample = F.broadcast(chosen[0].unionByName(chosen[1]))  # toxic_rows + clean_rows rows at most
    rows = (docs.join(sample, docs["doc_id"] == sample["labelled_id"]).where(docs["text"].isNotNull())
            .select("labelled_id", docs["text"], "toxic").toPandas().sort_values(["labelled_id", "text"]))
    return train(rows["text"].tolist(), rows["toxic"].to_numpy(dtype=float))


class _WordScores(dict):
    """The score of each word in each spelling. Words that are not common count by their
    first letters alone, so those that begin alike are worked out once."""

    def __init__(self, tagger: Tagger):
        super().__init__()
        self.tagger = tagger
        self.beginnings: dict[str, float] = {}

    def __missing__(self, word: str) -> float:
        lower = word.lower()
        if lower in self.tagger.common:
            score = self.tagger.word_score(lower)
        else:
            beginning = lower[:STARTS[-1] + 1]  # one letter more tells whether the word goes on
            score = self.beginnings.get(beginning)
            if score is None:
                self.beginnings[beginning] = score = self.tagger.word_score(lower)
        self[word] = score
        return score

    def forget(self, most: int) -> None:
        """Start anew with words, or with beginnings, when more than ``most`` are known."""
        for known in (self, self.beginnings):
            if len(known) > most:
                known.clear()


def _word_places(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all texts in a row, each different one stored once, and how many each
    text has."""
    parts = pc.split_pattern_regex(texts, BETWEEN_WORDS)
    words, text = parts.flatten(), pc.list_parent_indices(parts)
    real = pc.not_equal(words, "")  # a text that starts or ends with another character has an empty part there
    return words.filter(real).dictionary_encode(), np.bincount(text.filter(real), minlength=len(texts))


def _tagged(batches: Iterator[pa.RecordBatch], column: str,
            tagger: Tagger) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Runs of rows with the number of words of each, and the probability of every word to
    be toxic."""
    known = _WordScores(tagger)
    for batch in batches:
        for at in range(0, batch.num_rows, 200):
            part = batch.slice(at, 200)
            words, sizes = _word_places(part.column(column))
            known.forget(250_000)
            different = words.dictionary.to_numpy(zero_copy_only=False)
            scores = np.fromiter(map(known.__getitem__, different), float, len(different))
            yield part, sizes, tagger.probabilities(scores[words.indices], sizes)


def tag_documents(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """doc_id, toxicity ``score`` from 0 to 1 and the toxic ``spans`` (start and end in
    code points) of every row of ``docs`` (doc_id, text). A null text counts as empty;
    a text without words gets the score of one without toxic words."""
    model = docs.sparkSession.sparkContext.broadcast(tagger)

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sizes, found in _tagged(batches, "text", model.value):
            toxic = np.split(found > 0.5, np.cumsum(sizes)[:-1])
            spans = [_spans(t.as_py(), hits) if hits.any() else [] for t, hits in zip(part.column("text"), toxic, strict=True)]
            yield pa.record_batch([part.column(0), pa.array(model.value.score(found, sizes)),
                                   pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                                  names=["doc_id", "score", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tag, "doc_id long, score double, spans array<struct<start: long, end: long>>")


def _spans(text: str, toxic: np.ndarray) -> list[dict[str, int]]:
    """Where runs of toxic words begin and end."""
    spans: list[dict[str, int]] = []
    inside = False
    for word, hit in zip(WORD.finditer(text), toxic, strict=False):
        if hit and inside:
            spans[-1]["end"] = word.end()
        elif hit:
            spans.append({"start": word.start(), "end": word.end()})
        inside = hit
    return spans


def held_out(doc_id: Column) -> Column:
    """One document in five, whose labels are never learned from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def _learned(spark: SparkSession, root: str) -> Tagger:
    labels = read_table(spark, root, "labels", ["doc_id", "toxic"]).where(~held_out(F.col("doc_id")))
    return trained_tagger(read_table(spark, root, "documents", ["doc_id", "text"]), labels)


def drop_toxic(docs: DataFrame, root: str) -> DataFrame:
    """The rows of ``docs`` that a tagger trained on the labels under ``root`` scores
    below 0.5, in full. Each row is judged by its own text, whatever its doc_id."""
    return clean_rows(docs, _learned(docs.sparkSession, root))


def clean_rows(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """The rows of ``docs`` whose ``text`` scores below 0.5, with all their columns."""
    model = docs.sparkSession.sparkContext.broadcast(tagger)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sizes, found in _tagged(batches, "text", model.value):
            yield part.filter(pa.array(model.value.score(found, sizes) < 0.5))

    return docs.mapInArrow(keep, docs.schema)


def toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, and whether its label was held out."""
    scores = tag_documents(read_table(spark, root, "documents", ["doc_id", "text"]), _learned(spark, root))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
