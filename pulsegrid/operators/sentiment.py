"""Lexicon sentiment scores (negative, neutral, positive, compound) per text.

The scoring follows the rule-based method of Hutto and Gilbert, "VADER: A
Parsimonious Rule-based Model for Sentiment Analysis of Social Media Text"
(ICWSM 2014), over a lexicon supplied as a table: word valences, adjusted for
capitals, degree modifiers in the three preceding words, negation in the three
preceding words, the contrastive "but", and exclamation and question marks.

Each text is tokenized in place; every token carries its three predecessors,
so no window or self-join is needed. Tokens are matched to the lexicon with a
join (Spark broadcasts a lexicon whose table is small), and the per-token scores
are summed per text. Tokens of a text stay in the partition of the text, so the
aggregation combines them map-side and the shuffle carries about one row per
text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Constants of the method: degree-modifier increment, capital-letter emphasis,
# negation scalar, normalisation constant, and punctuation amplifiers.
BOOST = 0.293
CAPS_BOOST = 0.733
NEGATION_SCALAR = -0.74
NORMALIZE_ALPHA = 15.0
EXCLAMATION_BOOST = 0.292
QUESTION_BOOST = 0.18
QUESTION_BOOST_MAX = 0.96
BUT_BEFORE, BUT_AFTER = 0.5, 1.5

# Word lists of the package vaderSentiment (MIT licence, see THIRD_PARTY.md).
# Degree modifiers that intensify the following sentiment word.
BOOSTERS_UP = [
    "absolutely", "amazingly", "awfully", "completely", "considerably", "decidedly", "deeply",
    "effing", "enormously", "entirely", "especially", "exceptionally", "extremely", "fabulously",
    "flipping", "flippin", "fricking", "frickin", "frigging", "friggin", "fully", "fucking",
    "greatly", "hella", "highly", "hugely", "incredibly", "intensely", "majorly", "more", "most",
    "particularly", "purely", "quite", "really", "remarkably", "so", "substantially",
    "thoroughly", "totally", "tremendously", "uber", "unbelievably", "unusually", "utterly",
    "very",
]
# Degree modifiers that dampen the following sentiment word.
BOOSTERS_DOWN = [
    "almost", "barely", "hardly", "kinda", "kindof", "less", "little", "marginally",
    "occasionally", "partly", "scarcely", "slightly", "somewhat", "sorta", "sortof",
]
# Words that negate the sentiment of the following words (and any word ending in n't).
NEGATIONS = [
    "aint", "arent", "cannot", "cant", "couldnt", "darent", "didnt", "doesnt", "ain't", "aren't",
    "can't", "couldn't", "daren't", "didn't", "doesn't", "dont", "hadnt", "hasnt", "havent",
    "isnt", "mightnt", "mustnt", "neither", "don't", "hadn't", "hasn't", "haven't", "isn't",
    "mightn't", "mustn't", "neednt", "needn't", "never", "none", "nope", "nor", "not",
    "nothing", "nowhere", "oughtnt", "shant", "shouldnt", "uhuh", "wasnt", "werent", "oughtn't",
    "shan't", "shouldn't", "uh-uh", "wasn't", "weren't", "without", "wont", "wouldnt", "won't",
    "wouldn't", "rarely", "seldom", "despite",
]

_EDGE_PUNCT = r"^[^\p{L}\p{N}']+|[^\p{L}\p{N}']+$"


def _key(word: Column) -> Column:
    """Lower-case word without leading and trailing punctuation."""
    return F.lower(F.regexp_replace(word, _EDGE_PUNCT, ""))


def _is_caps(word: Column) -> Column:
    return (word == F.upper(word)) & (word != F.lower(word))


def _is_negation(key: Column) -> Column:
    return F.coalesce(key.isin(*NEGATIONS) | key.endswith("n't"), F.lit(False))


def _booster(key: Column) -> Column:
    return (F.when(key.isin(*BOOSTERS_UP), F.lit(BOOST))
            .when(key.isin(*BOOSTERS_DOWN), F.lit(-BOOST)).otherwise(F.lit(0.0)))


def _count_char(text: Column, ch: str) -> Column:
    return F.coalesce(F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit(""))), F.lit(0))


def tokens(df: DataFrame, id_col: str, text_col: str, keep: list[str]) -> DataFrame:
    """One row per token with its lookup key, its three predecessors and the
    text-level facts the rules need. A text without tokens keeps one row with
    a null token."""
    words = F.filter(F.split(F.coalesce(F.col(text_col), F.lit("")), r"\s+"),
                     lambda w: F.length(w) > 0)
    staged = df.select(id_col, *keep, words.alias("_w"),
                       _count_char(F.col(text_col), "!").alias("_excl"),
                       _count_char(F.col(text_col), "?").alias("_quest"))
    staged = staged.withColumn("_keys", F.transform("_w", _key))
    mixed = F.exists("_w", _is_caps) & F.exists("_w", lambda w: ~_is_caps(w))

    def prev(arr: str, i: Column, back: int) -> Column:
        return F.when(i >= back, F.try_element_at(F.col(arr), i - back + 1))

    annotated = F.transform("_w", lambda w, i: F.struct(
        i.alias("pos"), w.alias("word"), F.element_at("_keys", i + 1).alias("key"),
        *[prev("_keys", i, b).alias(f"p{b}") for b in (1, 2, 3)],
        *[prev("_w", i, b).alias(f"w{b}") for b in (1, 2, 3)]))
    return staged.select(
        id_col, *keep, "_excl", "_quest", mixed.alias("_mixed"),
        F.array_position("_keys", "but").alias("_but"),
        F.inline_outer(annotated))


def token_scores(toks: DataFrame, lexicon: DataFrame, token_col: str = "token",
                 valence_col: str = "valence") -> DataFrame:
    """Each token's adjusted sentiment ``s`` (0 for words outside the lexicon)."""
    lex = lexicon.select(F.col(token_col).alias("key"), F.col(valence_col).alias("_v"))
    joined = toks.join(lex, "key", "left")
    v = F.coalesce(F.col("_v"), F.lit(0.0))
    sign = F.signum(v)
    caps = F.when(_is_caps(F.col("word")) & F.col("_mixed"), sign * CAPS_BOOST).otherwise(0.0)
    boosted = v + caps
    for back, damp in ((1, 1.0), (2, 0.95), (3, 0.9)):
        b = _booster(F.col(f"p{back}"))
        b = F.when(v < 0, -b).otherwise(b)
        b = b + F.when((b != 0) & _is_caps(F.col(f"w{back}")) & F.col("_mixed"),
                       sign * CAPS_BOOST).otherwise(0.0)
        boosted = boosted + F.coalesce(b * damp, F.lit(0.0))
    negated = _is_negation(F.col("p1")) | _is_negation(F.col("p2")) | _is_negation(F.col("p3"))
    s = F.when(negated, boosted * NEGATION_SCALAR).otherwise(boosted)
    position = F.col("pos") + 1
    s = (F.when((F.col("_but") > 0) & (position < F.col("_but")), s * BUT_BEFORE)
         .when((F.col("_but") > 0) & (position > F.col("_but")), s * BUT_AFTER).otherwise(s))
    return joined.withColumn("s", F.when(F.col("word").isNull(), None).when(v == 0, 0.0).otherwise(s))


def sentiment_scores(df: DataFrame, lexicon: DataFrame, id_col: str = "note_id",
                     text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``neg``, ``neu``, ``pos`` (shares of sentiment mass) and ``compound``
    (normalised total in [-1, 1]) per text; an empty or null text scores 0."""
    keep = keep or []
    scored = token_scores(tokens(df, id_col, text_col, keep), lexicon)
    s = F.col("s")
    per_text = scored.groupBy(id_col, *keep, "_excl", "_quest").agg(
        F.coalesce(F.sum(s), F.lit(0.0)).alias("total"),
        F.coalesce(F.sum(F.when(s > 0, s + 1)), F.lit(0.0)).alias("pos_sum"),
        F.coalesce(F.sum(F.when(s < 0, s - 1)), F.lit(0.0)).alias("neg_sum"),
        F.count(F.when(s == 0, 1)).alias("neu_n"))
    quest = F.col("_quest")
    punct = (F.least(F.col("_excl"), F.lit(4)) * EXCLAMATION_BOOST
             + F.when(quest > 3, F.lit(QUESTION_BOOST_MAX))
             .when(quest > 1, quest * QUESTION_BOOST).otherwise(0.0))
    total = F.col("total")
    total = F.when(total > 0, total + punct).when(total < 0, total - punct).otherwise(total)
    compound = F.when(total == 0, 0.0).otherwise(
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), total / F.sqrt(total * total + NORMALIZE_ALPHA))))
    pos_sum = F.when(F.col("pos_sum") > -F.col("neg_sum"), F.col("pos_sum") + punct).otherwise(F.col("pos_sum"))
    neg_sum = F.when(F.col("pos_sum") < -F.col("neg_sum"), F.col("neg_sum") - punct).otherwise(F.col("neg_sum"))
    mass = pos_sum + F.abs(neg_sum) + F.col("neu_n")

    def share(x: Column) -> Column:
        return F.when(mass > 0, F.abs(x) / mass).otherwise(0.0)

    return per_text.select(id_col, *keep, share(neg_sum).alias("neg"),
                           share(F.col("neu_n").cast("double")).alias("neu"),
                           share(pos_sum).alias("pos"), compound.alias("compound"))
