"""Sentiment scores against a brute-force Python scorer of the same rules,
and note messages by round trip."""

import json
import math
import re

import pyarrow.parquet as pq
import pytest

from pulsegrid.operators import sentiment as S
from pulsegrid.plans import text as Tx

_EDGE = re.compile(r"^[^\w']+|[^\w']+$")


def _key(w):
    return _EDGE.sub("", w).lower() if w is not None else None


def _caps(w):
    return w is not None and w == w.upper() and w != w.lower()


def _neg(k):
    return k is not None and (k in S.NEGATIONS or k.endswith("n't"))


def _boost(k):
    if k in S.BOOSTERS_UP:
        return S.BOOST
    if k in S.BOOSTERS_DOWN:
        return -S.BOOST
    return 0.0


def brute_force(text, lexicon):
    """Per-text scores computed word by word in Python."""
    words = [w for w in re.split(r"\s+", text or "") if w]
    keys = [_key(w) for w in words]
    mixed = any(_caps(w) for w in words) and any(not _caps(w) for w in words)
    but = keys.index("but") + 1 if "but" in keys else 0
    scores = []
    for i, w in enumerate(words):
        v = lexicon.get(keys[i], 0.0)
        if v == 0:
            scores.append(0.0)
            continue
        sign = math.copysign(1.0, v)
        s = v + (sign * S.CAPS_BOOST if _caps(w) and mixed else 0.0)
        for back, damp in ((1, 1.0), (2, 0.95), (3, 0.9)):
            if i - back < 0:
                continue
            b = _boost(keys[i - back])
            if v < 0:
                b = -b
            if b != 0 and _caps(words[i - back]) and mixed:
                b += sign * S.CAPS_BOOST
            s += b * damp
        if any(i - back >= 0 and _neg(keys[i - back]) for back in (1, 2, 3)):
            s *= S.NEGATION_SCALAR
        if but and i + 1 < but:
            s *= S.BUT_BEFORE
        elif but and i + 1 > but:
            s *= S.BUT_AFTER
        scores.append(s)
    excl, quest = (text or "").count("!"), (text or "").count("?")
    punct = min(excl, 4) * S.EXCLAMATION_BOOST + (
        S.QUESTION_BOOST_MAX if quest > 3 else quest * S.QUESTION_BOOST if quest > 1 else 0.0)
    total = sum(scores)
    total = total + punct if total > 0 else total - punct if total < 0 else total
    compound = 0.0 if total == 0 else max(-1.0, min(1.0, total / math.sqrt(total * total + S.NORMALIZE_ALPHA)))
    pos = sum(s + 1 for s in scores if s > 0)
    neg = sum(s - 1 for s in scores if s < 0)
    neu = sum(1 for s in scores if s == 0)
    if pos > -neg:
        pos += punct
    elif pos < -neg:
        neg -= punct
    mass = pos + abs(neg) + neu
    share = (lambda x: abs(x) / mass) if mass > 0 else (lambda x: 0.0)
    return share(neg), share(neu), share(pos), compound


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sentiment_matches_brute_force(spark, data_dir, scale):
    root = data_dir / scale
    lexicon = {r["token"]: r["valence"] for r in pq.read_table(root / "lexicon.parquet").to_pylist()}
    notes = pq.read_table(root / "notes.parquet").to_pylist()
    got = {r.note_id: (r.neg, r.neu, r.pos, r.compound) for r in Tx.sentiment_job(spark, str(root)).collect()}
    assert len(got) == len(notes)
    for n in notes:
        want = brute_force(n["text"], lexicon)
        assert all(abs(a - b) < 1e-9 for a, b in zip(got[n["note_id"]], want)), (n["text"], got[n["note_id"]], want)


def test_sentiment_rules_on_made_up_sentences(spark):
    # Made-up sentences exercising each rule.
    lexicon = spark.createDataFrame([("good", 1.9), ("bad", -2.5), ("great", 3.1)], "token string, valence double")
    texts = ["good", "not good", "very good", "GOOD food here", "good but bad", "good!!!", "", None,
             "isn't it great??", "barely bad"]
    df = spark.createDataFrame(list(enumerate(texts)), "note_id long, text string")
    got = {r.note_id: (r.neg, r.neu, r.pos, r.compound) for r in S.sentiment_scores(df, lexicon).collect()}
    lex = {"good": 1.9, "bad": -2.5, "great": 3.1}
    for i, t in enumerate(texts):
        assert all(abs(a - b) < 1e-9 for a, b in zip(got[i], brute_force(t, lex))), t
    assert got[1][3] < 0 < got[0][3] < got[2][3]
    assert got[6] == (0.0, 0.0, 0.0, 0.0) and got[7] == (0.0, 0.0, 0.0, 0.0)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_note_messages_round_trip(spark, data_dir, scale):
    root = data_dir / scale
    msgs = Tx.note_messages(spark, str(root)).collect()
    notes = pq.read_table(root / "notes.parquet").to_pylist()
    assert len(msgs) == len(notes)
    assert len({m.key for m in msgs}) == len(msgs)
    assert all(re.fullmatch(r"[0-9a-f-]{36}", m.key) and m.topic == "test" for m in msgs)
    assert sorted((json.loads(m.value).get("data") or "") for m in msgs) == sorted(
        (n["text"] or "") for n in notes)


def test_streamed_sentiment_equals_batch(spark, data_dir):
    root = str(data_dir / "odd")
    from frames import assert_same
    assert_same(Tx.sentiment_stream_job(spark, root).select("note_id", "patient_id", "neg", "neu", "pos", "compound"),
                Tx.sentiment_job(spark, root).toPandas())
