from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from corpora import documents, odd_texts, prose

import corpus_pipeline
from pulsegrid.llm import toxicity


def tagger(rng):
    return toxicity.Tagger(moves=rng.normal(size=4))


def test_marginals_match_enumeration():
    rng = np.random.default_rng(1)
    for n in range(1, 9):
        model, scores = tagger(rng), rng.normal(size=n) * 2
        weight, toxic = 0.0, np.zeros(n)
        for tags in product((0, 1), repeat=n):
            w = np.exp(np.dot(tags, scores) + sum(model.moves[2 * a + b] for a, b in zip(tags, tags[1:])))
            weight, toxic = weight + w, toxic + w * np.array(tags)
        assert model.probabilities(scores, np.array([0, n, 0])) == pytest.approx(toxic / weight)


def test_beginnings_are_told_from_different_words_only(monkeypatch):
    # Made-up words, each repeated in its text.
    letters = "abcdefghijklmnopqrstuvwxyz"
    texts = [[f"grumb{c}x" for c in letters] * 50, [f"{c}{c}plain" for c in letters] * 50]
    assign, rows = toxicity.pd.DataFrame.assign, []
    monkeypatch.setattr(toxicity.pd.DataFrame, "assign", lambda self, **new: rows.append(len(self)) or assign(self, **new))
    assert toxicity.telling_words(texts, np.array([1.0, 0.0])) == {"grum-", "grumb-"}
    assert rows == [52, 52, 52]


def test_long_texts_are_judged_as_one_chain(monkeypatch):
    rng = np.random.default_rng(2)
    sizes = np.array([700, 1, 128, 0, 129, 300])
    for _ in range(5):
        model, scores = tagger(rng), rng.normal(size=sizes.sum()) * 2
        cut = model.probabilities(scores, sizes)
        monkeypatch.setattr(toxicity, "STRETCH", 1000)
        assert cut == pytest.approx(model.probabilities(scores, sizes), abs=1e-4)
        monkeypatch.undo()


def test_each_different_word_is_looked_up_once():
    texts = ["no no NO, no!", None, "", " 1_2 ", "über-no\nстрашно", "no"] + [t for t in odd_texts() if t]
    words, sizes = toxicity._word_places(pa.array(texts).slice(1))
    expected = [toxicity.WORD.findall(t or "") for t in texts[1:]]
    assert sizes.tolist() == [len(found) for found in expected]
    assert words.to_pylist() == [w for found in expected for w in found]
    assert len(words.dictionary) == len(set(words.to_pylist()))


def test_words_have_the_same_characters_in_every_step():
    characters = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    _, sizes = toxicity._word_places(pa.array(characters))
    assert sizes.tolist() == [len(toxicity.WORD.findall(c)) for c in characters]


def test_words_that_begin_alike_are_scored_once(monkeypatch):
    weights = np.random.default_rng(3).normal(size=toxicity.WEIGHTS)
    model = toxicity.Tagger(weights=weights, common=frozenset({"grumbol"}))
    words = ["grumbol", "grumbols", "Grumbolish", "GRUMBOLS", "grumbo", "grumb", "grum", "gru", "\u0130grumbol"]
    expected, asked, score = [model.word_score(w.lower()) for w in words], [], model.word_score
    monkeypatch.setattr(model, "word_score", lambda word: asked.append(word) or score(word))
    known = toxicity._WordScores(model)
    assert [known[w] for w in words * 2] == expected * 2
    assert len(asked) == len(words) - 2


def labelled(spark, path, texts, toxic):
    docs = documents(spark, texts)
    docs.write.parquet(f"{path}/documents.parquet")
    rows = [(i, None, t) for i, t in enumerate(toxic)]
    spark.createDataFrame(rows, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return docs


def test_rows_are_kept_or_dropped_one_by_one(spark, tmp_path):
    # Made-up insults stand for toxic words.
    texts = [prose(i, 60) + (f" {prose(i, 2)} grumbol {prose(i + 1, 1)} snarkle" if i % 4 == 0 else "") for i in range(400)]
    docs = labelled(spark, tmp_path, texts, [int(i % 4 == 0) for i in range(400)])
    same = [(d, t) for d in (None, 7) for t in (texts[0], texts[1], texts[2], None, "", texts[2])]
    table = spark.createDataFrame([(d, t, "en", 5) for d, t in same], "doc_id long, text string, lang string, score int")
    kept = toxicity.drop_toxic(table, str(tmp_path))
    assert kept.columns == table.columns
    assert sorted(map(str, kept.collect())) == sorted(map(str, table.where(f"text IS NULL OR text <> '{texts[0]}'").collect()))
    assert toxicity.drop_toxic(docs, str(tmp_path)).count() == 300


@pytest.mark.parametrize("texts", [[], ["", None, "  "], odd_texts()[:7] + odd_texts()[8:]])
def test_odd_and_empty_tables_pass_through_all_stages(spark, tmp_path, texts):
    docs = labelled(spark, tmp_path, [*texts, "x"], [None] * len(texts)).where(f"doc_id < {len(texts)}")
    docs.write.mode("overwrite").parquet(f"{tmp_path}/only/documents.parquet")
    spark.read.parquet(f"{tmp_path}/labels.parquet").write.parquet(f"{tmp_path}/only/labels.parquet")
    scores = toxicity.toxicity_job(spark, f"{tmp_path}/only").collect()
    assert len(scores) == len(texts) and all(r["predicted"] == 0 for r in scores)
    packed = corpus_pipeline.run(spark, f"{tmp_path}/only").collect()
    assert len({r["doc_id"] for r in packed}) <= len(texts) and bool(packed) == bool(texts)
