import random
from collections import Counter
from math import log2
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from corpora import documents, odd_texts, prose

from pulsegrid.llm import lmscore
from pulsegrid.llm.storage import stored


def expected_scores(texts, good):
    """The same models from plain counters of all words and pairs."""
    lists = [(t or "").split() for t in texts]  # test texts hold ASCII white space only
    lists = [[*ws, "<end>"] if ws else [] for ws in lists]
    total, size = sum(map(len, lists)), sum(len(lists[i]) for i in good)
    start, kinds = "<end>", len({w for ws in lists for w in ws})
    models = []
    for chosen, scale in ((good, 1.0), (range(len(lists)), size / total)):
        pairs, words = Counter(), Counter()
        for i in chosen:
            words.update(lists[i])
            pairs.update(zip([start, *lists[i]], lists[i]))
        models.append((pairs, words, scale))

    def bits(model, before, word):
        pairs, words, scale = model
        alone = (words[word] * scale + 1) / (size + kinds)
        return -log2((pairs[before, word] * scale + lmscore.SMOOTHING * alone)
                     / (words[before] * scale + lmscore.SMOOTHING))

    return [sum(bits(models[0], b, w) - bits(models[1], b, w) for b, w in zip([start, *ws], ws)) / max(1, len(ws))
            for ws in lists]


@pytest.mark.parametrize("share", [1, 30, 1000, lmscore.SHARE])
def test_scores_match_plain_counters(spark, share):
    texts = [prose(i, 200) if i % 2 else "zq xw " * 200 for i in range(40)] + odd_texts()
    docs = documents(spark, texts, extra=True)
    rows = lmscore.score_documents(docs, docs.where("doc_id % 2 = 1 AND doc_id < 30"), share).collect()
    got = {r["doc_id"]: r for r in rows}
    assert len(rows) == len(got) == len(texts)
    assert [got[i]["score"] for i in range(len(texts))] == pytest.approx(
        expected_scores(texts, range(1, 30, 2)), abs=1e-9)
    assert [got[i]["n_words"] for i in range(len(texts))] == [len((t or "").split()) for t in texts]
    assert max(got[i]["score"] for i in (31, 33, 35)) < min(got[i]["score"] for i in (30, 32, 34))


def test_a_rare_word_of_good_documents_tells(spark):
    texts = [prose(i, 200) for i in range(40)]
    texts[1] += " quasar"
    texts += ["ban quasar", "ban pulsar"]  # one is known from a good document, one from nowhere else
    docs = documents(spark, texts)
    got = {r["doc_id"]: r["score"] for r in lmscore.score_documents(docs, docs.where("doc_id < 20"), share=100).collect()}
    assert got[40] < got[41] - 0.1


def test_repeated_rows_empty_tables_and_no_target(spark):
    docs = documents(spark, ["a b c", "a b c d", None])
    twice = docs.unionByName(docs).unionByName(docs.selectExpr("NULL AS doc_id", "text", "lang", "source", "n_chars"))
    rows = lmscore.score_documents(twice, docs.where("doc_id = 1")).collect()
    assert len(rows) == 9 and sorted(r["n_words"] for r in rows) == [0, 0, 0, 3, 3, 3, 4, 4, 4]
    assert {r["score"] for r in lmscore.score_documents(docs, docs.limit(0)).collect()} == {0.0}
    assert lmscore.score_documents(docs.limit(0), docs).count() == 0


def test_many_groups_of_pairs_give_the_same_scores(spark, monkeypatch):
    monkeypatch.setattr(lmscore, "BUCKET_WORDS", 500)
    texts = [prose(i, 300) + f" rare{i // 2} rare{i // 3}" for i in range(40)]
    docs = documents(spark, texts)
    got = {r["doc_id"]: r["score"] for r in lmscore.score_documents(docs, docs.where("doc_id < 15"), share=200).collect()}
    assert [got[i] for i in range(len(texts))] == pytest.approx(expected_scores(texts, range(15)), abs=1e-9)


def test_kept_tables_are_not_much_larger_than_the_texts(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(lmscore, "stored", lambda df, name: kept.append(stored(df, name)) or kept[-1])
    rng = random.Random(1)
    texts = [" ".join(f"word{rng.randrange(5000)}" for _ in range(2000)) for _ in range(100)]  # hardly a pair repeats
    docs = documents(spark, texts)
    assert lmscore.score_documents(docs, docs.where("doc_id < 50")).count() == len(texts)
    files = [Path(unquote(urlparse(f).path)) for df in kept for f in df.inputFiles()]
    assert files and sum(f.stat().st_size for f in files) < 1.5 * sum(map(len, texts))
