import re

import numpy as np
import pyarrow as pa
import pytest
from corpora import documents, odd_texts, prose

from pulsegrid.llm import overlap


def shingles(text, size):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(words[i:i + size]) for i in range(max(len(words) - size, 0) + 1)} if words else set()


def plain(texts, size, percent):
    """Every pair compared."""
    sets = [shingles(t, size) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and group[i] != group[j] and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}


def edited(base, seed, edits):
    rng = np.random.default_rng(seed)
    words = base.split()
    for at in rng.integers(0, len(words), edits):
        words[at] = f"w{rng.integers(9**9)}"
    return " ".join(words)


def corpus():
    texts = odd_texts()[:7] + odd_texts()[8:] + ["A b", "a B", "a b c", "\x1ca b c", "À b c", "à b c"]
    for i in range(40):  # from near copies to texts that share about half
        texts += [edited(prose(i % 8, 12 + 30 * (i % 8)), i, i % 6), edited(prose(9, 200), i, 1 + i // 4)]
    return texts


def found(spark, texts, **how):
    rows = overlap.similar_documents(documents(spark, texts, extra=True).repartition(4), **how).collect()
    assert len(rows) == len(texts)
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows}


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_matches_brute_force(spark, words, percent):
    texts = corpus()
    expected = plain(texts, words, percent)
    assert found(spark, texts, words=words, percent=percent) == expected
    assert 20 < len({c for _, c in expected.values()}) < len(texts) - 20


def test_large_groups_are_cut_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(overlap, "BLOCK_DOCS", 6)
    monkeypatch.setattr(overlap, "PILOTS", 2)
    texts = [edited(prose(9, 200), i, 1 + i // 9) for i in range(90)]
    assert found(spark, texts, words=3, percent=90) == plain(texts, 3, 90)


def test_similar_sets_share_a_key():
    rng = np.random.default_rng(4)
    for percent in (90, 80, 50):
        for size in [*range(1, 40), 100, 1000]:
            a = rng.integers(0, 2**63, size).astype(np.uint64)
            gone = rng.integers(0, size * (100 - percent) // 100 + 1)  # the union has what is common and what is not
            union = int((size - gone) * 100 // percent)
            b = np.r_[a[gone:], rng.integers(0, 2**63, max(union - size, 0)).astype(np.uint64)]
            assert 100 * (size - gone) >= percent * (size + len(b) - (size - gone))
            keys, owners = overlap.part_keys(np.r_[a, b], np.array([size, len(b)]), percent)
            assert set(a) == set(b) or set(keys[owners == 0]) & set(keys[owners == 1])


def test_words_part_at_ascii_white_space_alone():
    _, n = overlap.shingle_sets(pa.array(["a\x0bb\x0cc d\te\r\nf", "a\x1cb\x85c\xa0d", " ", "", "a a a a"]), 1)
    assert n.tolist() == [6, 1, 0, 0, 1]


def test_repeated_rows_no_doc_id_and_an_empty_table(spark):
    text = prose(1, 50)
    docs = spark.createDataFrame([(None, text), (None, text), (5, text), (5, text), (5, "other words"), (5, None),
                                  (None, edited(text, 1, 1)), (3, text + " end")], "doc_id long, text string")
    rows = overlap.similar_documents(docs, words=3, percent=80).collect()
    assert sorted((r["doc_id"] or 0, r["n_shingles"], r["component_id"]) for r in rows) == [
        (0, 48, 3), (0, 48, 3), (0, 48, 3), (3, 49, 3), (5, 0, 5), (5, 1, 5), (5, 48, 3), (5, 48, 3)]
    assert overlap.similar_documents(docs.limit(0)).count() == 0
