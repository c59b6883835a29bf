import hashlib
import re

from corpora import documents, odd_texts, prose
from pyspark.sql import functions as F

from pulsegrid.llm import passages


def plain(texts, size=13):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    first = {}
    for doc, own in enumerate(words):
        for i in range(len(own) - size + 1):
            first.setdefault(tuple(own[i:i + size]), doc)
    result = {}
    for doc, own in enumerate(words):
        gone = set()
        for i in range(len(own) - size + 1):
            if first[tuple(own[i:i + size])] < doc:
                gone.update(range(i, i + size))
        kept = " ".join(w for i, w in enumerate(own) if i not in gone)
        result[doc] = (len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return result


def check(spark, texts):
    rows = passages.without_repeats(documents(spark, texts, extra=True).repartition(4)).withColumn(
        "sha", F.sha2("kept", 256)).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["sha"]) for r in rows} == plain(texts)
    for r in rows:
        assert sum(p["end"] - p["start"] for p in r["passages"]) == r["n_removed"]


def test_matches_brute_force(spark):
    shared = [prose(i, 60) for i in range(6)]
    texts = odd_texts()
    for i in range(80):
        a, b = 3 * i % 40, 20 + 7 * i % 40
        texts.append(f"{prose(200 + i, i % 17)} {shared[i % 6][a:a + 150]}\n{shared[(i + 1) % 6][:b * 4]} {prose(i, 5)}")
    check(spark, texts)


def test_repeats_within_one_document_and_at_its_edges(spark):
    line = prose(9, 13)
    check(spark, [f"{line} {line} {line}", line, f"x {line}", f"{line} x", line.rsplit(" ", 1)[0], "a " * 50, "a " * 14])


def test_empty_table_and_rows_without_a_doc_id(spark):
    assert passages.without_repeats(documents(spark, ["x"]).limit(0)).count() == 0
    text = prose(1, 20)
    docs = spark.createDataFrame([(None, text), (1, text), (2, text)], "doc_id long, text string")
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in passages.without_repeats(docs).collect()) == [(0, 0), (1, 0), (2, 20)]
