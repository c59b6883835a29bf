import hashlib
import re

from corpora import documents, odd_texts, prose
from pyspark.sql import functions as F

from pulsegrid.llm import infill


def plain(doc, text):
    """Step by step, from a list of units."""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    key = hashlib.sha256(f"1:{doc}".encode()).hexdigest()
    h = [int(key[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    i, j = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:i]), "".join(units[i:j]), "".join(units[j:])
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_matches_a_list_of_units_and_gives_the_text_back(spark):
    texts = [*odd_texts(), "a<P>b", "<", "<P", "P>x<", "\n", *(f"{prose(i, i)}, <S {i}>\r\n" for i in range(80))]
    made = infill.fill_in_middle(documents(spark, texts, extra=True).repartition(3))
    rows = made.withColumn("text", infill.restored(F.col("output"), F.col("form"))).collect()
    assert {r["doc_id"]: tuple(r)[1:6] for r in rows} == {i: plain(i, t or "") for i, t in enumerate(texts)}
    assert {r["doc_id"]: r["text"] for r in rows} == {i: t or "" for i, t in enumerate(texts)}
    assert {r["form"] for r in rows} == {"plain", "psm", "spm"}


def test_repeated_rows_no_doc_id_and_an_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (7, "a b c"), (7, "a b c")], "doc_id long, text string")
    rows = infill.fill_in_middle(docs).collect()
    assert len(rows) == 4 and len(set(rows)) == 2
    assert infill.fill_in_middle(docs.limit(0)).count() == 0
