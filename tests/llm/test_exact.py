from corpora import documents, odd_texts
from frames import assert_same, duck
from pyspark.sql import functions as F

from pulsegrid.llm import exact


def test_matches_reference_sql(spark, data_dir):
    for scale in ("sf0.01", "odd"):
        if (data_dir / scale).is_dir():
            got = exact.document_copies_job(spark, str(data_dir / scale))
            assert_same(got, duck(exact.DOCUMENT_COPIES_SQL, data_dir / scale, ["documents"]))


def test_texts_that_share_a_digest_stay_apart(spark):
    docs = documents(spark, odd_texts())
    strong = {tuple(r)[:1] + tuple(r)[2:] for r in exact.exact_copies(docs).collect()}
    weak = {tuple(r)[:1] + tuple(r)[2:]
            for r in exact.exact_copies(docs, digest=lambda t: F.length(t).cast("string")).collect()}
    assert strong == weak


def test_one_copy_stays_with_all_columns(spark):
    texts = odd_texts()
    docs = documents(spark, texts, extra=True)
    kept = exact.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    last = {t or "": i for i, t in enumerate(texts)}
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(last.values())


def test_empty_table(spark):
    docs = documents(spark, ["x"]).limit(0)
    assert exact.exact_copies(docs).count() == 0 == exact.drop_exact_copies(docs).count()


def test_one_row_stays_of_each_text_even_without_a_doc_id(spark):
    docs = spark.createDataFrame([(None, "a"), (1, "a"), (None, "b"), (None, "b"), (2, None), (2, None), (0, "")],
                                 "doc_id long, text string")
    kept = {tuple(r) for r in exact.drop_exact_copies(docs).collect()}
    assert kept == {(1, "a"), (None, "b"), (2, None)} and exact.drop_exact_copies(docs).count() == 3
