"""Exact deduplication of documents by their full text.

Equal texts meet in three steps, so that a text with very many copies never
gathers in one task: each task first combines its own copies, then salted
groups merge what the tasks send, then the winners of all salts are combined.
Every step groups by the digest *and* the text itself, so two texts that share
a digest stay apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm.storage import stored
from pulsegrid.sources.tables import read_table

SALTS = 16

# What document_copies_job returns, in DuckDB's dialect.
DOCUMENT_COPIES_SQL = """
WITH t AS (SELECT doc_id, coalesce(text, '') AS text FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM t WINDOW same AS (PARTITION BY text)
"""


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def text_groups(rows: DataFrame) -> DataFrame:
    """One row per distinct text of ``rows`` (doc_id, text, digest): digest,
    text, the largest doc_id as ``keep_id``, and the number of rows."""
    salted = rows.withColumn("salt", F.spark_partition_id() % SALTS)
    merged = (salted.groupBy("digest", "text", "salt")
              .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("n")))
    return merged.groupBy("digest", "text").agg(
        F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))


def exact_copies(docs: DataFrame, digest=_sha256) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): doc_id, digest, the ``keep_id``
    of its group of equal texts (the largest doc_id) and the ``group_size``.

    A null text counts as empty. Rows that repeat a doc_id count one by one and
    share the result. A null doc_id is never kept unless the whole group has
    none. Other columns are ignored. ``digest`` maps the text column to a key;
    a weak one costs time, not correctness.
    """
    rows = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("digest", digest(F.col("text"))))
    groups = stored(text_groups(rows).drop("text"), "text-groups")
    shared = groups.groupBy("digest").count().where("count > 1").select("digest")
    if shared.isEmpty():  # full content was compared: each digest stands for one text
        return rows.select("doc_id", "digest").join(groups, "digest").select(
            "doc_id", "digest", "keep_id", "group_size")
    plain = groups.join(shared, "digest", "left_anti")
    clashing = text_groups(rows.join(shared, "digest", "left_semi"))
    return (rows.select("doc_id", "digest").join(plain, "digest")
            .select("doc_id", "digest", "keep_id", "group_size")
            .unionByName(rows.join(clashing, ["digest", "text"])
                         .select("doc_id", "digest", "keep_id", "group_size")))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each distinct text, with all its columns: that with the
    largest doc_id. A null text counts as empty; a row without a doc_id stays only if
    no copy has one. Of copies that share the largest doc_id any one stays.

    The other columns travel with the text through both merges, so the texts are not
    shuffled once more to be joined with the winners.
    """
    rest = F.struct(*[c for c in docs.columns if c != "text"])
    rows = docs.select(F.coalesce("text", F.lit("")).alias("text"),
                       F.struct(rest.alias("rest"), F.col("text").isNull().alias("is_null")).alias("row"))
    rows = rows.withColumns({"digest": _sha256(F.col("text")), "salt": F.spark_partition_id() % SALTS})
    latest = F.max_by("row", F.struct("row.rest.doc_id")).alias("row")  # a struct orders nulls first
    merged = rows.groupBy("digest", "text", "salt").agg(latest).groupBy("digest", "text").agg(latest)
    text = F.when(~F.col("row.is_null"), F.col("text")).alias("text")
    return merged.select(*[text if c == "text" else F.col("row.rest")[c].alias(c) for c in docs.columns])


def document_copies_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy of its text that stays, the number of copies
    and the SHA-256 of the text."""
    found = exact_copies(read_table(spark, root, "documents", ["doc_id", "text"]))
    return found.select("doc_id", "keep_id", "group_size",
                        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        F.col("digest").alias("text_sha256"))
