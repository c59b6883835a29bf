"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept, as a written table, and
works on all of them. All stages but the last return the columns of ``documents``;
the source mix adds each document's place in the mixed order, which packing follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsegrid.llm.exact import drop_exact_copies
from pulsegrid.llm.mixing import mixed_documents
from pulsegrid.llm.nearcopies import drop_near_copies
from pulsegrid.llm.packing import packed_documents, vocabulary_path
from pulsegrid.llm.storage import stored
from pulsegrid.llm.toxicity import drop_toxic
from pulsegrid.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Toxic documents go."""
    return drop_toxic(docs, sf_dir)


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts one stays."""
    return drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of texts that differ in little one stays."""
    return drop_near_copies(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents get an order, ``mixed_place``, in which small sources have more than
    their share, until they run out; nothing is dropped."""
    return mixed_documents(docs, place="mixed_place")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2,048 tokens, which are
    numbered in the mixed order."""
    return packed_documents(docs, vocabulary_path(), order="mixed_place")


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents under ``sf_dir``; each result but the last is
    written to the shared work folder and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
