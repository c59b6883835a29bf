"""Fill-in-the-middle texts: a document's middle moves behind its end, so that a
language model learns to fill gaps.

Cuts fall between units: runs of the letters A-Z and a-z, or any one other character. A
single match of all units keeps the end of each, which gives their number and both cuts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.sources.tables import read_table

UNITS = regex.compile(r"([A-Za-z]++|[^A-Za-z])*+")
PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
PLAIN_PERCENT = 10         # texts left as they are
SUFFIX_FIRST_PERCENT = 20  # of the others, those whose suffix comes first


def rearranged(text: str, key: str) -> tuple[int, str, int | None, int | None, str]:
    """The number of units of ``text``, its form, the lengths of prefix and middle (None
    if plain) and the output. ``key`` decides, so that a rerun decides alike."""
    ends = UNITS.fullmatch(text).ends(1)
    n = len(ends)
    digest = hashlib.sha256(key.encode()).hexdigest()
    first, second, plain, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or plain % 100 >= 100 - PLAIN_PERCENT or any(mark in text for mark in MARKS):
        return n, "plain", None, None, text
    a, b = (ends[units - 1] if units else 0 for units in sorted((first % (n + 1), second % (n + 1))))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < SUFFIX_FIRST_PERCENT:
        return n, "spm", a, b - a, "".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle))
    return n, "psm", a, b - a, "".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): doc_id, the number of units ``n``, the
    ``form`` (plain; psm: prefix, suffix, middle; spm: suffix, prefix, middle),
    ``prefix_chars`` and ``middle_chars`` (null if plain), and the ``output`` text.

    A null text counts as empty, and empty texts stay plain. So do texts that hold a
    mark, since their output could not be taken apart again. ``seed`` and doc_id decide
    the cuts: rows with the same doc_id share their draw, also those without one. Other
    columns are ignored.
    """
    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [rearranged(text or "", f"{seed}:{'' if doc is None else doc}")
                    for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)]
            made = zip(*rows, strict=True) if rows else [()] * 5
            types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
            yield pa.record_batch([batch.column(0), *(pa.array(c, t) for c, t in zip(made, types, strict=True))],
                                  names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rearrange, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` of."""
    parts = F.split(output, "|".join(MARKS), -1)  # the first is empty: an output starts with a mark
    one, two, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return (F.when(form == "psm", F.concat(one, middle, two))
            .when(form == "spm", F.concat(two, middle, one)).otherwise(output))


def fill_in_middle_job(spark: SparkSession, root: str) -> DataFrame:
    """How every document was cut, with the SHA-256 of its output and of the text that
    the output gives back."""
    made = fill_in_middle(read_table(spark, root, "documents", ["doc_id", "text"]))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
