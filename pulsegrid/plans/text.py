"""Patient notes: sentiment scores and text messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.operators.messages import encode_text
from pulsegrid.operators.sentiment import sentiment_scores
from pulsegrid.session import job_dir
from pulsegrid.sinks.lake import read_batches
from pulsegrid.sinks.topics import publish, read_published
from pulsegrid.sources.tables import read_table, stream_table
from pulsegrid.streaming.runner import run_stream


def sentiment_job(spark: SparkSession, root: str) -> DataFrame:
    """Negative, neutral, positive and compound sentiment of every patient note
    over the supplied lexicon table."""
    notes = read_table(spark, root, "notes", ["note_id", "patient_id", "text"], parse_heavy=True)
    return sentiment_scores(notes, read_table(spark, root, "lexicon"), "note_id", "text",
                            keep=["patient_id"])


def sentiment_stream_job(spark: SparkSession, root: str, run_id: str | None = None,
                         trigger: str | None = "availableNow") -> DataFrame:
    """The same scores for notes arriving as files, scored per micro-batch
    (the lexicon join and per-text sums are batch operations, so each batch
    is scored whole in ``foreachBatch``)."""
    work = job_dir(spark, "sentiment_stream_job", run_id)
    lexicon = read_table(spark, root, "lexicon")

    def scores_of(notes: DataFrame) -> DataFrame:
        return sentiment_scores(notes.select("note_id", "patient_id", "text"), lexicon,
                                keep=["patient_id"])

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        scores_of(batch).write.mode("overwrite").parquet(f"{work}/scores/batch={batch_id}")

    run_stream(stream_table(spark, root, "notes"), f"{work}/checkpoint", score_batch,
               mode="append", trigger=trigger)
    schema = scores_of(read_table(spark, root, "notes")).schema
    return read_batches(spark, f"{work}/scores", schema)


def note_messages(spark: SparkSession, root: str, run_id: str | None = None,
                  topic: str = "test") -> DataFrame:
    """Each note's text in a one-field ``{"data": ...}`` document under a fresh
    random key, published to the text topic. Returns the messages as
    published (keys are drawn once)."""
    target = f"{job_dir(spark, 'note_messages', run_id)}/topics"
    publish(encode_text(read_table(spark, root, "notes", ["text"], parse_heavy=True), "text"),
            target, topic)
    msgs = read_published(spark, target, topic)
    return msgs.select(F.col("key").cast("string").alias("key"),
                       F.col("value").cast("string").alias("value"), "topic")
