"""Publishing rows to message topics.

Rows are first encoded as ``key``/``value`` text (see
:mod:`pulsegrid.operators.messages`). ``publish`` writes one micro-batch or one
batch result:

* ``kafka``: Spark's Kafka writer (at least once; readers identify a message
  by its content key);
* ``files``: Parquet under ``<target>/topic=<name>/batch_id=<n>``. Such a folder
  appears complete or not at all, and one that exists is left alone: a micro-batch
  replayed after a failure adds nothing, and stream readers see no file twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsegrid.sinks.lake import ensure_folder, fs_path, path_exists

MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("topic", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])


def _as_messages(df: DataFrame) -> DataFrame:
    if "key" not in df.columns:
        df = df.withColumn("key", F.lit(None).cast("string"))
    stamp = F.col("timestamp") if "timestamp" in df.columns else F.current_timestamp()
    return df.select(F.col("key").cast("binary").alias("key"),
                     F.col("value").cast("binary").alias("value"),
                     stamp.cast("timestamp").alias("timestamp"),
                     *([F.col("topic")] if "topic" in df.columns else []))


def publish(df: DataFrame, target: str, topic: str | None = None, batch_id: int = 0,
            transport: str = "files", options: dict[str, str] | None = None) -> None:
    """Write ``key``/``value`` rows to ``topic``, or to each row's ``topic`` column.

    A ``timestamp`` column, when present, becomes the message timestamp;
    otherwise the write time is used.
    """
    msgs = _as_messages(df)
    if topic is not None:
        msgs = msgs.drop("topic").withColumn("topic", F.lit(topic))
    if transport == "kafka":
        writer = msgs.drop("timestamp").write.format("kafka").option("kafka.bootstrap.servers", target)
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        writer.save()
        return
    if topic is not None:
        if path_exists(df.sparkSession, f"{target.rstrip('/')}/topic={topic}/batch_id={batch_id}"):
            return
    elif written := topics_with_batch(df.sparkSession, target, batch_id):
        msgs = msgs.where(~F.col("topic").isin(written))
    (msgs.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("topic", "batch_id").parquet(target))


def publish_new(df: DataFrame, target: str, topic: str | None = None) -> None:
    """Publish those ``key``/``value`` rows of a batch job that its earlier runs have not
    published to the same ``files`` topics, as a batch of their own. A row published once
    and now there twice is published once more."""
    msgs = _as_messages(df).drop("timestamp")
    if topic is not None:
        msgs = msgs.drop("topic").withColumn("topic", F.lit(topic))
    fs, batches = fs_path(df.sparkSession, f"{target.rstrip('/')}/topic=*/batch_id=*")
    done = [int(f.getPath().getName().removeprefix("batch_id=")) for f in fs.globStatus(batches) or []]
    if done:
        sent = df.sparkSession.read.schema(MESSAGE_SCHEMA).parquet(target)
        msgs = msgs.exceptAll(sent.select(*msgs.columns))
    publish(msgs, target, None, max(done, default=-1) + 1)


def topics_with_batch(spark: SparkSession, target: str, batch_id: int) -> list[str]:
    """Names of the ``files`` topics that hold a batch already."""
    fs, folder = fs_path(spark, f"{target.rstrip('/')}/topic=*/batch_id={batch_id}")
    return [f.getPath().getParent().getName().removeprefix("topic=") for f in fs.globStatus(folder) or []]


def read_published(spark: SparkSession, target: str, topic: str) -> DataFrame:
    """Messages published to a ``files`` topic, with the batch that wrote them
    (no rows when nothing was ever published to it)."""
    if not path_exists(spark, f"{target.rstrip('/')}/topic={topic}"):
        return spark.createDataFrame([], MESSAGE_SCHEMA)
    return (spark.read.schema(MESSAGE_SCHEMA).parquet(target)
            .where(F.col("topic") == topic))


def stream_published(spark: SparkSession, target: str, topic: str, max_files: int | None = None) -> DataFrame:
    """A ``files`` topic as a stream: each message file is read once, at most
    ``max_files`` in a micro-batch."""
    folder = f"{target.rstrip('/')}/topic={topic}"
    ensure_folder(spark, folder)
    schema = T.StructType([f for f in MESSAGE_SCHEMA.fields if f.name != "topic"])
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return (reader.parquet(folder)
            .withColumn("topic", F.lit(topic)))


def topic_sink(df: DataFrame, target: str, topic: str, checkpoint: str, mode: str = "append",
               transport: str = "files", trigger: str | None = "availableNow"):
    """Publish a stream of ``key``/``value`` rows to ``topic``, one idempotent
    write per micro-batch, with its own checkpoint."""
    from pulsegrid.streaming.runner import run_stream

    def write(batch: DataFrame, batch_id: int) -> None:
        publish(batch, target, topic, batch_id, transport)

    return run_stream(df, checkpoint, write, mode=mode, trigger=trigger)
