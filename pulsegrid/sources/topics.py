"""Message topics as DataFrames.

A topic is read through one of two transports:

* ``kafka``: Spark's Kafka source (needs the connector on the classpath);
* ``files``: Parquet files with the Kafka source's columns (``key``, ``value``,
  ``topic``, ``partition``, ``offset``, ``timestamp``, ``timestampType``). Dumps
  of a topic and topics published by :mod:`pulsegrid.sinks.topics` use this.

Either way the result has the same columns, so every decoder downstream works
on both, in batch and as a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.schemas import TOPIC_RECORD_SCHEMA
from pulsegrid.sources.tables import spread, stream_path


def read_topic(spark: SparkSession, path: str, topic: str | None = None,
               transport: str = "files", options: dict[str, str] | None = None) -> DataFrame:
    """All records of a topic as a batch, from the first offset.

    ``path`` is the broker list for ``kafka`` and a Parquet path for ``files``.
    """
    if transport == "kafka":
        reader = (spark.read.format("kafka").option("kafka.bootstrap.servers", path)
                  .option("startingOffsets", "earliest").option("endingOffsets", "latest"))
        if topic:
            reader = reader.option("subscribe", topic)
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load()
    df = spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(path)
    df = df.where(F.col("topic") == topic) if topic else df
    # Message values are parsed downstream: keep every core busy on small dumps.
    return spread(df)


def stream_topic(spark: SparkSession, path: str, topic: str | None = None,
                 transport: str = "files", starting_offsets: str = "earliest",
                 fail_on_data_loss: bool = True, glob: str | None = None,
                 options: dict[str, str] | None = None,
                 min_partitions: int | None = None) -> DataFrame:
    """A topic as a stream.

    ``path`` is the broker list for ``kafka`` and a folder for ``files``;
    ``glob`` narrows a folder to the files, or folders of part files, it matches. ``min_partitions``
    spreads each micro-batch over at least that many tasks for decoding: Kafka
    splits offset ranges (no shuffle); a folder of few large files is
    repartitioned round-robin.
    """
    if transport == "kafka":
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", path)
                  .option("startingOffsets", starting_offsets)
                  .option("failOnDataLoss", str(fail_on_data_loss).lower()))
        if topic:
            reader = reader.option("subscribe", topic)
        if min_partitions:
            reader = reader.option("minPartitions", str(min_partitions))
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load()
    reader = spark.readStream.schema(TOPIC_RECORD_SCHEMA)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    df = reader.parquet(stream_path(path, glob) if glob else path)
    df = df.where(F.col("topic") == topic) if topic else df
    return df.repartition(min_partitions) if min_partitions else df
