"""Starting, resuming and finishing streaming queries.

Every query gets its own checkpoint folder (offsets, commits and aggregation
state). Restarting with the same folder resumes after the last committed
micro-batch; a micro-batch that was running when the job died is replayed with
the same batch id, which the idempotent sinks in :mod:`pulsegrid.sinks` turn
into a replacement rather than a duplicate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

BatchSink = Callable[[DataFrame, int], None]


def cached_batches(sink: BatchSink) -> BatchSink:
    """Wrap a ``foreachBatch`` function that writes a micro-batch more than once:
    the batch is computed once (a stateful plan is not re-run per write), and
    empty batches, such as the one that only advances the watermark, write
    nothing."""
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if not batch.isEmpty():
                sink(batch, batch_id)
        finally:
            batch.unpersist()
    return run


def _trigger(writer, trigger: str | None):
    if trigger in (None, "availableNow"):
        return writer.trigger(availableNow=True)
    if trigger == "default":
        return writer
    return writer.trigger(processingTime=trigger)


def run_stream(df: DataFrame, checkpoint: str, sink: BatchSink | None = None,
               mode: str = "update", trigger: str | None = "availableNow",
               query_name: str | None = None, fmt: str | None = None,
               path: str | None = None, partition_by: list[str] | None = None,
               options: dict[str, str] | None = None) -> StreamingQuery:
    """Start ``df`` into a sink and, for ``availableNow``, wait until the backlog
    is processed.

    ``sink`` is a per-micro-batch function (``foreachBatch``); otherwise ``fmt``
    names a built-in sink (``parquet``, ``memory``, ``console``, ``kafka``).
    ``trigger`` is ``availableNow`` (process what is there, then stop), a
    processing-time interval such as ``"10 seconds"``, or ``"default"`` for
    Spark's default loop (the next micro-batch starts as soon as one ends).
    """
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if sink is not None:
        writer = writer.foreachBatch(sink)
    elif fmt:
        writer = writer.format(fmt)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = _trigger(writer, trigger)
    query = writer.start(path) if path else writer.start()
    if trigger in (None, "availableNow"):
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, whatever the session is set to:
    state maps need it. A stream takes over the session's settings when it starts."""
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def memory_sink(df: DataFrame, name: str, checkpoint: str, mode: str = "update",
                trigger: str | None = "availableNow") -> StreamingQuery:
    """Expose stream output as a SQL table named ``name`` (small results only:
    the rows live on the driver)."""
    return run_stream(df, checkpoint, mode=mode, trigger=trigger, query_name=name, fmt="memory")


def console_sink(df: DataFrame, checkpoint: str, mode: str = "update", truncate: bool = True,
                 trigger: str | None = "availableNow") -> StreamingQuery:
    """Print each micro-batch."""
    return run_stream(df, checkpoint, mode=mode, trigger=trigger, fmt="console",
                      options={"truncate": str(truncate).lower()})


def stop_all(spark: SparkSession) -> None:
    """Stop every active query of the session."""
    for q in spark.streams.active:
        q.stop()
