"""Progress of streaming queries as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

PROGRESS_SCHEMA = ("batch_id bigint, batch_time string, watermark string, input_rows bigint, "
                   "state_rows_total bigint, state_rows_updated bigint, state_memory_mb double, "
                   "batch_duration_ms bigint")


def stream_progress(spark: SparkSession, query: StreamingQuery) -> DataFrame:
    """One row per recent micro-batch: its time, the event-time watermark, total
    and updated state rows and state memory in MB (bytes x 1e-6).

    The progress reports are kept by the driver for the last batches only, so
    the table is small however much data the query reads.
    """
    rows = []
    for p in query.recentProgress:
        ops = p.stateOperators or []
        rows.append((
            p.batchId, p.timestamp, (p.eventTime or {}).get("watermark"), p.numInputRows,
            sum(o.numRowsTotal for o in ops), sum(o.numRowsUpdated for o in ops),
            sum(o.memoryUsedBytes for o in ops) * 1e-6,
            (p.durationMs or {}).get("triggerExecution"),
        ))
    return spark.createDataFrame(rows, PROGRESS_SCHEMA)
