"""Relational tables over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_size: int = 10_000) -> None:
    """Insert rows into a relational table. Writes are at least once; give the
    table a key on the message position to make replays harmless."""
    (df.write.mode("append").option("batchsize", str(batch_size))
     .jdbc(url, table, properties=properties or {}))


def jdbc_sink(url: str, table: str, properties: dict[str, str] | None = None):
    """A ``foreachBatch`` function appending each micro-batch to ``table``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        jdbc_append(batch, url, table, properties)
    return write
