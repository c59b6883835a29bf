"""Batch and streaming readers for Parquet tables kept as ``<root>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def spread(df: DataFrame, share: int = 4) -> DataFrame:
    """Spread CPU-heavy per-row work (JSON, form or text parsing) over the
    cluster's cores when the scan would keep fewer than 1/``share`` of them busy.

    A table of a few large row groups scans as a few tasks; a round-robin
    repartition then lets every core parse. Tables large enough to fill the
    cluster are left as they are, so big inputs pay no extra shuffle.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * share <= cores:
        return df.repartition(cores)
    return df


def table_path(root: str, name: str) -> str:
    """The Parquet path of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(root: str, file: str) -> str:
    """A path that a file stream accepts for ``file`` under ``root``, whether that is one
    file or a folder of part files: streams take a single file only by a pattern."""
    name = file if any(c in file for c in "*?[{") else f"{file[:-1]}[{file[-1]}]"
    return f"{root.rstrip('/')}/{name}"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None,
               parse_heavy: bool = False) -> DataFrame:
    """A table as a batch DataFrame, pruned to ``columns`` when given (Catalyst
    also prunes to the columns used later and pushes filters into the Parquet
    reader). ``parse_heavy`` marks tables whose rows are parsed at length, so
    a scan of few tasks is spread over the cores (see :func:`spread`)."""
    df = spark.read.parquet(table_path(root, name))
    if columns:
        df = df.select(*columns)
    return spread(df) if parse_heavy else df


def stream_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A table as a file stream: its files are picked up once each, in arrival order,
    also those added to its folder later.

    The schema is fixed up front (a stream never infers); without one it is
    taken from the files present now.
    """
    if schema is None:
        schema = spark.read.parquet(table_path(root, name)).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(root, f"{name}.parquet"))


def population_source(spark: SparkSession, path: str) -> DataFrame:
    """A headered population register: CSV with inferred types, or Parquet."""
    if path.endswith(".csv"):
        return spark.read.csv(path, header=True, inferSchema=True)
    return spark.read.parquet(path)
