"""File streams: landing folders of CSV, JSON-lines or Parquet files.

Each file is read once; the stream's checkpoint (kept outside the landing
folder) records which files were processed, so a restart skips them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pulsegrid.schemas import SCHEMA_VERSIONS, struct


def csv_stream_source(spark: SparkSession, path: str, version: str = "v25",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Headerless CSV files bound by position to schema ``version``. Fields
    that do not parse are null and missing trailing fields are null."""
    reader = (spark.readStream.schema(struct(SCHEMA_VERSIONS[version]))
              .option("header", "false").option("mode", "PERMISSIVE").option("quote", "\u0000")
              .option("timestampFormat", "yyyy-MM-dd HH:mm:ss"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(path)


def json_stream_source(spark: SparkSession, path: str, schema: T.StructType,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """JSON-lines files with fields bound by name to a fixed schema."""
    reader = spark.readStream.schema(schema).option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.json(path)


def parquet_stream_source(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A growing Parquet table (such as the lake) tailed with a known schema."""
    return spark.readStream.schema(schema).parquet(path)


def parquet_stream_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A growing Parquet table tailed with the schema of the files there now."""
    return parquet_stream_source(spark, path, spark.read.parquet(path).schema)
