"""Intermediate tables of multi-step operators, kept in the cluster's shared folder."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession

from pulsegrid.session import job_dir


def release_shuffles(spark: SparkSession) -> None:
    """Let go of the shuffle files of finished steps.

    Spark deletes them once the driver has collected the frames that wrote them, so
    the driver is asked to do that now: a long job then holds the shuffles of one step
    on disk, not of all steps.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared work folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    spark = df.sparkSession
    path = job_dir(spark, f"llm-{name}")
    df.write.parquet(path)
    release_shuffles(spark)
    return spark.read.schema(df.schema).parquet(path)
