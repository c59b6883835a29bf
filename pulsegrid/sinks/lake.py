"""Parquet lake and serving tables.

Streams land through Spark's file sink: it logs every committed micro-batch
next to the data, so a batch replayed after a failure is not written twice and
readers see only committed files. Batch results are appended with ordinary
Parquet writes.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsegrid.streaming.runner import run_stream


def fs_path(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it knows it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists (on any Hadoop-supported storage)."""
    fs, p = fs_path(spark, path)
    return bool(fs.exists(p))


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create a folder (and its parents) if it does not exist yet."""
    fs, p = fs_path(spark, path)
    fs.mkdirs(p)


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                 mode: str = "append", max_records_per_file: int | None = None) -> None:
    """Append (or overwrite) a batch result as Parquet."""
    writer = df.write.mode(mode)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def cluster_for_write(df: DataFrame, partition_by: list[str] | None) -> DataFrame:
    """Bring the rows of each folder together, so that it gets few files.

    Rows are dealt by a hash of the table's partition columns. Adaptive execution then
    splits a folder that holds a large share of them, by the size it measured, and lets
    small folders share a task.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def _empty_marks(schema: T.StructType, partition_by: list[str] | None) -> dict[str, str]:
    """For each text column among ``partition_by``, the column that marks empty text.
    Folder names cannot tell an empty text from null."""
    return {c: f"{c}_is_empty" for c in partition_by or [] if isinstance(schema[c].dataType, T.StringType)}


def land_stream(df: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None,
                trigger: str | None = "availableNow", max_records_per_file: int | None = None,
                clustered: bool = False):
    """Append a stream to a partitioned Parquet table, exactly once per batch.

    With ``clustered``, the rows of each folder are first brought together (see
    :func:`cluster_for_write`). Read the table with
    :func:`read_lake` and the same ``partition_by`` to get empty texts back."""
    options = {"maxRecordsPerFile": str(max_records_per_file)} if max_records_per_file else None
    if clustered:
        df = cluster_for_write(df, partition_by)
    df = df.withColumns({mark: F.col(c) == "" for c, mark in _empty_marks(df.schema, partition_by).items()})
    return run_stream(df, checkpoint, mode="append", trigger=trigger, fmt="parquet", path=path,
                      partition_by=partition_by, options=options)


# Lists of the files that make up a lake whose small files were merged.
VERSION_SCHEMA = "file string, merged boolean, current boolean, target bigint"


def merged_folder(path: str) -> str:
    """Where merged files of a lake lie, and the lists that say which files count."""
    return f"{path.rstrip('/')}-merged"


def data_files(table: DataFrame) -> list[str]:
    """The files that a table reads, each named as ``_metadata.file_path`` names it after
    the same replacement: 'file:/x' and 'file:///x' are one file."""
    return [f.replace(":///", ":/") for f in table.inputFiles()]


def newest_version(spark: SparkSession, path: str) -> str | None:
    """The newest complete list of a lake's files; None if none were ever merged."""
    fs, lists = fs_path(spark, f"{merged_folder(path)}/versions/*/_SUCCESS")
    found = [f.getPath().getParent() for f in fs.globStatus(lists) or []]
    return max(found, key=lambda folder: folder.getName()).toString() if found else None


def stored_schema(schema: T.StructType, partition_by: list[str] | None) -> T.StructType:
    """The columns of a lake's files, with the marks of empty text."""
    marks = _empty_marks(schema, partition_by)
    return T.StructType(schema.fields + [T.StructField(mark, T.BooleanType()) for mark in marks.values()])


def stored_rows(spark: SparkSession, path: str, schema: T.StructType, files: list[str] | None = None) -> DataFrame:
    """Rows of a lake as stored, with the ``_file`` that holds each and its ``_size``: of the
    given files, or of all that count."""
    def read(names: list[str] | None, folder: str) -> DataFrame:
        reader = spark.read.schema(schema)
        if names is None:
            table = reader.parquet(folder)
        else:
            table = reader.option("basePath", folder).parquet(*map(unquote, names))
        return table.select(*schema.names, F.replace("_metadata.file_path", F.lit(":///"), F.lit(":/")).alias("_file"),
                            F.col("_metadata.file_size").alias("_size"))

    version = newest_version(spark, path)
    if version is None:
        return read(files, path)
    listed = {r["file"]: r for r in spark.read.schema(VERSION_SCHEMA).parquet(version).collect()}
    if files is None:
        landed = [f for f in data_files(spark.read.schema(schema).parquet(path)) if f not in listed]
        files = landed + [f for f, r in listed.items() if r["current"]]
    merged = {f for f in files if f in listed and listed[f]["merged"]}
    sides = [([f for f in files if f not in merged], path), (sorted(merged), merged_folder(path))]
    return reduce(DataFrame.unionByName, [read(names, folder) for names, folder in sides if names])


def with_empty_text(table: DataFrame, schema: T.StructType, partition_by: list[str] | None) -> DataFrame:
    """Stored rows with the empty texts of partition columns back in place of null."""
    marks = _empty_marks(schema, partition_by)
    return table.withColumns({c: F.when(F.col(mark), "").otherwise(F.col(c)) for c, mark in marks.items()}
                             ).drop(*marks.values())


def read_lake(spark: SparkSession, path: str, schema: T.StructType,
              partition_by: list[str] | None = None) -> DataFrame:
    """A lake table with partition columns typed by ``schema`` (never guessed
    from folder names, so a name like '123' stays text). Text columns among
    ``partition_by`` are read back exactly, empty text included. Where small files were
    merged, the merged ones are read in their place."""
    table = stored_rows(spark, path, stored_schema(schema, partition_by))
    return with_empty_text(table.drop("_file", "_size"), schema, partition_by)


def read_batches(spark: SparkSession, path: str, schema: T.StructType,
                 batch_col: str = "batch") -> DataFrame:
    """Per-micro-batch outputs written under ``<path>/<batch_col>=<id>``, read
    with a fixed schema (no rows when no batch wrote anything). The folder
    column is dropped."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    full = T.StructType(list(schema.fields) + [T.StructField(batch_col, T.LongType())])
    return spark.read.schema(full).parquet(path).drop(batch_col)
