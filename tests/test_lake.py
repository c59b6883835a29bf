"""Lake tables give back what was landed."""

import uuid
from collections import Counter

import pytest
from frames import assert_same, duck
from pyspark.sql import functions as F
from pulsegrid.sinks.lake import land_stream, read_lake


def test_text_in_partition_columns_is_kept(spark, tmp_path):
    rows = [(1, "a/b"), (2, ""), (3, None), (4, " "), (5, "123"), (6, "__HIVE_DEFAULT_PARTITION__x")]
    source, path = str(tmp_path / "in"), str(tmp_path / "lake")
    df = spark.createDataFrame(rows, "id long, name string")
    df.write.parquet(source)
    stream = spark.readStream.schema(df.schema).parquet(source)
    land_stream(stream, path, str(tmp_path / "checkpoint"), ["name"], clustered=True)
    table = read_lake(spark, path, df.schema, ["name"])
    assert table.columns == ["id", "name"]
    assert sorted(tuple(r) for r in table.collect()) == rows
    assert [r.id for r in table.where(F.col("name") == "").collect()] == [2]


SCHEMA = "id long, day date, name string"
FOLDERS = ["day", "name"]


@pytest.fixture
def lake(spark, tmp_path):
    """A lake to which every call appends the given ids, one file and folder for each task."""
    source, path = str(tmp_path / "in"), str(tmp_path / "lake")

    def land(first, end, tasks):
        rows = spark.range(first, end, 1, tasks).selectExpr(
            "id", "date_add(DATE'2022-03-01', cast(id % 2 AS int)) AS day",
            "element_at(array('a b', 'x/y=%20{z}', '', null, 'q'), cast(id % 5 + 1 AS int)) AS name")
        rows.write.mode("append").parquet(source)
        stream = spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1).parquet(source)
        land_stream(stream, path, str(tmp_path / "checkpoint"), FOLDERS)
        return path, rows.schema

    return land


def ids(spark, path, schema):
    table = read_lake(spark, path, schema, FOLDERS)
    assert all((r.name or str(r.name)) == ["a b", "x/y=%20{z}", "", "None", "q"][r.id % 5] for r in table.collect())
    return Counter(r.id for r in table.collect())
