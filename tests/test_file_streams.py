"""File-stream sources against the batch parsers of the same lines."""

import pyarrow.parquet as pq

from pulsegrid.operators.indicators import bind_by_position
from pulsegrid.sources.files import csv_stream_source, parquet_stream_inferred
from pulsegrid.streaming.runner import run_stream

from frames import assert_same


def test_csv_stream_binds_like_line_parser(spark, data_dir, tmp_path):
    lines = pq.read_table(data_dir / "sf0.01" / "indicator_lines.parquet").to_pylist()
    well_formed = [r["line"] for r in lines if r["line"].count(",") == 24][:200]
    landing = tmp_path / "csv"
    landing.mkdir()
    (landing / "part-0.csv").write_text("\n".join(well_formed) + "\n", encoding="utf-8")
    stream = csv_stream_source(spark, str(landing))
    run_stream(stream, str(tmp_path / "cp"), mode="append", fmt="memory", query_name="csv_lines")
    parsed = bind_by_position(spark.createDataFrame([(x,) for x in well_formed], "line string"))
    assert_same(spark.table("csv_lines"), parsed.toPandas())


def test_parquet_stream_reads_each_file_once(spark, data_dir, tmp_path):
    table = pq.read_table(data_dir / "odd" / "readings.parquet")
    landing = tmp_path / "lake"
    landing.mkdir()
    pq.write_table(table, landing / "a.parquet")
    stream = parquet_stream_inferred(spark, str(landing))
    run_stream(stream, str(tmp_path / "cp"), mode="append", fmt="memory", query_name="lake_rows")
    assert spark.table("lake_rows").count() == table.num_rows


def test_population_csv_with_inferred_types(spark, data_dir, tmp_path):
    from pulsegrid.sources.tables import population_source

    people = pq.read_table(data_dir / "sf0.01" / "population.parquet").to_pandas()
    path = tmp_path / "populacao.csv"
    people.to_csv(path, index=False)
    df = population_source(spark, str(path))
    assert df.count() == len(people)
    types = dict(df.dtypes)
    assert types["id"] in ("int", "bigint") and types["first_name"] == "string"
