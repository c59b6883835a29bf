"""Query lifecycle helpers and the command-line runner."""

from pulsegrid.__main__ import main
from pulsegrid.streaming.runner import console_sink, memory_sink


def test_command_line_writes_the_result(spark, data_dir, tmp_path):
    out = str(tmp_path / "status")
    main(["readings.patient_latest_status", str(data_dir / "sf0.01"), "--out", out])
    written = spark.read.parquet(out)
    assert written.count() > 0 and "alert" in written.columns


def test_memory_and_console_sinks(spark, data_dir, tmp_path, capfd):
    stream = (spark.readStream.schema(spark.read.parquet(str(data_dir / "odd" / "lexicon.parquet")).schema)
              .option("pathGlobFilter", "lexicon.parquet").parquet(str(data_dir / "odd")))
    memory_sink(stream, "lexicon_rows", str(tmp_path / "cp-memory"), mode="append")
    assert spark.table("lexicon_rows").count() == 50
    query = console_sink(stream, str(tmp_path / "cp-console"), mode="append")
    assert query.lastProgress["numInputRows"] == 50


def test_processing_time_trigger_keeps_running_until_stopped(spark, data_dir, tmp_path):
    from pulsegrid.streaming.runner import run_stream, stop_all

    stream = (spark.readStream.schema(spark.read.parquet(str(data_dir / "odd" / "lexicon.parquet")).schema)
              .option("pathGlobFilter", "lexicon.parquet").parquet(str(data_dir / "odd")))
    query = run_stream(stream, str(tmp_path / "cp"), mode="append", fmt="memory",
                       query_name="lexicon_live", trigger="1 second")
    try:
        assert query.isActive
        query.processAllAvailable()
        assert spark.table("lexicon_live").count() == 50
    finally:
        stop_all(spark)
    assert not query.isActive
