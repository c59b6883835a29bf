"""Tables stored as folders of part files, jobs run twice, and batches delivered twice."""

import uuid
from functools import partial

import pytest
from pyspark.sql import functions as F

from pulsegrid.functions.json import is_json_object
from pulsegrid.operators.messages import parse_payload
from pulsegrid.plans import alerting, files, serving, streams, topics
from pulsegrid.session import job_dir, work_root
from pulsegrid.sinks.topics import publish, read_published, stream_published
from pulsegrid.sources.tables import stream_table

TABLES = ["topic_records", "readings", "flights", "transcripts", "indicator_lines"]


@pytest.fixture(scope="module")
def folders(spark, data_dir, tmp_path_factory):
    """Small tables, each as a folder of two part files."""
    root = tmp_path_factory.mktemp("folders")
    for name in TABLES:
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").repartition(2).write.parquet(f"{root}/{name}.parquet")
    return str(root)


@pytest.mark.parametrize("job", [alerting.vitals_alert_job, streams.vitals_window_avg_final,
                                 topics.reading_parse_rejects, files.json_file_ingest_job])
def test_folder_tables_give_the_same_rows(spark, data_dir, folders, job):
    rows = job(spark, folders).count()
    assert rows and rows == job(spark, f"{data_dir}/sf0.001").count()


def test_part_files_added_later_are_read_on_resume(spark, folders, tmp_path):
    def run():
        query = (stream_table(spark, str(tmp_path), "flights", schema).writeStream.trigger(availableNow=True)
                 .option("checkpointLocation", str(tmp_path / "log")).format("parquet").start(str(tmp_path / "out")))
        query.awaitTermination()
        return spark.read.schema(schema).parquet(str(tmp_path / "out")).count()

    flights = spark.read.parquet(f"{folders}/flights.parquet")
    schema, n = flights.schema, flights.count()
    flights.write.parquet(str(tmp_path / "flights.parquet"))
    assert run() == n
    flights.limit(3).write.mode("append").parquet(str(tmp_path / "flights.parquet"))
    assert run() == n + 3


@pytest.mark.parametrize("job", [serving.serving_flights_job, serving.serving_transcripts_job,
                                 topics.reading_parse_rejects, partial(files.indicator_line_rejects, expected=24)])
def test_a_second_run_adds_nothing(spark, folders, job):
    assert job(spark, folders, run_id="twice").count() == job(spark, folders, run_id="twice").count() > 0


def test_a_replayed_topic_batch_is_read_once(spark, tmp_path):
    target = str(tmp_path / "topics")
    rows = spark.createDataFrame([("a", "1", "X"), ("b", "2", "Y")], "key string, value string, topic string")

    def seen():
        query = (stream_published(spark, target, "X").writeStream.trigger(availableNow=True)
                 .option("checkpointLocation", str(tmp_path / "log")).format("parquet").start(str(tmp_path / "out")))
        query.awaitTermination()
        return spark.read.schema("key binary").parquet(str(tmp_path / "out")).count()

    publish(rows.where("topic = 'X'"), target, "X", 4)
    assert seen() == 1
    publish(rows, target, None, 4)
    assert seen() == 1 and read_published(spark, target, "Y").count() == 1


def test_an_alert_is_withdrawn_with_its_average(spark):
    said = spark.createDataFrame([("w1", None, 1), ("w1", None, 2), ("w2", "x", 1)], "w string, n string, batch_id long")
    versions = spark.createDataFrame([("w1", None, 1), ("w1", None, 2), ("w2", "x", 1), ("w2", "x", 3)], said.schema)
    assert alerting.of_newest_batch(said, versions, ["w", "n"]).collect() == [("w1", None, 2)]


def test_only_one_well_formed_object_is_parsed(spark):
    good = ['{"nome":"x","bpm":1.5}', ' {"bpm":1.5,"nome":"x"}\n']
    bad = ['{"nome":"x","bpm":1.5} trash', '{"nome":"x"}{"nome":"y"}', '{"nome":"x"},{"nome":"y"}', "{'nome':'x'}",
           '{"nome":"x","bpm":NaN}', "", "[]", "1", '"x"', "null", '{"nome":"x"', '[{"nome":"x"}]', None]
    texts = spark.createDataFrame([(t,) for t in good + bad], "value string")
    fields = [("nome", "string"), ("bpm", "double")]
    assert [tuple(r) for r in parse_payload(texts, fields).collect()] == [("x", 1.5)] * 2 + [(None, None)] * len(bad)
    assert [r[0] for r in texts.select(is_json_object(F.col("value"))).collect()] == [True] * 2 + [False] * len(bad)
    text = spark.createDataFrame([('{"nome":"x","bpm":"NaN"}',)], "value string")
    assert [tuple(r) for r in parse_payload(text, fields).collect()] == [("x", None)]


def test_a_cluster_needs_a_shared_folder(spark):
    class Context:
        master = "spark://cluster:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        conf, sparkContext = {}, Context()

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        work_root(Session())


@pytest.mark.parametrize("job, table, topic, keys", [
    (files.heartbeat_form_job, "form_posts", "INFERENCE", "post_id"),
    (topics.heartbeat_fan_out, "topic_records", "EMAIL", "offset"),
    (topics.patient_summary_job, "topic_records", "aggregated_data", "offset"),
    (serving.avro_replay_job, "flights", "kafka3-flights-realtime", "flight_id")])
def test_a_resumed_batch_job_publishes_what_is_new(spark, data_dir, tmp_path, job, table, topic, keys):
    rows, run = spark.read.parquet(f"{data_dir}/sf0.001/{table}.parquet"), uuid.uuid4().hex
    path = f"{tmp_path}/{table}.parquet"

    def published():
        job(spark, str(tmp_path), run_id=run)
        target = f"{job_dir(spark, job.__name__, run)}/topics"
        return sorted((bytes(r.key or b""), bytes(r.value or b"")) for r in read_published(spark, target, topic).collect())

    rows.where(f"{keys} % 3 > 0").write.parquet(path)
    first = published()
    assert first and published() == first
    rows.where(f"{keys} % 3 = 0").write.mode("append").parquet(path)
    second = published()
    assert len(second) > len(first) and published() == second
    job(spark, str(tmp_path), run_id=(other := uuid.uuid4().hex))
    fresh = read_published(spark, f"{job_dir(spark, job.__name__, other)}/topics", topic)
    assert {(bytes(r.key or b""), bytes(r.value or b"")) for r in fresh.collect()} <= set(second)
    if job is not topics.patient_summary_job:  # its changed summaries are published anew
        assert fresh.count() == len(second)
