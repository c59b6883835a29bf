"""Output modes, late data and checkpoint restarts of the windowed streams."""

import os
import time
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from pulsegrid.operators.vitals import vitals_window_avg
from pulsegrid.plans import alerting as A
from pulsegrid.sinks.topics import read_published
from pulsegrid.streaming.runner import run_stream

from frames import assert_same


def _utc(h, m, s=0):
    return datetime(2024, 1, 1, h, m, s, tzinfo=timezone.utc)


# Four micro-batches of (event time, heart rate) for one made-up patient; the
# last one arrives after the watermark has passed its window.
BATCHES = [[(_utc(10, 0), 100.0), (_utc(10, 1), 120.0)], [(_utc(10, 4, 59), 200.0)],
           [(_utc(10, 20), 80.0)], [(_utc(10, 2), 20.0)]]


def _land(folder, i):
    rows = BATCHES[i]
    table = pa.table({"eventTime": pa.array([r[0] for r in rows], pa.timestamp("us", tz="UTC")),
                      "nome": ["p"] * len(rows), "bpm": [r[1] for r in rows]})
    path = f"{folder}/b{i}.parquet"
    pq.write_table(table, path)
    os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def _run(spark, folder, mode, work):
    """Land one batch at a time and process each with a restart from the same
    checkpoints; collect what each micro-batch emits."""
    emitted = {"avg": [], "count": []}

    def keep(kind):
        def run(batch, batch_id):
            for r in batch.collect():
                emitted[kind].append((r["eventTime"].strftime("%H:%M"),
                                      r["avgbpm"] if kind == "avg" else r["count"]))
        return run

    for i in range(len(BATCHES)):
        _land(folder, i)
        stream = spark.readStream.schema("eventTime timestamp, nome string, bpm double").parquet(folder)
        avg = vitals_window_avg(stream, measures=["bpm"])
        counted = (stream.withWatermark("eventTime", "5 minutes")
                   .groupBy(F.window("eventTime", "5 minutes").alias("w"), "nome").count()
                   .select(F.col("w.start").alias("eventTime"), "count"))
        run_stream(avg, f"{work}/cp-avg", keep("avg"), mode=mode)
        run_stream(counted, f"{work}/cp-count", keep("count"), mode=mode)
    return emitted


def test_output_modes_and_late_rows(spark, tmp_path):
    results = {}
    for mode in ("complete", "update", "append"):
        folder = str(tmp_path / mode / "landing")
        os.makedirs(folder)
        results[mode] = _run(spark, folder, mode, str(tmp_path / mode))
    # Complete mode re-emits every window each batch and never drops state: the
    # final table holds the late row too.
    final = {}
    for when, value in results["complete"]["avg"]:
        final[when] = value
    assert final == {"10:00": 110.0, "10:20": 80.0}
    assert sorted(results["update"]["avg"]) == [("10:00", 110.0), ("10:00", 140.0), ("10:20", 80.0)]
    assert sorted(results["update"]["count"]) == [("10:00", 2), ("10:00", 3), ("10:20", 1)]
    assert results["append"]["avg"] == [("10:00", 140.0)]
    assert results["append"]["count"] == [("10:00", 3)]


def test_restart_resumes_without_loss_or_repeats(spark, data_dir, tmp_path):
    root = str(data_dir / "sf0.01")
    records = pq.read_table(f"{root}/topic_records.parquet")
    parsed = A.patient_records(spark, root).select(
        "partition", "offset", F.get_json_object(F.col("value").cast("string"), "$.timestampstr").alias("t"))
    times = sorted(r.t for r in parsed.where(F.col("t").isNotNull()).collect())
    split = times[len(times) // 2]
    late = {(r.partition, r.offset) for r in parsed.where(F.col("t") >= split).collect()}
    keys = list(zip(records.column("partition").to_pylist(), records.column("offset").to_pylist(),
                    records.column("topic").to_pylist()))
    second = [k[2] == "patient-data" and (k[0], k[1]) in late for k in keys]
    landing = tmp_path / "landing"
    landing.mkdir()
    pq.write_table(records.filter(pa.array([not s for s in second])), landing / "part-0.parquet")
    work = str(tmp_path / "job")
    target = A.run_alert_stream(spark, str(landing), work, glob="part-*.parquet")
    first_batches = {r.batch_id for r in read_published(spark, target, "avg-data").select("batch_id").distinct().collect()}
    time.sleep(1)
    pq.write_table(records.filter(pa.array(second)), landing / "part-1.parquet")
    A.run_alert_stream(spark, str(landing), work, glob="part-*.parquet")
    batches = {r.batch_id for r in read_published(spark, target, "avg-data").select("batch_id").distinct().collect()}
    assert first_batches < batches
    final = A.alert_filter(A.published_averages(spark, target, "avg-data"), "current")
    assert_same(final, A.vitals_alerts(spark, root).toPandas())


def test_bounded_micro_batches_reach_the_batch_result(spark, data_dir, tmp_path):
    root = str(data_dir / "sf0.01")
    records = pq.read_table(f"{root}/topic_records.parquet")
    parsed = A.patient_records(spark, root).select(
        "partition", "offset", F.get_json_object(F.col("value").cast("string"), "$.timestampstr").alias("t"))
    times = sorted(r.t for r in parsed.where(F.col("t").isNotNull()).collect())
    split = times[len(times) // 2]
    late = {(r.partition, r.offset) for r in parsed.where(F.col("t") >= split).collect()}
    keys = zip(records.column("partition").to_pylist(), records.column("offset").to_pylist(),
               records.column("topic").to_pylist())
    second = [t == "patient-data" and (p, o) in late for p, o, t in keys]
    landing = tmp_path / "landing"
    landing.mkdir()
    pq.write_table(records.filter(pa.array([not s for s in second])), landing / "part-0.parquet")
    os.utime(landing / "part-0.parquet", (1_700_000_000, 1_700_000_000))
    pq.write_table(records.filter(pa.array(second)), landing / "part-1.parquet")
    os.utime(landing / "part-1.parquet", (1_700_000_100, 1_700_000_100))
    target = A.run_alert_stream(spark, str(landing), str(tmp_path / "job"), glob="part-*.parquet",
                                source_options={"maxFilesPerTrigger": "1"})
    batches = {r.batch_id for r in read_published(spark, target, "avg-data").select("batch_id").distinct().collect()}
    assert len(batches) >= 2
    final = A.alert_filter(A.published_averages(spark, target, "avg-data"), "current")
    assert_same(final, A.vitals_alerts(spark, root).toPandas())
