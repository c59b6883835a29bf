"""Alerting streams and streaming views, checked against reference SQL,
exact round trips and stated error bounds."""

import json

import pytest
from pyspark.sql import functions as F

from pulsegrid.plans import alerting as A
from pulsegrid.plans import streams as St
from pulsegrid.plans import readings as R
from pulsegrid.session import job_dir

from frames import assert_same, duck

SCALES = ["sf0.01", "odd"]

SQL_CASES = [
    (A.vitals_alert_job, A.VITALS_ALERT_SQL, "topic_records"),
    (A.vitals_alerts, A.VITALS_ALERT_SQL, "topic_records"),
    (A.vitals_average_feed, A.VITALS_AVERAGE_FEED_SQL, "topic_records"),
    (A.alert_notification_job, A.ALERT_NOTIFICATION_SQL, "topic_records"),
    (A.global_vitals_alert_job, A.GLOBAL_VITALS_ALERT_SQL, "topic_records"),
    (St.vitals_window_avg_final, St.VITALS_WINDOW_AVG_FINAL_SQL, "readings"),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql,table", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_reference_sql(spark, data_dir, scale, job, sql, table):
    root = data_dir / scale
    assert_same(job(spark, str(root)), duck(sql, root, [table]))


def test_flagship_counts_at_small_scale(spark, data_dir):
    assert A.vitals_alert_job(spark, str(data_dir / "sf0.001")).count() == duck(
        A.VITALS_ALERT_SQL, data_dir / "sf0.001", ["topic_records"]).shape[0]


@pytest.mark.parametrize("scale", SCALES)
def test_email_route_sees_every_average(spark, data_dir, scale):
    root = str(data_dir / scale)
    sent = A.email_forward_job(spark, root)
    averages = A.patient_averages(A.patient_records(spark, root))
    assert sent.count() == averages.count()
    assert sent.where(F.col("topic") != "EMAIL").count() == 0
    keys = ("eventTime:", " / nome:", " / bpm:", " / temp:", " / pressao:", " / respiracao:",
            " / glicemia:", " / saturacao_oxigenio:")
    for row in sent.limit(50).collect():
        positions = [row.summary.find(k) for k in keys]
        assert all(p >= 0 for p in positions) and positions == sorted(positions)


def test_email_topic_holds_every_average(spark, data_dir, tmp_path):
    run_id = tmp_path.name
    sent = A.email_forward_job(spark, str(data_dir / "sf0.001"), run_id=run_id)
    target = f"{job_dir(spark, 'email_forward_job', run_id)}/topics"
    messages = A.read_published(spark, target, "EMAIL").count()
    assert messages == A.read_published(spark, target, "avg-data").count() >= sent.count() > 0
    again = A.email_forward_job(spark, str(data_dir / "sf0.001"), run_id=run_id)
    assert again.count() == sent.count()
    assert A.read_published(spark, target, "EMAIL").count() == messages


def test_poll_reads_backlog_once(spark, data_dir, tmp_path):
    root = str(data_dir / "sf0.01")
    work = str(tmp_path / "poll")
    target = A.run_alert_stream(spark, root, work)
    first = St.poll_topic(spark, target, "NOTIFICATION", f"{work}/cp", f"{work}/out-1")
    rows = [json.loads(r.value) for r in first.collect()]
    alerts = A.vitals_alerts(spark, root).count()
    assert len(rows) == alerts
    assert len({(r["eventTime"], r["nome"]) for r in rows}) == alerts
    second = St.poll_topic(spark, target, "NOTIFICATION", f"{work}/cp", f"{work}/out-2")
    assert second.count() == 0


def test_notification_poll_job(spark, data_dir):
    root = str(data_dir / "odd")
    values = St.notification_poll_job(spark, root)
    parsed = A.decode_averages(values.withColumn("value", F.col("value")))
    assert_same(parsed.select(*A.AVERAGE_COLUMNS), A.vitals_alerts(spark, root).toPandas())


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_estimate_within_bounds(spark, data_dir, scale):
    root = str(data_dir / scale)
    est = St.window_distinct_patients_approx(spark, root)
    exact = R.patient_window_distinct(spark, root)
    joined = est.join(exact.select("window_start", F.col("qty_users").alias("exact")), "window_start", "full")
    rows = joined.collect()
    assert all(r.qty_users is not None and r.exact is not None for r in rows)
    for r in rows:
        if r.exact >= 10:
            assert abs(r.qty_users - r.exact) <= 0.1 * r.exact
        else:
            assert abs(r.qty_users - r.exact) <= 2


def test_update_mode_alerts_end_in_final_state(spark, data_dir):
    root = str(data_dir / "sf0.01")
    emitted = St.vitals_alert_updates(spark, root)
    final = A.newest_versions(emitted, ["eventTime", "nome"])
    batch = R.alert_windows_by_profile(spark, root).where(F.col("profile") == "current")
    assert final.select("eventTime", "nome").exceptAll(batch.select("eventTime", "nome")).count() == 0


def test_progress_report_shape(spark, data_dir):
    report = St.stream_progress_report(spark, str(data_dir / "sf0.01"))
    rows = report.collect()
    assert rows and rows[0].input_rows > 0 and rows[0].state_rows_total > 0
    assert all(r.state_memory_mb >= 0 for r in rows)
