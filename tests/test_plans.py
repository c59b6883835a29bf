"""Shapes of the physical plans that the jobs rely on at scale."""

import pytest

from pulsegrid.plans import alerting, quality, readings, text


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_topic_filter_and_columns_reach_the_scan(spark, data_dir):
    df = alerting.vitals_alerts(spark, str(data_dir / "sf0.01"))
    plan = _plan(df)
    assert "EqualTo(topic,patient-data)" in plan
    assert "ReadSchema: struct<value:binary,topic:string>" in plan


def test_newest_window_bound_is_pushed_into_the_scan(spark, data_dir):
    plan = _plan(readings.top_patients_latest_window(spark, str(data_dir / "sf0.01")))
    assert "GreaterThanOrEqual(timestampstr,ScalarSubquery" in plan


def test_lexicon_broadcast_only_after_size_check(spark, data_dir):
    plan = _plan(text.sentiment_job(spark, str(data_dir / "sf0.01")))
    assert "BroadcastHashJoin" in plan


@pytest.mark.parametrize("job", [readings.vitals_window_avg_job, readings.patient_summary_report,
                                 readings.patient_latest_status, quality.resent_messages,
                                 text.sentiment_job], ids=lambda j: j.__name__)
def test_aggregates_combine_before_the_shuffle(spark, data_dir, job):
    plan = _plan(job(spark, str(data_dir / "sf0.01")))
    assert "partial_" in plan
