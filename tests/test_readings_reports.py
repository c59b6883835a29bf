"""Reports over readings, checked against reference SQL on the same tables."""

import pytest

from pulsegrid.plans import readings as R

from frames import assert_same, duck

CASES = [
    (R.project_vitals_job, R.PROJECT_VITALS_SQL, False),
    (R.vitals_window_avg_job, R.VITALS_WINDOW_AVG_SQL, False),
    (R.vitals_window_avg_by_patient, R.VITALS_WINDOW_AVG_BY_PATIENT_SQL, False),
    (R.global_window_avg_job, R.GLOBAL_WINDOW_AVG_SQL, False),
    (R.window_event_count_job, R.WINDOW_EVENT_COUNT_SQL, False),
    (R.patient_summary_report, R.PATIENT_SUMMARY_SQL, False),
    (R.global_avg_bpm, R.GLOBAL_AVG_BPM_SQL, False),
    (R.window_totals_job, R.WINDOW_TOTALS_SQL, False),
    (R.hourly_avg_pressure, R.HOURLY_AVG_PRESSURE_SQL, False),
    (R.latest_window_counts_job, R.LATEST_WINDOW_COUNTS_SQL, False),
    (R.patient_names_latest_window, R.PATIENT_NAMES_LATEST_WINDOW_SQL, True),
    (R.top_patients_latest_window, R.TOP_PATIENTS_LATEST_WINDOW_SQL, True),
    (R.patient_window_distinct, R.PATIENT_WINDOW_DISTINCT_SQL, True),
    (R.latest_readings_preview, R.LATEST_READINGS_PREVIEW_SQL, False),
    (R.vitals_report_ordered, R.VITALS_REPORT_ORDERED_SQL, True),
    (R.alert_windows_by_profile, R.ALERT_WINDOWS_BY_PROFILE_SQL, False),
    (R.alert_rule_breaches, R.ALERT_RULE_BREACHES_SQL, False),
    (R.patient_latest_status, R.PATIENT_LATEST_STATUS_SQL, False),
    (R.patient_daily_breach_counts, R.PATIENT_DAILY_BREACH_COUNTS_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, scale, job, sql, ordered):
    root = data_dir / scale
    assert_same(job(spark, str(root)), duck(sql, root, ["readings"]), ordered=ordered)
