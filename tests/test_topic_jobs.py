"""Topic decoding jobs, checked against reference SQL on the same tables."""

import pytest

from pulsegrid.plans import topics as T

from frames import assert_same, duck

CASES = [
    (T.decode_parse_readings, T.DECODE_PARSE_READINGS_SQL),
    (T.reading_parse_rejects, T.READING_PARSE_REJECTS_SQL),
    (T.heartbeat_decode, T.HEARTBEAT_DECODE_SQL),
    (T.heartbeat_fan_out, T.HEARTBEAT_FAN_OUT_SQL),
    (T.envelope_sink_job, T.ENVELOPE_SINK_SQL),
    (T.indicator_lake_job, T.INDICATOR_LAKE_SQL),
    (T.patient_summary_job, T.PATIENT_SUMMARY_JOB_SQL),
    (T.serving_patients_job, T.SERVING_PATIENTS_SQL),
    (T.serving_slice_count, T.SERVING_SLICE_COUNT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, scale, job, sql):
    root = data_dir / scale
    assert_same(job(spark, str(root)), duck(sql, root, ["topic_records"]))
