"""Silent devices: any order and batching of the same readings gives the same silences."""

import random
import uuid

import numpy as np
import pytest
from frames import assert_same, duck

from pulsegrid.operators.silence import joined_runs, silences
from pulsegrid.plans import alerting


@pytest.mark.parametrize("seed", range(10))
def test_runs_match_sorted_times(seed):
    rng = random.Random(seed)
    starts = ends = np.array([], dtype="int64")
    seen = set()
    for _ in range(30):
        new = [rng.randrange(300) for _ in range(rng.choice([1, 3]))]
        seen.update(new)
        starts, ends = joined_runs(np.r_[starts, new], np.r_[ends, new], 10)
        times = sorted(seen)
        expected = {a: b for a, b in zip(times, [*times[1:], None], strict=True) if b is None or b - a > 10}
        assert silences(starts, ends) == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_silences_match_the_reference(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    assert_same(alerting.device_silence_job(spark, root), duck(alerting.DEVICE_SILENCE_SQL, root, ["topic_records"]))


def test_late_readings_in_many_batches_and_a_restart(spark, data_dir, tmp_path):
    records = spark.read.parquet(f"{data_dir}/sf0.001/topic_records.parquet").where("topic = 'patient-data'")
    parts = records.repartition(3, records["offset"] * 7919 % 101).persist()
    path, one_by_one, run = f"{tmp_path}/topic_records.parquet", {"maxFilesPerTrigger": "1"}, uuid.uuid4().hex
    parts.where("offset % 3 > 0").write.parquet(path)
    first = alerting.device_silence_job(spark, str(tmp_path), run, source_options=one_by_one)
    assert_same(first, duck(alerting.DEVICE_SILENCE_SQL.replace("'patient-data'", "'patient-data' AND \"offset\" % 3 > 0"),
                            f"{data_dir}/sf0.001", ["topic_records"]))
    parts.where("offset % 3 = 0").write.mode("append").parquet(path)
    for _ in range(2):  # the second run finds nothing new
        found = alerting.device_silence_job(spark, str(tmp_path), run, source_options=one_by_one)
        assert_same(found, duck(alerting.DEVICE_SILENCE_SQL, f"{data_dir}/sf0.001", ["topic_records"]))
