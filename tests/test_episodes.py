"""Alert episodes: any order and batching of the same readings gives the same ones."""

import random
import uuid

import pytest
from frames import assert_same, duck

from pulsegrid.operators.episodes import Episodes
from pulsegrid.plans import alerting


def runs_of(alerts, size):
    """Longest runs of back-to-back windows, found by sorting."""
    runs = []
    for window in sorted(alerts):
        if runs and runs[-1][1] == window:
            runs[-1][1], runs[-1][2] = window + size, runs[-1][2] | set(alerts[window])
        else:
            runs.append([window, window + size, set(alerts[window])])
    return {(start, end, (end - start) // size, tuple(sorted(rules))) for start, end, rules in runs}


@pytest.mark.parametrize("seed", range(20))
def test_every_revision_leaves_the_right_episodes(seed):
    rng, now, standing = random.Random(seed), {}, {}
    state = ({}, {}, {})
    for _ in range(150):
        episodes = Episodes(*state, size=5)
        for _ in range(rng.choice([1, 1, 4])):
            window, rules = 5 * rng.randrange(12), tuple(r for r in "abc" if rng.random() < 0.4)
            episodes.revise(window, rules)
            now[window] = rules
        for start, end, windows, rules in episodes.revisions():
            standing[start] = (start, end, windows, tuple(rules))
        assert {e for e in standing.values() if e[2]} == runs_of({w: r for w, r in now.items() if r}, 5)


def test_episodes_match_the_reference(spark, data_dir):
    # A session may keep stream state elsewhere by default, where state maps do not work.
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    spark.conf.unset(key)
    root = f"{data_dir}/sf0.01"
    assert_same(alerting.alert_episodes_job(spark, root), duck(alerting.ALERT_EPISODES_SQL, root, ["topic_records"]))
    spark.conf.set(key, before)


def test_shuffled_messages_in_many_batches_and_a_restart(spark, data_dir, tmp_path):
    records = spark.read.parquet(f"{data_dir}/sf0.001/topic_records.parquet").where("topic = 'patient-data'")
    parts = records.repartition(4, records["offset"] * 7919 % 101).persist()
    path = f"{tmp_path}/topic_records.parquet"
    one_by_one, run = {"maxFilesPerTrigger": "1"}, uuid.uuid4().hex
    parts.where("offset % 3 > 0").write.parquet(path)
    first = alerting.alert_episodes_job(spark, str(tmp_path), run, one_by_one).count()
    parts.where("offset % 3 = 0").write.mode("append").parquet(path)  # late readings for windows seen before
    for _ in range(2):  # the second run finds nothing new
        found = alerting.alert_episodes_job(spark, str(tmp_path), run, one_by_one)
        assert_same(found, duck(alerting.ALERT_EPISODES_SQL, f"{data_dir}/sf0.001", ["topic_records"]))
    assert first != found.count()
