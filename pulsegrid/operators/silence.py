"""Silences of devices, as a stream of event times in any order keeps revising them.

The state of a device is its stretches of presence: runs of event times that lie at most
the limit apart. A late event time extends, joins or starts a run, and so ends, splits or
withdraws the silences beside it. There is at most one run per limit of time, however many
messages arrive.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

SILENCE_SCHEMA = "id bigint, silent_from timestamp, silent_until timestamp, stands boolean"


def joined_runs(starts: np.ndarray, ends: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs that remain when those at most ``limit`` apart are joined."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    apart = np.flatnonzero(starts[1:] - ends[:-1] > limit)
    return starts[np.r_[0, apart + 1]], ends[np.r_[apart, len(ends) - 1]]


def silences(starts: np.ndarray, ends: np.ndarray) -> dict[int, int | None]:
    """The end of each run with the start of the next one; the last one has none yet."""
    return dict(zip(ends.tolist(), [*starts[1:].tolist(), None], strict=True))


class SilenceTracker(StatefulProcessor):
    """Turns event times of a device, in seconds, into revised silences."""

    def __init__(self, limit: int):
        self.limit = limit

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.runs = handle.getValueState("runs", "starts binary, ends binary")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        new = pd.concat(rows)
        old = [np.frombuffer(part, dtype="<i8") for part in self.runs.get()] if self.runs.exists() else [
            np.array([], dtype="<i8")] * 2
        runs = joined_runs(np.r_[old[0], new["first"]], np.r_[old[1], new["last"]], self.limit)
        self.runs.update(tuple(part.astype("<i8").tobytes() for part in runs))
        before, now = silences(*old) if len(old[0]) else {}, silences(*runs)
        changed = [(start, end, True) for start, end in now.items() if start not in before or before[start] != end]
        changed += [(start, None, False) for start in before.keys() - now.keys()]
        if changed:
            start, end, stands = zip(*changed, strict=True)
            yield pd.DataFrame({"id": key[0], "silent_from": pd.to_datetime(start, unit="s", utc=True),
                                "silent_until": pd.to_datetime(pd.Series(end, dtype="Int64"), unit="s", utc=True),
                                "stands": stands})

    def close(self) -> None:
        pass


def track_silences(events: DataFrame, limit: int = 600) -> DataFrame:
    """Revisions of the silences of each ``id`` from a stream of its ``eventTime``.

    A silence lasts from one event time to the next when they are more than ``limit``
    seconds apart. The newest event time of an id begins a silence without end, which
    counts once the clock is ``limit`` ahead of it (see :func:`standing_silences`). A
    revision that no longer ``stands`` withdraws a silence. Rows without id or time are
    left out.
    """
    def spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A busy device sends a few rows per task through the shuffle, not all its messages.
        for batch in batches:
            slots = batch["second"] // max(limit, 1)
            yield batch.groupby([batch["id"], slots])["second"].agg(["min", "max"]).reset_index("id").set_axis(
                ["id", "first", "last"], axis=1)

    seconds = events.where("id IS NOT NULL AND eventTime IS NOT NULL").select(
        "id", F.unix_seconds("eventTime").alias("second"))
    return (seconds.mapInPandas(spans, "id bigint, first bigint, last bigint").groupBy("id")
            .transformWithStateInPandas(SilenceTracker(limit), SILENCE_SCHEMA, "Update", "None"))


def standing_silences(newest: DataFrame, limit: int = 600) -> DataFrame:
    """Silences as of now from the newest revision of each: the clock stands at the greatest
    event time of all devices."""
    standing = newest.where("stands").select("id", "silent_from", "silent_until")
    clock = standing.agg(F.max(F.unix_seconds("silent_from"))).scalar()
    return standing.where(F.col("silent_until").isNotNull() | (clock - F.unix_seconds("silent_from") > limit))
