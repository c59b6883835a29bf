"""Runs of back-to-back alerting windows as a stream keeps revising them.

A window can start to alert, stop, or alert for other reasons long after it closed, when
late readings change its averages. The state of a name therefore holds its episodes by
their ends, so that a window extends, joins or splits runs without visiting all of them.
"""

from __future__ import annotations

from collections.abc import Iterator, MutableMapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from pulsegrid.operators.alerts import check_rules, rules_of

EPISODE_SCHEMA = ("nome string, episode_start timestamp, episode_end timestamp, windows bigint, "
                  "rules array<string>, version bigint")


class Episodes:
    """The episodes of one name, over windows of ``size`` seconds.

    ``alerts`` maps the start of each alerting window to its rules; ``runs`` maps the first
    start of each episode to its end and how many windows each rule fired in; ``ends`` maps
    the end of each episode to its first start.
    """

    def __init__(self, alerts: MutableMapping, runs: MutableMapping, ends: MutableMapping, size: int):
        self.alerts, self.runs, self.ends, self.size = alerts, runs, ends, size
        self.touched: set[int] = set()

    def _first(self, window: int) -> int:
        """The first start of the episode that holds a window, from whichever end is nearer."""
        back, ahead = window, window + self.size
        while True:
            if back in self.runs:
                return back
            if ahead in self.ends:
                return self.ends[ahead]
            back, ahead = back - self.size, ahead + self.size

    def _counts(self, start: int, end: int) -> dict[str, int]:
        counts: dict[str, int] = {}
        for window in range(start, end, self.size):
            for rule in self.alerts[window]:
                counts[rule] = counts.get(rule, 0) + 1
        return counts

    def _put(self, start: int, end: int, counts: dict[str, int]) -> None:
        self.runs[start] = (end, counts)
        self.ends[end] = start
        self.touched.add(start)

    def _take(self, start: int) -> tuple[int, dict[str, int]]:
        end, counts = self.runs.pop(start)
        del self.ends[end]
        self.touched.add(start)
        return end, counts

    def revise(self, window: int, rules: tuple[str, ...]) -> None:
        """Say which rules fire in a window now; none ends its alert."""
        before = self.alerts.get(window, ())
        if before == rules:
            return
        after = window + self.size
        if before:
            start = self._first(window)
            end, counts = self._take(start)
            # Count the shorter side; the other one has what is left.
            near, far = sorted([(start, window), (after, end)], key=lambda side: side[1] - side[0])
            sides = {near: self._counts(*near)}
            sides[far] = minus(minus(counts, sides[near]), dict.fromkeys(before, 1))
            del self.alerts[window]
            for side, left in sides.items():
                if side[0] < side[1]:
                    self._put(*side, left)
        if rules:
            self.alerts[window] = rules
            start, end, counts = window, after, dict.fromkeys(rules, 1)
            if window in self.ends:
                start = self.ends[window]
                counts = minus(counts, self._take(start)[1], -1)
            if after in self.runs:
                end, more = self._take(after)
                counts = minus(counts, more, -1)
            self._put(start, end, counts)

    def revisions(self) -> Iterator[tuple[int, int, int, list[str]]]:
        """Start, end, number of windows and rules of every episode touched so far; one
        that is no more has no windows."""
        for start in sorted(self.touched):
            end, counts = self.runs.get(start, (start, {}))
            yield start, end, (end - start) // self.size, sorted(counts)


def minus(counts: dict[str, int], other: dict[str, int], times: int = 1) -> dict[str, int]:
    """Counts less those of ``other`` so many ``times``, without zeros."""
    left = {rule: counts.get(rule, 0) - times * other.get(rule, 0) for rule in counts.keys() | other.keys()}
    return {rule: n for rule, n in left.items() if n}


class StateMap(MutableMapping):
    """A state map of numbers to tuples as a dictionary. Values are read once and written
    back together, as every call to the state store leaves the Python process."""

    def __init__(self, state, load=lambda row: row[0], save=lambda value: (value,)):
        self.state, self.load, self.save = state, load, save
        self.seen: dict = {}
        self.changed: set = set()

    def get(self, key, default=None):
        if key not in self.seen:
            row = self.state.getValue((key,)) if self.state.containsKey((key,)) else None
            self.seen[key] = None if row is None else self.load(row)
        return default if self.seen[key] is None else self.seen[key]

    def __getitem__(self, key):
        value = self.get(key)
        if value is None:
            raise KeyError(key)
        return value

    def __contains__(self, key):
        return self.get(key) is not None

    def __setitem__(self, key, value):
        self.seen[key] = value
        self.changed.add(key)

    def __delitem__(self, key):
        self[key] = None

    def __iter__(self):
        return (key for (key,) in self.state.keys())

    def __len__(self):
        return sum(1 for _ in self)

    def write(self) -> None:
        for key in self.changed:
            if self.seen[key] is not None:
                self.state.updateValue((key,), self.save(self.seen[key]))
            elif self.state.containsKey((key,)):
                self.state.removeKey((key,))


class EpisodeTracker(StatefulProcessor):
    """Turns revised windows of a name into revised episodes."""

    def __init__(self, size: int):
        self.size = size

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.alerts = handle.getMapState("alerts", "window long", "rules string")
        self.runs = handle.getMapState("runs", "start long", "end long, counts string")
        self.ends = handle.getMapState("ends", "end long", "start long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        windows = pd.concat(rows).sort_values("version").drop_duplicates("window", keep="last").sort_values("window")
        maps = [
            StateMap(self.alerts, lambda row: tuple(row[0].split(",")), lambda rules: (",".join(rules),)),
            StateMap(self.runs,
                     lambda row: (row[0], {r: int(n) for r, n in (c.split(":") for c in row[1].split(","))}),
                     lambda run: (run[0], ",".join(f"{r}:{n}" for r, n in run[1].items()))),
            StateMap(self.ends)]
        episodes = Episodes(*maps, self.size)
        for window, rules in zip(windows["window"].tolist(), windows["rules"], strict=True):
            episodes.revise(window, tuple(rules.split(",")) if rules else ())
        for state in maps:
            state.write()
        found = list(episodes.revisions())
        if found:
            start, end, count, fired = zip(*found, strict=True)
            yield pd.DataFrame({
                "nome": pd.Series([key[0]] * len(found), dtype=object),
                "episode_start": pd.to_datetime(start, unit="s", utc=True),
                "episode_end": pd.to_datetime(end, unit="s", utc=True),
                "windows": count, "rules": fired, "version": int(windows["version"].max())})

    def close(self) -> None:
        pass


def track_episodes(averages: DataFrame, rules: str = "current", size: int = 300) -> DataFrame:
    """Revisions of alert episodes from a stream of window averages (eventTime, nome, the
    averages, and the ``batch_id`` that published them, which orders versions).

    An episode is a longest run of one name's windows of ``size`` seconds that each fire a
    rule, back to back. Each revision gives its start, end, number of windows and the rules
    that fired in any of them; one with 0 windows withdraws an episode. Null is a name too.
    """
    check_rules(averages, rules)
    fired = F.array_sort(F.array_compact(F.array(*[F.when(r.fires(), F.lit(r.column)) for r in rules_of(rules)])))
    windows = averages.select("nome", F.unix_seconds("eventTime").alias("window"),
                              F.array_join(fired, ",").alias("rules"), F.col("batch_id").alias("version"))
    return windows.groupBy("nome").transformWithStateInPandas(EpisodeTracker(size), EPISODE_SCHEMA, "Update", "None")
