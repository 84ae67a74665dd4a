"""Keyed processors on their own, with a state kept in dictionaries."""

from __future__ import annotations

import random

import pandas as pd
import pytest

from eventlens.operators.timers import RisingAlert
from eventlens.streaming import keyed

HOUR_MS = 3_600_000


class Handle:
    """State and timers of one group."""

    def __init__(self):
        self.timers = set()

    def getMapState(self, name, key, value):
        return MapState()

    def getListState(self, name, value):
        return ListState()

    def getValueState(self, name, value):
        return ValueState()

    def listTimers(self):
        return iter(sorted(self.timers))

    def registerTimer(self, at):
        self.timers.add(at)

    def deleteTimer(self, at):
        self.timers.discard(at)


class MapState(dict):
    getValue, updateValue, removeKey = dict.get, dict.__setitem__, dict.__delitem__


class ListState(list):
    appendValue = list.append

    def get(self):
        return iter(list(self))

    def put(self, values):
        self[:] = values


class ValueState:
    value = None

    def get(self):
        return self.value

    def update(self, value):
        self.value = value

    def clear(self):
        self.value = None


class Clock:
    def __init__(self, ms):
        self.ms = ms

    def getCurrentWatermarkInMs(self):
        return self.ms


def run(processor, rows: pd.DataFrame, clocks, frame_rows: int = 1000) -> list[tuple]:
    """Give a processor its rows at once, then let the clock run."""
    handle = Handle()
    processor.init(handle)
    frames = (rows[i : i + frame_rows] for i in range(0, len(rows), frame_rows))
    found = list(processor.handleInputRows(("g",), frames, Clock(0)))
    for ms in clocks:
        if handle.timers and min(handle.timers) <= ms:
            handle.timers = {at for at in handle.timers if at > ms}
            found += processor.handleExpiredTimer(("g",), Clock(ms), None)
    return [tuple(row) for frame in found for row in frame.itertuples(index=False)]


def readings(n: int, hours: int) -> pd.DataFrame:
    pick = random.Random(3)
    rows = [(i, pick.choice("ab"), HOUR_MS + pick.randrange(hours * HOUR_MS), float(pick.randrange(5))) for i in range(n)]
    rows += pick.sample(rows, n // 10)
    return pd.DataFrame(rows, columns=["reading_id", "sensor_id", "ts_ms", "temperature"])


@pytest.fixture()
def most_rows(monkeypatch):
    """The most rows that were read from the state at once."""
    seen = [0]
    for name in ("unpack", "unpack_frames"):
        def counted(*args, read=getattr(keyed, name)):
            rows = read(*args)
            rows = rows if isinstance(rows, pd.DataFrame) else list(rows)
            seen[0] = max(seen[0], len(rows))
            return rows

        monkeypatch.setattr(keyed, name, counted)
    return seen


CLOCKS = [HOUR_MS // 2, 2 * HOUR_MS + 1234, 9 * HOUR_MS + 77, 60 * HOUR_MS]


def test_alerts_hold_an_hour_of_readings_at_most(most_rows):
    rows = readings(5000, 40)
    expected = []
    for sensor, own in rows.drop_duplicates().sort_values(["ts_ms", "reading_id"]).groupby("sensor_id"):
        state = RisingAlert(90_000)
        fired = [state.step(t, v) for t, v in zip(own["ts_ms"].tolist(), own["temperature"].tolist())] + [state.flush()]
        expected += [(sensor, at) for at in fired if at is not None]
    assert sorted(run(keyed.RisingAlerts(90_000), rows, CLOCKS)) == sorted(expected)
    assert most_rows[0] < len(rows) / 20


def test_gate_holds_an_hour_of_readings_at_most(most_rows):
    rows = readings(5000, 40).drop_duplicates()
    switches = pd.DataFrame({"sensor_id": ["a", "a"], "ts_ms": [3 * HOUR_MS, 30 * HOUR_MS], "opens": [True, False]})
    given = pd.concat([rows.assign(opens=None), switches], ignore_index=True)
    passed = run(keyed.TimedGate(100 * HOUR_MS), given, CLOCKS)
    inside = rows[(rows["sensor_id"] == "a") & (rows["ts_ms"] >= 3 * HOUR_MS) & (rows["ts_ms"] < 30 * HOUR_MS)]
    assert sorted(row[0] for row in passed) == sorted(inside["reading_id"])
    assert most_rows[0] < len(rows) / 20
