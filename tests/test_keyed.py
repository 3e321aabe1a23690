"""Caller processors share calls to the state store between keys."""

import datetime as dt
from types import SimpleNamespace

import pandas as pd

from tidewise.streaming import keyed

from .conftest import sf_dir

START = dt.datetime(2024, 1, 1)


class CountingStore:
    """One group's state and timers in memory; counts the calls."""

    def __init__(self):
        self.value, self.calls, self.timers = None, 0, set()

    def getValueState(self, name, schema):
        return self

    def get(self):
        self.calls += 1
        return self.value

    def update(self, value):
        self.calls += 1
        self.value = value

    def clear(self):
        self.calls += 1
        self.value = None

    def registerTimer(self, at):
        self.calls += 1
        self.timers.add(at)


def _ms(at):
    return int((at - dt.datetime(1970, 1, 1)).total_seconds() * 1000)


def _adapter(processor, order, names):
    store = CountingStore()
    adapter = keyed._Adapter(processor, "ride_id", order, names)
    adapter.init(store)
    return adapter, store


def _fire(adapter, at, watermark):
    found = adapter.handleExpiredTimer((0,), SimpleNamespace(getCurrentWatermarkInMs=lambda: _ms(watermark)),
                                       SimpleNamespace(getExpiryTimeInMs=lambda: at))
    return [row for part in found for row in part.to_dict("records")]


def test_open_rides_share_state_and_timers():
    """A thousand open rides take a few calls; each is reported once its own two hours have passed."""
    adapter, store = _adapter(keyed.RideCompletion, ["ingest_time", "is_start"],
                              ["ride_id", "start_time", "end_time", "duration_s", "output"])
    times = [START + dt.timedelta(minutes=i % 100) for i in range(1000)]
    # Rides made up for the test.
    rides = pd.DataFrame({"ride_id": range(1000), "is_start": True, "start_time": times, "end_time": pd.NaT,
                          "ingest_time": times, "key_group": 0})
    assert list(adapter.handleInputRows((0,), iter([rides]), None)) == []
    assert store.calls <= 3
    assert store.timers == {_ms(START + dt.timedelta(hours=2))}

    overdue = _fire(adapter, store.timers.pop(), START + dt.timedelta(hours=2, minutes=50))
    assert sorted(r["ride_id"] for r in overdue) == [i for i in range(1000) if i % 100 < 50]
    assert {r["output"] for r in overdue} == {"overdue"}
    assert store.timers == {_ms(START + dt.timedelta(hours=2, minutes=50))}
    assert store.calls <= 6


def test_waiting_rows_share_state_and_timers():
    """Rides pair with fares that come in a later batch; all that still wait are given out when the input ends."""
    adapter, store = _adapter(keyed.PairOnce, ["ingest_time", "side"],
                              ["ride_id", "start_time", "driver_id", "tip", "total_fare", "output"])

    def rows(ids, side):  # made up for the test
        return pd.DataFrame({"ride_id": ids, "start_time": START, "driver_id": 7, "ingest_time": START, "tip": 1.0 * side,
                             "total_fare": 5.0 * side, "side": side, "key_group": 0})

    assert list(adapter.handleInputRows((0,), iter([rows(range(1000), 0)]), None)) == []
    paired = pd.concat(adapter.handleInputRows((0,), iter([rows(range(500, 1500), 1)]), None))
    assert sorted(paired["ride_id"]) == list(range(500, 1000)) and set(paired["output"]) == {"enriched"}
    assert store.calls <= 6
    left = _fire(adapter, store.timers.pop(), dt.datetime(2999, 1, 1))
    assert sorted((r["ride_id"], r["output"]) for r in left) == (
        [(i, "waiting_rides") for i in range(500)] + [(i, "waiting_fares") for i in range(1000, 1500)])
    assert store.value is None


def test_copies_are_told_by_few_columns(spark, monkeypatch, tmp_path):
    """Rides and fares share one store of seen rows, which keeps three columns of each."""
    monkeypatch.setattr(keyed, "_results", lambda found, work, finish: found)
    found = keyed.two_input_state_processor(spark, sf_dir(), f"{tmp_path}/work")
    plan = found._jdf.queryExecution().analyzed().toString()
    seen = [line for line in plan.splitlines() if "Deduplicate" in line]
    assert len(seen) == 1 and seen[0].count("#") == 3


def test_digest_tells_nulls_apart(spark):
    """The same value in another column makes another row; a copy is dropped."""
    # Rides made up for the test.
    rows = spark.createDataFrame([(1, START, 1.5, None), (1, START, None, 1.5), (1, START, 1.5, None)],
                                 "ride_id long, start_time timestamp, start_lon double, end_lon double")
    kept = keyed._without_copies(rows.withColumn("_digest", keyed._row_digest(rows)), "start_time")
    assert sorted(kept.collect(), key=str) == sorted(rows.distinct().collect(), key=str)


def test_fares_of_one_moment_go_by_amount():
    """The lower fare takes the waiting ride, whatever order the rows are in."""
    for cents in ([833, -1], [-1, 833]):
        adapter, _ = _adapter(keyed.PairOnce, ["ingest_time", "side", "cents"], ["ride_id", "total_fare", "output"])
        # A ride and two fares made up for the test.
        rows = pd.DataFrame({"ride_id": 1, "start_time": START, "driver_id": 7, "ingest_time": START, "side": [1, 1, 0],
                             "cents": [*cents, -1], "total_fare": [*cents, None], "key_group": 0})
        found = pd.concat(adapter.handleInputRows((0,), iter([rows]), None))
        assert found["total_fare"].tolist() == [-1] and found["output"].tolist() == ["enriched"]
