"""Streams with late, repeated and replayed rows, and the tables that they keep. All rows are made up."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tidewise.plans import reports
from tidewise.plans.custom import TEMPERATURE_STATS
from tidewise.streaming import carried, live, windows
from tidewise.streaming.tables import MergedTable

from .conftest import sf_dir

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def at(hours: float) -> dt.datetime:
    return START + dt.timedelta(hours=hours)


@pytest.fixture
def inbox(tmp_path):
    """Adds a file of rows to a table; columns that aren't given are null."""
    def add(table: str, *rows: dict) -> str:
        schema = pq.read_schema(os.path.join(sf_dir(), f"{table}.parquet"))
        folder = tmp_path / "in" / f"{table}.parquet"
        folder.mkdir(parents=True, exist_ok=True)
        full = [{**dict.fromkeys(schema.names), **r} for r in rows]
        pq.write_table(pa.Table.from_pylist(full, schema=schema), folder / f"{len(list(folder.iterdir())):03}.parquet")
        return str(tmp_path / "in")
    return add


def ride(number: int, start: float, end: float | None = None, **more) -> dict:
    return {"ride_id": number, "is_start": end is None, "start_time": at(start), "end_time": None if end is None else at(end),
            "ingest_time": at(start if end is None else end), "taxi_id": number, "driver_id": 1, **more}


def fare(number: int, start: float, **more) -> dict:
    return {"ride_id": number, "start_time": at(start), "ingest_time": at(start), "driver_id": 1, "taxi_id": number,
            "total_fare": decimal.Decimal("10.00"), **more}


def test_a_late_change_splits_a_period_and_a_delete_ends_one(spark, tmp_path, inbox):
    def change(offset, hours, value, key="ann"):
        return {"partition": 0, "offset": offset, "change_time": at(hours), "key": key, "value": value}

    def run():
        found = live.streaming_credential_table(spark, data, str(tmp_path / "work")).collect()
        return {(r["username"], r["password"], r["valid_from"].hour, r["valid_to"] and r["valid_to"].hour) for r in found}

    data = inbox("credential_changes", change(1, 1, "a"), change(2, 9, "c"), change(3, 1, "x", "bob"), change(9, 1, "x", None))
    assert run() == {("ann", "a", 1, 9), ("ann", "c", 9, None), ("bob", "x", 1, None)}
    inbox("credential_changes", change(4, 5, "b"))
    assert run() == {("ann", "a", 1, 5), ("ann", "b", 5, 9), ("ann", "c", 9, None), ("bob", "x", 1, None)}
    inbox("credential_changes", change(5, 12, None), change(6, 5, None), change(7, 2, None, "bob"))
    assert run() == {("ann", "a", 1, 5), ("ann", "c", 9, 12), ("bob", "x", 1, 2)}


def test_lookups_use_the_table_as_it_stands(spark, tmp_path, inbox):
    def change(offset, value):
        return {"partition": 0, "offset": offset, "change_time": at(offset), "key": "ann", "value": value}

    def request(offset, value="ann,old"):
        return {"partition": 0, "offset": offset, "request_time": at(0), "value": value}

    data = inbox("credential_changes", change(1, "old"))
    for number, changes in enumerate([[], [change(2, "new")], [change(3, None)]]):
        if changes:
            inbox("credential_changes", *changes)
        inbox("login_requests", request(number), request(10 + number, "bob,old"), request(20 + number, "ann old"))
        found = live.streaming_login_lookup(spark, data, str(tmp_path / "work"))
    assert {(r["offset"], r["granted"]) for r in found.collect()} == {(0, True), (1, False)}


def test_merged_tables_keep_few_folders_and_survive_a_stop(spark, tmp_path):
    path = str(tmp_path / "table")
    want = {}
    for batch in range(50):
        changed = {f"w{batch % 7}": batch, f"x{batch}": batch}
        want |= changed
        rows = spark.createDataFrame(list(changed.items()), "word string, n long")
        table = MergedTable(spark, path, ["word"])
        table.update(rows, batch)
        if batch in (7, 20, 31):  # it stopped before the stream noted the batch as done, so the batch comes again
            known = {r["word"]: r["n"] for r in table.read(batch).collect()}
            assert f"x{batch}" not in known and known[f"x{batch - 1}"] == batch - 1
            table.update(rows, batch)
    assert {r["word"]: r["n"] for r in MergedTable(spark, path, ["word"]).read().collect()} == want
    assert sum(os.path.isdir(tmp_path / "table" / kind / name) for kind in ("whole", "changes")
               for name in os.listdir(tmp_path / "table" / kind)) == 3 + 16


def test_rows_sent_again_in_a_later_run_pair_and_alert_once(spark, tmp_path, inbox):
    for first in (True, False):
        data = inbox("ride_events", ride(1, 0), ride(2, 0), ride(2, 0, 1), *([] if first else [ride(3, 80)]))
        inbox("fare_events", fare(1, 0))
        pairs = carried.ride_fare_pairing_stream(spark, data, str(tmp_path / "pairs"))
        alerts = carried.long_ride_timer_stream(spark, data, str(tmp_path / "alerts"))
        if first:
            inbox("ride_events", ride(4, 50))
            carried.long_ride_timer_stream(spark, data, str(tmp_path / "alerts"))
    assert [r["ride_id"] for r in pairs.collect()] == [1]
    assert sorted(r["ride_id"] for r in alerts.collect()) == [1, 3, 4]


def test_late_fares_are_corrections_and_none_is_lost(spark, tmp_path, inbox):
    data = inbox("fare_events", fare(1, 0.5), fare(2, 0.6), fare(3, 5))
    run = lambda close: windows.streaming_revenue_ledger(spark, data, str(tmp_path / "work"), close=close)
    assert {(r["window_end"].hour, r["fares"]) for r in run(False).collect()} == {(1, 2)}
    inbox("fare_events", fare(4, 0.7), fare(1, 0.5), fare(5, 5.5, total_fare=None))
    found = {r["window_end"].hour: tuple(map(int, r[1:])) for r in run(True).collect()}
    assert found == {1: (3, 30, 1, 10), 6: (2, 10, 0, 0)}
    assert [r["ride_id"] for r in spark.read.parquet(str(tmp_path / "work" / "late")).collect()] == [4]


def test_shifts_end_at_a_pause_of_exactly_eight_hours(spark, inbox):
    data = inbox("ride_events", ride(1, 0, 1), ride(2, 9, 10), ride(3, 17.9, 18))
    inbox("fare_events", fare(1, 0))
    found = reports.driver_shifts(spark, data).collect()
    assert sorted((r["shift_start"].hour, r["rides"]) for r in found) == [(0, 1), (9, 2)]
