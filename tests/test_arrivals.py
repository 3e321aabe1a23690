"""Streams fed over several runs, with rows that come late after a stop, equal the batch result."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tidewise.plans import numbers, taxi
from tidewise.streaming import carried, live
from .conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark, sf_dir
# These need no end of input.
LIVE = [
    (live.streaming_credential_table, "credential_changes", "offset", live.STREAMING_CREDENTIAL_TABLE_SQL),
    (live.live_taxi_positions, "ride_events", "ride_id", live.LIVE_TAXI_POSITIONS_SQL),
    (live.streaming_ride_routing, "ride_events", "ingest_time", live.STREAMING_RIDE_ROUTING_SQL),
    (carried.streaming_zip_alignment, "number_feed", "seq", numbers.ZIP_ALIGNMENT_SQL),
]


def _deal(folder, table: str, order: str, runs: int):
    """Put a table's rows into ``folder`` in arrival order, one file for each run."""
    rows = pq.read_table(os.path.join(sf_dir(), f"{table}.parquet")).sort_by(order)
    inbox = folder / f"{table}.parquet"
    inbox.mkdir(parents=True)
    size = -(-len(rows) // runs)
    for run in range(runs):
        pq.write_table(rows.slice(run * size, size), inbox / f"part-{run}.parquet")
        yield run == runs - 1


@pytest.mark.parametrize("job,table,order,sql", LIVE, ids=[c[0].__name__ for c in LIVE])
def test_live_tables_after_three_runs(spark, tmp_path, job, table, order, sql):
    for _ in _deal(tmp_path / "in", table, order, 3):
        found = job(spark, str(tmp_path / "in"), str(tmp_path / "work"))
    want = rows_of_duck(duck(sf_dir()), sql)
    assert want
    assert_same_rows(rows_of_spark(found), want)


def test_carried_sums_and_pairs_over_three_runs(spark, tmp_path):
    for _ in _deal(tmp_path / "in", "number_feed", "seq", 3):
        found = carried.feed_running_sum_stream(spark, str(tmp_path / "in"), str(tmp_path / "sums"))
    assert_same_rows(rows_of_spark(found.select("seq", "feed", "running_sum")),
                     rows_of_duck(duck(sf_dir()), numbers.FEED_RUNNING_SUM_SQL))
    for _ in zip(_deal(tmp_path / "in", "ride_events", "ingest_time", 3), _deal(tmp_path / "in", "fare_events", "ingest_time", 3)):
        found = carried.ride_fare_pairing_stream(spark, str(tmp_path / "in"), str(tmp_path / "pairs"))
    columns = ["ride_id", "start_time", "driver_id", "tip", "total_fare"]
    assert_same_rows(rows_of_spark(found.select(columns)), rows_of_spark(taxi.ride_fare_pairing(spark, sf_dir()).select(columns)))
    waiting = spark.read.parquet(str(tmp_path / "pairs" / "open" / "2")).count()
    assert 0 < waiting < 0.05 * found.count()


def test_timers_fire_while_the_stream_advances(spark, tmp_path):
    alerts = []
    for _ in _deal(tmp_path / "in", "ride_events", "ingest_time", 4):
        alerts.append(carried.long_ride_timer_stream(spark, str(tmp_path / "in"), str(tmp_path / "work"), ended=False).count())
    found = carried.long_ride_timer_stream(spark, str(tmp_path / "in"), str(tmp_path / "work")).collect()
    assert 0 < alerts[0] < alerts[1] < alerts[3] <= len(found) == len({r[:2] for r in found})
    rows = spark.read.parquet(f"{sf_dir()}/ride_events.parquet").collect()
    ended = {r["ride_id"] for r in rows if not r["is_start"] and r["end_time"]}
    never = {(r["ride_id"], r["start_time"]) for r in rows if r["is_start"] and r["ride_id"] not in ended}
    assert never and never <= {r[:2] for r in found}
