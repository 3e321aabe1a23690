import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidewise.plans import custom as jobs
from tidewise.plans import sensors, taxi
from tidewise.streaming import keyed

from .conftest import assert_same_rows, check_against_sql, rows_of_spark, sf_dir

DATA = ["sf0.01", "odd"]


@pytest.mark.parametrize("data", DATA)
def test_pair_once_equals_slot_processor(spark, data):
    """The window-based pairing and the stream with one place for each side agree."""
    d = sf_dir(data)
    got = rows_of_spark(taxi.ride_fare_pairing(spark, d).select(
        "ride_id", "start_time", "driver_id", "tip", "total_fare"))
    found = keyed.two_input_state_processor(spark, d)
    want = rows_of_spark(found.where("output = 'enriched'").select(
        "ride_id", "start_time", "driver_id", "tip", "total_fare"))
    assert len(got) > 0
    assert_same_rows(got, want)


def test_pair_once_golden(spark):
    """One key in arrival order L1, L2, R1, R2, L3 pairs (L2, R1) and (L3, R2)."""
    from tidewise.operators.joins import pair_once_join
    # Rows made up for the test.
    left = spark.createDataFrame([(1, 1, "L1"), (1, 2, "L2"), (1, 5, "L3")], "k long, t long, v string")
    right = spark.createDataFrame([(1, 3, "R1"), (1, 4, "R2")], "k long, t long, w string")
    got = sorted((r.l.v, r.r.w) for r in pair_once_join(left, right, "k", ["t"], ["v"], ["w"]).collect())
    assert got == [("L2", "R1"), ("L3", "R2")]


@pytest.mark.parametrize("data", DATA)
def test_accumulator_matches_builtin(spark, data):
    d = sf_dir(data)
    got = {(r.room, r.window_end): r for r in jobs.user_window_accumulator(spark, d).collect()}
    want = {(r.room, r.window_end): r for r in sensors.sliding_room_temperature(spark, d).collect()}
    assert got.keys() == want.keys()
    for k, r in want.items():
        g = got[k]
        assert g.readings == r.readings
        assert abs(g.avg_temperature - r.avg_temperature) < 1e-9


def test_window_function_median(spark):
    d = sf_dir("sf0.01")
    sql = """
    SELECT driver_id, make_timestamp((epoch_us(start_time) // 3600000000) * 3600000000) AS ws,
           make_timestamp((epoch_us(start_time) // 3600000000 + 1) * 3600000000) AS we,
           count(*) AS fares, median(CAST(tip AS DOUBLE)) AS m,
           max(CAST(tip AS DOUBLE)) - min(CAST(tip AS DOUBLE)) AS rng
    FROM (SELECT DISTINCT * FROM fare_events) GROUP BY 1, 2, 3
    """
    check_against_sql(spark, jobs.user_window_function, sql)


def test_scalar_functions(spark):
    d = sf_dir("sf0.01")
    df = jobs.user_scalar_function(spark, d)
    assert df.count() == taxi.ride_cleansing(spark, d).count()
    bad = df.where(F.col("distance_km").isNull() | (F.col("distance_km") < 0)
                   | (F.col("long_trip") != (F.col("distance_km") > 5))).count()
    assert bad == 0


def test_flat_map(spark):
    d = sf_dir("sf0.01")
    got = jobs.user_flat_map_function(spark, d)
    from . import brute_force as ref
    lines = [r for r in ref.distinct(ref.table(d, "text_lines")) if r["line"] is not None]
    want = [(r["line_id"], i, c, len(c)) for r in lines for i, c in enumerate(r["line"].split())]
    assert_same_rows(rows_of_spark(got), want)


def _rides(spark, rows):
    # Ride events made up for the test: (ride, is_start, start, end, arrival) in minutes.
    base = dt.datetime(2024, 1, 1)
    recs = [(rid, st, base + dt.timedelta(minutes=s),
             None if e is None else base + dt.timedelta(minutes=e),
             base + dt.timedelta(minutes=a)) for rid, st, s, e, a in rows]
    return spark.createDataFrame(recs, "ride_id long, is_start boolean, start_time timestamp, "
                                       "end_time timestamp, ingest_time timestamp")


def test_long_ride_timer_rule(spark):
    """A later END cancels only if it arrives before the timer fires."""
    from tidewise.operators import lateness
    from tidewise.operators.rows import ride_event_time
    rides = _rides(spark, [
        (1, True, 0, None, 0), (1, False, 0, 60, 60),      # ends after 1 h: no alert
        (2, True, 10, None, 10), (2, False, 10, 200, 130),  # END (late ride) arrives before timer
        (3, True, 20, None, 20),                            # never ends: alert
        (4, True, 30, None, 30), (4, False, 30, 250, 400),  # END arrives after the timer fired
        (9, True, 1000, None, 1000),                        # advances the watermark
    ]).withColumn("event_time", ride_event_time())
    wm = lateness.arrival_watermark(rides, F.col("event_time"), "ingest_time", 60)
    assert sorted(r.ride_id for r in jobs.alerts_unless_ended(wm).collect()) == [3, 4, 9]


def test_whole_rides_and_overdue_ones(spark, tmp_path):
    """Every ride goes to one output or, if it ends after two hours, to both; reported ones end up in no other."""
    found = keyed.keyed_state_processor(spark, sf_dir(), str(tmp_path / "work")).collect()
    rides = spark.read.parquet(f"{sf_dir()}/ride_events.parquet").collect()
    starts = {r["ride_id"]: r["start_time"] for r in rides if r["is_start"]}
    ends = {r["ride_id"]: r["end_time"] for r in rides if not r["is_start"] and r["end_time"]}
    assert {r["ride_id"] for r in found if r["output"] == "completed"} == starts.keys() & ends.keys()
    overdue = {r["ride_id"] for r in found if r["output"] == "overdue"}
    assert starts.keys() - ends.keys() <= overdue
    assert all(i not in ends or ends[i] - starts[i] >= dt.timedelta(hours=2) for i in overdue)


def test_tasks_hold_few_states(spark):
    """A task with many groups gives out states as it goes; their results are whole all the same."""
    from tidewise.operators import custom
    # Readings made up for the test: 1000 rooms with 30 readings each.
    readings = spark.range(0, 30_000, 1, 1).selectExpr(
        "cast(id % 1000 as string) as room", "timestamp'2024-01-01 00:15:00' as window_end", "cast(id as double) as temperature")
    states = custom.partial_states(readings, ["room"], jobs.TEMPERATURE_STATS, held_states=100)
    assert states.count() > 1000
    found = custom.finished_states(states, ["room"], jobs.TEMPERATURE_STATS, jobs.ROOM_STATS_SCHEMA).collect()
    assert len(found) == 1000 and {r.readings for r in found} == {30}
    assert all(r.min_temperature == int(r.room) and r.max_temperature == int(r.room) + 29_000 for r in found)
