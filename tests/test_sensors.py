import pytest

from tidewise.plans import sensors

from .conftest import check_against_sql

CASES = [
    (sensors.sliding_room_temperature, sensors.SLIDING_ROOM_TEMPERATURE_SQL),
    (sensors.warmest_room_per_window, sensors.WARMEST_ROOM_PER_WINDOW_SQL),
    (sensors.multi_feed_room_temperature, sensors.MULTI_FEED_ROOM_TEMPERATURE_SQL),
    (sensors.sensor_inactivity_alerts, sensors.SENSOR_INACTIVITY_ALERTS_SQL),
    (sensors.sensor_reading_ingest, sensors.SENSOR_READING_INGEST_SQL),
    (sensors.sensor_late_readings, sensors.SENSOR_LATE_READINGS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_matches_sql(spark, query, sql, data):
    assert check_against_sql(spark, query, sql, data) > 0


def test_late_readings_small_blocks(spark):
    check_against_sql(spark, lambda s, d: sensors.sensor_late_readings(s, d, bucket_width=97),
                      sensors.SENSOR_LATE_READINGS_SQL)


def test_inactivity_golden(spark):
    """Readings at 0, 3, 8, 20 with a gap of 5 alert at 13 and 25 (minutes here)."""
    import datetime as dt
    # Readings made up for the test.
    base = dt.datetime(2024, 1, 1)
    rows = [("r1", base + dt.timedelta(minutes=m)) for m in (0, 3, 8, 20)]
    df = spark.createDataFrame(rows, "room string, event_time timestamp")
    from tidewise.operators.alerts import inactivity_alerts
    got = sorted(r.alert_time for r in inactivity_alerts(df, ["room"], "event_time",
                                                         5 * 60_000_000).collect())
    assert got == [base + dt.timedelta(minutes=13), base + dt.timedelta(minutes=25)]


@pytest.mark.parametrize("bucket_us", [1_000_000, 60_000_000, 7_200_000_000])
def test_inactivity_any_bucket_width(spark, bucket_us):
    """The segmented next-time gives the same alerts whatever the bucket width."""
    from tidewise.operators.alerts import inactivity_alerts
    from tidewise.sources import read_table

    def q(s, d):
        return inactivity_alerts(read_table(s, d, "sensor_readings"), ["room"], "event_time",
                                 sensors.THIRTY_MIN_US, bucket_us=bucket_us)
    check_against_sql(spark, q, sensors.SENSOR_INACTIVITY_ALERTS_SQL)
