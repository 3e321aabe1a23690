import time

import pytest

from tidewise.plans import taxi

from .conftest import check_against_sql


def test_streaming_login_audit_equals_batch(spark):
    from tidewise.plans import logins
    from tidewise.streaming.logins import streaming_login_audit
    sql = f"SELECT partition, \"offset\", username, message FROM ({logins.LOGIN_AUDIT_SQL})"
    assert check_against_sql(spark, streaming_login_audit, sql, "sf0.01") > 0


def test_long_ride_timers_single_batch(spark):
    """With the whole table in one batch, every END arrives before any timer fires:
    exactly the rides with a START and no END alert."""
    from tidewise.streaming.carried import long_ride_timer_stream
    sql = """
    WITH s AS (SELECT ride_id, min(start_time) AS st FROM ride_events WHERE is_start GROUP BY 1)
    SELECT ride_id FROM s WHERE ride_id NOT IN
      (SELECT ride_id FROM ride_events WHERE NOT is_start AND end_time IS NOT NULL)
    """
    check_against_sql(spark, lambda s, d: long_ride_timer_stream(s, d).select("ride_id"), sql,
                      "sf0.01")


def test_pairing_stream_single_batch_equals_batch(spark):
    from pyspark.sql import functions as F

    from tidewise.streaming.carried import ride_fare_pairing_stream

    from .conftest import assert_same_rows, rows_of_spark, sf_dir
    d = sf_dir("sf0.01")
    got = ride_fare_pairing_stream(spark, d).where(F.col("output") == "enriched")
    cols = ["ride_id", "start_time", "driver_id", "tip", "total_fare"]
    assert_same_rows(rows_of_spark(got.select(*cols)),
                     rows_of_spark(taxi.ride_fare_pairing(spark, d).select(*cols)))
