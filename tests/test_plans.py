"""Plan checks: filters and column pruning reach the scan, and built-in jobs stay on
the JVM (no Python evaluation in their plans)."""

import re

import pytest

from tidewise.plans import logins, numbers, sensors, taxi, text, words

from .conftest import sf_dir

JVM_ONLY = [
    taxi.hourly_top_tips, taxi.popular_places, taxi.long_ride_alerts, taxi.completed_rides,
    taxi.ride_fare_pairing, taxi.ride_event_lateness, logins.login_audit,
    logins.hourly_login_outcomes, words.metric_points, words.word_throughput_series,
    text.running_token_count, numbers.global_running_square_sum, numbers.zip_alignment,
    sensors.sensor_late_readings, sensors.sensor_inactivity_alerts, sensors.warmest_room_per_window,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", JVM_ONLY, ids=[q.__name__ for q in JVM_ONLY])
def test_no_python_in_builtin_jobs(spark, query):
    plan = _plan(query(spark, sf_dir("sf0.01")))
    assert not re.search(r"(ArrowEvalPython|BatchEvalPython|MapInPandas|FlatMapGroupsInPandas)", plan)


def _formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_area_filter_and_pruning_reach_the_scan(spark):
    plan = _formatted(taxi.popular_places(spark, sf_dir("sf0.01")))
    assert "GreaterThanOrEqual(start_lon,-74.3)" in plan


def test_column_pruning(spark):
    plan = _formatted(numbers.digit_four_filter(spark, sf_dir("sf0.01")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("event_time" not in s for s in schemas)
