"""Reports against their SQL at a scale where each has rows, and against the topic's own words."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from tidewise.plans import reports

from . import brute_force as ref
from .conftest import check_against_sql, sf_dir

CASES = {
    "trip_flows": reports.TRIP_FLOWS_SQL,
    "driver_shifts": reports.DRIVER_SHIFTS_SQL,
    "occupied_taxis": reports.OCCUPIED_TAXIS_SQL,
    "faulty_sensor_readings": reports.FAULTY_SENSOR_READINGS_SQL,
    "guessed_password_logins": reports.GUESSED_PASSWORD_LOGINS_SQL,
}


@pytest.mark.parametrize("name", CASES)
def test_report_equals_sql(spark, name):
    assert check_against_sql(spark, getattr(reports, name), CASES[name], "sf0.01") > 0
    check_against_sql(spark, getattr(reports, name), CASES[name], "odd")


def test_trending_words(spark):
    counts = defaultdict(Counter)
    for r in spark.read.parquet(f"{sf_dir()}/word_log.parquet").collect():
        if r["value"] is not None:
            counts[int(r["timestamp"].timestamp()) // 3600][ref.decode(r["value"])] += 1
    want = []
    for hour, own in counts.items():
        rises = sorted((-(n - counts.get(hour - 1, Counter())[w]), w.encode(), n, w) for w, n in own.items())
        want += [((hour + 1) * 3600, k + 1, w, n, -r) for k, (r, _, n, w) in enumerate(x for x in rises[:10] if x[0] < 0)]
    got = [(int(r["window_end"].timestamp()), *r[1:]) for r in reports.trending_words(spark, sf_dir()).collect()]
    assert sorted(got) == sorted(want) and want
