import math

import pytest

from tidewise.plans import taxi

from .conftest import duck, sf_dir


@pytest.mark.parametrize("data", ["sf0.01", "odd", "sf0.1"])
def test_distinct_drivers_within_bounds(spark, data):
    d = sf_dir(data)
    got = {r.window_end: r.drivers for r in taxi.approx_hourly_distinct_drivers(spark, d).collect()}
    want = dict(duck(d).execute("""
        SELECT make_timestamp((epoch_us(start_time) // 3600000000 + 1) * 3600000000), count(DISTINCT driver_id)
        FROM fare_events GROUP BY 1""").fetchall())
    assert got.keys() == want.keys()
    for k, exact in want.items():
        if exact < 100:
            assert got[k] == exact
        else:
            assert abs(got[k] - exact) <= 0.05 * exact


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_tip_quantiles_rank_error(spark, data):
    d = sf_dir(data)
    got = {r.window_end: (r.tip_p50, r.tip_p90)
           for r in taxi.approx_hourly_tip_quantiles(spark, d).collect()}
    tips = {}
    for h, t in duck(d).execute("""
        SELECT make_timestamp((epoch_us(start_time) // 3600000000 + 1) * 3600000000), tip
        FROM (SELECT DISTINCT * FROM fare_events) WHERE tip IS NOT NULL""").fetchall():
        tips.setdefault(h, []).append(t)
    assert got.keys() == tips.keys()
    for h, ts in tips.items():
        ts.sort()
        n = len(ts)
        for q, v in zip((0.5, 0.9), got[h]):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, t in enumerate(ts) if t == v]
            assert ranks, (h, v)
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n
