import pytest

from tidewise.plans import taxi

from .conftest import check_against_sql

CASES = [
    (taxi.hourly_top_tips, taxi.HOURLY_TOP_TIPS_SQL),
    (taxi.hourly_driver_tips, taxi.HOURLY_DRIVER_TIPS_SQL),
    (taxi.fare_ingest, taxi.FARE_INGEST_SQL),
    (taxi.ride_cleansing, taxi.RIDE_CLEANSING_SQL),
    (taxi.ride_grid_cells, taxi.RIDE_GRID_CELLS_SQL),
    (taxi.popular_places, taxi.POPULAR_PLACES_SQL),
    (taxi.busiest_cell_per_window, taxi.BUSIEST_CELL_PER_WINDOW_SQL),
    (taxi.long_ride_alerts, taxi.LONG_RIDE_ALERTS_SQL),
    (taxi.long_ride_alert_fares, taxi.LONG_RIDE_ALERT_FARES_SQL),
    (taxi.completed_rides, taxi.COMPLETED_RIDES_SQL),
    (taxi.cell_hourly_tips, taxi.CELL_HOURLY_TIPS_SQL),
    (taxi.ride_fare_expiry_match, taxi.RIDE_FARE_EXPIRY_MATCH_SQL),
    (taxi.ride_ingest, taxi.RIDE_INGEST_SQL),
    (taxi.ride_event_lateness, taxi.RIDE_EVENT_LATENESS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_matches_sql(spark, query, sql, data):
    assert check_against_sql(spark, query, sql, data) > 0
