"""Jobs over taxi ride events and fares.

``ride_events`` holds a START and an END row per ride (event time
``start_time`` or ``end_time``), ``fare_events`` one fare per ride paid at its
start. Both carry resent exact duplicates, which every job drops first with a
whole-row hash aggregate (the shuffle key is the whole row, so no hot driver
or cell can skew it). Aggregations run with a partial step before their
shuffle; joins are on ``ride_id``, which no single ride can skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.time import slice_width
from ..operators import aggregates, alerts, joins, lateness, rows
from ..session import work_dir
from ..sources import distinct_rows, read_table
from ..sources.schemas import FARE_EVENTS, RIDE_EVENTS
from ..sources.sinks import read_valid, write_with_quarantine

TWO_HOURS_US = 2 * 3600 * 1_000_000


def _rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_rows(read_table(spark, data_dir, "ride_events"))


def _fares(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_rows(read_table(spark, data_dir, "fare_events"))


# ---------------------------------------------------------------- fares

def driver_hour_tips(fares: DataFrame) -> DataFrame:
    """Exact decimal tip total and fare count per driver and hour; null tips ignored."""
    return aggregates.tumbling_agg(
        fares.where(F.col("tip").isNotNull()), "start_time", "1 hour", ["driver_id"],
        F.sum("tip").alias("total_tips"), F.count(F.lit(1)).alias("fares"))


def hourly_driver_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tip total and fare count per driver per hour of fare event time."""
    return driver_hour_tips(_fares(spark, data_dir)).select(
        "window_end", "driver_id", "total_tips", "fares")


HOURLY_DRIVER_TIPS_SQL = """
SELECT make_timestamp((epoch_us(start_time) // 3600000000 + 1) * 3600000000) AS window_end,
       driver_id, CAST(sum(tip) AS DECIMAL(28,2)) AS total_tips, count(*) AS fares
FROM (SELECT DISTINCT * FROM fare_events) WHERE tip IS NOT NULL
GROUP BY 1, 2
"""


def top_tipper(per_driver: DataFrame) -> DataFrame:
    """Per hour, the driver with the largest tip total (ties to the smallest driver_id)."""
    return aggregates.window_argmax(per_driver, ["window_end"], "total_tips", "driver_id")


def hourly_top_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each hour, the driver whose fares carry the largest total of tips."""
    best = top_tipper(driver_hour_tips(_fares(spark, data_dir)))
    return best.select("window_end", "driver_id",
                       F.col("total_tips").cast("decimal(28,2)").alias("total_tips"))


def write_hourly_top_tips(spark: SparkSession, data_dir: str, out_path: str) -> str:
    """Write the hourly winners to a parquet table."""
    hourly_top_tips(spark, data_dir).write.mode("overwrite").parquet(out_path)
    return out_path


HOURLY_TOP_TIPS_SQL = """
WITH t AS (
  SELECT epoch_us(start_time) // 3600000000 AS h, driver_id, sum(tip) AS total
  FROM (SELECT DISTINCT * FROM fare_events) WHERE tip IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY h ORDER BY total DESC, driver_id) AS rn FROM t)
SELECT make_timestamp((h + 1) * 3600000000) AS window_end, driver_id,
       CAST(total AS DECIMAL(28,2)) AS total_tips
FROM r WHERE rn = 1
"""


def approx_hourly_distinct_drivers(spark: SparkSession, data_dir: str,
                                   lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct drivers per hour from mergeable HLL sketches.

    The sketch keeps an exact list of hashes while it is small, so hours with
    few drivers come out exact; larger hours carry about 0.8% relative error
    at ``lg_config_k=14``. Duplicates cannot change a distinct count, so no
    deduplication pass is needed.
    """
    fares = read_table(spark, data_dir, "fare_events")
    return aggregates.tumbling_agg(
        fares, "start_time", "1 hour", [],
        F.hll_sketch_estimate(F.hll_sketch_agg("driver_id", lg_config_k)).alias("drivers")
    ).select("window_end", F.col("drivers").cast("long").alias("drivers"))


def approx_hourly_tip_quantiles(spark: SparkSession, data_dir: str,
                                accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of the hour's tips (rank error 1/accuracy)."""
    fares = _fares(spark, data_dir).where(F.col("tip").isNotNull())
    q = aggregates.tumbling_agg(fares, "start_time", "1 hour", [],
                                F.percentile_approx("tip", [0.5, 0.9], accuracy).alias("q"))
    return q.select("window_end", F.col("q")[0].cast("decimal(18,2)").alias("tip_p50"),
                    F.col("q")[1].cast("decimal(18,2)").alias("tip_p90"))


def fare_reject_reason():
    return (F.when(F.col("ride_id").isNull(), "ride_id is null")
            .when(F.col("driver_id").isNull(), "driver_id is null")
            .when(F.col("start_time").isNull(), "start_time is null")
            .when(F.col("tip").isNull(), "tip is null"))


def ingest_fares(spark: SparkSession, data_dir: str, out_path: str) -> tuple[str, str]:
    """Load raw fares with the declared schema, drop resent copies, and write valid
    rows and quarantined rows (with a reason) partitioned by event date, in one pass."""
    fares = distinct_rows(read_table(spark, data_dir, "fare_events"))
    return write_with_quarantine(fares.withColumn("event_date", F.to_date("start_time")),
                                 fare_reject_reason(), out_path, ["event_date"])


def fare_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``ingest_fares`` into the shared work folder and read the valid rows back."""
    path = work_dir(spark, "fare_ingest")
    ingest_fares(spark, data_dir, path)
    return read_valid(spark, path, FARE_EVENTS)


FARE_INGEST_SQL = """
SELECT DISTINCT * FROM fare_events
WHERE ride_id IS NOT NULL AND driver_id IS NOT NULL AND start_time IS NOT NULL AND tip IS NOT NULL
"""


# ---------------------------------------------------------------- rides

def ride_cleansing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ride events whose start and end points both lie in the city area."""
    return rows.geofence_filter(_rides(spark, data_dir))


def write_cleansed_rides(spark: SparkSession, data_dir: str, out_path: str) -> str:
    ride_cleansing(spark, data_dir).write.mode("overwrite").parquet(out_path)
    return out_path


IN_AREA_SQL = """(start_lon BETWEEN -74.30 AND -73.70 AND start_lat BETWEEN 40.50 AND 40.90
 AND end_lon BETWEEN -74.30 AND -73.70 AND end_lat BETWEEN 40.50 AND 40.90)"""

RIDE_CLEANSING_SQL = f"SELECT DISTINCT * FROM ride_events WHERE {IN_AREA_SQL}"

_CELL_SQL = """
WITH r AS (SELECT DISTINCT * FROM ride_events WHERE {area}),
p AS (SELECT *, CASE WHEN is_start THEN start_time ELSE end_time END AS event_time,
             CASE WHEN is_start THEN start_lon ELSE end_lon END AS lon,
             CASE WHEN is_start THEN start_lat ELSE end_lat END AS lat FROM r),
c AS (SELECT *, least(floor((round(lon * 1e6) + 74300000) / 10000), 59) AS gc,
             least(floor((round(lat * 1e6) - 40500000) / 10000), 39) AS gr FROM p)
""".format(area=IN_AREA_SQL)

RIDE_GRID_CELLS_SQL = _CELL_SQL + """
SELECT ride_id, is_start, event_time, CAST(gr * 60 + gc AS INTEGER) AS cell,
       -74.30 + (gc + 0.5) * 0.01 AS cell_lon, 40.50 + (gr + 0.5) * 0.01 AS cell_lat
FROM c
"""


def gridded_events(rides: DataFrame) -> DataFrame:
    """In-area ride events with their cell, cell centre and event time."""
    return (rows.assign_grid_cell(rows.geofence_filter(rides))
            .withColumn("event_time", rows.ride_event_time()))


def ride_grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each in-area ride event with its pick-up or drop-off cell and the cell centre."""
    return gridded_events(_rides(spark, data_dir)).select(
        "ride_id", "is_start", "event_time", "cell", "cell_lon", "cell_lat")


def cell_window_counts(rides: DataFrame) -> DataFrame:
    """Events per cell, START/END and 15-minute window sliding by 5 minutes."""
    return aggregates.sliding_agg(gridded_events(rides), "event_time", "15 minutes", "5 minutes",
                                  ["cell", "is_start"], F.count(F.lit(1)).alias("ride_count"))


def popular_cells(counts: DataFrame, threshold: int = 20) -> DataFrame:
    """Cells with strictly more than ``threshold`` events in a window, with centres."""
    from ..functions.geo import cell_centre
    lon, lat = cell_centre("cell")
    return (counts.where(F.col("ride_count") > threshold)
            .select("cell", lon.alias("cell_lon"), lat.alias("cell_lat"), "window_end",
                    "is_start", "ride_count"))


def popular_places(spark: SparkSession, data_dir: str, threshold: int = 20) -> DataFrame:
    """Grid cells with more than ``threshold`` pick-ups or drop-offs per sliding window."""
    return popular_cells(cell_window_counts(_rides(spark, data_dir)), threshold)


def write_popular_places(spark: SparkSession, data_dir: str, out_path: str) -> str:
    popular_places(spark, data_dir).write.mode("overwrite").parquet(out_path)
    return out_path


_WINDOW_COUNTS_SQL = _CELL_SQL + """,
w AS (SELECT CAST(gr * 60 + gc AS INTEGER) AS cell, gc, gr, is_start,
             (epoch_us(event_time) // 300000000 + 1 + k) AS we
      FROM c, range(3) t(k) WHERE event_time IS NOT NULL),
n AS (SELECT cell, gc, gr, is_start, we, count(*) AS ride_count FROM w GROUP BY ALL)
"""

POPULAR_PLACES_SQL = _WINDOW_COUNTS_SQL + """
SELECT cell, -74.30 + (gc + 0.5) * 0.01 AS cell_lon, 40.50 + (gr + 0.5) * 0.01 AS cell_lat,
       make_timestamp(we * 300000000) AS window_end, is_start, ride_count
FROM n WHERE ride_count > 20
"""


def busiest_cell_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sliding window and START/END, the cell with the most events (ties to the smallest cell)."""
    counts = cell_window_counts(_rides(spark, data_dir))
    best = aggregates.window_argmax(counts, ["window_end", "is_start"], "ride_count", "cell")
    return best.select("window_end", "is_start", "cell", "ride_count")


BUSIEST_CELL_PER_WINDOW_SQL = _WINDOW_COUNTS_SQL + """,
b AS (SELECT *, row_number() OVER (PARTITION BY we, is_start ORDER BY ride_count DESC, cell) AS rn
      FROM n)
SELECT make_timestamp(we * 300000000) AS window_end, is_start, cell, ride_count FROM b WHERE rn = 1
"""


def long_ride_alerts_of(rides: DataFrame, timeout_us: int = TWO_HOURS_US) -> DataFrame:
    return alerts.missing_end_alerts(rides, "ride_id", timeout_us)


def long_ride_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ride START with no END of the ride within two hours after it."""
    return long_ride_alerts_of(read_table(spark, data_dir, "ride_events")).select(
        "ride_id", "start_time", "alert_time")


LONG_RIDE_ALERTS_SQL = """
WITH s AS (SELECT DISTINCT ride_id, start_time FROM ride_events WHERE is_start)
SELECT ride_id, start_time, start_time + INTERVAL 2 HOUR AS alert_time FROM s
WHERE NOT EXISTS (SELECT 1 FROM ride_events e WHERE NOT e.is_start AND e.ride_id = s.ride_id
                  AND e.end_time BETWEEN s.start_time AND s.start_time + INTERVAL 2 HOUR)
"""


def long_ride_alert_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-ride alerts with the ride's fare, when one exists."""
    al = long_ride_alerts_of(read_table(spark, data_dir, "ride_events"))
    fares = _fares(spark, data_dir).select("ride_id", "start_time", "driver_id", "tip",
                                           "total_fare")
    return al.join(fares, ["ride_id", "start_time"], "left").select(
        "ride_id", "start_time", "alert_time", "driver_id", "tip", "total_fare")


LONG_RIDE_ALERT_FARES_SQL = """
WITH s AS (SELECT DISTINCT ride_id, start_time FROM ride_events WHERE is_start),
a AS (SELECT ride_id, start_time, start_time + INTERVAL 2 HOUR AS alert_time FROM s
      WHERE NOT EXISTS (SELECT 1 FROM ride_events e WHERE NOT e.is_start AND e.ride_id = s.ride_id
                        AND e.end_time BETWEEN s.start_time AND s.start_time + INTERVAL 2 HOUR)),
f AS (SELECT DISTINCT * FROM fare_events)
SELECT a.ride_id, a.start_time, a.alert_time, f.driver_id, f.tip, f.total_fare
FROM a LEFT JOIN f ON a.ride_id = f.ride_id AND a.start_time = f.start_time
"""


def completed_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole rides rebuilt from a START and an END with equal ride_id and start_time."""
    rides = _rides(spark, data_dir)
    s = rides.where(F.col("is_start")).select(
        "ride_id", "start_time", "start_lon", "start_lat", "driver_id")
    e = rides.where(~F.col("is_start")).select("ride_id", "start_time", "end_time", "end_lon",
                                               "end_lat")
    j = s.join(e, ["ride_id", "start_time"])
    dur = F.floor((F.unix_micros("end_time") - F.unix_micros("start_time")) / 1_000_000)
    return j.select("ride_id", "start_time", "end_time", dur.cast("long").alias("duration_s"),
                    "start_lon", "start_lat", "end_lon", "end_lat", "driver_id")


COMPLETED_RIDES_SQL = """
WITH r AS (SELECT DISTINCT * FROM ride_events)
SELECT s.ride_id, s.start_time, e.end_time,
       CAST(floor((epoch_us(e.end_time) - epoch_us(s.start_time)) / 1000000) AS BIGINT) AS duration_s,
       s.start_lon, s.start_lat, e.end_lon, e.end_lat, s.driver_id
FROM r s JOIN r e ON s.ride_id = e.ride_id AND s.start_time = e.start_time
WHERE s.is_start AND NOT e.is_start
"""


def cell_hourly_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tips and ride counts per pick-up cell and hour, from in-area starts matched with fares."""
    from ..functions.geo import grid_cell
    starts = (rows.geofence_filter(_rides(spark, data_dir)).where(F.col("is_start"))
              .select("ride_id", "start_time", grid_cell("start_lon", "start_lat").alias("cell")))
    fares = _fares(spark, data_dir).select("ride_id", "start_time", "tip")
    pairs = starts.join(fares, ["ride_id", "start_time"])
    out = aggregates.tumbling_agg(pairs, "start_time", "1 hour", ["cell"],
                                  F.count(F.lit(1)).alias("rides"), F.sum("tip").alias("t"))
    return out.select("cell", "window_end", "rides",
                      F.coalesce(F.col("t"), F.lit(0)).cast("decimal(28,2)").alias("total_tips"))


CELL_HOURLY_TIPS_SQL = """
WITH s AS (SELECT DISTINCT * FROM ride_events WHERE is_start AND {area}),
f AS (SELECT DISTINCT * FROM fare_events)
SELECT CAST(least(floor((round(s.start_lat * 1e6) - 40500000) / 10000), 39) * 60
            + least(floor((round(s.start_lon * 1e6) + 74300000) / 10000), 59) AS INTEGER) AS cell,
       make_timestamp((epoch_us(s.start_time) // 3600000000 + 1) * 3600000000) AS window_end,
       count(*) AS rides, CAST(coalesce(sum(f.tip), 0) AS DECIMAL(28,2)) AS total_tips
FROM s JOIN f ON s.ride_id = f.ride_id AND s.start_time = f.start_time
GROUP BY 1, 2
""".format(area=IN_AREA_SQL)


def ride_fare_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each START paired with its fare, whichever arrives first; each row used at most once."""
    starts = _rides(spark, data_dir).where(F.col("is_start"))
    fares = _fares(spark, data_dir)
    pairs = joins.pair_once_join(
        starts, fares, "ride_id", ["ingest_time"],
        ["start_time", "taxi_id", "driver_id"], ["tip", "total_fare"])
    return pairs.select("ride_id", "l.start_time", "l.taxi_id", "l.driver_id", "r.tip",
                        "r.total_fare")


def ride_fare_expiry_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Starts and fares matched on ride and time, with unmatched rides and fares as their own statuses."""
    rides = (_rides(spark, data_dir).where(F.col("is_start") & (F.col("ride_id") % 1000 != 0))
             .select("ride_id", "start_time", "driver_id"))
    fares = _fares(spark, data_dir).select("ride_id", "start_time", "driver_id", "tip")
    j = joins.expiring_join(rides, fares, ["ride_id", "start_time"])
    return j.select("ride_id", F.col("start_time").alias("event_time"), "status",
                    F.coalesce(F.col("r.driver_id"), F.col("l.driver_id")).alias("driver_id"),
                    F.col("r.tip").alias("tip"))


RIDE_FARE_EXPIRY_MATCH_SQL = """
WITH r AS (SELECT DISTINCT ride_id, start_time, driver_id, taxi_id, is_start, end_time, start_lon,
                  start_lat, end_lon, end_lat, passenger_cnt, ingest_time
           FROM ride_events WHERE is_start AND ride_id % 1000 <> 0),
f AS (SELECT DISTINCT * FROM fare_events)
SELECT coalesce(r.ride_id, f.ride_id) AS ride_id, coalesce(r.start_time, f.start_time) AS event_time,
       CASE WHEN r.ride_id IS NOT NULL AND f.ride_id IS NOT NULL THEN 'matched'
            WHEN r.ride_id IS NOT NULL THEN 'left_only' ELSE 'right_only' END AS status,
       coalesce(f.driver_id, r.driver_id) AS driver_id, f.tip
FROM r FULL OUTER JOIN f ON r.ride_id = f.ride_id AND r.start_time = f.start_time
"""


def ride_reject_reason():
    return (F.when(F.col("ride_id").isNull(), "ride_id is null")
            .when(F.col("is_start").isNull(), "is_start is null")
            .when(F.col("start_time").isNull(), "start_time is null")
            .when(F.col("taxi_id").isNull(), "taxi_id is null")
            .when(F.col("driver_id").isNull(), "driver_id is null")
            .when(F.col("is_start") & F.col("end_time").isNotNull(), "START with end_time")
            .when(~F.col("is_start") & F.col("end_time").isNull(), "END without end_time")
            .when(~F.col("is_start") & (F.col("end_time") < F.col("start_time")),
                  "END before its start"))


def ingest_rides(spark: SparkSession, data_dir: str, out_path: str) -> tuple[str, str]:
    """Load raw ride events with the declared schema, drop resent copies, add event time,
    and write valid and quarantined rows partitioned by event date, in one pass."""
    rides = distinct_rows(read_table(spark, data_dir, "ride_events"))
    staged = (rides.withColumn("event_time", rows.ride_event_time())
              .withColumn("event_date", F.to_date(F.coalesce("event_time", "start_time"))))
    return write_with_quarantine(staged, ride_reject_reason(), out_path, ["event_date"])


def ride_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``ingest_rides`` into the shared work folder and read the valid rows back."""
    path = work_dir(spark, "ride_ingest")
    ingest_rides(spark, data_dir, path)
    return read_valid(spark, path, T.StructType([*RIDE_EVENTS.fields, T.StructField("event_time", T.TimestampType())]))


RIDE_INGEST_SQL = """
SELECT *, CASE WHEN is_start THEN start_time ELSE end_time END AS event_time
FROM (SELECT DISTINCT * FROM ride_events)
WHERE ride_id IS NOT NULL AND is_start IS NOT NULL AND start_time IS NOT NULL
  AND taxi_id IS NOT NULL AND driver_id IS NOT NULL
  AND ((is_start AND end_time IS NULL) OR (NOT is_start AND end_time IS NOT NULL AND end_time >= start_time))
"""


def ride_event_lateness(spark: SparkSession, data_dir: str, delay_s: int = 60,
                        bucket_us: int | None = None) -> DataFrame:
    """Ride events behind a ``delay_s`` event-time watermark at their arrival (``ingest_time``)."""
    rides = _rides(spark, data_dir).withColumn("event_time", rows.ride_event_time())
    bucket_us = bucket_us or slice_width(read_table(spark, data_dir, "ride_events"), "ingest_time")
    late = lateness.late_rows(rides, F.col("event_time"), "ingest_time", delay_s, bucket_us)
    return late.select("ride_id", "is_start", "event_time", "ingest_time", "watermark")


RIDE_EVENT_LATENESS_SQL = """
WITH r AS (SELECT DISTINCT * FROM ride_events),
e AS (SELECT ride_id, is_start, CASE WHEN is_start THEN start_time ELSE end_time END AS event_time,
             ingest_time FROM r),
w AS (SELECT *, max(event_time) OVER (ORDER BY epoch_us(ingest_time)
                 RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 60 SECOND AS watermark
      FROM e)
SELECT ride_id, is_start, event_time, ingest_time, watermark FROM w WHERE event_time < watermark
"""
