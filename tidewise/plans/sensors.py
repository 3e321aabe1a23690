"""Jobs over room temperature readings (``sensor_readings``).

Readings come through two gateways (``feed`` 1 and 2, the second lagging);
resent readings repeat the whole row and count once. Rooms are compared as
stored. One sensor sends a large share of all rows, so per-room work either
aggregates partially before the shuffle or is split by time slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import MINUTE_US
from ..operators import aggregates, alerts, lateness
from ..session import work_dir
from ..sources import distinct_rows, read_table
from ..sources.schemas import SENSOR_READINGS
from ..sources.sinks import read_valid, write_with_quarantine
from ..sources.tables import spread_by_hour, tasks_for

THIRTY_MIN_US = 30 * 60 * 1_000_000


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_rows(read_table(spark, data_dir, "sensor_readings"))


def readings_with_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measured temperatures without copies, each room's hour (``_hour``) in one task; only the columns that means need are read."""
    readings = read_table(spark, data_dir, "sensor_readings").where(F.col("temperature").isNotNull())
    spread = spread_by_hour(readings.select("reading_id", "room", "event_time", "temperature"), "room", "event_time",
                            tasks_for(spark, data_dir, "sensor_readings"))
    return distinct_rows(spread)


def exact_mean_aggs(col: str = "temperature"):
    """Sum in decimal (exact for readings given to a few decimals) and count.

    ``mean_of`` turns them into the mean; equal means then compare equal,
    whatever order the readings were added in, so ties are real ties.
    """
    return (F.sum(F.col(col).cast("decimal(38,10)")).alias("_sum"),
            F.count(F.lit(1)).alias("readings"))


def mean_of():
    return (F.col("_sum") / F.col("readings")).alias("_mean")


def room_window_means(spark: SparkSession, data_dir: str, slide_us: int = 5 * MINUTE_US, slides: int = 3) -> DataFrame:
    """Mean temperature and reading count per room and sliding window of ``slides`` slides, which divide an hour.

    Readings are added up by slide and then by window in the task that has their room's hour. Only windows over two hours
    have a second part; the parts are spread over as many tasks as the readings.
    Adds ``avg_temperature`` (double) and the exact decimal ``_mean`` used to rank rooms.
    """
    start = F.unix_micros("event_time") - F.pmod(F.unix_micros("event_time"), F.lit(slide_us))
    totals = F.sum("_sum").alias("_sum"), F.sum("readings").alias("readings")
    by_slide = readings_with_temperature(spark, data_dir).groupBy("room", "_hour", start.alias("_start")).agg(*exact_mean_aggs())
    ends = F.explode(F.array(*(F.col("_start") + slide_us * (i + 1) for i in range(slides))))
    parts = by_slide.withColumn("_end", ends).groupBy("room", "_hour", "_end").agg(*totals)
    whole = parts.repartition(tasks_for(spark, data_dir, "sensor_readings"), "room", "_end").groupBy("room", "_end").agg(*totals)
    return (whole.select("room", F.timestamp_micros("_end").alias("window_end"), "readings", mean_of())
            .withColumn("avg_temperature", F.col("_mean").cast("double")))


def sliding_room_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature and count per room over 15-minute windows sliding every 5 minutes."""
    return room_window_means(spark, data_dir).select("room", "window_end", "avg_temperature", "readings")


_SLIDING_SQL = """
WITH r AS (SELECT DISTINCT * FROM sensor_readings),
w AS (SELECT room, temperature, epoch_us(event_time) // 300000000 + 1 + k AS we
      FROM r, range(3) t(k) WHERE temperature IS NOT NULL),
m AS (SELECT room, we, avg(temperature) AS avg_temperature, count(*) AS readings,
             sum(CAST(temperature AS DECIMAL(38,10))) AS s
      FROM w GROUP BY 1, 2)
"""

SLIDING_ROOM_TEMPERATURE_SQL = _SLIDING_SQL + """
SELECT room, make_timestamp(we * 300000000) AS window_end, avg_temperature, readings FROM m
"""


def warmest_room_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sliding window, the room with the highest mean (ties to the smallest room)."""
    means = room_window_means(spark, data_dir)
    best = aggregates.window_argmax(means, ["window_end"], "_mean", "room")
    return best.select("window_end", "room", F.col("_mean").cast("double").alias("avg_temperature"))


WARMEST_ROOM_PER_WINDOW_SQL = _SLIDING_SQL + """,
b AS (SELECT *, row_number() OVER (PARTITION BY we ORDER BY round(s / readings, 9) DESC, room) AS rn
      FROM m)
SELECT make_timestamp(we * 300000000) AS window_end, room, avg_temperature FROM b WHERE rn = 1
"""


def hourly_room_means(readings: DataFrame) -> DataFrame:
    agg = aggregates.tumbling_agg(readings, "event_time", "1 hour", ["room"], *exact_mean_aggs())
    return agg.withColumn("avg_temperature", mean_of().cast("double"))


def multi_feed_room_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly mean per room over both feeds, as the final result of the two-feed stream.

    When every reading arrives before the slower feed's watermark passes its
    hour, the stream's final result equals this table; ``sensor_late_readings``
    lists the readings for which that does not hold, and
    ``streaming.jobs.multi_feed_room_temperature_stream`` runs the stream itself.
    """
    return hourly_room_means(readings_with_temperature(spark, data_dir)).select(
        "room", "window_end", "avg_temperature", "readings")


MULTI_FEED_ROOM_TEMPERATURE_SQL = """
SELECT room, make_timestamp((epoch_us(event_time) // 3600000000 + 1) * 3600000000) AS window_end,
       avg(temperature) AS avg_temperature, count(*) AS readings
FROM (SELECT DISTINCT * FROM sensor_readings) WHERE temperature IS NOT NULL GROUP BY 1, 2
"""


def sensor_inactivity_alerts(spark: SparkSession, data_dir: str,
                             gap_us: int = THIRTY_MIN_US) -> DataFrame:
    """Alert at t + 30 min after each reading time of a room not followed within 30 min."""
    readings = read_table(spark, data_dir, "sensor_readings")
    return alerts.inactivity_alerts(readings, ["room"], "event_time", gap_us).select(
        "room", "alert_time")


SENSOR_INACTIVITY_ALERTS_SQL = """
WITH t AS (SELECT DISTINCT room, event_time FROM sensor_readings),
n AS (SELECT room, event_time, lead(event_time) OVER (PARTITION BY room ORDER BY event_time) AS nxt
      FROM t)
SELECT room, event_time + INTERVAL 30 MINUTE AS alert_time FROM n
WHERE nxt IS NULL OR nxt > event_time + INTERVAL 30 MINUTE
"""


def ingest_readings(spark: SparkSession, data_dir: str, out_path: str) -> tuple[str, str]:
    """Load raw readings with the declared schema, drop resent copies, and write readings
    and quarantined ones (null temperature) partitioned by event date, in one pass."""
    readings = _readings(spark, data_dir).withColumn("event_date", F.to_date("event_time"))
    reason = F.when(F.col("temperature").isNull(), F.lit("temperature is null"))
    return write_with_quarantine(readings, reason, out_path, ["event_date"])


def sensor_reading_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``ingest_readings`` into the shared work folder and read the kept rows back."""
    path = work_dir(spark, "sensor_reading_ingest")
    ingest_readings(spark, data_dir, path)
    return read_valid(spark, path, SENSOR_READINGS)


SENSOR_READING_INGEST_SQL = """
SELECT DISTINCT * FROM sensor_readings WHERE temperature IS NOT NULL
"""


def sensor_late_readings(spark: SparkSession, data_dir: str, delay_s: int = 60,
                         bucket_width: int = 1 << 16) -> DataFrame:
    """Readings whose hour has closed under the slower feed's watermark when they arrive.

    Each feed's progress is the largest event time it delivered before the
    reading (by ``arrival_seq``); the watermark is the smaller of the two
    minus ``delay_s``, once both feeds have delivered something.
    """
    readings = distinct_rows(read_table(spark, data_dir, "sensor_readings").select(
        "reading_id", "room", "feed", "event_time", "arrival_seq"))
    maxima = lateness.prior_maxima(
        readings,
        {"m1": F.when(F.col("feed") == 1, F.col("event_time")),
         "m2": F.when(F.col("feed") == 2, F.col("event_time"))},
        arrival=F.col("arrival_seq"), bucket_width=bucket_width)
    wm = lateness.minus_seconds(F.least(F.col("m1"), F.col("m2")), delay_s)
    marked = maxima.withColumn(
        "watermark", F.when(F.col("m1").isNotNull() & F.col("m2").isNotNull(), wm))
    hour_end = F.window("event_time", "1 hour").end
    return (marked.where(hour_end <= F.col("watermark"))
            .select("reading_id", "room", "feed", "event_time", "arrival_seq", "watermark"))


SENSOR_LATE_READINGS_SQL = """
WITH r AS (SELECT DISTINCT * FROM sensor_readings),
m AS (SELECT *,
        max(CASE WHEN feed = 1 THEN event_time END) OVER (ORDER BY arrival_seq
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m1,
        max(CASE WHEN feed = 2 THEN event_time END) OVER (ORDER BY arrival_seq
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m2
      FROM r),
w AS (SELECT *, CASE WHEN m1 IS NOT NULL AND m2 IS NOT NULL
                     THEN least(m1, m2) - INTERVAL 60 SECOND END AS watermark FROM m)
SELECT reading_id, room, feed, event_time, arrival_seq, watermark FROM w
WHERE make_timestamp((epoch_us(event_time) // 3600000000 + 1) * 3600000000) <= watermark
"""
