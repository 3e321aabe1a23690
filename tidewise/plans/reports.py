"""Reports over several tables: trips between places, drivers' shifts, taxis in use, faulty sensors,
guessed passwords and trending words. Each has the same result stated in DuckDB SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.geo import grid_cell, in_area_filter
from ..functions.time import time_bucket
from ..operators.running import running_sum
from ..session import work_dir
from ..sources.tables import distinct_rows, read_table
from ..sources.topic import topic_words
from . import logins

_MEDIAN = "percentile_disc(0.5) WITHIN GROUP (ORDER BY {})"


def _ended_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ride_events").where(~F.col("is_start") & F.col("end_time").isNotNull())


def trip_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips from each pick-up cell to each drop-off cell, their median duration and their earnings."""
    trips = distinct_rows(_ended_rides(spark, data_dir).where(
        in_area_filter("start_lon", "start_lat") & in_area_filter("end_lon", "end_lat"))).select(
        "ride_id", "start_time", grid_cell("start_lon", "start_lat").alias("from_cell"),
        grid_cell("end_lon", "end_lat").alias("to_cell"),
        F.floor((F.unix_micros("end_time") - F.unix_micros("start_time")) / 1_000_000).alias("seconds"))
    fares = (distinct_rows(read_table(spark, data_dir, "fare_events")).groupBy("ride_id", "start_time")
             .agg(F.sum("total_fare").alias("earned")))
    return trips.join(fares, ["ride_id", "start_time"], "left").groupBy("from_cell", "to_cell").agg(
        F.count("*").alias("trips"), F.expr(_MEDIAN.format("seconds")).cast("long").alias("median_s"),
        F.coalesce(F.sum("earned"), F.lit(0)).cast("decimal(28,2)").alias("earnings"))


TRIP_FLOWS_SQL = """
WITH t AS (SELECT DISTINCT * FROM ride_events WHERE NOT is_start AND end_time IS NOT NULL
  AND start_lon BETWEEN -74.30 AND -73.70 AND start_lat BETWEEN 40.50 AND 40.90
  AND end_lon BETWEEN -74.30 AND -73.70 AND end_lat BETWEEN 40.50 AND 40.90),
f AS (SELECT ride_id, start_time, sum(total_fare) AS earned FROM (SELECT DISTINCT * FROM fare_events) GROUP BY 1, 2),
c AS (SELECT
    least(39, (CAST(round(start_lat * 1e6) AS BIGINT) - 40500000) // 10000) * 60
      + least(59, (CAST(round(start_lon * 1e6) AS BIGINT) + 74300000) // 10000) AS from_cell,
    least(39, (CAST(round(end_lat * 1e6) AS BIGINT) - 40500000) // 10000) * 60
      + least(59, (CAST(round(end_lon * 1e6) AS BIGINT) + 74300000) // 10000) AS to_cell,
    CAST(floor((epoch_us(end_time) - epoch_us(start_time)) / 1e6) AS BIGINT) AS s, earned
  FROM t LEFT JOIN f USING (ride_id, start_time))
SELECT from_cell, to_cell, count(*) AS trips, quantile_disc(s, 0.5) AS median_s,
       CAST(coalesce(sum(earned), 0) AS DECIMAL(28,2)) AS earnings
FROM c GROUP BY 1, 2
"""


def driver_shifts(spark: SparkSession, data_dir: str, pause: str = "8 hours") -> DataFrame:
    """Each driver's shifts: rides without a pause of 8 hours or more between them.

    Rides that overlap are merged first, so that time with a passenger counts once, and then the
    merged stretches into shifts. Both are session windows, which Spark merges per task before it
    shuffles them. They also merge if one begins just where another ends, so a shift's is a microsecond shorter.
    """
    rides = _ended_rides(spark, data_dir).where("end_time >= start_time").select(
        "driver_id", "ride_id", "start_time", "end_time").distinct()
    length = F.unix_micros("end_time") - F.unix_micros("start_time")
    busy = rides.groupBy("driver_id", F.session_window(
        "start_time", F.concat(F.greatest(length, F.lit(1)).cast("string"), F.lit(" microseconds")))).agg(
        F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"), F.count("*").alias("rides"))
    shifts = busy.groupBy("driver_id", F.session_window(
        "start_time", F.concat((length - 1).cast("string"), F.lit(f" microseconds {pause}")))).agg(
        F.min("start_time").alias("shift_start"), F.max("end_time").alias("shift_end"), F.sum("rides").alias("rides"),
        F.floor(F.sum(length) / 1_000_000).alias("occupied_s")).drop("session_window")
    fares = distinct_rows(read_table(spark, data_dir, "fare_events")).select("driver_id", "start_time", "total_fare")
    return shifts.join(fares, (shifts["driver_id"] == fares["driver_id"])
                       & fares["start_time"].between(shifts["shift_start"], shifts["shift_end"]), "left").groupBy(
        shifts["driver_id"], "shift_start", "shift_end", "rides", "occupied_s").agg(
        F.coalesce(F.sum("total_fare"), F.lit(0)).cast("decimal(28,2)").alias("earnings"))


DRIVER_SHIFTS_SQL = """
WITH r AS (SELECT DISTINCT driver_id, ride_id, start_time AS a, end_time AS b FROM ride_events
           WHERE NOT is_start AND end_time >= start_time),
p AS (SELECT *, max(b) OVER (PARTITION BY driver_id ORDER BY a, b, ride_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM r),
s AS (SELECT *, sum(CASE WHEN before IS NULL OR a >= before + INTERVAL 8 HOUR THEN 1 ELSE 0 END)
                  OVER (PARTITION BY driver_id ORDER BY a, b, ride_id) AS shift FROM p),
g AS (SELECT driver_id, min(a) AS shift_start, max(b) AS shift_end, count(*) AS rides,
             CAST(floor(sum(greatest(0, epoch_us(b) - greatest(epoch_us(a), coalesce(epoch_us(before), 0)))) / 1e6)
                  AS BIGINT) AS occupied_s
      FROM s GROUP BY driver_id, shift)
SELECT g.*, CAST(coalesce((SELECT sum(total_fare) FROM (SELECT DISTINCT * FROM fare_events) f
  WHERE f.driver_id = g.driver_id AND f.start_time BETWEEN shift_start AND shift_end), 0) AS DECIMAL(28,2)) AS earnings
FROM g
"""


def occupied_taxis(spark: SparkSession, data_dir: str, step_s: int = 300) -> DataFrame:
    """Taxis with a passenger at every fifth minute, zeros included."""
    rides = _ended_rides(spark, data_dir).where("end_time > start_time").select(
        "taxi_id", F.ceil(F.unix_micros("start_time") / (step_s * 1_000_000)).alias("first"),
        (F.ceil(F.unix_micros("end_time") / (step_s * 1_000_000)) - 1).alias("last"))
    marks = rides.groupBy().agg(F.min("first").alias("first"), F.max("last").alias("last")).where("first <= last").select(
        F.explode(F.sequence("first", "last")).alias("mark"))
    taken = rides.where("first <= last").select("taxi_id", F.explode(F.sequence("first", "last")).alias("mark")).distinct()
    counts = taken.groupBy("mark").agg(F.count("*").alias("taxis"))
    return marks.join(counts, "mark", "left").select(
        F.timestamp_seconds(F.col("mark") * step_s).alias("ts"), F.coalesce("taxis", F.lit(0)).alias("taxis"))


OCCUPIED_TAXIS_SQL = """
WITH r AS (SELECT DISTINCT taxi_id, epoch_us(start_time) AS a, epoch_us(end_time) AS b FROM ride_events
           WHERE NOT is_start AND end_time > start_time),
m AS (SELECT unnest(generate_series((SELECT (min(a) + 299999999) // 300000000 FROM r),
                                    (SELECT (max(b) - 1) // 300000000 FROM r))) * 300000000 AS t)
SELECT make_timestamp(t) AS ts, count(DISTINCT taxi_id) AS taxis FROM m LEFT JOIN r ON a <= t AND t < b GROUP BY t
"""


def faulty_sensor_readings(spark: SparkSession, data_dir: str, most_degrees: float = 10) -> DataFrame:
    """Readings over 10 degrees off their room's median of the hour; the others are written to ``good``."""
    path = work_dir(spark, "faulty_sensor_readings")
    readings = distinct_rows(read_table(spark, data_dir, "sensor_readings").where("temperature is not null")).withColumn(
        "room", F.lower(F.regexp_replace("room", r"^\s+|\s+$", ""))).withColumn(
        "hour", F.floor(F.unix_seconds("event_time") / 3600))
    medians = readings.groupBy("room", "hour").agg(F.expr(_MEDIAN.format("temperature")).alias("room_median"))
    faulty = F.abs(F.col("temperature") - F.col("room_median")) > most_degrees
    columns = ["reading_id", "sensor_id", "room", "event_time", "temperature", "room_median"]
    readings.join(medians, ["room", "hour"]).select(*columns, F.when(faulty, "faulty").otherwise("good").alias(
        "kind")).write.partitionBy("kind").parquet(path)
    schema = "reading_id long, sensor_id long, room string, event_time timestamp, temperature double, room_median double, kind string"
    return spark.read.schema(schema).parquet(path).where("kind = 'faulty'").select(*columns)


FAULTY_SENSOR_READINGS_SQL = r"""
WITH r AS (SELECT reading_id, sensor_id, lower(regexp_replace(room, '^\s+|\s+$', '', 'g')) AS room, event_time, temperature,
                  epoch_us(event_time) // 3600000000 AS h
           FROM (SELECT DISTINCT * FROM sensor_readings) WHERE temperature IS NOT NULL),
m AS (SELECT room, h, quantile_disc(temperature, 0.5) AS room_median FROM r GROUP BY 1, 2)
SELECT reading_id, sensor_id, room, event_time, temperature, room_median FROM r JOIN m USING (room, h)
WHERE abs(temperature - room_median) > 10
"""


def guessed_password_logins(spark: SparkSession, data_dir: str, denials: int = 5) -> DataFrame:
    """Granted logins after more than five denials of the same user since the last granted one.

    The denials of a user so far are a running sum over slices of time, so a user with very many
    requests is spread over tasks; a login's own count is what its sum has grown since the last login.
    """
    audit = logins.known(logins.with_version(
        read_table(spark, data_dir, "login_requests"), read_table(spark, data_dir, "credential_changes")))
    order = ["request_time", "partition", "offset"]
    counted = running_sum(audit.select("username", *order, "granted", (~F.col("granted")).cast("long").alias("denied")),
                          "denied", keys=["username"], order=order, bucket=time_bucket("request_time", 3_600_000_000),
                          out="so_far")
    before = F.lag("so_far", 1, 0).over(Window.partitionBy("username").orderBy(*order))
    return counted.where("granted").withColumn("denials", F.col("so_far") - before).where(
        F.col("denials") > denials).select("partition", "offset", "username", "request_time", "denials")


GUESSED_PASSWORD_LOGINS_SQL = logins._VERSION_SQL + """
, o AS (SELECT *, password = secret AS granted FROM k),
c AS (SELECT *, sum(CASE WHEN granted THEN 0 ELSE 1 END) OVER (PARTITION BY username
        ORDER BY request_time, partition, "offset") AS so_far FROM o),
d AS (SELECT *, so_far - lag(so_far, 1, 0) OVER (PARTITION BY username
        ORDER BY request_time, partition, "offset") AS denials FROM c WHERE granted)
SELECT partition, "offset", username, request_time, CAST(denials AS BIGINT) AS denials FROM d WHERE denials > 5
"""


def trending_words(spark: SparkSession, data_dir: str, most: int = 10) -> DataFrame:
    """Per hour, the ten words of the topic whose message count rose most over the hour before."""
    counts = (topic_words(read_table(spark, data_dir, "word_log"))
              .groupBy(F.floor(F.unix_seconds("timestamp") / 3600).alias("hour"), "word")
              .agg(F.count("*").alias("messages")))
    # each count adds to its own hour and is taken off the next one
    later = counts.select((F.col("hour") + 1).alias("hour"), "word", F.lit(0).alias("messages"), (-F.col("messages")).alias("rise"))
    rises = counts.withColumn("rise", F.col("messages")).unionByName(later).groupBy("hour", "word").agg(
        F.sum("messages").alias("messages"), F.sum("rise").alias("rise")).where("rise > 0")
    rank = F.row_number().over(Window.partitionBy("hour").orderBy(F.desc("rise"), "word"))
    return rises.withColumn("rank", rank).where(F.col("rank") <= most).select(
        F.timestamp_seconds((F.col("hour") + 1) * 3600).alias("window_end"), "rank", "word", "messages", "rise")
