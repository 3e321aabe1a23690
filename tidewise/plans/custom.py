"""Caller-logic jobs: user functions, accumulators and window functions over the
ride, fare, sensor and text tables.

Two more jobs follow rules that depend on arrival order: a long-ride alert cancelled by any
END that arrives in time, and ride-fare matching that waits for the watermark
rather than for equal times.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import custom, lateness, rows
from ..sources import distinct_rows, read_table
from .sensors import readings_with_temperature

DELAY_S = 60


# ------------------------------------------------------------ scalar functions

def haversine_km(lon1: pd.Series, lat1: pd.Series, lon2: pd.Series, lat2: pd.Series) -> pd.Series:
    """Great-circle distance in kilometres between two points (a caller's map function)."""
    p1, p2 = np.radians(lat1), np.radians(lat2)
    dp, dl = p2 - p1, np.radians(lon2 - lon1)
    a = np.sin(dp / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(dl / 2) ** 2
    return pd.Series(2 * 6371.0088 * np.arcsin(np.sqrt(a)))


def is_long_trip(km: pd.Series) -> pd.Series:
    """A caller's predicate: trips over 5 km."""
    return km > 5.0


def borough_key(lon: pd.Series, lat: pd.Series) -> pd.Series:
    """A caller's key selector: the quadrant of the pick-up around the area's centre."""
    ns = np.where(lat >= 40.70, "north", "south")
    ew = np.where(lon >= -74.00, "east", "west")
    return pd.Series(np.char.add(np.char.add(ns.astype(str), "-"), ew.astype(str)))


def user_scalar_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Caller functions (map, predicate, key selector) applied to the cleansed rides."""
    rides = rows.geofence_filter(distinct_rows(read_table(spark, data_dir, "ride_events")))
    rides = rides.withColumn("event_time", rows.ride_event_time())
    out = custom.apply_scalar(rides, haversine_km, ["start_lon", "start_lat", "end_lon", "end_lat"],
                              "double", "distance_km")
    out = custom.apply_scalar(out, is_long_trip, ["distance_km"], "boolean", "long_trip")
    out = custom.apply_scalar(out, borough_key, ["start_lon", "start_lat"], "string", "zone")
    return out.select("ride_id", "is_start", "event_time", "distance_km", "long_trip", "zone")


# ------------------------------------------------------------ flat map

def split_chunks(pdf: pd.DataFrame) -> pd.DataFrame:
    """A caller's flat map: one row per whitespace-separated chunk of each line."""
    parts = pdf[["line_id", "line"]].assign(chunk=pdf["line"].str.split())
    parts = parts.explode("chunk").dropna(subset=["chunk"])
    parts["idx"] = parts.groupby(level=0).cumcount().astype("int32")
    parts["n_chars"] = parts["chunk"].str.len().astype("int32")
    return parts[["line_id", "idx", "chunk", "n_chars"]]


CHUNK_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("idx", T.IntegerType()),
    T.StructField("chunk", T.StringType()), T.StructField("n_chars", T.IntegerType())])


def user_flat_map_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """A caller function turning each text line into any number of rows."""
    lines = distinct_rows(read_table(spark, data_dir, "text_lines")).where(F.col("line").isNotNull())
    return custom.apply_flat_map(lines.select("line_id", "line"), split_chunks, CHUNK_SCHEMA)


# ------------------------------------------------------------ accumulator

def _add(groups) -> pd.DataFrame:
    t = groups["temperature"]
    return pd.DataFrame({"n": t.count(), "s": t.sum(), "lo": t.min(), "hi": t.max()})


def _merge(groups) -> pd.DataFrame:
    return pd.DataFrame({"n": groups["n"].sum(), "s": groups["s"].sum(),
                         "lo": groups["lo"].min(), "hi": groups["hi"].max()})


def _finish(states: pd.DataFrame) -> pd.DataFrame:
    n = states["n"].astype("int64")
    return pd.DataFrame({"readings": n, "avg_temperature": states["s"] / n.where(n > 0),
                         "min_temperature": states["lo"], "max_temperature": states["hi"]})


# Count, sum, minimum and maximum of temperatures: a mergeable accumulator.
TEMPERATURE_STATS = custom.Accumulator(
    state=T.StructType([T.StructField("n", T.LongType()), T.StructField("s", T.DoubleType()),
                        T.StructField("lo", T.DoubleType()), T.StructField("hi", T.DoubleType())]),
    create={"n": 0, "s": 0.0, "lo": None, "hi": None},
    add=_add, merge=_merge, finish=_finish)

ROOM_STATS_SCHEMA = T.StructType([
    T.StructField("room", T.StringType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("readings", T.LongType()), T.StructField("avg_temperature", T.DoubleType()),
    T.StructField("min_temperature", T.DoubleType()),
    T.StructField("max_temperature", T.DoubleType())])


def user_window_accumulator(spark: SparkSession, data_dir: str, size: str = "15 minutes",
                            slide: str = "5 minutes") -> DataFrame:
    """Per room and sliding window, count, mean, min and max temperature from a
    caller-supplied mergeable accumulator."""
    readings = readings_with_temperature(spark, data_dir).select("room", "event_time", "temperature")
    return custom.apply_aggregate(readings, ["room"], F.window("event_time", size, slide),
                                  TEMPERATURE_STATS, ROOM_STATS_SCHEMA)


# ------------------------------------------------------------ window function

DRIVER_HOUR_SCHEMA = T.StructType([
    T.StructField("driver_id", T.LongType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()), T.StructField("fares", T.LongType()),
    T.StructField("median_tip", T.DoubleType()), T.StructField("tip_range", T.DoubleType())])


def driver_hour_profile(key: tuple, bounds: tuple, pdf: pd.DataFrame) -> dict:
    """A caller's window function: fare count, median tip and tip range of one driver-hour."""
    tips = pdf["tip"].to_numpy(dtype="float64")
    tips = np.sort(tips[~np.isnan(tips)])
    n = len(tips)
    median = None if n == 0 else float((tips[(n - 1) // 2] + tips[n // 2]) / 2)
    return {"driver_id": key[0], "window_start": bounds[0], "window_end": bounds[1],
            "fares": len(pdf), "median_tip": median,
            "tip_range": float(tips[-1] - tips[0]) if n else None}


def user_window_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """A caller function over the key, bounds and all fares of each driver-hour."""
    fares = distinct_rows(read_table(spark, data_dir, "fare_events")).select(
        "driver_id", "start_time", F.col("tip").cast("double").alias("tip"))
    return custom.apply_window(fares, ["driver_id"], F.window("start_time", "1 hour"),
                               driver_hour_profile, DRIVER_HOUR_SCHEMA)


# ------------------------------------------------------------ rules that depend on arrival order

def alerts_unless_ended(rides: DataFrame, hours: int = 2) -> DataFrame:
    """Starts without an END that arrives before the watermark has reached their time plus ``hours``.

    ``rides`` have the column ``watermark``: how far event time was when the row arrived.
    """
    due = F.col("start_time") + F.expr(f"interval {hours} hours")
    ended = rides.where("not is_start and end_time is not null").groupBy("ride_id").agg(
        F.min(F.coalesce("watermark", F.lit(0).cast("timestamp"))).alias("ended_at"))
    starts = rides.where("is_start").select("ride_id", "start_time", due.alias("alert_time")).distinct()
    return (starts.join(ended, "ride_id", "left").where(F.col("ended_at").isNull() | (F.col("ended_at") >= F.col("alert_time")))
            .select("ride_id", "start_time", "alert_time"))


def long_ride_alerts_arrival_order(spark: SparkSession, data_dir: str, delay_s: int = DELAY_S) -> DataFrame:
    """Long-ride alerts in which an END of any time counts, if it arrives before the alert is due."""
    rides = read_table(spark, data_dir, "ride_events").withColumn("event_time", rows.ride_event_time())
    return alerts_unless_ended(lateness.arrival_watermark(rides, F.col("event_time"), "ingest_time", delay_s))


def _two_feed_watermark(left: DataFrame, right: DataFrame, delay_s: int) -> DataFrame:
    """Tag sides and attach min(left progress, right progress) - delay at each arrival."""
    both = (left.withColumn("side", F.lit(0))
            .unionByName(right.withColumn("side", F.lit(1)), allowMissingColumns=True))
    m = lateness.prior_maxima(both, {
        "_m0": F.when(F.col("side") == 0, F.col("start_time")),
        "_m1": F.when(F.col("side") == 1, F.col("start_time"))},
        arrival=F.unix_micros("ingest_time"), bucket_width=60_000_000)
    wm = lateness.minus_seconds(F.least(F.col("_m0"), F.col("_m1")), delay_s)
    return m.withColumn("watermark", F.when(F.col("_m0").isNotNull() & F.col("_m1").isNotNull(),
                                            wm)).drop("_m0", "_m1")


def ride_fare_expiry_arrival_order(spark: SparkSession, data_dir: str, delay_s: int = DELAY_S) -> DataFrame:
    """Rides and fares of one ride, whatever their times, if the second arrives while the first still waits.

    A row waits until the watermark has passed its time. Rows without a partner are ``left_only`` (rides) or ``right_only``.
    """
    rides = (distinct_rows(read_table(spark, data_dir, "ride_events"))
             .where(F.col("is_start") & (F.col("ride_id") % 1000 != 0))
             .select("ride_id", "start_time", "driver_id", "ingest_time"))
    fares = distinct_rows(read_table(spark, data_dir, "fare_events")).select(
        "ride_id", "start_time", "driver_id", "tip", "ingest_time")
    tagged = _two_feed_watermark(rides, fares, delay_s)
    r, f = tagged.where("side = 0").alias("r"), tagged.where("side = 1").alias("f")
    waits = F.expr("if(r.ingest_time <= f.ingest_time, coalesce(f.watermark < r.start_time, true), "
                   "coalesce(r.watermark < f.start_time, true))")
    status = F.when(F.col("r.side").isNull(), "right_only").when(F.col("f.side").isNull(), "left_only").otherwise("matched")
    return r.join(f, (F.col("r.ride_id") == F.col("f.ride_id")) & waits, "full_outer").select(
        F.coalesce("r.ride_id", "f.ride_id").alias("ride_id"), F.coalesce("r.start_time", "f.start_time").alias("event_time"),
        status.alias("status"), F.coalesce("f.driver_id", "r.driver_id").alias("driver_id"), F.col("f.tip").alias("tip"))
