"""Jobs that write what they find: tables of alerts and reports, topics, text files and rejects.

Each writes into a fresh folder under the shared work folder and returns the written rows as read
back from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir
from ..sources.sinks import sink_text, sink_topic, stored, write_table
from . import logins, numbers, sensors, taxi, text, words


def hourly_top_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table of the driver with the largest tip total of each hour."""
    return stored(taxi.hourly_top_tips(spark, data_dir), work_dir(spark, "hourly_top_tips"))


def ride_cleansing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table of the ride events that start and end in the city area."""
    return stored(taxi.ride_cleansing(spark, data_dir), work_dir(spark, "ride_cleansing"))


def popular_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table of the grid cells with many pick-ups or drop-offs per window."""
    return stored(taxi.popular_places(spark, data_dir), work_dir(spark, "popular_places"))


def ride_fare_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table of rides enriched with their fare."""
    return stored(taxi.ride_fare_pairing(spark, data_dir), work_dir(spark, "ride_fare_pairing"))


def long_ride_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table of alerts for rides without an end in time."""
    return stored(taxi.long_ride_alerts(spark, data_dir), work_dir(spark, "long_ride_alerts"))


def sensor_inactivity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table of alerts for rooms whose sensors went quiet."""
    return stored(sensors.sensor_inactivity_alerts(spark, data_dir), work_dir(spark, "sensor_inactivity_alerts"))


def login_denial_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table of alerts for users with many denied logins in a short time, also published in ``topic`` by user."""
    path = work_dir(spark, "login_denial_bursts")
    alerts = stored(logins.login_denial_bursts(spark, data_dir), f"{path}/alerts")
    sink_topic(alerts, "username", F.to_json(F.struct("window_end", "denials")), f"{path}/topic", "login-alerts")
    return alerts


def login_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """All login requests with whether they are well formed; the others also go to ``rejects``."""
    path = work_dir(spark, "login_request_validation")
    checked = stored(logins.login_request_validation(spark, data_dir), f"{path}/checked")
    checked.where(~F.col("valid")).write.parquet(f"{path}/rejects")
    return checked


def login_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The login audit as a table; its messages as topic records without a key in ``topic``, and
    malformed requests in ``rejects``."""
    path = work_dir(spark, "login_audit")
    audit = stored(logins.login_audit(spark, data_dir), f"{path}/audit")
    sink_topic(audit, None, "message", f"{path}/topic", "login-audit")
    logins.rejected_requests(spark, data_dir).write.parquet(f"{path}/rejects")
    return audit


def line_topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text lines published as topic records in ``topic``, keyed by their first character."""
    path = work_dir(spark, "line_topic_publish")
    lines = stored(text.line_topic_publish(spark, data_dir), f"{path}/lines")
    sink_topic(lines, "key", "value", f"{path}/topic", "lines")
    return lines


def labelled_text_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each number as one line of text, also written to text files in ``text``."""
    path = work_dir(spark, "labelled_text_output")
    lines = stored(numbers.labelled_text_output(spark, data_dir), f"{path}/lines")
    sink_text(lines, "line", f"{path}/text")
    return lines


def metric_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-series points of the word topic, written to one folder for each series."""
    path = work_dir(spark, "metric_points")
    points = words.metric_points(spark, data_dir)
    write_table(points, path, ["series"])
    return spark.read.schema(points.schema).parquet(path).select(points.columns)
