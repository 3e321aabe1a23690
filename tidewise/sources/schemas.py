"""Declared schemas of the raw inputs. Inputs are never read with inferred schemas."""

from pyspark.sql import types as T

_TS = T.TimestampType()

SENSOR_READINGS = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("sensor_id", T.LongType()),
    T.StructField("room", T.StringType()),
    T.StructField("feed", T.IntegerType()),
    T.StructField("event_time", _TS),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("arrival_seq", T.LongType()),
])

RIDE_EVENTS = T.StructType([
    T.StructField("ride_id", T.LongType()),
    T.StructField("is_start", T.BooleanType()),
    T.StructField("start_time", _TS),
    T.StructField("end_time", _TS),
    T.StructField("start_lon", T.DoubleType()),
    T.StructField("start_lat", T.DoubleType()),
    T.StructField("end_lon", T.DoubleType()),
    T.StructField("end_lat", T.DoubleType()),
    T.StructField("passenger_cnt", T.IntegerType()),
    T.StructField("taxi_id", T.LongType()),
    T.StructField("driver_id", T.LongType()),
    T.StructField("ingest_time", _TS),
])

FARE_EVENTS = T.StructType([
    T.StructField("ride_id", T.LongType()),
    T.StructField("taxi_id", T.LongType()),
    T.StructField("driver_id", T.LongType()),
    T.StructField("start_time", _TS),
    T.StructField("payment_type", T.StringType()),
    T.StructField("tip", T.DecimalType(18, 2)),
    T.StructField("tolls", T.DecimalType(18, 2)),
    T.StructField("total_fare", T.DecimalType(18, 2)),
    T.StructField("ingest_time", _TS),
])

# The record layout a topic reader returns (the Kafka source schema).
TOPIC_RECORDS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("timestamp", _TS),
    T.StructField("timestamp_type", T.IntegerType()),
])

WORD_LOG = TOPIC_RECORDS

TEXT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("received_time", _TS),
    T.StructField("source", T.StringType()),
    T.StructField("line", T.StringType()),
])

LOGIN_REQUESTS = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("request_time", _TS),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

CREDENTIAL_CHANGES = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("change_time", _TS),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

NUMBER_FEED = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("event_time", _TS),
    T.StructField("value", T.IntegerType()),
])

SCHEMAS = {
    "sensor_readings": SENSOR_READINGS,
    "ride_events": RIDE_EVENTS,
    "fare_events": FARE_EVENTS,
    "word_log": WORD_LOG,
    "text_lines": TEXT_LINES,
    "login_requests": LOGIN_REQUESTS,
    "credential_changes": CREDENTIAL_CHANGES,
    "number_feed": NUMBER_FEED,
}
