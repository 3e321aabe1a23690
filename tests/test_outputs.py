"""What the jobs write, matching and accumulators on small cases, and ingest without valid rows.

The rides, fares and logins here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tidewise.operators import custom
from tidewise.plans import custom as custom_plans
from tidewise.plans import logins, numbers, outputs, sensors, taxi, words
from tidewise.session import checkpoint_root
from tidewise.sources.schemas import SCHEMAS

from .conftest import sf_dir

AT = dt.datetime(2026, 3, 3, 12, tzinfo=dt.timezone.utc)


def _table(spark, folder, name: str, rows: list[dict]) -> None:
    schema = SCHEMAS[name]
    spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema).write.parquet(
        f"{folder}/{name}.parquet")


def _newest(spark, job: str) -> str:
    root = f"{checkpoint_root(spark)}/tidewise/{job}"
    return max((os.path.join(root, x) for x in os.listdir(root)), key=os.path.getmtime)


def test_login_audit_writes_messages_without_key_and_rejects(spark):
    audit = outputs.login_audit(spark, sf_dir())
    path = _newest(spark, "login_audit")
    topic = spark.read.parquet(f"{path}/topic").collect()
    assert sorted(r["value"] for r in topic) == sorted(r["message"] for r in audit.collect()) and topic
    assert {r["key"] for r in topic} == {None}
    rejects = spark.read.parquet(f"{path}/rejects").count()
    assert rejects == logins.rejected_requests(spark, sf_dir()).count() > 0


def test_labelled_text_is_written_line_by_line(spark):
    lines = [r["line"] for r in outputs.labelled_text_output(spark, sf_dir()).collect()]
    written = [r["value"] for r in spark.read.text(f"{_newest(spark, 'labelled_text_output')}/text").collect()]
    assert sorted(lines) == sorted(written) and lines


@pytest.mark.parametrize("job,table", [(taxi.fare_ingest, "fare_events"), (taxi.ride_ingest, "ride_events"),
                                       (sensors.sensor_reading_ingest, "sensor_readings")])
def test_ingest_of_an_empty_table(spark, tmp_path, job, table):
    _table(spark, tmp_path, table, [])
    assert job(spark, str(tmp_path)).count() == 0


def test_ingest_writes_few_files_for_each_date(spark):
    assert taxi.fare_ingest(spark, sf_dir()).count() > 0
    for folder, _, files in os.walk(_newest(spark, "fare_ingest")):
        assert len([f for f in files if f.endswith(".parquet")]) <= 2, folder


def test_a_resent_copy_leaves_nothing_unmatched(spark, tmp_path):
    def ride(i, minute):
        return {"ride_id": i, "is_start": True, "start_time": AT + dt.timedelta(minutes=minute), "driver_id": 7, "taxi_id": 1,
                "ingest_time": AT + dt.timedelta(minutes=minute, seconds=5)}
    rides = [ride(1, 0), ride(1, 0), ride(2, 1), ride(3, 90)]
    fares = [{k: v for k, v in r.items() if k != "is_start"} for r in (rides[0], rides[0], rides[3])]
    _table(spark, tmp_path, "ride_events", rides)
    _table(spark, tmp_path, "fare_events", fares)
    found = custom_plans.ride_fare_expiry_arrival_order(spark, str(tmp_path)).collect()
    assert sorted((r["ride_id"], r["status"]) for r in found) == [(1, "matched"), (2, "left_only"), (3, "matched")]


def test_window_join_pairs_equal_values_of_one_minute(spark, tmp_path):
    rows = [("left", 0, 5), ("left", 59, 5), ("right", 30, 5), ("right", 60, 5), ("right", 10, 6), ("left", 61, None)]
    _table(spark, tmp_path, "number_feed", [{"seq": i, "feed": f, "event_time": AT + dt.timedelta(seconds=s), "value": v}
                                            for i, (f, s, v) in enumerate(rows)])
    assert [r[-1] for r in numbers.window_join_sum(spark, str(tmp_path)).collect()].count(10) == 2


def test_six_denials_in_one_window_are_a_burst(spark, tmp_path):
    _table(spark, tmp_path, "credential_changes", [{"partition": 0, "offset": k, "change_time": AT, "key": u, "value": "right"}
                                                   for k, u in enumerate(("ann", "bob"))])
    tries = [("ann", "wrong")] * 6 + [("bob", "wrong")] * 5 + [("bob", "right")]
    _table(spark, tmp_path, "login_requests", [{"partition": 0, "offset": k, "request_time": AT + dt.timedelta(seconds=k + 1),
                                                "value": f"{u},{p}"} for k, (u, p) in enumerate(tries)])
    found = outputs.login_denial_bursts(spark, str(tmp_path)).collect()
    assert [(r["username"], r["denials"]) for r in found] == [("ann", 6)]


def test_every_group_starts_from_create(spark):
    from pyspark.sql import functions as F
    from pyspark.sql import types as T
    acc = custom.Accumulator(
        state=T.StructType([T.StructField("total", T.DoubleType())]), create={"total": 100.0},
        add=lambda g: g["x"].sum().to_frame("total"), merge=lambda g: g["total"].sum().to_frame("total"),
        finish=lambda s: s)
    rows = spark.createDataFrame([("a", AT, 1.0), ("a", AT, 2.0), ("b", AT, 5.0)], "k string, t timestamp, x double").repartition(3)
    out = T.StructType([T.StructField("k", T.StringType()), T.StructField("window_end", T.TimestampType()),
                        T.StructField("total", T.DoubleType())])
    found = custom.apply_aggregate(rows, ["k"], F.window("t", "1 hour"), acc, out).collect()
    assert sorted((r["k"], r["total"]) for r in found) == [("a", 103.0), ("b", 105.0)]


def test_metric_points_are_written_by_series(spark):
    points = outputs.metric_points(spark, sf_dir())
    assert points.exceptAll(words.metric_points(spark, sf_dir())).isEmpty()
    path = _newest(spark, "metric_points")
    assert spark.read.parquet(f"{path}/series=word").count() == spark.read.parquet(f"{path}/series=counter").count() > 0


def test_denial_bursts_are_published_by_user(spark, tmp_path):
    # Made-up credentials and requests: ann guesses wrong six times, bob five times.
    _table(spark, tmp_path, "credential_changes", [
        {"partition": 0, "offset": i, "change_time": AT, "key": user, "value": "right"} for i, user in enumerate(["ann", "bob"])])
    tries = ["ann"] * 6 + ["bob"] * 5
    _table(spark, tmp_path, "login_requests", [
        {"request_id": i, "request_time": AT + dt.timedelta(seconds=i + 1), "value": f"{user},wrong"} for i, user in enumerate(tries)])
    alerts = outputs.login_denial_bursts(spark, str(tmp_path)).collect()
    assert [(r["username"], r["denials"]) for r in alerts] == [("ann", 6)]
    sent = spark.read.parquet(f"{_newest(spark, 'login_denial_bursts')}/topic").collect()
    assert [(r["topic"], r["key"]) for r in sent] == [("login-alerts", "ann")] and '"denials":6' in sent[0]["value"]
