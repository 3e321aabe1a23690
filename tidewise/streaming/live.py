"""Tables kept current by a stream, and streams that read such tables or go to several outputs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geo import in_area
from ..operators.alerts import next_event_time
from ..plans import logins
from ..session import work_dir
from ..sources.tables import read_table, stream_table
from .runner import run_available
from .tables import MergedTable

DAY_US = 86_400_000_000


def _run(stream: DataFrame, function: Callable[[DataFrame, int], None], work: str) -> None:
    run_available(lambda: stream.writeStream.foreachBatch(function).option("checkpointLocation", f"{work}/checkpoint")
                  .trigger(availableNow=True).start())


def keep_table(stream: DataFrame, keys: list[str], change: Callable[[DataFrame, DataFrame | None], DataFrame], work: str) -> DataFrame:
    """Keep a table with one row per ``keys`` current. ``change(batch, table)`` gives the rows that a batch changes or adds."""

    def run(batch: DataFrame, number: int) -> None:
        table = MergedTable(batch.sparkSession, f"{work}/table", keys)
        table.update(change(batch, table.read(number)), number)

    _run(stream, run, work)
    return MergedTable(stream.sparkSession, f"{work}/table", keys).read()


def streaming_credential_table(spark: SparkSession, data_dir: str, work: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Every password with the time in which it was in force; those without an end are the current ones.

    A change that comes late splits the period that it falls into. Each batch works out anew the periods of its own
    users only, and writes those that differ from before. Deletes end a period and are kept as rows without a password.
    """
    changes = stream_table(spark, data_dir, "credential_changes", files_per_batch).where("key is not null").select(
        F.col("key").alias("username"), F.col("change_time").alias("valid_from"), "offset", "partition", F.col("value").alias("password"))

    def change(batch: DataFrame, table: DataFrame | None) -> DataFrame:
        own = None if table is None else table.join(batch.select("username").distinct(), "username", "left_semi")
        rows = batch if own is None else batch.unionByName(own.select(batch.columns))
        newest = F.max(F.struct("offset", "partition", "password")).alias("newest")
        versions = rows.groupBy("username", "valid_from").agg(newest).select("username", "valid_from", "newest.*")
        periods = next_event_time(versions, ["username"], "valid_from", DAY_US, "valid_to")
        return periods if own is None else periods.subtract(own.select(periods.columns))

    found = keep_table(changes, ["username", "valid_from"], change, work or work_dir(spark, "streaming_credential_table"))
    return found.where("password is not null").select("username", "password", "valid_from", "valid_to")


STREAMING_CREDENTIAL_TABLE_SQL = """
WITH v AS (SELECT key, change_time, value FROM credential_changes WHERE key IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY key, change_time ORDER BY "offset" DESC, partition DESC) = 1)
SELECT key AS username, value AS password, change_time AS valid_from, valid_to
FROM (SELECT *, lead(change_time) OVER (PARTITION BY key ORDER BY change_time) AS valid_to FROM v) WHERE value IS NOT NULL
"""


def live_taxi_positions(spark: SparkSession, data_dir: str, work: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Where each taxi was last seen, and whether it carries a passenger. Late events never replace newer ones."""
    place = {c: F.when(F.col("is_start"), F.col(f"start_{c}")).otherwise(F.col(f"end_{c}")).alias(c) for c in ("time", "lon", "lat")}
    seen = stream_table(spark, data_dir, "ride_events", files_per_batch).select(
        "taxi_id", place["time"].alias("seen_at"), "start_time", (~F.col("is_start")).alias("ended"), "ride_id", place["lon"],
        place["lat"]).where("seen_at is not null")

    def change(batch: DataFrame, table: DataFrame | None) -> DataFrame:
        own = None if table is None else table.join(batch.select("taxi_id").distinct(), "taxi_id", "left_semi")
        rows = batch if own is None else batch.unionByName(own)
        last = F.max(F.struct(*[c for c in batch.columns if c != "taxi_id"])).alias("last")
        return rows.groupBy("taxi_id").agg(last).select("taxi_id", "last.*")

    found = keep_table(seen, ["taxi_id"], change, work or work_dir(spark, "live_taxi_positions"))
    return found.select("taxi_id", "seen_at", (~F.col("ended")).alias("occupied"), "ride_id", "lon", "lat")


LIVE_TAXI_POSITIONS_SQL = """
SELECT taxi_id, seen_at, is_start AS occupied, ride_id, lon, lat FROM (
    SELECT *, CASE WHEN is_start THEN start_time ELSE end_time END AS seen_at,
           CASE WHEN is_start THEN start_lon ELSE end_lon END AS lon, CASE WHEN is_start THEN start_lat ELSE end_lat END AS lat
    FROM ride_events)
WHERE seen_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY taxi_id ORDER BY seen_at DESC, start_time DESC, is_start, ride_id DESC,
                           lon DESC NULLS LAST, lat DESC NULLS LAST) = 1
"""


def streaming_login_lookup(spark: SparkSession, data_dir: str, work: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Whether each login request has its user's password at the moment when it is read.

    Every batch reads the credential table anew. Requests of users that it doesn't have give no row.
    """
    work = work or work_dir(spark, "streaming_login_lookup")

    def run(batch: DataFrame, number: int) -> None:
        table = logins.credential_table(read_table(batch.sparkSession, data_dir, "credential_changes"))
        table = table.select(F.col("key").alias("username"), F.col("value").alias("known"))
        (logins.parsed(batch).join(table, "username")
         .select("partition", "offset", "username", (F.col("password") == F.col("known")).alias("granted"))
         .write.mode("overwrite").parquet(f"{work}/out/batch={number}"))

    _run(stream_table(spark, data_dir, "login_requests", files_per_batch), run, work)
    return spark.read.parquet(f"{work}/out").drop("batch")


STREAMING_LOGIN_LOOKUP_SQL = f"""
WITH known AS (SELECT key, value FROM credential_changes WHERE key IS NOT NULL
               QUALIFY row_number() OVER (PARTITION BY key ORDER BY change_time DESC, "offset" DESC, partition DESC) = 1)
SELECT r.partition, r."offset", known.key AS username, split_part(r.value, ',', 2) = known.value AS granted
FROM login_requests r JOIN known ON known.key = split_part(r.value, ',', 1)
WHERE known.value IS NOT NULL AND coalesce({logins.VALID_SQL.replace('value', 'r.value')}, false)
"""


def route_stream(stream: DataFrame, route: str, work: str) -> DataFrame:
    """Write each row to the output that column ``route`` names, a folder of its own.

    One job writes all outputs of a batch. If the batch runs again, it replaces its own part of each.
    """
    def run(batch: DataFrame, number: int) -> None:
        (batch.withColumn("batch", F.lit(number)).write.partitionBy(route, "batch").mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").parquet(f"{work}/out"))

    _run(stream, run, work)
    return stream.sparkSession.read.schema(stream.schema).parquet(f"{work}/out").select(stream.columns)


def streaming_ride_routing(spark: SparkSession, data_dir: str, work: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Ride events dealt to pick-ups, drop-offs, those outside the city and invalid ones.

    Copies are dropped however late they come, so the events seen stay in state.
    """
    bad = (F.when(F.col("is_start"), F.col("end_time").isNotNull())
           .otherwise(F.col("end_time").isNull() | (F.col("end_time") < F.col("start_time"))))
    inside = F.coalesce(in_area("start_lon", "start_lat") & in_area("end_lon", "end_lat"), F.lit(False))
    route = F.when(bad, "invalid").when(~inside, "outside").when(F.col("is_start"), "pickup").otherwise("dropoff")
    rides = stream_table(spark, data_dir, "ride_events", files_per_batch).dropDuplicates().select(
        "ride_id", "is_start", "start_time", "end_time", "ingest_time", route.alias("route"))
    return route_stream(rides, "route", work or work_dir(spark, "streaming_ride_routing"))


STREAMING_RIDE_ROUTING_SQL = """
SELECT ride_id, is_start, start_time, end_time, ingest_time,
       CASE WHEN is_start AND end_time IS NOT NULL OR NOT is_start AND (end_time IS NULL OR end_time < start_time) THEN 'invalid'
            WHEN NOT coalesce(start_lon BETWEEN -74.3 AND -73.7 AND start_lat BETWEEN 40.5 AND 40.9
                              AND end_lon BETWEEN -74.3 AND -73.7 AND end_lat BETWEEN 40.5 AND 40.9, false) THEN 'outside'
            WHEN is_start THEN 'pickup' ELSE 'dropoff' END AS route
FROM (SELECT DISTINCT * FROM ride_events)
"""
