"""Streams that carry a small table from batch to batch.

Each micro-batch is joined with what earlier ones left open, gives its results, and leaves a new table
of open rows. A batch that runs again after a failure reads the same open rows and replaces its own
output. What is settled is in no later table: its state is released. Everything runs as column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import value_bucket
from ..operators.running import number_rows, running_sum
from ..session import work_dir
from ..sources.tables import stream_table
from .runner import run_available
from .tables import RollingTable

Step = Callable[[DataFrame, DataFrame | None], tuple[DataFrame, DataFrame]]


def run_carried(stream: DataFrame, step: Step, work: str) -> DataFrame:
    """Run ``step(batch, open_rows)`` for every batch there is, and return all results so far.

    ``step`` returns the batch's results and the rows that stay open; it gets None as open rows in the
    first batch. Started again with the same ``work`` folder, the job goes on where it stopped.
    """
    spark = stream.sparkSession

    def run(batch: DataFrame, number: int) -> None:
        # within a batch's own session, results are read back before the open rows are written
        own = batch.sparkSession
        table = RollingTable(own, f"{work}/open")
        results, left_open = step(batch, table.read(number - 1) if number else None)
        table.write(left_open, number)
        results.write.mode("overwrite").parquet(f"{work}/out/batch={number}")

    run_available(lambda: stream.writeStream.foreachBatch(run).option("checkpointLocation", f"{work}/checkpoint")
                  .trigger(availableNow=True).start())
    return spark.read.parquet(f"{work}/out").drop("batch")


def open_rows(spark: SparkSession, work: str) -> DataFrame:
    """The rows that the latest batch left open."""
    table = RollingTable(spark, f"{work}/open")
    return table.read(table.latest())


def ride_fare_pairing_stream(spark: SparkSession, data_dir: str, work: str | None = None,
                             files_per_batch: int | None = None) -> DataFrame:
    """Pair each ride start once with its fare as both streams arrive.

    A ride has one slot per side. A row takes the one waiting on the other side, or else waits on its own,
    in place of a row that waits there already. Rows wait as long as it takes. The few rows of one
    ``ride_id`` are put in order of arrival and folded. Copies are dropped however late they come, so the rows
    seen stay in state.
    """
    columns = ["ride_id", "ingest_time", "start_time", "driver_id", "tip", "total_fare"]
    rides = stream_table(spark, data_dir, "ride_events", files_per_batch).where("is_start").dropDuplicates().select(
        F.lit("ride").alias("side"), "ride_id", "ingest_time", "start_time", "driver_id",
        F.lit(None).cast("decimal(18,2)").alias("tip"), F.lit(None).cast("decimal(18,2)").alias("total_fare"))
    fares = stream_table(spark, data_dir, "fare_events", files_per_batch).dropDuplicates().select(F.lit("fare").alias("side"), *columns)
    row = "struct<ingest_time:timestamp,side:string,start_time:timestamp,driver_id:bigint,tip:decimal(18,2),total_fare:decimal(18,2)>"

    def step(batch: DataFrame, waiting: DataFrame | None) -> tuple[DataFrame, DataFrame]:
        rows = batch if waiting is None else batch.unionByName(waiting)
        folded = rows.groupBy("ride_id").agg(F.array_sort(F.collect_set(F.struct(
            "ingest_time", "side", "start_time", "driver_id", "tip", "total_fare"))).alias("rows")).select("ride_id", F.expr(f"""
            aggregate(rows, named_struct('waits', cast(null as {row}), 'pairs', cast(array() as array<struct<a:{row},b:{row}>>)),
                (s, x) -> if(s.waits.side <> x.side,
                    named_struct('waits', cast(null as {row}), 'pairs', array_append(s.pairs, named_struct('a', s.waits, 'b', x))),
                    named_struct('waits', x, 'pairs', s.pairs)))""").alias("end"))
        pairs = folded.select("ride_id", F.explode("end.pairs").alias("p")).select(
            "ride_id", F.when(F.col("p.a.side") == "ride", F.col("p.a")).otherwise(F.col("p.b")).alias("ride"),
            F.when(F.col("p.a.side") == "fare", F.col("p.a")).otherwise(F.col("p.b")).alias("fare"))
        return (pairs.select("ride_id", "ride.start_time", "ride.driver_id", "fare.tip", "fare.total_fare",
                             F.lit("enriched").alias("output")),
                folded.where("end.waits is not null").select("ride_id", "end.waits.*"))

    return run_carried(rides.unionByName(fares), step, work or work_dir(spark, "ride_fare_pairing_stream"))


def long_ride_timer_stream(spark: SparkSession, data_dir: str, work: str | None = None,
                           files_per_batch: int | None = None, hours: int = 2, ended: bool = True) -> DataFrame:
    """Alert for each ride whose END has not arrived when event time reaches START plus two hours.

    Event time is the latest of any event so far. A ride stays open until its timer has fired and for
    another day, in which a late END still counts. An event that is sent again, however late, is dropped: for
    that, the events seen stay in state. With ``ended``, the result also
    has the rides whose timers have yet to fire, as if no more events came; they stay open all the same,
    so a later run with more input decides on them anew.
    """
    seen = ["ride_id", "is_start", "start_time", "end_time"]
    rides = stream_table(spark, data_dir, "ride_events", files_per_batch).select(seen).dropDuplicates()
    events = rides.where("is_start or end_time is not null").select(
        "ride_id", F.when(F.col("is_start"), F.col("start_time")).alias("start_time"), (~F.col("is_start")).alias("ended"),
        F.coalesce(F.when(~F.col("is_start"), F.col("end_time")), F.col("start_time")).alias("latest"),
        F.lit(False).alias("fired"))
    due = F.col("start_time") + F.expr(f"interval {hours} hours")

    def step(batch: DataFrame, before: DataFrame | None) -> tuple[DataFrame, DataFrame]:
        rows = batch if before is None else batch.unionByName(before)
        now = rows.agg(F.max("latest")).first()[0]
        ended = rows.groupBy("ride_id").agg(F.max("ended").alias("ended"))
        starts = rows.where("start_time is not null").groupBy("ride_id", "start_time").agg(
            F.max("latest").alias("latest"), F.max("fired").alias("fired")).join(ended, "ride_id")
        fires = ~F.col("fired") & (due <= F.lit(now))
        day = F.lit(now) - F.expr("interval 1 day")
        alerts = starts.where(fires & ~F.col("ended")).select("ride_id", "start_time", due.alias("alert_time"))
        known = starts.select("ride_id", "start_time", "ended", "latest", (F.col("fired") | (due <= F.lit(now))).alias("fired"))
        # an END that came before its START waits for it for a day
        early = rows.where("start_time is null").groupBy("ride_id").agg(F.max("latest").alias("latest")).join(
            starts.select("ride_id"), "ride_id", "left_anti").select(
            "ride_id", F.lit(None).cast("timestamp").alias("start_time"), F.lit(True).alias("ended"), "latest",
            F.lit(False).alias("fired"))
        newest = rows.where(F.col("latest") == F.lit(now)).limit(1).select(  # carries event time on
            F.lit(-1).cast("long").alias("ride_id"), F.lit(None).cast("timestamp").alias("start_time"),
            F.lit(True).alias("ended"), "latest", F.lit(False).alias("fired"))
        kept = known.where(~F.col("fired") | (due > day)).unionByName(early.where((F.col("latest") > day) & (F.col("ride_id") != -1)))
        return alerts, kept.unionByName(newest)

    work = work or work_dir(spark, "long_ride_timer_stream")
    alerts = run_carried(events, step, work)
    if not ended:
        return alerts
    waiting = open_rows(spark, work).where("start_time is not null and not ended and not fired")
    return alerts.unionByName(waiting.select("ride_id", "start_time", due.alias("alert_time")))


def feed_running_sum_stream(spark: SparkSession, data_dir: str, work: str | None = None,
                            files_per_batch: int | None = None) -> DataFrame:
    """Running sum of each feed's values in order of arrival, carried on from batch to batch."""

    def step(batch: DataFrame, before: DataFrame | None) -> tuple[DataFrame, DataFrame]:
        sums = batch.groupBy("feed").agg(F.coalesce(F.sum("value"), F.lit(0)).alias("total"))
        own = running_sum(batch.select("seq", "feed", "value"), "value", keys=["feed"], order=["seq"],
                          bucket=value_bucket("seq", 100_000), out="own")
        if before is None:
            return own.select("seq", "feed", F.col("own").cast("long").alias("running_sum")), sums
        carried = own.join(before, "feed", "left").select(
            "seq", "feed", (F.col("own") + F.coalesce("total", F.lit(0))).cast("long").alias("running_sum"))
        return carried, sums.unionByName(before).groupBy("feed").agg(F.sum("total").alias("total"))

    numbers = stream_table(spark, data_dir, "number_feed", files_per_batch)
    return run_carried(numbers, step, work or work_dir(spark, "feed_running_sum_stream"))


def streaming_zip_alignment(spark: SparkSession, data_dir: str, work: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Pair the n-th left number with the n-th right one while both feeds arrive.

    Numbers without a partner wait in the table of open rows, with their positions. Beside them stands how many
    numbers each feed has had, from which the next batch counts on.
    """
    def step(batch: DataFrame, before: DataFrame | None) -> tuple[DataFrame, DataFrame]:
        new = number_rows(batch.select("feed", "seq", "value"), keys=["feed"], order=["seq"], bucket=value_bucket("seq", 100_000), out="pos")
        if before is not None:
            counts = before.where("seq is null").select("feed", F.col("pos").alias("had"))
            new = (new.join(counts, "feed", "left").withColumn("pos", F.col("pos") + F.coalesce("had", F.lit(0))).drop("had")
                   .unionByName(before))
        new = new.select("feed", F.col("pos").cast("long").alias("pos"), "seq", "value")
        counts = new.groupBy("feed").agg(F.max("pos").alias("pos")).select(
            "feed", "pos", F.lit(None).cast("long").alias("seq"), F.lit(None).cast("int").alias("value"))
        sides = [new.where((F.col("feed") == side) & F.col("seq").isNotNull()).select(
            "pos", F.col("seq").alias(f"{side}_seq"), F.col("value").alias(f"{side}_value")) for side in ("left", "right")]
        pairs = sides[0].join(sides[1], "pos")
        waiting = new.where("seq is not null").join(pairs.select("pos"), "pos", "left_anti").select(new.columns)
        return pairs, waiting.unionByName(counts)

    numbers = stream_table(spark, data_dir, "number_feed", files_per_batch).where("feed in ('left', 'right')")
    return run_carried(numbers, step, work or work_dir(spark, "streaming_zip_alignment"))
