"""Windows of a stream whose state is an ordinary table, for aggregates that streaming itself doesn't offer.

Each batch adds its rows to the windows that are open. A window closes once event time has passed its end by
a set wait; it is written then, once. A row that comes later isn't lost: it goes to an output of its own.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.custom import Accumulator, finished_states, merged_states, partial_states
from ..session import work_dir
from . import runner
from .tables import RollingTable

HOUR = 3600


def run_windows(stream: DataFrame, window: Column, event_time: str, wait_s: int,
                add: Callable[[DataFrame, DataFrame | None], DataFrame], finish: Callable[[DataFrame], DataFrame],
                work: str) -> None:
    """Process what there is of ``stream`` and write closed windows to ``work/out`` and late rows to ``work/late``.

    ``add(rows, states)`` gives the new states of all windows from a batch's rows and the open windows' states (None at
    first). Both have the column ``window_end``. ``finish(states)`` turns those of closed windows into results. A row of
    several windows is late only for those that have closed. ``stream`` has the marker column ``_end``.
    """
    spark = stream.sparkSession

    def run(batch: DataFrame, number: int) -> None:
        table = RollingTable(batch.sparkSession, f"{work}/open")
        batch = batch.persist()
        before = int(table.note(number - 1)) if number else None
        newest = batch.agg(F.max(F.unix_micros(event_time))).first()[0]
        now = max((t for t in (before, newest) if t is not None), default=0)

        def closed(at: int | None) -> Column:
            return F.lit(False) if at is None else F.unix_micros("window_end") <= at - wait_s * 1_000_000

        rows = batch.where("not _end").drop("_end").withColumn("window_end", window["end"])
        states = add(rows.where(~closed(before)), table.read(number - 1).where(~closed(before)) if number else None)
        states = table.write(states, number, str(now))
        finish(states.where(closed(now))).write.mode("overwrite").parquet(f"{work}/out/batch={number}")
        rows.where(closed(before)).write.mode("overwrite").parquet(f"{work}/late/batch={number}")
        batch.unpersist()

    runner.run_available(lambda: stream.writeStream.foreachBatch(run).option("checkpointLocation", f"{work}/checkpoint")
                         .trigger(availableNow=True).start())


def accumulate_windows(stream: DataFrame, keys: list[str], window: Column, event_time: str, acc: Accumulator,
                       function: Callable[[pd.DataFrame], pd.DataFrame], finished: T.StructType, schema: T.StructType,
                       work: str, wait_s: int = 4 * HOUR) -> DataFrame:
    """Run a caller's accumulator and window function over the windows of a stream; returns all closed ones so far.

    ``function`` gets rows with the keys, ``window_end`` and the finished values, as ``finished`` declares them,
    and returns rows of ``schema``.
    """
    def add(rows: DataFrame, states: DataFrame | None) -> DataFrame:
        parts = partial_states(rows, keys, acc)
        return merged_states(parts if states is None else parts.unionByName(states), keys, acc)

    def finish(states: DataFrame) -> DataFrame:
        return finished_states(states, keys, acc, finished).mapInPandas(lambda batches: map(function, batches), schema)

    run_windows(stream, window, event_time, wait_s, add, finish, work)
    return stream.sparkSession.read.schema(schema).parquet(f"{work}/out").select(schema.fieldNames())


MEAN = Accumulator(
    state=T.StructType([T.StructField("total", T.DoubleType()), T.StructField("n", T.LongType())]),
    create={"total": 0.0, "n": 0},
    add=lambda groups: groups["temperature"].agg(total="sum", n="count"),
    merge=lambda groups: groups[["total", "n"]].sum(),
    finish=lambda states: pd.DataFrame({"value": states["total"] / states["n"]}))


def streaming_user_window_accumulator(spark: SparkSession, data_dir: str, work: str | None = None, close: bool = True,
                                      files_per_batch: int | None = None) -> DataFrame:
    """Each room's mean temperature over 15 minutes, every 5 minutes, by an accumulator such as a caller writes."""
    work = work or work_dir(spark, "streaming_user_window_accumulator")
    source = runner.BoundedStream(spark, data_dir, "sensor_readings", work, files_per_batch)
    if close:
        source.finish(["event_time"])
    readings = (source.df.where("_end or temperature is not null").withWatermark("event_time", "4 hours").dropDuplicates()
                .select("room", "event_time", "temperature", "_end"))
    columns = [T.StructField("window_end", T.TimestampType()), T.StructField("room", T.StringType()), T.StructField("value", T.DoubleType())]
    return accumulate_windows(readings, ["room"], F.window("event_time", "15 minutes", "5 minutes"), "event_time", MEAN,
                              lambda rows: rows[["window_end", "room", "value"]], T.StructType(columns), T.StructType(columns), work)


STREAMING_USER_WINDOW_ACCUMULATOR_SQL = """
SELECT make_timestamp(five * 300000000) AS window_end, room, avg(temperature) AS value
FROM (SELECT *, unnest(range(epoch_us(event_time) // 300000000 + 1, epoch_us(event_time) // 300000000 + 4)) AS five
      FROM (SELECT DISTINCT * FROM sensor_readings) WHERE temperature IS NOT NULL)
GROUP BY 1, 2
"""


def streaming_revenue_ledger(spark: SparkSession, data_dir: str, work: str | None = None, close: bool = True,
                             files_per_batch: int | None = None, wait_s: int = 60) -> DataFrame:
    """Fares and revenue of each hour, booked once when it closes; fares that come later are corrections.

    Copies are dropped however late they come, so the fares seen stay in state.
    """
    work = work or work_dir(spark, "streaming_revenue_ledger")
    source = runner.BoundedStream(spark, data_dir, "fare_events", work, files_per_batch)
    if close:
        source.finish(["start_time"])

    def booked(rows: DataFrame) -> DataFrame:
        return rows.groupBy("window_end").agg(F.count("*").alias("fares"), F.coalesce(F.sum("total_fare"), F.lit(0)).alias("revenue"))

    def add(rows: DataFrame, states: DataFrame | None) -> DataFrame:
        new = booked(rows).select("window_end", "fares", F.col("revenue").cast("decimal(28,2)").alias("revenue"))
        both = new if states is None else new.unionByName(states)
        return both.groupBy("window_end").agg(F.sum("fares").alias("fares"), F.sum("revenue").cast("decimal(28,2)").alias("revenue"))

    run_windows(source.df.dropDuplicates(), F.window("start_time", "1 hour"), "start_time", wait_s, add, lambda states: states, work)
    late = booked(spark.read.parquet(f"{work}/late"))
    entries = (spark.read.parquet(f"{work}/out").drop("batch").withColumns({"late_fares": F.lit(0), "late_revenue": F.lit(0)})
               .unionByName(late.withColumns({"late_fares": F.col("fares"), "late_revenue": F.col("revenue")})))
    money = {c: F.sum(c).cast("decimal(28,2)").alias(c) for c in ("revenue", "late_revenue")}
    counts = {c: F.sum(c).cast("long").alias(c) for c in ("fares", "late_fares")}
    return entries.groupBy("window_end").agg(counts["fares"], money["revenue"], counts["late_fares"], money["late_revenue"])


STREAMING_REVENUE_SQL = """
SELECT make_timestamp((epoch_us(start_time) // 3600000000 + 1) * 3600000000) AS window_end, count(*) AS fares,
       CAST(coalesce(sum(total_fare), 0) AS DECIMAL(28,2)) AS revenue
FROM (SELECT DISTINCT * FROM fare_events) GROUP BY 1
"""
