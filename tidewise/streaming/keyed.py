"""Caller processors with per-key state and event-time timers on a stream.

A ``KeyedProcessor`` runs under Spark's ``transformWithStateInPandas``. Calls to the state store cost far more
than a row's own work, so keys share them: each key belongs to one of a fixed number of groups, whose keys are
kept in one value of the state store, with the times they want to be woken at. A group has a state-store timer
for the earliest of these. A key's rows of one micro-batch are handled in ``order``; rows behind the watermark are
dropped before they reach the processor.
"""

from __future__ import annotations

import datetime as dt
import pickle
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from ..operators.rows import ride_event_time
from ..session import work_dir
from . import runner

_STATE = T.StructType([T.StructField("blob", T.BinaryType())])
_GROUP = "key_group"
EPOCH, MILLISECOND = dt.datetime(1970, 1, 1), dt.timedelta(milliseconds=1)
# Session settings a query with keyed processors must start with.
NEEDS = {"spark.sql.streaming.stateStore.providerClass":
         "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}
# A timer for this time fires when the input ends.
AT_THE_END = dt.datetime(2900, 1, 1)


class Context:
    """What a processor sees while handling one key: its state, timers and outputs. A key without state is forgotten,
    and its timers with it."""

    def __init__(self, key: Any, state: dict, timers: set[int], rows: list[dict]):
        self.key, self.state, self.timers, self.rows = key, state, timers, rows

    def register_timer(self, at: dt.datetime) -> None:
        self.timers.add((at - EPOCH) // MILLISECOND)

    def emit(self, row: dict, output: str = "main") -> None:
        self.rows.append({**row, "output": output})


class KeyedProcessor:
    """Override ``process`` (one row, as a dict) and ``on_timer`` (a due timer)."""

    def process(self, row: dict, ctx: Context) -> None:
        raise NotImplementedError

    def on_timer(self, at: dt.datetime, ctx: Context) -> None:
        pass


def _plain_values(column: pd.Series) -> list:
    """Values as Python's own types, which take a fraction of the time of pandas' timestamps; None for nulls."""
    if column.dtype.kind == "M":
        return column.to_numpy("datetime64[us]").tolist()
    return (column.astype(object).where(column.notna(), None) if column.hasnans else column).tolist()


class _Adapter(StatefulProcessor):
    def __init__(self, make_processor: Callable[[], KeyedProcessor], key: str, order: Sequence[str], names: Sequence[str]):
        self.make_processor, self.key, self.order, self.names = make_processor, key, list(order), list(names)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.store = handle.getValueState("keys", _STATE)
        self.processor = self.make_processor()

    def _run(self, handle_keys: Callable[[dict, list[dict]], None]) -> Iterator[pd.DataFrame]:
        """Let ``handle_keys`` change the group's keys (each with its state and timers) and add to its output rows."""
        held = self.store.get()
        keys, rows = pickle.loads(held[0]) if held else {}, []
        handle_keys(keys, rows)
        keys = {key: kept for key, kept in keys.items() if kept[0]}
        if keys:
            self.store.update((pickle.dumps(keys),))
        elif held:
            self.store.clear()
        earliest = min((min(timers) for _, timers in keys.values() if timers), default=None)
        if earliest is not None:
            self.handle.registerTimer(earliest)
        if rows:
            yield pd.DataFrame({name: [row.get(name) for row in rows] for name in self.names})

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        ordered = pd.concat(list(rows), ignore_index=True).drop(columns=_GROUP).sort_values(self.order, kind="stable")
        names = list(ordered)
        columns = [_plain_values(ordered[name]) for name in names]

        def handle(keys: dict, out: list[dict]) -> None:
            for values in zip(*columns):
                row = dict(zip(names, values))
                state, timers = keys.setdefault(row[self.key], ({}, set()))
                self.processor.process(row, Context(row[self.key], state, timers, out))
                if not state:
                    timers.clear()

        yield from self._run(handle)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        until = max(expiredTimerInfo.getExpiryTimeInMs(), timerValues.getCurrentWatermarkInMs() - 1)

        def handle(keys: dict, out: list[dict]) -> None:
            for key, (state, timers) in keys.items():
                while state and timers and min(timers) <= until:
                    at = min(timers)
                    timers.remove(at)
                    self.processor.on_timer(EPOCH + at * MILLISECOND, Context(key, state, timers, out))

        yield from self._run(handle)

    def close(self) -> None:
        pass


def process_keyed_stream(df: DataFrame, key: str, order: Sequence[str], make_processor: Callable[[], KeyedProcessor],
                         schema: T.StructType, groups: int = 1024) -> DataFrame:
    """Run a ``KeyedProcessor`` per key over a stream that carries a watermark.

    ``schema`` lists the emitted columns, including ``output``, the name of the output a row goes to. Timers are
    kept in milliseconds. The query must start with the RocksDB state store (``NEEDS``, to pass as
    ``start_conf`` of ``runner.append_to_parquet``).

    A task holds one group's open keys and new rows at a time, so more ``groups`` take less memory. Their number
    has to stay the same when a query goes on from its checkpoint.
    """
    grouped = df.withColumn(_GROUP, F.pmod(F.xxhash64(key), F.lit(groups)).cast("int"))
    return grouped.groupBy(_GROUP).transformWithStateInPandas(
        statefulProcessor=_Adapter(make_processor, key, order, schema.fieldNames()),
        outputStructType=schema, outputMode="Append", timeMode="EventTime")


def _row_digest(df: DataFrame) -> Column:
    """A number that tells rows apart, nulls included."""
    return F.xxhash64(*(part for name in df.columns for part in (F.col(name), F.isnull(name))))


def _without_copies(rows: DataFrame, time: str) -> DataFrame:
    """One of the rows that agree in ride, time and ``_digest``. State keeps these three columns of a row, not all of it,
    until the watermark passes its time."""
    return rows.dropDuplicates(["ride_id", time, "_digest"]).drop("_digest")


def _results(found: DataFrame, work: str, finish: Callable[[], None] | None) -> DataFrame:
    start = runner.append_to_parquet(found, f"{work}/out", f"{work}/checkpoint", start_conf=NEEDS, outputs="output")
    if finish:
        finish()
    runner.run_available(start)
    return found.sparkSession.read.schema(found.schema).parquet(f"{work}/out")


class RideCompletion(KeyedProcessor):
    """Whole rides go to ``completed`` as soon as both events are in. A ride that is open two hours after its
    start is reported to ``overdue``, and forgotten unless its END comes within another day."""

    def process(self, row, ctx):
        ctx.state["start" if row["is_start"] else "end"] = row["start_time"] if row["is_start"] else row["end_time"]
        start, end = ctx.state.get("start"), ctx.state.get("end")
        if start and end:
            ctx.emit({"ride_id": ctx.key, "start_time": start, "end_time": end,
                      "duration_s": int((end - start).total_seconds() // 1)}, "completed")
            ctx.state.clear()
        else:
            ctx.register_timer((start or end) + dt.timedelta(hours=2 if start else 26))

    def on_timer(self, at, ctx):
        start = ctx.state.get("start")
        if start and not ctx.state.get("reported"):
            ctx.emit({"ride_id": ctx.key, "start_time": start, "end_time": None, "duration_s": None}, "overdue")
            ctx.state["reported"] = True
            ctx.register_timer(at + dt.timedelta(hours=24))
        else:
            ctx.state.clear()


def keyed_state_processor(spark: SparkSession, data_dir: str, work: str | None = None, close: bool = True,
                          delay: str = "4 hours") -> DataFrame:
    """Caller logic with per-ride state and event-time timers over the ride events."""
    work = work or work_dir(spark, "keyed_state_processor")
    source = runner.BoundedStream(spark, data_dir, "ride_events", work)
    events = runner.without_markers(source.df.withColumn("event_time", ride_event_time()).withWatermark("event_time", delay), "event_time")
    rides = _without_copies(events.where("event_time is not null").select(
        "ride_id", "is_start", "start_time", "end_time", "ingest_time", "event_time", _row_digest(events).alias("_digest")),
        "event_time").drop("event_time")
    schema = T._parse_datatype_string("ride_id long, start_time timestamp, end_time timestamp, duration_s long, output string")
    found = process_keyed_stream(rides, "ride_id", ["ingest_time", "is_start"], RideCompletion, schema)
    markers = [{"is_start": True}, {"is_start": False}]
    return _results(found, work, (lambda: source.finish(["start_time", "end_time"], markers)) if close else None)


class PairOnce(KeyedProcessor):
    """One place to wait for each side: a row takes the one that waits on the other side (output ``enriched``), or else
    waits itself in place of an earlier one. What waits when the input ends goes to ``waiting_rides`` or ``waiting_fares``."""

    def process(self, row, ctx):
        if ctx.state and row["side"] != ctx.state["row"]["side"]:
            ride, fare = sorted((row, ctx.state["row"]), key=lambda r: r["side"])
            ctx.emit({**fare, "start_time": ride["start_time"], "driver_id": ride["driver_id"]}, "enriched")
            ctx.state.clear()
        else:
            if not ctx.state:
                ctx.register_timer(AT_THE_END)
            ctx.state["row"] = row

    def on_timer(self, at, ctx):
        if ctx.state:
            ctx.emit(ctx.state["row"], "waiting_fares" if ctx.state["row"]["side"] else "waiting_rides")
            ctx.state.clear()


def two_input_state_processor(spark: SparkSession, data_dir: str, work: str | None = None, close: bool = True,
                              delay: str = "4 hours") -> DataFrame:
    """Caller logic over ride starts and fares that share per-ride state, with named outputs. Of a ride's fares that came in
    at the same time, the lower one goes first."""
    work = work or work_dir(spark, "two_input_state_processor")
    rides = runner.BoundedStream(spark, data_dir, "ride_events", f"{work}/rides")
    fares = runner.BoundedStream(spark, data_dir, "fare_events", f"{work}/fares")
    columns = ["ride_id", "start_time", "driver_id", "ingest_time"]
    r, f = (runner.without_markers(source.df.withWatermark("start_time", delay), "start_time") for source in (rides, fares))
    r, f = (rows.withColumn("side", F.lit(side)) for side, rows in enumerate((r.where("is_start"), f)))
    both = _without_copies(r.select(*columns, "side", _row_digest(r).alias("_digest")).unionByName(
        f.select(*columns, "side", "tip", "total_fare", _row_digest(f).alias("_digest")), allowMissingColumns=True), "start_time")
    both = both.withColumn("cents", F.coalesce((F.col("total_fare") * 100).cast("long"), F.lit(-1)))
    schema = T._parse_datatype_string(
        "ride_id long, start_time timestamp, driver_id long, tip decimal(18,2), total_fare decimal(18,2), output string")
    found = process_keyed_stream(both, "ride_id", ["ingest_time", "side", "cents"], PairOnce, schema)

    def finish() -> None:
        rides.finish(["start_time", "end_time"], [{"is_start": True}])
        fares.finish(["start_time"])

    return _results(found, work, finish if close else None)
