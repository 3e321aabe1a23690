"""Running Structured Streaming jobs over bounded inputs, and resuming them.

A stream over a file folder is started with ``availableNow``: it processes
what is there, commits offsets and state to its checkpoint, and stops. A
later start with the same checkpoint continues where it left off, so a job
can be stopped and resumed any number of times without losing or repeating
input.

Windows and timers close only when the watermark passes them, and a
watermark moves only when newer event times arrive. When an input is known
to be complete, ``BoundedStream.finish`` writes end-of-input marker rows (with
event times far in the future) into the job's own control folder; they
advance the watermark so every open window and timer is flushed, exactly as a
bounded source ends with a final watermark. Marker rows are flagged
``_end`` and removed right after the watermark is taken, so they never reach
an aggregate or a sink.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sources.schemas import SCHEMAS
from ..sources.tables import stream_table, table_path

# Event time of the end-of-input markers.
END_OF_INPUT = dt.datetime(3000, 1, 1)
# Marker files written by ``finish``, read one per micro-batch: the second
# batch already runs under the final watermark, so chained stateful
# operators flush even where no empty batch follows.
MARKER_BATCHES = 2


def _filler(dtype):
    from decimal import Decimal

    from pyspark.sql import types as T
    if isinstance(dtype, T.BooleanType):
        return False
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return -1
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return 0.0
    if isinstance(dtype, T.DecimalType):
        return Decimal(0)
    if isinstance(dtype, T.StringType):
        return ""
    if isinstance(dtype, T.BinaryType):
        return bytearray()
    if isinstance(dtype, T.TimestampType):
        return END_OF_INPUT
    return None


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def _mkdirs(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)


def _contents(spark: SparkSession, path: str) -> str:
    """What tells whether files were added to ``path``: their number, bytes and latest change."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    files = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hpath)
    return f"{len(files)} {sum(f.getLen() for f in files)} {max((f.getModificationTime() for f in files), default=0)}"


class BoundedStream:
    """A file stream of one raw table plus its end-of-input control stream.

    Once ``finish`` has closed the input, every later row would be behind the
    watermark and be dropped without a word. So a work folder whose input was
    closed refuses to go on when the input has changed since.
    """

    def __init__(self, spark: SparkSession, data_dir: str, table: str, work: str,
                 max_files_per_trigger: int | None = None):
        self.spark = spark
        self.table = table
        self.schema = SCHEMAS[table]
        self.control = f"{work}/control/{table}"
        self.source = table_path(data_dir, table)
        self.closed = f"{work}/closed/{table}"
        if path_exists(spark, self.closed):
            before = spark.read.text(self.closed).first()[0]
            if before != _contents(spark, self.source):
                raise ValueError(f"{self.source} has new input, but the stream in {work} was closed after its last "
                                 "run; pass close=False while more input may come, or start with a new work folder")
        _mkdirs(spark, self.control)
        data = stream_table(spark, data_dir, table, max_files_per_trigger)
        ctl = (spark.readStream.schema(self.schema).option("maxFilesPerTrigger", "1")
               .parquet(self.control))
        self.df = (data.withColumn("_end", F.lit(False))
                   .unionByName(ctl.withColumn("_end", F.lit(True))))

    def finish(self, time_columns: list[str], extra: list[dict] | None = None) -> None:
        """Write the end-of-input markers: every ``time_columns`` set far in the future.

        ``extra`` lists column values for one marker per entry (for example one
        per feed, when each feed keeps its own watermark).
        """
        if path_exists(self.spark, self.closed):
            return
        variants = extra or [{}]
        for _ in range(MARKER_BATCHES):
            rows = []
            for v in variants:
                # Markers carry no nulls, so not-null filters the optimizer infers
                # from join keys (and moves below the watermark) keep them.
                row = {f.name: _filler(f.dataType) for f in self.schema.fields}
                row.update({c: END_OF_INPUT for c in time_columns})
                row.update(v)
                rows.append(tuple(row[f.name] for f in self.schema.fields))
            (self.spark.createDataFrame(rows, self.schema).coalesce(1)
             .write.mode("append").parquet(self.control))
        self.spark.createDataFrame([(_contents(self.spark, self.source),)], "value string").coalesce(1).write.text(
            self.closed)


def without_markers(df: DataFrame, event_time: str) -> DataFrame:
    """Drop end-of-input markers; call right after ``withWatermark(event_time, ...)``.

    The predicate mentions the event-time column on purpose: the optimizer
    never pushes such a filter below the watermark, so the markers still
    advance it before they are dropped.
    """
    return df.where(~F.col("_end") | F.col(event_time).isNull()).drop("_end")


def run_available(start: Callable[[], StreamingQuery]) -> None:
    """Start a query (with an ``availableNow`` trigger) and wait until it stops."""
    q = start()
    q.awaitTermination()
    err = q.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


def append_to_parquet(df: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                      start_conf: dict[str, str] | None = None, outputs: str | None = None) -> Callable[[], StreamingQuery]:
    """A starter for an exactly-once parquet sink in ``append`` mode. Each value of column ``outputs``, if it is
    given, gets a folder of its own.

    ``start_conf`` holds session settings the query needs when it starts (a
    new query records them in its checkpoint); they are restored right after,
    so other queries of the session keep their own.
    """
    def start() -> StreamingQuery:
        w = (df.writeStream.format("parquet").option("path", sink)
             .option("checkpointLocation", checkpoint).outputMode("append"))
        w = w.partitionBy(outputs) if outputs else w
        w = w.trigger(availableNow=True) if available_now else w
        spark = df.sparkSession
        saved = {k: spark.conf.get(k, None) for k in (start_conf or {})}
        try:
            for k, v in (start_conf or {}).items():
                spark.conf.set(k, v)
            return w.start()
        finally:
            for k, v in saved.items():
                if v is None:
                    spark.conf.unset(k)
                else:
                    spark.conf.set(k, v)
    return start
