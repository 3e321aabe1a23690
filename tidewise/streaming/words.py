"""The monitored word count as a resumable stream.

For every message of the word topic: the running count of its word, two
time-series points (the running total of messages, and the word's own count
as text) and the per-second throughput including idle seconds. Each
micro-batch (``foreachBatch``, written under its batch id so a replayed
batch overwrites its own output):

1. numbers the batch's messages per word and overall with the segmented
   running counts of ``operators.running``;
2. adds the totals carried from the previous batch, kept as a small state
   table (one row per word) plus one progress row (messages so far, last
   second seen);
3. writes the rows, the points and the throughput of the seconds it covers,
   with zeros for idle seconds since the previous batch's last second.

Counts run in (timestamp, partition, offset) order when batches arrive in
that order, as a topic read from its start does; the result then equals the
batch form in ``plans.words``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import time_bucket
from ..operators import running
from ..plans.words import COUNT_BUCKET_US, ORDER
from ..session import work_dir
from ..sources.tables import stream_table
from ..sources.topic import topic_words
from . import runner


class MonitoredBatches:
    """The ``foreachBatch`` function of the monitored word count, over folder ``work``."""

    def __init__(self, work: str, bucket_us: int = COUNT_BUCKET_US):
        self.work = work
        self.bucket_us = bucket_us

    def _previous(self, spark: SparkSession, batch_id: int):
        path = f"{self.work}/progress"
        if not runner.path_exists(spark, path):
            return None
        prog = spark.read.parquet(path).where(F.col("batch_id") < batch_id)
        return prog.orderBy(F.col("batch_id").desc()).limit(1).first()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        words = topic_words(batch).persist()
        try:
            self._run(spark, words, batch_id)
        finally:
            words.unpersist()

    def _run(self, spark: SparkSession, words: DataFrame, batch_id: int) -> None:
        prev = self._previous(spark, batch_id)
        base_total = prev.total if prev is not None else 0
        last_second = prev.last_second if prev is not None else None
        bucket = time_bucket("timestamp", self.bucket_us)

        numbered = running.running_count(words, keys=["word"], order=ORDER, bucket=bucket,
                                         out="_in_batch")
        numbered = running.running_count(numbered, order=ORDER, bucket=bucket, out="_total",
                                         totals_from=words)
        if prev is not None:
            state = spark.read.parquet(f"{self.work}/state/batch_id={prev.batch_id}")
            numbered = numbered.join(state, "word", "left")
        else:
            numbered = numbered.withColumn("carried", F.lit(0).cast("long"))
        rows = (numbered
                .withColumn("running_count", F.coalesce(F.col("carried"), F.lit(0)) + F.col("_in_batch"))
                .withColumn("total", F.col("_total") + F.lit(base_total))
                .persist())
        try:
            rows.select("partition", "offset", "word", "running_count").write.mode("overwrite") \
                .parquet(f"{self.work}/out/batch_id={batch_id}")
            points = F.array(
                F.struct(F.lit("counter").alias("series"), F.lit("counter").alias("measurement"),
                         F.col("total").cast("string").alias("value")),
                F.struct(F.lit("word").alias("series"), F.col("word").alias("measurement"),
                         F.col("running_count").cast("string").alias("value")))
            (rows.select("partition", "offset", F.col("timestamp").alias("ts"), F.inline(points))
             .select("partition", "offset", "series", "measurement", "ts", "value")
             .write.mode("overwrite").parquet(f"{self.work}/points/batch_id={batch_id}"))

            second = F.floor(F.unix_micros("timestamp") / 1_000_000).cast("long")
            per_second = rows.groupBy(second.alias("s")).agg(F.count(F.lit(1)).alias("records"))
            span = per_second.agg(F.min("s").alias("lo"), F.max("s").alias("hi")).first()
            if span.lo is not None:
                lo = span.lo if last_second is None else min(span.lo, last_second + 1)
                seconds = spark.range(lo, span.hi + 1).withColumnRenamed("id", "s")
                (seconds.join(per_second, "s", "left")
                 .select(F.timestamp_micros((F.col("s") + 1) * 1_000_000).alias("window_end"),
                         F.coalesce(F.col("records"), F.lit(0)).cast("long").alias("records"))
                 .write.mode("overwrite").parquet(f"{self.work}/throughput/batch_id={batch_id}"))

            counts = rows.groupBy("word").agg(F.max("running_count").alias("carried"))
            if prev is not None:
                old = spark.read.parquet(f"{self.work}/state/batch_id={prev.batch_id}")
                counts = (old.join(counts.withColumnRenamed("carried", "_new"), "word", "full_outer")
                          .select("word", F.coalesce("_new", "carried").alias("carried")))
            counts.write.mode("overwrite").parquet(f"{self.work}/state/batch_id={batch_id}")

            stats = rows.agg(F.max("total").alias("t"), F.max(second).alias("s")).first()
            total = stats.t if stats.t is not None else base_total
            seen = max([x for x in (last_second, stats.s) if x is not None], default=None)
            spark.createDataFrame([(total, seen)], "total long, last_second long") \
                .write.mode("overwrite").parquet(f"{self.work}/progress/batch_id={batch_id}")
        finally:
            rows.unpersist()


def run_monitored_word_count(spark: SparkSession, data_dir: str, work: str) -> None:
    """Process what the topic holds and stop; run again to resume from the checkpoint."""
    records = stream_table(spark, data_dir, "word_log")
    q = (records.writeStream.foreachBatch(MonitoredBatches(work))
         .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"streaming query failed: {q.exception()}")


def monitored_word_count_stream(spark: SparkSession, data_dir: str,
                                work: str | None = None) -> DataFrame:
    """Running count of each word per message, from the resumable stream."""
    work = work or work_dir(spark, "monitored_word_count")
    run_monitored_word_count(spark, data_dir, work)
    return spark.read.parquet(f"{work}/out").drop("batch_id")


def monitored_points(spark: SparkSession, work: str) -> DataFrame:
    """The metric points written by the stream in ``work``."""
    return spark.read.parquet(f"{work}/points").drop("batch_id")


def monitored_throughput(spark: SparkSession, work: str) -> DataFrame:
    """Messages per second written by the stream in ``work``; a second split over two
    batches is summed."""
    return (spark.read.parquet(f"{work}/throughput").groupBy("window_end")
            .agg(F.sum("records").cast("long").alias("records")))
