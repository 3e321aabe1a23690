"""Jobs over the word topic (``word_log``): one word per message.

Values are decoded as UTF-8 (invalid bytes become U+FFFD) and kept exactly:
no trimming, no case folding; the empty string is a word, a null value is
skipped. Arrival order is (timestamp, partition, offset). A few words make
up most messages, so per-word running counts are segmented by time slices
(``operators.running``) and per-word totals rely on partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import MINUTE_US, slice_width, time_bucket
from ..operators import aggregates, running, sketches
from ..sources import read_table
from ..sources.topic import scan_topic, topic_words

# Time slice of the running counts within one batch of a stream; whole tables measure theirs.
COUNT_BUCKET_US = MINUTE_US
ORDER = ["timestamp", "partition", "offset"]


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "word_log")


def topic_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with its position, key and value decoded to text."""
    return scan_topic(_log(spark, data_dir)).select(
        "partition", "offset", "timestamp", "key", "value")


def word_counts(words: DataFrame) -> DataFrame:
    return aggregates.count_table(words, ["word"])


def word_count_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per word; on a stream its changes form an update stream."""
    return word_counts(topic_words(_log(spark, data_dir))).select("word", "count")


def running_word_counts(words: DataFrame, bucket_us: int | None = None) -> DataFrame:
    """Per message, the count of messages with the same word so far (in arrival order)."""
    bucket = time_bucket("timestamp", bucket_us or slice_width(words, "timestamp"))
    return running.running_count(words, keys=["word"], order=ORDER, bucket=bucket, out="running_count")


def monitored_word_count(spark: SparkSession, data_dir: str,
                         bucket_us: int | None = None) -> DataFrame:
    """Running count of each word, one row per non-null message."""
    words = topic_words(_log(spark, data_dir))
    return running_word_counts(words, bucket_us).select(
        "partition", "offset", "word", "running_count")


def metric_points_of(words: DataFrame, bucket_us: int | None = None) -> DataFrame:
    """Two time-series points per message: ``counter`` (messages so far) and the
    word's own series (that word's messages so far), values as decimal text."""
    bucket = time_bucket("timestamp", bucket_us or slice_width(words, "timestamp"))
    per_word = running.running_count(words, keys=["word"], order=ORDER, bucket=bucket,
                                     out="word_count")
    both = running.running_count(per_word, order=ORDER, bucket=bucket, out="total", totals_from=words)
    points = F.array(
        F.struct(F.lit("counter").alias("series"), F.lit("counter").alias("measurement"),
                 F.col("total").cast("string").alias("value")),
        F.struct(F.lit("word").alias("series"), F.col("word").alias("measurement"),
                 F.col("word_count").cast("string").alias("value")))
    return both.select("partition", "offset", F.col("timestamp").alias("ts"),
                       F.inline(points)).select(
        "partition", "offset", "series", "measurement", "ts", "value")


def metric_points(spark: SparkSession, data_dir: str, bucket_us: int | None = None) -> DataFrame:
    """Counter and per-word points for every non-null message, stamped with its time."""
    return metric_points_of(topic_words(_log(spark, data_dir)), bucket_us)


def word_throughput_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per second, with zero for idle seconds between the first and the last."""
    words = topic_words(_log(spark, data_dir))
    return aggregates.throughput_series(words, "timestamp", 1).select("window_end", "records")


WORD_THROUGHPUT_SERIES_SQL = """
WITH c AS (SELECT epoch_us("timestamp") // 1000000 AS s, count(*) AS n FROM word_log
           WHERE value IS NOT NULL GROUP BY 1),
b AS (SELECT min(s) AS lo, max(s) AS hi FROM c)
SELECT make_timestamp((g.s + 1) * 1000000) AS window_end, coalesce(c.n, 0) AS records
FROM b, range(b.lo, b.hi + 1) g(s) LEFT JOIN c ON c.s = g.s
"""


def approx_word_heavy_hitters(spark: SparkSession, data_dir: str, support: float = 0.01,
                              counters: int = 2000) -> DataFrame:
    """Words making up at least ``support`` of all non-null messages, with their counts."""
    words = topic_words(_log(spark, data_dir))
    hh = sketches.heavy_hitters(words, "word", support, counters)
    return hh.select(F.col("item").alias("word"), F.col("count").alias("est_count"))
