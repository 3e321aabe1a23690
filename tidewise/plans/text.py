"""Jobs over free text lines received from relays (``text_lines``).

Exact duplicate rows are resent copies and count once; the same text under
another ``line_id`` counts again. Tokens follow ``functions.text.tokens``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import slice_width, time_bucket
from ..operators import aggregates, rows, running
from ..sources import distinct_rows, read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_rows(read_table(spark, data_dir, "text_lines"))


def line_tokens_of(lines: DataFrame) -> DataFrame:
    return rows.tokenize(lines, "line", ["line_id", "received_time"])


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line split into lower-case words with 0-based positions."""
    return line_tokens_of(_lines(spark, data_dir)).select(
        "line_id", F.col("pos").cast("int"), "word")


def text_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each token over all lines, with the count also as text."""
    counts = aggregates.count_table(line_tokens_of(_lines(spark, data_dir)), ["word"])
    return counts.select("word", "count", F.col("count").cast("string").alias("count_text"))


def running_token_count(spark: SparkSession, data_dir: str,
                        bucket_us: int | None = None) -> DataFrame:
    """For every token occurrence, the occurrences of the same word so far,
    in (received_time, line_id, pos) order."""
    toks = line_tokens_of(_lines(spark, data_dir))
    bucket_us = bucket_us or slice_width(read_table(spark, data_dir, "text_lines"), "received_time", 100_000)
    out = running.running_count(toks, keys=["word"], order=["received_time", "line_id", "pos"],
                                bucket=time_bucket("received_time", bucket_us),
                                out="running_count")
    return out.select("line_id", F.col("pos").cast("int"), "word", "running_count")


def shout_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line upper-cased and prefixed with '>>> '."""
    lines = _lines(spark, data_dir).where(F.col("line").isNotNull())
    return rows.normalize_lines(lines, "line").select("line_id", "out")


def line_topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records for each line, keyed by its first character."""
    lines = _lines(spark, data_dir).where(F.col("line").isNotNull())
    return rows.key_by_initial(lines, "line").select("line_id", "key", F.col("line").alias("value"))


LINE_TOPIC_PUBLISH_SQL = """
SELECT DISTINCT line_id, substring(line, 1, 1) AS key, line AS value
FROM text_lines WHERE line IS NOT NULL
"""
