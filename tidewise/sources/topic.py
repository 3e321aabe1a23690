"""Partitioned message logs (topics).

Records carry ``key`` and ``value`` as bytes plus their position
(``partition``, ``offset``) and producer ``timestamp``, the layout of Spark's
Kafka source. A parquet table with that layout stands in for the live topic;
the same functions apply to ``spark.readStream.format("kafka")``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import TOPIC_RECORDS


def utf8_text(col: str | Column) -> Column:
    """Bytes as UTF-8 text; each invalid sequence becomes U+FFFD, null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def scan_topic(records: DataFrame) -> DataFrame:
    """Decode keys and values to text and keep each record's position.

    Nothing is filtered or deduplicated: a resent message appears at each of
    its offsets.
    """
    return records.select(
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("long").alias("offset"),
        F.col("timestamp"),
        utf8_text("key").alias("key"),
        utf8_text("value").alias("value"),
    )


def read_kafka(spark: SparkSession, bootstrap: str, topic: str,
               starting_offsets: str = "earliest", streaming: bool = True) -> DataFrame:
    """Read a live topic with Spark's Kafka source (needs the connector on the classpath).

    On a stream the starting offsets only apply to a new query; a resumed
    query continues from the offsets stored in its checkpoint.
    """
    reader = spark.readStream if streaming else spark.read
    df = (reader.format("kafka")
          .option("kafka.bootstrap.servers", bootstrap)
          .option("subscribe", topic)
          .option("startingOffsets", starting_offsets)
          .load())
    return df.select([F.col(f.name) for f in TOPIC_RECORDS.fields if f.name != "timestamp_type"]
                     + [F.col("timestampType").alias("timestamp_type")])


def topic_words(records: DataFrame) -> DataFrame:
    """One word per message: the decoded value, untrimmed; null values skipped."""
    return (scan_topic(records)
            .withColumnRenamed("value", "word")
            .where(F.col("word").isNotNull()))
