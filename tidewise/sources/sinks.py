"""Sinks: tables, topics, labelled text lines and time-series points.

Batch writes go through ``DataFrameWriter``; on streams the same layouts are
written from ``foreachBatch`` into one folder per batch id, so a replayed
batch overwrites its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> str:
    """Write ``df`` as parquet, optionally partitioned by columns."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_with_quarantine(df: DataFrame, reason: Column, path: str,
                          partition_by: list[str] | None = None) -> tuple[str, str]:
    """Write valid rows and rejected rows (with their reason) in one pass.

    A single job writes both outputs as partitions ``status=valid`` and
    ``status=quarantine`` of ``path``; the input is scanned once.
    Returns the folders of the valid and the quarantined rows.
    """
    keys = ["status", *(partition_by or [])]
    tagged = (df.withColumn("reason", reason)
              .withColumn("status", F.when(F.col("reason").isNull(), F.lit("valid"))
                          .otherwise(F.lit("quarantine"))))
    # one task, or several for a large one, writes each partition: files follow the data's size
    write_table(tagged.hint("rebalance", *keys), path, keys)
    return f"{path}/status=valid", f"{path}/status=quarantine"


def read_valid(spark: SparkSession, path: str, columns: T.StructType) -> DataFrame:
    """The valid rows that ``write_with_quarantine`` put into ``path``, also if there are none."""
    schema = T.StructType([*columns.fields, T.StructField("status", T.StringType())])
    return spark.read.schema(schema).parquet(path).where("status = 'valid'").select(*columns.fieldNames())


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a table in ``path`` and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def to_topic_records(df: DataFrame, key: Column | str | None, value: Column | str,
                     topic: str) -> DataFrame:
    """String key/value records in the layout a topic writer takes; the key may be null."""
    k = F.lit(None).cast("string") if key is None else (F.col(key) if isinstance(key, str) else key)
    v = F.col(value) if isinstance(value, str) else value
    return df.select(F.lit(topic).alias("topic"), k.cast("string").alias("key"),
                     v.cast("string").alias("value"))


def sink_topic(df: DataFrame, key: Column | str | None, value: Column | str,
               target: str, topic: str = "out", bootstrap: str | None = None) -> None:
    """Publish records: to a Kafka topic when ``bootstrap`` is given, else to a parquet folder."""
    records = to_topic_records(df, key, value, topic)
    if bootstrap:
        (records.write.format("kafka").option("kafka.bootstrap.servers", bootstrap)
         .option("topic", topic).save())
    else:
        records.write.mode("append").parquet(target)


def labelled_lines(df: DataFrame, label: Column | str, value: Column | str,
                   prefix: str = ">>> ") -> Column:
    """``>>> label - value`` for each row, with ``null`` for a null value."""
    lab = F.col(label) if isinstance(label, str) else label
    val = F.col(value) if isinstance(value, str) else value
    return F.concat(F.lit(prefix), lab, F.lit(" - "), F.coalesce(val.cast("string"), F.lit("null")))


def sink_text(df: DataFrame, line: Column | str, path: str) -> str:
    """One text line per row, in a text folder."""
    col = F.col(line) if isinstance(line, str) else line
    df.select(col.alias("value")).write.mode("overwrite").text(path)
    return path


def idempotent_batch_writer(path: str, partition_by: list[str] | None = None):
    """A ``foreachBatch`` function that writes batch N into ``path/batch_id=N``.

    Re-running a batch after a failure overwrites that batch's folder, so the
    union of all folders holds each batch exactly once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        writer = batch.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{path}/batch_id={batch_id}")
    return write
