"""Readers for the raw tables, as batch tables or as file streams.

A table named ``name`` in folder ``data_dir`` is the parquet file or folder
``{data_dir}/{name}.parquet``. Reads always use the declared schema, so
column pruning and filter pushdown reach the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import SCHEMAS


# Bytes of a table's parquet files that one task handles where a job holds its share of the rows in memory.
TASK_BYTES = 8 << 20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of a raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """File-stream read of a raw table with its declared schema.

    If ``{data_dir}/{name}.parquet`` is a folder, new files dropped into it are
    picked up as they arrive; if it is one file, the stream watches ``data_dir``
    for that file name only.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact duplicate rows once. A hash aggregate on every column: the shuffle
    key is the whole row, so no single value can skew it."""
    return df.dropDuplicates()


def tasks_for(spark: SparkSession, data_dir: str, name: str) -> int:
    """How many tasks to spread a table's rows over, so that a task's share doesn't grow with the table."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    size = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(path).getLength()
    return max(spark.sparkContext.defaultParallelism, -(-size // TASK_BYTES))


def spread_by_hour(df: DataFrame, key: str, ts: str, tasks: int) -> DataFrame:
    """Each key's rows of one hour in one task, so that aggregates per key and window combine them before they are
    shuffled. Adds the column ``_hour``."""
    hours = df.withColumn("_hour", F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)))
    return hours.repartition(tasks, key, "_hour")


def event_date(col: str = "event_time"):
    """Date partition column for writes partitioned by event date."""
    return F.to_date(F.col(col))


def read_events(spark: SparkSession, path: str, name: str, fmt: str = "parquet",
                streaming: bool = False, **options: str) -> DataFrame:
    """Read raw events of table ``name`` stored at ``path`` in format ``fmt``
    (parquet, csv, json; gzip files are read as they are, one task per file)
    with the table's declared schema, as a batch table or as a file stream."""
    reader = spark.readStream if streaming else spark.read
    reader = reader.schema(SCHEMAS[name]).format(fmt)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(path)


def scan_lines(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Newline-delimited text files in a folder, one row per line (column ``line``);
    as a stream, files dropped into the folder are read as they arrive."""
    reader = spark.readStream if streaming else spark.read
    return reader.text(path).withColumnRenamed("value", "line")
