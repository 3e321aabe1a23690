"""Aggregations: event-time windows, window winners, count tables and throughput.

All of them are hash aggregates with a partial (map-side) step, so a hot key
is combined inside each input task before the shuffle and never lands whole
in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.time import sliding, tumbling


def tumbling_agg(df: DataFrame, ts: str, size: str, keys: Sequence[str],
                 *aggs: Column) -> DataFrame:
    """Per-key aggregates over tumbling windows; adds ``window_end``."""
    return (df.groupBy(tumbling(ts, size).alias("window"), *keys).agg(*aggs)
            .withColumn("window_end", F.col("window.end")).drop("window"))


def sliding_agg(df: DataFrame, ts: str, size: str, slide: str, keys: Sequence[str],
                *aggs: Column) -> DataFrame:
    """Per-key aggregates over sliding windows (each row counts in size/slide windows)."""
    return (df.groupBy(sliding(ts, size, slide).alias("window"), *keys).agg(*aggs)
            .withColumn("window_end", F.col("window.end")).drop("window"))


def window_argmax(df: DataFrame, group: Sequence[str], by: str, key: str,
                  out_by: str | None = None) -> DataFrame:
    """Per ``group``, the row with the largest ``by``; ties go to the smallest ``key``.

    One aggregation of ``min(struct(-by, key))``: ordering on the negated
    measure and then the key gives the winner without a sort or a second join.
    ``by`` must be numeric.
    """
    best = F.min(F.struct((-F.col(by)).alias("neg"), F.col(key).alias("k"))).alias("best")
    return (df.groupBy(*group).agg(best)
            .select(*group, F.col("best.k").alias(key), (-F.col("best.neg")).alias(out_by or by)))


def count_table(df: DataFrame, keys: Sequence[str], out: str = "count") -> DataFrame:
    """Rows per key; on a stream in ``update`` mode each changed key is one update per batch."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def throughput_series(df: DataFrame, ts: str, interval_s: int = 1,
                      out: str = "records") -> DataFrame:
    """Records per epoch-aligned interval, labelled by interval end, with zeros for idle intervals.

    The intervals run from the first holding a record to the last. The zero
    rows come from a generated range whose length is the time span divided by
    the interval, independent of the number of records.
    """
    width = F.lit(interval_s * 1_000_000)
    idx = F.floor(F.unix_micros(F.col(ts)) / width).cast("long")
    counts = df.select(idx.alias("_i")).groupBy("_i").agg(F.count(F.lit(1)).alias(out))
    span = counts.agg(F.min("_i").alias("lo"), F.max("_i").alias("hi"))
    # Spread generation over many rows: first whole blocks of 4096 intervals,
    # then the intervals inside each block.
    block = 4096
    blocks = span.select(F.explode(F.sequence(F.floor(F.col("lo") / block),
                                              F.floor(F.col("hi") / block))).alias("_b"),
                         "lo", "hi")
    every = (blocks.repartition("_b")
             .select(F.explode(F.sequence(F.greatest(F.col("_b") * block, F.col("lo")),
                                          F.least(F.col("_b") * block + block - 1, F.col("hi"))))
                     .alias("_i")))
    filled = every.join(counts, "_i", "left")
    return filled.select(
        F.timestamp_micros((F.col("_i") + 1) * width).alias("window_end"),
        F.coalesce(F.col(out), F.lit(0)).cast("long").alias(out))


def window_contents(df: DataFrame, ts: str, size: str, value: Column, order: str,
                    keys: Sequence[str] = ()) -> DataFrame:
    """Every value of each window as one text line ``"v1 v2 ... "`` in ``order``.

    A partial ``collect_list`` runs before the shuffle and each window's list
    is sorted once after it. The output row holds the whole window, so one
    window must fit in a task.
    """
    item = F.struct(F.col(order).alias("o"), value.cast("string").alias("t"))
    listed = tumbling_agg(df, ts, size, keys, F.sort_array(F.collect_list(item)).alias("items"))
    return listed.select(*keys, "window_end", F.array_join(
        F.transform("items", lambda x: F.concat(x["t"], F.lit(" "))), "").alias("contents"))
