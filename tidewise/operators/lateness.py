"""Arrival-order watermarks and the rows a streaming window would drop.

A source's watermark when a row arrives is the largest event time seen
before it, minus the allowed disorder. Computed here as a segmented prefix
maximum over arrival order (see ``running``), for one feed or several feeds
advancing separately, so late rows can be routed to a side output in batch.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def prior_maxima(df: DataFrame, values: Mapping[str, Column], *, arrival: Column,
                 bucket_width: int) -> DataFrame:
    """For each row and each named value, the maximum over rows that arrived
    strictly before it (smaller ``arrival``, a numeric column expression).

    Rows are bucketed by ``arrival // bucket_width``; the maximum within the
    bucket comes from a range window, the maximum of all earlier buckets from
    a small per-bucket table.
    """
    names = list(values)
    staged = df.withColumn("_arr", arrival).withColumn(
        "_rb", F.floor(F.col("_arr") / F.lit(bucket_width)).cast("long"))
    for n in names:
        staged = staged.withColumn(f"_v_{n}", values[n])
    w = Window.partitionBy("_rb").orderBy("_arr").rangeBetween(Window.unboundedPreceding, -1)
    local = staged.select("*", *[F.max(f"_v_{n}").over(w).alias(f"_l_{n}") for n in names])
    totals = staged.groupBy("_rb").agg(*[F.max(f"_v_{n}").alias(f"_t_{n}") for n in names])
    cw = Window.orderBy("_rb").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select("_rb", *[F.max(f"_t_{n}").over(cw).alias(f"_c_{n}") for n in names])
    joined = local.join(carry, "_rb", "left")
    for n in names:
        joined = joined.withColumn(n, F.greatest(F.col(f"_l_{n}"), F.col(f"_c_{n}")))
    drop = ["_arr", "_rb"] + [f"_{p}_{n}" for n in names for p in ("v", "l", "c")]
    return joined.drop(*drop)


def minus_seconds(ts: Column, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) - F.lit(seconds * 1_000_000))


def arrival_watermark(df: DataFrame, event_time: Column, arrival_ts: str, delay_s: int,
                      bucket_us: int = 60_000_000, out: str = "watermark") -> DataFrame:
    """Watermark seen by each row: the greatest event time among rows with a
    strictly earlier ``arrival_ts``, minus ``delay_s``; null for the first rows."""
    with_max = prior_maxima(df, {"_m": event_time}, arrival=F.unix_micros(arrival_ts),
                            bucket_width=bucket_us)
    return with_max.withColumn(out, minus_seconds(F.col("_m"), delay_s)).drop("_m")


def late_rows(df: DataFrame, event_time: Column, arrival_ts: str, delay_s: int,
              bucket_us: int = 60_000_000) -> DataFrame:
    """Rows whose event time is earlier than the watermark at their arrival."""
    marked = arrival_watermark(df, event_time, arrival_ts, delay_s, bucket_us)
    return marked.where(event_time < F.col("watermark"))


def with_event_time(df: DataFrame, ts: Column, delay: str | None, out: str = "event_time") -> DataFrame:
    """Take event time from an expression and declare the disorder allowed.

    On a stream ``delay`` becomes the watermark (``"0 seconds"`` for input in
    event-time order); rows later than it are dropped by windows and joins
    downstream. On a batch table the watermark has no effect.
    """
    out_df = df.withColumn(out, ts)
    return out_df.withWatermark(out, delay) if delay and df.isStreaming else out_df
