"""Timeout alerts: inactivity per key, and starts without a matching end."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def next_event_time(times: DataFrame, keys: Sequence[str], ts: str, bucket_us: int,
                    out: str = "next_time") -> DataFrame:
    """Add the key's next larger time after ``ts`` (null for the last), without
    a window over a whole key.

    Times are cut into buckets of ``bucket_us``: the next time lies in the same
    bucket (a window per key and bucket) or is the first time of the key's
    next non-empty bucket (a window over the small table of bucket firsts,
    whose size per key is bounded by the time span, not the row count).
    ``times`` must hold distinct (keys, ts) rows.
    """
    keys = list(keys)
    staged = times.withColumn("_b", F.floor(F.unix_micros(ts) / F.lit(bucket_us)).cast("long"))
    local = staged.withColumn("_next", F.lead(ts).over(Window.partitionBy(*keys, "_b").orderBy(ts)))
    firsts = staged.groupBy(*keys, "_b").agg(F.min(ts).alias("_first"))
    following = firsts.select(
        *keys, "_b", F.lead("_first").over(Window.partitionBy(*keys).orderBy("_b")).alias("_nf"))
    both = local.join(following, [*keys, "_b"], "left")
    return (both.withColumn(out, F.coalesce(F.col("_next"), F.col("_nf")))
            .drop("_b", "_next", "_nf"))


def inactivity_alerts(df: DataFrame, keys: Sequence[str], ts: str, gap_us: int,
                      out: str = "alert_time", bucket_us: int = 60_000_000) -> DataFrame:
    """Alert at ``ts + gap`` after each event time of a key not followed within the gap.

    The next event time of the key must lie in ``(ts, ts + gap]`` to cancel
    the alert; the last event of every key alerts. The next time comes from
    ``next_event_time``, segmented by ``bucket_us`` so a busy key is spread
    over many tasks.
    """
    keys = list(keys)
    times = df.select(*keys, F.col(ts).alias("_t")).where(F.col("_t").isNotNull()).dropDuplicates()
    nxt = next_event_time(times, keys, "_t", bucket_us, out="_n")
    deadline = F.timestamp_micros(F.unix_micros("_t") + F.lit(gap_us))
    return (nxt.where(F.col("_n").isNull() | (F.col("_n") > deadline))
            .select(*keys, deadline.alias(out)))


def missing_end_alerts(rides: DataFrame, key: str, timeout_us: int,
                       out: str = "alert_time") -> DataFrame:
    """Each distinct (key, start_time) of a START with no END of the key in
    ``[start_time, start_time + timeout]``; an END that arrives first still counts.

    A left anti join on the key with the time range as extra condition.
    """
    starts = (rides.where(F.col("is_start")).select(key, "start_time").dropDuplicates())
    ends = (rides.where(~F.col("is_start") & F.col("end_time").isNotNull())
            .select(F.col(key).alias("_ek"), F.col("end_time").alias("_et")).dropDuplicates())
    limit = F.timestamp_micros(F.unix_micros(starts["start_time"]) + F.lit(timeout_us))
    cond = ((starts[key] == ends["_ek"]) & (ends["_et"] >= starts["start_time"])
            & (ends["_et"] <= limit))
    return (starts.join(ends, cond, "left_anti")
            .withColumn(out, F.timestamp_micros(F.unix_micros("start_time") + F.lit(timeout_us))))
