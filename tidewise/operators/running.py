"""Running aggregates in arrival order: one row out per row in.

A running count, sum or maximum over ``order`` (per key or over the whole
input) is a prefix scan. A plain ``Window.partitionBy(key).orderBy(order)``
sends every row of a key, or of the whole input, to one task. Here the scan is
segmented instead:

1. rows are cut into buckets by a column that grows with ``order`` (a block of
   sequence numbers, or a slice of time);
2. each (key, bucket) is scanned by its own window task;
3. the per-(key, bucket) totals form a small table whose size is bounded by
   the number of buckets, not of rows; a window over it gives each bucket the
   total of all earlier buckets (the carry);
4. carry and local prefix are joined on (key, bucket) and combined.

A hot key is thereby split over as many tasks as it has buckets, and the
data side of the step-4 join keeps the partitioning of step 2 (no second
shuffle of the rows). Adaptive execution broadcasts the carry table when its
measured size is small and shuffles it otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGGS = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def running_aggregate(df: DataFrame, value: Column | str | None, *, keys: Sequence[str] = (),
                      order: Sequence[str | Column], bucket: Column, how: str = "sum",
                      out: str = "running", strict_by: str | None = None,
                      totals_from: DataFrame | None = None) -> DataFrame:
    """Add column ``out``: the running ``how`` of ``value`` per ``keys`` in ``order``.

    ``bucket`` must never decrease along ``order`` within a key. ``how`` is
    ``count`` (``value`` ignored), ``sum`` (nulls add 0), ``max`` or ``min``.
    The frame includes the current row, unless ``strict_by`` names a numeric
    column: then it holds only rows whose ``strict_by`` is strictly smaller
    (rows tied with the current one are left out). Keys must not be null.
    ``totals_from`` is a table of the same rows that is cheaper to read again, if
    ``df`` comes from joins.
    """
    agg = _AGGS[how]
    keys = list(keys)
    if how == "count":
        val = F.lit(1).cast("long")
    elif how == "sum":
        v = F.col(value) if isinstance(value, str) else value
        val = F.coalesce(v, F.lit(0))
    else:
        val = F.col(value) if isinstance(value, str) else value
    staged = df.withColumn("_rv", val).withColumn("_rb", bucket)
    parts = [*keys, "_rb"]

    local_w = Window.partitionBy(*parts)
    if strict_by is not None:
        local_w = local_w.orderBy(F.col(strict_by)).rangeBetween(Window.unboundedPreceding, -1)
    else:
        local_w = local_w.orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, 0)
    local = staged.withColumn("_rl", agg("_rv").over(local_w))

    # A second, column-pruned pass with partial aggregation: it reads only the
    # key, order and value columns and shuffles one row per (key, bucket) and task.
    if totals_from is not None:
        staged = totals_from.withColumn("_rv", val).withColumn("_rb", bucket)
    totals = staged.groupBy(*parts).agg(agg("_rv").alias("_rt"))
    carry_w = (Window.partitionBy(*keys) if keys else Window).orderBy("_rb").rowsBetween(
        Window.unboundedPreceding, -1)
    carry = totals.select(*parts, agg("_rt").over(carry_w).alias("_rc"))

    joined = local.join(carry, parts, "left")
    if how in ("sum", "count"):
        result = F.coalesce(F.col("_rc"), F.lit(0)) + F.coalesce(F.col("_rl"), F.lit(0))
    elif how == "max":
        result = F.greatest(F.col("_rc"), F.col("_rl"))
    else:
        result = F.least(F.col("_rc"), F.col("_rl"))
    return joined.withColumn(out, result).drop("_rv", "_rb", "_rl", "_rc")


def running_count(df: DataFrame, *, keys: Sequence[str] = (), order: Sequence[str | Column],
                  bucket: Column, out: str = "running_count",
                  totals_from: DataFrame | None = None) -> DataFrame:
    """Count of rows of the same key up to and including this one (1, 2, 3, ...)."""
    return running_aggregate(df, None, keys=keys, order=order, bucket=bucket, how="count", out=out,
                             totals_from=totals_from)


def running_sum(df: DataFrame, value: str | Column, *, keys: Sequence[str] = (),
                order: Sequence[str | Column], bucket: Column,
                out: str = "running_sum") -> DataFrame:
    """Sum of ``value`` over rows of the same key up to and including this one; nulls add 0."""
    return running_aggregate(df, value, keys=keys, order=order, bucket=bucket, how="sum", out=out)


def global_running_total(df: DataFrame, value: str | Column, *, order: Sequence[str | Column],
                         bucket: Column, out: str = "running_total") -> DataFrame:
    """Running sum over the whole input in ``order``, without a single-task stage."""
    return running_aggregate(df, value, keys=(), order=order, bucket=bucket, how="sum", out=out)


def number_rows(df: DataFrame, *, keys: Sequence[str] = (), order: Sequence[str | Column],
                bucket: Column, out: str = "n") -> DataFrame:
    """Number rows 1, 2, 3 ... per key in ``order`` (a global row number if no keys)."""
    return running_count(df, keys=keys, order=order, bucket=bucket, out=out)


def prior_max(df: DataFrame, value: str | Column, *, by: str, bucket: Column,
              keys: Sequence[str] = (), out: str = "prior_max") -> DataFrame:
    """Largest ``value`` among rows whose numeric ``by`` is strictly smaller (null if none)."""
    return running_aggregate(df, value, keys=keys, order=[by], bucket=bucket, how="max",
                             out=out, strict_by=by)
