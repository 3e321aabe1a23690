"""Joins of two event streams, and of a stream with a changelog table.

- ``window_join``: many-to-many equi-join inside one tumbling window.
- ``pair_once_join``: each row waits in a one-slot buffer per side and pairs
  with the next row of the other side; batch form by run positions.
- ``expiring_join``: full outer join on key and time with a status column.
- ``changelog_table`` / ``table_lookup_join``: latest value per key, joined.
- ``asof_join``: each record sees the table version in force at its own time.
- ``zip_join``: the n-th row of one side with the n-th of the other.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.time import value_bucket
from .running import number_rows


def window_join(left: DataFrame, right: DataFrame, keys: Sequence[str], ts_left: str,
                ts_right: str, size: str) -> DataFrame:
    """Inner join of rows with equal keys in the same tumbling window.

    Adds ``window_end``. The window is part of the join key, so each task
    holds only the rows of one key and window, and on a stream the state of
    a window is released once the watermark passes its end.
    """
    lw = left.withColumn("_w", F.window(F.col(ts_left), size).end)
    rw = right.withColumn("_w", F.window(F.col(ts_right), size).end)
    return lw.join(rw, [*keys, "_w"], "inner").withColumnRenamed("_w", "window_end")


def pair_once_join(left: DataFrame, right: DataFrame, key: str, order: Sequence[str],
                   left_payload: Sequence[str], right_payload: Sequence[str],
                   bucket_width: int | None = None) -> DataFrame:
    """Pair rows of two sides by key, each row used at most once (batch form).

    Per key, in ``order``, a row waits in its side's slot; a newer row of the
    same side replaces it; a row of the other side takes the waiting row and
    empties the slot. Equivalently: cut the key's rows into runs wherever two
    neighbours come from the same side; within a run, the rows at odd
    positions pair with the row before them. Returns ``key``, ``l`` (struct of
    ``left_payload``) and ``r`` (struct of ``right_payload``).

    ``bucket_width`` slices the first ``order`` column (microseconds for a
    timestamp, units for a number) and segments each key by it: runs
    and positions are found per (key, bucket) by one window, and a small
    per-bucket table carries across buckets the last side, the last row and
    the parity of the run still open, so a key with very many rows is spread
    over as many tasks as it has buckets. Without it, a key's rows meet in one window.
    """
    def tag(df: DataFrame, side: int, payload: Sequence[str], other) -> DataFrame:
        return df.select(
            F.col(key), *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
            F.lit(side).alias("_side"),
            F.struct(*[F.col(c) for c in payload]).alias("l" if side == 0 else "r"),
            F.lit(None).cast(other).alias("r" if side == 0 else "l"))

    lschema = left.select(F.struct(*[F.col(c) for c in left_payload]).alias("s")).schema["s"].dataType
    rschema = right.select(F.struct(*[F.col(c) for c in right_payload]).alias("s")).schema["s"].dataType
    both = tag(left, 0, left_payload, rschema).unionByName(tag(right, 1, right_payload, lschema))
    first = F.col("_o0")
    if isinstance(both.schema["_o0"].dataType, (T.TimestampType, T.TimestampNTZType)):
        first = F.unix_micros(first.cast("timestamp"))
    bucket = F.floor(first / F.lit(bucket_width)) if bucket_width else F.lit(0)
    both = both.withColumn("_b", bucket.cast("long"))
    # The payload structs end the ordering so that ties in ``order`` resolve the
    # same way when a task is retried.
    okeys = ([F.col(f"_o{i}") for i in range(len(order))]
             + [F.col("_side"), F.col("l"), F.col("r")])
    w = Window.partitionBy(key, "_b").orderBy(*okeys)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(key, "_b")
    prev = F.lag("_side").over(w)
    rows_ = (both
             .withColumn("_idx", F.row_number().over(w))
             .withColumn("_brk", F.when(prev.isNull() | (prev == F.col("_side")), 1).otherwise(0))
             .withColumn("_prow", F.lag(F.struct("l", "r")).over(w)))
    rows_ = (rows_.withColumn("_lrun", F.sum("_brk").over(upto))
             .withColumn("_lpos", F.col("_idx") - F.max(F.when(F.col("_brk") == 1, F.col("_idx"))).over(upto)))
    if not bucket_width:
        return rows_.where(F.col("_lpos") % 2 == 1).select(
            key, F.coalesce("l", "_prow.l").alias("l"), F.coalesce("r", "_prow.r").alias("r"))
    rows_ = rows_.withColumn("_nruns", F.max("_lrun").over(whole))

    # One row per (key, bucket): first and last side, last row, row count and
    # the length of the run still open at the bucket's end.
    last = F.max_by(F.struct("_side", F.struct("l", "r").alias("row")), F.col("_idx"))
    summary = rows_.groupBy(key, "_b").agg(
        F.min_by("_side", F.col("_idx")).alias("_first_side"),
        last.alias("_last"),
        F.count(F.lit(1)).alias("_cnt"),
        F.max("_nruns").alias("_runs"),
        F.count(F.when(F.col("_lrun") == F.col("_nruns"), 1)).alias("_last_len"))
    kw = Window.partitionBy(key).orderBy("_b")
    summary = (summary
               .withColumn("_prev_last", F.lag("_last").over(kw))
               .withColumn("_cont", F.col("_prev_last").isNotNull()
                           & (F.col("_first_side") != F.col("_prev_last._side")))
               .withColumn("_anchor", ~F.col("_cont") | (F.col("_runs") > 1))
               .withColumn("_grp", F.sum(F.col("_anchor").cast("int")).over(
                   kw.rowsBetween(Window.unboundedPreceding, 0))))
    gw = Window.partitionBy(key, "_grp").orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    anchor_len = F.when(F.col("_runs") > 1, F.col("_last_len")).otherwise(F.col("_cnt"))
    summary = summary.withColumn(
        "_open", F.first(F.when(F.col("_anchor"), anchor_len), ignorenulls=True).over(gw)
        + F.coalesce(F.sum(F.when(~F.col("_anchor"), F.col("_cnt"))).over(gw), F.lit(0)))
    carry = summary.select(
        key, "_b",
        F.when(F.col("_cont"), F.lag("_open").over(kw)).otherwise(F.lit(0)).alias("_incoming"),
        F.col("_prev_last.row").alias("_prev_row"))

    joined = rows_.join(carry, [key, "_b"], "left")
    pos = F.when(F.col("_lrun") == 1, F.col("_incoming") + F.col("_lpos")).otherwise(F.col("_lpos"))
    partner = F.when(F.col("_idx") == 1, F.col("_prev_row")).otherwise(F.col("_prow"))
    paired = joined.where(pos % 2 == 1).withColumn("_partner", partner)
    return paired.select(F.col(key), F.coalesce(F.col("l"), F.col("_partner.l")).alias("l"),
                         F.coalesce(F.col("r"), F.col("_partner.r")).alias("r"))


def expiring_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer equi-join with ``status``: ``matched``, ``left_only`` or ``right_only``.

    ``keys`` include the shared event time, so on a stream each side's row
    stops waiting once the watermark passes its time. Both inputs are
    returned as structs ``l`` and ``r``.
    """
    lk = left.select(*keys, F.struct(*left.columns).alias("l"))
    rk = right.select(*keys, F.struct(*right.columns).alias("r"))
    cond = [lk[k] == rk[k] for k in keys]
    j = lk.join(rk, cond, "full_outer")
    status = (F.when(F.col("l").isNotNull() & F.col("r").isNotNull(), "matched")
              .when(F.col("l").isNotNull(), "left_only").otherwise("right_only"))
    return j.select(*[F.coalesce(lk[k], rk[k]).alias(k) for k in keys], status.alias("status"),
                    "l", "r")


def changelog_table(log: DataFrame, keys: Sequence[str], order: Sequence[str],
                    values: Sequence[str], keep_deletes: bool = False,
                    deleted_when: Column | None = None) -> DataFrame:
    """Latest row per key of a changelog; a null value deletes the key.

    One aggregation of ``max_by(values, order)`` (partial aggregation keeps a
    hot key from piling up in one task). Rows with a null key are ignored.
    """
    latest = F.max_by(F.struct(*[F.col(c) for c in values]), F.struct(*[F.col(c) for c in order]))
    has_key = functools.reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    table = (log.where(has_key)
             .groupBy(*keys).agg(latest.alias("_v")).select(*keys, "_v.*"))
    if keep_deletes:
        return table
    gone = deleted_when if deleted_when is not None else F.col(values[0]).isNull()
    return table.where(~gone)


def table_lookup_join(stream: DataFrame, table: DataFrame, left_keys: Sequence[str],
                      right_keys: Sequence[str]) -> DataFrame:
    """Inner join of each record to the table's current row; unknown keys yield nothing.

    The join strategy is left to adaptive execution: it broadcasts the table
    when its measured size is under the broadcast threshold, and otherwise
    runs a shuffle join that splits skewed key partitions.
    """
    cond = [stream[lk] == table[rk] for lk, rk in zip(left_keys, right_keys)]
    return stream.join(table, cond, "inner")


def asof_join(records: DataFrame, changes: DataFrame, *, key: str, record_time: str,
              change_time: str, change_order: str, payload: Sequence[str],
              change_tiebreak: str | None = None,
              bucket_us: int = 3_600_000_000, out: str = "version") -> DataFrame:
    """Attach to each record the latest change of its key at or before its time.

    ``records`` and ``changes`` share the key column ``key``. The version in
    force for a record is the change with the greatest
    (``change_time``, ``change_order``) with ``change_time <= record_time``; a
    change at the same time applies first. Adds struct ``out`` holding
    ``payload`` plus ``change_time`` and ``change_order`` (null when no change
    precedes the record). A null value inside the struct still counts as a
    version (a delete), because the struct itself is not null. Changes equal
    in time and order are ranked by ``change_tiebreak`` when given, so the
    answer is the same on every run and retry.

    Segmented, so no key is scanned by one task: records and changes are cut
    into time buckets of ``bucket_us``; within each (key, bucket) a window
    carries the last change forward, and a small table of each bucket's last
    change gives the version carried in from earlier buckets.
    """
    pay = F.struct(*[F.col(c) for c in payload], F.col(change_time).alias("change_time"),
                   F.col(change_order).alias("change_order"))
    pay_type = changes.select(pay.alias("p")).schema["p"].dataType
    rec_cols = [c for c in records.columns if c != key]
    rec_struct = F.struct(*[F.col(c) for c in rec_cols])
    rec_type = records.select(rec_struct.alias("x")).schema["x"].dataType

    ch = changes.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_k"), F.col(change_time).alias("_t"), F.lit(0).alias("_kind"),
        F.col(change_order).cast("long").alias("_o"),
        (F.col(change_tiebreak) if change_tiebreak else F.lit(None)).cast("long").alias("_o2"),
        pay.alias("_p"),
        F.lit(None).cast(rec_type).alias("_r"))
    rc = records.select(
        F.col(key).alias("_k"), F.col(record_time).alias("_t"), F.lit(1).alias("_kind"),
        F.lit(None).cast("long").alias("_o"), F.lit(None).cast("long").alias("_o2"),
        F.lit(None).cast(pay_type).alias("_p"),
        rec_struct.alias("_r"))
    both = ch.unionByName(rc).withColumn(
        "_b", F.floor(F.unix_micros("_t") / F.lit(bucket_us)).cast("long"))

    w = (Window.partitionBy("_k", "_b").orderBy("_t", "_kind", "_o", "_o2")
         .rowsBetween(Window.unboundedPreceding, 0))
    local = both.withColumn("_lp", F.last("_p", ignorenulls=True).over(w)).where(F.col("_kind") == 1)

    last_in_bucket = (both.groupBy("_k", "_b")
                      .agg(F.max_by("_p", F.when(F.col("_kind") == 0,
                                                 F.struct("_t", "_o", "_o2"))).alias("_bp")))
    cw = Window.partitionBy("_k").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = last_in_bucket.select("_k", "_b", F.last("_bp", ignorenulls=True).over(cw).alias("_cp"))

    joined = local.join(carry, ["_k", "_b"], "left")
    return joined.select(F.col("_k").alias(key), "_r.*",
                         F.coalesce(F.col("_lp"), F.col("_cp")).alias(out))


def zip_join(left: DataFrame, right: DataFrame, left_order: str, right_order: str, bucket_width: int) -> DataFrame:
    """Pair the n-th left row in ``left_order`` with the n-th right row in ``right_order``.

    Each side is numbered by a segmented running count (no single-task
    window), then the sides are equi-joined on the position ``pos``. The longer
    side's tail has no partner and gives no row. The sides' columns have different names.
    """
    def numbered(df: DataFrame, order: str) -> DataFrame:
        return number_rows(df, order=[order], bucket=value_bucket(order, bucket_width), out="pos")

    return numbered(left, left_order).join(numbered(right, right_order), "pos")
