"""Running a caller's own logic on Spark.

- ``apply_scalar``: a vectorized per-row function (map, predicate, key
  selector, join result) as a pandas UDF.
- ``apply_flat_map``: a function from rows to any number of rows, per Arrow batch.
- ``apply_aggregate``: a mergeable accumulator (create, add, merge, finish)
  per key and window; partial accumulators are built inside each input task
  and only they are shuffled, so a hot key is pre-aggregated like a built-in.
- ``apply_window``: a function that sees the key, bounds and all rows of a window.

Logic with state and timers for each key runs on streams, see ``streaming.keyed``.
Built-in column expressions are always faster; these are for logic that
cannot be written as one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def apply_scalar(df: DataFrame, fn: Callable[..., pd.Series], cols: Sequence[str],
                 return_type: T.DataType | str, out: str) -> DataFrame:
    """Add column ``out`` = ``fn(*series)``, evaluated on Arrow batches."""
    udf = F.pandas_udf(fn, returnType=return_type)
    return df.withColumn(out, udf(*[F.col(c) for c in cols]))


def apply_flat_map(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame],
                   schema: T.StructType | str) -> DataFrame:
    """``fn`` maps a batch of input rows to any number of output rows."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = fn(pdf)
            if out is not None and len(out):
                yield out
    return df.mapInPandas(run, schema)


@dataclass
class Accumulator:
    """A mergeable aggregate, written over pandas group-bys so that one call
    handles every group of a batch.

    - ``create``: what every group starts from, as a dict of state column to value;
    - ``add(groups)``: the state of each group of input rows (a ``DataFrameGroupBy``);
    - ``merge(groups)``: the combined state of each group of state rows;
    - ``finish(states)``: the result columns from the final states.

    ``state`` declares the state columns, which Spark shuffles as ordinary
    typed columns. A reduce is the case where ``add`` and ``merge`` agree.
    """
    state: T.StructType
    create: dict
    add: Callable[[Any], pd.DataFrame]
    merge: Callable[[Any], pd.DataFrame]
    finish: Callable[[pd.DataFrame], pd.DataFrame]


def _grouped(states: pd.DataFrame, group_cols: list[str]):
    return states.groupby(group_cols, sort=False, dropna=False)


def partial_states(df: DataFrame, keys: Sequence[str], acc: Accumulator, held_states: int = 200_000) -> DataFrame:
    """States of the groups of (keys, ``window_end``), few for each group and input task.

    A task merges the states it holds once there are more than ``held_states``, and gives them out if that leaves more than half.
    """
    group_cols, state_cols = [*keys, "window_end"], acc.state.fieldNames()

    def combined(parts: list[pd.DataFrame]) -> pd.DataFrame:
        return acc.merge(_grouped(pd.concat(parts, ignore_index=True), group_cols)).reset_index()[group_cols + state_cols]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts, held = [], 0
        for pdf in batches:
            if len(pdf):
                parts.append(acc.add(_grouped(pdf, group_cols)).reset_index())
                held += len(parts[-1])
            if held > held_states:
                parts = [combined(parts)]
                held = len(parts[0])
                if held > held_states // 2:
                    yield parts.pop()
                    held = 0
        if parts:
            yield combined(parts)

    return df.mapInPandas(run, T.StructType([df.schema[c] for c in group_cols] + list(acc.state.fields)))


def _per_group(states: DataFrame, group_cols: list[str], function: Callable[[pd.DataFrame], pd.DataFrame],
               schema: T.StructType) -> DataFrame:
    n_parts = int(states.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = states.repartition(n_parts, *group_cols).sortWithinPartitions(*group_cols)
    return ordered.mapInPandas(lambda batches: map(function, whole_groups(batches, group_cols)), schema)


def merged_states(states: DataFrame, keys: Sequence[str], acc: Accumulator) -> DataFrame:
    """One state for each group; more rows can be added to it later."""
    group_cols, columns = [*keys, "window_end"], states.columns
    return _per_group(states, group_cols, lambda rows: acc.merge(_grouped(rows, group_cols)).reset_index()[columns], states.schema)


def finished_states(states: DataFrame, keys: Sequence[str], acc: Accumulator, out_schema: T.StructType) -> DataFrame:
    """The results of all groups: their states are merged, along with what every group starts from."""
    group_cols, state_cols = [*keys, "window_end"], acc.state.fieldNames()

    def finish(pdf: pd.DataFrame) -> pd.DataFrame:
        first = pdf.drop_duplicates(group_cols).assign(**acc.create).astype(pdf.dtypes.to_dict())
        whole = acc.merge(_grouped(pd.concat([first, pdf], ignore_index=True), group_cols)).reset_index()
        done = acc.finish(whole[state_cols])
        return pd.concat([whole[group_cols].reset_index(drop=True), done.reset_index(drop=True)], axis=1)[out_schema.fieldNames()]

    return _per_group(states, group_cols, finish, out_schema)


def apply_aggregate(df: DataFrame, keys: Sequence[str], window: Column, acc: Accumulator,
                    out_schema: T.StructType) -> DataFrame:
    """Aggregate each (keys, window) with ``acc``; ``window`` is a window struct column.

    Partial states are built inside each input task (``add`` per batch, then
    ``merge`` over the task's batches), so only few state rows per group and
    task are shuffled; a second pass merges them and calls ``finish``.
    ``out_schema`` lists the keys, ``window_end`` and the finished columns.
    """
    staged = df.withColumn("_w", window).withColumn("window_end", F.col("_w.end")).drop("_w")
    return finished_states(partial_states(staged, keys, acc), keys, acc, out_schema)


def whole_groups(batches: Iterator[pd.DataFrame], group_cols: list[str]) -> Iterator[pd.DataFrame]:
    """Regroup sorted batches so that none ends within a group.

    The pieces of a group that spans many batches are kept apart and joined once.
    """
    held: list[pd.DataFrame] = []
    for pdf in batches:
        if not len(pdf):
            continue
        edge = [held[-1].tail(1)] if held else []
        group = pd.concat([*edge, pdf]).groupby(group_cols, sort=False, dropna=False).ngroup().to_numpy()
        last = group[len(edge):] == group[-1]
        if not last.all() or group[0] != group[-1]:
            done = [*held, pdf[~last]]
            held = []
            yield pd.concat(done, ignore_index=True)
        held.append(pdf[last])
    if held:
        yield pd.concat(held, ignore_index=True)


def map_groups(df: DataFrame, group_cols: Sequence[str],
               fn: Callable[[tuple, pd.DataFrame], dict | pd.DataFrame | None],
               schema: T.StructType, with_keys: bool = True) -> DataFrame:
    """Call ``fn(group_key, rows)`` for every group and collect what it returns.

    Rows are hash-partitioned by the group columns and sorted within each
    partition, and one Python worker walks the partition batch by batch,
    carrying a group that straddles two Arrow batches into the next one. This
    keeps the per-group cost to a pandas slice instead of one Arrow round
    trip per group. With ``with_keys=False`` the rows handed to ``fn`` leave
    out the group columns (dropped once per batch, not once per group).
    """
    group_cols = list(group_cols)
    names = schema.fieldNames()
    n_parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def emit(pdf: pd.DataFrame, out: list) -> None:
        if not len(pdf):
            return
        # Rows arrive sorted by group, so groups are contiguous runs: cut at
        # the run boundaries instead of hashing every row again.
        gid = pdf.groupby(group_cols, sort=False, dropna=False).ngroup().to_numpy()
        cuts = np.flatnonzero(gid[1:] != gid[:-1]) + 1
        starts = np.concatenate(([0], cuts))
        ends = np.concatenate((cuts, [len(pdf)]))
        key_cols = [pdf[c].to_numpy() for c in group_cols]
        rows_all = pdf if with_keys else pdf.drop(columns=group_cols)
        for a, b in zip(starts, ends):
            gk = tuple(k[a] for k in key_cols)
            res = fn(gk, rows_all.iloc[a:b])
            if res is None:
                continue
            if isinstance(res, dict):
                out.append(res)
            else:
                out.extend(res.to_dict("records"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in whole_groups(batches, group_cols):
            out: list = []
            emit(whole, out)
            if out:
                yield pd.DataFrame(out, columns=names)

    # An explicit partition count keeps the Python work spread over tasks
    # instead of being coalesced into a few when the shuffle is small.
    ordered = (df.repartition(n_parts, *[F.col(c) for c in group_cols])
               .sortWithinPartitions(*group_cols))
    return ordered.mapInPandas(run, schema)


def apply_window(df: DataFrame, keys: Sequence[str], window: Column,
                 fn: Callable[[tuple, tuple, pd.DataFrame], pd.DataFrame | dict],
                 schema: T.StructType | str) -> DataFrame:
    """Call ``fn(key, (start, end), rows)`` once per key and window with all its rows.

    The function needs every row of its window at once, so a window is the
    unit of work; prefer ``apply_aggregate`` when the logic is mergeable.
    """
    keys = list(keys)
    staged = (df.withColumn("_w", window).withColumn("window_start", F.col("_w.start"))
              .withColumn("window_end", F.col("_w.end")).drop("_w"))

    def run(gk: tuple, pdf: pd.DataFrame) -> pd.DataFrame | dict:
        return fn(gk[:len(keys)], gk[len(keys):], pdf)

    return map_groups(staged, [*keys, "window_start", "window_end"], run,
                      schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema),
                      with_keys=False)
