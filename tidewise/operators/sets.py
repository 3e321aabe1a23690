"""Merging inputs: union of one type, and connect of two types with a shared counter."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .running import number_rows


def union_streams(*dfs: DataFrame) -> DataFrame:
    """Merge inputs of one type by column name, keeping duplicates."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out


def connect_streams(left: DataFrame, right: DataFrame,
                    map_left: Callable[[DataFrame], DataFrame],
                    map_right: Callable[[DataFrame], DataFrame],
                    order: str | None = None, bucket: Column | None = None,
                    counter: str = "n") -> DataFrame:
    """Map each input its own way into one shape and merge them.

    With ``order`` and ``bucket``, rows are numbered 1..N across both inputs
    by ``order`` with one shared counter (a segmented running count).
    """
    merged = map_left(left).unionByName(map_right(right))
    if order is None:
        return merged
    return number_rows(merged, order=[order], bucket=bucket, out=counter)
