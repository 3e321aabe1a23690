"""Approximate summaries that merge across partitions.

``heavy_hitters`` finds every item making up at least a given share of all
rows. Each input partition is reduced to at most ``counters`` candidates
with the Misra-Gries rule (count locally, subtract the (k+1)-th largest
count, keep what stays positive), so the shuffle carries k rows per
partition whatever the number of distinct items. The merged summaries
undercount any item by at most N/(k+1); every item above the support is
therefore among the candidates whose merged count reaches
``support*N - N/(k+1)``, and there can be at most ``1/(support - 1/(k+1))`` of
those. That proven bound lets the candidates be broadcast for a second scan
that counts them exactly, so the reported counts carry no error at all.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _misra_gries(counters: int, col: str):
    def reduce_partition(batches):
        counts: pd.Series | None = None
        for pdf in batches:
            vc = pdf[col].value_counts(dropna=True)
            counts = vc if counts is None else counts.add(vc, fill_value=0)
            if len(counts) > 4 * counters:
                counts = _trim(counts, counters)
        if counts is None or counts.empty:
            return
        counts = _trim(counts, counters)
        yield pd.DataFrame({"item": counts.index.astype(object), "est": counts.values.astype("int64")})
    return reduce_partition


def _trim(counts: pd.Series, counters: int) -> pd.Series:
    if len(counts) <= counters:
        return counts
    kth = counts.nlargest(counters + 1).iloc[-1]
    out = counts - kth
    return out[out > 0]


def heavy_hitters(df: DataFrame, col: str, support: float = 0.01, counters: int = 2000,
                  total: Column | None = None) -> DataFrame:
    """Items of ``col`` (non-null) making up at least ``support`` of all non-null rows.

    Returns ``item`` and its exact count ``count``. ``total`` may supply the
    number of non-null rows as a column expression (a scalar subquery).
    """
    items = df.select(F.col(col).alias("item")).where(F.col("item").isNotNull())
    schema = T.StructType([T.StructField("item", items.schema["item"].dataType),
                           T.StructField("est", T.LongType())])
    summaries = items.mapInPandas(_misra_gries(counters, "item"), schema)
    n = total if total is not None else items.select(F.count(F.lit(1))).scalar()
    slack = n / F.lit(counters + 1)
    candidates = (summaries.groupBy("item").agg(F.sum("est").alias("est"))
                  .where(F.col("est") >= F.lit(support) * n - slack).select("item"))
    # At most 1 / (support - 1/(counters+1)) candidates: safe to broadcast.
    exact = (items.join(F.broadcast(candidates), "item")
             .groupBy("item").agg(F.count(F.lit(1)).alias("count")))
    return exact.where(F.col("count") >= F.lit(support) * n)
