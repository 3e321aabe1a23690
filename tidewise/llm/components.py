"""Connected components of large graphs, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_dir
from ..sources.sinks import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node that each node of ``edges`` (a, b) can reach: columns node and component.

    Every round hooks each node's neighbours to its smallest one, first the larger neighbours and then
    the smaller, until only stars are left; the number of rounds grows with the logarithm of the
    graph's size. A node's neighbours are never gathered: joins hand them its minimum. These minimums are
    written first, so that Spark can split the links of a node that has very many over several tasks.
    Each round is written to the shared folder. Loops and repeated edges change nothing; nodes without an
    edge to another node are left out.
    """
    spark = edges.sparkSession
    folder = work_dir(spark, "components")
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    level = 0
    while True:
        pairs.write.parquet(f"{folder}/{level}")
        pairs = spark.read.parquet(f"{folder}/{level}")
        level += 1
        ends = (pairs.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
                .unionAll(pairs.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))))
        tangled = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
        if tangled.where("up + down > 1").isEmpty():
            roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)
        both = pairs.unionAll(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root")), f"{folder}/{level}-least")
        large = stored(both.where("b > a").join(least, "a").where("b <> root")
                       .select(F.col("b").alias("a"), F.col("root").alias("b")).distinct(), f"{folder}/{level}-large")
        least = stored(large.groupBy("a").agg(F.min("b").alias("root")), f"{folder}/{level}-least-of-large")
        small = large.join(least, "a")
        pairs = (small.where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
                 .unionAll(small.select("a", F.col("root").alias("b"))).distinct())
