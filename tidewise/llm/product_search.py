"""Exact search for the vectors with the highest inner products, in buckets of similar length.

No vector beats a query's present k-th score unless its bucket's longest vector could, at some cosine. That
cosine is the bucket's local threshold. Above 1, the whole bucket is skipped. Where thresholds are high,
each query looks up the few vectors that are close enough in its strongest coordinate; where they are low,
only too short vectors are left out. The products of what remains are then computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import work_dir
from ..sources.sinks import stored
from .batches import runs_of

BUCKET_ROWS = 8192
SHORTEST = 0.9  # of a bucket's longest vector
QUERY_ROWS = 16_384
BUCKETS_PER_CELL = 8
STEEP = 0.95  # local thresholds from which a coordinate leaves fewer vectors than their lengths do
_SLICE = 512
_NONE = np.iinfo(np.int64).max


class TopProducts:
    """The best ``k`` vectors so far for each query of a block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, least: np.ndarray, k: int):
        self.ids, self.vectors, self.least = ids, vectors, least  # least: scores that are reached for sure
        self.lengths = np.linalg.norm(vectors, axis=1)
        self.scores = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), _NONE)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Look through a bucket, whose vectors come in order of their ids."""
        lengths = np.linalg.norm(vectors, axis=1)
        longest = lengths.max()
        units = vectors / np.where(lengths > 0, lengths, 1)[:, None]
        orders: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for start in range(0, len(self.ids), _SLICE):
            rows = np.arange(start, min(start + _SLICE, len(self.ids)))
            wanted = np.maximum(self.least[rows], self.scores[rows, -1])
            reach = self.lengths[rows] * longest * (1 + 1e-9)
            rows, wanted, reach = (x[reach >= wanted] for x in (rows, wanted, reach))
            if not len(rows):
                continue
            local = np.where(wanted > 0, wanted / np.where(reach > 0, reach, 1), 0)
            steep = local >= STEEP
            for row, least, cosine in zip(rows[steep], wanted[steep], local[steep]):
                near = self._near(row, cosine, units, orders)
                self._verify(np.array([row]), np.array([least]), ids[near], vectors[near])
            if not steep.all():
                rows, wanted = rows[~steep], wanted[~steep]
                shortest = np.where(wanted > 0, wanted / np.where(self.lengths[rows] > 0, self.lengths[rows], 1), 0).min()
                long = lengths >= shortest * (1 - 1e-9)
                self._verify(rows, wanted, ids[long], vectors[long])

    def _near(self, row: int, cosine: float, units: np.ndarray, orders: dict) -> np.ndarray:
        """Vectors that may have ``cosine`` with a query, by its strongest coordinate; in order."""
        unit = self.vectors[row] / self.lengths[row]
        axis = int(np.abs(unit).argmax())
        if axis not in orders:
            order = np.argsort(units[:, axis], kind="stable")
            orders[axis] = order, units[order, axis]
        order, values = orders[axis]
        own, spread = unit[axis], np.sqrt(max(0.0, 1 - cosine**2) * max(0.0, 1 - unit[axis]**2))
        low = -1.0 if own <= -cosine else own * cosine - spread
        high = 1.0 if own >= cosine else own * cosine + spread
        return np.sort(order[np.searchsorted(values, low - 1e-7):np.searchsorted(values, high + 1e-7, "right")])

    def _verify(self, rows: np.ndarray, wanted: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        if not len(ids):
            return
        products = self.vectors[rows] @ vectors.T
        own = np.minimum(np.searchsorted(ids, self.ids[rows]), len(ids) - 1)
        same = ids[own] == self.ids[rows]
        products[same, own[same]] = -np.inf
        k, left = self.scores.shape[1], np.arange(len(rows))
        scores, found = np.full((len(rows), k), -np.inf), np.full((len(rows), k), _NONE)
        for place in range(min(k, len(ids))):
            best = products[left].argmax(axis=1)  # the first one of equal scores has the smallest id
            value = products[left, best]
            good = (value >= wanted[left]) & (value > -np.inf)
            left, best = left[good], best[good]
            if not len(left):
                break
            scores[left, place], found[left, place] = value[good], ids[best]
            products[left, best] = -np.inf
        scores, found = np.hstack([self.scores[rows], scores]), np.hstack([self.found[rows], found])
        order = np.lexsort((found, -scores), axis=1)[:, :k]
        self.scores[rows], self.found[rows] = (np.take_along_axis(x, order, axis=1) for x in (scores, found))


def _packed(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of rows that have equally many components, by id."""
    ids = table["vec_id"].to_numpy()
    order = np.argsort(ids)
    flat = table["embedding"].combine_chunks().flatten().to_numpy()
    return ids[order], flat.reshape(len(ids), -1)[order]


def _block(cell: int, longest: float, ids: np.ndarray, vectors: np.ndarray, least: np.ndarray | None = None,
           reach: float = 0.0) -> pa.RecordBatch:
    binary = [None if x is None else np.ascontiguousarray(x).tobytes() for x in (ids, vectors, least)]
    return pa.RecordBatch.from_arrays([pa.array([cell]), pa.array([vectors.shape[1]]), pa.array([longest]), pa.array([reach]),
                                       *(pa.array([x], pa.binary()) for x in binary)],
                                      names=["block", "size", "longest", "reach", "ids", "vectors", "least"])


_BLOCK = "block long, size long, longest double, reach double, ids binary, vectors binary, least binary"


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    for run in runs_of(batches, ["size"]):
        lengths, start = run["length"].to_numpy(), 0
        while start < len(run):
            end = min(start + BUCKET_ROWS, start + int(np.searchsorted(-lengths[start:], -SHORTEST * lengths[start], "right")))
            yield _block(number, float(lengths[start]), *_packed(run.slice(start, end - start)))
            number, start = number + 1, end


def _query_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for run in runs_of(batches, ["size", "block"]):
        ids, vectors = _packed(run)
        yield _block(run["block"][0].as_py(), np.inf, ids, vectors, np.full(len(ids), -np.inf))


def _searched(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[tuple[int, TopProducts]]:
    """Each cell's query block after a look through its buckets, the longest vectors first."""

    def rows() -> Iterator[dict]:
        for batch in batches:
            for at in range(batch.num_rows):
                yield {name: batch.column(name)[at].as_py() for name in batch.schema.names}

    for (block, _), cell in groupby(rows(), lambda row: (row["block"], row["part"])):
        best = None
        for row in cell:
            ids = np.frombuffer(row["ids"], dtype=np.int64)
            vectors = np.frombuffer(row["vectors"]).reshape(len(ids), -1)
            if row["least"] is not None:
                best = TopProducts(ids, vectors, np.frombuffer(row["least"]), k)
            else:
                best.add(ids, vectors)
        yield block, best


def _cells(asked: DataFrame, buckets: DataFrame, parts: int, folder: str) -> DataFrame:
    """Each query block beside the buckets that it may need, dealt to ``parts`` cells. Which block needs
    which length is written first: it is small, so that Spark sends it to the buckets."""
    needs = stored(asked.select("size", F.col("block").alias("asking"), "reach"), folder)
    near = (buckets.drop("reach").join(needs, "size").where("longest >= reach")
            .withColumn("part", F.pmod(F.xxhash64("block"), F.lit(parts))).drop("block").withColumnRenamed("asking", "block"))
    every = asked.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    columns = ["block", "part", "longest", "ids", "vectors", "least"]
    return (every.select(columns).unionByName(near.select(columns)).repartition("block", "part")
            .sortWithinPartitions("block", "part", F.col("least").isNull(), F.col("longest").desc()))


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner product with each query, the query's own vec_id left out.

    Args:
        vectors: ``vec_id`` (integer) and ``embedding`` (array of numbers); other columns are ignored.
        queries: the same columns.

    Returns query_id, rank (from 1), vec_id and score; equal scores go to the smaller vec_id, and a query
    gets fewer rows if there are fewer vectors. Vectors take no part if they or their ids are null, if they are
    empty, or if they hold null, infinite or NaN components. Only vectors with equally many components
    meet. Repeated ids count once. Products of whole numbers are exact below 2**53. No query or no vector
    gives no row.
    """
    spark = vectors.sparkSession
    folder = work_dir(spark, "top-products")

    def usable(rows: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
                .where(F.col("vec_id").isNotNull() & finite & (F.size("embedding") > 0)).dropDuplicates(["vec_id"])
                .withColumn("size", F.size("embedding").cast("long")))

    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))
    measured = stored(usable(vectors).withColumn("length", length), f"{folder}/vectors")
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), measured.count() // (16 * BUCKET_ROWS))
    order = ["size", F.col("length").desc(), "vec_id"]
    buckets = stored(measured.repartitionByRange(partitions, *order).sortWithinPartitions(*order).mapInArrow(_buckets, _BLOCK),
                     f"{folder}/buckets")
    asked = stored(usable(queries), f"{folder}/queries")
    groups = asked.count() // QUERY_ROWS + 1
    blocks = stored(asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(groups)) + F.col("size") * groups)
                    .repartition("block").sortWithinPartitions("size", "block").mapInArrow(_query_blocks, _BLOCK),
                    f"{folder}/blocks")

    def first_look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, best in _searched(batches, k):
            least = best.scores[:, -1]
            needed = np.where(least > 0, least / np.where(best.lengths > 0, best.lengths, 1), 0).min()
            yield _block(block, np.inf, best.ids, best.vectors, least, float(needed) * (1 - 1e-9))

    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, best in _searched(batches, k):
            row, place = np.nonzero(best.found < _NONE)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (best.ids[row], best.found[row, place], best.scores[row, place])],
                                             names=["query_id", "vec_id", "score"])

    longest = buckets.groupBy("size").agg(F.max_by("block", F.struct("longest", "block")).alias("block"))
    promising = _cells(blocks, buckets.join(longest, ["size", "block"]), 1, f"{folder}/first-needs")
    started = stored(promising.mapInArrow(first_look, _BLOCK), f"{folder}/started")
    count = buckets.count()
    parts = max(1, count // BUCKETS_PER_CELL, min(count, partitions // groups))
    found = _cells(started, buckets, parts, f"{folder}/needs").mapInArrow(results, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
