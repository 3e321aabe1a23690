"""Join embeddings by cosine similarity, in epsilon grid order.

On unit vectors, a cosine of s is a distance of sqrt(2 - 2 s), here called reach. Vectors are sorted by
the cells of a grid of that width on their leading principal dimensions and cut into blocks. Only
blocks of one label whose boxes lie within reach are joined, and such a join halves both sequences
again and again, leaving out halves that are too far apart, before it compares vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_dir
from .batches import drawn, runs_of
from .components import connected_components

LEADING = 8
LEAF = 128


def _principal_axes(sample: np.ndarray) -> np.ndarray:
    """Axes of most variance first, as columns; any rotation gives the same links."""
    return np.linalg.eigh(np.cov(sample, rowvar=False).reshape(sample.shape[1], -1))[1][:, ::-1]


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # so that no square overflows
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().astype(float).reshape(len(column), -1)


def join_intervals(a: np.ndarray, b: np.ndarray, near_a: np.ndarray, near_b: np.ndarray, least: float,
                   reach: float) -> np.ndarray:
    """Which vectors of two intervals have a cosine of ``least`` or more. ``near_a`` and ``near_b`` hold
    their leading coordinates."""
    linked = np.zeros((len(a), len(b)), dtype=bool)
    pending = [(0, len(a), 0, len(b))]
    while pending:
        i, j, k, m = pending.pop()
        gap = np.maximum(0, np.maximum(near_a[i:j].min(0) - near_b[k:m].max(0), near_b[k:m].min(0) - near_a[i:j].max(0)))
        if gap @ gap > reach * reach:
            continue
        if j - i <= LEAF and m - k <= LEAF:
            linked[i:j, k:m] = a[i:j] @ b[k:m].T >= least
        elif j - i >= m - k:
            middle = (i + j) // 2
            pending += [(i, middle, k, m), (middle, j, k, m)]
        else:
            middle = (k + m) // 2
            pending += [(i, j, k, middle), (i, j, middle, m)]
    return linked


def _roots(linked: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector of both sides, the smallest id that links lead to."""
    top = np.iinfo(np.int64).max
    while True:
        left = np.minimum(a, np.where(linked, b, top).min(axis=1))
        right = np.minimum(b, np.where(linked, left[:, None], top).min(axis=0))
        if (left == a).all() and (right == b).all():
            return a, b
        a, b = left, right


def similar_embeddings(vectors: DataFrame, least: float = 0.98, block_rows: int = 1024,
                       sample_rows: int = 4000) -> DataFrame:
    """Link vectors of equal ``label`` whose cosine is at least ``least``, and group them.

    Args:
        vectors: ``vec_id`` (integer), ``label`` and ``embedding`` (array of numbers); other columns
            are ignored.
        sample_rows: the principal dimensions are fitted on about so many vectors, drawn by a hash of
            their id. They decide how much is compared, never what is linked.

    Returns one row per distinct vec_id: vec_id, n_links (other vectors linked directly), component_id
    (the smallest vec_id that links lead to, itself included) and kept (vec_id = component_id). A vector
    links with nothing if its label is null or if it is null, empty, zero or holds null, infinite or NaN
    components; so do vectors of different lengths. Repeated rows count once. Equal vectors are compared
    once, as one. An empty table gives no row.
    """
    spark = vectors.sparkSession
    folder = work_dir(spark, "grid-join")
    reach = float(np.sqrt(max(0.0, 2 - 2 * least))) + 1e-9
    source = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label",
                            F.col("embedding").cast("array<double>").alias("embedding")).dropDuplicates(["vec_id"])
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = source.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False))
                          & F.exists("embedding", lambda x: x != 0)).withColumn(
        "embedding", F.transform("embedding", lambda x: x + F.lit(0.0)))  # -0.0 becomes 0.0
    usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("class_id"), F.count("*").alias("copies")).withColumn(
        "length", F.size("embedding")).write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")

    axes = {}
    sample = drawn(classes, "class_id", sample_rows).select("embedding").toArrow()
    sizes = np.array([len(v) for v in sample["embedding"]])
    for size in np.unique(sizes):
        chosen = sample["embedding"].take(pa.array(np.flatnonzero(sizes == size))).combine_chunks()
        if len(chosen) > 1:
            axes[int(size)] = _principal_axes(_unit(_matrix(chosen)))[:, :LEADING]

    def leading(unit: np.ndarray) -> np.ndarray:
        axis = axes.get(unit.shape[1])
        return unit[:, :LEADING] if axis is None else unit @ axis

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("length").to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                own = np.floor(leading(_unit(_matrix(part.column("embedding")))) / reach).astype(np.int32)
                yield part.append_column("cell", pa.array(list(own), pa.list_(pa.int32())))

    kind = classes.schema["label"].dataType.simpleString()
    columns = f"label {kind}, embedding array<double>, class_id long, copies long, length int"
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (classes.select("label", "embedding", "class_id", "copies", "length")
               .mapInArrow(cells, f"{columns}, cell array<int>")
               .repartitionByRange(partitions, "label", "length", "cell", "class_id")
               .sortWithinPartitions("label", "length", "cell", "class_id"))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for run in runs_of((b.drop_columns(["cell"]) for b in batches), ["label", "length"]):
            for start in range(0, len(run), block_rows):
                part = run.slice(start, block_rows).combine_chunks()
                unit = _unit(_matrix(part["embedding"].combine_chunks()))
                near = leading(unit)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), part["label"].combine_chunks().slice(0, 1), pa.array([unit.shape[1]]),
                     pa.array([near.min(0).tolist()]), pa.array([near.max(0).tolist()]),
                     pa.array([part["class_id"].to_numpy().tobytes()], pa.binary()),
                     pa.array([part["copies"].to_numpy().tobytes()], pa.binary()), pa.array([unit.tobytes()], pa.binary())],
                    names=["block", "label", "length", "low", "high", "ids", "copies", "vectors"])
                number += 1

    ordered.mapInArrow(blocks, f"block long, label {kind}, length long, low array<double>, high array<double>, "
                               "ids binary, copies binary, vectors binary").write.parquet(f"{folder}/blocks")
    stored = spark.read.parquet(f"{folder}/blocks")

    def within_reach(low_a, high_a, low_b, high_b):
        return F.expr(f"aggregate(sequence(0, size({low_a}) - 1), 0D, (s, i) -> s + pow(greatest(0D, "
                      f"{low_b}[i] - {high_a}[i], {low_a}[i] - {high_b}[i]), 2)) <= {reach * reach!r}")

    boxes = stored.select("block", "label", "length", "low", "high", F.shiftright("block", 32).alias("part"))
    parts = boxes.groupBy("label", "length", "part").agg(
        F.array(*[F.min(F.get("low", F.lit(i))) for i in range(LEADING)]).alias("low"),
        F.array(*[F.max(F.get("high", F.lit(i))) for i in range(LEADING)]).alias("high"))
    parts = parts.select("label", "length", "part", *[F.filter(c, lambda x: x.isNotNull()).alias(c) for c in ("low", "high")])
    other = parts.select("label", "length", *[F.col(c).alias(f"{c}_b") for c in ("part", "low", "high")])
    near_parts = (parts.join(other, ["label", "length"]).where("part <= part_b")
                  .where(within_reach("low", "high", "low_b", "high_b")).select("label", "length", "part", "part_b"))
    second = boxes.select("label", "length", *[F.col(c).alias(f"{c}_b") for c in ("part", "block", "low", "high")])
    pairs = (boxes.join(near_parts, ["label", "length", "part"]).join(second, ["label", "length", "part_b"])
             .where("block <= block_b").where(within_reach("low", "high", "low_b", "high_b")).select("block", "block_b"))
    payload = stored.select("block", "length", "ids", "copies", "vectors")
    second = stored.select(*[F.col(c).alias(f"{c}_b") for c in ("block", "ids", "copies", "vectors")])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = {c: batch.column(c)[at].as_py() for c in batch.schema.names}
                ids, copies, units = ([np.frombuffer(row[c + s], kind) for s in ("", "_b")]
                                      for c, kind in (("ids", np.int64), ("copies", np.int64), ("vectors", float)))
                a, b = (u.reshape(-1, row["length"]) for u in units)
                linked = join_intervals(a, b, leading(a), leading(b), least, reach)
                same = row["block"] == row["block_b"]
                if same:
                    np.fill_diagonal(linked, False)
                roots = _roots(linked, *ids)
                for side, found in ((0, linked),) if same else ((0, linked), (1, linked.T)):
                    some = found.any(axis=1)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[side][some]), pa.array((found @ copies[1 - side])[some]), pa.array(roots[side][some])],
                        names=["class_id", "links", "root"])

    (pairs.join(payload, "block").join(second, "block_b").repartition(partitions, "block", "block_b")
     .mapInArrow(compare, "class_id long, links long, root long").write.parquet(f"{folder}/links"))
    found = spark.read.parquet(f"{folder}/links")
    components = connected_components(found.select(F.col("class_id").alias("a"), F.col("root").alias("b")))
    linked = found.groupBy("class_id").agg(F.sum("links").alias("links")).join(
        components.withColumnRenamed("node", "class_id"), "class_id", "left")
    repeated = classes.where("copies > 1").select("label", "embedding", F.col("class_id").alias("first_id"), "copies")
    own = usable.join(repeated, ["label", "embedding"]).select("vec_id", "first_id", "copies")
    component = F.coalesce("component", "class_id")
    return (source.select("vec_id").join(own, "vec_id", "left")
            .select("vec_id", F.coalesce("first_id", "vec_id").alias("class_id"), F.coalesce("copies", F.lit(1)).alias("copies"))
            .join(linked, "class_id", "left")
            .select("vec_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                    component.alias("component_id"), (F.col("vec_id") == component).alias("kept")))
