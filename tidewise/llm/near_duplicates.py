"""Join texts whose sets of five-word shingles have a Jaccard similarity of at least 0.8.

A MinHash forest finds candidates: in each tree, a text's place is the sequence of its minimum hashes,
and texts under one node, that is with an equal prefix, may be similar. From its full length the
prefix is shortened until a pair just at the threshold shares a node in some tree with the target
recall. Exact copies count as one text. Texts that candidates connect are compared exactly with each
other, in tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_dir
from ..sources.sinks import stored
from .batches import map_batches, runs_of, slices, tidy
from .components import connected_components
from .words import mix, sums, window_hashes, word_hashes

SLICE_BYTES = 8_000_000
TILE_TEXTS, TILE_WORDS = 400, 400_000


def prefix_length(trees: int, threshold: float, recall: float, longest: int = 16) -> int:
    """The longest prefix with which a pair at ``threshold`` meets in some tree with ``recall``."""
    for length in range(longest, 1, -1):
        if 1 - (1 - threshold**length) ** trees >= recall:
            return length
    return 1


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words, their offsets, and the number of words.

    A text of fewer words, but one at least, has all of them as its only shingle.
    """
    words, offsets = word_hashes(texts, lower=True)
    counts = np.diff(offsets)
    padded = np.concatenate([words, np.zeros(size - 1, dtype=np.uint64)])
    runs = window_hashes(padded, size)
    places = np.arange(len(words)) - np.repeat(offsets[:-1], counts)
    whole = places + size <= np.repeat(counts, counts)
    for text in np.flatnonzero((counts > 0) & (counts < size)):
        own = np.zeros(size, dtype=np.uint64)
        own[:counts[text]] = words[offsets[text]:offsets[text + 1]]
        runs[offsets[text]], whole[offsets[text]] = window_hashes(own, size)[0], True
    return runs[whole], np.concatenate([[0], np.cumsum(sums(whole, offsets))]), counts


def _signatures(part: pa.Array, size: int, trees: int, depth: int) -> tuple[np.ndarray, ...]:
    """Two hashes of each text's shingles together, its number of words, and its node in each tree."""
    runs, offsets, counts = shingles(part, size)
    filled = np.flatnonzero(np.diff(offsets))
    nodes = np.zeros((len(part), trees), dtype=np.uint64)
    factors = mix(np.arange(1, 2 * trees * depth + 1, dtype=np.uint64)).reshape(2, trees, depth)
    if len(filled):
        firsts = offsets[filled]
        for tree in range(trees):
            node = np.full(len(filled), tree, dtype=np.uint64)
            for level in range(depth):
                hashes = (runs ^ factors[1, tree, level]) * (factors[0, tree, level] | np.uint64(1))
                node = mix(node + np.minimum.reduceat(hashes, firsts))
            nodes[filled, tree] = node
    one, two = np.zeros(len(part), np.uint64), np.zeros(len(part), np.uint64)
    if len(filled):
        one[filled] = np.add.reduceat(runs, firsts)
        two[filled] = np.add.reduceat(mix(runs), firsts)
    return one, two, counts, nodes


def _compare(ids: np.ndarray, copies: np.ndarray, sides: np.ndarray | None, texts: pa.Array, size: int,
             threshold: float) -> tuple[np.ndarray, ...]:
    """Links among texts, or only between the two ``sides`` if they are given: per text the linked documents,
    and a text that it is connected to."""
    runs, offsets, _ = shingles(texts, size)
    owner = np.repeat(np.arange(len(ids)), np.diff(offsets))
    order = np.lexsort((owner, runs))
    runs, owner = runs[order], owner[order]
    new = np.concatenate([[True], (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])])
    runs, owner = runs[new], owner[new]
    lengths = np.bincount(owner, minlength=len(ids))
    column = np.cumsum(np.concatenate([[False], runs[1:] != runs[:-1]]))
    shared = np.bincount(column)[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((len(ids), len(ids)), dtype=np.float32)
    step = 4096
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        first, last = np.searchsorted(column, [at, at + step])
        block = np.zeros((len(ids), step), dtype=np.float32)
        block[owner[first:last], column[first:last] - at] = 1
        common += block @ block.T
    common = common.astype(np.float64)
    linked = common / (lengths[:, None] + lengths - common) >= threshold
    linked &= ~np.eye(len(ids), dtype=bool) if sides is None else sides[:, None] != sides
    root = np.arange(len(ids))
    while True:
        least = np.minimum(root, np.where(linked, root, len(ids)).min(axis=1))
        if (least == root).all():
            break
        root = least
    some = linked.any(axis=1)
    return ids[some], (linked @ copies)[some], ids[root][some]


def near_duplicates(docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5, trees: int = 24,
                    recall: float = 0.999) -> DataFrame:
    """Link the documents whose texts are similar, and group them.

    Returns, per distinct ``doc_id``: class_id (the smallest doc_id with the same shingles), n_links
    (other documents at or above ``threshold``, copies included), component_id (the smallest doc_id
    that links lead to, itself included) and kept (doc_id = component_id, so one document of each
    group). Words are compared with A to Z in lower case. A text without words, or null, links with
    nothing; a repeated row counts as one more copy; other columns are ignored; an empty table gives no row.
    ``doc_id`` is an integer.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "near-duplicates")
    depth = prefix_length(trees, threshold, recall)

    def sign(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for start, part in slices(batch.column("text"), SLICE_BYTES):
            one, two, counts, nodes = _signatures(part, shingle_words, trees, depth)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1, dtype=np.int32) * trees),
                                             pa.array(nodes.ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(start, len(part)), pa.array(one.view(np.int64)),
                 pa.array(two.view(np.int64)), pa.array(counts), lists],
                names=["doc_id", "one", "two", "words", "nodes"])

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    map_batches(source, sign, "doc_id long, one long, two long, words long, nodes array<long>").write.parquet(
        f"{folder}/signatures")
    signed = spark.read.parquet(f"{folder}/signatures")
    filled = signed.where("words > 0 and doc_id is not null")
    classes = (filled.groupBy("one", "two")
               .agg(F.min("doc_id").alias("class_id"), F.count("*").alias("copies"), F.first("words").alias("words"), F.first("nodes").alias("nodes")))
    classes.write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")

    places = classes.select("class_id", F.explode("nodes").alias("node"))
    # hubs and tiles are written, so that joins with them split a node or group that has very many texts
    hubs = stored(places.groupBy("node").agg(F.min("class_id").alias("hub"), F.count("*").alias("texts"))
                  .where("texts > 1").select("node", "hub"), f"{folder}/hubs")
    candidates = places.join(hubs, "node").where("class_id <> hub").select(
        F.col("class_id").alias("a"), F.col("hub").alias("b"))
    groups = connected_components(candidates).withColumnsRenamed({"node": "class_id", "component": "group"})
    members = groups.join(classes.select("class_id", "copies", "words"), "class_id")
    tiles = stored(members.groupBy("group").agg(F.ceil(F.greatest(
        F.count("*") / TILE_TEXTS, F.sum("words") / TILE_WORDS)).cast("int").alias("tiles")), f"{folder}/tiles")

    tiled = (members.join(tiles, "group").join(source.withColumnRenamed("doc_id", "class_id"), "class_id")
             .dropDuplicates(["class_id"])
             .withColumn("tile", F.pmod(F.xxhash64("class_id"), F.col("tiles")).cast("int"))
             .withColumn("other", F.explode(F.expr("sequence(0, tiles - 1)")))
             .select("group", F.least("tile", "other").alias("x"), F.greatest("tile", "other").alias("y"),
                     "class_id", "copies", (F.col("tile") > F.col("other")).alias("side"), "text"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in runs_of(batches, ["group", "x", "y"]):
            ids, copies = run["class_id"].to_numpy(), run["copies"].to_numpy()
            sides = run["side"].to_numpy() if run["x"][0] != run["y"][0] else None
            if sides is not None and (sides.all() or not sides.any()):
                continue  # the other tile is empty; this one is compared with itself in a run of its own
            found = _compare(ids, copies, sides, run["text"].combine_chunks(), shingle_words, threshold)
            yield pa.RecordBatch.from_arrays(list(map(pa.array, found)), names=["class_id", "links", "root"])

    (tiled.repartition("group", "x", "y").sortWithinPartitions("group", "x", "y", "class_id")
     .mapInArrow(tidy(verify), "class_id long, links long, root long").write.parquet(f"{folder}/links"))
    found = spark.read.parquet(f"{folder}/links")
    components = connected_components(found.select(F.col("class_id").alias("a"), F.col("root").alias("b")))
    linked = found.groupBy("class_id").agg(F.sum("links").alias("links")).join(
        components.withColumnRenamed("node", "class_id"), "class_id", "left")
    known = classes.select("one", "two", "class_id", "copies").join(linked, "class_id", "left").where(
        "copies > 1 or links is not null")
    own = F.coalesce("class_id", "doc_id")
    component = F.coalesce("component", own)
    return (signed.select("doc_id", "one", "two", "words").dropDuplicates(["doc_id"])
            .join(known, (signed["words"] > 0) & (signed["one"] == known["one"]) & (signed["two"] == known["two"]), "left")
            .select("doc_id", own.alias("class_id"),
                    (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                    component.alias("component_id"), (F.col("doc_id") == component).alias("kept")))
