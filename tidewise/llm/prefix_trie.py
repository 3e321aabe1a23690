"""The prefix trie of many conversations, with shared prefixes found by count-min screening.

Every prefix of a conversation gets a digest. A count-min sketch of all digests proves most prefixes to be
in one conversation only, since it never counts too few. What hangs below such a prefix is the tail of that
conversation, and its nodes are written down where they are. Only prefixes that may be shared are shuffled and
grouped by their digest, exactly; one that wasn't shared after all comes out as a group of one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import work_dir
from ..sources.sinks import stored

HASHES = 3
BLOCK = 1 << 16
MOST_CELLS = 1 << 27  # for each hash; together 48 MB of bits
_ROOT = bytes(16)
_PREFIX = "conv_id long, depth long, digest binary, parent binary, n_bytes long, ends boolean"


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each prefix of each conversation, from rows in order. A row without a turn names a conversation."""
    names = ["conv_id", "depth", "digest", "parent", "n_bytes", "ends"]
    last: tuple | None = None  # it is known to end its conversation once the next row is seen
    for batch in batches:
        rows = []
        for conv, turn, size in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn_digest", "n_bytes"))):
            if last is None or conv != last[0]:
                if last:
                    rows.append((*last, True))
                last = (conv, 0, _ROOT, None, 0)
            if turn is not None:
                rows.append((*last, False))
                last = (conv, last[1] + 1, hashlib.blake2b(last[2] + turn, digest_size=16).digest(), last[2], size)
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), _TYPES)], names=names)
    if last:
        yield pa.RecordBatch.from_arrays([pa.array([c], kind) for c, kind in zip((*last, True), _TYPES)], names=names)


_TYPES = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()]


def _cells(digests: pa.Array, width: int) -> np.ndarray:
    """The sketch's cells of each digest, one for each hash."""
    words = np.frombuffer(b"".join(digests.to_pylist()), dtype=np.uint32).reshape(-1, 4)[:, :HASHES].astype(np.int64)
    return words % width + np.arange(HASHES) * width


def crowded_cells(prefixes: DataFrame) -> np.ndarray:
    """A count-min sketch of ``digest``, of which only is kept which cells count two or more: as bits.

    Its width follows the number of prefixes up to MOST_CELLS. Beyond that, it proves less, and
    more prefixes are grouped exactly.
    """
    width = min(MOST_CELLS, BLOCK << max(0, (4 * prefixes.count() // BLOCK).bit_length()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in [*batches, None]:
            if batch is not None and batch.num_rows:
                held.append(_cells(batch.column("digest"), width).ravel())
                size += len(held[-1])
            if held and (batch is None or size > 5_000_000):
                cells, counts = np.unique(np.concatenate(held), return_counts=True)
                cells = np.repeat(cells, np.minimum(counts, 2))
                blocks, starts = np.unique(cells // BLOCK, return_index=True)
                parts = np.split((cells % BLOCK).astype(np.uint16), starts[1:])
                yield pa.RecordBatch.from_arrays([pa.array(blocks), pa.array([p.tobytes() for p in parts])], names=["block", "cells"])
                held, size = [], 0

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch.column("block").to_pylist(), batch.column("cells").to_pylist()))
        for block, parts in groupby(rows, lambda row: row[0]):
            total = np.zeros(BLOCK, dtype=np.int64)
            for _, part in parts:
                total += np.bincount(np.frombuffer(part, dtype=np.uint16), minlength=BLOCK)
            yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([np.packbits(total > 1).tobytes()])], names=["block", "bits"])

    found = (prefixes.select("digest").mapInArrow(count, "block long, cells binary").repartition("block")
             .sortWithinPartitions("block").mapInArrow(merge, "block long, bits binary").toArrow())
    bits = np.zeros((width * HASHES // BLOCK, BLOCK // 8), dtype=np.uint8)
    for block, own in zip(found["block"].to_pylist(), found["bits"].to_pylist()):
        bits[block] = np.frombuffer(own, dtype=np.uint8)
    return bits.ravel()


def _screened(prefixes: DataFrame, crowded: np.ndarray) -> DataFrame:
    """Adds which prefixes are proven to be in one conversation only: ``single``, and for their parents ``under``."""
    width = len(crowded) * 8 // HASHES

    def proven(digests: pa.Array) -> np.ndarray:
        cells = _cells(digests, width)
        return ((crowded[cells // 8] >> (7 - cells % 8)) & 1 == 0).any(axis=1)

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                parents = batch.column("parent")
                under = proven(parents.fill_null(_ROOT)) & parents.is_valid().to_numpy(zero_copy_only=False)
                yield (batch.append_column("under", pa.array(under))
                       .append_column("single", pa.array(proven(batch.column("digest")) | under)))

    return prefixes.mapInArrow(screen, f"{_PREFIX}, under boolean, single boolean")


def _digests_of_ids(members: DataFrame) -> DataFrame:
    """SHA-256 of each node's ids in order, comma-joined. They are joined in stretches of 4096 first, so that no
    task holds all ids of a node."""
    stretch = F.floor(F.col("conv_id") / 4096)
    parts = (members.groupBy("digest", stretch.alias("stretch"))
             .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch.column("digest").to_pylist(), batch.column("ids").to_pylist()))
        for node, own in groupby(rows, lambda row: row[0]):
            total = hashlib.sha256(next(own)[1].encode())
            for _, ids in own:
                total.update(f",{ids}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([total.hexdigest()])], names=["digest", "ends_sha256"])

    return (parts.repartition("digest").sortWithinPartitions("digest", "stretch").select("digest", "ids")
            .mapInArrow(digest, "digest binary, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All distinct beginnings of conversations, as the nodes of a trie.

    Args:
        turns: ``conv_id`` (integer, not null), ``turn`` (its place, null first), ``role`` and ``text``; a null role
            or text counts as empty. Turns at the same place come in an order of their content's digest, and
            repeated rows are turns of their own. Other columns are ignored.
        conversations: more ``conv_id``, for those without a turn.

    Returns one row per node, the empty beginning (depth 0) included: conv_id (the smallest conversation
    that begins so), depth (turns), parent_conv_id (conv_id of the node above; null at the root), n_convs
    (conversations that begin so), n_children, n_leaves (nodes without children from here on down), saved_tokens
    (bytes of text that need not be processed again: for each node from here on down, those of its last turn times
    all its conversations but one) and ends_sha256 (digest of the ids of conversations that end here, in
    order and comma-joined). Without conversations there is no row.
    """
    folder = work_dir(turns.sparkSession, "prefix-trie")
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    content = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        content.alias("turn_digest"), F.octet_length(text).cast("long").alias("n_bytes"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    prefixes = stored(rows.where("conv_id is not null").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "turn_digest")
                      .mapInArrow(_chained, _PREFIX), f"{folder}/prefixes")
    screened = stored(_screened(prefixes, crowded_cells(prefixes)), f"{folder}/screened")

    tails = screened.where("single")
    shared = screened.where("not single")
    # a tail counts as a child and a leaf of what it hangs from: its first prefix stands for all of it
    tops = tails.where("not under")
    groups = shared.groupBy("digest").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("depth").alias("depth"),
        F.first("parent").alias("parent"), F.first("n_bytes").alias("n_bytes"), F.max("ends").alias("ends"))
    groups = stored(groups, f"{folder}/groups")
    children = (groups.select("parent").unionAll(tops.select("parent")).groupBy("parent")
                .agg(F.count("*").alias("n_children")).withColumnRenamed("parent", "digest"))
    nodes = stored(groups.join(children, "digest", "left").fillna(0, "n_children"), f"{folder}/nodes")

    # Each node belongs to its smallest conversation, which also passes through all nodes above it. So a subtree's
    # sum is that of what its conversations own at its depth and below.
    owned = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved"),
                         (F.col("n_children") == 0).cast("long").alias("leaf"))
    passing = (shared.select("conv_id", "depth", "digest").join(owned, ["conv_id", "depth"], "left")
               .unionByName(tops.select("conv_id", "depth", F.lit(None).cast("binary").alias("digest"), F.lit(0).cast("long").alias("saved"),
                                        F.lit(1).cast("long").alias("leaf"))))
    below = Window.partitionBy("conv_id").orderBy(F.col("depth").desc()).rowsBetween(Window.unboundedPreceding, 0)
    sums = (passing.select("digest", F.sum(F.coalesce("saved", F.lit(0))).over(below).alias("saved"),
                           F.max(F.coalesce("leaf", F.lit(0))).over(below).alias("leaf"))
            .where("digest is not null").groupBy("digest").agg(F.sum("saved").alias("saved_tokens"), F.sum("leaf").alias("n_leaves")))

    above = nodes.select(F.col("digest").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    no_ids = F.sha2(F.lit("").cast("binary"), 256)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    own_parent = F.when(F.col("parent").isNotNull(), F.coalesce("parent_conv_id", "conv_id"))
    several = (nodes.join(sums, "digest").join(_digests_of_ids(shared.where("ends").select("digest", "conv_id")), "digest", "left")
               .join(above, "parent", "left")
               .withColumn("parent_conv_id", own_parent).withColumn("ends_sha256", F.coalesce("ends_sha256", no_ids)))

    def single(rows: DataFrame, parent) -> DataFrame:
        one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
        return rows.select("conv_id", "depth", parent.alias("parent_conv_id"), one.alias("n_convs"),
                           F.when(F.col("ends"), none).otherwise(one).alias("n_children"), one.alias("n_leaves"),
                           none.alias("saved_tokens"),
                           F.when(F.col("ends"), F.sha2(F.col("conv_id").cast("string").cast("binary"), 256)).otherwise(no_ids)
                           .alias("ends_sha256"))

    return (several.select(columns).unionByName(single(tails.where("under"), F.col("conv_id")))
            .unionByName(single(tops.join(above, "parent", "left"), own_parent)))
