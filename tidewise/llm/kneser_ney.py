"""Interpolated modified Kneser-Ney n-gram models, counted in Spark.

An n-gram of symbols is one unsigned 64-bit key, the latest symbol in its lowest bits. Only the longest
n-grams may need more bits; each is then a row of two numbers, the second with the latest 64 bits. Spark
counts the longest n-grams; each level then gives the next shorter one, in the same job, what it needs:
the number of different symbols that come before an n-gram (its count from there on), and what follows
it as a context. Every level is stored as sorted arrays (see ``arrays``), which workers map to score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import brief_shuffles
from .arrays import add_up, find, write_shard
from .batches import tidy
from .words import mix

#: Values of an n-gram: its count; as a context, how many symbols follow it, how many different ones,
#: and how many of these once and twice.
_VALUES = ["count", "total", "followers", "once", "twice"]
#: N-grams that a shard may have to hold, repeats included.
SHARD_NGRAMS = 20_000_000
#: N-grams travel between tasks in compressed blocks, which take a fraction of the disk of single rows.
_ROW = "shard int, level int, size int, data binary"


def _contexts(keys: np.ndarray, bits: int) -> np.ndarray:
    """The n-grams without their latest symbol."""
    if keys.ndim == 1:
        return keys >> np.uint64(bits)
    return keys[:, 0] << np.uint64(64 - bits) | keys[:, 1] >> np.uint64(bits)


def _latest(keys: np.ndarray, bits: int) -> np.ndarray:
    """The latest symbols of the n-grams, as many as fill ``bits``."""
    return (keys if keys.ndim == 1 else keys[:, 1]) & np.uint64((1 << min(bits, 64)) - 1)


def _names(keys: np.ndarray) -> np.ndarray:
    """A hash of each n-gram."""
    return mix(keys) if keys.ndim == 1 else mix(mix(keys[:, 0]) + keys[:, 1])


def _shard(keys: np.ndarray, bits: int, level: int, shards: int) -> np.ndarray:
    """N-grams with the same inner symbols are together, so that their contexts and endings are added up before
    they travel on; pairs have no inner symbol and go by their context. Either is spread over eight shards,
    so that what surrounds a frequent one is not in one task.
    """
    if level == 1:
        return (mix(keys) % np.uint64(shards)).astype(np.int64)
    inner = _contexts(keys, bits)
    if level > 2:
        inner = inner & np.uint64((1 << bits * (level - 2)) - 1)
    return ((mix(inner) + (_latest(keys, bits) & np.uint64(7))) % np.uint64(shards)).astype(np.int64)


@dataclass(frozen=True)
class NgramModel:
    """Where a model's arrays are, and the totals that its probabilities need."""

    folder: str
    order: int
    bits: int
    shards: int
    symbols: int
    totals: tuple[tuple[int, ...], ...]  # by level: sum of counts, n-grams, and n-grams of count 1 to 4

    def _discounts(self, level: int) -> np.ndarray:
        """What is taken off a count of 0, 1, 2 and of 3 or more."""
        one, two, three, four = self.totals[level - 1][2:6]
        if not (one and two):
            return np.array([0, 0.5, 0.5, 0.5])
        y = one / (one + 2 * two)
        most = [1 - 2 * y * two / one, 2 - 3 * y * three / two, 3 - 4 * y * four / three if three else 1.5]
        return np.array([0, *np.clip(most, [0.05, 0.05, 0.05], [0.99, 1.9, 2.9])])

    def log_probabilities(self, keys: np.ndarray) -> np.ndarray:
        """log10 P(last symbol | the symbols before it) of full-length n-grams; keys may repeat."""
        _, first, back = np.unique(_names(keys), return_index=True, return_inverse=True)
        keys = keys[first]
        total, grams, once, twice = self.totals[0][:4]
        found = np.full(len(keys), 1 / (self.symbols + 1))
        for level in range(1, self.order + 1):
            own = keys if level == self.order else _latest(keys, self.bits * level)
            if level > 1:
                stats = self._find(level - 1, _contexts(own, self.bits), len(_VALUES))
                total, grams, once, twice = stats[:, 1], stats[:, 2], stats[:, 3], stats[:, 4]
            count = self._find(level, own, 1)[:, 0]
            off = self._discounts(level)
            left = off[1] * once + off[2] * twice + off[3] * (grams - once - twice)
            seen = np.asarray(total) > 0
            share = (np.maximum(count - off[np.minimum(count, 3)], 0) + left * found) / np.maximum(total, 1)
            found = np.where(seen, share, found)
        return np.log10(found)[back]

    def _find(self, level: int, keys: np.ndarray, width: int) -> np.ndarray:
        """The first ``width`` values of every n-gram."""
        return find(f"{self.folder}/{level}", _names(keys), _shard(keys, self.bits, level, self.shards), width)[1]


def _merged(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams in order, and the sums of their values."""
    if keys.ndim == 1 or not len(keys):
        return add_up(keys, values)
    order = np.lexsort((keys[:, 1], keys[:, 0]))
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)]))
    return keys[first], np.add.reduceat(values[order], first, axis=0)


def _below(keys: np.ndarray, counts: np.ndarray, bits: int, level: int, start: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Rows that the next shorter level gets from the n-grams of this one.

    Nothing else comes before the n-grams in context ``start``, so their endings keep their counts.
    """
    contexts = _contexts(keys, bits)
    first = np.flatnonzero(np.concatenate([[True], contexts[1:] != contexts[:-1]]))
    stats = np.add.reduceat(np.stack([np.zeros_like(counts), counts, np.ones_like(counts), counts == 1, counts == 2],
                                     axis=1).astype(np.int64), first, axis=0)
    before = np.ones_like(counts) if start is None else np.where(contexts == np.uint64(start), counts, 1)
    endings, before = add_up(_latest(keys, bits * (level - 1)), before[:, None])
    more = np.zeros((len(endings), len(_VALUES)), dtype=np.int64)
    more[:, :1] = before
    return add_up(np.concatenate([contexts[first], endings]), np.concatenate([stats, more]))


def _blocks(level: int, keys: np.ndarray, values: np.ndarray, bits: int, shards: int) -> Iterator[pa.RecordBatch]:
    """Sorted n-grams with their values, as one row for each shard."""
    shard = _shard(keys, bits, level, shards)
    order = np.argsort(shard, kind="stable")
    ends = np.flatnonzero(np.diff(shard[order], append=-1)) + 1
    for start, end in zip([0, *ends[:-1]], ends):
        rows = order[start:end]
        table = np.column_stack([keys[rows], values[rows].astype(np.uint64)])
        table[1:, 0] -= table[:-1, 0].copy()
        planes = np.ascontiguousarray(table.view(np.uint8).T)  # equal bytes of all rows side by side
        yield _row(int(shard[rows[0]]), level, len(rows), pa.compress(planes, codec="zstd", asbytes=True))


def _row(shard: int, level: int, size: int, data: bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([shard], pa.int32()), pa.array([level], pa.int32()), pa.array([size], pa.int32()),
         pa.array([data], pa.binary())], names=["shard", "level", "size", "data"])


def _opened(data: bytes, size: int, columns: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams, of ``columns`` numbers each, and ``width`` values of a block."""
    planes = np.frombuffer(pa.decompress(data, size * 8 * (columns + width), codec="zstd"), np.uint8)
    table = np.ascontiguousarray(planes.reshape(-1, size).T).view(np.uint64)
    table[:, 0] = np.cumsum(table[:, 0], dtype=np.uint64)
    return table[:, 0] if columns == 1 else table[:, :columns], table[:, columns:].astype(np.int64)


def _write_level(folder: str, level: int, bits: int, shards: int, columns: int, width: int, start: int | None):
    """A task's function: store the n-grams of one shard and pass on what shorter ones need.

    Rows of level 0 are totals on their way to the driver; they pass through.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, known = [], 0, 0
        for batch in batches:
            for row in batch.to_pylist():
                if not row["level"]:
                    yield _row(**row)
                    continue
                held.append(_opened(row["data"], row["size"], columns, width))
                size += row["size"]
                if size > max(2_000_000, known):
                    held, size = [_merged(*map(np.concatenate, zip(*held)))], 0
                    known = len(held[0][0])
        if not held:
            return
        keys, values = _merged(*map(np.concatenate, zip(*held)))
        names = _names(keys)
        order = np.argsort(names)
        write_shard(f"{folder}/{level}", TaskContext.get().partitionId(), names[order], values[order], hashed=True)
        real = values[:, 0] > 0
        keys, counts = keys[real], values[real, 0]
        totals = [level, counts.sum(), len(counts), *((counts == i).sum() for i in (1, 2, 3, 4))]
        yield _row(0, 0, 0, np.array(totals, dtype=np.int64).tobytes())
        if level > 1 and len(keys):
            yield from _blocks(level - 1, *_below(keys, counts, bits, level, start), bits, shards)

    return run


def fit_ngrams(texts: DataFrame, count: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[np.ndarray, np.ndarray]]],
               order: int, bits: int, folder: str, symbols: int | None = None, start: int | None = None, most: int = 0) -> NgramModel:
    """Fit a model to the n-grams of ``order`` symbols of ``bits`` bits each that ``count`` finds in ``texts``.

    ``count`` gives keys and their counts; a key may come many times, and its counts add up. ``folder`` is
    in the shared storage. ``symbols`` is the number of different symbols, by default those that occur.
    ``start`` is the context at the start of a text, if it has one of its own. A task holds one shard of the
    distinct n-grams, at some 50 bytes each. There are spark.sql.shuffle.partitions shards, or more if ``most``,
    the number of n-grams in all texts, asks for it.
    """
    shards = max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-most // SHARD_NGRAMS))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in count(batches):
            if len(keys):
                yield from _blocks(order, *_merged(keys, counts[:, None]), bits, shards)

    rows = texts.mapInArrow(tidy(blocks), _ROW)
    for level in range(order, 0, -1):
        longest = level == order
        rows = rows.repartitionById(shards, F.col("shard")).mapInArrow(
            tidy(_write_level(folder, level, bits, shards, 1 + (bits * level > 64), 1 if longest else len(_VALUES),
                              start if longest else None)), _ROW)
    totals = np.zeros((order, 6), dtype=np.int64)
    with brief_shuffles(texts.sparkSession):
        found = rows.where("level = 0").collect()
    for row in found:
        level, *own = np.frombuffer(row["data"], np.int64)
        totals[level - 1] += own
    return NgramModel(folder, order, bits, shards, symbols or int(totals[0][1]), tuple(map(tuple, totals.tolist())))
