"""Helpers for functions that turn Arrow batches of texts into Arrow batches of results."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPACES = b" \t\n\v\f\r"


def cut(data: bytes, limit: int) -> Iterator[bytes]:
    """Slices of at most about ``limit`` bytes that end before a space; a longer word stays whole."""
    start = 0
    while len(data) - start > limit:
        at = max(data.rfind(bytes([s]), start + 1, start + limit) for s in _SPACES)
        if at < 0:
            at = min((x for s in _SPACES if (x := data.find(bytes([s]), start + limit)) >= 0), default=-1)
            if at < 0:
                break
        yield data[start:at]
        start = at
    yield data[start:]


def balanced(texts: Iterable[str | None], limit: int) -> Iterator[list[tuple[int, bytes]]]:
    """Groups of (row, UTF-8 slice) of about ``limit`` bytes each; long texts span several groups."""
    group, size = [], 0
    for row, text in enumerate(texts):
        for part in cut((text or "").encode(), limit):
            if group and size + len(part) > limit:
                yield group
                group, size = [], 0
            group.append((row, part))
            size += len(part)
    if group:
        yield group


def slices(texts: pa.Array, max_bytes: int, max_rows: int = 1 << 30) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive whole texts of about ``max_bytes`` together, with the row of the first."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    start, size = 0, 0
    for at, own in enumerate(sizes.tolist()):
        if at > start and (size + own > max_bytes or at - start >= max_rows):
            yield start, texts.slice(start, at - start)
            start, size = at, 0
        size += own
    if len(texts) > start:
        yield start, texts.slice(start)


class Memo:
    """Results of a batch function by key, kept between batches within ``max_bytes``.

    When the store is full it starts anew: only speed depends on it, never a result.
    """

    def __init__(self, compute: Callable[[list], list], max_bytes: int = 100_000_000, entry_bytes: int = 160):
        self.compute, self.max_bytes, self.entry_bytes = compute, max_bytes, entry_bytes
        self.known: dict = {}
        self.held = 0

    def prepare(self, keys: set) -> dict:
        """A mapping that has every one of ``keys``."""
        missing = [k for k in keys if k not in self.known]
        if missing:
            if self.held > self.max_bytes:
                self.known, self.held = {}, 0
                missing = list(keys)
            values = self.compute(missing)
            self.known.update(zip(missing, values, strict=True))
            self.held += sum(map(len, missing)) + self.entry_bytes * len(missing)
        return self.known


class RecentMemo(Memo):
    """A ``Memo`` that, when it is full, forgets only what was not used of late.

    It has two stores of half the size. The older one is dropped when the newer one is full, into which results go
    when they are used again.
    """

    older: dict = {}

    def prepare(self, keys: set) -> dict:
        if self.held > self.max_bytes / 2:
            self.older, self.known, self.held = self.known, {}, 0
        missing = [k for k in keys if k not in self.known]
        again = {k: self.older[k] for k in missing if k in self.older}
        new = [k for k in missing if k not in again]
        self.known.update(again)
        if new:
            self.known.update(zip(new, self.compute(new), strict=True))
        self.held += sum(map(len, missing)) + self.entry_bytes * len(missing)
        return self.known


def runs_of(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Rows of sorted batches by equal ``keys``, which are never null, across batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k) for k in keys]
        cuts = np.flatnonzero(np.any([pc.not_equal(c[1:], c[:-1]).to_numpy(zero_copy_only=False) for c in columns],
                                     axis=0)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            key = tuple(c[int(start)].as_py() for c in columns)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def drawn(rows: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` of ``rows``, or all if there are fewer, by a hash of ``key``: always the same ones."""
    share = size / max(size, rows.count())
    return rows.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < F.lit(int(share * (1 << 30))))


def tidy(function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``function``, for mapInArrow, with the memory that it no longer uses given back to the system at its end.

    Spark keeps a task's Python process for later tasks, beside which the memory of large arrays would stay taken.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from function(batches)
        finally:
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it, and needs it
            if trim:
                trim(0)

    return run


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """Apply ``function`` to every Arrow batch of ``df`` that has rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from function(batch)

    return df.mapInArrow(tidy(run), schema)
