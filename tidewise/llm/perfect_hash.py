"""Minimal perfect hashing of 64-bit keys, and its storage in files that workers map into memory.

A key tries one bit after another, a different one in each level. Keys that share a bit go on to the next
level, the others keep theirs. A key's number is how many kept bits come before its own, so that n keys
get the numbers 0 to n - 1 and need about five bits each.
"""

from __future__ import annotations

import functools
import uuid
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs

_ONE, _LAST = np.uint64(1), np.uint64(63)


def _mixed(keys: np.ndarray, level: int) -> np.ndarray:
    """64 well-spread bits of each key, other ones in each level."""
    x = keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Numbers for the distinct keys that it was built from; other keys get any number, or -1."""

    def __init__(self, words: np.ndarray, ranks: np.ndarray, sizes: np.ndarray):
        self.words, self.ranks, self.sizes = words, ranks, sizes  # sizes are in words of 64 bits, by level

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            size = len(keys) // 32 + 1
            at = _mixed(keys, len(levels)) % np.uint64(size * 64)
            _, back, uses = np.unique(at, return_inverse=True, return_counts=True)
            alone = uses[back] == 1
            words = np.zeros(size, dtype=np.uint64)
            np.bitwise_or.at(words, at[alone] >> np.uint64(6), _ONE << (at[alone] & _LAST))
            levels.append(words)
            keys = keys[~alone]
        words = np.concatenate(levels) if levels else np.zeros(0, dtype=np.uint64)
        counts = np.cumsum(np.bitwise_count(words), dtype=np.int64)
        return cls(words, np.concatenate([[0], counts[:-1]]) if len(counts) else counts,
                   np.array([len(x) for x in levels], dtype=np.int64))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key."""
        found = np.full(len(keys), -1, dtype=np.int64)
        left, start = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            at = _mixed(keys[left], level) % np.uint64(size * 64)
            word, bit = (at >> np.uint64(6)).astype(np.int64) + start, at & _LAST
            own = self.words[word]
            hit = (own >> bit) & _ONE == _ONE
            before = np.bitwise_count(own & ((_ONE << bit) - _ONE))
            found[left[hit]] = self.ranks[word[hit]] + before[hit]
            left, start = left[~hit], start + size
            if not len(left):
                break
        return found


def write_columns(folder: str, name: str, **columns: np.ndarray) -> None:
    """Write arrays of any lengths as one file. A second attempt replaces it by the same bytes."""
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    batch = pa.RecordBatch.from_arrays([pa.LargeListArray.from_arrays(pa.array([0, len(c)], pa.int64()), pa.array(c))
                                        for c in columns.values()], names=list(columns))
    attempt = f"{path}/.{name}-{uuid.uuid4().hex}"
    with system.open_output_stream(attempt) as out, pa.ipc.new_file(out, batch.schema) as writer:
        writer.write_batch(batch)
    system.move(attempt, f"{path}/{name}")


@functools.lru_cache(maxsize=4096)
def read_columns(folder: str, name: str) -> dict[str, np.ndarray] | None:
    """The arrays of a file, mapped into memory where the store allows it; None if there is no such file."""
    system, path = fs.FileSystem.from_uri(f"{folder}/{name}")
    if system.get_file_info(path).type == fs.FileType.NotFound:
        return None
    local = urlparse(folder).scheme in ("", "file")
    source = pa.memory_map(path) if local else system.open_input_file(path)
    batch = pa.ipc.open_file(source).get_batch(0)
    return {c: batch.column(c).values.to_numpy() for c in batch.schema.names}
