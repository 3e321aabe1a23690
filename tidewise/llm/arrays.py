"""Tables of counts as sorted arrays in files, which the workers of a machine map into memory.

Spark deals the keys out to shards; each task sorts its keys, adds up the values of equal ones and
writes one file to the shared folder. A worker maps the files it needs, so the processes of one
machine share their pages and nothing has to fit into a worker's own memory.
"""

from __future__ import annotations

import functools
import json
import os
import tempfile
import uuid
from urllib.parse import urlparse

import numpy as np
from pyarrow import fs

_HEAD = 1024  # bytes at the start of a file that describe its arrays


def add_up(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sums of their values (one column per kind of value)."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, int)
    return keys[first], np.add.reduceat(values[order], first, axis=0) if len(keys) else values


def _smallest(column: np.ndarray) -> np.ndarray:
    return column.astype(np.min_scalar_type(int(column.max())) if len(column) else np.uint8)


def _narrow(column: np.ndarray) -> list[np.ndarray]:
    """Values as single bytes, of which 255 stands for a larger one; then the rows of these, and their values.

    Nearly all counts are small, so this takes a fraction of what the largest count would need in every row.
    """
    rows = np.flatnonzero(column >= 255)
    return [np.minimum(column, 255).astype(np.uint8), _smallest(rows), _smallest(column[rows])]


def _values_at(column: tuple[np.ndarray, ...], at: np.ndarray) -> np.ndarray:
    """The values in rows ``at`` of a column that ``_narrow`` made."""
    small, rows, large = column
    out = small[at].astype(np.int64)
    more = np.flatnonzero(out == 255)
    out[more] = large[np.searchsorted(rows, at[more].astype(rows.dtype))]
    return out


def _tagged(hashes: np.ndarray) -> list[np.ndarray]:
    """Sorted hashes as where each group with equal first bits starts, and the next 32 bits of each hash.

    There are four to eight hashes in a group, so that all takes about five bytes a hash. An absent one is taken for
    another about once in a billion times.
    """
    bits = max(1, (len(hashes) // 4).bit_length() - 1)
    groups = np.bincount((hashes >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    return [np.concatenate([[0], np.cumsum(groups)]).astype(np.uint32), (hashes >> np.uint64(32 - bits)).astype(np.uint32)]


def _find_tagged(starts: np.ndarray, tags: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the hashes are there, and their rows."""
    bits = (len(starts) - 1).bit_length() - 1
    group, tag = (hashes >> np.uint64(64 - bits)).astype(np.int64), (hashes >> np.uint64(32 - bits)).astype(np.uint32)
    at, end, left = starts[group].astype(np.int64), starts[group + 1], np.arange(len(hashes))
    hits, places = [left[:0]], [at[:0]]
    while len(left):
        inside = np.flatnonzero(at < end)
        at, end, tag, left = at[inside], end[inside], tag[inside], left[inside]
        own = tags[at]
        same, below = np.flatnonzero(own == tag), np.flatnonzero(own < tag)
        hits.append(left[same])
        places.append(at[same])
        at, end, tag, left = at[below] + 1, end[below], tag[below], left[below]
    return np.concatenate(hits), np.concatenate(places)


def _find_exact(known: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the sorted keys are there, and their rows."""
    at = np.searchsorted(known, np.minimum(keys, np.iinfo(known.dtype).max).astype(known.dtype))
    at = np.minimum(at, len(known) - 1)
    hits = np.flatnonzero(known[at] == keys)
    return hits, at[hits]


def write_shard(folder: str, shard: int, keys: np.ndarray, values: np.ndarray, hashed: bool = False) -> None:
    """Write sorted keys and their values, none below 0, as one file. A second attempt replaces it by the same bytes.

    Keys that are ``hashed`` have well-spread bits, of which only those are kept that tell them apart.
    """
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    columns = [*(_tagged(keys) if hashed else [_smallest(keys)]), *(part for i in range(values.shape[1]) for part in _narrow(values[:, i]))]
    head = json.dumps([[len(c), c.dtype.str] for c in columns]).ljust(_HEAD).encode()
    attempt = f"{path}/.{shard}-{uuid.uuid4().hex}"
    with system.open_output_stream(attempt) as out:
        out.write(head)
        for column in columns:
            out.write(column.tobytes())
            out.write(bytes(-column.nbytes % 8))
    system.move(attempt, f"{path}/{shard}")


@functools.lru_cache(maxsize=100_000)
def _mapped(folder: str, shard: int) -> list[np.ndarray]:
    """The keys of a shard in one array, or two if they are hashed, then three for each kind of value; none if it has no rows."""
    url = urlparse(folder)
    path = f"{url.path}/{shard}"
    if url.scheme not in ("", "file"):  # a store that can't be mapped: keep a copy beside the worker
        system, source = fs.FileSystem.from_uri(f"{folder}/{shard}")
        if system.get_file_info(source).type == fs.FileType.NotFound:
            return []
        path = os.path.join(tempfile.mkdtemp(prefix="arrays-"), str(shard))
        fs.copy_files(source, path, source_filesystem=system, destination_filesystem=fs.LocalFileSystem())
    if not os.path.exists(path):
        return []
    data = np.asarray(np.memmap(path, dtype=np.uint8, mode="r"))
    at, out = _HEAD, []
    for rows, kind in json.loads(bytes(data[:_HEAD])):
        size = rows * np.dtype(kind).itemsize
        out.append(data[at:at + size].view(kind))
        at += size + -size % 8
    return out


def find(folder: str, keys: np.ndarray, shards: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Position in its shard (-1 if absent) and ``width`` values (0 if absent) of every key.

    ``shards`` says which file each is in. Keys that aren't hashed are found faster if they are sorted.
    """
    place, values = np.full(len(keys), -1, dtype=np.int64), np.zeros((len(keys), width), dtype=np.int64)
    order = np.argsort(_smallest(shards), kind="stable")
    ends = np.flatnonzero(np.diff(shards[order], append=-1)) + 1
    start = 0
    for end in ends:
        rows = order[start:end]
        start = end
        columns = _mapped(folder, int(shards[rows[0]]))
        parts = len(columns) % 3
        if not columns or not len(columns[parts - 1]):
            continue
        hits, at = (_find_exact if parts == 1 else _find_tagged)(*columns[:parts], keys[rows])
        rows = rows[hits]
        place[rows] = at
        for i in range(width):
            values[rows, i] = _values_at(tuple(columns[parts + 3 * i:parts + 3 * i + 3]), at)
    return place, values
