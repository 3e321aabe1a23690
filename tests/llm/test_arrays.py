"""Tables of counts in files are small and give back what was written."""

import os

import numpy as np

from tidewise.llm.arrays import find, write_shard
from tidewise.llm.words import mix


def test_hashed_keys_take_few_bytes(tmp_path):
    """A hundred thousand hashes with one small value each take under eight bytes a row; all are found, and no others."""
    hashes = mix(np.arange(200_000, dtype=np.uint64))
    keys = np.sort(hashes[:100_000])
    values = (keys % np.uint64(300)).astype(np.int64)[:, None]
    write_shard(str(tmp_path), 0, keys, values, hashed=True)
    assert os.path.getsize(tmp_path / "0") < 8 * len(keys)
    place, found = find(str(tmp_path), hashes, np.zeros(len(hashes), dtype=np.int64), 1)
    assert (place[100_000:] == -1).all() and (found[100_000:] == 0).all()
    assert (keys[place[:100_000]] == hashes[:100_000]).all()
    assert (found[:100_000, 0] == (hashes[:100_000] % np.uint64(300)).astype(np.int64)).all()


def test_few_hashed_keys(tmp_path):
    for size in (0, 1, 2, 9):
        keys = np.sort(mix(np.arange(size, dtype=np.uint64)))
        write_shard(str(tmp_path), size, keys, np.ones((size, 1), dtype=np.int64), hashed=True)
        asked = mix(np.arange(20, dtype=np.uint64))
        assert (find(str(tmp_path), asked, np.full(20, size), 1)[0] >= 0).sum() == size
