"""What a worker keeps between batches and tasks stays small."""

import numpy as np

from tidewise.llm.batches import RecentMemo, tidy


def _resident() -> int:
    with open("/proc/self/statm") as f:
        return int(f.read().split()[1]) * 4096


def test_tasks_give_their_memory_back():
    """Blocks freed below one that is still in use stay with the process unless it gives them back."""
    last = []

    def task(batches):
        blocks = [np.ones(8000) for _ in range(2500)]  # 160 MB
        last.append(blocks[-1])
        yield from batches

    before = _resident()
    assert list(tidy(task)(iter([1, 2]))) == [1, 2]
    assert _resident() - before < 40_000_000


def test_full_store_keeps_what_is_in_use():
    computed = []
    memo = RecentMemo(lambda keys: computed.extend(keys) or [k.upper() for k in keys], max_bytes=2000, entry_bytes=9)
    for i in range(1000):
        known = memo.prepare({b"a", b"%03d" % i})
        assert (known[b"a"], known[b"%03d" % i]) == (b"A", b"%03d" % i)
        assert len(memo.known) + len(memo.older) < 200
    assert computed.count(b"a") == 1
