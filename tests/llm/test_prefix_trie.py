"""The trie of conversations against a plain one; all chat turns are made up."""

from __future__ import annotations

import collections
import hashlib
import random

import pytest

from tidewise.llm import prefix_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, digest string, depth int, parent int, single int"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """A row for each node, by looking at every prefix of every conversation."""
    members = collections.defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(conv)
    children, leaves, saved = collections.Counter(), collections.Counter(), collections.Counter()
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, own in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(own) - 1) * len(node[-1][1].encode()) if node else 0
    return {(min(own), len(node), min(members[node[:-1]]) if node else None, len(own), children[node], leaves[node], saved[node],
             hashlib.sha256(",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node)).encode()).hexdigest())
            for node, own in members.items()}


def _check(spark, conversations: dict[int, list[tuple]], shuffle: int = 4):
    rows = [(c, i if i else None, role, text, "x", 1, 2, 3) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c, "t") for c in conversations], "conv_id long, text string")
    found = [tuple(r) for r in trie.prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(shuffle), ids).collect()]
    want = plain_trie({c: [(role or "", text or "") for role, text in turns] for c, turns in conversations.items()})
    assert len(found) == len(want)
    assert set(found) == want


@pytest.mark.parametrize("cells", [1 << 27, 1 << 16, 40])
def test_equals_a_plain_trie(spark, monkeypatch, cells):
    """Also where the sketch is so crowded that it proves little or nothing."""
    if cells < trie.BLOCK:
        monkeypatch.setattr(trie, "BLOCK", 8)
        monkeypatch.setattr(trie, "MOST_CELLS", cells)
    rand = random.Random(3)
    words = ["yes", "no", "", None, "naïve 🎉", "x" * 3000]
    conversations = {i: [(rand.choice(["user", "assistant", None]), rand.choice(words)) for _ in range(rand.choice([0, 1, 2, 3, 5, 9]))]
                     for i in range(250)}
    start = [("system", "be kind"), ("user", "hello")]
    conversations |= {i: start * 2 for i in range(9_000, 9_060)}  # equal conversations over several stretches of ids
    conversations |= {i: [*start, ("user", str(i))] for i in range(4_080, 4_110)}
    conversations |= {5: [("user", str(i % 3)) for i in range(400)], 6: [("user", str(i % 3)) for i in range(390)]}
    _check(spark, conversations)


def test_few_conversations_and_none(spark):
    _check(spark, {7: [("user", "hello"), ("assistant", "hello")]})
    _check(spark, {7: []})
    _check(spark, {7: [], 8: []})
    _check(spark, {-3: [("ab", "c")], 2: [("a", "bc")]})
    assert trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_turns_at_one_place_have_a_fixed_order(spark):
    rows = [(c, 1, "user", t, "x", 1, 2, 3) for c, texts in ((1, "ab"), (2, "ba"), (3, "aac"), (None, "a")) for t in texts]
    found = trie.prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    deepest = {r["conv_id"]: r["n_convs"] for r in found if r["n_leaves"] == 1 and r["n_children"] == 0}
    assert deepest == {1: 2, 3: 1}
