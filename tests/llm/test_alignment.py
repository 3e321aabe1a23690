"""Aligned tokens against a plain version that encodes whole texts; all texts are made up."""

from __future__ import annotations

import collections
import hashlib

import numpy as np
import pytest

from tidewise.llm import alignment
from tidewise.llm.alignment import align_tokens, fit_pair_counts
from tidewise.llm.jobs import BYTES_VOCABULARY, PIECES_VOCABULARY, vocabulary
from tidewise.llm.perfect_hash import PerfectHash

from .test_operators import SCHEMA, _odd_texts, _prose


def test_perfect_hash_numbers_every_key_once():
    for size in (0, 1, 2, 63, 1000, 50_000):
        keys = np.unique(np.random.default_rng(size).integers(0, 1 << 62, size, dtype=np.uint64))
        found = PerfectHash.build(keys).find(keys)
        assert sorted(found.tolist()) == list(range(len(keys)))


def _spelled(tokenizers, text):
    """Ids and byte ends of both sides of a text, or None."""
    sides = []
    for side in tokenizers:
        ids = side.encode(text)
        if b"".join(side.text_of[i] for i in ids) != (" " + text).encode():
            return None
        sides.append((ids, np.cumsum([len(side.text_of[i]) for i in ids]).tolist()))
    return sides


def _plain(texts, tokenizers):
    """Every pair of tokens compared by its byte ranges."""
    cut = {i: _spelled(tokenizers, t) for i, t in texts.items() if t}
    links = {}
    for i, sides in cut.items():
        if sides:
            (a, ends_a), (b, ends_b) = sides
            links[i], k = [], 0
            for n, x in enumerate(a):
                low = ends_a[n - 1] if n else 0
                while k and ends_b[k - 1] > low:
                    k -= 1
                while ends_b[k] <= low:
                    k += 1
                m = k
                while m < len(b) and (ends_b[m - 1] if m else 0) < ends_a[n]:
                    links[i].append((x, b[m]))
                    m += 1
    counts = collections.Counter(p for own in links.values() for p in own)
    highest = collections.Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    rows = {}
    for i in texts:
        if not cut.get(i):
            rows[i] = (i, 0, 0, 0, 0, 0, 0, "")
            continue
        (a, ends_a), (b, ends_b) = cut[i]
        groups, at, bt = [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            x, y = ends_a.index(end, at) + 1, ends_b.index(end, bt) + 1
            groups.append(",".join(map(str, a[at:x])) + "|" + ",".join(map(str, b[bt:y])))
            at, bt = x, y
        rows[i] = (i, len(a), len(b), len(groups), len(links[i]), sum(counts[p] == highest[p[1]] for p in links[i]),
                   sum(counts[p] for p in links[i]), hashlib.sha256(";".join(groups).encode()).hexdigest())
    return rows


def test_long_texts_are_cut_where_segments_end(monkeypatch):
    texts = [_prose(1, 3000), "a  b" * 900, "x" * 5000, " y \n z " * 700]
    whole = [next(alignment.parts_of(t)) for t in texts]
    monkeypatch.setattr(alignment, "_PART", 700)
    parts = [list(alignment.parts_of(t)) for t in texts]
    assert [sum(p, []) for p in parts] == whole
    assert len(parts[0]) > 10


def test_forgotten_segments_are_aligned_again(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "one two three two", None, "a", "b", "c", 1, 2)], SCHEMA)
    known = alignment._Known(fit_pair_counts(docs, vocabulary(BYTES_VOCABULARY), vocabulary(PIECES_VOCABULARY)))
    monkeypatch.setattr(alignment, "HELD", 1)
    found = []
    for words in (["one", "two"], ["three"], ["two", "one"]):
        known.learn(set(words))
        groups, sums = known.describe(words)
        found.append((sorted(groups.split(b";")), sums.tolist()))
    assert found[0] == found[2] and found[0][1] == [2, 2, 2, 2, 2, 3]


def test_alignment_equals_whole_texts_compared_pair_by_pair(spark):
    texts = [*_odd_texts(), "a  b", " leading", "trailing ", "end \n next  \t x", "naïve ▁ mark", "a b 　c", "<s> <|endoftext|> </s>",
             *(_prose(i, 150) for i in range(20)), *(_prose(i, 100, "éñ漢字かな🎉ab") for i in range(5))]
    texts = dict(enumerate(t if t is None or len(t) < 60_000 else t[:60_000] for t in texts))
    docs = spark.createDataFrame([(i, t, None, 1, "b", "c", 1, 2) for i, t in texts.items()], SCHEMA).repartition(5)
    paths = vocabulary(BYTES_VOCABULARY), vocabulary(PIECES_VOCABULARY)
    want = _plain(texts, alignment.aligner(*paths).sides)
    found = {r[0]: tuple(r) for r in align_tokens(docs, fit_pair_counts(docs, *paths)).collect()}
    assert found == want
    assert sum(r[1] > 0 for r in want.values()) > 30


def test_counts_add_up_over_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(alignment, "FAN", 2)
    docs = spark.createDataFrame([(i, "one two two", None, "a", "b", "c", 1, 2) for i in range(40)], SCHEMA).repartition(9)
    paths = vocabulary(BYTES_VOCABULARY), vocabulary(PIECES_VOCABULARY)
    rows = align_tokens(docs, fit_pair_counts(docs, *paths)).collect()
    assert {tuple(r)[1:7] for r in rows} == {(3, 3, 3, 3, 3, 40 + 80 + 80)}
    nothing = docs.where("false")
    assert align_tokens(nothing, fit_pair_counts(nothing, *paths)).count() == 0
