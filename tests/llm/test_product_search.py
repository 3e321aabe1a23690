"""Top inner products against all products; all vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest

from tidewise.llm import product_search
from tidewise.llm.product_search import top_products

SCHEMA = "vec_id long, embedding array<float>, score string, rank int, part int"


def _frame(spark, vectors):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], "s", 1, 2) for i, v in vectors]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def _plain(vectors, asked, k):
    out = set()
    good = {i: np.array(v, dtype=float) for i, v in vectors if v and None not in v and np.isfinite(v).all()}
    for q in asked:
        if q in good:
            scores = [(-float(good[q] @ v), i) for i, v in good.items() if i != q and len(v) == len(good[q])]
            out |= {(q, rank + 1, i, -s + 0.0) for rank, (s, i) in enumerate(sorted(scores)[:k])}
    return out


@pytest.mark.parametrize("steep", [0.95, 0.0, 2.0])
@pytest.mark.parametrize("spread", [0.0, 1.5])
def test_equals_all_products(spark, monkeypatch, steep, spread):
    monkeypatch.setattr(product_search, "STEEP", steep)
    monkeypatch.setattr(product_search, "BUCKET_ROWS", 40)
    monkeypatch.setattr(product_search, "QUERY_ROWS", 30)
    rand = np.random.default_rng(7)
    base = rand.normal(size=(700, 12)) * np.exp(spread * rand.normal(size=(700, 1)))
    base[100:180] = base[0]  # many equal vectors
    base[200:260] = base[1] * (1 + 0.02 * rand.normal(size=(60, 12)))
    vectors = [(i, np.floor(8 * v).tolist()) for i, v in enumerate(base)]
    vectors += [(1000, None), (1001, [1.0, None] * 6), (1002, [np.nan] * 12), (1003, [np.inf] * 12), (1004, []), (1005, [0.0] * 12),
                (1006, [3.0, 4.0]), (1007, [1.0, 1.0]), (1008, [-1.0, 0.0])]
    asked = {i for i, _ in vectors if i % 7 == 0} | set(range(1000, 1009))
    frame = _frame(spark, vectors)
    found = top_products(frame.union(frame.where("vec_id < 20")), frame.where(frame["vec_id"].isin(list(asked))), 5).collect()
    assert len(found) == len(set(found))
    assert {(r["query_id"], r["rank"], r["vec_id"], r["score"] + 0.0) for r in found} == _plain(vectors, asked, 5)


def test_empty_tables_and_single_vectors_give_no_row(spark):
    one = _frame(spark, [(1, [1.0, 2.0])])
    for vectors, queries in ((one, one), (one.where("false"), one), (one, one.where("false"))):
        assert top_products(vectors, queries).count() == 0
