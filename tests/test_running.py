"""The segmented running aggregates agree with a plain sequential scan, whatever
the bucket width, with one key holding most rows and with null values."""

import random

import pytest
from pyspark.sql import functions as F

from tidewise.operators import running
from tidewise.operators.alerts import next_event_time
from tidewise.operators.lateness import prior_maxima


def _rows(seed, n=400):
    # Rows made up for the test: key "hot" holds most of them, some values are null.
    rnd = random.Random(seed)
    seqs = rnd.sample(range(10_000), n)
    out = []
    for s in seqs:
        key = "hot" if rnd.random() < 0.7 else rnd.choice(["a", "b", "c"])
        val = None if rnd.random() < 0.1 else rnd.randint(-50, 50)
        out.append((s, key, val))
    return out


@pytest.mark.parametrize("seed,width", [(1, 1), (2, 7), (3, 100), (4, 100_000)])
def test_running_sum_count_and_prior_max(spark, seed, width):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "seq long, k string, v long")
    bucket = F.floor(F.col("seq") / width).cast("long")
    got = (running.running_sum(df, "v", keys=["k"], order=["seq"], bucket=bucket)
           .transform(lambda d: running.running_count(d, keys=["k"], order=["seq"], bucket=bucket))
           .transform(lambda d: running.prior_max(d, "v", by="seq", bucket=bucket))
           .select("seq", "running_sum", "running_count", "prior_max").collect())
    got = {r.seq: (r.running_sum, r.running_count, r.prior_max) for r in got}
    sums, counts, best = {}, {}, None
    for s, k, v in sorted(rows):
        sums[k] = sums.get(k, 0) + (v or 0)
        counts[k] = counts.get(k, 0) + 1
        assert got[s] == (sums[k], counts[k], best), s
        if v is not None:
            best = v if best is None else max(best, v)


@pytest.mark.parametrize("width", [1, 13, 1000])
def test_prior_maxima_and_next_time(spark, width):
    rows = _rows(9)
    df = spark.createDataFrame(rows, "seq long, k string, v long")
    got = prior_maxima(df, {"m": F.col("v")}, arrival=F.col("seq"), bucket_width=width)
    got = {r.seq: r.m for r in got.collect()}
    best = None
    for s, _, v in sorted(rows):
        assert got[s] == best
        if v is not None:
            best = v if best is None else max(best, v)
    times = df.select("k", F.timestamp_micros(F.col("seq") * 1_000_000).alias("t"))
    nxt = (next_event_time(times, ["k"], "t", width * 1_000_000, out="n")
           .select("k", F.unix_seconds("t").alias("s"), F.unix_seconds("n").alias("n")).collect())
    by_key = {}
    for s, k, _ in rows:
        by_key.setdefault(k, []).append(s)
    expect = {}
    for k, ss in by_key.items():
        ss.sort()
        for a, b in zip(ss, ss[1:] + [None]):
            expect[(k, a)] = b
    assert len(nxt) == len(expect)
    for r in nxt:
        assert expect[(r.k, r.s)] == r.n


def _slot_pairs(events):
    """The one-slot rule run sequentially: events are (key, order, side, name)."""
    out, slots = [], {}
    for k, _, side, name in sorted(events):
        waiting = slots.get(k)
        if waiting is not None and waiting[0] != side:
            out.append((k, waiting[1], name) if side == 1 else (k, name, waiting[1]))
            slots[k] = None
        else:
            slots[k] = (side, name)
    return sorted(out)


@pytest.mark.parametrize("seed,width", [(5, None), (6, 1), (7, 5), (8, 40), (9, 1000)])
def test_pair_once_segmented_matches_slot_rule(spark, seed, width):
    from tidewise.operators.joins import pair_once_join
    rnd = random.Random(seed)
    # Events made up for the test: key "hot" holds most of them.
    events = []
    for i, t in enumerate(rnd.sample(range(5000), 600)):
        k = "hot" if rnd.random() < 0.7 else rnd.choice(["a", "b"])
        events.append((k, t, rnd.randint(0, 1), f"e{i}"))
    left = spark.createDataFrame([(k, t, n) for k, t, s, n in events if s == 0], "k string, t long, n string")
    right = spark.createDataFrame([(k, t, n) for k, t, s, n in events if s == 1], "k string, t long, n string")
    got = pair_once_join(left, right, "k", ["t"], ["n"], ["n"], bucket_width=width)
    got = sorted((r.k, r.l.n, r.r.n) for r in got.collect())
    assert got == _slot_pairs(events)
