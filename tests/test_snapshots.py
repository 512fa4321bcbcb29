"""Epochs, snapshots, lifetimes and the progressive skyline against brute force."""

from __future__ import annotations

import bisect
import random

from brute import dominates, progressive, skyline_of
from pyspark.sql import functions as F

from pareto.operators.dominance import dominance_stat, keyed_min_dominator
from pareto.operators.snapshots import (
    assign_epoch,
    cumulative_snapshots,
    epoch_snapshots,
    progressive_skyline,
)

BASIC2 = [(9, 1), (3, 7), (2, 6), (5, 5), (4, 4), (7, 7), (6, 2), (1, 9)]


def test_assign_epoch_in_bounded_passes(spark):
    marks = [5, 10, 10, 20, 35]
    times = [0, 5, 6, 10, 11, 20, 34, 35, 36, None]
    df = spark.createDataFrame([(t,) for t in times], "t long")
    m = spark.createDataFrame([(x,) for x in marks], "m long")
    uniq = sorted(set(marks))
    want = [None if t is None or t > uniq[-1] else bisect.bisect_left(uniq, t) + 1 for t in times]
    for limit in (1, 2, 100):
        got = assign_epoch(df, F.col("t"), m, "e", limit=limit).collect()
        assert sorted(((r.t, r.e) for r in got), key=repr) == sorted(zip(times, want), key=repr)


def test_basic2_snapshots(spark):
    rows = [(i + 1, 1 if i < 4 else 2, x, y) for i, (x, y) in enumerate(BASIC2)]
    df = spark.createDataFrame(rows, "seq long, epoch long, x0 long, x1 long")
    cum = {(r.epoch, (r.x0, r.x1)) for r in cumulative_snapshots(df, ["x0", "x1"], "epoch", 3).collect()}
    assert {p for e, p in cum if e == 1} == {(2, 6), (5, 5), (9, 1)}
    assert {p for e, p in cum if e == 2} == {(1, 9), (2, 6), (4, 4), (6, 2), (9, 1)}
    assert {p for e, p in cum if e == 3} == {(1, 9), (2, 6), (4, 4), (6, 2), (9, 1)}
    per = {(r.epoch, (r.x0, r.x1)) for r in epoch_snapshots(df, ["x0", "x1"], "epoch").collect()}
    assert {p for e, p in per if e == 2} == {(1, 9), (4, 4), (6, 2)}


def random_stream(seed, n=600, keys=("a", "b", None)):
    rnd = random.Random(seed)
    return [(i, rnd.choice(keys), rnd.randint(1, 5), rnd.randint(0, 12), rnd.randint(0, 12), rnd.randint(0, 12))
            for i in range(n)]


def test_cumulative_snapshots_per_key(spark):
    rows = random_stream(1)
    df = spark.createDataFrame(rows, "seq long, k string, epoch long, x0 long, x1 long, x2 long")
    got = {(r.k, r.epoch, (r.x0, r.x1, r.x2))
           for r in cumulative_snapshots(df, ["x0", "x1", "x2"], "epoch", 6, by=["k"]).collect()}
    want = set()
    for k in ("a", "b", None):
        for e in range(1, 7):
            pts = [r[3:] for r in rows if r[1] == k and r[2] <= e]
            want |= {(k, e, p) for p in skyline_of(pts)}
    assert got == want


def test_progressive_skyline_keeps_copies(spark):
    rows = random_stream(2, n=400, keys=("a", "b"))
    rows += [(400, "a", 1, 0, 0, 0), (401, "a", 1, 0, 0, 0)]
    df = spark.createDataFrame(rows, "seq long, k string, epoch long, x0 long, x1 long, x2 long")
    got = sorted((r.k, r.seq) for r in progressive_skyline(df, ["x0", "x1", "x2"], ["seq"], by=["k"],
                                                           buckets=8).collect())
    want = []
    for k in ("a", "b"):
        mine = [r for r in rows if r[1] == k]
        kept = set(progressive([r[3:] for r in mine]))
        want += [(k, r[0]) for r in mine
                 if not any(dominates(q[3:], r[3:]) for q in mine if q[0] < r[0]) and r[3:] in kept]
    assert got == sorted(want)


def test_progressive_skyline_single_key(spark):
    rows = [(i + 1, x, y) for i, (x, y) in enumerate(BASIC2)]
    df = spark.createDataFrame(rows, "seq long, x0 long, x1 long")
    got = sorted(r.seq for r in progressive_skyline(df, ["x0", "x1"], ["seq"], buckets=3).collect())
    assert got == [1, 2, 3, 4, 5, 7, 8]


def test_keyed_min_dominator_in_small_blocks(spark):
    rnd = random.Random(6)
    pts = {(rnd.choice(["a", "b", None]), rnd.randint(0, 15), rnd.randint(0, 15)) for _ in range(500)}
    rows = [(k, x, y, rnd.randint(1, 9)) for k, x, y in pts]
    df = spark.createDataFrame(rows, "k string, x0 long, x1 long, e long")
    got = {(r.k, r.x0, r.x1): r.d for r in keyed_min_dominator(df, ["x0", "x1"], ["k"], "e", "d",
                                                               block_rows=7).collect()}
    want = {}
    for k, x, y, _ in rows:
        ds = [e for k2, x2, y2, e in rows if k2 == k and dominates((x2, y2), (x, y))]
        want[(k, x, y)] = min(ds) if ds else None
    assert got == want


def test_dominance_stat_in_chunks(spark):
    rnd = random.Random(7)
    build = sorted({(rnd.randint(0, 20), rnd.randint(0, 20)) for _ in range(200)})
    probe = [(rnd.randint(0, 20), rnd.randint(0, 20)) for _ in range(150)]
    b = spark.createDataFrame(build, "x0 long, x1 long")
    p = spark.createDataFrame(probe, "x0 long, x1 long")
    got = sorted(tuple(r) for r in dominance_stat(p, b, ["x0", "x1"], "n", chunk_rows=30).collect())
    want = sorted((x, y, sum(dominates(q, (x, y)) for q in build)) for x, y in probe)
    assert got == want
    got = sorted(tuple(r) for r in dominance_stat(p, b, ["x0", "x1"], "n", how="count_dominated",
                                                  chunk_rows=30).collect())
    want = sorted((x, y, sum(dominates((x, y), q) for q in build)) for x, y in probe)
    assert got == want
