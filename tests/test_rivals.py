"""Comparisons in pieces, and short lists of points, against brute force."""

from __future__ import annotations

import os
import random
from itertools import combinations

import numpy as np
import pytest
from brute import dominates, skyline_of
from pyspark.sql import functions as F

from pareto.operators import counts, kernel
from pareto.operators.dominance import dominance_stat
from pareto.operators.kernel import skyline_index
from pareto.operators.pieces import compare_in_pieces, merge_in_pieces
from pareto.plans import offers
from pareto.plans.offers import MEASURES, eligible
from pareto.plans.rivals import failover_pairs, representatives

XY = ["x0", "x1", "x2"]


def cloud(n: int, seed: int, top: int = 30) -> list[tuple]:
    draw = random.Random(seed)
    return sorted({tuple(draw.randrange(top) for _ in XY) for _ in range(n)})


@pytest.mark.parametrize("rows", [7, 60, None])
def test_comparison_in_pieces(spark, rows):
    ours, theirs = cloud(300, 1), cloud(400, 2)
    a = spark.createDataFrame([(*p, None if i % 3 else "k") for i, p in enumerate(ours)], "x0 int, x1 int, x2 int, tag string")
    b = spark.createDataFrame([(*p, i) for i, p in enumerate(theirs)], "x0 int, x1 int, x2 int, v int")
    beaten = {p: [i for i, q in enumerate(theirs) if dominates(q, p)] for p in ours}
    counted = compare_in_pieces(a, b, XY, "n", piece_rows=rows, probe_rows=90)
    assert {tuple(r[:3]): r["n"] for r in counted.collect()} == {p: len(v) for p, v in beaten.items()}
    least = compare_in_pieces(a, b, XY, "least", "min", "v", piece_rows=rows, probe_rows=90).collect()
    assert {tuple(r[:3]): r["least"] for r in least} == {p: min(v, default=None) for p, v in beaten.items()}
    assert compare_in_pieces(a, b.limit(0), XY, "n").where("n = 0").count() == len(ours)
    assert compare_in_pieces(a.limit(0), b, XY, "n").count() == 0


def test_counting_shuffles_each_point_a_few_times(spark):
    points = spark.range(40_000).select(*(F.pmod(F.xxhash64("id", F.lit(d)), F.lit(1 << 50)).alias(d) for d in XY)).persist()
    sent = spark.sparkContext.accumulator(0)
    compare = counts.count_at_most

    def counting(build, probe):
        sent.add(len(build[0]) + len(probe[0]))
        return compare(build, probe)

    counts.count_at_most = counting
    try:
        found = counts.count_dominators(points, points, XY, "n", slab_rows=400).agg(F.sum("n")).first()[0]
    finally:
        counts.count_at_most = compare
    assert 0 < sent.value <= 2 * len(XY) * 40_000
    x = [points.toArrow().column(d).to_numpy() for d in XY]
    assert found == kernel.count_at_most(x, x).sum() - 40_000


def test_skyband_counts_only_points_near_the_skyline(spark, monkeypatch):
    points = [(*p, sum(p) % 7) for p in cloud(900, 5)]
    counted = []

    def counting(probe, build, *args):
        counted.append((probe.count(), build.count()))
        return dominance_stat(probe, build, *args)

    monkeypatch.setattr(offers, "dominance_stat", counting)
    found = offers._skyband(spark.createDataFrame(points, "latency_ms int, price_micros int, error_ppm int, downtime_s int").repartition(2), 3)
    beaten = {p: sum(dominates(q, p) for q in points) for p in points}
    assert {tuple(r[:4]): r["dominators"] for r in found.collect()} == {p: n for p, n in beaten.items() if n < 3}
    assert max(counted[0]) < len(points)


@pytest.mark.parametrize("rows", [1, 9, 1000])
def test_merge_in_pieces_of_a_large_frontier(spark, rows):
    points = [(x, float(y), 60 - x - y + (x * int(y)) % 2) for x in range(12) for y in range(12)]
    found = merge_in_pieces(spark.createDataFrame(points, "x0 long, x1 double, x2 int"), XY, rows)
    assert {tuple(r) for r in found.collect()} == skyline_of(points)


def test_representatives_are_picked_greedily(spark):
    points = cloud(500, 4)
    left, want = set(points), []
    for _ in range(6):
        n, pick = min((-sum(dominates(p, q) for q in left), p) for p in skyline_of(points))
        if not n:
            break
        want.append((*pick, -n))
        left = {q for q in left if not dominates(pick, q)}
    assert representatives(spark.createDataFrame(points, "x0 int, x1 int, x2 int"), XY, 6) == want
    assert representatives(spark.createDataFrame([(1, 1, 1), (1, 1, 1)], "x0 int, x1 int, x2 int"), XY) == []


def test_failover_pairs(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    found = failover_pairs(spark, base).collect()
    offers = {r["offer_id"]: r for r in eligible(spark, base, ["provider_id", "region"]).collect()}
    regions: dict[str, list] = {}
    for offer in offers.values():
        if offer["region"] is not None:
            regions.setdefault(offer["region"].strip().lower(), []).append(offer)
    want = set()
    for region, own in regions.items():
        pairs = np.array([[max(a[m], b[m]) if m != "price_micros" else a[m] + b[m] for m in MEASURES]
                          for a, b in combinations(own, 2) if a["provider_id"] != b["provider_id"]]).reshape(-1, len(MEASURES))
        want |= {(region, *pairs[i].tolist()) for i in skyline_index(list(pairs.T))}
    assert len(found) == len(want) and {tuple(r)[:5] for r in found} == want
    for pair in found:
        a, b = offers[pair["offer_id_a"]], offers[pair["offer_id_b"]]
        assert a["offer_id"] < b["offer_id"] and a["provider_id"] != b["provider_id"]
        assert {o["region"].strip().lower() for o in (a, b)} == {pair["region"]}
        assert [sum(m) if i == 1 else max(m) for i, m in enumerate(zip(*([o[m] for m in MEASURES] for o in (a, b))))] == [pair[m] for m in MEASURES]
