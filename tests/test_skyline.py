"""Distributed skyline operators against brute force on small built tables."""

from __future__ import annotations

import math
import random

import pytest
from brute import skyline_by_key, skyline_of
from pyspark.sql import functions as F

from pareto.operators.skyline import (
    cell_skyline,
    filter_dominated,
    local_layers,
    local_skyline,
    merge_global,
    merge_keyed,
    skyline,
    skyline_layers,
    skyline_rows,
    sorted_key_skyline,
)

# Sample inputs with their skylines, and inputs on which a careless
# partitioning would lose points (empty origin box, edge slabs, on-axis
# points, negative values, duplicates, one dimension, 32-bit overflow).
GOLDEN = {
    "basic2": ([(9, 1), (3, 7), (2, 6), (5, 5), (4, 4), (7, 7), (6, 2), (1, 9)],
               {(1, 9), (2, 6), (4, 4), (6, 2), (9, 1)}),
    "basic3": ([(9, 1, 1), (3, 7, 3), (2, 2, 6), (5, 5, 5), (4, 4, 7), (7, 7, 3)],
               {(2, 2, 6), (3, 7, 3), (5, 5, 5), (9, 1, 1)}),
    "single": ([(3, 3)], {(3, 3)}),
    "quadrants": ([(3, 3), (6, 6), (2, 6), (6, 3)], {(2, 6), (3, 3)}),
    "empty_origin": ([(2, 9), (6, 6), (9, 2)], {(2, 9), (6, 6), (9, 2)}),
    "grid_edge": ([(9, 0), (1, 1)], {(1, 1), (9, 0)}),
    "dim_edge": ([(8, 0), (1, 1)], {(1, 1), (8, 0)}),
    "on_axis": ([(0, 5), (5, 0), (3, 3)], {(0, 5), (3, 3), (5, 0)}),
    "origin": ([(0, 0), (0, 5), (5, 0)], {(0, 0)}),
    "negative": ([(-2, 9), (-1, 5), (3, 3)], {(-2, 9), (-1, 5), (3, 3)}),
    "duplicates": ([(3, 3), (3, 3), (3, 4)], {(3, 3)}),
    "one_dim": ([(4,), (2,), (2,)], {(2,)}),
    "large": ([(999999999, 1), (1, 999999999)], {(1, 999999999), (999999999, 1)}),
}

SETTINGS = [(None, 2), ("dim", 2), ("dim", 6), ("dim", 11), ("grid", 2), ("grid", 3), ("angle", 2), ("angle", 3)]


def frame(spark, points):
    d = len(points[0])
    names = [f"x{i}" for i in range(d)]
    return spark.createDataFrame(points, names).repartition(3), names


def collected(df, names):
    return {tuple(r[n] for n in names) for r in df.collect()}


@pytest.mark.parametrize("name", sorted(GOLDEN))
@pytest.mark.parametrize("strategy,splits", SETTINGS)
def test_golden_cases_under_every_strategy(spark, name, strategy, splits):
    points, want = GOLDEN[name]
    df, names = frame(spark, points)
    got = skyline(df, names, strategy=strategy, splits=splits, max_value=10)
    rows = got.collect()
    assert len(rows) == len(want), "one row per distinct skyline point"
    assert collected(got, names) == want


def test_missing_dimensions_take_no_part(spark):
    rows = [(1.0, 9.0), (None, 0.0), (float("nan"), 0.0), (2.0, None), (5.0, 5.0), (0.0, 10.0), (-0.0, 10.0)]
    df = spark.createDataFrame(rows, "x0 double, x1 double")
    got = collected(skyline(df, ["x0", "x1"]), ["x0", "x1"])
    assert got == {(0.0, 10.0), (1.0, 9.0), (5.0, 5.0)}


@pytest.mark.parametrize("strategy", [None, "dim", "grid", "angle"])
def test_random_tables_match_brute_force(spark, strategy):
    rnd = random.Random(11)
    pts = [tuple(rnd.randint(0, 30) for _ in range(3)) for _ in range(1500)]
    df, names = frame(spark, pts)
    got = collected(skyline(df, names, strategy=strategy, splits=3, max_value=31), names)
    assert got == skyline_of(pts)


def test_keyed_skyline_with_null_key(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["a", "b", None]), rnd.randint(0, 9), rnd.randint(0, 9)) for _ in range(400)]
    # Odd rows: a key with one point, a repeated row, a row missing a coordinate.
    rows += [("solo", 5, 5), ("a", 0, 0), ("a", 0, 0), ("b", None, 1)]
    df = spark.createDataFrame(rows, "k string, x0 int, x1 int")
    got = {(r.k, (r.x0, r.x1)) for r in skyline(df, ["x0", "x1"], by=["k"], strategy="angle").collect()}
    want = skyline_by_key([(k, (a, b)) for k, a, b in rows if a is not None and b is not None])
    assert got == want


def test_skyline_rows_returns_whole_rows_with_copies(spark):
    rows = [(1, "a", 1, 5), (2, "b", 1, 5), (3, "c", 2, 6), (4, "d", 5, 1), (5, "e", None, 0)]
    df = spark.createDataFrame(rows, "id int, name string, x0 int, x1 int")
    got = sorted(r.id for r in skyline_rows(df, ["x0", "x1"]).collect())
    assert got == [1, 2, 4]


def test_merge_global_in_bounded_chunks(spark):
    rnd = random.Random(3)
    xs = [rnd.randint(0, 2000) for _ in range(3000)]
    pts = [(x, 2000 - x + rnd.randint(0, 5)) for x in xs]
    df, names = frame(spark, pts)
    got = collected(merge_global(df, names, broadcast_limit=97), names)
    assert got == skyline_of(pts)


def test_local_skyline_flushes_and_stays_a_superset(spark):
    rnd = random.Random(9)
    pts = [tuple(rnd.randint(0, 50) for _ in range(3)) for _ in range(2000)]
    df, names = frame(spark, pts)
    local = collected(local_skyline(df, names, chunk_rows=64), names)
    assert skyline_of(pts) <= local <= set(pts)


def test_cell_skyline_with_salts_is_a_superset(spark):
    rnd = random.Random(2)
    pts = [tuple(rnd.randint(0, 99) for _ in range(2)) for _ in range(1000)]
    df, names = frame(spark, pts)
    cand = collected(cell_skyline(df, names, [], "grid", 2, 100, partitions=4, salts=3), names)
    assert skyline_of(pts) <= cand <= set(pts)


def test_filter_dominated_by_chunks(spark):
    rnd = random.Random(4)
    a = [tuple(rnd.randint(0, 40) for _ in range(2)) for _ in range(300)]
    b = [(x, 40 - x) for x in range(0, 41, 2)] + [(20, 20)]
    dfa = spark.createDataFrame(a, "x0 long, x1 long")
    dfb = spark.createDataFrame(b, "x0 long, x1 long")
    got = sorted(tuple(r) for r in filter_dominated(dfa, dfb, ["x0", "x1"], broadcast_limit=4).collect())
    sky_b = skyline_of(b)
    from brute import dominates
    want = sorted(p for p in a if not any(dominates(q, p) for q in sky_b))
    assert got == want


def test_bad_settings_raise(spark):
    df, names = frame(spark, [(1, 2)])
    with pytest.raises(ValueError):
        skyline(df, names, strategy="hash")
    with pytest.raises(ValueError):
        skyline(df, names, strategy="grid", splits=0, max_value=10)
    with pytest.raises(ValueError):
        skyline(df, [])
    with pytest.raises(ValueError):
        skyline(df, ["nope"])


def test_plan_keeps_cells_in_generated_code(spark):
    df, names = frame(spark, GOLDEN["basic3"][0])
    from pareto.functions.cells import cell_of
    plan = df.withColumn("cell", cell_of("angle", [F.col(n) for n in names], 2, None))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert not math.isnan(0.0)


def brute_layers(points) -> dict:
    remaining = set(map(tuple, points))
    out, layer = {}, 1
    while remaining:
        top = skyline_of(remaining)
        out.update({p: layer for p in top})
        remaining -= top
        layer += 1
    return out


@pytest.mark.parametrize("depth,limit", [(1, 100_000), (3, 100_000), (8, 100_000), (4, 40), (2, 7)])
def test_skyline_layers_peel_several_layers_per_pass(spark, depth, limit):
    rnd = random.Random(depth * 31 + limit)
    pts = [tuple(rnd.randint(0, 12) for _ in range(3)) for _ in range(600)]
    pts += [(-1, 20, 20), (20, -1, 20), (5, 5, 5), (5, 5, 5)]
    df, names = frame(spark, pts)
    got = {tuple(r[n] for n in names): r.layer
           for r in skyline_layers(df, names, broadcast_limit=limit, depth=depth).collect()}
    assert got == brute_layers(pts)


def test_many_layers_take_few_steps(spark):
    # A chain of 2,000 layers runs through all boxes, and some points lie beside it.
    pts = [(i, i, i) for i in range(2_000)] + [(0, 3_000, 0), (3_000, 0, 1), (3_000, 3_000, 1_500)]
    df, names = frame(spark, pts)
    jobs = "layers-of-a-chain"
    spark.sparkContext.setJobGroup(jobs, jobs)
    try:
        got = {tuple(r[n] for n in names): r.layer for r in skyline_layers(df, names, broadcast_limit=300).collect()}
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert got == {**{(i, i, i): i + 1 for i in range(2_000)}, (0, 3_000, 0): 2, (3_000, 0, 1): 2, (3_000, 3_000, 1_500): 1_502}
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(jobs)) < 60


def test_local_layers_hold_the_first_global_layers(spark):
    rnd = random.Random(5)
    pts = list({tuple(rnd.randint(0, 30) for _ in range(2)) for _ in range(800)})
    df, names = frame(spark, pts)
    cand = collected(local_layers(df, names, 3, chunk_rows=50), names)
    want = {p for p, layer in brute_layers(pts).items() if layer <= 3}
    assert want <= cand <= set(pts)


@pytest.mark.parametrize("block_rows", [1, 7, 50_000])
def test_merge_keyed_in_blocks_with_a_hot_key(spark, block_rows):
    rnd = random.Random(block_rows)
    # One key holds most rows; a null key and a one-row key are odd cases.
    rows = [("hot", rnd.randint(0, 30), rnd.randint(0, 30), rnd.randint(0, 30)) for _ in range(500)]
    rows += [(rnd.choice(["a", None]), rnd.randint(0, 9), rnd.randint(0, 9), rnd.randint(0, 9)) for _ in range(100)]
    rows += [("solo", 1, 2, 3), ("hot", 0, 30, 30), ("hot", 0, 30, 30)]
    df = spark.createDataFrame(rows, "k string, x0 int, x1 int, x2 int").repartition(4)
    names = ["x0", "x1", "x2"]
    got = {(r.k, (r.x0, r.x1, r.x2)) for r in merge_keyed(df, names, ["k"], block_rows=block_rows).collect()}
    assert got == skyline_by_key([(k, p) for k, *p in rows])


@pytest.mark.parametrize("limit", [1, 5, 64])
def test_merge_global_through_ties_of_the_order(spark, limit):
    # Many points share one coordinate sum, and some share the first
    # coordinate too, so chunks must split inside ties.
    pts = [(x, 40 - x, z) for x in range(41) for z in (0, 1)] + [(5, 35, 0), (3, 40, 0), (50, 50, 50)]
    df, names = frame(spark, pts)
    assert collected(merge_global(df, names, broadcast_limit=limit), names) == skyline_of(pts)
    fl = spark.createDataFrame([tuple(float(v) for v in p) for p in pts], names)
    assert collected(merge_global(fl, names, broadcast_limit=limit), names) == skyline_of(pts)


def test_sorted_key_skyline_carries_keys_across_chunks(spark):
    rnd = random.Random(11)
    rows = [(rnd.choice(["a", "b", "c", None]), rnd.randint(0, 20), rnd.randint(0, 20), rnd.randint(0, 20))
            for _ in range(700)]
    df = spark.createDataFrame(rows, "k string, x0 int, x1 int, x2 int")
    names = ["x0", "x1", "x2"]
    ordered = df.repartition(2, "k").sortWithinPartitions("k")
    got = {(r.k, (r.x0, r.x1, r.x2)) for r in sorted_key_skyline(ordered, names, ["k"], chunk_rows=37).collect()}
    assert got == skyline_by_key([(k, p) for k, *p in rows])


def test_large_integer_keys_stay_apart_beside_a_null_key(spark):
    rows = [(2**53, 1, 1), (2**53 + 1, 2, 2), (None, 3, 3), (None, 4, 4)]
    found = skyline(spark.createDataFrame(rows, "k long, x0 long, x1 long").coalesce(1), ["x0", "x1"], by=["k"])
    assert {tuple(r) for r in found.collect()} == set(rows[:3])
