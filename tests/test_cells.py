"""Cell assignment and grid pruning on the sample and edge-case inputs."""

from __future__ import annotations

import math
import random

import pytest
from brute import skyline_of
from pyspark.sql import functions as F

from pareto.functions.cells import angles, cell_of, check_strategy
from pareto.operators.partition import grid_prune
from pareto.operators.skyline import drop_shadowed, skyline
from pareto.plans.points import cell_load_profile

BASIC2 = [(9, 1), (3, 7), (2, 6), (5, 5), (4, 4), (7, 7), (6, 2), (1, 9)]


def cells(spark, points, strategy, splits, max_value=10):
    names = [f"x{i}" for i in range(len(points[0]))]
    df = spark.createDataFrame(points, names)
    out = df.select(cell_of(strategy, [F.col(n) for n in names], splits, max_value).alias("c"))
    return [r.c for r in out.collect()]


def test_cells_of_basic2(spark):
    assert cells(spark, BASIC2, "dim", 2) == [1, 0, 0, 1, 0, 1, 1, 0]
    assert cells(spark, BASIC2, "grid", 2) == [2, 1, 1, 3, 0, 3, 2, 1]
    assert cells(spark, BASIC2, "angle", 2) == [0, 1, 1, 1, 1, 1, 0, 1]


def test_edge_indices_are_clamped(spark):
    # Oversized, on-axis, negative and origin points stay in the cells that exist.
    assert cells(spark, [(9, 0)], "grid", 3) == [6]
    assert cells(spark, [(8, 0)], "dim", 6) == [5]
    assert cells(spark, [(8, 0)], "dim", 11) == [8]
    assert cells(spark, [(0, 5), (5, 0), (0, 0)], "angle", 2) == [1, 0, 0]
    assert cells(spark, [(-2, 9), (-1, 5)], "dim", 2) == [0, 0]
    assert cells(spark, [(4,), (2,)], "angle", 3) == [0, 0]


def test_angles_do_not_overflow(spark):
    df = spark.createDataFrame([(999999999, 1, 5)], "x0 int, x1 int, x2 int")
    got = df.select(*angles([F.col("x0"), F.col("x1"), F.col("x2")])).first()
    assert got[0] == pytest.approx(math.atan2(math.sqrt(1 + 25), 999999999))
    assert got[1] == pytest.approx(math.atan2(5, 1))


def test_cell_counts_are_checked():
    assert check_strategy("grid", 4, 4) == 256
    assert check_strategy("angle", 4, 2) == 8
    assert check_strategy("dim", 4, 7) == 7
    with pytest.raises(ValueError):
        check_strategy("grid", 64, 2)
    with pytest.raises(ValueError):
        check_strategy("other", 2, 2)


def test_grid_prune_keeps_points_behind_an_empty_origin(spark):
    df = spark.createDataFrame([(2, 9), (6, 6), (9, 2)], "x0 long, x1 long")
    kept = {(r.x0, r.x1) for r in grid_prune(df, ["x0", "x1"], 2, 10).collect()}
    assert kept == {(2, 9), (6, 6), (9, 2)}


def test_grid_prune_on_basic2(spark):
    df = spark.createDataFrame(BASIC2, "x0 long, x1 long")
    kept = {(r.x0, r.x1) for r in grid_prune(df, ["x0", "x1"], 2, 10).collect()}
    assert kept == set(BASIC2) - {(5, 5), (7, 7)}


def test_grid_prune_preserves_the_skyline(spark):
    rnd = random.Random(8)
    pts = [tuple(rnd.randint(0, 99) for _ in range(3)) for _ in range(800)] + [(150, -3, 40)]
    df = spark.createDataFrame(pts, "x0 long, x1 long, x2 long")
    kept = {(r.x0, r.x1, r.x2) for r in grid_prune(df, ["x0", "x1", "x2"], 4, 100).collect()}
    assert kept <= set(pts)
    assert skyline_of(kept) == skyline_of(pts)


@pytest.mark.parametrize("splits, limit", [(50, 100_000), (50, 3), (1, 100_000)])
def test_shadowed_boxes_however_many_are_possible(spark, splits, limit):
    rnd = random.Random(9)
    pts = [tuple(rnd.randint(0, 999) for _ in range(4)) for _ in range(300)] + [(5, 5, 1500, -3)]
    box = {p: [min(splits - 1, max(0, x // (1000 // splits))) for x in p] for p in pts}
    want = {p for p in pts if not any(all(a < b for a, b in zip(o, box[p])) for o in box.values())}
    dims = ["x0", "x1", "x2", "x3"]
    df = spark.createDataFrame(pts, "x0 long, x1 long, x2 long, x3 long")
    assert {tuple(r) for r in drop_shadowed(df, dims, splits, 1000, limit).collect()} == want
    assert {tuple(r) for r in skyline(df, dims, strategy="grid", splits=splits, max_value=1000).collect()} == skyline_of(pts)


def test_load_profile_gives_cells_to_points_and_not_to_records(spark, scratch):
    # Made-up records: two points in one cell, one of them sent 50 times and once more as a replay.
    rows = [("svc.qos.d4", 0, i, "1 2 3 4") for i in [*range(50), 0]] + [("svc.qos.d4", 1, 0, "2 2 3 4")]
    spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, value string").write.parquet(f"{scratch}/point_messages.parquet")
    profile = cell_load_profile(spark, scratch)
    assert {(r.strategy, r.records, r.points, r.local_skyline) for r in profile.where("strategy != 'angle'").collect()} == {("dim", 51, 2, 1), ("grid", 51, 2, 1)}
    # Points are distinct before they are repeated for each strategy.
    assert "distinct" not in profile._jdf.queryExecution().executedPlan().toString()
