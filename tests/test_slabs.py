"""Dominance within one large set, answered slab by slab, against brute force."""

from __future__ import annotations

import random

import pytest
from brute import dominates

from pareto.operators.slabs import count_both_ways, least_dominator

XYZ = ["x0", "x1", "x2"]


def cloud(n: int, top: int) -> list[tuple]:
    draw = random.Random(n + top)
    return sorted({(draw.randrange(top), draw.randrange(-top, top), float(draw.randrange(top))) for _ in range(n)})


@pytest.mark.parametrize("n, top, rows", [(500, 40, None), (500, 40, 30), (600, 6, 20), (60, 3, 1), (0, 1, None)])
def test_counts_and_least_dominators(spark, n, top, rows):
    points = cloud(n, top)
    df = spark.createDataFrame([(*p, i * 7 % 50) for i, p in enumerate(points)], "x0 int, x1 long, x2 double, e int").repartition(3)
    value = {p: i * 7 % 50 for i, p in enumerate(points)}
    counted = count_both_ways(df, XYZ, "above", "below", rows).collect()
    assert {tuple(r) for r in counted} == {(*p, value[p], sum(dominates(q, p) for q in points), sum(dominates(p, q) for q in points)) for p in points}
    least = least_dominator(df, XYZ, "e", "d", rows).collect()
    assert len(least) == len(counted) == len(points)
    assert {tuple(r) for r in least} == {(*p, value[p], min((value[q] for q in points if dominates(q, p)), default=None)) for p in points}
