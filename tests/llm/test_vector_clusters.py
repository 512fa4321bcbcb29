"""Clustering against a plain version that compares every vector with every centroid."""

from __future__ import annotations

import hashlib
import math
import random

from pareto.llm.vector_clusters import cluster_vectors


def plain_clusters(rows, size, clusters, rounds, seed):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) and abs(x) <= 131_072 for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"{seed}:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:clusters]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        found = assign()
        for k in range(len(centroids)):
            own = [v for (_, v), (_, cluster) in zip(kept, found) if cluster == k]
            if own:
                centroids[k] = [sum(x) // len(own) for x in zip(*own)]
    return sorted(((i, k, d) for (i, _), (d, k) in zip(kept, assign())), key=str), centroids


def run(spark, rows, **options):
    vectors = spark.createDataFrame([(i, v, 7) for i, v in rows], "vec_id long, embedding array<float>, cluster int")
    found, centroids = cluster_vectors(vectors, **options)
    return sorted((tuple(r) for r in found.collect()), key=str), centroids


def as_float(x: float) -> float:
    """A value that single precision holds exactly."""
    return round(x * 4096) / 4096


def test_clusters_match_plain_version(spark):
    draw = random.Random(5)
    centres = [[draw.uniform(-2, 2) for _ in range(6)] for _ in range(5)]
    rows = [(i, [as_float(c + draw.gauss(0, 0.4)) for c in draw.choice(centres)]) for i in range(600)]
    nan, inf = float("nan"), float("inf")
    rows += [(i, rows[3][1]) for i in range(700, 760)]  # one vector many times
    rows += [(7, rows[7][1]), (None, rows[9][1])]  # a repeated row and a null id
    rows += [(801, None), (802, []), (803, [1.0] * 5), (804, [1.0] * 5 + [None]), (805, [nan] * 6), (806, [0.0] * 5 + [-inf]), (807, [3e38] * 6), (808, [130_000.0] * 6)]
    options = {"size": 6, "clusters": 4, "rounds": 6, "seed": 3}
    assert run(spark, rows, **options) == plain_clusters(rows, **options)


def test_few_equal_and_no_vectors(spark):
    same = [(i, [0.5, -0.5]) for i in range(5)]
    options = {"size": 2, "clusters": 3, "rounds": 2, "seed": 1}
    assert run(spark, same, **options) == plain_clusters(same, **options)
    assert run(spark, same[:1], **options) == ([(0, 0, 0)], [[512, -512]])
    assert run(spark, [(1, None)], **options) == ([], [])
