"""The NumPy kernels against brute force, on generated point sets."""

from __future__ import annotations

import numpy as np
from brute import dominates, skyline_of
from hypothesis import given, settings
from hypothesis import strategies as st

from pareto.operators import kernel

coord = st.integers(min_value=-5, max_value=5)


def point_sets(d):
    return st.lists(st.tuples(*[coord] * d), min_size=0, max_size=60)


def columns(points, d, dtype=np.int64):
    return [np.array([p[i] for p in points], dtype=dtype) for i in range(d)]


def kernel_skyline(points, d, dtype=np.int64):
    cols = columns(points, d, dtype)
    idx = kernel.skyline_index(cols)
    return [tuple(int(c[i]) for c in cols) for i in idx]


@settings(max_examples=60, deadline=None)
@given(st.integers(min_value=1, max_value=5).flatmap(lambda d: st.tuples(st.just(d), point_sets(d))))
def test_skyline_index_matches_brute_force(case):
    d, points = case
    got = kernel_skyline(points, d)
    assert len(got) == len(set(got)), "one row per distinct point"
    assert set(got) == skyline_of(points)


@settings(max_examples=30, deadline=None)
@given(point_sets(3))
def test_skyline_index_on_floats(points):
    got = kernel_skyline(points, 3, np.float64)
    assert set(got) == skyline_of(points)


def test_skyline_index_blocks_larger_than_one_block():
    rng = np.random.default_rng(7)
    # Anti-correlated points: most of them are on the skyline.
    x = rng.integers(0, 5000, 4000)
    pts = list(zip(x.tolist(), (5000 - x + rng.integers(0, 3, 4000)).tolist(), rng.integers(0, 3, 4000).tolist()))
    assert set(kernel_skyline(pts, 3)) == skyline_of(pts)


def test_large_integers_keep_precision():
    big = 1 << 60
    pts = [(big + 1, 0), (big, 0)]
    assert kernel_skyline(pts, 2) == [(big, 0)]


@settings(max_examples=40, deadline=None)
@given(point_sets(3), point_sets(3))
def test_dominance_counts(build, probe):
    build = sorted(set(build))
    b = columns(build, 3)
    p = columns(probe, 3)
    by = kernel.dominance_count(b, p, "dominated_by")
    of = kernel.dominance_count(b, p, "dominates")
    assert by.tolist() == [sum(dominates(x, a) for x in build) for a in probe]
    assert of.tolist() == [sum(dominates(a, x) for x in build) for a in probe]


def test_counts_of_large_sets_are_divided_exactly():
    rng = np.random.default_rng(3)
    for top in (12, 1 << 60):  # many equal values, and hardly any
        build, probe = ([rng.integers(0, top, n) for _ in range(3)] for n in (20_000, 3_000))
        got = kernel.count_at_most(build, probe)
        for i in range(0, 3_000, 97):
            assert got[i] == np.logical_and.reduce([x <= y[i] for x, y in zip(build, probe)]).sum()


@settings(max_examples=40, deadline=None)
@given(point_sets(2), point_sets(2))
def test_dominance_min_and_any(build, probe):
    build = sorted(set(build))
    values = list(range(100, 100 + len(build)))
    b = columns(build, 2)
    p = columns(probe, 2)
    got = list(kernel.dominance_min(b, p, np.array(values, dtype=np.int64)))
    want = [min((v for x, v in zip(build, values) if dominates(x, a)), default=None) for a in probe]
    assert got == want
    assert kernel.dominance_any(b, p).tolist() == [any(dominates(x, a) for x in build) for a in probe]


def test_distinct_index_orders_lexicographically():
    cols = columns([(2, 1), (1, 5), (2, 1), (1, 2)], 2)
    idx = kernel.distinct_index(cols)
    assert [(int(cols[0][i]), int(cols[1][i])) for i in idx] == [(1, 2), (1, 5), (2, 1)]


@settings(max_examples=80, deadline=None)
@given(st.integers(min_value=1, max_value=4).flatmap(
    lambda d: st.tuples(st.just(d), st.lists(st.tuples(st.integers(0, 3), st.tuples(*[coord] * d)),
                                             min_size=0, max_size=80))),
       st.sampled_from([2, 5, 1024]))
def test_grouped_skyline_matches_brute_force_per_group(case, block):
    d, rows = case
    codes = np.array([g for g, _ in rows], dtype=np.int64)
    cols = columns([p for _, p in rows], d)
    idx = kernel.skyline_index_by(codes, cols, block=block)
    got = [(int(codes[i]), tuple(int(c[i]) for c in cols)) for i in idx]
    assert len(got) == len(set(got)), "one row per distinct point of a group"
    want = {(g, p) for g in {g for g, _ in rows} for p in skyline_of([p for h, p in rows if h == g])}
    assert set(got) == want


def test_large_frontiers_are_not_compared_pair_by_pair(monkeypatch):
    draw = np.random.default_rng(3)
    points = draw.integers(0, 1_000_000, (60_000, 3))
    cols = [*points.T, 1_500_000 - points.sum(axis=1) + draw.integers(0, 2_000, len(points))]
    codes = np.where(np.arange(len(points)) % 50 == 0, np.arange(len(points)) % 7, 9)
    compare, pairs = kernel._weakly_dominated, []

    def counting(front, cand):
        pairs.append(len(front[0]) * len(cand[0]))
        return compare(front, cand)

    monkeypatch.setattr(kernel, "_weakly_dominated", counting)
    found = kernel.skyline_index_by(codes, cols)
    assert sum(pairs) < len(points) ** 2 / 10
    for code in np.unique(codes):
        own = np.flatnonzero(codes == code)
        some = own[::37]
        free = ~kernel.dominance_any([c[own] for c in cols], [c[some] for c in cols])
        assert set(some[free]) == set(found) & set(some)


@settings(max_examples=40, deadline=None)
@given(st.integers(min_value=1, max_value=4).flatmap(lambda d: st.tuples(st.just(d), point_sets(d))))
def test_chain_layers_match_repeated_skylines(case):
    d, points = case
    points = sorted(set(points))
    want, left, layer = {}, set(points), 1
    while left:
        top = skyline_of(left)
        want.update(dict.fromkeys(top, layer))
        left -= top
        layer += 1
    if points:
        assert kernel.chain_layers(columns(points, d), np.ones(len(points), np.int64)).tolist() == [want[p] for p in points]


def test_chain_layers_build_on_layers_from_elsewhere():
    x = np.arange(1_000)
    assert kernel.chain_layers([x, x], np.where(x == 300, 5_000, 1)).tolist() == [*range(1, 301), *range(5_000, 5_700)]
