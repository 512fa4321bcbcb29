"""NumPy kernels that run inside Spark tasks.

Every function here works on one Arrow batch or one bounded chunk of rows that
Spark has already partitioned; none of them sees a whole table.  Points are
passed as a list of 1-D arrays, one per dimension, so integer and float
columns are compared in their own types (a single float matrix would lose
precision above 2**53).  Smaller is better on every dimension.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

# Cells of a comparison matrix evaluated at once; bounds the memory of one
# dominance test to a few tens of megabytes whatever the input size.
_MATRIX_CELLS = 1 << 22

#: From so many skyline points on, comparing all pairs is left.
LARGE_FRONTIER = 2_048


def _take(cols, idx):
    return [c[idx] for c in cols]


def distinct_index(cols) -> np.ndarray:
    """Indices of the first occurrence of every distinct point, in
    lexicographic order of the coordinates."""
    n = len(cols[0]) if cols else 0
    if n == 0:
        return np.zeros(0, dtype=np.int64)
    order = np.lexsort(tuple(reversed(cols)))
    if n == 1:
        return order
    new = np.zeros(n, dtype=bool)
    new[0] = True
    for c in cols:
        s = c[order]
        new[1:] |= s[1:] != s[:-1]
    return order[new]


def linear_extension(cols) -> np.ndarray:
    """An order in which no point comes after a point it dominates.

    Sorts by the sum of per-axis dense ranks, which is strictly smaller for a
    dominating point, and breaks ties lexicographically.
    """
    score = np.zeros(len(cols[0]), dtype=np.int64)
    for c in cols:
        score += np.unique(c, return_inverse=True)[1].astype(np.int64)
    return np.lexsort(tuple(reversed(cols)) + (score,))


def _weakly_dominated(front, cand) -> np.ndarray:
    """For each candidate, whether some front point is <= it on every axis."""
    m = len(front[0])
    k = len(cand[0])
    out = np.zeros(k, dtype=bool)
    if m == 0 or k == 0:
        return out
    step = max(1, _MATRIX_CELLS // max(k, 1))
    for lo in range(0, m, step):
        hi = min(m, lo + step)
        mat = front[0][lo:hi, None] <= cand[0][None, :]
        for f, c in zip(front[1:], cand[1:]):
            mat &= f[lo:hi, None] <= c[None, :]
        out |= mat.any(axis=0)
    return out


def _skyline_sorted(cols, block: int = 1024) -> np.ndarray:
    """Skyline of distinct points given in a linear extension of dominance.

    Sort-filter-skyline: a point can only be dominated by an earlier one, so
    survivors are final and nothing is ever evicted.  Work proceeds in blocks:
    a block is first tested against the frontier, then its survivors against
    each other.  Once the frontier is large, the rest is counted against itself,
    which takes far fewer steps than comparing all pairs.
    """
    n = len(cols[0])
    keep = []
    front = [c[:0] for c in cols]
    for lo in range(0, n, block):
        if len(front[0]) >= LARGE_FRONTIER and n - lo > block:
            rest = np.arange(lo, n)
            rest = rest[~_weakly_dominated(front, _take(cols, rest))]
            cand = _take(cols, rest)
            keep.append(rest[count_at_most(cand, cand) == 1])
            break
        hi = min(n, lo + block)
        idx = np.arange(lo, hi)
        cand = _take(cols, idx)
        alive = ~_weakly_dominated(front, cand)
        idx = idx[alive]
        if len(idx) > 1:
            cand = _take(cols, idx)
            mat = cand[0][:, None] <= cand[0][None, :]
            for c in cand[1:]:
                mat &= c[:, None] <= c[None, :]
            np.fill_diagonal(mat, False)
            idx = idx[~mat.any(axis=0)]
        if len(idx):
            keep.append(idx)
            front = [np.concatenate([f, c[idx]]) for f, c in zip(front, cols)]
    if not keep:
        return np.zeros(0, dtype=np.int64)
    return np.concatenate(keep)


def skyline_index(cols) -> np.ndarray:
    """Row indices of the skyline of the given points, one per distinct point."""
    if not cols or len(cols[0]) == 0:
        return np.zeros(0, dtype=np.int64)
    uniq = distinct_index(cols)
    d = len(cols)
    if d == 1:
        c = cols[0][uniq]
        return uniq[c == c.min()]
    if d == 2:
        # Lexicographic order: keep a point when its second coordinate beats
        # every earlier one.
        y = cols[1][uniq]
        if len(y) == 1:
            return uniq
        prefix = np.minimum.accumulate(y)
        keep = np.ones(len(y), dtype=bool)
        keep[1:] = y[1:] < prefix[:-1]
        return uniq[keep]
    sub = _take(cols, uniq)
    order = linear_extension(sub)
    sub = _take(sub, order)
    return uniq[order[_skyline_sorted(sub)]]


def skyline_index_by(codes, cols, block: int = 1024) -> np.ndarray:
    """Row indices of the skyline of every group, one per distinct point of
    a group; ``codes`` holds an integer group code per row.

    All groups are handled in one sort: by group, then by a linear extension
    of dominance (the sum of per-axis dense ranks over all rows is one within
    every group), then by the coordinates.  The block-wise sort-filter pass
    compares only rows of the same group, so many small groups cost a few
    vectorised passes rather than one call each.
    """
    n = len(codes)
    if n == 0 or not cols:
        return np.zeros(0, dtype=np.int64)
    codes = np.asarray(codes)
    d = len(cols)
    sizes = np.bincount(np.unique(codes, return_inverse=True)[1])
    if d > 2 and sizes.max() > 4 * LARGE_FRONTIER:
        # A large group has a kernel call of its own, as its frontier may be large too.
        order = np.argsort(codes, kind="stable")
        groups = np.split(order, np.cumsum(sizes)[:-1])
        small = [g for g in groups if len(g) <= 4 * LARGE_FRONTIER]
        found = [g[skyline_index(_take(cols, g))] for g in groups if len(g) > 4 * LARGE_FRONTIER]
        if small:
            rest = np.concatenate(small)
            found.append(rest[skyline_index_by(codes[rest], _take(cols, rest), block)])
        return np.concatenate(found)
    if d == 2:
        order = np.lexsort((cols[1], cols[0], codes))
    else:
        score = np.zeros(n, dtype=np.int64)
        for c in cols:
            score += np.unique(c, return_inverse=True)[1].astype(np.int64)
        order = np.lexsort(tuple(reversed(cols)) + (score, codes))
    g = codes[order]
    pts = [c[order] for c in cols]
    new = np.zeros(n, dtype=bool)
    new[0] = True
    new[1:] = g[1:] != g[:-1]
    first_of_group = new.copy()
    for c in pts:
        new[1:] |= c[1:] != c[:-1]
    order, g, first_of_group = order[new], g[new], first_of_group[new]
    pts = [c[new] for c in pts]
    if d == 1:
        # Sorted by group then value: the group's first row is its minimum.
        return order[first_of_group]
    if d == 2:
        # Within a group in lexicographic order, keep a point when its second
        # coordinate beats every earlier one of the group.
        y = pd.Series(pts[1])
        prior = y.groupby(g).cummin().shift(1).to_numpy()
        keep = first_of_group | (pts[1] < prior)
        return order[keep]
    m = len(order)
    survivors = np.zeros(0, dtype=np.int64)
    for lo in range(0, m, block):
        hi = min(m, lo + block)
        pos = np.arange(lo, hi)
        gb = g[lo:hi]
        alive = np.ones(hi - lo, dtype=bool)
        if len(survivors):
            # Only the group that continues from the previous block has
            # earlier survivors; they are the tail of the survivor list.
            start = int(np.searchsorted(g[survivors], gb[0], side="left"))
            front = survivors[start:]
            if len(front):
                rows = np.flatnonzero(gb == gb[0])
                hit = _weakly_dominated([c[front] for c in pts], [c[pos[rows]] for c in pts])
                alive[rows[hit]] = False
        ap = pos[alive]
        if len(ap) > 1:
            cand = [c[ap] for c in pts]
            mat = cand[0][:, None] <= cand[0][None, :]
            for c in cand[1:]:
                mat &= c[:, None] <= c[None, :]
            ga = g[ap]
            mat &= ga[:, None] == ga[None, :]
            np.fill_diagonal(mat, False)
            ap = ap[~mat.any(axis=0)]
        if len(ap):
            survivors = np.concatenate([survivors, ap])
    return order[survivors]


def peel_layers(cols, depth: int):
    """The first ``depth`` skyline layers of the given points.

    Returns ``(index, layer)``: row indices, one per distinct point whose
    layer is at most ``depth``, and that layer (1-based).  Layer 1 is the
    skyline, layer k the skyline of what layers 1..k-1 leave.
    """
    if not cols or len(cols[0]) == 0:
        empty = np.zeros(0, dtype=np.int64)
        return empty, empty
    idx = distinct_index(cols)
    out_idx, out_layer = [], []
    for layer in range(1, depth + 1):
        if len(idx) == 0:
            break
        top = skyline_index([c[idx] for c in cols])
        out_idx.append(idx[top])
        out_layer.append(np.full(len(top), layer, dtype=np.int64))
        rest = np.ones(len(idx), dtype=bool)
        rest[top] = False
        idx = idx[rest]
    if not out_idx:
        empty = np.zeros(0, dtype=np.int64)
        return empty, empty
    return np.concatenate(out_idx), np.concatenate(out_layer)


#: From so few points on, all pairs are compared at once.
_CHAIN_ROWS = 128


def chain_layers(cols, layer) -> np.ndarray:
    """The layer of each of some distinct points: one more than the deepest that dominates
    it, and at least its given ``layer``, which stands for points elsewhere."""
    order = np.lexsort(tuple(reversed(cols)))
    # In this order nothing is dominated by a later point, and the first axis is settled.
    points = _take(cols[1:] or cols, order)
    found = np.asarray(layer)[order]

    def settle(lo: int, hi: int) -> None:
        if hi - lo > _CHAIN_ROWS:
            mid = (lo + hi) // 2
            settle(lo, mid)
            above = least_at_most([x[lo:mid] for x in points], -found[lo:mid], [x[mid:hi] for x in points])
            found[mid:hi] = np.maximum(found[mid:hi], np.where(above == NOTHING, 0, 1 - above))
            settle(mid, hi)
            return
        before = np.triu(np.ones((hi - lo, hi - lo), dtype=bool), 1)
        for x in points:
            before &= x[lo:hi, None] <= x[None, lo:hi]
        while True:
            deeper = np.maximum(found[lo:hi], (before * (found[lo:hi, None] + 1)).max(axis=0, initial=0))
            if (deeper == found[lo:hi]).all():
                return
            found[lo:hi] = deeper

    settle(0, len(order))
    out = np.empty_like(found)
    out[order] = found
    return out


def dominance_count(build, probe, direction: str = "dominated_by") -> np.ndarray:
    """For every probe point, how many build points dominate it
    (``dominated_by``) or how many build points it dominates (``dominates``).

    Build points are assumed distinct; a point never dominates an equal one.
    """
    return _probe(build, probe, direction, None, "count")


def dominance_min(build, probe, build_value, direction: str = "dominated_by"):
    """For every probe point, the least ``build_value`` among the build points
    that dominate it; ``None`` marks probe points nothing dominates."""
    return _probe(build, probe, direction, build_value, "min")


def dominance_any(build, probe, build_rank=None, probe_rank=None) -> np.ndarray:
    """For every probe point, whether some build point dominates it; with
    ranks, only build points of strictly smaller rank count."""
    return _probe(build, probe, "dominated_by", None, "any", build_rank, probe_rank)


def _narrow(cols):
    """Integer columns as int32 when every value fits: half the memory traffic
    for the same comparisons."""
    out = []
    for c in cols:
        if c.dtype.kind in "iu" and len(c) and c.min() >= np.iinfo(np.int32).min and c.max() <= np.iinfo(np.int32).max:
            c = c.astype(np.int32)
        out.append(c)
    return out


def equal_counts(build, probe) -> np.ndarray:
    """For every probe point, how many build points equal it (a hash merge)."""
    names = list(range(len(build)))
    b = pd.DataFrame({i: c for i, c in zip(names, build)})
    counts = b.groupby(names, sort=False).size().rename("_n").reset_index()
    p = pd.DataFrame({i: c for i, c in zip(names, probe)})
    return p.merge(counts, on=names, how="left")["_n"].fillna(0).to_numpy(dtype=np.int64)


def _probe(build, probe, direction, build_value, op, build_rank=None, probe_rank=None):
    k = len(probe[0])
    m = len(build[0])
    if op == "count":
        out = np.zeros(k, dtype=np.int64)
    elif op == "any":
        out = np.zeros(k, dtype=bool)
    else:
        out = np.full(k, np.iinfo(np.int64).max, dtype=np.int64)
    if k == 0 or m == 0:
        return out if op != "min" else _finish_min(out)
    ints = all(c.dtype.kind in "iu" for c in list(build) + list(probe))
    if ints:
        both = _narrow([np.concatenate([b, p]) for b, p in zip(build, probe)])
        build = [c[:m] for c in both]
        probe = [c[m:] for c in both]
    # Sort both sides on the first axis: each probe block then scans only the
    # build prefix (or suffix) that can take part in a dominance relation.
    order = np.argsort(build[0], kind="stable")
    build = _take(build, order)
    if build_value is not None:
        build_value = np.asarray(build_value)[order]
    if build_rank is not None:
        build_rank = np.asarray(build_rank)[order]
    porder = np.argsort(probe[0], kind="stable")
    probe = _take(probe, porder)
    if probe_rank is not None:
        probe_rank = np.asarray(probe_rank)[porder]
    res = np.empty_like(out)
    res[:] = out
    # Counting needs no strictness test: strict dominators are the weak ones
    # minus the equal points, which a hash merge counts.
    weak_only = op == "count"
    pblock = 2048
    for plo in range(0, k, pblock):
        phi = min(k, plo + pblock)
        p = [c[plo:phi] for c in probe]
        if direction == "dominated_by":
            lo_b, hi_b = 0, int(np.searchsorted(build[0], p[0][-1], side="right"))
        else:
            lo_b, hi_b = int(np.searchsorted(build[0], p[0][0], side="left")), m
        step = max(1, _MATRIX_CELLS // (phi - plo))
        for blo in range(lo_b, hi_b, step):
            bhi = min(hi_b, blo + step)
            b = [c[blo:bhi] for c in build]
            if direction == "dominated_by":
                le = b[0][:, None] <= p[0][None, :]
                for bc, pc in zip(b[1:], p[1:]):
                    le &= bc[:, None] <= pc[None, :]
                if not weak_only:
                    lt = b[0][:, None] < p[0][None, :]
                    for bc, pc in zip(b[1:], p[1:]):
                        lt |= bc[:, None] < pc[None, :]
            else:
                le = p[0][None, :] <= b[0][:, None]
                for bc, pc in zip(b[1:], p[1:]):
                    le &= pc[None, :] <= bc[:, None]
                if not weak_only:
                    lt = p[0][None, :] < b[0][:, None]
                    for bc, pc in zip(b[1:], p[1:]):
                        lt |= pc[None, :] < bc[:, None]
            if weak_only:
                res[plo:phi] += np.count_nonzero(le, axis=0)
                continue
            dom = le & lt
            if build_rank is not None:
                dom &= build_rank[blo:bhi, None] < probe_rank[None, plo:phi]
            if op == "any":
                res[plo:phi] |= dom.any(axis=0)
            else:
                vals = np.where(dom, build_value[blo:bhi, None], np.iinfo(np.int64).max)
                res[plo:phi] = np.minimum(res[plo:phi], vals.min(axis=0))
    if weak_only:
        res -= equal_counts(build, probe)
    out[porder] = res
    return out if op != "min" else _finish_min(out)


def _finish_min(out):
    res = out.astype(object)
    res[out == np.iinfo(np.int64).max] = None
    return res


#: Boxes of a grid over all axes, and those of one within a task.
GRID_CELLS, TASK_CELLS = 1 << 20, 1 << 16
_LEAF_ROWS = 16_384
_BITS = 1_024
_PROBES = 4_096
#: The least value of no points.
NOTHING = np.iinfo(np.int64).max


def place_on_axis(values: np.ndarray, cuts: np.ndarray, side: str) -> np.ndarray:
    """How many cuts lie below each value, or with ``side`` right at or below it.  If x has
    fewer cuts below it than y has at or below it, a cut shows that x <= y."""
    return np.searchsorted(cuts, values, side)


def boxes_below(sizes: np.ndarray, fold: np.ufunc = np.add, start: int = 0) -> np.ndarray:
    """For every corner of a grid, how many points are in the boxes below it on all axes,
    or with ``fold`` and its neutral ``start`` the least value of these boxes."""
    total = np.pad(sizes, [(1, 0)] * sizes.ndim, constant_values=start)
    for axis in range(sizes.ndim):
        fold.accumulate(total, axis=axis, out=total)
    return total


def between_cuts(cols, cuts, side: str):
    """For each axis, rows that lie strictly between two cuts on it and may have a partner
    that cuts settle on all earlier axes; and the slab of each such row."""
    alive = np.ones(len(cols[0]), dtype=bool)
    for x, c in zip(cols, cuts):
        place = place_on_axis(x, c, side)
        at = np.flatnonzero(alive & (place == place_on_axis(x, c, "right" if side == "left" else "left")))
        yield at, place[at]
        alive &= place < len(c) if side == "left" else place > 0


def count_at_most(build, probe) -> np.ndarray:
    """For every probe point, how many build points are at most as large on every axis.

    Large sets are divided as in ``counts``: a grid settles most pairs, and the others
    share a slab of some axis.
    """
    return _at_most(build, None, probe)


def least_at_most(build, values, probe) -> np.ndarray:
    """For every probe point, the least of the integer ``values`` of build points that are at most
    as large on every axis, or ``NOTHING``."""
    return _at_most(build, values, probe)


def _at_most(build, values, probe) -> np.ndarray:
    m, d = len(build[0]), len(build)
    if m <= _LEAF_ROWS or len(probe[0]) <= _BITS:
        return _count_with_bits(build, probe) if values is None else _least_with_bits(build, values, probe)
    fold, start = (np.add, 0) if values is None else (np.minimum, NOTHING)
    slabs = min(int(TASK_CELLS ** (1 / d)), -(-2 * m // _LEAF_ROWS))
    cuts = [np.unique(np.sort(x)[np.arange(1, slabs) * m // slabs]) for x in build]
    shape = [len(c) + 1 for c in cuts]
    low = [place_on_axis(x, c, "left") for x, c in zip(build, cuts)]
    high = [place_on_axis(x, c, "right") for x, c in zip(probe, cuts)]
    sizes = np.full(int(np.prod(shape)), start, np.int64)
    fold.at(sizes, np.ravel_multi_index(low, shape), 1 if values is None else values)
    out = boxes_below(sizes.reshape(shape), fold, start)[tuple(high)]
    sides = zip(between_cuts(build, cuts, "left"), between_cuts(probe, cuts, "right"))
    for axis, ((ours, slab), (theirs, slab_of)) in enumerate(sides):
        ours, theirs = ours[np.argsort(slab, kind="stable")], theirs[np.argsort(slab_of, kind="stable")]
        edges, edges_of = (np.searchsorted(np.sort(s), np.arange(shape[axis] + 1)) for s in (slab, slab_of))
        for k in range(shape[axis]):
            b, p = ours[edges[k]:edges[k + 1]], theirs[edges_of[k]:edges_of[k + 1]]
            if len(b) and len(p):
                out[p] = fold(out[p], _at_most([x[b] + 1 for x in low[:axis]] + [x[b] for x in build[axis:]], None if values is None else values[b],
                                               [x[p] for x in high[:axis]] + [x[p] for x in probe[axis:]]))
    return out


def _bit_sets(build, probe):
    """For ``_BITS`` build points at a time: where they start, per axis the sets of those up to
    each rank, and the set of each probe point.  A bit stands for a build point."""
    orders = [np.argsort(x, kind="stable") for x in build]
    places = [np.searchsorted(x[order], p, "right") for x, order, p in zip(build, orders, probe)]
    for lo in range(0, len(build[0]), _BITS):
        sets, ranks = [], []
        for order, place in zip(orders, places):
            own = (order >= lo) & (order < lo + _BITS)
            size = int(own.sum())
            rank = np.full(_BITS, _BITS, np.int16)
            rank[order[own] - lo] = np.arange(size)
            sets.append(np.packbits(rank < np.arange(size + 1, dtype=np.int16)[:, None], axis=1).view(np.uint64))
            ranks.append(np.concatenate([[0], np.cumsum(own)])[place])
        yield lo, sets, ranks


def _count_with_bits(build, probe) -> np.ndarray:
    """``count_at_most`` for few build points."""
    out = np.zeros(len(probe[0]), np.int64)
    for _, sets, ranks in _bit_sets(build, probe):
        for at in range(0, len(out), _PROBES):
            both = sets[0][ranks[0][at:at + _PROBES]]
            for own, rank in zip(sets[1:], ranks[1:]):
                both &= own[rank[at:at + _PROBES]]
            out[at:at + _PROBES] += np.bitwise_count(both).sum(axis=1, dtype=np.int64)
    return out


def _least_with_bits(build, values, probe) -> np.ndarray:
    """``least_at_most`` for few build points: in the order of their values, the first bit counts."""
    order = np.argsort(values, kind="stable")
    values = np.asarray(values)[order]
    out = np.full(len(probe[0]), NOTHING, np.int64)
    left = np.arange(len(out))
    for lo, sets, ranks in _bit_sets(_take(build, order), probe):
        still = []
        for at in range(0, len(left), _PROBES):
            some = left[at:at + _PROBES]
            both = sets[0][ranks[0][some]]
            for own, rank in zip(sets[1:], ranks[1:]):
                both &= own[rank[some]]
            hit = both.any(axis=1)
            bits = np.unpackbits(both[hit].view(np.uint8), axis=1)
            out[some[hit]] = values[lo + bits.argmax(axis=1)]
            still.append(some[~hit])
        left = np.concatenate(still) if still else left
        if not len(left):
            break
    return out
