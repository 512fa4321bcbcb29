"""Dominance among the points of one large set, with little to shuffle.

Every axis is cut at quantiles, and cuts between two points settle their order as in
``counts``.  A table over the boxes between the cuts answers for pairs that are settled
on all axes; points that share a slab of some axis are sent there and compared.

Points travel as arrays, a block of many points in each row.  A slab answers with
arrays too, in the order in which it got the points of a block, so neither repeats
coordinates or ids for single points.  Both directions are answered at once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import materialize, ship_package
from .counts import LEAST_SLAB_ROWS, SLAB_ROWS, _cuts
from .kernel import GRID_CELLS, NOTHING, boxes_below, count_at_most, least_at_most, place_on_axis

#: Points of a row of arrays.
BLOCK_ROWS = 1 << 16


def _blocks(points: DataFrame) -> DataFrame:
    """The rows of ``points`` as arrays of many values, each with the number of its ``_block``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        held: list[pa.RecordBatch] = []

        def block() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            return pa.RecordBatch.from_arrays([pa.array([first], pa.int64()), *(_lists(c.combine_chunks(), [0, len(c)]) for c in table.columns)], ["_block", *table.column_names])

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= BLOCK_ROWS:
                yield block()
                held, first = [], first + 1
        if sum(b.num_rows for b in held):
            yield block()

    return points.mapInArrow(run, T.StructType([T.StructField("_block", T.LongType()), *(T.StructField(f.name, T.ArrayType(f.dataType)) for f in points.schema)]))


def _lists(values, edges) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), values if isinstance(values, pa.Array) else pa.array(values))


def _flat(table, names: Sequence[str]) -> list[np.ndarray]:
    table = pa.Table.from_batches([table]) if isinstance(table, pa.RecordBatch) else table
    found = [table.column(name).combine_chunks().flatten().to_numpy(zero_copy_only=False) for name in names]
    return [values + 0.0 if values.dtype.kind == "f" else values for values in found]


def _turned(cols: list[np.ndarray]) -> list[np.ndarray]:
    """Values in the opposite order; unlike a sign, ``~`` also turns the least integer."""
    return [-x if x.dtype.kind == "f" else ~x for x in cols]


def _slabs_of(cols: list[np.ndarray], cuts: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """Each slab's number, and the points strictly between its cuts; a point on a cut is settled there."""
    for axis, (x, c) in enumerate(zip(cols, cuts)):
        place = place_on_axis(x, c, "left")
        at = np.flatnonzero(place == place_on_axis(x, c, "right"))
        at = at[np.argsort(place[at], kind="stable")]
        edges = np.searchsorted(place[at], np.arange(len(c) + 2))
        for slab in np.flatnonzero(np.diff(edges)):
            yield int(slab) * len(cols) + axis, at[edges[slab]:edges[slab + 1]]


def _answered(points: DataFrame, dims: list[str], given: list[str], fold: np.ufunc, start: int, outs: Sequence[str], table: Callable, settled: Callable,
              compare: Callable, finish: Callable, slab_rows: int | None) -> DataFrame:
    """Add the columns ``outs`` to distinct points.

    ``table`` gives the boxes of a block's points and what each adds to them, for two
    tables.  ``settled`` reads the folded tables for a block, ``compare`` answers for two
    sets of points of a slab, and ``fold`` joins all answers, from ``start``.
    """
    ship_package(points.sparkSession)
    blocks = materialize(_blocks(points))
    n = blocks.agg(F.sum(F.size(dims[0]))).first()[0] or 0
    slabs = max(1, min(math.ceil(n / (slab_rows or LEAST_SLAB_ROWS)), int(GRID_CELLS ** (1 / len(dims)))))
    cuts = _cuts(blocks.select(F.inline(F.arrays_zip(*dims))), dims, slabs) if n else [np.zeros(0)] * len(dims)
    shape = [len(c) + 1 for c in cuts]
    # A very large slab is compared in parts, each pair of them in its own task.
    parts = max(1, math.ceil(n / slabs / (slab_rows or SLAB_ROWS)))

    def boxes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.full((2, math.prod(shape)), start, np.int64)
        for batch in batches:
            cols = _flat(batch, dims)
            low, high = ([place_on_axis(x, c, side) for x, c in zip(cols, cuts)] for side in ("left", "right"))
            for own, (box, adds) in zip(total, table(np.ravel_multi_index(low, shape), np.ravel_multi_index(high, shape), low, high, _flat(batch, given))):
                fold.at(own, box, adds)
        for k, own in enumerate(total):
            box = np.flatnonzero(own != start)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(box), k)), pa.array(box), pa.array(own[box])], ["k", "box", "n"])

    grids = blocks.mapInArrow(boxes, "k long, box long, n long").groupBy("k", "box").agg((F.sum if fold is np.add else F.min)("n").alias("n")).toArrow()
    tables = np.full((2, math.prod(shape)), start, np.int64)
    tables[grids["k"].to_numpy(), grids["box"].to_numpy()] = grids["n"].to_numpy()
    known = points.sparkSession.sparkContext.broadcast(settled(tables.reshape(-1, *shape)))

    names, columns = [*dims, *given], points.columns
    sent = T.StructType([*(T.StructField(c, T.LongType()) for c in ("_slab", "_a", "_b", "_block")), *(blocks.schema[c] for c in names)])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1)
                block = one.column(0)[0].as_py()
                cols, own = _flat(one, names), block % parts
                slabs = list(_slabs_of(cols[:len(dims)], cuts))
                if not slabs:
                    continue
                order, edges = np.concatenate([at for _, at in slabs]), np.cumsum([0, *(len(at) for _, at in slabs)])
                lists = [_lists(x[order], edges) for x in cols]
                for other in range(parts):
                    ids = ([slab for slab, _ in slabs], *([k] * len(slabs) for k in (min(own, other), max(own, other), block)))
                    yield pa.RecordBatch.from_arrays([*(pa.array(x, pa.int64()) for x in ids), *lists], sent.names)

    answers = T.StructType([*sent.fields[:1], sent.fields[3], *(T.StructField(out, T.ArrayType(T.LongType())) for out in outs)])

    def meet(rows: pa.Table) -> pa.Table:
        slab, a, b = (rows[c][0].as_py() for c in ("_slab", "_a", "_b"))
        axis = slab % len(dims)
        cols, more = _flat(rows, dims), _flat(rows, given)
        low, high = ([place_on_axis(x, c, side) for x, c in zip(cols[:axis], cuts)] for side in ("left", "right"))
        build, probe = [x + 1 for x in low] + cols[axis:], high + cols[axis:]
        sizes = rows[dims[0]].combine_chunks().value_lengths().to_numpy()
        part = np.repeat(rows["_block"].to_numpy() % parts, sizes)
        found = np.full((len(outs), len(cols[0])), start, np.int64)
        compare(build, probe, cols, axis, more, [(part == x, part == y) for x, y in {(a, b), (b, a)}], found)
        edges = np.concatenate([[0], np.cumsum(sizes)])
        return pa.Table.from_arrays([rows["_slab"], rows["_block"], *(_lists(x, edges) for x in found)], answers.names)

    groups = max(1, slabs * len(dims) * parts * (parts + 1) // 2)
    met = blocks.select("_block", *names).mapInArrow(send, sent).repartition(groups, "_slab", "_a", "_b").groupBy("_slab", "_a", "_b").applyInArrow(meet, answers)
    result = T.StructType([*points.schema.fields, *(T.StructField(out, T.LongType()) for out in outs)])

    def gather(block: pa.Table, answers: pa.Table) -> pa.Table:
        cols = _flat(block, dims)
        low, high = ([place_on_axis(x, c, side) for x, c in zip(cols, cuts)] for side in ("left", "right"))
        total = finish(known.value, low, high)
        place = dict(_slabs_of(cols, cuts))
        for slab, *found in zip(answers["_slab"].to_pylist(), *(answers[out] for out in outs)):
            for own, x in zip(total, found):
                own[place[slab]] = fold(own[place[slab]], x.values.to_numpy())
        kept = [block[c].combine_chunks().flatten() for c in columns]
        return pa.Table.from_arrays([*kept, *(pa.array(x, mask=x == NOTHING) for x in total)], result.names)

    return blocks.groupBy("_block").cogroup(met.groupBy("_block")).applyInArrow(gather, result)


def count_both_ways(points: DataFrame, dims: Sequence[str], dominators: str, dominated: str, slab_rows: int | None = None) -> DataFrame:
    """Add to distinct complete points how many others dominate each (``dominators``), and
    how many it dominates (``dominated``).  ``slab_rows`` bounds what a task compares, and changes cost only."""
    def table(low_box, high_box, low, high, given):
        return (low_box, 1), (high_box, 1)

    def settled(tables):
        return boxes_below(tables[0]), boxes_below(np.flip(tables[1]))

    def finish(known, low, high):
        below, above = known
        # Every point is at most as large as itself, which is no dominance.
        return below[tuple(high)] - 1, above[tuple(n - 2 - x for n, x in zip(above.shape, low))] - 1

    def compare(build, probe, cols, axis, given, pairs, found):
        for b, p in pairs:
            ours, theirs = [x[b] for x in build], [x[p] for x in probe]
            if len(ours[0]) and len(theirs[0]):
                found[0][p] += count_at_most(ours, theirs)
                found[1][b] += count_at_most(_turned(theirs), _turned(ours))

    return _answered(points, list(dims), [], np.add, 0, [dominators, dominated], table, settled, compare, finish, slab_rows)


def least_dominator(points: DataFrame, dims: Sequence[str], value: str, out: str, slab_rows: int | None = None) -> DataFrame:
    """Add ``out`` to distinct complete points: the least integer ``value`` of those that dominate
    each, null if none does.  ``slab_rows`` bounds what a task compares, and changes cost only."""
    def table(low_box, high_box, low, high, given):
        # Only a point that lies on a cut of every axis is settled against itself.
        on_cuts = np.logical_and.reduce([a < b for a, b in zip(low, high)])
        return (low_box, given[0]), (low_box[~on_cuts], given[0][~on_cuts])

    def settled(tables):
        return boxes_below(tables[0], np.minimum, NOTHING), tables[1]

    def finish(known, low, high):
        below, others = known
        least = below[tuple(high)]
        at = np.flatnonzero(np.logical_and.reduce([a < b for a, b in zip(low, high)]))
        high = [x[at] for x in high]
        without = [below[tuple(x - (k == axis) for k, x in enumerate(high))] for axis in range(len(high))]
        least[at] = np.minimum.reduce([others[tuple(x[at] for x in low)], *without])
        return [least]

    def compare(build, probe, cols, axis, given, pairs, found):
        # Ranks with ties broken by the other axes: nothing that a point dominates, nor itself, ranks before it.
        rank = np.empty(len(cols[0]), np.int64)
        rank[np.lexsort([*cols, cols[axis]])] = np.arange(len(rank))
        build, probe = ([*side[:axis], own, *side[axis + 1:]] for side, own in ((build, rank), (probe, rank - 1)))
        for b, p in pairs:
            found[0][p] = np.minimum(found[0][p], least_at_most([x[b] for x in build], given[0][b], [x[p] for x in probe]))

    return _answered(points.withColumn(value, F.col(value).cast("long")), list(dims), [value], np.minimum, int(NOTHING), [out], table, settled, compare, finish, slab_rows)
