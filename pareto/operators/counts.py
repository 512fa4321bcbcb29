"""How many points of a set dominate each point of another, for sets of any size.

Every axis is cut at quantiles.  Where a cut lies between two points, or on one of
them, it settles their order on that axis.  So the pairs fall into two kinds:

* all axes are settled: a table of counts per box of the grid answers these at once;
* some axis is not: both points lie between the same two cuts there.  The first such
  axis and the slab between its cuts are a key that both points are sent to.

A point is sent once per axis at most, so what is shuffled grows with the number of
points, not of pairs.  Tasks repeat the same division on the points of a slab, and
compare what is left with bit sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ship_package
from .kernel import GRID_CELLS, between_cuts, boxes_below, count_at_most, equal_counts, place_on_axis

#: Points of a slab: about the least while the grid stays small, and never many more than the most.
LEAST_SLAB_ROWS, SLAB_ROWS = 20_000, 1_000_000
#: So few points are sent to all tasks, and the others stay where they are.
FEW_ROWS = 10_000


def _columns(table, names: Sequence[str]) -> list[np.ndarray]:
    table = pa.Table.from_batches([table]) if isinstance(table, pa.RecordBatch) else table
    found = [table.column(name).to_numpy() for name in names]
    return [values + 0.0 if values.dtype.kind == "f" else values for values in found]


def _cuts(points: DataFrame, dims: Sequence[str], slabs: int) -> list[np.ndarray]:
    """Values that cut each axis into about ``slabs`` parts with equally many points."""
    if slabs < 2:
        return [values[:0] for values in _columns(points.select(*dims).limit(1).toArrow(), dims)]
    parts = F.array(*(F.lit(i / slabs) for i in range(1, slabs)))
    found = points.agg(*(F.percentile_approx(d, parts, 2_000).alias(d) for d in dims)).select(F.arrays_zip(*dims).alias("cuts"))
    return [np.unique(values) for values in _columns(found.select(F.inline("cuts")).toArrow(), dims)]


def count_dominators(probe: DataFrame, build: DataFrame, dims: Sequence[str], out: str,
                     slab_rows: int | None = None, probe_rows: int | None = None) -> DataFrame:
    """Add ``out`` to the rows of ``probe``: how many rows of ``build`` dominate it.

    Rows of ``probe`` may repeat, and one without all ``dims`` is dominated by none;
    ``build`` has complete rows.  Both are read several times, so store them first if
    they are costly.  ``slab_rows`` and ``probe_rows`` bound the rows of either side
    that a task holds, and change cost only.
    """
    dims = list(dims)
    spark = probe.sparkSession
    ship_package(spark)
    build = build.select(*dims)
    n = build.count()
    if not n:
        return probe.withColumn(out, F.lit(0).cast("long"))
    asked = probe.count()
    if asked <= (probe_rows or FEW_ROWS) and slab_rows is None:
        return _joined(probe, _counted_for_few(probe.select(*dims).dropna().distinct(), build, dims, out), dims, out)
    slabs = min(math.ceil(n / (slab_rows or LEAST_SLAB_ROWS)), int(GRID_CELLS ** (1 / len(dims))))
    cuts = _cuts(build, dims, slabs)
    # Slabs of a very large set are split by a hash, and all parts of both sides are compared.
    parts = math.ceil(n / slabs / (slab_rows or SLAB_ROWS))
    blocks = max(1, math.ceil(asked / slabs / (probe_rows or SLAB_ROWS)))
    points = probe.select(*dims).dropna().distinct()

    def boxes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = [place_on_axis(x, c, "left") for x, c in zip(_columns(batch, dims), cuts)]
            box, size = np.unique(np.ravel_multi_index(places, [len(c) + 1 for c in cuts]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(box, pa.int64()), pa.array(size, pa.int64())], ["box", "n"])

    grid = build.mapInArrow(boxes, "box long, n long").groupBy("box").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(math.prod(len(c) + 1 for c in cuts), np.int64)
    table[grid["box"].to_numpy()] = grid["n"].to_numpy()
    below = spark.sparkContext.broadcast(boxes_below(table.reshape([len(c) + 1 for c in cuts])))

    counted = T.StructType([*points.schema.fields, T.StructField(out, T.LongType())])

    def settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = tuple(place_on_axis(x, c, "right") for x, c in zip(_columns(batch, dims), cuts))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(below.value[places], pa.int64())], counted.names)

    def sent(rows: DataFrame, side: str, own: int, others: int, names: Sequence[str]) -> DataFrame:
        """Rows with each slab that they are compared in, for each part of the other side."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for axis, (at, place) in enumerate(between_cuts(_columns(batch, dims), cuts, side)):
                    yield pa.RecordBatch.from_arrays([*batch.take(pa.array(at)).columns, pa.array(place * len(dims) + axis, pa.int64())], [*dims, "_slab"])

        part, other = F.pmod(F.xxhash64(*dims), F.lit(own)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        given = rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField("_slab", T.LongType())]))
        return given.select(*dims, "_slab", part.alias(names[0]), (other if others > 1 else F.lit(0)).alias(names[1]))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return left.select(dims).slice(0, 0).append_column(out, pa.array([], pa.int64()))
        axis = left["_slab"][0].as_py() % len(dims)
        found = count_at_most(*_within_slab(_columns(right, dims), _columns(left, dims), cuts, axis))
        return left.select(dims).append_column(out, pa.array(found)).filter(pa.array(found > 0))

    key = ["_slab", "_block", "_part"]
    tasks = min(int(spark.conf.get("spark.sql.shuffle.partitions")), slabs * len(dims) * parts * blocks)
    left, right = sent(points, "right", blocks, parts, ["_block", "_part"]), sent(build, "left", parts, blocks, ["_part", "_block"])
    close = left.repartition(tasks, *key).groupBy(*key).cogroup(right.repartition(tasks, *key).groupBy(*key)).applyInArrow(compare, counted)
    # A point is at most itself on every axis, but doesn't dominate its equals.
    equal = build.select(*dims, F.lit(-1).cast("long").alias(out))
    return _joined(probe, points.mapInArrow(settled, counted).union(close).union(equal), dims, out)


def _joined(probe: DataFrame, counts: DataFrame, dims: Sequence[str], out: str) -> DataFrame:
    found = counts.groupBy(*dims).agg(F.sum(out).alias("_found"))
    return probe.join(found, dims, "left").select(*probe.columns, F.coalesce("_found", F.lit(0)).alias(out))


def _counted_for_few(points: DataFrame, build: DataFrame, dims: Sequence[str], out: str) -> DataFrame:
    """For a few points, how many rows of each partition of ``build`` dominate them."""
    asked = points.toArrow()
    about = points.sparkSession.sparkContext.broadcast(asked)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        few = _columns(about.value, dims)
        total = np.zeros(about.value.num_rows, np.int64)
        for batch in batches:
            if batch.num_rows and len(total):
                rows = _columns(batch, dims)
                total += count_at_most(rows, few) - equal_counts(rows, few)
        yield from about.value.append_column(out, pa.array(total)).filter(pa.array(total > 0)).to_batches()

    return build.mapInArrow(run, T.StructType([*points.schema.fields, T.StructField(out, T.LongType())]))


def _within_slab(build: list[np.ndarray], probe: list[np.ndarray], cuts: list[np.ndarray], axis: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Columns of both sides to compare in a slab of ``axis``: before that axis, only
    pairs with a cut between them count, as others belong to an earlier axis."""
    return ([place_on_axis(x, c, "left") + 1 for x, c in zip(build[:axis], cuts)] + build[axis:],
            [place_on_axis(x, c, "right") for x, c in zip(probe[:axis], cuts)] + probe[axis:])
