"""The skyline layer of every point of a large set, in few steps.

A point's layer is one plus the deepest layer among the points that dominate it.  Every
axis is cut at quantiles, which puts the points into boxes, and whatever dominates a point
lies in its own box or in one that is nowhere higher.  So boxes are solved in the order
of the sum of their places on all axes, and those with equal sums side by side.  The number
of steps follows from the cuts, not from the number of layers.

A box needs to know of the earlier ones:

* for those that are lower on every axis, only their deepest layer;
* for others, points compared on the axes where both boxes have the same place.  Of these,
  only points are sent that no other of their box makes needless: one that is at most
  as large on these axes, and at least as deep.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import scratch_path, ship_package
from .counts import _columns, _cuts
from .kernel import GRID_CELLS, NOTHING, boxes_below, chain_layers, least_at_most, place_on_axis

#: Points of a box, about.
BOX_ROWS = 10_000
#: Boxes are cut further while one of them holds so many times more.
CROWDED = 20
#: The step of rows that are results.
_DONE = -1


def _placed(points: DataFrame, dims: Sequence[str], cuts: list[np.ndarray]) -> DataFrame:
    """Points with their box, as rows that the box gets from itself."""
    shape, schema = [len(c) + 1 for c in cuts], _schema(points, dims)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = [place_on_axis(x, c, "left") for x, c in zip(_columns(batch, dims), cuts)]
            box = pa.array(np.ravel_multi_index(places, shape), pa.int64())
            own = [pa.array(np.zeros(batch.num_rows, np.int64)), box, box, pa.array(sum(places), pa.int32())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *own], schema.names)

    return points.select(*dims).mapInArrow(run, schema)


def _schema(points: DataFrame, dims: Sequence[str]) -> T.StructType:
    sent = [T.StructField(c, T.LongType()) for c in ("_layer", "_from", "_to")]
    return T.StructType([*(points.schema[d] for d in dims), *sent, T.StructField("_step", T.IntegerType())])


def _needed(cols: list[np.ndarray], layer: np.ndarray, rows: np.ndarray) -> dict[tuple[int, ...], np.ndarray]:
    """For each choice of some axes, those of ``rows`` that tell all about the layers below them there."""
    axes = range(len(cols))
    found = {tuple(axes): rows}
    for size in range(len(cols) - 1, 0, -1):
        for some in combinations(axes, size):
            more = found[tuple(sorted({*some, next(a for a in axes if a not in some)}))]
            own = [cols[a][more] for a in some]
            # Ranked from the deepest, and those of a layer so that none comes before one that is at most as large.
            rank = np.empty(len(more), np.int64)
            rank[np.lexsort([*own, -layer[more]])] = np.arange(len(more))
            found[some] = more[least_at_most(own, rank, own) == rank]
    return found


def place_in_layers(points: DataFrame, dims: Sequence[str], box_rows: int = BOX_ROWS) -> DataFrame:
    """Add ``layer`` to distinct complete points.  They are read several times, so store them
    first if they are costly.  ``box_rows`` changes cost only."""
    dims = list(dims)
    spark = points.sparkSession
    ship_package(spark)
    schema = _schema(points, dims)
    slabs = max(1, math.ceil((points.count() / box_rows) ** (1 / len(dims))))
    while True:
        cuts = _cuts(points, dims, slabs)
        placed = _placed(points, dims, cuts)
        sizes = placed.groupBy("_to", "_step").count().toArrow()
        if max(sizes["count"].to_pylist(), default=0) <= CROWDED * box_rows or (2 * slabs) ** len(dims) > GRID_CELLS:
            break
        slabs *= 2
    shape = [len(c) + 1 for c in cuts]
    boxes, steps = sizes["_to"].to_numpy(), sizes["_step"].to_numpy()
    places = np.stack(np.unravel_index(boxes, shape), axis=1)
    deepest = np.zeros(math.prod(shape), np.int64)
    work = scratch_path(spark, "layers")

    def solver(known: np.ndarray):
        """Solves one box, where ``known`` has the deepest layer of the boxes below each."""
        def solve(rows: pa.Table) -> pa.Table:
            box = rows["_to"][0].as_py()
            here = np.array(np.unravel_index(box, shape))
            cols, (given, source) = _columns(rows, dims), _columns(rows, ["_layer", "_from"])
            own = source == box
            points = [x[own] for x in cols]
            layer = np.full(len(points[0]), known[tuple(here)] + 1)
            shared = sum((place == at).astype(np.int64) << axis for axis, (place, at) in enumerate(zip(np.unravel_index(source, shape), here)))
            for kind in np.unique(shared[~own]):
                sent, axes = (shared == kind) & ~own, [a for a in range(len(dims)) if kind >> a & 1]
                found = least_at_most([cols[a][sent] for a in axes], -given[sent], [points[a] for a in axes])
                layer = np.maximum(layer, np.where(found == NOTHING, 0, 1 - found))
            layer = chain_layers(points, layer)

            def out(at: np.ndarray, to: int, step: int) -> pa.Table:
                ids = (np.full(len(at), box), np.full(len(at), to), np.full(len(at), step, np.int32))
                return pa.Table.from_arrays([pa.array(x) for x in (*(x[at] for x in points), layer[at], *ids)], schema.names)

            tables = [out(np.arange(len(layer)), box, _DONE)]
            later = np.flatnonzero((places >= here).all(axis=1) & (places == here).any(axis=1) & (boxes != box))
            least = known[tuple(places[later].T)]
            if len(later) and layer.max() > least.min():
                needed = _needed(points, layer, np.flatnonzero(layer > least.min()))
                for target, less in zip(later, least):
                    rows_of = needed[tuple(np.flatnonzero(places[target] == here))]
                    tables.append(out(rows_of[layer[rows_of] > less], boxes[target], steps[target]))
            return pa.concat_tables(tables)

        return solve

    def written(number: int, rows: DataFrame) -> DataFrame:
        rows.write.partitionBy("_step").parquet(f"{work}/part={number}")
        return spark.read.schema(schema).parquet(f"{work}/part={number}")

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    written(0, placed)
    for number, step in enumerate(np.unique(steps), 1):
        sent = spark.read.schema(schema).parquet(work).where(F.col("_step") == int(step))
        known = boxes_below(deepest.reshape(shape), np.maximum)
        dealt = sent.select(*schema.names).repartition(max(1, min(tasks, 4 * int((steps == step).sum()))), "_to")
        solved = written(number, dealt.groupBy("_to").applyInArrow(solver(known), schema)).where(F.col("_step") == _DONE)
        layers = solved.groupBy("_to").agg(F.max("_layer").alias("_layer")).toArrow()
        deepest[layers["_to"].to_numpy()] = layers["_layer"].to_numpy()
    return spark.read.schema(schema).parquet(work).where(F.col("_step") == _DONE).select(*dims, F.col("_layer").cast("int").alias("layer"))
