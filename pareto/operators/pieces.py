"""Dominance between large point sets, compared piece by piece.

One set, the *build* side, is cut at quantiles of every axis into pieces of bounded
size.  Only the lowest and the highest corner of each piece, with its least value,
are known to all tasks.  They settle most comparisons for a point of the *probe* side:

* a piece whose highest corner dominates the point dominates it with its least value;
* a piece whose lowest corner is worse on some axis has no part in it;
* only the pieces in between are compared with the point itself, each in tasks that hold
  one piece and a bounded block of probe points.

The number of Spark jobs is fixed, however many points there are, and no points reach
the driver.  Dominators are counted another way, see ``counts``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ship_package
from . import kernel
from .counts import count_dominators

#: Points of a piece: as few as the least while that leaves a bounded number of pieces, and never more than the most.
LEAST_PIECE_ROWS, PIECE_ROWS, PIECES = 2_000, 50_000, 2_048
PROBE_ROWS = 50_000
_MOST = np.iinfo(np.int64).max
_MATRIX_CELLS = 1 << 22
#: Stands for the pieces that dominate a point as a whole or not at all.
_SETTLED = -1


def _column(table, name: str) -> np.ndarray:
    values = table.column(name).to_numpy(zero_copy_only=False) if isinstance(table, pa.RecordBatch) else table.column(name).to_numpy()
    return values + 0.0 if values.dtype.kind == "f" else values


def cut_into_pieces(points: DataFrame, dims: Sequence[str], rows: int | None = None) -> DataFrame:
    """Add ``_piece``: points of one piece lie between the same quantiles on every axis,
    and a place where more than ``rows`` points crowd is split further by a hash."""
    n = points.count()
    rows = rows or min(PIECE_ROWS, max(LEAST_PIECE_ROWS, n // PIECES))
    splits = max(1, math.ceil((n / rows) ** (1 / len(dims))))
    cell = F.lit(0).cast("long")
    if splits > 1:
        cuts = points.approxQuantile(list(dims), [i / splits for i in range(1, splits)], 0.01)
        for d, own in zip(dims, cuts):
            slab = sum((F.when(F.col(d) > cut, 1).otherwise(0) for cut in sorted(set(own))), F.lit(0))
            cell = cell * splits + slab
    placed = points.withColumn("_cell", cell)
    crowds = placed.groupBy("_cell").agg(F.ceil(F.count("*") / rows).alias("_parts"))
    part = F.pmod(F.xxhash64(*dims), F.col("_parts"))
    return placed.join(F.broadcast(crowds), "_cell").withColumn("_piece", F.col("_cell") * (1 << 24) + part).drop("_cell", "_parts")


def compare_in_pieces(probe: DataFrame, build: DataFrame, dims: Sequence[str], out: str, how: str = "count",
                      value: str | None = None, piece_rows: int | None = None, probe_rows: int = PROBE_ROWS) -> DataFrame:
    """Add ``out`` to the rows of ``probe``: how many points of ``build`` dominate it (``count``), or
    the least integer ``value`` among those (``min``, null if none does).

    Rows of ``probe`` may repeat, and one without all ``dims`` is beaten by nothing; ``build`` has complete rows, and each
    counts; store it first if it is costly, as it is read several times.  ``piece_rows`` and ``probe_rows`` bound what one task holds, and change cost only.
    """
    if how not in ("count", "min") or (how == "min") != (value is not None):
        raise ValueError("either count dominators, or take the least value of them")
    if how == "count":
        return count_dominators(probe, build, dims, out, piece_rows, probe_rows)
    dims = list(dims)
    spark = probe.sparkSession
    ship_package(spark)
    build = build.select(*(F.col(d).alias(f"_b_{d}") for d in dims), F.col(value).cast("long").alias("_value"))
    built = [f"_b_{d}" for d in dims]
    pieces = cut_into_pieces(build, built, piece_rows)
    corners = pieces.groupBy("_piece").agg(F.min("_value").alias("_least"),
                                           *(F.min(b).alias(f"_low{b}") for b in built), *(F.max(b).alias(f"_high{b}") for b in built)).toArrow()
    low, high = ([_column(corners, f"{side}{b}") for b in built] for side in ("_low", "_high"))
    about = spark.sparkContext.broadcast((corners["_piece"].to_numpy(), _column(corners, "_least"), low, high))

    points = probe.select(*dims).dropna().distinct()
    blocks = max(1, math.ceil(points.count() / probe_rows))
    placed = points.withColumn("_block", F.pmod(F.xxhash64(*dims), F.lit(blocks)).cast("int"))
    schema = T.StructType([*placed.schema.fields, T.StructField("_piece", T.LongType()), T.StructField(out, T.LongType())])

    def settle(batches):
        ids, values, low, high = about.value
        for whole in batches:
            for lo in range(0, whole.num_rows, rows := max(1, _MATRIX_CELLS // max(len(ids), 1))):
                batch = whole.slice(lo, rows)
                points = [_column(batch, d)[:, None] for d in dims]
                reached, all_of, less = (np.full((batch.num_rows, len(ids)), start) for start in (True, True, False))
                for x, least, most in zip(points, low, high):
                    reached &= least <= x
                    all_of &= most <= x
                    less |= most < x
                all_of &= less
                row, piece = np.nonzero(reached & ~all_of)
                known = pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(batch.num_rows, _SETTLED)), pa.array(np.where(all_of, values, _MOST).min(axis=1, initial=_MOST), pa.int64())], schema.names)
                yield known
                open_ = batch.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*open_.columns, pa.array(ids[piece]), pa.array(np.full(len(row), _MOST))], schema.names)

    result = T.StructType([*points.schema.fields, T.StructField(out, T.LongType())])
    settled = placed.mapInArrow(settle, schema)
    step = piece_rows or PIECE_ROWS  # a hash may overfill a piece a little

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        points = [_column(left, d) for d in dims]
        found = left.column(out).to_numpy().copy()
        for lo in range(0, right.num_rows if left.num_rows else 0, step):
            piece = right.slice(lo, step)
            others = [_column(piece, b) for b in built]
            least = kernel.dominance_min(others, points, piece.column("_value").to_numpy())
            found = np.minimum(found, [_MOST if x is None else x for x in least])
        return left.select(dims).append_column(out, pa.array(found, pa.int64()))

    others = pieces.withColumn("_with", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    both = settled.groupBy("_piece", "_block").cogroup(others.groupBy("_piece", "_with")).applyInArrow(compare, result)
    found = both.groupBy(*dims).agg(F.min(out).alias("_found"))
    return probe.join(found, dims, "left").select(*probe.columns, F.nullif("_found", F.lit(int(_MOST))).alias(out))


def merge_in_pieces(candidates: DataFrame, dims: Sequence[str], piece_rows: int | None = None) -> DataFrame:
    """The skyline of distinct points, none of which is compared with more than ``piece_rows`` others at once."""
    found = count_dominators(candidates.select(*dims), candidates, dims, "_beaten", piece_rows, piece_rows)
    return found.where("_beaten = 0").select(*dims)
