"""Dominance statistics: how many points dominate a point, how many it dominates,
and its earliest dominator.  Large sets are compared piece by piece, see ``pieces``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import materialize, ship_package
from . import kernel
from .pieces import compare_in_pieces
from .skyline import complete_points


def kernel_column(tbl: pa.Table, name: str) -> np.ndarray:
    arr = tbl.column(name).to_numpy()
    if arr.dtype.kind == "f":
        arr = arr + 0.0
    return arr


def dominance_stat(probe: DataFrame, build: DataFrame, dims: Sequence[str], out_col: str,
                   how: str = "count_dominators", build_value: str | None = None,
                   chunk_rows: int | None = None) -> DataFrame:
    """Add ``out_col`` to every row of ``probe`` from the points of ``build``.

    ``how`` is one of:

    * ``count_dominators``: how many build points dominate the row;
    * ``count_dominated``: how many build points the row dominates;
    * ``min_dominator``: the least ``build_value`` (an integer column) among
      build points that dominate the row, null when none does.

    The rows of each side should be distinct.  ``chunk_rows`` bounds the build
    points that a task compares with at once; it never changes the result.
    """
    if how not in ("count_dominators", "count_dominated", "min_dominator"):
        raise ValueError(f"unknown dominance statistic {how!r}")
    if how == "min_dominator":
        if not build_value:
            raise ValueError("min_dominator needs build_value")
        return compare_in_pieces(probe, build, dims, out_col, "min", build_value, piece_rows=chunk_rows)
    if how == "count_dominators":
        return compare_in_pieces(probe, build, dims, out_col, piece_rows=chunk_rows)
    # With all signs turned, the points that a row dominates are those that dominate it.
    turned = [f"_turned_{d}" for d in dims]
    signs = {t: (-F.col(d).cast("long") if build.schema[d].dataType.typeName() in ("byte", "short", "integer", "long") else -F.col(d))
             for t, d in zip(turned, dims)}
    found = compare_in_pieces(probe.withColumns(signs), build.withColumns(signs), turned, out_col, piece_rows=chunk_rows)
    return found.drop(*turned)


BLOCK_ROWS = 50_000


def keyed_min_dominator(points: DataFrame, dims: Sequence[str], by: Sequence[str], value: str,
                        out_col: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``out_col``: per ``by`` key, the least ``value`` (an integer
    column) among the key's points that dominate the row; null when none does.

    Points must be distinct per key.  A key with ``n`` points is split by a
    hash of the point into ``ceil(n / block_rows)`` blocks, and each pair of
    (probe block, build block) is compared in its own ``cogroup`` task, so no
    task holds more than two blocks however large one key grows.  Partial
    minima are then folded with a ``min`` aggregation.
    """
    dims = list(dims)
    by = list(by)
    spark = points.sparkSession
    ship_package(spark)
    sizes = points.groupBy(*by).agg(
        F.ceil(F.count(F.lit(1)) / F.lit(block_rows)).cast("int").alias("_nb"))
    cond = None
    for k in by:
        c = points[k].eqNullSafe(sizes[k])
        cond = c if cond is None else cond & c
    blocked = points.join(sizes, cond, "inner").select(
        points["*"], F.pmod(F.xxhash64(*dims), sizes["_nb"]).cast("int").alias("_blk"), sizes["_nb"])
    blocked = materialize(blocked)
    every = F.explode(F.sequence(F.lit(0), F.col("_nb") - 1))
    probe = blocked.select(*by, *dims, value, F.col("_blk").alias("_pb"), every.alias("_bb"))
    build = blocked.select(*by, *dims, value, every.alias("_pb"), F.col("_blk").alias("_bb"))
    schema = T.StructType([probe.schema[c] for c in [*by, *dims, value]]
                          + [T.StructField(out_col, T.LongType(), True)])

    out_names = [*by, *dims, value]

    def pair(probe_tbl: pa.Table, build_tbl: pa.Table) -> pa.Table:
        # Arrow end to end: integer keys with nulls keep their exact values.
        out = probe_tbl.select(out_names)
        if out.num_rows == 0:
            return out.append_column(out_col, pa.array([], pa.int64()))
        pcols = [kernel_column(probe_tbl, d) for d in dims]
        if build_tbl.num_rows == 0:
            return out.append_column(out_col, pa.nulls(out.num_rows, pa.int64()))
        bcols = [kernel_column(build_tbl, d) for d in dims]
        got = kernel.dominance_min(bcols, pcols, build_tbl.column(value).to_numpy().astype(np.int64))
        return out.append_column(out_col, pa.array(list(got), pa.int64()))

    keys = [*by, "_pb", "_bb"]
    partial = probe.groupBy(*keys).cogroup(build.groupBy(*keys)).applyInArrow(pair, schema)
    return partial.groupBy(*by, *dims, value).agg(F.min(out_col).alias(out_col))


def distinct_points(df: DataFrame, dims: Sequence[str], count_col: str | None = None) -> DataFrame:
    """Collapse rows equal on every dimension, optionally counting them."""
    pts = complete_points(df, dims)
    if count_col:
        return pts.groupBy(*dims).agg(F.count(F.lit(1)).alias(count_col))
    return pts.select(*dims).distinct()
