"""Space partitioning of points into cells, as Spark column expressions.

Three strategies spread skyline work over cells:

* ``dim``: ``p`` equal-width slabs on the first axis;
* ``grid``: ``p ** d`` equal-width boxes, first axis most significant;
* ``angle``: ``p ** (d - 1)`` equal-angle sectors of hyperspherical
  coordinates, which tend to hold similar numbers of skyline points.

Every index is clamped to ``[0, p - 1]``, so negative or oversized values land
in the edge cells instead of in cells nobody reads.  All of this is native
Spark arithmetic: no Python runs per row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

STRATEGIES = ("dim", "grid", "angle")
_MAX_CELL = (1 << 63) - 1


def check_strategy(strategy: str, dims: int, splits: int) -> int:
    """Validate partitioning parameters and return the number of cells."""
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown strategy {strategy!r}; expected one of {', '.join(STRATEGIES)}")
    if dims < 1:
        raise ValueError("a point needs at least one dimension")
    if splits < 1:
        raise ValueError("splits must be at least 1")
    cells = cell_count(strategy, dims, splits)
    if cells > _MAX_CELL:
        raise ValueError(f"{strategy} with d={dims}, p={splits} needs {cells} cells, beyond 64 bits")
    return cells


def cell_count(strategy: str, dims: int, splits: int) -> int:
    if strategy == "dim":
        return splits
    if strategy == "grid":
        return splits ** dims
    return splits ** max(dims - 1, 0)


def _clamp(idx: Column, splits: int) -> Column:
    return F.least(F.lit(splits - 1), F.greatest(F.lit(0), idx)).cast("bigint")


def bucket(x: Column, max_value: int, splits: int) -> Column:
    """Slab index of ``x`` for equal-width slabs of ``[0, max_value)``."""
    width = max(1, max_value // splits)
    return _clamp(F.floor(x.cast("double") / F.lit(float(width))), splits)


def dim_cell(xs: Sequence[Column], max_value: int, splits: int) -> Column:
    return bucket(xs[0], max_value, splits)


def grid_cell(xs: Sequence[Column], max_value: int, splits: int) -> Column:
    d = len(xs)
    cell = F.lit(0).cast("bigint")
    for i, x in enumerate(xs):
        cell = cell + bucket(x, max_value, splits) * F.lit(splits ** (d - 1 - i))
    return cell


def angles(xs: Sequence[Column]) -> list[Column]:
    """Hyperspherical angles: angle i is atan2 of the norm of the later
    coordinates over coordinate i, in double precision.  ``atan2`` never
    divides, so the origin gives 0 and a zero coordinate gives pi/2."""
    sq = [x.cast("double") * x.cast("double") for x in xs]
    out = []
    for i in range(len(xs) - 1):
        tail = sq[i + 1]
        for s in sq[i + 2:]:
            tail = tail + s
        out.append(F.atan2(F.sqrt(tail), xs[i].cast("double")))
    return out


def sector(phi: Column, splits: int) -> Column:
    return _clamp(F.floor(phi / F.lit(math.pi / 2 / splits)), splits)


def angle_cell(xs: Sequence[Column], splits: int) -> Column:
    phis = angles(xs)
    n = len(phis)
    cell = F.lit(0).cast("bigint")
    for i, phi in enumerate(phis):
        cell = cell + sector(phi, splits) * F.lit(splits ** (n - 1 - i))
    return cell


def cell_of(strategy: str, xs: Sequence[Column], splits: int, max_value: int | None) -> Column:
    """The cell expression of a strategy; ``max_value`` is unused by ``angle``."""
    check_strategy(strategy, len(xs), splits)
    if strategy == "angle":
        return angle_cell(xs, splits)
    if max_value is None or max_value < 1:
        raise ValueError(f"{strategy} partitioning needs a positive max_value")
    if strategy == "dim":
        return dim_cell(xs, max_value, splits)
    return grid_cell(xs, max_value, splits)
