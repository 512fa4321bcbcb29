"""Cell-level operators on partitioned points.

``grid_prune`` discards whole grid boxes that cannot hold a skyline point:
a box is shadowed when an occupied box is strictly lower on every axis,
because every point there is then dominated (slab indices are monotone in the
coordinates).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.cells import cell_of
from .skyline import drop_shadowed


def grid_prune(points: DataFrame, dims: Sequence[str], splits: int, max_value: int) -> DataFrame:
    """Points (with their grid ``cell``) whose box no occupied box shadows."""
    cell = cell_of("grid", [F.col(d) for d in dims], splits, max_value)
    return drop_shadowed(points.select(*dims, cell.alias("cell")), dims, splits, max_value)
