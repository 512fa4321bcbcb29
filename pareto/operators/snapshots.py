"""Snapshots of an insert-only skyline over time, computed as batch jobs.

Points arrive over time and snapshot requests split time into *epochs*: the
epoch of a point is the first request at or after its arrival.  Because no
point is ever deleted, a point's life on the cumulative skyline is one
interval: it enters at its first epoch ``e`` and leaves at the first epoch
``D`` in which a dominating point has arrived.  So

    point p is in snapshot k  <=>  e(p) <= k < D(p)

and all snapshots follow from two distributed steps, with no loop over
requests:

1. the skyline of each epoch's own points (a keyed skyline; a point that
   loses within its own epoch is never visible);
2. for those survivors, the earliest epoch of a survivor dominating them.

Only survivors of step 1 are compared in step 2: a dominating point that lost
within its epoch was beaten by another point of the same epoch, which is
visible from that same epoch on.  The output, one row per snapshot and
point, is then an ``explode`` of each point's interval.

The same interval view gives the progressive skyline (each record emitted
on arrival unless an earlier record dominates it): records are bucketed by
arrival order, checked against the cumulative skyline of the earlier
buckets, and the few survivors against earlier records of their own bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dominance import dominates_cols, keys_match
from ..session import materialize, ship_package
from .dominance import keyed_min_dominator
from .skyline import _renamed, filter_dominated, skyline
from .slabs import least_dominator

MARK_LIMIT = 1_000_000
_B = "_b_"


def assign_epoch(df: DataFrame, time: Column, marks: DataFrame, out_col: str,
                 limit: int = MARK_LIMIT) -> DataFrame:
    """Add ``out_col``: the 1-based rank of the first mark at or after
    ``time`` among the distinct values of ``marks`` (one numeric column), or
    null when every mark is earlier.

    Marks (request times) are few compared with points.  They are read to the
    driver in sorted chunks of at most ``limit`` values and broadcast; a
    vectorised ``searchsorted`` places each row.  More marks than ``limit``
    only means more, still bounded, passes.
    """
    ship_package(df.sparkSession)
    sc = df.sparkSession.sparkContext
    mcol = marks.columns[0]
    m = marks.select(F.col(mcol).cast("bigint").alias("_m")).where(F.col("_m").isNotNull()).distinct()
    chunks = []
    last = None
    while True:
        q = m if last is None else m.where(F.col("_m") > F.lit(last))
        arr = np.asarray(q.orderBy("_m").limit(limit).toArrow().column("_m").to_numpy(), dtype=np.int64)
        if len(arr) == 0:
            break
        chunks.append(arr)
        last = int(arr[-1])
        if len(arr) < limit:
            break
    t = time.cast("bigint")
    if not chunks:
        return df.withColumn(out_col, F.lit(None).cast("bigint"))

    def placer(arr, offset):
        bc = sc.broadcast(arr)

        @F.pandas_udf(T.LongType())
        def place(v: pd.Series) -> pd.Series:
            a = bc.value
            vals = v.to_numpy(dtype="float64", na_value=np.nan)
            idx = np.searchsorted(a, vals, side="left")
            out = pd.Series(idx + 1 + offset, dtype="Int64")
            out[(idx >= len(a)) | np.isnan(vals)] = pd.NA
            return out

        return place

    if len(chunks) == 1:
        return df.withColumn(out_col, placer(chunks[0], 0)(t))
    parts = []
    offset = 0
    lo = None
    for arr in chunks:
        cond = t <= F.lit(int(arr[-1]))
        if lo is not None:
            cond = cond & (t > F.lit(lo))
        parts.append(df.where(cond).withColumn(out_col, placer(arr, offset)(t)))
        offset += len(arr)
        lo = int(arr[-1])
    parts.append(df.where((t > F.lit(lo)) | t.isNull()).withColumn(out_col, F.lit(None).cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def point_lifetimes(points: DataFrame, dims: Sequence[str], epoch_col: str,
                    by: Sequence[str] = (), **skyline_options) -> DataFrame:
    """For every point that is ever on a cumulative snapshot: its first epoch
    ``_e`` and the epoch ``_d`` from which it is dominated (null: never).

    ``points`` holds records with an integer epoch; copies and repeats are
    fine.  Result columns: ``by``, ``dims``, ``_e``, ``_d``.
    """
    dims = list(dims)
    by = list(by)
    seen = points.where(F.col(epoch_col).isNotNull()).select(*by, *dims, F.col(epoch_col).cast("bigint").alias("_e"))
    # Each partition drops what loses within its epoch before anything is shuffled.  A later
    # copy of a point that lost earlier goes below: its dominator is older than the copy.
    best = skyline(seen, dims, by=[*by, "_e"], **skyline_options)
    u = materialize(best.groupBy(*by, *dims).agg(F.min("_e").alias("_e")))
    if by:
        withd = keyed_min_dominator(u, dims, by, "_e", "_d")
    else:
        withd = least_dominator(u, dims, "_e", "_d")
    return withd.where(F.col("_d").isNull() | (F.col("_d") > F.col("_e")))


def cumulative_snapshots(points: DataFrame, dims: Sequence[str], epoch_col: str, last_epoch: int,
                         by: Sequence[str] = (), out_col: str = "epoch", **skyline_options) -> DataFrame:
    """For every epoch ``k`` up to ``last_epoch``, the skyline of all points
    whose epoch is at most ``k``: rows ``(by, out_col, dims)``.
    ``skyline_options`` (strategy, splits, max_value) tune the per-epoch
    skylines and never change the rows."""
    life = point_lifetimes(points, dims, epoch_col, by, **skyline_options)
    end = F.coalesce(F.col("_d") - 1, F.lit(last_epoch))
    end = F.least(end, F.lit(last_epoch))
    return life.where(F.col("_e") <= F.lit(last_epoch)).select(
        *by, F.explode(F.sequence(F.col("_e"), end)).alias(out_col), *dims)


def epoch_snapshots(points: DataFrame, dims: Sequence[str], epoch_col: str,
                    by: Sequence[str] = (), **skyline_options) -> DataFrame:
    """The skyline of each epoch's own points: rows ``(by, epoch_col, dims)``."""
    pts = points.where(F.col(epoch_col).isNotNull())
    return skyline(pts, dims, by=[*by, epoch_col], **skyline_options)


#: Epochs, or groups of them, that one step down the tree of time tells apart.
BRANCHES = 16


def skyline_while_present(points: DataFrame, dims: Sequence[str], start: str, end: str, out_col: str = "epoch") -> DataFrame:
    """For every epoch, the skyline of the points present in it: rows ``(out_col, dims)``.

    A point is present from epoch ``start`` (from 1; null: never) until before ``end`` (null: for good), so
    it may come back once all that beat it have gone.

    Epochs are grouped in a tree.  A point is stored with the largest groups that lie within its time,
    and each group's skyline is made of its own points and the skyline of the group above.  So a
    long-lived point that is beaten for long is dropped once, not once for each epoch.
    """
    dims = list(dims)
    here = points.where(F.col(start).isNotNull()).select(F.col(start).alias("_s"), F.col(end).alias("_t"), *dims)
    last = here.agg(F.max(F.greatest("_s", F.col("_t") - 1))).first()[0] or 0
    here = here.withColumn("_t", F.coalesce("_t", F.lit(last + 1))).where(F.col("_s") < F.col("_t"))
    width = 1
    while width * BRANCHES <= last:
        width *= BRANCHES
    found = None
    while width:
        def groups(size: int) -> tuple[Column, Column]:
            """The first group of that size within a point's time, and the one after the last."""
            return F.ceil(F.col("_s") / size), F.floor(F.col("_t") / size)

        (first, after), (above, after_above) = groups(width), groups(width * BRANCHES)
        inside = (above < after_above) if found is not None else F.lit(False)

        def run(a: Column, b: Column) -> Column:
            return F.when(a < b, F.sequence(a, b - 1)).otherwise(F.array().cast("array<bigint>"))

        own = F.when(inside, F.concat(run(first, above * BRANCHES), run(after_above * BRANCHES, after))).otherwise(run(first, after))
        level = here.select(F.explode(own).alias("_g"), *dims)
        if found is not None:
            children = F.sequence(F.col("_g") * BRANCHES, F.least(F.col("_g") * BRANCHES + BRANCHES - 1, F.lit(last // width)))
            level = level.unionByName(found.select(F.explode(children).alias("_g"), *dims))
        found = skyline(level, dims, by=["_g"])
        width //= BRANCHES
    return found.withColumnRenamed("_g", out_col)


def order_buckets(df: DataFrame, order: Column, buckets: int = 64, out_col: str = "_bucket") -> DataFrame:
    """Bucket rows by an order value using approximate quantiles, so buckets
    are non-decreasing in the order and roughly equal in size."""
    probe = df.select(order.cast("double").alias("_o")).where(F.col("_o").isNotNull())
    qs = probe.approxQuantile("_o", [i / buckets for i in range(1, buckets)], 0.001)
    bounds = sorted(set(q for q in qs if q is not None))
    o = order.cast("double")
    # The number of bounds below the value, as plain comparisons so the
    # projection stays in generated code.
    below = F.lit(0)
    for b in bounds:
        below = below + F.when(o > F.lit(float(b)), 1).otherwise(0)
    return df.withColumn(out_col, below.cast("bigint"))


def progressive_skyline(records: DataFrame, dims: Sequence[str], order: Sequence[str],
                        by: Sequence[str] = (), prior: DataFrame | None = None,
                        buckets: int = 64) -> DataFrame:
    """Records that no earlier record (same ``by`` key) dominates.

    ``order`` lists the columns that order records; a record is earlier when
    its order tuple is strictly smaller.  Equal points never dominate each
    other, so repeats of an undominated point are all kept.  ``prior`` holds
    points known to precede every record (a stored frontier).
    """
    dims = list(dims)
    by = list(by)
    order = list(order)
    rec = records
    if prior is not None:
        rec = _drop_dominated_keyed(rec, prior, dims, by)
    rec = materialize(order_buckets(rec, F.col(order[0]), buckets))
    nb = buckets
    cum = cumulative_snapshots(rec, dims, "_bucket", nb, by, out_col="_k")
    shifted = cum.withColumn("_k", F.col("_k") + 1)
    # Records beaten by the skyline of all earlier buckets.
    names = [*by, "_k", *dims]
    rb = _renamed(shifted.select(*names), names, _B)
    cond = keys_match("", _B, by) if by else None
    kc = F.col("_bucket") == F.col(f"{_B}_k")
    cond = kc if cond is None else cond & kc
    cond = cond & dominates_cols(_B, "", dims)
    survivors = materialize(rec.join(rb, cond, "left_anti"))
    # Survivors against earlier records of their own bucket.
    other = _renamed(survivors.select(*by, "_bucket", *order, *dims), [*by, "_bucket", *order, *dims], _B)
    cond2 = keys_match("", _B, [*by, "_bucket"])
    earlier = F.struct(*[F.col(f"{_B}{o}") for o in order]) < F.struct(*[F.col(o) for o in order])
    cond2 = cond2 & earlier & dominates_cols(_B, "", dims)
    return survivors.join(other, cond2, "left_anti").drop("_bucket")


def _drop_dominated_keyed(a: DataFrame, b: DataFrame, dims, by) -> DataFrame:
    if not by:
        # Without a key the frontier is broadcast only in counted chunks.
        return filter_dominated(a, b, dims)
    names = [*by, *dims]
    rb = _renamed(b.select(*names), names, _B)
    cond = dominates_cols(_B, "", dims)
    if by:
        cond = keys_match("", _B, by) & cond
    return a.join(rb, cond, "left_anti")
