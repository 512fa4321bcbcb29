"""Distributed skyline (Pareto frontier) operators.

The skyline of a set is the points no other point dominates; it is
*mergeable*: ``sky(A | B) == sky(sky(A) | sky(B))``.  The plan uses that in
three stages, each of which only shrinks the data:

1. ``local_skyline`` reduces every input partition in place (``mapInArrow``,
   no shuffle).  Only survivors reach a shuffle, which is the skyline's
   map-side combine.
2. Optionally, survivors are shuffled by a space-partitioning cell (slab, grid
   box or angular sector, see ``functions.cells``) plus a salt that spreads a
   hot cell over several tasks, and reduced again per cell.
3. The merge removes what the remaining candidates dominate among
   themselves.  Per key, a key of bounded size is reduced whole, and a larger
   one in pairs of bounded blocks.  Without
   a key, candidates are swept in a linear extension of dominance in chunks
   of bounded size: each chunk's skyline is final and is broadcast to filter
   the rest, so no broadcast ever exceeds ``broadcast_limit`` rows.

Memory is bounded everywhere: the per-partition kernel flushes its frontier
when it outgrows ``chunk_rows`` (any subset reduction is exact by
mergeability), and no group is ever collected whole into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.cells import bucket, cell_count, cell_of
from ..functions.dominance import dominates_cols, keys_match
from ..session import materialize, ship_package
from .kernel import count_at_most, dominance_any, peel_layers, skyline_index, skyline_index_by
from .layers import BOX_ROWS, place_in_layers
from .pieces import compare_in_pieces, merge_in_pieces

CHUNK_ROWS = 200_000
BROADCAST_LIMIT = 100_000
_B = "_b_"


def _check_dims(df: DataFrame, dims: Sequence[str]) -> None:
    if not dims:
        raise ValueError("a skyline needs at least one dimension")
    missing = [d for d in dims if d not in df.columns]
    if missing:
        raise ValueError(f"unknown dimension columns: {missing}")


def complete_points(df: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Rows whose dimensions are all present: no null, no NaN."""
    types = dict(df.dtypes)
    cond = None
    for d in dims:
        c = F.col(d).isNotNull()
        if types[d] in ("double", "float"):
            c = c & ~F.isnan(F.col(d))
        cond = c if cond is None else cond & c
    return df.where(cond)


def _arrow_column(tbl: pa.Table, name: str) -> np.ndarray:
    col = tbl.column(name)
    arr = col.to_numpy()
    if arr.dtype.kind == "f":
        # -0.0 and 0.0 are the same value; normalise so sorting groups them.
        arr = arr + 0.0
    return arr


def _group_codes(tbl: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """One integer per row, equal for equal keys; a null is a key like any other.
    Keys stay in Arrow: pandas would round large integers beside a null."""
    codes = np.zeros(tbl.num_rows, np.int64)
    for key in keys:
        own = tbl.column(key).combine_chunks().dictionary_encode(null_encoding="encode")
        codes = codes * len(own.dictionary) + own.indices.to_numpy(zero_copy_only=False)
        codes = np.unique(codes, return_inverse=True)[1]
    return codes


def _reduce_table(tbl: pa.Table, dims: Sequence[str], keys: Sequence[str]) -> pa.Table:
    if tbl.num_rows <= 1:
        return tbl
    cols = [_arrow_column(tbl, d) for d in dims]
    if not keys:
        return tbl.take(pa.array(skyline_index(cols)))
    return tbl.take(pa.array(skyline_index_by(_group_codes(tbl, keys), cols)))


def local_skyline(df: DataFrame, dims: Sequence[str], keys: Sequence[str] = (),
                  chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Reduce every partition to the skyline of its rows, per key.

    Runs without a shuffle.  The result is a superset of the true skyline's
    points per key, and a subset of the input: exactly what a later merge
    needs.  Columns are ``keys`` then ``dims``; rows must have no missing
    dimension.
    """
    dims = list(dims)
    keys = list(keys)
    ship_package(df.sparkSession)
    sub = df.select(*keys, *dims)
    schema = sub.schema

    def reduce_partition(batches):
        arrow_schema = None
        buf = []
        rows = 0
        for b in batches:
            arrow_schema = b.schema
            if b.num_rows == 0:
                continue
            buf.append(b)
            rows += b.num_rows
            if rows >= chunk_rows:
                tbl = _reduce_table(pa.Table.from_batches(buf, schema=arrow_schema), dims, keys)
                if tbl.num_rows > chunk_rows // 2:
                    # The frontier itself is large: hand it on and start afresh.
                    yield from tbl.to_batches()
                    buf, rows = [], 0
                else:
                    buf, rows = tbl.to_batches(), tbl.num_rows
        if buf:
            yield from _reduce_table(pa.Table.from_batches(buf, schema=arrow_schema), dims, keys).to_batches()

    return sub.mapInArrow(reduce_partition, schema)


def cell_skyline(df: DataFrame, dims: Sequence[str], keys: Sequence[str], strategy: str,
                 splits: int, max_value: int | None, partitions: int | None = None,
                 salts: int | None = None) -> DataFrame:
    """Shuffle points by space-partitioning cell and reduce each cell.

    The shuffle key is ``(keys, cell, salt)``: the salt, a hash of the point,
    splits every cell over several tasks so that one crowded cell cannot pin
    a third of the data on a single executor.
    """
    dims = list(dims)
    keys = list(keys)
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cells = cell_count(strategy, len(dims), splits)
    if salts is None:
        salts = max(4, -(-2 * n // max(cells, 1)))
    cell = cell_of(strategy, [F.col(d) for d in dims], splits, max_value)
    salt = F.pmod(F.xxhash64(*dims), F.lit(salts))
    spread = df.withColumn("_cell", cell).repartition(n, *keys, "_cell", salt)
    return local_skyline(spread, dims, keys + ["_cell"]).drop("_cell")


def _renamed(df: DataFrame, names: Sequence[str], prefix: str) -> DataFrame:
    return df.select(*[F.col(n).alias(prefix + n) for n in names])


def drop_dominated(a: DataFrame, b: DataFrame, dims: Sequence[str], keys: Sequence[str] = (),
                   broadcast_b: bool = False) -> DataFrame:
    """Rows of ``a`` that no row of ``b`` dominates (within the same key).

    With keys, this is an equi-join on the keys with dominance as residual.
    Without keys it is a nested-loop anti-join, so ``b`` must be small and is
    broadcast; callers check its size first.
    """
    names = list(keys) + list(dims)
    rb = _renamed(b.select(*names), names, _B)
    if broadcast_b:
        rb = F.broadcast(rb)
    cond = dominates_cols(_B, "", dims)
    kc = keys_match("", _B, keys)
    if kc is not None:
        cond = kc & cond
    return a.join(rb, cond, "left_anti")


def drop_dominated_by_small(a: DataFrame, b: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Rows of ``a`` that no point of ``b`` dominates, where ``b`` is known to
    be small (callers count it under ``broadcast_limit`` first).

    ``b``'s points are read once and broadcast; every task of ``a`` tests its
    Arrow batches against them with the NumPy kernel, in parallel and without
    a nested-loop join.
    """
    dims = list(dims)
    spark = a.sparkSession
    ship_package(spark)
    tbl = b.select(*dims).toArrow()
    bc = spark.sparkContext.broadcast([_arrow_column(tbl, d) for d in dims])

    def run(batches):
        build = bc.value
        for batch in batches:
            if batch.num_rows == 0:
                continue
            t = pa.Table.from_batches([batch])
            keep = ~dominance_any(build, [_arrow_column(t, d) for d in dims])
            yield from t.filter(pa.array(keep)).to_batches()

    return a.mapInArrow(run, a.schema)


def merge_global(candidates: DataFrame, dims: Sequence[str],
                 broadcast_limit: int = BROADCAST_LIMIT) -> DataFrame:
    """Exact skyline of a candidate set, distributed and with bounded broadcasts.

    Candidates are materialised once.  Up to ``broadcast_limit`` of them are
    broadcast and tested against each other; more are compared in slabs of
    bounded size, in a fixed number of jobs.
    """
    dims = list(dims)
    rest = materialize(candidates.select(*dims).distinct())
    if rest.count() > broadcast_limit:
        return merge_in_pieces(rest, dims)
    return drop_dominated_by_small(rest, rest, dims)


KEY_BLOCK_ROWS = 50_000


def _hashable(df: DataFrame, dims: Sequence[str]) -> list[Column]:
    """Dimension columns for hashing, with -0.0 folded into 0.0 so equal
    points always hash alike."""
    types = dict(df.dtypes)
    out = []
    for d in dims:
        c = F.col(d)
        if types[d] in ("double", "float"):
            c = F.when(c == 0, F.lit(0.0).cast(types[d])).otherwise(c)
        out.append(c)
    return out


def sorted_key_skyline(df: DataFrame, dims: Sequence[str], keys: Sequence[str],
                       chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Exact per-key skyline of ``df`` when every key's rows sit in one
    partition, sorted by key, and no key has more than a bounded number of
    rows.  Batches are gathered into chunks of about ``chunk_rows`` rows; the
    key running on at a chunk's end is carried into the next chunk, so each
    key is reduced whole by one vectorised kernel call per chunk."""
    dims = list(dims)
    keys = list(keys)
    ship_package(df.sparkSession)
    sub = df.select(*keys, *dims)

    def tail_start(tbl: pa.Table) -> int:
        """Index where the last key's rows begin (rows are sorted by key)."""
        same = np.ones(tbl.num_rows, dtype=bool)
        for k in keys:
            col = tbl.column(k)
            last = col[tbl.num_rows - 1]
            if last.is_valid:
                eq = pc.fill_null(pc.equal(col, last), False)
            else:
                eq = pc.is_null(col)
            same &= eq.to_numpy(zero_copy_only=False)
        breaks = np.flatnonzero(~same)
        return int(breaks[-1]) + 1 if len(breaks) else 0

    def run(batches):
        buf, rows, schema = [], 0, None
        for b in batches:
            schema = b.schema
            if b.num_rows == 0:
                continue
            buf.append(b)
            rows += b.num_rows
            if rows >= chunk_rows:
                tbl = pa.Table.from_batches(buf, schema=schema)
                cut = tail_start(tbl)
                if cut > 0:
                    yield from _reduce_table(tbl.slice(0, cut), dims, keys).to_batches()
                    tbl = tbl.slice(cut)
                buf, rows = tbl.to_batches(), tbl.num_rows
        if buf:
            yield from _reduce_table(pa.Table.from_batches(buf, schema=schema), dims, keys).to_batches()

    return sub.mapInArrow(run, sub.schema)


def merge_keyed(candidates: DataFrame, dims: Sequence[str], keys: Sequence[str],
                block_rows: int = KEY_BLOCK_ROWS) -> DataFrame:
    """Exact per-key skyline of a candidate set (null keys form a group).

    Keys are counted first.  A key with at most ``block_rows`` candidates is
    reduced whole: candidates are shuffled by key, sorted within partitions,
    and reduced by one vectorised kernel call per chunk of many keys.

    A larger key is split by a hash of the point into
    ``ceil(n / block_rows)`` blocks.  Every pair (probe block, build block)
    of such a key is one ``cogroup`` task: the probe block's own skyline, less
    what the build block's skyline dominates (the pair of a block with itself
    has no build side).  A point is on the key's skyline when it survives
    every pair, so no task holds more than two blocks however many points
    one key has.
    """
    dims = list(dims)
    keys = list(keys)
    names = keys + dims
    spark = candidates.sparkSession
    ship_package(spark)
    c = candidates.select(*names)
    sizes = c.groupBy(*[F.col(k).alias(_B + k) for k in keys]).agg(
        F.ceil(F.count(F.lit(1)) / F.lit(block_rows)).cast("int").alias("_nb"))
    blocked = materialize(c.join(sizes, keys_match("", _B, keys), "inner").select(*names, "_nb"))
    small = blocked.where(F.col("_nb") == 1).select(*names)
    small = sorted_key_skyline(small.repartition(*keys).sortWithinPartitions(*keys), dims, keys)
    large = blocked.where(F.col("_nb") > 1)
    large = large.withColumn("_blk", F.pmod(F.xxhash64(*_hashable(c, dims)), F.col("_nb")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("_nb") - 1))
    probe = large.select(*names, "_nb", F.col("_blk").alias("_pb"), every.alias("_bb"))
    # The build side gets its own column names: a cogroup of two frames
    # from one lineage must not share attributes.
    build = (large.select(*[F.col(n).alias(_B + n) for n in names], every.alias(_B + "_pb"),
                          F.col("_blk").alias(_B + "_bb"))
             .where(F.col(_B + "_pb") != F.col(_B + "_bb")))
    out_schema = T.StructType([probe.schema[n] for n in names] + [probe.schema["_nb"]])

    def pair(probe_tbl: pa.Table, build_tbl: pa.Table) -> pa.Table:
        if probe_tbl.num_rows == 0:
            return pa.Table.from_pylist([], schema=pa.schema([probe_tbl.schema.field(n) for n in names + ["_nb"]]))
        pcols = [_arrow_column(probe_tbl, d) for d in dims]
        sky = skyline_index(pcols)
        if build_tbl.num_rows:
            bcols = [_arrow_column(build_tbl, _B + d) for d in dims]
            bsky = skyline_index(bcols)
            # Equal points are in one block, so whatever is at most as large dominates.
            hit = count_at_most([b[bsky] for b in bcols], [p[sky] for p in pcols]) > 0
            sky = sky[~hit]
        return probe_tbl.select(names + ["_nb"]).take(pa.array(sky))

    group = keys + ["_pb", "_bb"]
    # Pairs are small to send but long to compare, so they are dealt over all partitions.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    others = [_B + g for g in group]
    partial = probe.repartition(tasks, *group).groupBy(*group).cogroup(
        build.repartition(tasks, *others).groupBy(*others)).applyInArrow(pair, out_schema)
    passed = partial.groupBy(*names, "_nb").agg(F.count(F.lit(1)).alias("_n"))
    return small.unionByName(passed.where(F.col("_n") == F.col("_nb")).select(*names))


def skyline(df: DataFrame, dims: Sequence[str], by: Sequence[str] = (), strategy: str | None = None,
            splits: int = 4, max_value: int | None = None,
            broadcast_limit: int = BROADCAST_LIMIT) -> DataFrame:
    """Skyline of ``df`` on ``dims`` (smaller is better), per ``by`` key.

    Returns one row per distinct skyline point: the ``by`` columns then the
    ``dims``.  Rows with a missing dimension take no part.  ``strategy``
    (``dim``, ``grid`` or ``angle``) only changes how work is spread, never the
    result.  To maximise a column, negate it first; to get whole rows back,
    use ``skyline_rows``.
    """
    dims = list(dims)
    by = list(by)
    _check_dims(df, dims)
    pts = complete_points(df.select(*by, *dims), dims)
    cand = local_skyline(pts, dims, by)
    if strategy == "grid" and not by and splits > 1 and max_value:
        cand = drop_shadowed(materialize(cand), dims, splits, max_value, broadcast_limit)
    if strategy is not None:
        cand = cell_skyline(cand, dims, by, strategy, splits, max_value)
    if by:
        return merge_keyed(cand, dims, by)
    return merge_global(cand, dims, broadcast_limit)


def filter_dominated(a: DataFrame, b: DataFrame, dims: Sequence[str],
                     broadcast_limit: int = BROADCAST_LIMIT) -> DataFrame:
    """Rows of ``a`` that no point of ``b`` dominates.  Equal points do not
    dominate each other, so a row of ``a`` equal to a point of ``b`` stays.

    ``b`` is first reduced to its skyline, as anything it dominates, its skyline
    dominates too.  That is broadcast if it is small, and else compared in pieces.
    """
    dims = list(dims)
    sky_b = materialize(skyline(b, dims))
    if sky_b.count() <= broadcast_limit:
        return drop_dominated_by_small(a, sky_b, dims)
    points = complete_points(a.select(*dims), dims).distinct()
    beaten = compare_in_pieces(points, sky_b, dims, "_beaten").where("_beaten > 0")
    return a.join(beaten.select(*dims), dims, "left_anti")


def drop_shadowed(points: DataFrame, dims: Sequence[str], splits: int, max_value: int,
                  broadcast_limit: int = BROADCAST_LIMIT) -> DataFrame:
    """Rows of ``points`` whose grid box no other box shadows.

    An occupied box that is lower on every axis shadows a box: each of its points
    dominates all points there.  Only the lowest occupied boxes, their own skyline,
    need a look, so the cost follows them and not the number of possible boxes.
    """
    slabs = {f"_slab{i}": 2 * bucket(F.col(d), max_value, splits) for i, d in enumerate(dims)}
    boxes = points.select(*(slab.alias(name) for name, slab in slabs.items()))
    # Half a slab less, so that a box is dominated only by those lower on every axis.
    tested = points.withColumns({name: slab - 1 for name, slab in slabs.items()})
    return filter_dominated(tested, boxes, list(slabs), broadcast_limit).drop(*slabs)


def local_layers(df: DataFrame, dims: Sequence[str], depth: int,
                 chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Rows of ``df`` (distinct points) in the first ``depth`` skyline layers
    of their own chunk: every partition is read in chunks of about
    ``chunk_rows`` rows and each chunk is peeled on its own.  No shuffle.

    A chunk holds only some of the points, so its chains are no longer than
    the whole set's: a point in the first ``depth`` layers of the whole set
    is in the first ``depth`` layers of its chunk, and so are all the points
    above it.  The union of the chunks' results therefore holds the first
    ``depth`` layers of the whole set, and every point needed to place them.
    """
    dims = list(dims)
    ship_package(df.sparkSession)
    sub = df.select(*dims)

    def peel(tbl: pa.Table) -> pa.Table:
        idx, _ = peel_layers([_arrow_column(tbl, d) for d in dims], depth)
        return tbl.take(pa.array(idx))

    def run(batches):
        buf, rows, schema = [], 0, None
        for b in batches:
            schema = b.schema
            if b.num_rows == 0:
                continue
            buf.append(b)
            rows += b.num_rows
            if rows >= chunk_rows:
                yield from peel(pa.Table.from_batches(buf, schema=schema)).to_batches()
                buf, rows = [], 0
        if buf:
            yield from peel(pa.Table.from_batches(buf, schema=schema)).to_batches()

    return sub.mapInArrow(run, sub.schema)


def skyline_layers(df: DataFrame, dims: Sequence[str], broadcast_limit: int = BOX_ROWS,
                   depth: int | None = None) -> DataFrame:
    """Peel the distinct points of ``df`` into skyline layers: layer 1 is the
    skyline, layer k the skyline of what layers 1..k-1 leave.  Returns
    ``dims`` and ``layer``.

    A point's layer is one plus the length of the longest chain of points
    dominating one another above it, so layers are not peeled one by one:
    see ``layers``.  ``broadcast_limit`` is about how many points are solved
    as one piece, and changes cost only.  ``depth`` has no effect any more.
    """
    dims = list(dims)
    _check_dims(df, dims)
    points = materialize(complete_points(df.select(*dims), dims).distinct())
    return place_in_layers(points, dims, broadcast_limit)


def skyline_rows(df: DataFrame, dims: Sequence[str], by: Sequence[str] = (), **kwargs) -> DataFrame:
    """The rows of ``df`` whose point is on the skyline of its ``by`` group.
    Rows with equal points share the outcome."""
    sky = skyline(df, dims, by, **kwargs)
    names = list(by) + list(dims)
    rs = _renamed(sky, names, _B)
    cond = keys_match("", _B, names)
    return df.join(rs, cond, "left_semi")
