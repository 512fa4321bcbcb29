"""Clusters vectors around centroids, with approximations in front of the distances.

Every component is also stored as one byte: the number of the cell that it lies in,
among cells that hold about equally many values.  For a set of centroids, a lookup
table gives the least and the greatest share that a cell can add to a vector's distance
from each.  Their sums bound all distances of a vector, and only the centroids whose
interval overlaps the nearest one's are compared with the vector itself.

The vector stands beside its cells in one table: new centroids are exact means, which
take every component of every vector anyway, so a round is one scan without a shuffle
of vectors.  All arithmetic is on whole numbers, hence the same on any cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from pareto.llm.tables import stored
from pareto.session import ship_package
from pareto.sources.tables import read_table

SIZE, CLUSTERS, ROUNDS, SEED = 64, 8, 10, 3
#: Steps to which a component is rounded down, per unit.
STEPS = 1024
#: Components are at most so large, so that every squared distance fits 64 bits.
LARGEST = 131_072
CELLS = 256
_FAR = np.iinfo(np.int64).max


def whole_vectors(vectors: DataFrame, id: str, vector: str, size: int) -> DataFrame:
    """``(id, vector)`` with whole components, for vectors of ``size`` usable ones."""
    given = F.col(vector).cast("array<double>")
    usable = F.forall(given, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= LARGEST))
    return vectors.where((F.size(given) == size) & usable).select(
        F.col(id).alias("id"), F.transform(given, lambda x: F.floor(x * STEPS).cast("int")).alias("vector"))


def cell_limits(vectors: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest value of each cell, by component: the cells hold
    about equally many of all values, and the outermost end at the extremes."""
    shares = F.array(*(F.lit(i / CELLS) for i in range(1, CELLS)))

    def limits(x: Column) -> Column:
        return F.concat(F.array(F.min(x)), F.percentile_approx(x, shares, 2000), F.array(F.max(x) + 1))

    found = vectors.agg(F.array(*(limits(F.get("vector", i)) for i in range(size))).alias("limits")).first()["limits"]
    edges = np.array(found, np.int64)
    return edges[:, :-1], np.maximum(edges[:, 1:] - 1, edges[:, :-1])


def _components(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _with_cells(low: np.ndarray):
    size = len(low)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _components(batch.column("vector"), size)
            cells = np.empty(values.shape, np.uint8)
            for i in range(size):
                cells[:, i] = np.searchsorted(low[i], values[:, i], side="right") - 1
            flat = pa.FixedSizeBinaryArray.from_buffers(pa.binary(size), len(cells), [None, pa.py_buffer(cells.tobytes())])
            yield pa.RecordBatch.from_arrays([*batch.columns, flat.cast(pa.binary())], ["id", "vector", "cells"])

    return run


def distance_tables(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest squared distance of each component's cells from each
    centroid, by component, cell and centroid."""
    below, above = low[:, :, None] - centroids.T[:, None, :], centroids.T[:, None, :] - high[:, :, None]
    return np.maximum(np.maximum(below, above), 0) ** 2, np.maximum(np.abs(below), np.abs(above)) ** 2


def nearest(values: np.ndarray, cells: np.ndarray, tables: tuple[np.ndarray, np.ndarray], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first of equally near ones, and its squared distance."""
    least, greatest = (np.zeros((len(values), len(centroids)), np.int64) for _ in range(2))
    for i in range(values.shape[1]):
        least += tables[0][i][cells[:, i]]
        greatest += tables[1][i][cells[:, i]]
    open_ = least <= greatest.min(axis=1, keepdims=True)
    distance = np.full(open_.shape, _FAR)
    for k, centroid in enumerate(centroids):
        at = np.flatnonzero(open_[:, k])
        apart = values[at] - centroid
        distance[at, k] = np.einsum("ij,ij->i", apart, apart)
    best = distance.argmin(axis=1)
    return best, distance[np.arange(len(best)), best]


def _read(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    cells = np.frombuffer(b"".join(batch.column("cells").to_pylist()), np.uint8).reshape(-1, size)
    return _components(batch.column("vector"), size).astype(np.int64), cells


def _member_sums(tables: tuple[np.ndarray, np.ndarray], centroids: np.ndarray):
    """Number and sum of each cluster's vectors within a partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, size = centroids.shape
        count, total = np.zeros(k, np.int64), np.zeros((k, size), np.int64)
        for batch in batches:
            if batch.num_rows:
                values, cells = _read(batch, size)
                cluster, _ = nearest(values, cells, tables, centroids)
                count += np.bincount(cluster, minlength=k)
                for j in range(k):
                    total[j] += values[cluster == j].sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(k, dtype=np.int32)), pa.array(count), pa.array(list(total), pa.list_(pa.int64()))], ["cluster", "n", "total"])

    return run


def _assigned(tables: tuple[np.ndarray, np.ndarray], centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, distance = nearest(*_read(batch, centroids.shape[1]), tables, centroids)
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    return run


def cluster_vectors(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", size: int = SIZE,
                    clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED) -> tuple[DataFrame, list[list[int]]]:
    """``(id, cluster, distance)`` for every usable vector, and the final centroids.

    A vector takes part if it has ``size`` components, none of them null, infinite, not a
    number or beyond ``LARGEST``; the others have no row.  Components are rounded down to
    1/``STEPS``, and distances are squared and in these steps.  The first centroids are the vectors
    whose ids come first by a hash with ``seed``.  Each round assigns every vector to the
    nearest centroid and then moves the centroids to the mean of their vectors, rounded
    down; one without vectors stays.  Repeated rows and null ids count like others.
    With fewer vectors than ``clusters`` each is a centroid, and without any the
    result is empty.
    """
    ship_package(vectors.sparkSession)
    whole = whole_vectors(vectors, id, vector, size)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = whole.orderBy(order, "vector").select("vector").limit(clusters).collect()
    if not first:
        return whole.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []
    centroids = np.array([row["vector"] for row in first], np.int64)
    low, high = cell_limits(whole, size)
    schema = StructType([*whole.schema.fields, StructField("cells", BinaryType())])
    table = stored(whole.mapInArrow(_with_cells(low), schema), "vectors")
    for _ in range(rounds):
        sums = table.mapInArrow(_member_sums(distance_tables(low, high, centroids), centroids), "cluster int, n long, total array<long>")
        found = sums.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*(F.sum(F.get("total", i).cast("decimal(38,0)")) for i in range(size))).alias("total"))
        before = centroids.copy()
        for row in found.where("n > 0").collect():
            centroids[row["cluster"]] = [int(x) // row["n"] for x in row["total"]]
        if np.array_equal(before, centroids):
            break  # further rounds would change nothing
    kind = f"id {whole.schema['id'].dataType.simpleString()}, cluster int, distance long"
    return table.mapInArrow(_assigned(distance_tables(low, high, centroids), centroids), kind), centroids.tolist()


def vector_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each vector's cluster and distance, with how tight its cluster and all of them are."""
    assigned, centroids = cluster_vectors(read_table(spark, base_dir, "embeddings"))
    assigned = stored(assigned, "clusters")
    tightness = {row["cluster"]: row["inertia"] for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    about = spark.createDataFrame([(k, tightness.get(k, 0), sum(tightness.values()), name) for k, name in enumerate(names)],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
