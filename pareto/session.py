"""Session helpers: checkpoint folders and scratch locations.

Jobs that cut lineage or keep state write under the cluster's shared
``spark.checkpoint.dir``.  The library reads that setting from the session and
never invents a machine-local folder; a caller without one (a unit test, say)
sets it before running.
"""

from __future__ import annotations

import io
import os
import uuid
import zipfile

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    Operators that run NumPy kernels inside tasks call this first.  The
    package is zipped in memory on the driver, written once under the
    session's shared checkpoint folder, and added with ``addPyFile``, which
    Spark distributes to every executor, as ``--py-files`` would.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(root)
    name = os.path.basename(root)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(root):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, parent))
    target = f"{scratch_path(spark, 'pyfiles')}/{name}.zip"
    _write_bytes(spark, target, buf.getvalue())
    sc.addPyFile(target)
    _SHIPPED.add(key)


def _write_bytes(spark: SparkSession, uri: str, data: bytes) -> None:
    """Write ``data`` to ``uri`` through the cluster's Hadoop file system, so
    any scheme the cluster reads (shared disk, HDFS, object stores) works."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(uri)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(path, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if current is None and conf:
        sc.setCheckpointDir(conf)
        current = sc.getCheckpointDir()
    if current is None:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return conf or current


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark).rstrip('/')}/pareto/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into reliable storage and cut its lineage, so later
    actions neither recompute it nor lose it with an executor.

    The rows are cached while the checkpoint is written: an eager checkpoint
    runs one job to count the rows and another to write them, and without the
    cache the second would compute them again.  The cache is dropped once the
    files exist; the result reads the files.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
