"""Keyed skyline state in Structured Streaming.

``running_skyline`` keeps one frontier per key with
``applyInPandasWithState``: each micro-batch folds the key's new points into
its stored skyline and emits the new frontier under an increasing version.
The batch is first reduced per partition (``local_skyline`` works on a
stream too), so a key with heavy traffic hands the state function only its
batch survivors.

``ProgressiveSkylineJob`` emits a record on arrival unless an earlier record
dominates it.  It runs the batch progressive plan per micro-batch in
``foreachBatch``, so no single state group has to hold a whole key.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import kernel
from ..operators.skyline import local_skyline
from ..operators.snapshots import progressive_skyline
from ..session import ship_package


def _state_schema(dims: Sequence[str], payload: str | None) -> T.StructType:
    fields = [T.StructField("version", T.LongType())]
    fields += [T.StructField(d, T.ArrayType(T.LongType())) for d in dims]
    if payload:
        fields.append(T.StructField(payload, T.ArrayType(T.LongType())))
    return T.StructType(fields)


def frontier_rows(pdf: pd.DataFrame, dims: Sequence[str], payload: str | None) -> pd.DataFrame:
    """Rows of ``pdf`` whose point is on the skyline of all its points; with a
    payload id, every id with a skyline point is kept once."""
    if pdf.empty:
        return pdf
    cols = [pdf[d].to_numpy(dtype=np.int64) for d in dims]
    idx = kernel.skyline_index(cols)
    if not payload:
        return pdf.iloc[idx]
    sky = pdf.iloc[idx][list(dims)].drop_duplicates()
    kept = pdf.merge(sky, on=list(dims), how="inner")
    return kept.drop_duplicates(subset=[payload])


def running_skyline(stream: DataFrame, dims: Sequence[str], by: Sequence[str],
                    payload: str | None = None) -> DataFrame:
    """Stream of frontier versions per key: ``by, version, dims[, payload]``.

    Coordinates are compared as 64-bit integers.  The last version of each
    key is its skyline over everything received.
    """
    dims = list(dims)
    by = list(by)
    ship_package(stream.sparkSession)
    cols = [*by, *dims] + ([payload] if payload else [])
    s = stream.select(*by, *[F.col(d).cast("bigint").alias(d) for d in dims],
                      *([F.col(payload).cast("bigint").alias(payload)] if payload else []))
    s = s.where(" AND ".join(f"`{d}` IS NOT NULL" for d in dims))
    if not payload:
        s = local_skyline(s, dims, by)
    key_fields = [s.schema[k] for k in by]
    out_schema = T.StructType(key_fields + [T.StructField("version", T.LongType())]
                              + [T.StructField(d, T.LongType()) for d in dims]
                              + ([T.StructField(payload, T.LongType())] if payload else []))
    state_schema = _state_schema(dims, payload)

    def update(key, pdfs, state):
        new = pd.concat(list(pdfs), ignore_index=True)
        version = 0
        frames = [new[[*dims] + ([payload] if payload else [])]]
        if state.exists:
            old = state.get
            version = old[0]
            frames.append(pd.DataFrame({c: list(v) for c, v in zip(dims + ([payload] if payload else []), old[1:])}))
        allp = pd.concat(frames, ignore_index=True).astype("int64")
        front = frontier_rows(allp, dims, payload)
        version += 1
        state.update(tuple([version] + [front[c].tolist() for c in dims + ([payload] if payload else [])]))
        out = front.reset_index(drop=True).copy()
        for i, k in enumerate(by):
            out.insert(i, k, key[i])
        out.insert(len(by), "version", version)
        yield out[[f.name for f in out_schema.fields]]

    return s.groupBy(*by).applyInPandasWithState(update, out_schema, state_schema, "append", "NoTimeout")


def latest_versions(versions: DataFrame, by: Sequence[str]) -> DataFrame:
    """The newest version of each key from a table of emitted versions."""
    by = list(by)
    newest = versions.groupBy(*by).agg(F.max("version").alias("version"))
    cond = None
    for k in [*by, "version"]:
        c = versions[k].eqNullSafe(newest[k])
        cond = c if cond is None else cond & c
    return versions.join(newest, cond, "left_semi")


class ProgressiveSkylineJob:
    """Emits each record of a stream that no earlier record beats, for each ``by`` key.

    Records may arrive out of order: each is tested against those that come before it by
    ``order``, whenever they arrived.  What has been emitted is all the state there is, as
    something emitted beats whatever another record beats.  A late record may beat
    one that is out already; ``published`` leaves that one out.  Equal records are
    copies of one, unless ``repeats`` says that each counts.
    """

    def __init__(self, spark: SparkSession, dims: Sequence[str], order: Sequence[str], out_dir: str, by: Sequence[str] = (), repeats: bool = False):
        self.spark = spark
        self.repeats = repeats
        self.dims = list(dims)
        self.order = list(order)
        self.by = list(by)
        self.out_dir = out_dir.rstrip("/")

    def _once(self, records: DataFrame) -> DataFrame:
        return records if self.repeats else records.distinct()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        names = [*self.by, *self.order, *self.dims]
        new = self._once(batch.select(*names)).withColumn("_new", F.lit(True))
        if batch_id > 0:
            emitted = self.spark.read.parquet(self.out_dir).where(F.col("batch") < batch_id).select(*names)
            new = new.unionByName(emitted.withColumn("_new", F.lit(False)))
        out = progressive_skyline(new, self.dims, self.order, self.by)
        out.where("_new").select(*names).write.mode("overwrite").parquet(f"{self.out_dir}/batch={batch_id}")

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = False):
        writer = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def published(self) -> DataFrame:
        """All records emitted, each once, but for those that a late record beats."""
        emitted = self._once(self.spark.read.parquet(self.out_dir).drop("batch"))
        return progressive_skyline(emitted, self.dims, self.order, self.by)
