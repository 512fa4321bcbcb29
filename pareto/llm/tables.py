"""Helpers that run array code over text columns and keep intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType

from pareto.session import scratch_path, ship_package

DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str, group_rows: int | None = None) -> DataFrame:
    """Write ``df`` once below the cluster's shared checkpoint folder and read
    it back: lost executors don't lose it, and later steps read only the
    columns they need.  Its shuffle files go as soon as it is written.

    Where a row holds megabytes, ``group_rows`` keeps the row groups small: a task
    that writes or reads the table may hold a whole one in memory.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    given = spark.conf.get(DROP_SHUFFLES)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.options(**({"parquet.block.row.count.limit": group_rows} if group_rows else {})).parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, given)
    return spark.read.schema(df.schema).parquet(path)


def with_result(docs: DataFrame, name: str, kind: DataType, compute: Callable[..., pa.Array],
                text: str = "text", keep: list[str] | None = None, more: tuple[str, ...] = ()) -> DataFrame:
    """Add column ``name``, which ``compute`` makes from whole batches of texts
    and of the columns ``more``.

    The result has the columns ``keep`` (all by default) and ``name``, which
    replaces an input column of that name.
    """
    ship_package(docs.sparkSession)
    keep = [c for c in (docs.columns if keep is None else keep) if c != name]
    given = docs.select(*dict.fromkeys([*keep, text, *more]))
    schema = StructType([*(given.schema[c] for c in keep), StructField(name, kind)])
    at, read = ([given.columns.index(c) for c in names] for names in (keep, [text, *more]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in at), compute(*(batch.column(i) for i in read))], [*keep, name])

    return given.mapInArrow(run, schema)


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables that hold each key's rows together, from batches sorted by key.

    Only the last key of a batch can go on in the next one, so a table is as
    large as a batch and one group.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut or (held and held[-1].column(key)[-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)] if cut else held).combine_chunks()
            held = [batch.slice(cut)]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held).combine_chunks()
