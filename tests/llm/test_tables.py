"""Intermediate tables of text operators."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from pareto.llm.tables import stored


def test_rows_of_megabytes_are_stored_in_bounded_row_groups(spark):
    rows = spark.range(60, numPartitions=1).select("id", F.repeat(F.lpad("id", 8, "0"), 200_000).alias("text"))
    table = stored(rows, "long-rows", group_rows=4)
    files = [pq.ParquetFile(Path(f.removeprefix("file:"))).metadata for f in table.inputFiles()]
    groups = [m.row_group(i) for m in files for i in range(m.num_row_groups)]
    assert sum(g.num_rows for g in groups) == 60
    assert max(g.num_rows for g in groups) == 4
    assert table.where(F.length("text") == 1_600_000).count() == 60
