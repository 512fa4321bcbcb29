"""Checks of submitted job parameters, before any job starts.

A skyline job is configured by a strategy, the number of coordinates ``d``,
the parallelism, the exclusive maximum ``v``, the splits per axis ``p`` and
three topic names.  The checks run as plain column expressions, so a table
of submissions is validated in one pass; ``require_valid`` refuses to start a
job whose settings fail.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cells import STRATEGIES
from ..sources.tables import read_table

TOPIC_COLUMNS = ("input_topic", "output_topic", "trigger_topic")


def _power(base: Column, exp: Column) -> Column:
    """``base ** exp`` exactly in 64 bits, or null when it overflows."""
    step = F.aggregate(F.sequence(F.lit(1), exp), F.lit(1).cast("bigint"),
                       lambda acc, _: F.try_multiply(acc, base.cast("bigint")))
    return (F.when(exp <= 0, F.lit(1).cast("bigint"))
            .when(base == 1, F.lit(1).cast("bigint"))
            .when(exp > 63, F.lit(None).cast("bigint"))
            .otherwise(step))


def cell_count(strategy: Column, dims: Column, splits: Column) -> Column:
    """Cells a strategy creates: p (dim), p^d (grid), p^(d-1) (angle)."""
    return (F.when(strategy == "dim", splits.cast("bigint"))
            .when(strategy == "grid", _power(splits, dims))
            .when(strategy == "angle", _power(splits, dims - 1)))


def validate(settings: DataFrame) -> DataFrame:
    """``setting_id, is_valid, reason, cells`` for every submission; the
    reason names the first failed check."""
    strategy_ok = F.coalesce(F.col("strategy").isin(list(STRATEGIES)), F.lit(False))

    def at_least_one(c: str) -> Column:
        return F.coalesce(F.col(c) >= 1, F.lit(False))

    cells = cell_count(F.col("strategy"), F.col("dims"), F.col("splits"))
    topics_ok = None
    for c in TOPIC_COLUMNS:
        ok = F.coalesce(F.length(F.col(c)) > 0, F.lit(False))
        topics_ok = ok if topics_ok is None else topics_ok & ok
    reason = (F.when(~strategy_ok, F.lit("strategy"))
              .when(~at_least_one("dims"), F.lit("dims"))
              .when(~at_least_one("workers"), F.lit("workers"))
              .when(~at_least_one("max_value"), F.lit("max_value"))
              .when(~at_least_one("splits"), F.lit("splits"))
              .when(cells.isNull(), F.lit("cells"))
              .when(~topics_ok, F.lit("topics")))
    out = settings.withColumn("reason", reason)
    return out.select(
        "setting_id",
        F.col("reason").isNull().alias("is_valid"),
        "reason",
        F.when(F.col("reason").isNull(), cells).alias("cells"))


def job_settings_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    return validate(read_table(spark, base_dir, "job_settings"))


def require_valid(settings: DataFrame, setting_id: int):
    """The validated row of one submission; raises ``ValueError`` naming the
    failed check, so an invalid job never starts."""
    rows = validate(settings.where(F.col("setting_id") == setting_id)).collect()
    if not rows:
        raise ValueError(f"no job settings with id {setting_id}")
    row = rows[0]
    if not row["is_valid"]:
        raise ValueError(f"job settings {setting_id} are invalid: {row['reason']}")
    return row
