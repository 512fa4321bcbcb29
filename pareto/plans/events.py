"""Skyline snapshots over the generic event stream.

Each event becomes a three-coordinate point (value, a number from its
properties, time of day) and falls into one of four epochs of eight days;
one snapshot trigger fires after each epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.snapshots import cumulative_snapshots, epoch_snapshots, progressive_skyline
from ..sources.tables import read_table

EVENT_DIMS = ["x0", "x1", "x2"]


def event_points(events: DataFrame) -> DataFrame:
    """``seq``, ``epoch`` and the three coordinates of every event; rows with
    a coordinate that cannot be computed are dropped."""
    digits = F.regexp_extract(F.col("props"), "([0-9]+)", 1).try_cast("bigint")
    pts = events.select(
        F.col("event_id").alias("seq"),
        (F.floor((F.dayofmonth("ts") - 1) / 8) + 1).cast("bigint").alias("epoch"),
        F.round(F.col("value") * 100, 0).try_cast("bigint").alias("x0"),
        F.try_multiply(digits, F.lit(864).cast("bigint")).alias("x1"),
        (F.hour("ts") * 3600 + F.minute("ts") * 60).cast("bigint").alias("x2"),
    )
    return pts.where(F.col("x0").isNotNull() & F.col("x1").isNotNull() & F.col("x2").isNotNull()
                     & F.col("epoch").isNotNull())


def event_triggers(events: DataFrame) -> DataFrame:
    """``trigger_id`` of every epoch that has events."""
    return events.select((F.floor((F.dayofmonth("ts") - 1) / 8) + 1).cast("bigint").alias("trigger_id")) \
        .where(F.col("trigger_id").isNotNull()).distinct()


def triggered_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative snapshots: after each epoch, the skyline of everything so far."""
    events = read_table(spark, base_dir, "events")
    triggers = event_triggers(events)
    last = triggers.agg(F.max("trigger_id")).collect()[0][0]
    if last is None:
        return spark.createDataFrame([], "trigger_id bigint, x0 bigint, x1 bigint, x2 bigint")
    snaps = cumulative_snapshots(event_points(events), EVENT_DIMS, "epoch", int(last), out_col="trigger_id")
    return snaps.join(triggers, "trigger_id", "left_semi").select("trigger_id", *EVENT_DIMS)


def epoch_only_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-epoch snapshots: the frontier is cleared after every trigger."""
    events = read_table(spark, base_dir, "events")
    snaps = epoch_snapshots(event_points(events), EVENT_DIMS, "epoch")
    return snaps.select(F.col("epoch").alias("trigger_id"), *EVENT_DIMS)


def progressive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every event whose point no event with a smaller ``seq`` dominates."""
    pts = event_points(read_table(spark, base_dir, "events"))
    return progressive_skyline(pts, EVENT_DIMS, ["seq"]).select("seq", *EVENT_DIMS)
