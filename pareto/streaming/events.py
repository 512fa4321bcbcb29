"""Skylines over the generic event stream, kept current while events arrive.

Events may land late.  Whatever a micro-batch writes carries its number and
overwrites, and a batch reads only what earlier ones wrote, so a job that stops
resumes from its checkpoint without losing or repeating a snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.snapshots import cumulative_snapshots
from ..plans.events import EVENT_DIMS, event_points, event_triggers
from ..session import scratch_path
from ..sources.streams import read_record_stream
from .frontier import FrontierStore
from .stateful import ProgressiveSkylineJob

EVENT_FILES = "events*.parquet"


class EventSnapshotJob:
    """Publishes a skyline after every epoch of events: of all events so far if
    ``cumulative``, else of the epoch's own, with a frontier that starts empty.

    The stored frontier keeps the epoch of each point.  A late event changes its own
    epoch's snapshot and, if cumulative, those after it; these are written again, and
    the latest one counts.
    """

    def __init__(self, spark: SparkSession, work_dir: str, cumulative: bool = True):
        self.spark = spark
        self.out_dir = f"{work_dir}/out"
        self.trigger_dir = f"{work_dir}/triggers"
        self.cumulative = cumulative
        self.frontier = FrontierStore(spark, f"{work_dir}/frontier", T.StructType([T.StructField(c, T.LongType()) for c in ["epoch", *EVENT_DIMS]]))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        event_triggers(batch).write.mode("overwrite").parquet(f"{self.trigger_dir}/batch={batch_id}")
        triggers = self.spark.read.schema("trigger_id bigint").parquet(self.trigger_dir).where(F.col("batch") <= batch_id)
        fresh = triggers.where(F.col("batch") == batch_id).select("trigger_id")
        points = event_points(batch)
        if self.cumulative:
            # A point goes once one at least as old beats it: no snapshot shows it then.
            stored = self.frontier.merge(points, ["epoch", *EVENT_DIMS], batch_id)
            first, last = triggers.agg(F.min(F.when(F.col("batch") == batch_id, F.col("trigger_id"))), F.max("trigger_id")).first()
            due = triggers.where(F.col("trigger_id") >= F.lit(first)).select("trigger_id").distinct()
            found = cumulative_snapshots(stored, EVENT_DIMS, "epoch", last or 0, out_col="trigger_id")
        else:
            stored = self.frontier.merge(points, EVENT_DIMS, batch_id, by=["epoch"])
            due, found = fresh, stored.withColumnRenamed("epoch", "trigger_id")
        found.join(F.broadcast(due), "trigger_id", "left_semi").select("trigger_id", *EVENT_DIMS) \
             .write.mode("overwrite").parquet(f"{self.out_dir}/batch={batch_id}")

    def run(self, events: DataFrame, checkpoint: str) -> DataFrame:
        """Process all events that are there, and return the latest snapshot of every trigger."""
        events.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
        out = self.spark.read.parquet(self.out_dir)
        latest = out.groupBy("trigger_id").agg(F.max("batch").alias("batch"))
        return out.join(F.broadcast(latest), ["trigger_id", "batch"], "left_semi").select("trigger_id", *EVENT_DIMS)


def _events(spark: SparkSession, base_dir: str, max_files: int | None) -> DataFrame:
    schema = spark.read.parquet(f"{base_dir.rstrip('/')}/{EVENT_FILES}").schema
    return read_record_stream(spark, base_dir, EVENT_FILES, schema, max_files)


def triggered_snapshots_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """After each epoch, the skyline of all events so far."""
    work = work_dir or scratch_path(spark, "event-snapshots")
    return EventSnapshotJob(spark, work).run(_events(spark, base_dir, max_files_per_trigger), f"{work}/checkpoint")


def epoch_snapshots_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """After each epoch, the skyline of its own events."""
    work = work_dir or scratch_path(spark, "event-epochs")
    return EventSnapshotJob(spark, work, cumulative=False).run(_events(spark, base_dir, max_files_per_trigger), f"{work}/checkpoint")


def progressive_events_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Every event, as it arrives, that no event with a smaller id beats.  Repeated events are each emitted."""
    work = work_dir or scratch_path(spark, "event-progressive")
    job = ProgressiveSkylineJob(spark, EVENT_DIMS, ["seq"], f"{work}/out", repeats=True)
    job.start(event_points(_events(spark, base_dir, max_files_per_trigger)), f"{work}/checkpoint", available_now=True).awaitTermination()
    return job.published().select("seq", *EVENT_DIMS)
