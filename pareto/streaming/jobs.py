"""Runnable streaming jobs over the service's topic folders.

Each function starts a streaming query over the Parquet files in
``base_dir`` (records land there as ``point_messages*.parquet``,
``snapshot_requests*.parquet`` and ``service_offers*.parquet``), lets it
consume everything available (``availableNow``), and returns what it
published as a batch DataFrame.  State, checkpoints and outputs live in a
fresh folder under the session's ``spark.checkpoint.dir``; pointing
``work_dir`` at an existing folder instead resumes that job from its
checkpoint.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import render_point
from ..operators.skyline import skyline
from ..plans.offers import MEASURES, normalized_region
from ..plans.settings import require_valid
from ..plans.snapshots import REQUEST_COLUMNS
from ..session import scratch_path
from ..sources.records import parse_records, valid_points
from ..sources.streams import (
    RECORD_SCHEMA,
    REQUEST_SCHEMA,
    point_stream,
    read_record_stream,
    request_stream,
)
from ..sources.tables import read_table
from ..sources.topics import SERVICE_TOPICS, TopicSpec, topic
from .frontier import FrontierStore
from .stateful import ProgressiveSkylineJob, latest_versions, running_skyline
from .triggered import LatestReadingJob, RecentSkylineJob, TriggeredSkylineJob

D4 = topic("svc.qos.d4")
POINT_FILES = "point_messages*.parquet"
REQUEST_FILES = "snapshot_requests*.parquet"
OFFER_FILES = "service_offers*.parquet"
T4 = TopicSpec("svc.qos.t4", 4, 1_000_000_000)
TRADEOFF_FILES = "tradeoff_messages*.parquet"
TRADEOFF_REQUEST_FILES = "tradeoff_requests*.parquet"
#: Submitted jobs that run side by side.
JOBS_AT_ONCE = 4


def _work(spark: SparkSession, name: str, work_dir: str | None) -> str:
    return (work_dir or scratch_path(spark, name)).rstrip("/")


def _records(spark, base_dir, max_files=None):
    return read_record_stream(spark, base_dir, POINT_FILES, RECORD_SCHEMA, max_files)


def _requests(spark, base_dir, max_files=None):
    return read_record_stream(spark, base_dir, REQUEST_FILES, REQUEST_SCHEMA, max_files)


def _run_to_sink(stream: DataFrame, path: str, checkpoint: str) -> None:
    q = (stream.writeStream.format("parquet").option("path", path)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def _run_batches(stream: DataFrame, out: str, checkpoint: str) -> None:
    def write(batch, batch_id):
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    q = (stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _published_records(spark: SparkSession, out: str) -> DataFrame:
    """The records that a job has written, without replayed copies."""
    return spark.read.parquet(out).dropDuplicates(["kafka_partition", "kafka_offset"])


# ------------------------------------------------------------- sources

def point_stream_source(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                        spec: TopicSpec = D4) -> DataFrame:
    """Raw records of one point topic, read as a stream from the start, each
    record once; read positions are checkpointed."""
    work = _work(spark, "point-source", work_dir)
    _run_to_sink(point_stream(_records(spark, base_dir), spec.name), f"{work}/out", f"{work}/checkpoint")
    return _published_records(spark, f"{work}/out").select(
        "kafka_partition", "kafka_offset", "ingest_ts", "event_ts", "msg_key", "value")


def trigger_stream_source(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                          spec: TopicSpec = D4) -> DataFrame:
    """Snapshot requests of one trigger topic, read as a stream."""
    work = _work(spark, "trigger-source", work_dir)
    _run_to_sink(request_stream(_requests(spark, base_dir), spec.request_topic), f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out").select("request_partition", "request_offset", "request_ts")


# ------------------------------------------------------- triggered jobs

def triggered_skyline_stream(spark: SparkSession, base_dir: str, strategy: str = "angle", splits: int = 2,
                             cumulative: bool = True, work_dir: str | None = None, spec: TopicSpec = D4,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """The service job: answer every snapshot request of ``spec`` with the
    skyline of the points it sees (all so far, or since the last request).
    Each row also has its text record, ``msg_key`` and ``value``."""
    work = _work(spark, f"triggered-{strategy}", work_dir)
    job = TriggeredSkylineJob(spark, spec, f"{work}/out", f"{work}/state", f"{work}/quarantine",
                              cumulative=cumulative, strategy=strategy, splits=splits, max_value=spec.max_value)
    q = job.start(_records(spark, base_dir, max_files_per_trigger), _requests(spark, base_dir, max_files_per_trigger),
                  f"{work}/checkpoint", available_now=True)
    q.awaitTermination()
    return job.published().select(F.col("request_partition").cast("int"), *REQUEST_COLUMNS[1:], *spec.columns, "msg_key", "value")


def _run_job(job: TriggeredSkylineJob, records: DataFrame, requests: DataFrame, work: str) -> DataFrame:
    """What a job has published once it has read all that is there."""
    job.start(records, requests, f"{work}/checkpoint", available_now=True).awaitTermination()
    return job.published()


def recent_points_skyline_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Answer every request with the skyline of the points received in the last 24 hours."""
    work = _work(spark, "recent", work_dir)
    job = RecentSkylineJob(spark, D4, f"{work}/out", f"{work}/state", f"{work}/quarantine")
    out = _run_job(job, _records(spark, base_dir, max_files_per_trigger), _requests(spark, base_dir, max_files_per_trigger), work)
    return out.select(F.col("request_partition").cast("int"), "request_offset", "request_ts", *D4.columns)


def latest_reading_skyline_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Answer every request with the producers whose newest reading no other's newest beats."""
    work = _work(spark, "latest-reading", work_dir)
    job = LatestReadingJob(spark, D4, f"{work}/out", f"{work}/state", f"{work}/quarantine")
    out = _run_job(job, _records(spark, base_dir, max_files_per_trigger), _requests(spark, base_dir, max_files_per_trigger), work)
    return out.select(F.col("request_partition").cast("int"), "request_offset", F.col("producer").alias("msg_key"), *D4.columns)


def skyline_anticorrelated_points_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """The service job on a topic where more than half of all points are on the skyline."""
    work = _work(spark, "tradeoffs", work_dir)
    job = TriggeredSkylineJob(spark, T4, f"{work}/out", f"{work}/state", f"{work}/quarantine", strategy="angle", splits=2, max_value=T4.max_value)
    wide = {s: T.StructType([T.StructField(f.name, T.LongType() if f.name == "kafka_partition" else f.dataType) for f in schema.fields])
            for s, schema in (("points", RECORD_SCHEMA), ("requests", REQUEST_SCHEMA))}
    out = _run_job(job, read_record_stream(spark, base_dir, TRADEOFF_FILES, wide["points"]),
                   read_record_stream(spark, base_dir, TRADEOFF_REQUEST_FILES, wide["requests"]), work)
    return out.select(*REQUEST_COLUMNS, *T4.columns)


def submitted_jobs_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None, at_once: int = JOBS_AT_ONCE) -> DataFrame:
    """Run every submitted job whose settings are valid, each with its own topics, state and
    output, and return the messages of all.

    An invalid submission starts nothing; ``refused`` in the work folder names the reason.
    """
    work = _work(spark, "submitted", work_dir)
    submitted = read_table(spark, base_dir, "job_settings")
    accepted, refused = [], []
    # Submissions are few: people make them.
    for row in submitted.collect():
        try:
            require_valid(submitted, row["setting_id"])
            accepted.append(row)
        except ValueError as error:
            refused.append((row["setting_id"], str(error)))
    spark.createDataFrame(refused, "setting_id long, reason string").coalesce(1).write.mode("overwrite").parquet(f"{work}/refused")

    def run(row) -> DataFrame:
        own = f"{work}/{row['setting_id']}"
        job = TriggeredSkylineJob(spark, TopicSpec(row["input_topic"], row["dims"], row["max_value"]), f"{own}/out", f"{own}/state", f"{own}/quarantine",
                                  trigger_topic=row["trigger_topic"], strategy=row["strategy"], splits=row["splits"], max_value=row["max_value"])
        return _run_job(job, _records(spark, base_dir), _requests(spark, base_dir), own).select(
            F.lit(row["setting_id"]).alias("setting_id"), F.lit(row["output_topic"]).alias("output_topic"), "msg_key", "value")

    with ThreadPoolExecutor(at_once) as pool:
        outputs = list(pool.map(run, accepted))
    nothing = spark.createDataFrame([], "setting_id long, output_topic string, msg_key string, value string")
    return reduce(DataFrame.unionByName, outputs, nothing)


def triggered_skyline_angle_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return triggered_skyline_stream(spark, base_dir, "angle", 2).drop("msg_key", "value")


def triggered_skyline_grid_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return triggered_skyline_stream(spark, base_dir, "grid", 4).drop("msg_key", "value")


def triggered_skyline_dim_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return triggered_skyline_stream(spark, base_dir, "dim", 8).drop("msg_key", "value")


def epoch_skyline_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-epoch snapshots: the frontier is cleared after every request."""
    return triggered_skyline_stream(spark, base_dir, "angle", 2, cumulative=False).drop("msg_key", "value")


def triggered_skyline_all_topics_stream(spark: SparkSession, base_dir: str, topics=SERVICE_TOPICS,
                                        work_dir: str | None = None) -> DataFrame:
    """One job per topic, all in one session, each with its own frontier,
    quarantine and output; results carry the topic and four coordinates."""
    work = _work(spark, "triggered-all", work_dir)
    queries = []
    jobs = []
    for spec in topics:
        sub = f"{work}/{spec.name}"
        job = TriggeredSkylineJob(spark, spec, f"{sub}/out", f"{sub}/state", f"{sub}/quarantine",
                                  strategy="angle", splits=2)
        queries.append(job.start(_records(spark, base_dir), _requests(spark, base_dir), f"{sub}/checkpoint",
                                 available_now=True))
        jobs.append((spec, job))
    for q in queries:
        q.awaitTermination()
    out = None
    for spec, job in jobs:
        rows = job.published().select(
            F.lit(spec.name).alias("topic"), F.col("request_partition").cast("int"), "request_offset",
            *[(F.col(f"x{i}") if i < spec.dims else F.lit(None).cast("bigint")).alias(f"x{i}") for i in range(4)])
        out = rows if out is None else out.unionByName(rows)
    return out


def snapshot_output_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The text records that the service job writes: ``partition:offset`` keys
    and ``[x0, ...]`` values."""
    return triggered_skyline_stream(spark, base_dir).select("msg_key", "value")


# ------------------------------------------------------- stateful jobs

def _valid_point_stream(spark, base_dir, spec: TopicSpec = D4, max_files=None) -> DataFrame:
    recs = _records(spark, base_dir, max_files).where(F.col("topic") == spec.name)
    parsed = parse_records(recs, (spec,))
    return parsed.where(F.col("reason").isNull()).select(
        "msg_key", "kafka_partition", "kafka_offset", "ingest_ts", *spec.columns)


ARRIVAL = ["ingest_ts", "kafka_partition", "kafka_offset"]


def _progressive(spark: SparkSession, base_dir: str, work: str, by: list[str], max_files: int | None) -> DataFrame:
    job = ProgressiveSkylineJob(spark, D4.columns, ARRIVAL, f"{work}/out", by)
    points = _valid_point_stream(spark, base_dir, max_files=max_files)
    for key in by:
        points = points.where(F.col(key).isNotNull())
    job.start(points, f"{work}/checkpoint", available_now=True).awaitTermination()
    return job.published().select(*by, "kafka_partition", "kafka_offset", "ingest_ts", *D4.columns)


def progressive_skyline_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Emit every record at once unless an earlier record dominates it."""
    return _progressive(spark, base_dir, _work(spark, "progressive", work_dir), [], max_files_per_trigger)


def progressive_skyline_per_source_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Progressive skyline kept separately per producer key."""
    return _progressive(spark, base_dir, _work(spark, "progressive-by-key", work_dir), ["msg_key"], max_files_per_trigger)


def running_skyline_per_source_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Each producer's skyline kept current; returns the final frontiers."""
    work = _work(spark, "running-by-key", work_dir)
    dims = D4.columns
    pts = _valid_point_stream(spark, base_dir, max_files=max_files_per_trigger).where(F.col("msg_key").isNotNull())
    versions = running_skyline(pts, dims, ["msg_key"])
    _run_batches(versions, f"{work}/out", f"{work}/checkpoint")
    return latest_versions(spark.read.parquet(f"{work}/out"), ["msg_key"]).select("msg_key", *dims)


def offer_running_skyline_per_region_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Each region's offer skyline kept current while the catalog streams in."""
    work = _work(spark, "offers-by-region", work_dir)
    files = f"{base_dir.rstrip('/')}/{OFFER_FILES}"
    offers = read_record_stream(spark, base_dir, OFFER_FILES, spark.read.parquet(files).schema, max_files_per_trigger).select(
        "offer_id", normalized_region().alias("region"), *MEASURES)
    versions = running_skyline(offers, MEASURES, ["region"], payload="offer_id")
    _run_batches(versions, f"{work}/out", f"{work}/checkpoint")
    return latest_versions(spark.read.parquet(f"{work}/out"), ["region"]).select("region", "offer_id")


# --------------------------------------------------------- bounded job

def skyline_text_file_job(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                          spec: TopicSpec = D4) -> DataFrame:
    """Bounded run: read point records as files, quarantine rejects, write the
    skyline as ``[x0, ...]`` text lines, replacing earlier output."""
    work = _work(spark, "text-job", None)
    out_dir = (out_dir or f"{work}/skyline").rstrip("/")
    recs = read_table(spark, base_dir, "point_messages").where(F.col("topic") == spec.name)
    parsed = parse_records(recs.select("topic", "kafka_partition", "kafka_offset", "value"), (spec,))
    (parsed.where(F.col("reason").isNotNull()).dropDuplicates(["kafka_partition", "kafka_offset"])
     .select("kafka_partition", "kafka_offset", "value", "reason")
     .write.mode("overwrite").parquet(f"{work}/quarantine"))
    sky = skyline(parsed.where(F.col("reason").isNull()), spec.columns, strategy="angle", splits=2)
    sky.select(render_point([F.col(c) for c in spec.columns]).alias("line")).write.mode("overwrite").text(out_dir)
    return spark.read.text(out_dir).select(F.col("value").alias("line"))


# ------------------------------------------------------ frontier merge

FRONTIER_SPLIT = datetime(2026, 3, 16, tzinfo=timezone.utc)


def frontier_incremental_merge(spark: SparkSession, base_dir: str, split=FRONTIER_SPLIT,
                               work_dir: str | None = None, spec: TopicSpec = D4) -> DataFrame:
    """Store frontier version 1 (points before ``split``), then merge the
    newer points into it as version 2.  Version 2 is built from version 1 and
    the batch only, never from "the latest" version, so rerunning the merge
    rewrites the same rows."""
    work = _work(spark, "frontier-merge", work_dir)
    dims = spec.columns
    store = FrontierStore(spark, f"{work}/frontier", T.StructType([T.StructField(c, T.LongType()) for c in dims]))
    pts = valid_points(read_table(spark, base_dir, "point_messages"), spec, ["ingest_ts"])
    store.write(skyline(pts.where(F.col("ingest_ts") < F.lit(split)), dims), 1)
    return store.merge(pts.where(F.col("ingest_ts") >= F.lit(split)).select(*dims), dims, 2)
