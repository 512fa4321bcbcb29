"""Batch jobs over the point topics.

Each function takes a session and the folder holding the tables and returns
a lazy DataFrame.  Record-level outputs and counts de-duplicate replayed
messages first; skylines do not need to, since they are set functions.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cells import angle_cell, angles, cell_of
from ..functions.text import render_point
from ..operators.dominance import distinct_points as collapse_points
from ..operators.partition import grid_prune as prune_grid
from ..operators.skyline import filter_dominated, local_skyline, merge_global, skyline
from ..session import materialize, scratch_path
from ..sources.records import (
    RECORD_KEY,
    dedup_records,
    dims_of_topic,
    max_value_of_topic,
    only_topics,
    parse_records,
    valid_points,
)
from ..sources.tables import read_table
from ..sources.topics import SERVICE_TOPICS, coordinate_names, max_dims, topic

D4 = topic("svc.qos.d4")
D3 = topic("svc.qos.d3")
D2 = topic("svc.qos.d2")
X4 = D4.columns
ALL_X = coordinate_names(max_dims())


def messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "point_messages")


def topic_points(spark: SparkSession, base_dir: str, spec=D4, extra=()) -> DataFrame:
    """Valid points of one topic, replays included (harmless for skylines)."""
    return valid_points(messages(spark, base_dir), spec, extra)


def topic_records(spark: SparkSession, base_dir: str, spec=D4, extra=()) -> DataFrame:
    """Valid points of one topic, one row per record key."""
    rows = messages(spark, base_dir).where(F.col("topic") == spec.name)
    rows = dedup_records(rows.select("topic", "kafka_partition", "kafka_offset", "value", *extra))
    return valid_points(rows, spec, ["kafka_partition", "kafka_offset", *extra])


# ---------------------------------------------------------------- ingest

def ingest_points(spark: SparkSession, base_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Typed points of every topic, one row per record key.  Rejected records
    go to a quarantine table (Parquet) when ``quarantine_dir`` is given."""
    rows = dedup_records(only_topics(messages(spark, base_dir), SERVICE_TOPICS))
    parsed = parse_records(rows)
    if quarantine_dir:
        (parsed.where(F.col("reason").isNotNull())
         .select("topic", "kafka_partition", "kafka_offset", "value", "reason")
         .write.mode("overwrite").parquet(quarantine_dir))
    return parsed.where(F.col("reason").isNull()).select(
        "topic", "kafka_partition", "kafka_offset", "ingest_ts", "msg_key", *ALL_X)


def ingest_points_with_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_points(spark, base_dir, scratch_path(spark, "quarantine"))


def ingest_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records that are not valid points, one per record key, with the reason."""
    rows = dedup_records(only_topics(messages(spark, base_dir), SERVICE_TOPICS).select(
        "topic", "kafka_partition", "kafka_offset", "value"))
    return (parse_records(rows).where(F.col("reason").isNotNull())
            .select("topic", "kafka_partition", "kafka_offset", "value", "reason"))


def export_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct valid points of the two-coordinate topic as text records."""
    pts = topic_points(spark, base_dir, D2).select(*D2.columns).distinct()
    return pts.select(render_point([F.col(c) for c in D2.columns]).alias("line"))


def replay_dedup(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every record once.  Written as a Parquet table when ``out_dir`` is given."""
    rows = dedup_records(messages(spark, base_dir)).select(
        "topic", "kafka_partition", "kafka_offset", "ingest_ts", "event_ts", "msg_key", "value")
    if out_dir is None:
        return rows
    rows.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def replay_dedup_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return replay_dedup(spark, base_dir, scratch_path(spark, "dedup"))


def _utc_date(ts):
    # Independent of the session time zone: whole days since the epoch.
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily counts per topic: records, replays, valid and rejected values,
    late arrivals (event time over a minute before ingest) and missing event
    times.  One shuffle on the record key, pre-aggregated map-side."""
    raw = messages(spark, base_dir).select("topic", "kafka_partition", "kafka_offset",
                                            "ingest_ts", "event_ts", "value")
    per_record = raw.groupBy(*RECORD_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("ingest_ts").alias("ingest_ts"),
        F.first("event_ts", ignorenulls=True).alias("event_ts"),
        F.first("value", ignorenulls=True).alias("value"),
    )
    parsed = parse_records(per_record)
    late = F.col("event_ts") < F.col("ingest_ts") - F.expr("INTERVAL 60 SECONDS")
    return parsed.groupBy("topic", _utc_date(F.col("ingest_ts")).alias("ingest_date")).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.col("copies") - 1).cast("bigint").alias("replays"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("valid"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected"),
        F.count(F.when(late, 1)).alias("late"),
        F.count(F.when(F.col("event_ts").isNull(), 1)).alias("no_event_ts"),
    )


def _valid_records_all_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = dedup_records(only_topics(messages(spark, base_dir), SERVICE_TOPICS).select(
        "topic", "kafka_partition", "kafka_offset", "value"))
    return parse_records(rows).where(F.col("reason").isNull())


def _by_axis(df: DataFrame) -> DataFrame:
    """One row per record and axis it has: (topic, axis, x)."""
    pairs = F.array(*[F.struct(F.lit(i).alias("axis"), F.col(c).alias("x")) for i, c in enumerate(ALL_X)])
    return (df.select("topic", F.explode(pairs).alias("p"))
            .select("topic", "p.axis", "p.x").where(F.col("x").isNotNull()))


def axis_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic and axis: observed range and records outside the declared one."""
    long = _by_axis(_valid_records_all_topics(spark, base_dir)).withColumn("_max", max_value_of_topic())
    out = (F.col("x") < 0) | (F.col("x") >= F.col("_max"))
    return long.groupBy("topic", "axis").agg(
        F.min("x").alias("min_value"), F.max("x").alias("max_value"),
        F.count(F.when(out, 1)).alias("out_of_range"))


def approx_distinct_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct valid points per topic (1% error)."""
    rows = parse_records(only_topics(messages(spark, base_dir), SERVICE_TOPICS).select("topic", "value"))
    rows = rows.where(F.col("reason").isNull())
    return rows.groupBy("topic").agg(
        F.approx_count_distinct(F.struct(*ALL_X), 0.01).cast("double").alias("estimated_points"))


DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def approx_axis_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles of each coordinate per topic (rank error 1/accuracy)."""
    long = _by_axis(_valid_records_all_topics(spark, base_dir))
    qs = long.groupBy("topic", "axis").agg(
        F.percentile_approx("x", DECILES, accuracy).alias("vals"))
    return qs.select("topic", "axis", F.explode(F.arrays_zip(
        F.array(*[F.lit(q) for q in DECILES]).alias("q"), F.col("vals").alias("value"))).alias("z")
    ).select("topic", F.col("axis").cast("int").alias("axis"), F.col("z.q").cast("double").alias("q"),
             F.col("z.value").cast("bigint").alias("value"))


# ---------------------------------------------------------- partitioning

def _distinct_d4(spark, base_dir) -> DataFrame:
    return topic_points(spark, base_dir, D4).select(*X4).distinct()


def partition_dim(spark: SparkSession, base_dir: str, splits: int = 8) -> DataFrame:
    pts = _distinct_d4(spark, base_dir)
    return pts.withColumn("cell", cell_of("dim", [F.col(c) for c in X4], splits, D4.max_value))


def partition_grid(spark: SparkSession, base_dir: str, splits: int = 4) -> DataFrame:
    pts = _distinct_d4(spark, base_dir)
    return pts.withColumn("cell", cell_of("grid", [F.col(c) for c in X4], splits, D4.max_value))


def hyperspherical_angles(spark: SparkSession, base_dir: str) -> DataFrame:
    pts = _distinct_d4(spark, base_dir)
    phis = angles([F.col(c) for c in X4])
    return pts.withColumns({f"phi{i}": p for i, p in enumerate(phis)})


def partition_angle(spark: SparkSession, base_dir: str, splits: int = 2) -> DataFrame:
    pts = _distinct_d4(spark, base_dir)
    return pts.withColumn("cell", angle_cell([F.col(c) for c in X4], splits))


def grid_prune(spark: SparkSession, base_dir: str, splits: int = 4) -> DataFrame:
    """Distinct points outside boxes that an occupied, strictly lower box
    shadows; the whole skyline always survives."""
    pts = _distinct_d4(spark, base_dir)
    return prune_grid(pts, X4, splits, D4.max_value)


def cell_load_profile(spark: SparkSession, base_dir: str, splits: int = 4) -> DataFrame:
    """Per strategy and occupied cell: records, distinct points and the size of
    the cell's own skyline.  One keyed skyline covers all three strategies.
    Records are collapsed to points before each gets its three cells."""
    points = materialize(collapse_points(topic_records(spark, base_dir, D4), X4, "records"))
    xs = [F.col(c) for c in X4]
    tagged = points.select(*X4, "records", F.explode(F.array(*[
        F.struct(F.lit(s).alias("strategy"), cell_of(s, xs, splits, D4.max_value).alias("cell"))
        for s in ("dim", "grid", "angle")])).alias("c")).select("c.strategy", "c.cell", "records", *X4)
    counts = tagged.groupBy("strategy", "cell").agg(
        F.sum("records").alias("records"), F.count(F.lit(1)).alias("points"))
    local = skyline(tagged, X4, by=["strategy", "cell"]).groupBy("strategy", "cell").agg(
        F.count(F.lit(1)).alias("local_skyline"))
    return counts.join(local, ["strategy", "cell"], "left").select(
        "strategy", "cell", "records", "points",
        F.coalesce("local_skyline", F.lit(0)).cast("bigint").alias("local_skyline"))


def strategy_cost_profile(spark: SparkSession, base_dir: str, split_values=(2, 4, 8)) -> DataFrame:
    """For every strategy and split count: occupied cells, the fullest cell,
    merge candidates (sum of per-cell skyline sizes) and the skyline size.
    The distinct points feed three aggregations, so they are computed once."""
    pts = materialize(_distinct_d4(spark, base_dir))
    xs = [F.col(c) for c in X4]
    combos = [F.struct(F.lit(s).alias("strategy"), F.lit(p).alias("p"),
                       cell_of(s, xs, p, D4.max_value).alias("cell"))
              for s in ("dim", "grid", "angle") for p in split_values]
    tagged = pts.select(*X4, F.explode(F.array(*combos)).alias("c")).select("c.strategy", "c.p", "c.cell", *X4)
    sizes = tagged.groupBy("strategy", "p", "cell").agg(F.count(F.lit(1)).alias("n"))
    local = skyline(tagged, X4, by=["strategy", "p", "cell"]).groupBy("strategy", "p").agg(
        F.count(F.lit(1)).alias("merge_candidates"))
    per = sizes.groupBy("strategy", "p").agg(
        F.count(F.lit(1)).alias("occupied_cells"), F.max("n").alias("largest_cell"))
    total = skyline(pts, X4).agg(F.count(F.lit(1)).alias("skyline_size"))
    return per.join(local, ["strategy", "p"]).crossJoin(F.broadcast(total)).select(
        "strategy", F.col("p").cast("int").alias("p"), "occupied_cells",
        F.col("largest_cell").cast("bigint").alias("largest_cell"), "merge_candidates", "skyline_size")


def skyline_local(spark: SparkSession, base_dir: str, splits: int = 2) -> DataFrame:
    """The partial aggregate: the skyline of every angular sector."""
    pts = topic_points(spark, base_dir, D4)
    keyed = pts.withColumn("cell", angle_cell([F.col(c) for c in X4], splits))
    return skyline(keyed, X4, by=["cell"]).select("cell", *X4)


# ----------------------------------------------------------- skylines

NEWEST_WEEK = datetime(2026, 3, 23, tzinfo=timezone.utc)


def dominance_filter(spark: SparkSession, base_dir: str, since: datetime = NEWEST_WEEK) -> DataFrame:
    """Points of the newest week that no earlier point dominates."""
    pts = topic_points(spark, base_dir, D4, ["ingest_ts"])
    newer = pts.where(F.col("ingest_ts") >= F.lit(since)).select(*X4).distinct()
    older = pts.where(F.col("ingest_ts") < F.lit(since)).select(*X4)
    return filter_dominated(newer, older, X4)


def distinct_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct valid points with the number of records carrying each."""
    return collapse_points(topic_records(spark, base_dir, D4), X4, "records")


def skyline_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Partial skylines per topic partition, folded into the global one."""
    pts = topic_points(spark, base_dir, D4, ["kafka_partition"])
    partials = skyline(pts, X4, by=["kafka_partition"])
    return merge_global(local_skyline(partials.select(*X4), X4), X4)


def skyline_with(strategy: str, splits: int):
    def run(spark: SparkSession, base_dir: str) -> DataFrame:
        pts = topic_points(spark, base_dir, D4)
        return skyline(pts, X4, strategy=strategy, splits=splits, max_value=D4.max_value)
    run.__name__ = f"skyline_{strategy}"
    run.__doc__ = f"Skyline of all valid points of the four-coordinate topic, {strategy} partitioning, p={splits}."
    return run


skyline_dim = skyline_with("dim", 8)
skyline_grid = skyline_with("grid", 4)
skyline_angle = skyline_with("angle", 2)


def per_topic_skyline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Skyline of every topic at once.  Axes a topic lacks are held at zero
    while comparing, which leaves dominance within the topic unchanged."""
    rows = parse_records(only_topics(messages(spark, base_dir), SERVICE_TOPICS).select("topic", "value"))
    rows = rows.where(F.col("reason").isNull())
    filled = rows.select("topic", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ALL_X])
    sky = skyline(filled, ALL_X, by=["topic"])
    d = dims_of_topic()
    return sky.select("topic", *[F.when(F.lit(i) < d, F.col(c)).alias(c) for i, c in enumerate(ALL_X)])


def source_skyline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each producer's own skyline on the three-coordinate topic."""
    pts = topic_points(spark, base_dir, D3, ["msg_key"]).where(F.col("msg_key").isNotNull())
    return skyline(pts, D3.columns, by=["msg_key"])
