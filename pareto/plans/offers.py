"""Skyline queries over the service offer catalog.

An offer's point is its latency, price, error rate and downtime, all smaller
is better.  Offers are eligible when all four are known.  Copies of an offer
row are identical, so plans run the skyline on points (a set function that
ignores copies) and de-duplicate only the much smaller result; whole-table
de-duplication happens only where every offer is reported.
"""

from __future__ import annotations

from datetime import datetime, timezone
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.dominance import dominance_stat
from ..operators.slabs import count_both_ways
from ..operators.skyline import complete_points, local_layers, skyline, skyline_layers, skyline_rows
from ..session import materialize
from ..sources.tables import read_table

MEASURES = ["latency_ms", "price_micros", "error_ppm", "downtime_s"]
ALL_COLUMNS = ["offer_id", *MEASURES, "provider_id", "region", "plan_name", "throughput_rps",
               "listed_ts", "tags", "sla"]


def offers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "service_offers")


def eligible(spark: SparkSession, base_dir: str, extra=()) -> DataFrame:
    """Offers with all four measures known (copies still present)."""
    return complete_points(offers(spark, base_dir).select("offer_id", *MEASURES, *extra), MEASURES)


def _once(df: DataFrame) -> DataFrame:
    return df.dropDuplicates(["offer_id"])


def normalized_region(col="region"):
    return F.lower(F.trim(F.col(col)))


def offer_skyline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offers no other offer beats on all four measures at once."""
    return _once(skyline_rows(eligible(spark, base_dir), MEASURES)).select("offer_id", *MEASURES)


def offer_skyline_full_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete catalog rows of the skyline offers."""
    rows = complete_points(offers(spark, base_dir), MEASURES)
    return _once(skyline_rows(rows, MEASURES)).select(*ALL_COLUMNS)


def offer_skyline_per_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Skyline within each region; case and surrounding spaces are ignored."""
    rows = eligible(spark, base_dir, ["region"]).withColumn("region", normalized_region())
    return _once(skyline_rows(rows, MEASURES, by=["region"])).select("region", "offer_id", *MEASURES)


def offer_skyline_per_provider(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = eligible(spark, base_dir, ["provider_id"])
    return _once(skyline_rows(rows, MEASURES, by=["provider_id"])).select("provider_id", "offer_id", *MEASURES)


def offer_skyline_mixed_directions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimise latency and price, maximise throughput (negated to minimise)."""
    rows = offers(spark, base_dir).select("offer_id", "latency_ms", "price_micros", "throughput_rps")
    rows = rows.withColumn("_neg_tp", -F.col("throughput_rps"))
    dims = ["latency_ms", "price_micros", "_neg_tp"]
    rows = complete_points(rows, dims)
    return _once(skyline_rows(rows, dims)).select("offer_id", "latency_ms", "price_micros", "throughput_rps")


def offer_skyline_active_providers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Skyline over offers of active providers only, with provider names."""
    providers = read_table(spark, base_dir, "providers").where(F.col("active")).select(
        "provider_id", "provider_code", "display_name")
    rows = eligible(spark, base_dir, ["provider_id"]).join(providers.select("provider_id"), "provider_id", "left_semi")
    sky = _once(skyline_rows(rows, MEASURES))
    return sky.join(providers, "provider_id").select("offer_id", *MEASURES, "provider_code", "display_name")


def _skyline_points(spark, base_dir) -> DataFrame:
    return materialize(skyline(eligible(spark, base_dir), MEASURES))


def offer_skyline_membership(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every offer flagged on (true) or off (false) the skyline; null when a
    measure is missing."""
    every = offers(spark, base_dir).select("offer_id", *MEASURES).distinct()
    sky = _skyline_points(spark, base_dir).withColumn("_on", F.lit(True))
    joined = every.join(sky, MEASURES, "left")
    ok = F.col("latency_ms").isNotNull() & F.col("price_micros").isNotNull() \
        & F.col("error_ppm").isNotNull() & F.col("downtime_s").isNotNull()
    return joined.select("offer_id", F.when(ok, F.coalesce(F.col("_on"), F.lit(False))).alias("on_skyline"))


def offer_dominator_witness(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each dominated offer, the smallest id among skyline offers that
    dominate it."""
    elig = eligible(spark, base_dir).select("offer_id", *MEASURES).distinct()
    sky = _skyline_points(spark, base_dir)
    on = elig.join(sky, MEASURES, "left_semi")
    witnesses = on.groupBy(*MEASURES).agg(F.min("offer_id").alias("_wid"))
    off_points = elig.join(sky, MEASURES, "left_anti").select(*MEASURES).distinct()
    found = dominance_stat(off_points, witnesses, MEASURES, "dominated_by", "min_dominator", "_wid")
    return elig.join(sky, MEASURES, "left_anti").join(found, MEASURES).select("offer_id", "dominated_by")


def provider_skyline_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per provider: eligible offers, how many are on the skyline, the share."""
    elig = eligible(spark, base_dir, ["provider_id"]).select("offer_id", "provider_id", *MEASURES).distinct()
    sky = _skyline_points(spark, base_dir).withColumn("_on", F.lit(1))
    tagged = elig.join(sky, MEASURES, "left")
    agg = tagged.groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("eligible"), F.count("_on").alias("on_skyline"))
    return agg.withColumn("share", F.col("on_skyline") / F.col("eligible"))


def _utc_date(ts):
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def offer_skyline_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Skyline of the offers listed on each UTC day."""
    rows = eligible(spark, base_dir, ["listed_ts"]).withColumn("listed_date", _utc_date(F.col("listed_ts")))
    return _once(skyline_rows(rows, MEASURES, by=["listed_date"])).select("listed_date", "offer_id", *MEASURES)


WEEKLY_CUTOFFS = [datetime(2026, 3, d, tzinfo=timezone.utc) for d in (9, 16, 23, 30)]


def offer_skyline_weekly_cumulative(spark: SparkSession, base_dir: str, cutoffs=WEEKLY_CUTOFFS) -> DataFrame:
    """The catalog skyline as of each cutoff: offers listed before it.

    Each offer joins every cutoff after its listing (a bounded fan-out, the
    number of cutoffs), then one keyed skyline computes all snapshots.
    """
    rows = eligible(spark, base_dir, ["listed_ts"])
    marks = F.array(*[F.lit(c) for c in cutoffs])
    fanned = rows.withColumn("cutoff", F.explode(F.filter(marks, lambda c: F.col("listed_ts") < c)))
    return _once_per(skyline_rows(fanned, MEASURES, by=["cutoff"]), ["cutoff", "offer_id"]).select(
        "cutoff", "offer_id")


def _once_per(df: DataFrame, key) -> DataFrame:
    return df.dropDuplicates(list(key))


def subspaces(measures=MEASURES) -> list[tuple[str, ...]]:
    return [c for r in range(1, len(measures) + 1) for c in combinations(measures, r)]


def offer_skycube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Skylines in all 15 non-empty subsets of the measures, in one keyed job.

    A measure outside the subspace is replaced by a constant, which leaves
    dominance on the other measures unchanged.
    """
    rows = eligible(spark, base_dir)
    entries = []
    for sub in subspaces():
        entries.append(F.struct(F.lit("+".join(sub)).alias("subspace"),
                                *[(F.col(m) if m in sub else F.lit(0).cast(rows.schema[m].dataType)).alias(f"_{m}")
                                  for m in MEASURES]))
    fanned = rows.select("offer_id", F.explode(F.array(*entries)).alias("s")).select(
        "offer_id", "s.subspace", *[F.col(f"s._{m}").alias(m) for m in MEASURES])
    return _once_per(skyline_rows(fanned, MEASURES, by=["subspace"]), ["subspace", "offer_id"]).select(
        "subspace", "offer_id")


def _points_with_offers(spark, base_dir) -> DataFrame:
    """Distinct points and their number of offers, with one shuffle for both steps."""
    elig = eligible(spark, base_dir).select("offer_id", *MEASURES).repartition(*MEASURES).distinct()
    return elig.groupBy(*MEASURES).agg(F.count(F.lit(1)).alias("offers"))


def _distinct_with_offers(spark, base_dir) -> DataFrame:
    return materialize(_points_with_offers(spark, base_dir))


def offer_dominance_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per distinct point: offers, points dominating it, points it dominates."""
    return count_both_ways(_points_with_offers(spark, base_dir), MEASURES, "dominated_by", "dominates")


def _skyband(pts: DataFrame, k: int) -> DataFrame:
    """Distinct points that fewer than ``k`` others dominate, with their number of ``dominators``.

    Such a point is in the first ``k`` layers of any part of the set.  Whatever dominates it has
    fewer dominators still, so only points of those layers need to be counted.
    """
    near = materialize(local_layers(pts, MEASURES, k))
    return dominance_stat(near, near, MEASURES, "dominators", "count_dominators").where(F.col("dominators") < k)


def offer_k_skyband(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Offers dominated by fewer than ``k`` distinct points."""
    counted = _skyband(_distinct_with_offers(spark, base_dir).select(*MEASURES), k)
    elig = eligible(spark, base_dir).select("offer_id", *MEASURES).distinct()
    return elig.join(counted, MEASURES).select("offer_id", "dominators")


def offer_top_k_dominating(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Points dominating the most others; ties at the k-th place all stay.

    The threshold is the k-th largest count, read from a bounded top-k; rank is
    one plus the number of points with a larger count, computed from the
    (at most k) distinct counts at or above the threshold.  Whatever dominates a
    point dominates more than it does, so fewer than ``k`` points dominate one of the first ``k``.
    """
    pts = _distinct_with_offers(spark, base_dir).select(*MEASURES)
    best = materialize(_skyband(pts, k).select(*MEASURES))
    counted = materialize(dominance_stat(best, pts, MEASURES, "dominates", "count_dominated"))
    top = counted.orderBy(F.desc("dominates")).limit(k).agg(F.min("dominates")).collect()[0][0]
    if top is None:
        return counted.limit(0).select(F.lit(1).alias("rank"), *MEASURES, "dominates")
    kept = counted.where(F.col("dominates") >= top)
    levels = kept.groupBy("dominates").agg(F.count(F.lit(1)).alias("_n"))
    higher = levels.alias("l").join(levels.alias("h"), F.col("h.dominates") > F.col("l.dominates"), "left") \
        .groupBy(F.col("l.dominates").alias("dominates")).agg(
            (F.coalesce(F.sum(F.col("h._n")), F.lit(0)) + 1).cast("int").alias("rank"))
    return kept.join(higher, "dominates").select("rank", *MEASURES, "dominates")


def offer_skyline_layers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Peel the catalog into skyline layers: layer k is the skyline of what
    layers 1..k-1 leave; offers with equal measures share a layer."""
    elig = eligible(spark, base_dir).select("offer_id", *MEASURES).distinct()
    return elig.join(skyline_layers(elig, MEASURES), MEASURES).select("offer_id", "layer")


def offer_skyline_per_tag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Skyline of the offers carrying each tag (repeats count once)."""
    rows = eligible(spark, base_dir, ["tags"])
    tagged = rows.select("offer_id", *MEASURES,
                         F.explode(F.array_distinct(F.filter("tags", lambda t: t.isNotNull()))).alias("tag"))
    return _once_per(skyline_rows(tagged, MEASURES, by=["tag"]), ["tag", "offer_id"]).select("tag", "offer_id")


def offer_skyline_per_region_and_tag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Skyline of the marketplace's offers within each region and feature tag.
    An offer joins a group for each of its tags; a null region is a region."""
    rows = complete_points(read_table(spark, base_dir, "marketplace_offers"), MEASURES)
    tagged = rows.select(normalized_region().alias("region"), "offer_id", *MEASURES,
                         F.explode(F.array_distinct(F.filter("tags", lambda t: t.isNotNull()))).alias("tag"))
    return _once_per(skyline_rows(tagged, MEASURES, by=["region", "tag"]), ["tag", "offer_id"]).select(
        "region", "tag", "offer_id", *MEASURES)


def point_table_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The catalog as a bounded point set: one BIGINT point per eligible offer."""
    rows = eligible(spark, base_dir).select("offer_id", *[F.col(m).cast("bigint").alias(m) for m in MEASURES])
    return rows.dropDuplicates(["offer_id"])

