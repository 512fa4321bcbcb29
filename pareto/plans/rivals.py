"""Offers seen against their rivals: who replaces whom, which pairs back each other up,
what it takes to compete, and a short list that stands for the catalog."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dominance import dominates
from ..operators.dominance import dominance_stat, keyed_min_dominator
from ..operators.kernel import dominance_count
from ..operators.pieces import compare_in_pieces
from ..operators.skyline import skyline, skyline_rows
from ..operators.snapshots import point_lifetimes
from ..session import materialize
from .offers import MEASURES, _utc_date, eligible, normalized_region

#: Of the skyline, so many points at most are compared with others as one piece.
SMALL_PIECE = 32
PICKS = 10
#: Candidates for a place on the short list that are counted together.
COUNTED_AT_ONCE = 64


def skyline_in_small_pieces(spark: SparkSession, base_dir: str, piece: int = SMALL_PIECE) -> DataFrame:
    """The catalog skyline, never comparing against more than ``piece`` of its points at once."""
    offers = eligible(spark, base_dir).distinct()
    return skyline_rows(offers, MEASURES, broadcast_limit=piece).select("offer_id", *MEASURES)


def skyline_changes_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """The offers that enter and leave the catalog skyline from one UTC day to the next.

    An offer enters on its listing day, unless something listed by then beats it, and
    leaves on the day when something first does.
    """
    offers = eligible(spark, base_dir, ["listed_ts"]).distinct()
    offers = offers.withColumn("day", F.datediff(_utc_date(F.col("listed_ts")), F.lit("1970-01-01").cast("date")).cast("long"))
    lives = point_lifetimes(offers, MEASURES, "day").select(*MEASURES, F.col("_d").alias("beaten"))
    shown = offers.join(lives, MEASURES).where(F.col("beaten").isNull() | (F.col("day") < F.col("beaten")))
    change = F.explode(F.array(F.struct(F.col("day"), F.lit("entered").alias("change")), F.struct(F.col("beaten").alias("day"), F.lit("left").alias("change"))))
    return shown.select("offer_id", *MEASURES, change.alias("c")).where("c.day is not null").select(
        F.date_from_unix_date(F.col("c.day").cast("int")).alias("change_date"), "c.change", "offer_id", *MEASURES)


def contested(points: DataFrame, dims: Sequence[str], owner: str, by: Sequence[str] = ()) -> DataFrame:
    """The points beaten by one other owner at most, with that owner as ``_rival`` (null: none), per ``by``.

    A point that another of its own owner beats goes first, so one skyline for each owner
    is all that is compared.  What remains still has every owner that beats a point: whatever
    an owner's dropped point beats, the kept one beats too.
    """
    best = materialize(skyline(points, dims, by=[*by, owner]))
    numbered = best.withColumn("_low", F.col(owner).cast("long")).withColumn("_high", -F.col("_low"))

    def least(value: str, out: str) -> DataFrame:
        if by:
            return keyed_min_dominator(numbered.select(*by, *dims, value), dims, by, value, out)
        return compare_in_pieces(numbered.select(*dims, value), numbered, dims, out, "min", value)

    low, high = least("_low", "_first"), least("_high", "_last")
    same = [numbered[c].eqNullSafe(low[c]) for c in [*by, *dims, "_low"]]
    found = numbered.join(low, reduce(Column.__and__, same)).select(numbered["*"], "_first")
    same = [found[c].eqNullSafe(high[c]) for c in [*by, *dims, "_high"]]
    found = found.join(high, reduce(Column.__and__, same)).select(found["*"], (-F.col("_last")).alias("_last"))
    return found.where(F.col("_first").isNull() | (F.col("_first") == F.col("_last"))).select(*by, owner, *dims, F.col("_first").alias("_rival"))


def provider_exit_replacements(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each provider, the offers of others that would reach the skyline if it withdrew."""
    offers = eligible(spark, base_dir, ["provider_id"]).distinct()
    waiting = contested(offers, MEASURES, "provider_id").where("_rival is not null")
    return offers.join(waiting, ["provider_id", *MEASURES]).select(F.col("_rival").alias("withdrawn_provider_id"), "offer_id", "provider_id")


def failover_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best pairs of offers from two providers of one region, for deployments that
    must survive the loss of either: prices add up, the other measures are the worse one's.

    An offer that two other providers beat can be replaced in any pair, as one of them
    isn't the partner's; one that a single provider beats is of use beside that provider only.
    So pairs are built from a small part of the offers.
    """
    offers = eligible(spark, base_dir, ["provider_id", "region"]).withColumn("region", normalized_region()).where("region is not null")
    useful = contested(offers, MEASURES, "provider_id", by=["region"])
    ids = offers.groupBy("region", "provider_id", *MEASURES).agg(F.min("offer_id").alias("offer_id"))
    useful = materialize(ids.join(useful, ["region", "provider_id", *MEASURES]))
    a, b = useful.alias("a"), useful.alias("b")
    fits = (F.col("a.region") == F.col("b.region")) & (F.col("a.provider_id") < F.col("b.provider_id"))
    for one, other in (("a", "b"), ("b", "a")):
        fits &= F.col(f"{one}._rival").isNull() | (F.col(f"{one}._rival") == F.col(f"{other}.provider_id"))

    def joint(measure: str) -> Column:
        own, others = F.col(f"a.{measure}"), F.col(f"b.{measure}")
        return (own + others if measure == "price_micros" else F.greatest(own, others)).alias(measure)

    pairs = a.join(b, fits).select("a.region", *(joint(m) for m in MEASURES), F.least("a.offer_id", "b.offer_id").alias("offer_id_a"), F.greatest("a.offer_id", "b.offer_id").alias("offer_id_b"))
    named = pairs.groupBy("region", *MEASURES).agg(F.min(F.struct("offer_id_a", "offer_id_b")).alias("pair"))
    return skyline(pairs, MEASURES, by=["region"]).join(named, ["region", *MEASURES]).select("region", *MEASURES, "pair.*")


def price_to_compete(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each offer that others beat, the highest price at which none would.

    Only the skyline sets it: whatever else undercuts an offer is beaten itself by
    something at least as cheap.  A rival with equal other measures may be matched, a better
    one must be undercut.
    """
    offers = eligible(spark, base_dir).distinct()
    best = materialize(skyline(offers, MEASURES))
    beaten = offers.join(best, MEASURES, "left_anti")
    others = [m for m in MEASURES if m != "price_micros"]
    equal = best.groupBy(*others).agg(F.min("price_micros").alias("matched"))
    better = compare_in_pieces(beaten.select(*others).distinct(), best, others, "undercut", "min", "price_micros")
    return beaten.join(better, others, "left").join(equal, others, "left").select(
        "offer_id", "price_micros", F.least(F.col("undercut") - 1, "matched").alias("target_price_micros"))


def _beaten_by(candidates: list[tuple], points: DataFrame, dims: Sequence[str]) -> list[int]:
    """How many of the points each of a few candidates beats."""
    wanted = [np.array(c) for c in zip(*candidates)]

    def count(batches):
        total = np.zeros(len(candidates), np.int64)
        for batch in batches:
            total += dominance_count([batch.column(d).to_numpy() for d in dims], wanted, "dominates")
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], ["i", "n"])

    found = points.select(*dims).mapInArrow(count, "i int, n long").groupBy("i").agg(F.sum("n").alias("n")).collect()
    return [n for _, n in sorted(map(tuple, found))] or [0] * len(candidates)


def representatives(points: DataFrame, dims: Sequence[str], picks: int = PICKS) -> list[tuple]:
    """Up to ``picks`` skyline points, each with the number of points that it beats and no
    earlier pick does; each is the one that beats most, ties going to the least coordinates.

    A candidate never beats more points later than at first, so its first count is an upper
    bound.  Candidates are taken in the order of their bounds, a few at a time and
    only while the next could still win, and only these are counted again for each pick.
    """
    dims = list(dims)
    left = materialize(points.select(*dims).distinct())
    bounds = materialize(dominance_stat(skyline(left, dims), left, dims, "beats", "count_dominated")).select((-F.col("beats")).alias("bound"), *dims)
    order = F.struct("bound", *dims)
    tried: list[tuple] = []
    last: tuple | None = None
    found: list[tuple] = []
    for _ in range(picks):
        counted = list(zip([-n for n in _beaten_by(tried, left, dims)], tried)) if tried else []
        while last is None or min(counted) > (last[0], last[1:]):
            ahead = bounds if last is None else bounds.where(order > F.struct(*(F.lit(x).cast(bounds.schema[c].dataType).alias(c) for c, x in zip(bounds.columns, last))))
            page = [tuple(r) for r in ahead.orderBy(order).limit(COUNTED_AT_ONCE).collect()]
            if not page:
                break
            last = page[-1]
            new = [p[1:] for p in page]
            tried += new
            counted += zip([-n for n in _beaten_by(new, left, dims)], new)
        best = min(counted, default=(0, ()))
        if not best[0]:
            break
        found.append((*best[1], -best[0]))
        left = left.where(~dominates([F.lit(x) for x in best[1]], [F.col(d) for d in dims]))
    return found


def offer_representatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten skyline offers that between them beat as much of the catalog as possible."""
    offers = eligible(spark, base_dir).select(*MEASURES)
    rows = [(i, *row) for i, row in enumerate(representatives(offers, MEASURES), 1)]
    kinds = ", ".join(f"{m} {dict(offers.dtypes)[m]}" for m in MEASURES)
    return spark.createDataFrame(rows, f"pick int, {kinds}, newly_beaten long")
