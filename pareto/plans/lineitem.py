"""Trade-off skylines over line items.

Which line items offer the best trade-off of low price, high quantity, high
discount and low tax?  Each measure is mapped to a smaller-is-better integer
axis with native arithmetic, then the distributed skyline runs on the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.skyline import skyline
from ..sources.tables import read_table

TRADEOFF_DIMS = ["x0", "x1", "x2", "x3"]
ANTI_DIMS = ["x0", "x1"]


def _half_away(x):
    # round() on a double rounds half away from zero; cast truncates toward zero.
    return F.round(x, 0).cast("bigint")


def tradeoff_points(lineitem: DataFrame) -> DataFrame:
    """Four axes, smaller is better: price, missing quantity, missing
    discount, tax.  Rows with a missing input are dropped."""
    price = F.floor(F.col("l_extendedprice") / F.lit(10.5)).cast("bigint")
    pts = lineitem.select(
        F.col("l_returnflag").alias("grp"),
        price.alias("x0"),
        ((F.lit(50) - F.col("l_quantity")) * F.lit(200)).cast("bigint").alias("x1"),
        ((F.lit(10) - _half_away(F.col("l_discount") * F.lit(100))) * F.lit(999)).cast("bigint").alias("x2"),
        (_half_away(F.col("l_tax") * F.lit(100)) * F.lit(1249)).cast("bigint").alias("x3"),
    )
    return pts.where(F.col("x0").isNotNull() & F.col("x1").isNotNull()
                     & F.col("x2").isNotNull() & F.col("x3").isNotNull())


def anticorrelated_points(lineitem: DataFrame) -> DataFrame:
    """Two axes that pull against each other, so the skyline is large."""
    price = F.floor(F.col("l_extendedprice") / F.lit(10.5))
    pts = lineitem.select(
        price.cast("bigint").alias("x0"),
        (F.lit(9999) - price + F.col("l_quantity")).cast("bigint").alias("x1"),
    )
    return pts.where(F.col("x0").isNotNull() & F.col("x1").isNotNull())


def tradeoff_skyline(spark: SparkSession, base_dir: str, strategy: str = "angle", splits: int = 2) -> DataFrame:
    pts = tradeoff_points(read_table(spark, base_dir, "lineitem"))
    return skyline(pts, TRADEOFF_DIMS, strategy=strategy, splits=splits, max_value=10_000)


def tradeoff_skyline_per_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    pts = tradeoff_points(read_table(spark, base_dir, "lineitem"))
    return skyline(pts, TRADEOFF_DIMS, by=["grp"])


def tradeoff_skyline_per_supplier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each supplier's best line items by exact price, quantity, discount and
    tax, with the supplier's name; items without a supplier are a group."""
    zero = F.lit(0.0)  # a sum or difference with 0.0 is never -0.0
    items = read_table(spark, base_dir, "lineitem").select(
        "l_suppkey", (zero + F.col("l_extendedprice")).alias("x0"), (zero - F.col("l_quantity")).alias("x1"),
        (zero - F.col("l_discount")).alias("x2"), (zero + F.col("l_tax")).alias("x3"))
    names = read_table(spark, base_dir, "supplier").select("s_suppkey", "s_name").distinct()
    best = skyline(items, TRADEOFF_DIMS, by=["l_suppkey"])
    return best.join(names, F.col("l_suppkey") == F.col("s_suppkey"), "left").select(
        "l_suppkey", "s_name", F.col("x0").alias("l_extendedprice"), (zero - F.col("x1")).alias("l_quantity"),
        (zero - F.col("x2")).alias("l_discount"), F.col("x3").alias("l_tax"))


def anticorrelated_skyline(spark: SparkSession, base_dir: str) -> DataFrame:
    pts = anticorrelated_points(read_table(spark, base_dir, "lineitem"))
    return skyline(pts, ANTI_DIMS, strategy="angle", splits=4, max_value=10_000)
