"""Mixes sources to target weights that change over the course of training.

Every source has a weight at the start and one at the end of training and moves
evenly between them.  The integral of this schedule is the source's share of the
mix.  Documents of a source come in a fixed random order, and a document is read
when the words before it have been used up: the inverse of the source's cumulative
demand says at which point of training that is.  Sorted by that point, documents
form the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pareto.llm.tables import stored
from pareto.sources.tables import read_table

#: About so many documents are put in order by one task.
BUCKET_DOCUMENTS = 20_000


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, words: float, most: float) -> DataFrame:
    """Words to take from each source: by weight, but at most ``most`` times its size.

    ``sizes`` has one row per source, with ``source_size`` and ``weight``.  What a
    source can't give is shared among the others by weight.  Sources are sorted by
    the level of ``words per weight`` that uses them up; those used up below the
    level at which all words are handed out are taken whole.
    """
    limit, weight = most * F.col("source_size"), F.col("weight")
    order = Window.orderBy(F.col("level"), F.col("place"))
    ranked = sizes.withColumn("limit", limit).withColumn("level", F.col("limit") / weight) \
                  .withColumn("given", F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))) \
                  .withColumn("open", F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))) \
                  .withColumn("full", F.col("given") + F.col("level") * F.col("open") <= words)
    every = Window.partitionBy()
    taken = F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0.0)).over(every)
    left = F.sum(F.when(F.col("full"), 0.0).otherwise(weight)).over(every)
    target = F.when(F.col("full"), F.col("limit")).otherwise((words - taken) / left * weight)
    return ranked.withColumn("target", target).drop("limit", "level", "given", "open", "full")


def mix_sources(docs: DataFrame, schedule, share: float = 1.5, most: float = 2.0, id: str = "doc_id", text: str = "text",
                source: str = "source", keep: list[str] | None = None) -> DataFrame:
    """The documents in training order, with how much of each is read, and when.

    ``schedule(place)`` gives a source's start and end weight as columns, from its
    place (0, 1, ...) among the sources by code point, null last.  The mix has
    ``share`` times the words there are; no document is read more than ``most`` times.

    Returns the columns ``keep`` (all by default) and struct column ``mix``:
    ``size`` (words), ``source_size``, ``target`` (of the source), ``taken`` (words
    read, repeats counted) and ``positions`` (from 0 to 1, one for each time that
    the document is read).  The last document of a source may be read in part, so
    that taken words add up to the target.  Null and empty texts have size 0 and are
    not read.  Repeated rows are documents of their own.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c != "mix"]
    rows = docs.select(F.struct(*keep).alias("row"), F.col(source).alias("source"), count_words(F.col(text)).alias("size"),
                       F.xxhash64(F.col(id), F.col(text)).alias("draw"))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    placed = stored(sizes.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1), "sources")
    start, end = schedule(F.col("place"))
    words = share * (placed.agg(F.sum("source_size")).first()[0] or 0)
    weighed = placed.withColumn("weight", (start + end) / 2.0).withColumn("slope", (end - start) / (end + start))
    sources = stored(source_targets(weighed, words, most), "targets")

    # Words before each document of its source: before its bucket, and within it.
    bucket = F.floor((F.col("draw") / F.lit(2.0**64) + 0.5) * F.ceil(F.col("n") / BUCKET_DOCUMENTS))
    known = rows.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).withColumn("bucket", bucket)
    parts = known.groupBy("place", "bucket").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("place").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("place", "bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("place", "bucket").orderBy("draw", "size").rowsBetween(Window.unboundedPreceding, -1)
    ordered = known.withColumn("inner", F.coalesce(F.sum("size").over(within), F.lit(0))).join(parts, ["place", "bucket"]) \
                   .withColumn("before", F.col("earlier") + F.col("inner"))

    passes = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    rest = F.floor(F.col("target") - passes * F.col("source_size")) - F.col("before")
    taken = passes * F.col("size") + F.greatest(F.lit(0), F.least(rest, F.col("size")))

    def position(k: Column) -> Column:
        """When the k-th reading is half done: demand (1 - b) t + b t^2 equals the share of words used."""
        used = F.least((k * F.col("source_size") + F.col("before") + F.col("size") / 2) / F.col("target"), F.lit(1.0))
        b = F.col("slope")
        return 2 * used / (1 - b + F.sqrt((1 - b) * (1 - b) + 4 * b * used))

    times = F.ceil(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")
    positions = F.when(F.col("taken") > 0, F.transform(F.sequence(F.lit(0), times - 1), position)).otherwise(F.array().cast("array<double>"))
    mixed = ordered.withColumn("taken", taken.cast("long")).withColumn("positions", positions)
    return mixed.orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "draw").select(
        "row.*", F.struct("size", "source_size", "target", "taken", "positions").alias("mix"))


def three_one_two(place: Column) -> tuple[Column, Column]:
    """Weights 3, 1, 2, repeating.  The heavy sources fade out, the light ones grow, the others stay."""
    kind = place % 3
    return (F.when(kind == 0, 4.0).when(kind == 1, 0.5).otherwise(2.0), F.when(kind == 0, 2.0).when(kind == 1, 1.5).otherwise(2.0))


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's part in a mix that is half as large again as the corpus."""
    mixed = mix_sources(read_table(spark, base_dir, "documents"), three_one_two, keep=["doc_id", "source"])
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken", "source", "mix.positions")
