r"""Finds personal data: well-formed kinds by pattern, other identifiers by context.

Mail addresses, network addresses, card and phone numbers have forms of their own.
These and long random keys are the seeds.  The words before a seed are a lexical
pattern, and patterns and identifiers form a graph: a pattern is as reliable as the
identifiers it introduces, an identifier as reliable as its patterns.  Scores pass
along the graph a few times.  Identifiers after a reliable pattern are then personal
data too, whatever their form.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pareto.llm.tables import stored
from pareto.sources.tables import read_table

ROUNDS = 3
#: A pattern counts if it introduces so many different seeds and is so reliable.
LEAST_SEEDS, LEAST_SCORE = 5, 0.7


class Kind(NamedTuple):
    """Matches of ``pattern`` are of this kind if they are ``valid``; only texts that match ``hint`` are searched."""

    name: str
    hint: str
    pattern: str
    valid: Callable[[Column], Column]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Possessive repeats and the checks of what stands before keep the search linear in long runs.
KINDS = [
    Kind("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda v: F.lit(True)),
    Kind("ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", lambda v: v.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
    Kind("card", r"[0-9][ -]?[0-9]", r"(?<![0-9])[0-9](?:[ -]?[0-9])++", lambda v: F.length(_digits(v)).between(16, 19) & F.call_function("luhn_check", _digits(v))),
    Kind("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", lambda v: F.length(_digits(v)).between(8, 15)),
]
#: Long random keys start patterns, but count only where a pattern confirms them.
KEY = r"^(?=[^0-9]*[0-9])(?=[^A-Za-z]*[A-Za-z])[A-Za-z0-9_-]{32,}$"
#: Phone and card numbers with spaces, and tokens of six characters or more with a digit or an @.
IDENTIFIER = (r"\+[0-9][ ().0-9-]+[0-9]|(?<![0-9])[0-9](?:[ -]?[0-9]){15,}+"
              r"|(?<![A-Za-z0-9@._%+/#:-])(?=[A-Za-z._%+/#:-]*+[0-9@])[A-Za-z0-9@._%+/#:-]{5,}[A-Za-z0-9]")
#: A pattern is one or two words before an identifier, and what touches it.
CONTEXTS = [r"\S+\s+\S*$", r"\S+\s+\S+\s+\S*$"]
CONTEXT_CHARS = 80

_SPAN = "struct<kind:string,start:int,end:int>"


def _places(text: Column, pattern: str, extra: Callable[[Column, Column], dict[str, Column]], kind: str) -> Column:
    """Matches of the pattern with their places in characters.  ``extra`` makes
    more fields from a match and the text between it and the one before."""
    both = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"), F.split(text, pattern, -1).alias("gap"))
    parts = F.transform(F.filter(both, lambda x: x["match"].isNotNull()), lambda x: F.struct(
        F.length(x["gap"]).alias("gap"), F.length(x["match"]).alias("size"), *(c.alias(n) for n, c in extra(x["match"], x["gap"]).items())))
    names = extra(F.lit(""), F.lit(""))

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + x["gap"]
        own = F.struct(start.alias("start"), (start + x["size"]).alias("end"), *(x[n].alias(n) for n in names))
        return F.struct((start + x["size"]).alias("at"), F.concat(done["found"], F.array(own)).alias("found"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("found"))
    return F.aggregate(parts, nothing, step, lambda done: done["found"])


def formed_spans(text: Column) -> Column:
    """Spans of the kinds that have a form of their own, by kind and place."""

    def of_kind(kind: Kind) -> Column:
        places = _places(text, kind.pattern, lambda match, _: {"valid": kind.valid(match)}, "array<struct<start:int,end:int,valid:boolean>>")
        spans = F.transform(F.filter(places, lambda x: x["valid"]), lambda x: F.struct(F.lit(kind.name).alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
        return F.when(text.rlike(kind.hint), spans).otherwise(F.array().cast(f"array<{_SPAN}>"))

    return F.concat(*map(of_kind, KINDS))


def _seed(value: Column) -> Column:
    """The kind of an identifier that has a form of its own, or null."""
    kinds = [F.when(value.rlike(f"^(?:{k.pattern})$") & k.valid(value), k.name) for k in KINDS]
    return F.coalesce(*kinds, F.when(value.rlike(KEY), "key"))


def identifiers(text: Column) -> Column:
    """Everything that looks like an identifier, with hashes of its value and of the patterns before it."""

    def extra(match: Column, gap: Column) -> dict[str, Column]:
        before = F.lower(F.substring(gap, -CONTEXT_CHARS, CONTEXT_CHARS))
        patterns = F.array(*(F.regexp_extract(before, c, 0) for c in CONTEXTS))
        return {"value": F.xxhash64(match), "seed": _seed(match),
                "patterns": F.transform(F.filter(patterns, lambda p: p != ""), lambda p: F.xxhash64(p))}

    kind = "array<struct<start:int,end:int,value:bigint,seed:string,patterns:array<bigint>>>"
    return F.when(text.rlike("[0-9@]"), _places(text, IDENTIFIER, extra, kind)).otherwise(F.array().cast(kind))


def reliable_patterns(seen: DataFrame) -> DataFrame:
    """``(pattern, kind, score)`` from ``(pattern, value, seed)``, one row per occurrence."""
    edges = stored(seen.groupBy("pattern", "value").agg(F.max("seed").alias("seed")), "pattern-graph")
    size = edges.groupBy("pattern").agg(F.count("*").alias("values"))
    degree = edges.groupBy("value").agg(F.count("*").alias("degree"))
    seeds = edges.where("seed IS NOT NULL").select("value", F.col("seed").alias("kind")).distinct()
    known = seeds.withColumn("score", F.lit(1.0))
    support = edges.where("seed IS NOT NULL").groupBy("pattern", F.col("seed").alias("kind")).agg(F.count("*").alias("seeds"))
    for step in range(ROUNDS):
        # One value more than there are keeps rare patterns from full marks.
        scores = edges.join(known, "value").groupBy("pattern", "kind").agg(F.sum("score").alias("score")).join(size, "pattern")
        patterns = stored(scores.select("pattern", "kind", (F.col("score") / (F.col("values") + 1)).alias("score")), "patterns")
        if step < ROUNDS - 1:
            passed = edges.where("seed IS NULL").join(patterns, "pattern").groupBy("value", "kind").agg(F.sum("score").alias("score")) \
                          .join(degree, "value").select("value", "kind", F.col("score") / F.col("degree"))
            known = stored(seeds.withColumn("score", F.lit(1.0)).union(passed), "identifiers")
    return patterns.join(support.where(F.col("seeds") >= LEAST_SEEDS), ["pattern", "kind"]).where(F.col("score") >= LEAST_SCORE).select("pattern", "kind", "score")


def find_personal_data(docs: DataFrame, text: str = "text", keep: list[str] | None = None, name: str = "personal") -> DataFrame:
    """Adds struct column ``name`` to the columns ``keep`` (by default all but the
    text): ``formed`` (spans of the kinds that have a form of their own) and
    ``learnt`` (spans that only their context gives away).

    A span has ``kind``, ``start`` and ``end`` in characters, the end exclusive.
    Learnt spans never overlap formed ones.  Null and empty texts have none, and
    without seeds nothing is learnt.  Repeated rows have the same spans each.
    """
    columns = [c for c in docs.columns if c not in (text, name)] if keep is None else keep
    whole = F.coalesce(F.col(text), F.lit(""))
    found = stored(docs.select(F.struct(F.lit(0).alias("_"), *columns).alias("given"), formed_spans(whole).alias("formed"), identifiers(whole).alias("others"))
                   .withColumn("row", F.monotonically_increasing_id()), "identifiers-found")
    others = found.select("row", F.explode("others").alias("x")).select("row", "x.start", "x.end", "x.value", "x.seed", F.explode("x.patterns").alias("pattern"))
    good = reliable_patterns(others.select("pattern", "value", "seed"))
    best = others.join(good, "pattern").groupBy("row", "start", "end").agg(F.max(F.struct("score", "kind"))["kind"].alias("kind"))
    learnt = best.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("kind", "start", "end"))).alias("learnt"))
    new = F.filter(F.coalesce("learnt", F.array().cast(f"array<{_SPAN}>")), lambda x: ~F.exists("formed", lambda y: (x["start"] < y["end"]) & (y["start"] < x["end"])))
    return found.select("row", "given", "formed").join(learnt, "row", "left").select(
        *(F.col("given")[c].alias(c) for c in columns), F.struct("formed", new.alias("learnt")).alias(name))


def _of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda x: x["kind"] == kind)


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document has personal data, and how much of each kind."""
    found = find_personal_data(read_table(spark, base_dir, "documents"), keep=["doc_id"])
    formed, learnt = F.col("personal.formed"), F.col("personal.learnt")
    counts = [F.size(_of_kind(formed, k.name)).cast("long").alias(f"n_{k.name}") for k in KINDS]
    names = [*(k.name for k in KINDS), "key"]
    every = F.concat(*(F.array_sort(_of_kind(F.concat(formed, learnt), n)) for n in names))
    return found.select("doc_id", *counts, F.sha2(_written(formed), 256).alias("base_sha256"), _written(every).alias("spans"),
                        F.size(learnt).cast("long").alias("n_learnt"))
