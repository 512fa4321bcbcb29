"""Mines phrases: two or three words that stand together far more often than apart.

Frequent words are numbered by rank.  A pair of neighbours is then a cell of a table
with a row and a column for each rank, which is cut into square tiles.  A tile that many
pairs fall into is counted directly, as an array with a counter for every cell; the pairs
of all other tiles are sorted and counted as runs.  Frequent pairs are ranked in turn, and
three words are a pair of overlapping pairs, counted by the same code.

A bounded number of words has ranks, so that they fit every worker.  Frequent words beyond
them keep their hash as number and are counted as runs too; a bitmap of fixed size tells most
rare words from them.  Counts are exact in either case.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pareto.llm.tables import stored
from pareto.llm.words import CLAUSE_ENDS, FOLDED_CLAUSE_WORDS, constants, hash_spans, mix, spans, text_slices
from pareto.session import ship_package
from pareto.sources.tables import read_table

#: A phrase occurs at least so often.
LEAST_COUNT = 10
#: A phrase is dropped if a longer one makes up so many percent of its occurrences.
PART_PERCENT = 50
TOP = 2_000
UNKNOWN_LANGUAGE = "und"
#: Text that is counted together.
SLICE_BYTES = 4_000_000
#: Units that have a rank.
RANKED = 1 << 20
#: Ranks along a tile.
SIDE = 2_048
BITMAP_BITS = 24
#: Parts of a language that are ranked on their own first.
PARTS = 64
_LEFT, _RIGHT = constants(2, 31)
_SEPARATOR = np.isin(np.arange(256), list(CLAUSE_ENDS))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


@dataclass
class Ranks:
    """Numbers for frequent units, which are words or pairs of them."""

    codes: np.ndarray  # sorted hashes of the units with a rank
    rank: np.ndarray
    others: np.ndarray  # a bitmap of the frequent units without one

    def number(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each unit: its rank, or else its hash as a negative number; and whether it may be frequent."""
        number = (codes | np.uint64(1 << 63)).view(np.int64)
        place = codes >> np.uint64(64 - BITMAP_BITS)
        frequent = self.others[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1
        if len(self.codes):
            at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
            found = self.codes[at] == codes
            number[found] = self.rank[at[found]]
            frequent |= found
        return number, frequent


def rank_units(units: DataFrame, ranked: int) -> Ranks:
    """Ranks for the most frequent of the units ``(code, n)``, at most ``ranked`` of them."""
    level = F.floor(F.log2("n") * 64).cast("int")
    sizes = sorted(((r["level"], r["count"]) for r in units.groupBy(level.alias("level")).count().collect()), reverse=True)
    least, total = 64 * 64, 0
    for found, size in sizes:
        total += size
        if total > ranked:
            break
        least = found
    top = units.where(level >= least).select("code", "n").toArrow()
    codes = top["code"].to_numpy().view(np.uint64)
    order = np.lexsort((codes, -top["n"].to_numpy()))
    rank = np.empty(len(codes), np.int64)
    rank[order] = np.arange(len(codes))
    own = np.argsort(codes)
    place = F.shiftrightunsigned("code", 64 - BITMAP_BITS)
    bit = F.call_function("shiftleft", F.lit(1), place.bitwiseAND(F.lit(7)).cast("int"))
    bits = units.where(level < least).groupBy(F.shiftright(place, 3).alias("byte")).agg(F.bit_or(bit).alias("bits")).toArrow()
    others = np.zeros(1 << (BITMAP_BITS - 3), np.uint8)
    others[bits["byte"].to_numpy()] = bits["bits"].to_numpy()
    return Ranks(codes[own], rank[own], others)


def _runs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different pairs and how often each occurs, by sorting them."""
    order = np.lexsort((right, left))
    left, right = left[order], right[order]
    first = np.flatnonzero(np.concatenate([[True], (left[1:] != left[:-1]) | (right[1:] != right[:-1])])[:len(left)])
    return left[first], right[first], np.diff(np.append(first, len(left)))


def count_pairs(left: np.ndarray, right: np.ndarray, side: int = SIDE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different pairs of unit numbers and how often each occurs."""
    ranked = (left >= 0) & (right >= 0)
    found = [_runs(left[~ranked], right[~ranked])]
    left, right = left[ranked], right[ranked]
    if len(left):
        across = int(max(left.max(), right.max())) // side + 1
        tile = left // side * across + right // side
        size = np.bincount(tile)
        dense = size * 8 >= side * side
        for t in np.flatnonzero(dense):
            inside = tile == t
            cells = np.bincount(left[inside] % side * side + right[inside] % side)
            at = np.flatnonzero(cells)
            found.append((at // side + t // across * side, at % side + t % across * side, cells[at]))
        rest = ~dense[tile]
        code, n = np.unique(left[rest] << 32 | right[rest], return_counts=True)
        found.append((code >> 32, code & 0xFFFFFFFF, n))
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def pair_codes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash of each pair of unit numbers."""
    return mix(left.view(np.uint64) * _LEFT + mix(right.view(np.uint64) * _RIGHT))


def _slices(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Words of a few megabytes of text: their hashes, which differ between languages, whether each
    goes on with the next in one clause, their bytes, and the text of each."""
    languages = batch.column("language_code").to_numpy().view(np.uint64)
    for lo, hi, data, bounds in text_slices(batch.column("text"), SLICE_BYTES):
        starts, ends, first = spans(data, bounds, FOLDED_CLAUSE_WORDS)
        text = np.repeat(np.arange(lo, hi), np.diff(first))
        codes = mix(hash_spans(data, starts, ends, FOLDED_CLAUSE_WORDS) + languages[text])
        clause = np.cumsum(_SEPARATOR[data], dtype=np.int32 if len(data) < 1 << 31 else np.int64)[starts]
        joined = (clause[1:] == clause[:-1]) & (text[1:] == text[:-1])
        yield codes, joined, (data, starts, ends), text


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The words at these places, in small letters."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    flat = _LOWER[data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)]]
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(flat.tobytes())).cast(pa.string())


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word's occurrences, and rows without a word that count all of a language."""
    names = ["language", "word", "code", "n"]
    for batch in batches:
        language = batch.column("language")
        for codes, _, (data, starts, ends), text in _slices(batch):
            if not len(codes):
                continue
            found, at, n = np.unique(codes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([language.take(pa.array(text[at])), _strings(data, starts[at], ends[at]), pa.array(found.view(np.int64)), pa.array(n)], names)
            rows, n = np.unique(text, return_counts=True)
            yield pa.RecordBatch.from_arrays([language.take(pa.array(rows)), pa.nulls(len(rows), pa.string()), pa.nulls(len(rows), pa.int64()), pa.array(n)], names)


def _pair_counts(words: Broadcast, pairs: Broadcast | None):
    """Neighbouring words, or neighbouring pairs once these have ranks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for codes, joined, _, _ in _slices(batch):
                number, frequent = words.value.number(codes)
                if pairs is not None:
                    number, known = pairs.value.number(pair_codes(number[:-1], number[1:]))
                    frequent, joined = known & joined & frequent[:-1] & frequent[1:], True
                both = joined & frequent[:-1] & frequent[1:]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in count_pairs(number[:-1][both], number[1:][both])], ["left", "right", "n"])

    return run


def _frequent_pairs(texts: DataFrame, words: Broadcast, pairs: Broadcast | None, least: int) -> DataFrame:
    counted = texts.mapInArrow(_pair_counts(words, pairs), "left long, right long, n long")
    return stored(counted.groupBy("left", "right").agg(F.sum("n").alias("n")).where(F.col("n") >= least), "pairs")


def _numbered(units: DataFrame, ranks: Broadcast) -> DataFrame:
    """The units with the ``number`` that stands for them in pairs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, _ = ranks.value.number(batch.column("code").to_numpy().view(np.uint64))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(number)], [*batch.schema.names, "number"])

    return units.mapInArrow(run, ", ".join(f"{c} {kind}" for c, kind in [*units.dtypes, ("number", "long")]))


def _with_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = pair_codes(batch.column("left").to_numpy(), batch.column("right").to_numpy())
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes.view(np.int64))], [*batch.schema.names, "code"])


def cut_score(a: Column, left: Column, right: Column, place: int) -> Column:
    """How firmly a phrase holds together when cut after ``place`` words, in millionths."""
    whole, l, r = (x.cast("decimal(38,0)") for x in (a, left, right))
    return F.struct(F.call_function("div", whole * whole * F.lit(1_000_000).cast("decimal(7,0)"), l * r).alias("score"), F.lit(place).alias("cut"), left.alias("l"), right.alias("r"))


def mine_phrases(docs: DataFrame, text: str = "text", language: str = "lang", least: int = LEAST_COUNT,
                 part_percent: int = PART_PERCENT, top: int = TOP, ranked: int = RANKED) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: each language's ``top`` phrases.

    Words are compared without regard to case and stand in one clause.  A phrase of
    ``a`` occurrences, at least ``least``, is cut where its parts, which occur ``l`` and ``r`` times,
    tie it least: the score is a * a / (l * r) in millionths, rounded down.  A phrase goes if a longer
    one with its words makes up ``part_percent`` of its occurrences.  ``n`` counts the words of the language.
    Null texts are empty, a null language is ``und``, and repeated rows count each time.
    ``ranked`` changes cost, never the result.
    """
    ship_package(docs.sparkSession)
    share = docs.sparkSession.sparkContext.broadcast
    own = F.coalesce(F.col(language), F.lit(UNKNOWN_LANGUAGE))
    texts = docs.select(own.alias("language"), F.xxhash64(own).alias("language_code"), F.col(text).alias("text"))
    counts = texts.mapInArrow(_word_counts, "language string, word string, code long, n long")
    counts = stored(counts.groupBy("language", "word", "code").agg(F.sum("n").alias("n")).where(F.col("word").isNull() | (F.col("n") >= least)), "words")
    frequent = counts.where("word is not null")
    word_ranks = share(rank_units(frequent, ranked))
    words = stored(_numbered(frequent, word_ranks), "numbered-words").select("number", "language", "word", "n")

    texts = texts.select("language_code", "text")
    coded = _frequent_pairs(texts, word_ranks, None, least).mapInArrow(_with_codes, "left long, right long, n long, code long")
    pair_ranks = share(rank_units(coded, ranked))
    a, b = words.toDF("left", "language", "first", "l"), words.toDF("right", "_", "last", "r").drop("_")
    pairs = stored(_numbered(coded, pair_ranks).join(a, "left").join(b, "right").select(
        "number", "language", F.concat_ws(" ", "first", "last").alias("phrase"), "last", F.col("n").alias("a"), "l", "r"), "phrases")

    triples = _frequent_pairs(texts, word_ranks, pair_ranks, least)
    a, b = pairs.alias("a"), pairs.alias("b")
    longer = triples.join(a, F.col("left") == F.col("a.number")).join(b, F.col("right") == F.col("b.number")).select(
        F.col("a.language"), F.concat_ws(" ", "a.phrase", "b.last").alias("phrase"), triples["n"].alias("a"),
        F.least(cut_score(triples["n"], F.col("a.l"), F.col("b.a"), 1), cut_score(triples["n"], F.col("a.a"), F.col("b.r"), 2)).alias("by"))
    within = triples.select(F.explode(F.array("left", "right")).alias("number"), "n").groupBy("number").agg(F.max("n").alias("most"))
    alone = pairs.join(within, "number", "left").where(F.coalesce(100 * F.col("most") < part_percent * F.col("a"), F.lit(True)))
    found = alone.select("language", "phrase", "a", cut_score(F.col("a"), F.col("l"), F.col("r"), 1).alias("by")).union(longer)

    order = F.desc("by.score"), F.desc("a"), F.asc("phrase")
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    best = found.withColumn("rank", F.row_number().over(Window.partitionBy("language", part).orderBy(*order))).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("language").orderBy(*order))).where(F.col("rank") <= top)
    sizes = counts.where("word is null").select("language", F.col("n"))
    return best.join(F.broadcast(sizes), "language").select(
        F.col("language").alias("lang"), F.col("rank").cast("long").alias("rank"), "phrase", "a", "by.l", "by.r", "n", "by.score")


def document_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The phrases that hold together most firmly in each language of the documents."""
    return mine_phrases(read_table(spark, base_dir, "documents"))
