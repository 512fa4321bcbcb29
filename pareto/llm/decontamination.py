"""Finds benchmark text in documents, by a prefix-filtered set join.

Every item is cut into windows of ``WINDOW`` consecutive words, and a document
is searched for whole windows.  A document that holds a window holds each of the
window's shingles, so it is enough to look for one of them, the window's prefix:
the shingle that is rarest in the corpus.  Where a document has such a shingle,
its place in the window says where the window would begin.  Bounds on that place
and on the document's length rule out most candidates; the rest are compared in
full.

The benchmark is taken in blocks of at most ``BLOCK_WORDS`` words.  Only a block's
index is sent to the executors, and each block is held against all documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from pareto.llm.tables import with_result
from pareto.llm.words import FOLDED_WORDS, constants, hash_words, is_in, lists, mix, sums, text_slices
from pareto.session import ship_package
from pareto.sources.tables import read_table

WINDOW = 13
SHINGLE_WORDS = 5
BLOCK_WORDS = 2_000_000

_RESULT = StructType([
    StructField("n_words", LongType()), StructField("hits", ArrayType(StructType([
        StructField("first_word", LongType()), StructField("end_word", LongType())]))),
    StructField("n_hit", LongType()), StructField("items", ArrayType(StringType()))])


def _runs(words: np.ndarray, at: np.ndarray, size: int, seed: int = 5) -> np.ndarray:
    """Hash of the ``size`` words from each place in ``at``."""
    total = np.full(len(at), size, np.uint64)
    for j, factor in enumerate(constants(size, seed)):
        total += words[at + j] * factor
    return mix(total)


class WindowIndex:
    """The windows of some benchmark items, found by their rarest shingle."""

    def __init__(self, items: list[str | None], texts: pa.Array):
        self.items = items
        words, lengths = [], []
        for _, _, data, bounds in text_slices(texts):
            own, first = hash_words(data, bounds, FOLDED_WORDS)
            words.append(own)
            lengths.append(np.diff(first))
        self.words = np.concatenate([*words, np.zeros(0, np.uint64)])
        length = np.concatenate([*lengths, np.zeros(0, np.int64)]).astype(np.int64)
        first = np.cumsum(length) - length
        count = np.where(length >= WINDOW, length - WINDOW + 1, length > 0)
        self.item = np.repeat(np.arange(len(length)), count)
        begin = np.cumsum(count) - count
        self.start = np.arange(count.sum()) + np.repeat(first - begin, count)
        self.size = np.minimum(np.repeat(length, count), WINDOW)
        #: Distinct shingles by number of words; fewer than SHINGLE_WORDS only for shorter items.
        self.shingles: dict[int, np.ndarray] = {}
        for k in np.unique(np.minimum(self.size, SHINGLE_WORDS)):
            own = np.flatnonzero(np.minimum(self.size, SHINGLE_WORDS) == k)
            places = np.unique(np.concatenate([self.start[own] + j for j in range(WINDOW - k + 1)]))
            self.shingles[int(k)] = np.unique(_runs(self.words, places[places + k <= len(self.words)], int(k)))

    def choose_prefixes(self, counts: dict[tuple[int, int], int]) -> None:
        """Pick each window's rarest shingle; ``counts`` has their numbers in the corpus."""
        self.prefixes = {}
        whole = np.zeros(len(self.start), np.uint64)
        for size in np.unique(self.size):
            own = self.size == size
            whole[own] = _runs(self.words, self.start[own], int(size), seed=7)
        self.whole = whole
        for k, known in self.shingles.items():
            frequency = np.array([counts.get((k, i), 0) for i in range(len(known))])
            own = np.flatnonzero(np.minimum(self.size, SHINGLE_WORDS) == k)
            best, place, token = np.full(len(own), np.iinfo(np.int64).max), np.zeros(len(own), np.int64), np.zeros(len(own), np.int64)
            for j in range(WINDOW - k + 1):
                fits = np.flatnonzero(self.size[own] >= j + k)
                found = np.searchsorted(known, _runs(self.words, self.start[own[fits]] + j, k))
                rarer = frequency[found] < best[fits]
                at = fits[rarer]
                best[at], place[at], token[at] = frequency[found[rarer]], j, found[rarer]
            order = np.argsort(token, kind="stable")
            tokens, first = np.unique(token[order], return_index=True)
            self.prefixes[k] = known[tokens], np.append(first, len(own)), own[order], place[order]

    def occurrences(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where whole windows begin in the texts' words, and which."""
        starts, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for k, (tokens, begin, window, place) in self.prefixes.items():
            runs = _runs(words, np.arange(max(len(words) - k + 1, 0)), k)
            at = np.flatnonzero(is_in(runs, tokens)) if len(tokens) else np.zeros(0, np.int64)
            if not len(at):
                continue
            token = np.searchsorted(tokens, runs[at])
            count = begin[token + 1] - begin[token]
            entry = np.arange(count.sum()) + np.repeat(begin[token] - (np.cumsum(count) - count), count)
            at = np.repeat(at, count)
            start, own = at - place[entry], window[entry]
            text = np.searchsorted(first, at, side="right") - 1
            fits = (start >= first[text]) & (start + self.size[own] <= first[text + 1])
            start, own = start[fits], own[fits]
            same = np.zeros(len(start), bool)
            for size in np.unique(self.size[own]):
                some = np.flatnonzero(self.size[own] == size)
                same[some] = _runs(words, start[some], int(size), seed=7) == self.whole[own[some]]
            starts.append(start[same])
            found.append(own[same])
        return np.concatenate(starts), np.concatenate(found)


def _count(index):
    """How often each of the benchmark's shingles occurs in a batch of texts."""

    def run(batches):
        totals = {k: np.zeros(len(known), np.int64) for k, known in index.value.shingles.items()}
        for batch in batches:
            for _, _, data, bounds in text_slices(batch.column(0)):
                words, first = hash_words(data, bounds, FOLDED_WORDS)
                for k, known in index.value.shingles.items():
                    runs = _runs(words, np.arange(max(len(words) - k + 1, 0)), k)
                    runs = runs[is_in(runs, known)]
                    totals[k] += np.bincount(np.searchsorted(known, runs), minlength=len(known))
        for k, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(seen), k)), pa.array(seen), pa.array(total[seen])], ["words", "shingle", "n"])

    return run


def _search(sent):
    """Hits of one block of the benchmark, joined with those of earlier blocks."""

    def compute(column: pa.Array, earlier: pa.Array | None = None) -> pa.Array:
        index, parts = sent.value, []
        for lo, hi, data, bounds in text_slices(column):
            words, first = hash_words(data, bounds, FOLDED_WORDS)
            start, window = index.occurrences(words, first)
            end, text = start + index.size[window], np.searchsorted(first, start, side="right") - 1
            items: list[set[str]] = [set() for _ in range(lo, hi)]
            for i, own in np.unique(np.stack([text, index.item[window]], axis=1), axis=0):
                if index.items[own] is not None:
                    items[i].add(index.items[own])
            if earlier is not None:
                for i, before in enumerate(earlier.slice(lo, hi - lo).to_pylist()):
                    items[i].update(before["items"])
                    start = np.append(start, [first[i] + run["first_word"] for run in before["hits"]]).astype(np.int64)
                    end = np.append(end, [first[i] + run["end_word"] for run in before["hits"]]).astype(np.int64)
            cover = np.zeros(len(words) + 1, np.int64)
            np.add.at(cover, start, 1)
            np.add.at(cover, end, -1)
            hit = np.cumsum(cover)[:-1] > 0
            begins, ends = _true_runs(hit, first)
            text = np.searchsorted(first, begins, side="right") - 1
            runs = pa.StructArray.from_arrays([pa.array(begins - first[text]), pa.array(ends - first[text])], ["first_word", "end_word"])
            parts.append(pa.StructArray.from_arrays([
                pa.array(np.diff(first).astype(np.int64)), lists(runs, np.bincount(text, minlength=hi - lo)),
                pa.array(sums(hit, first)), pa.array([sorted(x) for x in items], pa.list_(pa.string())),
            ], ["n_words", "hits", "n_hit", "items"]))
        return pa.concat_arrays(parts)

    return compute


def _true_runs(flags: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of true flags begin and end, within texts that begin at ``first``."""
    before, after = np.zeros(len(flags), bool), np.zeros(len(flags), bool)
    before[1:], after[:-1] = flags[:-1], flags[1:]
    before[first[:-1][first[:-1] < len(flags)]] = False
    after[first[1:][first[1:] > 0] - 1] = False
    return np.flatnonzero(flags & ~before), np.flatnonzero(flags & ~after) + 1


def _blocks(benchmark: DataFrame, item: str, text: str) -> list[DataFrame]:
    """The benchmark's items in parts of about BLOCK_WORDS words, dealt by content."""
    given = benchmark.select(F.col(item).cast("string").alias("item"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    size = given.agg(F.sum(F.length("text"))).first()[0] or 0
    n = size // (4 * BLOCK_WORDS) + 1
    return [given.where(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == i) for i in range(n)]


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                        item_text: str = "text", keep: list[str] | None = None, name: str = "found") -> DataFrame:
    """Adds struct column ``name`` to the documents: ``n_words``, ``hits`` (runs
    of words that lie in windows of the benchmark), ``n_hit`` (words in them) and
    ``items`` (ids of the items whose windows occur, each once, as strings).

    Null and empty texts have no words and no hits.  Items without words match
    nothing; repeated items count once; an item without an id makes hits but is
    not listed.  With an empty benchmark nothing is hit.
    """
    spark = docs.sparkSession
    ship_package(spark)
    columns = [c for c in (docs.columns if keep is None else keep) if c != name]
    found = docs
    for i, block in enumerate(_blocks(benchmark, item, item_text)):
        rows = block.toArrow()
        index = WindowIndex(rows["item"].to_pylist(), rows["text"].combine_chunks())
        counts = docs.select(text).mapInArrow(_count(spark.sparkContext.broadcast(index)), "words long, shingle long, n long") \
                     .groupBy("words", "shingle").agg(F.sum("n").alias("n")).toArrow()
        index.choose_prefixes(dict(zip(zip(counts["words"].to_pylist(), counts["shingle"].to_pylist(), strict=True),
                                       counts["n"].to_pylist(), strict=True)))
        found = with_result(found, name, _RESULT, _search(spark.sparkContext.broadcast(index)), text,
                            [*dict.fromkeys([*columns, text])], (name,) if i else ())
    return found.select(*columns, name)


def contaminated(found: Column) -> Column:
    """Whether a twentieth of a document's words or more is benchmark text."""
    return (found["n_hit"] > 0) & (20 * found["n_hit"] >= found["n_words"])


def benchmark_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much benchmark text each document holds, and of which items."""
    found = find_benchmark_text(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"), keep=["doc_id"])
    return found.select("doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"), contaminated(F.col("found")).alias("contaminated"))
