"""Log-probability of texts under a unigram model over subwords.

A word can be cut into pieces of a given vocabulary in many ways, and all of
them count: the probability of a word is the sum over its segmentations, which a
forward pass over the word's lattice yields.  The weights of the pieces begin with
the vocabulary's own order and are then fitted to the training texts.

Texts are gathered in blocks of some megabytes.  A block lists its different
words once, so that corpus counts and word scores are joined to blocks, not to
every occurrence of a word.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from pareto.llm.tables import stored
from pareto.llm.words import FOLDED_TOKENS, constants, hash_spans, is_in, lists, mix, spans, sums, text_slices
from pareto.session import ship_package
from pareto.sources.tables import read_table

BLOCK_BYTES = 8_000_000
#: Blocks that a task may hold at once when it writes or reads them.
GROUP_BLOCKS = 4
VOCABULARY_FILE = "piece_bpe_32k.model"
#: Stands for the end of a text; words are never empty.
END = ""
WORD_MARK = "▁"
FIT_ROUNDS = 2
#: Times that a piece counts as seen before any text is read.
PRIOR = 0.1


@dataclass
class Pieces:
    """A vocabulary with the natural log-probability of each piece.

    ``weights`` has one entry for each piece, then one that all bytes of
    characters outside the vocabulary share, then one for the end of a text.
    """

    keys: np.ndarray  # sorted hashes of the pieces
    longest: int
    weights: np.ndarray


def read_pieces(path: str) -> Pieces:
    """The pieces of a sentencepiece vocabulary, weighted by their order in it."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    texts = [model.id_to_piece(i) for i in range(model.get_piece_size())
             if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    order = np.argsort([-model.get_score(model.piece_to_id(t)) for t in texts], kind="stable")
    rank = np.empty(len(texts))
    rank[order] = np.arange(len(texts))
    codes, first = _characters(texts)
    total = np.zeros(len(texts), np.uint64)
    length = np.diff(first)
    for j in range(int(length.max())):
        at = np.flatnonzero(length > j)
        total[at] = total[at] * _STEP + codes[first[at] + j]
    keys = mix(total + length.astype(np.uint64))
    own = np.argsort(keys)
    weight = np.append(1 / (rank[own] + 50), [1e-4, 1e-2])
    return Pieces(keys[own], int(length.max()), np.log(weight / weight.sum()))


_STEP = constants(1, 21)[0]


def _characters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts, and where each text begins."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    return codes, np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])


@dataclass
class Lattice:
    """Where pieces fit into some words; ``piece[k - 1]`` has those of k characters."""

    first: np.ndarray
    piece: list[np.ndarray]
    unknown: np.ndarray  # bytes of characters that are no piece, else 0

    @classmethod
    def of(cls, words: list[str], pieces: Pieces) -> Lattice:
        codes, first = _characters([WORD_MARK + w for w in words])
        ends = np.repeat(first[1:], np.diff(first))
        total, found = np.zeros(len(codes), np.uint64), []
        for k in range(1, min(pieces.longest, int(np.diff(first).max())) + 1):
            at = np.flatnonzero(np.arange(len(codes)) + k <= ends)
            total[at] = total[at] * _STEP + codes[at + k - 1]
            keys = mix(total[at] + np.uint64(k))
            known = is_in(keys, pieces.keys)
            own = np.full(len(codes), -1)
            own[at[known]] = np.searchsorted(pieces.keys, keys[known])
            found.append(own)
        width = 1 + (codes > 0x7F).astype(int) + (codes > 0x7FF) + (codes > 0xFFFF)
        return cls(first, found, np.where(found[0] < 0, width, 0))

    def scores(self, weights: np.ndarray) -> list[np.ndarray]:
        out = [np.where(own >= 0, weights[own], -np.inf) for own in self.piece]
        out[0] = np.where(self.unknown > 0, self.unknown * (weights[-2] - math.log(256)), out[0])
        return out

    def forward(self, scores: list[np.ndarray]) -> np.ndarray:
        """Log-probability of each word's characters up to each place; a word of n characters has n + 1 places."""
        return self._pass(scores, self.first[:-1], 1)

    def backward(self, scores: list[np.ndarray]) -> np.ndarray:
        return self._pass(scores, self.first[:-1], -1)

    def _pass(self, scores: list[np.ndarray], start: np.ndarray, way: int) -> np.ndarray:
        length = np.diff(self.first)
        order = np.argsort(-length, kind="stable")
        start, length, place = start[order], length[order], start[order] + order
        out = np.full(len(scores[0]) + len(length), -np.inf)
        out[place if way > 0 else place + length] = 0
        for t in range(1, int(length[0]) + 1):
            n = int(np.searchsorted(-length, -t, side="right"))
            total = np.full(n, -np.inf)
            for k in range(1, min(t, len(scores)) + 1):
                if way > 0:
                    total = np.logaddexp(total, out[place[:n] + t - k] + scores[k - 1][start[:n] + t - k])
                else:
                    at = length[:n] - t
                    total = np.logaddexp(total, out[place[:n] + at + k] + scores[k - 1][start[:n] + at])
            out[place[:n] + (t if way > 0 else length[:n] - t)] = total
        return out


def word_scores(words: list[str], pieces: Pieces) -> np.ndarray:
    """Natural log-probability of each word, over all its segmentations."""
    lattice = Lattice.of(words, pieces)
    return lattice.forward(lattice.scores(pieces.weights))[lattice.first[1:] + np.arange(len(words))]


def expected_pieces(words: list[str], counts: np.ndarray, pieces: Pieces) -> np.ndarray:
    """How often each piece is expected in words that occur ``counts`` times."""
    lattice = Lattice.of(words, pieces)
    scores = lattice.scores(pieces.weights)
    forward, backward = lattice.forward(scores), lattice.backward(scores)
    word = np.repeat(np.arange(len(words)), np.diff(lattice.first))
    place = np.arange(len(word)) + word
    whole = forward[lattice.first[1:] + np.arange(len(words))][word]
    total = np.zeros(len(pieces.weights))
    for k, own in enumerate(lattice.piece):
        at = np.flatnonzero(own >= 0)
        share = np.exp(forward[place[at]] + scores[k][at] + backward[place[at] + k + 1] - whole[at])
        total += np.bincount(own[at], share * counts[word[at]], len(total))
    at = np.flatnonzero(lattice.unknown)
    share = np.exp(forward[place[at]] + scores[0][at] + backward[place[at] + 1] - whole[at])
    total[-2] += (share * counts[word[at]] * lattice.unknown[at]).sum()
    return total


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each block of texts: ids, which are training texts, their
    words as numbers, and the block's different words with their training counts."""
    for batch in batches:
        ids, trains = batch.column("id"), batch.column("train").to_numpy(zero_copy_only=False)
        for lo, hi, data, bounds in text_slices(batch.column("text"), BLOCK_BYTES):
            starts, ends, first = spans(data, bounds, FOLDED_TOKENS)
            known, at, codes = np.unique(hash_spans(data, starts, ends, FOLDED_TOKENS), return_index=True, return_inverse=True)
            train = trains[lo:hi]
            counts = np.bincount(codes[np.repeat(train, np.diff(first))], minlength=len(known))
            raw = data.tobytes().lower()
            words = [raw[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)]
            one = np.array([hi - lo])
            yield pa.RecordBatch.from_arrays([
                lists(ids.slice(lo, hi - lo), one), lists(pa.array(train), one), lists(pa.array(np.diff(first), pa.int32()), one),
                lists(pa.array(codes, pa.int32()), np.array([len(codes)])), lists(pa.array(words, pa.binary()).cast(pa.string()), np.array([len(words)])),
                lists(pa.array(counts), np.array([len(counts)]))], ["ids", "train", "sizes", "codes", "words", "counts"])


def _expect(pieces: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(pieces.value.weights))
        for batch in batches:
            if batch.num_rows:
                total += expected_pieces(batch.column(0).to_pylist(), batch.column(1).to_numpy(), pieces.value)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["piece", "n"])

    return run


def _score(pieces: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                score = word_scores(batch.column(0).to_pylist(), pieces.value) / math.log(10)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], ["word", "n", "score"])

    return run


def score_texts(docs: DataFrame, train: Column, vocabulary: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text, learning from the rows where ``train`` is true.

    Returns ``(id, train, n_tokens, n_known, train_tokens, base_score, score)``
    with one row per input row.  Tokens are the words between white space and one
    end; ``n_known`` of them occur in training texts.  ``base_score`` is the
    log10-probability by smoothed word counts, ``score`` the one by subwords.  A
    null or empty text has just its end.  Without training texts, counts are zero
    and the vocabulary's own weights decide.
    """
    spark = docs.sparkSession
    ship_package(spark)
    given = docs.select(F.col(id).alias("id"), F.coalesce(train, F.lit(False)).alias("train"), F.col(text).alias("text"))
    kind = given.schema["id"].dataType.simpleString()
    blocks = stored(given.mapInArrow(_blocks, f"ids array<{kind}>, train array<boolean>, sizes array<int>, codes array<int>, words array<string>, counts array<bigint>")
                    .withColumn("block", F.monotonically_increasing_id()), "blocks", GROUP_BLOCKS)
    words = blocks.select("block", F.posexplode(F.arrays_zip("words", "counts")).alias("code", "w")) \
                  .select("block", "code", F.col("w.words").alias("word"), F.col("w.counts").alias("n"))
    corpus = stored(words.groupBy("word").agg(F.sum("n").alias("n")), "vocabulary")
    ends = blocks.agg(F.sum(F.size(F.filter("train", lambda x: x)))).first()[0] or 0
    seen, different = corpus.where("n > 0").agg(F.sum("n"), F.count("*")).first()
    tokens, distinct = (seen or 0) + ends, different + (ends > 0)

    pieces = read_pieces(vocabulary)
    for _ in range(FIT_ROUNDS if ends else 0):
        expected = np.full(len(pieces.weights), PRIOR)
        expected[-1] += ends
        for row in corpus.where("n > 0").mapInArrow(_expect(spark.sparkContext.broadcast(pieces)), "piece long, n double") \
                         .groupBy("piece").agg(F.sum("n").alias("n")).collect():
            expected[row.piece] += row.n
        pieces = Pieces(pieces.keys, pieces.longest, np.log(expected / expected.sum()))
    scored = corpus.mapInArrow(_score(spark.sparkContext.broadcast(pieces)), "word string, n long, score double")

    end_score = float(pieces.weights[-1] / math.log(10))

    def base(n: np.ndarray) -> np.ndarray:
        return np.log10((n + 0.5) / (tokens + 0.5 * (distinct + 1)))

    def finish(left: pa.Table, right: pa.Table) -> pa.Table:
        size = right.num_rows
        counts, score = np.zeros(size), np.zeros(size)
        code = right["code"].to_numpy()
        counts[code], score[code] = right["n"].to_numpy(), right["score"].to_numpy()
        out = []
        for row in left.to_batches():
            for i in range(row.num_rows):
                codes, sizes = row["codes"][i].values.to_numpy(), row["sizes"][i].values.to_numpy()
                first = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
                known = sums(counts[codes] > 0, first) + (ends > 0)

                def per_text(values: np.ndarray, first: np.ndarray = first) -> np.ndarray:
                    full = np.flatnonzero(np.diff(first))
                    total = np.zeros(len(first) - 1)
                    if len(full):
                        total[full] = np.add.reduceat(values, first[full])
                    return total

                out.append(pa.table([row["ids"][i].values, row["train"][i].values, pa.array(sizes + 1, pa.int64()), pa.array(known, pa.int64()),
                                     pa.array(np.full(len(sizes), tokens), pa.int64()), pa.array(per_text(base(counts)[codes]) + base(np.array(ends))),
                                     pa.array(per_text(score[codes]) + end_score)], names))
        return pa.concat_tables(out)

    names = ["id", "train", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    back = words.select("block", "code", "word").join(scored, "word").select(F.col("block").alias("of_block"), "code", "n", "score")
    result = blocks.select("block", "ids", "train", "sizes", "codes").groupBy("block").cogroup(back.groupBy("of_block")).applyInArrow(
        finish, f"id {kind}, train boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return result.withColumnRenamed("id", id)


def document_log_probabilities(spark: SparkSession, base_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Log-probability of every document; a fifth of them is held out of training."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 1, F.lit(False))
    scored = score_texts(read_table(spark, base_dir, "documents"), ~held_out, vocabulary)
    return scored.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
