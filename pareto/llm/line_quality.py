"""Document quality from a linear-chain conditional random field over lines.

The field labels every line of a document good or bad.  A line's own measures
and those of its neighbours speak for a label, and so do the labels next to it.
Only documents are labelled for training, so lines begin with their document's
label, and lines of bad documents that look good are then relabelled.  A
document's quality follows from its lines' marginal probabilities, weighted by
length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from pareto.llm.lines import Lines, measure_lines
from pareto.llm.tables import with_result
from pareto.llm.words import sums, text_slices
from pareto.sources.tables import read_table

#: The model is fitted on at most so many labelled documents, those with the least
#: hashes among the ones of at most so many characters.
TRAINING_DOCUMENTS, TRAINING_CHARS = 2_000, 100_000
ROUNDS, STEPS = 3, 120
MEASURES = 10


def line_features(lines: Lines) -> np.ndarray:
    """Measures of each line and of the lines before and after it in its text."""
    words, letters, chars = (np.maximum(x, 1) for x in (lines.words, lines.letters, lines.chars))
    own = np.stack([
        np.minimum(np.log1p(lines.words) / 5, 2), lines.upper / letters, np.minimum(lines.symbols / words, 2), np.minimum(lines.bars / words, 1),
        np.minimum(lines.bangs / words, 2), np.minimum(lines.stops / words * 5, 2), lines.closed, lines.echoes / words, lines.repeats / words,
        letters / chars], axis=1)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    edges = lines.first[:-1][np.diff(lines.first) > 0]
    before[edges] = 0
    after[np.append(edges[1:], len(own))[:len(edges)] - 1] = 0
    first, last = np.zeros(len(own)), np.zeros(len(own))
    first[edges] = 1
    last[np.append(edges[1:], len(own))[:len(edges)] - 1] = 1
    return np.column_stack([own, before, after, first, last, np.ones(len(own))])


def marginals(score: np.ndarray, first: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and expected counts of each pair of
    neighbouring labels.

    ``score`` is each line's log-odds of being good, ``change[a, b]`` the log
    weight of label b after label a.  All texts advance together, line by line.
    """
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    start, length = first[:-1][order], length[order]
    emit = np.stack([np.zeros(len(score)), score], axis=1)
    forward, backward = emit.copy(), np.zeros_like(emit)
    longest = int(length[0]) if len(length) else 0
    active = np.searchsorted(-length, -np.arange(longest), side="left")  # texts with more lines than this
    for t in range(1, longest):
        at = start[:active[t]] + t
        forward[at] += np.logaddexp(forward[at - 1, :1] + change[0], forward[at - 1, 1:] + change[1])
    for t in range(longest - 1, 0, -1):
        at = start[:active[t]] + t
        after = backward[at] + emit[at]
        backward[at - 1] = np.logaddexp(change[:, 0] + after[:, :1], change[:, 1] + after[:, 1:])
    both = forward + backward
    whole = np.logaddexp(both[:, 0], both[:, 1])
    inner = np.ones(len(score), bool)
    inner[first[:-1][np.diff(first) > 0]] = False
    at = np.flatnonzero(inner)
    pair = forward[at - 1][:, :, None] + change + (emit[at] + backward[at])[:, None, :] - whole[at][:, None, None]
    return np.exp(both[:, 1] - whole), np.exp(pair).sum(axis=0)


@dataclass
class LineField:
    """Weights of the field, and how a document's lines make its score."""

    weights: np.ndarray
    change: np.ndarray
    slope: float
    offset: float

    def document_scores(self, lines: Lines) -> tuple[np.ndarray, np.ndarray]:
        """Score of each text, and its number of bad lines.  Texts without lines score 0.5 before calibration."""
        good, _ = marginals(line_features(lines) @ self.weights, lines.first, self.change)
        share = weighted_share(good, lines.chars, lines.first)
        return 1 / (1 + np.exp(-(self.slope * _logit(share) + self.offset))), sums(good < 0.5, lines.first)


def _logit(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 0.001, 0.999)
    return np.log(p / (1 - p))


def weighted_share(good: np.ndarray, chars: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Share of each text that is good, by the length of its lines."""
    total = np.concatenate([[0], np.cumsum(good * chars)])
    whole = sums(chars, first)
    return np.where(whole > 0, (total[first[1:]] - total[first[:-1]]) / np.maximum(whole, 1), 0.5)


def _ascend(params: np.ndarray, gradient, steps: int, rate: float = 0.1) -> np.ndarray:
    """Adam."""
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for k in range(1, steps + 1):
        g = gradient(params)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        params = params + rate * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-8)
    return params


def fit_line_field(texts: pa.Array, labels: np.ndarray) -> LineField:
    """Fit the field on labelled texts (1 is good).  Without texts of both
    labels, the score is their share of good ones, or 0.5 without any."""
    if len(np.unique(labels)) < 2:
        share = np.clip(labels.mean(), 0.01, 0.99) if len(labels) else 0.5
        return LineField(np.zeros(3 * MEASURES + 3), np.zeros((2, 2)), 0.0, float(np.log(share / (1 - share))))
    features, chars, counts = [], [], []
    for _, _, data, bounds in text_slices(texts):
        lines = measure_lines(data, bounds)
        features.append(line_features(lines))
        chars.append(lines.chars)
        counts.append(np.diff(lines.first))
    features, chars, counts = (np.concatenate(x) for x in (features, chars, counts))
    first = np.concatenate([[0], np.cumsum(counts)])
    label = np.repeat(labels, counts).astype(float)
    inner = np.ones(len(label), bool)
    inner[first[:-1][counts > 0]] = False
    at = np.flatnonzero(inner)
    params = np.zeros(features.shape[1] + 4)
    bad = np.repeat(labels == 0, counts)
    for _ in range(ROUNDS):
        seen = np.array([[((label[at - 1] == a) & (label[at] == b)).sum() for b in (0, 1)] for a in (0, 1)])

        def gradient(p: np.ndarray, label=label, seen=seen) -> np.ndarray:
            good, pairs = marginals(features @ p[:-4], first, p[-4:].reshape(2, 2))
            return np.concatenate([features.T @ (label - good), (seen - pairs).ravel()]) / len(label) - 0.001 * p

        params = _ascend(params, gradient, STEPS)
        good, _ = marginals(features @ params[:-4], first, params[-4:].reshape(2, 2))
        label = np.where(bad, good > 0.5, 1.0).astype(float)
    share = _logit(weighted_share(good, chars, first))

    def calibration(p: np.ndarray) -> np.ndarray:
        error = labels - 1 / (1 + np.exp(-(p[0] * share + p[1])))
        return np.array([(error * share).mean(), error.mean()]) - 0.001 * p

    slope, offset = _ascend(np.array([1.0, 0.0]), calibration, 400)
    return LineField(params[:-4], params[-4:].reshape(2, 2), float(slope), float(offset))


def score_quality(docs: DataFrame, model: LineField, text: str = "text", keep: list[str] | None = None,
                  name: str = "quality") -> DataFrame:
    """Adds struct column ``name``: ``score`` (0 to 1, higher is better), and the
    number of lines and of bad lines.  Null and empty texts get the score of a
    document that is half good."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def compute(column: pa.Array) -> pa.Array:
        parts = []
        for _, _, data, bounds in text_slices(column):
            lines = measure_lines(data, bounds)
            score, bad = sent.value.document_scores(lines)
            parts.append(pa.StructArray.from_arrays([pa.array(score), pa.array(np.diff(lines.first)), pa.array(bad)], _RESULT.names))
        return pa.concat_arrays(parts)

    return with_result(docs, name, _RESULT, compute, text, keep)


_RESULT = StructType([StructField("score", DoubleType()), StructField("n_lines", LongType()), StructField("n_bad_lines", LongType())])


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, whose labels are never learnt."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(5)) == 0, F.lit(False))


def fit_on_documents(docs: DataFrame, labels: DataFrame) -> LineField:
    """Fit on a bounded sample of the labelled documents that are not held out."""
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))) \
                  .select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "quality").limit(TRAINING_DOCUMENTS)
    sample = docs.select("doc_id", "text").where(F.coalesce(F.length("text"), F.lit(0)) <= TRAINING_CHARS) \
                 .join(F.broadcast(known), "doc_id") \
                 .orderBy(F.xxhash64("doc_id"), "text", "quality").limit(TRAINING_DOCUMENTS).toArrow()
    return fit_line_field(sample["text"].combine_chunks(), sample["quality"].to_numpy())


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labelled ones."""
    docs = read_table(spark, base_dir, "documents")
    scored = score_quality(docs, fit_on_documents(docs, read_table(spark, base_dir, "labels")), keep=["doc_id"])
    score = F.col("quality.score")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"),
                         (score >= 0.3).cast("int").alias("predicted"), "quality.n_lines", "quality.n_bad_lines")
