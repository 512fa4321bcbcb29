"""Rule-based cleaning that judges lines first and documents by what is left.

Each line is held against rules for running text, navigation and boilerplate.
Lines that fail one are removed, and a document that loses too much of its text
is rejected.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from pareto.llm.lines import Lines, measure_lines
from pareto.llm.tables import with_result
from pareto.llm.words import repeated, sums, text_slices
from pareto.sources.tables import read_table

#: A document is rejected if more of its characters than this share lie in failed lines.
MOST_LOST = 0.5
#: Lines with such words are page furniture, in any case and whatever else they say.
BOILERPLATE = re.compile(
    rb"(?i)\b(?:accept (?:all )?cookies|cookie (?:policy|settings)|privacy policy|terms of (?:use|service)|all rights reserved"
    rb"|enable javascript|javascript is (?:disabled|required)|sign in to continue|log ?in or register|subscribe to our newsletter"
    rb"|skip to (?:main )?content|back to top|click here|read more|share on (?:facebook|twitter)|add to cart)\b")


def failed_lines(data: np.ndarray, lines: Lines) -> np.ndarray:
    """Which lines fail a rule."""
    letters, words = np.maximum(lines.letters, 1), lines.words
    unpunctuated = (words >= 30) & (lines.stops == 0) & ~lines.closed
    navigation = (lines.bars >= 2) & (5 * lines.bars >= words)
    signs = (lines.symbols >= 3) & (3 * lines.symbols >= words)
    shouting = (lines.letters >= 12) & (10 * lines.upper >= 6 * letters)
    echoing = (words >= 6) & (2 * lines.echoes >= words)
    failed = unpunctuated | navigation | signs | shouting | echoing
    raw = data.tobytes()
    # Each text is searched on its own, as a word at its edge may go on in the next.
    for text in np.flatnonzero(np.diff(lines.first)):
        first, last = lines.first[text], lines.first[text + 1] - 1
        for match in BOILERPLATE.finditer(raw[lines.starts[first]:lines.ends[last]]):
            line = first + np.searchsorted(lines.starts[first:last + 1], lines.starts[first] + match.start(), side="right") - 1
            failed[line] |= words[line] < 30
    return failed


_RESULT = StructType([
    *(StructField(c, LongType()) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_failed_lines", "lost_chars", "line_chars")),
    StructField("keep", BooleanType()), StructField("clean", StringType())])


def _judge(most_lost: float, with_text: bool):
    def compute(column: pa.Array) -> pa.Array:
        parts = []
        for _, _, data, bounds in text_slices(column):
            lines = measure_lines(data, bounds)
            failed = failed_lines(data, lines)
            again = repeated(lines.hashes, lines.first)
            lost, chars = sums(lines.chars * failed, lines.first), sums(lines.chars, lines.first)
            clean: list[str | None] = [None] * (len(bounds) - 1)
            if with_text:
                left = np.flatnonzero(~failed)
                cuts = np.searchsorted(left, lines.first)
                clean = [b"\n".join(data[lines.starts[i]:lines.ends[i]].tobytes() for i in left[a:b]).decode() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            parts.append(pa.StructArray.from_arrays([pa.array(x) for x in (
                lines.text_words, lines.text_word_chars, lines.text_symbols, sums(again, lines.first) - _different(lines, again), lines.text_repeats,
                np.diff(lines.first), sums(failed, lines.first), lost, chars, lost <= most_lost * chars)] + [pa.array(clean, pa.string())], _RESULT.names))
        return pa.concat_arrays(parts)

    return compute


def _different(lines: Lines, again: np.ndarray) -> np.ndarray:
    """How many different repeated lines each text has."""
    text = np.repeat(np.arange(len(lines.first) - 1), np.diff(lines.first))[again]
    pairs = np.unique(np.stack([text.astype(np.uint64), lines.hashes[again]]), axis=1)
    return np.bincount(pairs[0].astype(np.int64), minlength=len(lines.first) - 1)


def clean_lines(docs: DataFrame, text: str = "text", keep: list[str] | None = None, name: str = "lines",
                most_lost: float = MOST_LOST, with_text: bool = True) -> DataFrame:
    """Adds struct column ``name``: counts of words, symbols and repetitions of
    the whole text, the lines and characters that fail a rule, ``keep`` (whether
    enough of the text is left) and ``clean`` (the lines left, if ``with_text``).

    Null and empty texts have no lines, lose nothing and are kept by the rules.
    Lines of white space only are dropped without counting as lost.
    """
    return with_result(docs, name, _RESULT, _judge(most_lost, with_text), text, keep)


def line_cleaning_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and verdict for every document; very short or repetitive ones fail too."""
    judged = clean_lines(read_table(spark, base_dir, "documents"), keep=["doc_id"], with_text=False)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "lines.*").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & F.col("keep")).alias("kept"), "n_lines", "n_failed_lines", "lost_chars")
