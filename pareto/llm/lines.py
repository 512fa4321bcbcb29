"""Measures of the lines of whole texts, for rules and classifiers that judge lines."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from pareto.llm.words import LINES, TOKENS, hash_spans, repeated, spans, windows

SYMBOLS = b"#*$%&|<>"
SENTENCE_ENDS = b".!?:;\"')"


def _bytes(wanted: bytes | range) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(wanted)] = True
    return table


#: Bytes that begin a character; the others go on with one.
CHARACTER = ~_bytes(range(0x80, 0xC0))
UPPER = _bytes(range(ord("A"), ord("Z") + 1))
LETTER = UPPER | _bytes(range(ord("a"), ord("z") + 1)) | _bytes(range(0xC0, 0x100))


@dataclass
class Lines:
    """The lines with a word of some texts, and the words of these texts."""

    first: np.ndarray  # index of each text's first line, and the number of lines
    hashes: np.ndarray
    starts: np.ndarray  # first byte, and byte after the last
    ends: np.ndarray
    chars: np.ndarray
    letters: np.ndarray
    upper: np.ndarray
    symbols: np.ndarray
    bars: np.ndarray
    bangs: np.ndarray
    stops: np.ndarray
    closed: np.ndarray  # whether the line ends as a sentence does
    words: np.ndarray
    echoes: np.ndarray  # words equal to the word before them
    repeats: np.ndarray  # words in three-word windows that the text repeats
    text_words: np.ndarray  # of each text
    text_word_chars: np.ndarray
    text_symbols: np.ndarray
    text_repeats: np.ndarray


def measure_lines(data: np.ndarray, bounds: np.ndarray) -> Lines:
    starts, ends, first = spans(data, bounds, LINES)
    word_starts, word_ends, first_word = spans(data, bounds, TOKENS)
    hashes = hash_spans(data, word_starts, word_ends, TOKENS)
    in_line = np.searchsorted(word_starts, np.append(starts, len(data)))
    filled = np.diff(in_line) > 0

    def per_line(table: np.ndarray) -> np.ndarray:
        return np.add.reduceat(table[data], starts, dtype=np.int64)[filled] if len(starts) else np.zeros(0, np.int64)

    def total(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
        run = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return run[at[1:]] - run[at[:-1]]

    echo = np.zeros(len(hashes), bool)
    echo[1:] = hashes[1:] == hashes[:-1]
    echo[first_word[first_word < len(echo)]] = False  # the word before is another text's
    three, begin = windows(hashes, first_word, 3)
    again = repeated(three, begin)
    # Windows of texts with fewer than three words can't repeat, so a window's words are whole.
    at = np.flatnonzero(again)
    text = np.searchsorted(begin, at, side="right") - 1
    place = at - begin[text] + first_word[text]
    often = np.zeros(len(hashes), bool)
    for j in range(3):
        often[place + j] = True
    visible = TOKENS != 0
    characters = np.concatenate([[0], np.cumsum((CHARACTER & visible)[data], dtype=np.int64)])
    signs = np.concatenate([[0], np.cumsum(_bytes(SYMBOLS)[data], dtype=np.int64)])
    last = word_ends[np.maximum(in_line[1:][filled] - 1, 0)] - 1
    kept = np.concatenate([[0], np.cumsum(filled)])
    return Lines(
        first=kept[first], hashes=hash_spans(data, starts, ends, LINES)[filled], starts=starts[filled], ends=ends[filled],
        chars=per_line(CHARACTER & (LINES != 0)), letters=per_line(LETTER), upper=per_line(UPPER), symbols=per_line(_bytes(SYMBOLS)),
        bars=per_line(_bytes(b"|")), bangs=per_line(_bytes(b"!")), stops=per_line(_bytes(b".?")), closed=_bytes(SENTENCE_ENDS)[data[last]],
        words=np.diff(in_line)[filled], echoes=total(echo, in_line)[filled], repeats=total(often, in_line)[filled],
        text_words=np.diff(first_word), text_word_chars=characters[bounds[1:]] - characters[bounds[:-1]],
        text_symbols=signs[bounds[1:]] - signs[bounds[:-1]], text_repeats=total(often, first_word))
