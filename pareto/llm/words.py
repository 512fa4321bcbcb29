"""Words, shingles and lines of whole Arrow text columns, as NumPy arrays.

Texts are read as UTF-8 bytes.  A *span* is a maximal run of bytes of one kind
inside one text: a word or a line.  Spans are found and hashed for many texts
at once, a few megabytes at a time, so memory does not grow with the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000
SPANS_AT_ONCE = 65_536


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that sums and comparisons of them act as if random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def constants(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd 64-bit numbers."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)) | np.uint64(1)


def _kind(outside: set[int], fold: bool) -> np.ndarray:
    """A 64-bit code per byte; zero for bytes outside spans.  ``fold`` gives
    the ASCII capitals the codes of their small letters."""
    codes = constants(256, 1)
    if fold:
        codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    codes[list(outside)] = 0
    return codes


WHITE = {0x20, *range(0x09, 0x0E)}
#: Everything between white space, with and without regard to case.
TOKENS = _kind(WHITE, fold=False)
FOLDED_TOKENS = _kind(WHITE, fold=True)
#: Runs of ASCII letters and digits and of all non-ASCII characters.
FOLDED_WORDS = _kind({*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)}, fold=True)
#: Words between spaces, tabs and the marks that end a clause or a line.
CLAUSE_ENDS = {*b".,;:!?", *range(0x0A, 0x0E)}
FOLDED_CLAUSE_WORDS = _kind({0x20, 0x09, *CLAUSE_ENDS}, fold=True)
LINES = _kind({0x0A}, fold=False)

_LOW = np.cumprod(np.full(65_536, 0x9E3779B97F4A7C15 | 1, np.uint64)) * np.uint64(0x2545F4914F6CDD1D)


def text_slices(column: pa.Array, budget: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Rows ``lo`` to ``hi``, their bytes, and where each text begins and ends.

    Nulls are empty texts.  A slice holds one text, however long, or several of
    ``budget`` bytes together.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if not n:
        return
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    lo = 0
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(bounds, bounds[lo] + budget, side="right")) - 1)
        yield lo, hi, data[bounds[lo]:bounds[hi]], bounds[lo:hi + 1] - bounds[lo]
        lo = hi


def spans(data: np.ndarray, bounds: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each span, and the index of each text's first span
    (with one entry more, the number of spans)."""
    inside = (codes != 0)[data]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    before[bounds[:-1][bounds[:-1] < len(data)]] = False
    after[bounds[1:][bounds[1:] > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, bounds)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every span's bytes."""
    out = np.empty(len(starts), np.uint64)
    for a in range(0, len(starts), SPANS_AT_ONCE):
        s, end = starts[a:a + SPANS_AT_ONCE], int(ends[min(a + SPANS_AT_ONCE, len(starts)) - 1])
        values = codes[data[s[0]:end]]
        place = np.arange(s[0], end) - np.repeat(s, np.diff(np.append(s, end)))
        if len(place) > 65_536 and place.max() > 65_535:
            values *= constants(int(place.max() >> 16) + 1, 2)[place >> 16]
            place &= 65_535
        values *= _LOW[place]
        out[a:a + SPANS_AT_ONCE] = np.add.reduceat(values, s - s[0])
    return mix(out)


def hash_words(data: np.ndarray, bounds: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the index of each text's first word."""
    starts, ends, first = spans(data, bounds, codes)
    return hash_spans(data, starts, ends, codes), first


def windows(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` consecutive words, and the index of each
    text's first run.  A text of fewer words, but not none, has one run: all of it."""
    length = np.diff(first)
    count = np.where(length >= size, length - size + 1, length > 0)
    begin = np.concatenate([[0], np.cumsum(count)])
    factors = constants(size, 3)
    full = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for j in range(size):
        full += words[j:j + len(full)] * factors[j]
    place = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], count)
    short = np.flatnonzero((length > 0) & (length < size))
    whole = place < len(full)
    out = np.zeros(len(place), np.uint64)
    out[whole] = full[place[whole]]
    for k in range(1, size):
        at = short[length[short] == k]
        total = np.full(len(at), k, np.uint64)
        for j in range(k):
            total += words[first[at] + j] * factors[j]
        out[begin[at]] = total
    return mix(out), begin


def repeated(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Which values occur twice or more in their text."""
    if not len(values):
        return np.zeros(0, bool)
    text = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    own = mix(values + text * np.uint64(0x9E3779B97F4A7C15))
    order = np.sort(own)
    twice = np.unique(order[1:][order[1:] == order[:-1]])
    if not len(twice):
        return np.zeros(len(values), bool)
    return is_in(own, twice)


def is_in(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which values are among the sorted ``wanted``; most are not, which a
    small bit table shows without a search."""
    bits = np.uint64(64 - 20)
    seen = np.zeros(1 << 20, bool)
    seen[wanted >> bits] = True
    maybe = np.flatnonzero(seen[values >> bits])
    found = np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(wanted, values[maybe]), len(wanted) - 1)
    found[maybe[wanted[at] == values[maybe]]] = True
    return found


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the values of each text; 0 for texts without any."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[first[1:]] - total[first[:-1]]


def lists(values: pa.Array, counts: np.ndarray) -> pa.Array:
    """A list column from its flattened values."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), values)
