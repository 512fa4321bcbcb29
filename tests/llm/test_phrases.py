"""Phrase mining against a plain count of all runs of words.  The texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from pareto.llm.phrases import count_pairs, mine_phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_phrases(rows, least, top):
    counts, words = defaultdict(Counter), Counter()
    for text, language in rows:
        for clause in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            own = re.findall(r"[^\x20\x09]+", clause)
            words[language or "und"] += len(own)
            for size in (1, 2, 3):
                counts[language or "und"].update(tuple(own[i:i + size]) for i in range(len(own) - size + 1))
    out = []
    for language, f in counts.items():
        phrases = [p for p, a in f.items() if len(p) > 1 and a >= least]
        kept = []
        for p in phrases:
            if any(len(q) == 3 > len(p) and p in (q[:2], q[1:]) and 100 * f[q] >= 50 * f[p] for q in phrases):
                continue
            score, k = min((1_000_000 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            kept.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:top], 1):
            out.append((language, rank, phrase.decode(), -a, l, r, words[language], -score))
    return sorted(out)


def corpus():
    draw = random.Random(8)
    vocabulary = ["the", "of", "Alpha", "beta", "río", "東京", "x", "new york", "new york city", "red tape"] + [f"w{i}" for i in range(30)]
    rows = []
    for i in range(200):
        words = [draw.choice(vocabulary[:draw.choice([6, 40])]) for _ in range(draw.choice([0, 1, 2, 30, 60]))]
        rows.append((draw.choice([" ", " ", "\t ", ", ", ".\n"]).join(words), draw.choice(["en", "en", "de", None, "und"])))
    return [*rows, (None, "en"), ("", "fr"), ("the the the the " * 400, "en"), ("Ω.the,of!", "en"), *rows[:5]]


@pytest.mark.parametrize("ranked", [1 << 20, 12, 0])
def test_phrases_match_plain_count(spark, ranked):
    rows = corpus()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, language string, code int").repartition(4)
    found = mine_phrases(docs, least=5, top=40, ranked=ranked)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == plain_phrases(rows, 5, 40)


def test_no_texts(spark):
    assert mine_phrases(spark.createDataFrame([], "text string, lang string")).collect() == []


def test_dense_and_sparse_tiles_count_alike():
    draw = np.random.default_rng(2)
    left, right = (np.minimum(draw.zipf(1.4, 5000) - 1, 90) for _ in range(2))
    right[::50] = -7  # a frequent unit without a rank
    want = Counter(zip(left.tolist(), right.tolist()))
    for side in (2, 8, 1000):
        assert {(a, b): n for a, b, n in zip(*(x.tolist() for x in count_pairs(left, right, side)))} == want
