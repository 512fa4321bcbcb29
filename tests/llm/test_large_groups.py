"""Groups of near copies that are larger than what a node compares at once."""

from __future__ import annotations

import random

from pareto.llm import near_duplicates as nd


def shingles(text: str) -> set[tuple[str, ...]]:
    words = text.split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def test_a_large_group_and_its_strays_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(nd, "NODE_SETS", 16)
    draw = random.Random(4)
    base = [f"w{draw.randrange(5000)}" for _ in range(150)]
    texts = []
    for i in range(240):
        words = list(base)
        for at in draw.sample(range(150), draw.choice([0, 1, 2, 3, 4, 8])):  # some copies are too far from most others
            words[at] = f"x{i}"
        texts.append(" ".join(words))
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if 100 * len(a & sets[j]) >= 85 * len(a | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert 2 < len(set(group)) < 120
    found = nd.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(group))
