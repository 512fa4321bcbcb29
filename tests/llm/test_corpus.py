"""Text corpus operators against brute force, on small rows that include odd ones.

All texts, addresses, numbers and keys here are made up for the tests.
"""

from __future__ import annotations

import random
import re

import pytest
from pareto.llm.components import connected_components
from pareto.llm.decontamination import find_benchmark_text
from pareto.llm.host_reputation import RULES, filter_pages, host_reputation
from pareto.llm.licenses import LICENSES, detect, detect_licenses
from pareto.llm.line_cleaning import clean_lines
from pareto.llm.line_quality import fit_line_field, score_quality
from pareto.llm.near_duplicates import near_duplicates, trees_for
from pareto.llm.personal_data import find_personal_data
from pareto.llm.source_mixing import mix_sources, three_one_two

SCHEMA = "doc_id long, text string, source string"
VOCABULARY = [f"{a}{b}{c}" for a in "bdfgklmn" for b in ("an", "eri", "ol", "ust") for c in ("a", "et", "ingo", "or")]


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(VOCABULARY) for _ in range(words))


def by_id(df, *columns):
    return {r[0]: r[1:] if len(columns) > 1 else r[1] for r in df.select("doc_id", *columns).collect()}


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def test_near_duplicates_match_all_pairs(spark):
    texts = [prose(1, 200), "Two words", "two  WORDS", "", None, " \n ", prose(2, 60)]
    for i in range(12):
        words = texts[i % 2 * 6].split()
        words[7 * i % 50] = "changed"
        texts.append(" ".join(words))
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(near_duplicates(docs), "n_shingles", "component_id", "kept")
    assert found == {i: (len(sets[i]), group[i], group[i] == i) for i in range(len(texts))}


def test_enough_trees_for_pairs_that_must_share_a_root():
    meets = 0.85 * (1.5 * 0.85 - 1) / (0.5 * 0.85 ** 2)
    assert (1 - meets) ** trees_for(0.99999, 0.85) <= 1e-5


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 101)], "a long, b long")
    assert dict(connected_components(links).collect()) == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def word_edits(a: list[str], b: list[str]) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_benchmark_windows_are_found_whole(spark):
    item = prose(11, 20)
    near = " ".join(item.split()[:12])
    rows = [(1, f"before {item.upper()} after", "a"), (2, near, "a"), (3, "short item!", "a"), (4, None, "a")]
    items = spark.createDataFrame([("x", item), ("y", "Short, item"), ("z", None), ("x", item)], "item_id string, text string")
    found = by_id(find_benchmark_text(spark.createDataFrame(rows, SCHEMA), items), "found.n_words", "found.n_hit", "found.items")
    assert found == {1: (22, 20, ["x"]), 2: (12, 0, []), 3: (2, 2, ["y"]), 4: (0, 0, [])}


def test_personal_data_by_form_and_by_context(spark):
    keys = [f"{random.Random(i).getrandbits(160):040x}" for i in range(12)]
    rows = [(i, f'{prose(i, 9)} token = "{k}" {prose(i + 50, 5)}', "a") for i, k in enumerate(keys)]
    rows += [(20, 'Éa token = "AB-1234567"', "a"), (21, "x 010.1.2.255, 1.2.3.256 and a@b.c_d@e.f", "a"), (22, "4111 1111 1111 1111 or +1 (555) 555-0100", "a"), (23, None, "a")]
    found = by_id(find_personal_data(spark.createDataFrame(rows, SCHEMA)), "personal.formed", "personal.learnt")
    assert [tuple(x) for x in found[20][1]] == [("key", 12, 22)]
    assert [tuple(x) for x in found[21][0]] == [("email", 29, 34), ("email", 34, 40), ("ip", 2, 13)]
    assert [tuple(x) for x in found[22][0]] == [("card", 0, 19), ("phone", 23, 40)]
    assert found[23] == ([], [])


def test_mix_reaches_targets_and_reruns_agree(spark):
    rows = [(i, prose(i, 5 + i % 40), "abc"[i % 7 % 3]) for i in range(300)] + [(900, None, None), (901, "one", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    first, again = (mix_sources(docs, three_one_two).select("doc_id", "source", "mix.*").toPandas() for _ in range(2))
    assert first.astype(str).equals(again.astype(str))
    assert (first.taken <= 2 * first["size"]).all()
    taken = first.groupby("source", dropna=False).agg({"taken": "sum", "target": "first"})
    assert ((taken.taken - taken.target).abs() <= 1).all()


def test_longest_rule_wins_and_odd_urls_have_no_host(spark):
    urls = ["https://A.Example.org/en/10?q", "http://example.org/fr/", "ftp://x.com/de/a", "x.com/de/", None, "http://shop.com"]
    pages = spark.createDataFrame(list(enumerate(urls)), "doc_id long, url string")
    found = by_id(filter_pages(pages, RULES), "judged.host", "judged.path", "judged.rule")
    assert found == {0: ("a.example.org", "/en/10", "example.org/en/1"), 1: ("example.org", "/fr/", "org/"), 2: ("x.com", "/de/a", "com/de/"),
                     3: ("", "", None), 4: ("", "", None), 5: ("shop.com", "", None)}


def test_domains_below_a_suffix_of_two_labels_are_apart(spark):
    rows = [("a.fine.co.uk", 100, 100), ("b.fine.co.uk", 0, 0), ("a.poor.co.uk", 100, 0), ("b.poor.co.uk", 0, 0), ("co.uk", 0, 0)]
    found = {r.host: r.reputation for r in host_reputation(spark.createDataFrame(rows, "host string, n long, good long")).collect()}
    assert len(found) == 5 and found["b.fine.co.uk"] > found["b.poor.co.uk"]


def test_quality_tells_prose_from_junk(spark):
    import numpy as np
    import pyarrow as pa

    good = ["\n".join(prose(10 * i + j, 12).capitalize() + "." for j in range(6)) for i in range(40)]
    bad = ["\n".join(prose(10 * i + j, 12).upper().replace(" ", "!! ") for j in range(6)) for i in range(100, 140)]
    model = fit_line_field(pa.array(good[:30] + bad[:30]), np.array([1] * 30 + [0] * 30))
    rows = [(i, t, "a") for i, t in enumerate(good[30:] + bad[30:])] + [(90, None, "a"), (91, "", "a")]
    score = by_id(score_quality(spark.createDataFrame(rows, SCHEMA), model), "quality.score")
    assert min(score[i] for i in range(10)) > 0.5 > max(score[i] for i in range(10, 20))
    assert 0 <= score[90] == score[91] <= 1


def test_license_phrases_and_line_counts(spark):
    text = "Released under the MIT\nLicense. CC-BY-NC too.\n\nCC-BY-NC too."
    docs = spark.createDataFrame([(1, text, "a"), (2, None, "a")], SCHEMA)
    found = by_id(detect_licenses(docs), "licenses.n_words", "licenses.phrases")
    assert found[1][0] == 13 and [tuple(p) for p in found[1][1]] == [("mit", 1), ("cc-by-nc", 5), ("cc-by-nc", 9)]
    lines = by_id(clean_lines(docs), "lines.n_words", "lines.n_dup_lines")
    assert lines == {1: (9, 0), 2: (0, 0)}


def test_every_license_is_found_by_its_address_alone():
    for label, _, _, address in LICENSES:
        link = re.sub(r"\(\?:[^()]*\)\?", "", address).replace("[cs]", "s").replace("\\", "")
        assert label in [rule.label for _, _, rule in detect(f"see {link}".encode())], link


@pytest.mark.parametrize("text, label", [
    ("released under gplv3", "gpl-3"), ("gplv2", "gpl-2"), ("lgplv2.1", "lgpl-2.1"), ("agplv3", "agpl-3"), ("mit no attribution", "mit-0"),
    ("cc0", "cc0"), ("cc-by-sa", "cc-by-sa"), ("released under the mozilla public\n        license,\n        version 2.0", "mpl-2"),
    ("released\n     under the   \n     isc license", "isc")])
def test_license_names_however_written(text, label):
    assert [(start, end, rule.label) for start, end, rule in detect(text.encode())] == [(0, len(text), label)]
