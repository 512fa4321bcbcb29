"""License detection with ordered signature rules.

Hundreds of signatures, one for each license and way of naming it, are held
against a text.  A rule is tried only if the text has one of the rule's keywords.  Where
detections overlap, the one with the better rule stays; one inside another goes.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from pareto.llm.lines import CHARACTER
from pareto.llm.tables import with_result
from pareto.llm.words import FOLDED_WORDS, hash_spans, lists, spans, text_slices
from pareto.sources.tables import read_table

#: Label, SPDX identifiers, pattern of the name as prose gives it, and web address; names
#: are in small letters, and a space stands for any run of spaces, dashes and commas.
LICENSES = [
    ("mit", ["MIT"], r"(?:mit|expat) licen[cs]e", r"opensource\.org/licenses/mit"),
    ("mit-0", ["MIT-0"], r"mit no attribution(?: licen[cs]e)?", r"opensource\.org/licenses/mit-0"),
    ("apache-2", ["Apache-2.0"], r"apache(?: software)? licen[cs]e (?:version |v)?2(?:\.0)?", r"apache\.org/licenses/license-2\.0"),
    ("apache-1.1", ["Apache-1.1"], r"apache(?: software)? licen[cs]e (?:version |v)?1\.1", r"apache\.org/licenses/license-1\.1"),
    ("bsd-2", ["BSD-2-Clause"], r"(?:2|two) clause bsd licen[cs]e|simplified bsd licen[cs]e", r"opensource\.org/licenses/bsd-2-clause"),
    ("bsd-3", ["BSD-3-Clause"], r"(?:3|three) clause bsd licen[cs]e|(?:new|modified|revised) bsd licen[cs]e", r"opensource\.org/licenses/bsd-3-clause"),
    ("bsd-4", ["BSD-4-Clause"], r"(?:4|four) clause bsd licen[cs]e|original bsd licen[cs]e", r"spdx\.org/licenses/bsd-4-clause"),
    ("bsd", ["0BSD"], r"bsd licen[cs]e", r"opensource\.org/licenses/0bsd"),
    ("gpl-2", ["GPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later"], r"(?:gnu )?(?:general public licen[cs]e|gpl) ?(?:version |v)?2(?:\.0)?", r"gnu\.org/licenses/(?:old-licenses/)?gpl-2\.0"),
    ("gpl-3", ["GPL-3.0", "GPL-3.0-only", "GPL-3.0-or-later"], r"(?:gnu )?(?:general public licen[cs]e|gpl) ?(?:version |v)?3(?:\.0)?", r"gnu\.org/licenses/gpl-3\.0"),
    ("lgpl-2.1", ["LGPL-2.1", "LGPL-2.1-only", "LGPL-2.1-or-later"], r"(?:gnu )?(?:lesser general public licen[cs]e|lgpl) ?(?:version |v)?2\.1", r"gnu\.org/licenses/(?:old-licenses/)?lgpl-2\.1"),
    ("lgpl-3", ["LGPL-3.0", "LGPL-3.0-only", "LGPL-3.0-or-later"], r"(?:gnu )?(?:lesser general public licen[cs]e|lgpl) ?(?:version |v)?3(?:\.0)?", r"gnu\.org/licenses/lgpl-3\.0"),
    ("agpl-3", ["AGPL-3.0", "AGPL-3.0-only", "AGPL-3.0-or-later"], r"(?:gnu )?(?:affero general public licen[cs]e|agpl) ?(?:version |v)?3(?:\.0)?", r"gnu\.org/licenses/agpl-3\.0"),
    ("gfdl", ["GFDL-1.2", "GFDL-1.3"], r"gnu free documentation licen[cs]e", r"gnu\.org/licenses/fdl"),
    ("mpl-1.1", ["MPL-1.1"], r"mozilla public licen[cs]e (?:version |v)?1\.1", r"mozilla\.org/mpl/1\.1"),
    ("mpl-2", ["MPL-2.0"], r"mozilla public licen[cs]e (?:version |v)?2(?:\.0)?", r"mozilla\.org/(?:en-us/)?mpl/2\.0"),
    ("epl-1", ["EPL-1.0"], r"eclipse public licen[cs]e (?:version |v)?1(?:\.0)?", r"eclipse\.org/legal/epl-v10"),
    ("epl-2", ["EPL-2.0"], r"eclipse public licen[cs]e (?:version |v)?2(?:\.0)?", r"eclipse\.org/legal/epl-2\.0"),
    ("eupl-1.2", ["EUPL-1.2"], r"european union public licen[cs]e", r"joinup\.ec\.europa\.eu/software/page/eupl"),
    ("cddl-1", ["CDDL-1.0"], r"common development and distribution licen[cs]e", r"opensource\.org/licenses/cddl-1\.0"),
    ("artistic-2", ["Artistic-2.0"], r"artistic licen[cs]e (?:version |v)?2(?:\.0)?", r"opensource\.org/licenses/artistic-2\.0"),
    ("bsl-1", ["BSL-1.0"], r"boost software licen[cs]e", r"boost\.org/license_1_0"),
    ("isc", ["ISC"], r"isc licen[cs]e", r"opensource\.org/licenses/isc"),
    ("zlib", ["Zlib"], r"zlib licen[cs]e", r"opensource\.org/licenses/zlib"),
    ("unlicense", ["Unlicense"], r"the unlicense|free and unencumbered software released into the public domain", r"unlicense\.org"),
    ("wtfpl", ["WTFPL"], r"do what the fuck you want to public licen[cs]e", r"wtfpl\.net"),
    ("python-2", ["PSF-2.0", "Python-2.0"], r"python software foundation licen[cs]e", r"docs\.python\.org/3/license"),
    ("postgresql", ["PostgreSQL"], r"postgresql licen[cs]e", r"postgresql\.org/about/licen[cs]e"),
    ("ofl-1.1", ["OFL-1.1"], r"sil open font licen[cs]e", r"scripts\.sil\.org/ofl"),
    ("odbl", ["ODbL-1.0"], r"open (?:data commons open )?database licen[cs]e", r"opendatacommons\.org/licenses/odbl"),
    ("odc-by", ["ODC-By-1.0"], r"open data commons attribution licen[cs]e", r"opendatacommons\.org/licenses/by"),
    ("pddl", ["PDDL-1.0"], r"public domain dedication and licen[cs]e", r"opendatacommons\.org/licenses/pddl"),
    ("cc0", ["CC0-1.0"], r"cc0|creative commons zero", r"creativecommons\.org/publicdomain/zero"),
    ("cc-by", ["CC-BY-3.0", "CC-BY-4.0"], r"(?:cc|creative commons) (?:by|attribution)", r"creativecommons\.org/licenses/by/"),
    ("cc-by-sa", ["CC-BY-SA-3.0", "CC-BY-SA-4.0"], r"(?:cc|creative commons) (?:by sa|attribution share ?alike)", r"creativecommons\.org/licenses/by-sa/"),
    ("cc-by-nd", ["CC-BY-ND-4.0"], r"(?:cc|creative commons) (?:by nd|attribution no ?deriv(?:ative)?s?)", r"creativecommons\.org/licenses/by-nd/"),
    ("cc-by-nc", ["CC-BY-NC-3.0", "CC-BY-NC-4.0"], r"(?:cc|creative commons) (?:by nc|attribution non ?commercial)", r"creativecommons\.org/licenses/by-nc/"),
    ("cc-by-nc-sa", ["CC-BY-NC-SA-4.0"], r"(?:cc|creative commons) (?:by nc sa|attribution non ?commercial share ?alike)", r"creativecommons\.org/licenses/by-nc-sa/"),
    ("cc-by-nc-nd", ["CC-BY-NC-ND-4.0"], r"(?:cc|creative commons) (?:by nc nd|attribution non ?commercial no ?deriv(?:ative)?s?)", r"creativecommons\.org/licenses/by-nc-nd/"),
    ("all-rights-reserved", ["LicenseRef-Proprietary"], r"all rights reserved", r"licenses/proprietary"),
]
#: Sentences by which a license's own text or its notice in a file is known, in small letters.
#: A space stands for anything but letters and digits, as comment marks may stand between the words.
SENTENCES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("bsl-1", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("bsd-3", "may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("bsd-4", "all advertising materials mentioning features or use of this software must display the following acknowledgement"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("postgresql", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("zlib", "in no event will the authors be held liable for any damages arising from the use of this software"),
    ("apache-2", "you may not use this file except in compliance with the license"),
    ("gpl-2", "gnu general public license as published by the free software foundation either version 2"),
    ("gpl-3", "gnu general public license as published by the free software foundation either version 3"),
    ("lgpl-2.1", "gnu lesser general public license as published by the free software foundation either version 2 1"),
    ("lgpl-3", "gnu lesser general public license as published by the free software foundation either version 3"),
    ("agpl-3", "gnu affero general public license as published by the free software foundation either version 3"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("wtfpl", "everyone is permitted to copy and distribute verbatim or modified copies of this license document and changing it is allowed as long as the name is changed"),
    ("cc0", "has waived all copyright and related or neighboring rights"),
]
#: Ways of putting a license's name, from the surest to the weakest, and their confidence.
NOTICES = [
    (r"(?:licen[cs]ed|released|distributed|available|published|provided) under (?:the )?(?:terms of )?(?:the |an? )?(?:{})", 1.0),
    (r"(?:subject to|governed by|covered by|under) (?:the )?(?:terms (?:and conditions )?of )?(?:the |an? )?(?:{})", 0.9),
    (r"licen[cs]e ?(?::|is|=) ?(?:the |an? )?(?:{})", 0.9),
    (r"(?:{})", 0.6),
]
#: Phrases that always count, as consecutive words.
PHRASES = [("mit", "under the mit license"), ("apache-2", "apache license version 2"), ("cc-by-nc", "cc by nc")]


@dataclass(frozen=True)
class Rule:
    label: str
    name: str
    keywords: tuple[bytes, ...]
    pattern: re.Pattern[bytes]
    confidence: float


def _keywords(pattern: str) -> tuple[bytes, ...]:
    """Pieces of plain text of which every match of the pattern has one."""
    if group := re.search(r"\(\?:([^()]*)\)(\??)", pattern):
        before, after = pattern[:group.start()], pattern[group.end():]
        inside = [" "] if group[2] else group[1].split("|")
        return tuple(dict.fromkeys(k for one in inside for k in _keywords(before + one + after)))
    plain = (re.sub(r"\[[^]]*\]|\\\.|.\?", " ", one).split() for one in pattern.split("|"))
    return tuple(dict.fromkeys(max(pieces, key=lambda piece: ("licen" in piece, len(piece))).encode() for pieces in plain))


def _has(text: bytes, keyword: bytes) -> bool:
    """Short keywords count at the start of a word only, as many words contain them."""
    return keyword in text and (len(keyword) > 3 or re.search(rb"(?<![a-z0-9])" + keyword, text) is not None)


@cache
def rules() -> list[Rule]:
    """All signatures, the best first."""
    found = []
    for label, ids, name, address in LICENSES:
        spaced = name.replace(" ?", r"[\s,-]*+").replace(" ", r"[\s,-]++")
        found += [Rule(label, f"spdx:{i}", (b"spdx-license-identifier",), re.compile(
            rb"spdx-license-identifier:\s*+" + re.escape(i.lower()).encode() + rb"(?![a-z0-9.-])"), 1.0) for i in ids]
        found.append(Rule(label, "address", _keywords(address), re.compile(address.encode()), 0.95))
        for k, (notice, confidence) in enumerate(NOTICES):
            text = notice.replace(" ?", r"\s*+").replace(" ", r"\s++").replace("{}", spaced)
            found.append(Rule(label, f"notice:{k}", _keywords(name), re.compile(rf"(?<![a-z0-9]){text}(?![a-z0-9])".encode()), confidence))
    for label, sentence in SENTENCES:
        words = sentence.split()
        found.append(Rule(label, "text", (max(words, key=len).encode(),), re.compile(rf"(?<![a-z0-9]){'[^a-z0-9]++'.join(words)}(?![a-z0-9])".encode()), 0.95))
    return sorted(found, key=lambda r: -r.confidence)


def detect(text: bytes) -> list[tuple[int, int, Rule]]:
    """Detections in a text with ASCII letters made small, by place.

    Better rules go first, longer matches before shorter ones; a detection that
    overlaps one that is kept goes.
    """
    present: dict[bytes, bool] = {}
    found = []
    for order, rule in enumerate(rules()):
        for keyword in rule.keywords:
            if keyword not in present:
                present[keyword] = _has(text, keyword)
        if any(present[keyword] for keyword in rule.keywords):
            found += [(-(m.end() - m.start()), order, m.start(), m.end(), rule) for m in rule.pattern.finditer(text)]
    found.sort(key=lambda x: (-x[4].confidence, *x[:3]))
    kept: list[tuple[int, int, Rule]] = []
    for _, _, start, end, rule in found:
        # Those kept don't overlap, so only the last one that starts before this one's end can.
        at = bisect_left(kept, end, key=lambda x: x[0])
        if not at or kept[at - 1][1] <= start:
            kept.insert(at, (start, end, rule))
    return kept


_DETECTION = StructType([StructField("label", StringType()), StructField("rule", StringType()), StructField("start", LongType()),
                         StructField("end", LongType()), StructField("confidence", DoubleType())])
_PLACE = StructType([StructField("label", StringType()), StructField("word", LongType())])
_RESULT = StructType([StructField("n_words", LongType()), StructField("phrases", ArrayType(_PLACE)), StructField("detections", ArrayType(_DETECTION))])


def _compute(column: pa.Array) -> pa.Array:
    parts = []
    phrases = []
    for label, phrase in PHRASES:
        data = np.frombuffer(phrase.encode(), np.uint8)
        starts, ends, _ = spans(data, np.array([0, len(data)]), FOLDED_WORDS)
        phrases.append((label, hash_spans(data, starts, ends, FOLDED_WORDS)))
    for _, _, data, bounds in text_slices(column):
        starts, ends, first = spans(data, bounds, FOLDED_WORDS)
        words = hash_spans(data, starts, ends, FOLDED_WORDS)
        places, labels = [np.zeros(0, np.int64)], []
        for label, wanted in phrases:
            at = np.flatnonzero(words[:max(len(words) - len(wanted) + 1, 0)] == wanted[0])
            for j in range(1, len(wanted)):
                at = at[words[at + j] == wanted[j]]
            text = np.searchsorted(first, at, side="right") - 1
            at = at[at + len(wanted) <= first[text + 1]]
            places.append(at)
            labels += [label] * len(at)
        place = np.concatenate(places)
        order = np.argsort(place, kind="stable")
        place, text = place[order], np.searchsorted(first, place[order], side="right") - 1
        phrase_rows = pa.StructArray.from_arrays([pa.array([labels[i] for i in order], pa.string()), pa.array(place - first[text])], ["label", "word"])
        rows = []
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            raw = data[a:b].tobytes().lower()
            own = detect(raw)
            if own:
                character = np.concatenate([[0], np.cumsum(CHARACTER[data[a:b]])])
                own = [{"label": r.label, "rule": r.name, "start": int(character[s]), "end": int(character[e]), "confidence": r.confidence} for s, e, r in own]
            rows.append(own)
        parts.append(pa.StructArray.from_arrays([
            pa.array(np.diff(first)), lists(phrase_rows, np.bincount(text, minlength=len(bounds) - 1)),
            pa.array(rows, pa.list_(pa.struct([("label", pa.string()), ("rule", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("confidence", pa.float64())])))],
            _RESULT.names))
    return pa.concat_arrays(parts)


def detect_licenses(docs: DataFrame, text: str = "text", keep: list[str] | None = None, name: str = "licenses") -> DataFrame:
    """Adds struct column ``name``: ``n_words``, ``phrases`` (the places of the
    phrases that always count, as word numbers) and ``detections`` (label, rule,
    place in characters, confidence).  Null and empty texts have none."""
    return with_result(docs, name, _RESULT, _compute, text, keep)


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licenses that each document names, and how surely."""
    found = detect_licenses(read_table(spark, base_dir, "documents"), keep=["doc_id"])
    phrases, detections = F.col("licenses.phrases"), F.col("licenses.detections")
    base = F.array_sort(F.array_distinct(phrases["label"]))
    every = F.array_sort(F.array_distinct(F.concat(phrases["label"], detections["label"])))
    return found.select(
        "doc_id", "licenses.n_words", F.size(phrases).cast("long").alias("n_base"), F.array_min(phrases["word"]).alias("first_word"),
        F.array_max(phrases["word"]).alias("last_word"), F.array_join(base, ",").alias("base_labels"), F.array_join(every, ",").alias("labels"),
        F.when(F.size(phrases) > 0, 1.0).otherwise(F.coalesce(F.array_max(detections["confidence"]), F.lit(0.0))).alias("score"))
