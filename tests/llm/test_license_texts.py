"""License texts and notices as files carry them, and texts with very many of them."""

from __future__ import annotations

import time

import pytest

from pareto.llm.licenses import SENTENCES, detect


def labels(text: str) -> list[str]:
    return [rule.label for _, _, rule in detect(text.lower().encode())]


@pytest.mark.parametrize("text, label", [
    ("""Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal""", "mit"),
    ("""# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:""", "bsd"),
    (""" * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or""", "gpl-3"),
    ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted", "isc"),
])
def test_license_texts(text, label):
    assert labels(text) == [label]


def test_every_sentence_is_found_and_half_of_it_is_not():
    for label, sentence in SENTENCES:
        assert label in labels(f"x {sentence}.")
        words = sentence.split()
        assert "text" not in [rule.name for _, _, rule in detect(" ".join(words[:len(words) // 2]).encode())]


def test_overlaps_leave_the_better_detection_as_a_plain_search_does():
    text = b"licensed under the mit license, isc license; see opensource.org/licenses/mit-0 or under the gpl v2 mit license " * 3
    found = detect(text)
    assert all(a[1] <= b[0] for a, b in zip(found, found[1:]))
    assert [rule.label for _, _, rule in found] == ["mit", "isc", "mit-0", "gpl-2", "mit"] * 3


def test_a_hundred_thousand_notices_take_seconds():
    began = time.monotonic()
    assert len(detect(b"under the mit license. " * 100_000)) == 100_000
    assert time.monotonic() - began < 60
