"""Token stores: exact round trips, whole and at single places.  All texts are made up for the tests."""

from __future__ import annotations

import os
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pareto.llm.token_store import END_ID, VOCABULARY_FILE, Encoder, Packed, pack, read_documents, read_places, write_tokens


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1)), max_size=1500), st.data())
def test_packed_ids_read_back_whole_and_singly(ids, data):
    packed = Packed(pack(np.array(ids, np.uint32)))
    assert packed.all().tolist() == ids
    if ids:
        places = data.draw(st.lists(st.integers(0, len(ids) - 1), max_size=20))
        assert packed.take(np.array(places, np.int64)).tolist() == [ids[p] for p in places]


def test_small_ids_take_about_a_byte():
    assert len(pack(np.full(10_000, 9))) < 11_500


@lru_cache
def encoder():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return Encoder(file.read())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from(["a", "word", "'s", "isn't", "end|>", "|", "x<", " ", "  ", "\n", "\t", "\u00a0", "\u3000", "\u2003", "é", "東京", "12", ",", "<|endoftext|>", "\x1c", "\x00", "😀", "Ж"]), max_size=25).map("".join), max_size=5))
def test_cut_texts_have_the_tokens_of_whole_texts(texts):
    tokenizer = encoder().tokenizer
    ids, first = encoder().texts(pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(first[:-1], first[1:])] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_store_gives_back_every_document(spark, scratch, vocabulary):
    texts = {5: "a first text", 3: None, 9: "", 1: "long words here " * 150_000, 7: "x" * 3000, 12: "東京 \x00 tabs\tand\r\nlines 😀", -4: " "}
    rows = [(i, t, 1) for i, t in texts.items()] + [(None, "no id", 1), (5, "a first text", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int").repartition(3)
    write_tokens(docs, f"{scratch}/tokens", vocabulary)
    tokenizer = Tokenizer.from_file(vocabulary)
    want, start, corpus = [], 0, []
    for i, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()), ids))
        start += len(ids)
        corpus += ids
    found = read_documents(spark, f"{scratch}/tokens").orderBy("start").collect()
    assert [tuple(r) for r in found] == want

    places = [0, 1, 7, 7, start - 1, start, -1, None, start // 2, 300_000]
    singly = read_places(spark.createDataFrame([(p,) for p in places], "place long"), f"{scratch}/tokens")
    assert dict(map(tuple, singly.collect())) == {p: corpus[p] for p in places if p is not None and 0 <= p < start}


def test_store_of_no_documents(spark, scratch, vocabulary):
    write_tokens(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/none", vocabulary)
    assert read_documents(spark, f"{scratch}/none").collect() == []
