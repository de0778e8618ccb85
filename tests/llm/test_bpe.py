"""The coder against the tokenizers library, and exact round trips."""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleet_exposure.llm import bpe, queries, token_counts, token_store
from fleet_exposure.llm.pieces import PieceMemo, slices, split_pieces

# Made-up texts with unusual spacing, scripts and special strings.
TEXTS = [
    "", " ", "a", "  a  b   c    d \n\n e \t f  ", "x<|endoftext|> y <|endoftext|>", "I'll don't I'm", "² ½ 12ab", " \n a",
    "é" * 3000, "á ́b \x1c c  d", "<|startoftext|>A  <|endoftext|>", "日本語 のテキスト", "word " * 500, "😀 emoji😀",
]


@pytest.fixture(scope="module")
def coder() -> bpe.BytePairCoder:
    return bpe.BytePairCoder(queries.vocabulary(queries.BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_str(queries.vocabulary(queries.BYTE_VOCABULARY))


def test_ids_are_those_of_the_library(coder, library):
    for text, coded in zip(TEXTS, coder.encode(TEXTS), strict=True):
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(coded, "<u4").tolist() == ids, text
        assert coder.decode(np.array(ids, "<u4").tobytes()) == text


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("abé'st 1\n\t -<|>😀"), max_size=40))
def test_any_text_round_trips_with_the_library_s_ids(coder, library, text):
    (ids,) = coder.encode([text])
    assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert coder.decode(ids) == text


def test_letters_are_those_of_the_library(coder, library):
    characters = [chr(c) for c in range(1, 0x32000) if not 0xD800 <= c < 0xE000]
    texts = [f"x{c}'ll {c}a 1{c}2 {c}, {c}." for c in characters]
    expected = [np.array(e.ids, "<u4").tobytes() for e in library.encode_batch_fast(texts, add_special_tokens=False)]
    assert list(coder.encode(texts)) == expected
    encoder = token_store.LibraryEncoder(queries.vocabulary(queries.BYTE_VOCABULARY))
    assert [np.frombuffer(i, encoder.width).astype("<u4").tobytes() for i in encoder.encode(texts)] == expected


def test_merges_are_applied_by_rank_not_by_place():
    symbols = bpe.byte_symbols()
    vocab = {c: i for i, c in enumerate(symbols)} | {"bc": 256, "ab": 257, "abc": 258}
    spec = {"model": {"vocab": vocab, "merges": ["b c", "a b", "a bc"]}, "added_tokens": []}
    small = bpe.BytePairCoder(json.dumps(spec))
    assert np.frombuffer(next(small.encode(["abcab"])), "<u4").tolist() == [258, 257]


def test_slices_and_pieces_keep_the_text():
    text = "one  two three\n four " * 50
    parts = list(slices(text, 37))
    assert "".join(parts) == text and len(parts) > 5
    assert " ".join(split_pieces(text)) == text


def test_a_full_memo_starts_anew_and_stays_right():
    memo = PieceMemo(lambda pieces: [len(p) for p in pieces], limit=3)
    for words in (["a", "bb"], ["ccc", "dddd", "a"], ["e" * 100, "bb", "e" * 100]):
        assert memo.values_of(words) == [len(w) for w in words]


def test_columns_with_nulls(spark):
    content = queries.vocabulary(queries.BYTE_VOCABULARY)
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "two words"), (3, "two words")], "doc_id long, text string")
    coded = docs.withColumn("ids", bpe.encode_column(F.col("text"), content))
    rows = coded.withColumn("back", bpe.decode_column(F.col("ids"), content)).orderBy("doc_id").collect()
    assert [r["back"] for r in rows] == ["", "", "two words", "two words"]
    assert [len(r["ids"]) for r in rows] == [0, 0, 8, 8]
    both = docs.select("doc_id", bpe.round_trip_column(F.col("text"), content).alias("r")).orderBy("doc_id").collect()
    assert [(r["r"]["ids"], r["r"]["decoded"]) for r in both] == [(r["ids"], r["back"]) for r in rows]


def test_round_trips_leave_in_small_arrays(coder):
    texts = ["one two " * 50_000, "", "three"] * 4
    parts = list(bpe.round_trips(coder, [pa.array(texts), pa.array([], pa.string())]))
    assert max(sum(map(len, p.field("decoded").to_pylist())) for p in parts) <= 1 << 20
    assert [t for p in parts for t in p.field("decoded").to_pylist()] == texts


def test_token_counts_are_those_of_the_library(spark):
    content = queries.vocabulary(queries.WORD_VOCABULARY)
    library = Tokenizer.from_str(content)
    texts = [*TEXTS, None, "A long text, cut into slices. " * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = docs.select("doc_id", token_counts.count_column(F.col("text"), content).alias("n")).orderBy("doc_id").collect()
    assert [r["n"] for r in rows] == [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]
    assert [len(b) for b in token_counts.balanced(["aa", "b", "cccc", "d"], 3)] == [2, 1, 1]
