"""Exact round trips of the range coder and the token store."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleet_exposure.llm import queries, token_store
from fleet_exposure.llm.range_coder import LANES, RangeCoder, scaled_frequencies


@pytest.mark.parametrize("n", [0, 1, 5, LANES - 1, LANES, LANES + 1, 40_000])
def test_coder_round_trip(n):
    symbols = np.minimum(np.random.default_rng(n).zipf(1.3, n), 5000).astype(np.uint16)
    counts = np.bincount(symbols, minlength=5001)
    coder = RangeCoder(scaled_frequencies(counts), spacing=8 * LANES)
    block = coder.encode(symbols)
    assert coder.decode(block).tolist() == symbols.tolist()
    for k in range(len(block.ends)):
        assert coder.decode(block, k).tolist() == symbols[k * 8 * LANES : (k + 1) * 8 * LANES].tolist()


def test_rare_symbols_keep_a_frequency():
    f = scaled_frequencies(np.array([10**12, 1, 0, 1]))
    assert f.sum() == 1 << 20 and f[1] == f[3] == 1 and f[2] == 0


def _store(spark, rows, path):
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, part int")
    token_store.write_tokens(docs, queries.vocabulary(queries.BYTE_VOCABULARY), path, end_id=0)
    return token_store.read_tokens(spark, path)


def test_store_returns_the_ids_in_document_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_store, "BLOCK_TOKENS", 50)
    library = Tokenizer.from_str(queries.vocabulary(queries.BYTE_VOCABULARY))
    texts = {i: f"text number {i} " * (i % 7) for i in range(200, 0, -1)} | {500: None, 501: "long " * 30_000}
    rows = [(i, t, "x", 1) for i, t in texts.items()] + [(None, "no id", "x", 1), (7, "same id", "x", 1)]
    got = _store(spark, rows, str(tmp_path / "store")).orderBy("start").collect()
    start = 0
    for r in got:
        assert r["start"] == start
        start += len(r["ids"]) // 4
    ids = [-1 if r["doc_id"] is None else r["doc_id"] for r in got]
    assert ids == sorted(ids) and len(ids) == len(rows)
    for r in got:
        if r["doc_id"] not in (None, 7):
            expected = library.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids + [0]
            assert np.frombuffer(r["ids"], "<u4").tolist() == expected


def test_empty_table_gives_an_empty_store(spark, tmp_path):
    assert _store(spark, [], str(tmp_path / "store")).count() == 0


def test_a_damaged_block_is_noticed(spark, tmp_path):
    path = str(tmp_path / "store")
    _store(spark, [(1, "some words to store", "x", 1)], path)
    changed = spark.read.schema(token_store._BLOCK).parquet(path + "/blocks").withColumn("crc32", F.lit(1).cast("long"))
    changed.write.partitionBy("part").parquet(str(tmp_path / "bad" / "blocks"))
    spark.read.parquet(path + "/frequencies").write.parquet(str(tmp_path / "bad" / "frequencies"))
    with pytest.raises(PythonException, match="damaged block"):
        token_store.read_tokens(spark, str(tmp_path / "bad")).collect()


def test_unusual_words_are_encoded_together(monkeypatch):
    vocabulary, calls = queries.vocabulary(queries.BYTE_VOCABULARY), []
    ids = token_store.LibraryEncoder._ids
    monkeypatch.setattr(token_store.LibraryEncoder, "_ids", lambda self, texts: calls.append(1) or ids(self, texts))
    texts = [" ".join(f"end{k}.\nStart{k}, it's  {k}% été{k}— 漢{k},\t<|endoftext|>"[: 20 + k % 30] for k in range(m)) for m in (300, 400, 1)]
    encoder = token_store.LibraryEncoder(vocabulary)
    got = [np.frombuffer(t, encoder.width).tolist() for t in encoder.encode(texts * 2)]
    assert got == [e.ids for e in Tokenizer.from_str(vocabulary).encode_batch(texts * 2, add_special_tokens=False)]
    assert len(calls) < 40
