"""Byte-pair encoding and decoding with a published byte-level vocabulary.

``encode_column`` turns a text column into token ids, ``decode_column`` turns
ids back into text. A word is encoded by merging neighbouring symbols in the
order of their merge ranks: a priority queue holds the merges that are
possible, a doubly linked list holds the symbols, and entries whose symbols
have changed since are skipped. Decoding concatenates the vocabulary's byte
strings.

Ids are little-endian unsigned 32-bit integers in a binary column. A null
text counts as empty, an empty text has no ids, and a special string of the
vocabulary that stands in a text becomes its own id.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from fleet_exposure.llm.pieces import TextEncoder, runs_of_texts

WORDS_KEPT = 250_000  # whose ids a worker remembers; with a million it takes 150 MB more and a third less time


def byte_symbols() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary file.

    Printable bytes stand for themselves; the others are numbered from 256.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    shifted = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(shifted)) for b in range(256)]


class BytePairCoder:
    """Encodes and decodes with the vocabulary, merges and special tokens of one file."""

    def __init__(self, vocabulary_json: str):
        spec = json.loads(vocabulary_json)
        vocab, symbols = spec["model"]["vocab"], byte_symbols()
        byte_of = {c: b for b, c in enumerate(symbols)}
        self._first = [vocab[c] for c in symbols]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self._merges = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)}
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        strings = {i: bytes(byte_of[c] for c in s) for s, i in vocab.items() if s not in self._special}
        strings |= {i: s.encode() for s, i in self._special.items()}
        self._strings = [strings.get(i, b"") for i in range(max(strings) + 1)]
        self._encoder = TextEncoder(lambda words: [self._word(w) for w in words], list(self._special), "<u4", WORDS_KEPT)

    def merge(self, ids: list[int]) -> list[int]:
        """Apply the merges to a list of symbol ids, lowest rank first, leftmost first."""
        merges, n = self._merges, len(ids)
        queue = []
        for i in range(n - 1):
            found = merges.get((ids[i], ids[i + 1]))
            if found:
                queue.append((found[0], i, ids[i], ids[i + 1], found[1]))
        if not queue:
            return ids
        heapify(queue)
        left, right = list(range(-1, n - 1)), list(range(1, n + 1))
        while queue:
            _, i, a, b, merged = heappop(queue)
            j = right[i]
            if ids[i] != a or j >= n or ids[j] != b:
                continue  # one of the two symbols has been merged since
            ids[i], ids[j] = merged, -1
            k = right[i] = right[j]
            if k < n:
                left[k] = i
                found = merges.get((merged, ids[k]))
                if found:
                    heappush(queue, (found[0], i, merged, ids[k], found[1]))
            h = left[i]
            if h >= 0:
                found = merges.get((ids[h], merged))
                if found:
                    heappush(queue, (found[0], h, ids[h], merged, found[1]))
        return [i for i in ids if i >= 0]

    def _word(self, word: str) -> bytes:
        special, first = self._special.get(word), self._first
        ids = self.merge([first[b] for b in word.encode()]) if special is None else [special]
        return np.array(ids, "<u4").tobytes()

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text."""
        return self._encoder.encode(texts)

    def decode(self, ids: bytes) -> str:
        text = b"".join(map(self._strings.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return text.decode("utf-8", "replace")


@functools.lru_cache(maxsize=1)
def _coder(vocabulary_json: str) -> BytePairCoder:
    """One coder per worker, kept between tasks with the words it knows."""
    return BytePairCoder(vocabulary_json)


def encode_column(text: Column, vocabulary_json: str) -> Column:
    """Token ids of a text column; ``vocabulary_json`` is the content of the vocabulary file."""

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array(_coder(vocabulary_json).encode(t.as_py() for t in texts), pa.binary())

    return encode(F.coalesce(text, F.lit("")))


def decode_column(ids: Column, vocabulary_json: str) -> Column:
    """Text of a column of token ids; null ids give null."""

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        coder = _coder(vocabulary_json)
        return pa.array([None if i is None else coder.decode(i) for i in column.to_pylist()], pa.string())

    return decode(ids)


def round_trip_column(text: Column, vocabulary_json: str) -> Column:
    """Struct of the ids of a text and the text decoded from them, encoding it once.

    Results leave the worker every million characters or so, so it never holds those of a whole batch.
    """

    @F.arrow_udf("ids binary, decoded string")
    def there_and_back(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return round_trips(_coder(vocabulary_json), batches)

    return there_and_back(F.coalesce(text, F.lit("")))


def round_trips(coder: BytePairCoder, batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Structs of ids and decoded text for the texts of all batches, in arrays of about a million characters."""
    for texts in batches:
        if not len(texts):
            yield pa.array([], pa.struct([("ids", pa.binary()), ("decoded", pa.string())]))
        for run in runs_of_texts(t.as_py() for t in texts):
            ids = list(coder.encode(run))
            decoded = pa.array(map(coder.decode, ids), pa.string())
            yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), decoded], ["ids", "decoded"])
        pa.default_memory_pool().release_unused()
