"""Counting the tokens of texts without keeping the tokens.

The texts of an Arrow batch are cut into pieces at safe boundaries, long
texts a slice at a time; the pieces not met before go to the tokenizers
library in batches of about equal size, and only their lengths come back. A
null or empty text has no tokens.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from fleet_exposure.llm.pieces import PieceMemo, runs_of_texts, slices, split_pieces

# Characters that go to the library in one call.
BATCH_CHARS = 1 << 18


def balanced(pieces: list[str], size: int = BATCH_CHARS) -> Iterator[list[str]]:
    """The pieces in runs of at most ``size`` characters (or a single longer piece)."""
    run, chars = [], 0
    for p in pieces:
        if run and chars + len(p) > size:
            yield run
            run, chars = [], 0
        run.append(p)
        chars += len(p)
    if run:
        yield run


class TokenCounter:
    """Counts with a word-level vocabulary of the tokenizers library, in which white space makes no tokens."""

    def __init__(self, vocabulary_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core already
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(vocabulary_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = PieceMemo(self._lengths, limit=1_000_000)

    def _lengths(self, pieces: list[str]) -> list[int]:
        encode = self._tokenizer.encode_batch_fast
        return [len(e) for run in balanced(pieces) for e in encode(run, add_special_tokens=False)]

    def count(self, texts: Iterable[str]) -> Iterator[int]:
        """The number of tokens of each text."""
        for run in runs_of_texts(texts):
            if len(run) == 1:
                yield sum(sum(self._known.values_of(split_pieces(part))) for part in slices(run[0]))
                continue
            pieces = [split_pieces(t) for t in run]
            lengths = iter(self._known.values_of([p for text in pieces for p in text]))
            yield from (sum(islice(lengths, len(text))) for text in pieces)


@functools.lru_cache(maxsize=1)
def _counter(vocabulary_json: str) -> TokenCounter:
    return TokenCounter(vocabulary_json)


def count_column(text: Column, vocabulary_json: str) -> Column:
    """Tokens of each text as a long; ``vocabulary_json`` is the content of the vocabulary file."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(_counter(vocabulary_json).count(t.as_py() for t in texts), pa.int64())

    return count(F.coalesce(text, F.lit("")))
