"""A compressed store of token ids that can be read back in parallel.

``write_tokens`` encodes texts with the tokenizers library and writes their
ids in ascending document order; ``read_tokens`` returns them. The folder of
a store holds

* ``frequencies``: how often each token occurs in the whole collection, the
  one table with which every block is coded;
* ``blocks``: folders ``part=0``, ``part=1``, ... in document order. Each row
  is a block of whole documents coded on its own, with its documents, the
  number of tokens before it, the checkpoints for decoding from its middle
  and the CRC-32 of its ids.

A null or empty text consists of the end token alone. Rows without a document
id stand first; rows that share an id stand together, each with its own ids.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_exposure.llm.bpe import byte_symbols
from fleet_exposure.llm.pieces import TextEncoder
from fleet_exposure.llm.range_coder import Block, RangeCoder, scaled_frequencies
from fleet_exposure.session import work_dir

# A block is closed once it holds this many tokens.
BLOCK_TOKENS = 1 << 19

_STAGED = "part int, place long, doc_id long, before long, n long, ids binary"
_BLOCK = (
    "part int, first long, doc_ids array<long>, lengths array<long>, crc32 long, "
    "states binary, ends array<long>, words binary"
)


class LibraryEncoder:
    """Token ids by the tokenizers library, each distinct word encoded once."""

    def __init__(self, vocabulary_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core already
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(vocabulary_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.width = "<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        vocabulary, space = self._tokenizer.get_vocab(), byte_symbols()[ord(" ")]
        self._begins = np.zeros(1 + max(vocabulary.values()), bool)
        self._begins[[i for token, i in vocabulary.items() if token[0] == space]] = True
        special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._encoder = TextEncoder(self._encode_words, special, self.width)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word, those with a leading space together as one text.

        The library divides that text before each of these spaces again, so a
        token that begins with a space begins the next word.
        """
        out: list[bytes] = [b""] * len(words)
        joined = [k for k, w in enumerate(words) if w[0] == " " and w[1:2].strip()]
        alone = set(range(len(words))).difference(joined)
        for i in range(0, len(joined), 20_000):
            run = joined[i : i + 20_000]
            ids = self._ids(["".join([words[k] for k in run])])[0]
            starts = np.flatnonzero(self._begins[ids]) * ids.itemsize
            if len(starts) != len(run):  # a special token has taken in the space before it
                alone.update(run)
                continue
            data, ends = ids.tobytes(), [*starts[1:].tolist(), ids.nbytes]
            start = 0
            for k, end in zip(run, ends, strict=True):
                out[k], start = data[start:end], end
        places = list(alone)
        for i in range(0, len(places), 20_000):
            run = places[i : i + 20_000]
            for k, ids in zip(run, self._ids([words[k] for k in run]), strict=True):
                out[k] = ids.tobytes()
        return out

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, self.width) for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text, ``width`` each."""
        return self._encoder.encode(texts)


@functools.lru_cache(maxsize=1)
def _encoder(vocabulary_json: str) -> LibraryEncoder:
    return LibraryEncoder(vocabulary_json)


def _stage(docs: DataFrame, vocabulary_json: str, end_id: int) -> DataFrame:
    """Ids per document in document order; ``before`` counts the tokens before it in its part."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, place, before = _encoder(vocabulary_json), 0, 0
        end, width = np.array([end_id], encoder.width).tobytes(), np.dtype(encoder.width).itemsize
        for b in batches:
            ids = [i + end for i in encoder.encode(t.as_py() for t in b["text"])]
            n = np.array([len(i) // width for i in ids], np.int64)
            yield pa.record_batch(
                {
                    "place": pa.array(np.arange(place, place + len(ids))),
                    "doc_id": b["doc_id"],
                    "before": pa.array(before + np.cumsum(n) - n),
                    "n": pa.array(n),
                    "ids": pa.array(ids, pa.binary()),
                }
            )
            place, before = place + len(ids), before + int(n.sum())

    # The row number parts rows that share an id, however many they are.
    ordered = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.monotonically_increasing_id().alias("row"),
    ).repartitionByRange("doc_id", "row")
    coded = ordered.sortWithinPartitions("doc_id", "row").select("doc_id", "text")
    return coded.mapInArrow(encode, _STAGED.removeprefix("part int, ")).withColumn("part", F.spark_partition_id())


def _token_counts(staged: DataFrame, width: str) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for b in batches:
            seen = np.bincount(np.frombuffer(b"".join(b["ids"].to_pylist()), width), minlength=len(total))
            seen[: len(total)] += total
            total = seen
        token = np.flatnonzero(total)
        yield pa.record_batch({"token": pa.array(token), "count": pa.array(total[token])})

    counts = staged.select("ids").mapInArrow(count, "token long, count long")
    return counts.groupBy("token").agg(F.sum("count").alias("count"))


def _coder(spark: SparkSession, path: str) -> RangeCoder:
    """The coder of a store; its table has at most one row per token of the vocabulary."""
    rows = spark.read.schema("token long, count long").parquet(os.path.join(path, "frequencies")).toArrow()
    counts = np.zeros(1 + max(rows["token"].to_pylist(), default=0), np.int64)
    counts[rows["token"].to_numpy()] = rows["count"].to_numpy()
    return RangeCoder(scaled_frequencies(counts))


def _block_row(coder: RangeCoder, part: int, first: int, docs: list[tuple[int | None, int, bytes]], width: str) -> dict:
    ids = np.frombuffer(b"".join(d[2] for d in docs), width)
    block = coder.encode(ids)
    return {
        "part": part,
        "first": first,
        "doc_ids": [d[0] for d in docs],
        "lengths": [d[1] for d in docs],
        "crc32": zlib.crc32(ids.astype("<u4")),
        "states": block.states.tobytes(),
        "ends": block.ends.tolist(),
        "words": block.words.tobytes(),
    }


def _blocks(staged: DataFrame, coder: RangeCoder, starts: dict[int, int], width: str) -> DataFrame:
    schema = pa.schema(
        [("part", pa.int32()), ("first", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
         ("crc32", pa.int64()), ("states", pa.binary()), ("ends", pa.list_(pa.int64())), ("words", pa.binary())]
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, part, first, following = [], 0, None, 0, None
        for b in batches:
            for row in zip(*(b[c].to_pylist() for c in ("part", "place", "doc_id", "before", "n", "ids")), strict=True):
                if held and (size >= BLOCK_TOKENS or row[:2] != following):
                    yield pa.RecordBatch.from_pylist([_block_row(coder, part, first, held, width)], schema)
                    held, size = [], 0
                if not held:
                    part, first = row[0], starts[row[0]] + row[3]
                held.append((row[2], row[4], row[5]))
                size, following = size + row[4], (row[0], row[1] + 1)
        if held:
            yield pa.RecordBatch.from_pylist([_block_row(coder, part, first, held, width)], schema)

    return staged.select("part", "place", "doc_id", "before", "n", "ids").mapInArrow(encode, _BLOCK)


def write_tokens(docs: DataFrame, vocabulary_json: str, path: str, end_id: int = 0) -> None:
    """Write the ids of ``docs`` (doc_id, text), each text followed by ``end_id``, as a store at ``path``."""
    spark, width = docs.sparkSession, _encoder(vocabulary_json).width
    staged_at = work_dir(spark, "token-ids")
    _stage(docs, vocabulary_json, end_id).write.option("compression", "zstd").parquet(staged_at)
    staged = spark.read.schema(_STAGED).parquet(staged_at)
    _token_counts(staged, width).coalesce(1).write.parquet(os.path.join(path, "frequencies"))
    starts, total = {}, 0
    for part, n in sorted(staged.groupBy("part").agg(F.sum("n")).collect()):  # a row per part
        starts[part], total = total, total + n
    blocks = _blocks(staged, _coder(spark, path), starts, width)
    blocks.write.partitionBy("part").option("compression", "none").parquet(os.path.join(path, "blocks"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Rows (doc_id, start, ids) of a store: ``start`` tokens stand before the document's own ``ids``.

    Ids are little-endian unsigned 32-bit integers. A block whose ids don't
    have the recorded checksum raises an error.
    """
    coder = _coder(spark, path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from fleet_exposure.llm.range_coder import LANES

        for b in batches:
            for r in b.to_pylist():
                lengths = np.array(r["lengths"], np.int64)
                states = np.frombuffer(r["states"], np.uint64).reshape(-1, LANES)
                words = np.frombuffer(r["words"], np.uint32)
                ids = coder.decode(Block(int(lengths.sum()), states, np.array(r["ends"]), words)).astype("<u4")
                if zlib.crc32(ids) != r["crc32"]:
                    raise ValueError(f"damaged block at token {r['first']}")
                ends = np.cumsum(lengths)
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(r["doc_ids"], pa.int64()),
                        "start": pa.array(r["first"] + ends - lengths),
                        "ids": pa.array([ids[e - n : e].tobytes() for e, n in zip(ends, lengths, strict=True)], pa.binary()),
                    }
                )

    blocks = spark.read.schema(_BLOCK).parquet(os.path.join(path, "blocks")).drop("part")
    return blocks.mapInArrow(decode, "doc_id long, start long, ids binary")
