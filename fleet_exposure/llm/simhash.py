"""Near-duplicate documents by the bits of a SimHash fingerprint.

Words are runs of characters other than ASCII white space, in lower case as
far as A to Z; shingles are runs of words. A fingerprint bit is set if it is
set in more than half of the shingles' XXH64 values. Documents whose
fingerprints differ in at most ``radius`` bits are linked.

Two such fingerprints agree in at least one of ``radius + 1`` parts of their
bits. Different fingerprints that share a part are compared exactly, tile by
tile, with exclusive-or and bit counts; a pair of tiles is skipped when the
numbers of set bits differ by more than the radius.

Null and empty texts have fingerprint zero, which is linked like any other.
Rows without a document id take no part and have no component. Rows that
share an id are one document with the fingerprints of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleet_exposure.llm.components import connected_components
from fleet_exposure.llm.tiles import in_tile_pairs, local_roots, sorted_groups
from fleet_exposure.session import ensure_checkpoint_dir

SEED = 42
# Rows of a bucket that one task compares, and rows of a numpy tile.
BUCKET_ROWS = 4096
TILE_ROWS = 512

_EVERY_BYTE = np.uint64(0x0101010101010101)
_SPACE = b" \t\n\r\x0b\x0c"


def _word_runs(text: bytes, size: int = 1 << 22) -> Iterator[list[bytes]]:
    """The words of a text in runs of about ``size`` bytes, to bound the memory of long texts."""
    start = 0
    while start < len(text):
        end = start + size
        while end < len(text) and text[end] not in _SPACE:
            end += 1
        yield text[start:end].split()
        start = end


def shingle_hashes(text: str, words: int) -> np.ndarray:
    """XXH64 of every shingle, repeats included; one of all the words if there are fewer."""
    out, held, digest = [], [], xxhash.xxh64_intdigest
    for run in _word_runs(text.encode().lower()):
        held += run
        if len(held) < words:
            continue
        joined = b" ".join(held)
        ends = np.cumsum(np.fromiter(map(len, held), np.int64, len(held)) + 1) - 1
        starts = np.concatenate([[0], ends[:-1] + 1])
        cuts = zip(starts[: len(held) - words + 1].tolist(), ends[words - 1 :].tolist(), strict=True)
        out.append(np.array([digest(joined[a:b], SEED) for a, b in cuts], np.uint64))
        held = held[len(held) - words + 1 :]
    if not out and held:
        out.append(np.array([digest(b" ".join(held), SEED)], np.uint64))
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def majority_bits(hashes: np.ndarray) -> int:
    """The number whose bits are those set in more than half of the hashes."""
    if not len(hashes):
        return 0
    starts = np.arange(0, len(hashes), 255)  # a byte can count up to 255
    out = 0
    for bit in range(8):
        counts = np.add.reduceat((hashes >> np.uint64(bit)) & _EVERY_BYTE, starts)
        per_byte = counts.astype("<u8").view(np.uint8).reshape(-1, 8).sum(0, dtype=np.int64)
        for byte in np.flatnonzero(per_byte * 2 > len(hashes)).tolist():
            out |= 1 << (8 * byte + bit)
    return out


def fingerprint_column(text: Column, words: int) -> Column:
    """Fingerprint of a text column as a long that holds the 64 bits."""

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        bits = [majority_bits(shingle_hashes(t.as_py(), words)) for t in texts]
        return pa.array(np.array(bits, np.uint64).view(np.int64))

    return fingerprint(F.coalesce(text, F.lit("")))


def links_within(prints: np.ndarray, radius: int) -> np.ndarray:
    """Matrix of the pairs at most ``radius`` bits apart; ``prints`` are sorted by their number of set bits."""
    n, ones = len(prints), np.bitwise_count(prints).astype(np.int64)
    out = np.zeros((n, n), bool)
    for i in range(0, n, TILE_ROWS):
        rows = slice(i, i + TILE_ROWS)
        for j in range(i, n, TILE_ROWS):
            if ones[j] - ones[rows][-1] > radius:
                break  # this tile and all after it have too many set bits
            others = slice(j, j + TILE_ROWS)
            near = np.bitwise_count(prints[rows, None] ^ prints[None, others]) <= radius
            out[rows, others], out[others, rows] = near, near.T
    np.fill_diagonal(out, False)
    return out


def _links(different: DataFrame, radius: int) -> DataFrame:
    """Edges (a, b) that connect the documents linked within a part of their bits."""
    width = -(-64 // (radius + 1))
    parts = [
        F.struct(F.lit(k).alias("k"), F.expr(f"shiftrightunsigned(fingerprint, {low}) & {(1 << min(width, 64 - low)) - 1}L").alias("bits"))
        for k, low in enumerate(range(0, 64, width))
    ] if width < 64 else [F.struct(F.lit(0).alias("k"), F.col("fingerprint").alias("bits"))]
    rows = different.select("doc_id", "fingerprint", F.explode(F.array(*parts)).alias("part"))
    rows = rows.select("doc_id", "fingerprint", F.xxhash64("part.k", "part.bits").alias("bucket"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b, held = [], [], 0
        for group in sorted_groups(batches, ["bucket", "low", "high"]):
            prints, ids = group["fingerprint"].view(np.uint64), group["doc_id"]
            order = np.argsort(np.bitwise_count(prints), kind="stable")
            root = local_roots(links_within(prints[order], radius))
            moved = np.flatnonzero(root != np.arange(len(root)))
            if len(moved):
                a.append(ids[order][moved])
                b.append(ids[order][root[moved]])
                held += len(moved)
            if held >= 10_000:
                yield pa.record_batch({"a": np.concatenate(a), "b": np.concatenate(b)})
                a, b, held = [], [], 0
        if held:
            yield pa.record_batch({"a": np.concatenate(a), "b": np.concatenate(b)})

    return in_tile_pairs(rows, "bucket", "fingerprint", BUCKET_ROWS).mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 3, radius: int = 3) -> DataFrame:
    """Rows (doc_id, fingerprint, component_id) for the documents of ``docs`` (doc_id, text).

    ``component_id`` is the smallest document id that can be reached over
    links, the document itself included.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = docs.select("doc_id", fingerprint_column(F.col("text"), words).alias("fingerprint")).checkpoint()
    named = prints.where("doc_id is not null")
    different = named.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")).checkpoint()
    # Rows that share an id are linked through it.
    shared = named.groupBy("doc_id").agg(F.min("fingerprint").alias("x"), F.max("fingerprint").alias("y")).where("x <> y")
    same_id = named.join(shared.select("doc_id"), "doc_id").join(
        different.withColumnRenamed("doc_id", "b"), "fingerprint"
    )
    edges = _links(different, radius).union(same_id.select(F.col("doc_id").alias("a"), "b"))
    components = connected_components(edges)
    labels = different.join(components, F.col("doc_id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "doc_id").alias("component_id")
    )
    return named.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id").union(
        prints.where("doc_id is null").select("doc_id", "fingerprint", F.lit(None).cast("long"))
    )
