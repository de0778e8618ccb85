"""Comparing the rows of a bucket with one another, in tiles of bounded size."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleet_exposure.session import bounded_broadcast


def in_tile_pairs(rows: DataFrame, bucket: str, key: str, limit: int) -> DataFrame:
    """Rows dealt out so that any two rows of a bucket meet in exactly one group.

    A bucket of more than ``limit`` rows is cut into tiles by ``key``; groups
    are then pairs of tiles, so that none holds more than about twice the
    limit and one large bucket spreads over many tasks. Groups are (bucket,
    low, high) and arrive one after the other; ``tile`` is the row's own tile.
    ``rows`` is read twice.
    """
    sizes = rows.groupBy(bucket).agg(F.count("*").alias("n")).where(F.col("n") > limit)
    large = sizes.select(bucket, F.ceil(F.col("n") / limit).cast("int").alias("tiles")).checkpoint()
    large = bounded_broadcast(large, large.count(), limit=100_000)
    dealt = rows.join(large, bucket, "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
    dealt = dealt.withColumn("tile", F.expr(f"cast(pmod(xxhash64({key}), tiles) as int)"))
    paired = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    paired = paired.withColumn("low", F.least("tile", "other")).withColumn("high", F.greatest("tile", "other"))
    return paired.drop("tiles", "other").repartition(bucket, "low", "high").sortWithinPartitions(bucket, "low", "high")


def _as_numpy(column: pa.Array) -> np.ndarray:
    """Numbers as a vector, lists of equal length as a matrix."""
    if pa.types.is_list(column.type):
        return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    return column.to_numpy(zero_copy_only=False)


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[dict[str, np.ndarray]]:
    """Each run of rows with equal keys as its columns; rows must come sorted by ``keys``."""
    held: list[dict[str, np.ndarray]] = []
    for b in batches:
        if not b.num_rows:
            continue
        columns = {name: _as_numpy(b.column(k)) for k, name in enumerate(b.schema.names)}
        changes = np.zeros(b.num_rows - 1, bool)
        for k in keys:
            changes |= columns[k][1:] != columns[k][:-1]
        cuts = [0, *(np.flatnonzero(changes) + 1).tolist(), b.num_rows]
        for start, end in zip(cuts, cuts[1:], strict=False):
            if held and (start or any(held[-1][k][-1] != columns[k][0] for k in keys)):
                yield _joined(held)
                held = []
            held.append({name: c[start:end] for name, c in columns.items()})
    if held:
        yield _joined(held)


def _joined(parts: list[dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    return parts[0] if len(parts) == 1 else {k: np.concatenate([p[k] for p in parts]) for k in parts[0]}


def local_roots(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the first row of each row's component."""
    root = np.arange(len(linked))
    todo = linked.any(1)
    while todo.any():
        member, frontier = np.zeros(len(linked), bool), np.array([int(np.argmax(todo))])
        first = frontier[0]
        while len(frontier):
            member[frontier] = True
            frontier = np.flatnonzero(linked[frontier].any(0) & ~member)
        root[member] = first
        todo &= ~member
    return root
