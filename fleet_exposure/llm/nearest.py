"""Nearest neighbours by largest inner product, as a join of matrix blocks.

Queries and candidates meet block by block. A block's product is taken over
vectors rounded to 8-bit integers first; the rounding errors bound how far it
can be off, so that only pairs which may still be among the nearest are
computed again from the original vectors in double precision. Heaps keep the
nearest of each query while the candidates stream by. The result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from heapq import heappush, heappushpop

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleet_exposure.llm.tiles import sorted_groups
from fleet_exposure.llm.vectors import usable_vectors

# Queries in a block, candidates multiplied with them at once, and the fewest
# candidates for which a task of their own is worth its start.
QUERY_ROWS = 4096
CANDIDATE_ROWS = 1024
GROUP_ROWS = 8192


class Rounded:
    """Vectors as multiples of 8-bit integers, with the lengths that bound the error of a product."""

    def __init__(self, vectors: np.ndarray):
        self.exact = vectors.astype(np.float64)
        step = np.abs(self.exact).max(1, keepdims=True) / 127
        whole = np.rint(self.exact / step).astype(np.int8)
        near = whole * step
        self.whole, self.step = whole, step[:, 0]
        self.length = np.linalg.norm(self.exact, axis=1)
        self.near_length = np.linalg.norm(near, axis=1)
        self.error = np.linalg.norm(self.exact - near, axis=1)

    def product(self, other: Rounded) -> tuple[np.ndarray, np.ndarray]:
        """Approximate inner products and how far each can be off.

        Sums of products of 8-bit integers are exact in single precision up
        to a thousand components, and single precision has the fast product.
        """
        kind = np.float32 if self.whole.shape[1] <= 1000 else np.float64
        dots = (self.whole.astype(kind) @ other.whole.astype(kind).T) * self.step[:, None] * other.step
        bound = self.length[:, None] * other.error + self.error[:, None] * other.near_length
        return dots, bound + 1e-9 * self.length[:, None] * other.length


class NearestHeaps:
    """The ``k`` nearest candidates seen so far of each query of a block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self._queries, self._k = ids, Rounded(vectors), k
        self.heaps: list[list[tuple[float, int]]] = [[] for _ in ids]
        self._least = np.full(len(ids), -np.inf)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        others = Rounded(vectors)
        dots, bound = self._queries.product(others)
        own = self.ids[:, None] == ids[None, :]
        sure = np.where(own, -np.inf, dots - bound)
        least = self._least
        if len(ids) > self._k:
            least = np.maximum(least, np.partition(sure, -self._k, axis=1)[:, -self._k])
        query, other = np.nonzero((dots + bound >= least[:, None]) & ~own)
        scores = np.einsum("ij,ij->i", self._queries.exact[query], others.exact[other])
        for q, score, i in zip(query.tolist(), scores.tolist(), ids[other].tolist(), strict=True):
            heap = self.heaps[q]
            if len(heap) < self._k:
                heappush(heap, (score, -i))
            elif (score, -i) > heap[0]:
                heappushpop(heap, (score, -i))
        self._least = np.array([h[0][0] if len(h) == self._k else -np.inf for h in self.heaps])

    def rows(self) -> pa.RecordBatch:
        sizes = [len(h) for h in self.heaps]
        return pa.record_batch(
            {
                "query_id": np.repeat(self.ids, sizes),
                "vec_id": np.array([-i for h in self.heaps for _, i in h], np.int64),
                "score": np.array([s for h in self.heaps for s, _ in h], np.float64),
            }
        )


def _found(asked: DataFrame, others: DataFrame, k: int) -> DataFrame:
    """Rows (query_id, vec_id, score) with the nearest of each query, and more; all vectors have the same length."""
    tasks = int(asked.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(1, -(-asked.count() // QUERY_ROWS))
    groups = max(1, min(-(-others.count() // GROUP_ROWS), -(-tasks // blocks)))

    def dealt(rows: DataFrame, is_query: bool) -> DataFrame:
        """Each query in every group of its block, each candidate in its group for every block."""
        own, every = ("block", "grp") if is_query else ("grp", "block")
        parts, copies = (blocks, groups) if is_query else (groups, blocks)
        rows = rows.withColumn("row", F.monotonically_increasing_id())
        return rows.select(
            F.expr(f"cast(pmod(xxhash64(vec_id, row), {parts}) as int)").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(every),
            F.lit(0 if is_query else 1).alias("role"),
            "vec_id",
            "embedding",
        )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps, place = None, None
        for b in batches:
            for start in range(0, b.num_rows, CANDIDATE_ROWS):
                for g in sorted_groups(iter([b.slice(start, CANDIDATE_ROWS)]), ["block", "grp", "role"]):
                    here = (int(g["block"][0]), int(g["grp"][0]))
                    if g["role"][0] == 0:
                        if heaps is not None and place == here:  # a block's queries can span batches
                            g = {c: np.concatenate([held[c], g[c]]) for c in ("vec_id", "embedding")}
                        elif heaps is not None:
                            yield heaps.rows()
                        held, place = g, here
                        heaps = NearestHeaps(g["vec_id"], g["embedding"], k)
                    elif place == here:
                        heaps.add(g["vec_id"], g["embedding"])
        if heaps is not None:
            yield heaps.rows()

    both = dealt(asked, True).unionByName(dealt(others, False))
    both = both.repartition("block", "grp").sortWithinPartitions("block", "grp", "role")
    return both.mapInArrow(search, "query_id long, vec_id long, score double")


def nearest_neighbours(queries: DataFrame, candidates: DataFrame, k: int = 20) -> DataFrame:
    """Rows (query_id, rank, vec_id, score): the ``k`` candidates of largest inner product per query.

    Both inputs have (vec_id, embedding). Nearest first, ties to the smaller
    id, fewer rows if there are fewer candidates of the query's length.
    Candidates with the query's own id are passed over; queries that share an
    id count once, candidates that share one count each. Vectors without a
    direction (see ``usable_vectors``) take no part.
    """
    others, widths = usable_vectors(candidates.where("vec_id is not null"))
    asked, _ = usable_vectors(queries.where("vec_id is not null"))
    asked = asked.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    of_width = [[rows.where(F.size("embedding") == w) for rows in (asked, others)] for w in widths or [0]]
    found = reduce(DataFrame.union, [_found(*rows, k) for rows in of_width])
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
