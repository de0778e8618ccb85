"""Near-duplicate embeddings by spherical-cap filters.

A filter is a direction; a vector belongs to it if their inner product
exceeds a threshold. Two vectors at a small angle probably share one of the
filters around them, so only vectors that share a filter are compared, by
their exact cosine.

The directions are a random product code: the components are divided into
sections, each section has its own short list of random unit vectors, and
every combination of one vector per section is a direction. All directions
near a vector are then found from the sections' inner products, without
going through the others.

The number of directions grows with the collection, so that a filter holds
about ``FILTER_ROWS`` vectors at every size; each vector has as many filters
as it takes to miss few links. Of random pairs at exactly the smallest cosine
0.9, about 1% stay unfound or fewer, from a hundred thousand to ten billion
vectors; of closer pairs fewer. Filters that a large cluster fills are compared in tiles.
No link below the cosine is ever reported.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleet_exposure.llm.components import connected_components
from fleet_exposure.llm.tiles import in_tile_pairs, local_roots, sorted_groups
from fleet_exposure.llm.vectors import directions, usable_vectors
from fleet_exposure.session import ensure_checkpoint_dir

FILTER_ROWS = 1024  # vectors in a filter, on average
MISSED = 0.001  # share of the links at exactly the smallest cosine that may stay unfound
SPARE = 1.25  # more filters for each section of a code than if all vectors had equally many
TILE_ROWS = 2048


def _cap_shares(width: int) -> tuple[np.ndarray, np.ndarray]:
    """Angles from near 0 to a half turn, and the share of a sphere's surface within each of them."""
    angles = np.geomspace(1e-9, math.pi, 40_001)
    density = np.sin(angles) ** max(width - 2, 0) * angles  # on a logarithmic scale of angles
    area = np.concatenate([[0], np.cumsum((density[1:] + density[:-1]) / 2)])
    return angles, area / area[-1]


def cap_of(share: float, width: int, cosine: float) -> tuple[float, float]:
    """The least inner product with a direction that ``share`` of all unit vectors have, and how many of
    the vectors at ``cosine`` from such a vector have it too."""
    angles, shares = _cap_shares(width)
    edge = float(np.interp(share, shares, angles))
    limit = math.cos(edge)
    inside = np.interp(share * (np.arange(400) + 0.5) / 400, shares, angles)
    # The neighbour's other part points anywhere on the sphere around the first vector.
    needed = (limit - cosine * np.cos(inside)) / (math.sqrt(max(1 - cosine**2, 1e-12)) * np.maximum(np.sin(inside), 1e-12))
    around, within = _cap_shares(width - 1) if width > 2 else (np.array([0, math.pi]), np.array([0.5, 0.5]))
    both = np.where(needed <= -1, 1.0, np.where(needed >= 1, 0.0, np.interp(np.arccos(np.clip(needed, -1, 1)), around, within)))
    return limit, max(float(both.mean()), 1e-9)


class CapFilters:
    """Random product codes for ``rows`` vectors of ``width`` components and links at ``cosine``."""

    def __init__(self, rows: int, width: int, cosine: float, seed: int = 7):
        share = min(0.25, FILTER_ROWS / max(rows, 1))  # of the vectors that belong to a filter
        limit, both = cap_of(share, width, cosine)
        count = 1 / share
        sections = min(width, max(2, math.ceil(math.log(count, 512))))
        self.each = math.ceil(SPARE * sections * math.log(MISSED) / math.log1p(-both))
        codes = self.each  # independent codes with a filter for each vector, on average
        self._cuts = np.linspace(0, width, 1 + sections).astype(int)
        self._size = math.ceil(count ** (1 / sections))
        self._limit = limit * math.sqrt(sections)
        random = np.random.default_rng(seed)
        self._turns = [np.linalg.qr(random.normal(size=(width, width)))[0] for _ in range(codes)]
        widths = np.diff(self._cuts)
        self._codes = [[directions(random.normal(size=(self._size, w))) for w in widths] for _ in range(codes)]

    def of(self, vectors: np.ndarray) -> list[np.ndarray]:
        """For each vector of length 1, the numbers of all filters it belongs to, ascending."""
        found = [self._decode(vectors @ t, c, k) for k, (t, c) in enumerate(zip(self._turns, self._codes, strict=True))]
        row, code = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.lexsort((code, row))
        return np.split(code[order], np.searchsorted(row[order], np.arange(1, len(vectors))))

    def _decode(self, turned: np.ndarray, codes: list[np.ndarray], first: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and filters whose inner product exceeds the limit, section by section."""
        scores = [turned[:, a:b] @ c.T for a, b, c in zip(self._cuts, self._cuts[1:], codes, strict=False)]
        # What the sections still to come can add at most.
        rest = np.cumsum([s.max(1) for s in scores[::-1]], axis=0)[::-1]
        row, code, total = np.arange(len(turned)), np.full(len(turned), first), np.zeros(len(turned))
        for k, s in enumerate(scores):
            sums = total[:, None] + s[row]
            reach = sums + (rest[k + 1][row][:, None] if k + 1 < len(scores) else 0)
            at, digit = np.nonzero(reach >= self._limit)
            row, code, total = row[at], code[at] * self._size + digit, sums[at, digit]
        return row, code


@functools.lru_cache(maxsize=2)
def _filters(rows: int, width: int, cosine: float) -> CapFilters:
    """The filters as every worker makes them for itself; for wide vectors they are too large to send."""
    return CapFilters(rows, width, cosine)


def _filters_column(embedding: Column, rows: int, width: int, cosine: float) -> Column:
    @F.arrow_udf("array<long>")
    def of(vectors: pa.Array) -> pa.Array:
        filters = _filters(rows, width, cosine)
        flat = vectors.flatten().to_numpy(zero_copy_only=False)
        found = filters.of(directions(flat.reshape(len(vectors), -1)))
        ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate(found))

    return of(embedding)


def _share_earlier(filters: list[np.ndarray], current: int) -> np.ndarray:
    """Matrix of the pairs that have a filter below ``current`` in common."""
    earlier = [f[f < current] for f in filters]
    row = np.repeat(np.arange(len(earlier)), [len(f) for f in earlier])
    names, column, times = np.unique(np.concatenate(earlier), return_inverse=True, return_counts=True)
    column = np.where(times > 1, np.cumsum(times > 1) - 1, -1)[column]
    has = np.zeros((len(earlier), int((times > 1).sum())), np.float32)
    has[row[column >= 0], column[column >= 0]] = 1
    return has @ has.T > 0


def _compare(rows: DataFrame, cosine: float) -> DataFrame:
    """Per vector and group: links that no earlier filter has shown, and a vector of the same component."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for g in sorted_groups(batches, ["bucket", "low", "high"]):
            unit = directions(g["embedding"])
            linked = unit @ unit.T >= cosine
            np.fill_diagonal(linked, False)
            if g["low"][0] != g["high"][0]:
                linked &= g["tile"][:, None] != g["tile"][None, :]
            some = np.flatnonzero(linked.any(1))
            if not len(some):
                continue
            linked = linked[np.ix_(some, some)]
            known = _share_earlier([np.frombuffer(f, np.int64) for f in g["filters"][some]], int(g["bucket"][0]))
            links = (linked & ~known) @ g["copies"][some]
            ids = g["vec_id"][some]
            yield pa.record_batch({"vec_id": ids, "links": links.astype(np.int64), "near": ids[local_roots(linked)]})

    paired = in_tile_pairs(rows, "bucket", "vec_id", TILE_ROWS)
    return paired.mapInArrow(compare, "vec_id long, links long, near long")


def _linked(rows: DataFrame, width: int, cosine: float) -> DataFrame:
    """Rows (vec_id, n_links, component_id) for vectors of ``width`` components."""
    different = rows.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")).checkpoint()
    found = different.withColumn("found", _filters_column(F.col("embedding"), different.count(), width, cosine)).checkpoint()

    @F.arrow_udf("binary")
    def packed(lists: pa.Array) -> pa.Array:
        return pa.array([np.array(x, np.int64).tobytes() for x in lists.to_pylist()], pa.binary())

    found = found.withColumn("filters", packed("found"))
    dealt = found.select("vec_id", "copies", "embedding", "filters", F.explode("found").alias("bucket"))
    compared = _compare(dealt, cosine).checkpoint()
    links = compared.groupBy("vec_id").agg(F.sum("links").alias("links"))
    components = connected_components(compared.select(F.col("vec_id").alias("a"), F.col("near").alias("b")))
    known = different.join(links, "vec_id", "left").join(components, F.col("vec_id") == F.col("node"), "left")
    known = known.select(
        "embedding",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
    )
    return rows.join(known, "embedding").select("vec_id", "n_links", "component_id")


def near_duplicates(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Rows (vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding).

    ``n_links`` counts the other vectors found at ``cosine`` or more,
    ``component_id`` is the smallest id that can be reached over links, and
    the vector with that id is kept. Equal vectors are compared once and
    counted with their copies. Vectors of different lengths don't link.
    Vectors without a direction (see ``usable_vectors``) link with nothing
    and are kept.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows, widths = usable_vectors(vectors.where("vec_id is not null"))
    out = vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    if widths:
        linked = reduce(DataFrame.union, [_linked(rows.where(F.size("embedding") == w), w, cosine) for w in widths])
        rest = vectors.select("vec_id").exceptAll(linked.select("vec_id"))
        out = linked.union(rest.select("vec_id", F.lit(0).cast("long"), "vec_id"))
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
