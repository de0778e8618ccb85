"""Whitening of embeddings: uncorrelated components of equal variance.

Vectors are rounded down to a grid and equal ones are grouped. The mean and
the covariance are fitted on the different vectors, each counted once or as
often as it occurs, and each is projected on the directions of greatest
variance once; the result is joined back to all rows.

Tasks add up centred products of their own vectors, and these matrices are
added row by row, so that no task holds more than one matrix for each length
of vector. The eigenvectors, a few per length, go through the driver.

Vectors that are null or hold null or non-finite entries are left out, as are
vectors without entries. Vectors of each length are fitted by themselves. A
direction without variance can't be scaled: its scores are null, and it
explains nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleet_exposure.session import ensure_checkpoint_dir

GRID = 256  # steps per unit
# A task passes on its sums once they hold this many numbers.
HELD_SUMS = 1 << 24


def grid_vector(embedding: Column, grid: int = GRID) -> Column:
    """The vector in whole steps of the grid, rounded down."""
    return F.transform(embedding, lambda c: F.floor(c.cast("double") * grid))


def _by_width(lists: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length that occurs: the length, the rows that have it, and these as a matrix."""
    flat = lists.flatten().to_numpy(zero_copy_only=False)
    widths = lists.value_lengths().to_numpy(zero_copy_only=False)
    starts = np.cumsum(widths) - widths
    for width in np.unique(widths).tolist():
        rows = np.flatnonzero(widths == width)
        yield width, rows, flat[starts[rows][:, None] + np.arange(width)]


def _sums(vectors: DataFrame, products, kind: str) -> DataFrame:
    """Rows (width, row, sums) of the matrix ``products(width, vectors, weights)``, added up over all vectors."""
    schema, dtype = f"width int, row int, sums array<{kind}>", {"long": np.int64, "double": np.float64}[kind]

    def rows(held: dict[tuple[int, int], np.ndarray]) -> pa.RecordBatch:
        width, row = np.array(list(held), np.int32).reshape(-1, 2).T
        lists = pa.array([v.astype(dtype) for v in held.values()], pa.list_(pa.from_numpy_dtype(dtype)))
        return pa.record_batch({"width": pa.array(width), "row": pa.array(row), "sums": lists})

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for b in batches:
            weights = b["weight"].to_numpy()
            for width, found, x in _by_width(b["x"]):
                held[width] = held.get(width, 0) + products(width, x, weights[found])
            if sum(m.size for m in held.values()) > HELD_SUMS:
                yield from (rows({(w, k): v for k, v in enumerate(m)}) for w, m in held.items())
                held = {}
        yield from (rows({(w, k): v for k, v in enumerate(m)}) for w, m in held.items())

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[int, int], np.ndarray] = {}
        for b in batches:
            for width, row, values in zip(b["width"].to_pylist(), b["row"].to_pylist(), b["sums"], strict=True):
                held[width, row] = held.get((width, row), 0) + values.values.to_numpy()
        yield rows(held)

    return vectors.select("x", "weight").mapInArrow(multiply, schema).repartition("width", "row").mapInArrow(add, schema)


def _axes(covariance: DataFrame, components: int) -> DataFrame:
    """Per length of vector: total variance, greatest variances and their unit directions, joined."""

    def decompose(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("row")
        matrix = np.array(rows["sums"].to_pylist())
        values, vectors = np.linalg.eigh(matrix)
        most = np.argsort(-values, kind="stable")[:components]
        axes = vectors[:, most].T
        axes = axes * np.sign(axes[np.arange(len(axes)), np.abs(axes).argmax(1)])[:, None]
        values = np.where(values[most] > np.abs(values).max() * len(matrix) * np.finfo(float).eps, values[most], 0.0)
        return pa.table(
            {"width": [len(matrix)], "total": [float(np.trace(matrix))], "variances": [values], "axes": [axes.ravel()]},
            pa.schema([("width", pa.int32()), ("total", pa.float64()), ("variances", pa.list_(pa.float64())), ("axes", pa.list_(pa.float64()))]),
        )

    return covariance.groupBy("width").applyInArrow(decompose, "width int, total double, variances array<double>, axes array<double>")


def _deviation(x: np.ndarray, n: int, total: list[int]) -> list[int | None]:
    """The sum of (n x - total) squared over the entries of each vector, exactly; null beyond 64 bits."""
    small = np.abs(x).max(initial=0) < 1 << 20 and max(map(abs, total), default=0) * len(total) < 1 << 42
    x, total_ = (x, np.array(total, np.int64)) if small else (x.astype(object), np.array(total, object))
    squares, products = (x * x).sum(1).tolist(), (x * total_).sum(1).tolist()
    constant = sum(t * t for t in total)
    exact = (n * n * q - 2 * n * p + constant for q, p in zip(squares, products, strict=True))
    return [v if v < 1 << 63 else None for v in exact]


def whiten(vectors: DataFrame, components: int = 4, by_copies: bool = False) -> DataFrame:
    """Rows (vec_id, n, deviation, scores, explained, identity_error) for ``vectors`` (vec_id, embedding).

    ``n`` is the weight of all fitted vectors, ``deviation`` the squared
    distance of the vector from the mean in units of 1/n steps, ``scores`` the
    whitened components by falling variance, ``explained`` the share of the
    variance that each holds. ``identity_error`` is the greatest difference
    between the covariance of the scores and the identity. With ``by_copies``
    a vector counts in the fit as often as it occurs.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.where(finite & (F.size("embedding") > 0)).select("vec_id", grid_vector(F.col("embedding")).alias("x"))
    weight = F.count("*") if by_copies else F.lit(1).cast("long")
    different = rows.groupBy("x").agg(weight.alias("weight")).checkpoint()

    def count(width: int, x: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return np.concatenate([[weights.sum()], weights @ x])[None]

    totals = {r["width"]: (r["sums"][0], r["sums"][1:]) for r in _sums(different, count, "long").collect()}
    means = {w: np.array(total, float) / n for w, (n, total) in totals.items()}

    def centred(width: int, x: np.ndarray, weights: np.ndarray) -> np.ndarray:
        c = x - means[width]
        return (c * weights[:, None]).T @ c / totals[width][0]

    fitted = {r["width"]: r for r in _axes(_sums(different, centred, "double"), components).collect()}
    scales = {w: np.array(r["variances"]) ** 0.5 for w, r in fitted.items()}
    turns = {w: np.array(r["axes"]).reshape(-1, w).T for w, r in fitted.items()}
    shares = {w: [v / r["total"] if r["total"] else 0.0 for v in r["variances"]] for w, r in fitted.items()}

    @F.arrow_udf("n long, deviation long, scores array<double>, explained array<double>")
    def project(lists: pa.Array) -> pa.Array:
        out: list[dict] = [{}] * len(lists)
        for width, found, x in _by_width(lists):
            n, total = totals[width]
            with np.errstate(divide="ignore", invalid="ignore"):
                scores = (x - means[width]) @ turns[width] / scales[width]
            scores = np.where(scales[width] > 0, scores, None).tolist()
            for k, deviation, s in zip(found.tolist(), _deviation(x, n, total), scores, strict=True):
                out[k] = {"n": n, "deviation": deviation, "scores": s, "explained": shares[width]}
        numbers = pa.list_(pa.float64())
        fields = [("n", pa.int64()), ("deviation", pa.int64()), ("scores", numbers), ("explained", numbers)]
        return pa.array(out, pa.struct(fields))

    known = different.select("x", "weight", project(F.col("x")).alias("p")).select("x", "weight", "p.*").checkpoint()
    score = [F.get("scores", F.lit(k)) for k in range(components)]
    means_of = [(F.sum(s * F.col("weight")) / F.sum("weight")).alias(f"m{k}") for k, s in enumerate(score)]
    by_width = known.withColumn("width", F.size("x"))
    centre = by_width.groupBy("width").agg(*means_of)
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    off = [
        F.abs(F.sum((score[i] - F.col(f"m{i}")) * (score[j] - F.col(f"m{j}")) * F.col("weight")) / F.sum("weight") - int(i == j))
        for i, j in pairs
    ]
    errors = by_width.join(centre, "width").groupBy("width").agg(F.coalesce(F.greatest(*off, F.lit(0.0)), F.lit(0.0)).alias("identity_error"))
    known = by_width.join(errors, "width").select("x", "n", "deviation", "scores", "explained", "identity_error")
    return rows.join(known, "x").drop("x")
