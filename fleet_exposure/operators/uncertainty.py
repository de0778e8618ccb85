"""How far incident frequencies could be off by chance.

The panel is imagined drawn anew many times, aircraft by aircraft, each with
all its years. In one pass over the rows, every draw takes an aircraft a
Poisson-distributed number of times, which follows from a hash of the aircraft
and the draw. So all rows of an aircraft agree without being brought together,
and the same rows always give the same result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleet_exposure.operators.measures import rate

DRAWS = 1000
# Exposure is summed in these units, as whole numbers, so that the order of rows does not matter.
EXPOSURE_UNIT = 2.0**-26


def times_drawn(keys: np.ndarray, draws: int) -> np.ndarray:
    """How often each key (a row) is taken in each draw (a column): independent Poisson numbers with mean 1."""
    x = keys.astype(np.uint64)[:, None] + np.arange(1, draws + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    uniform = (x ^ (x >> np.uint64(31))) / 2.0**64
    limits = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)])
    return np.searchsorted(limits, uniform, side="right").astype(float)


def _draw_sums(rows: DataFrame, factors: Sequence[str], draws: int) -> DataFrame:
    """Exposure and incidents of each factor level in each draw."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str | None], np.ndarray] = {}
        for b in batches:
            keys, of = np.unique(b["key"].to_numpy(), return_inverse=True)
            taken = times_drawn(keys, draws)
            values = np.stack([b["exposure"].to_numpy(), b["incidents"].to_numpy()]).astype(float)
            for factor in factors:
                codes = b[factor].dictionary_encode(null_encoding="encode")
                cell = codes.indices.to_numpy() * len(keys) + of
                size = len(codes.dictionary) * len(keys)
                for k, v in enumerate(values):
                    sums = np.bincount(cell, v, size).reshape(-1, len(keys)) @ taken
                    for level, s in zip(codes.dictionary.to_pylist(), sums, strict=True):
                        held.setdefault((factor, level), np.zeros((2, draws), np.int64))[k] += s.astype(np.int64)
        for (factor, level), (exposure, incidents) in held.items():
            yield pa.record_batch(
                {
                    "factor": pa.array([factor] * draws), "level": pa.array([level] * draws, pa.string()),
                    "draw": pa.array(np.arange(draws, dtype=np.int32)), "exposure": pa.array(exposure), "incidents": pa.array(incidents),
                }
            )

    sums = rows.mapInArrow(add, "factor string, level string, draw int, exposure long, incidents long")
    return sums.groupBy("factor", "level", "draw").agg(F.sum("exposure").alias("exposure"), F.sum("incidents").alias("incidents"))


def frequency_uncertainty(frame: DataFrame, factors: Sequence[str], draws: int = DRAWS) -> DataFrame:
    """Frequency per factor level with its standard error and the middle 95% of the draws.

    ``frame`` is a model feature frame. A draw that has no exposure in a level
    says nothing about it.
    """
    levels = F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).alias("level")) for f in factors])
    known = frame.select(F.explode(levels).alias("l"), F.exp("offset").alias("ex"), "label").groupBy("l").agg(
        F.sum("ex").alias("exposure"), F.sum("label").cast("bigint").alias("incidents")
    )
    rows = frame.select(
        F.xxhash64("n_number", "serial_number").alias("key"), *factors,
        F.round(F.exp("offset") / EXPOSURE_UNIT).cast("long").alias("exposure"), F.col("label").cast("long").alias("incidents"),
    )
    drawn = F.try_divide(F.col("incidents").cast("double"), F.col("exposure") * EXPOSURE_UNIT)
    spread = _draw_sums(rows, factors, draws).groupBy(F.col("factor").alias("_f"), F.col("level").alias("_l")).agg(
        F.coalesce(F.stddev_pop(drawn), F.lit(0.0)).alias("std_error"), F.percentile(drawn, F.array(F.lit(0.025), F.lit(0.975))).alias("_range")
    )
    both = known.select("l.*", "exposure", "incidents", rate().alias("frequency")).join(
        spread, (F.col("factor") == F.col("_f")) & F.col("level").eqNullSafe(F.col("_l"))
    )
    ends = [F.coalesce(F.get("_range", F.lit(k)), F.lit(0.0)).alias(name) for k, name in enumerate(("lower", "upper"))]
    return both.select("factor", "level", "exposure", "incidents", "frequency", "std_error", *ends)
