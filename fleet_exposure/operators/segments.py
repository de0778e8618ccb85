"""Groups of aircraft, by any combination of factors, with more incidents than their exposure explains."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def excess_segments(cells: DataFrame, factors: Sequence[str], least_share: float = 0.01, least_excess: float = 3.0) -> DataFrame:
    """All segments with at least ``least_share`` of the exposure and ``least_excess`` standard deviations too many incidents.

    ``cells`` has exposure and incidents per combination of all factors. A
    segment is extended by one factor at a time, in the order of the factors,
    and only while it holds enough exposure, as its parts hold no more than it.
    """
    cells = cells.select(*factors, "exposure", "incidents").checkpoint()
    exposure, incidents = cells.agg(F.sum("exposure"), F.sum("incidents")).first()
    fixed = [F.when(F.col("mask").bitwiseAND(1 << k) != 0, F.col(f)).alias(f) for k, f in enumerate(factors)]
    columns = [*fixed, F.bit_count("mask").cast("int").alias("factors"), "exposure", "incidents"]
    rows = cells.withColumn("mask", F.lit(0))
    found = []
    for _ in factors if incidents else []:
        # One further factor, after those that are fixed already.
        later = F.filter(F.array(*[F.lit(1 << k) for k in range(len(factors))]), lambda bit: bit > F.col("mask"))
        longer = rows.withColumn("bit", F.explode(later)).withColumn("mask", F.col("mask") + F.col("bit")).drop("bit")
        key = F.struct(*[F.coalesce(F.when(F.col("mask").bitwiseAND(1 << k) != 0, F.col(f)), F.lit("")).alias(f) for k, f in enumerate(factors)])
        longer = longer.withColumn("key", key)
        sums = longer.groupBy("mask", "key").agg(F.sum("exposure").alias("exposure"), F.sum("incidents").cast("bigint").alias("incidents"))
        large = sums.where(F.col("exposure") >= least_share * exposure).checkpoint()
        if large.isEmpty():
            break
        found.append(large.select("mask", "key.*", "exposure", "incidents").select(*columns))
        rows = longer.join(large.select("mask", "key"), ["mask", "key"], "left_semi").drop("key").checkpoint()
    if not found:
        found = [cells.withColumn("mask", F.lit(0)).select(*columns).limit(0)]
    expected = F.col("exposure") * F.lit((incidents or 0) / exposure if exposure else None).cast("double")
    segments = reduce(DataFrame.union, found).withColumn("expected", expected)
    segments = segments.withColumn("excess", F.try_divide(F.col("incidents") - F.col("expected"), F.sqrt("expected")))
    return segments.where(F.col("excess") >= least_excess)
