"""Exposure and incident-frequency summaries of the panel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

MEASURES = ["aircraft", "line_count", "exposure", "incidents", "frequency"]


def measure_exprs() -> list[Column]:
    """Distinct aircraft, rows, summed exposure and incidents.

    Aircraft are counted through their 64-bit key, which is never NULL, so a
    NULL serial still counts as an aircraft.
    """
    return [
        F.count_distinct("unique_id_ac").alias("aircraft"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum("ex").alias("exposure"),
        F.sum("nu_cl").cast("bigint").alias("incidents"),
    ]


def rate(incidents: str = "incidents", exposure: str = "exposure") -> Column:
    """Incidents per year of exposure; NULL when there is no exposure."""
    return F.try_divide(F.col(incidents).cast("double"), F.col(exposure))


def frequency(panel: DataFrame, by: Sequence[Column | str]) -> DataFrame:
    """Aircraft, rows, exposure, incidents and frequency per combination of
    ``by``, NULL being a value of its own."""
    by = list(by)
    out = panel.groupBy(*by).agg(*measure_exprs())
    return out.withColumn("frequency", rate())


def frequency_rollup(panel: DataFrame, outer: str, inner: str) -> DataFrame:
    """Frequencies per (outer, inner), subtotals per outer and a grand total.

    ``level`` is 0, 1 or 2 for detail, subtotal and total rows, so a detail
    row whose inner value is NULL is not mistaken for a subtotal.
    """
    out = panel.rollup(outer, inner).agg(F.grouping_id().alias("_g"), *measure_exprs())
    level = F.when(F.col("_g") == 0, 0).when(F.col("_g") == 1, 1).otherwise(2)
    return out.select(outer, inner, level.alias("level"), "aircraft", "line_count", "exposure", "incidents").withColumn(
        "frequency", rate()
    )


def rate_ratio(panel: DataFrame, flag: str, yes: str = "Y", no: str = "N") -> DataFrame:
    """Frequency of rows flagged ``yes`` against rows flagged ``no``: one row."""
    is_yes, is_no = F.col(flag) == yes, F.col(flag) == no
    out = panel.agg(
        F.sum(F.when(is_yes, F.col("ex"))).alias("kit_exposure"),
        F.sum(F.when(is_yes, F.col("nu_cl"))).cast("bigint").alias("kit_incidents"),
        F.sum(F.when(is_no, F.col("ex"))).alias("other_exposure"),
        F.sum(F.when(is_no, F.col("nu_cl"))).cast("bigint").alias("other_incidents"),
    )
    out = out.withColumn("kit_frequency", rate("kit_incidents", "kit_exposure")).withColumn(
        "other_frequency", rate("other_incidents", "other_exposure")
    )
    return out.withColumn(
        "rate_ratio",
        F.when(F.col("other_frequency") != 0, F.try_divide(F.col("kit_frequency"), F.col("other_frequency"))),
    )


def top_k(summary: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Rank rows of an aggregated summary and keep ranks 1 to k.

    ``orderBy().limit(k)`` is planned as a per-partition top-k followed by a
    merge of at most k rows per partition; the rank is then numbered over
    those k rows only.
    """
    order = list(order)
    best = summary.orderBy(*order).limit(k)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
