"""Incident rates of many small groups, each weighed against the group it belongs to.

How far a group's own rate is trusted depends on its exposure and on how much
the groups differ beyond chance, which is learnt from all of them together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _smoothed(groups: DataFrame, prior: str, out: str) -> DataFrame:
    """Add ``out``: the rate of each group (exposure, incidents), drawn towards the rate in ``prior``."""
    e, p = F.col("exposure"), F.col(prior)
    distance = F.try_divide(F.col("incidents").cast("double"), e) - p
    beyond_chance = F.try_divide(F.sum(F.when(e > 0, e * distance**2 - p)), F.sum(F.when(e > 0, e)))
    spread = groups.agg(F.greatest(beyond_chance, F.lit(0.0))).first()[0] or 0.0
    own = F.try_divide(spread * e, spread * e + p)
    rate = p + own * distance if spread else p
    return groups.withColumn(out, F.when(e > 0, rate).otherwise(p))


def nested_rates(panel: DataFrame, outer: str, inner: str, last_year: int) -> DataFrame:
    """Rate per ``inner`` level within its ``outer`` level, learnt up to ``last_year``, against what came later.

    Outer levels lean on the overall rate and inner ones on that of their
    outer level; NULL is a level. Without any exposure up to ``last_year``
    there is no rate to lean on, and all rates are NULL.
    """
    learnt = F.year("start_date") <= last_year

    def total(condition: Column, column: str, kind: str) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0)).cast(kind)

    groups = panel.groupBy(outer, inner).agg(
        total(learnt, "ex", "double").alias("exposure"),
        total(learnt, "nu_cl", "bigint").alias("incidents"),
        total(~learnt, "ex", "double").alias("later_exposure"),
        total(~learnt, "nu_cl", "bigint").alias("later_incidents"),
    ).checkpoint()
    outers = groups.groupBy(F.col(outer).alias("_outer")).agg(F.sum("exposure").alias("exposure"), F.sum("incidents").alias("incidents"))
    overall = outers.agg(F.try_divide(F.sum("incidents").cast("double"), F.sum("exposure"))).first()[0]
    outers = _smoothed(outers.withColumn("_overall", F.lit(overall).cast("double")), "_overall", "outer_rate")
    rated = groups.join(outers.select("_outer", "outer_rate"), F.col(outer).eqNullSafe(F.col("_outer")))
    rated = _smoothed(rated.drop("_outer"), "outer_rate", "rate")
    return rated.select(
        outer, inner, "exposure", "incidents", "outer_rate", "rate", "later_exposure", "later_incidents",
        (F.col("rate") * F.col("later_exposure")).alias("later_expected"),
    )
