"""Poisson rate models with a log-exposure offset.

Model: incidents ~ Poisson(mu), log(mu) = intercept + log(exposure) + the
effects of each factor's levels, with each factor's reference level (the one
with the largest exposure) at 0. MLlib's ``GeneralizedLinearRegression``
solves it by iteratively reweighted least squares: each iteration is one
aggregation over the fitting rows on the executors and a small linear solve
on the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import chain

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from fleet_exposure.session import ensure_checkpoint_dir

INTERCEPT = "intercept"

COEFFICIENT_SCHEMA = StructType(
    [
        StructField("term", StringType()),
        StructField("level", StringType()),
        StructField("coefficient", DoubleType()),
        StructField("rate_ratio", DoubleType()),
    ]
)


def reference_level(collapsed: DataFrame, factor: str) -> str | None:
    """The level with the largest exposure; ties go to the smallest value.

    Runs on the collapsed input and brings one value to the driver.
    """
    per_level = collapsed.groupBy(F.col(factor).alias("level")).agg(F.sum("exposure").alias("exposure"))
    best = per_level.orderBy(F.col("exposure").desc(), F.col("level").asc_nulls_first()).limit(1).collect()
    return best[0].level if best else None


def _levels(collapsed: DataFrame, factor: str) -> list[tuple[str, int]]:
    """(level, incidents) per level of a factor; one row per level reaches the driver."""
    rows = collapsed.groupBy(F.col(factor).alias("level")).agg(F.sum("incidents").alias("n")).collect()
    return sorted(((r.level, int(r.n or 0)) for r in rows), key=lambda t: (t[0] is not None, t[0]))


def pool_empty_levels(collapsed: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Count each level without incidents towards its factor's reference level.

    A model fitted on the result gives rows of such a level, whose own rate
    can't be estimated, the reference level's effect instead of a rate of 0.
    """
    for f in factors:
        empty = [lv for lv, n in _levels(collapsed, f) if n == 0 and lv is not None]
        if empty:
            reference = reference_level(collapsed.where(~F.col(f).isin(*empty)), f)
            collapsed = collapsed.withColumn(f, F.when(F.col(f).isin(*empty), F.lit(reference)).otherwise(F.col(f)))
    return collapsed


def _lookup(mapping: dict[str, float], c: Column) -> Column:
    if not mapping:
        return F.lit(None).cast("double")
    m = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.try_element_at(m, c)


@dataclass
class PoissonFit:
    """A fitted rate model: intercept, non-reference level effects and the
    levels with no incidents, whose rate estimate is zero."""

    factors: list[str]
    reference: dict[str, str | None]
    intercept: float
    coefficients: dict[str, dict[str, float]]
    zero_levels: dict[str, list[str]] = field(default_factory=dict)
    iterations: int = 0

    def table(self, spark: SparkSession) -> DataFrame:
        """One row for the intercept and one per non-reference level with a
        finite estimate: coefficient and rate ratio exp(coefficient)."""
        rows = [(INTERCEPT, None, self.intercept, math.exp(self.intercept))]
        for f in self.factors:
            for level, beta in sorted(self.coefficients[f].items()):
                rows.append((f, level, beta, math.exp(beta)))
        return spark.createDataFrame(rows, COEFFICIENT_SCHEMA)

    def log_rate(self) -> Column:
        """Linear predictor without the offset; unknown and reference levels add 0."""
        total = F.lit(self.intercept)
        for f in self.factors:
            total = total + F.coalesce(_lookup(self.coefficients[f], F.col(f)), F.lit(0.0))
        return total

    def rate(self) -> Column:
        """Predicted incidents per year of exposure; 0 for a level without incidents."""
        zero = F.lit(False)
        for f in self.factors:
            if self.zero_levels.get(f):
                zero = zero | F.col(f).isin(*self.zero_levels[f])
        return F.when(zero, F.lit(0.0)).otherwise(F.exp(self.log_rate()))


def fit_poisson(collapsed: DataFrame, factors: Sequence[str], max_iter: int = 100, tol: float = 1e-12) -> PoissonFit:
    """Maximum-likelihood Poisson rate model on a collapsed input.

    ``collapsed`` has the factor columns, ``exposure`` and ``incidents``, one
    row per factor combination. A level without incidents has no finite
    estimate; its rows carry no information about the other effects in the
    limit, so they are set aside before fitting and the level's rate is 0.
    """
    factors = list(factors)
    spark = collapsed.sparkSession
    ensure_checkpoint_dir(spark)
    data = collapsed.where(F.col("exposure") > 0).checkpoint()
    zero_levels = {f: [lv for lv, n in _levels(data, f) if n == 0 and lv is not None] for f in factors}
    keep = F.lit(True)
    for f in factors:
        if zero_levels[f]:
            keep = keep & ~F.col(f).isin(*zero_levels[f])
    fit_rows = data.where(keep)
    # Levels without incidents are set aside, so the reference is one of the others.
    reference = {f: reference_level(fit_rows, f) for f in factors}
    dummies: list[tuple[str, str, str]] = []
    for f in factors:
        for lv, _ in _levels(fit_rows, f):
            if lv is not None and lv != reference[f]:
                dummies.append((f, lv, f"_d{len(dummies)}"))
    design = fit_rows.select(
        F.col("incidents").cast("double").alias("label"),
        F.ln("exposure").alias("offset"),
        *[F.when(F.col(f) == lv, 1.0).otherwise(0.0).alias(name) for f, lv, name in dummies],
    )
    coefficients: dict[str, dict[str, float]] = {f: {} for f in factors}
    if not dummies:
        # Intercept only: the rate is total incidents over total exposure.
        tot = fit_rows.agg(F.sum("incidents").alias("n"), F.sum("exposure").alias("e")).first()
        intercept = math.log(tot.n / tot.e) if tot.n else float("-inf")
        return PoissonFit(factors, reference, intercept, coefficients, zero_levels, 0)
    design = VectorAssembler(inputCols=[d[2] for d in dummies], outputCol="features").transform(design)
    glr = GeneralizedLinearRegression(
        family="poisson", link="log", offsetCol="offset", maxIter=max_iter, tol=tol, regParam=0.0
    )
    model = glr.fit(design)
    for (f, lv, _), beta in zip(dummies, model.coefficients.toArray()):
        coefficients[f][lv] = float(beta)
    iterations = model.summary.numIterations if model.hasSummary else 0
    return PoissonFit(factors, reference, float(model.intercept), coefficients, zero_levels, iterations)


def one_factor_closed_form(panel: DataFrame, factor: str) -> DataFrame:
    """Fitted rates of a one-factor Poisson rate model, in closed form.

    With one factor the maximum-likelihood rate of a level is its incidents
    over its exposure, so no iterative fit is needed. The reference level
    has the largest exposure (ties: smallest value).
    """
    per_level = panel.groupBy(F.col(factor).alias("level")).agg(
        F.sum("ex").alias("exposure"), F.sum("nu_cl").cast("bigint").alias("incidents")
    )
    per_level = per_level.withColumn("rate", F.try_divide(F.col("incidents").cast("double"), F.col("exposure")))
    best = per_level.orderBy(F.col("exposure").desc(), F.col("level").asc_nulls_first()).limit(1).collect()
    if not best:
        return per_level.select(
            "level", "exposure", "incidents", "rate",
            F.lit(None).cast("double").alias("rate_ratio"),
            F.lit(None).cast("double").alias("coefficient"),
            F.lit(False).alias("is_reference"),
        )
    ref_level, ref_rate = best[0].level, best[0].rate
    ratio = F.try_divide(F.col("rate"), F.lit(ref_rate)) if ref_rate else F.lit(None).cast("double")
    is_ref = F.col("level").eqNullSafe(F.lit(ref_level))
    return per_level.select(
        "level",
        "exposure",
        "incidents",
        "rate",
        ratio.alias("rate_ratio"),
        F.when(F.col("rate") > 0, F.ln(ratio)).alias("coefficient"),
        is_ref.alias("is_reference"),
    )
