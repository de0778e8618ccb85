"""Odds of a yes-or-no outcome by the levels of some factors.

A logistic model with an effect for every level and no reference level. The
squared effects are penalised, which makes the estimates unique and keeps
those of levels with few rows, or with one outcome only, finite.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleet_exposure.models.glm import INTERCEPT
from fleet_exposure.session import ensure_checkpoint_dir

_RESULT = "term string, level string, {rows} bigint, {hits} bigint, odds_ratio double"


def level_odds(rows: DataFrame, outcome: str, factors: Sequence[str], counted_as: tuple[str, str] = ("line_count", "hits")) -> DataFrame:
    """The odds ratio of every level of ``factors`` and the intercept's odds, with rows and hits.

    The estimates minimise the negative log likelihood of ``outcome`` (0 or 1;
    rows with NULL are left out) plus half the sum of squared effects, the
    intercept's excepted. NULL counts as a level. The result is empty when all
    outcomes are equal, as no odds can be told then. ``counted_as`` names the
    two columns of counts.
    """
    spark, schema = rows.sparkSession, _RESULT.format(rows=counted_as[0], hits=counted_as[1])
    ensure_checkpoint_dir(spark)
    # One row per combination of levels and outcome gives the same estimates as all rows.
    cells = rows.where(F.col(outcome).isNotNull()).groupBy(*factors, F.col(outcome).cast("double").alias("label")).agg(
        F.count("*").alias("weight")
    ).checkpoint()
    terms = F.array(F.struct(F.lit(INTERCEPT).alias("term"), F.lit(None).cast("string").alias("level")), *[
        F.struct(F.lit(f).alias("term"), F.col(f).alias("level")) for f in factors
    ])
    counts = cells.select(F.explode(terms).alias("t"), "label", "weight").groupBy("t").agg(
        F.sum("weight").alias("n"), F.sum(F.when(F.col("label") == 1, F.col("weight")).otherwise(0)).alias("hits")
    )
    found = {(r.term, r.level): (r.n, r.hits) for r in counts.select("t.*", "n", "hits").collect()}  # a row per level
    total, hits = found.pop((INTERCEPT, None), (0, 0))
    if hits in (0, total):
        return spark.createDataFrame([], schema)
    levels = sorted(found, key=lambda t: (t[0], t[1] or ""))
    design = cells.select(
        "label", "weight", *[F.col(f).eqNullSafe(F.lit(level)).cast("double").alias(f"_{k}") for k, (f, level) in enumerate(levels)]
    )
    design = VectorAssembler(inputCols=[f"_{k}" for k in range(len(levels))], outputCol="features").transform(design)
    # The solver averages the likelihood over the rows, so the penalty is divided by them as well.
    solver = LogisticRegression(
        weightCol="weight", regParam=1.0 / total, elasticNetParam=0.0, standardization=False, maxIter=1000, tol=1e-12
    )
    model = solver.fit(design)
    effects = [(INTERCEPT, None, total, hits, model.intercept)]
    effects += [(*level, *found[level], float(b)) for level, b in zip(levels, model.coefficients.toArray())]
    log_odds = spark.createDataFrame(effects, schema)
    return log_odds.withColumn("odds_ratio", F.exp("odds_ratio"))
