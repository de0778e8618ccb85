"""Which pairs of factors act on incident frequency jointly.

Three Poisson rate models are compared for each pair: one rate for all rows,
a product of one value per level of either factor, and a free rate for each
pair of levels. What the third explains beyond the second is the interaction.
All three depend on the panel only through exposure and incidents per pair of
levels, so the panel is read once, whatever the number of pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_RESULT = "factor_a string, factor_b string, combinations bigint, gain_separate double, gain_joint double, interaction double"


def factor_interactions(cells: DataFrame, factors: Sequence[str]) -> DataFrame:
    """One row per pair of ``factors``: how much each model lowers the deviance of a single rate.

    ``cells`` has the factors, ``exposure`` and ``incidents``, in one or more
    rows per combination. NULL counts as a level. Without any incident all
    gains are 0.
    """
    pairs = F.array(*[
        F.struct(F.lit(a).alias("factor_a"), F.lit(b).alias("factor_b"), F.col(a).alias("level_a"), F.col(b).alias("level_b"))
        for a, b in combinations(sorted(factors), 2)
    ])
    tables = cells.select(F.explode(pairs).alias("p"), "exposure", "incidents").groupBy("p").agg(
        F.sum("exposure").alias("exposure"), F.sum("incidents").cast("double").alias("incidents")
    )
    # A group is one pair of factors: as many rows as it has pairs of levels.
    return tables.select("p.*", "exposure", "incidents").groupBy("factor_a", "factor_b").applyInPandas(_compare, _RESULT)


def _compare(table: pd.DataFrame) -> pd.DataFrame:
    levels = [pd.factorize(table[c], use_na_sentinel=False)[0] for c in ("level_a", "level_b")]
    exposure, incidents = table["exposure"].to_numpy(), table["incidents"].to_numpy()
    overall = exposure * (incidents.sum() / exposure.sum())
    joint = _gain(incidents, incidents, overall)
    separate = _separate_gain(incidents, overall, levels)
    row = (table["factor_a"].iloc[0], table["factor_b"].iloc[0], len(table), separate, joint, joint - separate)
    return pd.DataFrame([row], columns=["factor_a", "factor_b", "combinations", "gain_separate", "gain_joint", "interaction"])


def _gain(incidents: np.ndarray, expected: np.ndarray, overall: np.ndarray) -> float:
    """By how much ``expected`` lowers the deviance of ``overall``; both add up to the incidents."""
    some = incidents > 0
    return max(0.0, 2.0 * float(np.sum(incidents[some] * np.log(expected[some] / overall[some]))))


def _separate_gain(incidents: np.ndarray, overall: np.ndarray, levels: Sequence[np.ndarray]) -> float:
    """The gain of a rate that is a product of one value per level of each factor.

    The expected incidents are scaled to the observed ones per level of either
    factor in turn. Each turn raises the likelihood, also where its maximum has
    rates of 0, until nothing is gained any more.
    """
    totals = [np.bincount(of, incidents) for of in levels]
    expected, gain = overall, 0.0
    while True:
        for of, total in zip(levels, totals):
            now = np.bincount(of, expected)
            expected = expected * np.divide(total, now, out=np.zeros_like(now), where=now > 0)[of]
        before, gain = gain, _gain(incidents, expected, overall)
        if gain - before <= 1e-10 * gain + 1e-13 * incidents.sum():
            return gain
