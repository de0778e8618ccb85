"""Rate models, scoring and the distributed running total, on small made-up rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleet_exposure.models import  glm, interactions, odds
from fleet_exposure.operators import ordering


def _collapsed(spark, rows):
    return spark.createDataFrame(rows, "a string, b string, exposure double, incidents bigint")


def test_one_factor_fit_equals_closed_form(spark):
    rows = [("x", "k", 100.0, 3), ("y", "k", 50.0, 4), ("z", "k", 10.0, 1), ("x", "k", 20.0, 2)]
    fit = glm.fit_poisson(_collapsed(spark, rows), ["a"])
    assert fit.reference["a"] == "x"
    rate_x = 5 / 120
    assert fit.intercept == pytest.approx(math.log(rate_x), rel=1e-6)
    assert fit.coefficients["a"]["y"] == pytest.approx(math.log((4 / 50) / rate_x), rel=1e-6)
    assert fit.coefficients["a"]["z"] == pytest.approx(math.log((1 / 10) / rate_x), rel=1e-6)


def test_two_factor_fit_reproduces_level_totals(spark):
    rnd = random.Random(3)
    rows = []
    for a in "pqr":
        for b in "uvw":
            e = rnd.uniform(5, 50)
            rows.append((a, b, e, rnd.randint(1, 12)))
    df = _collapsed(spark, rows)
    fit = glm.fit_poisson(df, ["a", "b"])
    scored = df.withColumn("expected", fit.rate() * F.col("exposure"))
    for factor in ("a", "b"):
        for r in scored.groupBy(factor).agg(F.sum("incidents").alias("y"), F.sum("expected").alias("mu")).collect():
            assert r.mu == pytest.approx(r.y, rel=1e-6)


def test_level_without_incidents_has_zero_rate(spark):
    rows = [("x", "k", 100.0, 3), ("y", "k", 50.0, 0), ("z", "k", 10.0, 2)]
    fit = glm.fit_poisson(_collapsed(spark, rows), ["a"])
    assert fit.zero_levels["a"] == ["y"]
    assert "y" not in fit.coefficients["a"]
    got = {r.a: r.r for r in _collapsed(spark, rows).select("a", fit.rate().alias("r")).collect()}
    assert got["y"] == 0.0
    assert got["z"] == pytest.approx(0.2, rel=1e-6)


def test_closed_form_table(spark):
    panel = spark.createDataFrame(
        [("4", 0.5, 1), ("4", 1.0, 0), ("5", 0.25, 1), ("6", 2.0, 0)], "faa_acft_type_acft string, ex double, nu_cl bigint"
    )
    got = {r.level: r for r in glm.one_factor_closed_form(panel, "faa_acft_type_acft").collect()}
    assert got["6"].is_reference and got["6"].rate == 0.0
    assert got["4"].rate == pytest.approx(1 / 1.5)
    assert got["4"].rate_ratio is None and got["4"].coefficient is None


def test_running_total_matches_brute_force(spark):
    rnd = random.Random(11)
    rows = [(rnd.choice([0.1, 0.2, 0.3]), f"n{rnd.randint(0, 40)}", rnd.uniform(0.01, 1.0)) for _ in range(400)]
    rows = list({(r[0], r[1]): r for r in rows}.values())  # unique sort keys
    df = spark.createDataFrame(rows, "rate double, key string, ex double")
    out, total = ordering.exclusive_running_total(df, ["rate", "key"], "ex", "before", partitions=5)
    got = {(r.rate, r.key): r.before for r in out.collect()}
    acc = 0.0
    for r in sorted(rows, key=lambda t: (t[0], t[1])):
        assert got[(r[0], r[1])] == pytest.approx(acc, abs=1e-9)
        acc += r[2]
    assert total == pytest.approx(acc)


def test_interactions_without_incidents_or_rows(spark):
    (got,) = interactions.factor_interactions(_collapsed(spark, [("x", "k", 2.0, 0), ("y", "k", 1.0, 0)]), ["a", "b"]).collect()
    assert (got.gain_separate, got.gain_joint, got.interaction) == (0.0, 0.0, 0.0)
    assert interactions.factor_interactions(_collapsed(spark, []), ["a", "b"]).isEmpty()


def _least_penalised(rows):
    """Intercept and effects by Newton's method on the rows themselves."""
    levels = sorted({(f, r[f]) for r in rows for f in (0, 1)}, key=str)
    x = np.array([[1.0] + [float(r[f] == level) for f, level in levels] for r in rows])
    y, beta = np.array([r[2] for r in rows], dtype=float), np.zeros(len(levels) + 1)
    penalty = np.diag([0.0] + [1.0] * len(levels))
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        beta -= np.linalg.solve(x.T * (p * (1 - p)) @ x + penalty, x.T @ (p - y) + penalty @ beta)
    return {("intercept", None): beta[0]} | {("ab"[f], level): b for (f, level), b in zip(levels, beta[1:])}


def test_level_odds_are_at_the_penalised_minimum(spark):
    rnd = random.Random(8)
    rows = [(rnd.choice("pqr"), rnd.choice(["u", None]), int(rnd.random() < 0.3)) for _ in range(80)] + [("s", "u", 1), ("s", "u", 1)]
    frame = spark.createDataFrame([*rows, ("p", "u", None)], "a string, b string, hit int")
    got = {(r.term, r.level): r for r in odds.level_odds(frame, "hit", ["a", "b"]).collect()}
    expected = _least_penalised(rows)
    assert got.keys() == expected.keys()
    for key, effect in expected.items():
        assert got[key].odds_ratio == pytest.approx(math.exp(effect), rel=1e-4)
    assert (got["a", "s"].line_count, got["a", "s"].hits) == (2, 2)
    assert (got["intercept", None].line_count, got["intercept", None].hits) == (82, sum(r[2] for r in rows))


@pytest.mark.parametrize("outcomes", [[], [1, 1], [0, None]])
def test_no_odds_from_equal_outcomes(spark, outcomes):
    frame = spark.createDataFrame([("p", h) for h in outcomes], "a string, hit int")
    assert odds.level_odds(frame, "hit", ["a"]).isEmpty()
