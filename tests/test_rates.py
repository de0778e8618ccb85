"""Credible rates, hazards by age and the uncertainty of frequencies, against plain formulas."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from fleet_exposure.operators.credibility import nested_rates
from fleet_exposure.operators.lifetimes import expected_by_age
from fleet_exposure.operators.uncertainty import frequency_uncertainty, times_drawn

PANEL = "make string, model string, start_date date, ex double, nu_cl long"


def test_thin_groups_lean_on_the_group_above(spark):
    old, new = dt.date(2016, 1, 1), dt.date(2017, 1, 1)
    rows = [("A", "1", old, 10.0, 8), ("A", "2", old, 10.0, 2), (None, "1", old, 20.0, 0), ("A", "3", new, 5.0, 9), ("B", None, new, 1.0, 0)]
    got = {(r.make, r.model): r for r in nested_rates(spark.createDataFrame(rows, PANEL), "make", "model", 2016).collect()}
    # Makes: 10 in 20 and 0 in 20 years, against 0.25 overall.
    spread = (20 * 0.25**2 - 0.25) * 2 / 40
    weight = spread * 20 / (spread * 20 + 0.25)
    make = 0.25 + weight * 0.25
    assert got["A", "1"].outer_rate == pytest.approx(make) and got[None, "1"].outer_rate == pytest.approx(0.5 - make)
    assert got["B", None].rate == pytest.approx(0.25)
    none = 0.5 - make
    spread = (10 * (0.8 - make) ** 2 - make + 10 * (0.2 - make) ** 2 - make + 20 * none**2 - none) / 40
    own = spread * 10 / (spread * 10 + make)
    assert spread > 0 and got["A", "1"].rate == pytest.approx(make + own * (0.8 - make))
    assert got["A", "3"].rate == pytest.approx(make) and got["A", "3"].later_expected == pytest.approx(5 * make)


def test_rates_without_differences_or_exposure(spark):
    old = dt.date(2016, 1, 1)
    alike = nested_rates(spark.createDataFrame([("A", "1", old, 10.0, 1), ("B", "1", old, 10.0, 1)], PANEL), "make", "model", 2016)
    assert [r.rate for r in alike.collect()] == [pytest.approx(0.1)] * 2
    late = nested_rates(spark.createDataFrame([("A", "1", old, 10.0, 1)], PANEL), "make", "model", 2015)
    assert [(r.outer_rate, r.rate) for r in late.collect()] == [(None, None)]


def test_hazard_equals_a_loop_over_ages(spark):
    rng = random.Random(1)
    lives = [(rng.choice("ab"), start, start + rng.randint(0, 40)) for start in (rng.randint(0, 60) for _ in range(200))]
    events = [(g, rng.randint(start, end)) for g, start, end in rng.sample(lives, 60)] + [lives[0][:2]] * 3
    got = expected_by_age(
        spark.createDataFrame(lives, "kind string, entry int, exit int"), spark.createDataFrame(events, "kind string, age int"), "kind"
    )
    expected = []
    for kind in "ab":
        total = 0.0
        for age in sorted({a for g, a in events if g == kind}):
            n, risk = events.count((kind, age)), sum(g == kind and start <= age <= end for g, start, end in lives)
            total += n / risk
            expected.append((kind, age, n, risk, pytest.approx(n / risk), pytest.approx(total)))
    assert sorted(map(tuple, got.collect())) == expected


def test_times_drawn_follow_the_poisson_distribution():
    drawn = times_drawn(np.arange(2000), 500)
    for k in range(5):
        assert (drawn == k).mean() == pytest.approx(math.exp(-1) / math.factorial(k), abs=0.002)
    assert abs(np.corrcoef(drawn[:100])[np.triu_indices(100, 1)]).max() < 0.25


def test_standard_error_agrees_with_its_formula(spark):
    rng = np.random.default_rng(3)
    rows, schema = [], "n_number string, serial_number string, size string, offset double, label int"
    for k in range(3000):
        risk = rng.gamma(0.5)  # an aircraft's years resemble one another
        rows += [(f"N{k}", None, "ab"[k % 2] if k else None, math.log(0.5), int(rng.poisson(risk * 0.1))) for _ in range(4)]
    got = frequency_uncertainty(spark.createDataFrame(rows, schema).repartition(4), ["size"])
    again = frequency_uncertainty(spark.createDataFrame(rows[::-1], schema), ["size"])
    assert sorted(map(repr, got.collect())) == sorted(map(repr, again.collect()))
    for r in got.collect():
        y = np.array([row[4] for row in rows if row[2] == r.level]).reshape(-1, 4).sum(1)
        assert (r.exposure, r.incidents) == (pytest.approx(2 * len(y)), y.sum())
        s = math.sqrt(((y - r.frequency * 2) ** 2).sum()) / r.exposure
        if r.level:
            assert r.std_error == pytest.approx(s, rel=0.1)
            assert abs(r.lower - r.frequency + 1.96 * s) < s / 3 and abs(r.upper - r.frequency - 1.96 * s) < s / 3
        else:
            assert 0 <= r.lower <= r.upper
