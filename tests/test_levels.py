"""The code book and smoothed rates on panels small enough to work out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from fleet_exposure.operators import levels


def test_code_book_lists_unused_unknown_and_null_codes(spark):
    rows = [("a", "x", 1.0, 2), ("a", None, 0.5, 0), ("z", "x", 0.25, 1)]
    panel = spark.createDataFrame(rows, "kind string, size string, ex double, nu_cl long")
    labels = {"kind": {"a": "First", "b": "Second"}, "size": {"x": "Any"}}
    got = {tuple(r) for r in levels.code_book(panel, labels).collect()}
    assert got == {
        ("kind", "a", "First", 2, 1.5, 2),
        ("kind", "b", "Second", 0, 0.0, 0),
        ("kind", "z", None, 1, 0.25, 1),
        ("size", "x", "Any", 2, 1.25, 3),
        ("size", None, None, 1, 0.5, 0),
    }


def _rates(spark, rows):
    panel = spark.createDataFrame(rows, "city string, start_date date, ex double, nu_cl long")
    return {r.level: r for r in levels.smoothed_rates(panel, ["city"], last_year=2016, weight=10).collect()}


def test_later_years_do_not_influence_rates(spark):
    old, new = dt.date(2016, 12, 31), dt.date(2017, 1, 1)
    got = _rates(spark, [("A", old, 6.0, 3), (None, old, 4.0, 1), ("A", new, 2.0, 5), ("B", new, 1.0, 7)])
    # Overall: 4 incidents in 10 years. A: (3 + 10 * 0.4) / (6 + 10).
    assert got["A"].rate == pytest.approx(7 / 16) and got["A"].later_expected == pytest.approx(14 / 16)
    assert got[None].rate == pytest.approx(5 / 14) and got[None].later_exposure == 0
    assert got["B"].rate == pytest.approx(0.4) and (got["B"].exposure, got["B"].later_incidents) == (0, 7)


def test_rates_without_a_learning_year_are_null(spark):
    assert _rates(spark, [("A", dt.date(2018, 1, 1), 1.0, 1)])["A"].rate is None
