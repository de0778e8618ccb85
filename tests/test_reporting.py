"""Late reports on a triangle small enough to work out by hand."""

from __future__ import annotations

import pytest

from fleet_exposure.operators import reporting

EXPOSURE = [(2008, 100.0), (2009, 50.0)]


def _estimates(spark, reports, closing_years):
    reports = spark.createDataFrame(reports, "event_year int, report_year int, incidents long")
    exposure = spark.createDataFrame(EXPOSURE, "year int, exposure double")
    got = reporting.with_incidents_to_come(reports, exposure, 2008, closing_years).collect()
    return {(r.closing_year, r.event_year): r for r in got}


def test_recent_years_grow_as_earlier_ones_did(spark):
    reports = [(2008, 2008, 10), (2008, 2009, 5), (2008, 2010, 3), (2009, 2009, 20), (2009, 2010, 4), (2010, 2010, 8), (2008, 2012, 7)]
    got = _estimates(spark, reports, [2010])
    # Within a year: from 10 + 20 to 15 + 24. In the second year: from 15 to 18.
    within, second = 39 / 30, 18 / 15
    assert {y: (r.reported, r.reported_to_date) for (_, y), r in got.items()} == {2008: (18, 25), 2009: (24, 24), 2010: (8, 8)}
    factors = {y: r.factor for (_, y), r in got.items()}
    assert factors == pytest.approx({2008: 1, 2009: second, 2010: within * second})
    assert got[2010, 2009].frequency == pytest.approx(24 * second / 50)
    assert got[2010, 2010].expected == pytest.approx(8 * within * second) and got[2010, 2010].frequency is None


def test_later_reports_change_only_the_count_to_date(spark):
    known = [(2008, 2008, 6), (2008, 2009, 2), (2009, 2009, 5)]
    before = _estimates(spark, known, [2009])
    after = _estimates(spark, [*known, (2008, 2010, 9), (2009, 2011, 1), (2010, 2010, 4)], [2009])
    assert {k: r.asDict() | {"reported_to_date": 0} for k, r in before.items()} == {
        k: r.asDict() | {"reported_to_date": 0} for k, r in after.items()
    }
    assert (after[2009, 2008].reported_to_date, after[2009, 2009].reported_to_date) == (17, 6)


def test_years_without_reports(spark):
    got = _estimates(spark, [], [2009])
    assert [(r.reported, r.factor, r.expected) for r in got.values()] == [(0, 1.0, 0.0)] * 2
