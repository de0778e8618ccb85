"""Levels per range of years from stored summaries, against exact counts."""

from __future__ import annotations

import datetime as dt

import pytest

from fleet_exposure.plans import level_summaries as summaries


def test_ranges_and_a_further_year(spark, tmp_path):
    rows = [(f"C{k % (y * 997 - 2_000_000)}", None if y == 2010 else k % 50, dt.date(y, 3, 1)) for y in (2008, 2009, 2010) for k in range(4000)]
    path, columns, schema = str(tmp_path / "s"), ["city", "code"], "city string, code int, start_date date"
    summaries.add_years(spark, path, spark.createDataFrame([r for r in rows if r[2].year < 2010], schema), columns)
    summaries.add_years(spark, path, spark.createDataFrame([r for r in rows if r[2].year == 2010] * 2, schema), columns)
    got = {tuple(r)[:3]: r.approx_distinct for r in summaries.distinct_in_ranges(spark, path, columns, 2008, 2011).collect()}
    assert len(got) == 20
    for (column, first, last), found in got.items():
        exact = {r[columns.index(column)] for r in rows if first <= r[2].year <= last} - {None}
        assert found == pytest.approx(len(exact), rel=0.03)
