"""Every query with reference SQL gives the same rows in Spark and DuckDB."""

from __future__ import annotations

import pytest

from fleet_exposure.plans import queries as q
from fleet_exposure.plans.reference_sql import ORACLE
from tests.compare import diff, duckdb_rows

# The panel-level checks that also run on the scale-factor tables.
PANEL_QUERIES = ["unmatched_incidents", "frequency_by_aircraft_type"]


def _check(spark, name: str, data_dir: str) -> None:
    cols, expected = duckdb_rows(ORACLE[name], data_dir)
    df = getattr(q, name)(spark, data_dir)
    assert list(df.columns) == list(cols)
    problem = diff(df.collect(), expected)
    assert not problem, f"{name}: {problem}"


@pytest.mark.parametrize("name", sorted(ORACLE))
def test_query_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    _check(spark, name, odd_dir)


@pytest.mark.parametrize("name", PANEL_QUERIES)
def test_panel_matches_reference_sql(spark, small_dir, name):
    _check(spark, name, small_dir)
