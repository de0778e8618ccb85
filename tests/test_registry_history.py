"""Periods per aircraft over successive extracts. All registrations are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from fleet_exposure.plans import registry_history as history
from fleet_exposure.sources import releases
from fleet_exposure.sources.schemas import ACTIVE_SCHEMA
from tests.test_matching import _frame, _reg


def test_periods_follow_the_extracts(spark, tmp_path):
    path, start = str(tmp_path / "history"), "20100101"
    first, second, third = (dt.date(y, 3, 1) for y in (2019, 2020, 2021))

    def load(day, *holders):
        rows = [_reg(number, serial, start, uid=k, name=name) for k, (number, serial, name) in enumerate(holders)]
        history.load_extract(spark, path, _frame(spark, ACTIVE_SCHEMA, rows), day)

    def periods():
        return {(r.n_number, r.serial_number, r.valid_from, r.valid_to, r.name) for r in history.read_history(spark, path).collect()}

    load(first, ("1A", "S", "OLD"), ("2B", "S", "SAME"), ("3C", None, "SAME"))
    load(second, ("1A", "S", "NEW"), ("3C", None, "SAME"), ("4D", "S", "LATE"))
    load(third, ("1A", "S", "NEW"), ("2B", "S", "SAME"), ("3C", None, "SAME"), ("4D", "S", "LATE"))
    expected = {
        ("N1A", "S", first, second, "OLD"),
        ("N1A", "S", second, None, "NEW"),
        ("N2B", "S", first, second, "SAME"),
        ("N2B", "S", third, None, "SAME"),
        ("N3C", None, first, None, "SAME"),
        ("N4D", "S", second, None, "LATE"),
    }
    assert periods() == expected
    released = releases.latest(spark, path)
    load(third, ("1A", "S", "OTHER"))
    assert periods() == expected and releases.latest(spark, path) == released
    with pytest.raises(ValueError, match="later than"):
        load(second, ("1A", "S", "OLD"))
