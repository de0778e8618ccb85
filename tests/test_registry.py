"""Typing and quarantine of registry lines, on small hand-built extracts.

All registrations below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from fleet_exposure.sources import registry
from tests.test_matching import _raw, _reg


def test_reject_reasons_and_the_line_law(spark):
    active = [
        _reg("1A", "S", "20100101", uid=1),
        _reg("  ", "S", "20100101", uid=2),  # no number
        _reg("2B", "S", "20101301", uid=3),  # month 13
        _reg("3C", "S", "   ", uid=4),  # blank start
        _reg("4D", "S", "0000000X", uid=5),  # not a date
    ]
    dereg = [_reg("5E", "T", "20090909", "20120101"), _reg("5E", "T", "20090909", "20120101"), _reg(None, "T", "")]
    raw = _raw(spark, active=active, dereg=dereg)
    accepted = registry.accepted(raw.reg_active, raw.reg_dereg).collect()
    summary = {(r.source, r.reason): r.lines for r in registry.reject_summary(raw.reg_active, raw.reg_dereg).collect()}
    assert summary == {
        ("master", "no_number"): 1,
        ("master", "bad_start_date"): 2,
        ("master", "no_start"): 1,
        ("dereg", "no_number"): 1,
    }
    assert len(accepted) + sum(summary.values()) == len(active) + len(dereg)
    # Identical repeated lines stay at this stage.
    assert sum(1 for r in accepted if r.n_number == "N5E") == 2


def test_deregistered_names_map_to_the_active_ones(spark):
    row = _reg("9Z", " 0042 ", "20100101", "20150606", last="20150607")
    row.update({"street_mail": " 1 MAIN ST ", "city_mail": "TOWN", "state_abbrev_mail": "VA", "zip_code_mail": "012345678",
                "county_mail": "007", "country_mail": "US", "year_mfr": " 1999", "kit_mfr": " ", "region": ""})
    raw = _raw(spark, dereg=[row])
    got = registry.deregistered_typed(raw.reg_dereg).first()
    assert (got.source, got.n_number, got.serial_number) == ("dereg", "N9Z", "0042")
    assert (got.street, got.city, got.state, got.zip_code, got.county) == ("1 MAIN ST", "TOWN", "VA", "012345678", "007")
    assert got.expiration_date == dt.date(2015, 6, 6) and got.last_action_date == dt.date(2015, 6, 7)
    assert got.year_mfr == 1999 and got.kit_mfr is None and got.region is None
