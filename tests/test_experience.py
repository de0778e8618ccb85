"""Earlier exposure and incidents of aircraft and owners, on hand-worked rows.

All aircraft, owners and incidents are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from fleet_exposure.operators.experience import with_experience

WINDOWS = "n_number string, serial_number string, name string, year int, start_date date, ex double"
COUNTED = "n_number string, aircraft_serial string, match_year int, event_date date"


def _year(number, serial, name, year, ex=1.0):
    return (number, serial, name, year, dt.date(year, 1, 1), ex)


def test_only_earlier_years_enter_the_history(spark):
    windows = [
        _year("N1", None, "BLUE  AIR", 2010), _year("N1", None, "BLUE  AIR", 2011, 0.5), _year("N1", None, "BLUE  AIR", 2012),
        _year("N2", "S", "BLUE AIR", 2011), _year("N2", "S", "BLUE AIR", 2012),
        _year("N3", "T", None, 2010), _year("N3", "T", None, 2011), _year("N4", "U", None, 2011),
    ]
    counted = [
        ("N1", None, 2010, dt.date(2010, 3, 1)), ("N1", None, 2010, dt.date(2010, 12, 31)),
        ("N2", "S", 2011, dt.date(2011, 6, 1)), ("N1", None, 2012, dt.date(2012, 6, 1)),
    ]
    got = with_experience(spark.createDataFrame(windows, WINDOWS), spark.createDataFrame(counted, COUNTED)).collect()
    found = {
        (r.n_number, r.year): (r.nu_cl, r.prior_exposure, r.prior_incidents, r.days_since_incident, r.owner_prior_exposure,
                               r.owner_prior_incidents)
        for r in got
    }
    assert len(got) == len(windows) and found == {
        ("N1", 2010): (2, 0.0, 0, None, 0.0, 0),
        ("N1", 2011): (0, 1.0, 2, 1, 1.0, 2),
        ("N1", 2012): (1, 1.5, 2, 366, 2.5, 3),
        ("N2", 2011): (1, 0.0, 0, None, 1.0, 2),
        ("N2", 2012): (0, 1.0, 1, 214, 2.5, 3),
        ("N3", 2010): (0, 0.0, 0, None, 0.0, 0),
        ("N3", 2011): (0, 1.0, 0, None, 1.0, 0),
        ("N4", 2011): (0, 0.0, 0, None, 0.0, 0),  # owners without a name are not one owner
    }


def test_no_rows_give_an_empty_history(spark):
    assert with_experience(spark.createDataFrame([], WINDOWS), spark.createDataFrame([], COUNTED)).isEmpty()
