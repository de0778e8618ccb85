"""Aircraft keys over successive extracts. All registrations are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from fleet_exposure.plans import key_register


def test_keys_are_unique_and_stay(spark, tmp_path):
    path, days = str(tmp_path / "keys"), [dt.date(y, 3, 1) for y in (2019, 2020, 2021)]

    def load(day, *aircraft):
        rows = spark.createDataFrame([(n, s, "OTHER") for n, s in aircraft], "n_number string, serial_number string, name string")
        key_register.register_aircraft(spark, path, rows.repartition(3), day)
        return {(r.n_number, r.serial_number): (r.unique_id_ac, r.first_load, r.last_load) for r in key_register.read_register(spark, path).collect()}

    many = [(f"N{k}", "S") for k in range(50)]
    first = load(days[0], *many, ("N1", None), ("N1", None), ("N1", "T"))
    assert len({key for key, *_ in first.values()}) == len(first) == 52
    second = load(days[1], ("N1", None), ("N999", None))
    assert second["N1", None] == (first["N1", None][0], days[0], days[1])
    assert {k: v for k, v in second.items() if k in first and k != ("N1", None)} == {k: v for k, v in first.items() if k != ("N1", None)}
    assert second["N999", None][0] not in {key for key, *_ in first.values()} and second["N999", None][1:] == (days[1], days[1])
    assert load(days[1], ("N7777", "S")) == second == load(days[0], ("N7777", "S"))
    third = load(days[2], *many)
    assert all(third[a] == (first[a][0], days[0], days[2]) for a in many) and len(third) == len(second)
    with pytest.raises(ValueError, match="later than"):
        load(dt.date(2018, 1, 1), ("N1", "S"))
