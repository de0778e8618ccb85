"""Misspelt registration numbers against comparing every pair. All numbers are made up."""

from __future__ import annotations

import datetime as dt
import random

from fleet_exposure.operators.spelling import misspelt_candidates

REPORTS = "ev_id string, aircraft_key int, n_number string, serial_number string, event_date date"
SPANS = "n_number string, serial_number string, span_start date, span_end date"


def slips(number: str) -> set[str]:
    """All numbers over a small alphabet that a single slip makes of this one."""
    at = range(len(number))
    out = {number[:k] + number[k + 1 :] for k in at} | {number[:k] + c + number[k + 1 :] for k in at for c in "N1AB"}
    out |= {number[:k] + c + number[k:] for k in range(len(number) + 1) for c in "N1AB"}
    out |= {number[:k] + number[k : k + 2][::-1] + number[k + 2 :] for k in at}
    return out - {number}


def test_same_candidates_as_by_brute_force(spark):
    rng, day = random.Random(7), dt.date(2015, 5, 5)
    some = sorted({"N" + "".join(rng.choices("1AB", k=rng.randint(0, 4))) for _ in range(60)})
    late = dt.timedelta(days=9)
    spans = [(n, f"S{k}" if k % 5 else None, day + late * (k % 4 == 0), day + late) for k, n in enumerate(some)] + [(some[3], "S3", day, day)]
    reports = [(f"E{k}", 1, n, f" s{k} ", day) for k, n in enumerate(["N", "N1", *some[::2], "NAB1A", "N11BB", "NBB11A", "N" + "B1" * 5000])]
    reports.append(("none", 1, None, None, day))
    got = misspelt_candidates(spark.createDataFrame(reports, REPORTS), spark.createDataFrame(spans, SPANS))
    expected = []
    on_day = [(n, s) for n, s, start, end in spans if start <= day <= end]
    for event, key, number, serial, _ in reports:
        if number is not None and len(number) < 99 and number not in {n for n, _ in on_day}:
            near = slips(number)
            expected += [(event, key, number, day, n, s, s == serial.strip().upper()) for n, s in on_day if n in near]
    assert len(expected) > 20 and sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, expected))
