"""Ordered scans against a brute-force ordering in Python."""

from __future__ import annotations

import random

from fleet_exposure.operators.ordering import with_position_and_previous


def _key(row):
    # Ascending with NULL first, as the scan orders.
    return tuple((v is not None, v) for v in row[:3])


def test_positions_and_previous_rows(spark):
    rnd = random.Random(5)
    # One hot number holds most rows, so ranges split it; serials may be NULL.
    rows = []
    for i in range(300):
        number = "N1" if rnd.random() < 0.6 else f"N{rnd.randint(2, 9)}"
        serial = None if rnd.random() < 0.1 else f"S{rnd.randint(0, 99):02d}"
        rows.append((number, rnd.randint(0, 30), serial, i))
    rows = list({(r[0], r[1], r[2]): r for r in rows}.values())  # a total order needs unique keys
    df = spark.createDataFrame(rows, "n string, d int, s string, v int")
    got = {(r.n, r.d, r.s): r for r in with_position_and_previous(df, ["n", "d", "s"], ["n", "v"], partitions=7).collect()}
    ordered = sorted(rows, key=_key)
    for pos, row in enumerate(ordered, start=1):
        g = got[(row[0], row[1], row[2])]
        assert g._pos == pos
        prev = ordered[pos - 2] if pos > 1 else None
        assert g._prev_n == (prev[0] if prev else None)
        assert g._prev_v == (prev[3] if prev else None)
