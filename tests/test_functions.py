"""Hand-worked cases for the column functions: cleaning, numbers, codes, buckets."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from fleet_exposure.functions.features import (
    age_band,
    airworthiness,
    fleet_band,
    hp_band,
    hp_bucket,
    operation,
    thrust_band,
    thrust_bucket,
)
from fleet_exposure.functions.ids import aircraft_id
from fleet_exposure.functions.text import canonical_number, clean, parse_digits, parse_year, parse_yyyymmdd


def _one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn("x")).collect()]


def test_canonical_number(spark):
    raw = ["4721QK", " 4721qk ", "N4721QK", "n4721QK\t", "NN12", "C-GRXY", "", "  ", None, "N", "XA-ABC"]
    got = _one(spark, raw, canonical_number)
    assert got == ["N4721QK", "N4721QK", "N4721QK", "N4721QK", "NN12", "NC-GRXY", None, None, None, None, "NXA-ABC"]
    # Idempotent: the rule applied to its own output changes nothing.
    assert _one(spark, [g for g in got], canonical_number) == got


def test_clean_keeps_inner_text(spark):
    assert _one(spark, ["  a  b ", "\tX\t", "", "   ", None, "Ünïcode "], clean) == [
        "a  b", "X", None, None, None, "Ünïcode",
    ]


def test_dates_and_numbers(spark):
    got = _one(spark, ["20150228", "20150229", "00000000", "20151301", "2015O101", " 20160229 ", "", None], parse_yyyymmdd)
    assert got == [dt.date(2015, 2, 28), None, None, None, None, dt.date(2016, 2, 29), None, None]
    assert _one(spark, ["1998", " 1998 ", "98", "19a8", ""], parse_year) == [1998, 1998, None, None, None]
    assert _one(spark, ["0012", "12", "", "1 2", "-3"], parse_digits) == [12, 12, None, None, None]


def test_engine_buckets_round_half_to_even(spark):
    hp = [None, 0, 1, 150, 151, 249, 250, 350, 850, 1450, 1499, 1500, 1501, 9000]
    assert _one(spark, hp, hp_bucket, "int") == [None, 0, 100, 100, 200, 200, 200, 400, 800, 1400, 1500, 1500, 1500, 1500]
    buckets = [None, 0, 100, 200, 300, 400, 800, 900, 1400, 1500]
    assert _one(spark, buckets, hp_band, "int") == ["X", "Y", "A", "B", "C", "D", "D", "E", "E", "F"]
    thrust = [None, 0, 1, 15000, 15001, 25000, 35000, 45000, 45001, 50000, 80000]
    assert _one(spark, thrust, thrust_bucket, "int") == [
        None, 0, 10000, 10000, 20000, 20000, 40000, 40000, 50000, 50000, 50000,
    ]
    assert _one(spark, [None, 0, 10000, 20000, 40000, 50000], thrust_band, "int") == ["X", "Y", "A", "B", "B", "C"]


def test_certification_codes(spark):
    cert = ["1NU", "13", "31", "9G", "9A", "", None, "4123", "6X", "1", "X1"]
    assert _one(spark, cert, airworthiness) == ["1", "1", "3", "9", "9", None, None, "4", "6", "1", None]
    assert _one(spark, cert, operation) == ["N", "X", "1", "X", "A", "X", "X", "X", "X", "X", "X"]


def test_bands(spark):
    assert _one(spark, [0, 4, 5, 9, 10, 19, 20, 29, 30, 49, 50], age_band, "int") == [
        "0-4", "0-4", "5-9", "5-9", "10-19", "10-19", "20-29", "20-29", "30-49", "30-49", "50",
    ]
    assert _one(spark, [1, 2, 4, 5, 19, 20, 99, 100, 5000], fleet_band, "bigint") == [
        "1", "2-4", "2-4", "5-19", "5-19", "20-99", "20-99", "100+", "100+",
    ]


def test_aircraft_id_separates_null_serial(spark):
    df = spark.createDataFrame([("N1", None), ("N1", "A"), ("N1", None), ("N1A", None)], "n string, s string")
    ids = [r[0] for r in df.select(aircraft_id("n", "s")).collect()]
    assert ids[0] == ids[2]
    assert len(set(ids)) == 3
    assert all(i > 0 for i in ids)


@pytest.mark.parametrize("value", ["N1", "N00123", "NC-GRXY"])
def test_canonical_number_never_doubles_prefix(spark, value):
    assert _one(spark, [value], lambda c: canonical_number(canonical_number(c))) == _one(spark, [value], canonical_number)


def test_md5_key_matches_known_digest(spark):
    # The key is the first 15 hex digits of MD5 over the parts joined by U+001F.
    df = spark.createDataFrame([("N123", "S1")], "n string, s string")
    got = df.select(aircraft_id("n", "s")).first()[0]
    import hashlib

    want = int(hashlib.md5("N123\x1fS1".encode()).hexdigest()[:15], 16)
    assert got == want
    assert df.select(F.lit(1)).count() == 1
