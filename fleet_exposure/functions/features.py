"""Scalar features of the panel: certificate, caps, engine buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleet_exposure.functions.text import clean, col_of

# Operation codes each airworthiness class can carry.
STANDARD_OPERATIONS = ["N", "U", "A", "T", "G", "B", "C"]
RESTRICTED_OPERATIONS = ["0", "1", "2", "3", "4", "5", "6", "7"]
LIGHT_SPORT_OPERATIONS = ["A"]


def airworthiness(certification: Column | str) -> Column:
    """Certificate class: the first character when it is 1 to 9, else NULL."""
    first = F.substring(clean(certification), 1, 1)
    return F.when(first.rlike("^[1-9]$"), first)


def operation(certification: Column | str) -> Column:
    """Operation code: the second character where its class allows it, else X."""
    cert = clean(certification)
    cls = airworthiness(certification)
    op = F.when(F.length(cert) >= 2, F.substring(cert, 2, 1))
    kept = (
        ((cls == "1") & op.isin(*STANDARD_OPERATIONS))
        | (cls.isin("3", "6") & op.isin(*RESTRICTED_OPERATIONS))
        | ((cls == "9") & op.isin(*LIGHT_SPORT_OPERATIONS))
    )
    return F.when(kept, op).otherwise(F.lit("X"))


def cap(c: Column | str, limit: int) -> Column:
    """Values above ``limit`` become ``limit``; NULL stays NULL."""
    c = col_of(c)
    return F.when(c > limit, F.lit(limit)).otherwise(c)


def seats(c: Column | str) -> Column:
    return cap(c, 400)


def speed(c: Column | str) -> Column:
    """Cruise speed capped at 400 mph; an unrecorded speed is 0."""
    return cap(F.coalesce(col_of(c), F.lit(0)), 400)


def _bucket(c: Column, low: int, unit_exp: int, top: int) -> Column:
    """1..low gives 10**unit_exp; above top gives top; else nearest unit, ties even."""
    unit = 10**unit_exp
    return (
        F.when(c.isNull(), F.lit(None).cast("int"))
        .when(c == 0, F.lit(0))
        .when(c <= low, F.lit(unit))
        .when(c > top, F.lit(top))
        .otherwise(F.bround(c, -unit_exp).cast("int"))
    )


def hp_bucket(c: Column | str) -> Column:
    """Horsepower bucket: 1 to 150 is 100, nearest 100 (ties even), cap 1500."""
    return _bucket(col_of(c), 150, 2, 1500)


def hp_band(bucket: Column | str) -> Column:
    """Horsepower band of a bucket: X missing, Y zero, then A to F."""
    b = col_of(bucket)
    return (
        F.when(b.isNull(), F.lit("X"))
        .when(b == 0, F.lit("Y"))
        .when(b == 100, F.lit("A"))
        .when(b == 200, F.lit("B"))
        .when(b == 300, F.lit("C"))
        .when(b.between(400, 800), F.lit("D"))
        .when(b.between(900, 1400), F.lit("E"))
        .when(b >= 1500, F.lit("F"))
    )


def thrust_bucket(c: Column | str) -> Column:
    """Thrust bucket in lbf: 1 to 15000 is 10000, nearest 10000 (ties even), cap 50000."""
    return _bucket(col_of(c), 15000, 4, 50000)


def thrust_band(bucket: Column | str) -> Column:
    """Thrust band of a bucket: X missing, Y zero, A 10000, B 20000-40000, C 50000."""
    b = col_of(bucket)
    return (
        F.when(b.isNull(), F.lit("X"))
        .when(b == 0, F.lit("Y"))
        .when(b == 10000, F.lit("A"))
        .when(b.between(20000, 40000), F.lit("B"))
        .when(b >= 50000, F.lit("C"))
    )


def flag_yn(condition: Column) -> Column:
    return F.when(condition, F.lit("Y")).otherwise(F.lit("N"))


def age_band(veh_age: Column | str) -> Column:
    """Vehicle age band: 0-4, 5-9, 10-19, 20-29, 30-49 and the capped 50."""
    a = col_of(veh_age)
    return (
        F.when(a.between(0, 4), F.lit("0-4"))
        .when(a.between(5, 9), F.lit("5-9"))
        .when(a.between(10, 19), F.lit("10-19"))
        .when(a.between(20, 29), F.lit("20-29"))
        .when(a.between(30, 49), F.lit("30-49"))
        .when(a >= 50, F.lit("50"))
    )


def fleet_band(nu_registered: Column | str) -> Column:
    """Owner fleet size band: 1, 2-4, 5-19, 20-99, 100+."""
    n = col_of(nu_registered)
    return (
        F.when(n <= 1, F.lit("1"))
        .when(n.between(2, 4), F.lit("2-4"))
        .when(n.between(5, 19), F.lit("5-19"))
        .when(n.between(20, 99), F.lit("20-99"))
        .when(n >= 100, F.lit("100+"))
    )


def has_incident(nu_cl: Column | str) -> Column:
    return (col_of(nu_cl) > 0).cast("int")
