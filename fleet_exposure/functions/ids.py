"""Stable 64-bit keys for aircraft and aircraft-years.

A key is the first 60 bits of the MD5 digest of its parts joined by the
unit separator (U+001F), with a NULL part written as the empty string. The
digest is computed on executors by a built-in expression, is the same on
every run and engine, and is always a positive BIGINT. Cleaned serials are
never empty, so a NULL serial cannot collide with a filled one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleet_exposure.functions.text import col_of

# Separator between key parts; it never occurs in cleaned registry text.
KEY_SEPARATOR = "\u001f"


def digest_key(*parts: Column | str) -> Column:
    """Positive 60-bit integer from the MD5 of the joined parts."""
    joined = F.concat_ws(KEY_SEPARATOR, *[F.coalesce(col_of(p).cast("string"), F.lit("")) for p in parts])
    return F.conv(F.substring(F.md5(joined), 1, 15), 16, 10).cast("bigint")


def aircraft_id(n_number: Column | str, serial_number: Column | str) -> Column:
    """64-bit key of an aircraft: equal for equal (number, serial) pairs."""
    return digest_key(n_number, serial_number)


def line_id(n_number: Column | str, serial_number: Column | str, year: Column | str) -> Column:
    """64-bit key of an aircraft-year."""
    return digest_key(n_number, serial_number, col_of(year).cast("int"))
