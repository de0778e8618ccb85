"""Cleaning of fixed-width registry text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped from the edges of a field: space, tab, line feed,
# carriage return, form feed and vertical tab.
EDGE_SPACE = " \t\n\r\f\u000b"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space; inner text is unchanged.

    A plain character trim, not a regular expression, so it is cheap on
    every text column of every row.
    """
    return F.btrim(col_of(c), F.lit(EDGE_SPACE))


def clean(c: Column | str) -> Column:
    """Strip the edges and turn an empty result into NULL."""
    return F.nullif(strip(c), F.lit(""))


def collapse_spaces(c: Column | str) -> Column:
    """Clean, then replace each inner run of white space by one space."""
    return F.regexp_replace(clean(c), r"\s+", " ")


def canonical_number(c: Column | str) -> Column:
    """Canonical N-prefixed registration number.

    Strip white space, upper-case, drop one leading ``N`` and prefix ``N``.
    Nothing left after that gives NULL. Hyphens, inner spaces and foreign
    marks are kept, so the rule is idempotent and never doubles the prefix.
    """
    up = F.upper(strip(c))
    body = F.when(up.startswith("N"), F.substring(up, 2, 1 << 30)).otherwise(up)
    return F.when(body != "", F.concat(F.lit("N"), body))


def parse_yyyymmdd(c: Column | str) -> Column:
    """DATE from ``YYYYMMDD`` text; blank or impossible dates give NULL."""
    s = strip(c)
    return F.when(s.rlike(r"^[0-9]{8}$"), F.try_to_date(s, "yyyyMMdd"))


def is_bad_date(c: Column | str) -> Column:
    """True when the text is filled but is not a valid ``YYYYMMDD`` date."""
    return clean(c).isNotNull() & parse_yyyymmdd(c).isNull()


def parse_digits(c: Column | str) -> Column:
    """INT from text made of digits only; anything else, or too large a number, gives NULL."""
    s = strip(c)
    return F.when(s.rlike(r"^[0-9]+$"), s.try_cast("int"))


def parse_year(c: Column | str) -> Column:
    """INT year when the cleaned text is exactly four digits."""
    s = strip(c)
    return F.when(s.rlike(r"^[0-9]{4}$"), s.cast("int"))
