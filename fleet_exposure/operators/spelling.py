"""Finding the registration number that was meant by a misspelt one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleet_exposure.operators.matching import INCIDENT_KEY, equal_serials


def _with_deletions(numbers: DataFrame, name: str) -> DataFrame:
    """A row per number and key: hashes of the number and of what is left of it without one character.

    Two numbers a single slip apart have a key in common.
    """
    left = F.expr("transform(sequence(1, length(n_number)), i -> xxhash64(concat(left(n_number, i - 1), substr(n_number, i + 1))))")
    keys = F.array_distinct(F.array_append(left, F.xxhash64("n_number")))
    return numbers.select(F.col("n_number").alias(name), F.explode(keys).alias("_key"))


def single_slip(a: str, b: str) -> Column:
    """True if one character is missing, extra or replaced, or two neighbours are swapped, between columns ``a`` and ``b``."""
    swapped = F.expr(
        f"length({a}) = length({b}) and exists(sequence(1, length({a})), "
        f"i -> concat(left({a}, i - 1), substr({a}, i + 1, 1), substr({a}, i, 1), substr({a}, i + 2)) = {b})"
    )
    return (F.col(a) != F.col(b)) & ((F.levenshtein(a, b, 1) == 1) | swapped)


def misspelt_candidates(reports: DataFrame, spans: DataFrame) -> DataFrame:
    """Aircraft that may be meant by reports whose number nobody held on the day of the event.

    ``reports`` are rows of ``incidents_in_study``. Candidates held a number
    a single slip away from the reported one on that day. Different numbers
    are compared first, by their deletions, and holders are looked up after.
    """
    held = F.col("event_date").between(F.col("span_start"), F.col("span_end"))
    holders = spans.select(
        F.col("n_number").alias("candidate_n_number"), F.col("serial_number").alias("candidate_serial_number"), "span_start", "span_end"
    )
    open_reports = reports.where("n_number is not null")
    open_reports = open_reports.join(holders, (F.col("n_number") == F.col("candidate_n_number")) & held, "left_anti")
    wanted = _with_deletions(open_reports.select("n_number").distinct(), "n_number")
    known = _with_deletions(spans.select("n_number").distinct(), "candidate_n_number")
    pairs = wanted.join(known, "_key").where(single_slip("n_number", "candidate_n_number"))
    pairs = pairs.select("n_number", "candidate_n_number").distinct()
    found = open_reports.join(pairs, "n_number").join(holders, "candidate_n_number").where(held)
    return found.select(
        *INCIDENT_KEY, "n_number", "event_date", "candidate_n_number", "candidate_serial_number",
        equal_serials("serial_number", "candidate_serial_number").alias("serial_equal"),
    )
