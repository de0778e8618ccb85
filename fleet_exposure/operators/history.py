"""Holders of a registration number over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleet_exposure.operators.ordering import with_position_and_previous


def overlapping_holders(spans: DataFrame) -> DataFrame:
    """Pairs of different aircraft whose spans on one number share a day.

    A binned interval join: of two overlapping spans, the one starting later
    (ties: the larger serial, NULL first) starts inside the other. Each span
    is listed once per calendar year it covers, the later-starting one only
    in its start year, and rows meet on an equal (number, year) with the
    start tested as a residual condition. Every overlapping pair meets
    exactly once, so no distinct is needed, and spans of one number in
    different years never meet.
    """
    base = spans.select("n_number", "serial_number", "span_start", "span_end")
    covering = base.select(
        "*", F.explode(F.sequence(F.year("span_start"), F.year("span_end"))).alias("y")
    ).alias("a")
    starting = base.select("*", F.year("span_start").alias("y")).alias("b")
    a_serial, b_serial = F.col("a.serial_number"), F.col("b.serial_number")
    # (start, serial) of a before that of b, with a NULL serial first.
    serial_before = (a_serial.isNull() & b_serial.isNotNull()) | (
        a_serial.isNotNull() & b_serial.isNotNull() & (a_serial < b_serial)
    )
    a_first = (F.col("a.span_start") < F.col("b.span_start")) | (
        (F.col("a.span_start") == F.col("b.span_start")) & serial_before
    )
    cond = (
        (F.col("a.n_number") == F.col("b.n_number"))
        & (F.col("a.y") == F.col("b.y"))
        & a_first
        & (F.col("b.span_start") <= F.col("a.span_end"))
    )
    pairs = covering.join(starting, cond, "inner")
    start = F.col("b.span_start")
    end = F.least("a.span_end", "b.span_end")
    return pairs.select(
        F.col("a.n_number").alias("n_number"),
        F.when(serial_before, a_serial).otherwise(b_serial).alias("serial_a"),
        F.when(serial_before, b_serial).otherwise(a_serial).alias("serial_b"),
        start.alias("overlap_start"),
        end.alias("overlap_end"),
        (F.datediff(end, start) + 1).alias("overlap_days"),
    )


def number_history(aircraft: DataFrame) -> DataFrame:
    """Holders of each number ranked by certificate date (serial breaks ties,
    NULL first), with the previous holder's serial and the gap in days from
    its end to this holder's certificate.

    An ordered scan over all aircraft in (number, certificate, serial) order
    gives each row its global position and the previous row; the rank is the
    position less the number's first position. No window is keyed by the
    number, so a number with very many holders is spread over range
    partitions like any other rows.
    """
    base = aircraft.select("n_number", "serial_number", "cert_issue_date", "expiration_date")
    rows = with_position_and_previous(
        base, ["n_number", "cert_issue_date", "serial_number"], ["n_number", "serial_number", "expiration_date"]
    )
    first = rows.groupBy("n_number").agg(F.min("_pos").alias("_first"))
    out = rows.join(first, "n_number")
    same_number = F.coalesce(F.col("_prev_n_number") == F.col("n_number"), F.lit(False))
    return out.select(
        "n_number",
        "serial_number",
        (F.col("_pos") - F.col("_first") + 1).cast("int").alias("holder_rank"),
        "cert_issue_date",
        "expiration_date",
        F.when(same_number, F.col("_prev_serial_number")).alias("prev_serial"),
        F.when(same_number, F.datediff("cert_issue_date", "_prev_expiration_date")).alias("gap_days"),
    )
