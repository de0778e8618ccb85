"""Matching incident reports to the aircraft that held the number that day.

The interval join always keeps the number equality as its equi-join key and
tests the date as a residual condition, so Spark plans a shuffle (or
adaptive broadcast) hash or sort-merge join, never a nested loop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleet_exposure.config import StudyWindow
from fleet_exposure.functions.text import collapse_spaces, strip

INCIDENT_KEY = ["ev_id", "aircraft_key"]

OUTCOME_COUNTED = "counted"
REASON_UNKNOWN_NUMBER = "unknown_number"
REASON_OUTSIDE_REGISTRATION = "outside_registration"
REASON_EXCLUDED_AIRCRAFT = "excluded_aircraft"
OUTCOMES = (OUTCOME_COUNTED, REASON_UNKNOWN_NUMBER, REASON_OUTSIDE_REGISTRATION, REASON_EXCLUDED_AIRCRAFT)


def incidents_in_study(incidents: DataFrame, window: StudyWindow) -> DataFrame:
    """Incident aircraft rows whose event date lies in the study window."""
    return incidents.where(F.col("event_date").between(F.lit(window.start), F.lit(window.end))).select(
        "ev_id", "aircraft_key", "n_number", "serial_number", "event_date"
    )


def equal_serials(a: str, b: str) -> Column:
    """True when both serials are filled and equal after trimming, ignoring case."""
    return F.coalesce(F.upper(strip(a)) == F.upper(strip(b)), F.lit(False))


def incident_candidates(in_study: DataFrame, spans: DataFrame) -> DataFrame:
    """Every aircraft holding the incident's number on the event date.

    A NULL number matches nothing.
    """
    inc = in_study.alias("i")
    sp = spans.select(
        "n_number",
        F.col("serial_number").alias("aircraft_serial"),
        "cert_issue_date",
        "span_start",
        "span_end",
    ).alias("s")
    cond = (F.col("i.n_number") == F.col("s.n_number")) & F.col("i.event_date").between(
        F.col("s.span_start"), F.col("s.span_end")
    )
    joined = inc.join(sp, cond, "inner")
    return joined.select(
        "i.ev_id",
        "i.aircraft_key",
        F.col("i.n_number").alias("n_number"),
        "i.event_date",
        "s.aircraft_serial",
        "s.cert_issue_date",
        equal_serials("i.serial_number", "s.aircraft_serial").alias("serial_equal"),
    )


def best_match(candidates: DataFrame) -> DataFrame:
    """One aircraft per incident row: equal serial, then latest certificate,
    then smallest serial (NULL first).

    Expressed as a ``min`` over a struct that encodes this order, which
    aggregates partially before the shuffle.
    """
    pick = F.min(
        F.struct(
            F.when(F.col("serial_equal"), 0).otherwise(1).alias("_s"),
            (-F.unix_date("cert_issue_date")).alias("_c"),
            "aircraft_serial",
            "n_number",
            "event_date",
        )
    ).alias("m")
    return (
        candidates.groupBy(*INCIDENT_KEY)
        .agg(pick)
        .select(
            *INCIDENT_KEY,
            "m.n_number",
            "m.aircraft_serial",
            "m.event_date",
            F.year("m.event_date").alias("match_year"),
        )
    )


def counted_incidents(matches: DataFrame, in_scope: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Matched incident rows whose aircraft is in the panel, with the columns ``carry`` of the aircraft."""
    aircraft = in_scope.select(F.col("n_number").alias("_n"), F.col("serial_number").alias("_s"), *carry)
    same = (F.col("n_number") == F.col("_n")) & F.col("aircraft_serial").eqNullSafe(F.col("_s"))
    return matches.join(aircraft, same).drop("_n", "_s")


def incident_counts(matches: DataFrame) -> DataFrame:
    """Matched incident rows per aircraft and calendar year: the target nu_cl."""
    return matches.groupBy(
        "n_number", F.col("aircraft_serial").alias("serial_number"), F.col("match_year").alias("year")
    ).agg(F.count(F.lit(1)).alias("nu_cl"))


def incident_outcomes(
    in_study: DataFrame, aircraft: DataFrame, matches: DataFrame, in_scope: DataFrame
) -> DataFrame:
    """Outcome of every in-study incident row: counted or the reason it is not.

    unknown_number: no number, or no aircraft carries it; outside_registration:
    the number is known but no span holds the date; excluded_aircraft: the
    chosen aircraft is out of scope.
    """
    known = aircraft.select("n_number").distinct().withColumn("_known", F.lit(True))
    scope = in_scope.select(
        F.col("n_number").alias("_sn"), F.col("serial_number").alias("_ss")
    ).withColumn("_in_scope", F.lit(True))
    m = matches.select(*INCIDENT_KEY, "aircraft_serial").withColumn("_matched", F.lit(True))
    base = in_study.join(known, "n_number", "left").join(m, INCIDENT_KEY, "left")
    cond = (base["n_number"] == scope["_sn"]) & base["aircraft_serial"].eqNullSafe(scope["_ss"]) & base["_matched"]
    out = base.join(scope, cond, "left")
    outcome = (
        F.when(F.col("n_number").isNull() | F.col("_known").isNull(), F.lit(REASON_UNKNOWN_NUMBER))
        .when(F.col("_matched").isNull(), F.lit(REASON_OUTSIDE_REGISTRATION))
        .when(F.col("_in_scope").isNull(), F.lit(REASON_EXCLUDED_AIRCRAFT))
        .otherwise(F.lit(OUTCOME_COUNTED))
    )
    return out.select(*INCIDENT_KEY, "n_number", "event_date", "aircraft_serial", outcome.alias("outcome"))


def unmatched_incidents(outcomes: DataFrame) -> DataFrame:
    """In-study incident rows that no panel row counts, with the reason."""
    return outcomes.where(F.col("outcome") != OUTCOME_COUNTED).select(
        *INCIDENT_KEY, "n_number", "event_date", F.col("outcome").alias("reason")
    )


def propose_matches(unmatched: DataFrame, occurrence_aircraft: DataFrame, aircraft_spans: DataFrame) -> DataFrame:
    """Aircraft that incidents with a useless registration number may belong to.

    A candidate was registered on the day of the event and has the reported
    serial and maker; case and runs of white space don't matter, and the
    reported number plays no part. ``aircraft_spans`` holds n_number,
    serial_number, make, span_start and span_end. An aircraft is proposed if
    it is the only candidate; incidents without any candidate are left out.
    """

    def same_text(column: str):
        return F.upper(collapse_spaces(column))

    reported = occurrence_aircraft.groupBy(*INCIDENT_KEY).agg(F.min(F.struct("acft_serial_no", "acft_make")).alias("r"))
    open_cases = unmatched.where(F.col("reason").isin(REASON_UNKNOWN_NUMBER, REASON_OUTSIDE_REGISTRATION))
    wanted = open_cases.join(reported, INCIDENT_KEY).select(
        *open_cases.columns, same_text("r.acft_serial_no").alias("_serial"), same_text("r.acft_make").alias("_make")
    )
    held = aircraft_spans.select(
        F.struct("n_number", "serial_number").alias("_aircraft"), "span_start", "span_end",
        same_text("serial_number").alias("_serial"), same_text("make").alias("_make"),
    )
    found = wanted.join(held, ["_serial", "_make"]).where(F.col("event_date").between(F.col("span_start"), F.col("span_end")))
    cases = found.groupBy(*open_cases.columns).agg(F.count("*").alias("candidates"), F.min("_aircraft").alias("_only"))
    single = F.when(F.col("candidates") == 1, F.col("_only"))
    return cases.select(
        *INCIDENT_KEY, "n_number", "event_date", "reason", "candidates",
        single["n_number"].alias("proposed_n_number"), single["serial_number"].alias("proposed_serial_number"),
    )
