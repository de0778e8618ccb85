"""Incident records: latest version of each event, one row per aircraft."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleet_exposure.functions.text import canonical_number, clean


def latest_versions(occurrences: DataFrame) -> DataFrame:
    """The version of each event with the greatest ``received_at``.

    Identical repeated rows collapse; a ``max`` over a struct led by
    ``received_at`` aggregates partially before the shuffle, so an event with
    many copies or revisions is reduced on the map side.
    """
    latest = F.max(
        F.struct(
            "received_at",
            F.col("ev_date").alias("event_date"),
            F.col("ev_type"),
            clean("ev_highest_injury").alias("highest_injury"),
        )
    ).alias("v")
    return occurrences.groupBy("ev_id").agg(latest).select(
        "ev_id", "v.event_date", "v.ev_type", "v.highest_injury", "v.received_at"
    )


def latest_raw_versions(occurrences: DataFrame, columns: list[str]) -> DataFrame:
    """The raw ``columns`` of each event's latest version (greatest received_at).

    A ``max`` over a struct led by ``received_at``: partial aggregation on the
    map side collapses repeated rows and revisions before the shuffle.
    """
    rest = [c for c in columns if c not in ("ev_id", "received_at")]
    latest = F.max(F.struct("received_at", *rest)).alias("v")
    return occurrences.groupBy("ev_id").agg(latest).select("ev_id", *[f"v.{c}" for c in rest], "v.received_at").select(
        *columns
    )


def distinct_aircraft(occurrence_aircraft: DataFrame) -> DataFrame:
    """One aircraft row per (ev_id, aircraft_key); copies collapse map-side."""
    return occurrence_aircraft.groupBy("ev_id", "aircraft_key").agg(
        F.first("regis_no").alias("regis_no"),
        F.first("acft_serial_no").alias("acft_serial_no"),
    )


def incidents_typed(occurrences: DataFrame, occurrence_aircraft: DataFrame) -> DataFrame:
    """One row per aircraft involved in an event, from the event's latest version.

    Aircraft rows whose event is unknown are dropped. The registration
    number is made canonical so that it joins the registry.
    """
    events = latest_versions(occurrences)
    aircraft = distinct_aircraft(occurrence_aircraft)
    return aircraft.join(events, "ev_id", "inner").select(
        "ev_id",
        "aircraft_key",
        canonical_number("regis_no").alias("n_number"),
        clean("acft_serial_no").alias("serial_number"),
        "event_date",
        "ev_type",
        "highest_injury",
        "received_at",
    )


def reporting_lags(occurrences: DataFrame) -> DataFrame:
    """Per calendar year of the event: events, events first reported over a
    year late, revised events and the longest lag to the latest version.

    Lags are whole days from the event date to the UTC date of receipt.
    Each event is first reduced to one row (partial aggregation before the
    shuffle), then events are counted per year.
    """
    per_event = occurrences.groupBy("ev_id").agg(
        F.max(F.struct("received_at", "ev_date")).alias("latest"),
        F.min("received_at").alias("first_at"),
        F.count_distinct("received_at").alias("versions"),
    )
    ev_date = F.col("latest.ev_date")
    tz = occurrences.sparkSession.conf.get("spark.sql.session.timeZone")

    def utc_date(c: str):
        # The calendar date of the receipt instant in UTC, whatever the session zone.
        return F.to_date(F.to_utc_timestamp(F.col(c), tz))

    first_lag = F.datediff(utc_date("first_at"), ev_date)
    last_lag = F.datediff(utc_date("latest.received_at"), ev_date)
    return per_event.groupBy(F.year(ev_date).alias("year")).agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.count_if(first_lag > 365).cast("bigint").alias("late_events"),
        F.count_if(F.col("versions") > 1).cast("bigint").alias("revised_events"),
        F.max(last_lag).cast("int").alias("max_lag_days"),
    )
