"""What counted incidents did: injuries and damage with the aircraft's features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleet_exposure.functions.text import clean
from fleet_exposure.sources.incidents import latest_raw_versions

FEATURES = [
    "faa_acft_type_acft", "faa_acft_ac_weight", "faa_acft_no_seats", "faa_eng_hp_char", "faa_eng_thrust_char",
    "airworthiness", "operation", "type_registrant", "region", "kit_indyn", "veh_age",
]


def severity_rows(matches: DataFrame, panel: DataFrame, occurrences: DataFrame, occurrence_aircraft: DataFrame) -> DataFrame:
    """One row per incident aircraft that the panel counts.

    The features are those of its panel row for the year of the event.
    Injuries are those of the whole event, by its latest version, and so
    repeat on each of its aircraft; unknown ones stay NULL.
    """
    year_rows = panel.select(
        F.col("n_number").alias("_n"), F.col("serial_number").alias("_s"), F.year("start_date").alias("_y"), *FEATURES
    )
    counted = matches.join(
        year_rows,
        (F.col("n_number") == F.col("_n")) & F.col("aircraft_serial").eqNullSafe(F.col("_s")) & (F.col("match_year") == F.col("_y")),
    )
    columns = ["ev_id", "ev_type", "ev_highest_injury", "inj_tot_f", "received_at"]
    events = latest_raw_versions(occurrences, columns).select(
        "ev_id", clean("ev_type").alias("ev_type"), clean("ev_highest_injury").alias("highest_injury"),
        F.col("inj_tot_f").alias("fatalities"),
    )
    involved = occurrence_aircraft.groupBy("ev_id", "aircraft_key").agg(F.min(clean("damage")).alias("damage"))
    sizes = involved.groupBy("ev_id").agg(F.count("aircraft_key").cast("int").alias("event_aircraft"))
    whole = counted.join(events, "ev_id").join(involved, ["ev_id", "aircraft_key"]).join(sizes, "ev_id")
    return whole.select(
        "ev_id", "aircraft_key", "n_number", F.col("aircraft_serial").alias("serial_number"), "event_date", *FEATURES,
        "ev_type", "highest_injury", "fatalities", (F.col("highest_injury") == "FATL").cast("int").alias("fatal"),
        "damage", "event_aircraft",
    )
