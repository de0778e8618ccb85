"""Aircraft identity: one row per (registration number, serial)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleet_exposure.functions.ids import aircraft_id

AIRCRAFT_KEY = ["n_number", "serial_number"]

# Columns carried by the kept row of each aircraft.
KEPT_COLUMNS = [
    "source", "mfr_mdl_code", "eng_mfr_mdl", "year_mfr", "type_registrant", "name",
    "street2", "city", "state", "zip_code", "region", "county", "country",
    "last_action_date", "cert_issue_date", "certification", "air_worth_date",
    "expiration_date", "kit_mfr", "other_names_1", "other_names_2", "other_names_3",
    "other_names_4", "other_names_5",
]


# Columns of the one-row-per-aircraft table as published.
AIRCRAFT_COLUMNS = [
    "unique_id_ac", "n_number", "serial_number", "source", "mfr_mdl_code", "eng_mfr_mdl", "year_mfr",
    "type_registrant", "name", "street2", "city", "state", "zip_code", "region", "county", "country",
    "last_action_date", "cert_issue_date", "certification", "air_worth_date", "expiration_date", "kit_mfr",
]


def one_row_per_aircraft(accepted: DataFrame) -> DataFrame:
    """Keep one registration line per aircraft.

    Preference: source master over dereg, then the latest last_action_date
    (NULL last); remaining ties are settled by the other columns so the
    result is deterministic. The choice is a ``min`` over a struct whose
    leading fields encode that preference, which Spark aggregates partially
    per map task, so even an aircraft repeated on a third of all lines is
    reduced before the shuffle.
    """
    source_rank = F.when(F.col("source") == "master", 0).otherwise(1)
    recency = F.coalesce(-F.unix_date("last_action_date"), F.lit(2**31 - 1))
    best = F.min(F.struct(source_rank.alias("_r"), recency.alias("_t"), *KEPT_COLUMNS)).alias("b")
    return (
        accepted.groupBy(*AIRCRAFT_KEY)
        .agg(best)
        .select(
            aircraft_id("n_number", "serial_number").alias("unique_id_ac"),
            *AIRCRAFT_KEY,
            *[F.col(f"b.{c}").alias(c) for c in KEPT_COLUMNS],
        )
    )


def duplicate_registrations(accepted: DataFrame) -> DataFrame:
    """Aircraft on two or more accepted lines, with counts per source."""
    return (
        accepted.groupBy(*AIRCRAFT_KEY)
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("source") == "master").alias("master_lines"),
            F.count_if(F.col("source") == "dereg").alias("dereg_lines"),
        )
        .where(F.col("lines") >= 2)
        .withColumn(
            "kept_source",
            F.when(F.col("master_lines") >= 1, F.lit("master")).otherwise(F.lit("dereg")),
        )
    )
