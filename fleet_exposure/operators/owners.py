"""Registry-derived counts and features of each aircraft."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleet_exposure.functions.features import airworthiness, flag_yn, operation
from fleet_exposure.functions.text import collapse_spaces

_OWNERS = ["other_names_1", "other_names_2", "other_names_3", "other_names_4", "other_names_5"]


def owner_name(c: str = "name"):
    """Owner name as compared between aircraft: trimmed, inner spaces collapsed."""
    return collapse_spaces(c)


def owner_fleet_size(aircraft: DataFrame) -> DataFrame:
    """Aircraft per owner name; nameless aircraft are not listed."""
    return (
        aircraft.select(owner_name().alias("name"))
        .where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.count(F.lit(1)).cast("bigint").alias("nu_registered"))
    )


def number_reuse_count(aircraft: DataFrame) -> DataFrame:
    """Aircraft that held each registration number (a NULL serial counts once)."""
    return aircraft.groupBy("n_number").agg(F.count(F.lit(1)).cast("bigint").alias("nu_n_number"))


def feature_columns() -> dict:
    """Registry-derived features of an aircraft row, from its cleaned columns,
    by output name (``region`` replaces the cleaned region)."""
    co_owners = sum(F.col(c).isNotNull().cast("int") for c in _OWNERS)
    return {
        "street2_ind": F.col("street2").isNotNull().cast("int"),
        "region": F.coalesce(F.col("region"), F.lit("X")),
        "co_owners_num": co_owners.cast("int"),
        "co_ownership": flag_yn(co_owners >= 1),
        "airworthiness": airworthiness("certification"),
        "operation": operation("certification"),
        "kit_indyn": flag_yn(F.col("kit_mfr").isNotNull()),
    }


def with_fleet_size(df: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Add ``nu_registered``: aircraft of all ``aircraft`` under the row's owner
    name, 1 for a nameless owner.

    Built as a group-by and a join rather than a window count: the group-by
    aggregates partially before its shuffle, and a fleet owner holding a
    large share of all aircraft becomes a skewed join key that adaptive
    execution splits, instead of one window partition a single task holds.
    """
    fleets = owner_fleet_size(aircraft).withColumnRenamed("name", "_owner")
    out = df.withColumn("_owner", owner_name()).join(fleets, "_owner", "left")
    return out.withColumn(
        "nu_registered", F.coalesce(F.col("nu_registered"), F.lit(1)).cast("bigint")
    ).drop("_owner")


def with_number_count(df: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Add ``nu_n_number``: aircraft of all ``aircraft`` that held the row's number."""
    numbers = number_reuse_count(aircraft)
    return df.join(numbers, "n_number", "left").withColumn("nu_n_number", F.col("nu_n_number").cast("bigint"))


def registry_features(aircraft: DataFrame) -> DataFrame:
    """Per aircraft: address, co-ownership, certificate, kit and count features."""
    base = aircraft.withColumns(feature_columns())
    out = with_fleet_size(with_number_count(base, aircraft), aircraft)
    return out.select(
        "unique_id_ac",
        "n_number",
        "serial_number",
        "street2_ind",
        "region",
        "co_owners_num",
        "co_ownership",
        "airworthiness",
        "operation",
        "kit_indyn",
        "nu_registered",
        "nu_n_number",
    )


def certification_codes(stacked: DataFrame) -> DataFrame:
    """Class and operation per distinct cleaned certification value."""
    return (
        stacked.select("certification")
        .distinct()
        .select(
            "certification",
            airworthiness("certification").alias("airworthiness"),
            operation("certification").alias("operation"),
        )
    )


def owner_exposure(owners_ranked: DataFrame, aircraft: DataFrame, panel: DataFrame) -> DataFrame:
    """Panel exposure, incidents and frequency of each owner in ``owners_ranked``.

    The owners' aircraft are picked first, and only their panel rows are
    summed, so that the join sees one row per aircraft. Owners with no panel
    rows get exposure 0, incidents 0 and a NULL frequency.
    """
    names = owners_ranked.select(F.col("name").alias("_owner"))
    their_aircraft = aircraft.select(
        owner_name().alias("_owner"), "n_number", "serial_number"
    ).join(names, "_owner")
    theirs = panel.join(their_aircraft.select("n_number").distinct(), "n_number", "left_semi")
    per_aircraft = theirs.groupBy("n_number", "serial_number").agg(
        F.sum("ex").alias("_ex"), F.sum("nu_cl").alias("_n")
    )
    joined = their_aircraft.join(
        per_aircraft,
        (their_aircraft["n_number"] == per_aircraft["n_number"])
        & their_aircraft["serial_number"].eqNullSafe(per_aircraft["serial_number"]),
        "left",
    )
    per_owner = joined.groupBy("_owner").agg(
        F.coalesce(F.sum("_ex"), F.lit(0.0)).alias("exposure"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("incidents"),
    )
    out = owners_ranked.join(per_owner, owners_ranked["name"] == per_owner["_owner"], "left")
    return out.select(
        "*",
    ).withColumn("exposure", F.coalesce(F.col("exposure"), F.lit(0.0))).withColumn(
        "incidents", F.coalesce(F.col("incidents"), F.lit(0)).cast("bigint")
    ).withColumn(
        "frequency", F.when(F.col("exposure") > 0, F.try_divide(F.col("incidents").cast("double"), F.col("exposure")))
    ).drop("_owner")
