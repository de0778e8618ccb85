"""What was known of an aircraft and its owner before each year of exposure."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleet_exposure.functions.ids import KEY_SEPARATOR
from fleet_exposure.operators.owners import owner_name

HISTORY_COLUMNS = ["prior_exposure", "prior_incidents", "days_since_incident", "owner_prior_exposure", "owner_prior_incidents"]


def with_experience(windows: DataFrame, counted: DataFrame) -> DataFrame:
    """Exposure and incidents of each aircraft-year, with those of all earlier years.

    ``windows`` has a row per aircraft and year (n_number, serial_number, name,
    year, start_date, ex); ``counted`` the matched incident rows. Only earlier
    years enter the history, so a model that uses it never sees the future. An
    aircraft without an owner's name is taken as its owner's only one.

    A window holds one aircraft or owner with a row per year of the study. An
    owner's aircraft are summed per year before that, however many there are.
    """
    incidents = counted.groupBy(
        F.col("n_number").alias("_n"), F.col("aircraft_serial").alias("_s"), F.col("match_year").alias("_y")
    ).agg(F.count("*").alias("nu_cl"), F.max("event_date").alias("_last"))
    same = (F.col("n_number") == F.col("_n")) & F.col("serial_number").eqNullSafe(F.col("_s")) & (F.col("year") == F.col("_y"))
    own = F.concat_ws(KEY_SEPARATOR, F.lit(""), "n_number", "serial_number")
    rows = windows.join(incidents, same, "left").select(
        "n_number", "serial_number", "start_date", "year", "ex", F.coalesce("nu_cl", F.lit(0)).cast("bigint").alias("nu_cl"), "_last",
        F.coalesce(owner_name(), own).alias("_owner"),
    )

    def before(column: str, *keys: str):
        earlier = Window.partitionBy(*keys).orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
        return F.max(column).over(earlier) if column == "_last" else F.coalesce(F.sum(column).over(earlier), F.lit(0))

    owners = rows.groupBy("_owner", "year").agg(F.sum("ex").alias("ex"), F.sum("nu_cl").alias("nu_cl")).select(
        "_owner", "year", before("ex", "_owner").cast("double").alias("owner_prior_exposure"),
        before("nu_cl", "_owner").cast("bigint").alias("owner_prior_incidents"),
    )
    aircraft = ("n_number", "serial_number")
    rows = rows.select(
        "*", before("ex", *aircraft).cast("double").alias("prior_exposure"), before("nu_cl", *aircraft).cast("bigint").alias("prior_incidents"),
        F.datediff("start_date", before("_last", *aircraft)).alias("days_since_incident"),
    )
    return rows.join(owners, ["_owner", "year"]).select(*aircraft, "start_date", "year", "ex", "nu_cl", *HISTORY_COLUMNS)
