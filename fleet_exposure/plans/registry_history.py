"""Who held each aircraft when, kept over successive registry extracts.

The history is a table of periods. Those that still run and those that have
ended are stored apart: loading an extract rewrites the first and adds a
folder to the second, so its cost does not grow with the past. Each release
notes the date of its latest extract, and a load that stopped before its
release is repeated in full.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_exposure.operators.aircraft import AIRCRAFT_KEY, one_row_per_aircraft
from fleet_exposure.sources import registry, releases

# A change in any of these ends a period.
TRACKED = ["name", "type_registrant", "state", "region", "mfr_mdl_code"]
COLUMNS = [*AIRCRAFT_KEY, "valid_from", "valid_to", *TRACKED]
_SCHEMA = ", ".join(f"{c} {'date' if c.startswith('valid') else 'string'}" for c in COLUMNS)


def _read(spark: SparkSession, folders: list[str]) -> DataFrame:
    return spark.read.schema(_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], _SCHEMA)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """All periods of the history at ``path``; ``valid_to`` is NULL while one runs."""
    return _read(spark, [folder for _, folder in releases.latest(spark, path).parts])


def merge_extract(running: DataFrame, aircraft: DataFrame, day: dt.date) -> DataFrame:
    """The running periods after the extract of ``day``, and those it ends.

    ``aircraft`` has one row per aircraft of the extract.
    """
    old = running.select(F.struct(*COLUMNS).alias("old"))
    new = aircraft.select(F.struct(*AIRCRAFT_KEY, *TRACKED).alias("new"))
    same_aircraft = [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in AIRCRAFT_KEY]
    both = old.join(new, same_aircraft[0] & same_aircraft[1], "full")
    unchanged = F.col("old").isNotNull() & F.col("new").isNotNull()
    for c in TRACKED:
        unchanged &= F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))

    def period(side: str, start, end):
        dates = {"valid_from": start, "valid_to": end}
        return F.struct(*[(dates[c] if c in dates else F.col(f"{side}.{c}")).alias(c) for c in COLUMNS])

    no_end = F.lit(None).cast("date")
    ended = period("old", F.col("old.valid_from"), F.lit(day))
    begun = period("new", F.lit(day), no_end)
    periods = (
        F.when(unchanged, F.array(period("old", F.col("old.valid_from"), no_end)))
        .when(F.col("old").isNull(), F.array(begun))
        .when(F.col("new").isNull(), F.array(ended))
        .otherwise(F.array(ended, begun))
    )
    return both.select(F.explode(periods).alias("p")).select("p.*")


def load_extract(spark: SparkSession, path: str, active_raw: DataFrame, day: dt.date) -> None:
    """Merge the active registry extract of ``day`` into the history at ``path``.

    The latest extract loaded again changes nothing; an earlier one is refused.
    """
    release = releases.latest(spark, path)
    if release.note == day.isoformat():
        return
    if release.note is not None and day.isoformat() < release.note:
        raise ValueError(f"the history has the extract of {release.note} already, which is later than {day}")
    aircraft = one_row_per_aircraft(registry.usable(registry.active_typed(active_raw).drop("unique_id")))
    merged = merge_extract(_read(spark, release.folders("running")), aircraft, day)
    state = F.when(F.col("valid_to").isNull(), "running").otherwise("ended")
    folder = releases.stage(merged.withColumn("state", state), path, "state")
    written = spark.read.schema(_SCHEMA + ", state string").parquet(folder)
    states = [r.state for r in written.select("state").distinct().collect()]  # one or two
    ended = [(name, f) for name, f in release.parts if name == "ended"]
    releases.publish(spark, path, ended + [(s, os.path.join(folder, f"state={s}")) for s in states], day.isoformat())
