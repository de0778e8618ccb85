"""A register that gives every aircraft a key of its own for good.

Keys are numbers counted upwards, so no two aircraft can share one, however
many there are. The register is a table with a row per aircraft of any extract
loaded so far. A load adds the aircraft that are new; all others keep their
keys, also those that have left the registry. A release notes the extracts
that it holds, and a load that stopped before its release has given no keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_exposure.operators.aircraft import AIRCRAFT_KEY
from fleet_exposure.operators.ordering import numbered
from fleet_exposure.sources import releases, store

_SCHEMA = "n_number string, serial_number string, unique_id_ac bigint, first_load date, last_load date"


def read_register(spark: SparkSession, path: str) -> DataFrame:
    """All registered aircraft with their keys and the first and last extract that held them."""
    folders = releases.latest(spark, path).folders("all")
    return spark.read.schema(_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], _SCHEMA)


def register_aircraft(spark: SparkSession, path: str, aircraft: DataFrame, day: dt.date) -> None:
    """Give keys to the aircraft (n_number, serial_number, ...) of the extract of ``day`` that have none yet.

    An extract loaded before changes nothing, and one older than the latest is refused.
    """
    release = releases.latest(spark, path)
    loaded = (release.note or "").split()
    if day.isoformat() in loaded:
        return
    if loaded and day.isoformat() < loaded[-1]:
        raise ValueError(f"the register has the extract of {loaded[-1]} already, which is later than {day}")
    old = read_register(spark, path)
    present = aircraft.select(F.col("n_number").alias("_n"), F.col("serial_number").alias("_s")).distinct()
    same = (F.col("n_number") == F.col("_n")) & F.col("serial_number").eqNullSafe(F.col("_s"))
    both = old.join(present, same, "full")
    today = F.lit(day)
    kept = both.where("unique_id_ac is not null").select(
        *AIRCRAFT_KEY, "unique_id_ac", "first_load", F.when(F.col("_n").isNotNull(), today).otherwise(F.col("last_load")).alias("last_load")
    )
    new = both.where("unique_id_ac is null").select(F.col("_n").alias("n_number"), F.col("_s").alias("serial_number"))
    last_key = old.agg(F.max("unique_id_ac")).first()[0] or 0
    new = numbered(new, "unique_id_ac", last_key + 1).select(*AIRCRAFT_KEY, "unique_id_ac", today.alias("first_load"), today.alias("last_load"))
    store.write_table(kept.unionByName(new), path, note=" ".join([*loaded, day.isoformat()]))
