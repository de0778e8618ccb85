"""Distinct levels of panel columns in any range of years, from small stored summaries.

A summary is a sketch per column and calendar year. Sketches can be merged, so
a level that occurs in several years counts once, and a further year is added
without reading those before it.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_exposure.sources import releases

# Base-2 logarithm of a sketch's size: its estimates are off by 0.8% on average.
SKETCH_SIZE = 14
_SCHEMA = "column_name string, year int, sketch binary"


def add_years(spark: SparkSession, path: str, panel: DataFrame, columns: Sequence[str]) -> None:
    """Summarise all years of ``panel`` and store them at ``path``, in place of those years' earlier summaries."""
    sketches = [F.struct(F.lit(c).alias("column_name"), F.hll_sketch_agg(F.col(c).cast("string"), SKETCH_SIZE).alias("sketch")) for c in columns]
    years = panel.groupBy(F.year("start_date").alias("year")).agg(F.array(*sketches).alias("s"))
    rows = years.select("year", F.explode("s").alias("s")).select("s.*", "year")
    folder = releases.stage(rows.withColumn("part", F.col("year")), path, "part")
    added = [r[0] for r in spark.read.schema(_SCHEMA).parquet(folder).select("year").distinct().collect()]  # a row per year
    kept = {part: f for part, f in releases.latest(spark, path).parts}
    releases.publish(spark, path, list((kept | {str(y): os.path.join(folder, f"part={y}") for y in added}).items()))


def distinct_in_ranges(spark: SparkSession, path: str, columns: Sequence[str], first: int, last: int) -> DataFrame:
    """Estimated distinct levels per column and range of years between ``first`` and ``last``."""
    ranges = [(c, a, b) for c in columns for a in range(first, last + 1) for b in range(a, last + 1)]
    wanted = spark.createDataFrame(ranges, "column_name string, first_year int, last_year int")
    folders = [f for _, f in releases.latest(spark, path).parts]
    stored = spark.read.schema(_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], _SCHEMA)
    inside = F.col("year").between(F.col("first_year"), F.col("last_year"))
    merged = wanted.join(stored, "column_name").where(inside).groupBy(*wanted.columns).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("found")
    )
    return wanted.join(merged, wanted.columns, "left").select(*wanted.columns, F.coalesce("found", F.lit(0)).alias("approx_distinct"))
