"""Publishing and loading tables: the panel by calendar year, and typed tables.

The tables that account for a panel, such as its unmatched incidents, are
released together with it, so readers never combine those of two releases.

Every write goes to new folders that a release then puts in place of the old
ones (see ``releases``): readers have the earlier table until the new one is
complete, and a stopped job is resumed by running it again.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from fleet_exposure.config import DEFAULT_STUDY, StudyWindow
from fleet_exposure.session import setting
from fleet_exposure.sources import releases
from fleet_exposure.sources.schemas import PANEL_COLUMNS, PANEL_NAMES, PREVIOUS_LINE_ID

PARTITION_COLUMN = "year"
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
MOST_OPEN_YEARS = 40  # a task with more years than that sorts the rest of its rows
YEAR_BLOCK_BYTES = 1 << 24  # what a task holds in memory of each open file

_TYPES = {"bigint": LongType(), "int": IntegerType(), "string": StringType(), "date": DateType(), "double": DoubleType()}

PANEL_SCHEMA = StructType([StructField(n, _TYPES[t]) for n, t in PANEL_COLUMNS])
STORED_PANEL_SCHEMA = StructType(PANEL_SCHEMA.fields + [StructField(PARTITION_COLUMN, IntegerType())])


def stage_panel(panel: DataFrame, path: str) -> dict[int, str]:
    """Write the panel aside, by the calendar year of start_date; returns the folder of each year.

    No shuffle or sort precedes the write: each task keeps a file open for
    every year it holds, so the write scales with the tasks, never funnels a
    whole year through one task and puts no rows aside on disk.
    """
    spark, out = panel.sparkSession, panel.withColumn(PARTITION_COLUMN, F.year("start_date"))
    with setting(spark, OPEN_FILES, MOST_OPEN_YEARS):
        folder = releases.stage(out, path, PARTITION_COLUMN, {"parquet.block.size": YEAR_BLOCK_BYTES, "compression": "zstd"})
    written = spark.read.schema(STORED_PANEL_SCHEMA).parquet(folder)
    years = [r[0] for r in written.select(PARTITION_COLUMN).distinct().collect()]
    return {y: os.path.join(folder, f"{PARTITION_COLUMN}={y}") for y in years}


def read_years(spark: SparkSession, folders: dict[int, str]) -> DataFrame:
    """The panel rows in the folders of some years."""
    if not folders:
        return spark.createDataFrame([], PANEL_SCHEMA)
    return spark.read.schema(PANEL_SCHEMA).parquet(*folders.values()).select(*PANEL_NAMES)


@dataclass(frozen=True)
class PublishedPanel:
    """What one release of a panel consists of.

    ``years`` and ``tables`` hold the folder of each year and of each table
    released with the panel. ``incident_release`` is the release of the
    incident store that the counts agree with, 0 if they come from elsewhere.
    """

    years: dict[int, str] = field(default_factory=dict)
    tables: dict[str, str] = field(default_factory=dict)
    study: StudyWindow = DEFAULT_STUDY
    incident_release: int = 0


def release_panel(spark: SparkSession, path: str, panel: PublishedPanel) -> None:
    """Make ``panel`` the published one at ``path``, in one step."""
    parts = [(str(year), folder) for year, folder in panel.years.items()] + list(panel.tables.items())
    releases.publish(spark, path, parts, f"{panel.study.start} {panel.study.end} {panel.incident_release}")


def published_panel(spark: SparkSession, path: str) -> PublishedPanel | None:
    """The newest release of the panel at ``path``, if there is any."""
    release = releases.latest(spark, path)
    if release.number == 0:
        return None
    start, end, incident_release = release.note.split()
    return PublishedPanel(
        {int(part): folder for part, folder in release.parts if part.isdigit()},
        {part: folder for part, folder in release.parts if not part.isdigit()},
        StudyWindow(dt.date.fromisoformat(start), dt.date.fromisoformat(end)),
        int(incident_release),
    )


def published_years(spark: SparkSession, path: str) -> dict[int, str]:
    """The folder of each published year."""
    panel = published_panel(spark, path)
    return panel.years if panel else {}


def read_panel_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A table released with the panel at ``path``, such as its unmatched incidents."""
    return spark.read.parquet(published_panel(spark, path).tables[name])


def write_panel(panel: DataFrame, path: str) -> None:
    """Write the panel and publish it at once, without checks."""
    release_panel(panel.sparkSession, path, PublishedPanel(stage_panel(panel, path)))


def read_panel(spark: SparkSession, path: str, first_year: int | None = None,
               last_year: int | None = None) -> DataFrame:
    """Load the published panel, optionally for a range of years (inclusive).

    Only the folders of the requested years are listed and scanned; the 49
    columns come back in panel order with their types.
    """
    years = published_years(spark, path)
    wanted = {
        y: f for y, f in years.items() if (first_year is None or y >= first_year) and (last_year is None or y <= last_year)
    }
    return read_years(spark, wanted)


def read_updated_panel(spark: SparkSession, path: str) -> DataFrame:
    """The published panel with the id that each row had in the panel it updates."""
    schema = StructType([*PANEL_SCHEMA.fields, StructField(PREVIOUS_LINE_ID, LongType())])
    folders = published_years(spark, path).values()
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def write_table(df: DataFrame, path: str, note: str | None = None) -> None:
    """Publish ``df`` in place of the table at ``path``."""
    releases.publish(df.sparkSession, path, [("all", releases.stage(df, path))], note)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The published table at ``path``."""
    return spark.read.parquet(*releases.latest(spark, path).folders("all"))
