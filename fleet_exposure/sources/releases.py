"""Publishing tables in releases, so that readers never see half a change.

A table is a folder. Data is written into new folders below it and never
changed there; a release is a small file that names the folders which make up
the table from then on. Readers take the newest release, so a job that stops
before it leaves the table as it was, and can be run again. Folders that no
release in use names any longer can be removed by hand. One job at a time may
publish to a table.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_SCHEMA = "release long, part string, folder string, note string"


@dataclass(frozen=True)
class Release:
    """The parts of a table with their folders; number 0 is a table never published."""

    number: int
    parts: tuple[tuple[str, str], ...]
    note: str | None

    def folders(self, part: str) -> list[str]:
        return [folder for name, folder in self.parts if name == part]


def latest(spark: SparkSession, path: str) -> Release:
    """The newest release of the table at ``path``."""
    try:
        # The declared schema also reads a folder to which nothing was committed.
        rows = spark.read.schema(_SCHEMA).parquet(os.path.join(path, "releases"))
        number = rows.selectExpr("max(release)").first()[0]
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        number = None
    if number is None:
        return Release(0, (), None)
    found = rows.where(rows["release"] == number).collect()
    parts = tuple(sorted((r["part"], r["folder"]) for r in found if r["folder"] is not None))
    return Release(number, parts, found[0]["note"])


def publish(spark: SparkSession, path: str, parts: list[tuple[str, str]], note: str | None = None) -> int:
    """Make ``parts`` (name, folder) the content of the table; returns the release's number."""
    number = latest(spark, path).number + 1
    rows = [(number, part, folder, note) for part, folder in parts] or [(number, None, None, note)]
    spark.createDataFrame(rows, _SCHEMA).coalesce(1).write.mode("append").parquet(os.path.join(path, "releases"))
    return number


def stage(df: DataFrame, path: str, partition_by: str | None = None, options: dict[str, int | str] | None = None) -> str:
    """Write ``df`` into a new folder below ``path``, which no reader sees yet; returns the folder."""
    folder = os.path.join(path, "data", uuid.uuid4().hex)
    writer = df.write.options(**options or {})
    writer = writer.partitionBy(partition_by) if partition_by else writer
    writer.parquet(folder)
    return folder
