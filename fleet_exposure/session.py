"""Session-level helpers: shared work folders and bounded broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_exposure.config import BROADCAST_LOOKUP_MAX_ROWS


def _checkpoint_dir(spark: SparkSession) -> str | None:
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        return d
    return spark.sparkContext.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for tables a job writes, under the shared checkpoint dir.

    The cluster names a shared folder in ``spark.checkpoint.dir``; every call
    returns a new sub-folder there, so runs never overwrite each other. Only
    a local session with no such setting gets a folder of its own.
    """
    base = _checkpoint_dir(spark)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        base = tempfile.mkdtemp(prefix="fleet-exposure-")
        spark.sparkContext.setCheckpointDir(base)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable, keeping any configured folder."""
    if not spark.sparkContext.getCheckpointDir():
        base = _checkpoint_dir(spark)
        if base:
            spark.sparkContext.setCheckpointDir(base)
        else:
            work_dir(spark, "checkpoint")


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows as a table in the session's shared folder, computed once.

    Unlike a checkpoint it is compressed, and its readers take only the columns they need.
    """
    path = work_dir(rows.sparkSession, name)
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Run a block with another value of a session setting."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def bounded_broadcast(df: DataFrame, rows_bound: int | None, limit: int = BROADCAST_LOOKUP_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only when the side's row count is known to be small.

    ``rows_bound`` is an upper bound on the rows of ``df`` (for a lookup, the
    row count of its raw file). Without a bound, or above ``limit``, the
    planner and adaptive execution choose the join from measured sizes.
    """
    if rows_bound is not None and rows_bound <= limit:
        return F.broadcast(df)
    return df
