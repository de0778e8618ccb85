"""Typed registry extracts: cleaning, column mapping, stacking, quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleet_exposure.functions.text import (
    canonical_number,
    clean,
    is_bad_date,
    parse_year,
    parse_yyyymmdd,
)
from fleet_exposure.sources.schemas import DEREG_RENAMES, REGISTRY_COLUMNS, REGISTRY_DATES

SOURCE_ACTIVE = "master"
SOURCE_DEREG = "dereg"

REJECT_NO_NUMBER = "no_number"
REJECT_BAD_START = "bad_start_date"
REJECT_NO_START = "no_start"


def _typed(raw: DataFrame, source: str, extra: tuple[str, ...] = (), keep_raw_start: bool = False) -> DataFrame:
    """Clean and type every registry column; ``extra`` raw columns follow expiration_date."""
    cols = []
    for name in REGISTRY_COLUMNS:
        if name == "source":
            c = F.lit(source)
        elif name == "n_number":
            c = canonical_number(name)
        elif name == "year_mfr":
            c = parse_year(name)
        elif name in REGISTRY_DATES:
            c = parse_yyyymmdd(name)
        else:
            c = clean(name)
        cols.append(c.alias(name))
        if name == "expiration_date":
            cols += [F.col(e) for e in extra]
    if keep_raw_start:
        cols.append(F.col("cert_issue_date").alias("cert_issue_raw"))
    return raw.select(*cols)


def active_typed(raw: DataFrame, keep_raw_start: bool = False) -> DataFrame:
    """One typed, cleaned row per line of the active extract, ``source`` master."""
    return _typed(raw, SOURCE_ACTIVE, ("unique_id",), keep_raw_start)


def deregistered_typed(raw: DataFrame, keep_raw_start: bool = False) -> DataFrame:
    """The deregistered extract under the active file's column names.

    Its cancellation date ends the registration, so it becomes
    ``expiration_date``. Repeated identical lines are kept.
    """
    renamed = raw.withColumnsRenamed(DEREG_RENAMES)
    return _typed(renamed, SOURCE_DEREG, (), keep_raw_start)


def combined(active_raw: DataFrame, dereg_raw: DataFrame, keep_raw_start: bool = False) -> DataFrame:
    """Both extracts stacked by column name and tagged by source."""
    return active_typed(active_raw, keep_raw_start).drop("unique_id").unionByName(
        deregistered_typed(dereg_raw, keep_raw_start)
    )


def reject_reason(n_number: str = "n_number", raw_start: str = "cert_issue_raw"):
    """Why a registry line cannot be used, or NULL when it is accepted."""
    return (
        F.when(F.col(n_number).isNull(), F.lit(REJECT_NO_NUMBER))
        .when(is_bad_date(raw_start), F.lit(REJECT_BAD_START))
        .when(parse_yyyymmdd(raw_start).isNull(), F.lit(REJECT_NO_START))
    )


def with_reject_reason(stacked_with_raw: DataFrame) -> DataFrame:
    return stacked_with_raw.withColumn("reject_reason", reject_reason())


def usable(typed: DataFrame) -> DataFrame:
    """Typed registry lines that identify an aircraft and a registration start."""
    return typed.where(F.col("n_number").isNotNull() & F.col("cert_issue_date").isNotNull())


def accepted(active_raw: DataFrame, dereg_raw: DataFrame) -> DataFrame:
    """The usable lines of both extracts."""
    return usable(combined(active_raw, dereg_raw))


def rejected(active_raw: DataFrame, dereg_raw: DataFrame) -> DataFrame:
    """Registry lines set aside at ingestion, with their reason and raw start."""
    stacked = with_reject_reason(combined(active_raw, dereg_raw, keep_raw_start=True))
    return stacked.where(F.col("reject_reason").isNotNull())


def reject_summary(active_raw: DataFrame, dereg_raw: DataFrame) -> DataFrame:
    """Rejected line counts per source and reason."""
    return (
        rejected(active_raw, dereg_raw)
        .groupBy("source", F.col("reject_reason").alias("reason"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )
