"""Periods and calendar-year exposure windows.

These functions know nothing about aircraft: they work on any table with a
period start and end column, so they serve any exposure study.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleet_exposure.config import DAYS_PER_YEAR, StudyWindow


def clip_to_window(
    df: DataFrame,
    window: StudyWindow,
    start: str,
    end: str,
    open_end: Column | None = None,
    out_start: str = "span_start",
    out_end: str = "span_end",
) -> DataFrame:
    """Clip each period to the study window and keep those that touch it.

    A NULL ``end`` is an open period where ``open_end`` is true and drops the
    row otherwise. Reversed periods and periods outside the window vanish,
    because their clipped start falls after their clipped end.
    """
    lo, hi = F.lit(window.start), F.lit(window.end)
    is_open = F.col(end).isNull() & (open_end if open_end is not None else F.lit(False))
    clipped_end = F.when(is_open, hi).otherwise(F.least(F.col(end), hi))
    # greatest/least skip NULLs, so a NULL start or a closed NULL end must not
    # reach them: guard both explicitly.
    clipped_start = F.when(F.col(start).isNotNull(), F.greatest(F.col(start), lo))
    clipped_end = F.when(is_open | F.col(end).isNotNull(), clipped_end)
    return (
        df.withColumn(out_start, clipped_start)
        .withColumn(out_end, clipped_end)
        .where(F.col(out_start) <= F.col(out_end))
    )


def exposure_years(start: Column | str, end: Column | str) -> Column:
    """Inclusive days from start to end over 365.25, at most 1."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    ex = (F.datediff(e, s) + 1).cast("double") / F.lit(DAYS_PER_YEAR)
    return F.when(ex > 1.0, F.lit(1.0)).otherwise(ex)


def split_calendar_years(
    df: DataFrame, start: str = "span_start", end: str = "span_end"
) -> DataFrame:
    """One row per calendar year a period touches, with that year's window.

    Adds ``year``, ``start_date``, ``end_date`` and ``ex``. The expansion is
    a generator inside the scan's stage: no shuffle, and each input row
    yields at most one row per year of the study.
    """
    years = F.sequence(F.year(start), F.year(end))
    out = df.withColumn("year", F.explode(years))
    jan1 = F.make_date(F.col("year"), F.lit(1), F.lit(1))
    dec31 = F.make_date(F.col("year"), F.lit(12), F.lit(31))
    return (
        out.withColumn("start_date", F.greatest(F.col(start), jan1))
        .withColumn("end_date", F.least(F.col(end), dec31))
        .withColumn("ex", exposure_years("start_date", "end_date"))
    )


def joined_periods(df: DataFrame, keys: Sequence[str], start: str = "span_start", end: str = "span_end") -> DataFrame:
    """The days that the periods of each key cover, as periods with a free day between any two.

    Returns the keys, ``period_start`` and ``period_end``. Periods that start
    on one day are first reduced to the longest, so no key has more rows than
    the study has days, however often its periods repeat.
    """
    longest = df.groupBy(*keys, F.col(start).alias("_start")).agg(F.max(end).alias("_end"))
    order = Window.partitionBy(*keys).orderBy("_start")
    covered = F.max("_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("_start") > F.date_add(covered, 1), F.lit(True)).cast("int")
    pieces = longest.withColumn("_begins", begins).withColumn("_period", F.sum("_begins").over(order))
    return pieces.groupBy(*keys, "_period").agg(F.min("_start").alias("period_start"), F.max("_end").alias("period_end")).drop("_period")


def covering_on(df: DataFrame, as_of: dt.date, start: str, end: str, open_end: Column) -> DataFrame:
    """Rows whose period contains ``as_of``; a NULL end is open where ``open_end``."""
    d = F.lit(as_of)
    ends_after = F.when(F.col(end).isNull(), open_end).otherwise(F.col(end) >= d)
    return df.where((F.col(start) <= d) & ends_after)
