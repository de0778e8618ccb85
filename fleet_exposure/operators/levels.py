"""Summaries by the levels of several panel columns at once."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def by_level(panel: DataFrame, columns: Sequence[str], measures: Sequence[Column]) -> DataFrame:
    """``measures`` per column and level (column_name, level, ...), NULL being a level.

    Every row counts once per column; partial aggregation reduces the copies
    to one row per level before the shuffle.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("level")) for c in columns])
    return panel.withColumn("_pair", F.explode(pairs)).groupBy("_pair").agg(*measures).select("_pair.*", "*").drop("_pair")


def code_book(panel: DataFrame, labels: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """Every code that is listed in ``labels`` (per column) or present, with its label and what it holds."""
    used = by_level(
        panel,
        list(labels),
        [F.count("*").alias("line_count"), F.sum("ex").alias("exposure"), F.sum("nu_cl").cast("bigint").alias("incidents")],
    ).withColumnRenamed("level", "code")
    rows = [(column, code, text) for column, texts in labels.items() for code, text in texts.items()]
    listed = panel.sparkSession.createDataFrame(rows, "column_name string, code string, label string")
    return used.join(listed, ["column_name", "code"], "full").select(
        "column_name",
        "code",
        "label",
        *[F.coalesce(F.col(c), F.lit(0)).cast(t).alias(c)
          for c, t in (("line_count", "bigint"), ("exposure", "double"), ("incidents", "bigint"))],
    )


def smoothed_rates(panel: DataFrame, columns: Sequence[str], last_year: int, weight: float) -> DataFrame:
    """Incident rate per level, learnt up to ``last_year``, against what came later.

    A level's own rate is drawn towards the overall one as if it had
    ``weight`` further years of exposure at that rate, so a level seen first
    after ``last_year`` has the overall rate. Without any exposure up to
    ``last_year`` there is no overall rate, and all rates are NULL.
    """
    learnt = F.year("start_date") <= last_year

    def total(condition: Column, column: str, kind: str) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0)).cast(kind)

    sums = [
        total(learnt, "ex", "double").alias("exposure"),
        total(learnt, "nu_cl", "bigint").alias("incidents"),
        total(~learnt, "ex", "double").alias("later_exposure"),
        total(~learnt, "nu_cl", "bigint").alias("later_incidents"),
    ]
    levels = by_level(panel, columns, sums).checkpoint()
    # The levels of any one column hold every panel row once.
    all_rows = levels.where(F.col("column_name") == columns[0])
    overall = all_rows.agg(F.try_divide(F.sum("incidents").cast("double"), F.sum("exposure"))).first()[0]
    rate = (F.col("incidents") + weight * F.lit(overall).cast("double")) / (F.col("exposure") + weight)
    rated = levels.withColumn("rate", rate)
    return rated.select(
        "column_name", "level", "exposure", "incidents", "rate", "later_exposure", "later_incidents",
        (F.col("rate") * F.col("later_exposure")).alias("later_expected"),
    )
