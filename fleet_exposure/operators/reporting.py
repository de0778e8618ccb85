"""How many incidents of recent years are still to be reported.

Reports arrive late, so recent years look safer than they were. How much
earlier years grew from one year of reporting to the next tells how much the
recent ones will still grow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def reports_by_year(counted: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Counted incidents per event year and the UTC year in which the event was first reported.

    A report dated before its event counts as one of the event's year.
    """
    zone = occurrences.sparkSession.conf.get("spark.sql.session.timeZone")
    first = occurrences.groupBy("ev_id").agg(F.year(F.to_utc_timestamp(F.min("received_at"), zone)).alias("_first"))
    year = F.col("match_year").alias("event_year")
    return counted.join(first, "ev_id").groupBy(year, F.greatest("match_year", "_first").alias("report_year")).agg(
        F.count("*").alias("incidents")
    )


def with_incidents_to_come(reports: DataFrame, exposure: DataFrame, first_year: int, closing_years: Sequence[int]) -> DataFrame:
    """Expected incidents of every event year, as estimated at the end of each closing year.

    ``reports`` has event_year, report_year and incidents, ``exposure`` has
    year and exposure. From lag d to d + 1 the incidents of a year are expected
    to grow as they did over all earlier years that have reached d + 1.
    Everything here has at most a row per closing year, event year and lag.
    """
    spark, reports = reports.sparkSession, reports.checkpoint()
    cells = [(y, i, d) for y in closing_years for i in range(first_year, y + 1) for d in range(y - i + 1)]
    grid = F.broadcast(spark.createDataFrame(cells, "closing_year int, event_year int, lag int"))
    known = F.when(F.col("report_year") <= F.col("event_year") + F.col("lag"), F.col("incidents"))
    sums = [F.coalesce(F.sum(x), F.lit(0)).alias(n) for x, n in ((known, "reported"), (F.col("incidents"), "reported_to_date"))]
    triangle = grid.join(reports, "event_year", "left").groupBy("closing_year", "event_year", "lag").agg(*sums)

    later = F.lead("reported").over(Window.partitionBy("closing_year", "event_year").orderBy("lag"))
    grown = triangle.withColumn("later", later).where("later is not null").groupBy("closing_year", F.col("lag").alias("from_lag"))
    ratio = F.try_divide(F.sum("later").cast("double"), F.sum("reported"))
    growth = grown.agg(F.coalesce(ratio, F.lit(1.0)).alias("growth"))

    latest = triangle.where("lag = closing_year - event_year")
    ahead = latest.join(growth, "closing_year").where("from_lag >= lag")
    factors = ahead.groupBy("closing_year", "event_year").agg(F.product("growth").alias("factor"))
    years = latest.join(factors, ["closing_year", "event_year"], "left").join(
        exposure.withColumnRenamed("year", "event_year"), "event_year", "left"
    )
    years = years.withColumn("factor", F.coalesce("factor", F.lit(1.0))).withColumn("exposure", F.coalesce("exposure", F.lit(0.0)))
    years = years.withColumn("expected", F.col("reported") * F.col("factor"))
    frequency = F.when(F.col("exposure") > 0, F.col("expected") / F.col("exposure")).alias("frequency")
    return years.select("closing_year", "event_year", "exposure", "reported", "factor", "expected", frequency, "reported_to_date")
