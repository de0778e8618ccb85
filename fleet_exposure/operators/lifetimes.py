"""Expected events up to each age, from subjects that enter and leave at different ages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def expected_by_age(lives: DataFrame, events: DataFrame, group: str) -> DataFrame:
    """Events, subjects at risk, hazard and expected events for every age with an event.

    ``lives`` has the first and last age (``entry``, ``exit``, both included)
    at which each subject of a group was watched, ``events`` an ``age`` per
    event. Both are summed per age before they are put in order, so an order
    has no more rows than there are ages.
    """
    enter = lives.select(group, F.col("entry").alias("age"), F.lit(1).alias("step"), F.lit(0).alias("events"))
    leave = lives.select(group, (F.col("exit") + 1).alias("age"), F.lit(-1), F.lit(0))
    happened = events.select(group, "age", F.lit(0), F.lit(1))
    per_age = enter.union(leave).union(happened).groupBy(group, "age").agg(F.sum("step").alias("step"), F.sum("events").alias("events"))
    so_far = Window.partitionBy(group).orderBy("age").rowsBetween(Window.unboundedPreceding, 0)
    watched = per_age.withColumn("at_risk", F.sum("step").over(so_far)).where("events > 0")
    hazard = watched.withColumn("hazard", F.try_divide(F.col("events").cast("double"), F.col("at_risk")))
    return hazard.select(group, "age", "events", "at_risk", "hazard", F.sum("hazard").over(so_far).alias("expected_events"))
