"""Typed aircraft and engine lookups, one row per code."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleet_exposure.functions.text import clean, parse_digits


def _first_per_code(typed: DataFrame, order: list[str]) -> DataFrame:
    """Keep, per code, the row that sorts first by ``order`` (NULLs first).

    Written as a ``min`` over a struct so that Spark aggregates partially on
    the map side; a code listed many times never lands whole in one task.
    """
    rest = [c for c in typed.columns if c != "code" and c not in order]
    best = F.min(F.struct(*order, *rest)).alias("best")
    return typed.groupBy("code").agg(best).select("code", *[F.col(f"best.{c}").alias(c) for c in order + rest])


def aircraft_lookup_clean(raw: DataFrame) -> DataFrame:
    """One typed aircraft model row per cleaned code; blank codes dropped."""
    typed = raw.select(
        clean("code").alias("code"),
        clean("mfr").alias("make"),
        clean("model").alias("model"),
        clean("type_acft").alias("type_acft"),
        clean("type_eng").alias("type_eng"),
        clean("ac_cat").alias("ac_cat"),
        clean("build_cert_ind").alias("build_cert_ind"),
        parse_digits("no_eng").alias("no_eng"),
        parse_digits("no_seats").alias("no_seats"),
        clean("ac_weight").alias("ac_weight"),
        parse_digits("speed").alias("speed"),
    ).where(F.col("code").isNotNull())
    order = [
        "type_acft", "type_eng", "ac_cat", "build_cert_ind", "no_eng",
        "no_seats", "ac_weight", "speed", "make", "model",
    ]
    out = _first_per_code(typed, order)
    return out.select(
        "code", "make", "model", "type_acft", "type_eng", "ac_cat", "build_cert_ind",
        "no_eng", "no_seats", "ac_weight", "speed",
    )


def engine_lookup_clean(raw: DataFrame) -> DataFrame:
    """One typed engine row per cleaned code; raw horsepower and thrust."""
    typed = raw.select(
        clean("code").alias("code"),
        clean("mfr").alias("make"),
        clean("model").alias("model"),
        clean("type").alias("type"),
        parse_digits("horsepower").alias("hp"),
        parse_digits("thrust").alias("thrust"),
    ).where(F.col("code").isNotNull())
    out = _first_per_code(typed, ["type", "hp", "thrust", "make", "model"])
    return out.select("code", "make", "model", "type", "hp", "thrust")


def duplicated_codes(aircraft_raw: DataFrame, engine_raw: DataFrame) -> DataFrame:
    """Cleaned codes listed more than once in either raw lookup."""

    def dups(raw: DataFrame, name: str) -> DataFrame:
        return (
            raw.select(clean("code").alias("code"))
            .where(F.col("code").isNotNull())
            .groupBy("code")
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select(F.lit(name).alias("lookup"), "code", "copies")
        )

    return dups(aircraft_raw, "aircraft").unionByName(dups(engine_raw, "engine"))
