"""Registration spans, study scope and lookup attributes of each aircraft.

The lookups are small dimension tables of a known size, so they are joined
by broadcast (behind a row-count bound, see ``session.bounded_broadcast``)
and the wide aircraft table is never shuffled for them. The functions here
work on any frame that carries the registry's model and engine codes, so the
panel can apply them in one pass over its aircraft rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleet_exposure.config import StudyWindow
from fleet_exposure.functions.features import (
    hp_band,
    hp_bucket,
    seats,
    speed,
    thrust_band,
    thrust_bucket,
)
from fleet_exposure.operators.periods import clip_to_window, joined_periods
from fleet_exposure.session import bounded_broadcast

# Aircraft types kept: fixed wing single engine, fixed wing multi engine, rotorcraft.
KEPT_TYPES = ("4", "5", "6")
MAX_ENGINES = 4
DRONE_WEIGHT = "CLASS 4"

SPAN_COLUMNS = [
    "unique_id_ac", "n_number", "serial_number", "source",
    "cert_issue_date", "expiration_date", "span_start", "span_end",
]


def with_span(aircraft: DataFrame, window: StudyWindow) -> DataFrame:
    """Add ``span_start``/``span_end`` and keep aircraft registered in the study.

    A registration runs from cert_issue_date to expiration_date (the
    cancellation for deregistered aircraft). A missing end is still open for
    an active record and drops a deregistered one.
    """
    return clip_to_window(
        aircraft,
        window,
        "cert_issue_date",
        "expiration_date",
        open_end=F.col("source") == "master",
    )


def registered_periods(accepted: DataFrame, spans: DataFrame, window: StudyWindow) -> DataFrame:
    """Every period of the study in which an aircraft was registered, by all its registration lines.

    ``days_outside_span`` counts the days that ``spans``, the span of each
    aircraft's kept line, leaves out.
    """
    periods = joined_periods(with_span(accepted, window), ["n_number", "serial_number"])
    kept = spans.select(F.col("n_number").alias("_n"), F.col("serial_number").alias("_s"), "span_start", "span_end")
    rows = periods.join(kept, (F.col("n_number") == F.col("_n")) & F.col("serial_number").eqNullSafe(F.col("_s")), "left")

    def days(start: Column, end: Column) -> Column:
        return F.greatest(F.datediff(end, start) + 1, F.lit(0))

    inside = days(F.greatest("period_start", "span_start"), F.least("period_end", "span_end"))
    whole = days(F.col("period_start"), F.col("period_end"))
    return rows.select(
        "n_number", "serial_number", "period_start", "period_end", whole.alias("days"),
        (whole - F.when(F.col("span_start").isNull(), 0).otherwise(inside)).alias("days_outside_span"),
    )


def registration_spans(aircraft: DataFrame, window: StudyWindow) -> DataFrame:
    """Each aircraft's registration clipped to the study window."""
    return with_span(aircraft, window).select(*SPAN_COLUMNS)


def aircraft_lookup_side(aircraft_ref: DataFrame, rows_bound: int | None) -> DataFrame:
    """The aircraft lookup keyed by ``mfr_mdl_code``, ready to broadcast."""
    return bounded_broadcast(aircraft_ref.withColumnRenamed("code", "mfr_mdl_code"), rows_bound)


def in_scope_condition(type_acft: str = "type_acft", no_eng: str = "no_eng", ac_weight: str = "ac_weight") -> Column:
    """Fixed wing or rotorcraft, at most four engines (NULL kept), not a drone
    (NULL weight kept). A NULL type, as for an unknown model, fails."""
    return (
        F.col(type_acft).isin(*KEPT_TYPES)
        & (F.col(no_eng).isNull() | (F.col(no_eng) <= MAX_ENGINES))
        & ~F.col(ac_weight).eqNullSafe(F.lit(DRONE_WEIGHT))
    )


def with_aircraft_scope(df: DataFrame, aircraft_ref: DataFrame, rows_bound: int | None = None) -> DataFrame:
    """Rows of ``df`` (with ``mfr_mdl_code``) whose model is in scope, with the
    lookup's columns added. Unknown and NULL models drop out."""
    return df.join(aircraft_lookup_side(aircraft_ref, rows_bound), "mfr_mdl_code", "inner").where(
        in_scope_condition()
    )


def attribute_columns() -> list[Column]:
    """The ten ``faa_acft_*`` columns from joined lookup columns, with caps."""
    return [
        F.col("make").alias("faa_acft_make"),
        F.col("model").alias("faa_acft_model"),
        F.col("type_acft").alias("faa_acft_type_acft"),
        F.col("type_eng").alias("faa_acft_type_eng"),
        F.col("ac_cat").alias("faa_acft_ac_cat"),
        F.col("build_cert_ind").alias("faa_acft_build_cert_ind"),
        F.col("no_eng").alias("faa_acft_no_eng"),
        seats("no_seats").cast("int").alias("faa_acft_no_seats"),
        F.col("ac_weight").alias("faa_acft_ac_weight"),
        speed("speed").cast("int").alias("faa_acft_speed"),
    ]


def engine_buckets(engine_ref: DataFrame) -> DataFrame:
    """Horsepower and thrust buckets and bands per engine code."""
    return engine_ref.select(
        "code",
        "hp",
        hp_bucket("hp").alias("hp_bucket"),
        hp_band(hp_bucket("hp")).alias("hp_band"),
        "thrust",
        thrust_bucket("thrust").alias("thrust_bucket"),
        thrust_band(thrust_bucket("thrust")).alias("thrust_band"),
    )


def engine_lookup_side(engine_ref: DataFrame, rows_bound: int | None) -> DataFrame:
    """Engine lookup with buckets, under ``_eng_*`` names, ready to broadcast."""
    return bounded_broadcast(
        engine_ref.select(
            F.col("code").alias("_eng_code"),
            F.col("make").alias("_eng_make"),
            F.col("model").alias("_eng_model"),
            F.col("type").alias("_eng_type"),
            hp_bucket("hp").alias("_eng_hp"),
            hp_band(hp_bucket("hp")).alias("_eng_hp_band"),
            thrust_bucket("thrust").alias("_eng_thrust"),
            thrust_band(thrust_bucket("thrust")).alias("_eng_thrust_band"),
        ),
        rows_bound,
    )


def with_engine(df: DataFrame, engine_ref: DataFrame, rows_bound: int | None = None,
                code: str = "eng_mfr_mdl") -> DataFrame:
    """Replace the registry engine code by the engine attributes.

    No row is dropped. A code found in the lookup keeps its value; an unknown
    or blank code becomes NULL, with NULL make, model, horsepower and thrust
    and ``X`` for the type and both bands.
    """
    side = engine_lookup_side(engine_ref, rows_bound)
    joined = df.join(side, df[code] == side["_eng_code"], "left")
    return joined.drop(code).select(
        "*",
        F.col("_eng_code").alias("eng_mfr_mdl"),
        F.col("_eng_make").alias("faa_eng_make"),
        F.col("_eng_model").alias("faa_eng_model"),
        F.coalesce(F.col("_eng_type"), F.lit("X")).alias("faa_eng_type"),
        F.col("_eng_hp").cast("int").alias("faa_eng_hp"),
        F.coalesce(F.col("_eng_hp_band"), F.lit("X")).alias("faa_eng_hp_char"),
        F.col("_eng_thrust").cast("int").alias("faa_eng_thrust"),
        F.coalesce(F.col("_eng_thrust_band"), F.lit("X")).alias("faa_eng_thrust_char"),
    ).drop(*[c for c in side.columns])


ENGINE_COLUMNS = [
    "eng_mfr_mdl", "faa_eng_make", "faa_eng_model", "faa_eng_type", "faa_eng_hp",
    "faa_eng_hp_char", "faa_eng_thrust", "faa_eng_thrust_char",
]
