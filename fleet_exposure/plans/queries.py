"""Named queries over a folder of input tables.

Each function takes a ``SparkSession`` and the folder holding the six input
tables (``reg_active``, ``reg_dereg``, ``acft_models``, ``engine_models``,
``occurrences``, ``occurrence_aircraft`` as ``<name>.parquet``) and returns
a DataFrame. Parameters a caller may want to change are keyword arguments
with the documented defaults. Queries that publish tables write them under
a fresh folder in the session's shared checkpoint folder.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_exposure.config import DEFAULT_STUDY, StudyWindow
from fleet_exposure.functions.features import age_band, fleet_band, has_incident
from fleet_exposure.functions.text import canonical_number, parse_yyyymmdd
from fleet_exposure.models import  glm, interactions, odds
from fleet_exposure.operators import aircraft as acft
from fleet_exposure.operators import (
    experience, history, levels, lifetimes, matching, measures, owners, periods, reporting, scope, segments,
    severity, uncertainty,
)
from fleet_exposure.plans import key_register, level_summaries, registry_history
from fleet_exposure.plans.panel import PanelPlan, with_year_windows
from fleet_exposure.session import ensure_checkpoint_dir, work_dir
from fleet_exposure.sources import incidents as inc
from fleet_exposure.sources import lookups, registry, schemas, store
from fleet_exposure.sources.tables import RawTables, read_table, read_tables
from fleet_exposure.streaming import refresh
from fleet_exposure.streaming.incidents import IncidentStore, ingest

MEASURE_COLUMNS = ["aircraft", "line_count", "exposure", "incidents", "frequency"]


def _plan(spark: SparkSession, data_dir: str, window: StudyWindow = DEFAULT_STUDY) -> PanelPlan:
    return PanelPlan(read_tables(spark, data_dir), window)


def _window(study_end: dt.date | None) -> StudyWindow:
    return DEFAULT_STUDY if study_end is None else StudyWindow(DEFAULT_STUDY.start, study_end)


def _freq(panel: DataFrame, by: Sequence, names: Sequence[str]) -> DataFrame:
    return measures.frequency(panel, by).select(*names, *MEASURE_COLUMNS)


# -- registry ingestion --------------------------------------------------------


def normalise_registration_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw registration number of the registry and the incident
    reports, with its canonical N-prefixed form."""
    raw = read_tables(spark, data_dir)
    values = (
        raw.reg_active.select(F.col("n_number").alias("raw"))
        .unionByName(raw.reg_dereg.select(F.col("n_number").alias("raw")))
        .unionByName(raw.occurrence_aircraft.select(F.col("regis_no").alias("raw")))
        .distinct()
    )
    return values.select("raw", canonical_number("raw").alias("n_number"))


def active_registrations_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The active registry extract as typed, cleaned columns, one row per line."""
    return registry.active_typed(read_tables(spark, data_dir).reg_active)


def deregistered_registrations_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deregistered extract under the active file's typed columns."""
    return registry.deregistered_typed(read_tables(spark, data_dir).reg_dereg)


def combined_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both extracts stacked by column name and tagged by source."""
    raw = read_tables(spark, data_dir)
    return registry.combined(raw.reg_active, raw.reg_dereg)


def registry_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected registry lines per source and reason."""
    raw = read_tables(spark, data_dir)
    return registry.reject_summary(raw.reg_active, raw.reg_dereg).select(
        "source", "reason", F.col("lines").cast("bigint")
    )


def one_row_per_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """One accepted registration per aircraft (number and serial)."""
    return _plan(spark, data_dir).aircraft.select(*acft.AIRCRAFT_COLUMNS)


def duplicate_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aircraft on two or more accepted lines, with counts per source."""
    return acft.duplicate_registrations(_plan(spark, data_dir).accepted).select(
        "n_number", "serial_number", "lines", "master_lines", "dereg_lines", "kept_source"
    )


def owner_fleet_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aircraft per owner name: the nu_registered feature."""
    return owners.owner_fleet_size(_plan(spark, data_dir).aircraft)


def number_reuse_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aircraft per registration number: the nu_n_number feature."""
    return owners.number_reuse_count(_plan(spark, data_dir).aircraft)


def certification_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airworthiness class and operation per distinct certification value."""
    return owners.certification_codes(_plan(spark, data_dir).combined)


def registry_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry-derived panel features per aircraft."""
    return _plan(spark, data_dir).features


def registration_spans(spark: SparkSession, data_dir: str, study_end: dt.date | None = None) -> DataFrame:
    """Each aircraft's registration clipped to the study window."""
    return _plan(spark, data_dir, _window(study_end)).spans


def overlapping_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of aircraft holding one registration number on a shared day."""
    return history.overlapping_holders(_plan(spark, data_dir).spans)


def registry_number_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holders of each number in time order, with the gap to the previous one."""
    return history.number_history(_plan(spark, data_dir).aircraft)


def fleet_on_date(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2015, 7, 1)) -> DataFrame:
    """Aircraft registered on ``as_of`` per aircraft type and source."""
    plan = _plan(spark, data_dir)
    on_date = periods.covering_on(
        plan.aircraft, as_of, "cert_issue_date", "expiration_date", open_end=F.col("source") == "master"
    )
    typed = on_date.join(
        scope.aircraft_lookup_side(plan.aircraft_ref, plan.aircraft_ref_rows).select("mfr_mdl_code", "type_acft"),
        "mfr_mdl_code",
        "left",
    )
    return typed.groupBy("type_acft", "source").agg(F.count(F.lit(1)).cast("bigint").alias("aircraft"))


# -- lookups -------------------------------------------------------------------


def aircraft_lookup_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed aircraft lookup row per model code."""
    return lookups.aircraft_lookup_clean(read_tables(spark, data_dir).acft_models)


def engine_lookup_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed engine lookup row per engine code."""
    return lookups.engine_lookup_clean(read_tables(spark, data_dir).engine_models)


def engine_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Horsepower and thrust buckets and bands per engine code."""
    return scope.engine_buckets(_plan(spark, data_dir).engine_ref)


# -- scope and attributes ------------------------------------------------------


def aircraft_in_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed wing and rotorcraft, at most four engines, no drones."""
    return _plan(spark, data_dir).in_scope


def aircraft_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aircraft lookup attributes of each in-scope aircraft, with caps."""
    return _plan(spark, data_dir).attributes


def aircraft_with_engine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engine attributes of each in-scope aircraft, unknown engines marked X."""
    return _plan(spark, data_dir).engines


def aircraft_year_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar-year exposure windows of each in-scope aircraft."""
    return _plan(spark, data_dir).windows


# -- incidents -----------------------------------------------------------------


def incidents_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per aircraft of each event's latest version."""
    return _plan(spark, data_dir).incidents


def incidents_in_study(spark: SparkSession, data_dir: str, study_end: dt.date | None = None) -> DataFrame:
    """Incident aircraft rows with an event date in the study window."""
    return _plan(spark, data_dir, _window(study_end)).in_study


def incident_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every aircraft that held the incident's number on the event date."""
    return _plan(spark, data_dir).candidates


def incident_best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """One aircraft per incident row."""
    return _plan(spark, data_dir).matches.select(
        "ev_id", "aircraft_key", "n_number", "aircraft_serial", "event_date", "match_year"
    )


def incident_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched incidents per aircraft and year: the target nu_cl."""
    return _plan(spark, data_dir).counts


def unmatched_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-study incident rows no panel row counts, with the reason."""
    return _plan(spark, data_dir).unmatched


def incident_match_rate_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event year: in-study incident rows, those counted, and the share."""
    out = _plan(spark, data_dir).outcomes.groupBy(F.year("event_date").alias("year")).agg(
        F.count(F.lit(1)).cast("bigint").alias("incidents"),
        F.count_if(F.col("outcome") == matching.OUTCOME_COUNTED).cast("bigint").alias("counted"),
    )
    return out.withColumn("match_rate", F.try_divide(F.col("counted").cast("double"), F.col("incidents")))


def late_incident_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late incident reports arrive, per event year."""
    return inc.reporting_lags(read_tables(spark, data_dir).occurrences)


# -- the panel -----------------------------------------------------------------


def _tables_of(spark: SparkSession, data_dir: str, raw: RawTables, day: dt.date) -> RawTables:
    """The registry as extracted on ``day``, and the incident versions received by then.

    Reads the prior active extract and the registrations not yet cancelled."""
    cancelled = F.coalesce(parse_yyyymmdd("cancel_date") >= F.lit(day), F.lit(False))
    midnight = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    return dataclasses.replace(
        raw,
        reg_active=read_table(spark, os.path.join(data_dir, "reg_active_prior.parquet"), schemas.ACTIVE_SCHEMA),
        reg_dereg=raw.reg_dereg.where(~cancelled),
        occurrences=raw.occurrences.where(F.col("received_at") < F.lit(midnight)),
    )


def build_severity_dataset(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish a table for severity models: every counted incident aircraft
    with its features, injuries and damage."""
    plan = _plan(spark, data_dir).materialise()
    rows = severity.severity_rows(plan.matches, plan.panel, plan.raw.occurrences, plan.raw.occurrence_aircraft)
    path = out_dir or work_dir(spark, "severity")
    store.write_table(rows, path)
    return store.read_table(spark, path)


def build_experience_dataset(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish a table of every aircraft-year with the exposure and incidents
    that the aircraft and its owner had in earlier years."""
    plan = _plan(spark, data_dir).materialise()
    path = out_dir or work_dir(spark, "experience")
    store.write_table(experience.with_experience(with_year_windows(plan.scoped_spans), plan.matches), path)
    return store.read_table(spark, path)


def propose_incident_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For incidents whose number leads nowhere, the aircraft with the reported
    serial and maker, for review."""
    plan = _plan(spark, data_dir).materialise()
    makes = scope.aircraft_lookup_side(plan.aircraft_ref.select("code", "make"), plan.aircraft_ref_rows)
    held = scope.with_span(plan.aircraft, plan.window).join(makes, "mfr_mdl_code")
    return matching.propose_matches(plan.unmatched, plan.raw.occurrence_aircraft, held)


PRIOR_EXTRACT, LATEST_EXTRACT = dt.date(2019, 3, 1), dt.date(2020, 3, 1)
REGISTRY_EXTRACTS = (("reg_active_prior", PRIOR_EXTRACT), ("reg_active", LATEST_EXTRACT))


def update_registry_history(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            extracts: Sequence[tuple[str, dt.date]] = REGISTRY_EXTRACTS) -> DataFrame:
    """Load registry extracts (table, date) into a history of owner and model
    per aircraft; return the history."""
    path = out_dir or work_dir(spark, "registry-history")
    for table, day in extracts:
        raw = read_table(spark, os.path.join(data_dir, f"{table}.parquet"), schemas.ACTIVE_SCHEMA)
        registry_history.load_extract(spark, path, raw, day)
    return registry_history.read_history(spark, path)


def aircraft_key_register(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load two registry extracts into a register of aircraft keys; return the register."""
    path, raw = out_dir or work_dir(spark, "aircraft-keys"), read_tables(spark, data_dir)
    for tables, day in ((_tables_of(spark, data_dir, raw, PRIOR_EXTRACT), PRIOR_EXTRACT), (raw, LATEST_EXTRACT)):
        key_register.register_aircraft(spark, path, registry.accepted(tables.reg_active, tables.reg_dereg), day)
    return key_register.read_register(spark, path)


def aircraft_registered_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every period in which an aircraft was registered, with the days its panel rows leave out."""
    plan = _plan(spark, data_dir)
    return scope.registered_periods(plan.accepted, plan.spans, plan.window)


def incidents_still_to_come(spark: SparkSession, data_dir: str, closing_years: Sequence[int] = (2016, 2019)) -> DataFrame:
    """Expected incidents and frequency per event year, late reports included, as seen at the end of ``closing_years``."""
    plan = _plan(spark, data_dir).materialise()
    exposure = plan.panel.groupBy(F.year("start_date").alias("year")).agg(F.sum("ex").alias("exposure"))
    reports = reporting.reports_by_year(plan.counted, plan.raw.occurrences)
    return reporting.with_incidents_to_come(reports, exposure, plan.window.start.year, closing_years)


def expected_incidents_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents that an aircraft of each type can expect up to each age, counted in days from its certificate."""
    plan = _plan(spark, data_dir).materialise()

    def age(day: str) -> Column:
        return F.datediff(day, "cert_issue_date")

    lives = plan.scoped_spans.select("type_acft", age("span_start").alias("entry"), age("span_end").alias("exit"))
    counted = matching.counted_incidents(plan.matches, plan.scoped_spans, ["type_acft", "cert_issue_date"])
    found = lifetimes.expected_by_age(lives, counted.select("type_acft", age("event_date").alias("age")), "type_acft")
    return found.select(
        F.col("type_acft").alias("faa_acft_type_acft"), F.col("age").alias("age_days"), F.col("events").alias("incidents"),
        "at_risk", "hazard", F.col("expected_events").alias("expected_incidents"),
    )


def panel_model_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each panel row with its model offset ln(ex) and incident flag."""
    panel = _plan(spark, data_dir).panel
    return panel.select(
        "n_number", "serial_number", "start_date", "ex", F.ln("ex").alias("offset"), "nu_cl",
        has_incident("nu_cl").alias("has_incident"),
    )


MANY_LEVEL_COLUMNS = ("city", "faa_acft_make", "faa_acft_model", "faa_eng_make", "faa_eng_model")


def many_level_rates(spark: SparkSession, data_dir: str, last_year: int = 2016, weight: float = 500) -> DataFrame:
    """Smoothed incident rates that stand in for columns with too many levels
    to model, next to what happened after ``last_year``."""
    ensure_checkpoint_dir(spark)
    return levels.smoothed_rates(_plan(spark, data_dir).panel, MANY_LEVEL_COLUMNS, last_year, weight)


APPROX_COLUMNS = ("city", "zip_code", "faa_acft_make", "faa_acft_model", "faa_eng_make", "faa_eng_model", "n_number")


def levels_in_year_range(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store a summary of the many-level columns per year; estimate their levels in every range of years from it."""
    path, plan = out_dir or work_dir(spark, "level-summaries"), _plan(spark, data_dir)
    level_summaries.add_years(spark, path, plan.panel, APPROX_COLUMNS)
    return level_summaries.distinct_in_ranges(spark, path, APPROX_COLUMNS, plan.window.start.year, plan.window.end.year)


def engine_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of panel rows without an engine lookup match, per year."""
    panel = _plan(spark, data_dir).panel
    out = panel.groupBy(F.year("start_date").alias("year")).agg(
        F.count(F.lit(1)).cast("bigint").alias("line_count"),
        F.count_if(F.col("eng_mfr_mdl").isNull()).cast("bigint").alias("unmatched"),
    )
    return out.withColumn("unmatched_share", F.try_divide(F.col("unmatched").cast("double"), F.col("line_count")))


# -- frequency summaries -------------------------------------------------------


def frequency_by_aircraft_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per year of exposure for each aircraft type."""
    return _freq(_plan(spark, data_dir).panel, ["faa_acft_type_acft"], ["faa_acft_type_acft"])


def frequency_by_factors(spark: SparkSession, data_dir: str,
                         factors: Sequence[str] = ("faa_acft_ac_weight", "kit_indyn")) -> DataFrame:
    """Measures for every combination of the chosen panel columns."""
    return _freq(_plan(spark, data_dir).panel, list(factors), list(factors))


def frequency_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type by weight class, with subtotals per type and a grand total."""
    return measures.frequency_rollup(_plan(spark, data_dir).panel, "faa_acft_type_acft", "faa_acft_ac_weight")


def frequency_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures per aircraft model code, with its make and model."""
    return _freq(
        _plan(spark, data_dir).panel,
        ["mfr_mdl_code", "faa_acft_make", "faa_acft_model"],
        ["mfr_mdl_code", "faa_acft_make", "faa_acft_model"],
    )


def frequency_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures per calendar year of the study."""
    return _freq(_plan(spark, data_dir).panel, [F.year("start_date").alias("year")], ["year"])


def frequency_by_engine_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures per horsepower band and thrust band."""
    cols = ["faa_eng_hp_char", "faa_eng_thrust_char"]
    return _freq(_plan(spark, data_dir).panel, cols, cols)


def frequency_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures per vehicle age band."""
    return _freq(_plan(spark, data_dir).panel, [age_band("veh_age").alias("age_band")], ["age_band"])


def frequency_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures for active against deregistered aircraft."""
    return _freq(_plan(spark, data_dir).panel, ["source"], ["source"])


def fleet_size_band_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures per band of the owner's fleet size."""
    return _freq(_plan(spark, data_dir).panel, [fleet_band("nu_registered").alias("fleet_band")], ["fleet_band"])


def number_reuse_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures per count of aircraft that held the registration number."""
    return _freq(_plan(spark, data_dir).panel, ["nu_n_number"], ["nu_n_number"])


def state_exposure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures per owner state and year."""
    return _freq(
        _plan(spark, data_dir).panel, ["state", F.year("start_date").alias("year")], ["state", "year"]
    )


def kit_built_rate_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of kit-built against other aircraft, and their ratio."""
    return measures.rate_ratio(_plan(spark, data_dir).panel, "kit_indyn")


def top_makes_by_incidents(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k makes with most matched incidents."""
    per_make = measures.frequency(_plan(spark, data_dir).panel, ["faa_acft_make"])
    order = [F.col("incidents").desc(), F.col("exposure").desc(), F.col("faa_acft_make").asc_nulls_last()]
    best = measures.top_k(per_make, order, k)
    return best.select(
        F.col("rank").cast("int"), "faa_acft_make", "aircraft", "exposure", "incidents", "frequency"
    )


def largest_owner_fleets(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k owners with most aircraft, with their panel exposure and frequency."""
    plan = _plan(spark, data_dir)
    fleets = owners.owner_fleet_size(plan.aircraft)
    top = measures.top_k(fleets, [F.col("nu_registered").desc(), F.col("name").asc()], k)
    return owners.owner_exposure(top, plan.aircraft, plan.panel).select(
        F.col("rank").cast("int"), "name", "nu_registered", "exposure", "incidents", "frequency"
    )


# -- models --------------------------------------------------------------------

MAKE_LEVELS = 50


def one_factor_glm_closed_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed-form rates and rate ratios of a one-factor Poisson model by aircraft type."""
    return glm.one_factor_closed_form(_plan(spark, data_dir).panel, "faa_acft_type_acft")


# -- incremental incidents -------------------------------------------------------

REFRESH_CUTOFF = dt.datetime(2019, 1, 1, tzinfo=dt.timezone.utc)


def ingest_incidents(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Upsert the incident history into a store, batch by batch in receipt
    order (one batch per calendar year of receipt); return the stored
    incidents. A rerun applies what the store does not hold yet."""
    raw = read_tables(spark, data_dir)
    store = IncidentStore(spark, store_dir or work_dir(spark, "incidents"))
    ingest(store, raw.occurrences, raw.occurrence_aircraft)
    return store.typed()


def refresh_panel_incidents(spark: SparkSession, data_dir: str, cutoff: dt.datetime = REFRESH_CUTOFF,
                            out_dir: str | None = None) -> DataFrame:
    """Publish the panel from the incident versions received before ``cutoff``,
    then apply the later versions; return the aircraft-years whose count changed.

    With an ``out_dir`` that holds a panel already, only what it lacks is applied."""
    raw = read_tables(spark, data_dir)
    out_dir = out_dir or work_dir(spark, "refresh")
    aircraft = PanelPlan(raw).stored_aircraft()
    panel_dir, store = refresh.publish_before(spark, raw, out_dir, cutoff, aircraft)
    return refresh.refresh(spark, raw, panel_dir, store, raw.occurrences, raw.occurrence_aircraft, aircraft)


# -- further summaries -----------------------------------------------------------


def incident_severity_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted incidents per aircraft type and highest injury of the event
    (NULL when unreported), with the type's exposure and the frequency."""
    plan = _plan(spark, data_dir)
    counted = plan.outcomes.where(F.col("outcome") == matching.OUTCOME_COUNTED).select(
        *matching.INCIDENT_KEY, "n_number", "aircraft_serial"
    )
    injury = plan.incidents.select(*matching.INCIDENT_KEY, "highest_injury")
    types = plan.in_scope.select(
        F.col("n_number").alias("_n"), F.col("serial_number").alias("_s"), F.col("type_acft").alias("faa_acft_type_acft")
    )
    rows = counted.join(injury, matching.INCIDENT_KEY).join(
        types, (F.col("n_number") == F.col("_n")) & F.col("aircraft_serial").eqNullSafe(F.col("_s"))
    )
    per = rows.groupBy("faa_acft_type_acft", "highest_injury").agg(F.count(F.lit(1)).cast("bigint").alias("incidents"))
    exposure = plan.panel.groupBy("faa_acft_type_acft").agg(F.sum("ex").alias("exposure"))
    return per.join(exposure, "faa_acft_type_acft").select(
        "faa_acft_type_acft",
        "highest_injury",
        "incidents",
        "exposure",
        F.try_divide(F.col("incidents").cast("double"), F.col("exposure")).alias("frequency"),
    )


def registrations_started_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aircraft whose registration began in each study year, by source."""
    plan = _plan(spark, data_dir)
    started = plan.aircraft.where(
        F.col("cert_issue_date").between(F.lit(plan.window.start), F.lit(plan.window.end))
    )
    return started.groupBy(F.year("cert_issue_date").cast("int").alias("year"), "source").agg(
        F.count(F.lit(1)).cast("bigint").alias("aircraft")
    )
