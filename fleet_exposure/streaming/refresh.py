"""Bring a published panel up to date with newly arrived incident versions.

Only ``nu_cl`` can change when incidents arrive (registrations are fixed),
so the refresh finds the aircraft-years touched by the affected events --
their matches before and after the new versions -- recomputes those counts,
and rewrites only the year partitions that hold a changed row. The unmatched
incidents and the reconciliation are replaced together with them.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_exposure.plans import jobs
from fleet_exposure.plans.panel import PanelPlan, null_safe_serial
from fleet_exposure.session import bounded_broadcast
from fleet_exposure.sources import incidents as inc
from fleet_exposure.sources import releases
from fleet_exposure.sources import store as panel_store
from fleet_exposure.sources.tables import RawTables
from fleet_exposure.streaming.incidents import IncidentStore, MatchContext

CHANGES = "n_number string, serial_number string, year int, old_nu_cl bigint, new_nu_cl bigint"


def publish_before(spark: SparkSession, raw: RawTables, out_dir: str, cutoff: dt.datetime,
                   aircraft_table: DataFrame | None = None) -> tuple[str, IncidentStore]:
    """Publish the panel from the event versions received before ``cutoff`` and
    seed the incident store with them, unless ``out_dir`` has a panel already.

    ``aircraft_table`` is that of ``raw``, if a plan has stored it."""
    store = IncidentStore(spark, os.path.join(out_dir, "incident_store"))
    panel_dir = os.path.join(out_dir, "panel")
    if panel_store.published_panel(spark, panel_dir) is None:
        events = raw.occurrences.where(F.col("received_at") < F.lit(cutoff))
        incidents = inc.incidents_typed(events, raw.occurrence_aircraft)
        plan = PanelPlan(raw, incidents=incidents, aircraft_table=aircraft_table)
        plan.stored_aircraft()
        applied = store.apply(events, raw.occurrence_aircraft, MatchContext.from_plan(plan))
        jobs.publish_panel(spark, raw, out_dir, plan=plan, incident_release=applied)
    return panel_dir, store


def refresh(spark: SparkSession, raw: RawTables, panel_dir: str, store: IncidentStore,
            events: DataFrame, aircraft: DataFrame, aircraft_table: DataFrame | None = None) -> DataFrame:
    """Apply new event versions and aircraft rows to the store and the panel;
    return the changed aircraft-years with old and new counts.

    Each release of the panel notes the release of the store it agrees with.
    What the store has gained since is applied, so a refresh stopped at any
    point is completed by running it again, and one run twice changes nothing.
    The study is that of the published panel, also where it has been extended.
    ``aircraft_table`` is that of ``raw``, if a plan has stored it.
    """
    published = panel_store.published_panel(spark, panel_dir)
    applied = store.apply(events, aircraft, MatchContext.from_plan(PanelPlan(raw, published.study, aircraft_table=aircraft_table)))
    changed = spark.createDataFrame([], CHANGES)
    if applied == published.incident_release:
        return changed
    touched = store.touched_since(published.incident_release).checkpoint()
    touched = bounded_broadcast(touched, touched.count())  # few, so the panel stays where it is
    years = sorted(r.year for r in touched.select("year").distinct().collect())
    folders = {y: f for y, f in published.years.items() if y in years}
    panel = panel_store.read_years(spark, folders) if folders else None
    if panel is not None:
        rows = panel.withColumn("year", F.year("start_date"))
        keyed = rows.join(
            touched.withColumnsRenamed({"n_number": "_tn", "serial_number": "_ts", "year": "_ty"}),
            (rows["n_number"] == F.col("_tn")) & null_safe_serial(rows["serial_number"], F.col("_ts"))
            & (rows["year"] == F.col("_ty")),
            "left_semi",
        )
        new = store.counts().join(touched, ["n_number", "year"], "left_semi").select(
            F.col("n_number").alias("_cn"), F.col("serial_number").alias("_cs"), F.col("year").alias("_cy"),
            F.col("nu_cl").alias("_new"),
        )
        counted = keyed.join(
            new,
            (keyed["n_number"] == F.col("_cn")) & null_safe_serial(keyed["serial_number"], F.col("_cs"))
            & (keyed["year"] == F.col("_cy")),
            "left",
        )
        changed = counted.select(
            "n_number",
            "serial_number",
            F.col("year").cast("int").alias("year"),
            F.col("nu_cl").alias("old_nu_cl"),
            F.coalesce(F.col("_new"), F.lit(0)).cast("bigint").alias("new_nu_cl"),
        )
        changed = changed.where(F.col("old_nu_cl") != F.col("new_nu_cl")).checkpoint()
    folders = published.years | _rewritten_years(spark, panel_dir, published.years, changed)
    tables = {jobs.UNMATCHED: releases.stage(store.unmatched(), panel_dir)}
    unmatched = spark.read.parquet(tables[jobs.UNMATCHED])
    recon = jobs.checked_reconciliation(panel_store.read_years(spark, folders), unmatched, store.matches())
    tables[jobs.RECONCILIATION] = releases.stage(recon, panel_dir)
    refreshed = dataclasses.replace(published, years=folders, tables=published.tables | tables, incident_release=applied)
    panel_store.release_panel(spark, panel_dir, refreshed)
    return changed


def _rewritten_years(spark: SparkSession, panel_dir: str, published: dict[int, str], changed: DataFrame) -> dict[int, str]:
    """New folders, with the new counts, for the years that hold a changed row."""
    years = {r.year for r in changed.select("year").distinct().collect()}
    if not years:
        return {}
    rows = panel_store.read_years(spark, {y: f for y, f in published.items() if y in years})
    upd = changed.select(
        F.col("n_number").alias("_un"), F.col("serial_number").alias("_us"), F.col("year").alias("_uy"), "new_nu_cl"
    )
    upd = bounded_broadcast(upd, changed.count())  # else all columns of these years are shuffled
    joined = rows.join(
        upd,
        (rows["n_number"] == F.col("_un")) & null_safe_serial(rows["serial_number"], F.col("_us"))
        & (F.year(rows["start_date"]) == F.col("_uy")),
        "left",
    )
    updated = joined.withColumn("nu_cl", F.coalesce(F.col("new_nu_cl"), F.col("nu_cl"))).select(*panel_store.PANEL_NAMES)
    return panel_store.stage_panel(updated, panel_dir)
