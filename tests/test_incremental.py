"""Incremental incident ingestion and panel refresh end in the batch results."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F
from fleet_exposure.operators import aircraft
from fleet_exposure.plans import queries as q
from fleet_exposure.plans.reference_sql import INCIDENT_COUNTS, PANEL, TYPED_INCIDENTS
from fleet_exposure.sources import releases
from fleet_exposure.sources import store as panel_store
from fleet_exposure.sources.incidents import incidents_typed
from fleet_exposure.sources.tables import read_tables
from fleet_exposure.streaming import refresh
from fleet_exposure.streaming.incidents import IncidentStore, ingest
from tests.compare import diff, duckdb_rows
from tests.test_matching import _event, _involved, _raw, _reg

UTC = dt.timezone.utc


def test_batches_in_any_grouping_give_the_batch_table(spark, odd_dir, tmp_path):
    _, expected = duckdb_rows(TYPED_INCIDENTS, odd_dir)
    got = q.ingest_incidents(spark, odd_dir, store_dir=str(tmp_path / "a"))
    assert not diff(got.collect(), expected)
    # Replaying the whole history again, as one batch, changes nothing.
    raw = read_tables(spark, odd_dir)
    store = IncidentStore(spark, str(tmp_path / "a"))
    before = store.release()
    store.apply(raw.occurrences, raw.occurrence_aircraft)
    assert store.release() == before
    assert not diff(store.typed().collect(), expected)


def test_rows_received_later_in_an_ingested_year_are_stored(spark, tmp_path):
    """All registrations and incidents are made up for the test."""
    active = [_reg("10", "A", "20080101", None, uid=1)]
    early = _event("E1", dt.date(2019, 2, 2), dt.datetime(2019, 3, 1, tzinfo=UTC))
    later = _event("E2", dt.date(2019, 2, 3), dt.datetime(2019, 9, 1, tzinfo=UTC))
    aircraft = [_involved("E1", 1, "N10"), _involved("E2", 1, "N10")]
    store = IncidentStore(spark, str(tmp_path / "s"), merge_after=2)
    first = _raw(spark, active=active, occurrences=[early], aircraft=aircraft[:1])
    ingest(store, first.occurrences, first.occurrence_aircraft)
    files = {f for f in glob.glob(str(tmp_path / "s/data/*/*.parquet"))}
    times = {f: os.stat(f).st_mtime_ns for f in files}
    both = _raw(spark, active=active, occurrences=[early, later], aircraft=aircraft)
    ingest(store, both.occurrences, both.occurrence_aircraft)
    assert sorted(r.ev_id for r in store.typed().collect()) == ["E1", "E2"]
    assert store.high_water_mark() == dt.datetime(2019, 9, 1)
    assert times == {f: os.stat(f).st_mtime_ns for f in files}  # nothing stored earlier was touched


def test_events_without_a_time_of_receipt_are_stored_once(spark, tmp_path):
    """All incidents are made up for the test."""
    dated = _event("E2", dt.date(2019, 2, 3), dt.datetime(2019, 9, 1, tzinfo=UTC))
    events = [_event("E1", dt.date(2019, 2, 2), None), _event("E2", dt.date(2018, 2, 2), None)]
    aircraft = [_involved("E1", 1, "N10"), _involved("E2", 1, "N20")]
    store = IncidentStore(spark, str(tmp_path / "s"))
    for arrived in (events, [*events, dated]):
        raw = _raw(spark, active=[], occurrences=arrived, aircraft=aircraft)
        ingest(store, raw.occurrences, raw.occurrence_aircraft)
        expected = incidents_typed(raw.occurrences, raw.occurrence_aircraft).collect()
        assert len(expected) == 2 and sorted(store.typed().collect()) == sorted(expected)
    before = store.release()
    ingest(store, raw.occurrences, raw.occurrence_aircraft)
    assert store.release() == before


@pytest.mark.parametrize("stop_at", [1, 2, 3, 4, 5, 6])
def test_a_job_stopped_at_any_write_resumes_to_the_same_table(spark, tmp_path, monkeypatch, stop_at):
    events = [_event(f"E{k}", dt.date(2012 + k, 2, 2), dt.datetime(2012 + k, 3, 1, tzinfo=UTC)) for k in range(2)]
    raw = _raw(spark, active=[], occurrences=events, aircraft=[_involved("E0", 1, "N10"), _involved("E1", 1, "N20")])
    store, writes = IncidentStore(spark, str(tmp_path / "s")), []

    def stopping(write):
        def run(*args, **kwargs):
            writes.append(1)
            if len(writes) == stop_at:
                raise KeyboardInterrupt
            return write(*args, **kwargs)
        return run

    with monkeypatch.context() as m:
        m.setattr(releases, "stage", stopping(releases.stage))
        m.setattr(releases, "publish", stopping(releases.publish))
        with pytest.raises(KeyboardInterrupt):
            ingest(store, raw.occurrences, raw.occurrence_aircraft)
    ingest(store, raw.occurrences, raw.occurrence_aircraft)
    assert sorted((r.ev_id, r.n_number) for r in store.typed().collect()) == [("E0", "N10"), ("E1", "N20")]


def test_a_moved_incident_is_counted_once_however_often_the_refresh_runs(spark, tmp_path):
    """All registrations and incidents are made up for the test."""
    versions = [_event("E1", dt.date(2012, 2, 2), dt.datetime(2012, 3, 1, tzinfo=UTC)),
                _event("E1", dt.date(2013, 2, 2), dt.datetime(2019, 6, 1, tzinfo=UTC))]
    raw = _raw(spark, active=[_reg("10", "A", "20080101", None, uid=1)], occurrences=versions,
               aircraft=[_involved("E1", 1, "N10")])
    changes = []
    for _ in range(2):
        panel, store = refresh.publish_before(spark, raw, str(tmp_path), dt.datetime(2019, 1, 1, tzinfo=UTC))
        changed = refresh.refresh(spark, raw, panel, store, raw.occurrences, raw.occurrence_aircraft)
        changes.append(sorted((r.year, r.old_nu_cl, r.new_nu_cl) for r in changed.collect()))
        rows = panel_store.read_panel(spark, panel).where("nu_cl > 0").collect()
        assert [(r.start_date.year, r.nu_cl) for r in rows] == [(2013, 1)]
    assert changes == [[(2012, 1, 0), (2013, 0, 1)], []]


def test_refresh_ends_in_the_full_panel(spark, small_dir, tmp_path):
    out = str(tmp_path / "r")
    cutoff = dt.datetime(2015, 1, 1)
    changed = q.refresh_panel_incidents(spark, small_dir, cutoff=cutoff, out_dir=out).collect()
    assert changed and all(r.old_nu_cl != r.new_nu_cl for r in changed)
    cols, expected = duckdb_rows(PANEL, small_dir)
    final = panel_store.read_panel(spark, f"{out}/panel")
    assert not diff(final.collect(), expected)
    _, counts = duckdb_rows(INCIDENT_COUNTS, small_dir)
    store = IncidentStore(spark, f"{out}/incident_store")
    assert not diff(store.counts().collect(), counts)
    assert final.agg(F.sum("nu_cl")).first()[0] <= sum(r[3] for r in counts)


@pytest.mark.parametrize("publish_and_update", [q.refresh_panel_incidents])
def test_the_registry_is_reduced_to_aircraft_once(spark, small_dir, monkeypatch, publish_and_update):
    reductions, reduce = [], aircraft.one_row_per_aircraft
    monkeypatch.setattr(aircraft, "one_row_per_aircraft", lambda lines: reductions.append(1) or reduce(lines))
    assert not publish_and_update(spark, small_dir).isEmpty()
    assert len(reductions) == 1
