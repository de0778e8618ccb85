"""The incident stream keeps counts equal to the batch result across restarts.

All registrations and incidents below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os

from fleet_exposure.plans.panel import PanelPlan
from fleet_exposure.sources import schemas
from fleet_exposure.streaming.incidents import IncidentStore, MatchContext
from fleet_exposure.streaming.stream import start_incident_stream
from tests.compare import diff
from tests.test_matching import _event, _frame, _involved, _raw, _reg

UTC = dt.timezone.utc


def _land(spark, folder, schema, rows, name):
    _frame(spark, schema, rows).coalesce(1).write.parquet(os.path.join(folder, name))


def _run(spark, events_dir, aircraft_dir, store, context, checkpoint):
    query = start_incident_stream(spark, events_dir + "/*", aircraft_dir + "/*", store, context, checkpoint)
    query.awaitTermination()


def test_batches_see_only_holders_of_their_numbers(spark):
    """The registrations and the incident are made up for the test."""
    active = [_reg("10", "A", "20080101", None, uid=1), _reg("10", None, "20090101", None, uid=2), _reg("20", "B", "20090101", None, uid=3)]
    context = MatchContext.from_plan(PanelPlan(_raw(spark, active=active)))
    found = context.holders(spark.createDataFrame([("N10",), ("N10",), ("N99",), (None,)], "n_number string"))
    assert sorted((r.n_number, r.serial_number or "") for r in found.collect()) == [("N10", ""), ("N10", "A")]


def test_stream_restart_with_late_revision(spark, tmp_path):
    active = [_reg("10", "A", "20080101", None, uid=1), _reg("20", "B", "20090101", None, uid=2)]
    first = [_event("E1", dt.date(2012, 2, 2), dt.datetime(2012, 3, 1, tzinfo=UTC)),
             _event("E2", dt.date(2013, 2, 2), dt.datetime(2013, 3, 1, tzinfo=UTC))]
    first_aircraft = [_involved("E1", 1, "N10"), _involved("E2", 1, "N20"), _involved("E2", 2, "N10")]
    # A revision received years later moves E1 to 2015; a repeated copy of E2 changes nothing.
    late = [_event("E1", dt.date(2015, 2, 2), dt.datetime(2019, 6, 1, tzinfo=UTC)),
            _event("E2", dt.date(2013, 2, 2), dt.datetime(2013, 3, 1, tzinfo=UTC))]
    events_dir, aircraft_dir = str(tmp_path / "events"), str(tmp_path / "aircraft")
    _land(spark, events_dir, schemas.OCCURRENCES_SCHEMA, first, "b0")
    _land(spark, aircraft_dir, schemas.OCCURRENCE_AIRCRAFT_SCHEMA, first_aircraft, "b0")
    raw = _raw(spark, active=active)
    store = IncidentStore(spark, str(tmp_path / "store"))
    context = MatchContext.from_plan(PanelPlan(raw))
    checkpoint = str(tmp_path / "checkpoint")
    _run(spark, events_dir, aircraft_dir, store, context, checkpoint)
    assert sorted((r.n_number, r.year, r.nu_cl) for r in store.counts().collect()) == [
        ("N10", 2012, 1), ("N10", 2013, 1), ("N20", 2013, 1),
    ]
    # Restart on the same checkpoint: only the new file is read.
    _land(spark, events_dir, schemas.OCCURRENCES_SCHEMA, late, "b1")
    _land(spark, aircraft_dir, schemas.OCCURRENCE_AIRCRAFT_SCHEMA, [_involved("E2", 2, "N10")], "b1")
    _run(spark, events_dir, aircraft_dir, store, context, checkpoint)
    got = store.counts().collect()
    everything = _raw(spark, active=active, occurrences=first + late, aircraft=first_aircraft)
    assert not diff(got, PanelPlan(everything).counts.collect())
    assert sorted((r.n_number, r.year, r.nu_cl) for r in got) == [("N10", 2013, 1), ("N10", 2015, 1), ("N20", 2013, 1)]
    assert store.high_water_mark() == dt.datetime(2019, 6, 1)
