"""Incident matching and aircraft identity on small hand-built registries.

All registrations, lookups and incidents below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from fleet_exposure.operators import matching, scope, severity
from fleet_exposure.plans.panel import PanelPlan
from fleet_exposure.sources import schemas
from fleet_exposure.sources.tables import RawTables

UTC = dt.timezone.utc


def _frame(spark, schema, rows):
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def _raw(spark, active=(), dereg=(), occurrences=(), aircraft=()):
    acft = [
        {"code": "FW1AAAA", "mfr": "MAKER ", "model": "M1", "type_acft": "4", "type_eng": "1", "no_eng": "01",
         "no_seats": "004", "ac_weight": "CLASS 1", "speed": "0120"},
        {"code": "GLIDERX", "mfr": "GLIDE", "model": "G1", "type_acft": "1", "type_eng": "0", "no_eng": "00",
         "no_seats": "002", "ac_weight": "CLASS 1", "speed": "0050"},
    ]
    eng = [{"code": "10001", "mfr": "ENG", "model": "E1", "type": "1", "horsepower": "00180", "thrust": "000000"}]
    return RawTables(
        reg_active=_frame(spark, schemas.ACTIVE_SCHEMA, active),
        reg_dereg=_frame(spark, schemas.DEREG_SCHEMA, dereg),
        acft_models=_frame(spark, schemas.AIRCRAFT_REF_SCHEMA, acft),
        engine_models=_frame(spark, schemas.ENGINE_REF_SCHEMA, eng),
        occurrences=_frame(spark, schemas.OCCURRENCES_SCHEMA, occurrences),
        occurrence_aircraft=_frame(spark, schemas.OCCURRENCE_AIRCRAFT_SCHEMA, aircraft),
    )


def _reg(number, serial, start, end=None, model="FW1AAAA", last=None, uid=None, name="OWNER"):
    row = {"n_number": number, "serial_number": serial, "mfr_mdl_code": model, "eng_mfr_mdl": "10001",
           "cert_issue_date": start, "name": name, "type_registrant": "1"}
    if uid is not None:
        row.update({"unique_id": uid, "expiration_date": end, "last_action_date": last})
    else:
        # The deregistered extract names these two columns differently.
        row.update({"cancel_date": end, "last_act_date": last})
    return row


def _event(ev_id, date, received=dt.datetime(2020, 1, 1, tzinfo=UTC), injury="NONE"):
    return {"ev_id": ev_id, "ev_type": "ACC", "ev_date": date, "ev_highest_injury": injury, "received_at": received}


def _involved(ev_id, key, regis, serial=None):
    return {"ev_id": ev_id, "aircraft_key": key, "regis_no": regis, "acft_serial_no": serial}


def test_reused_number_goes_to_the_holder_of_the_day(spark):
    raw = _raw(
        spark,
        active=[_reg("123A", "S2", "20120601", "20300101", uid=1)],
        dereg=[_reg("123A", "S1", "20050101", "20120531")],
        occurrences=[_event("E1", dt.date(2010, 3, 3)), _event("E2", dt.date(2014, 3, 3))],
        aircraft=[_involved("E1", 1, "N123A"), _involved("E2", 1, " n123a ")],
    )
    plan = PanelPlan(raw)
    got = {(r.ev_id, r.aircraft_serial, r.match_year) for r in plan.matches.collect()}
    assert got == {("E1", "S1", 2010), ("E2", "S2", 2014)}
    counts = {(r.serial_number, r.start_date.year): r.nu_cl for r in plan.panel.collect() if r.nu_cl}
    assert counts == {("S1", 2010): 1, ("S2", 2014): 1}


def test_overlapping_holders_prefer_equal_serial_then_latest_certificate(spark):
    raw = _raw(
        spark,
        dereg=[_reg("77", "AA", "20080101", "20151231"), _reg("77", "BB", "20100101", "20151231")],
        occurrences=[_event("E1", dt.date(2011, 5, 5)), _event("E2", dt.date(2011, 6, 6))],
        aircraft=[_involved("E1", 1, "N77", " aa "), _involved("E2", 1, "N77")],
    )
    got = {r.ev_id: r.aircraft_serial for r in PanelPlan(raw).matches.collect()}
    assert got == {"E1": "AA", "E2": "BB"}


def test_unmatched_reasons_and_no_pass_on_to_other_holders(spark):
    raw = _raw(
        spark,
        active=[_reg("500", "G1", "20090101", None, model="GLIDERX", uid=1)],
        dereg=[_reg("500", "F1", "20000101", "20081231"), _reg("600", "F2", "20080101", "20090101")],
        occurrences=[
            _event("E1", dt.date(2012, 1, 1)),  # the glider holds N500 then: excluded, not given to F1
            _event("E2", dt.date(2012, 1, 1)),  # N600 ended in 2009: outside its registration
            _event("E3", dt.date(2012, 1, 1)),  # nobody holds N999: unknown number
            _event("E4", dt.date(2012, 1, 1)),  # blank number: unknown number
            _event("E5", dt.date(2004, 1, 1)),  # before the study: not in the accounting
        ],
        aircraft=[
            _involved("E1", 1, "N500"), _involved("E2", 1, "N600"), _involved("E3", 1, "N999"),
            _involved("E4", 1, "  "), _involved("E5", 1, "N500"),
        ],
    )
    plan = PanelPlan(raw)
    reasons = {r.ev_id: r.reason for r in plan.unmatched.collect()}
    assert reasons == {
        "E1": "excluded_aircraft", "E2": "outside_registration", "E3": "unknown_number", "E4": "unknown_number",
    }
    assert sum(r.nu_cl for r in plan.panel.collect()) == 0


def test_active_line_wins_over_earlier_deregistered_period(spark):
    raw = _raw(
        spark,
        active=[_reg("42", "X9", "20150101", None, last="20150101", uid=1)],
        dereg=[_reg("42", "X9", "20050101", "20100101", last="20160101"), _reg("42", "X9", "20050101", "20100101")],
    )
    plan = PanelPlan(raw)
    kept = plan.aircraft.collect()
    assert len(kept) == 1 and kept[0].source == "master"
    years = sorted(r.start_date.year for r in plan.panel.collect())
    assert years == list(range(2015, 2020))


def test_latest_event_version_decides_the_date(spark):
    raw = _raw(
        spark,
        active=[_reg("88", "Q", "20100101", None, uid=1)],
        occurrences=[
            _event("E1", dt.date(2009, 1, 1), dt.datetime(2009, 2, 1, tzinfo=UTC)),
            _event("E1", dt.date(2011, 1, 1), dt.datetime(2011, 2, 1, tzinfo=UTC)),
            _event("E1", dt.date(2011, 1, 1), dt.datetime(2011, 2, 1, tzinfo=UTC)),
        ],
        aircraft=[_involved("E1", 1, "N88", "Q"), _involved("E1", 1, "N88", "Q")],
    )
    plan = PanelPlan(raw)
    assert [(r.ev_id, r.match_year) for r in plan.matches.collect()] == [("E1", 2011)]


def test_incidents_without_a_known_number_get_proposals(spark):
    day = dt.date(2015, 5, 5)
    raw = _raw(
        spark,
        active=[_reg("1A", "S 1", "20100101", uid=1), _reg("2B", "TWIN", "20100101", uid=2),
                _reg("3C", "TWIN", "20100101", uid=3), _reg("4D", "LATER", "20160101", uid=4),
                _reg("5E", "GL", "20100101", uid=5, model="GLIDERX")],
        occurrences=[_event(f"E{k}", day) for k in range(1, 7)],
        aircraft=[_involved("E1", 1, "N999", " s  1 ") | {"acft_make": "Maker"},
                  _involved("E2", 1, None, "twin") | {"acft_make": "MAKER"},
                  _involved("E3", 1, "N999", "S 1") | {"acft_make": "GLIDE"},
                  _involved("E4", 1, "N4D", "LATER") | {"acft_make": "MAKER"},
                  _involved("E5", 1, "N999", " ") | {"acft_make": "MAKER"},
                  _involved("E6", 1, "N999", "GL") | {"acft_make": "glide"}],
    )
    plan = PanelPlan(raw)
    held = scope.with_span(plan.aircraft, plan.window).join(
        plan.aircraft_ref.withColumnRenamed("code", "mfr_mdl_code").select("mfr_mdl_code", "make"), "mfr_mdl_code"
    )
    got = matching.propose_matches(plan.unmatched, raw.occurrence_aircraft, held).collect()
    assert {(r.ev_id, r.candidates, r.proposed_n_number, r.proposed_serial_number) for r in got} == {
        ("E1", 1, "N1A", "S 1"), ("E2", 2, None, None), ("E6", 1, "N5E", "GL"),
    }


def test_severity_comes_from_the_latest_version_of_the_event(spark):
    day, later = dt.date(2015, 5, 5), dt.datetime(2021, 1, 1, tzinfo=UTC)
    raw = _raw(
        spark,
        active=[_reg("1A", "S1", "20100101", uid=1), _reg("2B", None, "20100101", uid=2)],
        occurrences=[_event("E1", day), _event("E1", day, later, "FATL") | {"inj_tot_f": 2}, _event("E2", day, injury=" ")],
        aircraft=[_involved("E1", 1, "N1A") | {"damage": "DEST"}, _involved("E1", 1, "N1A") | {"damage": "DEST"},
                  _involved("E1", 2, "N999"), _involved("E2", 1, "N2B")],
    )
    plan = PanelPlan(raw)
    got = severity.severity_rows(plan.matches, plan.panel, raw.occurrences, raw.occurrence_aircraft).collect()
    assert {(r.ev_id, r.n_number, r.veh_age, r.highest_injury, r.fatalities, r.fatal, r.damage, r.event_aircraft) for r in got} == {
        ("E1", "N1A", 5, "FATL", 2, 1, "DEST", 2), ("E2", "N2B", 5, None, None, None, None, 1),
    }
