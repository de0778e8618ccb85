"""How the panel is put together. All registrations are made up for the test."""

from __future__ import annotations

import re

from fleet_exposure.plans.panel import PanelPlan
from tests.test_matching import _raw, _reg


def test_wide_rows_are_shuffled_once(spark, capsys):
    raw = _raw(spark, active=[_reg("10", "A", "20080101", None, uid=1)])
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, -1)  # as for tables that are too large to broadcast
    try:
        PanelPlan(raw).materialise().panel.explain("formatted")
    finally:
        spark.conf.set(limit, before)
    plan = capsys.readouterr().out
    shuffled, ordered = (re.findall(rf"\) {step}\nInput \[\d+\]: (.*)", plan) for step in ("Exchange", "Sort"))
    assert sum("city#" in columns for columns in shuffled) == 1
    assert not any("city#" in columns for columns in ordered)  # large sorts go to disk


def test_rows_know_their_earlier_ids(spark):
    raw = _raw(spark, active=[_reg("10", "A", "20180101", None, uid=1), _reg("20", None, "20180601", None, uid=2)])
    earlier = PanelPlan(raw).panel.where("year(start_date) = 2018")
    rows = PanelPlan(raw, earlier=earlier).panel.selectExpr("year(start_date) AS year", "unique_id_line", "previous_line_id").collect()
    assert sorted(r.year for r in rows) == [2018, 2018, 2019, 2019]
    assert all(r.previous_line_id == (r.unique_id_line if r.year == 2018 else None) for r in rows)
