"""Publishing and loading the panel: round trip, year pruning, rerun."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest
from fleet_exposure.sources import store
from tests.compare import diff


def test_leading_zeros_and_nulls_survive(spark, tmp_path):
    first = store.PANEL_SCHEMA
    values = []
    for f in first.fields:
        t = f.dataType.simpleString()
        values.append({"string": "007", "bigint": 1, "int": 0, "date": dt.date(2012, 3, 4), "double": 0.5}[t])
    row = tuple(values)
    blank = tuple(None if f.name not in ("start_date",) else dt.date(2013, 1, 1) for f in first.fields)
    df = spark.createDataFrame([row, blank], first)
    path = str(tmp_path / "p")
    store.write_panel(df, path)
    got = sorted(store.read_panel(spark, path).collect(), key=lambda r: r.start_date)
    assert tuple(got[0]) == row and tuple(got[1]) == blank


def test_published_years_are_stored_compactly(spark, tmp_path):
    path = str(tmp_path / "p")
    row = [dt.date(2012, 3, 4) if f.name == "start_date" else None for f in store.PANEL_SCHEMA]
    store.write_panel(spark.createDataFrame([row], store.PANEL_SCHEMA), path)
    files = [f.removeprefix("file://") for f in store.read_panel(spark, path).inputFiles()]
    assert files and all(pq.read_metadata(f).row_group(0).column(0).compression == "ZSTD" for f in files)
