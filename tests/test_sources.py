"""Inputs read from CSV exports give the same results as from Parquet."""

from __future__ import annotations

import os

import pytest
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from fleet_exposure.plans.panel import PanelPlan
from fleet_exposure.sources.tables import read_table, read_tables
from tests.compare import diff

TABLES = ("reg_active", "reg_dereg", "acft_models", "engine_models", "occurrences", "occurrence_aircraft")


def test_csv_exports_build_the_same_panel(spark, small_dir, tmp_path):
    parquet = read_tables(spark, small_dir)
    out = str(tmp_path)
    for name in TABLES:
        # Text columns keep their padding and leading zeros in the export.
        getattr(parquet, name).write.option("header", "true").option("ignoreLeadingWhiteSpace", "false").option(
            "ignoreTrailingWhiteSpace", "false"
        ).csv(os.path.join(out, f"{name}.csv"))
    from_csv = read_tables(spark, out, fmt="csv")
    a = PanelPlan(parquet).panel.collect()
    b = PanelPlan(from_csv).panel.collect()
    assert a and not diff(a, b)


def test_columns_are_found_by_name(spark, tmp_path):
    schema = StructType([StructField("code", StringType()), StructField("seats", IntegerType())])
    other = spark.createDataFrame([("4", "LYC", "x")], "places string, model string, extra string")
    for fmt in ("csv", "parquet"):
        path = str(tmp_path / fmt)
        other.write.option("header", "true").format(fmt).save(path)
        got = read_table(spark, path, schema, fmt, columns={"code": "model", "seats": "places"})
        assert got.schema == schema and [tuple(r) for r in got.collect()] == [("LYC", 4)]
        with pytest.raises(ValueError, match="no column code"):
            read_table(spark, path, schema, fmt, columns={"seats": "places"})


LOOKUP = StructType([StructField("code", StringType()), StructField("mfr", StringType())])


def test_quotes_backslashes_and_line_breaks_of_delimited_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text('mfr,other,code\n"SAID ""HI"" \\, TWICE\nOVER",x,1\n"C:\\",y,2\n')
    got = read_table(spark, str(tmp_path), LOOKUP, "csv").collect()
    assert {tuple(r) for r in got} == {("1", 'SAID "HI" \\, TWICE\nOVER'), ("2", "C:\\")}


@pytest.mark.parametrize("whole_files", [True, False])
def test_files_with_different_headers_are_refused(spark, tmp_path, whole_files):
    (tmp_path / "a.csv").write_text("code,mfr\n1,MAKER\n")
    (tmp_path / "b.csv").write_text("mfr,code\nMAKER,2\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_table(spark, str(tmp_path), LOOKUP, "csv", multiLine=whole_files).collect()
