"""Reading the six raw input tables with their declared schemas."""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleet_exposure.sources import schemas


def read_table(
    spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
    columns: Mapping[str, str] | None = None, **options: str
) -> DataFrame:
    """Scan one input as the columns and types of ``schema`` (never inferred).

    ``columns`` gives, for columns that the file names differently, the name
    in the file. CSV columns are found by their names in the header, in any
    order; all files of a folder must have the same one, and ``multiLine=False``
    lets several tasks share a file without line breaks in its fields. Without it, Parquet and ORC scans use the declared schema; a column
    that is not in the file raises an error in the other cases.
    """
    columns = dict(columns or {})
    if fmt != "csv" and not columns:
        return spark.read.schema(schema).options(**options).format(fmt).load(path)
    # A quoted field may hold line breaks, and quotes written twice. Without enforceSchema, a file whose header differs
    # from that of the others raises an error, where its columns would else be taken for theirs.
    csv = {"header": True, "multiLine": True, "escape": '"', "enforceSchema": False}
    reader = spark.read.options(**csv) if fmt == "csv" else spark.read
    found = reader.options(**options).format(fmt).load(path)
    names = {f.name: columns.get(f.name, f.name) for f in schema.fields}
    missing = sorted(set(names.values()) - set(found.columns))
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    return found.select(*[found[f"`{names[f.name]}`"].cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class RawTables:
    """The raw inputs of the panel, each a lazily scanned DataFrame."""

    reg_active: DataFrame
    reg_dereg: DataFrame
    acft_models: DataFrame
    engine_models: DataFrame
    occurrences: DataFrame
    occurrence_aircraft: DataFrame


_LAYOUT = {
    "reg_active": schemas.ACTIVE_SCHEMA,
    "reg_dereg": schemas.DEREG_SCHEMA,
    "acft_models": schemas.AIRCRAFT_REF_SCHEMA,
    "engine_models": schemas.ENGINE_REF_SCHEMA,
    "occurrences": schemas.OCCURRENCES_SCHEMA,
    "occurrence_aircraft": schemas.OCCURRENCE_AIRCRAFT_SCHEMA,
}


def read_tables(
    spark: SparkSession, data_dir: str, fmt: str = "parquet", columns: Mapping[str, Mapping[str, str]] | None = None
) -> RawTables:
    """Scan ``<data_dir>/<table>.<fmt>`` for the six inputs; ``columns`` holds a mapping per table."""
    columns = columns or {}
    return RawTables(
        **{
            name: read_table(spark, os.path.join(data_dir, f"{name}.{fmt}"), schema, fmt, columns.get(name))
            for name, schema in _LAYOUT.items()
        }
    )
