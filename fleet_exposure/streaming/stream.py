"""Structured Streaming job that keeps incident counts current.

Event versions and aircraft rows arrive as Parquet files in two folders.
Both are read as file streams and unioned; each micro-batch is merged into
the :class:`IncidentStore` and its events are matched again against the
static registry. Progress is checkpointed by the stream (offsets) and by the
store (its releases). A micro-batch replayed after a failure is merged
again with the same result, so a restart counts nothing twice, and no
watermark drops a late version: a revision arriving years after its event
still replaces the stored one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleet_exposure.sources.schemas import OCCURRENCE_AIRCRAFT_SCHEMA, OCCURRENCES_SCHEMA
from fleet_exposure.streaming.incidents import AIRCRAFT_COLUMNS, EVENT_COLUMNS, IncidentStore, MatchContext

KIND = "_kind"


def arrivals(spark: SparkSession, events_dir: str, aircraft_dir: str, files_per_batch: int = 1) -> DataFrame:
    """One stream of event versions and aircraft rows, tagged by kind."""
    ev = spark.readStream.schema(OCCURRENCES_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(events_dir)
    ac = (
        spark.readStream.schema(OCCURRENCE_AIRCRAFT_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(aircraft_dir)
    )
    columns = list(dict.fromkeys(EVENT_COLUMNS + AIRCRAFT_COLUMNS))
    types = {f.name: f.dataType for f in list(OCCURRENCES_SCHEMA.fields) + list(OCCURRENCE_AIRCRAFT_SCHEMA.fields)}

    def tagged(df: DataFrame, kind: str) -> DataFrame:
        cols = [F.col(c) if c in df.columns else F.lit(None).cast(types[c]).alias(c) for c in columns]
        return df.select(F.lit(kind).alias(KIND), *cols)

    return tagged(ev, "event").unionByName(tagged(ac, "aircraft"))


def start_incident_stream(spark: SparkSession, events_dir: str, aircraft_dir: str, store: IncidentStore,
                          context: MatchContext, checkpoint_location: str,
                          available_now: bool = True, interval: str = "1 minute",
                          files_per_batch: int = 1) -> StreamingQuery:
    """Start the stream; with ``available_now`` it stops once every file
    present at start has been applied, otherwise it runs every ``interval``."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        events = batch.where(F.col(KIND) == "event").select(*EVENT_COLUMNS)
        aircraft = batch.where(F.col(KIND) == "aircraft").select(*AIRCRAFT_COLUMNS)
        store.apply(events, aircraft, context)

    writer = arrivals(spark, events_dir, aircraft_dir, files_per_batch).writeStream.foreachBatch(apply).option(
        "checkpointLocation", checkpoint_location
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
