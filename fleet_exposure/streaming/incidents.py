"""Incremental incident ingestion: an upserted store, kept matched to the registry.

The store holds three tables:

* ``events``   -- versions of events, of which the one with the greatest
  ``received_at`` counts;
* ``aircraft`` -- one row per (ev_id, aircraft_key);
* ``matches``  -- the outcome of every in-study incident aircraft row: the
  matched aircraft and year, or the reason it is not counted. The rows of an
  event's newest ``version`` count.

A batch writes its own new rows into new folders and then publishes a release
that names them beside the earlier ones, so its writes follow its size, not
the store's, and a stop at any point leaves the store as it was. From time to
time the folders are merged into one. An older or repeated version changes
nothing. Incident counts per aircraft-year and the unmatched list are
aggregations of ``matches``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from fleet_exposure.config import DEFAULT_STUDY, StudyWindow
from fleet_exposure.operators import matching, scope
from fleet_exposure.session import ensure_checkpoint_dir, stored
from fleet_exposure.sources import incidents as inc
from fleet_exposure.sources import releases

EVENT_COLUMNS = ["ev_id", "ev_date", "ev_type", "ev_highest_injury", "received_at"]
AIRCRAFT_COLUMNS = ["ev_id", "aircraft_key", "regis_no", "acft_serial_no"]
# Columns of the registry's aircraft that matching needs.
AIRCRAFT_INPUTS = ["unique_id_ac", "n_number", "serial_number", "source", "mfr_mdl_code", "cert_issue_date", "expiration_date"]

MATCHED = (matching.OUTCOME_COUNTED, matching.REASON_EXCLUDED_AIRCRAFT)


@dataclass
class MatchContext:
    """The static registry side of matching: one row per aircraft, stored once per job, and the aircraft lookup."""

    aircraft: DataFrame
    aircraft_ref: DataFrame
    aircraft_ref_rows: int | None = None
    window: StudyWindow = DEFAULT_STUDY

    @classmethod
    def from_plan(cls, plan) -> "MatchContext":
        """Reduce the registry of a panel plan to what matching needs."""
        aircraft = stored(plan.aircraft.select(*AIRCRAFT_INPUTS), "matching-aircraft")
        return cls(aircraft, plan.aircraft_ref, plan.aircraft_ref_rows, plan.window)

    def holders(self, incidents: DataFrame) -> DataFrame:
        """The aircraft that ever held a registration number of ``incidents``, stored.

        All further joins of a batch then see these few instead of the whole registry."""
        numbers = incidents.select("n_number").distinct()
        return stored(self.aircraft.join(numbers, "n_number", "left_semi"), "matching-holders")


class IncidentStore:
    """The incident tables at ``root``."""

    def __init__(self, spark: SparkSession, root: str, merge_after: int = 16) -> None:
        self.spark = spark
        self.root = root
        self.merge_after = merge_after
        ensure_checkpoint_dir(spark)

    def release(self) -> releases.Release:
        return releases.latest(self.spark, self.root)

    def read(self, name: str) -> DataFrame:
        """All stored rows of a table, earlier versions included."""
        folders, schema = self.release().folders(name), _SCHEMAS[name]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def events(self) -> DataFrame:
        return inc.latest_raw_versions(self.read("events"), EVENT_COLUMNS)

    def typed(self) -> DataFrame:
        """The stored incidents as ``incidents_typed`` rows."""
        return inc.incidents_typed(self.read("events"), self.read("aircraft"))

    def high_water_mark(self) -> dt.datetime | None:
        """The greatest received_at applied so far."""
        return self.read("events").agg(F.max("received_at")).first()[0]

    def unseen(self, events: DataFrame) -> DataFrame:
        """The event versions that are newer than the stored version of their event.

        A version without received_at is older than any with one.
        """
        known = self.events().select("ev_id", F.col("received_at").alias("_known"), F.lit(True).alias("_stored"))
        first_dated = F.col("_known").isNull() & F.col("received_at").isNotNull()
        newer = F.col("_stored").isNull() | first_dated | (F.col("received_at") > F.col("_known"))
        return events.join(known, "ev_id", "left").where(newer).drop("_known", "_stored")

    def apply(self, events: DataFrame, aircraft: DataFrame, context: MatchContext | None = None) -> int:
        """Add a batch of event versions and aircraft rows; returns the release that holds it.

        Versions no newer than the stored one and known aircraft rows are
        passed over, and a batch with nothing new makes no release. With a
        ``context`` the affected events are matched to the registry again. So
        are stored events that its study holds and the one before did not, or
        the other way round; releases note the study they were matched for.
        """
        before = self.release()
        new_events = self.unseen(inc.latest_raw_versions(events.select(*EVENT_COLUMNS), EVENT_COLUMNS))
        new_aircraft = aircraft.select(*AIRCRAFT_COLUMNS).dropDuplicates(["ev_id", "aircraft_key"])
        new_aircraft = new_aircraft.join(self.read("aircraft"), ["ev_id", "aircraft_key"], "left_anti")
        staged = [
            ("events", releases.stage(new_events.select(*EVENT_COLUMNS), self.root)),
            ("aircraft", releases.stage(new_aircraft.select(*AIRCRAFT_COLUMNS), self.root)),
        ]
        added = {name: self.spark.read.schema(_SCHEMAS[name]).parquet(folder) for name, folder in staged}
        ids = added["events"].select("ev_id").union(added["aircraft"].select("ev_id")).distinct()
        study = before.note
        if context is not None:
            study = f"{context.window.start} {context.window.end}"
            if study != before.note:
                ids = ids.union(self._moved_events(before.note, study)).distinct()
        if ids.isEmpty():
            return before.number
        if context is not None:
            of_ids = {n: self.read(n).unionByName(rows).join(ids, "ev_id", "left_semi") for n, rows in added.items()}
            outcomes = incident_outcomes(inc.incidents_typed(of_ids["events"], of_ids["aircraft"]), context)
            # A row without an outcome marks each event as matched again, also one that has left the study.
            marks = ids.select("ev_id", *[F.lit(None).cast(f.dataType).alias(f.name) for f in MATCH_SCHEMA.fields[1:-1]])
            rows = outcomes.unionByName(marks).withColumn("version", F.lit(before.number + 1).cast("long"))
            staged.append(("matches", releases.stage(rows, self.root)))
        return releases.publish(self.spark, self.root, self._merged([*before.parts, *staged]), study)

    def _moved_events(self, before: str | None, now: str) -> DataFrame:
        """Ids of the stored events that only one of two studies (first and last day) holds."""

        def held(study: str | None):
            return F.col("ev_date").between(*[F.lit(day).cast("date") for day in study.split()]) if study else F.lit(False)

        return self.read("events").where(held(before) != held(now)).select("ev_id")

    def _merged(self, parts: list[tuple[str, str]]) -> list[tuple[str, str]]:
        """The parts, with the folders of a table written as one once there are many."""
        out = []
        for name, schema in _SCHEMAS.items():
            folders = [folder for part, folder in parts if part == name]
            if len(folders) > self.merge_after:
                rows = self.spark.read.schema(schema).parquet(*folders)
                rows = inc.latest_raw_versions(rows, EVENT_COLUMNS) if name == "events" else rows
                folders = [releases.stage(rows, self.root)]
            out += [(name, folder) for folder in folders]
        return out

    def matches(self) -> DataFrame:
        """The current outcome of every in-study incident row."""
        rows = self.read("matches")
        newest = rows.groupBy("ev_id").agg(F.max("version").alias("version"))
        return rows.join(newest, ["ev_id", "version"]).where("outcome is not null").select(*MATCH_SCHEMA.names[:-1])

    def touched_since(self, release: int) -> DataFrame:
        """Aircraft-years to which events matched again after ``release`` belong, or belonged before."""
        rows = self.read("matches")
        again = rows.where(F.col("version") > release).select("ev_id").distinct()
        matched = rows.join(again, "ev_id", "left_semi").where(F.col("outcome").isin(*MATCHED))
        years = matched.select("n_number", F.col("aircraft_serial").alias("serial_number"), F.col("match_year").alias("year"))
        return years.distinct()

    def counts(self) -> DataFrame:
        """Matched incident rows per aircraft and year (before the scope filter)."""
        matched = self.matches().where(F.col("outcome").isin(*MATCHED))
        return matched.groupBy(
            "n_number", F.col("aircraft_serial").alias("serial_number"), F.col("match_year").alias("year")
        ).agg(F.count(F.lit(1)).cast("bigint").alias("nu_cl"))

    def unmatched(self) -> DataFrame:
        return self.matches().where(F.col("outcome") != matching.OUTCOME_COUNTED).select(
            *matching.INCIDENT_KEY, "n_number", "event_date", F.col("outcome").alias("reason")
        )


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t) for n, t in fields])


EVENT_SCHEMA = _struct(
    ("ev_id", StringType()), ("ev_date", DateType()), ("ev_type", StringType()),
    ("ev_highest_injury", StringType()), ("received_at", TimestampType()),
)
AIRCRAFT_SCHEMA = _struct(
    ("ev_id", StringType()), ("aircraft_key", IntegerType()), ("regis_no", StringType()),
    ("acft_serial_no", StringType()),
)
MATCH_SCHEMA = _struct(
    ("ev_id", StringType()), ("aircraft_key", IntegerType()), ("n_number", StringType()),
    ("event_date", DateType()), ("aircraft_serial", StringType()), ("match_year", IntegerType()),
    ("outcome", StringType()), ("version", LongType()),
)
_SCHEMAS = {"events": EVENT_SCHEMA, "aircraft": AIRCRAFT_SCHEMA, "matches": MATCH_SCHEMA}


def incident_outcomes(typed: DataFrame, context: MatchContext) -> DataFrame:
    """Outcome of each in-study incident row of ``typed``, with the matched
    aircraft and year where there is one."""
    in_study = stored(matching.incidents_in_study(typed, context.window), "matching-incidents")
    aircraft = context.holders(in_study)
    spans = scope.with_span(aircraft, context.window)
    in_scope = scope.with_aircraft_scope(spans, context.aircraft_ref, context.aircraft_ref_rows)
    best = matching.best_match(matching.incident_candidates(in_study, spans))
    out = matching.incident_outcomes(in_study, aircraft, best, in_scope)
    matched = F.col("outcome").isin(*MATCHED)
    return out.select(
        *matching.INCIDENT_KEY,
        "n_number",
        "event_date",
        F.when(matched, F.col("aircraft_serial")).alias("aircraft_serial"),
        F.when(matched, F.year("event_date")).cast("int").alias("match_year"),
        "outcome",
    )


def ingest(store: IncidentStore, occurrences: DataFrame, occurrence_aircraft: DataFrame,
           context: MatchContext | None = None) -> None:
    """Apply what the store does not hold yet, in received_at order, one batch
    per calendar year (UTC) of receipt; rows without received_at come first.

    Rows are selected by what is stored, not by a batch's number, so rows that
    arrive for a year applied before are found, and a job stopped anywhere is
    resumed by running it again. The aircraft rows come with the first batch;
    rows whose event is still unknown wait in the store.
    """
    spark = occurrences.sparkSession
    utc_year = F.year(F.to_utc_timestamp("received_at", spark.conf.get("spark.sql.session.timeZone")))
    years = store.unseen(occurrences.select("ev_id", "received_at")).select(utc_year).distinct().collect()
    undated = occurrences.where("received_at is null") if any(r[0] is None for r in years) else occurrences.limit(0)
    store.apply(undated, occurrence_aircraft, context)
    for year in sorted(r[0] for r in years if r[0] is not None):
        start, end = (dt.datetime(y, 1, 1, tzinfo=dt.timezone.utc) for y in (year, year + 1))
        received = F.col("received_at")
        store.apply(occurrences.where((received >= F.lit(start)) & (received < F.lit(end))), occurrence_aircraft.limit(0), context)
