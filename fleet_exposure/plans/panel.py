"""The exposure panel as one lazily built Spark plan.

Stages (each a DataFrame; nothing runs until an action):

1. typed registry, accepted lines, one row per aircraft (shuffle by aircraft);
2. registration spans clipped to the study, then the scope filter against
   the broadcast aircraft lookup -- filters first, so later shuffles carry
   only aircraft that reach the panel;
3. incidents matched to the spans of *all* aircraft by number and date, and
   counted per aircraft-year (the incident side is small);
4. fleet size, number-reuse count and incident counts put together from
   narrow rows, first by owner name, then by registration number;
5. one shuffle of the in-scope aircraft by registration number to join
   these, with the serial tested as a residual condition;
6. the broadcast engine lookup, then the calendar-year split, a generator
   inside the last stage with no shuffle;
7. the 49 columns selected in published order.

Incidents are matched on spans, before the year split, so the expansion
appears once in the plan and the match join sees one row per aircraft.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleet_exposure.config import DEFAULT_STUDY, StudyWindow
from fleet_exposure.functions.ids import line_id
from fleet_exposure.operators import aircraft as acft
from fleet_exposure.operators import matching, owners, periods, scope
from fleet_exposure.session import setting, stored
from fleet_exposure.sources import incidents as inc
from fleet_exposure.sources import lookups, registry
from fleet_exposure.sources.schemas import PANEL_COLUMNS, PREVIOUS_LINE_ID
from fleet_exposure.sources.tables import RawTables


SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"
MOST_SPLIT_BYTES = 1 << 25  # of registry lines, which each task sorts in memory by aircraft


def null_safe_serial(left_serial, right_serial):
    """Serial equality with NULL equal to NULL, kept out of the join keys.

    Written so the optimizer does not extract it as an equi-join key: the
    join then hashes on the registration number alone and shares that
    partitioning with the other joins on the number.
    """
    return F.coalesce(left_serial == right_serial, left_serial.isNull() & right_serial.isNull())


def with_year_windows(spans: DataFrame) -> DataFrame:
    """Calendar-year windows of each span, with ``year``, ``start_date``,
    ``end_date``, ``ex`` and ``veh_age`` (years since the certificate, at most 50)."""
    w = periods.split_calendar_years(spans)
    age = F.col("year") - F.year("cert_issue_date")
    return w.withColumn("year", F.col("year").cast("int")).withColumn(
        "veh_age", F.when(age > 50, F.lit(50)).otherwise(age).cast("int")
    )


class PanelPlan:
    """Named intermediate results of the panel build over one set of inputs.

    ``incidents`` replaces the typed incident table, for instance by the
    versions received before a cutoff. With ``earlier``, the rows of an earlier
    panel, the panel also has ``previous_line_id``: the id that the same
    aircraft-year has there, NULL if it has none. ``aircraft_table`` is
    what ``stored_aircraft`` of another plan over the same registry returned,
    which spares reducing its lines to one row per aircraft again.
    """

    def __init__(self, raw: RawTables, window: StudyWindow = DEFAULT_STUDY,
                 incidents: DataFrame | None = None, earlier: DataFrame | None = None,
                 aircraft_table: DataFrame | None = None) -> None:
        self.raw = raw
        self.window = window
        self._incidents = incidents
        self._earlier = earlier
        self._aircraft_table = aircraft_table

    def materialise(self) -> "PanelPlan":
        """Store the stages that several outputs share -- the aircraft
        table, the in-study incidents and their matches -- so a job that
        writes many outputs computes them once, and its lineage (what a lost
        executor must recompute) starts at the stored tables."""
        self.stored_aircraft()
        with setting(self.raw.reg_active.sparkSession, SPLIT_BYTES, MOST_SPLIT_BYTES):
            for name in ("in_study", "matches"):
                self.__dict__[name] = stored(getattr(self, name), name)
        return self

    def stored_aircraft(self) -> DataFrame:
        """The aircraft table, stored at the first call. Plans for other studies or incidents can share it."""
        if self._aircraft_table is None:
            with setting(self.raw.reg_active.sparkSession, SPLIT_BYTES, MOST_SPLIT_BYTES):
                self._aircraft_table = self.__dict__["aircraft"] = stored(self.aircraft, "aircraft")
        return self._aircraft_table

    # -- lookups -----------------------------------------------------------
    @cached_property
    def aircraft_ref_rows(self) -> int:
        """Row count of the raw aircraft lookup: the bound for its broadcast."""
        return self.raw.acft_models.count()

    @cached_property
    def engine_ref_rows(self) -> int:
        return self.raw.engine_models.count()

    @cached_property
    def aircraft_ref(self) -> DataFrame:
        return lookups.aircraft_lookup_clean(self.raw.acft_models)

    @cached_property
    def engine_ref(self) -> DataFrame:
        return lookups.engine_lookup_clean(self.raw.engine_models)

    # -- registry ----------------------------------------------------------
    @cached_property
    def combined(self) -> DataFrame:
        return registry.combined(self.raw.reg_active, self.raw.reg_dereg)

    @cached_property
    def accepted(self) -> DataFrame:
        return registry.accepted(self.raw.reg_active, self.raw.reg_dereg)

    @cached_property
    def aircraft(self) -> DataFrame:
        return acft.one_row_per_aircraft(self.accepted) if self._aircraft_table is None else self._aircraft_table

    @cached_property
    def features(self) -> DataFrame:
        return owners.registry_features(self.aircraft)

    @cached_property
    def spans(self) -> DataFrame:
        return scope.registration_spans(self.aircraft, self.window)

    # -- incidents ---------------------------------------------------------
    @cached_property
    def incidents(self) -> DataFrame:
        if self._incidents is not None:
            return self._incidents
        return inc.incidents_typed(self.raw.occurrences, self.raw.occurrence_aircraft)

    @cached_property
    def in_study(self) -> DataFrame:
        return matching.incidents_in_study(self.incidents, self.window)

    @cached_property
    def candidates(self) -> DataFrame:
        return matching.incident_candidates(self.in_study, self.spans)

    @cached_property
    def matches(self) -> DataFrame:
        return matching.best_match(self.candidates)

    @cached_property
    def counted(self) -> DataFrame:
        """The matched incident rows that the panel counts."""
        return matching.counted_incidents(self.matches, self.in_scope)

    @cached_property
    def counts(self) -> DataFrame:
        return matching.incident_counts(self.matches)

    @cached_property
    def outcomes(self) -> DataFrame:
        return matching.incident_outcomes(self.in_study, self.aircraft, self.matches, self.in_scope)

    @cached_property
    def unmatched(self) -> DataFrame:
        return matching.unmatched_incidents(self.outcomes)

    # -- scope and attributes ----------------------------------------------
    @cached_property
    def scoped_spans(self) -> DataFrame:
        """Aircraft rows with a span in the study and an in-scope model, with
        the aircraft lookup's columns (uncapped) added."""
        spans = scope.with_span(self.aircraft, self.window)
        return scope.with_aircraft_scope(spans, self.aircraft_ref, self.aircraft_ref_rows)

    @cached_property
    def in_scope(self) -> DataFrame:
        return self.scoped_spans.select(
            "unique_id_ac", "n_number", "serial_number", "mfr_mdl_code", "type_acft", "no_eng", "ac_weight"
        )

    @cached_property
    def attributes(self) -> DataFrame:
        return self.scoped_spans.select("n_number", "serial_number", *scope.attribute_columns())

    @cached_property
    def engines(self) -> DataFrame:
        eng = scope.with_engine(self.scoped_spans, self.engine_ref, self.engine_ref_rows)
        return eng.select("n_number", "serial_number", *scope.ENGINE_COLUMNS)

    @cached_property
    def windows(self) -> DataFrame:
        """Calendar-year windows of in-scope spans, with vehicle age."""
        return with_year_windows(self.scoped_spans).select(
            "n_number", "serial_number", "year", "start_date", "end_date", "ex", "veh_age"
        )

    # -- the panel ---------------------------------------------------------
    @cached_property
    def counts_by_aircraft(self) -> DataFrame:
        """Incident counts per aircraft as a map from year to count.

        At most one entry per study year, so the map stays small however
        many incidents an aircraft has.
        """
        return self.counts.groupBy(
            F.col("n_number").alias("_cn"), F.col("serial_number").alias("_cs")
        ).agg(F.map_from_entries(F.collect_list(F.struct("year", "nu_cl"))).alias("_counts"))

    @cached_property
    def aircraft_counts(self) -> DataFrame:
        """Per in-scope aircraft: fleet size, holders of its number and incidents by year.

        Each of them is joined on another key, so they are put together from
        narrow rows, and the wide ones are shuffled for one join only.
        """
        rows = owners.with_fleet_size(self.scoped_spans.select("n_number", "serial_number", "name"), self.aircraft)
        rows, counts = owners.with_number_count(rows, self.aircraft), self.counts_by_aircraft
        rows = rows.join(
            counts,
            (rows["n_number"] == counts["_cn"]) & null_safe_serial(rows["serial_number"], counts["_cs"]),
            "left",
        )
        if self._earlier is None:
            rows = rows.withColumn("_line_ids", F.lit(None).cast("map<int,bigint>"))
        else:
            ids = self._earlier.groupBy(F.col("n_number").alias("_en"), F.col("serial_number").alias("_es")).agg(
                F.map_from_entries(F.collect_list(F.struct(F.year("start_date"), "unique_id_line"))).alias("_line_ids")
            )
            same = (rows["n_number"] == ids["_en"]) & null_safe_serial(rows["serial_number"], ids["_es"])
            rows = rows.join(ids, same, "left")
        return rows.select(
            F.col("n_number").alias("_n"), F.col("serial_number").alias("_s"), "nu_registered", "nu_n_number", "_counts", "_line_ids"
        )

    @cached_property
    def panel(self) -> DataFrame:
        """The 49-column panel: one row per in-scope aircraft per calendar year."""
        rows = self.scoped_spans.select("*", *scope.attribute_columns())
        # Hashing the narrow side spares sorting the wide rows.
        counted = self.aircraft_counts.hint("shuffle_hash")
        rows = rows.join(
            counted, (rows["n_number"] == counted["_n"]) & null_safe_serial(rows["serial_number"], counted["_s"])
        )
        rows = rows.withColumns(owners.feature_columns())
        rows = scope.with_engine(rows, self.engine_ref, self.engine_ref_rows)
        rows = with_year_windows(rows)
        rows = rows.withColumn("unique_id_line", line_id("n_number", "serial_number", "year")).withColumn(
            "nu_cl", F.coalesce(F.try_element_at(F.col("_counts"), F.col("year")), F.lit(0)).cast("bigint")
        )
        previous = [] if self._earlier is None else [F.try_element_at(F.col("_line_ids"), F.col("year")).alias(PREVIOUS_LINE_ID)]
        return rows.select(*[F.col(n).cast(t).alias(n) for n, t in PANEL_COLUMNS], *previous)


def build_panel(raw: RawTables, window: StudyWindow = DEFAULT_STUDY) -> DataFrame:
    """The 49-column exposure panel for the given inputs and study window."""
    return PanelPlan(raw, window).panel
