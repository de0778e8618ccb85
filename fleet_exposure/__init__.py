"""Exposure and incident-frequency analytics for aircraft fleets, on Spark.

The library turns registry extracts, aircraft and engine lookups and incident
records into a model-ready panel with one row per aircraft per calendar year,
then summarises incident frequencies and fits rate models on it.

Modules are organised by role:

* ``functions``  -- Column-to-Column helpers (cleaning, codes, buckets).
* ``sources``    -- typed readers and writers of the raw inputs and the panel.
* ``operators``  -- DataFrame-to-DataFrame steps (identity, spans, matching...).
* ``plans``      -- end-to-end jobs and the registered queries.
* ``models``     -- Poisson rate models and their evaluation (MLlib).
* ``streaming``  -- incremental incident ingestion and stream jobs.
"""

from fleet_exposure.config import StudyWindow, DEFAULT_STUDY

__all__ = ["StudyWindow", "DEFAULT_STUDY"]
