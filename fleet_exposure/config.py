"""Study parameters shared by the jobs."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass


@dataclass(frozen=True)
class StudyWindow:
    """Inclusive first and last day of the exposure study."""

    start: _dt.date = _dt.date(2008, 1, 1)
    end: _dt.date = _dt.date(2019, 12, 31)

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(f"study start {self.start} is after its end {self.end}")


DEFAULT_STUDY = StudyWindow()

# Lookups are joined by broadcast only while their raw row count stays under
# this bound (a lookup row is about a hundred bytes, so at most ~100 MB goes to
# each executor); above it the planner's shuffle join is used instead. The
# model and engine lookups hold tens of thousands of codes.
BROADCAST_LOOKUP_MAX_ROWS = 1_000_000

# Days in an average year: exposure is inclusive days divided by this.
DAYS_PER_YEAR = 365.25
