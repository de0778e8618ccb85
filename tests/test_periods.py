"""Study clipping and calendar-year exposure windows."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleet_exposure.config import StudyWindow
from fleet_exposure.operators.periods import clip_to_window, joined_periods
from fleet_exposure.plans.panel import with_year_windows

STUDY = StudyWindow(dt.date(2008, 1, 1), dt.date(2019, 12, 31))
D = dt.date


def _windows(spark, rows):
    df = spark.createDataFrame(rows, "id int, span_start date, span_end date, cert_issue_date date")
    return with_year_windows(df).orderBy("id", "year").collect()


def test_worked_exposure_cases(spark):
    ten = _windows(spark, [(1, D(2008, 1, 1), D(2017, 12, 31), D(2008, 1, 1))])
    assert len(ten) == 10
    assert round(sum(r.ex for r in ten), 6) == 9.995209
    common = _windows(spark, [(1, D(2009, 1, 1), D(2009, 12, 31), D(2001, 5, 5))])
    assert round(common[0].ex, 6) == 0.999316 and common[0].veh_age == 8
    leap = _windows(spark, [(1, D(2012, 1, 1), D(2012, 12, 31), D(1950, 1, 1))])
    assert leap[0].ex == 1.0 and leap[0].veh_age == 50
    edge = _windows(spark, [(1, D(2010, 12, 31), D(2011, 1, 1), D(2010, 12, 31))])
    assert [r.ex for r in edge] == [1 / 365.25, 1 / 365.25]
    assert [(r.start_date, r.end_date) for r in edge] == [(D(2010, 12, 31), D(2010, 12, 31)), (D(2011, 1, 1), D(2011, 1, 1))]


def test_clip_rules(spark):
    rows = [
        (1, "master", D(2000, 1, 1), None),  # open active registration
        (2, "dereg", D(2000, 1, 1), None),  # deregistered without an end: dropped
        (3, "dereg", D(2010, 6, 1), D(2009, 1, 1)),  # reversed: dropped
        (4, "master", D(2020, 3, 1), D(2021, 1, 1)),  # after the study: dropped
        (5, "dereg", D(2005, 1, 1), D(2008, 1, 1)),  # one day inside
        (6, "master", None, D(2015, 1, 1)),  # no start: dropped
    ]
    df = spark.createDataFrame(rows, "id int, source string, start date, end date")
    got = clip_to_window(df, STUDY, "start", "end", open_end=F.col("source") == "master").orderBy("id").collect()
    assert [(r.id, r.span_start, r.span_end) for r in got] == [
        (1, D(2008, 1, 1), D(2019, 12, 31)),
        (5, D(2008, 1, 1), D(2008, 1, 1)),
    ]


spans = st.tuples(
    st.dates(min_value=D(2008, 1, 1), max_value=D(2019, 12, 31)),
    st.integers(min_value=0, max_value=4500),
).map(lambda t: (t[0], min(t[0] + dt.timedelta(days=t[1]), D(2019, 12, 31))))


@settings(max_examples=20, deadline=None)
@given(st.lists(spans, min_size=1, max_size=8))
def test_windows_cover_each_span_without_gap_or_overlap(spark, generated):
    rows = [(i, s, e, s) for i, (s, e) in enumerate(generated)]
    got = _windows(spark, rows)
    for i, (s, e) in enumerate(generated):
        mine = [r for r in got if r.id == i]
        assert mine[0].start_date == s and mine[-1].end_date == e
        for a, b in zip(mine, mine[1:]):
            assert b.start_date == a.end_date + dt.timedelta(days=1)
        assert sum((r.end_date - r.start_date).days + 1 for r in mine) == (e - s).days + 1
        assert all(0 < r.ex <= 1 for r in mine)


def test_joined_periods_cover_the_same_days(spark):
    rng, first = random.Random(11), D(2010, 1, 1)
    rows = []
    for k in range(40):
        for _ in range(rng.randint(1, 6)):
            start = first + dt.timedelta(days=rng.randint(0, 40))
            rows += [(k % 7 or None, f"K{k}", start, start + dt.timedelta(days=rng.randint(0, 9)))] * rng.choice([1, 1, 3])
    expected: dict = {}
    for a, b, start, end in rows:
        expected.setdefault((a, b), set()).update(start + dt.timedelta(days=n) for n in range((end - start).days + 1))
    got: dict = {}
    periods = joined_periods(spark.createDataFrame(rows, "a int, b string, span_start date, span_end date"), ["a", "b"]).collect()
    for r in periods:
        days = [r.period_start + dt.timedelta(days=n) for n in range((r.period_end - r.period_start).days + 1)]
        assert not got.get((r.a, r.b), set()) & {days[0] - dt.timedelta(days=1), *days, days[-1] + dt.timedelta(days=1)}
        got.setdefault((r.a, r.b), set()).update(days)
    assert got == expected
