"""Visits, their campaigns and their lift, on hand-worked rows and against reference SQL on the odd tables."""

import datetime as dt
import os

import pytest

from footfall import jobs
from footfall.plans import visits
from footfall.plans.inputs import ReportInputs
from footfall.sources import schemas as S
from footfall.sql import default_params, statement
from tests.conftest import data_root, duck
from tests.fixtures import frame
from tests.rows import bag

NOON = dt.datetime(2020, 3, 1, 12)


def at(minutes: float) -> dt.datetime:
    return NOON + dt.timedelta(minutes=minutes)


def sightings(spark, rows):
    return frame(spark, S.POLYGON_EVENT, [
        {"advertiser_id": i, "polygon_id": p, "created_on": t, "event_id": e, "d": (t or NOON).strftime("%Y%m%d")} for i, p, t, e in rows])


def test_a_visit_ends_after_a_gap_and_not_at_midnight(spark):
    rows = [("a", 1, at(0), 1), ("a", 1, at(30), 2), ("a", 1, at(30), 2), ("a", 1, at(30), 9), ("a", 2, at(31), 3),
            ("a", 1, at(61), 4), ("a", 1, at(705), 5), ("a", 1, at(725), 6), ("A", 1, at(1), 7),
            (None, 1, at(0), 10), ("a", None, at(0), 11), ("a", 1, None, 12)]
    found = visits.visit_sessions(sightings(spark, rows[::-1]))
    assert bag(found.collect()) == bag([
        ("a", 1, at(0), at(30), 3, 1800), ("a", 2, at(31), at(31), 1, 0), ("a", 1, at(61), at(61), 1, 0),
        ("a", 1, at(705), at(725), 2, 1200), ("A", 1, at(1), at(1), 1, 0)])


def test_a_long_stay_of_many_days_is_one_visit(spark):
    rows = [("a", 1, at(20 * i), i) for i in range(500)]
    assert [r.sightings for r in visits.visit_sessions(sightings(spark, rows)).collect()] == [500]


def test_visits_of_a_day_are_shuffled_once(spark):
    runs = visits.day_runs(sightings(spark, [("a", 1, at(0), 1), ("a", 1, at(10), 2)]), 30)
    assert runs._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert [r.sightings for r in runs.collect()] == [2]


def inputs(spark, log, events, panel=()):
    return ReportInputs(
        frame(spark, S.EXPOSURE_LOG, [{"id": i, "guid": g, "timestamp": t, "type": k} for i, g, t, k in log]),
        frame(spark, S.DAILY_DEVICE, [{"advertiser_id": i, "year": 2020, "month": 1, "day": d} for i, d in panel]),
        frame(spark, S.PLACE, [{"id": 1, "polygon_id": 1, "source": "vendor"}, {"id": 2, "polygon_id": 1, "source": "vendor"}]),
        sightings(spark, events), frame(spark, S.HOUSEHOLD_EDGE, []), frame(spark, S.PROJECT, [{"id": 1}]))


def test_credit_goes_to_the_first_the_last_and_all_touches(spark):
    day = 1440
    log = [("a", "px-x-1", at(-30 * day), None), ("a", "px-x-1", at(-30 * day), None), ("a", "px-y-1", at(-5 * day), "AAID"),
           ("a", "px-y-1", at(-5 * day), "IDFA"), ("a", "px-z-1", at(0), None), ("a", "px-w-1", at(0), None),
           ("a", "px-late-1", at(1), None), ("a", "px-early-1", at(-30 * day - 1), None), ("a", "other", at(-1), None),
           ("b", "px-x-1", at(-1), None), ("c", "px-x-1", at(-1), None)]
    events = [("a", 1, at(0), 1), ("a", 1, at(5), 2), ("b", 2, at(0), 3), ("c", 1, at(0), 4)]
    found = visits.visit_attribution(inputs(spark, log, events), 1, "2020-01-01", "2020-12-31")
    assert bag(found.collect()) == bag([("x", 2, 2, 1, 1.2), ("y", 1, 0, 0, 0.4), ("z", 1, 0, 0, 0.2), ("w", 1, 0, 1, 0.2)])


def test_lift_compares_devices_of_equal_activity(spark):
    # Active days: a, b and c two or three, d one; a and d are exposed.
    panel = [("a", 1), ("a", 1), ("a", 2), ("b", 1), ("b", 2), ("b", 3), ("c", 1), ("c", 2), ("d", 1), (None, 1)]
    log = [("a", "tag", NOON, None), ("d", "tag", NOON, None), ("unseen", "tag", NOON, None)]
    found = visits.visit_lift_report(inputs(spark, log, [("a", 1, NOON, 1), ("b", 1, NOON, 2)], panel), "tag", 1, "2020-01-01", "2020-12-31")
    assert bag(found.collect()) == bag([(2, 1, 1, 2, 1, 0.5, 2.0), (1, 1, 0, 0, 0, None, None), (0, 1, 1, 2, 1, 0.5, 2.0)])


@pytest.mark.parametrize("name", ["visit_sessions", "visit_attribution", "visit_lift_report"])
def test_odd_rows_match_reference_sql(spark, name):
    folder = os.path.join(data_root(), "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables beside the scale folders")
    want = duck(folder).execute(statement(name, **default_params())).fetchall()
    assert bag(getattr(jobs, name)(spark, folder).collect()) == bag(want)
