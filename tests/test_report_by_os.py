"""The report split by device OS, hand-worked on a tiny made-up table set."""

import datetime as dt

import pytest

from footfall.plans import breakdowns as B
from footfall.plans.inputs import ReportInputs
from footfall.sources import schemas as S
from tests.fixtures import TS, frame

WINDOW = (dt.date(2020, 1, 1), dt.date(2020, 1, 31))


@pytest.fixture(scope="module")
def inputs(spark):
    # all ids and tags are made up for the test
    log = frame(spark, S.EXPOSURE_LOG, [
        {"timestamp": TS, "id": i, "guid": g}
        for i, g in [("a", "c1"), ("a", "c1"), ("b", "c1"), ("c", "c1"), ("d", "c1"),
                     ("u", "c1"), (None, "c1"), ("x", "c2")]
    ])
    panel = frame(spark, S.DAILY_DEVICE, [
        {"advertiser_id": i, "os": o, "year": y, "month": 1, "day": 1}
        for i, o, y in [("a", 0, 2020), ("a", 0, 2020), ("b", 1, 2020), ("b", None, 2020),
                        ("c", 0, 2019), ("x", 1, 2020), (None, 0, 2020)]
    ])
    place = frame(spark, S.PLACE, [
        {"id": 1, "polygon_id": 10, "chain_id": 7, "country": "US", "source": "vendor"},
        {"id": 2, "polygon_id": 99, "chain_id": 8, "country": "US", "source": "vendor"},
    ])
    events = frame(spark, S.POLYGON_EVENT, [
        {"advertiser_id": a, "os": o, "polygon_id": p, "d": d, "event_id": n,
         "created_on": dt.datetime.strptime(d, "%Y%m%d")}
        for n, (a, o, p, d) in enumerate([
            ("a", 1, 10, "20200105"), ("b", 1, 99, "20200106"), ("c", 0, 10, "20191231"),
            ("d", None, 10, "20200110"), ("d", 3, 10, "20200111"), ("u", 0, 10, "20200201"),
            ("x", 0, 10, "20200105"), (None, 1, 10, "20200105")])
    ])
    edges = frame(spark, S.HOUSEHOLD_EDGE, [{"maid": "a", "other_maid": "b"}])
    projects = frame(spark, S.PROJECT, [{"id": 1, "chain_id": 7}])
    return ReportInputs(log, panel, place, events, edges, projects)


def rows(df):
    return {r.os: (r.exposed, r.matched, r.converted) for r in df.collect()}


def test_devices_count_under_every_recorded_os(inputs):
    # a: iOS in the panel, Android in a sighting; b: Android (its null OS row adds nothing);
    # c: only a 2019 panel row and an out-of-window sighting; d: null and unknown codes; u: late.
    got = rows(B.campaign_report_by_os(inputs, "c1", 1, *WINDOW))
    assert got == {"ios": (1, 1, 1), "android": (2, 2, 1), "unknown": (3, 0, 1)}


def test_every_os_keeps_its_row(inputs):
    got = rows(B.campaign_report_by_os(inputs, "no-such-tag", 1, *WINDOW))
    assert got == {"ios": (0, 0, 0), "android": (0, 0, 0), "unknown": (0, 0, 0)}


def test_each_row_is_a_funnel(inputs):
    for exposed, matched, converted in rows(B.campaign_report_by_os(inputs, "c1", 1, *WINDOW)).values():
        assert matched <= exposed and converted <= exposed


def test_large_audience_path_gives_the_same_rows(inputs):
    small = rows(B.campaign_report_by_os(inputs, "c1", 1, *WINDOW))
    large = rows(B.campaign_report_by_os(inputs, "c1", 1, *WINDOW, broadcast_rows=0))
    assert small == large
