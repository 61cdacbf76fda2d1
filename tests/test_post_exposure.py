"""Visits after the first impression, by hand-worked rows."""

import datetime as dt

import pytest

from footfall.plans import breakdowns as B
from footfall.sources import schemas as S
from tests.fixtures import WINDOW, edge_case_inputs, frame


def at(day, hour):
    return dt.datetime.combine(day, dt.time(hour))


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_earliest_visit_not_before_the_first_impression(spark, broadcast_rows):
    inputs = edge_case_inputs(spark)
    day = WINDOW[0]
    zone = B._zone_events(inputs, 2, *WINDOW).first()
    assert zone is not None

    def visit(device, hour):
        return {**zone.asDict(), "advertiser_id": device, "created_on": None if hour is None else at(day, hour)}

    inputs.exposure_log = frame(spark, S.EXPOSURE_LOG, [
        {"timestamp": at(day, hour), "id": device, "type": None, "guid": "c1"}
        for device, hour in [("late", 9), ("late", 5), ("never", 20), ("same", 7), (None, 1)]])
    inputs.polygon_event = frame(spark, S.POLYGON_EVENT, [
        visit("late", 4), visit("late", 8), visit("late", 6), visit("late", 6), visit("never", 19),
        visit("never", None), visit("same", 7), visit("stranger", 9), visit(None, 9)])
    found = B.post_exposure_conversions(inputs, "c1", 2, *WINDOW, broadcast_rows=broadcast_rows).collect()
    assert sorted(map(tuple, found)) == [("late", at(day, 5), at(day, 6)), ("same", at(day, 7), at(day, 7))]
