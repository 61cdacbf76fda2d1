"""Laws of the audience sets on generated tables (ids and tags are made up)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from footfall.operators import audiences as A
from footfall.operators import zones as Z
from footfall.plans.inputs import ReportInputs
from footfall.sources import schemas as S
from tests.fixtures import frame

IDS = st.sampled_from(["a", "b", "c", "A", " a", "", None])
GUIDS = st.sampled_from(["px-c1-x", "px-c10-y", "C1", "zz", None])
DAYS = st.sampled_from(["20200101", "20200110", "20200131", "20200201"])

tables = st.fixed_dictionaries({
    "log": st.lists(st.tuples(IDS, GUIDS), max_size=12),
    "panel": st.lists(st.tuples(IDS, st.sampled_from([2019, 2020])), max_size=8),
    "events": st.lists(st.tuples(IDS, st.sampled_from([0, 1, None]), st.integers(1, 4), DAYS), max_size=14),
    "edges": st.lists(st.tuples(IDS, IDS), max_size=8),
    "chain": st.sampled_from([None, 7, 8]),
    "places": st.lists(st.sampled_from([1, 2, 3, 4]), max_size=3),
})


def build(spark, t) -> ReportInputs:
    log = frame(spark, S.EXPOSURE_LOG, [{"id": i, "guid": g} for i, g in t["log"]])
    panel = frame(spark, S.DAILY_DEVICE, [{"advertiser_id": i, "year": y, "month": 1, "day": 1} for i, y in t["panel"]])
    place = frame(spark, S.PLACE, [{"id": p, "polygon_id": p * 10, "chain_id": 7 if p < 3 else 8,
                                    "country": "US", "source": "vendor"} for p in (1, 2, 3, 4)])
    events = frame(spark, S.POLYGON_EVENT, [{"advertiser_id": i, "os": o, "polygon_id": p * 10, "d": d, "event_id": n}
                                            for n, (i, o, p, d) in enumerate(t["events"])])
    edges = frame(spark, S.HOUSEHOLD_EDGE, [{"maid": m, "other_maid": o} for m, o in t["edges"] if m is not None])
    project = frame(spark, S.PROJECT, [{"id": 1, "chain_id": t["chain"], "place_ids": t["places"] or None}])
    return ReportInputs(log, panel, place, events, edges, project)


def ids(df):
    return {r[0] for r in df.collect()}


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(t=tables)
def test_audience_laws(spark, t):
    inputs = build(spark, t)
    e = A.exposed_devices(inputs.exposure_log, "c1")
    m = A.matched_devices(e, A.panel_year_devices(inputs.daily_device, 2020))
    zones = Z.conversion_zones(inputs.place, Z.fetch_criteria(inputs.project, 1))
    narrow = Z.zone_visitors(Z.visit_window_events(inputs.polygon_event, dt.date(2020, 1, 5), dt.date(2020, 1, 20)), zones)
    wide = Z.zone_visitors(Z.visit_window_events(inputs.polygon_event, dt.date(2020, 1, 1), dt.date(2020, 2, 1)), zones)
    c_narrow, c_wide = ids(A.converted_devices(e, narrow)), ids(A.converted_devices(e, wide))
    exposed = ids(e)
    assert ids(m) <= exposed and None not in ids(m)
    assert c_narrow <= c_wide <= exposed
    assert c_wide <= {r.advertiser_id for r in wide.collect()}
    assert set(c_wide) <= ids(A.household_expand(A.converted_devices(e, wide), inputs.household_edge))
    doubled = A.exposed_devices(inputs.exposure_log.unionByName(inputs.exposure_log), "c1")
    assert ids(doubled) == exposed
