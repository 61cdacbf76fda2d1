"""Hand-worked sets on tiny tables: substring tags, nulls, OS pairs, one-hop households."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from footfall.operators import audiences as A
from footfall.operators import zones as Z
from footfall.plans import report as R
from tests.fixtures import (
    EXPECTED, EXPOSED, MATCHED, MATCHED_HOUSEHOLD, WINDOW, edge_case_inputs, frame, ids, shifted_exposures,
)
from footfall.sources import schemas as S


@pytest.fixture(scope="module")
def inputs(spark):
    return edge_case_inputs(spark)


def test_exposed_keeps_substrings_and_one_null(inputs):
    assert ids(A.exposed_devices(inputs.exposure_log, "c1")) == EXPOSED


def test_matched_ignores_other_years_case_and_null(inputs):
    e = A.exposed_devices(inputs.exposure_log, "c1")
    assert ids(A.matched_devices(e, A.panel_year_devices(inputs.daily_device, 2020))) == MATCHED


def test_household_reach_is_one_directed_hop(inputs):
    e = A.exposed_devices(inputs.exposure_log, "c1")
    m = A.matched_devices(e, A.panel_year_devices(inputs.daily_device, 2020))
    assert ids(A.household_expand(m, inputs.household_edge)) == MATCHED_HOUSEHOLD


@pytest.mark.parametrize("project_id", sorted(EXPECTED))
def test_zones_visitors_and_conversions(inputs, project_id):
    zone_ids, n_visitors, converted, converted_hh = EXPECTED[project_id]
    zones = Z.conversion_zones(inputs.place, Z.fetch_criteria(inputs.project, project_id))
    assert ids(zones) == zone_ids
    visitors = Z.zone_visitors(Z.visit_window_events(inputs.polygon_event, *WINDOW), zones)
    assert visitors.count() == n_visitors
    c = A.converted_devices(A.exposed_devices(inputs.exposure_log, "c1"), visitors)
    assert ids(c) == converted
    assert ids(A.household_expand(c, inputs.household_edge)) == converted_hh


@pytest.mark.parametrize("project_id", sorted(EXPECTED))
def test_report_rows(inputs, project_id):
    _, _, converted, converted_hh = EXPECTED[project_id]
    rows = R.campaign_report(inputs, "c1", project_id, *WINDOW, households=True).collect()
    assert [(r.position, r.metric, r.devices) for r in sorted(rows)] == [
        (1, "exposed", 5), (2, "matched", 2), (3, "matched_household", 6),
        (4, "converted", len(converted)), (5, "converted_household", len(converted_hh)),
    ]


def test_report_without_households_has_three_rows(inputs):
    rows = R.campaign_report(inputs, "c1", 4, *WINDOW).collect()
    assert sorted((r.position, r.devices) for r in rows) == [(1, 5), (2, 2), (4, 0)]


def test_exposure_time_is_ignored(inputs):
    a = R.campaign_report(inputs, "c1", 2, *WINDOW, households=True).collect()
    b = R.campaign_report(shifted_exposures(inputs), "c1", 2, *WINDOW, households=True).collect()
    assert sorted(a) == sorted(b)


def test_unknown_project_is_an_error(inputs):
    with pytest.raises(LookupError):
        R.campaign_report(inputs, "c1", 999, *WINDOW)


def test_repeated_rows_change_nothing(inputs):
    doubled = type(inputs)(
        inputs.exposure_log.unionByName(inputs.exposure_log),
        inputs.daily_device.unionByName(inputs.daily_device), inputs.place,
        inputs.polygon_event.unionByName(inputs.polygon_event),
        inputs.household_edge.unionByName(inputs.household_edge), inputs.project)
    a = R.campaign_report(inputs, "c1", 2, *WINDOW, households=True).collect()
    b = R.campaign_report(doubled, "c1", 2, *WINDOW, households=True).collect()
    assert sorted(a) == sorted(b)



@pytest.mark.parametrize("project_id", sorted(EXPECTED))
def test_large_audience_path_gives_the_same_report(inputs, project_id):
    # a limit of 0 rows makes every audience take the shuffle-join path
    small = R.campaign_report(inputs, "c1", project_id, *WINDOW, households=True).collect()
    large = R.campaign_report(inputs, "c1", project_id, *WINDOW, households=True, broadcast_rows=0).collect()
    assert sorted(small) == sorted(large)


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_exported_audiences_have_the_reported_sizes(inputs, broadcast_rows):
    for project_id in EXPECTED:
        report = {r.metric: r.devices for r in R.campaign_report(inputs, "c1", project_id, *WINDOW, households=True).collect()}
        sets = R.build_audiences(inputs, "c1", project_id, *WINDOW, households=True, broadcast_rows=broadcast_rows)
        assert report == {name: df.count() for _, name, df in sets.named()}


def test_empty_tag_matches_every_non_null_guid(inputs):
    rows = A.campaign_exposures(inputs.exposure_log, "").count()
    assert rows == inputs.exposure_log.where(F.col("guid").isNotNull()).count()


def test_percent_and_underscore_are_literal(spark):
    log = frame(spark, S.EXPOSURE_LOG, [{"id": "x", "guid": "a%b"}, {"id": "y", "guid": "aXb"},
                                        {"id": "z", "guid": "a_b"}])
    assert ids(A.exposed_devices(log, "%")) == {"x"}
    assert ids(A.exposed_devices(log, "_")) == {"z"}
