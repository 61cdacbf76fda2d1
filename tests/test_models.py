"""Propensity and lookalike models: valid scores, and a planted signal that must be found."""

import os

from footfall import jobs
from footfall.plans.inputs import ReportInputs
from footfall.plans.modeling import conversion_propensity, held_out_auc, labelled_devices, lookalike_audience
from footfall.sources import schemas as S
from tests.conftest import data_root
from tests.fixtures import TS, WINDOW, frame


def test_propensity_on_exposed_panel_devices(spark):
    mid = os.path.join(data_root(), "sf0.01")
    rows = jobs.conversion_propensity_scores(spark, mid).collect()
    assert {r.id for r in rows} == {r.id for r in jobs.matched_devices(spark, mid).collect()}
    assert all(0.0 <= r.score <= 1.0 for r in rows)


def test_busy_devices_that_visit_more_often_score_higher(spark):
    # Made-up devices: every third is busy; nine in ten of the busy ones visit, one in ten of the others.
    busy = {f"device{i}": i % 3 == 0 for i in range(600)}
    visits = [name for i, (name, b) in enumerate(busy.items()) if b != (i // 3 % 10 == 0)]
    inputs = ReportInputs(
        frame(spark, S.EXPOSURE_LOG, [{"timestamp": TS, "id": name, "guid": "c1"} for name in busy]),
        frame(spark, S.DAILY_DEVICE, [{"advertiser_id": name, "event_count": 500 if b else 2, "year": 2020, "month": 1, "day": 1}
                                      for name, b in busy.items()]),
        frame(spark, S.PLACE, [{"id": 1, "polygon_id": 10, "chain_id": 7, "source": "vendor"}]),
        frame(spark, S.POLYGON_EVENT, [{"advertiser_id": name, "polygon_id": 10, "d": "20200105", "event_id": n, "created_on": TS}
                                       for n, name in enumerate(visits)]),
        frame(spark, S.HOUSEHOLD_EDGE, []), frame(spark, S.PROJECT, [{"id": 1, "chain_id": 7}]))
    assert held_out_auc(labelled_devices(inputs, 1, *WINDOW)) > 0.8
    scores = {r.id: r.score for r in conversion_propensity(inputs, "c1", 1, *WINDOW).collect()}
    assert min(scores[name] for name, b in busy.items() if b) > 0.5 > max(scores[name] for name, b in busy.items() if not b)


def test_lookalikes_are_unexposed_panel_devices(spark):
    mid = os.path.join(data_root(), "sf0.01")
    audience = {r.id for r in jobs.lookalike_audience(spark, mid).collect()}
    exposed = {r.id for r in jobs.exposed_devices(spark, mid).collect()}
    panel = {r.advertiser_id for r in jobs.panel_year_devices(spark, mid).collect()}
    assert audience and audience <= panel and not (audience & exposed)


def test_no_lookalikes_when_no_panel_device_was_exposed(spark):
    # Made-up devices: the campaign and the zones only saw one that the panel does not hold.
    inputs = ReportInputs(
        frame(spark, S.EXPOSURE_LOG, [{"timestamp": TS, "id": "stranger", "guid": "c1"}]),
        frame(spark, S.DAILY_DEVICE, [{"advertiser_id": "member", "event_count": 5, "year": 2020, "month": 1, "day": 1}]),
        frame(spark, S.PLACE, [{"id": 1, "polygon_id": 10, "chain_id": 7, "source": "vendor"}]),
        frame(spark, S.POLYGON_EVENT, [{"advertiser_id": "stranger", "polygon_id": 10, "d": "20200105", "event_id": 1, "created_on": TS}]),
        frame(spark, S.HOUSEHOLD_EDGE, []), frame(spark, S.PROJECT, [{"id": 1, "chain_id": 7}]))
    assert lookalike_audience(inputs, "c1", 1, *WINDOW).collect() == []
