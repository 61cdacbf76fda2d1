"""Streaming pipelines: restart from saved progress without loss or duplicates.

The feeds are small made-up tables written for each test.
"""

import datetime as dt
import os
import uuid

from footfall.sources import schemas as S
from footfall.streaming import merges as M
from footfall.streaming import pipelines as P
from footfall.streaming.runner import latest_per_key, read_folder_stream, run_append, run_changelog
from tests.fixtures import frame

T = dt.datetime(2020, 5, 1, 10, 30)


def _dirs(scratch, name):
    root = os.path.join(scratch, f"{name}-{uuid.uuid4().hex[:8]}")
    return f"{root}/feed", f"{root}/sink", f"{root}/checkpoint"


def _deliver(spark, schema, rows, feed):
    frame(spark, schema, rows).write.mode("append").parquet(feed)


def test_exposed_devices_keep_earliest_time_across_restart(spark, scratch):
    feed, sink, ckpt = _dirs(scratch, "exposed")
    run = lambda: run_changelog(P.exposed_devices_stream(read_folder_stream(spark, feed, S.EXPOSURE_LOG), "c1"),
                                sink, ckpt)
    _deliver(spark, S.EXPOSURE_LOG, [{"timestamp": T, "id": "a", "guid": "c1"},
                                     {"timestamp": T, "id": None, "guid": "c1"},
                                     {"timestamp": T, "id": "b", "guid": "zz"}], feed)
    run()
    _deliver(spark, S.EXPOSURE_LOG, [{"timestamp": T - dt.timedelta(hours=5), "id": "a", "guid": "xc1"},
                                     {"timestamp": None, "id": "c", "guid": "c1"}], feed)
    run()
    run()
    got = {(r.id, r.first_seen) for r in latest_per_key(spark, sink, ["id"]).collect()}
    assert got == {("a", T - dt.timedelta(hours=5)), (None, T), ("c", None)}


def test_event_dedup_restart_emits_each_event_once(spark, scratch):
    feed, sink, ckpt = _dirs(scratch, "dedup")
    rows = [{"event_id": i, "d": "20200101", "advertiser_id": f"x{i}"} for i in range(5)]
    run = lambda: run_append(P.event_dedup_stream(read_folder_stream(spark, feed, S.POLYGON_EVENT)), sink, ckpt)
    _deliver(spark, S.POLYGON_EVENT, rows + rows[:2], feed)
    run()
    _deliver(spark, S.POLYGON_EVENT, rows[1:3] + [{"event_id": 9, "d": "20200102"}], feed)
    run()
    run()
    ids = sorted(r.event_id for r in spark.read.parquet(sink).collect())
    assert ids == [0, 1, 2, 3, 4, 9]


def test_conversions_need_both_sides_in_any_order(spark, scratch):
    log_feed, sink, ckpt = _dirs(scratch, "conv")
    ev_feed = log_feed + "_events"
    zones = spark.createDataFrame([(1, 10)], "place_id bigint, polygon_id bigint")
    run = lambda: run_append(P.conversions_stream(
        read_folder_stream(spark, log_feed, S.EXPOSURE_LOG), read_folder_stream(spark, ev_feed, S.POLYGON_EVENT),
        "c1", zones, dt.date(2020, 1, 1), dt.date(2020, 1, 31)), sink, ckpt)
    _deliver(spark, S.EXPOSURE_LOG, [{"id": "a", "guid": "c1"}, {"id": "b", "guid": "c1"}], log_feed)
    _deliver(spark, S.POLYGON_EVENT, [{"advertiser_id": "b", "polygon_id": 10, "d": "20200105", "event_id": 1},
                                      {"advertiser_id": "q", "polygon_id": 10, "d": "20200105", "event_id": 2}],
             ev_feed)
    run()
    _deliver(spark, S.POLYGON_EVENT, [{"advertiser_id": "a", "polygon_id": 10, "d": "20200106", "event_id": 3},
                                      {"advertiser_id": "b", "polygon_id": 10, "d": "20200107", "event_id": 4},
                                      {"advertiser_id": "c", "polygon_id": 10, "d": "20200220", "event_id": 5}],
             ev_feed)
    _deliver(spark, S.EXPOSURE_LOG, [{"id": "q", "guid": "c1"}, {"id": "b", "guid": "c1"},
                                     {"id": "c", "guid": "c1"}], log_feed)
    run()
    assert sorted(r.id for r in spark.read.parquet(sink).collect()) == ["a", "b", "q"]


def test_hourly_counts_take_late_rows(spark, scratch):
    feed, sink, ckpt = _dirs(scratch, "hourly")
    run = lambda: M.run_campaign_hourly_counts(read_folder_stream(spark, feed, S.EXPOSURE_LOG), sink, ckpt)
    _deliver(spark, S.EXPOSURE_LOG, [{"timestamp": T, "id": "a", "guid": "g"},
                                     {"timestamp": T + dt.timedelta(days=3), "id": "a", "guid": "g"}], feed)
    run()
    _deliver(spark, S.EXPOSURE_LOG, [{"timestamp": T + dt.timedelta(minutes=5), "id": None, "guid": "g"},
                                     {"timestamp": T + dt.timedelta(minutes=6), "id": "a", "guid": "g"}], feed)
    run()
    got = {(r.hour_start, r.impressions, r.devices) for r in M.read_campaign_hourly_counts(spark, sink).collect()}
    hour = T.replace(minute=0)
    assert got == {(hour, 3, 2), (hour + dt.timedelta(days=3), 1, 1)}


def test_hourly_counts_include_rows_beyond_the_allowance(spark, scratch):
    feed, sink, ckpt = _dirs(scratch, "hourly_late")
    run = lambda: M.run_campaign_hourly_counts(read_folder_stream(spark, feed, S.EXPOSURE_LOG), sink, ckpt)
    week = dt.timedelta(days=8)
    _deliver(spark, S.EXPOSURE_LOG, [{"timestamp": T, "id": "a", "guid": "g"}, {"timestamp": T - week, "id": "b", "guid": "g"}], feed)
    run()
    late = [{"timestamp": T - week, "id": i, "guid": "g"} for i in ("b", "c", None)]
    _deliver(spark, S.EXPOSURE_LOG, [*late, {"timestamp": T - dt.timedelta(days=6), "id": "c", "guid": "g"}], feed)
    run()
    _deliver(spark, S.EXPOSURE_LOG, late, feed)
    run()
    got = {(r.hour_start, r.impressions, r.devices) for r in M.read_campaign_hourly_counts(spark, sink).collect()}
    hour = T.replace(minute=0)
    assert got == {(hour, 1, 1), (hour - week, 7, 3), (hour - dt.timedelta(days=6), 1, 1)}


def test_polygon_daily_visitors_include_late_and_timeless_sightings(spark, scratch):
    feed, sink, ckpt = _dirs(scratch, "daily_late")
    run = lambda: M.run_polygon_daily_visitors(read_folder_stream(spark, feed, S.POLYGON_EVENT), sink, ckpt)
    old = T - dt.timedelta(days=30)
    row = lambda n, polygon, i, time: {"event_id": n, "polygon_id": polygon, "advertiser_id": i, "created_on": time, "d": "20200501"}
    first = [row(1, 1, "a", T), row(2, 1, "a", old), row(3, None, "a", None)]
    _deliver(spark, S.POLYGON_EVENT, first, feed)
    run()
    _deliver(spark, S.POLYGON_EVENT, [*first, row(4, 1, "b", old), row(5, None, None, None)], feed)
    run()
    got = {(r.polygon_id, r.day, r.visitors, r.sightings) for r in M.read_polygon_daily_visitors(spark, sink).collect()}
    assert got == {(1, T.date(), 1, 1), (1, old.date(), 2, 2), (None, None, 1, 2)}


def test_polygon_daily_visitors_count_events_once_across_restarts(spark, scratch):
    feed, sink, ckpt = _dirs(scratch, "daily")
    run = lambda: M.run_polygon_daily_visitors(read_folder_stream(spark, feed, S.POLYGON_EVENT), sink, ckpt)
    rows = [{"event_id": i, "polygon_id": 1, "advertiser_id": a, "created_on": T, "d": "20200501"}
            for i, a in enumerate(["x", "y", None, "x"])]
    _deliver(spark, S.POLYGON_EVENT, rows, feed)
    run()
    _deliver(spark, S.POLYGON_EVENT, rows[:2] + [{"event_id": 9, "polygon_id": 2, "advertiser_id": None,
                                                  "created_on": T, "d": "20200501"}], feed)
    run()
    run()
    got = {(r.polygon_id, r.day, r.visitors, r.sightings) for r in M.read_polygon_daily_visitors(spark, sink).collect()}
    assert got == {(1, T.date(), 2, 4)}
