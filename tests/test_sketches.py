"""Approximate jobs stay within their stated error of the exact answers."""

import math
import os

import pytest

from footfall import jobs
from footfall.operators.sketches import approx_exposed_count
from tests.conftest import data_root, duck


@pytest.fixture(scope="module")
def mid_dir():
    return os.path.join(data_root(), "sf0.01")


def _close(est, exact, rel=0.05, small=2):
    if exact < 100:
        return abs(est - exact) <= small
    return abs(est - exact) <= rel * exact


def test_approx_exposed_count(spark, mid_dir):
    con = duck(mid_dir)
    exact = dict(con.execute(
        "SELECT guid, count(DISTINCT id) FROM exposure_log WHERE guid IS NOT NULL GROUP BY guid").fetchall())
    got = {r.guid: r.devices_estimate for r in jobs.approx_exposed_count(spark, mid_dir).collect()}
    assert set(got) == set(exact)
    assert all(_close(got[g], exact[g], rel=0.10) for g in exact)


def test_approx_daily_reach(spark, mid_dir):
    con = duck(mid_dir)
    tag = jobs.DEFAULT_TAG
    daily = dict(con.execute(f"""
        SELECT CAST(CAST("timestamp" AS TIMESTAMP) AS DATE), count(DISTINCT id) FROM exposure_log
        WHERE contains(guid, '{tag}') AND id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1""").fetchall())
    rows = sorted(jobs.approx_daily_campaign_reach(spark, mid_dir).collect())
    assert {r.day for r in rows} == set(daily)
    cumulative = [r.cumulative_estimate for r in rows]
    assert cumulative == sorted(cumulative)
    for r in rows:
        assert _close(r.daily_estimate, daily[r.day])
        exact_cum = con.execute(f"""
            SELECT count(DISTINCT id) FROM exposure_log WHERE contains(guid, '{tag}') AND id IS NOT NULL
            AND "timestamp" IS NOT NULL AND CAST(CAST("timestamp" AS TIMESTAMP) AS DATE) <= DATE '{r.day}'""").fetchall()[0][0]
        assert _close(r.cumulative_estimate, exact_cum)


def test_visit_quantiles_rank_error(spark, mid_dir):
    con = duck(mid_dir)
    counts = sorted(c for (c,) in con.execute("""
        SELECT count(DISTINCT event_id) FROM polygon_event
        WHERE advertiser_id IS NOT NULL AND d BETWEEN '20200101' AND '20201231' GROUP BY advertiser_id""").fetchall())
    n = len(counts)
    for r in jobs.approx_visit_quantiles(spark, mid_dir).collect():
        target = math.ceil(r.q * n)
        lo = sum(1 for c in counts if c < r.value) + 1
        hi = sum(1 for c in counts if c <= r.value)
        assert lo - 0.005 * n <= target <= hi + 0.005 * n


def test_heavy_hitters(spark, mid_dir):
    con = duck(mid_dir)
    total = con.execute("SELECT count(*) FROM polygon_event").fetchall()[0][0]
    shares = dict(con.execute("SELECT advertiser_id, count(*) FROM polygon_event WHERE advertiser_id IS NOT NULL "
                              "GROUP BY 1").fetchall())
    got = {r.advertiser_id: r.share_estimate for r in jobs.heavy_hitter_devices(spark, mid_dir).collect()}
    for dev, n in shares.items():
        share = n / total
        if share >= 0.01:
            assert dev in got
        if dev in got:
            assert share >= 0.005 and abs(got[dev] - share) <= 0.001


def test_audience_overlap(spark, mid_dir):
    exact = {r.project_id: r for r in jobs.project_reach_matrix(spark, mid_dir).collect()}
    exposed = jobs.exposed_devices(spark, mid_dir).where("id IS NOT NULL").count()
    for r in jobs.approx_audience_overlap(spark, mid_dir).collect():
        assert _close(r.exposed_estimate, exposed)
        visitors = (jobs.zone_visitors(spark, mid_dir, project_id=r.project_id)
                    .where("advertiser_id IS NOT NULL").select("advertiser_id").distinct().count())
        assert _close(r.visitors_estimate, visitors)
        assert r.overlap_estimate == exact[r.project_id].converted


def test_an_empty_id_is_a_device(spark):
    log = spark.createDataFrame([("g", ""), ("g", "a"), ("g", None), ("h", "")], "guid string, id string")
    found = {r.guid: round(r.devices_estimate) for r in approx_exposed_count(log).collect()}
    assert found == {"g": 2, "h": 1}
