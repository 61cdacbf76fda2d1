"""Physical plans: pushed filters, partition pruning, broadcasts, no Python or Cartesian steps."""

import datetime as dt
import os
import re
from collections import Counter

import pytest

from footfall import jobs
from footfall.operators import audiences as A
from footfall.operators import zones as Z
from footfall.sources import schemas as S
from footfall.sources.readers import read_daily_device, read_polygon_event
from tests.fixtures import frame
from tests.rows import bag


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def partitioned(spark, data_dir, scratch):
    """Hive-style partitioned copies of the panel and the sightings."""
    root = os.path.join(scratch, "partitioned")
    spark.read.parquet(f"{data_dir}/daily_device.parquet").write.mode("overwrite") \
        .partitionBy("year", "month", "day").parquet(f"{root}/daily_device")
    spark.read.parquet(f"{data_dir}/polygon_event.parquet").write.mode("overwrite") \
        .partitionBy("d").parquet(f"{root}/polygon_event")
    return root


def test_panel_year_prunes_partitions(spark, partitioned):
    p = plan(read_daily_device(spark, f"{partitioned}/daily_device", 2020))
    assert "PartitionFilters: [isnotnull(year" in p and "= 2020" in p


def test_visit_window_prunes_partitions(spark, partitioned):
    p = plan(read_polygon_event(spark, f"{partitioned}/polygon_event", dt.date(2020, 1, 1), dt.date(2020, 1, 31)))
    assert "PartitionFilters" in p and "20200101" in p and "20200131" in p


def test_campaign_filter_is_pushed(spark, data_dir):
    p = plan(jobs.exposed_devices(spark, data_dir))
    assert "PushedFilters: [IsNotNull(guid), StringContains(guid,cmp271)]" in p
    assert "ReadSchema: struct<id:string,guid:string>" in p


def test_zone_visitors_prunes_columns_and_has_no_python(spark, data_dir):
    p = plan(jobs.zone_visitors(spark, data_dir))
    assert "ReadSchema: struct<polygon_id:bigint,advertiser_id:string,os:tinyint,d:string>" in p
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in p


@pytest.mark.parametrize("name", ["project_reach_matrix", "batch_campaign_reports", "range_overlap_join",
                                  "range_adjacent_join", "conversion_zone_catalog", "household_components"])
def test_multi_key_jobs_plan_no_cartesian_product(spark, data_dir, name):
    df = getattr(jobs, name)(spark, data_dir)
    p = df._jdf.queryExecution().optimizedPlan().toString()
    assert "Join Cross" not in p and "CartesianProduct" not in plan(df)
    assert "BroadcastNestedLoopJoin" not in plan(df)


def test_zone_catalog_equals_single_project_zones(spark, data_dir):
    from footfall.sources.readers import Sources
    src = Sources(spark, data_dir)
    catalog = Z.zone_catalog(src.place(), src.project())
    for (pid,) in src.project().select("id").collect():
        single = {(r.place_id, r.polygon_id) for r in Z.conversion_zones(
            src.place(), Z.fetch_criteria(src.project(), pid)).collect()}
        assert single == {(r.place_id, r.polygon_id) for r in catalog.where(f"project_id = {pid}").collect()}


def test_projects_share_the_places_that_they_select(spark):
    # Made-up projects: a hundred take all places, a hundred those of one country, ten list two places each.
    places = frame(spark, S.PLACE, [
        {"id": i, "polygon_id": i // 2, "chain_id": i % 3 or None, "country": ("US", "CA", None)[i % 4 % 3], "source": "vendor"}
        for i in range(40)])
    projects = frame(spark, S.PROJECT, [{"id": i} for i in range(100)]
                     + [{"id": i, "country_id": ["US"], "chain_id": i % 4 or None} for i in range(100, 200)]
                     + [{"id": i, "place_ids": [i % 40, 5], "country_id": ["CA"]} for i in range(200, 210)])
    shared, selected = Z.shared_zones(places, projects)
    assert shared.count() <= 2 * 40 + 2 * 10
    of_project = selected.join(shared, "key").where("size(country_ids) = 0 or array_contains(country_ids, country)")
    assert bag(of_project.select("project_id", "place_id", "polygon_id").collect()) == \
        bag(Z.zone_catalog(places, projects).select("project_id", "place_id", "polygon_id").collect())


def test_large_audience_is_met_after_a_map_side_distinct(spark, data_dir):
    inputs = jobs.inputs_of(spark, data_dir)
    audience = A.exposed_devices(inputs.exposure_log, "cmp271")
    large = plan(A.members_seen(inputs.daily_device, "advertiser_id", audience, small_audience=False))
    assert "LeftSemi" not in large
    # the panel ids are combined (partial distinct) right after the scan, before any shuffle
    combined = re.compile(r"HashAggregate\(keys=\[id#\d+\].*\n[ :|+-]*Project \[advertiser_id#\d+ AS id#\d+\]")
    assert combined.search(large)
    small = plan(A.members_seen(inputs.daily_device, "advertiser_id", audience, small_audience=True))
    assert "LeftSemi" in small


def files_below(folder):
    return sorted(os.path.join(d, name) for d, _, names in os.walk(folder) for name in names)


def scans(df):
    """How often each table is read by the plan that really ran."""
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", 2000)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return Counter(re.findall(r"FileScan parquet .*?/(\w+)\.parquet", final))


@pytest.mark.parametrize("households", [False, True])
def test_report_reads_large_tables_once_and_writes_nothing(spark, data_dir, scratch, households):
    before = files_below(scratch)
    read = scans(jobs.campaign_report(spark, data_dir, households=households))
    assert [read[t] for t in ("exposure_log", "daily_device", "polygon_event")] == [1, 1, 1]
    assert [f for f in files_below(scratch) if f not in before] == []


@pytest.mark.parametrize("name, tables", [
    ("project_reach_matrix", ["polygon_event", "exposure_log"]),
    ("place_co_visitation", ["polygon_event"]),
    ("frequency_conversion_curve", ["polygon_event", "exposure_log"]),
])
def test_breakdowns_read_large_tables_once(spark, data_dir, name, tables):
    read = scans(getattr(jobs, name)(spark, data_dir))
    assert [read[t] for t in tables] == [1] * len(tables)
