"""Versioned tables: report results as of a past run, and device tables without erased devices."""

import datetime as dt
import os
import uuid

import pytest

from footfall import jobs
from footfall.plans import erasure, maintenance
from footfall.sources import schemas as S
from footfall.sources import versions
from tests.fixtures import edge_case_inputs, frame
from tests.rows import bag


@pytest.fixture
def root(scratch):
    return os.path.join(scratch, f"versions-{uuid.uuid4().hex[:8]}")


def test_a_failed_write_adds_no_version(spark, root):
    versions.add_version(spark, root, {"t": spark.range(3)})
    broken = spark.range(5).selectExpr("assert_true(id < 4) as id")
    with pytest.raises(Exception):
        versions.add_version(spark, root, {"t": spark.range(9), "u": broken})
    newest = versions.find_version(spark, root)
    assert newest.number == 1 and versions.read_version(spark, root, newest, "t", "id long").count() == 3


def test_report_results_stay_readable_by_number_and_time(spark, root):
    inputs = edge_case_inputs(spark)
    requests = frame(spark, S.REPORT_REQUEST, [
        {"request_id": 1, "guid_tag": "c1", "project_id": 1, "date_from": dt.date(2020, 1, 1), "date_to": dt.date(2020, 1, 31)}])
    first = bag(maintenance.add_report_version(inputs, requests, root).collect())
    between = dt.datetime.now(dt.timezone.utc)
    inputs.exposure_log = inputs.exposure_log.where("id <> 'a'")
    second = bag(maintenance.add_report_version(inputs, requests, root).collect())
    assert {row[0] for row in first} == {1} and {row[0] for row in second} == {2}
    assert [row[1:] for row in first] != [row[1:] for row in second]
    assert bag(maintenance.report_version(spark, root, number=1).collect()) == first
    assert bag(maintenance.report_version(spark, root, at=between).collect()) == first
    assert bag(maintenance.report_version(spark, root).collect()) == second
    for missing in ({"number": 3}, {"at": between - dt.timedelta(days=1)}):
        with pytest.raises(LookupError):
            maintenance.report_version(spark, root, **missing)


def device_tables(spark):
    # Made-up ids and log lines.
    lines = ["timestamp,id,type,guid", "2020-01-01 00:00:00, A1\t,IDFA,g", '2020-01-01 00:00:00,b2,IDFA,"a1,g"', "", "x"]
    return {
        "exposure_log": frame(spark, S.EXPOSURE_LOG, [{"id": i} for i in ("a1", "A1 ", "\ta1\n", "a1x", "b2", "b2", "", None)]),
        "pixel_log_line": frame(spark, S.PIXEL_LOG_LINE, [{"file_name": "a1", "line_no": n, "line": text} for n, text in enumerate(lines, 1)]),
        "daily_device": frame(spark, S.DAILY_DEVICE, [{"advertiser_id": i, "year": 2020, "month": 1, "day": 2} for i in ("a1", "b2")]),
        "polygon_event": frame(spark, S.POLYGON_EVENT, [{"advertiser_id": i, "d": "20200101", "event_id": 1} for i in ("É1", "a1", None)]),
        "household_edge": frame(spark, S.HOUSEHOLD_EDGE, [{"maid": a, "other_maid": b} for a, b in [("a1", "b2"), ("b2", "A1"), ("b2", None)]]),
    }


def test_erased_devices_leave_every_table(spark, root):
    tables = device_tables(spark)
    devices = spark.createDataFrame([(" a1",), ("A1",), (None,), ("  ",), ("é1",)], "device string")
    version, report = erasure.erase_devices(tables, devices, root)
    assert {row.table_name: tuple(row)[1:] for row in report.collect()} == {
        "exposure_log": (8, 3, 5), "pixel_log_line": (5, 1, 4), "daily_device": (2, 1, 1), "polygon_event": (3, 1, 2),
        "household_edge": (3, 2, 1)}
    written = {name: versions.read_version(spark, root, version, name, table.schema) for name, table in tables.items()}
    assert bag(written["exposure_log"].select("id").collect()) == bag([("a1x",), ("b2",), ("b2",), ("",), (None,)])
    _, again = erasure.erase_devices(written, devices, root)
    assert {row.rows_removed for row in again.collect()} == {0}
    assert [v.number for v in versions.versions(spark, root)] == [1, 2]


def test_campaign_pairs_on_the_sample_tables(spark, data_dir):
    rows = jobs.campaign_overlap_matrix(spark, data_dir).collect()
    assert rows and all(r.campaign_a < r.campaign_b and 0 < r.shared <= min(r.devices_a, r.devices_b) for r in rows)
