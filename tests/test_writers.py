"""Table writers: replacement, partition-only rewrites, idempotent merges, restarts."""

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F

from footfall import jobs
from footfall.plans import maintenance as M
from footfall.sources.readers import Sources
from footfall.sources.sinks import replace_partitions
from tests.fixtures import WINDOW, edge_case_inputs
from tests.rows import bag


def fresh(scratch, name):
    return os.path.join(scratch, f"{name}-{uuid.uuid4().hex[:8]}")


def test_backfill_replaces_only_the_range(spark, data_dir, scratch):
    path = fresh(scratch, "backfill")
    events = Sources(spark, data_dir).polygon_event()
    M.backfill_visit_partitions(events, dt.date(2020, 1, 1), dt.date(2020, 12, 31), path)
    before = bag(spark.read.parquet(path).where("d < '20200601'").collect())
    again = M.backfill_visit_partitions(events, dt.date(2020, 6, 1), dt.date(2020, 6, 30), path)
    assert bag(spark.read.parquet(path).where("d < '20200601'").collect()) == before
    assert again.count() == again.select("event_id").distinct().count()
    assert again.where("d NOT BETWEEN '20200601' AND '20200630'").count() == 0


def test_merge_is_idempotent_and_dayless_order_free(spark, data_dir, scratch):
    events = Sources(spark, data_dir).polygon_event()
    by_days, at_once = fresh(scratch, "merge_days"), fresh(scratch, "merge_once")
    days = sorted({dt.datetime.strptime(r.d, "%Y%m%d").date() for r in events.select("d").distinct().collect()})[:5]
    for d in days:
        M.merge_sightings(events, by_days, [d])
    M.merge_sightings(events, by_days, [days[0]])
    M.merge_sightings(events, at_once, days)
    a = bag(M.read_merged_sightings(spark, by_days).collect())
    assert a == bag(M.read_merged_sightings(spark, at_once).collect())
    assert len(a) == len({r[3] for r in a})


def test_days_converted_one_by_one_equal_one_pass(spark, scratch):
    sightings = M.conversion_sightings(edge_case_inputs(spark), "c1", 1)
    one_by_one, at_once = fresh(scratch, "conv_days"), fresh(scratch, "conv_once")
    # the days with sightings, one without, and the first one again
    for day in (1, 2, 10, 15, 31, 1):
        M.convert_day(sightings, dt.date(2020, 1, day), one_by_one)
    M.convert_days(sightings, *WINDOW, at_once)
    for path in (one_by_one, at_once):
        assert sorted(map(tuple, M.read_converted_days(spark, path).collect())) == [("a", "20200101"), ("c", "20200131")]


def test_a_late_sighting_moves_a_device_to_its_earlier_day(spark, scratch):
    ddl = "id string, d string"
    before = spark.createDataFrame([("a", "20200105"), ("b", "20200106"), ("c", "20200106")], ddl)
    after = before.union(spark.createDataFrame([("a", "20200103"), ("b", "20200102")], ddl))
    for steps in ([("20200101", "20200110")], [("20200102", "20200102"), ("20200103", "20200103")]):
        path = fresh(scratch, "late")
        M.convert_days(before, "2020-01-01", "2020-01-10", path)
        for lo, hi in steps:
            M.convert_days(after, dt.datetime.strptime(lo, "%Y%m%d"), dt.datetime.strptime(hi, "%Y%m%d"), path)
        assert sorted(map(tuple, M.read_converted_days(spark, path).collect())) == [
            ("a", "20200103"), ("b", "20200102"), ("c", "20200106")]


def test_a_corrected_log_file_replaces_its_old_rows_everywhere(spark, scratch):
    # Made-up log lines: a time is corrected to another day, later the file has no data left.
    def ingest(*rows):
        lines = [(name, n, text) for name, texts in rows for n, text in enumerate(["header", *texts], 1)]
        out = M.ingest_pixel_lines(spark.createDataFrame(lines, "file_name string, line_no int, line string"), f"{root}/t", f"{root}/q")
        return sorted((r.file_name, r.line_no, str(r.day)) for r in out.collect())

    root = fresh(scratch, "corrected")
    ingest(("f", ["2020-01-01 00:00:00,a,t,g", "bad,b,t,g"]), ("g", ["2020-01-01 00:00:00,c,t,g"]))
    assert ingest(("f", ["2020-01-02 00:00:00,a,t,g", "2020-01-02 00:00:00,b,t,g"])) == [
        ("f", 2, "2020-01-02"), ("f", 3, "2020-01-02"), ("g", 2, "2020-01-01")]
    assert spark.read.parquet(f"{root}/q").count() == 0
    assert ingest(("f", [])) == [("g", 2, "2020-01-01")]


def test_compaction_drops_days_that_left_the_panel(spark, data_dir, scratch):
    path, panel = fresh(scratch, "compaction"), Sources(spark, data_dir).daily_device()
    M.compact_daily_device(panel, path)
    left = M.compact_daily_device(panel.where("month <> 3"), path)
    assert left.count() > 0 and left.where("month = 3").count() == 0


def test_campaigns_run_in_turn_keep_to_their_own_devices(spark, data_dir):
    for tag in (jobs.DEFAULT_TAG, "cmp", jobs.DEFAULT_TAG):
        held = {r.id for r in jobs.incremental_daily_conversions(spark, data_dir, tag=tag).collect()}
        assert held == {r.id for r in jobs.converted_devices(spark, data_dir, tag=tag).collect()} - {None}


def test_upsert_keeps_absent_keys(spark, scratch):
    path = fresh(scratch, "upsert_keep")
    ddl = "request_id bigint, position int, metric string, devices bigint"
    M.upsert_report_results(spark.createDataFrame([(1, 1, "exposed", 5), (2, 1, "exposed", 7)], ddl), path)
    out = M.upsert_report_results(spark.createDataFrame([(2, 1, "exposed", 9)], ddl), path)
    assert sorted((r.request_id, r.devices) for r in out.collect()) == [(1, 5), (2, 9)]


def test_audience_export_prefixes_do_not_collide(spark, data_dir):
    a = bag(jobs.audience_export(spark, data_dir, prefix="t_one", households=False).collect())
    b = jobs.audience_export(spark, data_dir, prefix="t_two", households=True)
    assert {r[0] for r in a} == {"exposed", "matched", "converted"}
    assert spark.table("t_one_matched").count() == spark.table("t_two_matched").count()
    again = jobs.audience_export(spark, data_dir, prefix="t_one", households=False)
    assert a == bag(again.collect())
    counts = {r.metric: r.devices for r in jobs.campaign_report(spark, data_dir).collect()}
    per = {r.audience: r.n for r in b.groupBy("audience").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert per == counts


def test_register_source_tables_twice(spark, data_dir, scratch):
    from footfall.sources.catalog import register_source_tables
    root = fresh(scratch, "tables")
    src = Sources(spark, data_dir)
    src.daily_device().write.partitionBy("year", "month", "day").parquet(f"{root}/dd")
    src.place().write.partitionBy("source").parquet(f"{root}/pl")
    src.polygon_event().write.partitionBy("d").parquet(f"{root}/pe")
    src.household_edge().write.parquet(f"{root}/he")
    locations = {"daily_device": f"{root}/dd", "place": f"{root}/pl", "polygon_event": f"{root}/pe",
                 "household_edge": f"{root}/he"}
    first = bag(register_source_tables(spark, locations, prefix="t_").collect())
    second = bag(register_source_tables(spark, locations, prefix="t_").collect())
    assert first == second
    assert dict((r[0], r[2]) for r in first)["t_polygon_event"] == src.polygon_event().count()
    assert spark.table("t_polygon_event").where("d = '20200115'").count() == \
        src.polygon_event().where("d = '20200115'").count()


def test_a_small_partition_is_one_file(spark, scratch):
    path = f"{scratch}/one-file-a-day"
    rows = spark.range(4000, numPartitions=8).selectExpr("id", "cast(id % 20 as string) as d")
    replace_partitions(rows, path, ["d"])
    assert sorted(map(tuple, spark.read.schema("id long, d string").parquet(path).collect())) == \
        sorted(map(tuple, rows.collect()))
    assert len(spark.read.parquet(path).inputFiles()) == 20
