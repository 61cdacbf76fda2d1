"""Writers keep what other runs have stored."""

import os

import pytest

from footfall import jobs
from footfall.plans.maintenance import backfill_visit_partitions, ingest_pixel_lines
from footfall.sources.catalog import ExternalTable, register_external_table


def test_files_with_rows_of_the_same_day_both_stay(spark, scratch):
    root = os.path.join(scratch, "ingest")

    def ingest(name, device):
        lines = spark.createDataFrame([(name, 1, "timestamp,id,type,guid"), (name, 2, f"2020-03-01 10:00:00,{device},IDFA,px-a")],
                                      "file_name string, line_no int, line string")
        return {r.id for r in ingest_pixel_lines(lines, f"{root}/rows", f"{root}/bad").collect()}

    assert ingest("logfiles/2020/03/01/px-01.csv", "a") == {"a"}
    assert ingest("logfiles/2020/03/01/px-02.csv", "b") == {"a", "b"}
    assert ingest("logfiles/2020/03/01/px-01.csv", "a") == {"a", "b"}


def test_campaigns_keep_their_own_running_tables(spark, data_dir):
    for tag in ("cmp271", "cmp5061", "cmp271"):
        running = {r.id for r in jobs.incremental_daily_conversions(spark, data_dir, tag=tag).collect()}
        converted = {r[0] for r in jobs.converted_devices(spark, data_dir, tag=tag).collect()}
        assert running == converted - {None}


def test_a_managed_table_is_not_replaced(spark):
    spark.range(3).write.mode("overwrite").saveAsTable("owned_rows")
    table = ExternalTable("owned_rows", "/nowhere", spark.range(1).schema)
    with pytest.raises(ValueError):
        register_external_table(spark, table)
    assert spark.table("owned_rows").count() == 3


def test_a_day_emptied_in_the_source_is_emptied_in_the_target(spark, data_dir, scratch):
    events = spark.read.parquet(f"{data_dir}/polygon_event.parquet")
    path = os.path.join(scratch, "backfill")
    days = sorted(r.d for r in backfill_visit_partitions(events, "2020-03-01", "2020-03-20", path).select("d").distinct().collect())
    left = backfill_visit_partitions(events.where(events.d != days[0]), "2020-03-01", "2020-03-20", path)
    assert sorted(r.d for r in left.select("d").distinct().collect()) == days[1:]
