"""Panel compaction and per-device profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _merged_countries(col: str = "countries"):
    """Sorted distinct non-null codes across a group's arrays; empty when none.

    Distinct arrays are collected first, so a device with thousands of
    identical rows contributes one array per map task.
    """
    return F.array_sort(F.array_distinct(F.filter(F.flatten(F.collect_set(col)), lambda x: x.isNotNull())))


def daily_device_compaction(panel: DataFrame) -> DataFrame:
    """One row per (advertiser_id, app_id, year, month, day), exact repeats once."""
    return (
        panel.dropDuplicates()
        .groupBy("advertiser_id", "app_id", "year", "month", "day")
        .agg(F.min("os").alias("os"), F.sum("event_count").cast("bigint").alias("event_count"),
             _merged_countries().alias("countries"))
        .select("advertiser_id", "app_id", "os", "event_count", "countries", "year", "month", "day")
    )


def panel_device_profile(panel: DataFrame, panel_year: int) -> DataFrame:
    """Active days, apps, events, countries and first/last day per device."""
    rows = (
        panel.where((F.col("year") == F.lit(panel_year).cast("smallint")) & F.col("advertiser_id").isNotNull())
        .dropDuplicates()
        .withColumn("_day", F.make_date(F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int")))
    )
    return rows.groupBy("advertiser_id").agg(
        F.count_distinct("_day").alias("active_days"),
        F.count_distinct("app_id").alias("apps"),
        F.coalesce(F.sum("event_count"), F.lit(0)).cast("bigint").alias("events"),
        _merged_countries().alias("countries"),
        F.min("_day").alias("first_day"),
        F.max("_day").alias("last_day"),
    )
