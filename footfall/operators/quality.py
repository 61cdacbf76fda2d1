"""Data-quality audits of the exposure log, panel, sightings and households."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.keys import PLACEHOLDER_ID, day_key_to_date, normal_id


def _share_of_total(counted: DataFrame, count_col: str, share_col: str) -> DataFrame:
    """Add count / total over a small, already aggregated frame."""
    total = F.sum(count_col).over(Window.partitionBy())
    return counted.withColumn(share_col, (F.col(count_col) / total).cast("double"))


def device_os_conflicts(events: DataFrame) -> DataFrame:
    """Device ids seen with two or more OS values: (advertiser_id, os_values, sightings)."""
    return (
        events.where(F.col("advertiser_id").isNotNull() & F.col("os").isNotNull())
        .groupBy("advertiser_id")
        .agg(F.array_sort(F.collect_set("os")).alias("os_values"), F.count(F.lit(1)).alias("sightings"))
        .where(F.size("os_values") >= 2)
    )


def device_id_variants(log: DataFrame, panel: DataFrame, events: DataFrame) -> DataFrame:
    """Normalised ids (trimmed, lower-case) written in two or more raw spellings."""
    raw = (
        log.select(F.col("id").alias("raw"), F.lit("exposure_log").alias("table_name"))
        .unionByName(panel.select(F.col("advertiser_id").alias("raw"), F.lit("daily_device").alias("table_name")))
        .unionByName(events.select(F.col("advertiser_id").alias("raw"), F.lit("polygon_event").alias("table_name")))
        .where(F.col("raw").isNotNull())
        .distinct()
        .withColumn("normal_id", normal_id(F.col("raw")))
        .where(F.col("normal_id").isNotNull())
    )
    return (
        raw.groupBy("normal_id")
        .agg(F.array_sort(F.collect_set("raw")).alias("spellings"),
             F.array_sort(F.collect_set("table_name")).alias("tables"))
        .where(F.size("spellings") >= 2)
    )


def duplicate_event_audit(events: DataFrame) -> DataFrame:
    """Per load day: events delivered more than once and the extra rows."""
    per_event = events.groupBy("d", "event_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
    return per_event.groupBy("d").agg(
        F.count(F.lit(1)).alias("duplicated_events"),
        F.sum(F.col("n") - 1).cast("bigint").alias("extra_rows"),
    )


def late_event_audit(events: DataFrame) -> DataFrame:
    """Distinct events by days between the sighting date and the load day."""
    one_per_event = events.groupBy("event_id").agg(
        F.first("created_on", ignorenulls=True).alias("created_on"), F.first("d").alias("d"))
    lag = F.datediff(day_key_to_date(F.col("d")), F.to_date("created_on")).cast("int")
    counted = one_per_event.groupBy(lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("events"))
    return _share_of_total(counted, "events", "share")


def placeholder_id_audit(log: DataFrame, panel: DataFrame, events: DataFrame, edges: DataFrame) -> DataFrame:
    """Rows and placeholder-id rows per table and month (yyyy-MM)."""
    ph = F.lit(PLACEHOLDER_ID)
    parts = [
        log.select(F.lit("exposure_log").alias("table_name"),
                   F.date_format("timestamp", "yyyy-MM").alias("month"),
                   (F.col("id") == ph).alias("is_ph")),
        panel.select(F.lit("daily_device").alias("table_name"),
                     F.format_string("%04d-%02d", F.col("year").cast("int"), F.col("month").cast("int")).alias("month"),
                     (F.col("advertiser_id") == ph).alias("is_ph")),
        events.select(F.lit("polygon_event").alias("table_name"),
                      F.concat(F.substring("d", 1, 4), F.lit("-"), F.substring("d", 5, 2)).alias("month"),
                      (F.col("advertiser_id") == ph).alias("is_ph")),
        edges.select(F.lit("household_edge").alias("table_name"), F.lit(None).cast("string").alias("month"),
                     ((F.col("maid") == ph) | (F.col("other_maid") == ph)).alias("is_ph")),
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return (
        rows.groupBy("table_name", "month")
        .agg(F.count(F.lit(1)).alias("rows"),
             F.sum(F.when(F.col("is_ph"), 1).otherwise(0)).cast("bigint").alias("placeholder_rows"))
        .withColumn("share", (F.col("placeholder_rows") / F.col("rows")).cast("double"))
    )


def household_size_distribution(edges: DataFrame) -> DataFrame:
    """Number of households per device count (hh_id rows only)."""
    members = (
        edges.where(F.col("hh_id").isNotNull())
        .select("hh_id", F.explode(F.array("maid", "other_maid")).alias("device"))
        .where(F.col("device").isNotNull())
        .distinct()
    )
    sizes = members.groupBy("hh_id").agg(F.count(F.lit(1)).alias("devices"))
    return sizes.groupBy("devices").agg(F.count(F.lit(1)).alias("households"))


def report_request_validation(requests: DataFrame, projects: DataFrame) -> DataFrame:
    """Requests that cannot give a meaningful report, with sorted reasons.

    A resubmission is a request equal in every argument (nulls equal) to one
    with a smaller request_id.
    """
    known = projects.select(F.col("id").alias("_known_project")).distinct()
    args = ["org_id", "guid_tag", "project_id", "date_from", "date_to", "include_households"]
    earlier = F.row_number().over(Window.partitionBy(*args).orderBy("request_id"))
    flagged = (
        requests.join(known, requests["project_id"] == known["_known_project"], "left")
        .withColumn("_rank", earlier)
    )
    checks = [
        (F.col("_known_project").isNull(), "unknown_project"),
        (F.col("guid_tag").isNull(), "null_tag"),
        (F.col("guid_tag") == "", "empty_tag"),
        (F.col("date_to") < F.col("date_from"), "reversed_window"),
        (F.col("_rank") > 1, "resubmitted"),
    ]
    reasons = F.array_sort(F.filter(
        F.array(*[F.when(c, F.lit(n)) for c, n in checks]), lambda x: x.isNotNull()))
    return flagged.select("request_id", reasons.alias("reasons")).where(F.size("reasons") > 0)
