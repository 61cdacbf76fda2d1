"""Streaming aggregates whose state lives in tables, not in one state row per key.

A count of distinct devices per guid-hour or per polygon-day would keep the
whole id set of a key in one state row, and a hot key (the placeholder id,
one mall polygon, one big campaign) would make that row as large as its
share of the data.  Instead each micro-batch inserts the distinct tuples it
brings into a table partitioned by day (skipping tuples already there, so a
replayed batch adds nothing) and the counts are ordinary distributed
aggregations over that table.

Lateness works like a watermark: rows up to the allowance behind the newest
event time of the earlier micro-batches update their day at once.  Rows
further behind, or without a time, could belong to any day, so they are only
logged, one folder per micro-batch, and join the counts when these are read.
The newest time of each batch is recorded in a small progress table keyed by
batch id, so a restart derives the same cut-off.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.sources.sinks import path_exists


def previous_newest(spark: SparkSession, root: str, batch_id: int):
    path = f"{root}/progress"
    if not path_exists(spark, path):
        return None
    progress = spark.read.schema("newest timestamp, batch_id long").parquet(path)
    return progress.where(F.col("batch_id") < batch_id).agg(F.max("newest")).first()[0]


def record_newest(rows: DataFrame, time_col: str, root: str, batch_id: int) -> None:
    newest = rows.agg(F.max(time_col).alias("newest"))
    newest.write.mode("overwrite").parquet(f"{root}/progress/batch_id={batch_id}")


def _split_late(rows: DataFrame, time_col: str, root: str, batch_id: int,
                lateness: dt.timedelta) -> tuple[DataFrame, DataFrame]:
    """Rows within the allowance, and those further behind or without a time."""
    previous = previous_newest(rows.sparkSession, root, batch_id)
    in_time = F.col(time_col).isNotNull()
    if previous is not None:
        in_time = in_time & (F.col(time_col) >= F.lit(previous - lateness))
    return rows.where(in_time), rows.where(~F.coalesce(in_time, F.lit(False)))


def _log_late(rows: DataFrame, root: str, batch_id: int) -> None:
    rows.distinct().write.mode("overwrite").parquet(f"{root}/late/batch_id={batch_id}")


def _with_late(spark: SparkSession, root: str, table: str, schema: str) -> DataFrame:
    """The rows of a table and of the late log, each once."""
    stored, late = (spark.read.schema(schema).parquet(f"{root}/{name}") for name in (table, "late"))
    return stored.unionByName(late.drop("batch_id")).distinct()


def spread_days(rows: DataFrame, day_col: str, n_days: int, *keys: str) -> DataFrame:
    """Rows dealt to writers so that a folder per day gets few files.

    A batch of a few days keeps every writer busy; a batch spanning many
    days writes one file per day instead of one per day and task.
    """
    return rows.repartition(day_col, day_slice(rows.sparkSession, n_days, *keys))


def day_slice(spark: SparkSession, n_days: int, *keys: str) -> Column:
    """The part of its day that a row with these keys belongs to: fewer parts, the more days there are."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return F.pmod(F.hash(*keys), F.lit(max(1, partitions // max(1, n_days))))


def _insert_absent(rows: DataFrame, path: str, keys: list[str], day_col: str) -> None:
    """Append rows whose key (nulls equal) the table lacks; only touched days are compared."""
    spark = rows.sparkSession
    rows = rows.dropDuplicates(keys)
    days = [r[0] for r in rows.select(day_col).distinct().collect()]
    if path_exists(spark, path):
        existing = spark.read.schema(rows.schema).parquet(path).where(F.col(day_col).isin(days))
        cond = [rows[k].eqNullSafe(existing[k]) for k in keys]
        rows = rows.join(existing.select(*keys), cond, "left_anti")
    spread_days(rows, day_col, len(days), *keys).write.mode("append").partitionBy(day_col).parquet(path)


def run_batches(stream: DataFrame, write_batch, checkpoint: str) -> None:
    (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start().awaitTermination()
    )


def run_campaign_hourly_counts(exposures: DataFrame, root: str, checkpoint: str,
                               lateness: dt.timedelta = dt.timedelta(days=7)) -> None:
    """Impressions and distinct devices per guid and UTC hour, from a pixel-log stream."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("guid").isNotNull() & F.col("timestamp").isNotNull()).select(
            "guid", "id", "timestamp", F.date_trunc("hour", "timestamp").alias("hour_start"))
        rows = rows.persist()
        (rows.groupBy("guid", "hour_start").agg(F.count(F.lit(1)).alias("impressions"))
         .write.mode("overwrite").parquet(f"{root}/impressions/batch_id={batch_id}"))
        recent, late = (part.select("guid", "hour_start", "id", F.to_date("hour_start").alias("day"))
                        for part in _split_late(rows, "timestamp", root, batch_id, lateness))
        _insert_absent(recent, f"{root}/devices", ["guid", "hour_start", "id"], "day")
        _log_late(late, root, batch_id)
        record_newest(rows, "timestamp", root, batch_id)
        rows.unpersist()

    run_batches(exposures, write_batch, checkpoint)


def read_campaign_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    impressions = (
        spark.read.schema("guid string, hour_start timestamp, impressions long, batch_id long")
        .parquet(f"{root}/impressions")
        .groupBy("guid", "hour_start").agg(F.sum("impressions").alias("impressions"))
    )
    devices = (
        _with_late(spark, root, "devices", "guid string, hour_start timestamp, id string, day date")
        .groupBy("guid", "hour_start").agg(F.count(F.lit(1)).alias("devices"))
    )
    return impressions.join(devices, ["guid", "hour_start"]).select(
        "guid", "hour_start", F.col("impressions").cast("bigint"), F.col("devices").cast("bigint"))


def run_polygon_daily_visitors(events: DataFrame, root: str, checkpoint: str,
                               lateness: dt.timedelta = dt.timedelta(days=10)) -> None:
    """Distinct sighting events per polygon and UTC day of sighting, from a sighting stream.

    Sightings without a time form a day of their own, the null day.  Repeated deliveries carry the same event id and time, so keeping one row
    per event id in the day's partition counts each event once.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "event_id", "polygon_id", "advertiser_id", "created_on", F.to_date("created_on").alias("day"))
        rows = rows.persist()
        recent, late = (part.drop("created_on") for part in _split_late(rows, "created_on", root, batch_id, lateness))
        _insert_absent(recent, f"{root}/events", ["event_id"], "day")
        _log_late(late, root, batch_id)
        record_newest(rows, "created_on", root, batch_id)
        rows.unpersist()

    run_batches(events, write_batch, checkpoint)


def read_polygon_daily_visitors(spark: SparkSession, root: str) -> DataFrame:
    events = _with_late(spark, root, "events", "event_id long, polygon_id long, advertiser_id string, day date")
    return (
        events.groupBy("polygon_id", "day")
        .agg(F.count_distinct("advertiser_id").alias("visitors"), F.count(F.lit(1)).alias("sightings"))
        .where(F.col("visitors") > 0)
    )
