"""Visits from a live sighting feed.

Each micro-batch joins its new sightings with the visits that they touch and
logs the visits that result.  A visit only ever grows, so a later entry of the
log replaces the entries that it covers, and late sightings, however old,
still count.  Every folder written belongs to one micro-batch and is
overwritten when that batch is repeated after a stop.

Under the caller's root folder:

* ``sightings``: ids of the sightings that a batch was the first to deliver, by day;
* ``visits``: the log of all visits, open ones included;
* ``finished``: visits handed out once the newest sighting is past their end
  by the lateness allowance, and again whenever a late sighting changes them;
* ``progress``: the newest sighting time of each batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.plans.visits import MICROS, PLACED, VISIT_KEYS, as_visits, day_runs, sessions
from footfall.sources.sinks import path_exists
from footfall.streaming.merges import day_slice, previous_newest, record_newest, run_batches

DELIVERED = "event_id long, batch_id long, day date"
VISITS = "advertiser_id string, polygon_id long, first long, last long, sightings long, batch_id long"


def current(log: DataFrame) -> DataFrame:
    """The visits of a log that no later entry covers."""
    order = Window.partitionBy(*VISIT_KEYS).orderBy("first", F.desc("last"), F.desc("batch_id"))
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return log.withColumn("_reached", reached).where("_reached is null or last > _reached").drop("_reached")


def _earlier(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    """Rows that the batches before ``batch_id`` wrote."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).where(F.col("batch_id") < batch_id)


def _new_sightings(batch: DataFrame, root: str, batch_id: int) -> DataFrame:
    """The batch's sightings that no earlier batch delivered; only days that it holds are compared."""
    spark = batch.sparkSession
    rows = batch.where(PLACED).select(*VISIT_KEYS, "created_on", "event_id", F.to_date("created_on").alias("day"))
    days = [r.day for r in rows.select("day").distinct().collect()]
    rows = rows.withColumn("known", F.lit(False))
    if path_exists(spark, f"{root}/sightings"):
        known = _earlier(spark, f"{root}/sightings", DELIVERED, batch_id).where(F.col("day").isin(days) & F.col("event_id").isNotNull())
        rows = rows.unionByName(known.select("event_id", "day", F.lit(True).alias("known")), allowMissingColumns=True)
    # Copies, and ids delivered before, meet in the task that writes their part of the day.
    rows = rows.withColumn("slice", day_slice(spark, len(days), "event_id")).repartition("day", "slice").distinct()
    before = F.max("known").over(Window.partitionBy("day", "slice", "event_id"))
    return rows.withColumn("known", before).where(~F.col("known")).drop("known", "slice")


def run_visits(events: DataFrame, root: str, checkpoint: str, gap_minutes: int = 30,
               lateness: dt.timedelta = dt.timedelta(days=10)) -> None:
    """Keep the visits of a sighting stream up to date under ``root`` and hand out finished ones."""
    gap = gap_minutes * 60 * MICROS

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        new = _new_sightings(batch, root, batch_id).persist()
        new.select("event_id", "day").write.mode("overwrite").partitionBy("day").parquet(f"{root}/sightings/batch_id={batch_id}")
        record_newest(batch, "created_on", root, batch_id)
        batch.unpersist()
        runs = day_runs(new, gap_minutes).persist()

        # Visits within reach of the new sightings, of the same devices and polygons.
        span = runs.agg(F.min("first").alias("first"), F.max("last").alias("last")).first()
        new.unpersist()
        both = runs.withColumn("new", F.col("sightings"))
        if span.first is not None and path_exists(spark, f"{root}/visits"):
            log = _earlier(spark, f"{root}/visits", VISITS, batch_id) \
                .where((F.col("last") >= span.first - gap) & (F.col("first") <= span.last + gap))
            touched = current(log.join(runs.select(*VISIT_KEYS).distinct(), VISIT_KEYS, "left_semi"))
            both = both.unionByName(touched.drop("batch_id").withColumn("new", F.lit(0).cast("long")))
        sessions(both, VISIT_KEYS, gap_minutes, "sightings", "new").where("new > 0").drop("new") \
            .write.mode("overwrite").parquet(f"{root}/visits/batch_id={batch_id}")
        runs.unpersist()
        _hand_out(spark, root, batch_id, lateness)

    run_batches(events, write_batch, checkpoint)


def _hand_out(spark: SparkSession, root: str, batch_id: int, lateness: dt.timedelta) -> None:
    """Write the visits that this batch finished, and finished ones that it changed."""
    before, now = (previous_newest(spark, root, b) for b in (batch_id, batch_id + 1))
    if now is None:
        return
    ended = F.timestamp_micros("last")
    log = _earlier(spark, f"{root}/visits", VISITS, batch_id + 1)
    if before is not None:
        # Whatever covers a visit that ended later also ended later, so none of these is outdated.
        log = log.where((ended > F.lit(before - lateness)) | (F.col("batch_id") == batch_id))
    current(log).where(ended <= F.lit(now - lateness)).drop("batch_id") \
        .write.mode("overwrite").parquet(f"{root}/finished/batch_id={batch_id}")


def read_visits(spark: SparkSession, root: str) -> DataFrame:
    """All visits so far, those still open included."""
    return as_visits(current(spark.read.schema(VISITS).parquet(f"{root}/visits")))


def read_finished_visits(spark: SparkSession, root: str) -> DataFrame:
    """The visits handed out so far, as last changed."""
    return as_visits(current(spark.read.schema(VISITS).parquet(f"{root}/finished")))
