"""Streaming transformations over the pixel log and the sighting feed.

Each function takes a streaming DataFrame (``spark.readStream``) and returns
the streaming result; :mod:`footfall.streaming.runner` attaches a
restartable sink.  Aggregations emit updated rows (update mode) and are
stored as a change log; pass-through pipelines append.  Distinct counts per
time window, whose id sets could grow without bound for a hot key, are kept
in tables instead (:mod:`footfall.streaming.merges`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.keys import as_date, contains_tag, day_key


def exposed_devices_stream(exposures: DataFrame, tag: str) -> DataFrame:
    """Campaign devices with the earliest non-null impression time seen so far.

    No watermark: every device is kept in state, so no row is ever dropped.
    Key: id (a null id is one device).
    """
    return (
        exposures.where(contains_tag(F.col("guid"), tag))
        .groupBy("id").agg(F.min("timestamp").alias("first_seen"))
    )


def event_dedup_stream(events: DataFrame) -> DataFrame:
    """Sightings passed on once per event_id (the first delivery)."""
    return events.dropDuplicates(["event_id"])


def _window_filter(events: DataFrame, start, end) -> DataFrame:
    lo, hi = day_key(as_date(start)), day_key(as_date(end))
    return events.where((F.col("d") >= lo) & (F.col("d") <= hi))


def zone_visitors_stream(events: DataFrame, zones: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Visitor pairs of a fixed zone set with the smallest load day seen.

    The zones are a static table joined to every micro-batch.
    """
    polys = zones.select("polygon_id").distinct()
    return (
        _window_filter(events, start, end)
        .join(polys, "polygon_id", "left_semi")
        .groupBy("advertiser_id", "os").agg(F.min("d").alias("first_d"))
    )


def conversions_stream(exposures: DataFrame, events: DataFrame, tag: str, zones: DataFrame,
                       start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Each device once, when both a campaign impression and a zone visit have arrived.

    Both sides are first reduced to distinct device ids, so the join state
    holds one row per device and side and each device joins exactly once.
    """
    exposed = (
        exposures.where(contains_tag(F.col("guid"), tag) & F.col("id").isNotNull())
        .select("id").dropDuplicates(["id"])
    )
    polys = zones.select("polygon_id").distinct()
    visited = (
        _window_filter(events, start, end)
        .join(polys, "polygon_id", "left_semi")
        .where(F.col("advertiser_id").isNotNull())
        .select(F.col("advertiser_id").alias("vid")).dropDuplicates(["vid"])
    )
    return exposed.join(visited, exposed["id"] == visited["vid"]).select("id")
