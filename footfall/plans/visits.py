"""Visits: sightings joined by time, and the campaigns and extra visits behind them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.keys import as_date, campaign_code
from footfall.operators import audiences as A
from footfall.operators import zones as Z
from footfall.operators.sizing import broadcast_when_small, materialize
from footfall.plans.inputs import ReportInputs

MICROS = 1_000_000


def sessions(sightings: DataFrame, keys: list[str], gap_minutes: int, *counts: str) -> DataFrame:
    """Join rows into runs per ``keys`` in which each starts at most ``gap_minutes`` after all before it ended.

    A row lasts from ``first`` to ``last``, in microseconds; a run's ``counts`` are the sums of its rows'.
    """
    order = Window.partitionBy(*keys).orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = (reached.isNull() | (F.col("first") - reached > gap_minutes * 60 * MICROS)).cast("int")
    numbered = sightings.withColumn("_begins", begins).withColumn("_run", F.sum("_begins").over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(*keys, "_run").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), *[F.sum(c).alias(c) for c in counts]).drop("_run")


VISIT_KEYS = ["advertiser_id", "polygon_id"]


def day_runs(once: DataFrame, gap_minutes: int) -> DataFrame:
    """Visits within each UTC day, from sightings that have a device, a polygon and a time and are listed once.

    A hot device, such as the placeholder id, is so spread over many tasks;
    only its few partial visits of each day then have to meet.
    """
    timed = once.select(*VISIT_KEYS, F.unix_micros("created_on").alias("first")).withColumn("_day", day_of(F.col("first")))
    # Dealt out by day at once, so that neither the counts nor the visits are shuffled again.
    keys = [*VISIT_KEYS, "_day"]
    moments = timed.repartition(*keys).groupBy(*keys, "first").agg(F.count(F.lit(1)).alias("sightings"))
    return sessions(moments.withColumn("last", F.col("first")), keys, gap_minutes, "sightings").drop("_day")


def as_visits(runs: DataFrame) -> DataFrame:
    """Runs with their times and length of stay."""
    return runs.select(
        *VISIT_KEYS, F.timestamp_micros("first").alias("visit_start"), F.timestamp_micros("last").alias("visit_end"),
        "sightings", F.expr(f"(last - first) div {MICROS}").alias("dwell_seconds"))


# Sightings that can belong to a visit.
PLACED = "advertiser_id is not null and polygon_id is not null and created_on is not null"


def placed_sightings(events: DataFrame) -> DataFrame:
    """Sightings that can belong to a visit, once each: repeated deliveries are equal in these columns."""
    return events.where(PLACED) \
        .select(*VISIT_KEYS, "created_on", "event_id").distinct()


def visit_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits: longest runs of one device's sightings in one polygon without a gap above ``gap_minutes``.

    Repeated deliveries (by event_id) count once; sightings without device,
    polygon or time are left out.  The order of the rows and the load day
    change nothing.
    """
    return as_visits(sessions(day_runs(placed_sightings(events), gap_minutes), VISIT_KEYS, gap_minutes, "sightings"))


def zone_days(inputs: ReportInputs, project_id: int, start, end) -> DataFrame:
    """(id, visited): the first sighting per device and UTC date at the project's places, by load day in the window."""
    zones = Z.conversion_zones(inputs.place, Z.fetch_criteria(inputs.project, project_id))
    seen = Z.visit_window_events(inputs.polygon_event, as_date(start), as_date(end)) \
        .join(Z.zone_polygons(zones), "polygon_id", "left_semi") \
        .where("advertiser_id is not null and created_on is not null")
    return seen.groupBy(F.col("advertiser_id").alias("id"), F.to_date("created_on").alias("day")) \
        .agg(F.min("created_on").alias("visited"))


def day_of(micros: Column) -> Column:
    """Number of the UTC day."""
    return F.floor(micros / (86_400 * MICROS))


def leading_campaign(time: Column, visit: Window) -> Column:
    """Whether a row's campaign has the smallest time of its visit; of equal times, the smallest code counts."""
    first = F.min(F.struct(time.alias("at"), F.col("campaign").alias("code"))).over(visit)
    return (first["code"] == F.col("campaign")).cast("long")


def visit_attribution(inputs: ReportInputs, project_id: int, start, end, lookback_days: int = 30) -> DataFrame:
    """Each campaign's credit for the visits to a project's places: first, last and shared touch.

    A visit is one device on one date.  It is touched by the device's earlier
    impressions of any campaign, up to ``lookback_days`` back.  Days that lie wholly
    in that span are met as one row per device, campaign and day; single
    impressions are only compared on the span's first and last day.  So an
    impression of a hot device, such as the placeholder id, meets two visits,
    not all of a month.
    """
    width = lookback_days * 86_400 * MICROS
    visits = zone_days(inputs, project_id, start, end).select("id", "day", F.unix_micros("visited").alias("visited"))
    visits, small = broadcast_when_small(materialize(visits))
    log = inputs.exposure_log.select("timestamp", "id", "type", "guid") \
        .withColumn("campaign", campaign_code(F.col("guid"))).where("campaign is not null and timestamp is not null")
    devices = visits.select("id").distinct()
    # Rows equal in all four columns count once; those that differ in type or guid count each.
    log = log.join(F.broadcast(devices) if small else devices, "id", "left_semi").distinct()
    at = F.unix_micros("timestamp")
    touches = materialize(log.groupBy("id", "campaign", at.alias("at")).agg(F.count(F.lit(1)).alias("n"))
                          .withColumn("touch_day", day_of(F.col("at"))))
    by_day = touches.groupBy("id", "campaign", "touch_day").agg(
        F.sum("n").alias("n"), F.min("at").alias("first_at"), F.max("at").alias("last_at"))

    opens, closes = day_of(F.col("visited") - width), day_of(F.col("visited"))
    span = max(lookback_days, 1)
    inner = visits.withColumn("bucket", F.explode(F.array_distinct(F.array(F.floor(opens / span), F.floor(closes / span))))) \
        .join(by_day.withColumn("bucket", F.floor(F.col("touch_day") / span)), ["id", "bucket"]) \
        .where((F.col("touch_day") > opens) & (F.col("touch_day") < closes))
    edges = visits.withColumn("touch_day", F.explode(F.array_distinct(F.array(opens, closes)))) \
        .join(touches, ["id", "touch_day"]).where(F.col("at").between(F.col("visited") - width, F.col("visited"))) \
        .withColumn("first_at", F.col("at")).withColumn("last_at", F.col("at"))
    columns = ["id", "day", "campaign", "n", "first_at", "last_at"]
    shares = inner.select(*columns).unionByName(edges.select(*columns)).groupBy("id", "day", "campaign").agg(
        F.sum("n").alias("n"), F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
    visit = Window.partitionBy("id", "day")
    credited = shares.select(
        "campaign", (F.col("n") / F.sum("n").over(visit)).alias("share"),
        leading_campaign(F.col("first_at"), visit).alias("first"), leading_campaign(-F.col("last_at"), visit).alias("last"))
    return credited.groupBy("campaign").agg(
        F.count(F.lit(1)).alias("visits"), F.sum("first").alias("first_touch"), F.sum("last").alias("last_touch"),
        F.sum("share").alias("linear"))


def visit_lift_report(inputs: ReportInputs, tag: str, project_id: int, start, end, panel_year: int = 2020) -> DataFrame:
    """Visits of exposed panel devices against those of equally active unexposed ones.

    Panel devices are banded by their active days (powers of two).  What the
    exposed ones of a band would have done without the campaign is taken from
    its control devices; the row of band 0 sums the bands that have both.
    Device ids are shuffled once: panel days, exposures and visits meet in one grouping.
    """
    zones = Z.conversion_zones(inputs.place, Z.fetch_criteria(inputs.project, project_id))
    none = F.lit(None)
    panel = inputs.daily_device.where(F.col("year") == F.lit(panel_year).cast("smallint")) \
        .select(F.col("advertiser_id").alias("id"), (F.col("month") * 100 + F.col("day")).cast("int").alias("day"),
                none.cast("boolean").alias("exposed"), none.cast("boolean").alias("visited")).distinct()
    exposed = A.exposed_devices(inputs.exposure_log, tag).select(
        "id", none.cast("int").alias("day"), F.lit(True).alias("exposed"), none.cast("boolean").alias("visited"))
    visitors = Z.zone_visitors(Z.visit_window_events(inputs.polygon_event, as_date(start), as_date(end)), zones).select(
        F.col("advertiser_id").alias("id"), none.cast("int").alias("day"), none.cast("boolean").alias("exposed"), F.lit(True).alias("visited"))
    devices = panel.unionByName(exposed).unionByName(visitors).where("id is not null").groupBy("id").agg(
        F.count("day").alias("days"), F.coalesce(F.bool_or("exposed"), F.lit(False)).alias("exposed"),
        F.coalesce(F.bool_or("visited"), F.lit(False)).alias("visited")).where("days > 0")
    # The binary digits of a number tell the largest power of two in it.
    band = F.expr("shiftleft(1L, length(bin(days)) - 1)")
    bands = devices.groupBy(band.alias("band")).agg(
        F.count_if("exposed").alias("exposed"), F.count_if(F.expr("exposed and visited")).alias("exposed_visited"),
        F.count_if(~F.col("exposed")).alias("control"), F.count_if(F.expr("not exposed and visited")).alias("control_visited"))
    bands = materialize(bands.withColumn("expected", F.expr(
        "case when control > 0 then cast(exposed as double) * control_visited / control end")))
    counts = ["exposed", "exposed_visited", "control", "control_visited"]
    total = bands.where("exposed > 0 and control > 0").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts], F.coalesce(F.sum("expected"), F.lit(0.0)).alias("expected"))
    both = bands.unionByName(total.withColumn("band", F.lit(0).cast("long")))
    return both.select("band", *counts, "expected", F.expr(
        "case when expected > 0 then exposed_visited / expected end").alias("ratio"))
