"""Where a project's visitors can be met: ad sites, chains over time and frequent routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.keys import PLACEHOLDER_ID, as_date
from footfall.operators import audiences as A
from footfall.operators import zones as Z
from footfall.operators.sizing import DEFAULT_BROADCAST_ROWS, broadcast_if_small, broadcast_when_small, materialize
from footfall.plans.inputs import ReportInputs


def ad_site_selection(inputs: ReportInputs, project_id: int, start, end, k: int = 10,
                      broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """The up to ``k`` polygons outside a project's places that together reach most of its visitors.

    Each pick is the polygon that reaches the most visitors whom no earlier
    pick reaches, of equal ones the smallest.  After a pick only the devices
    still unreached are kept, so the steps get shorter.
    """
    zones = Z.conversion_zones(inputs.place, Z.fetch_criteria(inputs.project, project_id))
    polygons = broadcast_if_small(Z.zone_polygons(zones), limit=broadcast_rows)
    window = Z.visit_window_events(inputs.polygon_event, as_date(start), as_date(end))
    visitors, small = broadcast_when_small(materialize(
        window.join(polygons, "polygon_id", "left_semi").where("advertiser_id is not null")
        .select(F.col("advertiser_id").alias("id")).distinct()), limit=broadcast_rows)
    outside = window.where("polygon_id is not null").join(polygons, "polygon_id", "left_anti")
    reached = materialize(A.members_rows(outside, "advertiser_id", visitors, "polygon_id", small_audience=small))
    devices = materialize(reached.groupBy("polygon_id").agg(F.count(F.lit(1)).alias("devices")))

    picks, covered, left = [], 0, reached
    while len(picks) < k:
        best = left.groupBy("polygon_id").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "polygon_id").first()
        if best is None:
            break
        covered += best.n
        picks.append((len(picks) + 1, best.polygon_id, best.n, covered))
        if len(picks) < k:
            met = left.where(F.col("polygon_id") == best.polygon_id).select("id")
            left = materialize(left.join(met, "id", "left_anti"))
    picked = inputs.place.sparkSession.createDataFrame(picks, "rank int, polygon_id bigint, new_devices bigint, covered bigint")
    return devices.join(F.broadcast(picked), "polygon_id").select("rank", "polygon_id", "devices", "new_devices", "covered")


def chain_footfall_trends(inputs: ReportInputs) -> DataFrame:
    """Every chain's weekly visitors as a share of the devices active in the panel that week.

    Weeks begin on Monday.  Sightings count by the day they happened.  Weeks
    without a panel have no rows; a chain without visitors keeps its rows.
    """
    def week(day):
        return F.to_date(F.date_trunc("week", day))

    # Impossible dates, such as 30 February, become null and drop out.
    day = F.try_to_date(F.format_string("%04d-%02d-%02d", *[F.col(c).cast("int") for c in ("year", "month", "day")]), "yyyy-MM-dd")
    panel = materialize(inputs.daily_device.where("advertiser_id is not null")
                        .select(F.col("advertiser_id").alias("id"), week(day).alias("week_start")).where("week_start is not null").distinct())
    sizes = materialize(panel.groupBy("week_start").agg(F.count(F.lit(1)).alias("panel")))
    chains = inputs.place.where("chain_id is not null").select("chain_id", "polygon_id").distinct()
    visits = inputs.polygon_event.where("advertiser_id is not null and created_on is not null") \
        .select(F.col("advertiser_id").alias("id"), week(F.col("created_on")).alias("week_start"), "polygon_id") \
        .distinct().join(chains, "polygon_id").select("id", "week_start", "chain_id").distinct()
    visitors = visits.join(panel, ["id", "week_start"]).groupBy("chain_id", "week_start").agg(F.count(F.lit(1)).alias("visitors"))

    span = sizes.agg(F.min("week_start").alias("first"), F.max("week_start").alias("last")).first()
    weeks = F.sequence(F.lit(span.first), F.lit(span.last), F.expr("interval 7 days")) if span.first else F.array().cast("array<date>")
    every = chains.select("chain_id").distinct().withColumn("week_start", F.explode(weeks)).join(sizes, "week_start")
    of_chain = Window.partitionBy("chain_id").orderBy("week_start")
    shares = every.join(visitors, ["chain_id", "week_start"], "left").withColumn("visitors", F.coalesce("visitors", F.lit(0))) \
        .withColumn("share", F.col("visitors") / F.col("panel"))
    before = F.when(F.lag("week_start").over(of_chain) == F.date_sub("week_start", 7), F.lag("share").over(of_chain))
    return shares.withColumn("before", before).select(
        "chain_id", "week_start", "visitors", "panel", "share", F.expr("case when before > 0 then share / before end").alias("change"))


def frequent_place_sequences(events: DataFrame, start, end, min_percent: float = 2,
                             broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Orders of places that at least ``min_percent`` in a hundred devices follow, of any length.

    Sequences grow by one place at a time.  For each device and sequence only
    the earliest time at which it can be completed is kept, so no device's
    history is gathered in one row.  A longer sequence is only looked for if
    it is frequent without its first and without its last place.  The
    placeholder id stands for many devices and is left out.
    """
    seen = Z.visit_window_events(events, as_date(start), as_date(end)) \
        .where(f"advertiser_id <> '{PLACEHOLDER_ID}' and polygon_id is not null and created_on is not null") \
        .select(F.col("advertiser_id").alias("id"), "polygon_id", F.unix_micros("created_on").alias("at")).distinct()
    seen = materialize(seen)
    devices = seen.select("id").distinct().count()
    often = F.col("devices") * 100 >= F.lit(float(min_percent)) * devices

    def frequent(reached: DataFrame) -> DataFrame:
        return materialize(reached.groupBy("sequence").agg(F.count(F.lit(1)).alias("devices")).where(often))

    def hinted(small: DataFrame) -> DataFrame:
        return broadcast_if_small(small, limit=broadcast_rows)

    # reached: one row per device and sequence, with the earliest time at which the device completes it.
    reached = materialize(seen.groupBy("id", F.array("polygon_id").alias("sequence")).agg(F.min("at").alias("done")))
    found = frequent(reached)
    steps = seen.join(hinted(found.select(F.col("sequence")[0].alias("polygon_id"))), "polygon_id", "left_semi")
    results, length = [], 1
    while found.count():
        known = reached.join(hinted(found.select("sequence")), "sequence", "left_semi")
        if length == 1:
            pairs = known.join(steps, "id").where((F.col("at") > F.col("done")) & (F.col("polygon_id") != F.col("sequence")[0]))
        else:
            results.append(found)
            tails = found.select(F.slice("sequence", 1, length - 1).alias("shared"), F.col("sequence")[length - 1].alias("polygon_id"))
            longer = materialize(found.select("sequence", F.slice("sequence", 2, length - 1).alias("shared")).join(tails, "shared").drop("shared"))
            pairs = known.join(hinted(longer), "sequence").join(steps, ["id", "polygon_id"]).where("at > done")
        reached = materialize(pairs.groupBy("id", F.concat("sequence", F.array("polygon_id")).alias("sequence")).agg(F.min("at").alias("done")))
        found, length = frequent(reached), length + 1
    out = found.limit(0) if not results else results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out.select("sequence", "devices", (F.col("devices") / F.lit(devices)).alias("share"))
