"""Breakdowns and variants of the campaign report.

Each function takes the input DataFrames and the report parameters and
returns one lazy DataFrame.  Sightings are reduced to distinct
(polygon, device[, day]) tuples before any join that fans them out, and
device sets are probed with semi-joins so the placeholder id and repeated
rows never multiply work.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.keys import PLACEHOLDER_ID, as_date, campaign_code
from footfall.operators import audiences as A
from footfall.operators import zones as Z
from footfall.operators.sizing import DEFAULT_BROADCAST_ROWS, broadcast_if_small, broadcast_when_small, materialize
from footfall.operators.sketches import id_sketch
from footfall.plans.inputs import ReportInputs

FREQUENCY_BUCKETS = ("1", "2", "3", "4", "5", "6-10", "11+")


def _non_null_exposed(inputs: ReportInputs, tag: str) -> DataFrame:
    return A.exposed_devices(inputs.exposure_log, tag).where(F.col("id").isNotNull())


def _sized_exposed(inputs: ReportInputs, tag: str,
                   broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """Non-null E written once and counted: (E, hinted for broadcast when small; whether it was)."""
    return broadcast_when_small(materialize(_non_null_exposed(inputs, tag)), limit=broadcast_rows)


def _zone_events(inputs: ReportInputs, project_id: int, start, end) -> DataFrame:
    """In-window sightings in a conversion polygon of the project."""
    zones = Z.conversion_zones(inputs.place, Z.fetch_criteria(inputs.project, project_id))
    polys = Z.zone_polygons(zones)
    window = Z.visit_window_events(inputs.polygon_event, as_date(start), as_date(end))
    return window.join(polys, "polygon_id", "left_semi")


def _flag_member(df: DataFrame, id_col: str, members: DataFrame, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``df[id_col]`` is in the distinct ``members.id``."""
    m = members.select(F.col("id").alias("_member")).distinct().withColumn(flag, F.lit(True))
    return (
        df.join(m, df[id_col] == m["_member"], "left")
        .drop("_member")
        .withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
    )


def household_assisted_conversions(inputs: ReportInputs, tag: str, project_id: int, start, end) -> DataFrame:
    """Exposed non-visitors with at least one visiting housemate (one directed hop)."""
    visitors = (
        _zone_events(inputs, project_id, start, end)
        .where(F.col("advertiser_id").isNotNull())
        .select(F.col("advertiser_id").alias("id")).distinct()
    )
    exposed_only = _non_null_exposed(inputs, tag).join(visitors, "id", "left_anti")
    links = (
        inputs.household_edge.select(F.col("maid").alias("id"), F.col("other_maid").alias("mate"))
        .join(exposed_only, "id", "left_semi")
    )
    visiting = links.join(visitors.select(F.col("id").alias("mate")), "mate", "left_semi")
    return visiting.groupBy("id").agg(F.count_distinct("mate").alias("visiting_housemates"))


def exposure_frequency(log: DataFrame, tag: str) -> DataFrame:
    """Impressions and first/last impression per exposed id (exact repeats once)."""
    rows = A.campaign_exposures(log, tag).dropDuplicates(["timestamp", "id", "type", "guid"])
    return rows.groupBy("id").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def frequency_bucket(n) -> F.Column:
    return (
        F.when(n >= 11, F.lit("11+"))
        .when(n >= 6, F.lit("6-10"))
        .otherwise(n.cast("string"))
    )


def frequency_conversion_curve(inputs: ReportInputs, tag: str, project_id: int, start, end) -> DataFrame:
    """Devices and converted devices per exposure-frequency bucket."""
    freq = exposure_frequency(inputs.exposure_log, tag).where(F.col("id").isNotNull())
    # deduplicated first: the build side of a semi-join cannot be split, so a
    # hot id is combined map-side instead
    zone_ids = (_zone_events(inputs, project_id, start, end)
                .select(F.col("advertiser_id").alias("id")).where(F.col("id").isNotNull()).distinct())
    flagged = _flag_member(freq, "id", zone_ids, "converted")
    return (
        flagged.groupBy(frequency_bucket(F.col("impressions")).alias("bucket"))
        .agg(F.count(F.lit(1)).alias("devices"),
             F.sum(F.col("converted").cast("long")).cast("bigint").alias("converted"))
        .withColumn("rate", (F.col("converted") / F.col("devices")).cast("double"))
    )


# Shares that one device's sightings are dealt into when its first exposure can't be broadcast.
VISIT_SHARES = 16


def post_exposure_conversions(inputs: ReportInputs, tag: str, project_id: int, start, end,
                              broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Converted devices whose qualifying visit came at or after the first impression.

    The earliest visit is found in two steps, within each task and then per
    device, so the many sightings of a hot id never meet in one task.
    """
    first, small = broadcast_when_small(materialize(
        A.campaign_exposures(inputs.exposure_log, tag)
        .where(F.col("id").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("id").agg(F.min("timestamp").alias("first_exposure"))
    ), limit=broadcast_rows)
    visits = (
        _zone_events(inputs, project_id, start, end)
        .where(F.col("created_on").isNotNull())
        .select(F.col("advertiser_id").alias("id"), "created_on")
    )
    keys = ["id"]
    if not small:
        keys = ["id", "share"]
        visits = visits.withColumn("share", F.pmod(F.xxhash64("created_on"), F.lit(VISIT_SHARES)))
        first = first.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(VISIT_SHARES - 1)).cast("array<bigint>")))
    after = visits.join(first, keys).where(F.col("created_on") >= F.col("first_exposure"))
    return after.groupBy("id", "first_exposure").agg(F.min("created_on").alias("first_visit"))


def time_to_first_visit(post: DataFrame) -> DataFrame:
    """Devices per whole days from first impression to first later visit."""
    seconds = F.unix_micros("first_visit") - F.unix_micros("first_exposure")
    days = F.floor(seconds / F.lit(86_400_000_000)).cast("int")
    counted = post.groupBy(days.alias("days")).agg(F.count(F.lit(1)).alias("devices"))
    # one row per distinct day count: a small frame
    upto = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counted.withColumn(
        "cumulative_share",
        (F.sum("devices").over(upto) / F.sum("devices").over(Window.partitionBy())).cast("double"))


def panel_match_rate_by_id_type(inputs: ReportInputs, tag: str, panel_year: int) -> DataFrame:
    """Exposed and panel-matched devices per reported id type."""
    typed = (
        A.campaign_exposures(inputs.exposure_log, tag)
        .where(F.col("id").isNotNull())
        .select(F.coalesce(F.upper("type"), F.lit("UNKNOWN")).alias("id_type"), "id")
        .distinct()
    )
    panel_ids = A.panel_year_devices(inputs.daily_device, panel_year)
    matched = typed.select("id").distinct().join(
        panel_ids.select(F.col("advertiser_id").alias("id")), "id", "left_semi")
    flagged = _flag_member(typed, "id", matched, "matched")
    return (
        flagged.groupBy("id_type")
        .agg(F.count(F.lit(1)).alias("exposed"), F.sum(F.col("matched").cast("long")).cast("bigint").alias("matched"))
        .withColumn("rate", (F.col("matched") / F.col("exposed")).cast("double"))
    )


def campaign_exposure_summary(log: DataFrame) -> DataFrame:
    """Per guid: impressions, distinct devices (null as one), placeholder rows, first/last."""
    return (
        log.where(F.col("guid").isNotNull())
        .groupBy("guid")
        .agg(
            F.count(F.lit(1)).alias("impressions"),
            (F.count_distinct("id") + F.max(F.col("id").isNull().cast("int"))).cast("bigint").alias("devices"),
            F.sum((F.col("id") == F.lit(PLACEHOLDER_ID)).cast("int")).cast("bigint").alias("placeholder_impressions"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
        .withColumn("placeholder_impressions", F.coalesce("placeholder_impressions", F.lit(0).cast("bigint")))
    )


def campaign_conversion_leaderboard(inputs: ReportInputs, project_id: int, start, end) -> DataFrame:
    """Exposed and converted devices of every campaign code for one project and window."""
    coded = (
        inputs.exposure_log.select(campaign_code(F.col("guid")).alias("campaign"), "id")
        .where(F.col("campaign").isNotNull())
        .distinct()
    )
    visitor_ids = (
        _zone_events(inputs, project_id, start, end)
        .where(F.col("advertiser_id").isNotNull())
        .select(F.col("advertiser_id").alias("id")).distinct()
    )
    flagged = _flag_member(coded, "id", visitor_ids, "converted")
    return (
        flagged.groupBy("campaign")
        .agg(F.count(F.lit(1)).alias("exposed"), F.sum(F.col("converted").cast("long")).cast("bigint").alias("converted"))
        .withColumn("rate", (F.col("converted") / F.col("exposed")).cast("double"))
    )


def campaign_overlap_matrix(log: DataFrame) -> DataFrame:
    """Devices of every two campaigns that share at least one, and how many they share.

    Device ids are shuffled once, to gather each device's campaigns.  Devices
    with the same campaigns then count as one row, so pairs are formed for the
    distinct sets of campaigns only; a campaign's own count is its pair with itself.
    """
    coded = log.select(campaign_code(F.col("guid")).alias("campaign"), "id").where("campaign is not null and id is not null")
    sets = coded.groupBy("id").agg(F.array_sort(F.collect_set("campaign")).alias("campaigns")) \
        .groupBy("campaigns").agg(F.count(F.lit(1)).alias("devices"))
    firsts = sets.select("campaigns", "devices", F.posexplode("campaigns").alias("place", "campaign_a"))
    pairs = firsts.select("campaign_a", "devices", F.explode(F.expr("slice(campaigns, place + 1, size(campaigns))")).alias("campaign_b"))
    shared = materialize(pairs.groupBy("campaign_a", "campaign_b").agg(F.sum("devices").alias("shared")))
    # One row per campaign.
    sizes = shared.where("campaign_a = campaign_b").select("campaign_a", F.col("shared").alias("devices"))
    return shared.where("campaign_a <> campaign_b") \
        .join(sizes.withColumnRenamed("devices", "devices_a"), "campaign_a") \
        .join(sizes.select(F.col("campaign_a").alias("campaign_b"), F.col("devices").alias("devices_b")), "campaign_b") \
        .select("campaign_a", "campaign_b", "devices_a", "devices_b", "shared")


def _seen_in_shared_zones(inputs: ReportInputs, zones: DataFrame, tag: str, start, end, *cols: str) -> DataFrame:
    """Distinct (key, country, id, *cols) of the window's sightings in ``shared_zones``, and whether the id is exposed."""
    polygons = broadcast_if_small(zones.select("polygon_id", "key", "country").distinct())
    seen = Z.visit_window_events(inputs.polygon_event, as_date(start), as_date(end)).join(polygons, "polygon_id") \
        .select("key", "country", F.col("advertiser_id").alias("id"), *cols).distinct()
    return _flag_member(seen, "id", _non_null_exposed(inputs, tag), "exposed")


def project_reach_matrix(inputs: ReportInputs, tag: str, start, end) -> DataFrame:
    """Zones, visitor pairs and converted devices of every project at once.

    Places, visitor pairs and converted devices are first counted by the key
    and the set of countries that they were seen in, which are few; a project
    then adds up the counts that it selects.
    """
    places, selected = Z.shared_zones(inputs.place, inputs.project)
    seen = _seen_in_shared_zones(inputs, places, tag, start, end, "os")
    # an exposed device counts once more, whatever its os
    pair, device = F.struct(F.lit("visitors").alias("what"), "os"), F.struct(F.lit("converted").alias("what"), F.lit(None).cast("tinyint").alias("os"))
    members = seen.withColumn("member", F.explode(F.when(F.col("exposed"), F.array(pair, device)).otherwise(F.array(pair)))) \
        .groupBy("key", "id", "member").agg(F.array_sort(F.collect_set("country")).alias("countries")) \
        .select("key", "countries", "member.what")
    zones = places.select("key", F.array_compact(F.array("country")).alias("countries"), F.lit("zones").alias("what"))
    counts = members.unionByName(zones).groupBy("key", "countries", "what").agg(F.count(F.lit(1)).alias("n"))
    reach = selected.join(counts, "key").where(Z.in_countries("country_ids", "countries")) \
        .groupBy("project_id").agg(*[F.sum(F.when(F.col("what") == c, F.col("n"))).alias(c) for c in ("zones", "visitors", "converted")])
    projects = inputs.project.select(F.col("id").alias("project_id")).distinct()
    return projects.join(reach, "project_id", "left").select(
        "project_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("zones", "visitors", "converted")])


def conversions_by_place(inputs: ReportInputs, tag: str, project_id: int, start, end) -> DataFrame:
    """Per zone place: distinct visitors of its polygon and how many were exposed."""
    zones = Z.conversion_zones(inputs.place, Z.fetch_criteria(inputs.project, project_id))
    polys = Z.zone_polygons(zones)
    seen = (
        Z.visit_window_events(inputs.polygon_event, as_date(start), as_date(end))
        .where(F.col("advertiser_id").isNotNull())
        .join(polys, "polygon_id", "left_semi")
        .select("polygon_id", F.col("advertiser_id").alias("id")).distinct()
    )
    flagged = _flag_member(seen, "id", _non_null_exposed(inputs, tag), "exposed")
    per_poly = flagged.groupBy("polygon_id").agg(
        F.count(F.lit(1)).alias("visitors"), F.sum(F.col("exposed").cast("long")).alias("converted"))
    return zones.join(per_poly, "polygon_id", "left").select(
        "place_id",
        F.coalesce("visitors", F.lit(0)).cast("bigint").alias("visitors"),
        F.coalesce("converted", F.lit(0)).cast("bigint").alias("converted"),
    )


def conversions_by_chain(inputs: ReportInputs, tag: str, start, end) -> DataFrame:
    """Per chain: places and exposed devices seen at any of its places in the window."""
    chain_places = inputs.place.where(F.col("chain_id").isNotNull())
    places = chain_places.groupBy("chain_id").agg(F.count(F.lit(1)).alias("places"))
    chain_polys = chain_places.select("chain_id", "polygon_id").distinct()
    exposed, small = _sized_exposed(inputs, tag)
    seen = A.members_rows(
        Z.visit_window_events(inputs.polygon_event, as_date(start), as_date(end)),
        "advertiser_id", exposed, "polygon_id", small_audience=small,
    ).withColumnRenamed("id", "advertiser_id")
    converted = (
        seen.join(chain_polys, "polygon_id").select("chain_id", "advertiser_id").distinct()
        .groupBy("chain_id").agg(F.count(F.lit(1)).alias("converted"))
    )
    return places.join(converted, "chain_id", "left").select(
        "chain_id", F.col("places").cast("bigint"),
        F.coalesce("converted", F.lit(0)).cast("bigint").alias("converted"))


def daily_converted_devices(inputs: ReportInputs, tag: str, project_id: int, start, end) -> DataFrame:
    """Per load day: zone visitors, exposed visitors and first-time exposed visitors.

    A day on which only rows without a device id were seen has no visitors, but has its row.
    """
    seen = (
        _zone_events(inputs, project_id, start, end)
        .select("d", F.col("advertiser_id").alias("id")).distinct()
    )
    flagged = _flag_member(seen, "id", _non_null_exposed(inputs, tag), "exposed")
    first_day = (
        flagged.where("exposed").groupBy("id").agg(F.min("d").alias("d"))
        .groupBy("d").agg(F.count(F.lit(1)).alias("new_converted"))
    )
    per_day = flagged.groupBy("d").agg(
        F.count("id").alias("visitors"), F.count_if("exposed").alias("converted"))
    return per_day.join(first_day, "d", "left").select(
        "d", "visitors", "converted", F.coalesce("new_converted", F.lit(0)).cast("bigint").alias("new_converted"))


def top_converting_places(inputs: ReportInputs, tag: str, project_id: int, start, end, k: int = 10) -> DataFrame:
    """The k zone places with the most converted devices (ties by place_id)."""
    ranked = (
        conversions_by_place(inputs, tag, project_id, start, end)
        .orderBy(F.col("converted").desc(), F.col("place_id").asc())
        .limit(k)
    )
    names = inputs.place.select(F.col("id").alias("place_id"), "name")
    # at most k rows remain, so the final numbering runs on a tiny frame
    order = Window.orderBy(F.col("converted").desc(), F.col("place_id").asc())
    return ranked.join(names, "place_id", "left").select(
        F.row_number().over(order).cast("int").alias("rank"), "place_id", "name", "converted")


def place_co_visitation(inputs: ReportInputs, project_id: int, start, end) -> DataFrame:
    """Other polygons visited by a project's zone visitors, with the shared share."""
    zones = Z.conversion_zones(inputs.place, Z.fetch_criteria(inputs.project, project_id))
    polys = Z.zone_polygons(zones)
    seen = (
        Z.visit_window_events(inputs.polygon_event, as_date(start), as_date(end))
        .where(F.col("advertiser_id").isNotNull() & (F.col("advertiser_id") != F.lit(PLACEHOLDER_ID)))
        .select("polygon_id", "advertiser_id").distinct()
    )
    # a device's distinct polygons are few once the placeholder id is left out
    of_device = Window.partitionBy("advertiser_id")
    return (
        _flag_member(seen, "polygon_id", polys.select(F.col("polygon_id").alias("id")), "in_zone")
        .withColumn("shared", F.max("in_zone").over(of_device))
        .where(~F.col("in_zone"))
        .groupBy("polygon_id")
        .agg(F.count_if("shared").alias("shared_visitors"), F.count(F.lit(1)).alias("visitors"))
        .where("shared_visitors > 0")
        .withColumn("share", (F.col("shared_visitors") / F.col("visitors")).cast("double"))
    )


def approx_audience_overlap(inputs: ReportInputs, tag: str, start, end, lg_k: int = 14) -> DataFrame:
    """Per project: estimated exposed and visitor counts and the exposed visitors.

    One pass over the window's sightings: devices are grouped by the key and
    the set of countries that they were seen in, with an HLL sketch and an
    exact count of the exposed ones per group.  A project merges the sketches
    and adds up the counts of the groups that it selects.
    """
    exposed = _non_null_exposed(inputs, tag)
    # one scalar: the campaign's estimate is the same for every project
    exposed_est = exposed.agg(F.hll_sketch_estimate(id_sketch("id", lg_k))).first()[0] or 0
    places, selected = Z.shared_zones(inputs.place, inputs.project)
    groups = (
        _seen_in_shared_zones(inputs, places, tag, start, end).where(F.col("id").isNotNull())
        .groupBy("key", "id", "exposed").agg(F.array_sort(F.collect_set("country")).alias("countries"))
        .groupBy("key", "countries").agg(id_sketch("id", lg_k).alias("sketch"), F.count_if("exposed").alias("overlap"))
    )
    # projects with equal criteria share one merge
    choices = selected.groupBy("key", "country_ids").agg(F.collect_set("project_id").alias("project_ids"))
    per_project = (
        choices.join(groups, "key").where(Z.in_countries("country_ids", "countries"))
        .groupBy("project_ids")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("visitors_estimate"),
             F.sum("overlap").cast("double").alias("overlap_estimate"))
        .select(F.explode("project_ids").alias("project_id"), "visitors_estimate", "overlap_estimate")
    )
    projects = inputs.project.select(F.col("id").alias("project_id")).distinct()
    return (
        projects.join(per_project, "project_id", "left")
        .select(
            "project_id",
            F.lit(float(exposed_est)).alias("exposed_estimate"),
            F.coalesce("visitors_estimate", F.lit(0.0)).alias("visitors_estimate"),
            F.coalesce("overlap_estimate", F.lit(0.0)).alias("overlap_estimate"),
        )
    )


def converted_visit_days(inputs: ReportInputs, tag: str, project_id: int, start, end) -> DataFrame:
    """Per converted device: distinct load days with a zone sighting, first and last.

    Separates one-off visitors from repeat visitors among the converted
    devices; one row per non-null member of C.
    """
    exposed, small = _sized_exposed(inputs, tag)
    seen = A.members_rows(_zone_events(inputs, project_id, start, end), "advertiser_id", exposed, "d",
                          small_audience=small)
    return (
        seen.groupBy("id")
        .agg(F.count(F.lit(1)).alias("visit_days"), F.min("d").alias("first_d"), F.max("d").alias("last_d"))
    )


# OS codes of the panel and the sightings (0 iOS, 1 Android) and their labels;
# devices with neither value recorded are reported as unknown.
OS_LABELS = ((0, "ios"), (1, "android"))
UNKNOWN_OS = "unknown"


def os_label(code) -> F.Column:
    """The label of an OS code; null for any code without one."""
    out = F.lit(None).cast("string")
    for value, label in reversed(OS_LABELS):
        out = F.when(code == F.lit(value), F.lit(label)).otherwise(out)
    return out


def campaign_report_by_os(inputs: ReportInputs, tag: str, project_id: int, start, end,
                          panel_year: int = 2020, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Exposed, matched and converted devices of one report, per device OS.

    A device's OS values are those recorded for it in the panel year or in
    any sighting of the visit window; a device seen with both counts under
    both, and one with neither counts as unknown, so every row is a funnel
    (converted and matched never exceed exposed).  Null ids are left out,
    since nothing can be recorded for them.  Every label keeps its row.

    E is written once; the panel and the sightings meet it before their
    rows are deduplicated (see ``members_rows``), so a hot id never reaches
    one task whole.  Each large table is read once: its exposed rows are
    reduced to distinct (id, os) or (id, os, polygon) tuples, written once,
    which give both the OS values and the matched or converted devices.
    The three flag joins share the key ``id``.
    """
    criteria = Z.fetch_criteria(inputs.project, project_id)
    exposed = materialize(_non_null_exposed(inputs, tag))
    exposed_b, small = broadcast_when_small(exposed, limit=broadcast_rows)
    panel = inputs.daily_device.where(F.col("year") == F.lit(panel_year).cast("smallint"))
    window = Z.visit_window_events(inputs.polygon_event, as_date(start), as_date(end))

    def exposed_rows(rows: DataFrame, *cols: str) -> DataFrame:
        return A.members_rows(rows, "advertiser_id", exposed_b, *cols, small_audience=small)

    # each feeds two branches, so it is written once rather than rescanned
    panel_seen = materialize(exposed_rows(panel, "os"))
    window_seen = materialize(exposed_rows(window, "os", "polygon_id"))
    polygons_b = broadcast_if_small(Z.zone_polygons(Z.conversion_zones(inputs.place, criteria)))
    matched = panel_seen.select("id").distinct()
    converted = window_seen.join(polygons_b, "polygon_id", "left_semi").select("id").distinct()
    os_pairs = (
        panel_seen.select("id", "os").unionByName(window_seen.select("id", "os"))
        .where(F.col("os").isin([v for v, _ in OS_LABELS]))
        .select("id", os_label(F.col("os")).alias("os")).distinct()
    )

    attributed = exposed.join(os_pairs, "id", "left").select(
        "id", F.coalesce(F.col("os"), F.lit(UNKNOWN_OS)).alias("os"))
    flagged = _flag_member(_flag_member(attributed, "id", matched, "matched"), "id", converted, "converted")
    counts = flagged.groupBy("os").agg(
        F.count(F.lit(1)).alias("exposed"),
        F.sum(F.col("matched").cast("long")).alias("matched"),
        F.sum(F.col("converted").cast("long")).alias("converted"),
    )
    labels = [label for _, label in OS_LABELS] + [UNKNOWN_OS]
    every_os = inputs.project.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(x) for x in labels])).alias("os"))
    return every_os.join(F.broadcast(counts), "os", "left").select(
        "os", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("exposed", "matched", "converted")])
