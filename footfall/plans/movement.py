"""Where devices are and how they move: passers-by and impossible jumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.geo import distance_m, geohash_centre
from footfall.functions.keys import as_date
from footfall.operators import audiences as A
from footfall.operators import zones as Z
from footfall.operators.nearby import places_within
from footfall.operators.sizing import DEFAULT_BROADCAST_ROWS, broadcast_when_small, materialize
from footfall.plans.inputs import ReportInputs

HOUR = 3_600_000_000


def place_passers_by(inputs: ReportInputs, tag: str, project_id: int, start, end, radius_m: float = 1000,
                     broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Per conversion place: exposed devices that entered it, and those that only came near.

    Near means a sighting, in any polygon or none, whose geohash centre lies at
    most ``radius_m`` from the place.  Sightings are cut down to exposed devices
    and their distinct cells before they meet the places around them.
    """
    criteria = Z.fetch_criteria(inputs.project, project_id)
    zones = Z.conversion_zones(inputs.place, criteria)
    exposed, small = broadcast_when_small(
        materialize(A.exposed_devices(inputs.exposure_log, tag).where("id is not null")), limit=broadcast_rows)
    window = Z.visit_window_events(inputs.polygon_event, as_date(start), as_date(end))
    seen = materialize(A.members_rows(window, "advertiser_id", exposed, "polygon_id", "geohash", small_audience=small))

    inside = seen.select("id", "polygon_id").distinct().join(zones, "polygon_id").select("place_id", "id", F.lit(True).alias("entered"))
    cells = seen.select("id", "geohash").distinct().withColumn("at", geohash_centre(F.col("geohash"))).select("id", "at.lat", "at.lon")
    around = inputs.place.select(F.col("id").alias("place_id"), "lat", "lon").join(zones.select("place_id"), "place_id", "left_semi")
    near = places_within(cells, around, radius_m).select("place_id", "id", F.lit(False).alias("entered"))
    counts = inside.unionByName(near).groupBy("place_id", "id").agg(F.bool_or("entered").alias("entered")) \
        .groupBy("place_id").agg(F.count_if("entered").alias("entered"), F.count_if(~F.col("entered")).alias("passed_by"))
    return zones.select("place_id").join(counts, "place_id", "left").select(
        "place_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("entered", "passed_by")])


def impossible_travel_audit(events: DataFrame, max_kmh: float = 1000, min_km: float = 50) -> DataFrame:
    """Devices whose sightings jump more than ``min_km`` at more than ``max_kmh``, or in no time.

    Steps are looked at within each hour of a device, then between the last
    sighting of an hour and the first of the next one that has any.  So a hot
    device, such as the placeholder id, is spread over many tasks.  Repeated
    deliveries (by event_id) count once; sightings without device, time or a
    valid geohash are left out.
    """
    used = events.where("advertiser_id is not null and created_on is not null and geohash is not null") \
        .select("advertiser_id", F.unix_micros("created_on").alias("at"), "event_id", "geohash").distinct() \
        .withColumn("cell", geohash_centre(F.col("geohash"))).where("cell is not null") \
        .select("advertiser_id", F.floor(F.col("at") / HOUR).alias("hour"), F.struct("at", "event_id", "cell.lat", "cell.lon").alias("here"))

    def jumped_at(here: str, before: str):
        """Time of the sighting ``here`` if the step to it was a jump, else null."""
        a, b = F.col(before), F.col(here)
        km = distance_m(a["lat"], a["lon"], b["lat"], b["lon"]) / 1000
        return F.when((km > min_km) & (km * HOUR > max_kmh * (b["at"] - a["at"])), b["at"])

    in_hour = Window.partitionBy("advertiser_id", "hour").orderBy("here")
    hours = used.withColumn("before", F.lag("here").over(in_hour)).withColumn("jump", jumped_at("here", "before")) \
        .groupBy("advertiser_id", "hour").agg(
            F.count(F.lit(1)).alias("sightings"), F.count("jump").alias("jumps"), F.min("jump").alias("first_jump"),
            F.max("jump").alias("last_jump"), F.min("here").alias("here"), F.max("here").alias("last"))
    by_hour = Window.partitionBy("advertiser_id").orderBy("hour")
    linked = hours.withColumn("before", F.lag("last").over(by_hour)).withColumn("jump", jumped_at("here", "before"))
    devices = linked.groupBy("advertiser_id").agg(
        F.sum("sightings").alias("sightings"), (F.sum("jumps") + F.count("jump")).alias("jumps"),
        F.min(F.least("first_jump", "jump")).alias("first_jump"), F.max(F.greatest("last_jump", "jump")).alias("last_jump"))
    return devices.where("jumps > 0").select(
        "advertiser_id", "sightings", "jumps", *[F.timestamp_micros(c).alias(c) for c in ("first_jump", "last_jump")])
