"""Projects, conversion zones (Z) and zone visitors (V).

A project selects places by three lists (place ids, chains, countries).
The lists intersect; an empty list is no constraint, so a project without
criteria selects every place.  Comparison is exact.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.sources.readers import load_day_between

# Beyond this many listed place ids, filter with a semi-join instead of IN.
MAX_INLINE_IDS = 10_000


def project_lookup(projects: DataFrame, project_id: int) -> DataFrame:
    """The project row with ``project_id``, criteria renamed and kept as stored."""
    return projects.where(F.col("id") == F.lit(project_id)).select(
        F.col("id").cast("bigint").alias("project_id"),
        F.col("chain_id").cast("bigint").alias("chain_id"),
        F.col("place_ids").cast("array<bigint>").alias("place_ids"),
        F.col("country_id").cast("array<string>").alias("country_ids"),
    )


def _clean_list(col: Column) -> Column:
    """Distinct non-null elements, sorted; empty when the list is null."""
    return F.array_sort(F.array_distinct(F.filter(F.coalesce(col, F.array()), lambda x: x.isNotNull())))


def project_criteria(projects: DataFrame) -> DataFrame:
    """Each project's three criteria lists; an empty list means no constraint."""
    return projects.select(
        F.col("id").cast("bigint").alias("project_id"),
        _clean_list(F.col("place_ids").cast("array<bigint>")).alias("place_ids"),
        F.when(F.col("chain_id").isNotNull(), F.array(F.col("chain_id").cast("bigint")))
        .otherwise(F.array().cast("array<bigint>"))
        .alias("chain_ids"),
        _clean_list(F.col("country_id").cast("array<string>")).alias("country_ids"),
    )


@dataclass(frozen=True)
class Criteria:
    """One project's criteria, fetched to the driver to build literal filters."""

    project_id: int
    place_ids: tuple[int, ...]
    chain_ids: tuple[int, ...]
    country_ids: tuple[str, ...]


def fetch_criteria(projects: DataFrame, project_id: int) -> Criteria:
    """Read one project's criteria; an unknown project is an error.

    Failing here keeps an unknown project from ever meaning "every place".
    """
    rows = project_criteria(projects.where(F.col("id") == F.lit(project_id))).take(1)
    if not rows:
        raise LookupError(f"unknown project {project_id}")
    row = rows[0]
    return Criteria(row.project_id, tuple(row.place_ids), tuple(row.chain_ids), tuple(row.country_ids))


def places_by_ids(places: DataFrame, place_ids) -> DataFrame:
    """Places whose id is listed; a long list is applied as a semi-join."""
    ids = list(place_ids)
    if len(ids) <= MAX_INLINE_IDS:
        return places.where(F.col("id").isin(ids))
    listed = places.sparkSession.createDataFrame([(i,) for i in ids], "listed_id bigint")
    return places.join(listed, places["id"] == listed["listed_id"], "left_semi")


def places_by_chains(places: DataFrame, chain_ids) -> DataFrame:
    """Places of the listed chains; a null chain never matches."""
    return places.where(F.col("chain_id").isin(list(chain_ids)))


def places_by_countries(places: DataFrame, country_ids) -> DataFrame:
    """Places whose country equals a listed code exactly (no trimming or case folding)."""
    return places.where(F.col("country").isin(list(country_ids)))


def conversion_zones(places: DataFrame, criteria: Criteria) -> DataFrame:
    """Z: (place_id, polygon_id) of the places passing every non-empty list.

    An empty list adds no filter (``isin([])`` would select nothing).
    Places sharing a polygon each keep their row.
    """
    df = places
    if criteria.place_ids:
        df = places_by_ids(df, criteria.place_ids)
    if criteria.chain_ids:
        df = places_by_chains(df, criteria.chain_ids)
    if criteria.country_ids:
        df = places_by_countries(df, criteria.country_ids)
    return df.select(F.col("id").alias("place_id"), "polygon_id")


def zone_catalog(places: DataFrame, projects: DataFrame) -> DataFrame:
    """Conversion zones of every project at once, without a cross join.

    Each project is routed by one driving criterion (place list, else chain,
    else country list, else "all") and each place exposes one key per
    criterion, so the pairing is an equi-join on (kind, key); the remaining
    lists are then checked per row.  The "all" key yields exactly the rows a
    project without criteria requires.
    Columns: project_id, place_id, polygon_id, chain_id, country.
    """
    crit = project_criteria(projects)
    kind = (
        F.when(F.size("place_ids") > 0, F.lit("place"))
        .when(F.size("chain_ids") > 0, F.lit("chain"))
        .when(F.size("country_ids") > 0, F.lit("country"))
        .otherwise(F.lit("all"))
    )
    keys = (
        F.when(kind == "place", F.transform("place_ids", lambda x: x.cast("string")))
        .when(kind == "chain", F.transform("chain_ids", lambda x: x.cast("string")))
        .when(kind == "country", F.col("country_ids"))
        .otherwise(F.array(F.lit("")))
    )
    project_keys = crit.select(
        "project_id", "place_ids", "chain_ids", "country_ids",
        kind.alias("kind"), F.explode(keys).alias("key"),
    )
    place_keys = places.select(
        F.col("id").alias("place_id"), "polygon_id", "chain_id", "country",
        F.explode(F.array(
            F.struct(F.lit("place").alias("kind"), F.col("id").cast("string").alias("key")),
            F.struct(F.lit("chain").alias("kind"), F.col("chain_id").cast("string").alias("key")),
            F.struct(F.lit("country").alias("kind"), F.col("country").alias("key")),
            F.struct(F.lit("all").alias("kind"), F.lit("").alias("key")),
        )).alias("k"),
    ).select("place_id", "polygon_id", "chain_id", "country", "k.kind", "k.key").where(F.col("key").isNotNull())
    joined = place_keys.join(project_keys, ["kind", "key"])
    ok = (
        ((F.size("place_ids") == 0) | F.array_contains("place_ids", F.col("place_id")))
        & ((F.size("chain_ids") == 0) | F.coalesce(F.array_contains("chain_ids", F.col("chain_id")), F.lit(False)))
        & ((F.size("country_ids") == 0) | F.coalesce(F.array_contains("country_ids", F.col("country")), F.lit(False)))
    )
    return joined.where(ok).select("project_id", "place_id", "polygon_id", "chain_id", "country")


def shared_zones(places: DataFrame, projects: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Conversion zones of every project, held once for all projects that share them.

    A catalog of all projects grows with projects times places, as a project
    without a place list may select most places.  Here a place is filed under
    a few keys instead: one for all places, its chain, and each project that
    lists it.  A project selects the places of one key, narrowed to its
    countries unless it names none.

    Returns the places (key, place_id, polygon_id, country) and what each
    project selects (project_id, key, country_ids).
    """
    crit = project_criteria(projects)
    listing = F.size("place_ids") > 0
    selected = crit.select(
        "project_id",
        F.when(listing, F.concat(F.lit("project "), F.col("project_id")))
        .when(F.size("chain_ids") > 0, F.concat(F.lit("chain "), F.element_at("chain_ids", 1)))
        .otherwise(F.lit("all")).alias("key"),
        # a listed place is filed under the project only if it passes the other criteria too
        F.when(listing, F.array().cast("array<string>")).otherwise(F.col("country_ids")).alias("country_ids"))
    listed = zone_catalog(places, projects.where(F.size(_clean_list(F.col("place_ids").cast("array<bigint>"))) > 0)).select(
        F.concat(F.lit("project "), F.col("project_id")).alias("key"), "place_id", "polygon_id",
        F.lit(None).cast("string").alias("country"))
    keys = F.array(F.lit("all"), F.concat(F.lit("chain "), F.col("chain_id")))
    filed = places.select(F.explode(keys).alias("key"), F.col("id").alias("place_id"), "polygon_id", "country") \
        .join(selected.select("key").distinct(), "key", "left_semi")
    return filed.unionByName(listed), selected


def in_countries(country_ids: str, countries: str) -> Column:
    """Whether a selection by ``country_ids`` takes what was seen in ``countries``; an empty list takes all."""
    return (F.size(country_ids) == 0) | F.arrays_overlap(country_ids, countries)


def visit_window_events(events: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Sightings whose load day ``d`` lies in ``start..end``; reversed keeps nothing."""
    return events.where(load_day_between(start, end))


def zone_visits(window_events: DataFrame, zones: DataFrame) -> DataFrame:
    """Each in-window sighting paired with every zone place of its polygon."""
    z = zones.select("place_id", F.col("polygon_id").alias("_zone_polygon"))
    return window_events.join(z, window_events["polygon_id"] == z["_zone_polygon"]).select(
        "place_id", "polygon_id", "event_id", "advertiser_id", "os", "d", "created_on"
    )


def zone_polygons(zones: DataFrame) -> DataFrame:
    """Distinct polygons of a zone set."""
    return zones.select("polygon_id").distinct()


def zone_visitors(window_events: DataFrame, zones: DataFrame) -> DataFrame:
    """V: distinct (advertiser_id, os) seen in a zone polygon.

    A semi-join on the distinct zone polygons, so places sharing a polygon
    never multiply sightings; nulls form their own values.
    """
    polys = zone_polygons(zones).withColumnRenamed("polygon_id", "_zone_polygon")
    return (
        window_events.join(polys, window_events["polygon_id"] == polys["_zone_polygon"], "left_semi")
        .select("advertiser_id", "os")
        .distinct()
    )
