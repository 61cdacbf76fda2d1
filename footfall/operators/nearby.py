"""Joining sightings with the places around them."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.geo import EARTH_RADIUS_M, distance_m

# Cells are at least this many degrees high, so a tiny radius needs no huge numbers.
MIN_CELL = 1e-3


def _columns_of(band: Column, height: float) -> Column:
    """Number of cells in a band of latitude: about as wide as high, fewer towards the poles."""
    south = band * height - 90
    narrow = F.least(F.cos(F.radians(south)), F.cos(F.radians(south + height)))
    return F.greatest(F.floor(narrow * (360 / height)), F.lit(1))


def _column_at(lon: Column, columns: Column) -> Column:
    return F.floor((lon + 180) / 360 * columns)


def places_within(points: DataFrame, places: DataFrame, radius_m: float) -> DataFrame:
    """Each row of ``points`` with every place at most ``radius_m`` away, as place_id.

    Both sides have columns lat and lon.  The sphere is cut into bands of
    latitude and these into cells, none lower than the radius.  A place is
    listed under the few cells that its circle touches and a point has one
    cell, so points meet only places nearby, across the 180th meridian and
    around the poles as well.  Null or impossible coordinates are near nothing.
    """
    reach = math.degrees(radius_m / EARTH_RADIUS_M) * (1 + 1e-9) + 1e-9
    height = max(reach, MIN_CELL)
    last_band = math.floor(180 / height)

    def band_at(lat: Column) -> Column:
        return F.least(F.greatest(F.floor((lat + 90) / height), F.lit(0)), F.lit(last_band))

    around = F.cos(F.radians("lat"))
    over_pole = F.abs("lat") + reach >= 90
    # How far east and west the circle extends, in degrees.
    side = F.when(over_pole, 180.0).otherwise(F.degrees(F.asin(F.least(math.sin(math.radians(min(reach, 90))) / around, F.lit(1.0)))) + 1e-9)
    circles = places.where("abs(lat) <= 90 and abs(lon) <= 180").select(
        "place_id", F.col("lat").alias("place_lat"), F.col("lon").alias("place_lon"), side.alias("side"),
        F.explode(F.sequence(band_at(F.col("lat") - reach), band_at(F.col("lat") + reach))).alias("band"))
    columns = _columns_of(F.col("band"), height)
    west = _column_at(F.col("place_lon") - F.col("side"), columns)
    east = F.least(_column_at(F.col("place_lon") + F.col("side"), columns), west + columns - 1)
    listed = circles.select("place_id", "place_lat", "place_lon", "band", columns.alias("columns"), F.explode(F.sequence(west, east)).alias("column")) \
        .withColumn("column", F.pmod("column", "columns")).drop("columns")
    placed = points.where("lat is not null").withColumn("band", band_at(F.col("lat"))) \
        .withColumn("column", F.pmod(_column_at(F.col("lon"), _columns_of(F.col("band"), height)), _columns_of(F.col("band"), height)))
    near = distance_m(F.col("lat"), F.col("lon"), F.col("place_lat"), F.col("place_lon")) <= radius_m
    return placed.join(listed, ["band", "column"]).where(near).select(*points.columns, "place_id")
