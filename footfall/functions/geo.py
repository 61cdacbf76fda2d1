"""Positions of geohash cells and distances on a sphere."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000
# Digits of a geohash, smallest first.
GEOHASH_DIGITS = "0123456789bcdefghjkmnpqrstuvwxyz"


def geohash_centre(geohash: Column) -> Column:
    """Centre of a geohash cell as (lat, lon); null for a null, empty or malformed geohash.

    The five bits of a character halve longitude and latitude in turn, so the
    axis that comes first gets three of them, and the other axis is first for
    the next character.  ``low`` is a cell's edge and ``width`` its extent.
    """
    def axis(low: Column, width: Column) -> Column:
        return F.struct(low.cast("double").alias("low"), width.cast("double").alias("width"))

    def narrowed(old: Column, part: Column, parts: int) -> Column:
        width = old["width"] / parts
        return axis(old["low"] + part * width, width)

    def read(cell: Column, i: Column) -> Column:
        digit = F.call_function("instr", F.lit(GEOHASH_DIGITS), geohash.substr(i, F.lit(1))) - 1
        three = F.shiftright(digit, 2).bitwiseAND(4) + F.shiftright(digit, 1).bitwiseAND(2) + digit.bitwiseAND(1)
        two = F.shiftright(digit, 2).bitwiseAND(2) + F.shiftright(digit, 1).bitwiseAND(1)
        return F.struct(narrowed(cell["then"], two, 4).alias("first"), narrowed(cell["first"], three, 8).alias("then"))

    def centre(cell: Column) -> Column:
        first, then = (cell[c]["low"] + cell[c]["width"] / 2 for c in ("first", "then"))
        even = F.length(geohash) % 2 == 0
        return F.struct(F.when(even, then).otherwise(first).alias("lat"), F.when(even, first).otherwise(then).alias("lon"))

    world = F.struct(axis(F.lit(-180), F.lit(360)).alias("first"), axis(F.lit(-90), F.lit(180)).alias("then"))
    return F.when(geohash.rlike(f"\\A[{GEOHASH_DIGITS}]+\\z"),
                  F.aggregate(F.sequence(F.lit(1), F.length(geohash)), world, read, centre))


def distance_m(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance in metres between two places given in degrees."""
    north, east = F.sin(F.radians(other_lat - lat) / 2), F.sin(F.radians(other_lon - lon) / 2)
    half = F.sqrt(north * north + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * east * east)
    return 2 * EARTH_RADIUS_M * F.asin(F.least(half, F.lit(1.0)))
