"""Positions, passers-by and impossible jumps, on made-up sightings and by brute force."""

import datetime as dt
import math
import random

from footfall.functions.geo import GEOHASH_DIGITS, geohash_centre
from footfall.operators.nearby import places_within
from footfall.plans import movement
from footfall.plans.inputs import ReportInputs
from footfall.sources import schemas as S
from tests.fixtures import frame
from tests.rows import bag

NOON = dt.datetime(2020, 3, 1, 12)


def centre(geohash: str) -> tuple[float, float]:
    """(lat, lon) by halving the world bit by bit."""
    sides, axis = [[-180.0, 180.0], [-90.0, 90.0]], 0
    for c in geohash:
        for bit in f"{GEOHASH_DIGITS.index(c):05b}":
            sides[axis][bit == "0"] = sum(sides[axis]) / 2
            axis = 1 - axis
    return sum(sides[1]) / 2, sum(sides[0]) / 2


def metres(a, b) -> float:
    (p, x), (q, y) = (map(math.radians, place) for place in (a, b))
    half = math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((x - y) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(half)))


def test_geohash_centres(spark):
    rng = random.Random(1)
    good = ["".join(rng.choices(GEOHASH_DIGITS, k=n)) for n in range(1, 13) for _ in range(5)]
    df = spark.createDataFrame([(g,) for g in [*good, None, "", "9a", "9Q", "9q\n", " 9q"]], "g string")
    found = df.select("g", geohash_centre(df.g).alias("at")).collect()
    assert {r.g: tuple(r["at"]) for r in found if r["at"]} == {g: centre(g) for g in good}


def test_places_within_equals_comparing_all(spark):
    rng = random.Random(2)
    # Places and points crowd around the 180th meridian, both poles and the equator.
    spots = [(0, 180), (0, 0), (90, 0), (-89.9, 50), (60, -180), (45, 7)]
    def some(n):
        near = [rng.choice(spots) for _ in range(n)]
        moved = [(lat + rng.gauss(0, .5), lon + rng.gauss(0, .5 if abs(lat) < 80 else 90)) for lat, lon in near]
        return [(max(-90.0, min(90.0, lat)), (lon + 180) % 360 - 180) for lat, lon in moved]
    places, points = some(60), some(300)
    p = spark.createDataFrame([(i, *x) for i, x in enumerate(places)] + [(-1, None, 0.0), (-2, 0.0, None)], "place_id long, lat double, lon double")
    q = spark.createDataFrame([(i, *x) for i, x in enumerate(points)] + [(-1, None, None)], "n long, lat double, lon double")
    for radius in (0, 1000, 40_000, 3_000_000, 30_000_000):
        want = {(i, j) for i, x in enumerate(points) for j, y in enumerate(places) if metres(x, y) <= radius}
        found = [(r.n, r.place_id) for r in places_within(q, p, radius).collect()]
        assert len(found) == len(set(found)) and set(found) == want, radius


def sightings(spark, rows):
    return frame(spark, S.POLYGON_EVENT, [
        {"advertiser_id": i, "polygon_id": p, "geohash": g, "created_on": t, "event_id": e, "d": "20200301"} for i, p, g, t, e in rows])


def test_passers_by_came_near_and_did_not_enter(spark):
    here, lat, lon = "9q8yyk8yt", *centre("9q8yyk8yt")
    place = [{"id": 1, "polygon_id": 1, "lat": lat, "lon": lon, "source": "v"}, {"id": 2, "polygon_id": 2, "lat": None, "lon": lon, "source": "v"},
             {"id": 3, "polygon_id": 3, "lat": lat + .02, "lon": lon, "source": "v"}]
    events = [("a", 1, None, NOON, 1), ("a", 3, here, NOON, 2), ("b", None, here, NOON, 3), ("b", None, here, NOON, 3),
              ("c", 9, "9q8yyk8", None, 4), ("d", None, "u0", NOON, 5), ("unexposed", None, here, NOON, 6), (None, 1, here, NOON, 7)]
    log = [{"id": i, "guid": "tag"} for i in ["a", "b", "c", "d", None]]
    inputs = ReportInputs(frame(spark, S.EXPOSURE_LOG, log), frame(spark, S.DAILY_DEVICE, []), frame(spark, S.PLACE, place),
                          sightings(spark, events), frame(spark, S.HOUSEHOLD_EDGE, []), frame(spark, S.PROJECT, [{"id": 1}]))
    window = ("2020-01-01", "2020-12-31")
    for limit in (0, 100):
        found = movement.place_passers_by(inputs, "tag", 1, *window, broadcast_rows=limit)
        assert bag(found.collect()) == bag([(1, 1, 2), (2, 0, 0), (3, 1, 0)])
    assert bag(movement.place_passers_by(inputs, "tag", 1, *window, radius_m=3000).collect()) == bag([(1, 1, 2), (2, 0, 0), (3, 1, 2)])


def test_jumps_within_and_between_hours(spark):
    at = lambda minutes: NOON + dt.timedelta(minutes=minutes)
    paris, berlin = "u09tvw0", "u33dc00"  # 880 km apart
    rows = [("a", 1, paris, at(0), 1), ("a", 1, berlin, at(50), 2), ("a", 1, berlin, at(50), 2), ("a", 1, paris, at(70), 3),
            ("slow", 1, paris, at(0), 4), ("slow", 1, berlin, at(60), 5), ("tie", 1, paris, at(0), 6), ("tie", 1, berlin, at(0), 7),
            ("gap", 1, paris, at(0), 8), ("gap", 1, None, at(1), 9), ("gap", 1, "aa", at(2), 10), ("gap", 1, berlin, None, 11),
            (None, 1, paris, at(0), 12), (None, 1, berlin, at(0), 13)]
    found = movement.impossible_travel_audit(sightings(spark, rows[::-1]))
    assert bag(found.collect()) == bag([("a", 3, 2, at(50), at(70)), ("tie", 2, 1, at(0), at(0))])
