"""Ad sites and frequent routes against plain searches, on made-up sightings."""

import datetime as dt
import itertools
import random

import pytest

from footfall.functions.keys import PLACEHOLDER_ID
from footfall.plans import sites
from footfall.plans.inputs import ReportInputs
from footfall.sources import schemas as S
from tests.fixtures import frame
from tests.rows import bag

NOON = dt.datetime(2020, 3, 1, 12)
YEAR = ("2020-01-01", "2020-12-31")


def sightings(spark, rows):
    return frame(spark, S.POLYGON_EVENT, [
        {"advertiser_id": i, "polygon_id": p, "event_id": n, "d": d, "created_on": None if t is None else NOON + dt.timedelta(minutes=t)}
        for n, (i, p, t, d) in enumerate(rows)])


def follows(history, sequence) -> bool:
    done = -1
    for place in sequence:
        later = [t for p, t in history if p == place and t > done]
        if not later:
            return False
        done = min(later)
    return True


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_frequent_sequences_equal_a_plain_search(spark, broadcast_rows):
    rng = random.Random(5)
    # Few different minutes, so that a device is often in several places at once.
    rows = [(f"d{rng.randrange(12)}", rng.choice([1, 1, 2, 3, 4]), rng.randrange(9), "20200301") for _ in range(70)]
    histories = {i: [(p, t) for j, p, t, _ in rows if j == i] for i, *_ in rows}
    odd = [(None, 1, 0, "20200301"), ("d0", None, 8, "20200301"), ("d0", 4, None, "20200301"), ("new", 1, 0, "20210101")]
    odd += [(PLACEHOLDER_ID, p, p, "20200301") for p in range(5)] + rows[:9]
    want, n = [], len(histories)
    for length in range(2, 9):
        for s in itertools.product([1, 2, 3, 4], repeat=length):
            if all(a != b for a, b in itertools.pairwise(s)):
                count = sum(follows(h, s) for h in histories.values())
                if count * 100 >= 25 * n:
                    want.append((s, count, count / n))
    assert max(len(s) for s, *_ in want) in range(3, 8)
    found = sites.frequent_place_sequences(sightings(spark, rows + odd), *YEAR, min_percent=25, broadcast_rows=broadcast_rows)
    assert bag(found.collect()) == bag(want)


def test_no_sightings_have_no_sequences(spark):
    assert sites.frequent_place_sequences(sightings(spark, []), *YEAR).collect() == []


def inputs(spark, rows):
    place = [{"id": 1, "polygon_id": 100, "chain_id": 7, "source": "v"}, {"id": 2, "polygon_id": 1, "source": "v"}]
    return ReportInputs(frame(spark, S.EXPOSURE_LOG, []), frame(spark, S.DAILY_DEVICE, []), frame(spark, S.PLACE, place),
                        sightings(spark, rows), frame(spark, S.HOUSEHOLD_EDGE, []), frame(spark, S.PROJECT, [{"id": 1, "chain_id": 7}]))


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_each_site_adds_the_most_visitors(spark, broadcast_rows):
    rng, day = random.Random(6), "20200301"
    rows = [(f"v{i}", 100, 0, day) for i in range(30)]
    rows += [(f"v{rng.randrange(40)}", rng.randrange(1, 9), 0, day) for _ in range(90)]
    rows += [(None, 100, 0, day), (None, 1, 0, day), ("v1", None, 0, day), ("v1", 50, 0, "20210101")]
    reach = {p: {i for i, q, _, d in rows if q == p and i and int(i[1:]) < 30} for p in range(1, 9)}
    want, met = [], set()
    while any(r - met for r in reach.values()):
        best = min(reach, key=lambda p: (-len(reach[p] - met), p))
        new = len(reach[best] - met)
        met |= reach[best]
        want.append((len(want) + 1, best, len(reach[best]), new, len(met)))
    found = sites.ad_site_selection(inputs(spark, rows), 1, *YEAR, k=10, broadcast_rows=broadcast_rows)
    assert len(want) > 3 and bag(found.collect()) == bag(want)
    assert bag(sites.ad_site_selection(inputs(spark, rows), 1, *YEAR, k=2).collect()) == bag(want[:2])
