"""Set-based operators checked against direct Python computations."""

import datetime as dt
import random

from footfall.operators.graph import household_components, k_hop_reach
from footfall.operators.ranges import range_adjacent_join, range_days, range_overlap_join
from footfall.sources import schemas as S
from tests.fixtures import frame

RANGES_DDL = "request_id bigint, project_id bigint, date_from date, date_to date"


def _random_ranges(seed=3, n=120):
    rnd = random.Random(seed)
    base = dt.date(2020, 1, 1)
    rows = []
    for i in range(n):
        lo = base + dt.timedelta(days=rnd.randint(0, 200))
        hi = lo + dt.timedelta(days=rnd.randint(-5, 70))  # some reversed
        rows.append((i, rnd.randint(1, 4), lo, hi))
    rows.append((n, 1, None, base))
    return rows


def _days(lo, hi):
    if lo is None or hi is None or lo > hi:
        return set()
    return {lo + dt.timedelta(days=k) for k in range((hi - lo).days + 1)}


def test_range_days_matches_python(spark):
    rows = _random_ranges()
    got = sorted((r.request_id, r.day) for r in range_days(spark.createDataFrame(rows, RANGES_DDL)).collect())
    want = sorted((i, d) for i, _, lo, hi in rows for d in _days(lo, hi))
    assert got == want


def test_overlap_join_equals_shared_days(spark):
    rows = _random_ranges()
    got = {(r.project_id, r.request_a, r.request_b, r.overlap_days)
           for r in range_overlap_join(spark.createDataFrame(rows, RANGES_DDL)).collect()}
    want = set()
    for a in rows:
        for b in rows:
            if a[1] == b[1] and a[0] < b[0]:
                shared = _days(a[2], a[3]) & _days(b[2], b[3])
                if shared:
                    want.add((a[1], a[0], b[0], len(shared)))
    assert got == want


def test_adjacent_join_matches_python(spark):
    rows = _random_ranges(seed=5, n=200)
    got = {(r.project_id, r.request_a, r.request_b, r.a_first)
           for r in range_adjacent_join(spark.createDataFrame(rows, RANGES_DDL)).collect()}
    one = dt.timedelta(days=1)
    want = set()
    for a in rows:
        for b in rows:
            if a[1] == b[1] and a[0] < b[0] and None not in (a[2], a[3], b[2], b[3]):
                a_first = b[2] == a[3] + one
                if a_first or a[2] == b[3] + one:
                    want.add((a[1], a[0], b[0], a_first))
    assert got == want


def _edges(spark, pairs):
    return frame(spark, S.HOUSEHOLD_EDGE, [{"maid": m, "other_maid": o} for m, o in pairs])


def test_components_match_union_find(spark):
    rnd = random.Random(2)
    nodes = [f"d{i:03d}" for i in range(80)]
    pairs = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(60)]
    pairs += [("lonely", None), ("00000000-0000-0000-0000-000000000000", "d001"), ("d005", "d005")]
    got = {r.id: (r.component, r.size) for r in household_components(_edges(spark, pairs)).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for m, o in pairs:
        for v in (m, o):
            if v and not v.startswith("0000"):
                find(v)
        if m and o and not m.startswith("0000") and not o.startswith("0000"):
            ra, rb = find(m), find(o)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in parent:
        groups.setdefault(find(v), []).append(v)
    want = {v: (min(g), len(g)) for g in groups.values() for v in g}
    assert got == want


def test_k_hop_reach_matches_bfs(spark):
    pairs = [("s", "a"), ("a", "b"), ("b", "c"), ("c", "d"), ("x", "s"), ("s", None), ("a", "s")]
    seeds = spark.createDataFrame([("s",), (None,)], "id string")
    for k in range(4):
        got = {(r.id, r.hop) for r in k_hop_reach(seeds, _edges(spark, pairs), k).collect()}
        want = {(v, h) for h, v in enumerate(["s", "a", "b", "c", "d"]) if h <= k}
        assert got == want
