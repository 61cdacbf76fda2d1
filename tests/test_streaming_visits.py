"""Visits of a live feed: made-up sightings delivered in pieces, late, twice and after a stop."""

import datetime as dt
import os
import random
import uuid

import pytest

from footfall.plans.visits import visit_sessions
from footfall.sources import schemas as S
from footfall.streaming import visits as V
from footfall.streaming.runner import read_folder_stream
from tests.fixtures import frame
from tests.rows import bag

NOON = dt.datetime(2020, 3, 1, 12)


def at(minutes: float) -> dt.datetime:
    return NOON + dt.timedelta(minutes=minutes)


class Feed:
    def __init__(self, spark, scratch):
        self.spark, self.root = spark, os.path.join(scratch, f"visits-{uuid.uuid4().hex[:8]}")

    def deliver(self, rows):
        frame(self.spark, S.POLYGON_EVENT, [
            {"advertiser_id": i, "polygon_id": p, "created_on": t, "event_id": e, "d": "20200301"} for i, p, t, e in rows]) \
            .coalesce(1).write.mode("append").parquet(f"{self.root}/feed")

    def run(self):
        V.run_visits(read_folder_stream(self.spark, f"{self.root}/feed", S.POLYGON_EVENT), f"{self.root}/out", f"{self.root}/progress")

    def finished(self):
        return bag(V.read_finished_visits(self.spark, f"{self.root}/out").collect())

    def visits(self):
        return bag(V.read_visits(self.spark, f"{self.root}/out").collect())


def test_finished_visits_are_handed_out_and_replaced_by_late_sightings(spark, scratch):
    feed, days = Feed(spark, scratch), 1440
    feed.deliver([("a", 1, at(0), 1), ("a", 1, at(50), 2), (None, 1, at(0), 3)])
    feed.run()
    assert feed.finished() == [] and len(feed.visits()) == 2
    feed.deliver([("b", 1, at(10 * days + 20), 4), ("a", 1, at(0), 1)])
    feed.run()
    assert feed.finished() == bag([("a", 1, at(0), at(0), 1, 0)])
    # A late sighting joins a visit already handed out with one that still waits.
    feed.deliver([("a", 1, at(25), 5), ("b", 1, at(10 * days + 60), 6)])
    feed.run()
    assert feed.finished() == bag([("a", 1, at(0), at(50), 3, 3000)])
    assert feed.visits() == bag([("a", 1, at(0), at(50), 3, 3000), ("b", 1, at(10 * days + 20), at(10 * days + 20), 1, 0),
                                 ("b", 1, at(10 * days + 60), at(10 * days + 60), 1, 0)])


def test_of_sightings_only_ids_are_stored(spark, scratch):
    feed = Feed(spark, scratch)
    feed.deliver([("a", 1, at(0), 1), ("a", 1, at(10), 2), ("a", 1, at(10), 2)])
    feed.run()
    stored = spark.read.parquet(f"{feed.root}/out/sightings")
    assert set(stored.columns) == {"event_id", "day", "batch_id"} and stored.count() == 2


def test_any_order_and_a_stop_within_a_batch_end_with_the_visits_of_the_table(spark, scratch, monkeypatch):
    rng, feed = random.Random(3), Feed(spark, scratch)
    rows = [(rng.choice("ab"), rng.choice([1, 2]), at(rng.randrange(0, 30_000, 7)), n) for n in range(900)]
    rows += rng.sample(rows, 100)
    rng.shuffle(rows)
    hand_out = V._hand_out
    for i in range(4):
        feed.deliver(rows[i * 250:(i + 1) * 250])
        if i == 2:
            def stop(*_):
                raise RuntimeError("stopped for the test")
            monkeypatch.setattr(V, "_hand_out", stop)
            with pytest.raises(Exception, match="stopped for the test"):
                feed.run()
            monkeypatch.setattr(V, "_hand_out", hand_out)
        feed.run()
    table = spark.read.schema(S.POLYGON_EVENT).parquet(f"{feed.root}/feed")
    want = visit_sessions(table)
    assert feed.visits() == bag(want.collect())
    newest = max(t for _, _, t, _ in rows)
    assert feed.finished() == bag(r for r in want.collect() if r.visit_end <= newest - dt.timedelta(days=10))
