"""Small hand-made input tables with the awkward cases the jobs must handle.

All ids and tags are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.plans.inputs import ReportInputs
from footfall.sources import schemas as S

TS = dt.datetime(2020, 3, 1, 12, 0, 0)


def frame(spark: SparkSession, schema, rows: list[dict]) -> DataFrame:
    """A DataFrame of ``schema`` whose unspecified columns are null."""
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def edge_case_inputs(spark: SparkSession) -> ReportInputs:
    log = frame(spark, S.EXPOSURE_LOG, [
        {"timestamp": TS, "id": i, "guid": g}
        for i, g in [("a", "c1"), ("a", "c1"), ("b", "x-c1-y"), ("c", "c10"), ("d", "c1"),
                     (None, "c1"), ("e", "C1"), ("f", None)]
    ])
    panel = frame(spark, S.DAILY_DEVICE, [
        {"advertiser_id": i, "year": y, "month": 1, "day": 1}
        for i, y in [("a", 2020), ("a", 2020), ("b", 2020), ("c", 2019), ("D", 2020), ("e", 2020), (None, 2020)]
    ])
    place = frame(spark, S.PLACE, [
        {"id": i, "polygon_id": p, "chain_id": c, "country": k, "source": "vendor"}
        for i, p, c, k in [(1, 10, 7, "US"), (2, 10, 7, "US"), (3, 20, 7, "CA"), (4, 30, 8, "US"), (5, 40, None, "US")]
    ])
    events = frame(spark, S.POLYGON_EVENT, [
        {"advertiser_id": a, "os": o, "polygon_id": p, "d": d, "event_id": n,
         "created_on": dt.datetime.strptime(d, "%Y%m%d")}
        for n, (a, o, p, d) in enumerate([
            ("a", 0, 10, "20200101"), ("a", 1, 10, "20200115"), ("c", 0, 20, "20200131"),
            ("b", 0, 10, "20200201"), ("b", 0, 10, "20191231"), ("d", 0, 30, "20200110"),
            ("z", 0, 10, "20200110"), (None, 0, 10, "20200110")])
    ])
    edges = frame(spark, S.HOUSEHOLD_EDGE, [
        {"maid": m, "other_maid": o}
        for m, o in [("a", "b"), ("a", "h1"), ("a", "h1"), ("b", "h2"), ("b", "h4"), ("b", "h5"),
                     ("h1", "h3"), ("c", None), ("q", "a")]
    ])
    projects = frame(spark, S.PROJECT, [
        {"id": 1, "chain_id": 7},
        {"id": 2},
        {"id": 3, "chain_id": 7, "country_id": ["US"]},
        {"id": 4, "chain_id": 7, "place_ids": [4]},
    ])
    return ReportInputs(log, panel, place, events, edges, projects)


WINDOW = (dt.date(2020, 1, 1), dt.date(2020, 1, 31))

# project id -> (zone place ids, |V|, C, H(C)) worked out by hand
EXPECTED = {
    1: ({1, 2, 3}, 5, {"a", "c"}, {"a", "b", "c", "h1", None}),
    2: ({1, 2, 3, 4, 5}, 6, {"a", "c", "d"}, {"a", "b", "c", "d", "h1", None}),
    3: ({1, 2}, 4, {"a"}, {"a", "b", "h1"}),
    4: (set(), 0, set(), set()),
}
EXPOSED = {"a", "b", "c", "d", None}
MATCHED = {"a", "b"}
MATCHED_HOUSEHOLD = {"a", "b", "h1", "h2", "h4", "h5"}


def ids(df: DataFrame) -> set:
    return {r[0] for r in df.collect()}


def shifted_exposures(inputs: ReportInputs) -> ReportInputs:
    """The same inputs with every impression a year later (exposure time is ignored)."""
    log = inputs.exposure_log.withColumn("timestamp", F.col("timestamp") + F.expr("INTERVAL 365 DAYS"))
    return ReportInputs(log, inputs.daily_device, inputs.place, inputs.polygon_event,
                        inputs.household_edge, inputs.project)
