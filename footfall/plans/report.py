"""The campaign report: exposed, matched and converted devices, with households.

For one campaign tag, project and visit window the report counts

1. exposed: |E|, distinct ids whose impressions carry the tag (null counts);
2. matched: |M|, exposed ids active in the panel year;
3. matched_household: |H(M)|, only with households;
4. converted: |C|, exposed ids seen in a conversion polygon in the window;
5. converted_household: |H(C)|, only with households.

C is built from E, not from M, and exposure time is not compared with visit
time: the result is an audience overlap, not causal lift.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.keys import as_date
from footfall.operators import audiences as A
from footfall.operators import zones as Z
from footfall.operators.sizing import (
    DEFAULT_BROADCAST_ROWS, broadcast_if_small, broadcast_when_small, materialize,
)
from footfall.plans.inputs import ReportInputs

METRICS = ("exposed", "matched", "matched_household", "converted", "converted_household")
HOUSEHOLD_METRICS = ("matched_household", "converted_household")


@dataclass
class ReportAudiences:
    """The materialized device sets behind one report."""

    exposed: DataFrame
    matched: DataFrame | None = None
    converted: DataFrame | None = None
    matched_household: DataFrame | None = None
    converted_household: DataFrame | None = None

    def named(self, include_exposed: bool = True) -> list[tuple[int, str, DataFrame]]:
        out = []
        for pos, name in enumerate(METRICS, start=1):
            df = getattr(self, name)
            if df is not None and (include_exposed or name != "exposed"):
                out.append((pos, name, df))
        return out


def build_audiences(
    inputs: ReportInputs,
    tag: str,
    project_id: int,
    start: dt.date | str,
    end: dt.date | str,
    households: bool = False,
    panel_year: int = 2020,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> ReportAudiences:
    """Build E, M, C and optionally H(M), H(C) for export; sets used more than once are checkpointed."""
    criteria = Z.fetch_criteria(inputs.project, project_id)

    # E feeds every metric, so it is written once and counted.
    exposed = materialize(A.exposed_devices(inputs.exposure_log, tag))
    exposed_b, small = broadcast_when_small(exposed, limit=broadcast_rows)
    # M and C seed the household sets as well as being counted.
    keep = materialize if households else (lambda df: df)
    out = ReportAudiences(exposed=exposed)
    edges = inputs.household_edge

    panel = inputs.daily_device.where(F.col("year") == F.lit(panel_year).cast("smallint"))
    out.matched = keep(A.members_seen(panel, "advertiser_id", exposed_b, small))
    if households:
        out.matched_household = A.household_expand(
            broadcast_if_small(out.matched, limit=broadcast_rows), edges)

    zones = Z.conversion_zones(inputs.place, criteria)
    polygons_b = broadcast_if_small(Z.zone_polygons(zones), limit=broadcast_rows)
    window = Z.visit_window_events(inputs.polygon_event, as_date(start), as_date(end))
    in_zone = window.join(polygons_b, "polygon_id", "left_semi")
    out.converted = keep(A.members_seen(in_zone, "advertiser_id", exposed_b, small))
    if households:
        out.converted_household = A.household_expand(
            broadcast_if_small(out.converted, limit=broadcast_rows), edges)
    return out


# What a device id was seen in; one bit each.
EXPOSED, IN_PANEL, IN_ZONE = 1, 2, 4
MATCHED, CONVERTED = EXPOSED | IN_PANEL, EXPOSED | IN_ZONE


def _marked(rows: DataFrame, id_col: str, mark: int) -> DataFrame:
    return rows.select(F.col(id_col).alias("id"), F.lit(mark).alias("marks"))


def _per_id(rows: DataFrame) -> DataFrame:
    """One row per id with all its marks; combined map-side, so a hot id is a few rows per task."""
    return rows.groupBy("id").agg(F.bit_or("marks").alias("marks"))


def _has(mark: int):
    return F.col("marks").bitwiseAND(F.lit(mark)) == F.lit(mark)


def _device_counts(devices: DataFrame, metrics: dict[str, int]) -> DataFrame:
    """One row per metric: (position int, metric string, devices bigint)."""
    counts = devices.agg(*[F.count_if(_has(mark)).alias(name) for name, mark in metrics.items()])
    rows = [F.struct(F.lit(METRICS.index(name) + 1).alias("position"), F.lit(name).alias("metric"),
                     F.col(name).alias("devices")) for name in metrics]
    return counts.select(F.inline(F.array(*rows)))


def _report(inputs: ReportInputs, tag: str, households: bool, panel_year: int | None, visits: tuple | None,
            count_exposed: bool = False, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark every id by the tables it is seen in, group once by id and count by marks.

    One lazy plan: each large table is read once, nothing is written, and no
    table is broadcast but the zone polygons, if they are few when counted.
    Households add one join and one more grouping.
    """
    rows = _marked(A.campaign_exposures(inputs.exposure_log, tag), "id", EXPOSED)
    metrics = {"exposed": EXPOSED} if count_exposed else {}
    if panel_year is not None:
        metrics["matched"] = MATCHED
        panel = inputs.daily_device.where(F.col("year") == F.lit(panel_year).cast("smallint"))
        rows = rows.union(_marked(panel.where(F.col("advertiser_id").isNotNull()), "advertiser_id", IN_PANEL))
    if visits is not None:
        metrics["converted"] = CONVERTED
        project_id, start, end = visits
        polygons = Z.zone_polygons(Z.conversion_zones(inputs.place, Z.fetch_criteria(inputs.project, project_id)))
        window = Z.visit_window_events(inputs.polygon_event, as_date(start), as_date(end))
        polygons = broadcast_if_small(polygons, limit=broadcast_rows)
        seen = window.where(F.col("advertiser_id").isNotNull()).join(polygons, "polygon_id", "left_semi")
        rows = rows.union(_marked(seen, "advertiser_id", IN_ZONE))
    devices = _per_id(rows).where(_has(EXPOSED))
    report = _device_counts(devices, metrics)
    if not households:
        return report
    seeds = devices.where(_has(MATCHED) | _has(CONVERTED))
    # null-safe, so that both uses of the grouped ids keep one plan and share its shuffle
    edges = inputs.household_edge.where(F.col("maid").isNotNull())
    mates = edges.join(seeds, edges["maid"].eqNullSafe(seeds["id"])).select(F.col("other_maid").alias("id"), "marks")
    # a mate inherits whole combinations: matched by one seed and converted by another are both kept
    reached = seeds.select("id", "marks").union(mates).select(
        "id", (F.when(_has(MATCHED), 1).otherwise(0) + F.when(_has(CONVERTED), 2).otherwise(0)).alias("marks"))
    wanted = {"matched_household": 1, "converted_household": 2}
    counted = {name: mark for name, mark in wanted.items() if name.removesuffix("_household") in metrics}
    return report.union(_device_counts(_per_id(reached), counted)).orderBy("position")


def campaign_report(
    inputs: ReportInputs,
    tag: str,
    project_id: int,
    start: dt.date | str,
    end: dt.date | str,
    households: bool = False,
    panel_year: int = 2020,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """The report rows for one campaign tag, project and inclusive visit window.

    Raises ``LookupError`` for an unknown project.  Zero counts keep their row.
    """
    return _report(inputs, tag, households, panel_year, (project_id, start, end), True, broadcast_rows)


def match_report(inputs: ReportInputs, tag: str, households: bool = False, panel_year: int = 2020) -> DataFrame:
    """The panel part of the report: matched (2) and, with households, matched_household (3)."""
    return _report(inputs, tag, households, panel_year, None)


def conversion_report(inputs: ReportInputs, tag: str, project_id: int, start, end,
                      households: bool = False) -> DataFrame:
    """The visit part of the report: converted (4) and, with households, converted_household (5)."""
    return _report(inputs, tag, households, None, (project_id, start, end))
