"""Device sets: exposed (E), panel (P), matched (M), converted (C), households (H).

An audience is a DataFrame with one ``id`` string column and one row per
distinct device; a null id counts as one member where the set keeps it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.keys import contains_tag


def campaign_exposures(log: DataFrame, tag: str) -> DataFrame:
    """Impressions whose guid contains ``tag`` as a literal substring."""
    return log.where(contains_tag(F.col("guid"), tag))


def exposed_devices(log: DataFrame, tag: str) -> DataFrame:
    """E: distinct ids of the campaign's impressions; a null id is one member."""
    return campaign_exposures(log, tag).select("id").distinct()


def panel_year_devices(panel: DataFrame, panel_year: int) -> DataFrame:
    """P: distinct non-null device ids active in the panel during ``panel_year``."""
    return (
        panel.where(F.col("year") == F.lit(panel_year).cast("smallint"))
        .where(F.col("advertiser_id").isNotNull())
        .select("advertiser_id")
        .distinct()
    )


def members_rows(rows: DataFrame, id_col: str, audience: DataFrame, *cols: str,
                 small_audience: bool = True) -> DataFrame:
    """Distinct (id, *cols) of ``rows`` whose ``id_col`` is a member of ``audience``.

    A small audience (hinted for broadcast) is probed through a semi-join
    that the optimizer pushes below the distinct, so big tables are
    filtered before any shuffle.  A large audience is shuffled anyway; the
    rows are then reduced to distinct tuples first, combined map-side so a
    hot id such as the placeholder collapses before it is shuffled, and
    only then joined.  Audiences hold each id once, so the inner join adds
    no copies.  A null id never matches.
    """
    probe = rows.select(F.col(id_col).alias("id"), *cols).where(F.col("id").isNotNull())
    members = audience.select("id")
    if small_audience:
        return probe.join(members, "id", "left_semi").distinct()
    return probe.distinct().join(members, "id")


def members_seen(rows: DataFrame, id_col: str, audience: DataFrame, small_audience: bool = True) -> DataFrame:
    """Distinct members of ``audience`` equal to some ``rows[id_col]``; null never matches."""
    return members_rows(rows, id_col, audience, small_audience=small_audience)


def matched_devices(exposed: DataFrame, panel_ids: DataFrame) -> DataFrame:
    """M: exposed devices present in the panel year (``panel_ids.advertiser_id``)."""
    return members_seen(panel_ids, "advertiser_id", exposed)


def converted_devices(exposed: DataFrame, visitors: DataFrame) -> DataFrame:
    """C: exposed devices equal to the advertiser_id of some zone visitor pair.

    OS is ignored and visit time is not compared with exposure time.
    """
    return members_seen(visitors, "advertiser_id", exposed)


def household_links(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Household rows leaving a seed device: (maid, other_maid, other_os).

    Repeated edges stay repeated and a null other_maid is kept.
    """
    seed_ids = seeds.select(F.col("id").alias("_seed_id"))
    return (
        edges.join(seed_ids, edges["maid"] == seed_ids["_seed_id"], "left_semi")
        .select("maid", "other_maid", "other_os")
    )


def household_expand(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """H(X): the seeds plus the other_maid of every link leaving a seed.

    One hop, directed, household id ignored; seeds without links stay and a
    null other_maid adds one null member.
    """
    links = household_links(edges, seeds)
    return (
        seeds.select("id")
        .unionByName(links.select(F.col("other_maid").alias("id")))
        .distinct()
    )


def member_count(audience: DataFrame) -> DataFrame:
    """One-row count of an audience, counting a null member as one device."""
    return audience.agg(F.count(F.lit(1)).alias("devices"))
