"""Approximate, mergeable aggregates built on Spark's sketch functions.

HLL sketches estimate distinct counts and merge across days or partitions;
KLL-style percentiles estimate quantiles.  Relative error of an HLL sketch
with lg_k = 14 is about 0.8 %; small sets are counted exactly by the sketch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


HLL_LG_K = 14


def id_sketch(column: str, lg_k: int = HLL_LG_K) -> Column:
    """HLL sketch of distinct non-null strings; the mark in front lets it count the empty one too."""
    return F.hll_sketch_agg(F.concat(F.lit("#"), F.col(column)), lg_k)


def approx_distinct_by(df: DataFrame, key: str, value: str, out: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per ``key``: HLL estimate of distinct non-null ``value``."""
    return df.groupBy(key).agg(
        F.hll_sketch_estimate(id_sketch(value, lg_k)).cast("double").alias(out))


def approx_exposed_count(log: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct non-null ids per non-null guid."""
    return approx_distinct_by(log.where(F.col("guid").isNotNull()), "guid", "id", "devices_estimate", lg_k)


def approx_daily_reach(exposures: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Daily and cumulative distinct-id estimates from per-day sketches.

    One sketch per UTC day is built in parallel; the cumulative estimate
    merges the day sketches in date order, a small frame of one row per day.
    """
    daily = (
        exposures.where(F.col("id").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy(F.to_date("timestamp").alias("day"))
        .agg(id_sketch("id", lg_k).alias("sketch"))
    )
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "day",
        F.hll_sketch_estimate("sketch").cast("double").alias("daily_estimate"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(upto)).cast("double").alias("cumulative_estimate"),
    )


def approx_visit_quantiles(window_events: DataFrame, quantiles=(0.5, 0.9, 0.99, 0.999),
                           accuracy: int = 10_000) -> DataFrame:
    """Quantiles of distinct sightings per device (placeholder id counts as one)."""
    per_device = (
        window_events.where(F.col("advertiser_id").isNotNull())
        .select("advertiser_id", "event_id").distinct()
        .groupBy("advertiser_id").agg(F.count(F.lit(1)).alias("n"))
    )
    qs = list(quantiles)
    values = per_device.agg(F.percentile_approx("n", qs, accuracy).alias("v"))
    return values.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("value"))).alias("z")
    ).select(F.col("z.q").cast("double").alias("q"), F.col("z.value").cast("bigint").alias("value"))


def heavy_hitter_devices(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Devices holding at least ``min_share`` of all sighting rows.

    Per-device counts are exact and map-side combined; the table's row count
    is one scalar computed first, so the share filter needs no global window.
    """
    total = events.count()
    per_device = (
        events.where(F.col("advertiser_id").isNotNull())
        .groupBy("advertiser_id").agg(F.count(F.lit(1)).alias("n"))
    )
    share = (F.col("n") / F.lit(max(total, 1))).cast("double")
    return per_device.select("advertiser_id", share.alias("share_estimate")).where(
        F.col("share_estimate") >= F.lit(min_share))
