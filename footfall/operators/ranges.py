"""Inclusive date ranges: day expansion, overlap and adjacency joins.

A reversed range (end before start) covers no day and overlaps nothing.
Both joins are equi-joins on a key, so no Cartesian product is planned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Width of the time buckets used to find overlap candidates.
OVERLAP_BUCKET_DAYS = 32


def range_days(ranges: DataFrame, id_col: str = "request_id",
               start_col: str = "date_from", end_col: str = "date_to") -> DataFrame:
    """One row per range and covered day, both ends included."""
    valid = ranges.where(F.col(start_col) <= F.col(end_col))
    return valid.select(id_col, F.explode(F.sequence(F.col(start_col), F.col(end_col))).alias("day"))


def _bucket(col) -> F.Column:
    return F.floor(F.datediff(col, F.lit("1970-01-01").cast("date")) / F.lit(OVERLAP_BUCKET_DAYS)).cast("long")


def range_overlap_join(ranges: DataFrame, key: str = "project_id", id_col: str = "request_id",
                       start_col: str = "date_from", end_col: str = "date_to") -> DataFrame:
    """Pairs (a, b) with equal key, a.id < b.id, sharing at least one day.

    Each range is listed under the fixed-width time buckets it touches; two
    ranges meet only in buckets they share, and a pair is kept only in the
    bucket holding the first day of its overlap, so every pair appears once.
    Columns: key, request_a, request_b, overlap_days.
    """
    valid = ranges.where(F.col(start_col) <= F.col(end_col)).select(
        F.col(key).alias("k"), F.col(id_col).alias("rid"),
        F.col(start_col).alias("lo"), F.col(end_col).alias("hi"),
    )
    bucketed = valid.withColumn("bucket", F.explode(F.sequence(_bucket(F.col("lo")), _bucket(F.col("hi")))))
    a = bucketed.select(*[F.col(c).alias(f"a_{c}") for c in bucketed.columns])
    b = bucketed.select(*[F.col(c).alias(f"b_{c}") for c in bucketed.columns])
    first_day = F.greatest("a_lo", "b_lo")
    last_day = F.least("a_hi", "b_hi")
    pairs = a.join(
        b,
        (F.col("a_k") == F.col("b_k")) & (F.col("a_bucket") == F.col("b_bucket"))
        & (F.col("a_rid") < F.col("b_rid")),
    ).where((first_day <= last_day) & (_bucket(first_day) == F.col("a_bucket")))
    return pairs.select(
        F.col("a_k").alias(key),
        F.col("a_rid").alias("request_a"),
        F.col("b_rid").alias("request_b"),
        (F.datediff(last_day, first_day) + 1).cast("int").alias("overlap_days"),
    )


def range_adjacent_join(ranges: DataFrame, key: str = "project_id", id_col: str = "request_id",
                        start_col: str = "date_from", end_col: str = "date_to") -> DataFrame:
    """Pairs where one range starts the day after the other ends, either order.

    Stored bounds are used as they are, reversed ranges included.  The day
    after an end is an equality key, so this is two hash joins.
    a_first is true when a ends the day before b starts (also when both hold).
    """
    r = ranges.select(
        F.col(key).alias("k"), F.col(id_col).alias("rid"),
        F.col(start_col).alias("lo"), F.col(end_col).alias("hi"),
    ).where(F.col("k").isNotNull())
    ending = r.select("k", F.col("rid").alias("first_id"), F.date_add("hi", 1).alias("next_day"))
    starting = r.select("k", F.col("rid").alias("second_id"), F.col("lo").alias("next_day"))
    follows = ending.join(starting, ["k", "next_day"]).where(F.col("first_id") != F.col("second_id"))
    return (
        follows.select(
            "k",
            F.least("first_id", "second_id").alias("request_a"),
            F.greatest("first_id", "second_id").alias("request_b"),
            (F.col("first_id") < F.col("second_id")).alias("a_first"),
        )
        .groupBy("k", "request_a", "request_b")
        .agg(F.max("a_first").alias("a_first"))
        .select(F.col("k").alias(key), "request_a", "request_b", "a_first")
    )
