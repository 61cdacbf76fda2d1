"""Mixing sources by temperature.

A source's weight is its share of the tokens raised to an exponent: 0 makes all
sources alike, 1 leaves them as they come, more favours the large ones.  The
exponent is found by bisection so that the mix has a wanted entropy, or so that
no source is repeated more often than allowed.  The weights are then realised in
blocks: each source is dealt into blocks, which are taken in a new order for
every pass until the source's budget of tokens is spent.  Each block also gets
its place in the mix, so that the blocks of all sources alternate in proportion.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.sizing import broadcast_if_small, materialize

BLOCKS = 256
STEEPEST = 64
WORD = r"[^\x20\x09-\x0D]+"


def mix_measures(shares: DataFrame, exponent: float) -> tuple[float, float]:
    """Entropy of the mix, and how often its most repeated source is read when each is read whole at least once."""
    weight, tilt = F.pow("share", F.lit(exponent)), F.pow("share", F.lit(exponent - 1))
    total, logs, most, least = shares.agg(
        F.sum(weight), F.sum(weight * F.log("share")), F.max(tilt), F.min(tilt)).first()
    return math.log(total) - exponent * logs / total, most / least


def fitted_exponent(shares: DataFrame, max_repeats: float, entropy: float | None = None, steps: int = 20) -> float:
    """The exponent nearest to 0 that keeps to ``max_repeats``, or the one whose mix has ``entropy``.

    Both measures fall as the exponent grows, so halving the interval finds it.
    """
    def too_flat(exponent: float) -> bool:
        spread, repeats = mix_measures(shares, exponent)
        return repeats > max_repeats if entropy is None else spread > entropy

    low, high = 0.0, 1.0
    if not too_flat(low):
        return low
    # A mix less even than the sources are needs an exponent above 1.
    while too_flat(high):
        low, high = high, 2 * high
        if high > STEEPEST:
            raise ValueError("no mix of these sources has so low an entropy")
    for _ in range(steps):
        middle = (low + high) / 2
        low, high = (middle, high) if too_flat(middle) else (low, middle)
    return high


def mixed(docs: DataFrame, max_repeats: float = 2.0, entropy: float | None = None, budget: int | None = None,
          source: str = "source", text: str = "text", placed: bool = True) -> DataFrame:
    """``docs`` with each row as often as its source's weight asks, its ``pass_no`` (from 0) and ``place`` (0 to 1).

    Read in the order of ``place``, any stretch of the mix holds the sources in
    about the wanted shares.

    Without a ``budget`` of tokens (words) the mix is as large as it must be for every
    document to appear; with one, heavy sources may be read in part.  A source
    gets its budget to within one of its blocks.  Rows without a source are one
    source; null and empty texts weigh one token.  Columns ``pass_no`` and
    ``place`` are replaced; without ``placed``, neither is added.
    """
    new = ["pass_no", "place"] if placed else []
    columns = [c for c in docs.columns if c.lower() not in new]
    rows = docs.select(
        F.struct(*columns).alias("doc"), F.col(source).alias("source"),
        F.pmod(F.xxhash64(text, *[c for c in columns if c not in (source, text)]), F.lit(BLOCKS)).alias("part"))
    words = F.greatest(F.regexp_count(F.coalesce(docs[text], F.lit("")), F.lit(WORD)), F.lit(1))
    sized = materialize(docs.select(
        F.col(source).alias("source"), words.alias("n"),
        F.pmod(F.xxhash64(text, *[c for c in columns if c not in (source, text)]), F.lit(BLOCKS)).alias("part"),
    ).groupBy("source", "part").agg(F.sum("n").alias("n")))
    total = sized.agg(F.sum("n")).first()[0]
    if not total:
        return docs.select(*columns, *[F.lit(0).cast(kind).alias(c) for c, kind in zip(new, ("int", "double"))])
    shares = materialize(sized.groupBy("source").agg((F.sum("n") / total).alias("share")))
    exponent = fitted_exponent(shares, max_repeats, entropy)
    tilt = F.pow("share", F.lit(exponent - 1))
    scale = shares.agg(F.min(tilt), F.sum(F.pow("share", F.lit(exponent)))).first()
    times = tilt / scale[0] if budget is None else tilt / scale[1] * (budget / total)
    passes = shares.select(F.col("source").alias("of"), (F.col("share") * total * times).alias("wanted"),
                           (F.col("share") * total).alias("held"))
    passes = passes.withColumn("pass_no", F.explode(F.sequence(F.lit(0), F.ceil(F.col("wanted") / F.col("held") - 1e-6).cast("int") - 1)))
    # At most BLOCKS rows for each source and pass are put in order.
    turn = Window.partitionBy("source", "pass_no").orderBy(F.xxhash64("part", "pass_no"), "part")
    plan = sized.join(broadcast_if_small(passes), F.col("source").eqNullSafe(F.col("of"))) \
        .withColumn("before", F.sum("n").over(turn) - F.col("n") + F.col("pass_no") * F.col("held")) \
        .where(F.col("before") < F.col("wanted") - 0.5) \
        .select("of", F.col("part").alias("part_of"), "pass_no", ((F.col("before") + F.col("n") / 2) / F.col("wanted")).alias("place"))
    plan = broadcast_if_small(materialize(plan))
    chosen = rows.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("part_of")))
    return chosen.select("doc.*", *new)
