"""Household graphs: connected components and k-hop reach.

Both run as a sequence of joins and aggregations over the edge list, with
the lineage cut by a checkpoint after every round so long runs neither grow
their plans nor lose progress when an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.keys import PLACEHOLDER_ID
from footfall.operators.sizing import materialize


def undirected_edges(edges: DataFrame) -> DataFrame:
    """Distinct (src, dst) in both directions, without self-links or the placeholder id."""
    ok = (
        F.col("maid").isNotNull() & F.col("other_maid").isNotNull()
        & (F.col("maid") != F.col("other_maid"))
        & (F.col("maid") != F.lit(PLACEHOLDER_ID)) & (F.col("other_maid") != F.lit(PLACEHOLDER_ID))
    )
    pairs = edges.where(ok).select(F.col("maid").alias("src"), F.col("other_maid").alias("dst"))
    return pairs.unionByName(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def household_vertices(edges: DataFrame) -> DataFrame:
    """Distinct non-null maid and other_maid values other than the placeholder id."""
    ids = edges.select(F.explode(F.array("maid", "other_maid")).alias("id"))
    return ids.where(F.col("id").isNotNull() & (F.col("id") != F.lit(PLACEHOLDER_ID))).distinct()


def connected_components(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """Label every vertex with the smallest id of its component.

    Min-label propagation with pointer jumping: each round a vertex takes the
    smallest label among itself and its neighbours, then the label of its
    label.  Labels only get smaller, so rounds end when none changes.  Columns: id, component.
    """
    labels = materialize(vertices.select("id", F.col("id").alias("label")))
    while True:
        neighbour = links.join(labels.select(F.col("id").alias("dst"), F.col("label").alias("nl")), "dst")
        proposed = neighbour.groupBy(F.col("src").alias("id")).agg(F.min("nl").alias("nl"))
        step = (
            labels.join(proposed, "id", "left")
            .select("id", F.least("label", F.coalesce("nl", "label")).alias("label"))
        )
        # pointer jumping: adopt the label of the current label
        jumped = step.join(
            step.select(F.col("id").alias("label"), F.col("label").alias("ll")), "label", "left"
        ).select("id", F.least("label", F.coalesce("ll", "label")).alias("label"))
        new_labels = materialize(jumped)
        changed = (
            new_labels.join(labels.withColumnRenamed("label", "old"), "id")
            .where(F.col("label") != F.col("old")).limit(1).count()
        )
        labels = new_labels
        if changed == 0:
            return labels.select("id", F.col("label").alias("component"))


def household_components(edges: DataFrame) -> DataFrame:
    """Whole households: (id, component, size) over undirected links."""
    comps = connected_components(household_vertices(edges), undirected_edges(edges))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, "component").select("id", "component", "size")


def k_hop_reach(seeds: DataFrame, edges: DataFrame, k: int) -> DataFrame:
    """Devices within k directed hops of the seeds, with their smallest hop.

    Breadth-first: each round follows links out of the newest frontier only
    and keeps devices not reached before.  Columns: id, hop.
    """
    links = (
        edges.where(F.col("maid").isNotNull() & F.col("other_maid").isNotNull())
        .select(F.col("maid").alias("src"), F.col("other_maid").alias("dst")).distinct()
    )
    reached = materialize(seeds.where(F.col("id").isNotNull()).select("id").distinct()
                          .withColumn("hop", F.lit(0)))
    frontier = reached
    for hop in range(1, k + 1):
        step = (
            frontier.select(F.col("id").alias("src")).join(links, "src")
            .select(F.col("dst").alias("id")).distinct()
            .join(reached.select("id"), "id", "left_anti")
            .withColumn("hop", F.lit(hop))
        )
        frontier = materialize(step)
        if frontier.limit(1).count() == 0:
            break
        reached = materialize(reached.unionByName(frontier))
    return reached.select("id", F.col("hop").cast("int").alias("hop"))
