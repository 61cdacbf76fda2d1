"""A Merkle manifest: one digest that stands for a whole table, and a short proof for each row.

Every row has a digest, its leaf.  The leaves of a group (such as a language)
are put in order, and each run of eight becomes one node whose digest covers
theirs, level by level, up to the group's top; the tops are joined in the same
way to the root.  A node is stored as a record that leads from its digest to
those of its children.

Proofs are read downwards.  The requested leaves descend from the root
together: at each record the next octal digit of a leaf's rank selects a child,
and the others are noted.  The notes, in reverse, are what it takes to compute
the root from the leaf.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.blocks import stored
from footfall.operators.sizing import broadcast_if_small

# Children of a node; one octal digit of a rank selects one of them.
WIDTH = 8
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
# The bits of an increasing id that count rows within one partition.
ROW_BITS = 33


def row_digest(columns: list[str]) -> Column:
    """SHA-256 over all fields, each with its length in front, so that no two different rows read alike."""
    def field(name: str) -> Column:
        text = F.col(name).cast("string")
        return F.when(text.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))

    return F.sha2(F.concat(*[field(name) for name in columns]), 256)


def joined_digest(digests: Column) -> Column:
    return F.sha2(F.array_join(digests, ""), 256)


def depth_of(n: Column) -> Column:
    """Levels above ``n`` leaves: the octal digits of the last rank."""
    return F.when(n > 1, F.length(F.conv((n - 1).cast("string"), 10, WIDTH))).otherwise(0)


def ranked(leaves: DataFrame) -> DataFrame:
    """Leaves with their group's number (``tree``), its number of leaves (``n``) and their ``rank`` in it.

    Rows are dealt by ranges of (group, position, leaf), so a large group
    spreads over many tasks; only the sizes of its runs are added up.
    """
    order = ["group", "position", "leaf"]
    placed = stored(leaves.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("at", F.monotonically_increasing_id()))
    placed = placed.withColumn("run", F.shiftright("at", ROW_BITS))
    runs = placed.groupBy(F.col("group").alias("of_group"), F.col("run").alias("of_run")).agg(
        F.count(F.lit(1)).alias("rows"), F.min("at").alias("first"))
    group = Window.partitionBy("of_group")
    runs = stored(runs.withColumn("n", F.sum("rows").over(group)).withColumn(
        "before", F.sum("rows").over(group.orderBy("of_run")) - F.col("rows")).drop("rows"))
    # One row per group: how many there are follows from the data's languages, not from its rows.
    trees = runs.select(F.col("of_group").alias("named")).distinct() \
        .withColumn("tree", F.row_number().over(Window.orderBy("named")).cast("long") - 1)
    runs = stored(runs.join(trees, F.col("of_group").eqNullSafe(F.col("named"))).drop("named"))
    same = F.col("group").eqNullSafe(F.col("of_group")) & (F.col("run") == F.col("of_run"))
    return placed.join(broadcast_if_small(runs), same).select(
        *leaves.columns, "tree", "n", (F.col("at") - F.col("first") + F.col("before")).alias("rank"))


@dataclass
class Trees:
    """Records of some trees, lowest level first, and one row per tree: tree, digest, depth."""

    levels: list[DataFrame]
    tops: DataFrame


def grown(leaves: DataFrame) -> Trees:
    """Join the leaves (tree, rank, n, digest) of each tree level by level; each level is stored."""
    tops = leaves.where("n = 1").select("tree", "digest", F.lit(0).alias("depth"))
    largest = leaves.agg(F.max(depth_of(F.col("n")))).first()[0] or 0
    levels, nodes = [], leaves
    for depth in range(1, largest + 1):
        children = F.sort_array(F.collect_list(F.struct("rank", "digest")))["digest"]
        nodes = nodes.where("n > 1").groupBy("tree", F.expr(f"rank div {WIDTH}").alias("rank")).agg(
            F.ceil(F.first("n") / WIDTH).alias("n"), children.alias("children"))
        nodes = stored(nodes.withColumn("digest", joined_digest(F.col("children"))))
        levels.append(nodes)
        tops = tops.unionByName(nodes.where("n = 1").select("tree", "digest", F.lit(depth).alias("depth")))
    return Trees(levels, stored(tops))


def proofs(trees: Trees, starts: DataFrame, requests: DataFrame) -> DataFrame:
    """``requests`` (tree, rank, depth and others) with ``path``: what was passed on the way down.

    ``starts`` holds each tree's top and the path that leads there.  An entry
    of a path has the place of the selected child and the digests of the
    others.  Leaves below one node descend together, and nodes without a
    requested leaf are not opened.
    """
    opened = None
    asked = requests.where("depth > 0").select("tree", "depth", F.expr(f"rank div {WIDTH}").alias("node")).distinct()
    asked = stored(asked) if trees.levels else asked
    for height in range(len(trees.levels), 0, -1):
        front = starts.where(F.col("depth") == height).select("tree", F.lit(0).cast("long").alias("node"), "digest", "path")
        if opened is not None:
            front = front.unionByName(opened.select("tree", "path", F.posexplode("children").alias("child", "digest"), "node", "children").select(
                "tree", (F.col("node") * WIDTH + F.col("child")).alias("node"), "digest", passed(F.col("child")).alias("path")))
        above = asked.where(F.col("depth") >= height).select(
            "tree", F.expr(f"node div {WIDTH ** (height - 1)}").alias("node")).distinct()
        records = trees.levels[height - 1].select("digest", "children").dropDuplicates(["digest"])
        opened = stored(front.join(above, ["tree", "node"], "left_semi").join(records, "digest").drop("digest"))
    single = requests.where("depth = 0").join(broadcast_if_small(starts.select("tree", "path")), "tree")
    if opened is None:
        return single
    below = requests.where("depth > 0").withColumn("node", F.expr(f"rank div {WIDTH}")).join(opened, ["tree", "node"])
    below = below.withColumn("path", passed((F.col("rank") % WIDTH).cast("int")))
    return below.select(*single.columns).unionByName(single)


def passed(child: Column) -> Column:
    """The path, longer by the step from a record to its child of this number."""
    others = F.filter("children", lambda digest, i: i != child)
    return F.concat("path", F.array(F.struct(child.alias("place"), others.alias("others"))))


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its path, from the lowest step up."""
    return F.aggregate(F.reverse(path), leaf, lambda digest, step: F.sha2(F.concat(
        F.array_join(F.slice(step["others"], F.lit(1), step["place"]), ""), digest,
        F.array_join(F.slice(step["others"], step["place"] + 1, F.lit(WIDTH)), "")), 256))


def verified(docs: DataFrame, columns: list[str] | None = None, received: list[str] | None = None,
             group: str = "lang", doc_id: str = "doc_id") -> DataFrame:
    """Each row's proof under the manifest of ``docs``, and whether the row as received still fits it.

    ``columns`` are the fields as published; ``received`` names the columns that
    hold the same fields as they arrived (default: unchanged).  Returns doc_id,
    leaf, subroot (the top of the row's group), root, proof_sha256 (over all
    digests of the proof), folded_root and verified.  Rows of a group are
    ordered by id, null first, then by leaf; repeated rows are leaves of their
    own.  Null groups form one group, before the others.  A null field differs
    from an empty one.  An empty table has no root and gives no rows.
    """
    columns = list(COLUMNS) if columns is None else columns
    leaves = stored(docs.select(
        F.col(group).cast("string").alias("group"), F.col(doc_id).alias("position"), row_digest(columns).alias("leaf"),
        (row_digest(received) if received else F.lit(None).cast("string")).alias("arrived")))
    placed = stored(ranked(leaves).drop("group").withColumn("depth", depth_of(F.col("n"))))
    groups = grown(placed.select("tree", "rank", "n", F.col("leaf").alias("digest")))

    n_groups = groups.tops.count()
    tops = groups.tops.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("rank"), "digest",
                              F.col("depth").alias("own_depth"), F.lit(n_groups).cast("long").alias("n"))
    whole = grown(tops)
    start = F.array().cast("array<struct<place:int,others:array<string>>>")
    to_groups = proofs(whole, whole.tops.withColumn("path", start), tops.withColumn("depth", depth_of(F.col("n"))))
    to_groups = stored(to_groups.select(F.col("rank").alias("tree"), "digest", F.col("own_depth").alias("depth"), "path"))

    found = proofs(groups, to_groups, placed)
    top = whole.tops.first()
    found = found.join(broadcast_if_small(groups.tops.select("tree", F.col("digest").alias("subroot"))), "tree") \
        .withColumn("root", F.lit(top["digest"] if top else None).cast("string"))
    others = F.flatten(F.transform(F.reverse("path"), lambda step: step["others"]))
    found = found.withColumn("folded_root", folded(F.coalesce("arrived", "leaf"), F.col("path")))
    return found.select(F.col("position").alias("doc_id"), "leaf", "subroot", "root", joined_digest(others).alias("proof_sha256"),
                        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
