"""Near copies among embedding vectors, found by the order of their nearest pivots.

A vector is described by the reference points (pivots) nearest to it.  Similar
vectors have mostly the same ones, so they meet in the inverted lists of
pivots, where shared pivots are counted.  Two vectors that share enough of
them are candidates, whose cosine is then computed.

How many pivots must be shared is fitted: vectors of a sample are turned to lie
exactly at the asked similarity, and all of these pairs must be found.
Pivots are numbered by how rare they are.  Vectors that share enough have their
first common pivot among the first few of each, so only those lists are kept,
and a pair is looked at only in the list of its first common pivot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.blocks import stored
from footfall.llm.nearest import matrix
from footfall.operators.graph import connected_components
from footfall.operators.sizing import broadcast_if_small

# Pivots and the shared number are fitted to at most this many vectors, chosen by a hash of their content.
SAMPLE = 20_000
# Pivots in a description, and vectors that a list should hold; the number of pivots follows from it.
DESCRIBED, LIST_ROWS = 12, 500
FEWEST, MOST = 256, 4096
# Vectors that the shared number is judged on.
JUDGED = 2000
# Longer lists are cut into parts of this size; every two parts meet in one task.
PART = 1000
TASK_ROWS = 20_000


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one; scaled by their largest component first, so that no square overflows or vanishes."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors ** 2).sum(1, keepdims=True))


def spread_vectors(sample: np.ndarray, n: int, cosine: float) -> np.ndarray:
    """Up to ``n`` vectors of the sample, none of which are near copies of each other."""
    chosen = np.zeros((n, sample.shape[1]))
    used = 0
    for vector in sample:
        if used < n and (used == 0 or (chosen[:used] @ vector).max() < cosine):
            chosen[used] = vector
            used += 1
    return chosen[:used]


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The numbers of each vector's nearest pivots, nearest first."""
    n = min(DESCRIBED, len(pivots))
    near = vectors @ pivots.T
    some = np.argpartition(-near, n - 1, axis=1)[:, :n]
    return np.take_along_axis(some, np.take_along_axis(-near, some, 1).argsort(1), 1).astype(np.int32)


def turned(vectors: np.ndarray, cosine: float) -> np.ndarray:
    """Vectors at exactly this cosine from the given ones, in random directions."""
    aside = np.random.default_rng(7).standard_normal(vectors.shape)
    aside -= (aside * vectors).sum(1, keepdims=True) * vectors
    length = np.sqrt((aside ** 2).sum(1, keepdims=True))
    return cosine * vectors + np.sqrt(1 - cosine ** 2) * aside / np.where(length > 0, length, 1)


def fitted(sample: np.ndarray, n: int, cosine: float) -> tuple[np.ndarray, int]:
    """Pivots, rare ones first, and how many two vectors must share to be compared."""
    # Judged on vectors apart from each other, so that one large group of copies doesn't decide.
    spread = spread_vectors(sample, n + JUDGED, cosine)
    pivots, asked = spread[:n], spread[n:] if len(spread) > 2 * n else spread
    described = nearest_pivots(sample, pivots)
    pivots = pivots[np.argsort(np.bincount(described.ravel(), minlength=len(pivots)), kind="stable")]
    own, other = nearest_pivots(asked, pivots), nearest_pivots(turned(asked, cosine), pivots)
    shared = (own[:, :, None] == other[:, None, :]).sum((1, 2))
    return pivots, max(1, int(shared.min()))


def _described(pivots: np.ndarray):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = nearest_pivots(unit(matrix(batch.column("vector"))), pivots)
                yield pa.record_batch({"id": batch.column("id"), "label": batch.column("label"),
                                       "pivots": pa.array(near.tolist(), pa.list_(pa.int32()))})
    return describe


def runs(group: pa.Table) -> Iterator[pa.Table]:
    """The members of each list that shares a task, or of two of its parts."""
    group = group.sort_by([(name, "ascending") for name in ("label", "list", "tile", "id")])
    places = np.stack([group[name].to_numpy() for name in ("label", "list", "tile")])
    starts = np.flatnonzero(np.append(True, (places[:, 1:] != places[:, :-1]).any(0)))
    for a, b in zip(starts, np.append(starts[1:], len(group))):
        if b - a > 1:
            yield group.slice(a, b - a)


def candidates(members: pa.Table, shared: int) -> np.ndarray:
    """Which members of a list share enough pivots, none of them before the list's own."""
    near = matrix(members["pivots"]).astype(np.int64)
    used, place = np.unique(near, return_inverse=True)
    held = np.zeros((len(near), len(used)), np.float32)
    np.put_along_axis(held, place.reshape(near.shape), 1, axis=1)
    before = held[:, used < members["list"][0].as_py()]
    found = (held @ held.T >= shared) & (before @ before.T == 0)
    if members["across"][0].as_py():
        # Two parts met here; each has a tile of its own for the pairs within it.
        parts = members["part"].to_numpy()
        found &= parts[:, None] != parts[None]
    np.fill_diagonal(found, False)
    return found


def _promising(shared: int):
    """Members of a list that have a candidate there."""
    def sift(group: pa.Table) -> pa.Table:
        kept = [members.filter(pa.array(candidates(members, shared).any(1))) for members in runs(group)]
        return pa.concat_tables([group.slice(0, 0), *kept])
    return sift


def _verified(shared: int, cosine: float):
    """For each linked member of a list: how many vectors it is linked with, and one that stands for all joined there."""
    def verify(group: pa.Table) -> pa.Table:
        out = {"id": [], "joined": [], "n": []}
        for members in runs(group):
            vectors = unit(matrix(members["vector"]))
            linked = candidates(members, shared) & (vectors @ vectors.T >= cosine)
            ids, copies = members["id"].to_numpy(), members["copies"].to_numpy()
            label, before = np.arange(len(ids)), None
            while before is None or (label != before).any():
                before = label
                label = np.minimum(label, np.where(linked, label[None], len(ids)).min(1))
                label = label[label]
            some = linked.any(1)
            out["id"].append(ids[some])
            out["joined"].append(ids[label[some]])
            out["n"].append((linked @ copies)[some])
        return pa.table({name: pa.array(np.concatenate([np.zeros(0, np.int64), *parts])) for name, parts in out.items()})
    return verify


def near_copies(vectors: DataFrame, cosine: float = 0.93, vec_id: str = "vec_id", vector: str = "embedding",
                label: str = "label") -> DataFrame:
    """Groups of near copies within each label: vec_id, n_links, component_id and kept.

    Two vectors are linked when their cosine, in double precision, is at least
    ``cosine`` (below 1).  ``n_links`` counts the other rows linked with a row directly,
    ``component_id`` is the smallest id reachable over links, and ``kept`` marks
    the row that has it.  Rows whose label is null and vectors that are null,
    zero or hold null or non-finite components are linked with nothing, and
    vectors of different length aren't compared.  Equal vectors are compared
    once.  Repeated ids are rows of their own; a row without an id has a null
    component unless it is linked.
    """
    spark = vectors.sparkSession
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).alias("label"),
                          F.col(vector).cast("array<double>").alias("vector"))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    # Two hashes stand for a label and its vector; rows that take no part have none.
    first, second = F.xxhash64("label", "vector"), F.xxhash64("vector", "label")
    rows = rows.withColumn("first", F.when(usable, first)).withColumn("second", F.when(usable, second))
    classes = rows.where("first is not null").groupBy("first", "second").agg(
        F.min("vec_id").alias("smallest"), F.count(F.lit(1)).alias("copies"),
        F.any_value("vector").alias("vector"), F.any_value(F.xxhash64("label")).alias("label"))
    classes = stored(classes.withColumn("id", F.monotonically_increasing_id()))

    links = spark.createDataFrame([], "id long, joined long, n long")
    widths = classes.groupBy(F.size("vector").alias("width"), "label").count().groupBy("width").agg(F.max("count"))
    for width, largest in widths.collect():
        if largest > 1:
            links = links.unionByName(_links(classes.where(F.size("vector") == width), largest, cosine))
    links = stored(links)

    joins = links.where("id <> joined").select(F.col("id").alias("src"), F.col("joined").alias("dst")).distinct()
    both = joins.unionByName(joins.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    groups = connected_components(both.select(F.col("src").alias("id")).distinct(), both)
    named = groups.join(classes.select("id", "smallest"), "id")
    smallest = named.groupBy("component").agg(F.min("smallest").alias("component_id"))
    named = named.join(smallest, "component").select("id", "component_id")
    counted = links.groupBy("id").agg(F.sum("n").alias("n"))
    # Only classes with copies or links say more than their rows do.
    linked = classes.drop("vector", "label").join(counted, "id", "left").join(named, "id", "left") \
        .where("copies > 1 or n > 0").select(
            "first", "second", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "smallest").alias("component_id"))
    out = rows.select("vec_id", "first", "second").join(broadcast_if_small(stored(linked)), ["first", "second"], "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                      F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))


def _links(classes: DataFrame, largest: int, cosine: float) -> DataFrame:
    """Links among different vectors of one length, as found in each list."""
    sample = unit(matrix(classes.orderBy("first", "second").limit(SAMPLE).select("vector").toArrow()["vector"]))
    n = min(max(largest * DESCRIBED // 2 // LIST_ROWS, FEWEST), MOST)
    pivots, shared = fitted(sample, n, cosine)
    described = stored(classes.select("id", "label", "vector").mapInArrow(
        _described(pivots), "id long, label long, pivots array<int>"))

    kept = min(DESCRIBED, len(pivots)) - shared + 1
    members = described.withColumn("list", F.explode(F.slice(F.sort_array("pivots"), 1, kept)))
    sizes = stored(members.groupBy("label", "list").agg(F.count(F.lit(1)).alias("size")).where("size > 1"))
    tasks = int(sizes.agg(F.sum("size")).first()[0] or 0) // TASK_ROWS + 1
    members = members.join(broadcast_if_small(sizes), ["label", "list"])
    parts = F.ceil(F.col("size") / PART).cast("int")
    members = members.withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    members = members.select("id", "label", "pivots", "list", "part", (F.col("part") != F.col("other")).alias("across"), (
        F.least("part", "other").cast("long") * F.col("parts") + F.greatest("part", "other")).alias("tile"))
    task = F.pmod(F.xxhash64("label", "list", "tile"), F.lit(tasks * 8))
    schema = "id long, label long, pivots array<int>, list int, part int, across boolean, tile long, task long"
    promising = stored(members.withColumn("task", task).groupBy("task").applyInArrow(_promising(shared), schema))
    return promising.join(classes.select("id", "vector", "copies"), "id").groupBy("task").applyInArrow(
        _verified(shared, cosine), "id long, joined long, n long")
