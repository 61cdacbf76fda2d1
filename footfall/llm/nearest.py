"""Nearest neighbours by an adaptive scan of dimensions within the probed lists of an index.

Vectors are rotated at random, so a few dimensions already tell how far two
vectors are apart.  They are kept in lists around centres.  A query visits the
lists whose centres are nearest and reads their vectors in blocks of columns;
after each block a test on the partial distances gives up the candidates that
are almost surely farther than the best found.  What is left is measured
exactly, on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.blocks import stored

# Centres are fitted to at most this many vectors, chosen by a hash of their id.
SAMPLE = 20_000
LIST_ROWS = 500
MOST_LISTS = 2048
PART_ROWS = 4096
COLUMNS = 16
# How sure the test is: larger keeps more candidates.
CONFIDENCE = 2.1


def matrix(column) -> np.ndarray:
    """An Arrow column of equally long lists as rows of doubles."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(lists), -1) if len(lists) else flat.reshape(0, 0)


def rotation(width: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(7).standard_normal((width, width)))[0]


def nearest_lists(vectors: np.ndarray, centres: np.ndarray, n: int) -> np.ndarray:
    """For each vector the ``n`` nearest centres, nearest first."""
    far = (centres ** 2).sum(1) - 2 * vectors @ centres.T
    if n == 1:
        return far.argmin(1)[:, None]
    n = min(n, len(centres))
    some = np.argpartition(far, n - 1, axis=1)[:, :n]
    return np.take_along_axis(some, np.take_along_axis(far, some, 1).argsort(1), 1)


def fit_centres(sample: np.ndarray, n: int, rounds: int = 12) -> np.ndarray:
    """Centres of ``n`` lists (k-means)."""
    n = min(n, len(sample))
    centres = sample[np.random.default_rng(7).choice(len(sample), n, replace=False)].copy()
    for _ in range(rounds):
        own = nearest_lists(sample, centres, 1)[:, 0]
        order = np.argsort(own, kind="stable")
        used, first = np.unique(own[order], return_index=True)
        centres[used] = np.add.reduceat(sample[order], first) / np.diff(np.append(first, len(order)))[:, None]
    return centres


def probes_needed(sample: np.ndarray, centres: np.ndarray, k: int, recall: float) -> int:
    """How many lists a query must visit to meet this share of its ``k`` nearest, judged on the sample.

    Vectors without clusters need many lists, clustered ones few.
    """
    asked = sample[:256]
    order = nearest_lists(asked, centres, len(centres))
    turn = np.argsort(order, axis=1)
    own = nearest_lists(sample, centres, 1)[:, 0]
    near = nearest_lists(asked, sample, k + 1)[:, 1:]
    visits = np.take_along_axis(turn, own[near], 1)
    return int(np.quantile(visits, recall)) + 1 if visits.size else 1


def scan(query: np.ndarray, columns: np.ndarray, k: int) -> np.ndarray:
    """Places of the candidates that the test doesn't give up; ``columns`` holds one dimension a row."""
    width, n = columns.shape
    if n <= 4 * k:
        return np.arange(n)
    # The candidates nearest in the first columns set the distance to beat.
    partial = ((columns[:COLUMNS] - query[:COLUMNS, None]) ** 2).sum(0)
    first = np.argpartition(partial, k)[:k + 1]
    best = ((columns[:, first] - query[:, None]) ** 2).sum(0).max()
    left = np.arange(n)
    for done in range(COLUMNS, width, COLUMNS):
        limit = best * done / width * (1 + CONFIDENCE / np.sqrt(done)) ** 2
        near = partial <= limit
        left, partial = left[near], partial[near]
        more = slice(done, done + COLUMNS)
        partial = partial + ((columns[more][:, left] - query[more, None]) ** 2).sum(0)
    return left[partial <= best * (1 + 1e-9)]


def _search(k: int, queries: pa.Table, members: pa.Table) -> pa.Table:
    """The k nearest members of one part of a list for each query that visits it."""
    found = {name: [] for name in ("query", "query_id", "vec_id", "score")}
    if queries.num_rows and members.num_rows:
        vectors, ids, rows = matrix(members["vector"]), members["vec_id"].to_numpy(), members["row"].to_numpy()
        turn = rotation(vectors.shape[1])
        columns = np.ascontiguousarray((vectors @ turn).T)
        for row, own_id, query in zip(queries["row"].to_pylist(), queries["vec_id"].to_pylist(), matrix(queries["vector"])):
            left = scan(query @ turn, columns, k + 1)
            left = left[rows[left] != row]
            exact = np.sqrt(((vectors[left] - query) ** 2).sum(1))
            top = np.lexsort((ids[left], exact))[:k]
            for name, values in (("query", [row] * len(top)), ("query_id", [own_id] * len(top)),
                                 ("vec_id", ids[left][top]), ("score", exact[top])):
                found[name].extend(values)
    return pa.table({"query": pa.array(found["query"], pa.int64()), "query_id": pa.array(found["query_id"], pa.int64()),
                     "vec_id": pa.array(found["vec_id"], pa.int64()), "score": pa.array(found["score"], pa.float64())})


def neighbours(vectors: DataFrame, queries: str, k: int = 10, recall: float = 0.98,
               vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows by Euclidean distance for each row where the SQL condition ``queries`` holds.

    A row is no neighbour of itself; other rows with its id are.  Vectors that
    are null, zero, or hold null or non-finite components take no part, nor do
    those without an id; vectors of different length are searched apart.
    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller
    id.  Every vector is in a list, and long lists are scanned in parts.  The
    number of lists visited follows from the ``recall`` asked for.
    """
    schema = "query_id long, rank int, vec_id long, score double"
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = stored(vectors.where(F.col(vec_id).isNotNull()).select(
        F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"),
        F.expr(f"coalesce({queries}, false)").alias("asks"), F.monotonically_increasing_id().alias("row"),
    ).where(finite & F.exists("vector", lambda x: x != 0)))
    out = None
    for width, n in rows.groupBy(F.size("vector")).count().collect():
        same = rows.where(F.size("vector") == width)
        sample = matrix(same.orderBy(F.xxhash64("vec_id"), "row").limit(SAMPLE).select("vector").toArrow()["vector"])
        centres = fit_centres(sample, min(-(-n // LIST_ROWS), MOST_LISTS))
        best = ranked(same, centres, k, probes_needed(sample, centres, k, recall))
        out = best if out is None else out.unionByName(best)
    return rows.sparkSession.createDataFrame([], schema) if out is None else out


def ranked(rows: DataFrame, centres: np.ndarray, k: int, probes: int) -> DataFrame:
    """Nearest rows of equally long vectors, list by list and then merged."""
    def listed(n: int):
        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    lists = nearest_lists(matrix(batch.column("vector")), centres, n)
                    yield batch.append_column("lists", pa.array(lists.astype(np.int32).tolist(), pa.list_(pa.int32())))
        return assign

    columns = "vec_id long, vector array<double>, row long, lists array<int>"
    plain = rows.select("vec_id", "vector", "row")
    members = stored(plain.mapInArrow(listed(1), columns).withColumn("list", F.col("lists")[0]).drop("lists"))
    # A list is cut into parts of bounded size, which its visitors all see.
    parts = members.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / PART_ROWS).cast("int").alias("parts"))
    parts = F.broadcast(parts)  # one row per list, at most MOST_LISTS
    visited = parts.select(F.col("list").alias("list"), (F.col("parts") - 1).alias("last"))
    members = members.join(parts, "list") \
        .withColumn("part", F.pmod(F.xxhash64("row"), F.col("parts")).cast("int")).drop("parts")
    asking = rows.where("asks").select("vec_id", "vector", "row").mapInArrow(listed(probes), columns)
    asking = asking.withColumn("list", F.explode("lists")).drop("lists").join(visited, "list") \
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("last")))).drop("last")
    found = asking.groupBy("list", "part").cogroup(members.groupBy("list", "part")).applyInArrow(
        lambda queries, some: _search(k, queries, some), "query long, query_id long, vec_id long, score double")
    order = Window.partitionBy("query").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
