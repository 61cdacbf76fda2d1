"""Ranked lexical search: the documents that match the words of each item best.

Scores are whole numbers: rare terms weigh more, a term's further occurrences
count less, and long documents have to hold a term more often (as in BM25).
All items are answered together.  A tile of items has a compact vocabulary of
its own; its weights times the impacts of a tile of documents, both dense, give
all their scores at once.  Matrix products run in float64 and are exact, since
weights are taken digit by digit, in a base that keeps every sum below 2^53.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm import keys
from footfall.llm.blocks import stored

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
APART = np.ones(256, bool)
APART[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

# Parts in a hundred of a document's length that count against it, and how slowly repeated terms saturate.
LENGTH, SATURATION = 25, 12
# Every impact is smaller than this.
MOST_IMPACT = 10**6

# Items that share a tile, documents that share one, and bytes of items that one pass over the documents answers.
ITEMS, DOCS = 64, 2048
ITEM_BYTES = 4 << 20
# Groups in which the tasks' best documents are merged before the last merge.
MERGES = 32


def _counted(vocabulary: np.ndarray):
    """Documents as their number of terms and the counts of those in the vocabulary."""
    schema = pa.schema({"doc_id": pa.int64(), "n": pa.int64(), "terms": pa.list_(pa.int32()), "often": pa.list_(pa.int32())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, DOCS):
                some = batch.slice(at, DOCS)
                words, n = keys.word_keys(keys.as_bytes(some.column(1)), APART)
                place = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
                known = vocabulary[place] == words
                owner = np.repeat(np.arange(len(n)), n)[known]
                pairs, often = np.unique(owner * len(vocabulary) + place[known], return_counts=True)
                ends = np.searchsorted(pairs, np.arange(len(n) + 1) * len(vocabulary)).astype(np.int32)
                yield pa.record_batch([
                    some.column(0), pa.array(n, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array((pairs % len(vocabulary)).astype(np.int32))),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(often.astype(np.int32)))], schema=schema)
    return count


def impacts(often: np.ndarray, lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """What each occurrence count is worth in a document of this many terms."""
    distinct, place = np.unique(lengths, return_inverse=True)
    # Python's integers hold the product for any corpus.
    against = np.array([100 - LENGTH + LENGTH * int(n) * n_docs // n_terms for n in distinct], np.int64)
    often = often.astype(np.int64)
    return 1000 * MOST_IMPACT * often // (1000 * often + SATURATION * against[place])


def exact_product(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``values @ weights`` for whole numbers, with values below ``MOST_IMPACT``."""
    base = max((2**53 - 1) // MOST_IMPACT // max(len(weights), 1), 2)
    out, scale = np.zeros((len(values), weights.shape[1]), np.int64), 1
    while weights.any():
        out += scale * (values @ (weights % base).astype(np.float64)).astype(np.int64)
        weights, scale = weights // base, scale * base
    return out


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores above 0; of equal ones, the smaller ids."""
    left = np.flatnonzero(scores > 0)
    if len(left) > k:
        # All that tie with the last place stay until ids decide.
        left = left[scores[left] >= np.partition(scores[left], -k)[-k]]
    return left[np.lexsort((ids[left], -scores[left]))[:k]]


def _searched(tiles: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]], n_vocabulary: int,
              n_docs: int, n_terms: int, k: int):
    """The best documents of one task for every item.

    A tile is (items, and for each weight its item's place in the tile, its term and the weight).
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {int(item): (np.zeros(0, np.int64), np.zeros(0, np.int64)) for items, *_ in tiles for item in items}
        for whole in batches:
            for at in range(0, whole.num_rows, DOCS):
                batch = whole.slice(at, DOCS)
                ids, lengths = batch.column(0).to_numpy(), batch.column(1).to_numpy()
                terms = batch.column(2).flatten().to_numpy()
                row = np.repeat(np.arange(len(ids)), batch.column(2).value_lengths().to_numpy())
                values = impacts(batch.column(3).flatten().to_numpy(), lengths[row], n_docs, n_terms)
                for items, owner, term, weight in tiles:
                    used, column = np.unique(term, return_inverse=True)
                    weights = np.zeros((len(used), len(items)), np.int64)
                    weights[column, owner] = weight
                    columns = np.full(n_vocabulary, -1)
                    columns[used] = np.arange(len(used))
                    mine = columns[terms] >= 0
                    dense = np.zeros((len(ids), len(used)))
                    dense[row[mine], columns[terms[mine]]] = values[mine]
                    scores = exact_product(dense, weights)
                    for i, item in enumerate(items.tolist()):
                        top = best(scores[:, i], ids, k)
                        both = [np.concatenate(x) for x in zip(found[item], (scores[top, i], ids[top]))]
                        top = best(*both, k)
                        found[item] = both[0][top], both[1][top]
        for item, (scores, ids) in found.items():
            if len(ids):
                yield pa.record_batch({"item": pa.array([item] * len(ids), pa.int32()),
                                       "doc_id": pa.array(ids), "score": pa.array(scores)})
    return search


def _ranked(docs: DataFrame, texts: list[str | None], k: int) -> DataFrame:
    """The best documents for some texts, which are named by their place in the list."""
    words, n = keys.word_keys([(text or "").encode() for text in texts], APART)
    vocabulary = np.unique(words)
    schema = "item int, doc_id long, score long"
    if not len(vocabulary):
        return docs.sparkSession.createDataFrame([], schema)
    counted = stored(docs.mapInArrow(_counted(vocabulary), "doc_id long, n long, terms array<int>, often array<int>"))
    n_docs, n_terms = counted.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    # One number per term of these items.
    for term, held in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holding[term] = held
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held + 1))) for held in holding.tolist()], np.int64)

    pairs, often = np.unique(np.repeat(np.arange(len(n)), n) * len(vocabulary) + np.searchsorted(vocabulary, words), return_counts=True)
    item, term = np.divmod(pairs, len(vocabulary))
    tiles = []
    for first in range(0, len(texts), ITEMS):
        a, b = np.searchsorted(item, [first, first + ITEMS])
        tiles.append((np.arange(first, min(first + ITEMS, len(texts))), item[a:b] - first, term[a:b], often[a:b] * weight[term[a:b]]))
    matching = counted.where("doc_id is not null and size(terms) > 0")
    return matching.mapInArrow(_searched(tiles, len(vocabulary), n_docs, n_terms, k), schema)


def ranked(docs: DataFrame, items: DataFrame, k: int = 20, doc_id: str = "doc_id", text: str = "text",
           item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``k`` highest-scoring documents of each item: item_id, rank (from 1), doc_id, score.

    Equal scores are ranked by the smaller id; documents that score 0 are left
    out.  Whole texts count; null texts have no terms, and an item without terms
    has no rows.  Repeated items are answered each on its own, repeated
    documents are ranked side by side, and those without an id only count
    towards how common a term is.  Items are taken in blocks, each of which is
    one pass over the documents.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    items = items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = size // ITEM_BYTES + 1
    out = spark.createDataFrame([], f"item_id {items.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long")
    for block in range(n):
        asked = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == block).collect()
        found = _ranked(docs, [row["text"] for row in asked], k)
        for part in (["item", F.pmod(F.xxhash64("doc_id"), F.lit(MERGES))], ["item"]):
            order = Window.partitionBy(*part).orderBy(F.desc("score"), "doc_id")
            found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = spark.createDataFrame([(i, row["item_id"]) for i, row in enumerate(asked)], f"item int, {out.schema['item_id'].simpleString().replace(':', ' ')}")
        out = out.unionByName(found.join(F.broadcast(names), "item").select(out.columns))
    return out
