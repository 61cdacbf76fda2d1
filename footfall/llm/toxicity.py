"""A toxicity classifier that doesn't learn to hold a mention of a group against a text.

A logistic model over words and word beginnings is fitted to labelled texts.
Each labelled text that names a group is read a second time with the name
swapped for another of its kind, and the fit pays for every change in score
between the two readings, so identity terms themselves gather no weight.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm import keys
from footfall.operators.sizing import materialize

# Names of groups by kind, in English, Spanish, German and French; a name is swapped for the next one of its row.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("female", "male"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino"), ("african", "european", "american", "mexican", "chinese", "indian"),
    ("gay", "straight", "lesbian", "bisexual"), ("transgender", "cisgender"),
    ("immigrants", "natives"), ("old", "young"), ("disabled", "blind", "deaf"),
    ("mujeres", "hombres"), ("mujer", "hombre"), ("musulmanes", "cristianos", "judíos", "hindúes", "budistas", "ateos"),
    ("negros", "blancos", "asiáticos", "latinos"), ("africanos", "europeos", "americanos", "mexicanos", "chinos", "gitanos"),
    ("homosexuales", "heterosexuales"), ("inmigrantes", "nativos"), ("discapacitados", "ciegos", "sordos"),
    ("frauen", "männer"), ("frau", "mann"), ("muslime", "christen", "juden", "buddhisten", "atheisten"),
    ("schwarze", "weiße", "asiaten"), ("afrikaner", "europäer", "amerikaner", "mexikaner", "chinesen", "türken"),
    ("schwule", "heteros", "lesben"), ("einwanderer", "einheimische"), ("behinderte", "blinde", "gehörlose"),
    ("femmes", "hommes"), ("femme", "homme"), ("musulmans", "chrétiens", "juifs", "hindous", "bouddhistes", "athées"),
    ("noirs", "blancs", "asiatiques"), ("africains", "européens", "américains", "mexicains", "chinois", "arabes"),
    ("homosexuels", "hétérosexuels"), ("immigrés", "autochtones"), ("handicapés", "aveugles", "sourds"),
)

# At most this many labelled texts are used for the fit, chosen by a hash of their id.
LABELLED_ROWS = 30_000
# Features the model weighs, and labelled texts that must hold one.
FEATURES, FEATURE_TEXTS = 4096, 3

# Letters, digits and all bytes of longer characters make words.
IN_WORD = np.zeros(256, bool)
IN_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
BEGINNINGS = (4, 5, 6, 8)


def swapper(terms: tuple[tuple[str, ...], ...]) -> Callable[[str], str]:
    """A function that replaces every identity term of a lower-case text by the next one of its row."""
    swaps = {term: row[(i + 1) % len(row)] for row in terms for i, term in enumerate(row)}
    named = re.compile(r"\b(?:" + "|".join(map(re.escape, swaps)) + r")\b") if swaps else re.compile(r"(?!)")
    return lambda text: named.sub(lambda found: swaps[found[0]], text)


def features(texts: list[str], known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each lower-case text: (text index, feature key) pairs, sorted.

    Features are words and their first bytes.  With ``known``, a sorted array
    of keys, only those count and their places in it are returned.
    """
    owners, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64 if known is not None else np.uint64)]
    for first, some in keys.chunks([t.encode() for t in texts]):
        data = np.frombuffer(b" ".join(some) + b" ", np.uint8)
        edges = np.flatnonzero(np.diff(IN_WORD[data], prepend=False))
        starts, ends = edges[::2], edges[1::2]
        sums = keys.running_hash(data)
        text = first + np.searchsorted(np.cumsum([len(t) + 1 for t in some]), starts, side="right")
        for length in (None, *BEGINNINGS):
            reach = np.ones(len(starts), bool) if length is None else ends - starts > length
            stop = ends[reach] if length is None else starts[reach] + length
            key = keys.stretch_keys(sums, starts[reach], stop) ^ np.uint64(length or 0)
            owner = text[reach]
            if known is not None and len(known):
                place = np.minimum(np.searchsorted(known, key), len(known) - 1)
                hit = known[place] == key
                owner, key = owner[hit], place[hit]
            elif known is not None:
                owner, key = owner[:0], np.zeros(0, np.int64)
            owners.append(owner)
            found.append(key)
    owner, key = np.concatenate(owners), np.concatenate(found)
    order = np.lexsort((key, owner))
    owner, key = owner[order], key[order]
    first = np.ones(len(key), bool)
    first[1:] = (owner[1:] != owner[:-1]) | (key[1:] != key[:-1])
    return owner[first], key[first]


def _lower(column) -> list[str]:
    return [(t or "").lower() for t in column.to_pylist()]


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and other texts hold each feature."""
    for batch in batches:
        owner, key = features(_lower(batch.column(0)))
        toxic = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)[owner]
        found, place = np.unique(key, return_inverse=True)
        yield pa.record_batch({"feature": pa.array(found.view(np.int64)),
                               "toxic": pa.array(np.bincount(place[toxic], minlength=len(found))),
                               "other": pa.array(np.bincount(place[~toxic], minlength=len(found)))})


def telling_features(labelled: DataFrame, n: int | None = FEATURES, texts: int = FEATURE_TEXTS) -> np.ndarray:
    """The ``n`` features whose share differs most, by chi-square, between toxic and other texts.

    Features of fewer than ``texts`` texts are left out; without ``n``, all others are returned.
    """
    sizes = labelled.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    a, b = max(sizes[0], 1), max(sizes[1], 1)
    counts = labelled.select("text", "toxic").mapInArrow(_count_features, "feature long, toxic long, other long") \
        .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    share = (F.col("toxic") + F.col("other")) / (a + b)
    apart = F.pow(F.col("toxic") / a - F.col("other") / b, 2) / (share * (1 - share) + 1e-9)
    often = counts.where(F.col("toxic") + F.col("other") >= texts)
    top = often if n is None else often.orderBy(apart.desc(), "feature").limit(n)
    return np.sort(top.select("feature").toArrow()["feature"].to_numpy().view(np.uint64))


def fitted(labelled: DataFrame, known: np.ndarray, terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
           penalty: float = 1.0, ridge: float = 0.3, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights of the known features and the offset.

    Minimises log loss, plus ``penalty`` times the squared change in score
    under swapped identity terms, plus a ridge.
    """
    swapped = swapper(terms)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = _lower(batch.column(0))
            sides = []
            for side in (texts, [swapped(t) for t in texts]):
                owner, place = features(side, known)
                sides.append(pa.array(np.split(place.astype(np.int32), np.searchsorted(owner, range(1, len(side)))),
                                      pa.list_(pa.int32())))
            yield pa.record_batch({"toxic": batch.column(1), "own": sides[0], "other": sides[1]})

    rows = labelled.select("text", "toxic").mapInArrow(vectors, "toxic boolean, own array<int>, other array<int>").toArrow()
    label = rows["toxic"].to_numpy().astype(float)
    n = len(label)

    def sparse(column: str) -> tuple[np.ndarray, np.ndarray]:
        lists = rows[column].combine_chunks()
        return np.repeat(np.arange(n), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()

    (own_row, own), (other_row, other) = sparse("own"), sparse("other")
    weights, offset = np.zeros(len(known)), 0.0
    if not n:
        return weights, offset
    mean, square = np.zeros(len(known) + 1), np.zeros(len(known) + 1)
    for step in range(1, steps + 1):
        score = np.bincount(own_row, weights[own], n)
        change = score - np.bincount(other_row, weights[other], n)
        error = 1 / (1 + np.exp(-np.clip(score + offset, -30, 30))) - label
        pull = error + 2 * penalty * change
        slope = np.bincount(own, pull[own_row], len(known)) + ridge * weights
        slope -= np.bincount(other, 2 * penalty * change[other_row], len(known))
        slope = np.append(slope, error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        move = 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        weights, offset = weights - move[:-1], offset - move[-1]
    return weights, offset


def scored(docs: DataFrame, labels: DataFrame, learn: str = "true", rows: int = LABELLED_ROWS,
           n_features: int | None = FEATURES, feature_texts: int = FEATURE_TEXTS,
           terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> DataFrame:
    """``score`` (0 to 1, higher: likelier toxic) and ``predicted`` for every document of ``docs``.

    ``labels`` holds doc_id and toxic (0/1); only labels where the SQL
    condition ``learn`` over doc_id holds are used, at most ``rows`` of them.
    The model weighs the ``n_features`` most telling of the features that at
    least ``feature_texts`` labelled texts hold; None and 1 make it weigh all
    features of those texts, which the driver then has to hold.  ``terms`` are
    rows of lower-case group names that must not matter for a score.
    Ids with null or conflicting labels teach nothing.  Null texts are scored
    as empty ones; without any labels every score is 0.5.  Returns doc_id,
    score and predicted.
    """
    chosen = labels.where("doc_id is not null").groupBy("doc_id").agg(F.min("toxic").alias("low"), F.max("toxic").alias("high")) \
        .where((F.col("low") == F.col("high")) & F.expr(learn)) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).select("doc_id", (F.col("low") == 1).alias("toxic"))
    labelled = materialize(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"))
    known = telling_features(labelled, n_features, feature_texts)
    weights, offset = fitted(labelled, known, terms)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, place = features(_lower(batch.column(1)), known)
            total = np.bincount(owner, weights[place], batch.num_rows) + offset
            chance = 1 / (1 + np.exp(-np.clip(total, -500, 500)))
            yield pa.record_batch({"doc_id": batch.column(0), "score": pa.array(chance),
                                   "predicted": pa.array((chance >= 0.5).astype(np.int32))})

    kind = dict(docs.select("doc_id").dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double, predicted int")
