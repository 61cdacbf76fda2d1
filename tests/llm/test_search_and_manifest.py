"""Ranked search, near copies of vectors and proofs against plain versions, on small made-up rows."""

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest

from footfall.llm import manifest, ranking, vector_copies

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
CAPITALS = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
DOCS = "doc_id long, text string, source string, lang string, n_chars long, tree string, item int"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(2)
    texts = [" ".join(f"w{n}" for n in rng.geometric(0.05, rng.integers(1, 60))) for _ in range(150)]
    texts += [None, "", "..!", "Ünï cödé ÉÀ w1", "W1 w1", "w1 w1", "w2 " * 30_000]
    rows = [(i, t, f"s{i % 3}", ("en", "de", None)[i % 7 % 3], len(t or ""), "a clashing name", 7) for i, t in enumerate(texts)]
    return rows + [rows[3], rows[3], (900, "w1 w3", None, "", None, None, None), (901, None, None, "zz", None, None, None)]


def terms(text):
    return TERM.findall((text or "").translate(CAPITALS))


def test_search_ranks_as_a_plain_sum_over_terms(spark, rows):
    docs = [(row[0], Counter(terms(row[1]))) for row in rows]
    n_docs = sum(1 for _, held in docs if held)
    n_terms = sum(sum(held.values()) for _, held in docs)
    # The repeated term passes what one digit of a weight holds.
    items = [(1, "w1 W3 é w9 w9"), (2, None), (3, "..."), (4, "unknown"), (5, "cödé É w1 " + "w2 " * 70_000), (5, "w1")]

    def scores(text):
        found = []
        for doc_id, held in docs:
            against = 75 + 25 * sum(held.values()) * n_docs // n_terms
            score = 0
            for term, often in Counter(terms(text)).items():
                holding = sum(1 for _, other in docs if other[term])
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding + 1)))
                score += often * weight * (10**9 * held[term] // (1000 * held[term] + 12 * against))
            if score:
                found.append((-score, doc_id))
        return [(rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(found)[:20], start=1)]

    found = ranking.ranked(spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id long, text string")).collect()
    want = [(item_id, *row) for item_id, text in items for row in scores(text)]
    assert sorted(map(tuple, found)) == sorted(want)


def test_products_are_exact_beyond_the_precision_of_floats():
    rng = np.random.default_rng(4)
    values = rng.integers(0, ranking.MOST_IMPACT, (5, 40)).astype(float)
    weights = rng.integers(0, 10**11, (40, 3))
    want = [[sum(int(v) * int(w) for v, w in zip(row, column)) for column in weights.T] for row in values]
    assert ranking.exact_product(values, weights).tolist() == want


def test_equal_scores_are_ranked_by_id():
    scores, ids = np.array([5, 9, 5, 5, 0, 5]), np.array([8, 7, 3, 6, 1, 2])
    assert ids[ranking.best(scores, ids, 3)].tolist() == [7, 2, 3]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes):
    """The top of some nodes, and for each node what a proof holds: its place among the others, level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            run = nodes[i // 8 * 8:i // 8 * 8 + 8]
            path.append((i % 8, run[:i % 8] + run[i % 8 + 1:]))
        nodes, at = [digest("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)], [i // 8 for i in at]
    return nodes[0], paths


@pytest.mark.parametrize("n", [1, 8, 9, None])
def test_proofs_equal_a_tree_built_in_memory(spark, rows, n):
    some = rows[:n] if n != 8 else [row for row in rows if row[3] == "en"][:8]
    # Documents whose text arrived with one more character.
    harmed = {row[0] for row in some if row[0] % 5 == 2}

    def leaf(row, text):
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[2], row[3], row[4], text)))

    groups = {}
    for row in some:
        groups.setdefault(row[3], []).append(row)
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: plain_tree([leaf(row, row[1]) for row in sorted(groups[lang], key=lambda row: row[0])]) for lang in order}
    root, to_groups = plain_tree([trees[lang][0] for lang in order])
    want = []
    for lang, upper in zip(order, to_groups):
        for row, lower in zip(sorted(groups[lang], key=lambda row: row[0]), trees[lang][1]):
            folded = leaf(row, (row[1] or "") + "." if row[0] in harmed else row[1])
            for place, others in lower + upper:
                folded = digest("".join(others[:place]) + folded + "".join(others[place:]))
            proof = digest("".join(d for _, others in lower + upper for d in others))
            want.append((row[0], leaf(row, row[1]), trees[lang][0], root, proof, folded, row[0] not in harmed))
    docs = spark.createDataFrame(some, DOCS)
    arrived = docs.selectExpr("*", "if(doc_id % 5 = 2, concat(coalesce(text, ''), '.'), text) as arrived")
    found = manifest.verified(arrived, received=["doc_id", "source", "lang", "n_chars", "arrived"]).collect()
    assert sorted(map(tuple, found)) == sorted(want)


def plain_groups(vectors, cosine):
    """Links and smallest reachable id of each usable vector of one label."""
    ids = [i for i, _ in vectors]
    matrix = np.array([v for _, v in vectors], float)
    matrix /= np.linalg.norm(matrix, axis=1)[:, None]
    linked = matrix @ matrix.T >= cosine
    np.fill_diagonal(linked, False)
    smallest = list(ids)
    for _ in ids:
        smallest = [min([smallest[i], *(smallest[j] for j in np.flatnonzero(linked[i]))]) for i in range(len(ids))]
    return {i: (int(n), c) for i, n, c in zip(ids, linked.sum(1), smallest)}


def test_near_copies_of_vectors_equal_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(vector_copies, "PART", 40)  # long lists are compared part by part
    rng = np.random.default_rng(6)
    base = vector_copies.unit(rng.standard_normal((250, 16)))
    some = [(i, v.tolist(), i % 2) for i, v in enumerate(base)]
    some += [(300 + i, v.tolist(), i % 2) for i, v in enumerate(vector_copies.turned(base, 0.95)[:100])]
    some += [(500 + i, (v * 3).tolist(), 0) for i, v in enumerate(vector_copies.turned(np.repeat(base[:1], 90, 0), 0.98))]
    some += [(700 + i, some[3][1], 1) for i in range(30)]
    odd = [(800, None, 1), (801, [0.0] * 16, 1), (802, [1.0, float("nan")], 1), (803, [1.0, None], 1), (804, [], 1),
           (805, some[0][1], None), (806, [1e200, 1e200], 1), (807, [1e-200, 1e-200], 1)]
    frame = spark.createDataFrame([(*row, 1) for row in some + odd], "vec_id long, embedding array<double>, label int, id int")
    found = {row.vec_id: row for row in vector_copies.near_copies(frame).collect()}
    want = plain_groups([row[:2] for row in some if row[2] == 0], 0.93) | plain_groups([row[:2] for row in some if row[2] == 1], 0.93)
    want |= {row[0]: (0, row[0]) for row in odd} | {806: (1, 806), 807: (1, 806)}
    assert {i: (row.n_links, row.component_id) for i, row in found.items()} == want
    assert all(row.kept == (row.component_id == i) for i, row in found.items())


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert manifest.verified(docs).count() == 0
    assert ranking.ranked(docs, items).count() == 0
    assert ranking.ranked(spark.createDataFrame([(1, "a")], "doc_id long, text string"), items.limit(0)).count() == 0
    assert vector_copies.near_copies(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
