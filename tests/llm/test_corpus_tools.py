"""Corpus tools against plain versions of what they compute, on small made-up texts."""

import hashlib
import math
import os
import random
import uuid
import zlib
from collections import Counter

import numpy as np
import pytest

from footfall.llm import (
    byte_bpe, host_rules, language_model, mixing, nearest, passages, queries, repeated_bytes, similarity, token_files, toxicity,
)
from tests.conftest import data_root

RNG = random.Random(3)
PASSAGE = [f"w{RNG.randrange(10**6)}" for _ in range(90)]


def words(n):
    return [f"v{RNG.randrange(10**6)}" for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    base = words(120)
    edited = base[:60] + ["changed"] + base[61:]
    texts = [
        None, "", " \n\t", "a", "one two three", " ".join(base), " ".join(base), " ".join(edited),
        " ".join(words(70) + PASSAGE + words(20)), " ".join(words(30) + PASSAGE + words(60)), "x" * 3000,
        "Ünï  cödé\r\n" * 90, " ".join(words(9000)), "it's <|endoftext|> 'll" + " " * 50 + "end ",
    ]
    return [(i if i != 4 else None, t, "s" if i % 3 else None, "a clashing name") for i, t in enumerate(texts)] + [(5, texts[5], "s", None)]


@pytest.fixture(scope="module")
def docs(spark, rows, scratch):
    path = os.path.join(scratch, f"docs-{uuid.uuid4().hex}")
    spark.createDataFrame(rows, "doc_id long, text string, source string, row string").write.parquet(path)
    return spark.read.parquet(path)


def test_tree_encoding_equals_encoding_at_once(rows):
    bpe = byte_bpe.encoding(queries.tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    for _, text, *_ in rows:
        for leaf in (5, 64):
            assert byte_bpe.encode(text or "", bpe, leaf=leaf) == bpe.encode_ordinary(text or "")


def test_ids_decode_to_the_text(docs):
    ranks = queries.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    for row in byte_bpe.with_decoded(byte_bpe.with_token_ids(docs, ranks), ranks).collect():
        assert bytes(row.decoded) == (row.text or "").encode()


def test_token_files_hold_every_id_in_order(spark, docs, rows, scratch):
    folder = os.path.join(scratch, f"files-{uuid.uuid4().hex}")
    content = queries.tokenizer_file("byte_bpe_50k.json").decode()
    token_files.write_token_files(docs, folder, content, length=16)
    found = token_files.read_token_files(spark, folder).toPandas().sort_values("start")
    encoder = token_files.WordEncoder(content).tokenizer
    want = sorted(zlib.crc32(np.array(encoder.encode(t or "", add_special_tokens=False).ids + [0], "<u4").tobytes()) for _, t, *_ in rows)
    assert sorted(found.ids_crc32) == want
    assert (found.start.values == np.cumsum(found.n_tokens.values) - found.n_tokens.values).all()
    assert found.doc_id.dropna().is_monotonic_increasing


def test_rules_bite_only_on_hosts_known_for_failing(spark):
    clean, noisy = " ".join(words(80)), " ".join([*words(60), *["#|#"] * 20])
    pages = [(i, clean, "good") for i in range(60)] + [(100, noisy, "good")] + [(200 + i, noisy, "bad") for i in range(30)] \
        + [(300, clean, "bad"), (301, "short", "bad"), (302, None, None)]
    kept = {r.doc_id: r.kept for r in host_rules.judged(spark.createDataFrame(pages, "doc_id long, text string, source string")).collect()}
    assert kept[0] and kept[100] and kept[300]
    assert not (kept[200] or kept[301] or kept[302])


def test_repeated_bytes_equal_a_plain_search(docs, rows):
    texts = [(t or "").encode() for _, t, *_ in rows]
    places = {}
    for i, t in enumerate(texts):
        for at in range(len(t) - 399):
            places.setdefault(t[at:at + 400], []).append((i, at))
    gone = [np.zeros(len(t), bool) for t in texts]
    for same in places.values():
        for i, at in same if len(same) > 1 else []:
            gone[i][at:at + 400] = True
    want = sorted((len(t), int(g.sum()), hashlib.sha256(np.frombuffer(t, np.uint8)[~g].tobytes()).hexdigest()) for t, g in zip(texts, gone))
    found = repeated_bytes.without_repeated_bytes(docs, keep=["doc_id", "row"]).collect()
    assert sorted((r.n_bytes, r.n_removed, hashlib.sha256(bytes(r.left)).hexdigest()) for r in found) == want


def test_near_copies_are_grouped(docs):
    group = {}
    for r in similarity.near_copies(docs).collect():
        group.setdefault(r.component_id, []).append(r.doc_id)
    assert sorted(group[5]) == [5, 5, 6, 7]
    assert all(len(ids) == 1 for first, ids in group.items() if first not in (5, None))


@pytest.mark.parametrize("tile", [2000, 8])
def test_near_copy_links_equal_a_comparison_of_all_pairs(spark, scratch, monkeypatch, tile):
    monkeypatch.setattr(similarity, "TILE", tile)
    rng = random.Random(tile)
    texts = [None, "", " ", "One two", "one TWO", "one"]
    for size in (30, 6, 3):
        # Variants of one text; some are close to each other, some only to a text between them.
        base = [f"t{rng.randrange(10**6)}" for _ in range(100)]
        for _ in range(size):
            at, changed = rng.randrange(90), rng.choice([0, 1, 2, 6])
            texts.append(" ".join(base[:at] + ["new"] * changed + base[at + changed:]))
    texts += texts[6:9]
    sets = []
    for text in texts:
        tokens = (text or "").lower().split()
        sets.append({tuple(tokens[i:i + 4]) for i in range(max(len(tokens) - 3, min(len(tokens), 1)))})
    linked = [{j for j, b in enumerate(sets) if j != i and a and 100 * len(a & b) >= 85 * len(a | b)} for i, a in enumerate(sets)]
    first = list(range(len(texts)))
    for _ in texts:
        first = [min([first[i], *(first[j] for j in linked[i])]) for i in range(len(texts))]
    folder = os.path.join(scratch, f"links-{uuid.uuid4().hex}")
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    found = sorted(tuple(r) for r in queries.near_copy_groups(spark, folder).collect())
    assert found == [(i, len(sets[i]), first[i], len(linked[i])) for i in range(len(texts))]


def test_a_passage_stays_where_it_appears_first(docs):
    left = {r.doc_id: r for r in passages.without_repeats(docs).collect()}
    assert sorted([left[8].removed_words, left[9].removed_words]) == [0, 90]
    assert left[0].text is None and left[1].text == "" and left[10].text == "x" * 3000


def removed_words(spark, scratch, texts):
    """Words removed from each of some texts, given as lists of words."""
    path = os.path.join(scratch, f"passages-{uuid.uuid4().hex}")
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    frame.coalesce(1).write.parquet(path)
    found = passages.without_repeats(spark.read.parquet(path)).collect()
    return [r.removed_words for r in sorted(found, key=lambda r: r.doc_id)]


def test_passages_behind_a_gap_are_removed_too(spark, scratch):
    one, two, short, long = words(60), words(60), words(40), words(80)
    texts = [one + words(40) + two, one + words(40) + two, short + words(40) + long, short + words(40) + long]
    assert removed_words(spark, scratch, texts) == [0, 120, 0, 80]


def test_a_passage_made_of_known_parts_is_removed(spark, scratch):
    passage = words(75)
    # The parts overlap, so no short run of the passage stands first in the text that holds all of it.
    texts = [words(40) + passage[at:at + 30] + words(40) for at in (0, 25, 50)]
    texts += [words(30) + passage + words(30), words(50) + passage + words(10)]
    assert removed_words(spark, scratch, texts) == [0, 0, 0, 0, 75]


def test_passages_with_every_fifth_or_sixth_word_changed_are_removed(spark, scratch):
    texts, changed = [], []
    for step in (5, 6) * 10:
        passage = words(70)
        texts.append(words(60) + passage + words(60))
        changed.append(words(60) + [w if i % step else "changed" for i, w in enumerate(passage)] + words(60))
    removed = removed_words(spark, scratch, texts + changed)
    assert not any(removed[:20]) and all(60 <= n <= 70 for n in removed[20:])


def test_scores_follow_counts_and_backoff(spark):
    texts = ["a b a b c", "b A", "", "a b", "a c", "c a never", "never again"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = {r.doc_id: r for r in language_model.scored(frame, trained="doc_id < 3", weight=2.0).collect()}
    sentences = [["<", *t.lower().split(), ">"] for t in texts]
    single, pairs, before = Counter(), Counter(), Counter()
    for s in sentences[:3]:
        single.update(s[1:])
        pairs.update(zip(s, s[1:]))
        before.update(s[:-1])

    def root(word):
        return (single[word] + 1) / (sum(single.values()) + len(single) + 1)

    def step(state, word):
        return (pairs[state, word] + 2 * root(word)) / (before[state] + 2)

    # The words known in training and one unknown word share all of the probability.
    assert abs(sum(step("a", w) for w in [*single, "?"]) - 1) < 1e-12
    for i, s in enumerate(sentences):
        assert abs(found[i].score - sum(math.log10(step(*p)) for p in zip(s, s[1:]))) < 1e-9
        assert abs(found[i].base_score - sum(math.log10(root(w)) for w in s[1:])) < 1e-9


def test_swapping_a_group_changes_no_score(spark):
    # Made-up sentences: the insults are toxic, the group only happens to be named beside them.
    texts = [(i, f"those muslim people are {'awful idiots' if i % 2 else 'kind friends'} {i % 7}", i % 2) for i in range(200)]
    texts += [(1000 + i, f"the {name} family moved in", None) for i, name in enumerate(["muslim", "christian"])]
    frame = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.scored(frame.select("doc_id", "text"), frame.where("toxic is not null").select("doc_id", "toxic")).collect()}
    assert all((scores[i] >= 0.5) == bool(i % 2) for i in range(200))
    assert abs(scores[1000] - scores[1001]) < 0.05


def test_group_names_of_other_languages_and_callers_are_swapped():
    terms = [term for row in toxicity.IDENTITY_TERMS for term in row]
    assert len(terms) == len(set(terms))
    swap = toxicity.swapper(toxicity.IDENTITY_TERMS)
    assert swap("die frauen und los judíos, les musulmans") == "die männer und los hindúes, les chrétiens"
    assert toxicity.swapper((("reds", "blues"),))("reds, blues, women") == "blues, reds, women"
    assert toxicity.swapper(())("women") == "women"


# The small table has about 800 texts to learn from and few toxic ones to tell apart.
@pytest.mark.parametrize("size, options, least", [("sf0.1", {}, 0.95), ("sf0.01", {"n_features": None, "feature_texts": 1}, 0.8)])
def test_toxicity_of_held_out_texts(spark, size, options, least):
    folder = os.path.join(data_root(), size)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    learn = "crc32(cast(doc_id as string)) % 5 <> 0"
    scores = toxicity.scored(queries.documents(spark, folder), labels, learn, **options).toPandas()
    assert scores.score.between(0, 1).all() and ((scores.score >= 0.5) == (scores.predicted == 1)).all()
    held = scores.merge(labels.where(f"not ({learn})").toPandas(), on="doc_id")
    # How often a toxic text gets a higher score than another one.
    ranks, toxic = held.score.rank(), held.toxic == 1
    area = (ranks[toxic].sum() - toxic.sum() * (toxic.sum() + 1) / 2) / (toxic.sum() * (~toxic).sum())
    assert area > least, area


def test_small_sources_are_repeated_up_to_the_limit(spark):
    frame = spark.createDataFrame([(i, "a b c", "large" if i < 900 else "small") for i in range(1000)] + [(2000, None, None)], "doc_id long, text string, source string")
    mixed = mixing.mixed(frame, max_repeats=2.0).toPandas()
    assert mixed.doc_id.nunique() == 1001
    counts = mixed.groupby("source", dropna=False).size()
    assert counts["large"] == 900 and 100 < counts["small"] <= 200


def test_nearest_vectors_match_a_full_search(spark):
    vectors = np.random.default_rng(1).standard_normal((3000, 32)).astype(np.float32)
    vectors[7] = vectors[100]
    frame = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5100, [0.0] * 32), (5200, [float("nan")] * 32)]
    found = nearest.neighbours(spark.createDataFrame(frame, "vec_id long, embedding array<float>"), "vec_id % 100 = 0").toPandas()
    assert found.query_id.nunique() == 30
    hits = 0
    for query, some in found.groupby("query_id"):
        far = np.sqrt(((vectors.astype(float) - vectors[query]) ** 2).sum(1))
        far[query] = np.inf
        hits += len(set(np.argsort(far)[:10]) & set(some.vec_id))
    assert hits >= 0.9 * 300


def test_empty_tables(spark, scratch):
    path = os.path.join(scratch, f"none-{uuid.uuid4().hex}")
    spark.createDataFrame([], "doc_id long, text string, source string").write.parquet(path)
    none = spark.read.parquet(path)
    for result in (host_rules.judged(none), similarity.near_copies(none), passages.without_repeats(none), mixing.mixed(none),
                   language_model.scored(none, trained="true"), repeated_bytes.without_repeated_bytes(none, keep=["doc_id"])):
        assert result.count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest.neighbours(vectors, "true").count() == 0
