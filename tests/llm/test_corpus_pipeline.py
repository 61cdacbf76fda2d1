"""The whole pipeline, and the quality measures, on a small folder of made-up documents."""

import hashlib
import os
import random
import re
import uuid
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

import corpus_pipeline
from footfall.llm import byte_bpe, queries
from footfall.session import work_root

RNG = random.Random(21)
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(n):
    return [f"p{RNG.randrange(10**6)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    passage, near = words(70), words(200)
    found = {i: words(90) for i in range(40)}
    found |= {50: found[0], 51: found[0], 52: near, 53: near[:100] + ["changed"] + near[101:]}
    found |= {60: words(100) + passage, 61: passage + words(100)}
    return {i: " ".join(t) for i, t in found.items()} | {
        70: None, 71: "", 72: "too short", 73: "a line # of $ marks\n\n" * 30, 74: "Ünï | cödé <b>\t\x0b" * 40,
    }


@pytest.fixture(scope="module")
def folder(spark, scratch, texts):
    path = os.path.join(scratch, f"pipeline-{uuid.uuid4().hex}")
    # Columns named like those that the stages work with.
    rows = [(i, t, None if i == 3 else "en", f"s{i % 2}", len(t or ""), f"row {i}", i, "kept") for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, row string, n_words long, kept string") \
        .coalesce(1).write.parquet(f"{path}/documents.parquet")
    return path


def test_pipeline_keeps_one_of_each_text_and_all_its_columns(spark, folder, texts):
    root = work_root(spark).removeprefix("file:")
    os.makedirs(root, exist_ok=True)
    before = {name for name in os.listdir(root) if name.startswith("blocks-")}
    result = corpus_pipeline.run(spark, folder)
    left = {name for name in os.listdir(root) if name.startswith("blocks-")} - before
    assert len(left) <= len(corpus_pipeline.STAGES)
    rows = result.collect()
    # Copies leave one document; texts that are short or repeat themselves leave none.
    assert {r.doc_id for r in rows} == {*range(40), 52, 60, 61}
    assert max(Counter(r.doc_id for r in rows).values()) <= 2
    bpe = byte_bpe.encoding(queries.tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    for r in rows:
        text = bpe.decode(np.frombuffer(r.ids, "<u4").tolist())
        assert (r.row, r.n_words, r.kept) == (f"row {r.doc_id}", r.doc_id, "kept")
        assert r.n_chars == len(text) and r.n_tokens == len(r.ids) // 4
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
        if r.doc_id == 61:
            assert len(text.split()) == 100 and texts[61].endswith(text.strip())
        else:
            assert text == texts[r.doc_id]


def test_quality_measures_equal_a_plain_count(spark, folder, texts):
    found = {r.doc_id: r for r in queries.quality_verdicts(spark, folder).collect()}
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        tokens, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = [tuple(tokens[a:a + 3]) for a in range(len(tokens) - 2)]
        often = Counter(windows)
        repeated = {a + k for a, window in enumerate(windows) if often[window] > 1 for k in range(3)}
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(tokens), sum(map(len, tokens)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(tokens) < 50 or 100 * len(repeated) > 50 * len(tokens))
        assert not (r.base_failed and r.kept)


def test_held_out_texts_follow_their_ids(spark, folder, texts):
    for r in queries.text_likelihoods(spark, folder).collect():
        assert r.held_out == (crc32(str(r.doc_id).encode()) % 7 == 2)
        assert r.n_tokens == len(WORD.findall(texts[r.doc_id] or "")) + 1
