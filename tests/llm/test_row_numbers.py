"""The corpus pipeline's steps and jobs on a small folder of made-up documents."""

import os
import random
import uuid

import pytest

from footfall.llm import blocks, queries, similarity

RNG = random.Random(8)


def words(n):
    return " ".join(f"u{RNG.randrange(10**6)}" for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, scratch):
    path = os.path.join(scratch, f"corpus-{uuid.uuid4().hex}")
    texts = [words(80) for _ in range(60)]
    texts += texts[:20] + [None, "", "short"]
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    # Many files, which Spark deals out anew whenever the number of cores changes.
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long") \
        .repartition(12).write.parquet(f"{path}/documents.parquet")
    return path


@pytest.fixture
def cores(spark):
    yield lambda n: spark.conf.set("spark.sql.leafNodeDefaultParallelism", n)
    spark.conf.unset("spark.sql.leafNodeDefaultParallelism")


def test_rows_keep_their_numbers_when_cores_change(spark, folder, cores):
    docs = queries.documents(spark, folder)
    found = []
    for n in (1, 12):
        cores(n)
        found.append(sorted((r.row, r.doc_id) for r in blocks.numbered(docs, "doc_id").collect()))
    assert found[0] == found[1] and len({row for row, _ in found[0]}) == 83


def test_copies_are_found_though_cores_change_between_jobs(spark, folder, cores, monkeypatch):
    write, steps = blocks.stored, iter(range(1, 100))

    def stored_by_other_cores(df):
        cores(next(steps) % 12 + 1)
        return write(df)

    monkeypatch.setattr(blocks, "stored", stored_by_other_cores)
    groups = {r.doc_id: r.component_id for r in similarity.near_copies(queries.documents(spark, folder)).collect()}
    assert groups == {i: i - 60 if 60 <= i < 80 else i for i in range(83)}


def test_numbering_keeps_a_table_that_is_not_read_from_files(spark):
    made = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "doc_id long, row string")
    assert sorted(r.doc_id for r in blocks.numbered(made, "doc_id").collect()) == [1, 2, 2]
