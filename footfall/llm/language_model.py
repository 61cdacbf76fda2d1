"""An n-gram language model as a weighted backoff automaton, trained and applied block by block.

States are the words just read.  A state has an arc for each word that
followed it in training, and a failure arc to the state of no history, whose
weight is what the seen words leave over (Dirichlet smoothing), so the
probabilities of all next words add up to one.  Each block of documents gets
the counts of exactly the states and arcs its own texts can touch and reads
its texts from left to right through them; the whole model is never in one
place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm import blocks, keys

# Keys that no word has: the end of a text and the state at its beginning.
END, BEGIN = np.uint64(1), np.uint64(2)

# How many words' worth of trust the shorter history keeps against a state's own counts.
BACKOFF_WEIGHT = 20.0

# Keys per bucket when counts are added up.
BUCKET_KEYS = 1 << 21

TOTALS = f"{blocks.ANSWERED}, n_words long, n_distinct long"
SCORES = "n_tokens long, n_known long, train_tokens long, base_score double, score double"


class Tokens:
    """The words of a block's texts, each text closed by an end token."""

    def __init__(self, texts: list[bytes]):
        words, counts = keys.word_keys(texts)
        ends = np.cumsum(counts)
        self.words = np.insert(words, ends, END)
        self.counts = counts + 1
        self.firsts = np.cumsum(self.counts) - self.counts
        # A state is the word before; the arcs are pairs of state and word.
        states = np.concatenate([[BEGIN], self.words[:-1]])
        states[self.firsts] = BEGIN
        self.states = states
        self.arcs = keys.mixed(states * keys.BASE + self.words) | np.uint64(1)

    def distinct(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted keys of words (even) and arcs (odd), and where each token's two are."""
        even = keys.mixed(self.words) & ~np.uint64(1)
        both, place = np.unique(np.concatenate([even, self.arcs]), return_inverse=True)
        return both, place[:len(even)], place[len(even):]


def _ask(buckets: int, block: pa.Table) -> pa.Table:
    """The distinct words and arcs of a block, counted in its training texts."""
    tokens = Tokens(keys.as_bytes(block["text"]))
    both, words, arcs = tokens.distinct()
    trained = np.repeat(np.array(block["trained"].to_pylist(), bool), tokens.counts)
    counts = np.bincount(words[trained], minlength=len(both)) + np.bincount(arcs[trained], minlength=len(both))
    return blocks.asked_rows(block["block"][0].as_py(), both, counts, buckets)


def _add_up(asked: pa.Table) -> pa.Table:
    """Totals of one bucket, with the tokens and distinct words of training it holds."""
    held = [np.frombuffer(x, np.uint64) for x in asked["keys"].to_pylist()]
    counts = np.concatenate([blocks.unpack(x) for x in asked["counts"].to_pylist()])
    distinct, place = np.unique(np.concatenate(held), return_inverse=True)
    totals = np.bincount(place, weights=counts, minlength=len(distinct)).astype(np.int64)
    words = totals[distinct % np.uint64(2) == 0]
    parts = np.split(totals[place], np.cumsum([len(x) for x in held])[:-1])
    n = asked.num_rows
    return pa.table({"block": asked["block"], "bucket": asked["bucket"],
                     "totals": pa.array([blocks.pack(x) for x in parts], pa.binary()),
                     "n_words": pa.array([int(words.sum())] * n, pa.int64()),
                     "n_distinct": pa.array([int((words > 0).sum())] * n, pa.int64())})


def _read(size: tuple[int, int, int], weight: float, block: pa.Table, answers: pa.Table) -> pa.Table:
    """Read each text once through the automaton and add up log-probabilities."""
    n, distinct, texts = size
    tokens = Tokens(keys.as_bytes(block["text"]))
    _, words, arcs = tokens.distinct()
    totals = blocks.answer(answers)
    seen, followed = totals[words], totals[arcs]
    # Every training word but the end is followed by something, and each text has one beginning.
    visits = np.concatenate([[0], seen[:-1]])
    visits[tokens.firsts] = texts
    root = (seen + 1) / (n + distinct + 1)
    failure = weight / (visits + weight)
    reached = followed / (visits + weight) + failure * root
    add = lambda x: np.add.reduceat(x, tokens.firsts) if len(tokens.firsts) else x
    out = block.drop_columns(["block", "text", "trained"])
    for name, column in (("n_tokens", tokens.counts), ("n_known", add((seen > 0).astype(np.int64))),
                         ("train_tokens", np.full(len(tokens.counts), n)),
                         ("base_score", add(np.log10(root))), ("score", add(np.log10(reached)))):
        out = out.append_column(name, pa.array(column))
    return out


def scored(docs: DataFrame, trained: str, text: str = "text", doc_id: str = "doc_id",
           weight: float = BACKOFF_WEIGHT) -> DataFrame:
    """Log10 probabilities of every text under a model of the texts where ``trained`` holds.

    ``trained`` is a SQL condition over the columns of ``docs``; null counts
    as false.  Texts are words, A-Z read as a-z, and one end token; null and
    empty texts are just that token.  Returns doc_id, trained, n_tokens,
    n_known (tokens seen in training), train_tokens, base_score (smoothed
    single words) and score (the automaton).  Repeated rows each count.
    """
    learned = F.coalesce(F.expr(trained), F.lit(False))
    dealt, n_blocks = blocks.in_blocks(docs, F.col(doc_id).alias("doc_id"), learned.alias("trained"),
                                       F.coalesce(F.col(text), F.lit("")).alias("text"), learned.alias("learned"))
    dealt = dealt.drop("row")
    buckets = n_blocks * (blocks.BLOCK_BYTES // 4) // BUCKET_KEYS + 1
    asked = dealt.groupBy("block").applyInArrow(lambda block: _ask(buckets, block), blocks.ASKED)
    answers = blocks.stored(blocks.totals(asked, _add_up, TOTALS))
    size = answers.groupBy("bucket").agg(F.first("n_words").alias("n"), F.first("n_distinct").alias("v")) \
        .agg(F.sum("n"), F.sum("v")).first()
    texts = docs.where(learned).count()
    sizes = (int(size[0] or 0), int(size[1] or 0), texts)
    kind = dict(docs.select(doc_id).dtypes)[doc_id]
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        lambda block, found: _read(sizes, weight, block, found), f"doc_id {kind}, learned boolean, {SCORES}")
