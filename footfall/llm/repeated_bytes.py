"""Byte strings of 400 or more that repeat anywhere in the corpus, found from a sample of suffixes.

Suffixes are sampled at the places of a difference cover: whatever two places
hold equal strings, some equal distance behind both lie two sampled places.
Sampled suffixes are named by their first bytes, the names are sorted and
equal neighbours found; those still tied are named anew by a longer stretch,
which settles the inside of long repeats.  Only around the ends of repeats are
the remaining suffixes named by their first 400 bytes and merged in.

Names are 64-bit keys, so sorting deals with eight bytes a suffix, and texts
stay in their blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm import blocks, keys

LENGTH = 400

# A perfect difference set: every distance modulo PERIOD is the difference of two members.
PERIOD = 273
COVER = (1, 2, 4, 8, 16, 32, 64, 91, 117, 128, 137, 182, 195, 205, 234, 239, 256)
IN_COVER = np.isin(np.arange(PERIOD), COVER)

# Bytes that two equal strings still share behind a common sampled place.
SHORT = LENGTH - PERIOD + 1
BUCKET_KEYS = 1 << 21


class Suffixes:
    """The texts of a block laid end to end, and the sampled suffixes among them."""

    def __init__(self, texts: list[bytes]):
        self.texts = texts
        sizes = np.array([len(t) for t in texts], np.int64)
        self.ends = np.cumsum(sizes)
        self.size = int(sizes.sum())
        found = {"first": [np.zeros(0, np.int64)], "stop": [np.zeros(0, np.int64)],
                 "short": [np.zeros(0, np.uint64)], "long": [np.zeros(0, np.uint64)]}
        for begin, sums, starts, ends in self.hashed():
            place = np.arange(len(sums) - 1)
            end = np.repeat(ends, ends - starts)
            within = place - np.repeat(starts, ends - starts)
            at = np.flatnonzero(IN_COVER[within % PERIOD] & (place + SHORT <= end) & (end - place + within >= LENGTH))
            # The long name covers all 400-byte strings that begin up to a period ahead.
            before = np.minimum(within[at], PERIOD - 1)
            after = np.minimum(end[at] - at, LENGTH)
            found["first"].append(begin + at - before)
            found["stop"].append(begin + at + after - LENGTH + 1)
            found["short"].append(keys.stretch_keys(sums, at, at + SHORT))
            found["long"].append(keys.mixed(
                keys.stretch_keys(sums, at - before, at + after) + before.astype(np.uint64)))
        self.first, self.stop, self.short, self.long = (
            np.concatenate(found[k]) for k in ("first", "stop", "short", "long"))

    def hashed(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Chunk by chunk: where it begins, its running hash, and where its texts start and end in it."""
        for first, some in keys.chunks(self.texts):
            ends = np.cumsum([len(t) for t in some])
            begin = int(self.ends[first]) - len(some[0])
            yield begin, keys.running_hash(np.frombuffer(b"".join(some), np.uint8)), ends - [len(t) for t in some], ends

    def spread(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """A flag for each byte of the block: whether some [start, stop) holds it."""
        steps = np.bincount(starts, minlength=self.size + 1) - np.bincount(stops, minlength=self.size + 1)
        return np.cumsum(steps[:-1]) > 0

    def ahead(self, sampled: np.ndarray) -> np.ndarray:
        """Flags the beginnings of the 400-byte strings that the chosen sampled suffixes speak for."""
        return self.spread(self.first[sampled], self.stop[sampled])

    def full_names(self, wanted: np.ndarray) -> np.ndarray:
        """Names of the 400-byte strings that begin at the flagged bytes."""
        names = [np.zeros(0, np.uint64)]
        for begin, sums, _, _ in self.hashed():
            at = np.flatnonzero(wanted[begin:begin + len(sums) - 1])
            names.append(keys.stretch_keys(sums, at, at + LENGTH))
        return np.concatenate(names)


def _suffixes(block: pa.Table) -> Suffixes:
    return Suffixes(keys.as_bytes(block.sort_by("row")["text"]))


def _answers(found: pa.Table, stage: int) -> np.ndarray:
    return blocks.answer(found.filter(pa.array(np.array(found["stage"].to_pylist(), np.int64) == stage)))


def _counts(names: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """The corpus-wide count of each name, from the totals of the distinct ones."""
    return totals[np.unique(names, return_inverse=True)[1]] if len(names) else np.zeros(0, np.int64)


def _ask(buckets: int, stage: int, block: pa.Table, found: pa.Table | None = None) -> pa.Table:
    """Names for one stage: short ones, long ones of suffixes still tied, or single strings."""
    if not block.num_rows:
        return blocks.asked_rows(0, np.zeros(0, np.uint64), np.zeros(0, np.int64), buckets)
    suffixes = _suffixes(block)
    names = suffixes.short
    if stage > 1:
        short, long = _levels(suffixes, found, stage)
        names = suffixes.long[short > 1] if stage == 2 else suffixes.full_names(suffixes.ahead(_unsettled(short, long)))
    distinct, counts = np.unique(names, return_counts=True)
    return blocks.asked_rows(block["block"][0].as_py(), distinct, counts, buckets)


def _levels(suffixes: Suffixes, found: pa.Table, stage: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """How often each sampled suffix's short and long name occur (long: 0 where the short one is unique)."""
    short = _counts(suffixes.short, _answers(found, 1))
    long = np.zeros(len(short), np.int64)
    if stage > 2:
        long[short > 1] = _counts(suffixes.long[short > 1], _answers(found, 2))
    return short, long


def _unsettled(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Sampled suffixes whose short name repeats, but not always within the same long stretch."""
    return (short > 1) & (long != short)


def _remove(columns: int, block: pa.Table, found: pa.Table) -> pa.Table:
    """The bytes left of each text, and how many were removed in how many runs."""
    block = block.sort_by("row")
    suffixes = _suffixes(block)
    short, long = _levels(suffixes, found)
    repeated = suffixes.ahead(long > 1)
    wanted = suffixes.ahead(_unsettled(short, long))
    repeated[np.flatnonzero(wanted)[_counts(suffixes.full_names(wanted), _answers(found, 3)) > 1]] = True
    starts = np.flatnonzero(repeated)
    gone = suffixes.spread(starts, starts + LENGTH)
    kept, removed, spans = [], [], []
    for text, end in zip(suffixes.texts, suffixes.ends.tolist()):
        out = gone[end - len(text):end]
        n = int(out.sum())
        kept.append(np.frombuffer(text, np.uint8)[~out].tobytes() if n else text)
        removed.append(n)
        spans.append(int((np.diff(out, prepend=False) & out).sum()) if n else 0)
    return pa.table([*[block[f"kept_{i}"] for i in range(columns)], pa.array([len(t) for t in suffixes.texts], pa.int64()),
                     pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
                    names=[*[f"kept_{i}" for i in range(columns)], "n_bytes", "left", "n_removed", "n_spans"])


def without_repeated_bytes(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The texts of ``docs`` without any byte of a 400-byte string that also begins elsewhere.

    Elsewhere includes the same text, overlapping places and repeated rows;
    strings don't cross texts.  All copies go, the first too.  Returns the
    columns in ``keep``, n_bytes, left (the remaining bytes, which may cut
    through a character), n_removed and n_spans (removed runs).  Null counts
    as empty.
    """
    dealt, n_blocks = blocks.in_blocks(docs, *[F.col(c).alias(f"kept_{i}") for i, c in enumerate(keep)], F.col(text).alias("text"))
    texts = blocks.by_block(dealt, n_blocks)
    buckets = n_blocks * (blocks.BLOCK_BYTES // 16) // BUCKET_KEYS + 1
    answered = texts.groupBy("block").applyInArrow(lambda block: _ask(buckets, 1, block), blocks.ASKED)
    found = blocks.stored(blocks.totals(answered)).withColumn("stage", F.lit(1))

    def asking(stage: int):
        return lambda block, some: _ask(buckets, stage, block, some)

    for stage in (2, 3):
        asked = texts.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(
            asking(stage), blocks.ASKED)
        found = found.unionByName(blocks.stored(blocks.totals(asked)).withColumn("stage", F.lit(stage)))
    kinds = dict(dealt.dtypes)
    schema = ", ".join([*[f"kept_{i} {kinds[f'kept_{i}']}" for i in range(len(keep))],
                        "n_bytes long, left binary, n_removed long, n_spans long"])
    out = texts.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(
        lambda block, some: _remove(len(keep), block, some), schema)
    return out.select(*[F.col(f"kept_{i}").alias(c) for i, c in enumerate(keep)], "n_bytes", "left", "n_removed", "n_spans")
