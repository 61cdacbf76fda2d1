"""64-bit keys of words, word shingles and byte windows, computed for many texts at once.

A text is a row of bytes; the polynomial hash of any stretch of it follows
from two entries of a running sum, so the keys of all windows of a text cost
a few vector operations, whatever the window's length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

# Texts are joined up to this many bytes before the vector operations.
CHUNK = 1 << 18

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse."""
    if len(_powers["up"]) < n:
        size = max(n, CHUNK + 1)
        for name, base in (("up", BASE), ("down", INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"][:n]


def mixed(keys: np.ndarray) -> np.ndarray:
    """Spread keys evenly over all 64 bits (the splitmix64 finalizer)."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def running_hash(data: np.ndarray) -> np.ndarray:
    """Running sums of byte times power; one entry more than there are bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(len(data))[0], out=sums[1:])
    return sums


def stretch_keys(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Keys of the stretches [start, end); equal bytes have equal keys."""
    raw = (sums[ends] - sums[starts]) * powers(len(sums))[1][starts]
    return mixed(raw + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def chunks(texts: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of whole texts of about ``CHUNK`` bytes, with the index of the first."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text) + 1
        if size >= CHUNK:
            yield first, texts[first:i + 1]
            first, size = i + 1, 0
    if first < len(texts):
        yield first, texts[first:]


def word_keys(texts: list[bytes], apart: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all words, text by text, and the number of words of each text.

    Words are runs of bytes that aren't marked in ``apart`` (ASCII white space,
    and always the space); A-Z count as a-z.
    """
    keys, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for _, some in chunks(texts):
        data = np.frombuffer(b" ".join(some).lower() + b" ", np.uint8)
        inside = ~apart[data]
        edges = np.flatnonzero(np.diff(inside, prepend=False))
        starts, ends = edges[::2], edges[1::2]
        keys.append(stretch_keys(running_hash(data), starts, ends))
        text_ends = np.cumsum([len(t) + 1 for t in some])
        counts.append(np.diff(np.searchsorted(starts, text_ends), prepend=0))
    return np.concatenate(keys), np.concatenate(counts)


def shingle_keys(words: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all runs of ``width`` words within one text, and their number per text.

    A text with fewer words, but at least one, has one shingle: all its words.
    """
    firsts = np.cumsum(counts) - counts
    n = np.where(counts == 0, 0, np.maximum(counts - width + 1, 1))
    at = np.repeat(firsts - (np.cumsum(n) - n), n) + np.arange(n.sum())
    length = np.repeat(np.minimum(counts, width), n)
    keys = length.astype(np.uint64)
    for k in range(width):
        inside = k < length
        step = words[np.minimum(at + k, len(words) - 1)] if len(words) else words
        keys = np.where(inside, mixed(keys * BASE + step), keys)
    return keys, n


def as_bytes(column) -> list[bytes]:
    """The texts of an Arrow string column as UTF-8; null counts as empty."""
    return [x or b"" for x in column.cast("binary").to_pylist()]
