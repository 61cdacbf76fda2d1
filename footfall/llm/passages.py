"""Passages that repeat across documents, word for word or nearly so.

Each text is thinned out to seeds, runs of a few words chosen by their own
hash alone, so that equal runs are chosen whatever stands beside them.  All
places of a seed are matched with its first place in the corpus only, never
with each other.  Where all seeds of 50 words in a row are repeated, the first
place of the whole row is looked up as well, since its seeds may each stand
first in another document.  A document's
matches with another are chained: a Fenwick tree finds for each match the best
chain to continue, in which both texts move forward and gaps cost.  A chain is
aligned word by word from its first match, and anew from the next match
wherever the texts part.  Each aligned piece is judged on its own: how alike
the passages are, and where they end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm import blocks, keys

# One in so many runs of this many words is a seed; seeds on one diagonal at most JOINED words apart are one match.
SEED_WORDS, ONE_IN, JOINED = 4, 3, 16
MIN_WORDS, LIKENESS = 50, 0.8
GAP_COST = 0.2
# Words around a chain that its ends may reach into, and the longest edit that an alignment steps over.
MARGIN, STEP = 64, 24
BUCKET_KEYS = 1 << 21

ASKED = "block long, bucket int, keys binary, docs binary, words binary"
FIRSTS = "block long, bucket int, blocks binary, docs binary, words binary"
CHAINS = "block long, doc long, start long, stop long, of_block long, of_doc long, of_start long, of_stop long, at binary, of_at binary"


def seeds(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chosen seeds of some texts: their keys, text numbers and word numbers in the text."""
    long = np.where(counts >= SEED_WORDS, counts, 0)
    kept = np.repeat(counts >= SEED_WORDS, counts)
    shingles, n = keys.shingle_keys(words[kept], long, SEED_WORDS)
    chosen = shingles % np.uint64(ONE_IN) == 0
    doc = np.repeat(np.arange(len(counts)), n)
    word = np.arange(len(shingles)) - np.repeat(np.cumsum(n) - n, n)
    return shingles[chosen], doc[chosen], word[chosen]


def _texts(block: pa.Table) -> list[bytes]:
    """Texts of a block in the order of their rows, which numbers them."""
    return keys.as_bytes(block.sort_by("row")["text"])


def _asked(number: int, key: np.ndarray, doc: np.ndarray, word: np.ndarray, buckets: int) -> pa.Table:
    """The first place of each key within the block."""
    distinct, first = np.unique(key, return_index=True)
    asked = blocks.asked_rows(number, distinct, doc[first], buckets)
    words = blocks.asked_rows(0, distinct, word[first], buckets)
    return asked.rename_columns(["block", "bucket", "keys", "docs"]).append_column("words", words["counts"])


def _ask(buckets: int, block: pa.Table) -> pa.Table:
    return _asked(block["block"][0].as_py(), *seeds(*keys.word_keys(_texts(block))), buckets)


def _places(number: int, key: np.ndarray, doc: np.ndarray, word: np.ndarray, firsts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The first place (block, text, word) of each key of a block, and whether the key has other places."""
    _, first, place, often = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
    firsts = firsts.sort_by("bucket")
    of_block, of_doc, of_word = (
        np.concatenate([np.zeros(0, np.int64), *[blocks.unpack(x) for x in firsts[c].to_pylist()]])
        for c in ("blocks", "docs", "words"))
    own = of_block < 2
    found = np.stack([np.where(own, number, of_block - 2), np.where(own, doc[first], of_doc), np.where(own, word[first], of_word)])
    return found[:, place], ((of_block > 0) | (often > 1))[place]


def repeated_rows(words: np.ndarray, counts: np.ndarray, doc: np.ndarray, word: np.ndarray, own: np.ndarray,
                  repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All rows of ``MIN_WORDS`` words whose seeds are all repeated: their keys, text numbers and word numbers.

    ``own`` tells which seeds have their first place right there.  A row with only such seeds, the
    ones next to it included, is left out: whoever repeats it is led here by every seed.
    """
    firsts = np.cumsum(counts) - counts
    n = np.maximum(counts - MIN_WORDS + 1, 0)
    of = np.repeat(np.arange(len(counts)), n)
    at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    start = firsts[of] + at
    place = firsts[doc] + word
    low, high = np.searchsorted(place, start), np.searchsorted(place, start + MIN_WORDS - SEED_WORDS + 1)
    single, led = np.append(0, np.cumsum(~repeated)), np.append(0, np.cumsum(~(repeated & own)))
    wanted = (single[high] == single[low]) & (led[np.minimum(high + 1, len(place))] > led[np.maximum(low - 1, 0)])
    start = start[wanted]
    sums = keys.running_hash(words)
    return keys.stretch_keys(sums, start, start + MIN_WORDS), of[wanted], at[wanted]


def _matches(block: pa.Table, firsts: pa.Table) -> tuple[int, tuple, np.ndarray, tuple]:
    """The block's number, its seeds, their first places, and its repeated rows of words."""
    number = block["block"][0].as_py() if block.num_rows else 0
    words, counts = keys.word_keys(_texts(block))
    key, doc, word = seeds(words, counts)
    found, repeated = _places(number, key, doc, word, firsts)
    own = (found == np.stack([np.full(len(doc), number), doc, word])).all(0)
    return number, (doc, word), found, repeated_rows(words, counts, doc, word, own, repeated)


def _ask_rows(buckets: int, block: pa.Table, firsts: pa.Table) -> pa.Table:
    number, _, _, rows = _matches(block, firsts)
    return _asked(number, *rows, buckets)


def _first_places(asked: pa.Table) -> pa.Table:
    """For each key asked for, its first place in the corpus.

    Blocks count from 2; 0 says that only the asker has the key, and 1 that the first place is the asker's own.
    """
    asked = asked.sort_by("block")
    held = [np.frombuffer(x, np.uint64) for x in asked["keys"].to_pylist()]
    sizes = [len(x) for x in held]
    _, first, place, often = np.unique(np.concatenate(held), return_index=True, return_inverse=True, return_counts=True)
    source = np.repeat(asked["block"].to_numpy(), sizes)
    docs, words = (np.concatenate([blocks.unpack(x) for x in asked[c].to_pylist()]) for c in ("docs", "words"))
    at = first[place]
    other = source[at] != source
    cuts = np.cumsum(sizes)[:-1]
    numbers = np.where(other, source[at] + 2, often[place] > 1)
    packed = [pa.array([blocks.pack(x) for x in np.split(values, cuts)], pa.binary())
              for values in (numbers, np.where(other, docs[at], 0), np.where(other, words[at], 0))]
    return pa.table([asked["block"], asked["bucket"], *packed], names=["block", "bucket", "blocks", "docs", "words"])


def chained(own: np.ndarray, other: np.ndarray) -> list[tuple[int, int, np.ndarray, np.ndarray]]:
    """Chains of matches between two texts: stops in both, and where the matches of the chain begin in both.

    ``own`` and ``other`` are the word numbers of the matches, sorted by the
    first.  Neighbours on one diagonal are one match of their joint length, of
    which the first and the last are named.
    """
    new = np.ones(len(own), bool)
    new[1:] = (own[1:] - other[1:] != own[:-1] - other[:-1]) | (own[1:] - own[:-1] > JOINED)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(own)) - 1
    starts, stops = own[first].tolist(), (own[last] + SEED_WORDS).tolist()
    others, other_stops = other[first].tolist(), (other[last] + SEED_WORDS).tolist()
    if len(starts) == 1:
        ends = np.unique([first[0], last[0]])
        return [(stops[0], other_stops[0], own[ends], other[ends])]
    # A Fenwick tree over the other text's word numbers holds the best chain that ends at or before each.
    ranks = {x: i + 1 for i, x in enumerate(sorted({*others, *other_stops}))}
    tree: list[tuple[float, int]] = [(-1e18, -1)] * (len(ranks) + 1)
    score, before, waiting = [0.0] * len(starts), [-1] * len(starts), sorted(range(len(starts)), key=stops.__getitem__)
    ended = 0
    for i in sorted(range(len(starts)), key=starts.__getitem__):
        while ended < len(waiting) and stops[waiting[ended]] <= starts[i]:
            j = waiting[ended]
            value, at = (score[j] + GAP_COST * (stops[j] + other_stops[j]), j), ranks[other_stops[j]]
            while at < len(tree):
                tree[at] = max(tree[at], value)
                at += at & -at
            ended += 1
        best, at = (-1e18, -1), ranks[others[i]]
        while at:
            best = max(best, tree[at])
            at -= at & -at
        gain = best[0] - GAP_COST * (starts[i] + others[i])
        score[i], before[i] = stops[i] - starts[i] + max(gain, 0.0), best[1] if gain > 0 else -1
    chains, used = [], set()
    for i in sorted(range(len(starts)), key=lambda i: -score[i]):
        at, held = i, []
        if i in used:
            continue
        while True:
            used.add(at)
            held += [first[at], last[at]]
            if before[at] < 0 or before[at] in used:
                break
            at = before[at]
        ends = np.unique(held)
        chains.append((stops[i], other_stops[i], own[ends], other[ends]))
    return chains


def _chain(block: pa.Table, firsts: pa.Table) -> pa.Table:
    """Chains of the block's documents with the first places of their seeds and repeated rows of words."""
    long = firsts["long"].to_numpy()
    number, (doc, word), found, (key, row_doc, row_word) = _matches(block, firsts.filter(pa.array(~long)))
    more, _ = _places(number, key, row_doc, row_word, firsts.filter(pa.array(long)))
    doc, word = np.append(doc, row_doc), np.append(word, row_word)
    of_block, of_doc, of_word = np.concatenate([found, more], 1)
    match = np.flatnonzero((of_block != number) | (of_doc != doc))
    match = match[np.lexsort((of_word[match], word[match], of_doc[match], of_block[match], doc[match]))]
    pair = np.stack([doc[match], of_block[match], of_doc[match]])
    cuts = np.flatnonzero(np.concatenate([[True], (np.diff(pair) != 0).any(0)])) if len(match) else match
    rows = []
    for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(match)]):
        some = match[a:b]
        for stop, of_stop, at, of_at in chained(word[some], of_word[some]):
            start, of_start = int(at[0]), int(of_at[0])
            rows.append((number, int(doc[some[0]]), start, stop, int(of_block[some[0]]), int(of_doc[some[0]]), of_start, of_stop,
                         blocks.pack(at - start), blocks.pack(of_at - of_start)))
    kinds = {"long": pa.int64(), "binary": pa.binary()}
    return pa.table({name: pa.array([row[i] for row in rows], kinds[kind])
                     for i, (name, kind) in enumerate(x.split() for x in CHAINS.split(", "))})


def _quote(block: pa.Table, places: pa.Table) -> pa.Table:
    """The words at some places of the block as 32-bit keys, a margin on both sides included."""
    if not places.num_rows:
        return places.append_column("quoted", pa.array([], pa.binary()))
    words, counts = keys.word_keys(_texts(block))
    words, firsts = words.astype(np.uint32), np.cumsum(counts) - counts
    quoted = [words[firsts[d] + max(0, a - MARGIN):firsts[d] + min(counts[d], b + MARGIN)].tobytes()
              for d, a, b in zip(*(places[c].to_pylist() for c in ("of_doc", "of_start", "of_stop")))]
    return places.append_column("quoted", pa.array(quoted, pa.binary()))


def between(same: np.ndarray) -> list[int]:
    """Rows of ``same`` whose words agree, counted from the front up to one word and from the back behind it."""
    n = min(same.shape)
    if not n or not same.any():
        return []
    front, back = same.diagonal(), same[::-1, ::-1].diagonal()[::-1]
    agreed = np.append(0, np.cumsum(front)) + np.append(np.cumsum(back[::-1])[::-1], 0)
    turn = int(agreed.argmax())
    return [*np.flatnonzero(front[:turn]).tolist(), *(np.flatnonzero(back[turn:]) + turn + same.shape[0] - n).tolist()]


def aligned(own: np.ndarray, other: np.ndarray, i: int, j: int) -> list[tuple[int, int]]:
    """Align two word runs forward from a matching pair of places: the stretches [start, stop) of ``own`` that are equal.

    Equal runs are followed; at a difference, the nearest place on both sides
    where three words agree again is looked for.  Single words that agree up to
    there count as well.
    """
    runs = []
    while i < len(own) and j < len(other):
        n = min(len(own) - i, len(other) - j)
        differs = own[i:i + n] != other[j:j + n]
        run = int(differs.argmax()) if differs.any() else n
        if run:
            runs.append((i, i + run))
        i, j = i + run, j + run
        a, b = own[i:i + STEP + 2], other[j:j + STEP + 2]
        if len(a) < 3 or len(b) < 3:
            break
        same = a[:, None] == b[None]
        three = same[:-2, :-2] & same[1:-1, 1:-1] & same[2:, 2:]
        x, y = np.nonzero(three)
        if not len(x):
            break
        nearest = (x + y).argmin()
        x, y = int(x[nearest]), int(y[nearest])
        runs += [(i + k, i + k + 1) for k in between(same[:x, :y])]
        i, j = i + x, j + y
    return runs


def alike(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest stretches from one equal run to another that are long enough and alike enough, left to right."""
    if not runs or runs[-1][1] - runs[0][0] < MIN_WORDS:
        return []
    starts, stops = np.array(runs).T
    matched = np.cumsum(stops - starts)
    # A stretch from run a to run b is alike enough where after[b] >= before[a].
    before, after = matched - (stops - starts) - LIKENESS * starts, matched - LIKENESS * stops
    least = np.minimum.accumulate(before)
    first = np.searchsorted(-least, -after - 1e-6)
    b = int((stops - starts[np.minimum(first, np.arange(len(runs)))]).argmax())
    a = min(int(first[b]), b)
    if stops[b] - starts[a] < MIN_WORDS:
        return []
    left, right = alike(runs[:a]), alike(runs[b + 1:])
    # A run at the end that is shorter than the gap before it belongs to the passage by chance.
    while a < b and stops[b - 1] - starts[a] >= MIN_WORDS and stops[b] - starts[b] < starts[b] - stops[b - 1]:
        b -= 1
    while a < b and stops[b] - starts[a + 1] >= MIN_WORDS and stops[a] - starts[a] < starts[a + 1] - stops[a]:
        a += 1
    return [*left, (int(starts[a]), int(stops[b])), *right]


def pieces(own: np.ndarray, other: np.ndarray, at: np.ndarray, other_at: np.ndarray) -> list[tuple[int, int]]:
    """Passages of ``own`` that stand in ``other``, aligned from the matches at the given places."""
    found, end = [], 0
    for i, j in zip(at.tolist(), other_at.tolist()):
        if i < end:
            continue
        back = aligned(own[end:i][::-1], other[:j][::-1], 0, 0)
        runs = [(i - b, i - a) for a, b in reversed(back)] + aligned(own, other, i, j)
        found += alike(runs)
        end = runs[-1][1]
    return found


def cut(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The text without the words of the spans, and without the white space behind them."""
    inside = ~keys.SPACE[np.frombuffer(text + b" ", np.uint8)]
    starts = np.append(np.flatnonzero(np.diff(inside, prepend=False))[::2], len(text))
    kept, at = [], 0
    for start, stop in spans:
        kept.append(text[at:starts[start]])
        at = starts[stop]
    return b"".join([*kept, text[at:]])


def _remove(columns: list[str], block: pa.Table, chains: pa.Table) -> pa.Table:
    """The block's documents without the passages that appear earlier."""
    block = block.sort_by("row")
    texts = keys.as_bytes(block["text"])
    spans: dict[int, list[tuple[int, int]]] = {}
    found = chains.to_pylist()
    docs = sorted({c["doc"] for c in found})
    words, counts = keys.word_keys([texts[d] for d in docs])
    held = dict(zip(docs, np.split(words.astype(np.uint32), np.cumsum(counts)[:-1])))
    for c in found:
        low, of_low = max(0, c["start"] - MARGIN), max(0, c["of_start"] - MARGIN)
        own, other = held[c["doc"]][low:c["stop"] + MARGIN], np.frombuffer(c["quoted"], np.uint32)
        at, of_at = blocks.unpack(c["at"]) + c["start"] - low, blocks.unpack(c["of_at"]) + c["of_start"] - of_low
        some = [(low + start, low + stop) for start, stop in pieces(own, other, at, of_at)]
        if some:
            spans.setdefault(c["doc"], []).extend(some)
    removed, n = [0] * len(texts), [0] * len(texts)
    for doc, some in spans.items():
        joined: list[tuple[int, int]] = []
        for start, stop in sorted(some):
            if joined and start <= joined[-1][1]:
                joined[-1] = (joined[-1][0], max(stop, joined[-1][1]))
            else:
                joined.append((start, stop))
        texts[doc] = cut(texts[doc], joined)
        removed[doc], n[doc] = sum(b - a for a, b in joined), len(joined)
    whole = block["text"].to_pylist()
    text = [texts[i].decode() if n[i] else whole[i] for i in range(len(texts))]
    out = {c: block[f"kept_{i}"] for i, c in enumerate(columns)}
    return pa.table([*out.values(), pa.array(text, pa.string()), pa.array(removed, pa.int64()), pa.array(n, pa.int64())],
                    names=[*[f"kept_{i}" for i in range(len(columns))], "text", "removed_words", "removed_passages"])


def without_repeats(docs: DataFrame, text: str = "text", counts: bool = True) -> DataFrame:
    """``docs`` with each passage of 50 words or more left only where it appears first.

    Passages count as repeated when four fifths of their words align.  New
    columns, unless ``counts`` is false: removed_words and removed_passages
    (columns of these names are replaced).  Null, empty and short texts stay as they are, as do passages
    that repeat within one document only; a repeated row loses its whole text
    to the first one.
    """
    new = ["removed_words", "removed_passages"] if counts else []
    columns = [c for c in docs.columns if c.lower() not in [text.lower(), *new]]
    dealt, n_blocks = blocks.in_blocks(docs, *[F.col(c).alias(f"kept_{i}") for i, c in enumerate(columns)], F.col(text).alias("text"))
    texts = blocks.by_block(dealt, n_blocks)
    buckets = n_blocks * (blocks.BLOCK_BYTES // 25) // BUCKET_KEYS + 1
    plain = blocks.by_block(dealt.select("block", "row", "text"), n_blocks)
    asked = plain.groupBy("block").applyInArrow(lambda block: blocks.tidied(_ask(buckets, block)), ASKED)
    firsts = blocks.stored(asked.groupBy("bucket").applyInArrow(_first_places, FIRSTS))
    rows_asked = plain.groupBy("block").cogroup(firsts.groupBy("block")).applyInArrow(
        lambda block, found: blocks.tidied(_ask_rows(buckets, block, found)), ASKED)
    row_firsts = blocks.stored(rows_asked.groupBy("bucket").applyInArrow(_first_places, FIRSTS))
    firsts = firsts.withColumn("long", F.lit(False)).unionByName(row_firsts.withColumn("long", F.lit(True)))
    chains = blocks.stored(plain.groupBy("block").cogroup(firsts.groupBy("block")).applyInArrow(
        lambda block, found: blocks.tidied(_chain(block, found)), CHAINS))
    # A passage that many documents repeat is quoted once and then joined to all its chains.
    at = ["of_block", "of_doc", "of_start", "of_stop"]
    places = texts.groupBy("block").cogroup(chains.select(*at).distinct().groupBy("of_block")).applyInArrow(
        _quote, "of_block long, of_doc long, of_start long, of_stop long, quoted binary")
    quoted = chains.join(places, at)
    kinds = dict(dealt.dtypes)
    schema = ", ".join([*[f"kept_{i} {kinds[f'kept_{i}']}" for i in range(len(columns))],
                        "text string, removed_words long, removed_passages long"])
    out = texts.groupBy("block").cogroup(quoted.groupBy("block")).applyInArrow(
        lambda block, found: blocks.tidied(_remove(columns, block, found)), schema)
    named = out.select(*[F.col(f"kept_{i}").alias(c) for i, c in enumerate(columns)],
                       F.col("text").alias(text), *new)
    return named.select(*[c for c in docs.columns if c.lower() not in new], *new)
