"""Byte-level BPE encoding as a tree: halves are encoded on their own and then joined.

Encoded texts form a monoid.  Two neighbours are joined by encoding anew only
the text around their border, grown on both sides up to a place where the
split into words is certain whatever surrounds it; tokens beyond such places
can't change.  Decoding joins the tokens' bytes.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.blocks import tidied

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A space before a visible character always begins a new word of the pattern:
# no alternative continues past a space, and runs of white space leave their
# last space to the word behind them.
CERTAIN_CUT = re.compile(r" (?=\S)")

# Texts up to this many characters are encoded in one go.
LEAF_CHARS = 1 << 13


@functools.lru_cache(maxsize=4)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file's content, built once per process."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


def last_cut(text: str, start: int, end: int) -> int:
    """The last certain cut inside text[start:end], or ``start``."""
    at = text.rfind(" ", start, end - 1)
    while at >= 0 and text[at + 1].isspace():
        at = text.rfind(" ", start, at)
    return max(at, start)


def first_cut(text: str, start: int, end: int) -> int:
    """The first certain cut inside text[start:end], or ``end``."""
    found = CERTAIN_CUT.search(text, start, end)
    return found.start() if found else end


def encode(text: str, bpe: tiktoken.Encoding, start: int = 0, end: int | None = None,
           leaf: int = LEAF_CHARS) -> list[int]:
    """Token ids of text[start:end], equal to those of encoding it at once."""
    end = len(text) if end is None else end
    if end - start <= leaf:
        return bpe.encode_ordinary(text[start:end])
    middle = (start + end) // 2
    left, right = encode(text, bpe, start, middle, leaf), encode(text, bpe, middle, end, leaf)
    before, after = last_cut(text, start, middle), first_cut(text, middle, end)
    if after > middle:
        tail = len(bpe.encode_ordinary(text[before:middle]))
        head = len(bpe.encode_ordinary(text[middle:after]))
        del left[len(left) - tail:]
        left += bpe.encode_ordinary(text[before:after])
        right = right[head:]
    return left + right


def decode(ids: list[int], bpe: tiktoken.Encoding, leaf: int = LEAF_CHARS) -> bytes:
    """The bytes of some token ids: those of the first half, then those of the second."""
    if len(ids) <= leaf:
        return bpe.decode_bytes(ids)
    middle = len(ids) // 2
    return decode(ids[:middle], bpe, leaf) + decode(ids[middle:], bpe, leaf)


def with_token_ids(docs: DataFrame, ranks: bytes, text: str = "text", ids: str = "ids", decoded_sha256: str | None = None) -> DataFrame:
    """``docs`` with the column ``ids``: token ids as little-endian unsigned 32-bit integers.

    ``ranks`` is the content of a rank file (about 1 MB); it travels with the
    tasks.  A null text has no tokens.  ``decoded_sha256`` names a further column for
    the digest of the bytes that the ids decode to, which shows whether they
    hold the whole text.  Columns of these names are replaced.
    """
    kind = pa.struct([("ids", pa.binary()), ("digest", pa.string())])

    @F.arrow_udf("ids binary, digest string")
    def encoded(texts: pa.Array) -> pa.Array:
        bpe, parts = encoding(ranks), [pa.array([], kind)]
        # A few texts at a time: only packed results are held for the whole batch.
        for at in range(0, len(texts), 256):
            some = [encode(text or "", bpe) for text in texts.slice(at, 256).to_pylist()]
            parts.append(pa.array([{
                "ids": np.array(ids, "<u4").tobytes(),
                "digest": hashlib.sha256(decode(ids, bpe)).hexdigest() if decoded_sha256 else None} for ids in some], kind))
        return tidied(pa.concat_arrays(parts))

    result = encoded(F.col(text))
    return docs.withColumns({ids: result["ids"]} | ({decoded_sha256: result["digest"]} if decoded_sha256 else {}))


def with_decoded(docs: DataFrame, ranks: bytes, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """``docs`` with the column ``out``: the bytes that the token ids stand for."""
    @F.pandas_udf("binary")
    def decoded(rows: pd.Series) -> pd.Series:
        bpe = encoding(ranks)
        return rows.map(lambda row: decode(np.frombuffer(row or b"", "<u4").tolist(), bpe))

    return docs.withColumn(out, decoded(F.col(ids)))
