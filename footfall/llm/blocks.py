"""Counts over the whole corpus for texts that are worked on block by block.

Documents are dealt into blocks of bounded size.  A block asks for the
corpus-wide totals of its keys (words, word pairs, text windows): it sends
each distinct key once, with its own count, to the bucket that owns the key.
A bucket adds up what all blocks sent and answers every block with the totals
in the order of its keys.  Frequent keys arrive once per block, so no key
makes a bucket large, and an answer holds no keys, only packed numbers.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable
from contextvars import ContextVar

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.operators.sizing import broadcast_if_small
from footfall.session import new_work_dir
from footfall.sources.sinks import hadoop_path

BLOCK_BYTES = 12 << 20
# Bits of a row's number that count within one file.
FILE_BITS = 33
ASKED = "block long, bucket int, keys binary, counts binary"
ANSWERED = "block long, bucket int, totals binary"

# Folders written so far by the innermost ``settled``.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def tidied(result):
    """``result``, once the memory that computing it left free is back with the machine.

    Python workers outlive their tasks.  Without this, an idle one keeps what
    its largest block took, beside the tasks that run after it.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)
    return result


def pack(numbers: np.ndarray) -> bytes:
    """Non-negative integers in the narrowest type that holds them, behind a byte with its width."""
    kind = np.min_scalar_type(int(numbers.max(initial=0)))
    return bytes([kind.itemsize]) + numbers.astype(kind).tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"<u{data[0]}", offset=1).astype(np.int64)


def numbered(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """The columns and ``row``, a number that each row keeps however often and by whatever machines it is read.

    It follows from the row's file and its place there, not from how the files
    are dealt to tasks, which changes with the number of executors.  A table
    that isn't read straight from files is stored first.
    """
    try:
        docs.select("_metadata.file_path", "_metadata.row_index")
    except AnalysisException:
        docs = stored(docs)
    # One row per file.
    files = docs.select(F.col("_metadata.file_path").alias("file")).distinct()
    files = stored(files.withColumn("number", F.row_number().over(Window.orderBy("file")).cast("long") - 1))
    placed = docs.select(*columns, F.col("_metadata.file_path").alias("of_file"), F.col("_metadata.row_index").alias("at"))
    placed = placed.join(broadcast_if_small(files), F.col("of_file") == F.col("file"))
    return placed.withColumn("row", F.shiftleft("number", FILE_BITS) + F.col("at")).drop("of_file", "at", "file", "number")


def in_blocks(docs: DataFrame, *columns: str | Column) -> tuple[DataFrame, int]:
    """The columns, ``text`` among them, dealt evenly into blocks (new columns ``row``, ``block``), and their number.

    ``block`` follows from the row's number, so repeated ids and copies spread
    as evenly as other rows.
    """
    placed = numbered(docs, *columns)
    size = placed.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = int(size // BLOCK_BYTES + 1)
    return placed.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(n).cast("long"))), n


def by_block(dealt: DataFrame, n: int) -> DataFrame:
    """The rows of each block together; used twice in one plan, they are shuffled once."""
    return dealt.repartition(n, "block")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared work folder and read back: compressed, and safe from lost executors."""
    path = new_work_dir(df.sparkSession, "blocks")
    made = _made.get()
    if made is not None:
        made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def settled(spark: SparkSession, make: Callable[[], DataFrame]) -> DataFrame:
    """The table that ``make`` returns, stored; all that was stored on the way to it is removed again."""
    made: list[str] = []
    before = _made.set(made)
    try:
        result = stored(make())
        made.pop()
        return result
    finally:
        _made.reset(before)
        for folder in made:
            fs, path = hadoop_path(spark, folder)
            fs.delete(path, True)


def asked_rows(block: int, keys: np.ndarray, counts: np.ndarray, buckets: int) -> pa.Table:
    """Sorted distinct keys and their counts, cut at the borders of the buckets."""
    owner = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    used, first = np.unique(owner, return_index=True)
    ends = np.append(first[1:], len(keys))
    return pa.table({
        "block": pa.array([block] * len(used), pa.int64()),
        "bucket": pa.array(used.astype(np.int32), pa.int32()),
        "keys": pa.array([keys[a:b].tobytes() for a, b in zip(first, ends)], pa.binary()),
        "counts": pa.array([pack(counts[a:b]) for a, b in zip(first, ends)], pa.binary()),
    })


def _add_up(asked: pa.Table) -> pa.Table:
    keys = [np.frombuffer(x, np.uint64) for x in asked["keys"].to_pylist()]
    counts = np.concatenate([unpack(x) for x in asked["counts"].to_pylist()])
    _, place = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.zeros(place.max() + 1, np.int64)
    np.add.at(totals, place, counts)
    parts = np.split(totals[place], np.cumsum([len(x) for x in keys])[:-1])
    return pa.table({"block": asked["block"], "bucket": asked["bucket"],
                     "totals": pa.array([pack(x) for x in parts], pa.binary())})


def totals(asked: DataFrame, added: Callable[[pa.Table], pa.Table] = _add_up,
           schema: str = ANSWERED) -> DataFrame:
    """Answers to the rows asked: corpus-wide totals in the order of each block's keys."""
    return asked.groupBy("bucket").applyInArrow(added, schema)


def answer(rows: pa.Table) -> np.ndarray:
    """The totals of one block, in the order of its sorted keys."""
    if not rows.num_rows:
        return np.zeros(0, np.int64)
    return np.concatenate([unpack(x) for x in rows.sort_by("bucket")["totals"].to_pylist()])
