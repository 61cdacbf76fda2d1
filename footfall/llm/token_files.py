"""Token sequences in Arrow files: fixed-size lists for random access without copying.

Documents in ascending id order are encoded, each closed by an end id, and
laid end to end in sequences of equal length.  Each task writes one Arrow IPC
file whose batches hold ``tokens`` and ``mask`` as fixed-size lists, so
sequence i is found by arithmetic and read in place from a mapped file.  The
last sequence of a file is padded; its mask says where.  A second file beside
it lists the documents.  A manifest names the files that count: a task that is
run twice leaves a file that nothing points to.
"""

from __future__ import annotations

import functools
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from footfall.llm.keys import as_bytes

SEQUENCE = 2048
BATCH = 256
MANIFEST = "part int, file string, n_tokens long"

# Texts whose words are numbered together, distinct words encoded at once, and those remembered before a new start.
TEXTS, WORDS, REMEMBERED = 2048, 1 << 14, 500_000

# A space before a visible character begins a new word for the tokenizer
# whatever precedes it, so the stretches between can be encoded one by one.
# Marked are bytes that surely begin a visible character: white space beyond
# ASCII begins with C2, E1, E2 or E3.
VISIBLE = np.zeros(256, bool)
VISIBLE[[*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = True


class WordEncoder:
    """Encodes texts stretch by stretch, each distinct stretch once, and remembers those that recur."""

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {}

    def ids_of(self, words: list[str], often: np.ndarray) -> list[bytes]:
        """The packed ids of distinct words; those that occur ``often`` are remembered."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        out = list(map(self.known.get, words))
        new = [i for i, ids in enumerate(out) if ids is None]
        for at in range(0, len(new), WORDS):
            some = new[at:at + WORDS]
            for i, found in zip(some, self.tokenizer.encode_batch_fast([words[i] for i in some], add_special_tokens=False)):
                out[i] = array(self.kind.char, found.ids).tobytes()
        self.known.update((words[i], out[i]) for i in new if often[i])
        return out

    def encode(self, texts: list[bytes], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of some texts, each closed by ``end_id``, and how many belong to each text."""
        data = np.frombuffer(b"".join(texts) + b" ", np.uint8)
        bytes_of = np.array([len(text) for text in texts])
        ends = np.cumsum(bytes_of)
        begins = (data[:-1] == 0x20) & VISIBLE[data[1:]]
        begins[(ends - bytes_of)[bytes_of > 0]] = True
        starts = np.flatnonzero(begins)
        offsets = np.append(starts, len(data) - 1).astype(np.int32)
        words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).dictionary_encode()
        word = words.indices.to_numpy()
        found = self.ids_of(words.dictionary.cast(pa.string()).to_pylist(), np.bincount(word) > 1)
        flat, sizes = np.frombuffer(b"".join(found), self.kind), np.array(list(map(len, found)), np.int64) // self.kind.itemsize
        # Each word's ids are copied from where they stand in ``flat``, behind one end id for each text before.
        length, owner = sizes[word], np.searchsorted(ends, starts, side="right")
        step = np.arange(length.sum())
        out = np.full(len(step) + len(texts), end_id, self.kind)
        shift = (np.cumsum(sizes) - sizes)[word] - (np.cumsum(length) - length)
        out[step + np.repeat(owner, length)] = flat[step + np.repeat(shift, length)]
        return out, np.bincount(owner, length, len(texts)).astype(np.int64) + 1


@functools.lru_cache(maxsize=2)
def encoder(tokenizer: str) -> WordEncoder:
    return WordEncoder(tokenizer)


def place(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder given as URI or plain path."""
    if re.match(r"file:/(?!/)", folder):
        folder = folder.replace("file:/", "file:///", 1)
    store, path = fs.FileSystem.from_uri(folder)
    return (fs.LocalFileSystem(use_mmap=True) if isinstance(store, fs.LocalFileSystem) else store), path


def sequence_schema(kind: np.dtype, length: int) -> pa.Schema:
    return pa.schema({"tokens": pa.list_(pa.from_numpy_dtype(kind), length), "mask": pa.list_(pa.bool_(), length)})


def sequence_batch(ids: np.ndarray, schema: pa.Schema, length: int) -> pa.RecordBatch:
    """One batch of sequences; the last one is padded with 0 and masked out there."""
    padded = np.zeros(-(-len(ids) // length) * length, ids.dtype)
    padded[:len(ids)] = ids
    mask = pa.array(np.arange(len(padded)) < len(ids))
    return pa.record_batch([pa.FixedSizeListArray.from_arrays(pa.array(padded), type=schema.field(0).type),
                            pa.FixedSizeListArray.from_arrays(mask, type=schema.field(1).type)], schema=schema)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0, length: int = SEQUENCE,
                      doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode ``docs`` into ``folder``, a shared folder that this call may fill.

    ``tokenizer`` is the content of a tokenizer file (about 2 MB).  Documents
    with equal ids, null among them (first), follow in the order of a hash of
    their text.  A null text has only its end id.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = place(folder)
        words = encoder(tokenizer)
        schema = sequence_schema(words.kind, length)
        name = f"tokens-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.arrow"
        index = pa.schema({"doc_id": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64()})
        whole, total, waiting = length * BATCH, 0, np.zeros(0, words.kind)
        with store.open_output_stream(f"{path}/{name}") as out, pa.ipc.new_file(out, schema) as tokens, \
                store.open_output_stream(f"{path}/{name}.docs") as out2, pa.ipc.new_file(out2, index) as listed:
            for batch in batches:
                for at in range(0, batch.num_rows, TEXTS):
                    some = batch.slice(at, TEXTS)
                    ids, sizes = words.encode(as_bytes(some.column(1)), end_id)
                    listed.write_batch(pa.record_batch(
                        [some.column(0), pa.array(total + np.cumsum(sizes) - sizes), pa.array(sizes)], schema=index))
                    total += int(sizes.sum())
                    waiting = np.concatenate([waiting, ids])
                    while len(waiting) >= whole:
                        tokens.write_batch(sequence_batch(waiting[:whole], schema, length))
                        waiting = waiting[whole:]
            if len(waiting):
                tokens.write_batch(sequence_batch(waiting, schema, length))
        if total:
            yield pa.record_batch({"part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                                   "file": [name], "n_tokens": [total]})

    store, path = place(folder)
    store.create_dir(path, recursive=True)
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    tie = F.xxhash64("text")
    ordered = rows.repartitionByRange("doc_id", tie).sortWithinPartitions("doc_id", tie)
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")


def sequence_at(tokens: pa.ipc.RecordBatchFileReader, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and mask of one sequence; the ids are a view of the file's memory."""
    batch = tokens.get_batch(number // BATCH)
    ids, mask = batch.column(0), batch.column(1)
    length, at = ids.type.list_size, number % BATCH
    return (ids.flatten().slice(at * length, length).to_numpy(),
            mask.flatten().slice(at * length, length).to_numpy(zero_copy_only=False))


def ids_between(tokens: pa.ipc.RecordBatchFileReader, start: int, end: int) -> np.ndarray:
    """The ids from position ``start`` of the file up to ``end``."""
    length = tokens.schema.field(0).type.list_size
    per_batch, parts = length * BATCH, []
    for number in range(start // per_batch, (end - 1) // per_batch + 1):
        ids = tokens.get_batch(number).column(0).flatten().to_numpy()
        parts.append(ids[max(0, start - number * per_batch):end - number * per_batch])
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document, from the files: doc_id, start (ids of all documents
    before it), n_tokens and the CRC-32 of its ids as 32-bit integers."""
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    # One row per file, each of many megabytes: the list stays short.
    files, before = [], 0
    for row in manifest.orderBy("part").collect():
        files.append((row["file"], before))
        before += row["n_tokens"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = place(folder)
        for batch in batches:
            for name, first in zip(*(column.to_pylist() for column in batch.columns)):
                with store.open_input_file(f"{path}/{name}") as data, store.open_input_file(f"{path}/{name}.docs") as data2:
                    tokens, listed = pa.ipc.open_file(data), pa.ipc.open_file(data2)
                    for i in range(listed.num_record_batches):
                        docs = listed.get_batch(i)
                        starts, sizes = docs.column(1).to_numpy(), docs.column(2).to_numpy()
                        sums = [zlib.crc32(ids_between(tokens, a, a + n).astype("<u4").tobytes())
                                for a, n in zip(starts.tolist(), sizes.tolist())]
                        yield pa.record_batch({"doc_id": docs.column(0), "start": pa.array(starts + first),
                                               "n_tokens": docs.column(2), "ids_crc32": pa.array(sums, pa.int64())})

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    if not files:
        return spark.createDataFrame([], schema)
    listed = spark.createDataFrame(files, "file string, first long").repartition(len(files), "file")
    return listed.mapInArrow(read, schema)
