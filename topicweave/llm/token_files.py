"""Token ids in Arrow files: equal-length sequences that a trainer maps into memory and indexes.

A file holds record batches whose ``ids`` and ``mask`` are lists of one fixed size, so row ``i``
lies at a known place and is read without copying or parsing. Documents follow each other without
padding; only a file's last row is padded, with mask false. Beside the ids each row lists the
documents that start in it (``docs``) and where (``starts``).
"""

from __future__ import annotations

import json
import os
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicweave.llm.tables import kept_in_worker, read_table, saved
from topicweave.session import run_folder

ROWS_PER_BATCH = 256
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([-.,;:!?%&$*#]*)")


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words, up to about a million.

    The vocabulary's tokenizer drops white space and never merges across it, nor between letters
    and punctuation. So a text's ids are those of its words in a row, and a plain word's ids are
    those of its letters, in lower case, and of the punctuation after them.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        suffix = json.loads(tokenizer_json)["model"].get("end_of_word_suffix") or "\0"
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        self.words: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {"": b""}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        split = [(t or "").encode().split() for t in texts]
        if len(self.words) > 1_000_000:
            self.words, self.parts = {}, {"": b""}
        new: dict[bytes, tuple[str, str]] = {}
        for word in {w for words in split for w in words}.difference(self.words):
            plain = PLAIN_WORD.fullmatch(text := word.decode())
            new[word] = (plain[1].lower(), plain[2]) if plain else (text, "")
        self._learn(list({p for pair in new.values() for p in pair}.difference(self.parts)))
        for word, (letters, marks) in new.items():
            self.words[word] = self.parts[letters] + self.parts[marks]
        return [b"".join(map(self.words.__getitem__, words)) for words in split]

    def _learn(self, parts: list[str]) -> None:
        """Encode many parts in one text, which is faster, and cut its ids at the ends of words."""
        for k in range(0, len(parts), 500):
            group = parts[k:k + 500]
            simple = [p for p in group if PLAIN_WORD.fullmatch(p) or PLAIN_WORD.fullmatch("a" + p)]
            ids = np.array(self.tokenizer.encode(" ".join(simple), add_special_tokens=False).ids, self.dtype)
            cuts = np.flatnonzero(self.ends_word[ids]) + 1
            if len(cuts) == len(simple):
                self.parts.update((p, x.tobytes()) for p, x in zip(simple, np.split(ids, cuts[:-1])))
                group = list(set(group).difference(simple))
            for part, found in zip(group, self.tokenizer.encode_batch_fast(group, add_special_tokens=False)):
                self.parts[part] = np.array(found.ids, self.dtype).tobytes()


def _row_schema(length: int, dtype: np.dtype) -> pa.Schema:
    return pa.schema([
        ("ids", pa.list_(pa.from_numpy_dtype(dtype), length)), ("mask", pa.list_(pa.bool_(), length)),
        ("docs", pa.list_(pa.int64())), ("starts", pa.list_(pa.int32())),
    ])


class _RowWriter:
    """Cuts a run of documents into rows and writes them batch by batch."""

    def __init__(self, out: pa.NativeFile, length: int, dtype: np.dtype):
        self.schema, self.length, self.dtype = _row_schema(length, dtype), length, dtype
        self.file = pa.ipc.new_file(out, self.schema)
        self.ids: list[bytes] = []
        self.docs: list[tuple[int | None, int]] = []  # id and start, counted from the first unwritten token
        self.waiting = self.tokens = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.docs.append((doc_id, self.waiting))
        self.ids.append(ids)
        self.waiting += len(ids) // self.dtype.itemsize
        self.tokens += len(ids) // self.dtype.itemsize
        if self.waiting >= ROWS_PER_BATCH * self.length:
            self.flush(self.waiting // self.length)

    def flush(self, rows: int) -> None:
        flat = np.frombuffer(b"".join(self.ids), self.dtype)
        cut = rows * self.length
        ids, real = np.zeros(cut, self.dtype), np.zeros(cut, bool)
        ids[:len(flat)], real[:len(flat)] = flat[:cut], True
        docs = [d for d in self.docs if d[1] < cut]
        starts = np.array([s for _, s in docs], np.int64)
        offsets = pa.array(np.searchsorted(starts, np.arange(rows + 1) * self.length), pa.int32())
        self.file.write_batch(pa.RecordBatch.from_arrays([
            pa.FixedSizeListArray.from_arrays(pa.array(ids), self.length),
            pa.FixedSizeListArray.from_arrays(pa.array(real), self.length),
            pa.ListArray.from_arrays(offsets, pa.array([d for d, _ in docs], pa.int64())),
            pa.ListArray.from_arrays(offsets, pa.array((starts % self.length).astype(np.int32))),
        ], schema=self.schema))
        self.docs = [(d, s - cut) for d, s in self.docs if s >= cut]
        self.ids = [flat[cut:].tobytes()]
        self.waiting = max(0, len(flat) - cut)

    def close(self) -> None:
        if self.waiting:
            self.flush(-(-self.waiting // self.length))
        self.file.close()


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, length: int = 2048, end_id: int = 1,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode whole texts in ascending id order; returns ``part, path, tokens``, one row per file.

    ``part`` numbers the files in document order. Every text ends with ``end_id``; a null text has
    only that. Null ids come first. A repeated attempt at a task writes a file of its own, and only
    listed files count.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept_in_worker(WordEncoder, vocabulary.value)
        end = np.array([end_id], encoder.dtype).tobytes()
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.arrow"
        with store.open_output_stream(f"{root}/{name}") as out:
            rows = _RowWriter(out, length, encoder.dtype)
            for batch in batches:
                for key, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist())):
                    rows.add(key, ids + end)
            rows.close()
        yield pa.RecordBatch.from_pydict({
            "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
            "path": [f"{folder}/{name}"], "tokens": [rows.tokens]})

    ordered = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return saved(ordered.mapInArrow(write, "part int, path string, tokens long"), "token-file-list")


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in the files of ``part, path, tokens``.

    ``start`` counts the ids of all documents before it, over all files. ``ids`` holds
    little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for listed in batches:
            for path, first in zip(listed.column(0).to_pylist(), listed.column(1).to_pylist()):
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as source:
                    yield from _documents(pa.ipc.open_file(source), first)

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    placed = files.select("path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("first"))
    # As many tasks as files: Spark would put the few rows of the list into one.
    return placed.repartition(max(1, files.count())).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def _documents(file: pa.ipc.RecordBatchFileReader, first: int) -> Iterator[pa.RecordBatch]:
    """Put a file's documents together again; one that runs on into the next batch waits for it."""
    waiting: list[tuple[int | None, list[np.ndarray]]] = []

    def ready(documents: list[tuple[int | None, list[np.ndarray]]]) -> pa.RecordBatch:
        nonlocal first
        ids = [np.concatenate(parts) for _, parts in documents]
        sizes = np.array([len(x) for x in ids], np.int64)
        starts = first + np.cumsum(sizes) - sizes
        first += int(sizes.sum())
        return pa.RecordBatch.from_arrays([
            pa.array([d for d, _ in documents], pa.int64()), pa.array(starts, pa.int64()), pa.array(sizes),
            pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary())],
            ["doc_id", "start", "n_tokens", "ids"])

    for k in range(file.num_record_batches):
        batch = file.get_batch(k)
        length = batch.schema.field("ids").type.list_size
        real = int(np.count_nonzero(batch.column("mask").values.to_numpy(zero_copy_only=False)))
        ids = batch.column("ids").values.to_numpy()[:real]
        starts = batch.column("starts")
        rows = np.repeat(np.arange(len(starts)), np.diff(starts.offsets.to_numpy()))
        cuts = (rows * length + starts.values.to_numpy()).tolist()
        if waiting:
            waiting[-1][1].append(ids[:cuts[0] if cuts else real])
        for doc, start, stop in zip(batch.column("docs").values.to_pylist(), cuts, [*cuts[1:], real]):
            waiting.append((doc, [ids[start:stop]]))
        if len(waiting) > 1:
            yield ready(waiting[:-1])
            waiting = waiting[-1:]
    if waiting:
        yield ready(waiting)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, then describe every document as read back from them."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = write_token_files(read_table(spark, data_dir, "documents"), run_folder(spark, "token-files"), path)
    return read_token_files(files).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
