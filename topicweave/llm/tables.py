"""Reading the corpus tables and keeping intermediate results on shared storage."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from hashlib import blake2b
from types import ModuleType
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicweave.session import run_folder, table_path

T = TypeVar("T")

# A word is a run of characters other than space and the ASCII controls 9 to 13. In Python,
# ``bytes.split()`` cuts UTF-8 text at exactly these characters.
WORD = r"[^\x20\x09-\x0D]+"

WORDS_KEPT = 250_000  # that a task remembers something about at once


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder on shared storage and read it back.

    Later steps then neither recompute it nor lose it with an executor, and Spark knows its size.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_keys(doc_id: str, text: str) -> list[Column]:
    """Two never-null columns, ``k_id`` and ``k_text``, which only equal rows share.

    They let results be joined back to rows whose id is null or repeated.
    """
    return [
        F.coalesce(F.col(doc_id).cast("long"), F.lit(-1)).alias("k_id"),
        F.xxhash64(F.col(doc_id).isNull(), F.col(text)).alias("k_text"),
    ]


def slices(batches: Iterator[pa.RecordBatch], rows: int = 200) -> Iterator[pa.RecordBatch]:
    """The same rows, few at a time, so that what a task makes of its texts stays small."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)
    pa.default_memory_pool().release_unused()  # the worker lives on and may serve other stages


def text_groups(texts: Sequence[str | None], limit: int = 1 << 22) -> Iterator[tuple[int, int]]:
    """Start and stop of neighbouring texts with up to ``limit`` characters together, or of one longer text."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size > limit and i > start:
            yield start, i
            start, size = i, len(text or "")
    if start < len(texts):
        yield start, len(texts)


def kept_in_worker(make: Callable[[bytes | str], T], source: bytes | str) -> T:
    """``make(source)``, kept for the next tasks of the same Python worker, which Spark reuses.

    A worker keeps one result per ``make``, so another source takes the place of the last one.
    """
    kept = sys.modules.setdefault("_kept_in_worker", ModuleType("_kept_in_worker")).__dict__
    digest = blake2b(source.encode() if isinstance(source, str) else source).digest()
    if kept.get(make.__qualname__, (None,))[0] != digest:
        kept[make.__qualname__] = digest, make(source)
    return kept[make.__qualname__][1]
