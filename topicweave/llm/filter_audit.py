"""What each filter of a filter chain really removes: in every order, and as its fair share.

A document's fate depends only on which filters it fails, so one pass sorts all documents into the few
classes of failed filters. Everything else is arithmetic on the class counts. A set of filters removes the
documents that fail any of them; a step in a chain removes the difference between two such sets.
The fair (Shapley) share of a filter is a difference too: the potential of all filters minus the
potential without it, where the potential of a set follows from those of its subsets (Hart and
Mas-Colell).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b
from itertools import permutations

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicweave.llm.tables import read_table, saved

UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#$%&*|"
FILTERS = "ABCDE"  # few words, repeated words, capitals, symbols, copy of a smaller id


def potentials(removed: list[int], filters: int) -> list[int]:
    """``filters!`` times the potential of every set of filters, from what each set removes; all are whole numbers."""
    out = [0] * (1 << filters)
    for chosen in range(1, 1 << filters):
        inside = [i for i in range(filters) if chosen >> i & 1]
        out[chosen] = (math.factorial(filters) * removed[chosen] + sum(out[chosen ^ 1 << i] for i in inside)) // len(inside)
    return out


def chain_report(classes: pd.DataFrame, names: str) -> pd.DataFrame:
    """Every order and step for one part of the corpus, from at most ``2 ** len(names)`` class counts."""
    n = len(names)
    sizes = {c: [0] * (1 << n) for c in ("docs", "good", "toxic")}
    for row in classes.itertuples(index=False):
        for c, counts in sizes.items():
            counts[row.failed] += getattr(row, c)
    gone = {c: [sum(x for failed, x in enumerate(counts) if failed & chosen) for chosen in range(1 << n)]
            for c, counts in sizes.items()}
    potential = potentials(gone["docs"], n)
    everything, total = (1 << n) - 1, sum(sizes["docs"])
    rows = []
    for order in permutations(range(n)):
        before = 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            lost = {c: x[after] - x[before] for c, x in gone.items()}
            rows.append((classes["part"].iloc[0], "".join(names[k] for k in order), step, total - gone["docs"][after],
                         lost["docs"], gone["docs"][1 << i] - lost["docs"], sizes["docs"][1 << i], lost["good"],
                         lost["toxic"], potential[everything] - potential[everything ^ 1 << i]))
            before = after
    return pd.DataFrame(rows, columns=["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                                       "good_lost", "toxic_lost", "shapley"])


def audit_filters(marked: DataFrame, names: str) -> DataFrame:
    """The report on filters, one letter each, from rows of ``part, failed, good, toxic``.

    Bit ``i`` of ``failed`` tells that a document fails filter ``names[i]``; ``good`` and ``toxic`` are 1 or
    0. Per part, every order of the filters and every step has a row. ``shapley`` is what the step's
    filter removes, summed over all orders. Without rows there is no part and no report.
    """
    classes = marked.groupBy("part", "failed").agg(
        F.count("*").alias("docs"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))
    return classes.groupBy("part").applyInPandas(
        lambda part: chain_report(part, names),
        "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
        "good_lost long, toxic_lost long, shapley long")


def _text_failures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        failed, digests = [], []
        for text in batch.column(2).to_pylist():
            raw = (text or "").encode()
            words = raw.split()
            failed.append((len(words) < 200)
                          | (100 * len(set(words)) < 50 * len(words)) << 1
                          | (100 * (len(raw) - len(raw.translate(None, UPPER))) > 2 * len(text or "")) << 2
                          | (len(raw.translate(None, SYMBOLS)) < len(raw)) << 3)
            digests.append(blake2b(raw, digest_size=20).digest())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(failed, pa.int32()), pa.array(digests, pa.binary())],
            ["doc_id", "part", "failed", "digest"])


def mark_failures(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  source: str = "source") -> DataFrame:
    """``doc_id, part, failed, good, toxic``: which of :data:`FILTERS` each document fails, and its labels.

    A null text is empty; a null source is the part with an empty name. Copies are found over the whole
    table: per text the smallest id passes, and only rows with this id do. A row without id passes as
    well. Repeated label rows count once, and a mark set in any of them counts.
    """
    rows = saved(
        docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(source).cast("string"), F.lit("")).alias("part"),
                    F.col(text).alias("text"))
        .mapInArrow(_text_failures, "doc_id long, part string, failed int, digest binary"), "filter-failures")
    # The join is on the id, not on the text, so that a text with very many copies stays spread out.
    firsts = rows.groupBy("digest").agg(F.min("doc_id").alias("first")).select(
        F.col("first").alias("doc_id"), "digest", F.lit(0).alias("copy"))
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    none = F.lit(0)
    return rows.join(firsts, ["doc_id", "digest"], "left").join(marks, "doc_id", "left").select(
        "doc_id", "part",
        F.col("failed").bitwiseOR(F.when(F.col("doc_id").isNull(), 0).otherwise(F.coalesce("copy", F.lit(16)))).alias("failed"),
        F.coalesce("good", none).alias("good"), F.coalesce("toxic", none).alias("toxic"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report on five text filters over all documents, per source."""
    marked = mark_failures(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return audit_filters(marked, FILTERS)
