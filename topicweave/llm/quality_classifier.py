"""A quality classifier for graded ratings: ordinal regression on hashed text.

A cumulative-link model gives every text one score, a sum of weights of its hashed words, and
places the grades on that line with ordered thresholds: ``P(grade >= k) = sigmoid(score - t_k)``.
All grades share the weights, so rare grades profit from the frequent ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from topicweave.llm.tables import WORDS_KEPT, read_table, slices

BUCKETS = 1 << 18
LETTERS = re.compile(rb"[a-z0-9\x80-\xff]+")
CAPITALS = re.compile(rb"[A-Z]+")


def _word_features(word: bytes) -> tuple[int, int]:
    """The buckets of a word in lower case without punctuation, and of its outline.

    The outline keeps punctuation and turns letters into ``a`` or ``A``: ``Hello!!`` gives ``Aa!!``.
    """
    plain = b"".join(LETTERS.findall(word.lower()))
    outline = LETTERS.sub(b"a", CAPITALS.sub(lambda m: b"A" if len(m[0]) == 1 else b"AA", word))
    return crc32(b"w" + plain) % BUCKETS, crc32(b"o" + outline) % BUCKETS


class _Features(dict):
    """Remembers the buckets of words; starts anew at :data:`WORDS_KEPT` to bound its memory."""

    def __missing__(self, word: bytes) -> tuple[int, int]:
        if len(self) >= WORDS_KEPT:
            self.clear()
        found = self[word] = _word_features(word)
        return found


def _buckets(text: str | None, known: _Features) -> np.ndarray:
    """The distinct buckets of a text: its words, outlines, length and share of distinct words."""
    words = (text or "").encode().split()
    distinct = set(words)
    pairs = [known[w] for w in distinct]
    shape = b"%d" % len(words).bit_length(), b"%d" % (10 * len(distinct) // max(1, len(words)))
    pairs.append((crc32(b"n" + shape[0]) % BUCKETS, crc32(b"d" + shape[1]) % BUCKETS))
    return np.unique(np.array(pairs, np.int32).reshape(-1))


@dataclass
class OrdinalModel:
    weights: np.ndarray  # one per bucket
    thresholds: np.ndarray  # ascending, one between each two neighbouring grades

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """``P(grade >= k)`` for k = 1, 2, ..., one column each."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -500, 500)))


def fit_ordinal(features: list[np.ndarray], grades: np.ndarray, n_grades: int, steps: int = 300,
                penalty: float = 1e-4) -> OrdinalModel:
    """Maximise the likelihood, less ``penalty`` times the sum of absolute weights, with Adam.

    Buckets seen in fewer than five rows, and one more per thousand rows, keep weight 0.
    """
    min_documents = 5 + len(features) // 1000
    weights = np.zeros(BUCKETS)
    gaps = np.zeros(n_grades - 1)  # first threshold, then logarithms of the distances
    gaps[0] = -2.0

    def thresholds() -> np.ndarray:
        return np.cumsum(np.concatenate((gaps[:1], np.exp(gaps[1:]))))

    if len(features) == 0:
        return OrdinalModel(weights, thresholds())
    flat = np.concatenate(features)
    row = np.repeat(np.arange(len(features)), [len(f) for f in features])
    common = np.bincount(flat, minlength=BUCKETS) >= min_documents
    use = common[flat]
    columns, column = np.unique(flat[use], return_inverse=True)
    row, n = row[use], len(features)
    state = [np.zeros(len(columns) + len(gaps)) for _ in range(3)]  # parameters and Adam's two moments
    value, first, second = state
    value[len(columns):] = gaps
    for step in range(1, steps + 1):
        w, gaps = value[:len(columns)], value[len(columns):]
        t = np.concatenate(([-np.inf], thresholds(), [np.inf]))
        score = np.bincount(row, weights=w[column], minlength=n)
        sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -500, 500)))
        high, low = sigmoid(t[grades + 1] - score), sigmoid(t[grades] - score)
        # of log(high - low): the derivatives by the upper and the lower threshold
        share = np.maximum(high - low, 1e-12)
        by_high, by_low = high * (1 - high) / share, -low * (1 - low) / share
        by_t = np.bincount(grades + 1, by_high, n_grades + 1) + np.bincount(grades, by_low, n_grades + 1)
        tail = np.cumsum(by_t[1:-1][::-1])[::-1]
        by_gap = np.concatenate((tail[:1], tail[1:] * np.exp(gaps[1:])))
        by_w = np.bincount(column, weights=-(by_high + by_low)[row], minlength=len(columns))
        slope = np.concatenate((by_w / n - penalty * np.sign(w), by_gap / n))
        first += 0.1 * (slope - first)
        second += 0.01 * (slope ** 2 - second)
        value += 0.1 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    weights[columns] = value[:len(columns)]
    gaps = value[len(columns):]
    return OrdinalModel(weights, thresholds())


def fit_grades(docs: DataFrame, ratings: DataFrame, n_grades: int, max_rows: int = 20_000) -> OrdinalModel:
    """Fit on at most ``max_rows`` rated texts, those whose id hashes lowest.

    ``docs`` has ``doc_id, text`` and ``ratings`` has ``doc_id, grade``. Null grades are left out and
    equal rows count once. Without rated texts every weight is 0. Only ids and hashes are shuffled to
    choose the texts; the texts themselves are then picked by the short list of those chosen.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Features()
        for batch in slices(batches):
            found = [_buckets(x, known) for x in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f.tobytes() for f in found], pa.binary()), batch.column(1)], ["buckets", "grade"])

    keyed = docs.select("doc_id", F.xxhash64("text").alias("k_text"), "text")
    rated = ratings.filter("grade IS NOT NULL").select("doc_id", F.col("grade").cast("int").alias("grade"))
    chosen = keyed.select("doc_id", "k_text").distinct().join(rated.distinct(), "doc_id").orderBy(
        F.xxhash64("doc_id"), "doc_id", "k_text", "grade").limit(max_rows)
    rows = (
        keyed.join(F.broadcast(chosen), ["doc_id", "k_text"]).groupBy("doc_id", "k_text", "grade")
        .agg(F.first("text").alias("text")).orderBy("doc_id", "k_text", "grade").select("text", "grade")
        .mapInArrow(hashed, "buckets binary, grade int").toPandas()
    )
    return fit_ordinal([np.frombuffer(b, np.int32) for b in rows["buckets"]],
                       rows["grade"].to_numpy(np.int64), n_grades)


def grade_of(labels: DataFrame) -> DataFrame:
    """``doc_id, grade`` from quality and toxicity marks: 0 toxic, 1 poor, 2 good; null if unknown."""
    grade: Column = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(
        (F.col("quality") == 1) & (F.col("toxic") == 0), 2)
    return labels.select("doc_id", grade.alias("grade"))


def grade_texts(docs: DataFrame, model: OrdinalModel, text: str = "text") -> DataFrame:
    """``docs`` with ``grade_score``, ``expected_grade`` and ``p_top`` (chance of the best grade).

    A null text is scored like an empty one, by the thresholds alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.weights.astype(np.float32), model.thresholds))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, thresholds = shared.value
        own, known = OrdinalModel(weights, thresholds), _Features()
        for batch in slices(batches):
            texts = batch.column(batch.schema.get_field_index(text)).to_pylist()
            scores = np.array([float(weights[_buckets(x, known)].sum(dtype=np.float64)) for x in texts])
            tails = own.tails(scores)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores, pa.float64()), pa.array(tails.sum(1), pa.float64()),
                 pa.array(tails[:, -1], pa.float64())],
                [*batch.schema.names, "grade_score", "expected_grade", "p_top"])

    added = [StructField(n, DoubleType()) for n in ("grade_score", "expected_grade", "p_top")]
    return docs.mapInArrow(score, StructType([*docs.schema.fields, *added]))


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> OrdinalModel:
    """The model for toxic, poor and good documents, from ``documents`` and ``labels`` tables."""
    return fit_grades(docs, grade_of(labels), 3)


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its expected grade and whether it is kept (more likely good than not)."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    graded = grade_texts(docs, fit_on_labels(docs, read_table(spark, data_dir, "labels")))
    return graded.select("doc_id", "expected_grade", "p_top", (F.col("p_top") >= 0.5).alias("kept"), "grade_score")
