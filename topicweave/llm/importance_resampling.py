"""Draw the documents that look most like a target collection, by importance weights of hashed n-grams.

Every run of consecutive words falls into a bucket by its CRC-32. A bucket that is more frequent in the
target than in the corpus has a positive gain, and a document weighs the sum over its runs. Gumbel noise
turns the highest scores into a random draw without replacement in proportion to the weights.

Each text is scanned once. The scan keeps the running CRC after every word; the CRC of any run of words
then follows from two of these, because the part before the run can be cancelled by shifting it over
GF(2). A longer run costs no more than a single word.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicweave.llm.tables import read_table, saved, text_groups
from topicweave.operators.numbering import number_rows

# Lower-cases A-Z and turns every ASCII character but digits and letters into a space.
NORMALISED = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
SPACED_WORD = re.compile(rb" [^ ]+")


def _shift_tables(powers: int = 32) -> np.ndarray:
    """``tables[k, j, b]``: what byte ``j`` of a CRC becomes, if it is ``b``, after ``2 ** k`` more zero bytes."""
    def spread(columns: np.ndarray) -> np.ndarray:
        bits = (np.arange(256)[:, None] >> np.arange(8)) & 1
        return np.stack([np.bitwise_xor.reduce(np.where(bits, columns[8 * j:8 * j + 8], 0), axis=1)
                         for j in range(4)]).astype(np.uint32)

    columns = np.array([crc32(b"\0", 1 << i) ^ crc32(b"\0", 0) for i in range(32)], np.uint32)
    tables = []
    for _ in range(powers):
        tables.append(spread(columns))
        columns = _apply(tables[-1], columns)
    return np.stack(tables)


def _apply(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return (table[0][crc & 255] ^ table[1][(crc >> 8) & 255] ^ table[2][(crc >> 16) & 255] ^ table[3][crc >> 24])


SHIFTS = _shift_tables()


def shifted(crc: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The share of a prefix with CRC ``crc`` in the CRC of that prefix and ``lengths`` more bytes."""
    crc = crc.copy()
    for k in range(int(lengths.max(initial=0)).bit_length()):
        rows = np.flatnonzero((lengths >> k) & 1)
        crc[rows] = _apply(SHIFTS[k], crc[rows])
    return crc


def run_hashes(texts: list[str | None], longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The CRC-32 of every run of 1 to ``longest`` words, the text that holds it, and each text's word count.

    The running CRC goes on from one text to the next; runs never do.
    """
    after, sizes, counts, crc = [0], [], [], 0
    for text in texts:
        words = SPACED_WORD.findall(b" " + (text or "").encode().translate(NORMALISED))
        for word in words:
            crc = crc32(word, crc)
            after.append(crc)
        sizes.extend(map(len, words))
        counts.append(len(words))
    ends = np.array(after, np.uint32)
    reach = np.concatenate(([0], np.cumsum(np.array(sizes, np.int64))))  # bytes up to the end of each word
    space = np.uint32(crc32(b" ", 0))
    starts = _apply(SHIFTS[0], ends[:-1]) ^ space  # past the space in front of each word
    words_in = np.array(counts, np.int64)
    owner = np.repeat(np.arange(len(texts)), words_in)
    hashes, owners = [], []
    for n in range(1, longest + 1):
        first = np.flatnonzero(owner[:len(owner) - n + 1] == owner[n - 1:]) if len(owner) >= n else np.empty(0, np.int64)
        length = reach[first + n] - reach[first] - 1
        hashes.append(ends[first + n] ^ shifted(starts[first], length))
        owners.append(owner[first])
    return np.concatenate(hashes), np.concatenate(owners), words_in


def bucket_counts(rows: DataFrame, text: str, longest: int, buckets: int) -> np.ndarray:
    """How many runs of words each bucket holds over all rows; only ``buckets`` sums reach the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(buckets, np.int64)
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for start, stop in text_groups(texts):
                found += np.bincount(run_hashes(texts[start:stop], longest)[0] % buckets, minlength=buckets)
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], ["bucket", "n"])

    counted = rows.select(F.col(text).alias("text")).mapInArrow(count, "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of the target's share to the corpus's, smoothed by one run a bucket."""
    s_all, t_all = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log(((t + 1) * s_all) / ((s + 1) * t_all)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10_000,
             min_words: int = 20, seed: int = 2024, doc_id: str = "doc_id", text: str = "text",
             target_text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_words, n_features, weight, score, rank``.

    ``rank`` numbers the drawn documents from 1 by falling score, ties by rising id; it is null for the
    others. Of the N documents with at least ``min_words`` words, ``percent`` in a hundred are drawn. Words
    are runs of digits, letters and non-ASCII characters, A-Z in lower case. A null or empty text has
    no words and weight 0. Repeated rows count as documents of their own and get the same score. A null
    id draws its noise from an empty id. Without a target text all gains are small and about equal.
    """
    gains = bucket_gains(bucket_counts(docs, text, longest, buckets),
                         bucket_counts(target, target_text, longest, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for start, stop in text_groups(texts):
                crc, owner, words = run_hashes(texts[start:stop], longest)
                features = np.bincount(owner, minlength=stop - start)
                weight = np.bincount(owner, gains[crc % buckets], stop - start).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[start:stop], pa.array(words), pa.array(features), pa.array(weight)],
                    ["doc_id", "n_words", "n_features", "weight"])

    weighed = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long")
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = saved(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))), "importance")
    able = F.col("n_words") >= min_words
    drawn = scored.filter(able).count() * percent // 100
    ranked = number_rows(scored, able.desc(), F.col("score").desc(), F.col("doc_id"), into="place")
    return ranked.select("doc_id", "n_words", "n_features", "weight", "score",
                         F.when(F.col("place") < drawn, F.col("place") + 1).alias("rank"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tenth of all longer documents that reads most like the benchmark texts, ranked among all others."""
    drawn = resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
