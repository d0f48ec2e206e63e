"""Word tokens and counts over text lines (batch or stream)."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicweave.functions.text import split_spaces
from topicweave.operators.invoices import rank_top


def tokens(lines: DataFrame, column: str = "value") -> DataFrame:
    """One row per space-separated token (``word``), unchanged."""
    return lines.select(F.explode(split_spaces(F.col(column))).alias("word"))


def word_counts(lines: DataFrame, column: str = "value") -> DataFrame:
    """Occurrences of every distinct token. The aggregation combines map-side, so very
    frequent words do not concentrate rows in one task."""
    return tokens(lines, column).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_words(lines: DataFrame, k: int = 20, column: str = "value") -> DataFrame:
    """The k most frequent tokens; ties go to the smaller token."""
    return rank_top(word_counts(lines, column), [F.desc("count"), F.asc("word")], k).select("rank", "word", "count")


def distinct_words(lines: DataFrame, rsd: float = 0.01, column: str = "value") -> DataFrame:
    """Exact token total and a HyperLogLog++ estimate of distinct tokens, in one pass."""
    return tokens(lines, column).agg(
        F.approx_count_distinct("word", rsd).alias("distinct_words"), F.count(F.lit(1)).alias("tokens")
    )


def heavy_hitter_words(lines: DataFrame, share: float = 0.001, column: str = "value") -> DataFrame:
    """Tokens making up at least ``share`` of all tokens, with their exact counts.

    The counts are kept (memory, spilling to disk) so the total comes from them rather than
    from a second pass over the lines."""
    counts = word_counts(lines, column).persist(StorageLevel.MEMORY_AND_DISK)
    total = counts.agg(F.sum("count")).first()[0] or 0
    return counts.filter(F.col("count") >= F.lit(share * total))
