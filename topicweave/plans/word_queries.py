"""Queries over text lines. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicweave.operators import words as ops
from topicweave.plans.common import RunFolders, lines
from topicweave.streaming import jobs
from topicweave.streaming.runner import AVAILABLE_NOW, run_until_done


def word_count_running(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Running word counts over a stream of lines, the complete table emitted after every
    batch; returns the last emitted table."""
    run = RunFolders(spark, "word_count_running", folder)
    q = jobs.running_word_count(lines(spark, data_dir, stream=True), run.checkpoint(), table=run.output(),
                                trigger=AVAILABLE_NOW)
    run_until_done(q)
    return jobs.last_word_counts(spark, run.output())


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per space-separated token of every line."""
    return ops.tokens(lines(spark, data_dir))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every distinct token over all lines."""
    return ops.word_counts(lines(spark, data_dir))


def word_count_top_k(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent tokens, ties to the smaller token."""
    return ops.top_words(lines(spark, data_dir), k)


def distinct_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact token total and an estimate of distinct tokens."""
    return ops.distinct_words(lines(spark, data_dir))


def word_heavy_hitters_approx(spark: SparkSession, data_dir: str, share: float = 0.001) -> DataFrame:
    """Tokens making up at least ``share`` of all tokens."""
    return ops.heavy_hitter_words(lines(spark, data_dir), share)
