"""A corpus pipeline: grade, drop near duplicates, cut repeated passages, mix sources, tokenize.

``run(spark, folder)`` applies :data:`STAGES` to the folder's ``documents``. Each stage takes the
documents that the one before kept; its result is written to shared storage and read again. All
but the last stage return documents with the columns they were given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicweave.llm.near_duplicates import near_duplicates
from topicweave.llm.quality_classifier import fit_on_labels, grade_texts
from topicweave.llm.repeated_passages import remove_repeated_passages
from topicweave.llm.sampled_segmentation import sample_segmentations
from topicweave.llm.source_mixing import mix_sources
from topicweave.llm.tables import read_table, saved


class Numbered:
    """Documents whose columns have numbers for names, so that no name can clash with what a stage adds."""

    def __init__(self, docs: DataFrame):
        self.names = {name: f"_{i}" for i, name in enumerate(docs.columns)}
        self.docs = docs.toDF(*self.names.values())

    def named(self, docs: DataFrame, **changed: Column) -> DataFrame:
        """The documents under their own names, with some columns changed."""
        return docs.select(*[changed.get(name, F.col(number)).alias(name) for name, number in self.names.items()])


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic or poor than good."""
    model, rows = fit_on_labels(docs.select("doc_id", "text"), read_table(spark, data_dir, "labels")), Numbered(docs)
    return rows.named(grade_texts(rows.docs, model, text=rows.names["text"]).filter("p_top >= 0.5"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    dropped = near_duplicates(docs).filter(~F.col("kept")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of over 50 words found in several places; a document of which nothing is left goes."""
    rows = Numbered(docs)
    text, n_chars = (F.col(rows.names[c]) for c in ("text", "n_chars"))
    cut = remove_repeated_passages(docs, length=51, in_words=True).filter("n_removed > 0").select(
        F.col("doc_id").alias(rows.names["doc_id"]), F.col("kept_bytes").cast("string").alias("rest"))
    left = rows.docs.join(cut.dropDuplicates([rows.names["doc_id"]]), rows.names["doc_id"], "left").filter(
        "rest IS NULL OR trim(rest) <> ''")
    return rows.named(left, text=F.coalesce("rest", text),
                      n_chars=F.when(F.col("rest").isNull(), n_chars).otherwise(F.length("rest")))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources reach their target sizes; rows without id stay."""
    rows = Numbered(docs)
    copies = mix_sources(docs).filter("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias(rows.names["doc_id"])).agg(
        F.max("copies").alias("copies"))
    taken = rows.docs.join(copies, rows.names["doc_id"], "left")
    return rows.named(taken.select("*", F.explode(F.array_repeat(F.lit(0), F.coalesce("copies", F.lit(1))))))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Two sampled segmentations of every document."""
    return sample_segmentations(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality grades", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), "pipeline-" + name.replace(" ", "-"))
    return docs
