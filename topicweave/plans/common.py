"""Shared helpers for the query plans: table locations and run folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from topicweave.schemas import ADDRESS_RANGE, READER_COMMIT, TOPIC_TABLES
from topicweave.session import run_folder, table_path
from topicweave.sources.lines import read_line_table
from topicweave.sources.topics import read_topic_table, read_topic_tables


def topic(spark: SparkSession, data_dir: str, name: str, stream: bool = False) -> DataFrame:
    return read_topic_table(spark, table_path(data_dir, name), stream=stream)


def all_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topic_tables(spark, [table_path(data_dir, t) for t in TOPIC_TABLES])


def lines(spark: SparkSession, data_dir: str, stream: bool = False) -> DataFrame:
    return read_line_table(spark, table_path(data_dir, "text_lines"), stream=stream)


def commits(spark: SparkSession, data_dir: str) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, "reader_commits"))
    return df.select(*[F.col(f.name).cast(f.dataType) for f in READER_COMMIT.fields])


def ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, "address_ranges"))
    return df.select(*[F.col(f.name).cast(f.dataType) for f in ADDRESS_RANGE.fields])


class RunFolders:
    """Checkpoint and output folders of a named job.

    With ``folder`` a later call goes on where the last one stopped; without it, the job starts anew in a
    folder of its own under the checkpoint root.
    """

    def __init__(self, spark: SparkSession, name: str, folder: str | None = None):
        self.root = folder.rstrip("/") if folder else run_folder(spark, name)

    def checkpoint(self, part: str = "main") -> str:
        return f"{self.root}/checkpoint/{part}"

    def output(self, part: str = "main") -> str:
        return f"{self.root}/output/{part}"


def typed(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns, in order, cast to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
