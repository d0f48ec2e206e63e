"""Topic sources: topic tables (Parquet archives with the Kafka envelope) and Kafka itself.

A *topic table* is an ordinary Parquet table whose columns are Spark's Kafka source schema
(``key, value, topic, partition, offset, timestamp, timestampType``). It can be read as a
batch or as a file stream, so every transform written against the Kafka envelope also runs
on an archive.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicweave.schemas import ENVELOPE, POSITION
from topicweave.session import is_directory


def _stream_location(spark: SparkSession, path: str) -> tuple[str, dict[str, str]]:
    """A file stream needs a folder; a single-file table is read through its parent folder."""
    if is_directory(spark, path):
        return path, {}
    parent, name = os.path.split(path.rstrip("/"))
    return parent, {"pathGlobFilter": name}


def read_topic_table(
    spark: SparkSession,
    path: str,
    stream: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a topic table as a batch or as a stream, with the declared envelope schema.

    Columns are selected by name and cast to the envelope types, so archives written with
    timestamps with or without a zone read the same way.
    """
    if not stream:
        df = spark.read.parquet(path)
    else:
        folder, opts = _stream_location(spark, path)
        reader = spark.readStream.schema(ENVELOPE).format("parquet").options(**opts)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        df = reader.load(folder)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ENVELOPE.fields])


def read_topic_tables(spark: SparkSession, paths: list[str], stream: bool = False) -> DataFrame:
    """Union of several topic tables (their topics never share a position)."""
    dfs = [read_topic_table(spark, p, stream=stream) for p in paths]
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def dedupe_positions(df: DataFrame) -> DataFrame:
    """Keep one row per (topic, partition, offset).

    An archive may hold a message twice; rows equal in position are exact copies, so on a
    batch the de-duplication is a plain ``distinct`` over the projected columns: a hash
    aggregate that combines map-side, whatever the column types. Project to the needed
    columns first so the shuffle carries only them.

    On a stream this keeps one state entry per position, which is exact however far apart the copies
    arrive (use the RocksDB state store at scale). Jobs that write tables with positions need no
    state: see ``streaming.batch_table.unseen``.
    """
    return df.dropDuplicates(POSITION) if df.isStreaming else df.distinct()


def offset_range(
    df: DataFrame,
    starts: dict[tuple[str, int], int] | None = None,
    ends: dict[tuple[str, int], int] | None = None,
) -> DataFrame:
    """Rows with ``start <= offset < end`` per topic partition.

    ``starts`` (inclusive) and ``ends`` (exclusive) map (topic, partition) to offsets; a
    partition without an entry is unbounded on that side, which is the same as the earliest
    and one past the latest offset present. Each bound leaves other partitions alone, and Parquet
    scans can use the comparisons to skip row groups.
    """
    bounds = [(key, F.col("offset") >= at) for key, at in (starts or {}).items()]
    bounds += [(key, F.col("offset") < at) for key, at in (ends or {}).items()]
    for (topic, partition), inside in bounds:
        df = df.filter((F.col("topic") != topic) | (F.col("partition") != partition) | inside)
    return df


def kafka_options(
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    fail_on_data_loss: bool = True,
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
    ending_offsets: str | None = None,
) -> dict[str, str]:
    """Options for Spark's Kafka source subscribed to one topic."""
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true" if fail_on_data_loss else "false",
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    if ending_offsets:
        opts["endingOffsets"] = ending_offsets
    return opts


def read_kafka(spark: SparkSession, stream: bool = True, **kwargs) -> DataFrame:
    """Kafka topic as a stream (default) or a bounded batch; needs the Kafka connector jar."""
    opts = kafka_options(**kwargs)
    if stream:
        opts.pop("endingOffsets", None)
        return spark.readStream.format("kafka").options(**opts).load()
    return spark.read.format("kafka").options(**opts).load()
