"""Queries over topic tables as a whole. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from topicweave.operators import topics as ops
from topicweave.operators.synthetic import next_text_messages
from topicweave.plans.common import RunFolders, all_topics, commits, topic, typed
from topicweave.schemas import ENVELOPE, POSITION, TOPIC_TABLES
from topicweave.session import path_exists
from topicweave.sinks import append_topic_rows
from topicweave.sources.topics import dedupe_positions, offset_range, read_kafka, read_topic_table
from topicweave.streaming import jobs
from topicweave.streaming.batch_table import BatchTable
from topicweave.streaming.replay import as_topic_messages, replay_schedule, replay_stream, run_until_second
from topicweave.streaming.runner import AVAILABLE_NOW, run_until_done

TEXT_SCHEMA = StructType([StructField("value", StringType())])


def topic_text_console(spark: SparkSession, data_dir: str, topic_name: str = "order", console: bool = False, folder: str | None = None) -> DataFrame:
    """Stream a text topic from its oldest message and show each payload as a string."""
    run = RunFolders(spark, "topic_text_console", folder)
    src = topic(spark, data_dir, "plain_messages", stream=True)
    q = jobs.topic_text(src, topic_name, run.checkpoint(), output=None if console else run.output(),
                        trigger=AVAILABLE_NOW, fmt="console" if console else "parquet")
    run_until_done(q)
    if console:
        return spark.createDataFrame([], TEXT_SCHEMA)
    return spark.read.schema(TEXT_SCHEMA).parquet(run.output())


def topic_text_from_kafka(spark: SparkSession, bootstrap_servers: str, topic_name: str = "order",
                          checkpoint: str | None = None, continuous: bool = False):
    """Start the text-topic job against Kafka: from the earliest offset, carrying on when
    requested offsets have expired, to the console. Returns the running query."""
    src = read_kafka(spark, bootstrap_servers=bootstrap_servers, topic=topic_name, fail_on_data_loss=False)
    run = RunFolders(spark, "topic_text_console", folder)
    trigger = jobs.CONTINUOUS_ONE_SECOND if continuous else None
    return jobs.topic_text(src, None, checkpoint or run.checkpoint(), trigger=trigger)


def topic_text_continuous(spark: SparkSession, data_dir: str, topic_name: str = "order", folder: str | None = None) -> DataFrame:
    """The text topic job for low latency.

    A continuous trigger (one-second checkpoint interval, map-only plan) needs a source that
    supports it, such as Kafka: ``jobs.topic_text(read_kafka(...), None, ..., trigger=
    jobs.CONTINUOUS_ONE_SECOND)``. A topic table is a file source, which only runs in
    micro-batches, so here the same map-only plan runs with an available-now trigger.
    """
    run = RunFolders(spark, "topic_text_continuous", folder)
    src = topic(spark, data_dir, "plain_messages", stream=True)
    q = jobs.topic_text(src, topic_name, run.checkpoint(), output=run.output(), trigger=AVAILABLE_NOW,
                        fmt="parquet", name="topic_text_continuous", once=False)
    run_until_done(q)
    return spark.read.schema(TEXT_SCHEMA).parquet(run.output())


def topic_dump_from_beginning(spark: SparkSession, data_dir: str, table: str = "plain_messages",
                              topic_name: str | None = "myTopic", folder: str | None = None) -> DataFrame:
    """Render each message of a topic, read from the beginning, as one text line with its
    position, key and value; a restart of the stream resumes after the last commit."""
    run = RunFolders(spark, "topic_dump_from_beginning", folder)
    src = topic(spark, data_dir, table, stream=True)
    if topic_name is not None:
        src = src.filter(F.col("topic") == F.lit(topic_name))
    q = jobs.topic_dump(src, run.output(), run.checkpoint(), trigger=AVAILABLE_NOW)
    run_until_done(q)
    return spark.read.schema(jobs.RENDERED_SCHEMA).parquet(run.output())


def topic_offset_range(spark: SparkSession, data_dir: str, tables: list[str] | None = None,
                       starts: dict[tuple[str, int], int] | None = None,
                       ends: dict[tuple[str, int], int] | None = None) -> DataFrame:
    """Bounded read between start (inclusive) and end (exclusive) offsets per (topic, partition).

    Defaults read every topic table from its earliest to one past its latest offset.
    """
    paths = tables or TOPIC_TABLES
    df = all_topics(spark, data_dir) if tables is None else _union(spark, data_dir, paths)
    bounded = offset_range(df.select("key", "value", *POSITION, "timestamp"), starts, ends)
    return dedupe_positions(bounded)


def _union(spark: SparkSession, data_dir: str, names: list[str]) -> DataFrame:
    out = topic(spark, data_dir, names[0])
    for n in names[1:]:
        out = out.unionByName(topic(spark, data_dir, n))
    return out


def topic_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """End offset, committed position and lag per reader and partition."""
    return ops.backlog(all_topics(spark, data_dir).select("topic", "partition", "offset"), commits(spark, data_dir))


def retention_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readers whose committed position points at expired messages, and how many they lost."""
    return ops.retention_gaps(all_topics(spark, data_dir).select("topic", "partition", "offset"),
                              commits(spark, data_dir))


def reader_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits that moved a reader's position backwards."""
    return ops.reader_rewinds(commits(spark, data_dir))


def publish_landing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, offset range and time range per topic partition."""
    return ops.landing_summary(all_topics(spark, data_dir))


def topic_throughput_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, payload bytes and null payloads per topic partition and minute."""
    return ops.throughput_minutes(all_topics(spark, data_dir))


def message_size_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload count, p50/p95/p99 and largest size per topic."""
    return ops.size_quantiles(all_topics(spark, data_dir))


def topic_time_disorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far message times step back within each partition, to size watermarks."""
    return ops.time_disorder(all_topics(spark, data_dir))


def topic_archive_parquet(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Archive the four topics continuously into Parquet partitioned by topic and date.

    One streaming query per source, running side by side, each with its own checkpoint and
    sink folder (a file sink's commit log belongs to one query); the archive is the union of
    the folders.
    """
    run = RunFolders(spark, "topic_archive_parquet", folder)
    started = [
        jobs.topic_archive(topic(spark, data_dir, name, stream=True), run.output(name), run.checkpoint(name),
                           trigger=AVAILABLE_NOW, name=f"topic_archive_{name}")
        for name in TOPIC_TABLES
    ]
    for q in started:
        run_until_done(q)
    parts = [spark.read.schema(jobs.ARCHIVE_SCHEMA).parquet(run.output(name)) for name in TOPIC_TABLES]
    out = reduce(DataFrame.unionByName, parts)
    return typed(out, jobs.ARCHIVE_SCHEMA)


def reader_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long messages waited for each reader, and how many still wait, per topic partition."""
    return ops.delivery_delay(all_topics(spark, data_dir), commits(spark, data_dir))


def topic_replay_rate(spark: SparkSession, data_dir: str, table: str = "invoice_messages", target_topic: str = "invoices_replay",
                      rate: int = 100_000, partitions: int = 4, folder: str | None = None) -> DataFrame:
    """Replay a topic table into another topic in time order, ``rate`` messages a second; returns what was published."""
    run = RunFolders(spark, "topic_replay_rate", folder)
    schedule = replay_schedule(topic(spark, data_dir, table), run.output("schedule"))
    target = BatchTable(spark, run.output("topic"), ENVELOPE)
    query = replay_stream(schedule, lambda messages, second: target.write(
        as_topic_messages(messages, target_topic, partitions), second), run.checkpoint(), rate)
    run_until_second(query, max(0, schedule.count() - 1) // rate)
    seq = F.col("offset") * partitions + F.col("partition")
    return target.rows().select(seq.alias("seq"), F.floor(seq / rate).cast("long").alias("second"), "key", "value", "topic")


def order_text_synthetic(spark: SparkSession, data_dir: str, topic_name: str = "order", n: int | None = None, seed: int = 0,
                         folder: str | None = None) -> DataFrame:
    """Append messages of random letters to a text topic, after its last offsets; returns the messages of this call.

    The given table stays as it is: the messages go to a topic table in ``folder``, whose offsets count as taken too.
    """
    path = RunFolders(spark, "order_text_synthetic", folder).output()
    taken = topic(spark, data_dir, "plain_messages")
    if path_exists(spark, path):
        taken = taken.unionByName(read_topic_table(spark, path))
    new = next_text_messages(taken, topic_name, n, seed)
    append_topic_rows(new, path)
    return new
