"""Sinks: console, files, Kafka and topic tables.

Publishing writes a whole DataFrame in one Spark job, so the write completes or fails as a
whole (Kafka writes are at-least-once on retry; file writes commit atomically).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicweave.schemas import ENVELOPE
from topicweave.session import path_exists


def console_options(num_rows: int = 20, truncate: bool = True) -> dict[str, str]:
    """Options of Spark's console sink."""
    return {"numRows": str(num_rows), "truncate": "true" if truncate else "false"}


def producer_options(
    batch_size: int = 262_144,
    linger_ms: int = 10,
    acks: str = "1",
    compression: str = "snappy",
    client_id: str | None = None,
) -> dict[str, str]:
    """Kafka producer settings for Spark's Kafka sink: batch size, linger, acknowledgement,
    compression and client id."""
    opts = {
        "kafka.batch.size": str(batch_size),
        "kafka.linger.ms": str(linger_ms),
        "kafka.acks": acks,
        "kafka.compression.type": compression,
    }
    if client_id:
        opts["kafka.client.id"] = client_id
    return opts


def publish_kafka(df: DataFrame, bootstrap_servers: str, topic: str, **producer) -> None:
    """Publish ``value`` (and ``key`` when present) to a Kafka topic; keyless when no key."""
    cols = [F.col("value").cast("binary").alias("value")]
    if "key" in df.columns:
        cols.insert(0, F.col("key").cast("binary").alias("key"))
    (
        df.select(*cols)
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .options(**producer_options(**producer))
        .save()
    )


def as_topic_rows(df: DataFrame, topic: str, partitions: int = 4, base_offset: int = 0) -> DataFrame:
    """Envelope rows for a topic table.

    Existing ``partition``/``offset`` columns are kept. Otherwise a keyed message goes to
    the partition of its key's hash, a keyless one to the partition of its payload's hash,
    and offsets are unique and rising within each writing task (gaps allowed, as in a
    compacted topic). ``timestamp`` defaults to the write time (producer time).
    """
    key = F.col("key").cast("binary") if "key" in df.columns else F.lit(None).cast("binary")
    part = (
        F.col("partition").cast("int")
        if "partition" in df.columns
        else F.pmod(F.xxhash64(F.coalesce(key, F.col("value"))), F.lit(partitions)).cast("int")
    )
    offset = (
        F.col("offset").cast("bigint")
        if "offset" in df.columns
        else (F.lit(base_offset) + F.monotonically_increasing_id()).cast("bigint")
    )
    ts = F.col("timestamp") if "timestamp" in df.columns else F.current_timestamp()
    return df.select(
        key.alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        part.alias("partition"),
        offset.alias("offset"),
        ts.cast("timestamp").alias("timestamp"),
        F.lit(0).alias("timestampType"),
    ).select(*[F.col(f.name).cast(f.dataType) for f in ENVELOPE.fields])


def write_topic_table(df: DataFrame, path: str, topic: str, partitions: int = 4, mode: str = "append") -> None:
    """Publish to a topic table (Parquet with the envelope columns), partitioned by topic.

    New offsets continue after the largest one in the table, so a position always names one message.
    One job publishes to a table at a time.
    """
    spark, after = df.sparkSession, 0
    if mode == "append" and path_exists(spark, path):
        largest = spark.read.schema(ENVELOPE).parquet(path).agg(F.max("offset")).first()[0]
        after = 0 if largest is None else largest + 1
    as_topic_rows(df, topic, partitions, after).write.mode(mode).partitionBy("topic").parquet(path)


def append_topic_rows(rows: DataFrame, path: str) -> None:
    """Append rows that already have their positions to a topic table, in one job: all of them or none."""
    ready = rows.withColumns({
        "key": F.col("key") if "key" in rows.columns else F.lit(None),
        "timestamp": F.col("timestamp") if "timestamp" in rows.columns else F.current_timestamp(),
        "timestampType": F.lit(0)})
    ready.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ENVELOPE.fields]).write.mode("append").parquet(path)
