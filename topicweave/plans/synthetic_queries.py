"""Synthetic tables built from the address ranges. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicweave.operators import synthetic as ops
from topicweave.plans.common import ranges
from topicweave.sinks import publish_kafka, write_topic_table


def cidr_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every host address of every listed range."""
    return ops.cidr_hosts(ranges(spark, data_dir))


def host_pick_uniform(spark: SparkSession, data_dir: str, n: int = 10_000, seed: int = 0) -> DataFrame:
    """n random host picks, uniform over all host entries of the ranges."""
    return ops.pick_hosts(spark, ranges(spark, data_dir), n, seed)


def netflow_synthetic(
    spark: SparkSession,
    data_dir: str,
    n: int = 10,
    cycles: int = 1,
    seed: int = 0,
    writer_id: str = "nfcol-synthetic",
    target: str | None = None,
    bootstrap_servers: str | None = None,
    **producer,
) -> DataFrame:
    """Synthetic flow records with their Avro encoding, repeated ``cycles`` times.

    ``cycles=0`` repeats the set without end, as a stream.
    When ``target`` (a topic-table folder) or ``bootstrap_servers`` (Kafka) is given the
    values are also published as keyless messages to the ``netflow`` topic in one job.
    """
    if cycles == 0:
        return ops.netflow_stream(spark, ranges(spark, data_dir), n, seed, writer_id=writer_id)
    rows = ops.netflow_records(spark, ranges(spark, data_dir), n, cycles, seed, writer_id)
    if target:
        write_topic_table(rows.select("value"), target, "netflow")
    if bootstrap_servers:
        publish_kafka(rows.select("value"), bootstrap_servers, "netflow", **producer)
    return rows
