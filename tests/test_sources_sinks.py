"""Source and sink option maps, publishing to topic tables, the command line and the quarantine job."""

import os

from pyspark.sql import functions as F

from topicweave import cli
from topicweave.functions.avro import avro_decode
from topicweave.plans.flow_queries import flow_decode_quarantine_stream
from topicweave.schemas import ADDRESS_RANGE, NETFLOW
from topicweave.sinks import as_topic_rows, console_options, producer_options
from topicweave.sources import kafka_options
from topicweave.sources.topics import read_topic_table

from .test_flows import flow, flow_messages
from .test_streaming import write_part


def test_kafka_source_options():
    opts = kafka_options("b:9092", "order", fail_on_data_loss=False, max_offsets_per_trigger=500, min_partitions=8)
    assert opts == {"kafka.bootstrap.servers": "b:9092", "subscribe": "order", "startingOffsets": "earliest",
                    "failOnDataLoss": "false", "maxOffsetsPerTrigger": "500", "minPartitions": "8"}


def test_producer_and_console_options():
    assert producer_options(client_id="gen-1") == {
        "kafka.batch.size": "262144", "kafka.linger.ms": "10", "kafka.acks": "1",
        "kafka.compression.type": "snappy", "kafka.client.id": "gen-1"}
    assert console_options(5, False) == {"numRows": "5", "truncate": "false"}


def test_topic_rows_get_unique_positions(spark):
    df = spark.range(1000).select(F.col("id").cast("string").cast("binary").alias("value")).repartition(7)
    rows = as_topic_rows(df, "x", partitions=4).collect()
    assert len({(r.partition, r.offset) for r in rows}) == 1000
    assert {r.partition for r in rows} <= {0, 1, 2, 3} and all(r.key is None for r in rows)


def test_command_line_publishes_synthetic_flows(spark, scratch):
    ranges = os.path.join(scratch, "ranges")
    spark.createDataFrame([(1, "10.0.0.0/24", "internal", "a")], ADDRESS_RANGE).write.parquet(ranges)
    target = os.path.join(scratch, "netflow")
    assert cli.run(["netflow-synthetic", "--ranges", ranges, "--count", "20", "--cycle", "2", "--target", target],
                   spark) == 0
    published = spark.read.parquet(target)
    assert published.count() == 40 and {r.topic for r in published.select("topic").distinct().collect()} == {"netflow"}
    decoded = avro_decode(published.select("value"), NETFLOW)
    assert decoded.select("export_proto_seqno").distinct().count() == 20


def test_quarantine_stream_writes_each_message_once(spark, scratch):
    src = os.path.join(scratch, "flow_messages.parquet")
    os.makedirs(src)
    write_part(flow_messages(spark, [flow(1), flow(2)], extra_payloads=[None, b"\x02"]), src, "a")
    flows, bad = flow_decode_quarantine_stream(spark, scratch)
    assert sorted(r.export_proto_seqno for r in flows.collect()) == [1, 2]
    assert sorted(r.reason for r in bad.collect()) == ["bad_datum", "null_payload"]
    assert read_topic_table(spark, src).count() == 4


def test_command_line_publishes_random_text(spark, scratch):
    target = os.path.join(scratch, "plain")
    assert cli.run(["random-text", "--count", "25", "--topic", "order", "--target", target], spark) == 0
    values = [bytes(r.value).decode() for r in spark.read.parquet(target).collect()]
    assert len(values) == 25 and all(len(v) == 10 and v.isupper() and v.isalpha() for v in values)
