"""Command-line entry points.

    python -m topicweave.cli netflow-synthetic --ranges address_ranges.parquet --count 1000000 --cycle 3 \
        --target /data/topics/netflow
    python -m topicweave.cli random-text --count 1000 --topic order --target /data/topics/plain
    python -m topicweave.cli invoice-flatten --source /data/topics/invoices --output /data/invoices_flat \
        --checkpoint /data/checkpoints/invoice_flatten_json

The session is built with ``session.CLUSTER_SETTINGS``; master, memory and the checkpoint
folder are whatever ``spark-submit`` or the environment configures.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from topicweave.functions.text import as_message_bytes
from topicweave.operators import synthetic
from topicweave.schemas import ADDRESS_RANGE
from topicweave.session import build_session
from topicweave.sinks import producer_options, publish_kafka, write_topic_table
from topicweave.sources import read_kafka, read_topic_table
from topicweave.streaming import jobs


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="topicweave")
    sub = parser.add_subparsers(dest="command", required=True)

    gen = sub.add_parser("netflow-synthetic", help="generate flow records and publish them as Avro messages")
    gen.add_argument("--ranges", required=True, help="address range table (Parquet)")
    gen.add_argument("--count", type=int, default=10, help="records per cycle")
    gen.add_argument("--cycle", type=int, default=1, help="times the set is repeated; 0 streams it forever")
    gen.add_argument("--seed", type=int, default=0)
    gen.add_argument("--writer-id", default="nfcol-synthetic")
    gen.add_argument("--target", help="topic-table folder to publish to")
    gen.add_argument("--bootstrap-servers", help="Kafka brokers to publish to")
    gen.add_argument("--topic", default="netflow")
    gen.add_argument("--checkpoint", help="checkpoint folder (endless mode)")
    gen.add_argument("--rows-per-second", type=int, default=1000)
    gen.add_argument("--batch-size", type=int, default=262_144)
    gen.add_argument("--linger-ms", type=int, default=10)
    gen.add_argument("--acks", default="1")
    gen.add_argument("--compression", default="snappy")
    gen.add_argument("--client-id", default=None)

    text = sub.add_parser("random-text", help="publish messages of random capital letters")
    text.add_argument("--count", type=int, default=10)
    text.add_argument("--length", type=int, default=10)
    text.add_argument("--seed", type=int, default=0)
    text.add_argument("--topic", default="order")
    text.add_argument("--target", help="topic-table folder to publish to")
    text.add_argument("--bootstrap-servers", help="Kafka brokers to publish to")

    flat = sub.add_parser("invoice-flatten", help="stream invoices to JSON-lines files, one row per line item")
    flat.add_argument("--source", help="topic-table folder of invoice messages")
    flat.add_argument("--bootstrap-servers", help="Kafka brokers (instead of --source)")
    flat.add_argument("--topic", default="invoices")
    flat.add_argument("--output", required=True)
    flat.add_argument("--checkpoint", required=True)
    flat.add_argument("--trigger", default="1 minute", help="processing-time interval, or 'available-now'")
    return parser


def _trigger(text: str) -> dict:
    return {"availableNow": True} if text == "available-now" else {"processingTime": text}


def run(argv: list[str], spark: SparkSession | None = None) -> int:
    args = build_parser().parse_args(argv)
    spark = spark or build_session("topicweave-" + args.command)
    if args.command == "netflow-synthetic":
        ranges = spark.read.schema(ADDRESS_RANGE).parquet(args.ranges)
        producer = dict(batch_size=args.batch_size, linger_ms=args.linger_ms, acks=args.acks,
                        compression=args.compression, client_id=args.client_id)
        if args.cycle == 0:
            if not (args.bootstrap_servers and args.checkpoint):
                raise SystemExit("endless mode needs --bootstrap-servers and --checkpoint")
            rows = synthetic.netflow_stream(spark, ranges, args.count, args.seed, args.rows_per_second, args.writer_id)
            q = (rows.select("value").writeStream.format("kafka")
                 .option("kafka.bootstrap.servers", args.bootstrap_servers).option("topic", args.topic)
                 .options(**producer_options(**producer)).option("checkpointLocation", args.checkpoint).start())
            q.awaitTermination()
            return 0
        rows = synthetic.netflow_records(spark, ranges, args.count, args.cycle, args.seed, args.writer_id)
        if args.target:
            write_topic_table(rows.select("value"), args.target, args.topic)
        if args.bootstrap_servers:
            publish_kafka(rows.select("value"), args.bootstrap_servers, args.topic, **producer)
        if not (args.target or args.bootstrap_servers):
            rows.show(truncate=False)
        return 0
    if args.command == "random-text":
        rows = synthetic.random_letters(spark, args.count, args.seed, args.length).select(
            as_message_bytes(F.col("value")).alias("value")
        )
        if args.target:
            write_topic_table(rows, args.target, args.topic)
        if args.bootstrap_servers:
            publish_kafka(rows, args.bootstrap_servers, args.topic)
        if not (args.target or args.bootstrap_servers):
            rows.show(truncate=False)
        return 0
    if args.command == "invoice-flatten":
        if args.bootstrap_servers:
            src = read_kafka(spark, bootstrap_servers=args.bootstrap_servers, topic=args.topic)
        else:
            src = read_topic_table(spark, args.source, stream=True)
        q = jobs.invoice_json_files(src, args.output, args.checkpoint, trigger=_trigger(args.trigger))
        try:
            q.awaitTermination()
        finally:
            q.stop()
        return 0
    return 2


def main() -> None:
    sys.exit(run(sys.argv[1:]))


if __name__ == "__main__":
    main()
