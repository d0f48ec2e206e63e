"""Streaming jobs: read -> transform -> write, each with its own named checkpoint.

Every job takes a streaming DataFrame (a Kafka stream or a topic-table file stream), so the
same job runs against a broker or an archive. Jobs return the started ``StreamingQuery``;
callers stop it explicitly (see :mod:`topicweave.streaming.runner`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BinaryType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from topicweave.functions.avro import AvroRecord, avro_decode, decoded_struct
from topicweave.functions.timeparse import truncate_utc
from topicweave.operators import flows as flow_ops
from topicweave.operators import invoices as inv_ops
from topicweave.operators import persons as person_ops
from topicweave.operators import topics as topic_ops
from topicweave.operators import words as word_ops
from topicweave.schemas import ENVELOPE, NETFLOW, POSITION
from topicweave.sources.topics import dedupe_positions
from topicweave.streaming.batch_table import BatchTable, unseen
from topicweave.streaming.dedupe import ResendFilter
from topicweave.streaming.runner import Trigger, start_stream
from topicweave.streaming.windows import HeldWindows

ONE_MINUTE: Trigger = {"processingTime": "1 minute"}
TWENTY_SECONDS: Trigger = {"processingTime": "20 seconds"}
CONTINUOUS_ONE_SECOND: Trigger = {"continuous": "1 second"}

WORD_COUNT_SCHEMA = StructType([StructField("word", StringType()), StructField("count", LongType())])


def invoice_json_files(messages: DataFrame, output: str, checkpoint: str, trigger: Trigger | None = ONE_MINUTE,
                       name: str = "invoice_flatten_json") -> StreamingQuery:
    """Flatten invoice messages to one row per line item and append them as JSON-lines files
    (null fields are left out of each line)."""
    flat = inv_ops.flatten_invoices(inv_ops.parsed_invoices(messages))
    return start_stream(flat, name=name, checkpoint=checkpoint, fmt="json", path=output, trigger=trigger)


def running_word_count(lines: DataFrame, checkpoint: str, table: str | None = None, trigger: Trigger | None = None,
                       name: str = "word_count_running", console_rows: int = 20) -> StreamingQuery:
    """Running counts of space-separated words, re-emitted in full after every batch.

    The counts live in the checkpointed state, so a restart continues them. The complete
    table goes to the console, or to a table folder when ``table`` is given (file sinks do
    not accept complete mode, so each batch writes the whole table; :func:`last_word_counts` reads the last).
    """
    counts = word_ops.word_counts(lines)
    if table is None:
        return start_stream(counts, name=name, checkpoint=checkpoint, fmt="console", mode="complete", trigger=trigger,
                            options={"numRows": str(console_rows), "truncate": "false"})
    sink = BatchTable(lines.sparkSession, table, WORD_COUNT_SCHEMA)
    return start_stream(counts, name=name, checkpoint=checkpoint, mode="complete", trigger=trigger,
                        foreach_batch=sink.write)


def last_word_counts(spark: SparkSession, table: str) -> DataFrame:
    rows = BatchTable(spark, table, WORD_COUNT_SCHEMA).read()
    last = rows.agg(F.max("batch")).first()[0]
    return rows.filter(F.col("batch") == last).drop("batch")


def topic_text(messages: DataFrame, topic: str | None, checkpoint: str, output: str | None = None,
               trigger: Trigger | None = None, name: str = "topic_text_console", fmt: str = "console",
               once: bool = True) -> StreamingQuery:
    """Payloads of one topic as text, appended to the console (default) or to files.

    ``once`` drops repeated positions, which only an archive has. It needs state, so a continuous trigger
    runs without it.
    """
    m = messages if topic is None else messages.filter(F.col("topic") == F.lit(topic))
    if once and not (trigger and "continuous" in trigger):
        m = dedupe_positions(m.select(*POSITION, "value"))
    out = topic_ops.payload_text(m)
    return start_stream(out, name=name, checkpoint=checkpoint, fmt=fmt, path=output, trigger=trigger)


def avro_rows(messages: DataFrame, record: AvroRecord, checkpoint: str, output: str | None = None,
              mode: str = "FAILFAST", trigger: Trigger | None = None, name: str = "avro_console",
              fmt: str = "console") -> StreamingQuery:
    """Decode each message's bare Avro datum into typed columns next to its position."""
    m = dedupe_positions(messages.select(*POSITION, "value"))
    d = avro_decode(m, record, mode=mode).select(*POSITION, *[f.name for f in record.fields])
    return start_stream(d, name=name, checkpoint=checkpoint, fmt=fmt, path=output, trigger=trigger)


def avro_struct_parquet(messages: DataFrame, record: AvroRecord, output: str, checkpoint: str,
                        mode: str = "FAILFAST", trigger: Trigger | None = TWENTY_SECONDS,
                        name: str = "person_avro_parquet") -> StreamingQuery:
    """Decoded records as one struct column ``value`` in Parquet files (not flattened);
    a null payload gives a null value."""
    m = dedupe_positions(messages.select(*POSITION, "value"))
    d = avro_decode(m, record, mode=mode, status_col="_status")
    out = d.select(decoded_struct(record, F.col("_status") == "ok"))
    return start_stream(out, name=name, checkpoint=checkpoint, fmt="parquet", path=output, trigger=trigger)


STORE_WINDOW_SCHEMA = StructType(
    [
        StructField("StoreID", StringType()),
        StructField("window_start", TimestampType()),
        StructField("messages", LongType()),
        StructField("revenue", DoubleType()),
    ]
)


def store_windows(spark: SparkSession, path: str, delay_seconds: int = 3600) -> HeldWindows:
    """Revenue per store and 15-minute window of invoice creation time, held back for an hour."""
    return HeldWindows(spark, path, lambda m: inv_ops.store_revenue_partials(inv_ops.parsed_invoices(m, dedupe=False)),
                       STORE_WINDOW_SCHEMA, "StoreID", 900, delay_seconds)


def minute_windows(spark: SparkSession, path: str, delay_seconds: int = 600) -> HeldWindows:
    """Flows, packets and bytes per exporter and minute of flow start, held back for ten minutes."""
    def measure(messages: DataFrame) -> DataFrame:
        flows = flow_ops.with_event_time(flow_ops.decoded_flows(messages, dedupe=False))
        return flows.select("peer_ip_src", "event_time", truncate_utc(F.col("event_time"), 60).alias("window_start"),
                            F.lit(1).cast("long").alias("flows"), "packets", "bytes")

    return HeldWindows(spark, path, measure, MINUTE_TRAFFIC_SCHEMA, "peer_ip_src", 60, delay_seconds)


def windowed_sums(messages: DataFrame, windows: HeldWindows, checkpoint: str, name: str,
                  trigger: Trigger | None = None) -> StreamingQuery:
    """Keep the windows up to date from a topic; call ``windows.close()`` when a run over an archive has ended."""
    return start_stream(messages, name=name, checkpoint=checkpoint, trigger=trigger, foreach_batch=windows.take)


MINUTE_TRAFFIC_SCHEMA = StructType(
    [
        StructField("peer_ip_src", StringType()),
        StructField("window_start", TimestampType()),
        StructField("flows", LongType()),
        StructField("packets", LongType()),
        StructField("bytes", LongType()),
    ]
)


ARCHIVE_SCHEMA = StructType(list(ENVELOPE.fields) + [StructField("date", DateType())])


def topic_archive(messages: DataFrame, output: str, checkpoint: str, trigger: Trigger | None = None,
                  name: str = "topic_archive") -> StreamingQuery:
    """Append every message once to a Parquet archive partitioned by topic and UTC date.

    Copies of a position are dropped across batches and runs by the checkpointed
    de-duplication state.
    """
    rows = topic_ops.archive_rows(dedupe_positions(messages))
    return start_stream(rows, name=name, checkpoint=checkpoint, fmt="parquet", path=output, trigger=trigger,
                        partition_by=["topic", "date"])


def copy_stream(rows: DataFrame, output: str, checkpoint: str, trigger: Trigger | None = None,
                name: str = "stream_copy", fmt: str = "parquet") -> StreamingQuery:
    """Append a stream's rows unchanged to a file sink (exactly once with its checkpoint)."""
    return start_stream(rows, name=name, checkpoint=checkpoint, fmt=fmt, path=output, trigger=trigger)


ENRICHED_FLOW_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("ip_src", StringType()),
        StructField("ip_dst", StringType()),
        StructField("bytes", LongType()),
        StructField("src_range_id", IntegerType()),
        StructField("src_zone", StringType()),
        StructField("src_site", StringType()),
        StructField("dst_range_id", IntegerType()),
        StructField("dst_zone", StringType()),
        StructField("dst_site", StringType()),
    ]
)


def flow_zone_enrich(messages: DataFrame, ranges: DataFrame, output: str, checkpoint: str,
                     trigger: Trigger | None = None, name: str = "flow_zone_enrich") -> StreamingQuery:
    """Decoded flows tagged with the range, zone and site of both addresses, appended to
    Parquet. Each micro-batch is joined with the static range table (broadcast when small);
    the file sink's commit log makes a restart lose and repeat no row."""
    enriched = flow_ops.enrich_zones(flow_ops.decoded_flows(messages, "ip_src", "ip_dst", "bytes"), ranges)
    return start_stream(enriched, name=name, checkpoint=checkpoint, fmt="parquet", path=output, trigger=trigger)


class LatestTable:
    """One merged row per key, from the partial rows that each batch of a stream adds.

    ``partial`` turns messages into at most one row per key, and ``merge`` joins such rows; both may run in any
    order. A batch writes its own keys only, and reading merges what the batches hold.
    """

    def __init__(self, spark: SparkSession, path: str, partial: Callable[[DataFrame], DataFrame],
                 merge: Callable[[DataFrame], DataFrame]):
        self.spark, self.path, self.partial, self.merge = spark, path, partial, merge
        self.positions = BatchTable(spark, f"{path}/positions", "topic string, partition int, offset long")
        self.parts = BatchTable(spark, f"{path}/parts", partial(spark.createDataFrame([], ENVELOPE)).schema)

    def take(self, batch: DataFrame, batch_id: int) -> None:
        fresh = unseen(batch, batch_id, self.positions).persist()
        try:
            self.parts.write(self.partial(fresh), batch_id)
            self.positions.write(fresh, batch_id)
        finally:
            fresh.unpersist()

    def rows(self) -> DataFrame:
        return self.merge(self.parts.rows())


def latest_invoices_table(spark: SparkSession, path: str) -> LatestTable:
    """The latest version of each invoice number and the number of its versions."""
    def versions(messages: DataFrame) -> DataFrame:
        return inv_ops.merge_invoice_versions(inv_ops.parsed_invoices(messages, dedupe=False).select(
            F.col("invoice").getField("InvoiceNumber").alias("InvoiceNumber"), *POSITION, "timestamp", "invoice",
            F.lit(1).cast("bigint").alias("versions")).filter(F.col("InvoiceNumber").isNotNull()))

    return LatestTable(spark, path, versions, inv_ops.merge_invoice_versions)


def latest_persons_table(spark: SparkSession, path: str) -> LatestTable:
    """The latest name of each person id, with its messages and names."""
    return LatestTable(spark, path, lambda m: person_ops.person_versions(person_ops.person_rows(m, dedupe=False)),
                       person_ops.merge_person_versions)


def latest_stream(messages: DataFrame, table: LatestTable, checkpoint: str, name: str,
                  trigger: Trigger | None = None) -> StreamingQuery:
    """Merge a topic into a table of latest rows."""
    return start_stream(messages, name=name, checkpoint=checkpoint, trigger=trigger, foreach_batch=table.take)


RENDERED_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("line", StringType()),
    ]
)


def topic_dump(messages: DataFrame, output: str | None, checkpoint: str, trigger: Trigger | None = None,
               name: str = "topic_dump", fmt: str = "parquet") -> StreamingQuery:
    """Render each message as one text line with its position; resumes after the last
    committed position on restart."""
    rendered = topic_ops.rendered_messages(dedupe_positions(messages))
    return start_stream(rendered, name=name, checkpoint=checkpoint, fmt=fmt, path=output, trigger=trigger)


QUARANTINE_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("value", BinaryType()),
        StructField("reason", StringType()),
    ]
)


def flow_tables(spark: SparkSession, flows: str, quarantine: str) -> tuple[BatchTable, BatchTable]:
    return BatchTable(spark, flows, StructType([*[ENVELOPE[c] for c in POSITION], *NETFLOW.spark_schema.fields])), BatchTable(spark, quarantine, QUARANTINE_SCHEMA)


def flows_with_quarantine(messages: DataFrame, flows_out: str, quarantine_out: str, checkpoint: str,
                          trigger: Trigger | None = None, name: str = "flow_decode_quarantine") -> StreamingQuery:
    """Decode each batch once; every message lands in the flow table or, with a reason, in the quarantine."""
    flows, quarantine = flow_tables(messages.sparkSession, flows_out, quarantine_out)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = unseen(batch.select(*POSITION, "value"), batch_id, flows, quarantine)
        decoded = flow_ops.decode_flow_messages(fresh, dedupe=False).withColumn("reason", F.col("_decode_status")).persist()
        try:
            flows.write(decoded.filter("reason = 'ok'"), batch_id)
            quarantine.write(decoded.filter("reason <> 'ok'"), batch_id)
        finally:
            decoded.unpersist()

    return start_stream(messages, name=name, checkpoint=checkpoint, trigger=trigger, foreach_batch=write_batch)


def resend_filter(messages: DataFrame, resends: ResendFilter, checkpoint: str, trigger: Trigger | None = None,
                  name: str = "invoice_stream_dedup") -> StreamingQuery:
    """Drop producer resends (same payload within the horizon); ``resends.kept()`` reads the other messages."""
    return start_stream(messages, name=name, checkpoint=checkpoint, trigger=trigger, foreach_batch=resends.take)
