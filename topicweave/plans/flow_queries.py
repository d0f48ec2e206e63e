"""Queries over the NetFlow topic. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicweave.functions.avro import with_avro_value
from topicweave.operators import flows as ops
from topicweave.operators.graph import host_components as components
from topicweave.plans.common import RunFolders, ranges, topic, typed
from topicweave.schemas import ENVELOPE, NETFLOW, NETFLOW_FIELDS, POSITION
from topicweave.session import table_path
from topicweave.sources.lines import read_files
from topicweave.streaming import jobs
from topicweave.streaming.runner import AVAILABLE_NOW, run_until_done

TABLE = "flow_messages"


def _messages(spark: SparkSession, data_dir: str, stream: bool = False) -> DataFrame:
    return topic(spark, data_dir, TABLE, stream=stream)


def _flows(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    return ops.decoded_flows(_messages(spark, data_dir), *fields)


def netflow_avro_console(spark: SparkSession, data_dir: str, mode: str = "PERMISSIVE",
                         console: bool = False, folder: str | None = None) -> DataFrame:
    """Stream the flow topic from its earliest message and decode each datum into 17 fields.

    With ``console=True`` the rows go to the console sink and an empty frame is returned;
    otherwise they are collected in a Parquet folder and read back. ``mode="FAILFAST"``
    fails the job on the first bad datum.
    """
    run = RunFolders(spark, "netflow_avro_console", folder)
    fmt = "console" if console else "parquet"
    q = jobs.avro_rows(_messages(spark, data_dir, stream=True), NETFLOW, run.checkpoint(),
                       output=None if console else run.output(), mode=mode, trigger=AVAILABLE_NOW,
                       name="netflow_avro_console", fmt=fmt)
    run_until_done(q)
    if console:
        return spark.createDataFrame([], ops.netflow_rows(_messages(spark, data_dir)).schema)
    return spark.read.parquet(run.output()).select(*POSITION, *NETFLOW_FIELDS)


def flow_decode_quarantine(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Decoded flows, read from the table they were written to; undecodable messages go to a quarantine table."""
    return flow_decode_quarantine_stream(spark, data_dir, folder)[0]


def flow_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flow messages that are null, empty or not one complete datum, with the reason."""
    return ops.split_flows(_messages(spark, data_dir))[1]


def flow_decode_quarantine_stream(spark: SparkSession, data_dir: str, folder: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Both tables of the stream: each batch is decoded once and written to both."""
    run = RunFolders(spark, "flow_decode_quarantine", folder)
    places = run.output("flows"), run.output("quarantine")
    run_until_done(jobs.flows_with_quarantine(_messages(spark, data_dir, stream=True), *places, run.checkpoint(), AVAILABLE_NOW))
    flows, quarantine = jobs.flow_tables(spark, *places)
    return flows.rows(), quarantine.rows()


def flow_avro_reencode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded flows encoded back into bare datums (equal to the original payloads)."""
    return with_avro_value(_flows(spark, data_dir), NETFLOW).select(*POSITION, "value")


def flow_late_arrivals(spark: SparkSession, data_dir: str, threshold_seconds: float = 300) -> DataFrame:
    """Flows that reached the collector more than the threshold after they ended."""
    return ops.late_arrivals(_flows(spark, data_dir, "peer_ip_src", "export_proto_seqno", "timestamp_end", "timestamp_arrival"), threshold_seconds)


def flow_distinct_sources_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows per exporter and an estimate (HyperLogLog++) of its distinct source addresses."""
    return ops.distinct_sources(_flows(spark, data_dir, "peer_ip_src", "ip_src"))


def flow_bytes_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flow count, p50/p90/p99 and largest flow size in bytes per protocol."""
    return ops.bytes_quantiles(_flows(spark, data_dir, "ip_proto", "bytes"))


def flow_heavy_hitters_approx(spark: SparkSession, data_dir: str, share: float = 0.001) -> DataFrame:
    """Source-destination pairs carrying at least ``share`` of all bytes."""
    return ops.heavy_hitter_pairs(_flows(spark, data_dir, "ip_src", "ip_dst", "bytes"), share)


def host_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the who-talks-to-whom graph, labelled by their smallest address."""
    return components(_flows(spark, data_dir, "ip_src", "ip_dst"))


def flow_scan_detection(spark: SparkSession, data_dir: str, threshold: int = 20) -> DataFrame:
    """Sources contacting at least ``threshold`` distinct destination/port pairs in an hour."""
    return ops.scan_candidates(_flows(spark, data_dir, "timestamp_start", "ip_src", "ip_dst", "port_dst"), threshold)


def flow_invalid_records(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Every failed domain check of every decoded flow, one row per (flow, reason); with
    ``target`` the rows are also appended to that quarantine table."""
    out = ops.invalid_flow_reasons(_flows(spark, data_dir))
    if target:
        out.write.mode("append").parquet(target)
    return out


def flow_anomaly_scores(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    """Per source host: traffic features and a score from a model learned from the same flows."""
    return ops.anomaly_scores(_flows(spark, data_dir, "ip_src", "ip_dst", "port_dst", "bytes", "packets"), threshold)


def flow_top_talkers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k source addresses sending the most bytes."""
    return ops.top_talkers(_flows(spark, data_dir, "ip_src", "bytes", "packets"), k)


def flow_port_protocol_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows, packets, bytes and distinct sources per protocol and destination port."""
    return ops.port_protocol_summary(_flows(spark, data_dir, "ip_proto", "port_dst", "ip_src", "packets", "bytes"))


def flow_zone_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows and bytes between zones, each address placed in its most specific range."""
    return ops.zone_matrix(_flows(spark, data_dir, "ip_src", "ip_dst", "bytes"), ranges(spark, data_dir))


def flow_zone_enrich_stream(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Stream decoded flows, tag both addresses with their range, zone and site per batch."""
    run = RunFolders(spark, "flow_zone_enrich", folder)
    q = jobs.flow_zone_enrich(_messages(spark, data_dir, stream=True), ranges(spark, data_dir), run.output(),
                              run.checkpoint(), trigger=AVAILABLE_NOW)
    run_until_done(q)
    return typed(spark.read.parquet(run.output()), jobs.ENRICHED_FLOW_SCHEMA)


def flow_minute_traffic(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Streaming per-exporter traffic in one-minute windows of flow start time, each held back for ten minutes
    of event time or until the input ends; late flows update their minute."""
    run = RunFolders(spark, "flow_minute_traffic", folder)
    windows = jobs.minute_windows(spark, run.output())
    run_until_done(jobs.windowed_sums(_messages(spark, data_dir, stream=True), windows, run.checkpoint(),
                                      "flow_minute_traffic", AVAILABLE_NOW))
    windows.close()
    return windows.windows().withColumnRenamed("window_start", "minute")


def flow_sliding_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows and bytes per destination in five-minute windows sliding every minute."""
    return ops.sliding_rates(_flows(spark, data_dir, "timestamp_start", "ip_dst", "bytes"))


def flow_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = 30) -> DataFrame:
    """Sessions of flows between two hosts, split at idle gaps of ``gap_seconds``."""
    return ops.sessions(_flows(spark, data_dir, "timestamp_start", "ip_src", "ip_dst", "bytes"), gap_seconds)


def flow_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps in each exporter's sequence numbers, with the count of missing records."""
    return ops.sequence_gaps(_flows(spark, data_dir, "peer_ip_src", "export_proto_seqno"))


def flow_exporter_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records received and lost per exporter, from gaps in its sequence numbers."""
    return ops.exporter_loss(_flows(spark, data_dir, "peer_ip_src", "export_proto_seqno"))


def flow_p95_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each exporter's billable traffic per day: the 95th percentile of its five-minute rates."""
    return ops.p95_billing(ops.decoded_flows(_messages(spark, data_dir), dedupe=False))


def flow_duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exporter sequence numbers carried by more than one message, and whether the copies agree."""
    return ops.duplicate_records(_flows(spark, data_dir))


def flow_stream_resume(spark: SparkSession, data_dir: str, runs: int = 2, files_per_trigger: int = 1, folder: str | None = None) -> DataFrame:
    """Copy the flow topic table through a file stream in several runs over one checkpoint.

    Each run processes what is available and stops; the next run resumes from the same
    checkpoint, so the union of the runs' output holds every input row exactly once.
    """
    run = RunFolders(spark, "stream_resume_exactly_once", folder)
    for i in range(runs):
        src = _read_flow_files(spark, data_dir, files_per_trigger)
        q = jobs.copy_stream(src, run.output(), run.checkpoint(), trigger=AVAILABLE_NOW, name=f"stream_resume_{i}")
        run_until_done(q)
    return spark.read.parquet(run.output()).select("topic", "partition", "offset", "value", "timestamp")


def _read_flow_files(spark: SparkSession, data_dir: str, files_per_trigger: int) -> DataFrame:
    return read_files(spark, table_path(data_dir, TABLE), ENVELOPE, "parquet", stream=True,
                      max_files_per_trigger=files_per_trigger).select(
        "topic", "partition", "offset", "value", "timestamp")


def flow_rows_permissive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the console decode (permissive), for comparisons."""
    return ops.netflow_rows(_messages(spark, data_dir), mode="PERMISSIVE")

