"""NetFlow records: decode, quarantine, validate, enrich and aggregate.

``decode_flows`` turns flow messages into typed rows; every other function takes the decoded
flows (position plus the 17 record fields) and returns a report.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicweave.functions.avro import avro_decode
from topicweave.functions.network import block_size, cidr_parts, ipv4_to_long, is_ipv4
from topicweave.functions.timeparse import parse_utc_time, seconds_between, truncate_utc
from topicweave.operators.invoices import rank_top
from topicweave.schemas import NETFLOW, NETFLOW_FIELDS, POSITION
from topicweave.sources.topics import dedupe_positions

_STATUS = "_decode_status"


def decode_flow_messages(messages: DataFrame, mode: str = "PERMISSIVE", dedupe: bool = True) -> DataFrame:
    """Position, the 17 fields and a decode status per message (``ok``, ``null_payload``, ``bad_datum``)."""
    m = messages.select(*POSITION, "value")
    if dedupe:
        m = dedupe_positions(m)
    return avro_decode(m, NETFLOW, mode=mode, status_col=_STATUS)


def netflow_rows(messages: DataFrame, mode: str = "FAILFAST", dedupe: bool = True) -> DataFrame:
    """One row per message: position and the 17 fields, null for a null payload.

    ``FAILFAST`` fails the job on a payload that is not one valid datum; ``PERMISSIVE``
    gives null fields instead.
    """
    return decode_flow_messages(messages, mode, dedupe).select(*POSITION, *NETFLOW_FIELDS)


def split_flows(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(decoded flows, quarantine). Each message lands in exactly one of the two."""
    d = decode_flow_messages(messages)
    flows = d.filter(F.col(_STATUS) == "ok").select(*POSITION, *NETFLOW_FIELDS)
    quarantine = d.filter(F.col(_STATUS) != "ok").select(*POSITION, "value", F.col(_STATUS).alias("reason"))
    return flows, quarantine


def decoded_flows(messages: DataFrame, *fields: str, dedupe: bool = True) -> DataFrame:
    """The messages that decode completely: position and the named fields (by default all 17).

    Payloads are decoded where they are read. Only positions and fields are shuffled to drop repeated messages.
    """
    decoded = decode_flow_messages(messages, dedupe=False).filter(F.col(_STATUS) == "ok").select(
        *POSITION, *(fields or NETFLOW_FIELDS))
    return dedupe_positions(decoded) if dedupe else decoded


def with_event_time(flows: DataFrame, column: str = "timestamp_start", alias: str = "event_time") -> DataFrame:
    """Add the parsed UTC time of a flow time field; rows whose text does not parse are dropped."""
    return flows.withColumn(alias, parse_utc_time(F.col(column))).filter(F.col(alias).isNotNull())


# ---------------------------------------------------------------------------------------
# Validation
# ---------------------------------------------------------------------------------------


def invalid_flow_reasons(flows: DataFrame) -> DataFrame:
    """One row per (flow, reason) for every domain check that the flow fails."""
    start = parse_utc_time(F.col("timestamp_start"))
    end = parse_utc_time(F.col("timestamp_end"))
    arrival = parse_utc_time(F.col("timestamp_arrival"))

    def outside(c: str, lo: int, hi: int) -> Column:
        return (F.col(c) < lo) | (F.col(c) > hi)

    checks = [
        ("bad_address", ~is_ipv4(F.col("peer_ip_src")) | ~is_ipv4(F.col("ip_src")) | ~is_ipv4(F.col("ip_dst"))),
        ("bad_proto", ~F.col("ip_proto").isin("tcp", "udp", "icmp")),
        ("bad_time", start.isNull() | end.isNull() | arrival.isNull()),
        ("end_before_start", start.isNotNull() & end.isNotNull() & (end < start)),
        ("bad_port", outside("port_src", 0, 65535) | outside("port_dst", 0, 65535)),
        ("bad_flags", outside("tcp_flags", 0, 255)),
        ("bad_counts", (F.col("packets") < 1) | (F.col("flows") < 1) | (F.col("bytes") < 0)),
    ]
    reasons = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(True)), F.lit(name)) for name, cond in checks]),
        lambda r: r.isNotNull(),
    )
    return flows.select(*POSITION, F.explode(reasons).alias("reason"))


# ---------------------------------------------------------------------------------------
# Address ranges
# ---------------------------------------------------------------------------------------


def prepared_ranges(ranges: DataFrame) -> DataFrame:
    """Distinct ranges with network address, prefix length and first/last address."""
    r = ranges.dropDuplicates().select("range_id", "cidr", "zone", "site")
    net, length = cidr_parts(F.col("cidr"))
    r = r.withColumn("net", net).withColumn("len", length).filter(
        F.col("net").isNotNull() & F.col("len").between(0, 32)
    )
    return r.withColumn("first_int", F.col("net")).withColumn("last_int", F.col("net") + block_size(F.col("len")) - 1)


def range_index(ranges: DataFrame) -> DataFrame:
    """One row per distinct block (prefix length, network): the smallest range_id listing it,
    with its zone and site."""
    return (
        prepared_ranges(ranges)
        .groupBy("len", "net")
        .agg(F.min_by(F.struct("range_id", "zone", "site"), F.col("range_id")).alias("m"))
        .select("len", "net", "m.*")
    )


class RangeLookup:
    """Longest-prefix match of IPv4 address text against the listed ranges.

    Every address of a block counts; among blocks containing an address the longest prefix
    wins, and equal blocks take the smallest range_id. A text that is not IPv4, or that no
    block contains, gets zone ``unknown`` and null range and site.

    The prefix lengths in use (at most 33) are read once. Each is one left join on the masked
    address, so the same plan serves tables and streams. Spark picks the join from the size of
    the block table.
    """

    def __init__(self, ranges: DataFrame):
        self.index = range_index(ranges)
        self.lengths = sorted((r["len"] for r in self.index.select("len").distinct().collect()), reverse=True)
        # one packed key per block, (length << 32) | network, so every per-length join reads
        # the same table
        self.keyed = self.index.select(
            (F.col("len").cast("bigint") * F.lit(1 << 32) + F.col("net")).alias("block_key"),
            F.struct("range_id", "zone", "site").alias("block"),
        )

    def tag(self, df: DataFrame, address_col: str, prefix: str) -> DataFrame:
        """Add ``{prefix}range_id``, ``{prefix}zone`` and ``{prefix}site`` for one address column."""
        ip = F.col(f"_{prefix}ip")
        out = df.withColumn(f"_{prefix}ip", ipv4_to_long(F.col(address_col)))
        matches = []
        for n in self.lengths:
            alias = f"_{prefix}r{n}"
            probe = F.lit(n * (1 << 32)) + ip.bitwiseAND(F.lit(_mask(n)))
            side = self.keyed.alias(alias)
            out = out.join(side, probe == F.col(f"{alias}.block_key"), "left")
            matches.append(F.col(f"{alias}.block"))
        best = F.coalesce(*matches) if matches else F.lit(None).cast("struct<range_id:int,zone:string,site:string>")
        return out.select(
            *[df[c] for c in df.columns],
            best.getField("range_id").alias(f"{prefix}range_id"),
            F.coalesce(best.getField("zone"), F.lit("unknown")).alias(f"{prefix}zone"),
            best.getField("site").alias(f"{prefix}site"),
        )


def _mask(n: int) -> int:
    return (0xFFFFFFFF << (32 - n)) & 0xFFFFFFFF


def zone_matrix(flows: DataFrame, ranges: DataFrame) -> DataFrame:
    """Flows and bytes between zones, each address placed in its most specific range."""
    lookup = RangeLookup(ranges)
    tagged = lookup.tag(lookup.tag(flows.select("ip_src", "ip_dst", "bytes"), "ip_src", "src_"), "ip_dst", "dst_")
    return tagged.groupBy("src_zone", "dst_zone").agg(
        F.count(F.lit(1)).alias("flows"), F.sum("bytes").alias("bytes")
    )


def enrich_zones(flows: DataFrame, ranges: DataFrame, lookup: RangeLookup | None = None) -> DataFrame:
    """Each flow with the range, zone and site of its source and destination address."""
    lookup = lookup or RangeLookup(ranges)
    base = flows.select(*POSITION, "ip_src", "ip_dst", "bytes")
    return lookup.tag(lookup.tag(base, "ip_src", "src_"), "ip_dst", "dst_")


# ---------------------------------------------------------------------------------------
# Reports
# ---------------------------------------------------------------------------------------


def late_arrivals(flows: DataFrame, threshold_seconds: float = 300) -> DataFrame:
    """Flows whose arrival is more than the threshold after their end."""
    end = parse_utc_time(F.col("timestamp_end"))
    arrival = parse_utc_time(F.col("timestamp_arrival"))
    delay = seconds_between(arrival, end)
    return flows.filter(end.isNotNull() & arrival.isNotNull() & (delay > F.lit(float(threshold_seconds)))).select(
        *POSITION, "peer_ip_src", "export_proto_seqno", delay.alias("delay_seconds")
    )


def distinct_sources(flows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Flows per exporter with an HyperLogLog++ estimate of distinct source addresses.

    The sketch is a mergeable partial aggregate, so no distinct values are shuffled.
    """
    return flows.groupBy("peer_ip_src").agg(
        F.count(F.lit(1)).alias("flows"), F.approx_count_distinct("ip_src", rsd).alias("sources")
    )


def bytes_quantiles(flows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """p50, p90 and p99 of flow bytes per protocol (rank error at most 1/accuracy)."""
    q = F.percentile_approx("bytes", [0.5, 0.9, 0.99], accuracy)
    return (
        flows.groupBy("ip_proto")
        .agg(F.count(F.lit(1)).alias("flows"), q.alias("q"), F.max("bytes").alias("max_bytes"))
        .select("ip_proto", "flows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                F.col("q")[2].alias("p99"), "max_bytes")
    )


def heavy_hitter_pairs(flows: DataFrame, share: float = 0.001) -> DataFrame:
    """(ip_src, ip_dst) pairs carrying at least ``share`` of all bytes, with exact sums.

    Pair sums use a partial (map-side) aggregation and are kept (memory, spilling to disk)
    so the total is summed from them, without reading and decoding the flows twice.
    """
    pairs = flows.groupBy("ip_src", "ip_dst").agg(F.sum("bytes").alias("bytes")).persist(StorageLevel.MEMORY_AND_DISK)
    total = pairs.agg(F.sum("bytes")).first()[0] or 0
    return pairs.filter(F.col("bytes") >= F.lit(share * total))


def top_talkers(flows: DataFrame, k: int = 10) -> DataFrame:
    per_src = flows.groupBy("ip_src").agg(
        F.sum("bytes").alias("bytes"), F.sum("packets").alias("packets"), F.count(F.lit(1)).alias("flows")
    )
    return rank_top(per_src, [F.desc("bytes"), F.asc("ip_src")], k).select("rank", "ip_src", "bytes", "packets", "flows")


def port_protocol_summary(flows: DataFrame) -> DataFrame:
    return flows.groupBy("ip_proto", "port_dst").agg(
        F.count(F.lit(1)).alias("flows"),
        F.sum("packets").alias("packets"),
        F.sum("bytes").alias("bytes"),
        F.countDistinct("ip_src").alias("sources"),
    )


def sliding_rates(flows: DataFrame, length: str = "5 minutes", slide: str = "1 minute") -> DataFrame:
    """Flows and bytes per destination in sliding event-time windows."""
    t = with_event_time(flows)
    return (
        t.groupBy("ip_dst", F.window("event_time", length, slide).alias("w"))
        .agg(F.count(F.lit(1)).alias("flows"), F.sum("bytes").alias("bytes"))
        .select("ip_dst", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "flows", "bytes")
    )


def scan_candidates(flows: DataFrame, threshold: int = 20) -> DataFrame:
    """Sources contacting at least ``threshold`` distinct (destination, port) pairs in an hour."""
    t = with_event_time(flows).withColumn("window_start", truncate_utc(F.col("event_time"), 3600))
    per_target = t.groupBy("ip_src", "window_start", "ip_dst", "port_dst").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_target.groupBy("ip_src", "window_start")
        .agg(F.count(F.lit(1)).alias("targets"), F.sum("n").alias("flows"))
        .filter(F.col("targets") >= threshold)
    )


def sessions(flows: DataFrame, gap_seconds: int = 30, block_seconds: int = 3600) -> DataFrame:
    """Sessions of flows between two hosts, split where the gap reaches ``gap_seconds``.

    Flows equal in time share a session; a flow starting exactly ``gap_seconds`` after the
    previous one opens a new session. Spark's session windows merge windows that touch, so
    they are built with a gap one microsecond shorter (timestamps have microsecond
    precision). A session ends at its last event time plus the gap.
    A pair that carries a large share of all flows must not sort in one task, so event
    times are cut into blocks of ``block_seconds``. Within each (pair, block) Spark's
    session windows build the sessions; a session strictly inside a block is final, and
    only the first and last session of each block can join a session of a neighbouring
    block. Those boundary sessions (at most two per block) are stitched with one window per
    pair.
    """
    gap_us = gap_seconds * 1_000_000
    t = with_event_time(flows).withColumn(
        "block", F.floor(F.unix_micros("event_time") / F.lit(block_seconds * 1_000_000)).cast("bigint")
    )
    pair = ["ip_src", "ip_dst"]
    per_block = (
        t.groupBy(*pair, "block", F.session_window("event_time", f"{gap_us - 1} microseconds").alias("s"))
        .agg(F.count(F.lit(1)).alias("flows"), F.sum("bytes").alias("bytes"), F.max("event_time").alias("last"))
        .select(*pair, "block", F.col("s.start").alias("first"), "last", "flows", "bytes")
    )
    wb = Window.partitionBy(*pair, "block")
    marked = per_block.withColumn(
        "edge", (F.col("first") == F.min("first").over(wb)) | (F.col("first") == F.max("first").over(wb))
    )
    inner = marked.filter(~F.col("edge")).select(*pair, "first", "last", "flows", "bytes")
    wp = Window.partitionBy(*pair).orderBy("first", "last")
    edges = marked.filter(F.col("edge")).withColumn("prev_last", F.lag("last").over(wp))
    starts_new = F.col("prev_last").isNull() | (
        F.unix_micros("first") - F.unix_micros("prev_last") >= F.lit(gap_us)
    )
    stitched = (
        edges.withColumn("sid", F.sum(starts_new.cast("int")).over(wp.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*pair, "sid")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("flows").alias("flows"),
             F.sum("bytes").alias("bytes"))
        .drop("sid")
    )
    return inner.unionByName(stitched).select(
        *pair,
        F.col("first").alias("session_start"),
        (F.col("last") + F.expr(f"INTERVAL {gap_seconds} SECONDS")).alias("session_end"),
        "flows",
        "bytes",
    )


def sequence_gaps(flows: DataFrame, block_size: int = 1 << 20) -> DataFrame:
    """Gaps between consecutive distinct sequence numbers of each exporter.

    Sorting a whole exporter in one task would not scale when one exporter sends a large
    share of all flows, so values are cut into blocks of ``block_size``: consecutive pairs
    inside a block come from a window over that block, and pairs that cross blocks from a
    window over per-block minima and maxima (one row per block).
    """
    d = (
        flows.select("peer_ip_src", F.col("export_proto_seqno").alias("seq"))
        .withColumn("block", F.floor(F.col("seq") / F.lit(block_size)).cast("bigint"))
        .repartition("peer_ip_src", "block")
        .dropDuplicates(["peer_ip_src", "block", "seq"])
    )
    w = Window.partitionBy("peer_ip_src", "block").orderBy("seq")
    inside = d.withColumn("next", F.lead("seq").over(w)).filter(F.col("next").isNotNull()).select(
        "peer_ip_src", F.col("seq").alias("after_seqno"), F.col("next").alias("before_seqno")
    )
    blocks = d.groupBy("peer_ip_src", "block").agg(F.min("seq").alias("lo"), F.max("seq").alias("hi"))
    wb = Window.partitionBy("peer_ip_src").orderBy("block")
    across = blocks.withColumn("next_lo", F.lead("lo").over(wb)).filter(F.col("next_lo").isNotNull()).select(
        "peer_ip_src", F.col("hi").alias("after_seqno"), F.col("next_lo").alias("before_seqno")
    )
    return (
        inside.unionByName(across)
        .withColumn("missing", F.col("before_seqno") - F.col("after_seqno") - 1)
        .filter(F.col("missing") > 0)
    )


def exporter_loss(flows: DataFrame, block_size: int = 1 << 20) -> DataFrame:
    """Per exporter: distinct sequence numbers received, numbers missing inside the received
    range (from the sequence gaps) and the loss share missing / (received + missing)."""
    received = flows.groupBy("peer_ip_src").agg(
        F.countDistinct("export_proto_seqno").alias("received"),
        F.min("export_proto_seqno").alias("first_seqno"),
        F.max("export_proto_seqno").alias("last_seqno"),
    )
    missing = sequence_gaps(flows, block_size).groupBy("peer_ip_src").agg(
        F.sum("missing").alias("missing"), F.count(F.lit(1)).alias("gaps")
    )
    return (
        received.join(missing, "peer_ip_src", "left")
        .fillna(0, ["missing", "gaps"])
        .withColumn("loss_share", F.col("missing") / (F.col("received") + F.col("missing")))
        .select("peer_ip_src", "received", "missing", "gaps", "first_seqno", "last_seqno", "loss_share")
    )


def duplicate_records(flows: DataFrame) -> DataFrame:
    """(exporter, sequence number) pairs carried by two or more positions.

    ``identical`` compares the smallest and largest record of the group, which are equal
    exactly when all copies are.
    """
    rec = F.struct(*[F.col(c) for c in NETFLOW_FIELDS])
    return (
        flows.groupBy("peer_ip_src", "export_proto_seqno")
        .agg(F.count(F.lit(1)).alias("copies"), (F.min(rec) == F.max(rec)).alias("identical"))
        .filter(F.col("copies") >= 2)
    )


def host_features(flows: DataFrame) -> DataFrame:
    """Per source host: flows, bytes, packets, distinct destinations and destination ports."""
    return flows.groupBy("ip_src").agg(
        F.count(F.lit(1)).alias("flows"),
        F.sum("bytes").alias("bytes"),
        F.sum("packets").alias("packets"),
        F.countDistinct("ip_dst").alias("destinations"),
        F.countDistinct("port_dst").alias("ports"),
    )


_FEATURES = ["flows", "bytes", "packets", "destinations", "ports"]


def fit_host_model(features: DataFrame) -> dict[str, tuple[float, float]]:
    """Mean and standard deviation of each log-scaled host feature: a few numbers, learned
    with one aggregate over all hosts."""
    aggs = []
    for c in _FEATURES:
        x = F.log1p(F.col(c).cast("double"))
        aggs += [F.avg(x).alias(f"{c}_mean"), F.stddev_pop(x).alias(f"{c}_std")]
    row = features.agg(*aggs).first()
    return {c: (row[f"{c}_mean"] or 0.0, row[f"{c}_std"] or 0.0) for c in _FEATURES}


def anomaly_scores(flows: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Score each source host by how far its traffic profile lies from the typical host.

    The model is a diagonal Gaussian over log-scaled host features learned from the same
    flows; the score is the root mean square of the feature z-scores, and hosts above
    ``threshold`` are flagged.
    """
    feats = host_features(flows).persist(StorageLevel.MEMORY_AND_DISK)
    model = fit_host_model(feats)
    zs = []
    for c, (mean, std) in model.items():
        z = (F.log1p(F.col(c).cast("double")) - F.lit(mean)) / F.lit(std if std > 0 else 1.0)
        zs.append(z * z)
    score = F.sqrt(sum(zs[1:], zs[0]) / F.lit(float(len(zs))))
    return feats.withColumn("score", score).withColumn("anomalous", F.col("score") > F.lit(threshold))


def p95_billing(flows: DataFrame, slot_seconds: int = 300, percentile: float = 0.95) -> DataFrame:
    """Per exporter and UTC day: bytes, and the largest and the billable rate of its time slots in bits per second.

    A flow's bytes spread evenly over its time, or fall at its start if it has no length. Flows equal in all
    fields are resends and count once. The billable rate leaves out the highest 5% of the day's slots; slots
    without traffic count as 0. A day's list holds one number per slot at most.
    """
    slot_us, a_day = slot_seconds * 1_000_000, 86_400 // slot_seconds
    left_out = a_day - math.ceil(percentile * a_day)
    once = with_event_time(flows.select(*NETFLOW_FIELDS).distinct())
    start, end = F.unix_micros("event_time"), F.unix_micros(parse_utc_time(F.col("timestamp_end")))
    timed = once.select("peer_ip_src", "bytes", start.alias("start"), F.when(end > start, end).otherwise(start + 1).alias("end"))
    low = F.col("slot") * slot_us
    inside = F.least("end", low + slot_us) - F.greatest("start", low)
    slots = (
        timed.withColumn("slot", F.explode(F.sequence(F.floor(F.col("start") / slot_us), F.floor((F.col("end") - 1) / slot_us))))
        .groupBy("peer_ip_src", "slot").agg(F.sum(F.col("bytes") * inside / (F.col("end") - F.col("start"))).alias("bytes"))
    )
    rates = F.sort_array(F.collect_list(F.col("bytes") * 8 / slot_seconds), asc=False)
    day = F.date_from_unix_date(F.floor(F.col("slot") / a_day).cast("int"))
    return slots.groupBy("peer_ip_src", day.alias("day")).agg(F.sum("bytes").alias("bytes"), rates.alias("rates")).select(
        "peer_ip_src", "day", "bytes", F.get("rates", F.lit(0)).alias("peak_bps"),
        F.coalesce(F.get("rates", F.lit(left_out)), F.lit(0.0)).alias("p95_bps"))
