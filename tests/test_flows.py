"""Flow decoding, validation, range lookup and reports, checked against plain Python."""

import datetime as dt
import ipaddress
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from topicweave.functions.avro import avro_encode
from topicweave.operators import flows as ops
from topicweave.operators.graph import host_components
from topicweave.plans.common import ranges as read_ranges
from topicweave.plans.common import topic
from topicweave.schemas import NETFLOW, NETFLOW_FIELDS
from topicweave.streaming.jobs import minute_windows

from .helpers import envelope_rows


def flow(seq=1, peer="10.0.0.1", src="10.20.1.1", dst="192.0.2.5", start="2026-03-02 00:00:00.500000",
         end="2026-03-02 00:00:01.500000", arrival="2026-03-02 00:00:02.500000", **kw):
    row = dict(event_type="purge", peer_ip_src=peer, ip_src=src, ip_dst=dst, port_src=1234, port_dst=80, tcp_flags=2,
               ip_proto="tcp", timestamp_start=start, timestamp_end=end, timestamp_arrival=arrival,
               export_proto_seqno=seq, export_proto_version=10, packets=3, flows=1, bytes=100, writer_id="w")
    row.update(kw)
    return row


def flow_messages(spark, rows, extra_payloads=()):
    enc = spark.createDataFrame([tuple(r[f] for f in NETFLOW_FIELDS) for r in rows], NETFLOW.spark_schema)
    payloads = [bytes(r.v) for r in enc.select(avro_encode(NETFLOW).alias("v")).collect()] + list(extra_payloads)
    return envelope_rows(spark, payloads)


def test_decode_and_quarantine_partition_messages(spark):
    msgs = flow_messages(spark, [flow(1), flow(2)], extra_payloads=[None, b"\x0apur"])
    good, bad = ops.split_flows(msgs.unionByName(msgs))
    assert sorted(r.export_proto_seqno for r in good.collect()) == [1, 2]
    assert sorted(r.reason for r in bad.collect()) == ["bad_datum", "null_payload"]


def test_reencode_equals_payload(spark):
    msgs = flow_messages(spark, [flow(1, bytes=-5, packets=2**62), flow(2, export_proto_seqno=-(2**63))])
    good = ops.decoded_flows(msgs).select("offset", avro_encode(NETFLOW).alias("v"))
    orig = {r.offset: bytes(r.value) for r in msgs.collect()}
    assert all(bytes(r.v) == orig[r.offset] for r in good.collect())


def test_invalid_reasons(spark):
    rows = [
        flow(1),
        flow(2, ip_src="010.1.1.1"),
        flow(3, ip_proto="TCP"),
        flow(4, timestamp_end="2026-03-02 00:00:00", timestamp_start="2026-03-02 00:00:09"),
        flow(5, timestamp_arrival="2026-03-02T00:00:00"),
        flow(6, port_dst=70000, tcp_flags=300, packets=0),
        flow(7, ip_dst="2001:db8::1"),
    ]
    got = {(r.offset - 100, r.reason) for r in ops.invalid_flow_reasons(ops.decoded_flows(flow_messages(spark, rows))).collect()}
    assert got == {(1, "bad_address"), (2, "bad_proto"), (3, "end_before_start"), (4, "bad_time"),
                   (5, "bad_port"), (5, "bad_flags"), (5, "bad_counts"), (6, "bad_address")}


def test_time_parsing_accepts_one_to_six_fraction_digits(spark):
    rows = [flow(1, timestamp_start="2026-03-02 00:00:00"), flow(2, timestamp_start="2026-03-02 00:00:00.5"),
            flow(3, timestamp_start="2026-03-02 00:00:00.1234567"), flow(4, timestamp_start="2026-13-02 00:00:00")]
    t = ops.with_event_time(ops.decoded_flows(flow_messages(spark, rows)))
    got = {r.export_proto_seqno: r.event_time for r in t.collect()}
    assert set(got) == {1, 2}
    assert got[2] - got[1] == dt.timedelta(milliseconds=500)


def _python_zone(ranges, address):
    try:
        ip = ipaddress.IPv4Address(address)
        if str(ip) != address:
            return None
    except ValueError:
        return None
    best = None
    for rid, cidr, zone, site in ranges:
        net = ipaddress.IPv4Network(cidr, strict=False)
        if ip in net:
            key = (net.prefixlen, -rid)
            if best is None or key > best[0]:
                best = (key, rid, zone, site)
    return best


def test_range_lookup_matches_python(spark, odd_dir):
    rng = read_ranges(spark, odd_dir)
    listed = [tuple(r) for r in rng.dropDuplicates().collect()]
    addresses = ["10.20.8.7", "10.20.9.7", "172.18.3.10", "172.18.3.9", "172.18.3.4", "8.8.8.8", "10.20.0.0",
                 "bad", None, "8.8.8.8\n", "192.168.77.255", "203.0.113.128", "010.20.8.7"]
    df = spark.createDataFrame([(a,) for a in addresses], "a string")
    tagged = ops.RangeLookup(rng).tag(df, "a", "x_")
    got = {r.a: (r.x_range_id, r.x_zone, r.x_site) for r in tagged.collect()}
    for a in addresses:
        best = _python_zone(listed, a) if a else None
        want = (best[1], best[2], best[3]) if best else (None, "unknown", None)
        assert got[a] == want, a


def test_zone_lookup_plan_is_broadcast(spark, odd_dir):
    df = spark.createDataFrame([("10.20.8.7",)], "a string")
    plan = ops.RangeLookup(read_ranges(spark, odd_dir)).tag(df, "a", "x_")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_sequence_gaps_across_blocks(spark):
    seqs = {"10.0.0.1": [1, 2, 3, 7, 8, 20, 21, 21, 40], "10.0.0.2": [5, 6, 9]}
    rows = [flow(s, peer=p) for p, ss in seqs.items() for s in ss]
    flows = ops.decoded_flows(flow_messages(spark, rows))
    want = set()
    for p, ss in seqs.items():
        d = sorted(set(ss))
        want |= {(p, a, b, b - a - 1) for a, b in zip(d, d[1:]) if b - a > 1}
    for block in (4, 1 << 20):
        got = {tuple(r) for r in ops.sequence_gaps(flows, block_size=block).collect()}
        assert got == want


def test_sessions_split_on_gap(spark):
    starts = ["00:00:00", "00:00:10", "00:00:39.999999", "00:01:10", "00:01:10"]
    rows = [flow(i, start=f"2026-03-02 {s}") for i, s in enumerate(starts)]
    s = ops.sessions(ops.decoded_flows(flow_messages(spark, rows)), 30).orderBy("session_start").collect()
    assert [r.flows for r in s] == [3, 2]
    assert s[0].session_end == dt.datetime(2026, 3, 2, 0, 1, 9, 999999)


def test_duplicates_and_identical_flag(spark):
    rows = [flow(1), flow(1), flow(2), flow(2, bytes=7), flow(3)]
    got = {(r.export_proto_seqno, r.copies, r.identical) for r in
           ops.duplicate_records(ops.decoded_flows(flow_messages(spark, rows))).collect()}
    assert got == {(1, 2, True), (2, 2, False)}


def test_heavy_hitters_and_top_talkers(spark):
    rows = [flow(i, src=f"10.0.0.{i % 3}", dst="10.9.9.9", bytes=100 * (i % 3 + 1)) for i in range(30)]
    flows = ops.decoded_flows(flow_messages(spark, rows))
    hh = {(r.ip_src, r.bytes) for r in ops.heavy_hitter_pairs(flows, 0.3).collect()}
    assert hh == {("10.0.0.2", 3000), ("10.0.0.1", 2000)}
    top = [(r.rank, r.ip_src) for r in ops.top_talkers(flows, 2).collect()]
    assert top == [(1, "10.0.0.2"), (2, "10.0.0.1")]


def test_components_match_union_find(spark, odd_dir):
    flows = ops.decoded_flows(topic(spark, odd_dir, "flow_messages"))
    pairs = [(r.ip_src, r.ip_dst) for r in flows.select("ip_src", "ip_dst").collect()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for n in list(parent):
        members[find(n)].append(n)
    want = {n: (min(m, key=lambda s: s.encode()), len(m)) for m in members.values() for n in m}
    got = {r.host: (r.component, r.size) for r in host_components(flows).collect()}
    assert got == want


def test_minute_windows_use_utc_epoch_minutes(spark, scratch):
    rows = [flow(1, start="2026-03-02 10:15:59.999999"), flow(2, start="2026-03-02 10:16:00")]
    measured = minute_windows(spark, scratch).measure(flow_messages(spark, rows))
    got = sorted((r.window_start, r.flows) for r in measured.collect())
    assert got == [(dt.datetime(2026, 3, 2, 10, 15), 1), (dt.datetime(2026, 3, 2, 10, 16), 1)]


def test_sliding_windows_count_each_flow_five_times(spark):
    rows = [flow(1, start="2026-03-02 10:15:30")]
    w = ops.sliding_rates(ops.decoded_flows(flow_messages(spark, rows))).collect()
    assert len(w) == 5 and min(r.window_start for r in w) == dt.datetime(2026, 3, 2, 10, 11)


def test_scan_detection_threshold(spark):
    rows = [flow(i, src="10.1.1.1", dst=f"10.2.2.{i}", port_dst=80) for i in range(25)]
    rows += [flow(100 + i, src="10.1.1.2", dst="10.2.2.1", port_dst=80) for i in range(25)]
    got = [(r.ip_src, r.targets, r.flows) for r in ops.scan_candidates(ops.decoded_flows(flow_messages(spark, rows))).collect()]
    assert got == [("10.1.1.1", 25, 25)]


def test_late_arrivals(spark):
    rows = [flow(1), flow(2, arrival="2026-03-02 00:10:01.500001")]
    got = [(r.export_proto_seqno, r.delay_seconds) for r in ops.late_arrivals(ops.decoded_flows(flow_messages(spark, rows))).collect()]
    assert got == [(2, pytest.approx(600.000001))]


def test_anomaly_scores_flag_an_outlier(spark):
    rows = [flow(i, src=f"10.0.0.{i % 20}", dst=f"10.9.9.{i % 5}") for i in range(200)]
    rows += [flow(1000 + i, src="10.7.7.7", dst=f"10.8.{i // 250}.{i % 250}", port_dst=i % 1000, bytes=10**6)
             for i in range(600)]
    scores = ops.anomaly_scores(ops.decoded_flows(flow_messages(spark, rows)), threshold=2.5)
    flagged = [r.ip_src for r in scores.filter(F.col("anomalous")).collect()]
    assert flagged == ["10.7.7.7"]


def test_sessions_stitch_across_blocks_like_one_pass(spark):
    times = ["00:59:50", "01:00:05", "01:00:20", "01:30:00", "01:59:59", "02:00:10", "02:00:40", "02:00:40",
             "02:59:45", "03:00:00", "03:00:14", "05:00:00"]
    rows = [flow(i, start=f"2026-03-02 {s}") for i, s in enumerate(times)]
    flows = ops.decoded_flows(flow_messages(spark, rows))
    expected = None
    for block in (3600, 60, 10**6):
        got = sorted(tuple(r) for r in ops.sessions(flows, 30, block_seconds=block).collect())
        expected = expected or got
        assert got == expected
    assert [r[4] for r in expected] == [3, 1, 2, 2, 3, 1]


def test_exporter_loss(spark):
    seqs = {"10.0.0.1": [1, 2, 3, 7, 8, 8], "10.0.0.2": [5, 6]}
    rows = [flow(s, peer=p) for p, ss in seqs.items() for s in ss]
    got = {r.peer_ip_src: (r.received, r.missing, r.gaps, r.loss_share) for r in
           ops.exporter_loss(ops.decoded_flows(flow_messages(spark, rows))).collect()}
    assert got == {"10.0.0.1": (5, 3, 1, 3 / 8), "10.0.0.2": (2, 0, 0, 0.0)}


def test_billing_spreads_bytes_over_slots_and_days(spark, odd_dir):
    def time(text):
        try:
            return dt.datetime.fromisoformat(text) if len(text) >= 19 else None
        except ValueError:
            return None

    slot, spent = dt.timedelta(minutes=5), {}
    flows = ops.decoded_flows(topic(spark, odd_dir, "flow_messages"), dedupe=False)
    for r in {tuple(r) for r in flows.select("peer_ip_src", "timestamp_start", "timestamp_end", "bytes", *[
            c for c in NETFLOW_FIELDS if c not in ("peer_ip_src", "timestamp_start", "timestamp_end", "bytes")]).collect()}:
        peer, start, end, size = r[0], time(r[1]), time(r[2]), r[3]
        if start is None:
            continue
        end = end if end and end > start else start + dt.timedelta(microseconds=1)
        at = dt.datetime.min + (start - dt.datetime.min) // slot * slot
        while at < end:
            part = size * ((min(end, at + slot) - max(start, at)) / (end - start))
            day = spent.setdefault((peer, at.date()), {})
            day[at] = day.get(at, 0) + part
            at += slot
    got = {(r.peer_ip_src, r.day): (r.bytes, r.peak_bps, r.p95_bps) for r in ops.p95_billing(flows).collect()}
    assert got.keys() == spent.keys()
    for key, slots in spent.items():
        rates = sorted([*slots.values(), *[0] * (288 - len(slots))])
        assert got[key] == pytest.approx((sum(rates), rates[-1] * 8 / 300, rates[273] * 8 / 300))
