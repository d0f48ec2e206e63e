"""Whole-table checks on the odd tables: each query against a plain-Python version of its definition.

The Python side decodes the Avro and JSON payloads itself, so it shares no code with the library.
"""

import datetime as dt
import ipaddress
import json
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from topicweave.plans import flow_queries, invoice_queries
from topicweave.session import table_path

FLOW_FIELDS = [("event_type", "s"), ("peer_ip_src", "s"), ("ip_src", "s"), ("ip_dst", "s"), ("port_src", "l"),
               ("port_dst", "l"), ("tcp_flags", "l"), ("ip_proto", "s"), ("timestamp_start", "s"),
               ("timestamp_end", "s"), ("timestamp_arrival", "s"), ("export_proto_seqno", "l"),
               ("export_proto_version", "l"), ("packets", "l"), ("flows", "l"), ("bytes", "l"), ("writer_id", "s")]
TIME = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$")
IPV4 = re.compile(r"^(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}$")


def read_varint(b, i, max_bytes=10):
    acc, shift = 0, 0
    for _ in range(max_bytes):
        if i >= len(b):
            raise ValueError("cut short")
        x = b[i]
        i += 1
        acc |= (x & 0x7F) << shift
        shift += 7
        if not x & 0x80:
            return acc, i
    raise ValueError("varint too long")


def zigzag_long(acc):
    v = (acc >> 1) ^ -(acc & 1)
    return ((v + 2**63) % 2**64) - 2**63


def decode_flow(b):
    i, out = 0, {}
    for name, kind in FLOW_FIELDS:
        acc, i = read_varint(b, i)
        v = zigzag_long(acc)
        if kind == "s":
            if v < 0 or i + v > len(b):
                raise ValueError("bad string")
            out[name] = b[i:i + v].decode("utf-8")
            i += v
        else:
            out[name] = v
    if i != len(b):
        raise ValueError("bytes left over")
    return out


def parse_time(s):
    if not TIME.match(s):
        return None
    base, _, frac = s.partition(".")
    try:
        t = dt.datetime.strptime(base, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return t + dt.timedelta(microseconds=int(frac.ljust(6, "0")) if frac else 0)


def positions(path):
    out = {}
    for r in pq.read_table(path).to_pylist():
        out[(r["topic"], r["partition"], r["offset"])] = r
    return out


@pytest.fixture(scope="module")
def flows(odd_dir):
    out = {}
    for pos, r in positions(table_path(odd_dir, "flow_messages")).items():
        if r["value"]:
            try:
                out[pos] = decode_flow(r["value"])
            except ValueError:
                pass
    return out


def same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and abs(a - b) <= 1e-6 * max(1.0, abs(a))
    return a == b


def assert_rows(df, key, vals, want):
    got = {tuple(r[k] for k in key): tuple(r[v] for v in vals) for r in df.collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert all(same(x, y) for x, y in zip(v, got[k])), (k, v, got[k])


def test_decoded_flows(spark, odd_dir, flows):
    df = flow_queries.flow_decode_quarantine(spark, odd_dir)
    assert_rows(df, ["topic", "partition", "offset"], ["ip_src", "bytes", "timestamp_end"],
                {p: (f["ip_src"], f["bytes"], f["timestamp_end"]) for p, f in flows.items()})


def test_sessions(spark, odd_dir, flows):
    pairs = defaultdict(list)
    for f in flows.values():
        t = parse_time(f["timestamp_start"])
        if t is not None:
            pairs[(f["ip_src"], f["ip_dst"])].append((t, f["bytes"]))
    want = {}
    for (src, dst), events in pairs.items():
        events.sort()
        cur = None
        for t, b in events:
            if cur and (t - cur[1]).total_seconds() < 30:
                cur[1], cur[2], cur[3] = t, cur[2] + 1, cur[3] + b
            else:
                if cur:
                    want[(src, dst, cur[0])] = (cur[1] + dt.timedelta(seconds=30), cur[2], cur[3])
                cur = [t, t, 1, b]
        want[(src, dst, cur[0])] = (cur[1] + dt.timedelta(seconds=30), cur[2], cur[3])
    assert_rows(flow_queries.flow_sessions(spark, odd_dir), ["ip_src", "ip_dst", "session_start"],
                ["session_end", "flows", "bytes"], want)


def test_sliding_windows_and_minutes(spark, odd_dir, flows):
    slide, minute = defaultdict(lambda: [0, 0]), defaultdict(lambda: [0, 0, 0])
    for f in flows.values():
        t = parse_time(f["timestamp_start"])
        if t is None:
            continue
        m = t.replace(second=0, microsecond=0)
        g = minute[(f["peer_ip_src"], m)]
        g[0], g[1], g[2] = g[0] + 1, g[1] + f["packets"], g[2] + f["bytes"]
        for k in range(5):
            s = slide[(f["ip_dst"], m - dt.timedelta(minutes=k))]
            s[0], s[1] = s[0] + 1, s[1] + f["bytes"]
    assert_rows(flow_queries.flow_sliding_rates(spark, odd_dir), ["ip_dst", "window_start"], ["flows", "bytes"],
                {k: tuple(v) for k, v in slide.items()})
    assert_rows(flow_queries.flow_minute_traffic(spark, odd_dir), ["peer_ip_src", "minute"],
                ["flows", "packets", "bytes"], {k: tuple(v) for k, v in minute.items()})


def test_invalid_records_and_zone_matrix(spark, odd_dir, flows):
    want = {}
    for p, f in flows.items():
        st, en, ar = (parse_time(f[k]) for k in ("timestamp_start", "timestamp_end", "timestamp_arrival"))
        checks = [
            ("bad_address", not all(IPV4.match(f[k]) for k in ("peer_ip_src", "ip_src", "ip_dst"))),
            ("bad_proto", f["ip_proto"] not in ("tcp", "udp", "icmp")),
            ("bad_time", st is None or en is None or ar is None),
            ("end_before_start", bool(st and en and en < st)),
            ("bad_port", not (0 <= f["port_src"] <= 65535 and 0 <= f["port_dst"] <= 65535)),
            ("bad_flags", not 0 <= f["tcp_flags"] <= 255),
            ("bad_counts", f["packets"] < 1 or f["flows"] < 1 or f["bytes"] < 0),
        ]
        want.update({p + (name,): () for name, failed in checks if failed})
    assert_rows(flow_queries.flow_invalid_records(spark, odd_dir), ["topic", "partition", "offset", "reason"], [],
                want)
    ranges = list(dict.fromkeys(tuple(r.values()) for r in pq.read_table(table_path(odd_dir, "address_ranges")).to_pylist()))

    def zone(a):
        if not IPV4.match(a):
            return "unknown"
        best = None
        for rid, cidr, z, _ in ranges:
            net = ipaddress.IPv4Network(cidr, strict=False)
            if ipaddress.IPv4Address(a) in net and (best is None or (net.prefixlen, -rid) > best[0]):
                best = ((net.prefixlen, -rid), z)
        return best[1] if best else "unknown"

    matrix = defaultdict(lambda: [0, 0])
    for f in flows.values():
        g = matrix[(zone(f["ip_src"]), zone(f["ip_dst"]))]
        g[0], g[1] = g[0] + 1, g[1] + f["bytes"]
    assert_rows(flow_queries.flow_zone_matrix(spark, odd_dir), ["src_zone", "dst_zone"], ["flows", "bytes"],
                {k: tuple(v) for k, v in matrix.items()})


def test_sequence_gaps_and_duplicates(spark, odd_dir, flows):
    seqs, groups = defaultdict(set), defaultdict(list)
    for f in flows.values():
        seqs[f["peer_ip_src"]].add(f["export_proto_seqno"])
        groups[(f["peer_ip_src"], f["export_proto_seqno"])].append(tuple(f[n] for n, _ in FLOW_FIELDS))
    gaps = {}
    for peer, s in seqs.items():
        s = sorted(s)
        gaps.update({(peer, a): (b, b - a - 1) for a, b in zip(s, s[1:]) if b - a > 1})
    assert_rows(flow_queries.flow_sequence_gaps(spark, odd_dir), ["peer_ip_src", "after_seqno"],
                ["before_seqno", "missing"], gaps)
    assert_rows(flow_queries.flow_duplicate_records(spark, odd_dir), ["peer_ip_src", "export_proto_seqno"],
                ["copies", "identical"], {k: (len(v), len(set(v)) == 1) for k, v in groups.items() if len(v) > 1})


def read_person(b):
    i, out = 0, []
    for kind in ("int", "string"):
        branch, i = read_varint(b, i)
        branch = zigzag_long(branch)
        if branch == 1:
            out.append(None)
            continue
        if branch != 0:
            raise ValueError("bad union index")
        acc, i = read_varint(b, i, 5 if kind == "int" else 10)
        if kind == "int":
            acc &= 0xFFFFFFFF
            out.append((acc >> 1) ^ -(acc & 1))
        else:
            n = zigzag_long(acc)
            if n < 0 or i + n > len(b):
                raise ValueError("bad string")
            out.append(b[i:i + n].decode("utf-8"))
            i += n
    if i != len(b):
        raise ValueError("bytes left over")
    return tuple(out)


def as_text(v):
    """A string field as parsed: text unchanged, a JSON number as its text."""
    if isinstance(v, bool) or v is None:
        return None if v is None else json.dumps(v)
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return v if isinstance(v, str) else json.dumps(v)


def test_store_daily_sales(spark, odd_dir):
    latest = {}
    for p, r in positions(table_path(odd_dir, "invoice_messages")).items():
        try:
            doc = json.loads(r["value"].decode("utf-8", errors="surrogateescape")) if r["value"] else None
        except ValueError:
            doc = None
        if not isinstance(doc, dict):
            continue
        number = as_text(doc.get("InvoiceNumber"))
        if number is None:
            continue
        order = (r["timestamp"], p[1], p[2])
        if number not in latest or order > latest[number][0]:
            latest[number] = (order, doc)
    want = defaultdict(lambda: [0, 0, None, 0.0])
    for _, doc in latest.values():
        created = doc.get("CreatedTime")
        created = created if isinstance(created, int) and not isinstance(created, bool) else None
        day = None if created is None else dt.date(1970, 1, 1) + dt.timedelta(days=created // 86_400_000)
        store = as_text(doc.get("StoreID"))
        lines = doc.get("InvoiceLineItems")
        good_lines = isinstance(lines, list) and all(x is None or isinstance(x, dict) for x in lines)
        lines = lines if good_lines else []
        g = want[(store, day)]
        g[0] += 1
        g[1] += len(lines)
        for x in lines:
            if not x:
                continue
            q, v = x.get("ItemQty"), x.get("TotalValue")
            if isinstance(q, int) and not isinstance(q, bool) and -2**31 <= q < 2**31:
                g[2] = (g[2] or 0) + q
            if isinstance(v, (int, float)) and not isinstance(v, bool):
                g[3] += v
    assert_rows(invoice_queries.store_daily_sales(spark, odd_dir), ["StoreID", "day"],
                ["invoices", "line_rows", "units", "revenue"], {k: tuple(v) for k, v in want.items()})
