"""Streaming jobs that compare new messages with stored ones, against plain Python and across restarts."""

import datetime as dt
import json
import random
from collections import Counter, defaultdict

from topicweave.functions.avro import with_avro_value
from topicweave.functions.json_repair import repair_json
from topicweave.operators.cards import ALERT
from topicweave.operators.synthetic import next_text_messages
from topicweave.operators.topics import delivery_delay
from topicweave.plans.invoice_queries import FLAT_SCHEMA
from topicweave.schemas import ENVELOPE, INVOICE, PERSON, READER_COMMIT
from topicweave.sinks import append_topic_rows
from topicweave.sources.topics import read_topic_table
from topicweave.streaming.batch_table import BatchTable
from topicweave.streaming.card_alerts import card_misuse_stream
from topicweave.streaming.compaction import compact_json_files, compacted_table
from topicweave.streaming.name_history import name_history_stream, name_history_table
from topicweave.streaming.quarantine import InvoiceTables, invoice_tables_stream
from topicweave.streaming.runner import AVAILABLE_NOW, run_until_done
from tests.helpers import BASE_TIME, envelope_rows


def in_runs(spark, folder, messages, start, runs=3):
    """Let the messages arrive in several files, out of order, and restart the job after each."""
    for part in messages.randomSplit([1.0] * runs, seed=4):
        part.coalesce(1).write.mode("append").parquet(folder)
        run_until_done(start(read_topic_table(spark, folder, stream=True)))


def test_card_alerts_find_every_match_once(spark, scratch):
    rng = random.Random(8)
    half_hour = 1_800_000
    bought = [(rng.choice("AB"), f"{rng.randrange(60)}", rng.choice("XYZ"), rng.randrange(-20, 20) * half_hour // 2 + rng.choice((0, 1)))
              for _ in range(150)] + [("A", "n1", "X", half_hour), ("A", "n2", "Y", half_hour), ("A", None, "Y", 0)]
    payloads = [json.dumps(dict(zip(("CustomerCardNo", "InvoiceNumber", "StoreID", "CreatedTime"), b))).encode() for b in bought]
    messages = envelope_rows(spark, payloads + payloads[:40])
    in_runs(spark, f"{scratch}/in", messages, lambda m: card_misuse_stream(
        m, f"{scratch}/alerts", f"{scratch}/history", f"{scratch}/checkpoint", trigger=AVAILABLE_NOW))
    expected, known = set(), {b for b in bought if None not in b}
    for card, invoice, store, created in known:
        for other, invoice2, store2, created2 in known:
            if card == other and store != store2 and invoice != invoice2 and abs(created - created2) <= half_hour:
                a, b = sorted([(created, invoice, store), (created2, invoice2, store2)])
                expected.add((card, a[1], a[2], a[0], b[1], b[2], b[0]))
    got = [tuple(r) for r in BatchTable(spark, f"{scratch}/alerts", ALERT).rows().collect()]
    assert Counter(got) == Counter(expected) and len(expected) > 100


def test_name_history_does_not_depend_on_arrival(spark, scratch):
    rng = random.Random(3)
    said = [(rng.choice((1, 2, 3, None)), rng.choice(("Ann", "ann", None, "Bo")), rng.randrange(5), o) for o in range(120)]
    rows = spark.createDataFrame([(i, n, "p", 0, o, BASE_TIME + dt.timedelta(hours=h)) for i, n, h, o in said],
                                 "id int, firstname string, topic string, partition int, offset long, timestamp timestamp")
    messages = with_avro_value(rows, PERSON).selectExpr("CAST(NULL AS BINARY) AS key", "value", *rows.columns[2:], "0 AS timestampType")
    messages = messages.union(messages.limit(10)).select(*ENVELOPE.names)
    in_runs(spark, f"{scratch}/in", messages, lambda m: name_history_stream(
        m, f"{scratch}/names", f"{scratch}/said", f"{scratch}/checkpoint", trigger=AVAILABLE_NOW))
    expected, by_id = [], defaultdict(list)
    for i, n, h, o in sorted(said, key=lambda s: (s[2], s[3])):
        if i is not None:
            by_id[i].append((n, h))
    for i, names in by_id.items():
        runs = []
        for n, h in names:
            if runs and runs[-1][0] == n:
                runs[-1][2] += 1
            else:
                runs.append([n, h, 1])
        ends = [r[1] for r in runs[1:]] + [None]
        expected += [(i, k, n, h, end, count) for k, ((n, h, count), end) in enumerate(zip(runs, ends), 1)]
    table = name_history_table(messages, f"{scratch}/names")
    hour = lambda t: t and (t.astimezone(dt.timezone.utc) - BASE_TIME) // dt.timedelta(hours=1)
    got = [(r.id, r.version, r.firstname, hour(r.valid_from), None if r.valid_to is None else hour(r.valid_to), r.messages)
           for r in table.latest("id").collect()]
    assert sorted(got, key=lambda r: r[:2]) == sorted(expected, key=lambda r: r[:2])


def test_delivery_delay(spark):
    rng = random.Random(2)
    sent = {(p, o): BASE_TIME + dt.timedelta(seconds=o, microseconds=o) for p in (0, 1) for o in range(10, 60) if o % 7}
    messages = spark.createDataFrame([(None, b"", "t", p, o, at, 0) for (p, o), at in sent.items()] * 2, ENVELOPE)
    log = {(r, "t", rng.choice((0, 1, 5)), rng.randrange(80), BASE_TIME + dt.timedelta(minutes=rng.randrange(9)))
           for r in ("a", "b") for _ in range(12)}
    log |= {("late", "t", 0, 5, BASE_TIME)}
    commits = spark.createDataFrame([*log, *log], READER_COMMIT)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in delivery_delay(messages, commits, block_size=16).collect()}
    asked = {k[:3] for k in log if k[2] in (0, 1)}
    assert got.keys() == asked
    for reader, topic, part in asked:
        mine = sorted((at, n) for r, _, p, n, at in log if (r, p) == (reader, part))
        read = [next((c for c, n in mine if n > o), None) for p, o in sent if p == part]
        waits = [(c - at).total_seconds() for c, at in zip(read, [at for (p, _), at in sent.items() if p == part]) if c]
        messages_, unread, mean, most = got[reader, topic, part]
        assert (messages_, unread) == (len(read), read.count(None))
        assert (mean, most) == ((None, None) if not waits else (mean, max(waits)))
        assert not waits or abs(mean - sum(waits) / len(waits)) < 1e-6


LINE = {"ItemCode": "1", "ItemDescription": "tea", "ItemPrice": 2.5, "ItemQty": 2, "TotalValue": 5.0}


def test_json_repair_at_any_depth():
    """Deliberately damaged invoices, made up for the test."""
    mend = lambda x: json.loads(repair_json(json.dumps(x).encode(), INVOICE))
    assert mend([{"invoicenumber": "7", "CreatedTime": " 12 "}]) == {"InvoiceNumber": "7", "CreatedTime": 12}
    assert mend({"InvoiceLineItems": [None, {"itemprice": "1e2", "ItemCode": "5"}], "deliveryaddress": {"CITY": "X"}}) == {
        "InvoiceLineItems": [None, {"ItemPrice": 100.0, "ItemCode": "5"}], "DeliveryAddress": {"City": "X"}}
    kept = {"storeid": "a", "StoreID": "b", "posid": 1, "POSID": 2, "CreatedTime": "\t1", "Other": "5", "CGST": "01"}
    assert mend(kept) == kept
    assert mend([{}, {}]) == [{}, {}] and mend([[{"a": 1}]]) == [[{"a": 1}]]
    assert repair_json(b'{"TotalAmount": 0.10000000000000000001}', INVOICE) == '{"TotalAmount":0.10000000000000000001}'
    assert [repair_json(x, INVOICE) for x in (None, b"", b"{", b"\xff")] == [None] * 4


def test_quarantine_and_repair_deliver_once(spark, scratch):
    """Made-up messages: two good ones, three that can be repaired, and three that cannot."""
    good = {"InvoiceNumber": "1", "InvoiceLineItems": [LINE, None]}
    payloads = [good, good, [good], {**good, "CreatedTime": "5"}, {"invoicenumber": "1", "InvoiceLineItems": [LINE]},
                {**good, "CreatedTime": "soon"}, {"InvoiceNumber": "2"}]
    messages = envelope_rows(spark, [*[json.dumps(p).encode() for p in payloads], None])
    messages = messages.union(messages)  # every position twice, in the same and in other runs
    tables = InvoiceTables(spark, f"{scratch}/out")
    in_runs(spark, f"{scratch}/in", messages, lambda m: invoice_tables_stream(m, tables, f"{scratch}/checkpoint", AVAILABLE_NOW))
    def held():
        return Counter((r.offset - 100, r.line, r.reason) for r in tables.messages().collect())
    lines = lambda *offsets: [(o, line, None) for o in offsets for line in (1, 2)]
    stay = [(5, 0, "bad_field"), (6, 0, "no_lines"), (7, 0, "null_payload")]
    assert held() == Counter([*lines(0, 1), (2, 0, "not_object"), (3, 0, "bad_field"), (4, 0, "key_case"), *stay])
    for _ in range(2):
        tables.repair()
        assert held() == Counter([*lines(0, 1, 2, 3), (4, 1, None), *stay])
    assert {r.offset - 100 for r in tables.messages(rejected_only=True).collect()} == {2, 3, 4, 5, 6, 7}


def test_compaction_adds_only_new_rows(spark, scratch):
    rows = [("1", t) for t in (0, 5, 86_400_000, None, 10 ** 17)] + [(None, None)] * 2
    lines = spark.createDataFrame(rows * 20, "InvoiceNumber string, CreatedTime long").repartition(7)
    lines.write.mode("append").parquet(f"{scratch}/in")
    def run():
        source = spark.readStream.schema(lines.schema).parquet(f"{scratch}/in").writeStream.trigger(availableNow=True)
        run_until_done(source.format("json").option("checkpointLocation", f"{scratch}/c1").start(f"{scratch}/json"))
        run_until_done(compact_json_files(spark, f"{scratch}/json", FLAT_SCHEMA, f"{scratch}/days", f"{scratch}/c2"))
        return compacted_table(spark, f"{scratch}/days", FLAT_SCHEMA).rows()

    days = run()
    assert len(days.inputFiles()) == 3  # two days and the rows without one
    with open(f"{scratch}/json/part-left-behind.json", "w") as left:  # made up: a file of a batch that failed
        left.write('{"InvoiceNumber": "lost"}\n')
    lines.limit(7).write.mode("append").parquet(f"{scratch}/in")
    got = Counter((r.InvoiceNumber, r.CreatedTime, r.created_date) for r in run().collect())
    assert got.total() == 147 and got["1", 86_400_000, dt.date(1970, 1, 2)] >= 20
    assert {k[2] for k in got} == {dt.date(1970, 1, 1), dt.date(1970, 1, 2), None}


def test_text_messages_continue_the_offsets(spark, scratch):
    old = spark.createDataFrame([(None, b"x", "order", p, o, BASE_TIME, 0) for p, o in ((0, 4), (0, 9), (2, 1), (2, 1))], ENVELOPE)
    for start in (0, 7):
        taken = old if start == 0 else old.union(read_topic_table(spark, scratch + "/t"))
        new = next_text_messages(taken, "order", 7, seed=1)
        append_topic_rows(new, scratch + "/t")
    rows = read_topic_table(spark, scratch + "/t").collect()
    assert {p: sorted(r.offset for r in rows if r.partition == p) for p in (0, 2)} == {0: list(range(10, 18)), 2: list(range(2, 8))}
    assert len({r.value for r in rows}) == 7 and all(len(r.value) == 10 and r.value.isalpha() for r in rows)
    first = next_text_messages(old, "empty", 2).collect()
    assert sorted((r.partition, r.offset) for r in first) == [(0, 0), (0, 1)]
