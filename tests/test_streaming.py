"""Streaming jobs: batch equals stream, and restarts lose and repeat nothing."""

import datetime as dt
import json
import os
import random
import time

from pyspark.sql import functions as F

from topicweave.operators import invoices as inv_ops
from topicweave.operators.topics import payload_dedupe
from topicweave.schemas import ENVELOPE, TEXT_LINE
from topicweave.sources.topics import read_topic_table
from topicweave.streaming import jobs
from topicweave.streaming.dedupe import ResendFilter
from topicweave.streaming.runner import AVAILABLE_NOW, run_until_done

from .helpers import BASE_TIME, envelope_rows, multiset
from .test_invoices import enc, invoice


def write_part(df, folder, name):
    """Add one Parquet file to a topic-table folder, as a producer would."""
    tmp = os.path.join(folder, "_staging_" + name)
    df.coalesce(1).write.mode("overwrite").parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.rename(os.path.join(tmp, part), os.path.join(folder, name + ".parquet"))


def test_invoice_json_stream_restart_equals_batch(spark, scratch):
    src = os.path.join(scratch, "topic")
    os.makedirs(src)
    first = envelope_rows(spark, [enc(invoice(str(i))) for i in range(3)] + [b"junk"], start_offset=0)
    second = envelope_rows(spark, [enc(invoice(str(i), address=None)) for i in range(3, 5)], start_offset=4)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    write_part(first, src, "a")
    run_until_done(jobs.invoice_json_files(read_topic_table(spark, src, stream=True), out, ck, trigger=AVAILABLE_NOW))
    write_part(second.unionByName(first.limit(1)), src, "b")  # new messages plus a repeated position
    run_until_done(jobs.invoice_json_files(read_topic_table(spark, src, stream=True), out, ck, trigger=AVAILABLE_NOW))
    streamed = spark.read.schema(spark.createDataFrame([], inv_ops.flatten_invoices(
        inv_ops.parsed_invoices(first)).schema).schema).json(out)
    batch = inv_ops.flatten_invoices(inv_ops.parsed_invoices(first.unionByName(second)))
    assert multiset(streamed.collect()) == multiset(batch.collect())
    lines = [json.loads(x) for f in os.listdir(out) if f.endswith(".json") for x in open(os.path.join(out, f))]
    assert all("City" not in x for x in lines if x["InvoiceNumber"] in ("3", "4"))


def test_running_word_count_continues_after_restart(spark, scratch):
    src = os.path.join(scratch, "lines")
    os.makedirs(src)
    table, ck = os.path.join(scratch, "counts"), os.path.join(scratch, "ck")
    write_part(spark.createDataFrame([("x y  x",)], TEXT_LINE), src, "a")
    stream = spark.readStream.schema(TEXT_LINE).parquet(src)
    run_until_done(jobs.running_word_count(stream, ck, table=table, trigger=AVAILABLE_NOW))
    first = {r.word: r["count"] for r in jobs.last_word_counts(spark, table).collect()}
    assert first == {"x": 2, "y": 1, "": 1}
    write_part(spark.createDataFrame([("x z",)], TEXT_LINE), src, "b")
    stream = spark.readStream.schema(TEXT_LINE).parquet(src)
    run_until_done(jobs.running_word_count(stream, ck, table=table, trigger=AVAILABLE_NOW))
    second = {r.word: r["count"] for r in jobs.last_word_counts(spark, table).collect()}
    assert second == {"x": 3, "y": 1, "z": 1, "": 1}


def test_archive_drops_copies_across_runs(spark, scratch):
    src = os.path.join(scratch, "topic")
    os.makedirs(src)
    msgs = envelope_rows(spark, [b"a", b"b", b"c"], start_offset=0)
    out, ck = os.path.join(scratch, "archive"), os.path.join(scratch, "ck")
    write_part(msgs, src, "a")
    run_until_done(jobs.topic_archive(read_topic_table(spark, src, stream=True), out, ck, trigger=AVAILABLE_NOW))
    write_part(msgs.filter(F.col("offset") >= 1), src, "b")
    run_until_done(jobs.topic_archive(read_topic_table(spark, src, stream=True), out, ck, trigger=AVAILABLE_NOW))
    rows = spark.read.parquet(out).collect()
    assert sorted(r.offset for r in rows) == [0, 1, 2]
    assert {str(r.date) for r in rows} == {"2026-03-02"}


def test_file_stream_of_topic_table_keeps_envelope_schema(spark, scratch):
    src = os.path.join(scratch, "topic")
    os.makedirs(src)
    write_part(envelope_rows(spark, [b"a"]), src, "a")
    assert read_topic_table(spark, src, stream=True).schema == ENVELOPE


def test_replayed_batch_after_lost_commit_adds_no_rows(spark, scratch):
    src = os.path.join(scratch, "topic")
    os.makedirs(src)
    msgs = envelope_rows(spark, [enc(invoice(str(i))) for i in range(4)], start_offset=0)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    write_part(msgs, src, "a")
    run_until_done(jobs.invoice_json_files(read_topic_table(spark, src, stream=True), out, ck, trigger=AVAILABLE_NOW))
    schema = inv_ops.flatten_invoices(inv_ops.parsed_invoices(msgs)).schema
    before = multiset(spark.read.schema(schema).json(out).collect())
    commits = os.path.join(ck, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    # the batch ran and wrote its files, but its commit (and the local checksum beside it) was lost
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    run_until_done(jobs.invoice_json_files(read_topic_table(spark, src, stream=True), out, ck, trigger=AVAILABLE_NOW))
    assert multiset(spark.read.schema(schema).json(out).collect()) == before
    assert sum(before.values()) == 8


def test_person_parquet_stream_keeps_one_struct_column(spark, scratch):
    from topicweave.schemas import PERSON

    src = os.path.join(scratch, "topic")
    os.makedirs(src)
    payloads = [bytes.fromhex("000E0008416E6120"), bytes.fromhex("0202"), None]
    write_part(envelope_rows(spark, payloads, start_offset=0), src, "a")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    run_until_done(jobs.avro_struct_parquet(read_topic_table(spark, src, stream=True), PERSON, out, ck,
                                            trigger=AVAILABLE_NOW))
    table = spark.read.parquet(out)
    assert table.columns == ["value"]
    got = {(r.value.id, r.value.firstname) for r in table.collect() if r.value is not None}
    assert got == {(7, "Ana "), (None, None)}
    assert table.filter("value is null").count() == 1
    write_part(envelope_rows(spark, [bytes.fromhex("04")], start_offset=5), src, "b")  # made up: union index 2
    failing = jobs.avro_struct_parquet(read_topic_table(spark, src, stream=True), PERSON, out, ck, trigger=AVAILABLE_NOW)
    try:
        run_until_done(failing)
        raised = False
    except Exception:
        raised = True
    assert raised


def test_latest_tables_merge_idempotently(spark, scratch):
    from topicweave.operators import persons as person_ops

    src = os.path.join(scratch, "topic")
    os.makedirs(src)
    first = envelope_rows(spark, [enc(invoice("1", PaymentMethod="CASH")), enc(invoice("2"))], start_offset=0)
    later = envelope_rows(spark, [enc(invoice("1", PaymentMethod="CARD"))], start_offset=2)
    table, ck = os.path.join(scratch, "latest"), os.path.join(scratch, "ck")

    latest = jobs.latest_invoices_table(spark, table)

    def snapshot():
        return {r.InvoiceNumber: (r.PaymentMethod, r.versions, r.offset) for r in inv_ops.latest_invoice_table(latest.rows()).collect()}

    def run():
        run_until_done(jobs.latest_stream(read_topic_table(spark, src, stream=True), latest, ck, "latest", AVAILABLE_NOW))

    write_part(first, src, "a")
    run()
    once = snapshot()
    run()  # same input again
    assert snapshot() == once == {"1": ("CASH", 1, 0), "2": ("CARD", 1, 1)}
    write_part(later, src, "b")
    run()
    assert snapshot() == {"1": ("CARD", 2, 2), "2": ("CARD", 1, 1)}

    persons = os.path.join(scratch, "persons")
    os.makedirs(persons)
    write_part(envelope_rows(spark, [bytes.fromhex("000E0008416E6120"), bytes.fromhex("000E02")], start_offset=0),
               persons, "a")
    write_part(envelope_rows(spark, [bytes.fromhex("000E00044220")], start_offset=2), persons, "b")
    latest, checkpoint = jobs.latest_persons_table(spark, os.path.join(scratch, "ptable")), os.path.join(scratch, "pck")
    for _ in range(2):
        run_until_done(jobs.latest_stream(read_topic_table(spark, persons, stream=True), latest, checkpoint, "names", AVAILABLE_NOW))
    got = person_ops.latest_by_id_table(latest.rows()).collect()
    # the third message has the earliest time, so the second (null name) is the latest
    assert [(r.id, r.firstname, r.updates, r.names) for r in got] == [(7, None, 3, 2)]


def test_windows_wait_for_their_delay_and_late_rows_update_them(spark, scratch):
    src, ck = os.path.join(scratch, "topic"), os.path.join(scratch, "ck")
    os.makedirs(src)
    windows = jobs.store_windows(spark, os.path.join(scratch, "w"))
    minute, start, offset = 60_000, 1_772_409_600_000, 0  # a quarter of an hour begins here

    def arrive(*minutes):
        nonlocal offset
        rows = envelope_rows(spark, [enc(invoice("1", CreatedTime=start + m * minute)) for m in minutes], start_offset=offset)
        offset += len(minutes) - 1  # the last message comes again with the next file
        write_part(rows, src, f"p{offset}")
        run_until_done(jobs.windowed_sums(read_topic_table(spark, src, stream=True), windows, ck, "windows", AVAILABLE_NOW))
        shown = windows.windows().select(F.unix_millis("window_start").alias("at"), "messages")
        return {(r["at"] - start) // minute: r.messages for r in shown.collect()}

    assert arrive(1, 2, 74) == {}
    assert arrive(74, 16, 75) == {0: 2}  # now an hour past the end of the first window
    assert arrive(75, 3, -20) == {0: 3, -30: 1}
    assert arrive(-20, 17, 89) == {0: 3, -30: 1}
    windows.close()
    assert arrive(89) == {0: 3, -30: 1, 15: 2, 60: 1, 75: 2}
    assert arrive(89, 76) == {0: 3, -30: 1, 15: 2, 60: 1, 75: 3}  # shown once, so it no longer waits
    arrive(76, 9 * 10 ** 15 // minute)  # a time that only Spark can hold


def test_resends_are_found_in_any_order(spark, scratch):
    rng = random.Random(5)
    rows = [(None, rng.choice([b"a", b"b", b"", None]), "t", rng.randrange(2), o,
             BASE_TIME + dt.timedelta(minutes=rng.randrange(0, 3000, 10)), 0) for o in range(300)]
    messages = spark.createDataFrame(rows, ENVELOPE)
    resends, src = ResendFilter(spark, os.path.join(scratch, "out")), os.path.join(scratch, "topic")
    os.makedirs(src)
    for i, part in enumerate(messages.union(messages.limit(40)).randomSplit([1.0] * 3, seed=1)):
        write_part(part, src, f"p{i}")
        run_until_done(jobs.resend_filter(read_topic_table(spark, src, stream=True), resends, os.path.join(scratch, "ck"), AVAILABLE_NOW))
    expected, last = set(), {}
    for _, value, _, partition, offset, at, _ in sorted(rows, key=lambda r: (r[5], r[3], r[4])):
        if not value or value not in last or at - last[value] > dt.timedelta(hours=1):
            expected.add(offset)
        last[value] = at
    got = resends.kept().collect()
    assert len(got) == len(expected) < 300 and {r.offset for r in got} == expected


def test_continuous_trigger_delivers_rate_rows(spark, scratch):
    rows = spark.readStream.format("rate").option("rowsPerSecond", 20).option("numPartitions", 1).load()
    rows = rows.selectExpr("'order' AS topic", "0 AS partition", "value AS offset", "CAST(CAST(value AS STRING) AS BINARY) AS value")
    query = jobs.topic_text(rows, "order", os.path.join(scratch, "ck"), trigger=jobs.CONTINUOUS_ONE_SECOND,
                            name="continuous_text", fmt="memory")
    try:
        until = time.monotonic() + 60
        while time.monotonic() < until and spark.table("continuous_text").count() < 20:
            time.sleep(0.5)
        got = {int(r.value) for r in spark.table("continuous_text").collect()}
    finally:
        query.stop()
    assert len(got) >= 20 and got == set(range(len(got)))


def test_console_job_runs(spark, scratch):
    src = os.path.join(scratch, "topic")
    os.makedirs(src)
    write_part(envelope_rows(spark, [b"a", b"b"], topic="order"), src, "a")
    query = jobs.topic_text(read_topic_table(spark, src, stream=True), "order", os.path.join(scratch, "ck"), trigger=AVAILABLE_NOW)
    run_until_done(query)
    assert sum(p["numInputRows"] for p in query.recentProgress) == 2
