"""Invoice parsing, flattening, quarantine, latest versions and reports.

The payloads below are made up for the tests; they cover each edge case of the format.
"""

import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from topicweave.operators import invoices as ops
from topicweave.session import table_path

from .helpers import envelope_rows

LINE_A = {"ItemCode": "A1", "ItemDescription": "Tea 1 L", "ItemPrice": 10.0, "ItemQty": 2, "TotalValue": 20.0}
LINE_B = {"ItemCode": "B2", "ItemDescription": "Jam", "ItemPrice": 5.5, "ItemQty": 1, "TotalValue": 5.5}
ADDRESS = {"AddressLine": "1 Road", "City": "Mova", "State": "Gupebo", "PinCode": "700478", "ContactNumber": "555"}


def invoice(number="1", store="S1", lines=(LINE_A, LINE_B), address=ADDRESS, **extra):
    doc = {
        "InvoiceNumber": number, "CreatedTime": 1772409897000, "StoreID": store, "PosID": "P1", "CashierID": "C1",
        "CustomerType": "PRIME", "CustomerCardNo": "58", "TotalAmount": 25.5, "NumberOfItems": len(lines) if lines else 0,
        "PaymentMethod": "CARD", "CGST": 0.6375, "SGST": 0.6375, "CESS": 0.031875,
        "DeliveryType": "HOME-DELIVERY" if address else "TAKEAWAY",
    }
    if address:
        doc["DeliveryAddress"] = address
    if lines is not None:
        doc["InvoiceLineItems"] = list(lines)
    doc.update(extra)
    return doc


def enc(doc) -> bytes:
    return json.dumps(doc).encode()


EDGE_CASES = [
    # (payload, flattened rows, reject reason)
    (enc(invoice()), 2, None),
    (enc(invoice(lines=[LINE_A], address=None)), 1, None),
    (enc(invoice(lines=[])), 0, "no_lines"),
    (enc(invoice(lines=None)), 0, "no_lines"),
    (enc(invoice(lines=[None])), 1, None),
    (enc(invoice(TaxableAmount=1.0)), 2, None),
    (enc(invoice(TotalAmount="25.5")), 2, "bad_field"),
    (enc(invoice(store=6283)), 2, None),
    (enc({**{k.lower() if k == "StoreID" else k: v for k, v in invoice().items()}}), 2, "key_case"),
    (b'{"InvoiceNumber": "9", "InvoiceLineItems": [', 0, "malformed"),
    (b"[1, 2]", 0, "not_object"),
    (b"null", 0, "not_object"),
    (b"", 0, "null_payload"),
    (None, 0, "null_payload"),
    (enc(invoice(lines=[{**LINE_A, "ItemQty": "2"}])), 1, "bad_field"),
    (enc(invoice(lines=[{**LINE_A, "itemcode": "x"}])), 1, "key_case"),
    (enc(invoice(InvoiceLineItems="none")), 0, "bad_field"),
]


@pytest.fixture()
def edge_messages(spark):
    return envelope_rows(spark, [p for p, _, _ in EDGE_CASES])


def test_flatten_rows_per_message(edge_messages):
    flat = ops.flatten_invoices(ops.parsed_invoices(edge_messages), keep_position=True)
    counts = {r.offset: r["count"] for r in flat.groupBy("offset").count().collect()}
    assert [counts.get(100 + i, 0) for i in range(len(EDGE_CASES))] == [n for _, n, _ in EDGE_CASES]
    assert flat.columns[3:] == ops.FLAT_COLUMNS


def test_takeaway_lines_have_null_address(edge_messages):
    flat = ops.flatten_invoices(ops.parsed_invoices(edge_messages), keep_position=True).filter("offset = 101")
    r = flat.first()
    assert (r.City, r.State, r.PinCode, r.ItemCode) == (None, None, None, "A1")


def test_null_line_element_gives_one_row_of_nulls(edge_messages):
    r = ops.flatten_invoices(ops.parsed_invoices(edge_messages), keep_position=True).filter("offset = 104").first()
    assert (r.ItemCode, r.ItemPrice, r.TotalValue, r.InvoiceNumber) == (None, None, None, "1")


def test_number_in_string_field_is_text_and_bad_number_is_null(edge_messages):
    h = {r.offset: r for r in ops.invoice_headers(ops.parsed_invoices(edge_messages)).collect()}
    assert h[107].StoreID == "6283"
    assert h[106].TotalAmount is None and h[106].StoreID == "S1"
    assert h[108].StoreID is None  # key in the wrong case is not the field
    assert h[104].line_count == 1 and h[103].line_count is None and h[102].line_count == 0


def test_headers_skip_unparseable_payloads(edge_messages):
    offsets = {r.offset for r in ops.invoice_headers(ops.parsed_invoices(edge_messages)).collect()}
    assert offsets == {100 + i for i, (p, _, reason) in enumerate(EDGE_CASES)
                       if reason not in ("malformed", "not_object", "null_payload")}


def test_reject_reasons(edge_messages):
    got = {r.offset: r.reason for r in ops.bad_invoice_messages(edge_messages).collect()}
    want = {100 + i: reason for i, (_, _, reason) in enumerate(EDGE_CASES) if reason}
    assert got == want


def test_repeated_positions_count_once(spark):
    msgs = envelope_rows(spark, [enc(invoice())])
    doubled = msgs.unionByName(msgs)
    assert ops.flatten_invoices(ops.parsed_invoices(doubled)).count() == 2


def test_single_parse_in_plan(edge_messages):
    plan = ops.invoice_headers(ops.parsed_invoices(edge_messages))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1


def test_latest_version_and_counts(spark):
    msgs = envelope_rows(
        spark,
        [enc(invoice("1", PaymentMethod="CASH")), enc(invoice("2")), enc(invoice("1", PaymentMethod="CARD")),
         enc(invoice(None))],
    )
    latest = ops.latest_invoice_table(ops.latest_invoices(msgs.unionByName(msgs)))
    rows = {r.InvoiceNumber: r for r in latest.collect()}
    assert set(rows) == {"1", "2"}
    assert rows["1"].PaymentMethod == "CARD" and rows["1"].versions == 2 and rows["1"].offset == 102
    assert rows["2"].versions == 1


def test_merge_of_versions_is_order_free(spark):
    a = envelope_rows(spark, [enc(invoice("1", PaymentMethod="CASH"))], start_offset=1)
    b = envelope_rows(spark, [enc(invoice("1", PaymentMethod="CARD"))], start_offset=2, partition=1)
    whole = ops.latest_invoices(a.unionByName(b))
    merged = ops.merge_invoice_versions(ops.latest_invoices(b).unionByName(ops.latest_invoices(a)))
    cols = ["InvoiceNumber", "partition", "offset", "versions"]
    assert merged.select(cols).collect() == whole.select(cols).collect()


def test_consistency_checks(spark):
    wrong = invoice(NumberOfItems=5, TotalAmount=99.0, lines=[{**LINE_A, "TotalValue": 21.0}])
    nulls = invoice(CGST=None, lines=[{**LINE_A, "ItemQty": None}])
    msgs = envelope_rows(spark, [enc(invoice()), enc(wrong), enc(nulls), enc(invoice(lines=[]))])
    rows = {r.offset: r for r in ops.consistency_checks(ops.parsed_invoices(msgs)).collect()}
    assert set(rows) == {100, 101, 102}
    assert (rows[100].count_ok, rows[100].total_ok, rows[100].lines_ok, rows[100].tax_ok) == (True, True, True, True)
    assert (rows[101].count_ok, rows[101].total_ok, rows[101].lines_ok) == (False, False, False)
    assert rows[102].lines_ok is None and rows[102].tax_ok is None


def test_republished_json_parses_to_the_same_invoice(spark, edge_messages):
    parsed = ops.parsed_invoices(edge_messages)
    again = ops.republish_json(parsed).select(F.col("value").alias("value"))
    original = sorted(str(r.invoice) for r in parsed.select("invoice").collect())
    reparsed = sorted(str(r.invoice) for r in ops.parsed_invoices(
        again.select(F.lit(None).cast("binary").alias("key"), "value", F.lit("t").alias("topic"),
                     F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
                     F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType")),
    ).select("invoice").collect())
    assert reparsed == original


def test_item_pairs_match_brute_force(spark):
    baskets = [["A", "B", "C"], ["A", "B"], ["B", "C", "C"], ["A"], ["C", "A"]]
    docs = [invoice(str(i), lines=[{**LINE_A, "ItemCode": c} for c in b]) for i, b in enumerate(baskets)]
    latest = ops.latest_invoices(envelope_rows(spark, [enc(d) for d in docs]))
    got = {(r.item_a, r.item_b): r.invoices for r in ops.item_pair_counts(latest, 2).collect()}
    want = {}
    for b in baskets:
        s = sorted(set(b))
        for i in range(len(s)):
            for j in range(i + 1, len(s)):
                want[(s[i], s[j])] = want.get((s[i], s[j]), 0) + 1
    assert got == {k: v for k, v in want.items() if v >= 2}


def test_cube_grouping_ids(spark):
    docs = [invoice("1"), invoice("2", address=None), invoice("3", PaymentMethod=None)]
    latest = ops.latest_invoices(envelope_rows(spark, [enc(d) for d in docs]))
    rows = ops.invoice_cube(latest).collect()
    assert sorted({r.grouping_id for r in rows}) == list(range(8))
    total = [r for r in rows if r.grouping_id == 7]
    assert len(total) == 1 and total[0].invoices == 3 and total[0].amount == pytest.approx(76.5)


def _python_header_count(path):
    seen = {}
    for r in pq.read_table(path).to_pylist():
        seen[(r["topic"], r["partition"], r["offset"])] = r["value"]
    n = 0
    for v in seen.values():
        if not v:
            continue
        try:
            doc = json.loads(v.decode("utf-8", errors="surrogateescape"))
        except ValueError:
            continue
        n += isinstance(doc, dict)
    return n


def test_headers_match_plain_python_on_odd_table(spark, odd_dir):
    path = table_path(odd_dir, "invoice_messages")
    assert os.path.exists(path)
    from topicweave.sources.topics import read_topic_table

    got = ops.invoice_headers(ops.parsed_invoices(read_topic_table(spark, path))).count()
    assert got == _python_header_count(path)
