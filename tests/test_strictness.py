"""Payloads and numbers at the edge of what is valid, and positions of repeated publishes."""

from pyspark.sql import functions as F

from tests.helpers import envelope_rows
from topicweave.functions.invoice_json import with_invoice, with_reject_reason
from topicweave.operators import invoices
from topicweave.sinks import write_topic_table

# Made up for the test: one good payload, and others with something wrong around or in the value.
GOOD = b'{"InvoiceNumber":"1","StoreID":"S","CreatedTime":9223372036854775807,"InvoiceLineItems":[{"ItemCode":"a"}]}'
MALFORMED = [GOOD + b" trailing", GOOD + GOOD, GOOD + b"]", b"{'InvoiceNumber':'1'}", b"[1,2] x", b"5 6"]


def test_only_one_complete_json_value_is_parsed(spark):
    rows = envelope_rows(spark, [GOOD, GOOD + b" \n", *MALFORMED])
    reasons = [r.reason for r in with_reject_reason(rows).orderBy("offset").collect()]
    assert reasons == [None, None, *["malformed"] * len(MALFORMED)]
    assert with_invoice(rows).filter("invoice IS NOT NULL").count() == 2


def test_extreme_creation_times_fail_no_report(spark):
    low = GOOD.replace(b"9223372036854775807", b"-9223372036854775808")
    parsed = with_invoice(envelope_rows(spark, [GOOD, low]))
    assert [r.CreatedTime for r in invoices.late_invoices(parsed).collect()] == [-(1 << 63)]
    assert invoices.store_revenue_partials(parsed).count() == 0


def test_publishing_twice_repeats_no_position(spark, scratch):
    messages = spark.range(20).select(F.col("id").cast("string").cast("binary").alias("value"))
    for _ in range(2):
        write_topic_table(messages, f"{scratch}/topic", "t")
    assert spark.read.parquet(f"{scratch}/topic").select("topic", "partition", "offset").distinct().count() == 40
