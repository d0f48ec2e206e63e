"""Queries over the invoice topic. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from topicweave.operators import invoices as ops
from topicweave.operators.cards import ALERT
from topicweave.plans.common import RunFolders, topic
from topicweave.schemas import POSITION
from topicweave.sinks import write_topic_table
from topicweave.streaming import jobs
from topicweave.streaming.batch_table import BatchTable
from topicweave.streaming.card_alerts import card_misuse_stream
from topicweave.streaming.dedupe import ResendFilter
from topicweave.streaming.quarantine import InvoiceTables, invoice_tables_stream
from topicweave.streaming.runner import AVAILABLE_NOW, run_until_done

TABLE = "invoice_messages"

FLAT_SCHEMA = StructType(
    [
        StructField("InvoiceNumber", StringType()),
        StructField("CreatedTime", LongType()),
        StructField("StoreID", StringType()),
        StructField("PosID", StringType()),
        StructField("CustomerType", StringType()),
        StructField("PaymentMethod", StringType()),
        StructField("DeliveryType", StringType()),
        StructField("City", StringType()),
        StructField("State", StringType()),
        StructField("PinCode", StringType()),
        StructField("ItemCode", StringType()),
        StructField("ItemDescription", StringType()),
        StructField("ItemPrice", DoubleType()),
        StructField("ItemQty", IntegerType()),
        StructField("TotalValue", DoubleType()),
    ]
)


def _messages(spark: SparkSession, data_dir: str, stream: bool = False) -> DataFrame:
    return topic(spark, data_dir, TABLE, stream=stream)


def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.latest_invoices(_messages(spark, data_dir))


def invoice_flatten_json(spark: SparkSession, data_dir: str, trigger: dict | None = None, folder: str | None = None) -> DataFrame:
    """Stream the invoice topic from its earliest message, flatten each invoice to one row per
    line item and append the rows as JSON-lines files; returns the files read back."""
    run = RunFolders(spark, "invoice_flatten_json", folder)
    q = jobs.invoice_json_files(_messages(spark, data_dir, stream=True), run.output(), run.checkpoint(),
                                trigger=trigger or AVAILABLE_NOW)
    run_until_done(q)
    return spark.read.schema(FLAT_SCHEMA).json(run.output())


def invoice_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed header row per invoice message, including invoices without line items."""
    return ops.invoice_headers(ops.parsed_invoices(_messages(spark, data_dir)))


def invoice_bad_messages(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Quarantine table of messages that cannot be parsed or flattened, with the first reason; the line items
    of all others go to a table beside it."""
    tables = _into_tables(spark, data_dir, RunFolders(spark, "invoice_bad_messages", folder))
    return tables.rejected.rows().select(*POSITION, "reason", "value")


def invoice_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of each invoice number, with its version count."""
    return ops.latest_invoice_table(_latest(spark, data_dir))


def invoice_latest_upsert_stream(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The same table maintained by a stream, whose batches add the versions of their own invoices."""
    run = RunFolders(spark, "invoice_latest_upsert", folder)
    table = jobs.latest_invoices_table(spark, run.output())
    run_until_done(jobs.latest_stream(_messages(spark, data_dir, stream=True), table, run.checkpoint(),
                                      "invoice_latest_upsert", AVAILABLE_NOW))
    return ops.latest_invoice_table(table.rows())


def invoice_resend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads sent at two or more positions, with copy count and first and last time."""
    return ops.resend_report(_messages(spark, data_dir))


def invoice_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item count, line value, total and tax checks of each invoice with line items."""
    return ops.consistency_checks(ops.parsed_invoices(_messages(spark, data_dir)))


def invoice_json_republish(spark: SparkSession, data_dir: str, target_topic: str = "invoices_clean",
                           target: str | None = None) -> DataFrame:
    """Parsed invoices as clean JSON messages keyed by invoice number, for another topic;
    with ``target`` they are also written to that topic table in one job."""
    out = ops.republish_json(ops.parsed_invoices(_messages(spark, data_dir)), target_topic)
    if target:
        write_topic_table(out.select("key", "value"), target, target_topic)
    return out


def invoice_delivery_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home deliveries per state and city over the latest invoice versions."""
    return ops.delivery_cities(_latest(spark, data_dir))


def store_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices, line items, units and revenue per store and UTC day of creation."""
    return ops.store_daily_sales(_latest(spark, data_dir))


def late_invoices(spark: SparkSession, data_dir: str, threshold_seconds: float = 3600) -> DataFrame:
    """Invoice messages that reached the topic more than the threshold after creation."""
    return ops.late_invoices(ops.parsed_invoices(_messages(spark, data_dir)), threshold_seconds)


def top_items_by_revenue(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k items with the highest revenue over the latest invoice versions."""
    return ops.top_items_by_revenue(_latest(spark, data_dir), k)


def payment_mix_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices, amount and share of the store's invoices per payment method."""
    return ops.payment_mix_by_store(_latest(spark, data_dir))


def loyalty_card_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loyalty card: invoices, spend, distinct stores, first and last purchase time."""
    return ops.loyalty_card_activity(_latest(spark, data_dir))


def item_pair_counts(spark: SparkSession, data_dir: str, min_invoices: int = 2) -> DataFrame:
    """Number of invoices holding each pair of items, for pairs in at least ``min_invoices``."""
    return ops.item_pair_counts(_latest(spark, data_dir), min_invoices)


def invoice_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices and amount for every grouping set of delivery type, payment method and customer type."""
    return ops.invoice_cube(_latest(spark, data_dir))


def store_revenue_windows(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Streaming revenue per store and 15-minute window of creation time, each held back for an hour of event
    time or until the input ends; late invoices update their window."""
    run = RunFolders(spark, "store_revenue_windows", folder)
    windows = jobs.store_windows(spark, run.output())
    run_until_done(jobs.windowed_sums(_messages(spark, data_dir, stream=True), windows, run.checkpoint(),
                                      "store_revenue_windows", AVAILABLE_NOW))
    windows.close()
    return ops.with_window_end(windows.windows())


def invoice_stream_dedup(spark: SparkSession, data_dir: str, horizon_seconds: int = 3600, folder: str | None = None) -> DataFrame:
    """Messages kept by a stream that drops payloads already seen within the horizon."""
    run = RunFolders(spark, "invoice_stream_dedup", folder)
    resends = ResendFilter(spark, run.output(), horizon_seconds)
    run_until_done(jobs.resend_filter(_messages(spark, data_dir, stream=True), resends, run.checkpoint(), AVAILABLE_NOW))
    return resends.kept()


def invoice_flatten_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the flattening, for comparison with the streaming job."""
    return ops.flatten_invoices(ops.parsed_invoices(_messages(spark, data_dir)))


def card_misuse_alerts(spark: SparkSession, data_dir: str, gap_ms: int = 1_800_000, folder: str | None = None) -> DataFrame:
    """Alerts on loyalty cards used in two stores within ``gap_ms``, appended to a table by a stream."""
    run = RunFolders(spark, "card_misuse_alerts", folder)
    run_until_done(card_misuse_stream(_messages(spark, data_dir, stream=True), run.output("alerts"), run.output("history"),
                                      run.checkpoint(), gap_ms, AVAILABLE_NOW))
    return BatchTable(spark, run.output("alerts"), ALERT).rows()


def _into_tables(spark: SparkSession, data_dir: str, run: RunFolders) -> InvoiceTables:
    tables = InvoiceTables(spark, run.output())
    run_until_done(invoice_tables_stream(_messages(spark, data_dir, stream=True), tables, run.checkpoint(), AVAILABLE_NOW))
    return tables


def invoice_quarantine_stream(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Stream each message into the table of line items or into the quarantine; returns both together."""
    return _into_tables(spark, data_dir, RunFolders(spark, "invoice_quarantine_stream", folder)).messages()


def invoice_quarantine_repair(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Repair what the stream put into quarantine; returns the line items won and the messages that stay."""
    tables = _into_tables(spark, data_dir, RunFolders(spark, "invoice_quarantine_repair", folder))
    tables.repair()
    return tables.messages(rejected_only=True)
