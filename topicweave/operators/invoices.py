"""Retail invoice messages: parse, flatten, quarantine, merge versions and report.

All functions take DataFrames and return DataFrames. The message functions accept a topic
table or a Kafka stream (the envelope columns); the report functions take the output of
:func:`latest_invoices`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicweave.functions.invoice_json import invoice_to_json, line_count, parse_invoice, with_invoice, with_reject_reason
from topicweave.functions.timeparse import utc_date_of_millis
from topicweave.schemas import ADDRESS_FIELDS, INVOICE_HEADER_FIELDS, LINE_FIELDS, POSITION
from topicweave.sources.topics import dedupe_positions

FLAT_COLUMNS = [
    "InvoiceNumber", "CreatedTime", "StoreID", "PosID", "CustomerType", "PaymentMethod", "DeliveryType",
    "City", "State", "PinCode", "ItemCode", "ItemDescription", "ItemPrice", "ItemQty", "TotalValue",
]

def _inv(name: str) -> Column:
    return F.col("invoice").getField(name)


def _lines() -> Column:
    return _inv("InvoiceLineItems")


def parsed_invoices(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per message position holding a JSON object: position, timestamp, ``invoice``.

    Only the columns needed are carried through the position de-duplication.
    """
    m = messages.select(*POSITION, "timestamp", "value")
    if dedupe:
        m = dedupe_positions(m)
    return with_invoice(m).filter(F.col("invoice").isNotNull()).select(*POSITION, "timestamp", "invoice")


def invoice_headers(parsed: DataFrame) -> DataFrame:
    """One typed header row per parsed invoice, address fields lifted, with ``line_count``."""
    return parsed.select(
        *POSITION,
        *[_inv(n).alias(n) for n in INVOICE_HEADER_FIELDS],
        *[_inv("DeliveryAddress").getField(n).alias(n) for n in ADDRESS_FIELDS],
        line_count(_lines()).alias("line_count"),
    )


def flatten_invoices(parsed: DataFrame, keep_position: bool = False) -> DataFrame:
    """One row per element of ``InvoiceLineItems``, header fields repeated.

    A missing, null or empty list gives no row; a null element gives one row whose item
    columns are null. Address columns are null for invoices without an address.
    """
    extra = [*POSITION] if keep_position else []
    exploded = parsed.select(
        *extra,
        *[_inv(n).alias(n) for n in FLAT_COLUMNS[:7]],
        *[_inv("DeliveryAddress").getField(n).alias(n) for n in ("City", "State", "PinCode")],
        F.explode(_lines()).alias("item"),
    )
    return exploded.select(*extra, *FLAT_COLUMNS[:10], *[F.col("item").getField(n).alias(n) for n in LINE_FIELDS])


def numbered_lines(parsed: DataFrame, *kept: str) -> DataFrame:
    """The flattened rows with their message's ``kept`` columns and position, and ``line``, the place in its list from 1."""
    exploded = parsed.select(
        *kept, *POSITION,
        *[_inv(n).alias(n) for n in FLAT_COLUMNS[:7]],
        *[_inv("DeliveryAddress").getField(n).alias(n) for n in ("City", "State", "PinCode")],
        F.posexplode(_lines()).alias("place", "item"),
    )
    return exploded.select(*kept, *POSITION, (F.col("place") + 1).alias("line"), *FLAT_COLUMNS[:10],
                           *[F.col("item").getField(n).alias(n) for n in LINE_FIELDS])


def bad_invoice_messages(messages: DataFrame) -> DataFrame:
    """Messages that cannot be parsed or flattened, with the first reason that applies."""
    m = dedupe_positions(messages.select(*POSITION, "value"))
    return (
        with_reject_reason(m)
        .filter(F.col("reason").isNotNull())
        .select(*POSITION, "reason", "value")
    )


# ---------------------------------------------------------------------------------------
# Latest versions
# ---------------------------------------------------------------------------------------

def _latest_order() -> Column:
    return F.struct(F.col("timestamp"), F.col("partition"), F.col("offset"))


def latest_invoices(messages: DataFrame) -> DataFrame:
    """The latest message of each invoice number, with the number of versions.

    Latest means largest message timestamp, then partition, then offset. Messages are
    partitioned once by invoice number; the position de-duplication and the version merge
    both reuse that partitioning, so the plan has a single shuffle.
    """
    m = (
        with_invoice(messages.select(*POSITION, "timestamp", "value"))
        .select(*POSITION, "timestamp", "invoice")
        .withColumn("InvoiceNumber", _inv("InvoiceNumber"))
        .filter(F.col("InvoiceNumber").isNotNull())
        .repartition("InvoiceNumber")
        .distinct()
    )
    return merge_invoice_versions(m.withColumn("versions", F.lit(1).cast("bigint")))


def merge_invoice_versions(versions: DataFrame) -> DataFrame:
    """Merge rows of (InvoiceNumber, position, timestamp, invoice, versions) per invoice.

    Associative and commutative, so a table of latest versions can be merged with the
    latest versions of new messages; the inputs must not share a message position.
    """
    winner = F.max_by(F.struct(*POSITION, "timestamp", "invoice"), _latest_order())
    return (
        versions.groupBy("InvoiceNumber")
        .agg(winner.alias("w"), F.sum("versions").alias("versions"))
        .select("InvoiceNumber", "w.*", "versions")
    )


def latest_invoice_table(latest: DataFrame) -> DataFrame:
    """The upsert table's columns: winner position and header values, plus ``versions``."""
    return latest.select(
        "InvoiceNumber", *POSITION,
        *[_inv(n).alias(n) for n in ("CreatedTime", "StoreID", "CustomerType", "CustomerCardNo",
                                      "TotalAmount", "PaymentMethod", "DeliveryType")],
        line_count(_lines()).alias("line_count"),
        "versions",
    )


# ---------------------------------------------------------------------------------------
# Checks and re-encoding over parsed messages
# ---------------------------------------------------------------------------------------


def _near(a: Column, b: Column, tol: float = 0.01) -> Column:
    return F.abs(a - b) <= F.lit(tol)


def consistency_checks(parsed: DataFrame) -> DataFrame:
    """Item count, line values, total and taxes of each invoice with at least one line.

    Checks are computed with array functions on the line list, so no explode or shuffle is
    needed. A check is null when a value it needs is null.
    """
    lines = _lines()
    nn = F.filter(lines, lambda x: x.isNotNull())
    total = _inv("TotalAmount")
    sum_values = F.aggregate(nn, F.lit(0.0), lambda acc, x: acc + x.getField("TotalValue"))
    total_ok = F.when(
        total.isNotNull() & ~F.exists(nn, lambda x: x.getField("TotalValue").isNull()),
        _near(total, sum_values),
    )
    lines_ok = F.when(
        ~F.exists(
            nn,
            lambda x: x.getField("TotalValue").isNull()
            | x.getField("ItemPrice").isNull()
            | x.getField("ItemQty").isNull(),
        ),
        F.forall(
            nn,
            lambda x: _near(x.getField("TotalValue"), x.getField("ItemPrice") * x.getField("ItemQty")),
        ),
    )
    taxes = [_inv(n) for n in ("CGST", "SGST", "CESS")]
    tax_ok = F.when(
        total.isNotNull() & taxes[0].isNotNull() & taxes[1].isNotNull() & taxes[2].isNotNull(),
        _near(taxes[0], total * 0.025) & _near(taxes[1], total * 0.025) & _near(taxes[2], total * 0.00125),
    )
    return parsed.filter(F.coalesce(F.size(lines), F.lit(0)) >= 1).select(
        *POSITION,
        _inv("InvoiceNumber").alias("InvoiceNumber"),
        (_inv("NumberOfItems") == F.size(lines)).alias("count_ok"),
        total_ok.alias("total_ok"),
        lines_ok.alias("lines_ok"),
        tax_ok.alias("tax_ok"),
    )


def republish_json(parsed: DataFrame, topic: str = "invoices_clean") -> DataFrame:
    """Clean JSON messages keyed by invoice number, ready for a Kafka sink or topic table."""
    return parsed.select(
        F.encode(_inv("InvoiceNumber"), "UTF-8").alias("key"),
        F.encode(invoice_to_json(F.col("invoice")), "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
    )


def resend_report(messages: DataFrame) -> DataFrame:
    """Payloads found at two or more positions, with copy count and time span.

    The invoice number is parsed only for the payloads that were resent.
    """
    m = dedupe_positions(messages.select(*POSITION, "timestamp", "value")).filter(
        F.col("value").isNotNull() & (F.octet_length("value") > 0)
    )
    groups = (
        m.groupBy(F.col("value").alias("payload"))
        .agg(F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("first_seen"),
             F.max("timestamp").alias("last_seen"))
        .filter(F.col("copies") >= 2)
    )
    return groups.select(
        "payload",
        parse_invoice(F.col("payload")).getField("InvoiceNumber").alias("InvoiceNumber"),
        "copies", "first_seen", "last_seen",
    )


def late_invoices(parsed: DataFrame, threshold_seconds: float = 3600) -> DataFrame:
    """Messages whose timestamp is more than the threshold after ``CreatedTime`` (epoch ms)."""
    created = _inv("CreatedTime")
    # a creation time so far back that the difference overflows is late by the largest delay
    delay_ms = F.when(created.isNotNull(), F.coalesce(
        F.try_subtract(F.unix_millis(F.col("timestamp")), created),
        F.when(created < 0, F.lit((1 << 63) - 1)).otherwise(F.lit(-(1 << 62)))))
    return (
        parsed.filter(created.isNotNull() & (delay_ms > F.lit(threshold_seconds * 1000.0)))
        .select(*POSITION, _inv("InvoiceNumber").alias("InvoiceNumber"), created.alias("CreatedTime"),
                "timestamp", (delay_ms / F.lit(1000.0)).alias("delay_seconds"))
    )


# ---------------------------------------------------------------------------------------
# Reports over latest versions
# ---------------------------------------------------------------------------------------


def _line_sum(field: str, zero_when_none: bool) -> Column:
    """Per-invoice sum of a line field over non-null lines with a non-null value."""
    vals = F.filter(_lines(), lambda x: x.isNotNull() & x.getField(field).isNotNull())
    start = F.lit(0).cast("double") if field != "ItemQty" else F.lit(0).cast("bigint")
    summed = F.aggregate(vals, start, lambda acc, x: acc + x.getField(field))
    if zero_when_none:
        return F.coalesce(summed, start)
    return F.when(F.size(vals) > 0, summed)


def _line_rows() -> Column:
    return F.coalesce(F.size(_lines()), F.lit(0)).cast("bigint")


def delivery_cities(latest: DataFrame) -> DataFrame:
    """Home deliveries per (State, City): invoices, line elements and revenue."""
    addr = _inv("DeliveryAddress")
    return (
        latest.filter(_inv("DeliveryType") == F.lit("HOME-DELIVERY"))
        .groupBy(addr.getField("State").alias("State"), addr.getField("City").alias("City"))
        .agg(
            F.count(F.lit(1)).alias("invoices"),
            F.sum(_line_rows()).alias("line_rows"),
            F.coalesce(F.sum(_line_sum("TotalValue", False)), F.lit(0.0)).alias("revenue"),
        )
    )


def store_daily_sales(latest: DataFrame) -> DataFrame:
    """Per store and UTC day of ``CreatedTime``: invoices, line elements, units and revenue."""
    return (
        latest.groupBy(_inv("StoreID").alias("StoreID"), utc_date_of_millis(_inv("CreatedTime")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("invoices"),
            F.sum(_line_rows()).alias("line_rows"),
            F.sum(_line_sum("ItemQty", False)).cast("bigint").alias("units"),
            F.coalesce(F.sum(_line_sum("TotalValue", False)), F.lit(0.0)).alias("revenue"),
        )
    )


def latest_line_items(latest: DataFrame) -> DataFrame:
    """Line elements of the latest invoices (null elements dropped)."""
    return (
        latest.select("InvoiceNumber", F.explode(_lines()).alias("item"))
        .filter(F.col("item").isNotNull())
        .select("InvoiceNumber", *[F.col("item").getField(n).alias(n) for n in LINE_FIELDS])
    )


def top_items_by_revenue(latest: DataFrame, k: int = 10) -> DataFrame:
    """The k item codes with the largest revenue; ties go to the smaller code."""
    per_item = (
        latest_line_items(latest)
        .filter(F.col("ItemCode").isNotNull())
        .groupBy("ItemCode")
        .agg(
            F.coalesce(F.sum("TotalValue"), F.lit(0.0)).alias("revenue"),
            F.sum("ItemQty").cast("bigint").alias("units"),
            F.min("ItemDescription").alias("ItemDescription"),
        )
    )
    return rank_top(per_item, [F.desc("revenue"), F.asc("ItemCode")], k).select(
        "rank", "ItemCode", "ItemDescription", "revenue", "units"
    )


def rank_top(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """First k rows in ``order`` with ``rank`` 1..k.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a merge of at
    most k rows per partition, so no full sort or single-task group is needed; the rank
    window then runs over those k rows only.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def payment_mix_by_store(latest: DataFrame) -> DataFrame:
    """Per store and payment method: invoices, amount, and share of the store's invoices."""
    g = latest.groupBy(_inv("StoreID").alias("StoreID"), _inv("PaymentMethod").alias("PaymentMethod")).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.coalesce(F.sum(_inv("TotalAmount")), F.lit(0.0)).alias("amount"),
    )
    store_total = F.sum("invoices").over(Window.partitionBy("StoreID"))
    return g.withColumn("share", F.col("invoices") / store_total)


def loyalty_card_activity(latest: DataFrame) -> DataFrame:
    """Per loyalty card: invoices, spend, distinct stores, first and last ``CreatedTime``."""
    return (
        latest.filter(_inv("CustomerCardNo").isNotNull())
        .groupBy(_inv("CustomerCardNo").alias("CustomerCardNo"))
        .agg(
            F.count(F.lit(1)).alias("invoices"),
            F.coalesce(F.sum(_inv("TotalAmount")), F.lit(0.0)).alias("spend"),
            F.countDistinct(_inv("StoreID")).alias("stores"),
            F.min(_inv("CreatedTime")).alias("first_created"),
            F.max(_inv("CreatedTime")).alias("last_created"),
        )
    )


def item_pair_counts(latest: DataFrame, min_invoices: int = 2) -> DataFrame:
    """Invoices holding each unordered pair of distinct item codes, for pairs in >= min_invoices.

    Each latest invoice already holds its line list, so its sorted set of distinct codes is
    built with array functions in place (no regrouping), the pairs inside that set are
    generated there (their number is bounded by the invoice's own line count), and the pair
    counts are summed with one partial (map-side) aggregation.
    """
    codes = F.array_sort(
        F.array_distinct(F.filter(F.transform(_lines(), lambda x: x.getField("ItemCode")), lambda c: c.isNotNull()))
    )
    baskets = latest.select(codes.alias("codes")).filter(F.size("codes") >= 2)
    arr = F.col("codes")
    pairs = F.flatten(
        F.transform(arr, lambda x, i: F.transform(F.slice(arr, i + 2, F.size(arr)),
                                                  lambda y: F.struct(x.alias("item_a"), y.alias("item_b"))))
    )
    return (
        baskets.select(F.explode(pairs).alias("p"))
        .groupBy(F.col("p.item_a").alias("item_a"), F.col("p.item_b").alias("item_b"))
        .agg(F.count(F.lit(1)).alias("invoices"))
        .filter(F.col("invoices") >= min_invoices)
    )


def invoice_cube(latest: DataFrame) -> DataFrame:
    """Invoices and amount for every grouping set of delivery type, payment method and customer type."""
    return (
        latest.select(*[_inv(n).alias(n) for n in ("DeliveryType", "PaymentMethod", "CustomerType", "TotalAmount")])
        .cube("DeliveryType", "PaymentMethod", "CustomerType")
        .agg(
            F.grouping_id().cast("int").alias("grouping_id"),
            F.count(F.lit(1)).alias("invoices"),
            F.coalesce(F.sum("TotalAmount"), F.lit(0.0)).alias("amount"),
        )
    )


def store_revenue_partials(parsed: DataFrame) -> DataFrame:
    """Per message with line rows: StoreID, event time, 15-minute window of ``CreatedTime`` and line revenue.

    A message's rows share its store and creation time, so counting messages per window
    needs no distinct count: each message contributes one partial row. Creation times whose window
    a timestamp cannot hold are left out.
    """
    window_ms, limit = 15 * 60 * 1000, ((1 << 63) - 1) // 1000
    created = F.when(_inv("CreatedTime").between(-limit + window_ms, limit - window_ms), _inv("CreatedTime"))
    has_rows = F.coalesce(F.size(_lines()), F.lit(0)) > 0
    return parsed.filter(_inv("StoreID").isNotNull() & created.isNotNull() & has_rows).select(
        _inv("StoreID").alias("StoreID"),
        F.timestamp_millis(created).alias("event_time"),
        F.timestamp_millis(created - F.pmod(created, F.lit(window_ms))).alias("window_start"),
        F.lit(1).cast("bigint").alias("messages"),
        _line_sum("TotalValue", True).alias("revenue"),
    )


def store_revenue_windows(partials: DataFrame) -> DataFrame:
    """Sum message partials per store and window."""
    return with_window_end(partials.groupBy("StoreID", "window_start").agg(
        F.sum("messages").alias("messages"), F.sum("revenue").alias("revenue")))


def with_window_end(windows: DataFrame) -> DataFrame:
    return windows.select("StoreID", "window_start", (F.col("window_start") + F.expr("INTERVAL 15 MINUTES")).alias("window_end"),
                          "messages", "revenue")
