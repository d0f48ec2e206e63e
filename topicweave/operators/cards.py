"""Loyalty cards that are used in two stores within a short time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PURCHASE = "CustomerCardNo string, InvoiceNumber string, StoreID string, CreatedTime long"
PURCHASE_FIELDS = ["CustomerCardNo", "InvoiceNumber", "StoreID", "CreatedTime"]
ALERT = ("CustomerCardNo string, invoice_a string, store_a string, created_a long, "
         "invoice_b string, store_b string, created_b long")


def purchases(parsed: DataFrame) -> DataFrame:
    """Card, invoice, store and creation time of each parsed invoice that has all four, resends once."""
    fields = [F.col("invoice").getField(n).alias(n) for n in PURCHASE_FIELDS]
    return parsed.select(*fields).dropna().distinct()


def time_slot(created: Column, gap_ms: int) -> Column:
    """Number of the slot of ``gap_ms`` that holds a time; exact for every long, also below zero."""
    width = F.lit(gap_ms).cast("long")
    return F.call_function("div", created, width) - F.when(created % width < 0, 1).otherwise(0)


def store_changes(new: DataFrame, known: DataFrame, gap_ms: int) -> DataFrame:
    """Pairs of purchases with one card in different stores, at most ``gap_ms`` apart, with one or both in ``new``.

    ``new`` and ``known`` hold distinct purchases and share none. Each pair comes once, earlier purchase
    first, equal times by invoice number.

    Purchases can only match in the same or the next time slot. First the pairs of stores are found that
    a card was used in there, and only their purchases are compared. So a card that is used very often in one
    store costs no more than its purchases.
    """
    slot = time_slot(F.col("CreatedTime"), gap_ms)
    mine = new.withColumn("slot", slot).withColumn("fresh", F.lit(True))
    everyone = mine.unionByName(known.select(*PURCHASE_FIELDS).withColumn("slot", slot).withColumn("fresh", F.lit(False)))
    stores = everyone.select("CustomerCardNo", F.col("slot").alias("other_slot"), F.col("StoreID").alias("other_store")).distinct()
    near = (
        mine.select("CustomerCardNo", "slot", "StoreID").distinct()
        .withColumn("other_slot", F.explode(F.array(F.col("slot") - 1, F.col("slot"), F.col("slot") + 1)))
        .join(stores, ["CustomerCardNo", "other_slot"]).filter("StoreID <> other_store")
    )
    a = F.struct("CreatedTime", "InvoiceNumber", "StoreID")
    other = everyone.select("CustomerCardNo", F.col("slot").alias("other_slot"), F.col("StoreID").alias("other_store"),
                            F.col("fresh").alias("other_fresh"), a.alias("y"))
    x, y = F.col("x"), F.col("y")
    pairs = (
        mine.select("CustomerCardNo", "slot", "StoreID", a.alias("x"))
        .join(near, ["CustomerCardNo", "slot", "StoreID"])
        .join(other, ["CustomerCardNo", "other_slot", "other_store"])
        .filter((F.abs(x["CreatedTime"] - y["CreatedTime"]) <= gap_ms) & (x["InvoiceNumber"] != y["InvoiceNumber"])
                & (~F.col("other_fresh") | (x < y)))  # two new purchases meet from both sides
        .select("CustomerCardNo", F.least(x, y).alias("a"), F.greatest(x, y).alias("b"))
    )
    return pairs.select("CustomerCardNo", *[
        F.col(side)[field].alias(f"{name}_{side}") for side in "ab"
        for name, field in (("invoice", "InvoiceNumber"), ("store", "StoreID"), ("created", "CreatedTime"))])
