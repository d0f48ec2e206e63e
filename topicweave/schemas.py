"""Declared schemas: the message envelope, the invoice JSON record and the two Avro records.

Schemas are fixed and applied on read; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from topicweave.functions.avro import AvroField, AvroRecord

# Spark's Kafka source schema; topic tables (archives of a topic) use the same columns.
ENVELOPE = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

POSITION = ["topic", "partition", "offset"]

DELIVERY_ADDRESS = StructType(
    [
        StructField("AddressLine", StringType()),
        StructField("City", StringType()),
        StructField("State", StringType()),
        StructField("PinCode", StringType()),
        StructField("ContactNumber", StringType()),
    ]
)

LINE_ITEM = StructType(
    [
        StructField("ItemCode", StringType()),
        StructField("ItemDescription", StringType()),
        StructField("ItemPrice", DoubleType()),
        StructField("ItemQty", IntegerType()),
        StructField("TotalValue", DoubleType()),
    ]
)

# The retail invoice record, 16 top-level fields.
INVOICE = StructType(
    [
        StructField("InvoiceNumber", StringType()),
        StructField("CreatedTime", LongType()),
        StructField("StoreID", StringType()),
        StructField("PosID", StringType()),
        StructField("CashierID", StringType()),
        StructField("CustomerType", StringType()),
        StructField("CustomerCardNo", StringType()),
        StructField("TotalAmount", DoubleType()),
        StructField("NumberOfItems", IntegerType()),
        StructField("PaymentMethod", StringType()),
        StructField("CGST", DoubleType()),
        StructField("SGST", DoubleType()),
        StructField("CESS", DoubleType()),
        StructField("DeliveryType", StringType()),
        StructField("DeliveryAddress", DELIVERY_ADDRESS),
        StructField("InvoiceLineItems", ArrayType(LINE_ITEM)),
    ]
)

INVOICE_HEADER_FIELDS = [f.name for f in INVOICE.fields[:14]]
ADDRESS_FIELDS = [f.name for f in DELIVERY_ADDRESS.fields]
LINE_FIELDS = [f.name for f in LINE_ITEM.fields]

# NetFlow record `netflow.avro.netflow`: 17 required fields; the order is part of the format.
NETFLOW = AvroRecord(
    "netflow",
    (
        AvroField("event_type", "string"),
        AvroField("peer_ip_src", "string"),
        AvroField("ip_src", "string"),
        AvroField("ip_dst", "string"),
        AvroField("port_src", "long"),
        AvroField("port_dst", "long"),
        AvroField("tcp_flags", "long"),
        AvroField("ip_proto", "string"),
        AvroField("timestamp_start", "string"),
        AvroField("timestamp_end", "string"),
        AvroField("timestamp_arrival", "string"),
        AvroField("export_proto_seqno", "long"),
        AvroField("export_proto_version", "long"),
        AvroField("packets", "long"),
        AvroField("flows", "long"),
        AvroField("bytes", "long"),
        AvroField("writer_id", "string"),
    ),
)

NETFLOW_FIELDS = [f.name for f in NETFLOW.fields]

# Person record: two nullable unions with the value branch first and null second.
PERSON = AvroRecord(
    "Person",
    (
        AvroField("id", "int", nullable=True),
        AvroField("firstname", "string", nullable=True),
    ),
)

TEXT_LINE = StructType([StructField("value", StringType())])

READER_COMMIT = StructType(
    [
        StructField("reader", StringType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("next_offset", LongType()),
        StructField("committed_at", TimestampType()),
    ]
)

ADDRESS_RANGE = StructType(
    [
        StructField("range_id", IntegerType()),
        StructField("cidr", StringType()),
        StructField("zone", StringType()),
        StructField("site", StringType()),
    ]
)

TOPIC_TABLES = ["invoice_messages", "flow_messages", "person_messages", "plain_messages"]
