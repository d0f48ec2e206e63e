"""Bare Avro datums: byte-exact encoding, strict decoding, fail-fast and permissive modes."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from topicweave.functions.avro import avro_decode, avro_encode, long_hex, parse_avsc, with_avro_value
from topicweave.schemas import NETFLOW, PERSON

LONG_HEX = {
    0: "00",
    -1: "01",
    63: "7E",
    64: "8001",
    8080: "A07E",
    4000000000: "80A0D9E61D",
    2**63 - 1: "FEFFFFFFFFFFFFFFFF01",
    -(2**63): "FFFFFFFFFFFFFFFFFF01",
}

PERSON_HEX = [
    (7, "Ana ", "000E0008416E6120"),
    (None, None, "0202"),
    (-1, "", "00010000"),
    (64, None, "00800102"),
    (2147483647, "Zoë", "00FEFFFFFF0F00085A6FC3AB"),
]


def java_avro_bytes(spark, record, rows):
    """Reference bytes from the Avro Java library on the driver."""
    jvm = spark.sparkContext._jvm
    schema = jvm.org.apache.avro.Schema.Parser().parse(record.to_avsc())
    writer = jvm.org.apache.avro.generic.GenericDatumWriter(schema)
    out = []
    for row in rows:
        rec = jvm.org.apache.avro.generic.GenericData.Record(schema)
        for f in record.fields:
            v = row[f.name]
            if v is not None and f.kind == "long":
                v = jvm.java.lang.Long(v)
            rec.put(f.name, v)
        baos = jvm.java.io.ByteArrayOutputStream()
        enc = jvm.org.apache.avro.io.EncoderFactory.get().binaryEncoder(baos, None)
        writer.write(rec, enc)
        enc.flush()
        out.append(bytes(baos.toByteArray()))
    return out


def test_long_varints_match_known_bytes(spark):
    df = spark.createDataFrame([(v,) for v in LONG_HEX], "v bigint")
    got = {r.v: r.h for r in df.select("v", long_hex(F.col("v")).alias("h")).collect()}
    assert got == LONG_HEX


def test_person_datums_match_known_bytes(spark):
    df = spark.createDataFrame([(i, n) for i, n, _ in PERSON_HEX], "id int, firstname string")
    got = [r.h for r in df.select(F.hex(avro_encode(PERSON)).alias("h")).collect()]
    assert got == [h for _, _, h in PERSON_HEX]


@settings(max_examples=5, deadline=None)
@given(
    st.lists(
        st.tuples(st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1)), st.one_of(st.none(), st.text(max_size=12))),
        min_size=1,
        max_size=8,
    )
)
def test_person_encoding_equals_java_library(spark, rows):
    df = spark.createDataFrame(rows, "id int, firstname string")
    ours = [r.v for r in df.select(avro_encode(PERSON).alias("v")).collect()]
    theirs = java_avro_bytes(spark, PERSON, [dict(id=i, firstname=n) for i, n in rows])
    assert [bytes(b) for b in ours] == theirs


@settings(max_examples=4, deadline=None)
@given(st.lists(st.integers(-(2**63), 2**63 - 1), min_size=17, max_size=17), st.text(max_size=20))
def test_netflow_encoding_equals_java_library_and_round_trips(spark, longs, text):
    row = {}
    for f, v in zip(NETFLOW.fields, longs):
        row[f.name] = text if f.kind == "string" else v
    df = spark.createDataFrame([row], NETFLOW.spark_schema)
    ours = df.select(avro_encode(NETFLOW).alias("value"))
    assert bytes(ours.first().value) == java_avro_bytes(spark, NETFLOW, [row])[0]
    back = avro_decode(ours, NETFLOW, mode="FAILFAST").first().asDict()
    assert {f.name: back[f.name] for f in NETFLOW.fields} == row


def test_decode_statuses_and_permissive_nulls(spark):
    payloads = [
        bytes.fromhex("000E0008416E6120"),  # valid
        bytes.fromhex("000E0008416E"),  # string cut short
        bytes.fromhex("04"),  # union index 2
        bytes.fromhex("020200"),  # one byte left over
        bytes.fromhex("0002C3"),  # name is not valid UTF-8
        None,
        b"",
    ]
    df = spark.createDataFrame([(p,) for p in payloads], "value binary")
    got = [tuple(r) for r in avro_decode(df, PERSON, mode="PERMISSIVE", status_col="s").select("id", "firstname", "s").collect()]
    assert got == [
        (7, "Ana ", "ok"),
        (None, None, "bad_datum"),
        (None, None, "bad_datum"),
        (None, None, "bad_datum"),
        (None, None, "bad_datum"),
        (None, None, "null_payload"),
        (None, None, "null_payload"),
    ]


def test_fail_fast_rejects_bad_datum(spark):
    df = spark.createDataFrame([(bytes.fromhex("000E0008416E"),)], "value binary")
    with pytest.raises(Exception, match="malformed"):
        avro_decode(df, PERSON).collect()


def test_null_payload_does_not_fail_fast(spark):
    df = spark.createDataFrame([(None,)], "value binary")
    assert avro_decode(df, PERSON).first().id is None


def test_schema_parser_accepts_only_flat_records():
    rec = parse_avsc(PERSON.to_avsc())
    assert rec.fields == PERSON.fields
    with pytest.raises(ValueError):
        parse_avsc('{"type":"record","name":"x","fields":[{"name":"a","type":"double"}]}')
    with pytest.raises(ValueError):
        parse_avsc('{"type":"record","name":"x","fields":[{"name":"a","type":["null","int"]}]}')


def test_decoder_does_not_run_a_python_udf_outside_arrow(spark):
    df = spark.createDataFrame([(bytes.fromhex("0202"),)], "value binary")
    plan = avro_decode(df, PERSON)._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "BatchEvalPython" not in plan


def test_arrow_encoder_equals_expression_encoder(spark):
    rows = [(v, None if v % 3 == 0 else "ab" * (v % 5) + "é") for v in [0, -1, 63, 64, 2**31 - 1, -(2**31)]]
    df = spark.createDataFrame(rows, "id int, firstname string")
    a = [r.v for r in df.select(avro_encode(PERSON).alias("v")).collect()]
    b = [r.value for r in with_avro_value(df, PERSON).collect()]
    assert a == b
    longs = list(LONG_HEX)
    row = {f.name: (f"s{i}" if f.kind == "string" else longs[i % len(longs)]) for i, f in enumerate(NETFLOW.fields)}
    nf = spark.createDataFrame([row], NETFLOW.spark_schema)
    assert nf.select(avro_encode(NETFLOW).alias("v")).first().v == with_avro_value(nf, NETFLOW).first().value
