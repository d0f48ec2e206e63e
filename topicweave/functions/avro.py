"""Bare Avro datums for flat records: encode with column expressions, decode in Arrow batches.

A message holds one datum with no container header or schema id; writer and reader agree on
the field order out of band. Only what the topics need is supported: records whose fields
are ``long``, ``int`` or ``string``, each optionally a two-branch union with ``null`` second.
Any other schema is rejected up front.

Encoding is pure Spark SQL (zigzag varints built from shifts, rendered as hex and
``unhex``-ed once), so it stays inside whole-stage code generation. Decoding runs in
``mapInArrow``: each Arrow batch is decoded one field at a time across all rows with numpy,
so the per-row Python cost is avoided. Spark partitions and schedules the work.
"""

from __future__ import annotations

import json
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructField, StructType

_KINDS = {"long": LongType(), "int": IntegerType(), "string": StringType()}

# The decoder runs inside Python workers; shipping this module with each task (instead of by
# import reference) means executors need nothing installed beyond numpy and pyarrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class AvroField:
    name: str
    kind: str  # "long", "int" or "string"
    nullable: bool = False  # union [kind, "null"]: branch 0 is the value, 1 is null

    def __post_init__(self):
        if self.kind not in _KINDS:
            raise ValueError(f"unsupported Avro type {self.kind!r} for field {self.name}")


@dataclass(frozen=True)
class AvroRecord:
    name: str
    fields: tuple[AvroField, ...]

    @property
    def spark_schema(self) -> StructType:
        return StructType([StructField(f.name, _KINDS[f.kind], True) for f in self.fields])

    def to_avsc(self) -> str:
        def typ(f: AvroField):
            return [f.kind, "null"] if f.nullable else f.kind

        return json.dumps(
            {"type": "record", "name": self.name, "fields": [{"name": f.name, "type": typ(f)} for f in self.fields]}
        )


def parse_avsc(text: str) -> AvroRecord:
    """Read a JSON Avro schema, accepting only flat records of long, int and string fields."""
    doc = json.loads(text)
    if doc.get("type") != "record":
        raise ValueError("only record schemas are supported")
    fields = []
    for f in doc["fields"]:
        t = f["type"]
        if isinstance(t, list):
            if len(t) != 2 or t[1] != "null" or t[0] not in _KINDS:
                raise ValueError(f"field {f['name']}: only [type, 'null'] unions are supported")
            fields.append(AvroField(f["name"], t[0], nullable=True))
        elif isinstance(t, str) and t in _KINDS:
            fields.append(AvroField(f["name"], t))
        else:
            raise ValueError(f"field {f['name']}: unsupported type {t!r}")
    return AvroRecord(doc["name"], tuple(fields))


# ---------------------------------------------------------------------------------------
# Encoding: column expressions
# ---------------------------------------------------------------------------------------


def _byte_hex(b: Column) -> Column:
    return F.lpad(F.hex(b), 2, "0")


def varint_hex(zigzag: Column) -> Column:
    """Hex text of the varint of a 64-bit value read as unsigned (7 bits per byte, low first).

    The first eight varint bytes are packed into one 64-bit number, first byte highest, so a
    single ``hex`` renders them in wire order; the text is cut to the varint's length. Only
    values of 2**56 and above need a ninth and tenth byte.
    """

    def group(i: int) -> Column:
        return F.shiftrightunsigned(zigzag, 7 * i)

    def more(i: int) -> Column:  # another byte follows byte i
        return group(i + 1) != 0 if i < 9 else F.lit(False)

    def byte(i: int) -> Column:
        return group(i).bitwiseAND(F.lit(127)).bitwiseOR(F.when(more(i), F.lit(128)).otherwise(F.lit(0)))

    length = F.lit(1)
    for i in range(1, 10):
        length = length + more(i - 1).cast("int")
    packed = byte(0)
    for i in range(1, 8):
        packed = F.shiftleft(packed, 8).bitwiseOR(byte(i))
    head = F.substring(F.lpad(F.hex(packed), 16, "0"), 1, F.least(length, F.lit(8)) * 2)
    tail = F.when(length > 8, F.concat(_byte_hex(byte(8)), F.when(length > 9, F.lit("01")).otherwise(F.lit(""))))
    return F.when(length > 8, F.concat(head, tail)).otherwise(head)


def zigzag(v: Column) -> Column:
    v = v.cast("bigint")
    return F.shiftleft(v, 1).bitwiseXOR(F.shiftright(v, 63))


def long_hex(v: Column) -> Column:
    return varint_hex(zigzag(v))


def string_hex(s: Column) -> Column:
    return F.concat(long_hex(F.octet_length(s)), F.hex(s))


def _field_hex(f: AvroField, c: Column) -> Column:
    body = string_hex(c) if f.kind == "string" else long_hex(c)
    if f.nullable:
        # union index 0 (zigzag 0 = "00") then the value; index 1 (zigzag 2 = "02") for null
        return F.when(c.isNull(), F.lit("02")).otherwise(F.concat(F.lit("00"), body))
    return body


def avro_encode(record: AvroRecord, columns: dict[str, Column] | None = None) -> Column:
    """Binary column holding one bare datum per row.

    ``columns`` maps field names to expressions; by default each field reads the column of
    the same name. A null in a required field makes the datum null, because the record
    cannot be written.
    """
    columns = columns or {}
    pieces = [_field_hex(f, columns.get(f.name, F.col(f.name))) for f in record.fields]
    return F.unhex(F.concat(*pieces))


# ---------------------------------------------------------------------------------------
# Encoding: vectorised over Arrow batches
# ---------------------------------------------------------------------------------------


def _varint_bytes(z: np.ndarray):
    """(bytes matrix [n, 10] uint8, byte count [n]) of unsigned 64-bit values."""
    n = z.shape[0]
    out = np.zeros((n, 10), dtype=np.uint8)
    count = np.ones(n, dtype=np.int64)
    rest = z.copy()
    for k in range(10):
        low = (rest & np.uint64(0x7F)).astype(np.uint8)
        rest = rest >> np.uint64(7)
        more = rest != 0
        out[:, k] = low | np.where(more, np.uint8(0x80), np.uint8(0))
        count += more
    return out, count


def _zigzag64(v: np.ndarray) -> np.ndarray:
    v = v.astype(np.int64)
    return ((v << np.int64(1)) ^ (v >> np.int64(63))).view(np.uint64)


def encode_datums(columns: list[pa.Array], record: AvroRecord) -> tuple[pa.Array, np.ndarray]:
    """Encode one Arrow batch of records as bare datums.

    Returns the binary array and a mask of rows that could be encoded (a null in a required
    field cannot be written; such rows get a null datum).
    """
    n = len(columns[0]) if columns else 0
    ok = np.ones(n, dtype=bool)
    parts = []  # per field: list of (kind, payload) pieces in wire order
    sizes = np.zeros(n, dtype=np.int64)
    for f, arr in zip(record.fields, columns):
        isnull = arr.is_null().to_numpy(zero_copy_only=False)
        if not f.nullable:
            ok &= ~isnull
        if f.nullable:
            branch = np.where(isnull, np.uint8(2), np.uint8(0))
            parts.append(("byte", branch, None))
            sizes += 1
        present = ~isnull
        if f.kind == "string":
            binarr = arr.cast(pa.large_binary())
            offsets, data, _ = _binary_parts(binarr)
            lengths = np.where(present, offsets[1:] - offsets[:-1], 0)
            vb, vc = _varint_bytes(_zigzag64(lengths))
            vc = np.where(present, vc, 0)
            parts.append(("varint", vb, vc))
            parts.append(("bytes", (offsets[:-1], lengths, data), None))
            sizes += vc + lengths
        else:
            vals = arr.fill_null(0).to_numpy(zero_copy_only=False)
            vb, vc = _varint_bytes(_zigzag64(vals))
            vc = np.where(present, vc, 0)
            parts.append(("varint", vb, vc))
            sizes += vc
    sizes = np.where(ok, sizes, 0)
    out_off = np.zeros(n + 1, dtype=np.int64)
    np.cumsum(sizes, out=out_off[1:])
    buf = np.zeros(int(out_off[-1]), dtype=np.uint8)
    pos = out_off[:-1].copy()
    for kind, a, b in parts:
        if kind == "byte":
            idx = np.nonzero(ok)[0]
            buf[pos[idx]] = a[idx]
            pos = pos + ok
        elif kind == "varint":
            counts = np.where(ok, b, 0)
            for k in range(10):
                rows = np.nonzero(counts > k)[0]
                if rows.size == 0:
                    break
                buf[pos[rows] + k] = a[rows, k]
            pos = pos + counts
        else:
            starts, lengths, data = a
            lens = np.where(ok, lengths, 0)
            total = int(lens.sum())
            if total:
                within = np.arange(total, dtype=np.int64) - np.repeat(np.cumsum(lens) - lens, lens)
                buf[np.repeat(pos, lens) + within] = data[np.repeat(starts, lens) + within]
            pos = pos + lens
    validity = pa.py_buffer(np.packbits(ok, bitorder="little").tobytes())
    out = pa.Array.from_buffers(pa.large_binary(), n, [validity, pa.py_buffer(out_off.tobytes()), pa.py_buffer(buf.tobytes())])
    return out.cast(pa.binary()), ok


def with_avro_value(df: DataFrame, record: AvroRecord, out: str = "value") -> DataFrame:
    """Append a binary column of bare datums encoded from the record's columns of ``df``.

    Runs in ``mapInArrow`` over whole Arrow batches (numpy, no per-row Python), which is
    several times faster than the equivalent column expressions for wide records; the bytes
    are identical to :func:`avro_encode`.
    """
    if out in df.columns:
        raise ValueError(f"column {out} already present")
    idx = [df.columns.index(f.name) for f in record.fields]
    schema = StructType(list(df.schema.fields) + [StructField(out, BinaryType(), True)])

    def run(batches):
        for batch in batches:
            value, _ = encode_datums([batch.column(i) for i in idx], record)
            yield pa.RecordBatch.from_arrays(list(batch.columns) + [value], names=list(batch.schema.names) + [out])

    return df.mapInArrow(run, schema)


# ---------------------------------------------------------------------------------------
# Decoding: vectorised over Arrow batches
# ---------------------------------------------------------------------------------------


class AvroDecodeError(ValueError):
    """A message is not one complete, valid datum of the declared record."""


def _binary_parts(arr: pa.Array):
    """(offsets int64[n+1], data uint8, valid bool[n]) for a binary Arrow array."""
    if pa.types.is_large_binary(arr.type):
        off_dtype = np.int64
    else:
        if not pa.types.is_binary(arr.type):
            arr = arr.cast(pa.binary())
        off_dtype = np.int32
    n = len(arr)
    bufs = arr.buffers()
    offsets = np.frombuffer(bufs[1], dtype=off_dtype)[arr.offset : arr.offset + n + 1].astype(np.int64)
    data = np.frombuffer(bufs[2], dtype=np.uint8) if bufs[2] is not None else np.zeros(0, np.uint8)
    if data.size == 0:
        data = np.zeros(1, np.uint8)
    valid = ~arr.is_null().to_numpy(zero_copy_only=False)
    return offsets, data, valid


def _read_varint(data, pos, end, ok, max_bytes):
    acc = np.zeros(pos.shape[0], dtype=np.uint64)
    active = ok.copy()
    for k in range(max_bytes):
        has = active & (pos < end)
        ok = ok & ~(active & ~has)
        active = has
        if not active.any():
            break
        b = data[np.where(active, pos, 0)].astype(np.uint64)
        acc |= np.where(active, (b & np.uint64(0x7F)) << np.uint64(7 * k), np.uint64(0))
        pos = pos + active
        active = active & ((b & np.uint64(0x80)) != 0)
    ok = ok & ~active  # still continuing after the longest legal encoding
    return acc, pos, ok


def _unzigzag_long(acc):
    return (acc >> np.uint64(1)).view(np.int64) ^ -((acc & np.uint64(1)).view(np.int64))


def _unzigzag_int(acc):
    low = (acc & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return (low >> 1) ^ -(low & 1)


def _gather_strings(data, starts, lengths, take, valid_out):
    lens = np.where(take, lengths, 0).astype(np.int64)
    out_off = np.zeros(lens.shape[0] + 1, dtype=np.int64)
    np.cumsum(lens, out=out_off[1:])
    total = int(out_off[-1])
    if total:
        idx = np.repeat(starts - out_off[:-1], lens) + np.arange(total, dtype=np.int64)
        buf = data[idx].tobytes()
    else:
        buf = b""
    validity = pa.py_buffer(np.packbits(valid_out, bitorder="little").tobytes())
    return pa.Array.from_buffers(
        pa.large_binary(), lens.shape[0], [validity, pa.py_buffer(out_off.tobytes()), pa.py_buffer(buf)]
    )


def _utf8_rows_ok(binarr: pa.Array) -> np.ndarray:
    """Per-row UTF-8 validity; the per-row path only runs for batches that fail as a whole."""
    try:
        binarr.cast(pa.large_string())
        return np.ones(len(binarr), dtype=bool)
    except pa.ArrowInvalid:
        out = np.ones(len(binarr), dtype=bool)
        for i, v in enumerate(binarr.to_pylist()):
            if v is not None:
                try:
                    v.decode("utf-8")
                except UnicodeDecodeError:
                    out[i] = False
        return out


def decode_datums(values: pa.Array, record: AvroRecord):
    """Decode a batch of bare datums.

    Returns ``(columns, ok, present)``: one Arrow array per field (null where the payload is
    null or invalid), ``ok`` marking rows that hold one complete valid datum with no bytes
    left over, and ``present`` marking non-null payloads.
    """
    offsets, data, present = _binary_parts(values)
    n = present.shape[0]
    pos = offsets[:-1].copy()
    end = offsets[1:]
    ok = present.copy()
    raw = []  # per field: ("long", values, isnull) or ("string", starts, lengths, isnull)
    for f in record.fields:
        isnull = np.zeros(n, dtype=bool)
        if f.nullable:
            acc, pos, ok = _read_varint(data, pos, end, ok, 10)
            branch = _unzigzag_long(acc)
            ok = ok & ((branch == 0) | (branch == 1))
            isnull = branch == 1
        reading = ok & ~isnull
        if f.kind == "string":
            acc, pos2, ok2 = _read_varint(data, pos, end, reading, 10)
            length = _unzigzag_long(acc)
            good = ok2 & (length >= 0) & (pos2 + np.maximum(length, 0) <= end)
            ok = ok & ~(reading & ~good)
            starts = np.where(good, pos2, 0)
            lengths = np.where(good, length, 0)
            pos = np.where(good, pos2 + lengths, pos)
            raw.append(("string", starts, lengths, isnull))
        else:
            acc, pos2, ok2 = _read_varint(data, pos, end, reading, 10 if f.kind == "long" else 5)
            ok = ok & ~(reading & ~ok2)
            vals = _unzigzag_long(acc) if f.kind == "long" else _unzigzag_int(acc)
            pos = np.where(reading & ok2, pos2, pos)
            raw.append((f.kind, vals, isnull))
    ok = ok & (pos == end)  # one datum, nothing left over
    # strings must be valid UTF-8
    string_bins = {}
    for f, r in zip(record.fields, raw):
        if f.kind == "string":
            keep = ok & ~r[-1]
            binarr = _gather_strings(data, r[1], r[2], keep, keep)
            string_bins[f.name] = binarr
            ok = ok & _utf8_rows_ok(binarr)
    columns = []
    for f, r in zip(record.fields, raw):
        keep = ok & ~r[-1]
        if f.kind == "string":
            binarr = string_bins[f.name]
            if (binarr.is_valid().to_numpy(zero_copy_only=False) & ~keep).any():
                binarr = pa.compute.if_else(pa.array(keep), binarr, pa.scalar(None, binarr.type))
            columns.append(binarr.cast(pa.large_string()).cast(pa.string()))
        else:
            typ = pa.int64() if f.kind == "long" else pa.int32()
            vals = r[1] if f.kind == "long" else r[1].astype(np.int32)
            columns.append(pa.array(vals, type=typ, mask=~keep))
    return columns, ok, present


def avro_decode(
    df: DataFrame,
    record: AvroRecord,
    value_col: str = "value",
    mode: str = "FAILFAST",
    status_col: str | None = None,
    context_cols: tuple[str, ...] = ("topic", "partition", "offset"),
) -> DataFrame:
    """Append the record's fields, decoded from ``value_col``, to every row of ``df``.

    ``mode="FAILFAST"`` (the default) fails the job on the first non-null payload that is
    not one complete valid datum; ``mode="PERMISSIVE"`` gives null fields instead. When
    ``status_col`` is given, a string column is added holding ``ok``, ``null_payload``
    (null or zero bytes) or ``bad_datum``. Works on batch and streaming DataFrames.
    """
    mode = mode.upper()
    if mode not in ("FAILFAST", "PERMISSIVE"):
        raise ValueError("mode must be FAILFAST or PERMISSIVE")
    clash = set(df.columns) & ({f.name for f in record.fields} | ({status_col} if status_col else set()))
    if clash:
        raise ValueError(f"columns already present: {sorted(clash)}")
    fields = list(df.schema.fields) + list(record.spark_schema.fields)
    if status_col:
        fields.append(StructField(status_col, StringType(), False))
    out_schema = StructType(fields)
    value_idx = df.columns.index(value_col)
    ctx = [c for c in context_cols if c in df.columns]
    fail_fast = mode == "FAILFAST"

    def run(batches):
        for batch in batches:
            values = batch.column(value_idx)
            cols, ok, present = decode_datums(values, record)
            if fail_fast:
                bad = present & ~ok
                if bad.any():
                    i = int(np.argmax(bad))
                    where = {c: batch.column(batch.schema.get_field_index(c))[i].as_py() for c in ctx}
                    raise AvroDecodeError(f"malformed {record.name} datum at {where}")
            arrays = list(batch.columns) + cols
            names = list(batch.schema.names) + [f.name for f in record.fields]
            if status_col:
                lengths = pa.compute.binary_length(values).to_numpy(zero_copy_only=False)
                empty = present & (np.nan_to_num(lengths.astype(float), nan=0) == 0)
                status = np.where(~present | empty, "null_payload", np.where(ok, "ok", "bad_datum"))
                arrays.append(pa.array(status, type=pa.string()))
                names.append(status_col)
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return df.mapInArrow(run, out_schema)


def decoded_struct(record: AvroRecord, decoded: Column, alias: str = "value") -> Column:
    """Pack decoded field columns into one struct column, null where ``decoded`` is false."""
    return F.when(decoded, F.struct(*[F.col(f.name) for f in record.fields])).alias(alias)
