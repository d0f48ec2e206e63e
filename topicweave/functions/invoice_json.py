"""Invoice JSON payloads: parse against the declared schema, classify rejects, re-encode.

Parsing is Spark's ``from_json`` with the declared ``INVOICE`` schema: keys are
case-sensitive, unknown keys are ignored, a value of the wrong type makes only that field
null, and a JSON number in a string field becomes its text. A payload that is null, empty,
malformed or not a JSON object gives a null record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from topicweave.functions.staging import evaluate_once
from topicweave.schemas import INVOICE, LINE_ITEM

_CORRUPT = "_corrupt_record"
_PARSE_SCHEMA = StructType(list(INVOICE.fields) + [StructField(_CORRUPT, StringType())])
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, "allowSingleQuotes": "false"}

# Top-level fields as raw JSON text: objects and arrays keep their source text.
_RAW_TOP = StructType([StructField(f.name, StringType()) for f in INVOICE.fields])
_RAW_LINE = StructType([StructField(f.name, StringType()) for f in LINE_ITEM.fields])


def payload_text(value: Column) -> Column:
    """Payload bytes as a string; invalid UTF-8 passes through unchanged."""
    return value.cast("string")


def is_one_json_value(text: Column) -> Column:
    """True when the text holds one JSON value and nothing after it.

    The parsers stop at the end of the first value. So the text is counted as an element of a list,
    once before and once behind another: whatever follows the value spoils one of the two counts.
    """
    first = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]")))
    last = F.json_array_length(F.concat(F.lit("[0,"), text, F.lit("]")))
    return F.coalesce((first == 2) & (last == 2), F.lit(False))


def _parsed_with_flag(value: Column) -> Column:
    return F.from_json(payload_text(value), _PARSE_SCHEMA, _PARSE_OPTIONS)


def is_json_object(value: Column, parsed_with_flag: Column | None = None) -> Column:
    """True when the payload is one JSON object.

    ``from_json`` flags malformed, non-object and wrongly typed records alike in the corrupt
    record column; only the flagged rows pay for a second look at their keys.
    """
    p = parsed_with_flag if parsed_with_flag is not None else _parsed_with_flag(value)
    return (
        F.when(value.isNull() | (F.octet_length(value) == 0) | p.isNull(), F.lit(False))
        .when(~is_one_json_value(payload_text(value)), F.lit(False))
        .when(p.getField(_CORRUPT).isNull(), F.lit(True))
        .otherwise(F.json_object_keys(payload_text(value)).isNotNull() & F.try_parse_json(payload_text(value)).isNotNull())
    )


def with_invoice(df: DataFrame, value_col: str = "value", out: str = "invoice") -> DataFrame:
    """Add the parsed invoice struct (null for null, empty, malformed or non-object payloads),
    parsing each payload once."""
    value = F.col(value_col)
    staged = evaluate_once(df, _p=_parsed_with_flag(value))
    p = F.col("_p")
    return evaluate_once(staged, **{out: F.when(is_json_object(value, p), p.dropFields(_CORRUPT))}).drop("_p")


def parse_invoice(value: Column) -> Column:
    """Struct of the 16 invoice fields; null for null, empty, malformed or non-object payloads."""
    p = _parsed_with_flag(value)
    return F.when(is_json_object(value, p), p.dropFields(_CORRUPT))


def line_count(lines: Column) -> Column:
    """Number of list elements, null ones included; null when the list is absent or null."""
    return F.when(lines.isNotNull(), F.size(lines))


def _any(conds: list[Column]) -> Column:
    out = F.coalesce(conds[0], F.lit(False))
    for c in conds[1:]:
        out = out | F.coalesce(c, F.lit(False))
    return out


def _has_bad_field(invoice: Column, raw: Column, raw_elems: Column, raw_line_fields: Column) -> Column:
    """True when some schema field holds a non-null JSON value that parsing turned into null.

    ``raw`` holds the top-level fields as JSON text, ``raw_elems`` each line element as
    text and ``raw_line_fields`` each element's fields as text (all staged columns).
    """
    checks = [raw.getField(f.name).isNotNull() & invoice.getField(f.name).isNull() for f in INVOICE.fields]
    lines = invoice.getField("InvoiceLineItems")
    idx = F.sequence(F.lit(0), F.size(lines) - 1)

    def element_bad(i: Column) -> Column:
        typed = F.get(lines, i)
        conds = [F.get(raw_elems, i).isNotNull() & typed.isNull()]
        for name in ("ItemPrice", "ItemQty", "TotalValue"):
            conds.append(
                typed.isNotNull()
                & F.get(raw_line_fields, i).getField(name).isNotNull()
                & typed.getField(name).isNull()
            )
        return _any(conds)

    checks.append(F.when(lines.isNotNull() & (F.size(lines) > 0), F.exists(idx, element_bad)))
    return _any(checks)


_FIELD_NAMES_LOWER = {
    "top": [f.name for f in INVOICE.fields],
    "address": [f.name for f in INVOICE["DeliveryAddress"].dataType.fields],
    "line": [f.name for f in LINE_ITEM.fields],
}

_NO_KEYS = "array<string>"


def _wrong_case(keys: Column, names: list[str]) -> Column:
    lowered = F.array(*[F.lit(n.lower()) for n in names])
    exact = F.array(*[F.lit(n) for n in names])
    return F.exists(
        F.coalesce(keys, F.array().cast(_NO_KEYS)),
        lambda k: F.array_contains(lowered, F.lower(k)) & ~F.array_contains(exact, k),
    )


def _has_wrong_case_key(text: Column, raw: Column, raw_elems: Column) -> Column:
    """True when an object key equals a schema field name only when case is ignored."""
    top = _wrong_case(F.json_object_keys(text), _FIELD_NAMES_LOWER["top"])
    addr = _wrong_case(F.json_object_keys(raw.getField("DeliveryAddress")), _FIELD_NAMES_LOWER["address"])
    line = F.exists(
        F.coalesce(raw_elems, F.array().cast(_NO_KEYS)),
        lambda e: F.coalesce(_wrong_case(F.json_object_keys(e), _FIELD_NAMES_LOWER["line"]), F.lit(False)),
    )
    return _any([top, addr, line])


def with_reject_reason(df: DataFrame, value_col: str = "value", reason_col: str = "reason") -> DataFrame:
    """Add the first reason that a payload cannot be parsed or flattened (null when fine).

    In order: ``null_payload`` (null or zero bytes), ``malformed`` (not one complete JSON
    value), ``not_object``, ``no_lines`` (line list absent, null or empty), ``bad_field``
    (a value that parsing turned into null) and ``key_case`` (a key in the wrong case).

    The typed and raw parses are computed once in a first projection and shared by every
    check; the extra validity parses only run for rows that ``from_json`` flagged.
    """
    value = F.col(value_col)
    text = payload_text(value)
    staged = evaluate_once(df, _p=_parsed_with_flag(value), _raw=F.from_json(text, _RAW_TOP))
    staged = evaluate_once(
        staged,
        _rel=F.from_json(F.col("_raw").getField("InvoiceLineItems"), ArrayType(StringType())),
        _rlf=F.from_json(F.col("_raw").getField("InvoiceLineItems"), ArrayType(_RAW_LINE)),
    )
    p = F.col("_p")
    invoice = p.dropFields(_CORRUPT)
    lines = invoice.getField("InvoiceLineItems")
    raw_lines = F.col("_raw").getField("InvoiceLineItems")
    flagged = p.getField(_CORRUPT).isNotNull()
    strict = F.try_parse_json(text).isNotNull()
    is_object = p.isNotNull() & (~flagged | (F.json_object_keys(text).isNotNull() & strict))
    valid_json = is_one_json_value(text) & (is_object | strict)
    reason = (
        F.when(value.isNull() | (F.octet_length(value) == 0), F.lit("null_payload"))
        .when(~valid_json, F.lit("malformed"))
        .when(~is_object, F.lit("not_object"))
        .when(raw_lines.isNull() | (lines.isNotNull() & (F.size(lines) == 0)), F.lit("no_lines"))
        .when(_has_bad_field(invoice, F.col("_raw"), F.col("_rel"), F.col("_rlf")), F.lit("bad_field"))
        .when(_has_wrong_case_key(text, F.col("_raw"), F.col("_rel")), F.lit("key_case"))
    )
    return evaluate_once(staged, **{reason_col: reason}).drop("_p", "_raw", "_rel", "_rlf")


def invoice_to_json(invoice: Column) -> Column:
    """Clean JSON text of a parsed invoice: null fields are left out, null lines stay null."""
    return F.to_json(invoice, {"ignoreNullFields": "true"})
