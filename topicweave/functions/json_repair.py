"""Mend JSON texts whose content is intact but whose form does not fit the declared schema."""

from __future__ import annotations

import json
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, NumericType, StructType

# Tasks carry this module with them, so that executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NUMBER = re.compile(r" *(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?) *")


class Literal(str):
    """A number as it is spelt in the text."""


class Members(list):
    """The members of an object as (key, value) pairs, in order and with repeated keys."""


def _mended(value: object, kind: DataType) -> object:
    if isinstance(kind, StructType) and isinstance(value, Members):
        fields = {f.name.lower(): f for f in kind.fields}
        keys = [k.lower() for k, _ in value]
        out = Members()
        for (key, inner), lowered in zip(value, keys):
            field = fields.get(lowered)
            if field is not None and (key == field.name or keys.count(lowered) == 1):
                out.append((field.name, _mended(inner, field.dataType)))
            else:
                out.append((key, inner))
        return out
    if isinstance(kind, ArrayType) and isinstance(value, list) and not isinstance(value, Members):
        return [_mended(x, kind.elementType) for x in value]
    if isinstance(kind, NumericType) and isinstance(value, str) and not isinstance(value, Literal):
        spelt = NUMBER.fullmatch(value)
        return Literal(spelt[1]) if spelt else value
    return value


def _written(value: object) -> str:
    if isinstance(value, Literal):
        return str(value)
    if isinstance(value, Members):
        return "{" + ",".join(f"{json.dumps(k)}:{_written(v)}" for k, v in value) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_written, value)) + "]"
    return json.dumps(value)


def repair_json(payload: bytes | None, schema: StructType) -> str | None:
    """The payload rewritten to fit the schema, or null when it is not JSON in UTF-8.

    At any depth, a key that differs from a field's name only in case gets that name, unless another key of the
    object matches the field too, and text that spells a number becomes that number in a number field. A
    list of exactly one object, as the whole payload, becomes this object. Everything else keeps its value.
    """
    try:
        value = json.loads((payload or b"").decode(), object_pairs_hook=Members, parse_int=Literal,
                           parse_float=Literal, parse_constant=Literal)
        if isinstance(value, list) and not isinstance(value, Members) and len(value) == 1 and isinstance(value[0], Members):
            value = value[0]
        return _written(_mended(value, schema))
    except (ValueError, RecursionError):
        return None


def repaired_json(value: Column, schema: StructType) -> Column:
    """:func:`repair_json` over a column of payloads."""
    @F.pandas_udf("string")
    def repair(payloads: pd.Series) -> pd.Series:
        return payloads.map(lambda x: repair_json(x, schema)).astype(object)

    return repair(value)
