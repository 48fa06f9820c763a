"""Which fields and value types JSON messages really hold, whatever schema they are read with."""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


class _Fields(list):
    """The (name, value) pairs of a JSON object, repeated names included."""


_TYPE_NAMES = {
    str: "text", int: "integer", float: "decimal", bool: "boolean", _Fields: "object", list: "array", type(None): "null",
}


def _not_json(constant: str) -> None:
    raise ValueError(f"{constant} is no JSON value")


# Numbers are only told apart by how they are written, so none is too large.
_DECODER = json.JSONDecoder(
    object_pairs_hook=_Fields, parse_int=lambda text: 0, parse_float=lambda text: 0.0, parse_constant=_not_json
)


def _types_of(value: bytes | None) -> list[dict[str, str]]:
    try:
        text = (value or b"").decode()
        found = _DECODER.decode(text)
    except (ValueError, RecursionError):
        return []
    if not isinstance(found, _Fields):
        return []
    # A name may hold half a surrogate pair, which has no UTF-8 form.
    pairs = {(name.encode("utf-8", "replace").decode(), _TYPE_NAMES[type(item)]) for name, item in found}
    return [{"field": name, "type": kind} for name, kind in sorted(pairs)]


def field_types(value: Column) -> Column:
    """The distinct (field, type) pairs at the top level of a message.

    Empty unless the bytes are UTF-8 text of exactly one JSON object.  Spark's own
    functions hide repeated fields and how a number is written, so an Arrow function
    reads the text.  Objects nested deeper than Python can follow count as broken.
    """

    @F.arrow_udf("array<struct<field: string, type: string>>")
    def types(values: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("field", pa.string()), ("type", pa.string())]))
        return pa.array([_types_of(v) for v in values.to_pylist()], kind)

    return types(value)
