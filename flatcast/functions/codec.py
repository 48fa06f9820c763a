"""JSON encoding and decoding of topic messages.

Decoding follows Spark's permissive JSON reader against a fixed schema: names
are case-sensitive, unknown fields are ignored, a field whose JSON value does
not fit its type becomes null without nulling its neighbours, a JSON number in
a text field keeps its text, and a null, empty or non-object value gives all
fields null.  The reader's corrupt-record column tells malformed messages from
merely incomplete ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_CORRUPT = "_corrupt_record"
# The list that a text is read in, and a field behind it.
_BEFORE, _AFTER = '{"values":[', '],"_end":0}'


def _parsed(text: Column, schema: T.StructType) -> Column:
    """`values`, the JSON values a text holds, and a corrupt-record field.

    The text is read as the items of a list, since the reader stops after the
    first object and would pass over whatever follows it.
    """
    listed = T.StructType([T.StructField("values", T.ArrayType(schema)), T.StructField(_CORRUPT, T.StringType())])
    return F.from_json(
        F.concat(F.lit(_BEFORE), text, F.lit(_AFTER)),
        listed,
        {
            "mode": "PERMISSIVE",
            "columnNameOfCorruptRecord": _CORRUPT,
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": "false",
        },
    )


def _stays_inside(text: Column) -> Column:
    """Whether a text leaves the list that it is read in as it is, neither closing it nor opening another.

    Then the object around has its two fields.  Only a text with a closing bracket is read again for this.
    """
    fields = F.size(F.json_object_keys(F.concat(F.lit(_BEFORE), text, F.lit(_AFTER))))
    return F.when(F.contains(text, F.lit("]")), F.coalesce(fields == 2, F.lit(False))).otherwise(True)


def decode_messages(
    records: DataFrame,
    schema: T.StructType,
    keep: Sequence[str] = ("partition", "offset"),
    value_column: str = "value",
    malformed_column: str | None = None,
) -> DataFrame:
    """Decode the JSON `value` of each record into the fields of `schema`.

    Returns `keep` columns followed by the schema's fields, one row per record,
    broken and null values included.  With `malformed_column`, a boolean column
    of that name is added: true when the value is not valid JSON, is not one
    object, or a field holds a value that does not fit its type.  Null, empty
    and `{}` values are not malformed.
    """
    text = F.col(value_column).cast("string")
    # The parsed struct comes out of a generator so that later filters on its
    # fields cannot be pushed beneath the parse and repeat it per condition:
    # each value is parsed exactly once.
    rows = records.select(*keep, (F.length(text) > 0).alias("_filled"), _stays_inside(text).alias("_inside"), F.inline(F.array(_parsed(text, schema))))
    one = F.when(F.col("_inside") & (F.size("values") == 1), F.get("values", F.lit(0)))
    fields = [one[name].alias(name) for name in schema.fieldNames()]
    malformed = F.coalesce(F.col("_filled") & (F.col(_CORRUPT).isNotNull() | one.isNull()), F.lit(False))
    return rows.select(*keep, *fields, *([malformed.alias(malformed_column)] if malformed_column else []))


def json_value(columns: Sequence[str]) -> Column:
    """UTF-8 JSON object of the named columns, in order, with null fields left out."""
    return F.to_json(F.struct(*[F.col(c) for c in columns])).cast("binary")


def encode_messages(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Encode each row as one keyless message: `key` null, `value` JSON bytes."""
    cols = list(columns) if columns is not None else rows.columns
    return rows.select(F.lit(None).cast("binary").alias("key"), json_value(cols).alias("value"))
