"""JSON object parsing with an explicit schema.

``parse_object`` parses text once with ``from_json`` against a declared schema
of string fields plus a corrupt-record column.  Field names match exactly, a
string is unescaped, a number, boolean, object or array becomes its compact
JSON text, and JSON null or a missing name is null.  Text that is not exactly
one JSON object (truncated, an array, a scalar, empty, followed by anything,
in single quotes, or with ``NaN``) yields ``is_object = false``.

The parser stops at the end of the first value, so the text is parsed as the
only element of an array inside an object whose last member must be reached.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"


STRICT = {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE", "allowSingleQuotes": "false",
          "allowNonNumericNumbers": "false"}


def object_schema(fields: list[str]) -> T.StructType:
    whole = T.StructType([T.StructField(f, T.StringType()) for f in fields])
    return T.StructType([T.StructField("value", T.ArrayType(whole)), T.StructField("end", T.IntegerType()),
                         T.StructField(CORRUPT, T.StringType())])


def parse_object(text: Column, fields: list[str]) -> Column:
    """The raw parse: the named fields, a mark that the text's end was reached, and the corrupt-record column.

    Select it into its own column once, then read fields with
    :func:`object_fields`, so each value is parsed a single time.
    """
    return F.from_json(F.concat(F.lit('{"value":['), text, F.lit('],"end":1}')), object_schema(fields), STRICT)


def is_object(parsed: Column) -> Column:
    """True when the parse produced one JSON object."""
    return F.coalesce(parsed[CORRUPT].isNull() & (parsed["end"] == 1) & (F.size(parsed["value"]) == 1)
                      & F.get(parsed["value"], F.lit(0)).isNotNull(), F.lit(False))


def object_fields(parsed: Column, fields: list[str]) -> list[Column]:
    """The named fields of a parse, all null unless it is one JSON object."""
    ok = is_object(parsed)
    return [F.when(ok, F.get(parsed["value"], F.lit(0))[f]).alias(f) for f in fields]
