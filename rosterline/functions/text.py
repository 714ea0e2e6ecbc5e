"""Text expressions over message bytes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_valid(value: Column) -> Column:
    """True for well-formed UTF-8 bytes, false otherwise, null for null."""
    return F.call_function("is_valid_utf8", value)


def bytes_to_text(value: Column) -> Column:
    """Decode UTF-8 bytes to text; bytes that are not UTF-8 give null."""
    return F.when(utf8_valid(value), value.cast("string"))
