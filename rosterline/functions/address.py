"""Address formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def one_line_address(number: Column, street: Column, city: Column, state: Column, country: Column,
                     sep: str = "") -> Column:
    """``'{number} {street}{sep}{city}, {state}, {country}'``; null when any part is null.

    The profile service's own format runs street and city together, so the
    default separator is empty.
    """
    return F.concat(number, F.lit(" "), street, F.lit(sep), city, F.lit(", "), state, F.lit(", "), country)
