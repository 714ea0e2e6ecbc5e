"""Repeatable random draws from hashes, the same on any partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_hex(*parts: Column | str) -> Column:
    """Lower-case hex MD5 of the parts joined by ':'."""
    cols = [p if isinstance(p, Column) else F.lit(str(p)) for p in parts]
    return F.md5(F.concat_ws(":", *[c.cast("string") for c in cols]))


def uniform(*parts: Column | str) -> Column:
    """A double in [0, 1) drawn from the MD5 of the parts (52 bits of the hash)."""
    h = F.substring(hash_hex(*parts), 1, 13)
    return F.conv(h, 16, 10).cast("double") / F.lit(float(16 ** 13))
