"""Key expressions: UUID validation, canonical keys and time-based (version 1) keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 32 hex digits grouped 8-4-4-4-12 by hyphens, nothing before or after.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"

# 100-nanosecond intervals between the Gregorian epoch (1582-10-15) and 1970-01-01.
GREGORIAN_OFFSET_100NS = 122192928000000000


def is_uuid(c: Column) -> Column:
    """True when ``c`` is a canonical UUID text in any case; null stays null."""
    return c.rlike(UUID_PATTERN)


def uuid_key(c: Column) -> Column:
    """Lower-cased UUID, or null when ``c`` is not exactly a UUID."""
    return F.when(is_uuid(c), F.lower(c))


def time_uuid(ts: Column, unique: Column) -> Column:
    """A lower-case version-1 UUID whose 60-bit time is ``ts``.

    The clock-sequence and node bits come from ``unique`` (a non-negative
    bigint that differs between rows, such as a request id): its low 48 bits
    form the node and the next 14 bits the clock sequence, so two rows with
    equal timestamps still get different keys.
    """
    ticks = F.unix_micros(ts) * F.lit(10) + F.lit(GREGORIAN_OFFSET_100NS)
    t_hex = F.lpad(F.lower(F.hex(ticks)), 15, "0")
    node = F.lpad(F.lower(F.hex(unique.cast("long").bitwiseAND(F.lit(0xFFFFFFFFFFFF)))), 12, "0")
    clock = F.shiftright(unique.cast("long"), 48).bitwiseAND(F.lit(0x3FFF)).bitwiseOR(F.lit(0x8000))
    clock_hex = F.lpad(F.lower(F.hex(clock)), 4, "0")
    return F.concat_ws(
        "-",
        F.substring(t_hex, 8, 8),
        F.substring(t_hex, 4, 4),
        F.concat(F.lit("1"), F.substring(t_hex, 1, 3)),
        clock_hex,
        node,
    )


def uuid_version(c: Column) -> Column:
    """The version nibble of a canonical UUID text."""
    return F.conv(F.substring(c, 15, 1), 16, 10).cast("int")


def uuid_time(c: Column) -> Column:
    """Decode the timestamp of a version-1 UUID back to microsecond precision."""
    hex_ticks = F.concat(F.substring(c, 16, 3), F.substring(c, 10, 4), F.substring(c, 1, 8))
    ticks = F.conv(hex_ticks, 16, 10).cast("long")
    return F.timestamp_micros(F.floor((ticks - F.lit(GREGORIAN_OFFSET_100NS)) / F.lit(10)).cast("long"))
