"""Topic message operators: decode, parse, validate keys and classify rejects.

A topic row carries ``msg_value`` bytes holding one flat profile as UTF-8 JSON.
The storage path keeps a message when it decodes, parses as one JSON object and
its ``id`` is a UUID; everything else is rejected with the first reason that
applies, so that kept plus rejected rows are always all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.functions.json import is_object, object_fields, parse_object
from rosterline.functions.keys import uuid_key
from rosterline.functions.text import bytes_to_text, utf8_valid

# The 12 fields of a published flat profile, in message order.
MESSAGE_FIELDS = ["id", "firstname", "lastname", "gender", "address", "postcode", "email",
                  "username", "dob", "registrationdate", "phone", "picture"]
# The 11 fields the storage path reads (dob is published but never stored).
STORED_FIELDS = [f for f in MESSAGE_FIELDS if f != "dob"]
# The five fields the scoring path reads.
SCORER_FIELDS = ["id", "firstname", "lastname", "gender", "picture"]
# The keyed profile table: key, then the 11 non-key columns.
TABLE_COLUMNS = ["id", "firstname", "lastname", "gender", "prediction", "address", "postcode",
                 "email", "username", "registrationdate", "phone", "picture"]
NON_KEY_COLUMNS = TABLE_COLUMNS[1:]
# Columns a stream write sets: every non-key column except prediction.
STREAM_WRITTEN = [c for c in NON_KEY_COLUMNS if c != "prediction"]

POSITION = ["kafka_partition", "kafka_offset"]


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add ``text`` (decoded value or null) and ``valid_utf8``."""
    return messages.withColumn("valid_utf8", utf8_valid(F.col("msg_value"))).withColumn(
        "text", bytes_to_text(F.col("msg_value")))


def parse_payload(messages: DataFrame, fields: list[str] = STORED_FIELDS, keep: list[str] | None = None) -> DataFrame:
    """Parse each message into ``fields``; non-objects give all-null fields.

    ``keep`` lists input columns carried through (default: partition and offset).
    The result also has ``is_object`` and ``valid_utf8``.
    """
    keep = POSITION if keep is None else keep
    decoded = messages.select(*keep, utf8_valid(F.col("msg_value")).alias("valid_utf8"),
                              bytes_to_text(F.col("msg_value")).alias("_text"))
    # A one-row generator holds the parse, so filters on parsed fields stay above it
    # instead of being pushed down with the parse inlined into every condition.
    parsed = decoded.select(*keep, "valid_utf8",
                            F.inline(F.array(F.struct(parse_object(F.col("_text"), fields).alias("_p")))))
    return parsed.select(*keep, *object_fields(F.col("_p"), fields), is_object(F.col("_p")).alias("is_object"),
                         "valid_utf8")


def reject_reason(msg_value: Column, valid_utf8: Column, is_object: Column, id_col: Column) -> Column:
    """First applicable reason the storage path rejects a message, else null."""
    return (F.when(msg_value.isNull(), F.lit("null_value"))
            .when(~valid_utf8, F.lit("invalid_utf8"))
            .when(~is_object, F.lit("not_json_object"))
            .when(id_col.isNull(), F.lit("missing_id"))
            .when(uuid_key(id_col).isNull(), F.lit("invalid_uuid")))


def classify_messages(messages: DataFrame, fields: list[str] = STORED_FIELDS,
                      keep: list[str] | None = None) -> DataFrame:
    """Parse messages and add ``key`` (lower-cased UUID) and ``reason`` (null when kept).

    ``keep`` must include ``msg_value`` when the raw bytes are wanted downstream.
    """
    keep = keep if keep is not None else [*POSITION, "kafka_ts", "msg_value"]
    if "msg_value" not in keep:
        keep = [*keep, "msg_value"]
    parsed = parse_payload(messages, fields, keep)
    return parsed.withColumn("key", uuid_key(F.col("id"))).withColumn(
        "reason", reject_reason(F.col("msg_value"), F.col("valid_utf8"), F.col("is_object"), F.col("id")))


def kept_messages(messages: DataFrame, fields: list[str] = STORED_FIELDS, keep: list[str] | None = None) -> DataFrame:
    """Messages the storage path keeps, with their ``key``."""
    return classify_messages(messages, fields, keep).filter(F.col("reason").isNull())


def rejected_messages(messages: DataFrame) -> DataFrame:
    """One row per rejected message: position, reason and the raw value."""
    return (classify_messages(messages, ["id"], [*POSITION, "msg_value"])
            .filter(F.col("reason").isNotNull())
            .select(*POSITION, "reason", "msg_value"))
