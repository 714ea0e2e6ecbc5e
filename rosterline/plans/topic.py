"""Jobs over the profile topic: decoding, parsing, key validation, rejects and audits.

Each job takes ``(spark, root)`` where ``root`` is the folder holding the
tables, and returns a DataFrame.  The SQL constants state the same results
for DuckDB over the same tables, registered as views under their names; the
tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.functions.keys import uuid_key as uuid_key_expr
from rosterline.operators import messages as M
from rosterline.operators import topk
from rosterline.session import fresh_location
from rosterline.sources.tables import read_table, read_written

TOPIC = "topic_messages"

# Parsed topic messages in DuckDB: obj is the text when it is one JSON object.
_PARSED_SQL = """
WITH decoded AS (
    SELECT kafka_partition, kafka_offset, kafka_ts, msg_value, try(decode(msg_value)) AS txt
    FROM topic_messages),
valid AS (SELECT *, CASE WHEN json_valid(txt) THEN txt END AS js FROM decoded),
parsed AS (SELECT *, CASE WHEN json_type(js) = 'OBJECT' THEN js END AS obj FROM valid),
fields AS (
    SELECT kafka_partition, kafka_offset, kafka_ts, msg_value, txt, obj,
           json_extract_string(obj, '$.id') AS id,
           json_extract_string(obj, '$.firstname') AS firstname,
           json_extract_string(obj, '$.lastname') AS lastname,
           json_extract_string(obj, '$.gender') AS gender,
           json_extract_string(obj, '$.address') AS address,
           json_extract_string(obj, '$.postcode') AS postcode,
           json_extract_string(obj, '$.email') AS email,
           json_extract_string(obj, '$.username') AS username,
           json_extract_string(obj, '$.registrationdate') AS registrationdate,
           json_extract_string(obj, '$.phone') AS phone,
           json_extract_string(obj, '$.picture') AS picture
    FROM parsed),
keyed AS (
    SELECT *, CASE WHEN regexp_full_match(id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
                   THEN lower(id) END AS key
    FROM fields),
kept AS (SELECT * FROM keyed WHERE key IS NOT NULL)
"""

TOPIC_SUBSCRIBE_SQL = """
SELECT kafka_offset, kafka_partition, kafka_ts, ts_type, msg_key, msg_value, topic_name FROM topic_messages
"""

BYTES_TO_TEXT_SQL = """
SELECT kafka_partition, kafka_offset,
       try(decode(msg_value)) AS text,
       CASE WHEN msg_value IS NULL THEN NULL ELSE try(decode(msg_value)) IS NOT NULL END AS valid_utf8
FROM topic_messages
"""

PAYLOAD_PARSE_SQL = _PARSED_SQL + """
SELECT kafka_partition, kafka_offset, id, firstname, lastname, gender, address, postcode, email, username,
       registrationdate, phone, picture
FROM fields
"""

PAYLOAD_PARSE_NARROW_SQL = _PARSED_SQL + """
SELECT kafka_partition, kafka_offset, id, firstname, lastname, gender, picture FROM fields
"""

ID_NOT_NULL_SQL = PAYLOAD_PARSE_SQL + " WHERE id IS NOT NULL"

UUID_KEY_SQL = _PARSED_SQL + """
SELECT kafka_partition, kafka_offset, id, key, key IS NULL AS rejected FROM keyed WHERE id IS NOT NULL
"""

REJECT_QUARANTINE_SQL = _PARSED_SQL + """
SELECT kafka_partition, kafka_offset,
       CASE WHEN msg_value IS NULL THEN 'null_value'
            WHEN txt IS NULL THEN 'invalid_utf8'
            WHEN obj IS NULL THEN 'not_json_object'
            WHEN id IS NULL THEN 'missing_id'
            ELSE 'invalid_uuid' END AS reason,
       msg_value
FROM keyed WHERE key IS NULL
"""

REPLAY_DUPLICATE_AUDIT_SQL = _PARSED_SQL + """
SELECT key, count(*) AS messages, count(DISTINCT msg_value) AS distinct_values,
       count(*) - count(DISTINCT msg_value) AS repeats, min(kafka_ts) AS first_ts, max(kafka_ts) AS last_ts
FROM kept GROUP BY key
"""

HOT_PROFILE_TOPK_SQL = _PARSED_SQL + """
SELECT CAST(row_number() OVER (ORDER BY messages DESC, key) AS INTEGER) AS rank, key, messages,
       messages / sum(messages) OVER () AS share
FROM (SELECT key, count(*) AS messages FROM kept GROUP BY key)
QUALIFY rank <= 10
"""


def topic(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TOPIC)


def bytes_to_text(spark: SparkSession, root: str) -> DataFrame:
    """Decode each message value to text, flagging values that are not UTF-8."""
    return M.decode_messages(topic(spark, root)).select(*M.POSITION, "text", "valid_utf8")


def payload_parse(spark: SparkSession, root: str) -> DataFrame:
    """Parse every message into the 11 stored profile fields (all null when not a JSON object)."""
    return M.parse_payload(topic(spark, root), M.STORED_FIELDS).select(*M.POSITION, *M.STORED_FIELDS)


def payload_parse_narrow(spark: SparkSession, root: str) -> DataFrame:
    """Parse every message into the five fields the scorer reads, with no filtering."""
    return M.parse_payload(topic(spark, root), M.SCORER_FIELDS).select(*M.POSITION, *M.SCORER_FIELDS)


def id_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Parsed messages that carry an id; malformed messages have none and drop out."""
    return payload_parse(spark, root).filter(F.col("id").isNotNull())


def uuid_key(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Coerce each message id to the store's key; rows whose id is not a UUID are rejected.

    One pass writes every row partitioned by ``rejected``; the rejected=true
    partition is the quarantine, holding the raw message of each rejected row.
    """
    classified = (M.parse_payload(topic(spark, root), ["id"], [*M.POSITION, "msg_value"])
                  .filter(F.col("id").isNotNull())
                  .withColumn("key", uuid_key_expr(F.col("id"))))
    classified = classified.withColumn("rejected", F.col("key").isNull())
    location = quarantine or fresh_location(spark, "uuid_keys")
    (classified.select(*M.POSITION, "id", "key", F.when(F.col("rejected"), F.col("msg_value")).alias("msg_value"),
                       "rejected")
     .write.mode("overwrite").partitionBy("rejected").parquet(location))
    return read_written(spark, location, "kafka_partition int, kafka_offset long, id string, key string, rejected boolean")


def reject_quarantine_report(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Every message the storage path rejects, with the first reason, written as a quarantine table."""
    location = quarantine or fresh_location(spark, "message_quarantine")
    M.rejected_messages(topic(spark, root)).write.mode("overwrite").parquet(location)
    return spark.read.parquet(location)


def kept(spark: SparkSession, root: str, fields: list[str] | None = None) -> DataFrame:
    """Kept messages with key, position, timestamp and raw value."""
    return M.kept_messages(topic(spark, root), fields or ["id"])


def replay_duplicate_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per key: messages, distinct values, exact repeats, and first and last arrival."""
    k = kept(spark, root)
    return (k.groupBy("key").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("msg_value").alias("distinct_values"),
        F.min("kafka_ts").alias("first_ts"),
        F.max("kafka_ts").alias("last_ts"))
        .select("key", "messages", "distinct_values",
                (F.col("messages") - F.col("distinct_values")).alias("repeats"), "first_ts", "last_ts"))


def hot_profile_topk(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k keys with the most kept messages, exactly, with their share of all kept messages."""
    return topk.exact_top_keys(kept(spark, root).select("key"), "key", k)


def approx_hot_profiles(spark: SparkSession, root: str, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """Keys carrying at least ``support`` of kept messages, found with mergeable frequent-item summaries."""
    return topk.frequent_keys(kept(spark, root).select("key"), "key", support, error)


def approx_distinct_profiles(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct keys per UTC day, from HyperLogLog++ sketches."""
    k = kept(spark, root).select("key", "kafka_ts")
    day = F.date_from_unix_date(F.floor(F.unix_micros(F.col("kafka_ts")) / F.lit(86_400_000_000)).cast("int"))
    return (k.groupBy(day.alias("day"))
            .agg(F.approx_count_distinct("key", rsd).cast("double").alias("approx_distinct")))
