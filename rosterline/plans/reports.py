"""Health reports over the profile data: how complete the table is and how the topic behaves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.operators import keyed as K
from rosterline.operators import messages as M
from rosterline.operators.messages import NON_KEY_COLUMNS
from rosterline.plans.store import PROFILE_STORE_REFRESH_SQL, refresh_changes
from rosterline.sources.tables import read_table

PROFILE_COMPLETENESS_REPORT_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls,
           count(*) FILTER (WHERE {c} = '') AS empties,
           count(*) FILTER (WHERE {c} <> '' AND {c} <> trim({c})) AS padded
        FROM ({PROFILE_STORE_REFRESH_SQL}) t""" for c in NON_KEY_COLUMNS) + ")"

TOPIC_HEALTH_REPORT_SQL = r"""
WITH decoded AS (SELECT kafka_ts, try(decode(msg_value)) AS txt FROM topic_messages),
valid AS (SELECT *, CASE WHEN json_valid(txt) THEN txt END AS js FROM decoded),
parsed AS (SELECT *, CASE WHEN json_type(js) = 'OBJECT' THEN js END AS obj FROM valid),
keyed AS (
    SELECT kafka_ts,
           CASE WHEN regexp_full_match(json_extract_string(obj, '$.id'),
                '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
                THEN lower(json_extract_string(obj, '$.id')) END AS key
    FROM parsed)
SELECT to_timestamp(floor(epoch(kafka_ts) / 3600) * 3600) AS hour, count(*) AS messages, count(key) AS kept,
       count(*) - count(key) AS rejected, count(DISTINCT key) AS keys
FROM keyed GROUP BY 1
"""


def profile_completeness_report(spark: SparkSession, root: str) -> DataFrame:
    """Per column of the refreshed table: rows, nulls, empty strings and values with outer blanks.

    One aggregate pass over the table; the single result row is unpivoted to
    one row per column.
    """
    table = K.resolve_changes(refresh_changes(spark, root))
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in NON_KEY_COLUMNS:
        v = F.col(c)
        aggs += [F.sum(v.isNull().cast("long")).alias(f"{c}__nulls"),
                 F.sum((v == "").cast("long")).alias(f"{c}__empties"),
                 F.sum(((v != "") & (v != F.trim(v))).cast("long")).alias(f"{c}__padded")]
    one = table.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("rows"),
                 F.coalesce(F.col(f"{c}__nulls"), F.lit(0)).alias("nulls"),
                 F.coalesce(F.col(f"{c}__empties"), F.lit(0)).alias("empties"),
                 F.coalesce(F.col(f"{c}__padded"), F.lit(0)).alias("padded")) for c in NON_KEY_COLUMNS]))
    return one.select(rows.alias("r")).select("r.*")


def topic_health_report(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC hour of broker time: messages, kept and rejected by the storage path, distinct keys."""
    topic = read_table(spark, root, "topic_messages", ["kafka_partition", "kafka_offset", "kafka_ts", "msg_value"])
    classified = M.classify_messages(topic, ["id"], ["kafka_ts", "msg_value"])
    hour = F.timestamp_seconds(F.floor(F.unix_seconds(F.col("kafka_ts")) / 3600) * 3600)
    return classified.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("key").alias("kept"),
        (F.count(F.lit(1)) - F.count("key")).alias("rejected"),
        F.count_distinct("key").alias("keys"))


DUPLICATE_CONTACT_REPORT_SQL = f"""
WITH t AS ({PROFILE_STORE_REFRESH_SQL}),
contacts AS (
    SELECT 'email' AS kind, lower(trim(email)) AS value, id FROM t WHERE trim(coalesce(email, '')) <> ''
    UNION ALL
    SELECT 'phone' AS kind, regexp_replace(phone, '[^0-9]', '', 'g') AS value, id FROM t
    WHERE regexp_replace(coalesce(phone, ''), '[^0-9]', '', 'g') <> ''),
shared AS (SELECT kind, value, count(*) AS profiles FROM contacts GROUP BY kind, value HAVING count(*) > 1)
SELECT c.kind, c.value, c.id, s.profiles FROM contacts c JOIN shared s USING (kind, value)
"""


def duplicate_contact_report(spark: SparkSession, root: str) -> DataFrame:
    """Profiles of the refreshed table that share an email (case and outer blanks ignored) or a phone
    number (digits only) with another profile: one row per (kind, value, id) with the number sharing it.

    Counts come from a partial-aggregating ``groupBy`` joined back to the rows,
    so a value shared by very many profiles never gathers them into one list.
    """
    table = K.resolve_changes(refresh_changes(spark, root))
    email = table.select(F.lit("email").alias("kind"), F.lower(F.trim("email")).alias("value"), "id") \
        .filter(F.col("value") != "")
    phone = table.select(F.lit("phone").alias("kind"), F.regexp_replace("phone", "[^0-9]", "").alias("value"), "id") \
        .filter(F.col("value") != "")
    contacts = email.unionByName(phone)
    shared = contacts.groupBy("kind", "value").agg(F.count(F.lit(1)).alias("profiles")).filter(F.col("profiles") > 1)
    return contacts.join(shared, ["kind", "value"]).select("kind", "value", "id", "profiles")
