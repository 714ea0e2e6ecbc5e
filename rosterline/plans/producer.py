"""Jobs over fetched profile-service responses: accept or reject, flatten, encode, publish."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.operators import producer as P
from rosterline.operators.messages import MESSAGE_FIELDS
from rosterline.session import fresh_location
from rosterline.sources.tables import read_table, read_written
from rosterline.streaming.producer import run_producer

# First result of each distinct fetch in DuckDB (JSON compared by parsed value).
API_PROFILE_SOURCE_SQL = """
WITH r AS (SELECT DISTINCT ON (fetch_id) * FROM api_responses ORDER BY fetch_id),
j AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS js FROM r),
o AS (SELECT *, CASE WHEN json_type(js) = 'OBJECT' AND json_type(js, '$.results') = 'ARRAY' THEN js END AS obj FROM j)
SELECT fetch_id, fetched_at, http_status,
       CAST(json_array_length(obj, '$.results') AS INTEGER) AS n_results,
       CASE WHEN http_status = 200 THEN json_extract(obj, '$.results[0]')::VARCHAR END AS first_result
FROM o
"""

_CHECKED_SQL = """
WITH r AS (SELECT DISTINCT ON (fetch_id) * FROM api_responses ORDER BY fetch_id),
j AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS js FROM r),
o AS (SELECT *, CASE WHEN json_type(js) = 'OBJECT' THEN js END AS obj FROM j),
f AS (SELECT *, CASE WHEN json_type(obj, '$.results') = 'ARRAY' AND json_array_length(obj, '$.results') > 0
                     THEN json_extract(obj, '$.results[0]') END AS p FROM o),
c AS (
    SELECT *,
        CASE WHEN http_status <> 200 OR body IS NULL THEN 'http_error'
             WHEN obj IS NULL THEN 'bad_json'
             WHEN p IS NULL THEN 'no_result'
             WHEN coalesce(json_type(p, '$.login.uuid'), 'NULL') = 'NULL'
               OR coalesce(json_type(p, '$.name.first'), 'NULL') = 'NULL'
               OR coalesce(json_type(p, '$.name.last'), 'NULL') = 'NULL'
               OR coalesce(json_type(p, '$.gender'), 'NULL') = 'NULL'
               OR coalesce(json_type(p, '$.location.street.number'), 'NULL') = 'NULL'
               OR coalesce(json_type(p, '$.location.street.name'), 'NULL') = 'NULL'
               OR coalesce(json_type(p, '$.location.city'), 'NULL') = 'NULL'
               OR coalesce(json_type(p, '$.location.state'), 'NULL') = 'NULL'
               OR coalesce(json_type(p, '$.location.country'), 'NULL') = 'NULL'
               OR coalesce(json_type(p, '$.location.postcode'), 'NULL') = 'NULL'
               OR coalesce(json_type(p, '$.email'), 'NULL') = 'NULL'
               OR coalesce(json_type(p, '$.login.username'), 'NULL') = 'NULL'
               OR coalesce(json_type(p, '$.dob.date'), 'NULL') = 'NULL'
               OR coalesce(json_type(p, '$.registered.date'), 'NULL') = 'NULL'
               OR coalesce(json_type(p, '$.phone'), 'NULL') = 'NULL'
               OR coalesce(json_type(p, '$.picture.medium'), 'NULL') = 'NULL' THEN 'missing_field'
        END AS reason
    FROM f)
"""

SKIP_BAD_RECORDS_SQL = _CHECKED_SQL + "SELECT fetch_id, reason IS NULL AS accepted, reason FROM c"

_FLAT_SELECT = """
SELECT fetch_id,
    json_extract_string(p, '$.login.uuid') AS id,
    json_extract_string(p, '$.name.first') AS firstname,
    json_extract_string(p, '$.name.last') AS lastname,
    json_extract_string(p, '$.gender') AS gender,
    json_extract_string(p, '$.location.street.number') || ' ' || json_extract_string(p, '$.location.street.name') ||
        json_extract_string(p, '$.location.city') || ', ' || json_extract_string(p, '$.location.state') || ', ' ||
        json_extract_string(p, '$.location.country') AS address,
    json_extract_string(p, '$.location.postcode') AS postcode,
    json_extract_string(p, '$.email') AS email,
    json_extract_string(p, '$.login.username') AS username,
    json_extract_string(p, '$.dob.date') AS dob,
    json_extract_string(p, '$.registered.date') AS registrationdate,
    json_extract_string(p, '$.phone') AS phone,
    json_extract_string(p, '$.picture.medium') AS picture
FROM c WHERE reason IS NULL
"""

PROFILE_FLATTEN_SQL = _CHECKED_SQL + _FLAT_SELECT

ADDRESS_FORMAT_SQL = """
WITH r AS (SELECT DISTINCT ON (fetch_id) * FROM api_responses ORDER BY fetch_id),
j AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS js FROM r),
o AS (SELECT *, CASE WHEN json_type(js) = 'OBJECT' AND json_type(js, '$.results') = 'ARRAY' THEN js END AS obj FROM j),
f AS (SELECT fetch_id, json_extract(obj, '$.results[0].location') AS loc FROM o WHERE http_status = 200)
SELECT fetch_id,
    json_extract_string(loc, '$.street.number') || ' ' || json_extract_string(loc, '$.street.name') ||
        json_extract_string(loc, '$.city') || ', ' || json_extract_string(loc, '$.state') || ', ' ||
        json_extract_string(loc, '$.country') AS address
FROM f WHERE loc IS NOT NULL AND json_type(loc) = 'OBJECT'
"""

# Message values compared as parsed JSON: the flat profile with postcode in its JSON type.
PROFILE_PRODUCER_RUN_SQL = _CHECKED_SQL + """
, flat AS (""" + _FLAT_SELECT + """)
SELECT f.fetch_id, encode(json_object(
    'id', id, 'firstname', firstname, 'lastname', lastname, 'gender', gender, 'address', address,
    'postcode', json_extract(c.p, '$.location.postcode'), 'email', email, 'username', username, 'dob', dob,
    'registrationdate', registrationdate, 'phone', phone, 'picture', picture)::VARCHAR) AS msg_value
FROM flat f JOIN c USING (fetch_id)
"""

JSON_ENCODE_SQL = _CHECKED_SQL + """
, flat AS (""" + _FLAT_SELECT + """)
SELECT fetch_id, encode(json_object(
    'id', id, 'firstname', firstname, 'lastname', lastname, 'gender', gender, 'address', address,
    'postcode', postcode, 'email', email, 'username', username, 'dob', dob,
    'registrationdate', registrationdate, 'phone', phone, 'picture', picture)::VARCHAR) AS msg_value
FROM flat
"""


def _responses(spark: SparkSession, root: str) -> DataFrame:
    """Distinct fetches.  Logged rows sharing a fetch_id are identical copies, so
    ``distinct`` (a hash aggregate) gives one row per fetch_id."""
    return read_table(spark, root, "api_responses").distinct()


def checked_responses(spark: SparkSession, root: str) -> DataFrame:
    return P.parse_responses(_responses(spark, root))


def api_profile_source(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct fetch with its result count and first result as JSON text."""
    return checked_responses(spark, root).select("fetch_id", "fetched_at", "http_status", "n_results", "first_result")


def skip_bad_records(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Accept or reject each distinct fetch with the first applicable reason.

    Rejected fetches are written with their body and reason to a quarantine table.
    """
    checked = checked_responses(spark, root)
    location = quarantine or fresh_location(spark, "fetch_checks")
    # One pass writes every decision; the accepted=false partition is the quarantine,
    # holding the body and reason of each rejected fetch.
    (checked.select("fetch_id", "fetched_at", "http_status",
                    F.when(F.col("reason").isNotNull(), F.col("body")).alias("body"), "reason",
                    F.col("reason").isNull().alias("accepted"))
     .write.mode("overwrite").partitionBy("accepted").parquet(location))
    return read_written(spark, location, "fetch_id long, reason string, accepted boolean").select("fetch_id", "accepted", "reason")


def _flat(spark: SparkSession, root: str, sep: str = "") -> DataFrame:
    accepted = checked_responses(spark, root).filter(F.col("reason").isNull())
    return P.flatten_profiles(accepted, sep)


def profile_flatten(spark: SparkSession, root: str) -> DataFrame:
    """The 12 flat profile fields of each accepted fetch, verbatim."""
    return _flat(spark, root).select("fetch_id", *MESSAGE_FIELDS)


def address_format(spark: SparkSession, root: str, sep: str = "") -> DataFrame:
    """One-line address of each first result that has a location; null when a part is missing."""
    checked = checked_responses(spark, root).filter(F.col("profile.location").isNotNull())
    loc = F.col("profile.location")
    from rosterline.functions.address import one_line_address
    return checked.select("fetch_id", one_line_address(loc["street"]["number"], loc["street"]["name"], loc["city"],
                                                       loc["state"], loc["country"], sep).alias("address"))


def json_encode(spark: SparkSession, root: str) -> DataFrame:
    """Each flat profile as UTF-8 JSON bytes, every field as text and nulls kept."""
    flat = _flat(spark, root)
    return flat.select("fetch_id", P.encode_message(flat, typed_postcode=False).alias("msg_value"))


def topic_publish(spark: SparkSession, root: str, topic: str | None = None) -> DataFrame:
    """Append one keyless message per flat profile to the topic folder and return what was written."""
    location = topic or fresh_location(spark, "topic")
    flat = _flat(spark, root)
    (flat.select(F.lit(None).cast("binary").alias("msg_key"), P.encode_message(flat, typed_postcode=False).alias("msg_value"))
     .write.mode("append").parquet(location))
    return spark.read.parquet(location).select("msg_key", "msg_value")


def profile_producer_run(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Drain the fetched responses as a stream into the topic folder, quarantining bad fetches."""
    base = location or fresh_location(spark, "producer")
    run_producer(spark, root, f"{base}/topic", f"{base}/quarantine", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/topic").select("fetch_id", "msg_value")


def stream_bounded_run(spark: SparkSession, root: str, budget_seconds: float | None = 60,
                       location: str | None = None, max_files: int = 100) -> DataFrame:
    """Run the producer for a time budget, or until the input is drained when the budget is None, then stop.

    Each micro-batch takes at most ``max_files`` input files, so a run that its
    budget ends has committed some of them, and the next run with the same
    ``location`` goes on from there.
    """
    base = location or fresh_location(spark, "producer")
    run_producer(spark, root, f"{base}/topic", f"{base}/quarantine", f"{base}/checkpoint", budget_seconds, max_files)
    return read_written(spark, f"{base}/topic", "fetch_id long, msg_value binary").select("fetch_id", "msg_value")


TOPIC_PUBLISH_SQL = f"SELECT NULL::BLOB AS msg_key, msg_value FROM ({JSON_ENCODE_SQL})"
