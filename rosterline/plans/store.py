"""Jobs over the keyed profile table and its web request log.

The table starts as ``profile_store``.  Stream writes come from kept topic
messages; web writes come from the request log.  All of them are resolved by
:func:`rosterline.operators.keyed.resolve_changes`, column by column, the
latest write winning and a write after a delete reviving the key.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.functions.keys import uuid_time, uuid_version
from rosterline.operators import history as H
from rosterline.operators import keyed as K
from rosterline.operators import web as W
from rosterline.operators.messages import NON_KEY_COLUMNS, TABLE_COLUMNS, kept_messages, STORED_FIELDS
from rosterline.session import checkpoint_root, fresh_location, remove_location
from rosterline.sources.tables import read_table, read_written
from rosterline.streaming.compaction import compact, read_compacted, start_snapshots
from rosterline.streaming.retention import DailySnapshots, change_day

_UUID_RE = "'^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$'"

# Web requests in DuckDB: distinct requests, their action, key and bound form.
_WEB_SQL = """
WITH req AS (SELECT DISTINCT ON (request_id) * FROM web_requests ORDER BY request_id),
posts AS (
    SELECT *,
        CASE WHEN path = '/user/new' THEN 'create'
             WHEN regexp_full_match(path, '/user/[^/]*/delete') THEN 'delete'
             WHEN regexp_full_match(path, '/user/[^/]*') THEN 'update'
             ELSE 'unknown_route' END AS action,
        CASE WHEN regexp_full_match(path, '/user/[^/]*/delete') THEN regexp_extract(path, '^/user/([^/]*)/delete$', 1)
             WHEN regexp_full_match(path, '/user/[^/]*') THEN regexp_extract(path, '^/user/([^/]*)$', 1) END AS path_id
    FROM req WHERE method = 'POST'),
tick AS (SELECT *, lpad(lower(hex(epoch_us(received_at) * 10 + 122192928000000000)), 15, '0') AS t_hex FROM posts),
writes AS (
    SELECT request_id, received_at, action,
        CASE WHEN action = 'create' THEN
                 substr(t_hex, 8, 8) || '-' || substr(t_hex, 4, 4) || '-1' || substr(t_hex, 1, 3) || '-' ||
                 lpad(lower(hex(((request_id >> 48) & 16383) | 32768)), 4, '0') || '-' ||
                 lpad(lower(hex(request_id & 281474976710655)), 12, '0')
             WHEN action IN ('update', 'delete') AND regexp_full_match(path_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
                 THEN lower(path_id) END AS key,
        form
    FROM tick),
bound AS (
    SELECT request_id, received_at, action, key, key IS NOT NULL AS applied,
        coalesce(list_filter(form, lambda e: e.name = 'firstname')[1].value, '') AS firstname,
        coalesce(list_filter(form, lambda e: e.name = 'lastname')[1].value, '') AS lastname,
        coalesce(list_filter(form, lambda e: e.name = 'gender')[1].value, '') AS gender,
        coalesce(list_filter(form, lambda e: e.name = 'prediction')[1].value, '') AS prediction,
        coalesce(list_filter(form, lambda e: e.name = 'address')[1].value, '') AS address,
        coalesce(list_filter(form, lambda e: e.name = 'postcode')[1].value, '') AS postcode,
        coalesce(list_filter(form, lambda e: e.name = 'email')[1].value, '') AS email,
        coalesce(list_filter(form, lambda e: e.name = 'username')[1].value, '') AS username,
        coalesce(list_filter(form, lambda e: e.name = 'registrationdate')[1].value, '') AS registrationdate,
        coalesce(list_filter(form, lambda e: e.name = 'phone')[1].value, '') AS phone,
        coalesce(list_filter(form, lambda e: e.name = 'picture')[1].value, '') AS picture
    FROM writes)
"""

# Kept topic messages in DuckDB with their key and stored fields.
_KEPT_SQL = """
, decoded AS (SELECT kafka_partition, kafka_offset, kafka_ts, try(decode(msg_value)) AS txt FROM topic_messages),
valid AS (SELECT *, CASE WHEN json_valid(txt) THEN txt END AS js FROM decoded),
parsed AS (SELECT *, CASE WHEN json_type(js) = 'OBJECT' THEN js END AS obj FROM valid),
kept AS (
    SELECT * FROM (
        SELECT kafka_partition, kafka_offset, kafka_ts,
               CASE WHEN regexp_full_match(json_extract_string(obj, '$.id'),
                    '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
                    THEN lower(json_extract_string(obj, '$.id')) END AS key,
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
        FROM parsed) WHERE key IS NOT NULL)
"""

_COLS = ", ".join(NON_KEY_COLUMNS)


def _resolve_sql(change_selects: str) -> str:
    """Per-column last write after the key's last delete, over a union of change rows."""
    per_col = ",\n".join(
        f"arg_max_null({c}, CASE WHEN w_{c} AND NOT is_delete THEN seq END) AS {c}, "
        f"max(CASE WHEN w_{c} AND NOT is_delete THEN seq END) AS at_{c}" for c in NON_KEY_COLUMNS)
    out = ",\n".join(f"CASE WHEN last_delete IS NULL OR at_{c} > last_delete THEN {c} END AS {c}"
                     for c in NON_KEY_COLUMNS)
    return f"""
, changes AS ({change_selects}),
seqd AS (SELECT *, row_number() OVER (ORDER BY tier, ts, src, major, minor) AS seq FROM changes),
state AS (
    SELECT id, max(CASE WHEN is_delete THEN seq END) AS last_delete,
           max(CASE WHEN NOT is_delete THEN seq END) AS last_write,
           {per_col}
    FROM seqd GROUP BY id)
SELECT id, {out}
FROM state WHERE last_write IS NOT NULL AND (last_delete IS NULL OR last_write > last_delete)
"""


def _select_change(source: str, tier: int, ts: str, src: int, major: str, minor: str, is_delete: str,
                   written: list[str], where: str = "") -> str:
    vals = ", ".join(f"{c if c in written else 'NULL'} AS {c}, {'true' if c in written else 'false'} AS w_{c}"
                     for c in NON_KEY_COLUMNS)
    return (f"SELECT {'key' if source != 'profile_store' else 'id'} AS id, {tier} AS tier, {ts} AS ts, "
            f"{src} AS src, {major} AS major, {minor} AS minor, {is_delete} AS is_delete, {vals} "
            f"FROM {source} {where}")


_STREAM_COLS = [c for c in NON_KEY_COLUMNS if c != "prediction"]
_BASE = _select_change("profile_store", 0, "NULL::TIMESTAMPTZ", 0, "0", "0", "false", NON_KEY_COLUMNS)
_MSGS = _select_change("kept", 1, "kafka_ts", 0, "kafka_partition", "kafka_offset", "false", _STREAM_COLS)
_UPDATES = _select_change("bound", 1, "received_at", 1, "0", "request_id", "false", NON_KEY_COLUMNS,
                          "WHERE applied AND action = 'update'")
_CREATES = _select_change("bound", 1, "received_at", 1, "0", "request_id", "false", NON_KEY_COLUMNS,
                          "WHERE applied AND action = 'create'")
_DELETES = _select_change("bound", 1, "received_at", 1, "0", "request_id", "true", [],
                          "WHERE applied AND action = 'delete'")

TABLE_SCAN_SQL = f"SELECT {', '.join(TABLE_COLUMNS)} FROM profile_store"

BIND_DEFAULTS_SQL = _WEB_SQL + f"""
SELECT b.request_id, {', '.join('b.' + c for c in NON_KEY_COLUMNS)}
FROM bound b JOIN req r USING (request_id) WHERE r.form IS NOT NULL
"""

TIME_UUID_SQL = _WEB_SQL + """
SELECT request_id, key AS id, received_at AS id_time, 1 AS version FROM bound WHERE action = 'create'
"""

ROW_INSERT_SQL = _WEB_SQL + f"""
SELECT {', '.join(TABLE_COLUMNS)} FROM profile_store
UNION ALL
SELECT key AS id, {_COLS} FROM bound WHERE action = 'create'
"""

ROW_DELETE_SQL = _WEB_SQL + f"""
SELECT {', '.join(TABLE_COLUMNS)} FROM profile_store
WHERE id NOT IN (SELECT key FROM bound WHERE applied AND action = 'delete')
"""

ROW_UPDATE_SQL = _WEB_SQL + _resolve_sql(f"{_BASE} UNION ALL {_UPDATES}")

LAST_WRITE_WINS_SQL = _WEB_SQL + _KEPT_SQL + _resolve_sql(f"{_MSGS} UNION ALL {_UPDATES} UNION ALL {_DELETES}")

PROFILE_STORE_REFRESH_SQL = _WEB_SQL + _KEPT_SQL + _resolve_sql(
    f"{_BASE} UNION ALL {_MSGS} UNION ALL {_CREATES} UNION ALL {_UPDATES} UNION ALL {_DELETES}")

TABLE_COMPACTION_SQL = f"""
WITH refreshed AS ({PROFILE_STORE_REFRESH_SQL}),
later AS ({_WEB_SQL}{_KEPT_SQL}, changes AS ({_MSGS} UNION ALL {_CREATES} UNION ALL {_UPDATES} UNION ALL {_DELETES})
    SELECT id, count(DISTINCT (ts, src, major, minor)) AS replayed
    FROM changes WHERE ts >= TIMESTAMPTZ '2026-06-08 00:00:00+00' GROUP BY id)
SELECT refreshed.*, coalesce(replayed, 0) AS replayed FROM refreshed LEFT JOIN later USING (id)
"""

STREAM_UPSERT_SINK_SQL = "WITH _x AS (SELECT 1)" + _KEPT_SQL + _resolve_sql(_MSGS)

PROFILE_STREAM_INGEST_SQL = "WITH _x AS (SELECT 1)" + _KEPT_SQL + _resolve_sql(f"{_BASE} UNION ALL {_MSGS}")

WEB_WRITE_AUDIT_SQL = """
WITH req AS (SELECT DISTINCT ON (request_id) * FROM web_requests ORDER BY request_id),
posts AS (
    SELECT *,
        CASE WHEN path = '/user/new' THEN 'create'
             WHEN regexp_full_match(path, '/user/[^/]*/delete') THEN 'delete'
             WHEN regexp_full_match(path, '/user/[^/]*') THEN 'update'
             ELSE 'unknown_route' END AS action,
        CASE WHEN regexp_full_match(path, '/user/[^/]*/delete') THEN regexp_extract(path, '^/user/([^/]*)/delete$', 1)
             WHEN regexp_full_match(path, '/user/[^/]*') THEN regexp_extract(path, '^/user/([^/]*)$', 1) END AS path_id
    FROM req WHERE method = 'POST'),
keyed AS (
    SELECT *, CASE WHEN action IN ('update', 'delete') AND
                   regexp_full_match(path_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
                   THEN lower(path_id) END AS key
    FROM posts),
entries AS (
    SELECT request_id, e.name AS name, row_number() OVER (PARTITION BY request_id, e.name ORDER BY i) AS occurrence
    FROM (SELECT request_id, unnest(form) AS e, generate_subscripts(form, 1) AS i FROM keyed))
SELECT k.request_id, k.action, k.key,
       k.action = 'create' OR k.key IS NOT NULL AS applied,
       CASE WHEN k.action = 'create' OR k.key IS NOT NULL THEN NULL
            WHEN k.action = 'unknown_route' THEN 'unknown_route' ELSE 'invalid_id' END AS reason,
       CAST(coalesce(sum(CASE WHEN e.name NOT IN ('firstname', 'lastname', 'gender', 'prediction', 'address',
            'postcode', 'email', 'username', 'registrationdate', 'phone', 'picture') THEN 1 ELSE 0 END), 0) AS INTEGER)
            AS unknown_fields,
       CAST(coalesce(sum(CASE WHEN e.occurrence > 1 THEN 1 ELSE 0 END), 0) AS INTEGER) AS repeated_fields
FROM keyed k LEFT JOIN entries e USING (request_id)
GROUP BY k.request_id, k.action, k.key
"""

POINT_LOOKUP_SQL = f"""
WITH req AS (SELECT DISTINCT ON (request_id) * FROM web_requests ORDER BY request_id),
gets AS (
    SELECT request_id, regexp_extract(path, '^/user/([^/]*)$', 1) AS x FROM req
    WHERE method = 'GET' AND regexp_full_match(path, '/user/[^/]*')),
looked AS (
    SELECT request_id, CASE WHEN regexp_full_match(x, '[0-9a-fA-F]{{8}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{12}}')
                             THEN lower(x) END AS key
    FROM gets WHERE x <> 'new')
SELECT l.request_id, s.id IS NOT NULL AS found, {', '.join('s.' + c for c in TABLE_COLUMNS)}
FROM looked l LEFT JOIN profile_store s ON s.id = l.key
"""


def _store(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "profile_store", TABLE_COLUMNS)


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "web_requests", ["request_id", "received_at", "method", "path", "form"])


def _writes(spark: SparkSession, root: str) -> DataFrame:
    return W.web_writes(_requests(spark, root))


def _message_changes(spark: SparkSession, root: str) -> DataFrame:
    topic = read_table(spark, root, "topic_messages", ["kafka_partition", "kafka_offset", "kafka_ts", "msg_value"])
    return K.message_changes(kept_messages(topic, STORED_FIELDS))


def table_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every row and all 12 columns of the keyed profile table, in no order."""
    return _store(spark, root)


def bind_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Each posted form conformed to the 11 editable fields: unknown names ignored, absent fields ''."""
    posts = _requests(spark, root).filter((F.col("method") == "POST") & F.col("form").isNotNull())
    return W.distinct_requests(posts).select("request_id", *W.bind_form(F.col("form")))


def time_uuid(spark: SparkSession, root: str) -> DataFrame:
    """A version-1 time-based key for each create request, with its decoded time and version."""
    creates = W.distinct_requests(_writes(spark, root).filter(F.col("action") == "create"))
    return creates.select("request_id", F.col("key").alias("id"), uuid_time(F.col("key")).alias("id_time"),
                          uuid_version(F.col("key")).alias("version"))


def row_insert(spark: SparkSession, root: str) -> DataFrame:
    """The table plus one row under a fresh time-based key per create request."""
    creates = W.distinct_requests(_writes(spark, root).filter(F.col("action") == "create"))
    return _store(spark, root).unionByName(creates.select(F.col("key").alias("id"), *NON_KEY_COLUMNS))


def row_update(spark: SparkSession, root: str) -> DataFrame:
    """The table after update requests overwrite all 11 columns; unknown keys are inserted."""
    updates = _writes(spark, root).filter(F.col("action") == "update")
    return K.resolve_changes(K.base_changes(_store(spark, root)).unionByName(K.request_changes(updates)))


def row_delete(spark: SparkSession, root: str) -> DataFrame:
    """The table without the rows addressed by delete requests."""
    deleted = (_writes(spark, root).filter((F.col("action") == "delete") & F.col("applied"))
               .select(F.col("key").alias("id")).distinct())
    return _store(spark, root).join(deleted, "id", "left_anti")


def last_write_wins(spark: SparkSession, root: str) -> DataFrame:
    """Stream writes, updates and deletes resolved per column over an empty table."""
    writes = _writes(spark, root).filter(F.col("action").isin("update", "delete"))
    return K.resolve_changes(_message_changes(spark, root).unionByName(K.request_changes(writes)))


def refresh_changes(spark: SparkSession, root: str) -> DataFrame:
    """The full change log of the table: starting rows, stream writes and all web writes."""
    return (K.base_changes(_store(spark, root))
            .unionByName(_message_changes(spark, root))
            .unionByName(K.request_changes(_writes(spark, root))))


def profile_store_refresh(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Bring the table up to date with all stream and web writes; writes the refreshed table.

    Web writes whose path id is not a UUID are written to a rejects table
    beside it.  Returns the refreshed table as read back from storage.
    """
    location = output or fresh_location(spark, "profile_store_refresh")
    K.resolve_changes(refresh_changes(spark, root)).write.mode("overwrite").parquet(f"{location}/table")
    (W.distinct_requests(_writes(spark, root).filter(~F.col("applied")))
     .select("request_id", "received_at", "action", "reason")
     .write.mode("overwrite").parquet(f"{location}/rejected_writes"))
    return spark.read.parquet(f"{location}/table")


def table_compaction(spark: SparkSession, root: str, day: str = "2026-06-07", location: str | None = None) -> DataFrame:
    """Log a micro-batch of changes per UTC day, fold those up to ``day`` into a snapshot, and read the table.

    Returns the refreshed table and, per key, how many changes of later days the read had to replay.
    """
    base = location or fresh_location(spark, "table_compaction")
    changes = _message_changes(spark, root).unionByName(K.request_changes(_writes(spark, root)))
    (changes.withColumn("batch_id", F.unix_date(F.col("ord.ts").cast("date")))
     .write.partitionBy("batch_id").parquet(f"{base}/log"))
    start_snapshots(_store(spark, root), base)
    compact(spark, base, f"{base}/log", (date.fromisoformat(day) - date(1970, 1, 1)).days)
    return read_compacted(spark, base, f"{base}/log")


_STATE_COLS = ", ".join(
    f"arg_max_null({c}, CASE WHEN w_{c} AND NOT is_delete THEN seq END) AS {c}, "
    f"max(CASE WHEN w_{c} AND NOT is_delete THEN seq END) AS at_{c}" for c in NON_KEY_COLUMNS)

#: The table's row after each instant, from all changes up to it; neighbours that are equal make one version.
PROFILE_HISTORY_SQL = _WEB_SQL + _KEPT_SQL + f"""
, changes AS ({_BASE} UNION ALL {_MSGS} UNION ALL {_CREATES} UNION ALL {_UPDATES} UNION ALL {_DELETES}),
seqd AS (SELECT *, row_number() OVER (ORDER BY tier, ts, src, major, minor) AS seq FROM changes),
instants AS (SELECT id, ts, max(seq) AS upto FROM seqd GROUP BY id, ts),
state AS (
    SELECT i.id, i.ts, i.upto, max(CASE WHEN is_delete THEN seq END) AS last_delete,
           max(CASE WHEN NOT is_delete THEN seq END) AS last_write, {_STATE_COLS}
    FROM instants i JOIN seqd c ON c.id = i.id AND c.seq <= i.upto GROUP BY i.id, i.ts, i.upto),
after AS (
    SELECT id, ts, upto, CASE WHEN last_write > coalesce(last_delete, 0) THEN struct_pack(
        {', '.join(f"{c} := CASE WHEN at_{c} > coalesce(last_delete, 0) THEN {c} END" for c in NON_KEY_COLUMNS)}) END AS r
    FROM state),
turned AS (SELECT * FROM after QUALIFY r IS DISTINCT FROM lag(r) OVER (PARTITION BY id ORDER BY upto)),
periods AS (SELECT *, lead(ts) OVER (PARTITION BY id ORDER BY upto) AS until FROM turned)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY upto) AS INTEGER) AS version, ts AS valid_from, until AS valid_to,
       {', '.join(f"r.{c} AS {c}" for c in NON_KEY_COLUMNS)}
FROM periods WHERE r IS NOT NULL
"""


#: The refreshed table as of the end of each of the last three days with changes.
SNAPSHOT_RETENTION_SQL = _WEB_SQL + _KEPT_SQL + f"""
, changes AS ({_BASE} UNION ALL {_MSGS} UNION ALL {_CREATES} UNION ALL {_UPDATES} UNION ALL {_DELETES}),
seqd AS (SELECT *, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS changed, row_number() OVER (ORDER BY tier, ts, src, major, minor) AS seq FROM changes),
days AS (SELECT DISTINCT changed AS day FROM seqd WHERE tier = 1 ORDER BY day DESC LIMIT 3),
state AS (
    SELECT day, id, coalesce(max(CASE WHEN is_delete THEN seq END), 0) AS last_delete,
           max(CASE WHEN NOT is_delete THEN seq END) AS last_write, {_STATE_COLS}
    FROM days JOIN seqd ON tier = 0 OR changed <= day GROUP BY day, id)
SELECT day, id, {', '.join(f"CASE WHEN at_{c} > last_delete THEN {c} END AS {c}" for c in NON_KEY_COLUMNS)}
FROM state WHERE last_write > last_delete
"""


def snapshot_retention(spark: SparkSession, root: str, keep: int = 3, location: str | None = None) -> DataFrame:
    """The refreshed table as of the end of each of its last ``keep`` days with changes.

    Each day's changes are delivered as one micro-batch.  Snapshots and batches
    that no readable day needs are deleted on the way, so that at most ``keep``
    snapshots and the starting rows are stored at any time.
    """
    changes = fresh_location(spark, "daily_changes")
    (_message_changes(spark, root).unionByName(K.request_changes(_writes(spark, root)))
     .withColumn("day", change_day(F.col("ord"))).write.partitionBy("day").parquet(changes))
    log = read_written(spark, changes, f"{K.CHANGE_SCHEMA}, day int")
    table = DailySnapshots(spark, location or fresh_location(spark, "daily_snapshots"), _store(spark, root), keep)
    for row in log.select("day").distinct().orderBy("day").collect():
        table.deliver(log.where(F.col("day") == row.day).drop("day"))
        table.clean_up(grace=0)  # nobody else reads this run's folders yet
    remove_location(spark, changes)
    return table.read()


def profile_history(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Every version of each profile with its period, written as a table.

    ``valid_from`` is null for a row of the starting table and ``valid_to`` for
    one that still holds; those are the rows of the refreshed table.
    """
    base = location or fresh_location(spark, "profile_history")
    for name, rows in (("changes", lambda: refresh_changes(spark, root)),
                       ("turning_points", lambda: H.turning_points(spark.read.parquet(f"{base}/changes"))),
                       ("versions", lambda: H.versions(spark.read.parquet(f"{base}/turning_points")))):
        rows().write.mode("overwrite").parquet(f"{base}/{name}")
    return spark.read.parquet(f"{base}/versions")


def web_write_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every logged web write classified as applied or ignored, with form-field anomalies counted."""
    posts = W.distinct_requests(_requests(spark, root).filter(F.col("method") == "POST"))
    classified = W.classify_posts(posts)
    names = F.transform(F.coalesce(F.col("form"), F.array()), lambda e: e["name"])
    editable = F.array(*[F.lit(f) for f in W.EDITABLE_FIELDS])
    unknown = F.size(F.filter(names, lambda n: ~F.array_contains(editable, n)))
    # An entry repeats a name when that name already occurred at a lower index.
    repeated = F.size(F.filter(names, lambda n, i: F.array_position(names, n) < i + 1))
    return classified.select(
        "request_id", "action",
        F.when(F.col("action") == "create", F.lit(None).cast("string")).otherwise(F.col("key")).alias("key"),
        "applied", "reason", unknown.cast("int").alias("unknown_fields"),
        repeated.cast("int").alias("repeated_fields"))


def point_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each logged lookup answered against the table: the row, or not found."""
    looked = W.lookups(_requests(spark, root))
    store = _store(spark, root)
    joined = looked.join(store, looked["key"] == store["id"], "left")
    return joined.select("request_id", F.col("id").isNotNull().alias("found"), *[store[c] for c in TABLE_COLUMNS])


def store_change_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per key, how the refreshed table differs from the starting one, and which columns changed."""
    before = _store(spark, root)
    after = K.resolve_changes(refresh_changes(spark, root))
    b = before.select("id", *[F.col(c).alias(f"b_{c}") for c in NON_KEY_COLUMNS], F.lit(True).alias("_in_b"))
    a = after.select("id", *[F.col(c).alias(f"a_{c}") for c in NON_KEY_COLUMNS], F.lit(True).alias("_in_a"))
    j = b.join(a, "id", "full_outer")
    diffs = F.array_compact(F.array(*[
        F.when(~F.col(f"b_{c}").eqNullSafe(F.col(f"a_{c}")), F.lit(c)) for c in NON_KEY_COLUMNS]))
    all_cols = F.array(*[F.lit(c) for c in NON_KEY_COLUMNS])
    change = (F.when(F.col("_in_a").isNull(), F.lit("deleted"))
              .when(F.col("_in_b").isNull(), F.lit("inserted"))
              .when(F.size(diffs) > 0, F.lit("updated"))
              .otherwise(F.lit("unchanged")))
    cols = F.when(change.isin("inserted", "deleted"), all_cols).otherwise(diffs)
    return j.select("id", change.alias("change"), cols.alias("changed_columns"))


WEB_LOOKUP_ANSWERS_SQL = _WEB_SQL + _KEPT_SQL + f"""
, changes AS ({_BASE} UNION ALL {_MSGS} UNION ALL {_CREATES} UNION ALL {_UPDATES} UNION ALL {_DELETES}),
gets AS (
    SELECT request_id, received_at, regexp_extract(path, '^/user/([^/]*)$', 1) AS x FROM req
    WHERE method = 'GET' AND regexp_full_match(path, '/user/[^/]*')),
looked AS (
    SELECT request_id, received_at,
           CASE WHEN regexp_full_match(x, '[0-9a-fA-F]{{8}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{12}}')
                THEN lower(x) END AS key
    FROM gets WHERE x <> 'new'),
events AS (
    SELECT id, tier, ts, src, major, minor, is_delete, false AS probe, NULL::BIGINT AS probe_id,
           {', '.join(f'{c}, w_{c}' for c in NON_KEY_COLUMNS)} FROM changes
    UNION ALL
    SELECT key AS id, 1, received_at, 1, 0, request_id, false, true, request_id,
           {', '.join(f'NULL, false' for c in NON_KEY_COLUMNS)} FROM looked),
seqd AS (SELECT *, row_number() OVER (ORDER BY tier, ts, src, major, minor, probe) AS seq FROM events),
pairs AS (
    SELECT p.probe_id, c.*
    FROM seqd p JOIN seqd c ON c.id = p.id AND c.seq < p.seq AND NOT c.probe
    WHERE p.probe),
state AS (
    SELECT probe_id, id, max(CASE WHEN is_delete THEN seq END) AS last_delete,
           max(CASE WHEN NOT is_delete THEN seq END) AS last_write,
           {', '.join(f'arg_max_null({c}, CASE WHEN w_{c} AND NOT is_delete THEN seq END) AS {c}, max(CASE WHEN w_{c} AND NOT is_delete THEN seq END) AS at_{c}' for c in NON_KEY_COLUMNS)}
    FROM pairs GROUP BY probe_id, id),
answer AS (
    SELECT probe_id, id, last_write IS NOT NULL AND (last_delete IS NULL OR last_write > last_delete) AS live,
           {', '.join(f'CASE WHEN last_delete IS NULL OR at_{c} > last_delete THEN {c} END AS {c}' for c in NON_KEY_COLUMNS)}
    FROM state)
SELECT l.request_id, coalesce(a.live, false) AS found, CASE WHEN a.live THEN a.id END AS id,
       {', '.join(f'CASE WHEN a.live THEN a.{c} END AS {c}' for c in NON_KEY_COLUMNS)}
FROM looked l LEFT JOIN answer a ON a.probe_id = l.request_id
"""


def web_lookup_answers(spark: SparkSession, root: str, bucket_minutes: int = 1) -> DataFrame:
    """Every logged lookup answered as the table stood at that moment: the live row, or not found.

    ``bucket_minutes`` trades the per-key window over bucket summaries (longer
    for small buckets) against the replay inside one bucket (longer for large
    buckets); for a key with very many changes small buckets keep both short.
    """
    looked = W.lookups(_requests(spark, root))
    probes = looked.select(F.col("request_id").alias("probe_id"), F.col("key").alias("id"),
                           K.order_key(K.CHANGE_TIER, F.col("received_at"), K.SOURCE_REQUEST, F.lit(0),
                                       F.col("request_id")).alias("ord"))
    checkpoint_root(spark)
    # The log feeds both the bucket summaries and the in-bucket replay; checkpointing
    # it parses the topic once and cuts the lineage.
    log = refresh_changes(spark, root).checkpoint()
    answers = K.state_as_of(log, probes, bucket_minutes * 60_000_000)
    return answers.select(F.col("probe_id").alias("request_id"), "found", *TABLE_COLUMNS)


STORE_CHANGE_SUMMARY_SQL = f"""
SELECT coalesce(a.id, b.id) AS id,
       CASE WHEN b.id IS NULL THEN 'inserted' WHEN a.id IS NULL THEN 'deleted'
            WHEN {' OR '.join(f'a.{c} IS DISTINCT FROM b.{c}' for c in NON_KEY_COLUMNS)} THEN 'updated'
            ELSE 'unchanged' END AS change,
       CASE WHEN a.id IS NULL OR b.id IS NULL THEN [{', '.join(f"'{c}'" for c in NON_KEY_COLUMNS)}]
            ELSE list_filter([{', '.join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in NON_KEY_COLUMNS)}],
                             lambda x: x IS NOT NULL) END AS changed_columns
FROM ({PROFILE_STORE_REFRESH_SQL}) a FULL OUTER JOIN profile_store b ON a.id = b.id
"""
