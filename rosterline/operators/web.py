"""Web request log operators: route classification, form binding and lookups.

The store's web application logs every request.  Writes are ``POST`` to
``/user/new`` (create), ``/user/{x}`` (update) and ``/user/{x}/delete``
(delete); lookups are ``GET /user/{x}``.  ``x`` addresses a row only when it
is a UUID in any case; the key is its lower-cased form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.functions.keys import time_uuid, uuid_key
from rosterline.operators.messages import NON_KEY_COLUMNS

EDITABLE_FIELDS = NON_KEY_COLUMNS

DELETE_PATH = r"^/user/([^/]*)/delete\z"
USER_PATH = r"^/user/([^/]*)\z"


def bound_value(form: Column, name: str) -> Column:
    """Value of the first form entry named exactly ``name``, else ''."""
    first = F.get(F.filter(form, lambda e: e["name"] == F.lit(name)), 0)
    return F.coalesce(first["value"], F.lit(""))


def bind_form(form: Column) -> list[Column]:
    """The 11 editable fields bound from a posted form; never null."""
    return [bound_value(form, f).alias(f) for f in EDITABLE_FIELDS]


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request id.  Logged copies of a request are identical rows, so
    ``distinct`` (a hash aggregate over the columns) keeps one of each."""
    return requests.distinct()


def classify_posts(posts: DataFrame) -> DataFrame:
    """Add ``action``, ``path_id``, ``key``, ``applied`` and ``reason`` to POST rows."""
    path = F.col("path")
    is_delete = path.rlike(DELETE_PATH)
    is_user = path.rlike(USER_PATH)
    path_id = (F.when(is_delete, F.regexp_extract(path, DELETE_PATH, 1))
               .when(is_user, F.regexp_extract(path, USER_PATH, 1)))
    action = (F.when(path == "/user/new", F.lit("create"))
              .when(is_delete, F.lit("delete"))
              .when(is_user, F.lit("update"))
              .otherwise(F.lit("unknown_route")))
    key = F.when(action.isin("update", "delete"), uuid_key(path_id))
    applied = (action == "create") | (action.isin("update", "delete") & key.isNotNull())
    reason = (F.when(applied, F.lit(None).cast("string"))
              .when(action == "unknown_route", F.lit("unknown_route"))
              .otherwise(F.lit("invalid_id")))
    return (posts.withColumn("action", action).withColumn("path_id", path_id)
            .withColumn("key", F.when(action == "create", time_uuid(F.col("received_at"), F.col("request_id")))
                        .otherwise(key))
            .withColumn("applied", applied).withColumn("reason", reason))


def web_writes(requests: DataFrame) -> DataFrame:
    """POST requests with their action, key, and bound form fields.

    Repeated copies of a request are not removed here: they produce identical
    changes, which the last-write-wins resolution absorbs.
    """
    posts = requests.filter(F.col("method") == "POST")
    return classify_posts(posts).select(
        "request_id", "received_at", "action", "key", "applied", "reason", *bind_form(F.col("form")))


def lookups(requests: DataFrame) -> DataFrame:
    """Distinct GET lookups of one profile, with the addressed ``key`` (null when invalid)."""
    gets = requests.filter((F.col("method") == "GET") & F.col("path").rlike(USER_PATH))
    x = F.regexp_extract(F.col("path"), USER_PATH, 1)
    return (distinct_requests(gets.filter(x != "new"))
            .select("request_id", "received_at", uuid_key(x).alias("key")))
