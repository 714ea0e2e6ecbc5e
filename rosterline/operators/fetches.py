"""Bring landed pictures up to date from repeated fetches, in whatever order they arrive.

Each fetch is a state of its URL by itself, and states fold into one.  The
latest good fetch gives the picture and the latest fetch the error, so a failed
fetch never replaces a good picture, and neither does an older one that lands
late.  Folding is partial within tasks, so a URL with very many fetches is
reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.sources.images import picture_format, picture_key, read_pictures

#: Order of fetches made at the same instant: the landed picture table first, then single attempts.
LANDED, ATTEMPT = 0, 1
PICTURE = ["fetched_at", "format", "height", "width", "content"]


def landed_fetches(files: DataFrame) -> DataFrame:
    """Rows of the landed picture table as fetches."""
    return files.select("url", "fetched_at", F.lit(LANDED).alias("source"), F.lit(0).cast("long").alias("attempt_id"), "http_status", "content")


def attempted_fetches(attempts: DataFrame) -> DataFrame:
    """Single fetch attempts as fetches."""
    return attempts.select("url", "fetched_at", F.lit(ATTEMPT).alias("source"), "attempt_id", "http_status", "content")


def fetch_order() -> Column:
    """What fetches of one URL are ordered by."""
    return F.struct("fetched_at", "source", "attempt_id")


def fetch_states(fetches: DataFrame) -> DataFrame:
    """Each fetch as the state that it alone leaves its URL in.  Pictures are decoded here, to tell the good ones."""
    ok = F.col("http_status") == 200
    pictures = read_pictures(fetches.where(ok).select("content"), samples=False).select(F.col("picture").alias("key"), "height", "width")
    rows = fetches.withColumn("key", F.when(ok, picture_key(F.col("content")))).join(pictures, "key", "left")
    good = F.col("height").isNotNull()
    error = (F.when(good, None).when(F.coalesce(~ok, F.lit(True)), "http_error").when(F.col("content").isNull(), "no_content")
             .otherwise("undecodable"))
    return rows.select("url", fetch_order().alias("last"), error.alias("last_error"), F.when(good, fetch_order()).alias("last_good"),
                       F.when(good, F.struct("fetched_at", picture_format(F.col("content")).alias("format"), "height", "width", "content"))
                       .alias("picture"), F.lit(1).cast("long").alias("fetches"), (~good).cast("long").alias("failures"))


def fold_fetches(states: DataFrame) -> DataFrame:
    """One state per URL; the order in which states are folded does not matter."""
    return states.groupBy("url").agg(
        F.max("last").alias("last"), F.max_by("last_error", "last").alias("last_error"), F.max("last_good").alias("last_good"),
        F.max_by("picture", "last_good").alias("picture"), F.sum("fetches").alias("fetches"), F.sum("failures").alias("failures"))


def current_pictures(states: DataFrame) -> DataFrame:
    """The refreshed picture table: one row per URL, without a picture where no fetch was good."""
    return states.select("url", *[F.col(f"picture.{c}").alias(c) for c in PICTURE], "fetches", "failures", "last_error")
