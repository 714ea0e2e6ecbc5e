"""Small helpers that the corpus operators share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.session import checkpoint_root, fresh_location

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else; null becomes the empty text."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    The result has no lineage, so later steps survive lost executors without
    computing it again, and several branches can read it.
    """
    spark = df.sparkSession
    path = fresh_location(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fresh_name(prefix: str) -> str:
    """A table name that no other run uses."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast only when a count proves ``df`` has at most ``max_rows`` rows.

    Beyond the bound the plain frame is returned, and Spark shuffles both sides.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents table below ``root``."""
    checkpoint_root(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
