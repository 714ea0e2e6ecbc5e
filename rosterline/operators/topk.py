"""Frequency operators: exact top-k keys and approximate heavy hitters.

Exact counting is a ``groupBy`` whose partial aggregation collapses a hot key
on the map side.  The approximate form summarises each partition with a
Misra-Gries frequent-items summary of at most ``ceil(1 / error)`` counters,
merges the summaries by key, and reports keys whose estimate clears
``(support - error) * N``.  Each estimate undercounts by at most ``error * N``,
so every key holding ``support * N`` messages is reported and none below
``(support - error) * N`` is.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from rosterline.session import ship_package


def exact_top_keys(df: DataFrame, key: str, k: int = 10) -> DataFrame:
    """Rank the k most frequent values of ``key`` (count desc, then key asc)."""
    # Counts are kept so that the total and the ranking share one pass over the input.
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("messages")).persist(StorageLevel.MEMORY_AND_DISK)
    total = counts.select(F.sum("messages")).scalar()
    top = counts.orderBy(F.col("messages").desc(), F.col(key).asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("messages").desc(), F.col(key).asc())).cast("int"))
    return ranked.select("rank", F.col(key).alias("key"), "messages",
                         (F.col("messages") / total).cast("double").alias("share"))


def _reduce_summary(counts: pd.Series, capacity: int) -> pd.Series:
    """Misra-Gries reduction: subtract the (capacity+1)-th largest count, drop non-positive."""
    if len(counts) <= capacity:
        return counts
    cut = counts.nlargest(capacity + 1).iloc[-1]
    counts = counts - cut
    return counts[counts > 0]


def _summaries(key: str, capacity: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = pd.Series(dtype="int64")
        n = 0
        pending: list[pd.Series] = []
        buffered = 0

        def fold(acc: pd.Series, chunk: list[pd.Series]) -> pd.Series:
            vc = pd.concat(chunk, ignore_index=True).value_counts()
            acc = vc if acc.empty else acc.add(vc, fill_value=0).astype("int64")
            return _reduce_summary(acc, capacity) if len(acc) > 4 * capacity else acc

        # Keys are buffered so counting works on large chunks whatever the Arrow batch size.
        for pdf in batches:
            n += len(pdf)
            pending.append(pdf[key])
            buffered += len(pdf)
            if buffered >= 65536:
                acc = fold(acc, pending)
                pending, buffered = [], 0
        if pending:
            acc = fold(acc, pending)
        acc = _reduce_summary(acc, capacity)
        out = pd.DataFrame({"key": acc.index.astype(object), "est": acc.values.astype("int64"), "n": 0})
        yield pd.concat([out, pd.DataFrame({"key": [None], "est": [0], "n": [n]})], ignore_index=True)
    return summarize


def frequent_keys(df: DataFrame, key: str, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """Approximate heavy hitters of ``key`` in one pass over ``df``.

    Returns ``key, est_messages`` for keys whose merged estimate is at least
    ``(support - error) * N``, N being the number of rows.
    """
    if not 0 < error < support <= 1:
        raise ValueError("need 0 < error < support <= 1")
    capacity = math.ceil(1 / error)
    ship_package(df.sparkSession)
    parts = df.select(F.col(key).cast("string").alias(key)).filter(F.col(key).isNotNull()).mapInPandas(
        _summaries(key, capacity), "key string, est long, n long")
    # The summaries are small (at most ``capacity`` rows per partition); keeping them
    # lets the row total and the merge share one pass over the input.
    parts = parts.persist(StorageLevel.MEMORY_AND_DISK)
    total = parts.select(F.sum("n")).scalar()
    merged = parts.filter(F.col("key").isNotNull()).groupBy("key").agg(F.sum("est").alias("est_messages"))
    return merged.filter(F.col("est_messages") >= F.lit(support - error) * total)
