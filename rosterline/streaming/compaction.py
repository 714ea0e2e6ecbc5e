"""Compaction of the keyed table: fold logged micro-batches into a snapshot that later reads start from.

A snapshot keeps, per key and column, the latest value together with when it
was written, and the last delete of keys that are gone.  A change that arrives
late, in a batch after the snapshot, therefore still takes its place by time.
Snapshots are never altered: each compaction writes a new one and then records
the last batch it holds, so a run that fails half-way changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.operators import keyed as K
from rosterline.sources.tables import read_written


def _snapshot(spark: SparkSession, location: str) -> tuple[int, DataFrame]:
    """The last micro-batch that the newest snapshot holds, and the snapshot."""
    newest = spark.read.parquet(f"{location}/snapshots").orderBy(F.desc("last_batch")).first()
    return newest["last_batch"], spark.read.parquet(newest["path"])


def _write_snapshot(states: DataFrame, location: str, last_batch: int) -> None:
    from rosterline.session import fresh_location

    spark = states.sparkSession
    path = fresh_location(spark, "table_snapshot")
    states.write.parquet(path)
    spark.range(1).select(F.lit(last_batch).cast("long").alias("last_batch"), F.lit(path).alias("path")) \
        .write.mode("append").parquet(f"{location}/snapshots")


def start_snapshots(rows: DataFrame, location: str) -> None:
    """Make the table's starting rows the first snapshot, which holds no micro-batch."""
    _write_snapshot(K.fold_states(K.change_states(K.base_changes(rows))), location, -1)


def _later_changes(spark: SparkSession, log: str, after: int) -> DataFrame:
    return read_written(spark, log, f"{K.CHANGE_SCHEMA}, batch_id bigint").where(F.col("batch_id") > after)


def compact(spark: SparkSession, location: str, log: str, last_batch: int) -> None:
    """Fold every micro-batch of ``log`` up to ``last_batch`` into a new snapshot; no-op if already folded."""
    held, snapshot = _snapshot(spark, location)
    if last_batch > held:
        changes = _later_changes(spark, log, held).where(F.col("batch_id") <= last_batch)
        _write_snapshot(K.fold_states(snapshot.unionByName(K.change_states(changes))), location, last_batch)


def read_compacted(spark: SparkSession, location: str, log: str) -> DataFrame:
    """Current rows from the newest snapshot and later batches, with the number of changes replayed per key."""
    held, snapshot = _snapshot(spark, location)
    later = _later_changes(spark, log, held)
    rows = K.live_rows(K.fold_states(snapshot.unionByName(K.change_states(later))))
    replayed = later.select("id", "ord").distinct().groupBy("id").agg(F.count(F.lit(1)).alias("replayed"))
    return rows.join(replayed, "id", "left").fillna(0, ["replayed"])
