"""Every version of each key of the profile table, with the period in which it held.

A change writes some columns, repeats what was there, or deletes the key, so
versions follow from the table's state after each instant, not from the changes
themselves.  Time is cut into buckets.  Each bucket of a key starts from the
state that all earlier ones leave, which per-bucket summaries give, and only its
own changes are replayed.  A key with very many changes is thereby spread over
its buckets.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterline.operators import keyed as K
from rosterline.operators.messages import NON_KEY_COLUMNS

BUCKET_MICROS = 3_600_000_000


def _row() -> Column:
    """The columns of a live key, or null for a deleted one, from its folded state."""
    live = F.col("_last_write").isNotNull() & (F.col("_last_delete").isNull() | (F.col("_last_write") > F.col("_last_delete")))
    return F.when(live, F.struct(*[
        F.when(F.col("_last_delete").isNull() | (F.col(f"_at_{c}") > F.col("_last_delete")), F.col(c)).alias(c) for c in NON_KEY_COLUMNS]))


def turning_points(changes: DataFrame, bucket_micros: int = BUCKET_MICROS) -> DataFrame:
    """id, _bucket, at and row for each instant that leaves a key's row unlike the one before.

    ``row`` is null where the key is deleted, ``at`` is null for the starting
    table.  ``changes`` is read twice; pass a materialised log.
    """
    states = K.change_states(changes)
    latest = F.greatest("_last_delete", "_last_write")
    states = states.withColumn("ord", latest).withColumn("_bucket", K.time_bucket(latest, bucket_micros))
    earlier = Window.partitionBy("id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (K.fold_states(states, ["id", "_bucket"]).select("id", "_bucket", *K.folded(earlier))
               .where(F.coalesce("_last_delete", "_last_write").isNotNull()))
    within = Window.partitionBy("id", "_bucket").orderBy(F.col("ord").asc_nulls_first())
    replayed = states.unionByName(carried, allowMissingColumns=True).select(
        "id", "_bucket", "ord", F.lead(F.col("ord.ts")).over(within).alias("_next"), F.lead("ord").over(within).isNull().alias("_last"),
        *K.folded(within.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    # Of changes at one instant only the last counts; the carried state stands for all before the bucket.
    settled = F.col("ord").isNull() | F.col("_last") | ~F.col("ord.ts").eqNullSafe(F.col("_next"))
    rows = replayed.where(settled).select("id", "_bucket", "ord", _row().alias("row"))
    before = rows.withColumn("_before", F.lag("row").over(within))
    return (before.where(F.col("ord").isNotNull() & ~F.col("row").eqNullSafe(F.col("_before")))
            .select("id", "_bucket", F.col("ord.ts").alias("at"), "row"))


def versions(points: DataFrame) -> DataFrame:
    """id, version, valid_from, valid_to and the columns of every version, from its turning points.

    ``points`` is read twice; pass a materialised table.
    """
    order = F.col("at").asc_nulls_first()
    live = F.col("row").isNotNull().cast("int")
    buckets = points.groupBy("id", "_bucket").agg(F.sum(live).alias("n"), F.min("at").alias("first"))
    by_key = Window.partitionBy("id").orderBy("_bucket")
    placed = buckets.select("id", "_bucket", F.lead("first").over(by_key).alias("_following"),
                            F.coalesce(F.sum("n").over(by_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("id", "_bucket").orderBy(order)
    numbered = points.withColumn("_n", F.sum(live).over(within)).withColumn("_to", F.lead("at").over(within))
    return (numbered.where(F.col("row").isNotNull()).join(placed, ["id", "_bucket"])
            .select("id", (F.col("_offset") + F.col("_n")).cast("int").alias("version"), F.col("at").alias("valid_from"),
                    F.coalesce("_to", "_following").alias("valid_to"), "row.*"))


def as_of(history: DataFrame, moment: datetime) -> DataFrame:
    """The table's rows as they stood at ``moment``, all changes of that instant included."""
    when = F.lit(moment)
    held = (F.col("valid_from").isNull() | (F.col("valid_from") <= when)) & (F.col("valid_to").isNull() | (F.col("valid_to") > when))
    return history.where(held).select("id", *NON_KEY_COLUMNS)
