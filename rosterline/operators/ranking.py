"""Exact global ranks without funnelling all rows through one task.

A window with no partition key runs in a single task.  Here rows are
bucketed by a prefix of a uniform hash that leads the sort order; bucket
sizes (at most 16**prefix rows per group) are counted, turned into starting
offsets by a window over those counts, and broadcast back.  Rows are then
ranked within their bucket, in parallel, and the offset is added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window


def rank_by_hash(df: DataFrame, hash_col: str, tie_col: str, group_cols: list[str] | None = None,
                 prefix: int = 3, out: str = "position", total: str | None = None) -> DataFrame:
    """0-based rank of each row ordered by ``hash_col`` (hex text) then ``tie_col``, per group.

    With ``total`` set, the group's row count is added under that name, taken
    from the bucket sizes instead of a second pass over the rows.
    """
    group_cols = group_cols or []
    bucketed = df.withColumn("_bucket", F.substring(F.col(hash_col), 1, prefix))
    sizes = bucketed.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    order = Window.partitionBy(*group_cols).orderBy("_bucket")
    offsets = sizes.withColumn("_offset", F.sum("_n").over(order) - F.col("_n"))
    if total:
        offsets = offsets.withColumn(total, F.sum("_n").over(Window.partitionBy(*group_cols)))
    offsets = offsets.drop("_n")
    # At most 16**prefix buckets per group, so the offsets table has a proven bound.
    within = Window.partitionBy(*group_cols, "_bucket").orderBy(hash_col, tie_col)
    ranked = bucketed.withColumn("_local", F.row_number().over(within) - 1)
    joined = ranked.join(F.broadcast(offsets) if not group_cols else offsets, [*group_cols, "_bucket"])
    return joined.withColumn(out, (F.col("_offset") + F.col("_local")).cast("long")).drop(
        "_bucket", "_offset", "_local")
