"""Keyed profile table maintained as a change log with per-column last-write-wins.

Parquet tables cannot be updated in place, so the table is the resolution of
an append-only log of changes.  Each change row has the key ``id``, an
orderable ``ord`` struct, ``is_delete``, and for every non-key column ``c`` a
value ``c`` and a flag ``w_c`` telling whether the change writes it.

Resolution is one ``groupBy("id")`` whose aggregates (``max``, ``max_by``) are
all partially aggregated before the shuffle, so a key that carries a large
share of all changes is reduced map-side instead of landing whole in one task.
A column takes the value of its latest write after the key's last delete; an
explicit null or empty value counts as a write.  Applying the same change
twice gives the same result, so replays are harmless.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window, WindowSpec

from rosterline.operators.messages import NON_KEY_COLUMNS, STREAM_WRITTEN, TABLE_COLUMNS

# Tier of the starting table: ordered before every logged change.
BASE_TIER = 0
CHANGE_TIER = 1
# Source rank on equal timestamps: topic messages before web requests.
SOURCE_MESSAGE = 0
SOURCE_REQUEST = 1


#: The columns of a change log.
CHANGE_SCHEMA = ("id string, ord struct<tier: int, ts: timestamp, src: int, major: bigint, minor: bigint>, is_delete boolean, "
                 + ", ".join(f"{c} string, w_{c} boolean" for c in NON_KEY_COLUMNS))


def order_key(tier: int, ts: Column, source: int, major: Column, minor: Column) -> Column:
    return F.struct(
        F.lit(tier).alias("tier"),
        ts.cast("timestamp").alias("ts"),
        F.lit(source).alias("src"),
        major.cast("long").alias("major"),
        minor.cast("long").alias("minor"),
    )


def _change(key: Column, ord_: Column, is_delete: Column, values: dict[str, Column],
            written: list[str]) -> list[Column]:
    cols = [key.alias("id"), ord_.alias("ord"), is_delete.alias("is_delete")]
    for c in NON_KEY_COLUMNS:
        cols.append((values[c] if c in values else F.lit(None)).cast("string").alias(c))
        cols.append(F.lit(c in written).alias(f"w_{c}"))
    return cols


def base_changes(store: DataFrame) -> DataFrame:
    """The starting table as writes of every column, ordered before all changes."""
    ord_ = order_key(BASE_TIER, F.lit(None), 0, F.lit(0), F.lit(0))
    return store.select(*_change(F.col("id"), ord_, F.lit(False), {c: F.col(c) for c in NON_KEY_COLUMNS},
                                 NON_KEY_COLUMNS))


def message_changes(kept: DataFrame) -> DataFrame:
    """Kept topic messages (with ``key``) as writes of the 10 stream columns."""
    ord_ = order_key(CHANGE_TIER, F.col("kafka_ts"), SOURCE_MESSAGE, F.col("kafka_partition"), F.col("kafka_offset"))
    return kept.select(*_change(F.col("key"), ord_, F.lit(False), {c: F.col(c) for c in STREAM_WRITTEN},
                                STREAM_WRITTEN))


def request_changes(writes: DataFrame) -> DataFrame:
    """Web writes (from :func:`rosterline.operators.web.web_writes`) as changes.

    Creates and updates write all 11 columns; deletes write none.
    """
    applied = writes.filter(F.col("applied"))
    ord_ = order_key(CHANGE_TIER, F.col("received_at"), SOURCE_REQUEST, F.lit(0), F.col("request_id"))
    return applied.select(*_change(F.col("key"), ord_, F.col("action") == "delete",
                                   {c: F.col(c) for c in NON_KEY_COLUMNS}, NON_KEY_COLUMNS))


def resolve_changes(changes: DataFrame) -> DataFrame:
    """Resolve a change log into one row per live key with the 12 table columns."""
    aggs = [
        F.max(F.when(F.col("is_delete"), F.col("ord"))).alias("_last_delete"),
        F.max(F.when(~F.col("is_delete"), F.col("ord"))).alias("_last_write"),
    ]
    for c in NON_KEY_COLUMNS:
        written_at = F.when(F.col(f"w_{c}") & ~F.col("is_delete"), F.col("ord"))
        aggs.append(F.max_by(F.col(c), written_at).alias(c))
        aggs.append(F.max(written_at).alias(f"_at_{c}"))
    state = changes.groupBy("id").agg(*aggs)
    return live_rows(state)


def live_rows(state: DataFrame) -> DataFrame:
    """The 12 table columns of every live key, from per-key states."""
    live = F.col("_last_write").isNotNull() & (
        F.col("_last_delete").isNull() | (F.col("_last_write") > F.col("_last_delete")))
    out = [F.col("id")]
    for c in NON_KEY_COLUMNS:
        after_delete = F.col("_last_delete").isNull() | (F.col(f"_at_{c}") > F.col("_last_delete"))
        out.append(F.when(after_delete, F.col(c)).alias(c))
    return state.filter(live).select(*out).select(*TABLE_COLUMNS)


def change_states(changes: DataFrame) -> DataFrame:
    """Each change as the state that it alone leaves, so that changes and earlier states fold together."""
    written = {c: F.when(F.col(f"w_{c}") & ~F.col("is_delete"), F.col("ord")) for c in NON_KEY_COLUMNS}
    return changes.select(
        "id", F.when(F.col("is_delete"), F.col("ord")).alias("_last_delete"),
        F.when(~F.col("is_delete"), F.col("ord")).alias("_last_write"),
        *NON_KEY_COLUMNS, *[at.alias(f"_at_{c}") for c, at in written.items()])


def folded(over: WindowSpec | None = None) -> list[Column]:
    """The aggregates that fold states into one, for each group or over a window."""
    latest = {c: F.max(c) for c in ["_last_delete", "_last_write", *[f"_at_{c}" for c in NON_KEY_COLUMNS]]}
    latest |= {c: F.max_by(c, f"_at_{c}") for c in NON_KEY_COLUMNS}
    return [(value.over(over) if over is not None else value).alias(c) for c, value in latest.items()]


def fold_states(states: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One state per key; folding in parts, in any order or repeatedly gives the same result."""
    return states.groupBy(*(keys or ["id"])).agg(*folded())


def column_writes(writes: DataFrame, key: Column, ord_: Column, values: dict[str, Column]) -> DataFrame:
    """Changes that write only the named columns of each key, leaving the others as they are."""
    return writes.select(*_change(key, ord_, F.lit(False), values, list(values)))


def time_bucket(ord_col: Column, bucket_micros: int) -> Column:
    """Time bucket of an order key; rows of the starting table fall before every bucket."""
    return F.when(ord_col["tier"] == BASE_TIER, F.lit(-1).cast("long")).otherwise(
        F.floor(F.unix_micros(ord_col["ts"]) / F.lit(bucket_micros)).cast("long"))


def _state_aggs(prefix: str, over=None) -> list[Column]:
    """Last delete, last write, and per column the latest written value and its order."""
    def agg(c):
        return c.over(over) if over is not None else c
    cols = [agg(F.max(F.when(F.col("is_delete"), F.col("ord")))).alias(f"{prefix}last_delete"),
            agg(F.max(F.when(~F.col("is_delete") & ~F.col("_probe"), F.col("ord")))).alias(f"{prefix}last_write")]
    for c in NON_KEY_COLUMNS:
        at = F.when(F.col(f"w_{c}") & ~F.col("is_delete") & ~F.col("_probe"), F.col("ord"))
        cols.append(agg(F.max_by(F.col(c), at)).alias(f"{prefix}{c}"))
        cols.append(agg(F.max(at)).alias(f"{prefix}at_{c}"))
    return cols


def state_as_of(changes: DataFrame, probes: DataFrame, bucket_micros: int = 60_000_000) -> DataFrame:
    """The table row of each probe's key as it stood just before the probe.

    ``probes`` has ``probe_id``, ``id`` (the key) and ``ord`` (an order key
    comparable with the changes').  Returns ``probe_id, found`` and the 12
    table columns.  Time is cut into buckets of ``bucket_micros``: the state
    carried into a probe's bucket comes from a window over per-(key, bucket)
    summaries, and the changes inside the bucket are replayed by a running
    window over just that (key, bucket), so no key is processed whole in one task.
    The change log is read by two branches; pass a materialised log (a
    checkpoint or a written table) so that it is computed once.
    """
    ch = changes.withColumn("_probe", F.lit(False)).withColumn("_bucket", time_bucket(F.col("ord"), bucket_micros))
    pr = probes.filter(F.col("id").isNotNull()).withColumn("_bucket", time_bucket(F.col("ord"), bucket_micros))

    # Carry-in: summaries per (key, bucket), accumulated over earlier buckets.
    summaries = ch.groupBy("id", "_bucket").agg(*[
        F.max(F.when(F.col("is_delete"), F.col("ord"))).alias("last_delete"),
        F.max(F.when(~F.col("is_delete"), F.col("ord"))).alias("last_write"),
        *[x for c in NON_KEY_COLUMNS for x in (
            F.max_by(F.col(c), F.when(F.col(f"w_{c}") & ~F.col("is_delete"), F.col("ord"))).alias(c),
            F.max(F.when(F.col(f"w_{c}") & ~F.col("is_delete"), F.col("ord"))).alias(f"at_{c}"))]])
    markers = pr.select("id", "_bucket").distinct()
    marked = summaries.withColumn("_marker", F.lit(False)).unionByName(
        markers.withColumn("_marker", F.lit(True)), allowMissingColumns=True)
    before = Window.partitionBy("id").orderBy("_bucket").rangeBetween(Window.unboundedPreceding, -1)
    carry_cols = [F.max("last_delete").over(before).alias("c_last_delete"),
                  F.max("last_write").over(before).alias("c_last_write")]
    for c in NON_KEY_COLUMNS:
        carry_cols.append(F.max_by(F.col(c), F.col(f"at_{c}")).over(before).alias(f"c_{c}"))
        carry_cols.append(F.max(f"at_{c}").over(before).alias(f"c_at_{c}"))
    carry = marked.select("id", "_bucket", "_marker", *carry_cols).filter(F.col("_marker")).drop("_marker")

    # Within the bucket: replay the bucket's changes up to each probe.
    in_bucket = ch.join(markers, ["id", "_bucket"], "left_semi")
    probe_rows = pr.select("id", "_bucket", "ord", "probe_id", F.lit(False).alias("is_delete"),
                           F.lit(True).alias("_probe"),
                           *[F.lit(None).cast("string").alias(c) for c in NON_KEY_COLUMNS],
                           *[F.lit(False).alias(f"w_{c}") for c in NON_KEY_COLUMNS])
    replay = in_bucket.withColumn("probe_id", F.lit(None).cast("long")).select(probe_rows.columns) \
        .unionByName(probe_rows)
    running = Window.partitionBy("id", "_bucket").orderBy("ord", "_probe").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    within = replay.select("id", "_bucket", "probe_id", "_probe", *_state_aggs("w_", running)) \
        .filter(F.col("_probe")).drop("_probe")

    j = within.join(carry, ["id", "_bucket"], "left")
    last_delete = F.coalesce(F.col("w_last_delete"), F.col("c_last_delete"))
    last_write = F.coalesce(F.col("w_last_write"), F.col("c_last_write"))
    live = last_write.isNotNull() & (last_delete.isNull() | (last_write > last_delete))
    out = [F.col("probe_id"), live.alias("found"), F.when(live, F.col("id")).alias("id")]
    for c in NON_KEY_COLUMNS:
        written = F.col(f"w_at_{c}").isNotNull()
        at = F.when(written, F.col(f"w_at_{c}")).otherwise(F.col(f"c_at_{c}"))
        val = F.when(written, F.col(f"w_{c}")).otherwise(F.col(f"c_{c}"))
        out.append(F.when(live & (last_delete.isNull() | (at > last_delete)), val).alias(c))
    answered = j.select(*out)
    missing = probes.filter(F.col("id").isNull()).select(
        "probe_id", F.lit(False).alias("found"), *[F.lit(None).cast("string").alias(c) for c in TABLE_COLUMNS])
    return answered.unionByName(missing)
