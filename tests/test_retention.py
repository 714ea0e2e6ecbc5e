"""Daily snapshots of the keyed table: SQL, late and repeated batches, and what clean-up leaves."""

import os
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from rosterline.operators import keyed as K
from rosterline.operators.messages import STORED_FIELDS, TABLE_COLUMNS, kept_messages
from rosterline.plans import store
from rosterline.session import fresh_location
from rosterline.sources.topic import read_topic
from rosterline.streaming.retention import DailySnapshots
from tests.compare import assert_same


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_readable_days_equal_sql(spark, request, table):
    root = request.getfixturevalue(table)
    days = store.snapshot_retention(spark, root)
    assert assert_same(days, store.SNAPSHOT_RETENTION_SQL, root)
    last = days.where(F.col("day") == days.agg(F.max("day")).first()[0]).drop("day")
    want = store.profile_store_refresh(spark, root)
    assert last.exceptAll(want).isEmpty() and want.exceptAll(last).isEmpty()


def starting(spark, *ids):
    return spark.createDataFrame([(i, "old") for i in ids], "id string, firstname string").select(
        *[F.col(c) if c in ("id", "firstname") else F.lit(None).cast("string").alias(c) for c in TABLE_COLUMNS])


def changes(spark, *steps):
    """Made-up changes: (day of June, key, first name, or None for a delete)."""
    rows = spark.createDataFrame([(datetime(2026, 6, day, 12), n, key, name) for n, (day, key, name) in enumerate(steps)],
                                 "ts timestamp, n int, id string, name string")
    ord_ = K.order_key(K.CHANGE_TIER, F.col("ts"), 0, F.lit(0), F.col("n"))
    return K.column_writes(rows, F.col("id"), ord_, {"firstname": F.col("name")}).withColumn("is_delete", F.col("firstname").isNull())


def named(table):
    return sorted((r.day.day, r.id, r.firstname) for r in table.read().collect())


def stored(table):
    """Snapshot and batch folders that exist below the shared folder and that ``table`` has written."""
    return {path for path in table._made if os.path.exists(path.removeprefix("file:"))}


def test_late_and_repeated_batches_take_their_place_on_every_day(spark):
    table = DailySnapshots(spark, fresh_location(spark, "days"), starting(spark, "a", "b"), keep=2)
    assert named(table) == []
    table.deliver(changes(spark, (5, "a", "five")))
    assert named(table) == [(5, "a", "five"), (5, "b", "old")]
    table.deliver(changes(spark, (3, "a", "three"), (3, "b", None)))  # an earlier day comes last
    assert named(table) == [(3, "a", "three"), (5, "a", "five")]
    table.deliver(changes(spark, (7, "b", "seven")))
    table.deliver(changes(spark, (2, "b", "two"), (6, "a", None)))  # before every readable day, and between two
    assert named(table) == [(7, "b", "seven")]
    want, version = named(table), table.version
    table.deliver(changes(spark, (7, "b", "seven")).limit(0))
    assert table.version == version
    table.deliver(changes(spark, (7, "b", "seven")))
    assert named(table) == want


def test_clean_up_spares_open_reads_and_folders_of_other_runs(spark):
    base = fresh_location(spark, "days")
    table = DailySnapshots(spark, base, starting(spark, "a"), keep=1)
    table.deliver(changes(spark, (1, "a", "one")))
    reading = table.read()
    table.deliver(changes(spark, (2, "a", "two")))
    assert table.clean_up() == [] and [r.firstname for r in reading.collect()] == ["one"]
    table.clean_up(grace=0)
    assert stored(table) == set(table.held.values()) and table.clean_up(grace=0) == []
    assert named(table) == [(2, "a", "two")]

    old = set(table.held.values())
    later = DailySnapshots(spark, base, keep=1)  # another run goes on from the newest snapshot
    later.deliver(changes(spark, (4, "b", "four")))
    assert set(later.clean_up(grace=0)) == old and all(os.path.exists(p.removeprefix("file:")) for p in old)
    assert named(later) == [(4, "a", "two"), (4, "b", "four")]
    for wrong in ({"rows": starting(spark, "a")}, {"keep": 0}):
        with pytest.raises(ValueError):
            DailySnapshots(spark, base, **wrong)


def test_a_restarted_stream_goes_on_from_the_newest_snapshot(spark, sf001):
    base, topic = fresh_location(spark, "days"), fresh_location(spark, "topic")
    messages = spark.read.parquet(f"{sf001}/topic_messages.parquet")
    DailySnapshots(spark, base, spark.read.parquet(f"{sf001}/profile_store.parquet").select(TABLE_COLUMNS))
    for part in messages.randomSplit([0.5, 0.5], seed=3):
        part.coalesce(1).write.mode("append").parquet(f"{topic}/topic_messages.parquet")
        table = DailySnapshots(spark, base)
        query = (read_topic(spark, topic).writeStream.trigger(availableNow=True).option("checkpointLocation", f"{topic}/checkpoint")
                 .foreachBatch(lambda rows, _: table.deliver(K.message_changes(kept_messages(rows, STORED_FIELDS)))).start())
        query.awaitTermination()
        table.clean_up(grace=0)
    days = table.read()
    last = days.where(F.col("day") == F.lit(date(1970, 1, 1) + timedelta(days=max(table.held)))).drop("day")
    assert_same(last, store.PROFILE_STREAM_INGEST_SQL, sf001)
