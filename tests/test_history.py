"""Versions of profiles: hand cases, SQL on given and odd tables, and agreement with the refreshed table."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from rosterline.operators import history as H
from rosterline.operators import keyed as K
from rosterline.operators.messages import NON_KEY_COLUMNS, TABLE_COLUMNS
from rosterline.plans import store
from tests.compare import assert_same

START = datetime(2026, 6, 1)


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_history_equals_sql_and_ends_in_the_refreshed_table(spark, request, table):
    root = request.getfixturevalue(table)
    history = store.profile_history(spark, root)
    assert_same(history, store.PROFILE_HISTORY_SQL, root)
    now, want = history.where("valid_to IS NULL").select(TABLE_COLUMNS), store.profile_store_refresh(spark, root)
    assert now.exceptAll(want).isEmpty() and want.exceptAll(now).isEmpty()


def changes(spark, steps):
    """Made-up changes of keys: (minute, number, id, first name or None for a delete, whether it also writes a prediction)."""
    rows = spark.createDataFrame(steps, "minute int, n int, id string, name string, all boolean")
    ord_ = K.order_key(K.CHANGE_TIER, F.lit(START) + F.make_dt_interval(mins=F.col("minute")), 0, F.lit(0), F.col("n"))
    deletes = rows.where("name IS NULL")
    logs = [K.column_writes(rows.where("name IS NOT NULL AND NOT all"), F.col("id"), ord_, {"firstname": F.col("name")}),
            K.column_writes(rows.where("name IS NOT NULL AND all"), F.col("id"), ord_, {"firstname": F.col("name"), "prediction": F.lit("p")}),
            K.column_writes(deletes, F.col("id"), ord_, {}).withColumn("is_delete", F.lit(True))]
    return logs[0].unionByName(logs[1]).unionByName(logs[2])


@pytest.mark.parametrize("bucket_minutes", [1, 7, 10_000])
def test_versions_by_hand_whatever_the_buckets(spark, bucket_minutes):
    steps = [(0, 1, "a", "x", True), (1, 2, "a", "x", False), (5, 3, "a", "y", False), (5, 4, "a", "x", False),  # nothing is left of minute 5
             (9, 5, "a", None, False), (9, 6, "a", None, False), (20, 7, "a", "x", False), (21, 8, "a", "", False),
             (30, 9, "b", "z", False), (30, 10, "b", None, False), (40, 11, "c", None, False)]
    points = H.turning_points(changes(spark, steps), bucket_minutes * 60_000_000)
    history = H.versions(points)
    minute = [((F.unix_micros(c) - F.unix_micros(F.lit(START))) / 60_000_000).cast("int") for c in ("valid_from", "valid_to")]
    got = sorted(tuple(r) for r in history.select("id", "version", *minute, "firstname", "prediction").fillna(-1).collect())
    assert got == [("a", 1, 0, 9, "x", "p"), ("a", 2, 20, 21, "x", None), ("a", 3, 21, -1, "", None)]
    held = {m: [r.firstname for r in H.as_of(history, START + timedelta(minutes=m)).collect()] for m in (0, 8, 9, 20, 99)}
    assert held == {0: ["x"], 8: ["x"], 9: [], 20: ["x"], 99: [""]}
    assert H.versions(points.limit(0)).columns[4:] == NON_KEY_COLUMNS
