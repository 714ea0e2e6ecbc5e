"""Frequency and ranking operators against brute force."""

import collections

from pyspark.sql import functions as F
from pyspark.sql import Window

from rosterline.operators.ranking import rank_by_hash
from rosterline.operators.topk import exact_top_keys, frequent_keys


def _skewed(spark):
    # One key holds a third of all rows; the rest follow a long tail.
    keys = ["hot"] * 3000 + [f"k{i % 700}" for i in range(5000)] + [f"w{i}" for i in range(1000)]
    return spark.createDataFrame([(k,) for k in keys], "key string").repartition(6), collections.Counter(keys)


def test_exact_top_keys_ties_by_key(spark):
    df, counts = _skewed(spark)
    got = [(r["rank"], r["key"], r["messages"]) for r in exact_top_keys(df, "key", 5).orderBy("rank").collect()]
    expected = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
    assert got == [(i + 1, k, n) for i, (k, n) in enumerate(expected)]


def test_frequent_keys_error_bounds(spark):
    df, counts = _skewed(spark)
    n = sum(counts.values())
    support, error = 0.002, 0.001
    got = {r["key"]: r["est_messages"] for r in frequent_keys(df, "key", support, error).collect()}
    for key, c in counts.items():
        if c >= support * n:
            assert key in got
        if c < (support - error) * n:
            assert key not in got
    for key, est in got.items():
        assert counts[key] - error * n <= est <= counts[key]


def test_rank_by_hash_equals_global_order(spark):
    df = spark.range(5000).select(F.col("id").cast("string").alias("id")).withColumn("h", F.md5("id"))
    ranked = {r["id"]: r["position"] for r in rank_by_hash(df.repartition(5), "h", "id", prefix=2).collect()}
    expected = {r["id"]: r["p"] for r in df.withColumn("p", F.row_number().over(Window.orderBy("h", "id")) - 1).collect()}
    assert ranked == expected


def test_distinct_keys_per_day_within_tolerance(spark, sf001, odd):
    from rosterline.plans import topic

    for root in (sf001, odd):
        approx = topic.approx_distinct_profiles(spark, root)
        exact = topic.kept(spark, root).groupBy(
            F.date_from_unix_date(F.floor(F.unix_micros("kafka_ts") / F.lit(86_400_000_000)).cast("int")).alias("day")
        ).agg(F.count_distinct("key").alias("exact"))
        joined = approx.join(exact, "day", "full_outer")
        assert joined.filter(F.col("approx_distinct").isNull() | F.col("exact").isNull()).count() == 0
        worst = joined.select(F.max(F.abs(F.col("approx_distinct") - F.col("exact")) / F.col("exact"))).first()[0]
        assert worst <= 0.05


def test_heavy_hitters_on_topic_meet_bounds(spark, sf001, odd):
    from rosterline.plans import topic

    for root in (sf001, odd):
        support, error = 0.002, 0.001
        counts = {r["key"]: r["n"] for r in topic.kept(spark, root).groupBy("key").agg(
            F.count(F.lit(1)).alias("n")).collect()}
        n = sum(counts.values())
        got = {r["key"]: r["est_messages"] for r in topic.approx_hot_profiles(spark, root, support, error).collect()}
        assert all(k in got for k, c in counts.items() if c >= support * n)
        assert all(counts[k] >= (support - error) * n for k in got)
        assert all(abs(got[k] - counts[k]) <= error * n for k in got)


def test_150_rows_split_120_30_with_batches_32_32_32_24(spark):
    from rosterline.plans.datasets import BATCH_SIZE, split_rows

    rows = spark.createDataFrame([(f"id{i}", i % 2) for i in range(150)], "id string, label int").repartition(7)
    split = split_rows(rows)
    sizes = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    assert sizes == {"train": 120, "val": 30}
    train = split.filter(F.col("split") == "train")
    batches = sorted(r["count"] for r in train.groupBy(F.floor(F.col("position") / BATCH_SIZE)).count().collect())
    assert batches == [24, 32, 32, 32]
    positions = sorted(r["position"] for r in split.collect())
    assert positions == list(range(150))
