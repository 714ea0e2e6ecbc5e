"""The saved neighbour index: deliveries in any order, what a lookup reads, and recall."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from rosterline.operators import neighbour_index as N
from rosterline.operators import vectors as V
from rosterline.plans import vectors as plans
from rosterline.session import fresh_location


def test_deliveries_in_any_order_end_as_the_loaded_file(spark):
    rng = np.random.default_rng(5)
    # Made-up vector lines: repeated tokens, one of them first as zeros, and a bad line.
    rows = [(i, f"t{i % 60} " + " ".join(f"{x:.4f}" for x in rng.standard_normal(25))) for i in range(1, 121)]
    rows[2] = (3, "t3 " + " ".join(["0"] * 25))
    rows[4] = (5, "t5 1 2 3")
    lines = spark.createDataFrame(rows, "line_no long, line string")
    late_first = [lines.where("line_no > 60"), lines.where("line_no <= 60"), lines.where("line_no between 50 and 70"), lines.limit(0)]
    queries = spark.createDataFrame([(1, "t0", 10), (2, "t3", 5), (3, "none", 5), (4, "t5", 500)], "query_id long, token string, k int")
    want = V.exact_neighbours(queries, V.load_vectors(lines)).select("query_id", "rank", "neighbour").collect()
    path = fresh_location(spark, "index")
    for part in late_first:
        N.add_lines(part, path, clusters=5)
    assert sorted(N.search(queries, path).select("query_id", "rank", "neighbour").collect()) == sorted(want)
    assert {r.query_id for r in want} == {1, 4}
    loaded = V.load_vectors(lines).select("token", "line_no")
    assert N.known_words(spark, path).select("token", "line_no").exceptAll(loaded).isEmpty()


def test_an_index_without_directions_answers_nothing(spark):
    path = fresh_location(spark, "index")
    N.add_lines(spark.createDataFrame([(1, "a " + " ".join(["0"] * 25))], "line_no long, line string"), path)
    assert N.search(spark.createDataFrame([(1, "a", 3)], "query_id long, token string, k int"), path).isEmpty()


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_recall_and_share_read(spark, size):
    root, path = os.path.join(os.environ["TEST_DATA_DIR"], size), fresh_location(spark, "index")
    got, exact = plans.neighbour_index_update(spark, root, 3, path).checkpoint(), plans.most_similar(spark, root).checkpoint()
    hits = exact.join(got.select("query_id", "neighbour", F.lit(1).alias("hit")), ["query_id", "neighbour"], "left")
    recall = hits.groupBy("query_id").agg(F.avg(F.coalesce("hit", F.lit(0))).alias("r")).agg(F.avg("r")).first()[0]
    assert recall >= 0.9, recall
    assert got.groupBy("query_id").count().exceptAll(exact.groupBy("query_id").count()).isEmpty()

    # Every known token as a query, since the given lookups are few.
    vectors = V.nonzero(plans.loaded(spark, root)).checkpoint()
    every = vectors.where("line_no % 20 = 0").select(F.col("line_no").alias("query_id"), "token", F.lit(10).alias("k"))
    exact, got = V.exact_neighbours(every, vectors), N.search(every, path)
    recall = exact.join(got, ["query_id", "neighbour"]).count() / exact.count()
    assert recall >= 0.9, recall
    n = vectors.count()
    read = N.probes(every.join(vectors.select("token", F.col("vector").alias("qvector")), "token"), path)
    if n >= 5_000:
        assert read.groupBy("query_id").agg(F.sum("size").alias("s")).agg(F.avg("s")).first()[0] <= n / 3
