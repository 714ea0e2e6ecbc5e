"""Word vectors: loading rules and nearest neighbours against brute force."""

import tracemalloc

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from rosterline.operators import vectors as V


def _lines(spark, lines):
    return spark.createDataFrame(list(enumerate(lines, start=1)), "line_no long, line string")


def _vec(values):
    return " ".join(f"{v:.5f}" for v in values)


def test_loading_rules(spark):
    rng = np.random.default_rng(1)
    a, b = rng.standard_normal(25), rng.standard_normal(25)
    # Made-up vector file lines: quotes, CR endings, a repeat, a short line, a non-number.
    lines = [f'" {_vec(a)}', f"null {_vec(b)} \r", f'" {_vec(b)}', f"short {_vec(a[:24])}",
             f"bad {_vec(a[:24])} x1", "", f"Nurse {_vec(a)}"]
    loaded = {r["token"]: r for r in V.load_vectors(_lines(spark, lines)).collect()}
    assert set(loaded) == {'"', "null", "Nurse"}
    assert loaded['"']["line_no"] == 1
    assert loaded["null"]["vector"] == [float(np.float32(round(x, 5))) for x in b]
    issues = {r["line_no"]: r["issue"] for r in V.audit_lines(_lines(spark, lines)).collect()}
    assert issues == {3: "repeated_token", 4: "wrong_width", 5: "not_numeric", 6: "wrong_width"}


def _brute(tokens, mat, query, k):
    q = mat[tokens.index(query)]
    out = []
    for t, v in zip(tokens, mat):
        if t == query or not v.any():
            continue
        out.append((-round(float(q @ v / np.linalg.norm(q) / np.linalg.norm(v)), 12), t))
    return [t for _, t in sorted(out)[:k]]


def test_exact_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(2)
    tokens = [f"t{i}" for i in range(300)]
    mat = rng.standard_normal((300, 25)).astype(np.float32)
    mat[5] = 0
    mat[7] = mat[8]
    vecs = spark.createDataFrame([(t, [float(x) for x in v]) for t, v in zip(tokens, mat)], "token string, vector array<float>")
    queries = spark.createDataFrame([(1, "t0", 10), (2, "t7", 3), (3, "t5", 10), (4, "nope", 10), (5, "t9", 500)],
                                    "query_id long, token string, k int")
    got = {}
    for r in V.exact_neighbours(queries, vecs, query_rows=2, candidate_rows=50).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["neighbour"])
    mat64 = mat.astype(np.float64)
    assert got[1] == _brute(tokens, mat64, "t0", 10)
    assert got[2] == _brute(tokens, mat64, "t7", 3) and got[2][0] == "t8"
    assert 3 not in got and 4 not in got
    assert len(got[5]) == 298


def test_approximate_recall(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((20, 25))
    mat = np.concatenate([c + 0.3 * rng.standard_normal((50, 25)) for c in centres]).astype(np.float32)
    tokens = [f"w{i}" for i in range(len(mat))]
    vecs = spark.createDataFrame([(t, [float(x) for x in v]) for t, v in zip(tokens, mat)], "token string, vector array<float>")
    queries = spark.createDataFrame([(i, f"w{i * 17}", 10) for i in range(50)], "query_id long, token string, k int")
    exact = V.exact_neighbours(queries, vecs)
    approx = V.approx_neighbours(queries, vecs)
    hits = approx.join(exact, ["query_id", "neighbour"]).count()
    assert hits / exact.count() >= 0.9
    assert approx.groupBy("query_id").agg(F.max("rank").alias("m")).filter(F.col("m") > 10).count() == 0


def test_approximate_neighbours_on_the_vector_file(spark, sf001):
    from rosterline.plans import vectors as plans

    exact = plans.most_similar(spark, sf001)
    approx = plans.approx_word_neighbours(spark, sf001)
    found = approx.join(exact, ["query_id", "neighbour"])
    per_query = exact.groupBy("query_id").count().join(
        found.groupBy("query_id").agg(F.count(F.lit(1)).alias("hit")), "query_id", "left")
    recall = per_query.select(F.avg(F.coalesce(F.col("hit"), F.lit(0)) / F.col("count"))).first()[0]
    assert recall >= 0.9
    same = found.filter(F.abs(approx["similarity"] - exact["similarity"]) > 1e-6)
    assert same.count() == 0
    ordered = approx.alias("a").join(approx.alias("b"), (F.col("a.query_id") == F.col("b.query_id"))
                                     & (F.col("b.rank") == F.col("a.rank") + 1))
    assert ordered.filter(F.col("b.similarity") > F.col("a.similarity")).count() == 0


def test_splitting_large_clusters_keeps_results(spark):
    rng = np.random.default_rng(6)
    mat = rng.standard_normal((400, 25)).astype(np.float32)
    vecs = spark.createDataFrame([(f"v{i}", [float(x) for x in v]) for i, v in enumerate(mat)],
                                 "token string, vector array<float>")
    queries = spark.createDataFrame([(i, f"v{i * 13}", 7) for i in range(20)], "query_id long, token string, k int")
    whole = V.approx_neighbours(queries, vecs, probe_fraction=0.5, clusters=5).collect()
    split = V.approx_neighbours(queries, vecs, probe_fraction=0.5, clusters=5, candidate_rows=10).collect()
    key = lambda r: (r["query_id"], r["rank"])
    assert [(key(r), r["neighbour"]) for r in sorted(whole, key=key)] == \
        [(key(r), r["neighbour"]) for r in sorted(split, key=key)]


def test_whole_vocabulary_lists_are_made_without_copying_vectors(spark):
    rng = np.random.default_rng(8)
    tokens = [f"t{i}" for i in range(500)]
    mat = rng.standard_normal((500, 25)).astype(np.float32)
    mat[100:140] = mat[100]
    vecs = spark.createDataFrame([(t, [float(x) for x in v]) for t, v in zip(tokens, mat)], "token string, vector array<float>")
    lists = V.all_pairs_neighbours(vecs, 10, query_rows=50)
    plan = lists._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Generate" not in plan
    got = {r.token: [n.token for n in r.neighbours] for r in lists.collect()}
    assert got == {t: _brute(tokens, mat.astype(np.float64), t, 10) for t in tokens}


def test_a_full_block_of_queries_takes_little_memory():
    rng = np.random.default_rng(9)
    mat = list(rng.standard_normal((40_000, 25)).astype(np.float32))
    candidates = pd.DataFrame({"token": [f"t{i}" for i in range(len(mat))], "vector": mat})
    queries = pd.DataFrame({"query_id": range(4096), "qtoken": candidates["token"][:4096], "k": 10, "qvector": mat[:4096]})
    tracemalloc.start()
    try:
        found = V.block_top_k(queries, candidates)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(found) == 40_960
    assert peak < 400e6


def test_many_equal_candidates_take_little_memory():
    vector = np.arange(1, 26, dtype=np.float32)
    tokens = np.array([f"t{i:04}" for i in range(4000)], dtype=object)
    nearest = V.Nearest(tokens[:500], np.full(500, 10), np.tile(vector, (500, 1)))
    tracemalloc.start()
    try:
        nearest.add(tokens, np.arange(4000), np.tile(vector, (4000, 1)))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert set(nearest.neighbour[nearest.row == 20]) == set(tokens[:10])
    assert peak < 250e6


def test_many_lookups_keep_their_own_number_of_neighbours(spark):
    rng = np.random.default_rng(10)
    tokens = [f"t{i}" for i in range(200)]
    mat = rng.standard_normal((200, 25)).astype(np.float32)
    vecs = spark.createDataFrame([(t, [float(x) for x in v]) for t, v in zip(tokens, mat)], "token string, vector array<float>")
    queries = spark.createDataFrame([(i, tokens[i % 200], i % 7) for i in range(600)], "query_id long, token string, k int")
    found = V.exact_neighbours(queries, vecs, query_rows=100, candidate_rows=60).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append(r.neighbour)
    assert got == {i: _brute(tokens, mat.astype(np.float64), tokens[i % 200], i % 7) for i in range(600) if i % 7}
    assert "Generate explode" not in V.exact_neighbours(queries, vecs)._jdf.queryExecution().executedPlan().toString()
