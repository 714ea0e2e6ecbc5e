"""Inputs that are almost right: near-JSON text, odd vector lines and lookups."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from rosterline.functions.json import is_object, object_fields, parse_object
from rosterline.operators.images import rgb_score
from rosterline.operators.producer import parse_responses
from rosterline.operators.vectors import approx_neighbours, block_top_k, load_vectors
from rosterline.streaming.table import change_log

# Made-up texts: two JSON objects, and texts that only begin like one.
OBJECTS = ['{"id": "a", "n": {"x": [1, 2]}}', ' {"id": null} ']
OTHERS = ['{"id": "a"} trailing', '{"id": "a"}{"id": "b"}', '{"id": "a"}}', '{"id": "a"},{"id": "b"}', "{'id': 'a'}",
          '{"id": NaN}', '{"id": "a"', '[{"id": "a"}]', '1', '""', 'null', '', None]


def test_only_one_whole_object_is_accepted(spark):
    df = spark.createDataFrame([(t,) for t in OBJECTS + OTHERS], "t string").select("t", parse_object(F.col("t"), ["id", "n"]).alias("p"))
    got = {r.t: (r.ok, r.id, r.n) for r in df.select("t", is_object(F.col("p")).alias("ok"), *object_fields(F.col("p"), ["id", "n"])).collect()}
    assert got == {OBJECTS[0]: (True, "a", '{"x":[1,2]}'), OBJECTS[1]: (True, None, None)} | {t: (False, None, None) for t in OTHERS}


def test_response_body_must_be_one_object(spark):
    bodies = {"{'results': []}": "bad_json", '{"results": []} x': "bad_json", '{"results": []}': "no_result", '{"results": 1}': "no_result"}
    df = spark.createDataFrame([(i, None, 200, b) for i, b in enumerate(bodies)], "fetch_id long, fetched_at timestamp, http_status int, body string")
    assert {r.body: r.reason for r in parse_responses(df).collect()} == bodies


def test_mean_of_one_half_stays_one_half(spark):
    # Made-up pixels whose exact mean is 127.5.
    pixels = [bytes([a, b, 255 - a, 255 - b, 127, 128]) for a in range(0, 250, 7) for b in range(3, 250, 31)]
    df = spark.createDataFrame([(bytearray(p),) for p in pixels], "data binary").select(rgb_score(F.col("data")).alias("s"))
    assert {r.s for r in df.collect()} == {0.5}


def test_vector_line_with_a_word_among_numbers_is_left_out(spark):
    lines = spark.createDataFrame([(1, "a " + "1.5 " * 25), (2, "b " + "1.5 " * 24 + "x")], "line_no long, line string")
    assert [r.token for r in load_vectors(lines).collect()] == ["a"]


def test_neighbour_counts(spark):
    vectors = spark.createDataFrame([(f"w{i}", [float(i % 7 + 1), float(i % 5), float(i)]) for i in range(120)], "token string, vector array<float>")
    queries = spark.createDataFrame([(1, "w3", 119), (2, "w4", 500), (3, "w5", 5)], "query_id long, token string, k int")
    found = {r.query_id: r["count"] for r in approx_neighbours(queries, vectors, 0.1, query_rows=2).groupBy("query_id").count().collect()}
    assert found == {1: 119, 2: 119, 3: 5}
    import pandas as pd
    none = block_top_k(pd.DataFrame({"query_id": [1], "qtoken": ["a"], "k": [0], "qvector": [[1.0, 0.0]]}),
                       pd.DataFrame({"token": ["b", "c"], "vector": [[1.0, 0.0], [0.0, 1.0]]}))
    assert none.empty


def test_unreadable_change_log_is_an_error(spark, tmp_path):
    assert change_log(spark, str(tmp_path), "stream") is None
    (tmp_path / "changes" / "stream").mkdir(parents=True)
    with pytest.raises(AnalysisException):
        change_log(spark, str(tmp_path), "stream")
