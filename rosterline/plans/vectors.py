"""Jobs over the word-vector file and its lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.operators import neighbour_index as N
from rosterline.operators import vectors as V
from rosterline.session import checkpoint_root, fresh_location
from rosterline.sources.tables import read_table

DEFAULT_TOPN = 10

_LOADED_SQL = r"""
WITH l AS (SELECT line_no, string_split(regexp_replace(line, '[ \r]+$', ''), ' ') AS parts FROM vector_lines),
s AS (SELECT line_no, parts[1] AS token, CAST(len(parts) - 1 AS INTEGER) AS fields, parts[2:] AS vals FROM l),
checked AS (
    SELECT *, token <> '' AND fields = 25 AND
              list_bool_and(list_transform(vals, lambda x: regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')))
              AS valid,
              fields = 0 OR list_bool_and(list_transform(vals, lambda x: regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')))
              AS numeric
    FROM s),
firsts AS (SELECT token, min(line_no) AS first_line FROM checked WHERE valid GROUP BY token),
vecs AS (
    SELECT c.token, c.line_no, list_transform(c.vals, lambda x: CAST(x AS FLOAT)) AS vector
    FROM checked c JOIN firsts f ON f.token = c.token AND f.first_line = c.line_no WHERE c.valid),
unit AS (
    SELECT token, vector, sqrt(list_dot_product(vector::DOUBLE[], vector::DOUBLE[])) AS norm FROM vecs
    WHERE list_bool_or(list_transform(vector, lambda x: x <> 0)))
"""

WORD_VECTORS_LOAD_SQL = _LOADED_SQL + "SELECT token, line_no, vector FROM vecs"

VECTOR_FILE_AUDIT_SQL = _LOADED_SQL + """
SELECT line_no, token, fields,
       CASE WHEN fields <> 25 OR token = '' THEN 'wrong_width' ELSE 'not_numeric' END AS issue
FROM checked WHERE NOT valid
UNION ALL
SELECT c.line_no, c.token, c.fields, 'repeated_token' AS issue
FROM checked c JOIN firsts f ON f.token = c.token WHERE c.valid AND c.line_no > f.first_line
"""

WORD_VECTOR_LOOKUP_SQL = _LOADED_SQL + """
SELECT q.query_id, q.token, v.token IS NOT NULL AS found, v.vector
FROM word_queries q LEFT JOIN vecs v ON v.token = q.token
"""

_PAIRS_SQL = """
, q AS (SELECT w.query_id, w.token, coalesce(w.topn, 10) AS k, u.vector, u.norm
        FROM word_queries w JOIN unit u ON u.token = w.token),
pairs AS (
    SELECT q.query_id, q.k, c.token AS neighbour,
           list_dot_product(q.vector::DOUBLE[], c.vector::DOUBLE[]) / (q.norm * c.norm) AS similarity
    FROM q JOIN unit c ON c.token <> q.token),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY query_id ORDER BY round(similarity, 12) DESC, neighbour) AS INTEGER)
              AS rank
    FROM pairs)
"""

MOST_SIMILAR_SQL = _LOADED_SQL + _PAIRS_SQL + """
SELECT query_id, rank, neighbour, similarity FROM ranked WHERE rank <= k
"""

WORD_NEIGHBOUR_REPORT_SQL = _LOADED_SQL + _PAIRS_SQL + """
, nb AS (
    SELECT query_id, list({'token': neighbour, 'similarity': similarity} ORDER BY rank) AS neighbours
    FROM ranked WHERE rank <= k GROUP BY query_id)
SELECT w.query_id, w.token, v.token IS NOT NULL AS found, v.vector,
       coalesce(nb.neighbours, []) AS neighbours
FROM word_queries w LEFT JOIN vecs v ON v.token = w.token LEFT JOIN nb ON nb.query_id = w.query_id
"""

VOCAB_NEIGHBOUR_INDEX_SQL = _LOADED_SQL + """
, pairs AS (
    SELECT a.token, b.token AS neighbour,
           list_dot_product(a.vector::DOUBLE[], b.vector::DOUBLE[]) / (a.norm * b.norm) AS similarity
    FROM unit a JOIN unit b ON a.token <> b.token),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY token ORDER BY round(similarity, 12) DESC, neighbour) AS rank
    FROM pairs)
SELECT token, list({'token': neighbour, 'similarity': similarity} ORDER BY rank) AS neighbours
FROM ranked WHERE rank <= 10 GROUP BY token
"""


def lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "vector_lines", ["line_no", "line"])


def loaded(spark: SparkSession, root: str) -> DataFrame:
    return V.load_vectors(lines(spark, root))


def searchable(spark: SparkSession, root: str) -> DataFrame:
    """Loaded vectors, checkpointed so that sizing and searching read the file once."""
    checkpoint_root(spark)
    return loaded(spark, root).checkpoint()


def split_once(spark: SparkSession, root: str) -> DataFrame:
    """The file's lines split into token and fields, checkpointed for the load and its audit."""
    checkpoint_root(spark)
    return V.split_lines(lines(spark, root)).checkpoint()


def _queries(spark: SparkSession, root: str) -> DataFrame:
    q = read_table(spark, root, "word_queries", ["query_id", "token", "topn"])
    return q.withColumn("k", F.coalesce(F.col("topn"), F.lit(DEFAULT_TOPN)))


def word_vectors_load(spark: SparkSession, root: str, report: str | None = None) -> DataFrame:
    """Token vectors from the file, first valid line winning; skipped lines are written beside them."""
    location = report or fresh_location(spark, "vector_load_report")
    split = split_once(spark, root)
    V.audit_split(split).write.mode("overwrite").parquet(location)
    return V.vectors_from_split(split).select("token", "line_no", "vector")


def vector_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every line loading skips, with its field count and the issue."""
    return V.audit_lines(lines(spark, root))


def word_vector_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each queried token's vector, or found = false for unknown tokens."""
    return V.lookup(_queries(spark, root), loaded(spark, root)).select("query_id", "token", "found", "vector")


def most_similar(spark: SparkSession, root: str) -> DataFrame:
    """The topn nearest tokens by cosine to each known, non-zero query token, best first."""
    return V.exact_neighbours(_queries(spark, root).select("query_id", "token", "k"), searchable(spark, root))


def word_neighbour_report(spark: SparkSession, root: str, report: str | None = None) -> DataFrame:
    """Per lookup: whether the token exists, its vector and its nearest tokens."""
    location = report or fresh_location(spark, "vector_load_report")
    split = split_once(spark, root)
    V.audit_split(split).write.mode("overwrite").parquet(location)
    vectors = V.vectors_from_split(split).checkpoint()
    queries = _queries(spark, root)
    nb = V.exact_neighbours(queries.select("query_id", "token", "k"), vectors)
    lists = nb.groupBy("query_id").agg(F.sort_array(F.collect_list(F.struct("rank", "neighbour", "similarity")))
                                       .alias("_nb"))
    report_rows = V.lookup(queries, vectors).join(lists, "query_id", "left")
    neighbours = F.transform(F.coalesce(F.col("_nb"), F.array()),
                             lambda s: F.struct(s["neighbour"].alias("token"), s["similarity"].alias("similarity")))
    return report_rows.select("query_id", "token", "found", "vector", neighbours.alias("neighbours"))


def vocab_neighbour_index(spark: SparkSession, root: str, k: int = 10, location: str | None = None) -> DataFrame:
    """The k nearest tokens of every token, written as a table keyed by token."""
    path = location or fresh_location(spark, "vocab_neighbours")
    V.all_pairs_neighbours(searchable(spark, root), k).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def approx_word_neighbours(spark: SparkSession, root: str, probe_fraction: float = 0.5) -> DataFrame:
    """Approximate nearest tokens per query from an inverted-file index over k-means clusters."""
    return V.approx_neighbours(_queries(spark, root).select("query_id", "token", "k"), searchable(spark, root),
                               probe_fraction)


def neighbour_index_update(spark: SparkSession, root: str, deliveries: int = 2, location: str | None = None) -> DataFrame:
    """Save a neighbour index, add the vector file to it in several deliveries, and answer the lookups from it.

    Lines are dealt over the deliveries by a hash of their number.
    """
    checkpoint_root(spark)
    path = location or fresh_location(spark, "neighbour_index")
    for i in range(deliveries):
        N.add_lines(lines(spark, root).where(F.pmod(F.xxhash64("line_no"), F.lit(deliveries)) == i), path)
    return N.search(_queries(spark, root).select("query_id", "token", "k"), path)
