"""Word-vector operators: parse a headerless text file, look up tokens, find nearest neighbours.

Exact neighbours: queries and candidates are packed into blocks and written
down once; a task reads its part of the queries and lets blocks of candidates
pass, keeping only the best k per query.  Disk use grows with the vectors, not
with their pairs, and no side is collected to the driver.

Approximate neighbours: an inverted-file index.  MLlib k-means clusters the
unit vectors; a query is compared exactly only with the tokens of its
``probes`` nearest clusters.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

from rosterline.session import ship_package

WIDTH = 25
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
TRAILING = r"[ \r]+\z"
# Similarities are ordered after rounding to this many digits, so that values
# equal up to floating-point summation order count as ties and fall to the token.
TIE_DIGITS = 12


def split_lines(lines: DataFrame, width: int = WIDTH) -> DataFrame:
    """Add ``token``, ``fields`` (count after the token), ``numeric`` and ``vector`` to each line."""
    parts = F.split(F.regexp_replace(F.col("line"), TRAILING, ""), " ", -1)
    values = F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(1)))
    numeric = F.forall(values, lambda x: x.rlike(DECIMAL))
    return (lines.withColumn("_parts", parts)
            .withColumn("token", F.col("_parts")[0])
            .withColumn("fields", (F.size("_parts") - 1).cast("int"))
            .withColumn("numeric", F.when(F.col("fields") > 0, numeric).otherwise(F.lit(True)))
            .withColumn("vector", F.transform(F.slice(F.col("_parts"), 2, width), lambda x: x.try_cast("float")))
            .drop("_parts"))


def _valid(width: int) -> Column:
    return (F.col("token") != "") & (F.col("fields") == width) & F.col("numeric")


def vectors_from_split(split: DataFrame, width: int = WIDTH) -> DataFrame:
    """``token, line_no, vector`` from split lines: one row per token from its first valid line."""
    valid = split.filter(_valid(width))
    return valid.groupBy("token").agg(
        F.min("line_no").alias("line_no"),
        F.min_by("vector", "line_no").alias("vector"))


def audit_split(split: DataFrame, width: int = WIDTH) -> DataFrame:
    """Split lines that loading skips: wrong width, non-numeric fields, or a repeated token."""
    bad = split.filter(~_valid(width)).select(
        "line_no", "token", "fields",
        F.when(F.col("fields") != width, F.lit("wrong_width"))
        .when(F.col("token") == "", F.lit("wrong_width"))
        .otherwise(F.lit("not_numeric")).alias("issue"))
    valid = split.filter(_valid(width)).select("line_no", "token", "fields")
    first = valid.groupBy("token").agg(F.min("line_no").alias("_first"))
    repeated = valid.join(first, "token").filter(F.col("line_no") > F.col("_first")).select(
        "line_no", "token", "fields", F.lit("repeated_token").alias("issue"))
    return bad.unionByName(repeated)


def load_vectors(lines: DataFrame, width: int = WIDTH) -> DataFrame:
    """``token, line_no, vector``: one row per token from its first valid line."""
    return vectors_from_split(split_lines(lines, width), width)


def audit_lines(lines: DataFrame, width: int = WIDTH) -> DataFrame:
    """Lines that loading skips: wrong width, non-numeric fields, or a repeated token."""
    return audit_split(split_lines(lines, width), width)


def lookup(queries: DataFrame, vectors: DataFrame) -> DataFrame:
    """Each query with ``found`` and its vector (exact, case-sensitive token match)."""
    v = vectors.select(F.col("token"), F.col("vector"), F.lit(True).alias("_hit"))
    j = queries.join(v, "token", "left")
    return j.withColumn("found", F.coalesce(F.col("_hit"), F.lit(False))).drop("_hit")


def nonzero(vectors: DataFrame) -> DataFrame:
    return vectors.filter(F.exists(F.col("vector"), lambda x: x != 0))


NEIGHBOURS = T.StructType([T.StructField("query_id", T.LongType()), T.StructField("neighbour", T.StringType()),
                           T.StructField("similarity", T.DoubleType())])
# Similarities looked at together: queries by candidates, small enough for a core's cache.
SLICE_QUERIES, SLICE_CANDIDATES = 256, 2048
# Finds held before they are merged with the best ones so far.
HELD_FINDS = 1_000_000
# Finds scored together; each needs a copy of both of its vectors.
SCORED_FINDS = 65_536


def _unit_rows(vectors: np.ndarray) -> np.ndarray:
    m = vectors.astype(np.float64)
    return m / np.linalg.norm(m, axis=1, keepdims=True)


def _row_products(left: np.ndarray, right: np.ndarray, row: np.ndarray, column: np.ndarray) -> np.ndarray:
    """The product of ``left[row]`` and ``right[column]``, pair by pair."""
    out = np.empty(len(row))
    for at in range(0, len(row), SCORED_FINDS):
        some = slice(at, at + SCORED_FINDS)
        out[some] = np.einsum("ij,ij->i", left[row[some]], right[column[some]])
    return out


def _stacked(vectors: pd.Series) -> np.ndarray:
    return np.array([np.asarray(v, dtype=np.float32) for v in vectors])


class Nearest:
    """The ``k`` nearest candidates of each query so far, while blocks of candidates pass by.

    A single-precision product tells which candidates may enter; those alone
    are scored in double precision.  Ties fall to the smallest ``place``.
    """

    def __init__(self, tokens: np.ndarray, k: np.ndarray, vectors: np.ndarray):
        self.tokens, self.k, self.unit = tokens, k, _unit_rows(vectors)
        self.single = self.unit.astype(np.float32)
        self.margin = np.float32((self.unit.shape[1] + 8) * np.finfo(np.float32).eps)
        self.least = np.where(k > 0, -np.inf, np.inf).astype(np.float32)
        self.row, self.similarity = np.zeros(0, np.int64), np.zeros(0)
        self.place, self.neighbour = np.zeros(0, np.int64), np.zeros(0, object)

    def add(self, tokens: np.ndarray, places: np.ndarray, vectors: np.ndarray) -> None:
        """Let a block of candidates pass."""
        unit = _unit_rows(vectors)
        single = np.ascontiguousarray(unit.T, dtype=np.float32)
        # The first candidates set a bound for the many that follow, so slices start small.
        start, step = 0, SLICE_CANDIDATES if len(self.row) else 64
        while start < len(tokens):
            found, held = [], 0
            for at in range(0, len(self.k), SLICE_QUERIES):
                likely = self.single[at:at + SLICE_QUERIES] @ single[:, start:start + step] >= self.least[at:at + SLICE_QUERIES, None]
                hits = np.flatnonzero(likely)
                if len(hits):
                    found.append((hits // likely.shape[1] + at, hits % likely.shape[1] + start))
                    held += len(hits)
                if held > HELD_FINDS:
                    self._merge(found, tokens, places, unit)
                    found, held = [], 0
            self._merge(found, tokens, places, unit)
            start, step = start + step, min(2 * step, SLICE_CANDIDATES)

    def _merge(self, found: list, tokens: np.ndarray, places: np.ndarray, unit: np.ndarray) -> None:
        if not found:
            return
        row, column = (np.concatenate(side) for side in zip(*found, strict=True))
        other = tokens[column] != self.tokens[row]
        row, column = row[other], column[other]
        touched = np.zeros(len(self.k), bool)
        touched[row] = True
        old = touched[self.row]
        rows = np.concatenate([self.row[old], row])
        similarity = np.concatenate([self.similarity[old], _row_products(self.unit, unit, row, column)])
        place = np.concatenate([self.place[old], places[column]])
        neighbour = np.concatenate([self.neighbour[old], tokens[column]])
        order = np.lexsort((place, -np.round(similarity, TIE_DIGITS), rows))
        ranked = rows[order]
        rank = np.arange(len(ranked)) - np.searchsorted(ranked, ranked)
        kept = order[rank < self.k[ranked]]
        full = order[rank == self.k[ranked] - 1]
        self.least[rows[full]] = similarity[full].astype(np.float32) - self.margin
        self.row, self.similarity = np.concatenate([self.row[~old], rows[kept]]), np.concatenate([self.similarity[~old], similarity[kept]])
        self.place, self.neighbour = np.concatenate([self.place[~old], place[kept]]), np.concatenate([self.neighbour[~old], neighbour[kept]])


def block_top_k(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
    """Top-k candidates of each query within one block (ties by token)."""
    if queries.empty or candidates.empty:
        return pd.DataFrame({"query_id": pd.Series(dtype="int64"), "neighbour": pd.Series(dtype=object),
                             "similarity": pd.Series(dtype="float64")})
    nearest = Nearest(queries["qtoken"].to_numpy(dtype=object), queries["k"].to_numpy(dtype=np.int64), _stacked(queries["qvector"]))
    candidates = candidates.sort_values("token")
    nearest.add(candidates["token"].to_numpy(dtype=object), np.arange(len(candidates)), _stacked(candidates["vector"]))
    return pd.DataFrame({"query_id": queries["query_id"].to_numpy()[nearest.row], "neighbour": pd.Series(nearest.neighbour, dtype=object),
                         "similarity": nearest.similarity})


def _cogroup_top_k(key, queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
    return block_top_k(queries, candidates)


def rank_neighbours(pairs: DataFrame) -> DataFrame:
    """Keep the k best per query (k from the ``k`` column), ranked 1..k."""
    order = Window.partitionBy("query_id").orderBy(
        F.round(F.col("similarity"), TIE_DIGITS).desc(), F.col("neighbour").asc())
    ranked = pairs.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.filter(F.col("rank") <= F.col("k")).select("query_id", "rank", "neighbour", "similarity")


def _blocks(rows: DataFrame, parts: int, order: str, place: str | None = None) -> DataFrame:
    """``rows`` in ``parts`` ranges of ``order``, packed into few rows that hold a list of every column.

    They are written down, since every part is read many times.  ``place``
    names a further column that counts up in that order over all parts.
    """
    def pack(batches):
        import pyarrow as pa
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, batch.num_rows], c) for c in batch.columns],
                                                 batch.schema.names)

    ranged = rows.repartitionByRange(parts, order).sortWithinPartitions(order)
    if place:
        ranged = ranged.withColumn(place, F.monotonically_increasing_id())
    packed = T.StructType([T.StructField(f.name, T.ArrayType(f.dataType)) for f in ranged.schema])
    return ranged.mapInArrow(pack, packed).checkpoint()


def _meet(batches):
    """The nearest candidates of each query in a task, from rows that each hold a block of either side."""
    import pyarrow as pa

    def matrix(lists) -> np.ndarray:
        return lists.flatten().to_numpy().reshape(len(lists), -1)

    asked = {}
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name).slice(i, 1) for name in batch.schema.names}
            block = row["block"][0].as_py()
            side = {name: lists.flatten() for name, lists in row.items() if name != "block"}
            if block not in asked:
                asked[block] = side["query_id"], side["k"], Nearest(
                    side["qtoken"].to_numpy(zero_copy_only=False), side["k"].to_numpy(), matrix(side["qvector"]))
            asked[block][2].add(side["token"].to_numpy(zero_copy_only=False), side["place"].to_numpy(), matrix(side["vector"]))
    for ids, k, nearest in asked.values():
        order = np.lexsort((nearest.place, -np.round(nearest.similarity, TIE_DIGITS), nearest.row))
        rows, starts = np.unique(nearest.row[order], return_index=True)
        found = pa.StructArray.from_arrays([pa.array(nearest.neighbour[order], pa.string()), pa.array(nearest.similarity[order])],
                                           ["token", "similarity"])
        lists = pa.ListArray.from_arrays(pa.array([*starts, len(order)], pa.int32()), found)
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(rows)), k.take(pa.array(rows)), lists], ["query_id", "k", "neighbours"])


def nearest_lists(queries: DataFrame, candidates: DataFrame, query_rows: int = 4096, candidate_rows: int = 65536) -> DataFrame:
    """``query_id, neighbours``: exactly the ``k`` nearest tokens of each query by cosine, best first.

    ``queries``: ``query_id, qtoken, k, qvector``; ``candidates``: ``token, vector``.
    Each part of about ``query_rows`` queries meets each part of about
    ``candidate_rows`` candidates in a task.  Parts are read where they were
    written instead of being copied for every part they meet, and candidates
    pass a task block by block.  Queries without any neighbour give no row.
    """
    spark = candidates.sparkSession
    ship_package(spark)
    total = candidates.count()
    query_parts = max(1, math.ceil(queries.count() / query_rows))
    parts = max(1, math.ceil(total / candidate_rows), math.ceil(spark.sparkContext.defaultParallelism / query_parts))
    asked = _blocks(queries.select("query_id", "qtoken", F.col("k").cast("long").alias("k"), "qvector"), query_parts, "query_id")
    known = _blocks(candidates.select("token", "vector"), max(parts, math.ceil(total / 65536)), "token", "place").coalesce(parts)
    # The hint keeps both sides where they are; the right one is held in memory, the left one streams.
    pairs = known.crossJoin(asked.withColumn("block", F.monotonically_increasing_id()).hint("shuffle_replicate_nl"))
    id_type = queries.schema["query_id"].dataType.simpleString()
    found = pairs.mapInArrow(_meet, f"query_id {id_type}, k bigint, neighbours array<struct<token:string,similarity:double>>")
    if parts == 1:
        return found.select("query_id", "neighbours")
    order = F.transform(F.flatten(F.collect_list("neighbours")), lambda n: F.struct(
        (-F.round(n["similarity"], TIE_DIGITS)).alias("far"), n["token"].alias("token"), n["similarity"].alias("similarity")))
    merged = found.groupBy("query_id").agg(F.array_sort(order).alias("all"), F.max("k").cast("int").alias("k"))
    return merged.select("query_id", F.transform(F.slice("all", 1, F.col("k")), lambda n: F.struct(
        n["token"].alias("token"), n["similarity"].alias("similarity"))).alias("neighbours"))


def exact_neighbours(queries: DataFrame, vectors: DataFrame, query_rows: int = 4096,
                     candidate_rows: int = 65536) -> DataFrame:
    """Exact top-k by cosine for each query.

    ``queries`` has ``query_id, token, k``; queries whose token is unknown or
    has an all-zero vector give no rows.  Candidates are the other loaded
    tokens with a non-zero vector.
    """
    cand = nonzero(vectors).select("token", "vector")
    q = (queries.join(nonzero(vectors).select(F.col("token"), F.col("vector").alias("qvector")), "token")
         .select("query_id", F.col("token").alias("qtoken"), "k", "qvector"))
    return nearest_lists(q, cand, query_rows, candidate_rows).select("query_id", F.posexplode("neighbours").alias("at", "n")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("n.token").alias("neighbour"), F.col("n.similarity").alias("similarity"))


def all_pairs_neighbours(vectors: DataFrame, k: int = 10, query_rows: int = 8192, candidate_rows: int = 4_000_000) -> DataFrame:
    """``token, neighbours``: the ``k`` nearest tokens of every token with a non-zero vector, best first.

    Up to ``candidate_rows`` tokens, every list is complete when its task ends.
    """
    cand = nonzero(vectors).select("token", "vector")
    q = cand.select(F.col("token").alias("query_id"), F.col("token").alias("qtoken"), F.lit(k).alias("k"), F.col("vector").alias("qvector"))
    return nearest_lists(q, cand, query_rows, candidate_rows).withColumnRenamed("query_id", "token")


def ivf_index(vectors: DataFrame, clusters: int | None = None, seed: int = 7, iterations: int = 8):
    """Cluster unit vectors with k-means; returns (model, assignments ``token, vector, cluster``)."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector
    cand = nonzero(vectors).select("token", "vector")
    norm = F.sqrt(F.aggregate(F.col("vector"), F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")))
    unit = cand.withColumn("_u", F.transform("vector", lambda x: x.cast("double") / norm))
    data = unit.withColumn("_fv", array_to_vector("_u")).persist(StorageLevel.MEMORY_AND_DISK)
    n = data.count()
    clusters = clusters or max(2, int(math.sqrt(max(n, 1))))
    # Random initial centres and a few Lloyd iterations: the index only has to group
    # near vectors together; exact scores are computed afterwards.
    model = KMeans(k=clusters, seed=seed, featuresCol="_fv", predictionCol="cluster", maxIter=iterations,
                   initMode="random").fit(data)
    assigned = model.transform(data).select("token", "vector", "cluster")
    return model, assigned


def approx_neighbours(queries: DataFrame, vectors: DataFrame, probe_fraction: float = 0.5,
                      clusters: int | None = None, seed: int = 7, candidate_rows: int = 65536, query_rows: int = 4096) -> DataFrame:
    """Approximate top-k by cosine: exact scores over the tokens of each query's nearest clusters.

    ``probe_fraction`` of the clusters nearest to the query are searched, and
    more where these hold fewer than the ``k`` tokens asked for.  Each
    (cluster, sub-block) is one ``cogroup`` group scored with a NumPy matrix
    product; clusters larger than ``candidate_rows`` are split into sub-blocks
    so an unbalanced clustering cannot put most candidates in one task, and
    queries are dealt over blocks of about ``query_rows``.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    model, assigned = ivf_index(vectors, clusters, seed)
    centres = model.clusterCenters()
    probes = max(1, min(len(centres), math.ceil(probe_fraction * len(centres))))
    centre_rows = spark.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(centres)],
                                        "cluster int, centre array<double>")
    q = (queries.join(nonzero(vectors).select(F.col("token"), F.col("vector").alias("qvector")), "token")
         .select("query_id", F.col("token").alias("qtoken"), "k", "qvector"))
    dot = F.aggregate(F.zip_with("qvector", "centre", lambda a, b: a.cast("double") * b), F.lit(0.0),
                      lambda s, x: s + x)
    # The centre table holds one row per cluster (about the square root of the vocabulary), a bounded broadcast.
    all_clusters = F.explode(F.sequence(F.lit(0), F.lit(len(centres) - 1)))
    nearest_first = Window.partitionBy("query_id").orderBy(F.col("_d").desc(), "cluster")
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("_size"))
    near = (q.select("query_id", "qvector", "k").withColumn("cluster", all_clusters)
            .join(F.broadcast(centre_rows), "cluster")
            .withColumn("_d", dot)
            .join(F.broadcast(sizes), "cluster")
            .withColumn("_r", F.row_number().over(nearest_first))
            .withColumn("_nearer", F.sum("_size").over(nearest_first) - F.col("_size"))
            .filter((F.col("_r") <= probes) | (F.col("_nearer") < F.col("k") + 1)).select("query_id", "cluster"))
    # Sub-blocks per cluster from the cluster sizes (one row per cluster, a bounded broadcast).
    subs = sizes.select("cluster",
                F.greatest(F.lit(1), F.ceil(F.col("_size") / F.lit(candidate_rows))).cast("int").alias("_subs"))
    cand = assigned.join(F.broadcast(subs), "cluster") \
        .withColumn("sub", F.pmod(F.xxhash64("token"), F.col("_subs")).cast("int")).select("cluster", "sub", "token",
                                                                                           "vector")
    q_rep = q.join(near, "query_id").join(F.broadcast(subs), "cluster") \
        .withColumn("sub", F.explode(F.sequence(F.lit(0), F.col("_subs") - 1))).drop("_subs")
    blocks = max(1, math.ceil(queries.count() / query_rows))
    q_rep = q_rep.withColumn("part", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
    cand = cand.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    cell = ["cluster", "sub", "part"]
    local = q_rep.groupBy(*cell).cogroup(cand.groupBy(*cell)).applyInPandas(
        _cogroup_top_k, NEIGHBOURS)
    return rank_neighbours(local.join(q.select("query_id", "k"), "query_id"))
