"""A saved index of word vectors that grows by deliveries and answers from the clusters near each query.

Two tables make the index.  ``words`` holds, for every token, the line it was
first valid on and its cluster; ``cells`` holds the vectors, partitioned by
cluster.  Both are only appended to.  A token whose valid line with a smaller
number comes later gets a new row, and a row without a vector in the cluster
that it leaves.  In each table the smallest line number of a token holds, so the
order of deliveries and repeated ones don't matter.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterline.operators import vectors as V
from rosterline.session import ship_package
from rosterline.sources.tables import read_written

#: Vectors that the cluster centres are fitted on, at most; chosen by a hash of the token.
FIT_ROWS = 200_000
#: The cluster of vectors that are all zero and have no direction.
NOWHERE = -1
#: Share of the vectors that a query reads, and the number below which reading fewer saves nothing.
READ_SHARE, READ_ROWS = 0.32, 1_500
WORDS = "token string, line_no bigint, cluster int"
CELLS = "token string, line_no bigint, vector array<float>, cluster int"


def _directions(vectors: DataFrame) -> DataFrame:
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    return V.nonzero(vectors).withColumn("direction", array_to_vector(F.transform("vector", lambda x: x.cast("double") / norm)))


def _centres(path: str, vectors: DataFrame, clusters: int | None) -> KMeansModel | None:
    """The index's clusters; the first delivery with a direction in it sets them for good."""
    spark = vectors.sparkSession
    if not read_written(spark, f"{path}/ready", "clusters int").isEmpty():
        return KMeansModel.load(f"{path}/centres")
    sample = _directions(vectors.orderBy(F.xxhash64("token")).limit(FIT_ROWS)).select("direction").checkpoint()
    n = sample.count()
    if not n:
        return None
    model = KMeans(k=clusters or max(2, math.isqrt(n)), seed=7, featuresCol="direction", predictionCol="cluster", maxIter=8,
                   initMode="random").fit(sample)
    model.write().overwrite().save(f"{path}/centres")
    spark.range(1).select(F.lit(len(model.clusterCenters())).alias("clusters")).write.parquet(f"{path}/ready")
    return model


def known_words(spark: SparkSession, path: str) -> DataFrame:
    """Every indexed token with its line and cluster; reads no vector."""
    return (read_written(spark, f"{path}/words", WORDS).groupBy("token")
            .agg(F.min_by("cluster", "line_no").alias("cluster"), F.min("line_no").alias("line_no")))


def add_lines(lines: DataFrame, path: str, clusters: int | None = None, width: int = V.WIDTH) -> None:
    """Add a delivery of vector lines to the index at ``path``, which the first one starts.

    Deliveries are added one at a time.  One that failed half-way is added
    again: vectors are written before the tokens that refer to them.
    """
    spark = lines.sparkSession
    vectors = V.load_vectors(lines, width).checkpoint()
    model = _centres(path, vectors, clusters)
    directions = _directions(vectors)
    placed = (model.transform(directions) if model else directions.withColumn("cluster", F.lit(NOWHERE))).select("token", "line_no", "vector", "cluster")
    placed = placed.unionByName(vectors.where(~F.exists("vector", lambda x: x != 0)).withColumn("cluster", F.lit(NOWHERE)))
    known = known_words(spark, path).select("token", F.col("line_no").alias("known_line"), F.col("cluster").alias("known_cluster"))
    news = placed.join(known, "token", "left").where("known_line is null or line_no < known_line").checkpoint()
    moved = news.where("known_cluster <> cluster").select(
        "token", "line_no", F.lit(None).cast("array<float>").alias("vector"), F.col("known_cluster").alias("cluster"))
    (news.select("token", "line_no", "vector", "cluster").unionByName(moved).repartition("cluster")
     .write.mode("append").partitionBy("cluster").parquet(f"{path}/cells"))
    news.select("token", "line_no", "cluster").write.mode("append").parquet(f"{path}/words")


def _cells(spark: SparkSession, path: str, clusters: DataFrame) -> DataFrame:
    """The tokens and vectors of the named clusters; no file of another cluster is read."""
    wanted = [r.cluster for r in clusters.select("cluster").distinct().collect()]  # one value per cluster at most
    rows = read_written(spark, f"{path}/cells", CELLS).where(F.col("cluster").isin(wanted) if wanted else F.lit(False))
    return (rows.groupBy("cluster", "token").agg(F.min_by(F.struct("vector"), "line_no").alias("v"))
            .select("cluster", "token", "v.vector").where("vector is not null"))


def probes(queries: DataFrame, path: str) -> DataFrame:
    """(query_id, cluster, size): the nearest clusters of each query, up to READ_SHARE of all vectors or READ_ROWS of them.

    ``queries`` has query_id, k and qvector.  A query that asks for more tokens
    than these clusters hold gets further ones.
    """
    spark = queries.sparkSession
    centres = [(i, [float(x) for x in c]) for i, c in enumerate(KMeansModel.load(f"{path}/centres").clusterCenters())]
    sizes = known_words(spark, path).where(F.col("cluster") != NOWHERE).groupBy("cluster").agg(F.count(F.lit(1)).alias("size")).checkpoint()
    budget = max(READ_SHARE * (sizes.agg(F.sum("size")).first()[0] or 0), READ_ROWS)
    # One row per cluster, at most the square root of FIT_ROWS unless told otherwise.
    listed = spark.createDataFrame(centres, "cluster int, centre array<double>").join(sizes, "cluster")
    near = F.aggregate(F.zip_with("qvector", "centre", lambda a, b: a.cast("double") * b), F.lit(0.0), lambda s, x: s + x)
    order = Window.partitionBy("query_id").orderBy(F.desc("near"), "cluster")
    return (queries.withColumn("cluster", F.explode(F.sequence(F.lit(0), F.lit(len(centres) - 1))))
            .join(F.broadcast(listed), "cluster").select("query_id", "k", "cluster", "size", near.alias("near"))
            .withColumn("upto", F.sum("size").over(order))
            .where((F.col("upto") <= budget) | (F.col("upto") - F.col("size") < F.col("k") + 1))
            .select("query_id", "cluster", "size"))


def search(queries: DataFrame, path: str, query_rows: int = 4096, candidate_rows: int = 65536) -> DataFrame:
    """The ``k`` nearest tokens of each query token by cosine, from the saved index alone.

    ``queries`` has query_id, token and k.  Tokens that are not indexed, or whose
    vector is all zero, give no rows.  Clusters beyond ``candidate_rows`` are
    split, and so are the queries that meet in one.
    """
    spark = queries.sparkSession
    ship_package(spark)
    at = queries.join(known_words(spark, path).where(F.col("cluster") != NOWHERE), "token").select("query_id", "token", "k", "cluster").checkpoint()
    if at.isEmpty():
        return spark.createDataFrame([], "query_id bigint, rank int, neighbour string, similarity double")
    asked = (at.join(_cells(spark, path, at), ["cluster", "token"])
             .select("query_id", F.col("token").alias("qtoken"), "k", F.col("vector").alias("qvector")).checkpoint())
    near = probes(asked, path).checkpoint()
    parts = near.groupBy("cluster").agg(F.ceil(F.max("size") / candidate_rows).alias("subs"),
                                        F.ceil(F.count(F.lit(1)) / query_rows).alias("parts"))
    met = (asked.join(near.select("query_id", "cluster"), "query_id").join(F.broadcast(parts), "cluster")
           .withColumn("part", F.pmod(F.xxhash64("query_id"), F.col("parts")))
           .withColumn("sub", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("subs") - 1))).drop("subs", "parts"))
    candidates = (_cells(spark, path, near).join(F.broadcast(parts), "cluster")
                  .withColumn("sub", F.pmod(F.xxhash64("token"), F.col("subs")))
                  .withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1))).drop("subs", "parts"))
    cell = ["cluster", "sub", "part"]
    found = met.groupBy(*cell).cogroup(candidates.groupBy(*cell)).applyInPandas(lambda q, c: V.block_top_k(q, c), V.NEIGHBOURS)
    return V.rank_neighbours(found.join(asked.select("query_id", "k"), "query_id"))
