"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest.  New documents are
reduced to one row per digest, an anti-join (sort-merge) keeps the digests
that the index does not hold, and those are appended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.llm.frames import ascii_lower, documents, fresh_name
from rosterline.session import fresh_location

#: Digests that one bucket of a fresh index is meant to hold, and its fewest buckets.
BUCKET_ROWS, BUCKETS = 5_000_000, 64
INDEX_SCHEMA = "digest binary, keep_id bigint, group_size bigint"

#: The same result in SQL, over a view of the documents.
EXACT_GROUPS_SQL = """
WITH d AS (
  SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
         AS text_sha256
  FROM documents)
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = max(doc_id) OVER w AS kept, text_sha256
FROM d WINDOW w AS (PARTITION BY text_sha256)
"""


def create_index(spark: SparkSession, table: str, path: str, buckets: int = BUCKETS) -> None:
    """Register the digest index stored at ``path``; a new path starts an empty index."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({INDEX_SCHEMA}) USING parquet "
              f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'")


def digests(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the SHA-256 of each text with A-Z lower-cased; null counts as empty."""
    return docs.select("doc_id", F.unhex(F.sha2(ascii_lower(F.col("text")), 256)).alias("digest"))


def append_new(marked: DataFrame, table: str, buckets: int = BUCKETS) -> DataFrame:
    """Append the digests that the index lacks, and return the index as it then stands.

    ``marked`` comes from :func:`digests`.  Of equal texts in one delivery the
    largest ``doc_id`` stays; a text that the index already holds keeps its
    earlier representative.  Delivering the same rows again appends nothing.
    """
    spark = marked.sparkSession
    groups = marked.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    known = spark.table(table).select("digest").hint("merge")
    new = groups.join(known, "digest", "left_anti")
    (new.repartition(buckets, "digest").write.mode("append").format("parquet")
     .bucketBy(buckets, "digest").sortBy("digest").saveAsTable(table))
    return spark.table(table)


def exact_groups(docs: DataFrame, table: str | None = None, buckets: int = BUCKETS) -> DataFrame:
    """One row per document with the representative of its text.

    Columns: doc_id, keep_id (the row that stays), group_size, kept,
    text_sha256.  Without ``table`` a fresh index is started under the shared
    checkpoint folder, with more buckets than ``buckets`` where the documents need
    them.  Empty and null texts are equal to each other; an empty
    table gives an empty result; other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    if table is None:
        table = fresh_name("digest_index")
        buckets = max(buckets, -(-docs.count() // BUCKET_ROWS))
        create_index(spark, table, fresh_location(spark, table), buckets)
    marked = digests(docs)
    index = append_new(marked, table, buckets)
    return marked.join(index, "digest").select(
        "doc_id", "keep_id", "group_size", F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without rows whose text another row repeats; the largest ``doc_id`` stays.

    Different texts that share a ``doc_id`` are told apart.  Of rows that share
    both the text and the largest ``doc_id``, any one stays.
    """
    digest = fresh_name("digest")
    marked = docs.withColumn(digest, F.sha2(ascii_lower(F.col("text")), 256))
    same = (F.col("doc_id") == F.col("of_id")) & (F.col(digest) == F.col("of_text"))
    rows = (exact_groups(docs).groupBy(F.col("doc_id").alias("of_id"), F.col("text_sha256").alias("of_text"))
            .agg(F.max("kept").alias("kept"), F.count(F.lit(1)).alias("n")))
    tied = marked.join(rows.where("kept and n > 1"), same, "left_semi").dropDuplicates(["doc_id", digest])
    return marked.join(rows.where("not kept or n > 1"), same, "left_anti").unionAll(tied).drop(digest)


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Exact-copy groups of the documents table."""
    return exact_groups(documents(spark, root))
