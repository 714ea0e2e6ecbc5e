"""Find benchmark passages in documents by winnowed fingerprints.

The fingerprint of a text is the set of its smallest 5-word hashes, one per
window of six neighbouring hashes.  Any ten words that two texts share give
both the same smallest hash there, so no shared span of ten words is missed.
Documents that share a fingerprint with the benchmark are aligned with the
item at each hit, and the hit is extended over all words that agree.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.llm.frames import ascii_lower, broadcast_if_small, documents, stored

SPAN = 10
GRAM = 5
#: Items of fewer words are too common to condemn a document that holds them.
TELLING_WORDS = 8
#: Benchmark rows up to which a broadcast is allowed (16 bytes each); beyond it the joins shuffle.
BROADCAST_ROWS = 1_000_000
NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def word_hashes(text: Column) -> Column:
    """One 64-bit hash per word; letters are lower-cased, everything but letters, digits and non-ASCII separates."""
    return F.transform(F.array_remove(F.split(ascii_lower(text), NOT_A_WORD), ""), lambda w: F.xxhash64(w))


def _grams(n: int) -> str:
    """SQL: the hash of every ``n`` consecutive words of ``h``."""
    words = ", ".join(f"h[i + {j}]" if j else "h[i]" for j in range(n))
    return f"if(size(h) < {n}, cast(array() as array<bigint>), transform(sequence(0, size(h) - {n}), i -> xxhash64({words})))"


def _winnowed(df: DataFrame) -> DataFrame:
    """Add ``f``: the distinct smallest hash of each window of neighbouring ``g``."""
    width = SPAN - GRAM + 1
    smallest = ", ".join(f"g[i + {j}]" if j else "g[i]" for j in range(width))
    return df.withColumn("f", F.expr(
        f"if(size(g) < {width}, cast(array() as array<bigint>), "
        f"array_distinct(transform(sequence(0, size(g) - {width}), i -> least({smallest}))))"))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, words): positions of document words inside a window of the item.

    A window is ten consecutive words of an item; an item of fewer words is one
    window.  Texts without words, null included, match nothing.
    """
    items = stored(benchmark.select(F.col("item_id").cast("string").alias("item_id"), word_hashes(F.col("text")).alias("h"))
                   .where("size(h) > 0 and item_id is not null").distinct(), "benchmark-words")
    short = sorted(r[0] for r in items.where(f"size(h) < {SPAN}").select(F.size("h")).distinct().collect())

    # Where each item can be aligned: the winnowed hashes of long items, the whole of short ones.
    long_marks = (_winnowed(items.where(f"size(h) >= {SPAN}").withColumn("g", F.expr(_grams(GRAM))))
                  .select("item_id", "h", "f", F.posexplode_outer("g").alias("at", "mark"))
                  .where(F.array_contains("f", F.col("mark"))).select("item_id", "h", "at", F.lit(GRAM).alias("n"), "mark"))
    marks = reduce(DataFrame.unionByName, [long_marks] + [
        items.where(f"size(h) = {n}").select("item_id", "h", F.lit(0).alias("at"), F.lit(n).alias("n"),
                                             F.expr(_grams(n))[0].alias("mark")) for n in short])
    marks = stored(marks, "benchmark-marks")
    # The outer forms of explode keep Spark from filtering on the arrays first, which would compute them twice.
    keys = broadcast_if_small(marks.select("n", "mark").distinct(), BROADCAST_ROWS)

    hashed = docs.select("doc_id", word_hashes(F.col("text")).alias("h"))
    prints = _winnowed(hashed.withColumn("g", F.expr(_grams(GRAM)))).select(
        "doc_id", F.lit(GRAM).alias("n"), F.explode_outer("f").alias("mark"))
    for n in short:
        prints = prints.unionByName(hashed.select("doc_id", F.lit(n).alias("n"), F.explode_outer(F.array_distinct(F.expr(_grams(n)))).alias("mark")))
    suspects = stored(prints.join(keys, ["n", "mark"], "left_semi").select("doc_id").distinct(), "benchmark-suspects")

    texts = docs.select("doc_id", "text").join(broadcast_if_small(suspects, BROADCAST_ROWS), "doc_id", "left_semi")
    texts = stored(texts.select("doc_id", word_hashes(F.col("text")).alias("h")), "benchmark-suspect-words")
    places = reduce(DataFrame.unionByName, [
        texts.select("doc_id", F.lit(n).alias("n"), F.posexplode_outer(F.expr(_grams(n))).alias("pos", "mark"))
        for n in sorted({GRAM, *short})])
    where = marks.select("n", "mark", "item_id", "at")
    aligned = (places.join(broadcast_if_small(where, BROADCAST_ROWS), ["n", "mark"])
               .select("doc_id", "item_id", (F.col("pos") - F.col("at")).alias("shift")).distinct())
    item_words = broadcast_if_small(items.withColumnRenamed("h", "b"), BROADCAST_ROWS // 10)
    return (texts.join(aligned, "doc_id").join(item_words, "item_id")
            .withColumn("same", F.expr("transform(b, (w, t) -> coalesce(get(h, shift + t) = w, false))"))
            .withColumn("width", F.least(F.lit(SPAN), F.size("b")))
            .select("doc_id", "item_id", F.expr("""
                array_distinct(flatten(transform(
                  filter(sequence(0, size(b) - width), t -> forall(slice(same, t + 1, width), x -> x)),
                  t -> sequence(shift + t, shift + t + width - 1))))""").alias("words"))
            .where("size(words) > 0"))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: its words, those inside benchmark windows, and the items they come from.

    Columns: doc_id, n_words, n_hit, n_items, items_sha256 (of the sorted,
    comma-joined item ids), contaminated.  Repeated benchmark rows count once.
    """
    hits = stored(benchmark_hits(docs, benchmark), "benchmark-hits")
    words = (hits.select("doc_id", F.explode("words").alias("w")).distinct()
             .groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_hit")))
    items = (hits.select("doc_id", "item_id").distinct().groupBy("doc_id")
             .agg(F.sort_array(F.collect_list("item_id")).alias("items")))
    n_words = F.size(F.array_remove(F.split(ascii_lower(F.col("text")), NOT_A_WORD), "")).cast("long")
    return (docs.select("doc_id", n_words.alias("n_words"))
            .join(words.join(items, "doc_id"), "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.size(F.coalesce("items", F.array())).cast("long").alias("n_items"),
                    F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
                    F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, least_words: int = TELLING_WORDS) -> DataFrame:
    """``docs`` without the documents that hold a window of a benchmark item of at least ``least_words`` words."""
    benchmark = benchmark.where(F.size(word_hashes(F.col("text"))) >= least_words)
    return docs.join(benchmark_hits(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in the documents table."""
    return contamination(documents(spark, root), spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet"))
