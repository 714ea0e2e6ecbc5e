"""Score texts for toxicity with boosted trees over a few dense measures.

The measures are densities of insulting words, how near they stand to "you",
and rates of capitals, punctuation and letters hidden behind signs.  Part of
the lexicon is learned from labelled texts, so that it follows the corpus.
Isotonic regression turns the trees' output into a probability.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.llm.frames import ascii_lower, documents, stored

#: Insults that count whatever the labelled texts hold.
INSULTS = ["asshole", "bastard", "bitch", "crap", "damn", "disgusting", "dumb", "filthy", "freak", "garbage", "hate",
           "idiot", "kill", "loser", "moron", "pathetic", "scum", "shut", "stupid", "trash", "ugly", "vermin", "worthless"]
YOU = ["you", "your", "yours", "u", "tu", "te", "du", "dich", "dir", "vous", "toi", "usted"]
#: Labelled texts that the lexicon and the trees learn from, at most; chosen by a hash of doc_id.
FIT_ROWS = 20_000
#: Words that the learned lexicon holds at most.
LEARNED_WORDS = 100
MEASURES = ["insults", "learned", "distinct", "per_100", "near_you", "capitals", "shouted", "punctuation", "hidden", "disguised", "log_words"]
#: A word with digits or signs between its letters, and the letters that these stand for; a star stands for any.
DISGUISED = r"[a-z]++(?:[0-9@$!*]++[a-z]++)++"
SIGNS, LETTERS = "0134578@$!*", "oieastbasi"


def words_of(text: Column) -> Column:
    """Lower-cased words; everything but letters separates them."""
    return F.array_remove(F.split(ascii_lower(text), r"[^a-z\x80-\x{10FFFF}]+"), "")


def learn_lexicon(texts: DataFrame, size: int = LEARNED_WORDS) -> list[str]:
    """Words far more frequent in texts of label 1 than in the others, most telling first."""
    seen = texts.select("label", F.explode_outer(F.array_distinct(words_of(F.col("text")))).alias("word")).where("word is not null")
    by_word = seen.groupBy("word").agg(F.sum("label").alias("bad"), F.count(F.lit(1)).alias("n")).where("bad >= 3")
    n, bad = texts.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    odds = F.log((F.col("bad") + 0.1) / (bad + 1.0)) - F.log((F.col("n") - F.col("bad") + 0.5) / (n - bad + 1.0))
    top = by_word.select("word", "bad", odds.alias("odds")).where("odds > 2").orderBy(F.desc(F.col("odds") * F.sqrt("bad")), "word")
    return [r.word for r in top.limit(size).collect()]


def measures(docs: DataFrame, learned: list[str]) -> DataFrame:
    """``docs`` with the columns of MEASURES, all 0 for a null or empty text."""
    def listed(words):
        return f"array({', '.join(repr(w) for w in words)})" if words else "cast(array() as array<string>)"

    text = F.coalesce("text", F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))

    def rate(pattern: str) -> Column:
        return F.length(F.regexp_replace(text, pattern, "")) / size

    every = [*dict.fromkeys([*INSULTS, *learned])]
    def unmasked(words: str) -> str:
        return f"transform({words}, x -> translate(x, '{SIGNS}', '{LETTERS}'))"

    # A join would spread one text over many rows; the lists are short and fixed, so they stay in the expression.
    out = (docs.withColumn("w", words_of(text)).withColumn("masked", F.regexp_extract_all(ascii_lower(text), F.lit(DISGUISED), F.lit(0)))
           .withColumn("bad", F.expr(f"filter(concat(w, {unmasked('masked')}), x -> x in ({', '.join(map(repr, every))}))")))
    near = rf"\b({'|'.join(YOU)})\b(\W+\w+){{0,3}}?\W+({'|'.join(every)})\b|\b({'|'.join(every)})\b(\W+\w+){{0,3}}?\W+({'|'.join(YOU)})\b"
    return out.select(
        *docs.columns,
        F.expr(f"size(array_intersect(bad, {listed(INSULTS)}))").cast("double").alias("insults"),
        F.expr(f"size(array_intersect(bad, {listed(learned)}))").cast("double").alias("learned"),
        F.size(F.array_distinct("bad")).cast("double").alias("distinct"),
        (100.0 * F.size("bad") / F.greatest(F.size("w"), F.lit(1))).alias("per_100"),
        F.when(F.size("bad") > 0, F.regexp_count(F.lower(text), F.lit(near))).otherwise(0).cast("double").alias("near_you"),
        rate("[^A-Z]+").alias("capitals"), rate(r"[^!?]+").alias("shouted"), rate(r"[^.,;:!?]+").alias("punctuation"),
        rate(r"[^*$@#%&0-9]+").alias("hidden"),
        (100.0 * F.size("masked") / F.greatest(F.size("w"), F.lit(1))).alias("disguised"), F.log1p(F.size("w")).alias("log_words"))


def train(docs: DataFrame, labels: DataFrame, seed: int = 7) -> tuple[list[str], PipelineModel | None]:
    """The learned lexicon and the fitted trees with their calibration.

    ``labels`` holds doc_id and label (0 or 1).  At most FIT_ROWS texts are used.
    A third of them is kept from the trees for the calibration.  There is no model
    if the trees lack texts of either label, or the calibration has none.
    """
    chosen = (labels.where("doc_id is not null and label in (0, 1)").select("doc_id", "label")
              .orderBy(F.xxhash64("doc_id", F.lit(seed))).limit(FIT_ROWS))
    texts = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "toxicity-texts")
    part = F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), F.lit(3))
    lexicon = learn_lexicon(texts.where(part > 0))
    fit = stored(measures(texts, lexicon).withColumn("part", part).withColumn("label", F.col("label").cast("double")), "toxicity-fit")
    kinds = {(r.fits, r.label) for r in fit.select((F.col("part") > 0).alias("fits"), "label").distinct().collect()}
    if not {(True, 0.0), (True, 1.0)} <= kinds or all(fits for fits, _ in kinds):
        return lexicon, None
    trees = Pipeline(stages=[
        VectorAssembler(inputCols=MEASURES, outputCol="measures"),
        GBTClassifier(featuresCol="measures", labelCol="label", maxDepth=4, maxIter=25, stepSize=0.2, seed=seed),
    ]).fit(fit.where("part > 0"))
    calibration = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(
        _raw(trees.transform(fit.where("part = 0"))))
    return lexicon, PipelineModel(stages=[*trees.stages, calibration])


def _raw(df: DataFrame) -> DataFrame:
    return df.withColumn("raw", vector_to_array("probability")[1])


def score(docs: DataFrame, lexicon: list[str], model: PipelineModel | None) -> DataFrame:
    """doc_id and score, the probability of label 1, for every row; empty texts get one too.

    Without a model every score is 0.
    """
    if model is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    *trees, calibration = model.stages
    scored = reduce(lambda df, stage: stage.transform(df), trees, measures(docs.select("doc_id", "text"), lexicon).drop("text"))
    return calibration.transform(_raw(scored)).select("doc_id", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of the documents table, learned from four fifths of its labels."""
    docs = documents(spark, root)
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    labels = spark.read.parquet(f"{root.rstrip('/')}/labels.parquet").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    return score(docs, *train(docs, labels)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
