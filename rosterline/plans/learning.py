"""Train, evaluate, save, load and apply the gender picture classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.functions.draws import uniform
from rosterline.operators import images as I
from rosterline.operators import keyed as K
from rosterline.operators.classify import label_encode
from rosterline.operators.learn import (PictureClassifier, Preprocessing, feature_table, picture_error,
                                        split_metrics, train_classifier, usable)
from rosterline.operators.messages import TABLE_COLUMNS
from rosterline.plans.datasets import exclusions, split_rows
from rosterline.plans.pictures import pooled_backbone_features
from rosterline.session import fresh_location
from rosterline.sources.tables import read_table


def _pictures(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "picture_files", ["url", "http_status", "content"])


def picture_feature_table(spark: SparkSession, root: str, location: str | None = None,
                          prep: Preprocessing | None = None) -> DataFrame:
    """Pooled features computed once per landed picture and written keyed by URL, with the reason
    a picture cannot be used in place of its features."""
    prep = prep or Preprocessing()
    path = location or fresh_location(spark, "picture_features")
    feature_table(_pictures(spark, root), prep).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def labelled_features(spark: SparkSession, root: str, features: DataFrame, prep: Preprocessing) -> DataFrame:
    """Labelled profiles with a decodable picture, their features, split and position."""
    profiles = read_table(spark, root, "profile_store", ["id", "gender", "picture"])
    labelled = profiles.select("id", F.col("picture").alias("url"),
                               label_encode(F.col("gender"), prep.positive).alias("label")) \
        .filter(F.col("label").isNotNull())
    # Rank the small rows first; the feature arrays join afterwards so they are not sorted.
    decodable = features.select("url")
    split = split_rows(labelled.join(decodable, "url"))
    return split.join(features, "url")


def fit(spark: SparkSession, root: str, location: str | None = None,
        prep: Preprocessing | None = None) -> tuple[PictureClassifier, DataFrame, str]:
    """Train on the train split; returns the model, the labelled rows with probabilities, and its folder."""
    prep = prep or Preprocessing()
    base = location or fresh_location(spark, "gender_classifier")
    table = picture_feature_table(spark, root, f"{base}/features", prep)
    rows = labelled_features(spark, root, usable(table), prep)
    rows.write.mode("overwrite").parquet(f"{base}/labelled")
    rows = spark.read.parquet(f"{base}/labelled")
    model = train_classifier(rows.filter(F.col("split") == "train"), prep)
    model.save(f"{base}/model")
    exclusions(spark, root, table.select(F.col("url").alias("picture"), "error")) \
        .write.mode("overwrite").parquet(f"{base}/excluded")
    return model, model.probability(rows), base


def saved_classifier(spark: SparkSession, root: str, base: str, model: str | None = None) -> tuple[PictureClassifier, DataFrame]:
    """A classifier loaded from its folder, and the features of the landed pictures as it needs them.

    ``model`` is the location of an earlier training, which stays as it is and
    trains nothing.  Without it a classifier is trained and saved in ``base`` first.
    """
    if model is None:
        _, _, base = fit(spark, root, base)
        return PictureClassifier.load(spark, f"{base}/model"), spark.read.parquet(f"{base}/features")
    loaded = PictureClassifier.load(spark, f"{model}/model")
    return loaded, picture_feature_table(spark, root, f"{base}/features", loaded.prep)


def gender_classifier_train(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Train the picture classifier, save it with its preprocessing, and report accuracy and loss per split."""
    model, scored, _ = fit(spark, root, location)
    return split_metrics(scored)


def labelled_rows(spark: SparkSession, root: str, features: DataFrame, positive: str = "male") -> DataFrame:
    """id, picture, label and features of every labelled profile whose picture is in ``features`` (url, features)."""
    rows = read_table(spark, root, "profile_store", ["id", "gender", "picture"]).select(
        "id", "picture", label_encode(F.col("gender"), positive).alias("label")).where("label IS NOT NULL")
    return rows.join(features.withColumnRenamed("url", "picture"), "picture")


def unseen_picture_validation(spark: SparkSession, root: str, folds: int = 5, seed: int = 0, location: str | None = None) -> DataFrame:
    """Every labelled profile with the probability that a classifier gives which has never seen its picture.

    Pictures are dealt to folds by a hashed draw, so profiles that share one
    stay together.  Each fold is scored by a classifier trained on all others.
    Accuracy and loss of each fold are written beside the rows.
    """
    base, prep = location or fresh_location(spark, "unseen_pictures"), Preprocessing()
    features = usable(picture_feature_table(spark, root, f"{base}/features", prep))
    fold = F.floor(uniform(seed, "fold", F.col("picture")) * folds).cast("int")
    labelled_rows(spark, root, features, prep.positive).withColumn("fold", fold).write.mode("overwrite").parquet(f"{base}/labelled")
    rows = spark.read.parquet(f"{base}/labelled")
    for k in [r.fold for r in rows.select("fold").distinct().collect()]:
        others = rows.where(F.col("fold") != k)
        # A lone fold has nothing to learn from; its rows get the even chance.
        scored = (rows.where(F.col("fold") == k).withColumn("probability", F.lit(0.5)) if others.isEmpty()
                  else train_classifier(others, prep).probability(rows.where(F.col("fold") == k)))
        scored.withColumn("predicted", (F.col("probability") >= prep.threshold).cast("int")).select(
            "id", "picture", "label", "fold", "probability", "predicted").write.mode("overwrite").parquet(f"{base}/scored/part={k}")
    if rows.isEmpty():
        return rows.select("id", "picture", "label", "fold", F.lit(0.5).alias("probability"), F.lit(1).alias("predicted"))
    scored = spark.read.parquet(f"{base}/scored").drop("part")
    split_metrics(scored, "fold").write.mode("overwrite").parquet(f"{base}/metrics")
    return scored


def backbone_head_train(spark: SparkSession, root: str, model_path: str | None = None, location: str | None = None) -> DataFrame:
    """Fit a two-class head on the pooled features of a frozen backbone, and score every labelled profile with it.

    The backbone is that of :func:`~rosterline.plans.pictures.pooled_backbone_features`.
    The head is saved with its name and preprocessing mode, and accuracy and
    loss of each split beside it.
    """
    base = location or fresh_location(spark, "backbone_head")
    prep = Preprocessing(network=model_path or "block colours")
    (pooled_backbone_features(spark, root, model_path).where("error IS NULL").select("url", "features")
     .write.mode("overwrite").parquet(f"{base}/features"))
    features = spark.read.parquet(f"{base}/features")
    split = split_rows(labelled_rows(spark, root, features.select("url"), prep.positive)).select("id", "picture", "split", "label")
    split.join(features.withColumnRenamed("url", "picture"), "picture").write.mode("overwrite").parquet(f"{base}/labelled")
    rows = spark.read.parquet(f"{base}/labelled")
    head = train_classifier(rows.where("split = 'train'"), prep)
    head.save(f"{base}/model")
    scored = head.probability(rows)
    split_metrics(scored).write.mode("overwrite").parquet(f"{base}/metrics")
    return scored.select("id", "split", "label", "probability", (F.col("probability") >= prep.threshold).cast("int").alias("predicted"))


def train_head(spark: SparkSession, root: str, passes: int = 40) -> DataFrame:
    """Fit the head on 16 x 16 scaled pictures and report probability and prediction per validation row."""
    prep = Preprocessing(size=16, grid=16)
    features = usable(feature_table(_pictures(spark, root), prep))
    rows = labelled_features(spark, root, features, prep)
    model = train_classifier(rows.filter(F.col("split") == "train"), prep, max_iter=passes)
    val = model.probability(rows.filter(F.col("split") == "val"))
    return val.select("id", "label", "probability", (F.col("probability") >= 0.5).cast("int").alias("predicted"))


def model_save_load(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Scores of the trained model before saving and after reloading it from its folder."""
    model, scored, base = fit(spark, root, location)
    before = scored.select("id", F.col("probability").alias("probability_before"))
    reloaded = PictureClassifier.load(spark, f"{base}/model")
    rows = spark.read.parquet(f"{base}/labelled")
    after = reloaded.probability(rows).select("id", F.col("probability").alias("probability_after"))
    return before.join(after, "id")


def score_pictures(model: PictureClassifier, table: DataFrame) -> DataFrame:
    """``url, probability, predicted_gender, error`` for every landed picture of a feature table."""
    scored = model.probability(usable(table)).select("url", "probability")
    j = picture_error(table).join(scored, "url", "left")
    return j.select("url", "probability", model.label(F.col("probability")).alias("predicted_gender"), "error")


def requested_urls(spark: SparkSession, root: str) -> DataFrame:
    """One row per element of every scoring request, in list order."""
    req = read_table(spark, root, "predict_requests", ["request_id", "urls"])
    return req.select("request_id", F.posexplode("urls").alias("position", "url"))


def _attach(requests: DataFrame, scored: DataFrame) -> DataFrame:
    """Join requested URLs to per-picture results; unknown URLs and nulls get an error."""
    j = requests.join(scored, "url", "left")
    error = (F.when(F.col("url").isNull(), F.lit("null_url"))
             .when(F.col("_known").isNull(), F.lit("not_found"))
             .otherwise(F.col("error")))
    return j.withColumn("error", error)


def batch_gender_scoring(spark: SparkSession, root: str, location: str | None = None, model: str | None = None) -> DataFrame:
    """Every URL of every scoring request labelled by the saved classifier (see :func:`saved_classifier`), duplicates included."""
    loaded, features = saved_classifier(spark, root, location or fresh_location(spark, "batch_scoring"), model)
    scored = score_pictures(loaded, features).withColumn("_known", F.lit(True))
    out = _attach(requested_urls(spark, root), scored)
    return out.select("request_id", F.col("position").cast("int"), "url", "predicted_gender", "error")


def stand_in_scores(spark: SparkSession, root: str) -> DataFrame:
    """``url, score, error`` with the fixed stand-in scorer (mean RGB value / 255)."""
    d = I.decode_images(_pictures(spark, root))
    rgb = I.rgb_images(d).select("url", I.rgb_score(F.col("data")).alias("score"))
    errs = d.select("url", F.when(F.col("error") == "http_error",
                                  F.concat(F.lit("http_"), F.col("http_status").cast("string")))
                    .otherwise(F.col("error")).alias("error"))
    return errs.join(rgb, "url", "left")


def batch_predict(spark: SparkSession, root: str) -> DataFrame:
    """Every URL of every scoring request labelled by the fixed stand-in scorer, duplicates included."""
    from rosterline.operators.classify import score_label
    scored = stand_in_scores(spark, root).withColumn("_known", F.lit(True))
    out = _attach(requested_urls(spark, root), scored)
    return out.select("request_id", F.col("position").cast("int"), "url", "score",
                      score_label(F.col("score")).alias("predicted_gender"), "error")


def prediction_writeback(spark: SparkSession, root: str, location: str | None = None, model: str | None = None) -> DataFrame:
    """Write each profile's gender, as the saved classifier predicts it, into the prediction column through last-write-wins."""
    base = location or fresh_location(spark, "prediction_writeback")
    scored = score_pictures(*saved_classifier(spark, root, base, model)) \
        .filter(F.col("predicted_gender").isNotNull())
    store = read_table(spark, root, "profile_store", TABLE_COLUMNS)
    targets = store.select("id", F.col("picture").alias("url")).join(scored, "url")
    writes = targets.select(F.col("id").alias("key"), F.col("predicted_gender").alias("prediction"))
    ord_ = K.order_key(K.CHANGE_TIER, F.current_timestamp(), K.SOURCE_REQUEST, F.lit(0), F.lit(0))
    changes = K.column_writes(writes, F.col("key"), ord_, {"prediction": F.col("prediction")})
    resolved = K.resolve_changes(K.base_changes(store).unionByName(changes))
    resolved.write.mode("overwrite").parquet(f"{base}/table")
    return spark.read.parquet(f"{base}/table")
