"""Jobs without a SQL statement, run on the odd tables: output columns, unique keys and basic invariants."""

import pytest
from pyspark.sql import functions as F

from rosterline.plans import datasets, learning, pictures, streams, topic, vectors


CASES = {
    "approx_hot_profiles": (topic.approx_hot_profiles, ["key", "est_messages"], ["key"]),
    "approx_distinct_profiles": (topic.approx_distinct_profiles, ["day", "approx_distinct"], ["day"]),
    "image_decode": (pictures.image_decode, ["url", "height", "width", "channels", "data", "error"], ["url"]),
    "picture_fetch_audit": (pictures.picture_fetch_audit, ["outcome", "pictures", "total_bytes", "mislabelled"],
                            ["outcome"]),
    "image_to_rgb": (pictures.image_to_rgb, ["url", "height", "width", "data"], ["url"]),
    "image_resize": (pictures.image_resize, ["url", "height", "width", "data"], ["url"]),
    "normalize_unit": (pictures.normalize_unit, ["url", "height", "width", "pixels"], ["url"]),
    "normalize_mean_bgr": (pictures.normalize_mean_bgr, ["url", "height", "width", "pixels"], ["url"]),
    "image_prepare": (pictures.image_prepare, ["url", "pixels", "error"], ["url"]),
    "global_avg_pool": (pictures.global_avg_pool, ["url", "means"], ["url"]),
    "score_to_label": (pictures.score_to_label, ["url", "score", "label"], ["url"]),
    "training_set_build": (datasets.training_set_build,
                           ["id", "picture", "label", "split", "position", "batch_id", "height", "width"], ["id"]),
    "classifier_metrics": (datasets.classifier_metrics, ["split", "rows", "accuracy", "loss"], ["split"]),
    "augment_flip": (datasets.augment_flip, ["id", "copy", "flip_h", "flip_v", "data"], ["id", "copy"]),
    "augment_rotate": (datasets.augment_rotate, ["id", "copy", "angle", "data"], ["id", "copy"]),
    "augment_zoom": (datasets.augment_zoom, ["id", "copy", "zoom", "data"], ["id", "copy"]),
    "train_head": (learning.train_head, ["id", "label", "probability", "predicted"], ["id"]),
    "gender_classifier_train": (learning.gender_classifier_train, ["split", "rows", "accuracy", "loss"], ["split"]),
    "model_save_load": (learning.model_save_load, ["id", "probability_before", "probability_after"], ["id"]),
    "batch_predict": (learning.batch_predict, ["request_id", "position", "url", "score", "predicted_gender", "error"],
                      ["request_id", "position"]),
    "batch_gender_scoring": (learning.batch_gender_scoring,
                             ["request_id", "position", "url", "predicted_gender", "error"], ["request_id", "position"]),
    "prediction_writeback": (learning.prediction_writeback,
                             ["id", "firstname", "lastname", "gender", "prediction", "address", "postcode", "email",
                              "username", "registrationdate", "phone", "picture"], ["id"]),
    "stream_predict": (streams.stream_predict,
                       ["kafka_partition", "kafka_offset", "id", "firstname", "lastname", "gender", "picture", "score",
                        "predicted_gender", "error"], ["kafka_partition", "kafka_offset"]),
    "predict_error_capture": (streams.predict_error_capture, ["kafka_partition", "kafka_offset", "picture",
                                                              "error_kind"], ["kafka_partition", "kafka_offset"]),
    "stream_gender_scoring": (streams.stream_gender_scoring,
                              ["kafka_partition", "kafka_offset", "id", "firstname", "lastname", "gender", "picture",
                               "predicted_gender", "error"], ["kafka_partition", "kafka_offset"]),
    "approx_word_neighbours": (vectors.approx_word_neighbours, ["query_id", "rank", "neighbour", "similarity"],
                               ["query_id", "rank"]),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_columns_and_keys(spark, odd, name):
    job, columns, key = CASES[name]
    df = job(spark, odd)
    assert df.columns == columns
    assert df.groupBy(*key).count().filter(F.col("count") > 1).count() == 0


def test_decoded_rows_are_consistent(spark, odd):
    d = pictures.image_decode(spark, odd)
    bad = d.filter((F.col("error").isNull() != F.col("data").isNotNull())
                   | (F.col("error").isNull() & (F.length("data") != F.col("height") * F.col("width") * F.col("channels"))))
    assert bad.count() == 0
    sized = pictures.image_resize(spark, odd).filter(F.length("data") != 224 * 224 * 3)
    assert sized.count() == 0


def test_scores_and_labels_agree(spark, odd):
    s = pictures.score_to_label(spark, odd)
    wrong = s.filter((F.col("score") >= 0.5) & (F.col("label") != "male")
                     | (F.col("score") < 0.5) & (F.col("label") != "female")
                     | F.col("score").isNull() & F.col("label").isNotNull())
    assert wrong.count() == 0


def test_every_requested_url_gets_a_row(spark, odd):
    out = learning.batch_predict(spark, odd)
    listed = spark.read.parquet(f"{odd}/predict_requests.parquet").select(F.sum(F.size("urls"))).first()[0]
    assert out.count() == listed
    assert out.filter(F.col("predicted_gender").isNull() & F.col("error").isNull()).count() == 0
