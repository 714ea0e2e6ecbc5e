"""Labels, thresholds and the picture classifier."""

import math

import pytest
from pyspark.sql import functions as F

from rosterline.operators.classify import label_encode, score_label
from rosterline.functions.draws import uniform
from rosterline.plans import datasets, learning
from rosterline.session import fresh_location


def test_label_and_threshold(spark):
    df = spark.createDataFrame([("MALE",), ("female",), ("other",), (" male ",), ("",), (None,)], "g string")
    assert [r[0] for r in df.select(label_encode(F.col("g"))).collect()] == [1, 0, 0, 0, 0, None]
    s = spark.createDataFrame([(0.4999,), (0.5,), (float("nan"),), (None,)], "p double")
    assert [r[0] for r in s.select(score_label(F.col("p"))).collect()] == ["female", "male", None, None]


def test_draws_are_balanced_and_repeatable(spark):
    df = spark.range(20000).select(F.col("id").cast("string").alias("id"))
    flags = df.select((uniform(0, "flip_h", F.col("id"), F.lit(1)) < 0.5).cast("double").alias("f"))
    share = flags.agg(F.avg("f")).first()[0]
    assert abs(share - 0.5) < 0.02
    a = df.repartition(3).select("id", uniform(7, F.col("id")).alias("u")).orderBy("id").collect()
    b = df.repartition(11).select("id", uniform(7, F.col("id")).alias("u")).orderBy("id").collect()
    assert a == b


@pytest.fixture(scope="module")
def sf01():
    import os
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_classifier_accuracy_and_reload(spark, sf01):
    metrics = {r["split"]: r for r in learning.gender_classifier_train(spark, sf01).collect()}
    assert metrics["val"]["rows"] >= 400
    assert metrics["val"]["accuracy"] >= 0.75
    same = learning.model_save_load(spark, sf01)
    assert same.filter(F.col("probability_before") != F.col("probability_after")).count() == 0


def test_writeback_and_batch_scores_agree_with_known_gender(spark, sf01):
    store = spark.read.parquet(f"{sf01}/profile_store.parquet")
    out = learning.prediction_writeback(spark, sf01)
    joined = out.alias("o").join(store.alias("s"), "id")
    updated = joined.filter(~F.col("o.prediction").eqNullSafe(F.col("s.prediction")))
    g = F.lower(F.col("s.gender"))
    known = updated.filter(g.isin("male", "female"))
    assert known.count() > 0
    assert known.select(F.avg((g == F.col("o.prediction")).cast("double"))).first()[0] >= 0.75
    assert out.count() == store.count()
    others = [c for c in store.columns if c not in ("id", "prediction")]
    changed = joined.filter(" OR ".join(f"NOT (o.{c} <=> s.{c})" for c in others))
    assert changed.count() == 0

    scored = learning.batch_gender_scoring(spark, sf01).filter(F.col("predicted_gender").isNotNull())
    owners = store.select(F.col("picture").alias("url"), F.lower(F.col("gender")).alias("g")) \
        .filter(F.col("g").isin("male", "female")).dropDuplicates(["url"])
    j = scored.join(owners, "url")
    assert j.select(F.avg((F.col("g") == F.col("predicted_gender")).cast("double"))).first()[0] >= 0.75


def log_loss(rows):
    return -sum(math.log(min(max(r.probability if r.label else 1 - r.probability, 1e-7), 1 - 1e-7)) for r in rows) / len(rows)


def test_folds_never_share_a_picture(spark, sf01):
    base = fresh_location(spark, "folds")
    rows = learning.unseen_picture_validation(spark, sf01, location=base).collect()
    fold, probability = {}, {}
    for r in rows:
        assert fold.setdefault(r.picture, r.fold) == r.fold and probability.setdefault(r.picture, r.probability) == r.probability
    assert set(fold.values()) == set(range(5)) and len(rows) == learning.labelled_rows(
        spark, sf01, learning.usable(spark.read.parquet(f"{base}/features"))).count()
    assert sum(r.predicted == r.label for r in rows) / len(rows) >= 0.7
    for m in spark.read.parquet(f"{base}/metrics").collect():
        own = [r for r in rows if r.fold == m.fold]
        assert (m.rows, m.accuracy) == (len(own), pytest.approx(sum(r.predicted == r.label for r in own) / len(own)))
        assert m.loss == pytest.approx(log_loss(own))


def test_head_on_backbone_features(spark, sf01):
    base = fresh_location(spark, "head")
    rows = {r.id: r for r in learning.backbone_head_train(spark, sf01, location=base).collect()}
    split = {r.id: (r.split, r.label) for r in datasets.training_set_build(spark, sf01).collect()}
    assert {i: (r.split, r.label) for i, r in rows.items()} == split
    unseen = [r for r in rows.values() if r.split == "val"]
    assert sum(r.predicted == r.label for r in unseen) / len(unseen) >= 0.75
    head = learning.PictureClassifier.load(spark, f"{base}/model")
    assert (head.prep.network, head.prep.mode) == ("block colours", "unit")
    again = head.probability(spark.read.parquet(f"{base}/labelled")).collect()
    assert all(r.probability == rows[r.id].probability for r in again)
