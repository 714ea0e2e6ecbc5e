"""Pooled backbone features compared with block means taken picture by picture."""

import numpy as np
from pyspark.sql import functions as F

from rosterline.operators import backbone as B
from rosterline.plans import pictures


def test_pooled_features_are_block_means(spark, odd):
    prepared = {r.url: r for r in pictures.image_prepare(spark, odd).collect()}
    rows = pictures.pooled_backbone_features(spark, odd).collect()
    assert len(rows) == len(prepared) and any(r.error for r in rows) and any(r.features for r in rows)
    for r in rows:
        assert r.error == prepared[r.url].error and (r.features is None) == (r.error is not None)
        if r.features:
            picture = np.array(prepared[r.url].pixels).reshape(224, 224, 3)
            for c in (0, 1, 2, 3, 146, 147, 1279):
                y, x = divmod(c // 3 % 49, 7)
                block = picture[32 * y:32 * y + 32, 32 * x:32 * x + 32, c % 3]
                assert len(r.features) == 1280 and abs(r.features[c] - block.mean()) < 0.01


def test_pixels_do_not_leave_the_task_between_preparing_and_the_backbone(spark, odd):
    for features in (pictures.pooled_backbone_features(spark, odd), pictures.backbone_features(spark, odd)):
        plan = features._jdf.queryExecution().executedPlan().toString()
        assert plan.count("ArrowEvalPython [") == 1


def test_feature_maps_of_more_pictures_than_one_batch(spark):
    def model():
        return lambda pixels: pixels[:, :2] * len(pixels)

    rows = spark.range(5, numPartitions=1).select("id", F.array_repeat(F.col("id").cast("float"), 12).alias("pixels"))
    column = B.backbone_column(F.col("pixels"), model, size=2, batch_size=2)
    assert [list(r.maps) for r in rows.select(column.alias("maps")).collect()] == [[0, 0], [2, 2], [4, 4], [6, 6], [4, 4]]
