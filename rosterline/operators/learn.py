"""The two-class picture classifier: features, training, scoring, saving and loading.

Pixel work happens once per distinct picture: each picture is made RGB,
resized to 224 x 224 and average-pooled to a coarse grid (8 x 8 x 3 by
default), the frozen stand-in for a pretrained backbone.  The pooled features are stored keyed by URL, so
training and scoring join to them instead of decoding again.  The head is
MLlib's logistic regression, which trains on full batches with L-BFGS and
runs its scoring in the JVM.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.operators import images as I
from rosterline.operators.classify import binary_cross_entropy, score_label


@dataclass
class Preprocessing:
    """How pictures become features; saved with the model so scoring matches training."""
    size: int = 224
    grid: int = 8
    mode: str = "unit"
    positive: str = "male"
    negative: str = "female"
    threshold: float = 0.5
    #: Name of the backbone whose pooled features the head takes; none where it takes the pooled picture itself.
    network: str | None = None


def feature_table(pictures: DataFrame, prep: Preprocessing) -> DataFrame:
    """``url, http_status, features, error`` for every landed picture, decoded once.

    ``features`` is null and ``error`` says why when the picture cannot be used.
    """
    rows = I.picture_features(pictures.select("url", "http_status", "content"), prep.size, prep.grid, prep.mode)
    return rows.select("url", "http_status", "features", "error")


def usable(features: DataFrame) -> DataFrame:
    """The rows of a feature table whose picture decoded."""
    return features.filter(F.col("error").isNull()).select("url", "features")


def picture_error(features: DataFrame) -> DataFrame:
    """``url, error`` with fetch failures named by status (``http_404``), from a feature table."""
    return features.select("url", F.when(F.col("error") == "http_error",
                                         F.concat(F.lit("http_"), F.col("http_status").cast("string")))
                           .otherwise(F.col("error")).alias("error"))


@dataclass
class PictureClassifier:
    model: LogisticRegressionModel
    prep: Preprocessing

    def probability(self, features: DataFrame, out: str = "probability") -> DataFrame:
        """Add the probability of the positive class to rows carrying ``features``."""
        vec = features.withColumn("_fv", array_to_vector(F.col("features")))
        scored = self.model.setFeaturesCol("_fv").setProbabilityCol("_prob") \
            .setRawPredictionCol("_raw").setPredictionCol("_pred").transform(vec)
        prob = vector_to_array(F.col("_prob"))[1]
        return scored.withColumn(out, F.when(F.isnan(prob), F.lit(None)).otherwise(prob)) \
            .drop("_fv", "_prob", "_raw", "_pred")

    def label(self, probability: F.Column) -> F.Column:
        return score_label(probability, self.prep.positive, self.prep.negative, self.prep.threshold)

    def save(self, path: str) -> None:
        """Write the model and its preprocessing to ``path``, replacing an earlier one."""
        self.model.write().overwrite().save(f"{path}/head")
        spark = SparkSession.getActiveSession()
        spark.createDataFrame([(json.dumps(asdict(self.prep)),)], "prep string") \
            .coalesce(1).write.mode("overwrite").text(f"{path}/preprocessing")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "PictureClassifier":
        model = LogisticRegressionModel.load(f"{path}/head")
        prep = json.loads(spark.read.text(f"{path}/preprocessing").first()[0])
        return PictureClassifier(model, Preprocessing(**prep))


def train_classifier(train: DataFrame, prep: Preprocessing, max_iter: int = 40,
                     reg: float = 0.01) -> PictureClassifier:
    """Fit the head on rows with ``features`` (array<double>) and ``label`` (0/1)."""
    data = train.select(array_to_vector(F.col("features")).alias("_fv"), F.col("label").cast("double").alias("_y"))
    lr = LogisticRegression(featuresCol="_fv", labelCol="_y", maxIter=max_iter, regParam=reg,
                            elasticNetParam=0.0, standardization=True)
    return PictureClassifier(lr.fit(data), prep)


def split_metrics(scored: DataFrame, split: str = "split", label: str = "label",
                  probability: str = "probability", threshold: float = 0.5) -> DataFrame:
    """Rows, accuracy and mean clipped binary cross-entropy per split."""
    hit = ((F.col(probability) >= threshold).cast("int") == F.col(label)).cast("double")
    return scored.groupBy(split).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(hit).alias("accuracy"),
        F.avg(binary_cross_entropy(F.col(label), F.col(probability))).alias("loss"))
