"""Jobs over landed profile pictures: fetch results, decoding, conversion, resizing, scaling."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.operators import fetches as FE
from rosterline.operators import images as I
from rosterline.session import fresh_location
from rosterline.sources.tables import read_table

URL_FETCH_SQL = """
WITH urls AS (SELECT DISTINCT picture AS url FROM profile_store WHERE picture IS NOT NULL)
SELECT u.url, p.http_status, CASE WHEN p.http_status = 200 THEN p.content END AS content,
       CASE WHEN p.url IS NULL THEN 'not_found'
            WHEN p.http_status <> 200 THEN 'http_' || p.http_status
            WHEN p.content IS NULL THEN 'no_content' END AS error
FROM urls u LEFT JOIN picture_files p ON p.url = u.url
"""


def pictures(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "picture_files", ["url", "http_status", "content_type", "content"])


def decoded(spark: SparkSession, root: str) -> DataFrame:
    return I.decode_images(pictures(spark, root).drop("content_type"))


def rgb(spark: SparkSession, root: str) -> DataFrame:
    return I.rgb_images(decoded(spark, root)).select("url", "height", "width", "data")


def url_fetch(spark: SparkSession, root: str) -> DataFrame:
    """Bytes behind each distinct picture URL of the profile table, fetched once, or the failure reason."""
    urls = read_table(spark, root, "profile_store", ["picture"]).filter(F.col("picture").isNotNull()) \
        .select(F.col("picture").alias("url")).distinct()
    files = pictures(spark, root).select("url", "http_status", "content")
    j = urls.join(files, "url", "left")
    error = (F.when(F.col("http_status").isNull(), F.lit("not_found"))
             .when(F.col("http_status") != 200, F.concat(F.lit("http_"), F.col("http_status").cast("string")))
             .when(F.col("content").isNull(), F.lit("no_content")))
    return j.select("url", "http_status", F.when(F.col("http_status") == 200, F.col("content")).alias("content"),
                    error.alias("error"))


def image_decode(spark: SparkSession, root: str) -> DataFrame:
    """Each landed picture decoded to height x width x channel samples, or an error."""
    return decoded(spark, root).select("url", "height", "width", "channels", "data", "error")


def picture_fetch_audit(spark: SparkSession, root: str) -> DataFrame:
    """Landed pictures counted by fetch and decode outcome, with bytes and mislabelled types."""
    d = I.decode_images(pictures(spark, root).withColumn("_bytes", F.coalesce(F.length("content"), F.lit(0))))
    outcome = F.coalesce(F.col("error"), F.lit("ok"))
    mislabelled = (F.col("error").isNull() & ~F.coalesce(F.col("content_type") == "image/png", F.lit(False)))
    return d.groupBy(outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("pictures"),
        F.sum("_bytes").cast("long").alias("total_bytes"),
        F.sum(mislabelled.cast("long")).alias("mislabelled"))


def all_fetches(spark: SparkSession, root: str) -> DataFrame:
    """Every fetch of a picture: the landed table and the further attempts."""
    return FE.landed_fetches(read_table(spark, root, "picture_files")).unionByName(FE.attempted_fetches(read_table(spark, root, "picture_fetches")))


def picture_store_refresh(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """The picture table after all further fetches: each URL's last good picture, and how its fetches went.

    The folded states are written, so that later fetches can be folded into
    them without these ones.
    """
    base = location or fresh_location(spark, "picture_store")
    FE.fold_fetches(FE.fetch_states(all_fetches(spark, root))).write.mode("overwrite").parquet(f"{base}/states")
    return FE.current_pictures(spark.read.parquet(f"{base}/states"))


def image_to_rgb(spark: SparkSession, root: str) -> DataFrame:
    """Every decoded picture as three channels: grey repeated, alpha dropped."""
    return rgb(spark, root)


def image_resize(spark: SparkSession, root: str, height: int = 224, width: int = 224) -> DataFrame:
    """Every RGB picture resized to height x width with bicubic resampling."""
    return I.resize_images(rgb(spark, root), height, width).select("url", "height", "width", "data")


def normalize_unit(spark: SparkSession, root: str) -> DataFrame:
    """RGB pixel values scaled to -1..1."""
    return rgb(spark, root).select("url", "height", "width", I.unit_pixels(F.col("data")).alias("pixels"))


def normalize_mean_bgr(spark: SparkSession, root: str) -> DataFrame:
    """Pixels reordered to BGR with the fixed per-channel means subtracted."""
    return rgb(spark, root).select("url", "height", "width", I.mean_bgr_pixels(F.col("data")).alias("pixels"))


def image_prepare(spark: SparkSession, root: str, height: int = 224, width: int = 224, make_model: Callable | None = None) -> DataFrame:
    """Every landed picture decoded, made RGB, resized and scaled to -1..1 in one pass, and given to a model if there is one."""
    return I.prepare_images(pictures(spark, root).drop("content_type"), height, width, make_model=make_model).select(
        "url", "pixels", "error")


def global_avg_pool(spark: SparkSession, root: str) -> DataFrame:
    """Mean of each channel over all positions of each RGB picture."""
    return rgb(spark, root).select("url", I.channel_means(F.col("data")).alias("means"))


def score_to_label(spark: SparkSession, root: str, positive: str = "male", negative: str = "female",
                   threshold: float = 0.5) -> DataFrame:
    """Stand-in probability per picture turned into a class name, the positive class at the threshold."""
    from rosterline.operators.classify import score_label
    d = decoded(spark, root)
    scored = I.rgb_images(d).select("url", I.rgb_score(F.col("data")).alias("score"))
    allrows = d.select("url").join(scored, "url", "left")
    return allrows.select("url", "score", score_label(F.col("score"), positive, negative, threshold).alias("label"))


def backbone_features(spark: SparkSession, root: str, model_path: str | None = None, grid: int = 7,
                      channels: int = 1280) -> DataFrame:
    """A frozen backbone's grid x grid x channels feature map per prepared picture.

    With ``model_path`` an ONNX network is used; otherwise the seeded
    projection stand-in with the same output shape.
    """
    from rosterline.operators import backbone as B
    from rosterline.session import ship_package
    ship_package(spark)
    make = B.onnx_backbone(model_path) if model_path else B.projection_backbone(grid, channels)
    maps = image_prepare(spark, root, make_model=make).filter(F.col("error").isNull())
    return maps.select("url", F.lit(grid).alias("height"), F.lit(grid).alias("width"),
                       F.lit(channels).alias("channels"), F.col("pixels").alias("features"))


def pooled_backbone_features(spark: SparkSession, root: str, model_path: str | None = None,
                             channels: int = 1280) -> DataFrame:
    """One value per backbone channel for every landed picture, or the reason why it has none.

    With ``model_path`` an ONNX network is used, otherwise a stand-in that
    gives the mean colours of 7 x 7 blocks.
    """
    from rosterline.operators import backbone as B
    from rosterline.session import ship_package
    ship_package(spark)
    make = B.onnx_backbone(model_path) if model_path else B.block_backbone(channels=channels)
    return image_prepare(spark, root, make_model=B.pooled(make, channels)).select("url", F.col("pixels").alias("features"), "error")
