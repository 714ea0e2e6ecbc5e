"""Jobs that assemble the labelled picture dataset: labels, pairing, exact splits, orders, batches, augmentation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.functions.draws import hash_hex, uniform
from rosterline.operators import images as I
from rosterline.operators.classify import binary_cross_entropy, label_encode as encode
from rosterline.operators.ranking import rank_by_hash
from rosterline.session import fresh_location
from rosterline.sources.tables import read_table

TRAIN_FRACTION = 0.8
BATCH_SIZE = 32

LABEL_ENCODE_SQL = """
SELECT id, gender, CASE WHEN gender IS NOT NULL THEN CAST(lower(gender) = 'male' AS INTEGER) END AS label
FROM profile_store
"""

_PAIRS_SQL = """
WITH pairs AS (
    SELECT s.id, s.picture, CAST(lower(s.gender) = 'male' AS INTEGER) AS label, p.content
    FROM profile_store s JOIN picture_files p ON p.url = s.picture
    WHERE s.gender IS NOT NULL AND p.http_status = 200 AND p.content IS NOT NULL),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY md5(id), id) - 1 AS position, count(*) OVER () AS n FROM pairs),
split AS (SELECT *, CASE WHEN position < floor(0.8 * n) THEN 'train' ELSE 'val' END AS split FROM ranked)
"""

PAIR_IMAGES_LABELS_SQL = _PAIRS_SQL + "SELECT id, picture, label, content FROM pairs"

SPLIT_SIZES_SQL = _PAIRS_SQL + """
SELECT count(*) AS n, CAST(floor(0.8 * count(*)) AS BIGINT) AS train,
       count(*) - CAST(floor(0.8 * count(*)) AS BIGINT) AS val FROM pairs
"""

TRAINING_SAMPLE_SQL = """
SELECT id, picture, gender FROM profile_store ORDER BY md5(id), id LIMIT 150
"""

TRAIN_VAL_SPLIT_SQL = _PAIRS_SQL + "SELECT id, position, split, label FROM split"

BATCH_ROWS_SQL = _PAIRS_SQL + """
SELECT id, position, CAST(floor(position / 32) AS BIGINT) AS batch_id FROM split WHERE split = 'train'
"""

SHUFFLE_ROWS_SQL = _PAIRS_SQL + """
, epochs AS (SELECT CAST(range AS INTEGER) AS epoch FROM range(1, 41))
SELECT epoch, id, row_number() OVER (PARTITION BY epoch ORDER BY md5('0:' || epoch || ':' || id), id) - 1 AS position
FROM split, epochs WHERE split = 'train'
"""


def profiles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "profile_store", ["id", "gender", "picture"])


def label_encode(spark: SparkSession, root: str, positive: str = "male") -> DataFrame:
    """Each profile's gender as the 0/1 label; null genders stay null and are left out of training."""
    return profiles(spark, root).select("id", "gender", encode(F.col("gender"), positive).alias("label"))


def pair_images_labels(spark: SparkSession, root: str, positive: str = "male") -> DataFrame:
    """Labelled profiles joined to their landed picture bytes by URL."""
    labelled = profiles(spark, root).select("id", "picture", encode(F.col("gender"), positive).alias("label")) \
        .filter(F.col("label").isNotNull())
    files = (read_table(spark, root, "picture_files", ["url", "http_status", "content"])
             .filter((F.col("http_status") == 200) & F.col("content").isNotNull())
             .select(F.col("url").alias("picture"), "content"))
    return labelled.join(files, "picture").select("id", "picture", "label", "content")


def split_rows(rows: DataFrame, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Exact split: rows ranked by MD5 of id then id; the first floor(fraction * n) train."""
    ranked = rank_by_hash(rows.withColumn("_h", hash_hex(F.col("id"))), "_h", "id", total="_rows").drop("_h")
    train = F.floor(F.lit(fraction) * F.col("_rows"))
    return ranked.withColumn("split", F.when(F.col("position") < train, F.lit("train")).otherwise(F.lit("val"))) \
        .withColumn("_train_count", train.cast("long")).drop("_rows")


def split_sizes(spark: SparkSession, root: str, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """n labelled picture rows, with train = floor(fraction * n) and val the rest."""
    n = pair_images_labels(spark, root).agg(F.count(F.lit(1)).alias("n"))
    return n.select("n", F.floor(F.lit(fraction) * F.col("n")).cast("long").alias("train"),
                    (F.col("n") - F.floor(F.lit(fraction) * F.col("n"))).cast("long").alias("val"))


def training_sample(spark: SparkSession, root: str, n: int | None = 150) -> DataFrame:
    """Picture URL and gender of n profiles in MD5-of-id order (every row when n is None)."""
    ordered = profiles(spark, root).withColumn("_h", hash_hex(F.col("id")))
    if n is None:
        return ordered.select("id", "picture", "gender")
    return ordered.orderBy("_h", "id").limit(n).select("id", "picture", "gender")


def train_val_split(spark: SparkSession, root: str, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Exact, repeatable train/validation split of the labelled picture rows."""
    return split_rows(pair_images_labels(spark, root).drop("content"), fraction).select(
        "id", "position", "split", "label")


def batch_rows(spark: SparkSession, root: str, size: int = BATCH_SIZE) -> DataFrame:
    """Training rows grouped into consecutive batches of ``size``, the last one short."""
    train = train_val_split(spark, root).filter(F.col("split") == "train")
    return train.select("id", "position", F.floor(F.col("position") / size).cast("long").alias("batch_id"))


def shuffle_rows(spark: SparkSession, root: str, epochs: int = 40, seed: int = 0) -> DataFrame:
    """A fresh, repeatable order of the training rows for every epoch."""
    train = train_val_split(spark, root).filter(F.col("split") == "train").select("id")
    per_epoch = train.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs))))
    keyed = per_epoch.withColumn("_h", hash_hex(F.lit(seed), F.col("epoch"), F.col("id")))
    return rank_by_hash(keyed, "_h", "id", ["epoch"]).select(F.col("epoch").cast("int"), "id", "position")


def decoded_pictures(spark: SparkSession, root: str) -> DataFrame:
    """Every landed picture decoded once, keyed by URL (``picture``), with its size and samples."""
    files = read_table(spark, root, "picture_files", ["url", "http_status", "content"])
    return I.decode_images(files).select(F.col("url").alias("picture"), "height", "width", "channels", "data",
                                         "error")


def labelled_pictures(spark: SparkSession, root: str, decoded: DataFrame, positive: str = "male") -> DataFrame:
    """Labelled profiles whose picture decodes: ``id, picture, label, height, width``.

    ``decoded`` comes from :func:`decoded_pictures`; the samples do not travel
    through the join.
    """
    pairs = pair_images_labels(spark, root, positive).select("id", "picture", "label")
    sizes = decoded.filter(F.col("error").isNull()).select("picture", "height", "width")
    return pairs.join(sizes, "picture")


def build_training_set(spark: SparkSession, root: str, decoded: DataFrame, positive: str = "male") -> DataFrame:
    """Decodable labelled rows with split, position, batch and picture size (not yet written)."""
    split = split_rows(labelled_pictures(spark, root, decoded, positive))
    batch = F.when(F.col("split") == "train", F.floor(F.col("position") / BATCH_SIZE)).otherwise(
        F.floor((F.col("position") - F.col("_train_count")) / BATCH_SIZE)).cast("long")
    return split.select("id", "picture", "label", "split", "position", batch.alias("batch_id"), "height", "width")


def exclusions(spark: SparkSession, root: str, pictures: DataFrame) -> DataFrame:
    """Profiles left out of training, counted by reason; ``pictures`` (``picture, error``) tells which decode."""
    p = profiles(spark, root)
    reason = (F.when(F.col("gender").isNull(), F.lit("null_label"))
              .when(F.col("picture").isNull(), F.lit("no_picture"))
              .when(F.col("error").isNull() & F.col("_found").isNull(), F.lit("no_picture"))
              .when(F.col("error").isin("http_error", "no_content"), F.lit("no_picture"))
              .when(F.col("error") == "undecodable", F.lit("undecodable")))
    j = p.join(pictures.withColumn("_found", F.lit(True)), "picture", "left")
    return j.withColumn("reason", reason).filter(F.col("reason").isNotNull()).groupBy("reason").agg(
        F.count(F.lit(1)).alias("rows"))


def training_set_build(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Assemble and write the labelled picture dataset; excluded rows are counted by reason beside it."""
    base = location or fresh_location(spark, "training_set")
    decoded = decoded_pictures(spark, root)
    build_training_set(spark, root, decoded).write.mode("overwrite").parquet(f"{base}/rows")
    exclusions(spark, root, decoded.select("picture", "error")).write.mode("overwrite").parquet(f"{base}/excluded")
    return spark.read.parquet(f"{base}/rows")


def classifier_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and mean cross-entropy of the stand-in probability on each split."""
    split = split_rows(pair_images_labels(spark, root).drop("content"))
    pictures = I.rgb_images(decoded_pictures(spark, root)).select("picture", I.rgb_score(F.col("data")).alias("p"))
    scored = split.join(pictures, "picture").select("split", "label", "p")
    return scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(((F.col("p") >= 0.5).cast("int") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg(binary_cross_entropy(F.col("label"), F.col("p"))).alias("loss"))


def train_pictures(spark: SparkSession, root: str) -> DataFrame:
    """Train rows of the dataset with their RGB picture."""
    decoded = decoded_pictures(spark, root)
    ts = build_training_set(spark, root, decoded).filter(F.col("split") == "train").select("id", "picture", "label")
    rgb = I.rgb_images(decoded).select("picture", "height", "width", "data")
    return ts.join(rgb, "picture").select("id", "label", "height", "width", "data")


def _copies(df: DataFrame, copies: int) -> DataFrame:
    return df.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(int(copies)))))


def augment_flip(spark: SparkSession, root: str, copies: int = 1, seed: int = 0) -> DataFrame:
    """Copies of each training picture with each axis flipped with probability one half."""
    c = _copies(train_pictures(spark, root), copies)
    c = c.withColumn("flip_h", uniform(seed, "flip_h", F.col("id"), F.col("copy")) < 0.5) \
         .withColumn("flip_v", uniform(seed, "flip_v", F.col("id"), F.col("copy")) < 0.5)
    return c.select("id", "copy", "flip_h", "flip_v",
                    I.flip_data(F.col("data"), F.col("height"), F.col("width"), F.col("flip_h"),
                                F.col("flip_v")).alias("data"))


def rotation_angle(seed: int, max_turn: float = 0.2) -> F.Column:
    limit = 360.0 * max_turn
    return F.lit(-limit) + F.lit(2 * limit) * uniform(seed, "rotate", F.col("id"), F.col("copy"))


def zoom_factor(seed: int, max_zoom: float = 0.1) -> F.Column:
    return F.lit(1 - max_zoom) + F.lit(2 * max_zoom) * uniform(seed, "zoom", F.col("id"), F.col("copy"))


def augment_rotate(spark: SparkSession, root: str, copies: int = 1, seed: int = 0) -> DataFrame:
    """Copies of each training picture rotated by up to 72 degrees either way, edges reflected."""
    c = _copies(train_pictures(spark, root), copies).withColumn("angle", rotation_angle(seed))
    return c.select("id", "copy", "angle",
                    I.rotate_data(F.col("data"), F.col("height"), F.col("width"), F.col("angle")).alias("data"))


def augment_zoom(spark: SparkSession, root: str, copies: int = 1, seed: int = 0) -> DataFrame:
    """Copies of each training picture zoomed in or out by up to 10%, edges reflected."""
    c = _copies(train_pictures(spark, root), copies).withColumn("zoom", zoom_factor(seed))
    return c.select("id", "copy", "zoom",
                    I.zoom_data(F.col("data"), F.col("height"), F.col("width"), F.col("zoom")).alias("data"))


def augmented_training_set(spark: SparkSession, root: str, copies: int = 1, seed: int = 0) -> DataFrame:
    """Training pictures plus copies flipped, then rotated, then zoomed, with their draws."""
    src = train_pictures(spark, root)
    c = _copies(src, copies)
    c = (c.withColumn("flip_h", uniform(seed, "flip_h", F.col("id"), F.col("copy")) < 0.5)
         .withColumn("flip_v", uniform(seed, "flip_v", F.col("id"), F.col("copy")) < 0.5)
         .withColumn("angle", rotation_angle(seed))
         .withColumn("zoom", zoom_factor(seed)))
    h, w = F.col("height"), F.col("width")
    data = I.flip_data(F.col("data"), h, w, F.col("flip_h"), F.col("flip_v"))
    c = c.withColumn("data", data).withColumn("data", I.rotate_data(F.col("data"), h, w, F.col("angle"))) \
         .withColumn("data", I.zoom_data(F.col("data"), h, w, F.col("zoom")))
    originals = src.select("id", F.lit(0).alias("copy"), "label", F.lit(False).alias("flip_h"),
                           F.lit(False).alias("flip_v"), F.lit(0.0).alias("angle"), F.lit(1.0).alias("zoom"),
                           "height", "width", "data")
    return originals.unionByName(c.select("id", "copy", "label", "flip_h", "flip_v", "angle", "zoom", "height",
                                          "width", "data"))
