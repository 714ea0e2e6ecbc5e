"""Streaming jobs: keyed-table ingest, upsert sink, resume, sinks and streamed scoring.

Each job runs its stream until the input available at start is processed,
then returns the result as a batch DataFrame read from what the stream wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.operators import fetches as FE
from rosterline.operators import images as I
from rosterline.operators import messages as M
from rosterline.operators.classify import score_label
from rosterline.operators.messages import TABLE_COLUMNS
from rosterline.plans import learning as L
from rosterline.session import fresh_location
from rosterline.sources.tables import read_table, stream_path
from rosterline.sources.topic import TOPIC_COLUMNS, land_segments, read_topic
from rosterline.streaming import ingest as G
from rosterline.streaming import live as LV
from rosterline.streaming import scoring as SC
from rosterline.streaming.table import create_table, read_table_state, seed_table

NAMESPACE = "profiles"
TABLE = "createdusers"


def _table_name(base: str) -> str:
    """A catalog name unique to the table's folder."""
    import hashlib
    return f"{TABLE}_{hashlib.md5(base.rstrip('/').encode('utf-8')).hexdigest()[:12]}"


def table_create(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Create the namespace and table when absent; an existing table keeps its rows.

    The table is created, filled with ``profile_store``, and the create step is
    run twice more; the rows after the run are returned.
    """
    base = location or fresh_location(spark, "profile_table")
    name = create_table(spark, NAMESPACE, _table_name(base), base)
    seed_table(spark, name, read_table(spark, root, "profile_store", TABLE_COLUMNS))
    create_table(spark, NAMESPACE, _table_name(base), base)
    create_table(spark, NAMESPACE, _table_name(base), base)
    return spark.table(name)


def _ingest(spark: SparkSession, root: str, seed: bool, base: str, topic_name: str = "topic_messages",
            topic_root: str | None = None) -> DataFrame:
    name = create_table(spark, NAMESPACE, _table_name(base), base)
    if seed:
        seed_table(spark, name, read_table(spark, root, "profile_store", TABLE_COLUMNS))
    topic = read_topic(spark, topic_root or root, topic_name)
    G.start_ingest(spark, topic, base, f"{base}/quarantine", f"{base}/checkpoints/ingest").awaitTermination()
    return read_table_state(spark, name, base, [G.WRITER])


def profile_stream_ingest(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Stream the topic into the table that starts as profile_store; returns the final table."""
    base = location or fresh_location(spark, "profile_table")
    return _ingest(spark, root, True, base)


def stream_upsert_sink(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Stream kept messages into an empty keyed table, a repeated id overwriting the earlier row."""
    base = location or fresh_location(spark, "profile_table")
    return _ingest(spark, root, False, base)


def stream_resume(spark: SparkSession, root: str, segments: int = 4, location: str | None = None) -> DataFrame:
    """Ingest with stops and restarts from one checkpoint while topic segments keep landing.

    The topic is landed in ``segments`` parts, one at a time; after each, the
    ingest query restarts from its checkpoint, reads only the new segment and
    stops.  A scoring query on the same folder keeps its own checkpoint and
    runs twice.  Returns the final table, which equals one uninterrupted run.
    """
    base = location or fresh_location(spark, "profile_table")
    staged = f"{base}/staged"
    landed = land_segments(read_table(spark, root, "topic_messages"), staged, segments)
    folder = f"{base}/topic_messages.parquet"
    name = create_table(spark, NAMESPACE, _table_name(base), base)
    seed_table(spark, name, read_table(spark, root, "profile_store", TABLE_COLUMNS))

    def run_ingest():
        topic = read_topic(spark, base, "topic_messages", max_files_per_trigger=1)
        G.start_ingest(spark, topic, base, f"{base}/quarantine", f"{base}/checkpoints/ingest").awaitTermination()

    def run_scorer():
        topic = read_topic(spark, base, "topic_messages", fail_on_data_loss=False)
        q = SC.start_scoring(spark, topic, lambda rows: rows, f"{base}/scored", f"{base}/checkpoints/scorer", None)
        q.awaitTermination()

    for i, files in enumerate(landed):
        spark.read.parquet(*files).write.mode("append").parquet(folder)
        run_ingest()
        if i in (0, len(landed) - 1):
            run_scorer()
    return read_table_state(spark, name, base, [G.WRITER])


def topic_subscribe(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Every topic row read once as a stream from the earliest offset, columns unchanged."""
    base = location or fresh_location(spark, "subscribe")
    topic = read_topic(spark, root)
    q = (topic.writeStream.foreachBatch(
        lambda df, bid: df.write.mode("overwrite").parquet(f"{base}/rows/batch_id={bid}"))
        .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(f"{base}/rows").select(*TOPIC_COLUMNS)


def _emit(spark: SparkSession, root: str, base: str, interval: str | None, preview: int = 0) -> DataFrame:
    topic = read_topic(spark, root, fail_on_data_loss=False)

    def show(rows: DataFrame) -> DataFrame:
        if preview:
            rows.show(preview, truncate=False)
        return rows

    q = SC.start_scoring(spark, topic, show, f"{base}/emitted", f"{base}/checkpoint", interval)
    if interval:
        SC.run_to_end(q)
    else:
        q.awaitTermination()
    return spark.read.parquet(f"{base}/emitted").select(*M.POSITION, *M.SCORER_FIELDS)


def console_sink(spark: SparkSession, root: str, location: str | None = None, preview: int = 5) -> DataFrame:
    """Print a preview of every parsed micro-batch and keep a stored copy of all rows emitted."""
    return _emit(spark, root, location or fresh_location(spark, "console"), None, preview)


def stream_trigger_append(spark: SparkSession, root: str, interval: str = "5 seconds",
                          location: str | None = None) -> DataFrame:
    """Parsed rows emitted in append mode on a fixed processing-time trigger."""
    return _emit(spark, root, location or fresh_location(spark, "append"), interval)


def _stand_in_table(spark: SparkSession, root: str, base: str) -> DataFrame:
    L.stand_in_scores(spark, root).write.mode("overwrite").parquet(f"{base}/pictures")
    return spark.read.parquet(f"{base}/pictures")


def stream_predict(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Every streamed message with a stand-in score, predicted gender, or the reason it cannot be scored."""
    base = location or fresh_location(spark, "stream_predict")
    pictures = _stand_in_table(spark, root, base).withColumnRenamed("url", "picture") \
        .withColumn("_known", F.lit(True))

    def score(rows: DataFrame) -> DataFrame:
        j = rows.join(pictures, "picture", "left")
        error = (F.when(F.col("picture").isNull(), F.lit("no_picture"))
                 .when(F.col("_known").isNull(), F.lit("not_found"))
                 .otherwise(F.col("error")))
        return j.select(*M.POSITION, *M.SCORER_FIELDS, "score", score_label(F.col("score")).alias("predicted_gender"),
                        error.alias("error"))

    q = SC.start_scoring(spark, read_topic(spark, root, fail_on_data_loss=False), score, f"{base}/scored",
                         f"{base}/checkpoint", None)
    q.awaitTermination()
    return spark.read.parquet(f"{base}/scored").drop("batch_id")


def predict_error_capture(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Every streamed message whose picture cannot be scored, with the first applicable error kind."""
    base = location or fresh_location(spark, "predict_errors")
    pictures = read_table(spark, root, "picture_files", ["url", "http_status", "content"])
    (I.decode_images(pictures).select(F.col("url").alias("picture"), "http_status", F.col("error").alias("_decode_error"))
     .write.mode("overwrite").parquet(f"{base}/pictures"))
    status = spark.read.parquet(f"{base}/pictures")

    def errors(rows: DataFrame) -> DataFrame:
        j = rows.join(status, "picture", "left")
        kind = (F.when(F.col("picture").isNull(), F.lit("no_picture"))
                .when(F.col("http_status").isNull() | F.col("_decode_error").isin("http_error", "no_content"),
                      F.lit("fetch_failed"))
                .when(F.col("_decode_error") == "undecodable", F.lit("undecodable")))
        return j.select(*M.POSITION, "picture", kind.alias("error_kind")).filter(F.col("error_kind").isNotNull())

    q = SC.start_scoring(spark, read_topic(spark, root, fail_on_data_loss=False), errors, f"{base}/errors",
                         f"{base}/checkpoint", None)
    q.awaitTermination()
    return spark.read.parquet(f"{base}/errors").drop("batch_id")


def stream_gender_scoring(spark: SparkSession, root: str, interval: str = "5 seconds", location: str | None = None,
                          model: str | None = None) -> DataFrame:
    """Score every topic message with the saved classifier on a fixed trigger, adding a label or an error.

    ``model`` is the location of an earlier training; without it one runs first.
    Each landed picture is scored once before the stream starts, and each
    micro-batch joins its messages to the results by URL.
    """
    base = location or fresh_location(spark, "stream_gender")
    L.score_pictures(*L.saved_classifier(spark, root, f"{base}/classifier", model)).write.mode("overwrite").parquet(f"{base}/pictures")
    pictures = spark.read.parquet(f"{base}/pictures").drop("probability").withColumnRenamed("url", "picture").withColumn("_known", F.lit(True))

    def score(rows: DataFrame) -> DataFrame:
        error = (F.when(F.col("picture").isNull(), F.lit("no_picture"))
                 .when(F.col("_known").isNull(), F.lit("not_found"))
                 .otherwise(F.col("error")))
        return rows.join(pictures, "picture", "left").select(*M.POSITION, *M.SCORER_FIELDS, "predicted_gender", error.alias("error"))

    q = SC.start_scoring(spark, read_topic(spark, root, fail_on_data_loss=False), score, f"{base}/scored",
                         f"{base}/checkpoint", interval)
    SC.run_to_end(q)
    return spark.read.parquet(f"{base}/scored").drop("batch_id")


def live_picture_scoring(spark: SparkSession, root: str, model: str | None = None, location: str | None = None,
                         delay: str = "1 day") -> DataFrame:
    """Score every topic message with the saved classifier and the picture of its time, even one fetched after it.

    A message takes the last good fetch of its picture up to its own time, or
    else waits for the first one after.  ``model`` is the location of an earlier
    training, which is not changed; without it one runs first.  Running again
    with the same ``location`` reads only what is new.  ``delay`` is how late
    rows may land and still change answers already given.
    """
    base = location or fresh_location(spark, "live_scoring")
    if model is None:
        model = L.fit(spark, root, f"{base}/classifier")[2]
    classifier = L.PictureClassifier.load(spark, f"{model}/model")
    landed, attempts = (spark.readStream.schema(read_table(spark, root, t).schema).parquet(stream_path(root, t))
                        for t in ("picture_files", "picture_fetches"))
    fetches = FE.landed_fetches(landed).unionByName(FE.attempted_fetches(attempts))
    LV.start_picture_scoring(fetches, classifier, f"{base}/pictures", f"{base}/checkpoints/pictures").awaitTermination()
    pictures = spark.readStream.schema(LV.SCORED).option("recursiveFileLookup", "true").parquet(f"{base}/pictures")
    LV.start_live_scoring(read_topic(spark, root, fail_on_data_loss=False), pictures, f"{base}/answers",
                          f"{base}/checkpoints/answers", delay).awaitTermination()
    return LV.last_answers(spark, f"{base}/answers")
