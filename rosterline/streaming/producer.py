"""The producer as a stream: fetched responses in, one topic message per accepted profile out.

Each micro-batch is written to ``{topic}/batch_id=N`` and its rejected
fetches to ``{quarantine}/batch_id=N`` with overwrite, so replaying a
micro-batch after a failure rewrites the same files instead of appending
twice.  Progress is kept in the checkpoint, so the next run starts after the
last committed batch.

A fetch logged twice is handled once: copies inside a micro-batch are
identical rows and collapse under ``distinct``, and fetch ids already written
by earlier micro-batches are removed with an anti-join.  No event-time
watermark is involved, so a fetch that lands late is never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql import types as T

from rosterline.operators import producer as P
from rosterline.sources.tables import stream_path

# The fetched-response rows the producer consumes.
RESPONSE_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])


def _earlier_ids(spark: SparkSession, folder: str, batch_id: int) -> DataFrame | None:
    """Fetch ids written by micro-batches before ``batch_id`` (never the batch's own, earlier attempt)."""
    from pyspark.errors import AnalysisException

    try:
        written = spark.read.parquet(folder)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return written.filter(F.col("batch_id") < batch_id).select("fetch_id")


def publish_batch(batch: DataFrame, batch_id: int, topic: str, quarantine: str) -> None:
    spark = batch.sparkSession
    batch = batch.distinct()
    for folder in (topic, quarantine):
        seen = _earlier_ids(spark, folder, batch_id) if batch_id > 0 else None
        if seen is not None:
            batch = batch.join(seen, "fetch_id", "left_anti")
    parsed = P.parse_responses(batch).persist()
    try:
        accepted = parsed.filter(F.col("reason").isNull())
        flat = P.flatten_profiles(accepted)
        (flat.select("fetch_id", F.lit(None).cast("binary").alias("msg_key"),
                     P.encode_message(flat).alias("msg_value"))
         .write.mode("overwrite").parquet(f"{topic}/batch_id={batch_id}"))
        (parsed.filter(F.col("reason").isNotNull()).select("fetch_id", "fetched_at", "http_status", "body", "reason")
         .write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}"))
    finally:
        parsed.unpersist()


def start_producer(spark: SparkSession, root: str, topic: str, quarantine: str, checkpoint: str,
                   drain: bool = True, interval: str = "5 seconds", max_files_per_trigger: int | None = None):
    """Start the producer stream over ``api_responses``.

    ``drain`` processes what is present at start and stops by itself;
    otherwise the stream runs on a processing-time trigger until stopped.
    """
    reader = spark.readStream.schema(RESPONSE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    source = reader.parquet(stream_path(root, "api_responses"))
    writer = (source.writeStream
              .foreachBatch(lambda df, bid: publish_batch(df, bid, topic, quarantine))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if drain else writer.trigger(processingTime=interval)
    return writer.start()


def run_producer(spark: SparkSession, root: str, topic: str, quarantine: str, checkpoint: str,
                 budget_seconds: float | None = None, max_files_per_trigger: int | None = None) -> None:
    """Run the producer over the input present at start, until drained or the time budget ends.

    Both modes read only what was available when the run began.  When the
    budget ends, the micro-batch at work is still committed, so every run gets
    on; the next one continues from the checkpoint.
    """
    query = start_producer(spark, root, topic, quarantine, checkpoint, drain=True,
                           max_files_per_trigger=max_files_per_trigger)
    if budget_seconds is None:
        query.awaitTermination()
        return
    try:
        ended = query.awaitTermination(budget_seconds)
        committed = query.lastProgress
        while not ended and _batch(query.lastProgress) == _batch(committed):
            ended = query.awaitTermination(0.1)
    finally:
        query.stop()


def _batch(progress) -> int | None:
    return None if progress is None else progress["batchId"]
