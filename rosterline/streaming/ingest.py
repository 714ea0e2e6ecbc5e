"""Stream the profile topic into the keyed profile table.

The topic is read as a stream with a declared message schema.  Each
micro-batch is classified once: rejected messages go to the quarantine with
their reason, kept messages become change rows in the table's log.  Both
writes target the micro-batch's own folder, so a replay after a failure is
harmless, and the checkpoint makes a restart read only uncommitted input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.operators import keyed as K
from rosterline.operators import messages as M
from rosterline.streaming.table import write_changes

WRITER = "stream"


def ingest_batch(batch: DataFrame, batch_id: int, location: str, quarantine: str) -> None:
    classified = M.classify_messages(batch, M.STORED_FIELDS,
                                     [*M.POSITION, "kafka_ts", "msg_value"]).persist()
    try:
        (classified.filter(F.col("reason").isNotNull()).select(*M.POSITION, "reason", "msg_value")
         .write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}"))
        write_changes(K.message_changes(classified.filter(F.col("reason").isNull())), location, WRITER, batch_id)
    finally:
        classified.unpersist()


def start_ingest(spark: SparkSession, topic: DataFrame, location: str, quarantine: str, checkpoint: str,
                 drain: bool = True, interval: str | None = None):
    """Start the ingest query over a streaming topic DataFrame."""
    writer = (topic.writeStream
              .foreachBatch(lambda df, bid: ingest_batch(df, bid, location, quarantine))
              .option("checkpointLocation", checkpoint))
    if drain:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()
