"""Score the profile topic as a stream.

Each micro-batch is parsed with the scorer's five fields and joined by
picture URL to per-picture results computed once before the stream starts
(stand-in scores, or features for the saved classifier).  The classifier is
loaded once on the driver; its coefficients travel inside the plan, so no
task loads a model per row.  Output goes to ``{sink}/batch_id=N`` with
overwrite, so a replayed micro-batch rewrites itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rosterline.operators import messages as M


def scorer_rows(batch: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The scorer's view of messages: position, the columns to ``keep``, and the five parsed fields; nothing filtered."""
    columns = [*M.POSITION, *keep]
    return M.parse_payload(batch, M.SCORER_FIELDS, columns).select(*columns, *M.SCORER_FIELDS)


def start_scoring(spark: SparkSession, topic: DataFrame, score_batch: Callable[[DataFrame], DataFrame], sink: str,
                  checkpoint: str, interval: str | None = "5 seconds"):
    """Start a scoring query: ``score_batch`` maps parsed rows to output rows for each micro-batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        score_batch(scorer_rows(batch)).write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    writer = topic.writeStream.outputMode("append").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    return writer.start()


def run_to_end(query) -> None:
    """Process everything available, then stop the query."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
