"""The profile topic as a stream source.

With a broker, the topic is read through Spark's Kafka source; offline, its
messages are Parquet files in a folder with the same columns the Kafka source
produces.  Both read from the earliest offset.  The storage reader fails when
offsets are lost; the scoring reader skips them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterline.sources.tables import stream_path

# The columns of a topic row, as Spark's Kafka source names them after renaming.
TOPIC_SCHEMA = T.StructType([
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("ts_type", T.IntegerType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("msg_value", T.BinaryType()),
    T.StructField("topic_name", T.StringType()),
])
TOPIC_COLUMNS = TOPIC_SCHEMA.fieldNames()


def kafka_options(bootstrap: str, topic: str, fail_on_data_loss: bool = True) -> dict[str, str]:
    """Options for ``readStream.format("kafka")`` reading ``topic`` from the earliest offset."""
    return {
        "kafka.bootstrap.servers": bootstrap,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }


def read_kafka(spark: SparkSession, bootstrap: str, topic: str, fail_on_data_loss: bool = True) -> DataFrame:
    """The topic through Spark's Kafka source, renamed to the offline column names."""
    raw = spark.readStream.format("kafka").options(**kafka_options(bootstrap, topic, fail_on_data_loss)).load()
    return raw.select(F.col("offset").alias("kafka_offset"), F.col("partition").alias("kafka_partition"),
                      F.col("timestamp").alias("kafka_ts"), F.col("timestampType").alias("ts_type"),
                      F.col("key").alias("msg_key"), F.col("value").alias("msg_value"),
                      F.col("topic").alias("topic_name"))


def read_topic(spark: SparkSession, root: str, name: str = "topic_messages", fail_on_data_loss: bool = True,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """The offline topic ``{root}/{name}.parquet`` (a file or a folder of segments) as a stream.

    ``fail_on_data_loss = False`` lets the reader skip segment files that
    disappear between listing and reading, as the scorer tolerates lost offsets.
    """
    reader = (spark.readStream.schema(TOPIC_SCHEMA)
              .option("ignoreMissingFiles", str(not fail_on_data_loss).lower()))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(root, name)).select(*TOPIC_COLUMNS)


#: Messages in one file of a segment, about.
FILE_ROWS = 250_000


def land_segments(topic: DataFrame, folder: str, segments: int, file_rows: int = FILE_ROWS) -> list[list[str]]:
    """Write topic rows as Parquet files ordered by partition and offset; returns the files of each segment.

    A segment has as many files as its messages need, so that no task writes
    or reads a whole one.  A stream over a topic's offline folder sees each
    file as new input.
    """
    files = segments * max(1, -(-topic.count() // (segments * file_rows)))
    (topic.repartitionByRange(files, "kafka_partition", "kafka_offset")
     .sortWithinPartitions("kafka_partition", "kafka_offset")
     .write.mode("overwrite").parquet(folder))
    written = sorted(topic.sparkSession.read.parquet(folder).inputFiles())
    each = files // segments
    return [written[at:at + each] for at in range(0, len(written), each)]
