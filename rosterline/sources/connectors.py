"""Connector settings for deployments with a broker and a wide-column store.

These build the options of Spark's Kafka sink and of the Cassandra
connector's data source.  The jobs run offline on Parquet folders; with the
connector jars on the classpath the same DataFrames can be written through
these functions instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CASSANDRA_FORMAT = "org.apache.spark.sql.cassandra"


def kafka_sink_options(bootstrap: str, topic: str) -> dict[str, str]:
    """Options for ``write.format("kafka")`` appending to ``topic``."""
    return {"kafka.bootstrap.servers": bootstrap, "topic": topic}


def publish_kafka(messages: DataFrame, bootstrap: str, topic: str) -> None:
    """Append rows with ``msg_key`` and ``msg_value`` to a Kafka topic (keyless when the key is null)."""
    (messages.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
     .write.format("kafka").options(**kafka_sink_options(bootstrap, topic)).save())


def cassandra_options(keyspace: str, table: str) -> dict[str, str]:
    """Options addressing one Cassandra table through the connector's data source."""
    return {"keyspace": keyspace, "table": table}


def write_cassandra(rows: DataFrame, keyspace: str, table: str) -> None:
    """Upsert rows into a Cassandra table; rows with an existing primary key overwrite it."""
    rows.write.format(CASSANDRA_FORMAT).options(**cassandra_options(keyspace, table)).mode("append").save()


def read_cassandra(spark, keyspace: str, table: str) -> DataFrame:
    return spark.read.format(CASSANDRA_FORMAT).options(**cassandra_options(keyspace, table)).load()
