"""The keyed profile table on plain Parquet: a base snapshot plus an append-only change log.

``create_table`` registers the namespace and the table when absent and never
touches existing rows.  Writers append change rows under
``{location}/changes/{writer}/batch_id=N`` with overwrite of that one folder,
so a replayed micro-batch rewrites itself instead of adding rows twice.
``read_table_state`` resolves the snapshot and the log into the current rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterline.operators import keyed as K
from rosterline.operators.messages import TABLE_COLUMNS

TABLE_DDL = ", ".join(f"{c} STRING" for c in TABLE_COLUMNS)


def create_table(spark: SparkSession, namespace: str, table: str, location: str,
                 namespace_location: str | None = None) -> str:
    """Create the namespace and keyed table if absent; return the qualified name.

    The namespace is placed under the shared checkpoint folder unless a
    location is given, so nothing lands in the process's working directory.
    """
    from rosterline.session import checkpoint_root
    ns_location = namespace_location or f"{checkpoint_root(spark)}/warehouse/{namespace}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{ns_location}'")
    name = f"{namespace}.{table}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({TABLE_DDL}) USING parquet LOCATION '{location}/base'")
    return name


def seed_table(spark: SparkSession, name: str, rows: DataFrame) -> None:
    """Load starting rows into a freshly created, empty table."""
    if spark.table(name).limit(1).count() == 0:
        rows.select(*TABLE_COLUMNS).write.insertInto(name)


def write_changes(changes: DataFrame, location: str, writer: str, batch_id: int) -> None:
    changes.write.mode("overwrite").parquet(f"{location}/changes/{writer}/batch_id={batch_id}")


def change_log(spark: SparkSession, location: str, writer: str) -> DataFrame | None:
    """The change rows one writer has committed, or None before its first micro-batch."""
    from pyspark.errors import AnalysisException

    try:
        return spark.read.parquet(f"{location}/changes/{writer}").drop("batch_id")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_table_state(spark: SparkSession, name: str, location: str, writers: list[str]) -> DataFrame:
    """Current rows: the snapshot with every logged change applied, last write winning per column."""
    changes = K.base_changes(spark.table(name))
    for w in writers:
        log = change_log(spark, location, w)
        if log is not None:
            changes = changes.unionByName(log)
    return K.resolve_changes(changes)
