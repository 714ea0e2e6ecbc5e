"""Readers for the Parquet tables the jobs consume.

Every job reads its inputs through :func:`read_table`, which only names the
columns it needs so that Parquet column pruning and filter pushdown reach the
scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read ``{root}/{name}.parquet``, optionally keeping only ``columns``."""
    df = spark.read.parquet(table_path(root, name))
    if columns:
        df = df.select(*columns)
    return df


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What a job has written to ``path``: no rows if it has written none, or not even the folder."""
    from pyspark.errors import AnalysisException

    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def stream_path(root: str, name: str) -> str:
    """A path the file stream source accepts for table ``name``.

    A folder of Parquet files is used as it is.  A single Parquet file is
    addressed through a glob that matches only that file, because the file
    stream source needs a folder or a pattern.
    """
    import os

    path = table_path(root, name)
    if os.path.isdir(path.replace("file:", "", 1)):
        return path
    return path[:-1] + "[t]"
