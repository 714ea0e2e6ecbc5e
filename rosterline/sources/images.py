"""Pictures decoded by Spark's image source.

The image source reads files, so tasks first land each distinct picture as a
file of its own in the shared checkpoint folder.  Pictures are decoded once and
kept as a table, which every later step reads; the landed files are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from rosterline.session import fresh_location, remove_location

#: Pictures landed together; the image source lists the files of one such step on Spark's driver.
LANDED_AT_ONCE = 200_000
DECODED = "picture string, height int, width int, channels int, data binary"
#: Where a whole picture's end mark is sought, since some writers pad their files.
TAIL_BYTES = 64


def picture_format(content: Column) -> Column:
    """``png`` or ``jpeg`` where the bytes start and end like a whole picture of that format, else null."""
    def starts(mark: bytes) -> Column:
        return F.substring(content, 1, len(mark)) == F.lit(mark)

    def ends(mark: bytes) -> Column:
        return F.contains(F.substring(content, -TAIL_BYTES, TAIL_BYTES), F.lit(mark))

    return (F.when(starts(b"\x89PNG\r\n\x1a\n") & ends(b"IEND"), "png")
            .when(starts(b"\xff\xd8\xff") & ends(b"\xff\xd9"), "jpeg"))


def picture_key(content: Column) -> Column:
    """The name under which equal pictures are decoded once; null for what cannot be a picture."""
    return F.when(picture_format(content).isNotNull(), F.concat(F.lit("p"), F.sha2(content, 256)))


@pandas_udf(T.BinaryType())
def rgb_order(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    """Samples in the order red, green, blue, alpha; the image source gives blue first."""
    for data, channels in batches:
        yield pd.Series([d if c == 1 else np.frombuffer(d, np.uint8).reshape(-1, c)[:, [2, 1, 0, 3][:c]].tobytes()
                         for d, c in zip(data, channels, strict=True)])


def land_files(pictures: DataFrame, folder: str) -> int:
    """Write ``content`` of each row to a file of its own, named ``picture``, and return their number.

    A task that runs again writes the same files again.
    """
    def land(batches):
        import pyarrow as pa
        from pyarrow.fs import FileSystem

        store, path = FileSystem.from_uri(folder)
        store.create_dir(path)
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                with store.open_output_stream(f"{path}/{name}") as out:
                    out.write(content.as_buffer())
            yield pa.RecordBatch.from_pydict({"landed": [batch.num_rows]})

    return pictures.select("picture", "content").mapInArrow(land, "landed bigint").agg(F.sum("landed")).first()[0] or 0


def read_pictures(contents: DataFrame, at_once: int = LANDED_AT_ONCE, samples: bool = True) -> DataFrame:
    """picture (:func:`picture_key`), height, width, channels and data of every distinct picture in ``content``.

    ``data`` holds 8-bit samples row by row, channels interleaved: grey, RGB or
    RGBA.  Bytes that are no whole PNG or JPEG picture are left out.  Without
    ``samples`` pictures are decoded all the same, but ``data`` is null.
    """
    spark = contents.sparkSession
    location = fresh_location(spark, "pictures")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    named = contents.select(picture_key(F.col("content")).alias("picture"), "content").where(F.col("picture").isNotNull())
    steps = -(-contents.count() // at_once)
    spark.createDataFrame([], DECODED).write.parquet(f"{location}/decoded")
    for step in range(steps):
        landed = f"{location}/landed-{step}"
        some = named.where(F.pmod(F.xxhash64("picture"), F.lit(steps)) == step) if steps > 1 else named
        if land_files(some.repartition(tasks, "picture").dropDuplicates(["picture"]), landed):
            files = spark.read.format("image").option("ignoreCorruptFiles", "true").option("dropInvalid", "true").load(landed)
            name = F.substring_index("image.origin", "/", -1).alias("picture")
            (files.select(name, "image.height", "image.width", F.col("image.nChannels").alias("channels"), "image.data")
             .withColumn("data", rgb_order("data", "channels") if samples else F.lit(None).cast("binary")).write.mode("append").parquet(f"{location}/decoded"))
            remove_location(spark, landed)
    return spark.read.schema(DECODED).parquet(f"{location}/decoded")
