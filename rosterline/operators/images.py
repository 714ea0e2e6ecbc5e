"""Picture operators: make RGB, resize, normalise, augment and pool what Spark's image source decodes.

Pixels travel between stages as 8-bit ``binary`` (row-major, channels
interleaved) with ``height`` and ``width``; they become float arrays only at
the final scaling.  Pixel work runs in Arrow-batched pandas UDFs, one
NumPy call per picture, because Spark has no image-processing expressions;
everything around it (joins, draws, splits) stays in the JVM.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf, pandas_udf

from rosterline.functions import pixels as PX
from rosterline.session import ship_package
from rosterline.sources.images import picture_key, read_pictures

RGB = T.StructType([T.StructField("height", T.IntegerType()), T.StructField("width", T.IntegerType()),
                    T.StructField("data", T.BinaryType())])
FLOATS = T.ArrayType(T.FloatType())
DOUBLES = T.ArrayType(T.DoubleType())

# Pictures handed on together: a 224 x 224 float picture is 600 KB.
SLICE_ROWS, ROWS = 64, 16


def picture_udf(returns: T.DataType):
    """A pandas UDF that works on slices of SLICE_ROWS pictures, whatever the session's Arrow batch size.

    It counts as non-deterministic, so that Spark neither copies it into later
    filters nor runs it once for each field that is read from its result.
    """
    def wrap(work):
        result = pd.DataFrame if isinstance(returns, T.StructType) else pd.Series

        def run(batches):
            for batch in batches:
                columns = batch if isinstance(batch, tuple) else (batch,)
                for at in range(0, len(columns[0]), SLICE_ROWS):
                    yield work(*(c.iloc[at:at + SLICE_ROWS] for c in columns))

        one = len(inspect.signature(work).parameters) == 1
        run.__annotations__ = {"batches": Iterator[pd.Series] if one else Iterator[tuple[pd.Series, ...]],
                               "return": Iterator[result]}
        return pandas_udf(run, returns).asNondeterministic()
    return wrap


def float_lists(rows: list):
    """Float arrays, or None, as one Arrow column whose values are copied in bulk."""
    import pyarrow as pa

    ends = np.cumsum([0 if r is None else len(r) for r in rows], dtype=np.int32)
    starts = pa.array([0, *ends], mask=np.array([*(r is None for r in rows), False]))
    values = [r for r in rows if r is not None]
    return pa.ListArray.from_arrays(starts, pa.array(np.concatenate(values) if values else np.zeros(0, np.float32), pa.float32()))


def rgb_pictures(rows: list):
    """(height, width, samples) of each picture as one Arrow column."""
    import pyarrow as pa

    heights, widths, data = zip(*rows, strict=True)
    return pa.StructArray.from_arrays([pa.array(heights, pa.int32()), pa.array(widths, pa.int32()), pa.array(data, pa.binary())],
                                      ["height", "width", "data"])


def row_udf(returns: T.DataType, column):
    """A UDF for work on one picture; ``column`` makes an Arrow column of the results of ROWS pictures (see :func:`picture_udf`)."""
    def wrap(work):
        import pyarrow as pa

        def run(batches):
            for batch in batches:
                columns = batch if isinstance(batch, tuple) else (batch,)
                for at in range(0, len(columns[0]), ROWS):
                    yield column([work(*row) for row in zip(*(c.slice(at, ROWS).to_pylist() for c in columns), strict=True)])

        one = len(inspect.signature(work).parameters) == 1
        run.__annotations__ = {"batches": Iterator[pa.Array] if one else Iterator[tuple[pa.Array, ...]], "return": Iterator[pa.Array]}
        return arrow_udf(run, returns).asNondeterministic()
    return wrap


def _image(height, width, channels, data) -> np.ndarray:
    return np.frombuffer(data, dtype=np.uint8).reshape(int(height), int(width), int(channels))


@row_udf(RGB, rgb_pictures)
def rgb_udf(height: int, width: int, channels: int, data: bytes) -> tuple:
    return height, width, PX.to_rgb(_image(height, width, channels, data)).tobytes()


def _resize_udf(out_h: int, out_w: int):
    @row_udf(RGB, rgb_pictures)
    def resize(height: int, width: int, data: bytes) -> tuple:
        return out_h, out_w, PX.resize_bicubic(_image(height, width, 3, data), out_h, out_w).tobytes()
    return resize


@row_udf(FLOATS, float_lists)
def unit_udf(data: bytes) -> np.ndarray:
    return np.frombuffer(data, dtype=np.uint8).astype(np.float32) / np.float32(127.5) - np.float32(1.0)


@row_udf(FLOATS, float_lists)
def mean_bgr_udf(data: bytes) -> np.ndarray:
    bgr = np.frombuffer(data, dtype=np.uint8).reshape(-1, 3)[:, ::-1]
    return (bgr.astype(np.float64) - np.array(PX.BGR_MEANS)).astype(np.float32).reshape(-1)


@picture_udf(DOUBLES)
def channel_means_udf(data: pd.Series) -> pd.Series:
    return pd.Series([np.frombuffer(d, dtype=np.uint8).reshape(-1, 3).mean(axis=0) for d in data])


def _prepare_udf(out_h: int, out_w: int, mode: str, make_model: Callable | None = None):
    means = np.array(PX.BGR_MEANS, dtype=np.float64)

    def prepared(img: np.ndarray) -> np.ndarray:
        img = PX.resize_bicubic(PX.to_rgb(img), out_h, out_w)
        if mode == "unit":
            return img.astype(np.float32).reshape(-1) / np.float32(127.5) - np.float32(1.0)
        return (img.reshape(-1, 3)[:, ::-1].astype(np.float64) - means).astype(np.float32).reshape(-1)

    @row_udf(FLOATS, float_lists)
    def prepare(height: int, width: int, channels: int, data: bytes) -> np.ndarray | None:
        return None if data is None else prepared(_image(height, width, channels, data))

    def apply(batches):
        model = make_model()
        for columns in batches:
            for at in range(0, len(columns[0]), ROWS):
                rows = zip(*(c.slice(at, ROWS).to_pylist() for c in columns), strict=True)
                pixels = [None if row[-1] is None else prepared(_image(*row)) for row in rows]
                known = [p for p in pixels if p is not None]
                made = iter(model(np.stack(known)) if known else ())
                yield float_lists([None if p is None else next(made) for p in pixels])

    if make_model is None:
        return prepare
    import pyarrow as pa
    apply.__annotations__ = {"batches": Iterator[tuple[pa.Array, ...]], "return": Iterator[pa.Array]}
    return arrow_udf(apply, FLOATS).asNondeterministic()


def _pool(rgb: np.ndarray, size: int, grid: int, mode: str) -> np.ndarray:
    """Resize an RGB picture to ``size``, scale it, and average-pool to a ``grid`` x ``grid`` x 3 vector."""
    img = PX.resize_bicubic(rgb, size, size).astype(np.float64)
    if mode == "unit":
        img = img / 127.5 - 1.0
    else:
        img = img[:, :, ::-1] - np.array(PX.BGR_MEANS, dtype=np.float64)
    cell = size // grid
    img = img[:cell * grid, :cell * grid]
    return img.reshape(grid, cell, grid, cell, 3).mean(axis=(1, 3)).reshape(-1)


def _pooled_udf(size: int, grid: int, mode: str):
    @picture_udf(DOUBLES)
    def pooled(height: pd.Series, width: pd.Series, channels: pd.Series, data: pd.Series) -> pd.Series:
        return pd.Series([_pool(PX.to_rgb(_image(h, w, c, d)), size, grid, mode)
                          for h, w, c, d in zip(height, width, channels, data, strict=True)])
    return pooled


def _augment_udf(kind: str):
    @picture_udf(T.BinaryType())
    def augment(height: pd.Series, width: pd.Series, data: pd.Series, a: pd.Series, b: pd.Series) -> pd.Series:
        out = []
        for h, w, d, x, y in zip(height, width, data, a, b):
            img = _image(h, w, 3, d)
            if kind == "flip":
                res = PX.flip(img, bool(x), bool(y))
            elif kind == "rotate":
                res = PX.rotate(img, float(x))
            else:
                res = PX.zoom(img, float(x))
            out.append(res.tobytes())
        return pd.Series(out)
    return augment


def spread(df: DataFrame, tasks: int | None = None) -> DataFrame:
    """Spread rows over ``tasks`` before pixel work, which is CPU bound; by default as many as a shuffle has.

    Picture tables arrive as few large files.
    """
    return df.repartition(tasks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _with_pictures(df: DataFrame, pictures: DataFrame, status: str, content: str) -> DataFrame:
    """``df`` without its bytes, with the columns of ``pictures`` and an ``error`` where there is none.

    ``pictures`` holds one row for each decoded picture, named as by :func:`picture_key`.
    """
    error = (F.when(F.col(status).isNull() | (F.col(status) != 200), "http_error").when(F.col("_empty"), "no_content")
             .when(F.col("_found").isNull(), "undecodable"))
    rows = df.select(*[c for c in df.columns if c != content], F.col(content).isNull().alias("_empty"),
                     F.when(F.col(status) == 200, picture_key(F.col(content))).alias("_key"))
    joined = spread(rows).join(pictures.withColumnRenamed("picture", "_key").withColumn("_found", F.lit(True)), "_key", "left")
    return joined.withColumn("error", error).drop("_key", "_empty", "_found")


def decode_images(df: DataFrame, status: str = "http_status", content: str = "content") -> DataFrame:
    """Replace the bytes of each picture row by height, width, channels, data (8-bit samples) and error.

    Equal pictures are decoded once, here and now; all that builds on the result shares them.
    """
    ship_package(df.sparkSession)
    pictures = read_pictures(df.where(F.col(status) == 200).select(F.col(content).alias("content")))
    return _with_pictures(df, pictures, status, content)


def rgb_images(decoded: DataFrame) -> DataFrame:
    """Decoded rows (error null) with data converted to three channels."""
    ship_package(decoded.sparkSession)
    ok = decoded.filter(F.col("error").isNull())
    keep = [c for c in ok.columns if c not in ("height", "width", "channels", "data", "error")]
    return ok.withColumn("_r", rgb_udf("height", "width", "channels", "data")).select(
        *keep, "_r.height", "_r.width", "_r.data")


def resize_images(rgb: DataFrame, height: int = 224, width: int = 224) -> DataFrame:
    ship_package(rgb.sparkSession)
    keep = [c for c in rgb.columns if c not in ("height", "width", "data")]
    return rgb.withColumn("_r", _resize_udf(height, width)("height", "width", "data")).select(
        *keep, "_r.height", "_r.width", "_r.data")


def unit_pixels(data: Column) -> Column:
    """x / 127.5 - 1 per byte, as float."""
    return unit_udf(data)


def mean_bgr_pixels(data: Column) -> Column:
    """Pixel by pixel (B - 103.939, G - 116.779, R - 123.68) as float."""
    return mean_bgr_udf(data)


def channel_means(data: Column) -> Column:
    """Mean of R, G and B over all positions of an RGB picture."""
    return channel_means_udf(data)


@picture_udf(T.DoubleType())
def rgb_score_udf(data: pd.Series) -> pd.Series:
    # One division of whole numbers, so that a mean of exactly one half stays one half.
    return pd.Series([None if d is None else int(np.frombuffer(d, np.uint8).sum(dtype=np.int64)) / (255 * len(d))
                      for d in data], dtype="float64")


def rgb_score(data: Column) -> Column:
    """Mean of all RGB values divided by 255: the fixed stand-in scorer."""
    return rgb_score_udf(data)


def prepare_images(df: DataFrame, height: int = 224, width: int = 224, mode: str = "unit", status: str = "http_status",
                   content: str = "content", make_model: Callable | None = None) -> DataFrame:
    """Decode, then make RGB, resize and scale in one pass: adds ``pixels`` and ``error``.

    With ``make_model`` (see :mod:`~rosterline.operators.backbone`) ``pixels``
    holds what the model makes of them.  It runs in the same pass, so that
    600 KB of pixels a picture need not leave the task's Python.
    """
    pixels = _prepare_udf(height, width, mode, make_model)("height", "width", "channels", "data")
    return decode_images(df, status, content).withColumn("pixels", pixels).select(
        *[c for c in df.columns if c != content], "pixels", "error")


def pooled_features(rgb: DataFrame, size: int = 224, grid: int = 16, mode: str = "unit") -> DataFrame:
    """Add ``features`` to rows of RGB pictures (such as augmented copies): resized to ``size`` and
    average-pooled to a grid, as :func:`picture_features` does for landed pictures."""
    ship_package(rgb.sparkSession)
    return rgb.withColumn("features", _pooled_udf(size, grid, mode)("height", "width", F.lit(3), "data"))


def picture_features(df: DataFrame, size: int = 224, grid: int = 16, mode: str = "unit",
                     status: str = "http_status", content: str = "content") -> DataFrame:
    """Add ``features`` (pooled picture, null when it cannot be decoded) and ``error``; equal pictures are pooled once."""
    ship_package(df.sparkSession)
    pictures = read_pictures(df.where(F.col(status) == 200).select(F.col(content).alias("content")))
    features = pictures.select("picture", _pooled_udf(size, grid, mode)("height", "width", "channels", "data").alias("features"))
    return _with_pictures(df, features, status, content)


def flip_data(data: Column, height: Column, width: Column, flip_h: Column, flip_v: Column) -> Column:
    return _augment_udf("flip")(height, width, data, flip_h, flip_v)


def rotate_data(data: Column, height: Column, width: Column, angle: Column) -> Column:
    return _augment_udf("rotate")(height, width, data, angle, angle)


def zoom_data(data: Column, height: Column, width: Column, factor: Column) -> Column:
    return _augment_udf("zoom")(height, width, data, factor, factor)
