"""Frozen image backbones applied to Arrow batches of prepared pictures.

Each task loads the model once, and pixels and feature maps pass as whole
Arrow buffers, so neither a row nor a value is handled by itself.  A backbone is
given as a factory returning ``f(batch) -> feature maps`` for a batch of
``(n, 224, 224, 3)`` float arrays: :func:`onnx_backbone` wraps an ONNX file
(when onnxruntime is installed), and :func:`projection_backbone` is a fixed,
seeded stand-in used when no pretrained weights are available.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import Column
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from rosterline.operators.images import float_lists


def projection_backbone(grid: int = 7, channels: int = 1280, size: int = 224, seed: int = 0) -> Callable:
    """Average-pool to grid x grid x 3, then a fixed random 3 -> channels projection with ReLU."""
    def make():
        rng = np.random.default_rng(seed)
        weights = rng.standard_normal((3, channels)).astype(np.float32)
        bias = rng.standard_normal(channels).astype(np.float32) * 0.1
        cell = size // grid

        def predict(batch: np.ndarray) -> np.ndarray:
            imgs = batch.reshape(-1, size, size, 3)[:, :cell * grid, :cell * grid]
            pooled = imgs.reshape(-1, grid, cell, grid, cell, 3).mean(axis=(2, 4))
            maps = np.maximum(pooled @ weights + bias, 0.0)
            return maps.reshape(len(batch), -1).astype(np.float32)
        return predict
    return make


def block_backbone(grid: int = 7, channels: int = 1280, size: int = 224) -> Callable:
    """A stand-in whose channels each look at one colour of one block of the picture.

    Channel c is grid * grid times the mean of colour c mod 3 at block c // 3,
    counted on from the first block when they run out, and 0 elsewhere.
    """
    def make():
        channel = np.arange(channels)
        block, colour, cell = channel // 3 % grid ** 2, channel % 3, size // grid

        def predict(batch: np.ndarray) -> np.ndarray:
            means = batch.reshape(-1, grid, cell, grid, cell, 3).mean(axis=(2, 4)).reshape(-1, grid ** 2, 3)
            maps = np.zeros((len(means), grid ** 2, channels), np.float32)
            maps[:, block, channel] = grid ** 2 * means[:, block, colour]
            return maps.reshape(len(batch), -1)
        return predict
    return make


def pooled(make_model: Callable, channels: int) -> Callable:
    """A backbone followed by the mean of each channel over all positions, so that maps never leave the worker."""
    def make():
        model = make_model()

        def predict(batch: np.ndarray) -> np.ndarray:
            return model(batch).reshape(len(batch), -1, channels).mean(axis=1)
        return predict
    return make


def onnx_backbone(path: str, size: int = 224) -> Callable:
    """A backbone read from an ONNX file taking NHWC float input."""
    def make():
        import onnxruntime as ort
        session = ort.InferenceSession(path, providers=["CPUExecutionProvider"])
        name = session.get_inputs()[0].name

        def predict(batch: np.ndarray) -> np.ndarray:
            out = session.run(None, {name: batch.reshape(-1, size, size, 3).astype(np.float32)})[0]
            return out.reshape(len(batch), -1).astype(np.float32)
        return predict
    return make


def backbone_column(pixels: Column, make_model: Callable, size: int = 224, batch_size: int = 16) -> Column:
    """Feature maps (flattened, float) for a column of prepared pixels of length size * size * 3."""
    import pyarrow as pa

    def run(batches):
        model = make_model()
        for batch in batches:
            for at in range(0, len(batch), batch_size):
                some = batch.slice(at, batch_size)
                maps = model(some.flatten().to_numpy().reshape(len(some), size * size * 3))
                yield float_lists(list(maps))

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return arrow_udf(run, T.ArrayType(T.FloatType()))(pixels)
