"""Pixel arithmetic on NumPy arrays of shape (height, width, channels), used inside tasks."""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np

# Per-channel means subtracted by the mean-BGR normalisation (blue, green, red).
BGR_MEANS = (103.939, 116.779, 123.68)


def to_rgb(img: np.ndarray) -> np.ndarray:
    """Three channels: grey repeated, alpha dropped without blending."""
    c = img.shape[2]
    if c == 3:
        return img
    if c == 1:
        return np.repeat(img, 3, axis=2)
    if c == 4:
        return img[:, :, :3]
    if c == 2:
        return np.repeat(img[:, :, :1], 3, axis=2)
    raise ValueError(f"unsupported channel count {c}")


def _cubic(x: np.ndarray, a: float = -0.5) -> np.ndarray:
    x = np.abs(x)
    return np.where(x < 1, ((a + 2) * x - (a + 3)) * x * x + 1,
                    np.where(x < 2, (((x - 5) * x + 8) * x - 4) * a, 0.0))


@lru_cache(maxsize=256)
def cubic_weights(n_in: int, n_out: int) -> np.ndarray:
    """(n_out, n_in) matrix of bicubic weights, widened when shrinking, rows summing to 1.

    Output sample ``i`` is centred at source coordinate ``(i + 0.5) * n_in / n_out - 0.5``;
    taps that fall outside repeat the edge sample.
    """
    scale = n_in / n_out
    widen = max(scale, 1.0)
    support = 2.0 * widen
    w = np.zeros((n_out, n_in), dtype=np.float64)
    for i in range(n_out):
        centre = (i + 0.5) * scale - 0.5
        lo = int(math.floor(centre - support)) + 1
        hi = int(math.ceil(centre + support))
        taps = np.arange(lo, hi)
        k = _cubic((taps - centre) / widen)
        total = k.sum()
        if total == 0:
            continue
        np.add.at(w[i], np.clip(taps, 0, n_in - 1), k / total)
    return w


def resize_bicubic(img: np.ndarray, height: int, width: int) -> np.ndarray:
    """Separable bicubic resize of an 8-bit image, rounded and clipped to 0..255."""
    # Channel by channel, so that both products run over contiguous samples.
    planes = np.ascontiguousarray(img.transpose(2, 0, 1), dtype=np.float64)
    out = cubic_weights(img.shape[0], height) @ planes @ cubic_weights(img.shape[1], width).T
    np.clip(np.rint(out, out=out), 0, 255, out=out)
    return np.ascontiguousarray(out.astype(np.uint8).transpose(1, 2, 0))


def _reflect(coord: np.ndarray, n: int) -> np.ndarray:
    """Reflect coordinates at the border including the edge sample (d c b a | a b c d | d c b a)."""
    period = 2 * n
    c = np.mod(coord, period)
    return np.where(c >= n, period - 1 - c, c)


def sample_bilinear(img: np.ndarray, ys: np.ndarray, xs: np.ndarray) -> np.ndarray:
    """Bilinear samples of ``img`` at float coordinates, reflecting outside positions."""
    h, w, _ = img.shape
    y0 = np.floor(ys)
    x0 = np.floor(xs)
    fy = (ys - y0)[..., None]
    fx = (xs - x0)[..., None]
    y0 = y0.astype(np.int64)
    x0 = x0.astype(np.int64)
    ya, yb = _reflect(y0, h), _reflect(y0 + 1, h)
    xa, xb = _reflect(x0, w), _reflect(x0 + 1, w)
    src = img.astype(np.float64)
    top = src[ya, xa] * (1 - fx) + src[ya, xb] * fx
    bottom = src[yb, xa] * (1 - fx) + src[yb, xb] * fx
    out = top * (1 - fy) + bottom * fy
    return np.clip(np.rint(out), 0, 255).astype(np.uint8)


def rotate(img: np.ndarray, degrees: float) -> np.ndarray:
    """Rotate about the picture centre; each output pixel samples its rotated source position."""
    if degrees == 0:
        return img.copy()
    h, w, _ = img.shape
    cy, cx = (h - 1) / 2.0, (w - 1) / 2.0
    yy, xx = np.meshgrid(np.arange(h, dtype=np.float64), np.arange(w, dtype=np.float64), indexing="ij")
    t = math.radians(degrees)
    dy, dx = yy - cy, xx - cx
    ys = cy + dy * math.cos(t) + dx * math.sin(t)
    xs = cx - dy * math.sin(t) + dx * math.cos(t)
    return sample_bilinear(img, ys, xs)


def zoom(img: np.ndarray, factor: float) -> np.ndarray:
    """The pixel at offset d from the centre samples the source at offset d * factor."""
    if factor == 1:
        return img.copy()
    h, w, _ = img.shape
    cy, cx = (h - 1) / 2.0, (w - 1) / 2.0
    yy, xx = np.meshgrid(np.arange(h, dtype=np.float64), np.arange(w, dtype=np.float64), indexing="ij")
    return sample_bilinear(img, cy + (yy - cy) * factor, cx + (xx - cx) * factor)


def flip(img: np.ndarray, horizontal: bool, vertical: bool) -> np.ndarray:
    out = img
    if horizontal:
        out = out[:, ::-1]
    if vertical:
        out = out[::-1]
    return np.ascontiguousarray(out)
