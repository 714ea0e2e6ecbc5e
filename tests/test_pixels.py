"""Pixel helpers and picture operators on pictures the tests build."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rosterline.functions import pixels as PX
from rosterline.operators import images as I
from rosterline.sources.images import read_pictures
from tests.pictures import picture_file

RNG = np.random.default_rng(3)


def test_pictures_of_every_form_are_decoded(spark):
    # Made-up pictures.  JPEG changes samples a little, so those are of one colour.
    img = {c: RNG.integers(0, 256, size=(7, 5, c), dtype=np.uint8) for c in (1, 3, 4)}
    flat = np.full((9, 6, 3), (200, 90, 30), np.uint8)
    files = {"grey": (img[1], picture_file(spark, img[1])), "rgb": (img[3], picture_file(spark, img[3])),
             "rgba": (img[4], picture_file(spark, img[4])), "interlaced": (img[3], picture_file(spark, img[3], interlaced=True)),
             "jpeg": (flat, picture_file(spark, flat, "jpeg")), "progressive": (flat, picture_file(spark, flat, "jpeg", interlaced=True))}
    rows = spark.createDataFrame([(n, 200, f) for n, (_, f) in files.items()], "url string, http_status int, content binary")
    for r in I.decode_images(rows).collect():
        want = files[r.url][0]
        assert (r.error, r.height, r.width, r.channels) == (None, *want.shape), r.url
        got = np.frombuffer(r.data, np.uint8).reshape(want.shape).astype(int)
        assert np.abs(got - want).max() <= (3 if want is flat else 0), r.url
    deep = picture_file(spark, np.full((3, 4, 1), 40_000), bits=16)
    row, = I.decode_images(spark.createDataFrame([(200, deep)], "http_status int, content binary")).collect()
    assert (row.error, row.height, row.width) == (None, 3, 4)


def test_damaged_pictures_are_undecodable(spark):
    # Made-up damage: cut-off files, a page, noise, and a whole picture followed by padding.
    png, jpeg = (picture_file(spark, RNG.integers(0, 256, (20, 20, 3), dtype=np.uint8), f) for f in ("png", "jpeg"))
    bad = [png[:-20], png[:30], png[:len(png) // 2], jpeg[:40], jpeg[:len(jpeg) // 2], jpeg[:-2], b"<html>404</html>", b"", b"\0\0\1\1" * 9,
           png[:40] + b"not deflated" + png[-12:], bytes(RNG.integers(0, 256, 64, dtype=np.uint8))]
    rows = spark.createDataFrame([(i, 200, c) for i, c in enumerate([*bad, png, jpeg + bytes(9)])], "i int, http_status int, content binary")
    got = {r.i: r.error for r in I.decode_images(rows).collect()}
    assert got == dict.fromkeys(range(len(bad)), "undecodable") | {len(bad): None, len(bad) + 1: None}


def test_equal_pictures_are_decoded_once_and_in_steps(spark):
    files = [picture_file(spark, np.full((2, 2, 3), k, np.uint8)) for k in range(7)]
    contents = spark.createDataFrame([(f,) for f in files * 3], "content binary")
    for at_once in (4, 1000):
        assert sorted(r.data[0] for r in read_pictures(contents, at_once).collect()) == list(range(7))
    assert read_pictures(contents.limit(0)).count() == 0


def _bicubic_direct(img, out_h, out_w):
    """Direct separable bicubic: a = -0.5, kernel widened when shrinking, edge samples repeated."""
    def kernel(x):
        x = abs(x)
        a = -0.5
        if x < 1:
            return (a + 2) * x ** 3 - (a + 3) * x ** 2 + 1
        if x < 2:
            return a * x ** 3 - 5 * a * x ** 2 + 8 * a * x - 4 * a
        return 0.0

    def resample_axis(arr, n_out, axis):
        n_in = arr.shape[axis]
        scale = n_in / n_out
        widen = max(scale, 1.0)
        out = []
        for i in range(n_out):
            centre = (i + 0.5) * scale - 0.5
            taps = range(math.floor(centre - 2 * widen) + 1, math.ceil(centre + 2 * widen))
            weights = [kernel((t - centre) / widen) for t in taps]
            total = sum(weights)
            acc = sum(wt * np.take(arr, min(max(t, 0), n_in - 1), axis=axis) for t, wt in zip(taps, weights))
            out.append(acc / total)
        return np.stack(out, axis=axis)

    tmp = resample_axis(img.astype(float), out_h, 0)
    return np.clip(np.rint(resample_axis(tmp, out_w, 1)), 0, 255)


@pytest.mark.parametrize("shape", [(9, 6, 3), (40, 33, 3)])
def test_resize_matches_direct_formula(shape):
    img = RNG.integers(0, 256, size=shape, dtype=np.uint8)
    for out in [(17, 23), (5, 4)]:
        got = PX.resize_bicubic(img, *out).astype(int)
        assert np.abs(got - _bicubic_direct(img, *out)).max() <= 1


def test_resize_keeps_uniform_pictures_uniform():
    img = np.full((32, 45, 3), 91, dtype=np.uint8)
    assert np.all(PX.resize_bicubic(img, 224, 224) == 91)


def test_flip_rotate_zoom_identities():
    img = RNG.integers(0, 256, size=(11, 11, 3), dtype=np.uint8)
    for fh in (False, True):
        for fv in (False, True):
            assert np.array_equal(PX.flip(PX.flip(img, fh, fv), fh, fv), img)
    assert np.array_equal(PX.rotate(img, 0), img)
    assert np.array_equal(PX.zoom(img, 1.0), img)
    turned = img
    for _ in range(4):
        turned = PX.rotate(turned, 90)
    assert np.array_equal(turned, img)
    assert any(np.array_equal(PX.rotate(img, 90), np.rot90(img, k)) for k in (1, 3))


def test_reflection_at_border():
    idx = PX._reflect(np.arange(-4, 8), 4)
    assert idx.tolist() == [3, 2, 1, 0, 0, 1, 2, 3, 3, 2, 1, 0]


def test_to_rgb():
    grey = np.array([[[7]]], dtype=np.uint8)
    rgba = np.array([[[1, 2, 3, 0]]], dtype=np.uint8)
    assert PX.to_rgb(grey).tolist() == [[[7, 7, 7]]]
    assert PX.to_rgb(rgba).tolist() == [[[1, 2, 3]]]
    assert np.array_equal(PX.to_rgb(PX.to_rgb(rgba)), PX.to_rgb(rgba))


def _pictures(spark):
    # Made-up landed pictures: grey, RGB, RGBA, a corrupt file, a 404 page and a missing body.
    grey = picture_file(spark, np.array([0, 255, 127, 128]).reshape(2, 2, 1))
    rgb = picture_file(spark, np.array([10, 20, 30, 40, 50, 60]).reshape(1, 2, 3))
    rgba = picture_file(spark, np.array([255, 0, 0, 9]).reshape(1, 1, 4))
    rows = [("g", 200, grey), ("c", 200, rgb), ("a", 200, rgba), ("x", 200, b"\x89PNG\r\n\x1a\nbroken"),
            ("h", 404, b"<html></html>"), ("n", 200, None), ("z", 0, None)]
    return spark.createDataFrame(rows, "url string, http_status int, content binary")


def test_decode_and_normalise(spark):
    d = {r["url"]: r for r in I.decode_images(_pictures(spark)).collect()}
    assert (d["g"]["channels"], d["c"]["channels"], d["a"]["channels"]) == (1, 3, 4)
    assert (d["x"]["error"], d["h"]["error"], d["n"]["error"], d["z"]["error"]) == (
        "undecodable", "http_error", "no_content", "http_error")
    rgb = I.rgb_images(I.decode_images(_pictures(spark)))
    out = {r["url"]: r for r in rgb.select("url", "data", I.unit_pixels(F.col("data")).alias("u"),
                                           I.mean_bgr_pixels(F.col("data")).alias("b"),
                                           I.rgb_score(F.col("data")).alias("s")).collect()}
    assert bytes(out["g"]["data"]) == bytes([0, 0, 0, 255, 255, 255, 127, 127, 127, 128, 128, 128])
    assert out["g"]["u"][:3] == [-1.0, -1.0, -1.0] and out["g"]["u"][3] == 1.0
    assert out["a"]["b"] == pytest.approx([0 - 103.939, 0 - 116.779, 255 - 123.68], abs=1e-4)
    assert out["c"]["s"] == pytest.approx((10 + 20 + 30 + 40 + 50 + 60) / 6 / 255)


def test_rotate_half_turn_is_double_flip():
    img = RNG.integers(0, 256, size=(9, 7, 3), dtype=np.uint8)
    assert np.array_equal(PX.rotate(img, 180), PX.flip(img, True, True))


def test_zoom_by_two_samples_twice_the_offset_with_reflection():
    # One row of five pixels, centre index 2: output column x samples source column 2 + 2 * (x - 2).
    row = np.array([10, 20, 30, 40, 50], dtype=np.uint8)
    img = np.repeat(np.repeat(row[None, :, None], 5, axis=0), 3, axis=2)
    out = PX.zoom(img, 2.0)[2, :, 0].tolist()
    # Source columns -2, 0, 2, 4, 6; reflection maps -2 to 1 and 6 to 3.
    assert out == [20, 10, 30, 50, 40]


def test_zoom_half_interpolates_between_neighbours():
    row = np.array([0, 100, 200], dtype=np.uint8)
    img = np.repeat(np.repeat(row[None, :, None], 3, axis=0), 3, axis=2)
    # Output column 0 samples source column 0.5, halfway between 0 and 100.
    assert PX.zoom(img, 0.5)[1, :, 0].tolist() == [50, 100, 150]


def test_fetch_rejects_without_raising(spark):
    from rosterline.operators.fetch import fetch_urls
    # Made-up URLs: a local file path and a null, neither of which may be fetched.
    df = spark.createDataFrame([("file:///etc/hostname",), (None,), ("file:///etc/hostname",)], "url string")
    out = {r["url"]: r for r in fetch_urls(df).collect()}
    assert len(out) == 2
    assert out["file:///etc/hostname"]["error"] == "scheme_not_allowed"
    assert out[None]["error"] == "null_url"


def test_pooling_paths_agree(spark):
    pics = _pictures(spark)
    fused = {r["url"]: r["features"] for r in I.picture_features(pics, 8, 4).collect() if r["error"] is None}
    rgb = I.rgb_images(I.decode_images(pics))
    pooled = {r["url"]: r["features"] for r in I.pooled_features(rgb, 8, 4).collect()}
    assert fused.keys() == pooled.keys() and len(fused) == 3
    for url in fused:
        assert fused[url] == pytest.approx(pooled[url])


def test_resized_pictures_leave_in_small_steps():
    pictures = [(2, 1, bytes([i] * 6)) for i in range(3)]
    column = I.rgb_pictures(pictures)
    assert [(r["height"], r["width"], r["data"]) for r in column.to_pylist()] == pictures
    assert I.ROWS * 224 * 224 * 3 * 4 < 10_000_000


def test_float_pictures_keep_gaps():
    rows = [None, np.array([1, 2], np.float32), np.zeros(0, np.float32), None, np.array([3], np.float32)]
    assert I.float_lists(rows).to_pylist() == [None, [1, 2], [], None, [3]]
    assert I.float_lists([None]).to_pylist() == [None]
