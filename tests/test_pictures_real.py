"""Picture jobs on the landed pictures: files read one by one, and flip round trips."""

import os
import tempfile

import numpy as np
from pyspark.sql import functions as F

from rosterline.plans import datasets, pictures
from rosterline.sources.tables import read_table


def test_decode_agrees_with_spark_image_reader(spark, sf001):
    folder = tempfile.mkdtemp(prefix="landed-")
    files = read_table(spark, sf001, "picture_files", ["url", "http_status", "content"]).collect()
    names = {}
    for i, row in enumerate(files):
        if row["http_status"] == 200 and row["content"] is not None:
            path = os.path.join(folder, f"p{i}.png")
            with open(path, "wb") as fh:
                fh.write(bytes(row["content"]))
            names[path] = row["url"]
    imageio = spark.read.format("image").option("dropInvalid", False).load(folder).select("image.*").collect()
    ours = {r["url"]: r for r in pictures.image_decode(spark, sf001).collect()}
    checked = 0
    for ref in imageio:
        url = names[ref["origin"].replace("file://", "").replace("file:", "")]
        mine = ours[url]
        if ref["height"] == -1 or ref["nChannels"] <= 0:
            assert mine["error"] == "undecodable"
            continue
        assert (mine["height"], mine["width"]) == (ref["height"], ref["width"])
        got = np.frombuffer(bytes(mine["data"]), np.uint8).reshape(mine["height"], mine["width"], mine["channels"])
        exp = np.frombuffer(bytes(ref["data"]), np.uint8).reshape(ref["height"], ref["width"], ref["nChannels"])
        if exp.shape[2] >= 3:
            exp = np.concatenate([exp[:, :, 2::-1], exp[:, :, 3:]], axis=2)
        assert np.array_equal(got, exp), url
        checked += 1
    assert checked >= 40


def test_audit_counts_every_picture(spark, sf001):
    audit = pictures.picture_fetch_audit(spark, sf001)
    total = read_table(spark, sf001, "picture_files").count()
    assert audit.agg(F.sum("pictures")).first()[0] == total
    ok = audit.filter(F.col("outcome") == "ok").first()["pictures"]
    assert ok == pictures.image_decode(spark, sf001).filter(F.col("error").isNull()).count()


def test_flip_copies_return_to_source(spark, sf001):
    flips = datasets.augment_flip(spark, sf001, copies=2, seed=3)
    sources = {r["id"]: r for r in datasets.train_pictures(spark, sf001).collect()}
    for r in flips.collect():
        src = sources[r["id"]]
        img = np.frombuffer(bytes(r["data"]), np.uint8).reshape(src["height"], src["width"], 3)
        if r["flip_h"]:
            img = img[:, ::-1]
        if r["flip_v"]:
            img = img[::-1]
        assert img.tobytes() == bytes(src["data"])


def test_rotation_and_zoom_draws(spark, sf001):
    rot = datasets.augment_rotate(spark, sf001, copies=3, seed=1)
    stats = rot.agg(F.min("angle"), F.max("angle"), F.count(F.lit(1))).first()
    assert -72 <= stats[0] and stats[1] <= 72 and stats[2] > 0
    zoom = datasets.augment_zoom(spark, sf001, copies=3, seed=1)
    z = zoom.agg(F.min("zoom"), F.max("zoom")).first()
    assert 0.9 <= z[0] and z[1] <= 1.1


def test_channel_means_against_numpy(spark, sf001):
    means = {r["url"]: r["means"] for r in pictures.global_avg_pool(spark, sf001).collect()}
    for r in pictures.image_to_rgb(spark, sf001).collect():
        px = np.frombuffer(bytes(r["data"]), np.uint8).reshape(-1, 3).astype(float)
        assert np.allclose(means[r["url"]], px.mean(axis=0))
