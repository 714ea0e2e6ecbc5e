"""Pictures refreshed from repeated fetches, and profiles scored with the pictures of their time."""

import json
import os
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rosterline.operators import fetches as FE
from rosterline.operators.images import picture_features
from rosterline.plans import learning, pictures, streams
from rosterline.session import fresh_location
from rosterline.sources.images import read_pictures
from rosterline.sources.tables import read_table
from rosterline.sources.topic import read_topic
from rosterline.streaming import live
from tests.pictures import picture_file

START = datetime(2026, 6, 1)


def made_up_fetches(spark):
    """Made-up fetches of a few URLs with what must remain of each."""
    one, two = (picture_file(spark, np.full((2, k, 3), 50 * k, np.uint8), form) for k, form in ((1, "png"), (2, "jpeg")))
    rows = [("good then failed", 0, 1, 1, 200, one), ("good then failed", 5, 1, 2, 404, b"<html>"),
            ("replaced", 0, 0, 0, 200, one), ("replaced", 3, 1, 3, 200, two), ("replaced", 1, 1, 4, 200, b""),
            ("same instant", 2, 1, 6, 200, two), ("same instant", 2, 1, 5, 200, one), ("same instant", 2, 0, 0, 200, None),
            ("never", 0, 1, 7, 0, None), ("never", 1, 1, 8, 200, None), ("cut off", 0, 1, 9, 200, two[:30])]
    rows = [(u, START + timedelta(minutes=m), s, a, h, c and bytearray(c)) for u, m, s, a, h, c in rows]
    want = {"good then failed": ("png", 2, 1, 2, 1, "http_error"), "replaced": ("jpeg", 2, 2, 3, 1, None),
            "same instant": ("jpeg", 2, 2, 3, 1, None), "never": (None, None, None, 2, 2, "no_content"),
            "cut off": (None, None, None, 1, 1, "undecodable")}
    schema = "url string, fetched_at timestamp, source int, attempt_id long, http_status int, content binary"
    return spark.createDataFrame(rows, schema), want


@pytest.mark.parametrize("order", ["attempt_id", "fetched_at desc"])
def test_fetches_fold_in_any_order(spark, order):
    fetches, want = made_up_fetches(spark)
    states = FE.fetch_states(fetches)
    first = states.orderBy(F.expr(order.split()[0])).limit(5) if order == "attempt_id" else states.where("last.fetched_at > '2026-06-01 00:01:00'")
    rest = states.join(first.select("url", "last"), ["url", "last"], "left_anti")
    folded = FE.fold_fetches(FE.fold_fetches(first).unionByName(FE.fold_fetches(rest)))
    got = {r.url: (r.format, r.height, r.width, r.fetches, r.failures, r.last_error) for r in FE.current_pictures(folded).collect()}
    assert got == want


def test_refreshed_pictures_of_the_tables(spark, sf001):
    got = pictures.picture_store_refresh(spark, sf001).cache()
    fetches = pictures.all_fetches(spark, sf001)
    assert got.count() == fetches.select("url").distinct().count()
    assert got.agg(F.sum("fetches")).first()[0] == fetches.count()
    assert got.where("format = 'jpeg'").count() > 0 and got.where("(content IS NULL) != (fetches = failures)").count() == 0


@pytest.fixture(scope="module")
def model(spark, sf001):
    location = fresh_location(spark, "earlier-model")
    learning.gender_classifier_train(spark, sf001, location)
    return location


def plain_answers(spark, root, label):
    """Each message's picture time and label, from all good fetches of its picture."""
    states = FE.fetch_states(pictures.all_fetches(spark, root)).where("last_good IS NOT NULL").select("url", "last_good", F.sha2("picture.content", 256))
    good = {}
    for url, order, content in states.collect():
        good.setdefault(url, []).append((*order, label[content]))
    rows = spark.read.parquet(f"{root}/topic_messages.parquet").select("kafka_partition", "kafka_offset", "kafka_ts")
    shown = streams.console_sink(spark, root, preview=0).join(rows, ["kafka_partition", "kafka_offset"])
    want = {}
    for r in shown.collect():
        fetches = sorted(good.get(r.picture, []))
        best = max([f for f in fetches if f[0] <= r.kafka_ts], default=fetches[0] if fetches else None)
        error = None if best else "no_good_fetch" if r.picture is not None else "no_picture"
        want[r.kafka_partition, r.kafka_offset] = (r.id, r.gender, r.picture, best and best[0], best and best[-1], error)
    return want


def tree(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, files in os.walk(folder.replace("file:", "")) for f in files}


def test_live_scoring_waits_for_pictures_and_resumes(spark, sf001, model):
    before, base, root = tree(model), fresh_location(spark, "live"), fresh_location(spark, "arriving")
    classifier = learning.PictureClassifier.load(spark, f"{model}/model")
    fetches = pictures.all_fetches(spark, sf001).where("http_status = 200 AND content IS NOT NULL")
    prep = classifier.prep
    scored = classifier.probability(picture_features(fetches.withColumn("hash", F.sha2("content", 256)), prep.size, prep.grid, prep.mode)
                                    .where("error IS NULL"))
    label = {r[0]: r[1] for r in scored.select("hash", classifier.label(F.col("probability"))).collect()}
    # Messages and pictures land in parts, each sorted against the order of the other.
    at = {"topic_messages": "kafka_ts", "picture_files": "fetched_at", "picture_fetches": "fetched_at"}
    for part in range(3):
        for table, time in at.items():
            rows = spark.read.parquet(f"{sf001}/{table}.parquet")
            late = F.pmod(F.xxhash64(time), F.lit(3)) == part
            rows.where(late).write.mode("append").parquet(f"{root}/{table}.parquet")
        got = streams.live_picture_scoring(spark, root, model, base, delay="100 days")
    rows = {(r[0], r[1]): tuple(r[2:]) for r in got.collect()}
    assert rows == plain_answers(spark, sf001, label)
    assert tree(model) == before
    assert {e for *_, e in rows.values()} >= {None, "no_picture"}


class State:
    """What Spark hands to a stateful function, as far as it is used here."""

    def __init__(self):
        self.held, self.passed = None, 0

    exists = property(lambda self: self.held is not None)
    get = property(lambda self: self.held)

    def update(self, held):
        self.held = held

    def remove(self):
        self.held = None

    def getCurrentWatermarkMs(self):
        return self.passed


def test_a_message_waits_and_finished_ones_leave_the_state():
    state = State()

    def step(*events):
        columns = ["micros", "source", "attempt_id", "label", "kafka_partition", "kafka_offset", "id", "gender"]
        frame = pd.DataFrame([dict(zip(columns, e)) for e in events], columns=columns).astype(object)
        out, = live.follow(("u", 0), [frame], state)
        return [(r.kafka_offset, None if pd.isna(r.picture_at) else r.picture_at, r.predicted_gender) for r in out.itertuples()]

    def sent(offset, at):
        return at, None, None, None, 0, offset, "i", None

    assert step(sent(1, 5000)) == [(1, None, None)]  # no picture yet
    assert step((9000, 1, 1, "male")) == [(1, 9000, "male")]  # the first one after it
    assert step((4000, 1, 2, "female"), (9000, 1, 1, "male")) == [(1, 4000, "female")]  # landed late; the other one again
    state.passed = 8
    assert step(sent(2, 9500)) == [(2, 9000, "male")]
    assert json.loads(state.held[0])[1] == [[0, 2, 9500, "i", None, [9000, 1, 1, "male"]]]
    state.passed = 20
    assert step() == [] and json.loads(state.held[0]) == [[[9000, 1, 1, "male"]], []]


def test_pictures_of_one_group_keep_their_own_messages():
    state = State()
    columns = ["picture", "micros", "source", "attempt_id", "label", "kafka_partition", "kafka_offset", "id", "gender"]

    def step(*events):
        out, = live.follow_group((3,), [pd.DataFrame(events, columns=columns)], state)
        return sorted((r.kafka_offset, r.picture if isinstance(r.picture, str) else None, None if pd.isna(r.picture_at) else r.picture_at)
                      for r in out.itertuples())

    # Made-up messages of two pictures, and one without.
    sent = [(url, 5000, None, None, None, 0, i, "i", None) for i, url in enumerate(["u", "v", None])]
    assert step(*sent) == [(0, "u", None), (1, "v", None), (2, None, None)]
    assert step(("v", 9000, 1, 1, "male", None, None, None, None)) == [(1, "v", 9000)]
    assert set(json.loads(state.held[0])) == {"u", "v"}


def test_state_is_kept_for_a_bounded_number_of_groups(spark, monkeypatch):
    monkeypatch.setattr(live, "GROUPS", 5)
    base = fresh_location(spark, "groups")
    # Made-up fetches and messages of 40 pictures.
    (spark.range(40, numPartitions=1).select(F.concat(F.lit("u"), "id").alias("url"), F.timestamp_seconds("id").alias("fetched_at"),
                                             F.lit(1).alias("source"), F.col("id").alias("attempt_id"), F.lit("male").alias("label"))
     .write.parquet(f"{base}/pictures"))
    value = F.to_json(F.struct(F.col("id").cast("string").alias("id"), F.concat(F.lit("u"), "id").alias("picture"))).cast("binary")
    (spark.range(40, numPartitions=1).select(F.col("id").alias("kafka_offset"), F.lit(0).alias("kafka_partition"),
                                             F.timestamp_seconds("id").alias("kafka_ts"), F.lit(0).alias("ts_type"),
                                             F.lit(None).cast("binary").alias("msg_key"), value.alias("msg_value"), F.lit("t").alias("topic_name"))
     .write.parquet(f"{base}/topic_messages.parquet"))
    query = live.start_live_scoring(read_topic(spark, base), spark.readStream.schema(live.SCORED).parquet(f"{base}/pictures"),
                                    f"{base}/answers", f"{base}/checkpoint", "1 day")
    query.awaitTermination()
    assert max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]) <= 5
    assert live.last_answers(spark, f"{base}/answers").where("predicted_gender = 'male' AND error IS NULL").count() == 40


def test_saved_model_scores_without_training(spark, sf001, model, monkeypatch):
    before = tree(model)
    monkeypatch.setattr(learning, "train_classifier", None)
    known = learning.batch_gender_scoring(spark, sf001, model=model)
    assert known.where("(predicted_gender IS NULL) = (error IS NULL)").count() == 0
    assert learning.prediction_writeback(spark, sf001, model=model).where("prediction IN ('male', 'female')").count() > 0
    streamed = streams.stream_gender_scoring(spark, sf001, "0 seconds", model=model)
    assert streamed.where("(predicted_gender IS NULL) = (error IS NULL)").count() == 0
    assert tree(model) == before


def test_sizes_of_pictures_are_read_without_their_samples(spark, sf001):
    contents = read_table(spark, sf001, "picture_files").where("http_status = 200").select("content")
    whole, sizes = (read_pictures(contents, samples=samples) for samples in (True, False))
    size = ["picture", "height", "width", "channels"]
    assert sorted(sizes.select(*size).collect()) == sorted(whole.select(*size).collect())
    assert sizes.count() > 0 and sizes.where("data IS NOT NULL").isEmpty()
