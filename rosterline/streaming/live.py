"""Score streamed profiles with pictures that may land before or after their message.

Two streams run after each other.  The first scores newly fetched pictures with
the saved classifier.  The second brings scored pictures and profile messages
together by URL, in keyed state: a message takes the latest good picture up to
its own time, or else waits for the first one after.  A message is answered at
once as far as its pictures are known, and again when one that landed late
changes the answer; the last answer counts.  State that the watermark has passed
is dropped, except for messages that still wait.

State is kept by group of pictures, since each group costs the time of many
rows, and the number of groups is bounded.  Messages of one picture are spread
over several groups, since a single profile may send a large share of all.
"""

from __future__ import annotations

import json
from bisect import bisect_right

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from rosterline.operators.images import picture_features
from rosterline.operators.learn import PictureClassifier
from rosterline.operators.messages import POSITION
from rosterline.session import ship_package
from rosterline.streaming.scoring import scorer_rows

#: Groups that hold messages of one picture, and groups in all.
SHARES, GROUPS = 8, 4096
SCORED = "url string, fetched_at timestamp, source int, attempt_id bigint, label string"
EVENT = ["micros", "kafka_partition", "kafka_offset", "id", "gender", "source", "attempt_id", "label"]
ANSWER = "kafka_partition int, kafka_offset bigint, id string, gender string, picture string, picture_at bigint, predicted_gender string"


def score_fetches(fetches: DataFrame, model: PictureClassifier) -> DataFrame:
    """The good ones among ``fetches`` with the classifier's label; equal pictures get equal labels."""
    pictures = picture_features(fetches, model.prep.size, model.prep.grid, model.prep.mode).where("error IS NULL")
    label = F.coalesce(model.label(F.col("probability")), F.lit(model.prep.negative))
    return model.probability(pictures).select("url", "fetched_at", "source", "attempt_id", label.alias("label"))


def start_picture_scoring(fetches: DataFrame, model: PictureClassifier, sink: str, checkpoint: str):
    """Score every new fetch once, into ``sink``."""
    fetches.sparkSession.createDataFrame([], SCORED).write.mode("ignore").parquet(f"{sink}/batch_id=-1")

    def score(batch: DataFrame, batch_id: int) -> None:
        score_fetches(batch, model).write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    return fetches.writeStream.foreachBatch(score).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def picture_for(fetches: list, sent: int) -> list | None:
    """The last of ``fetches`` (in order, each led by its time) up to ``sent``, else the first after it."""
    return fetches[max(bisect_right(fetches, sent, key=lambda f: f[0]) - 1, 0)] if fetches else None


def take_in(frame: pd.DataFrame, pictures: dict, url: str | None = None) -> None:
    """Add the rows of ``frame`` to the fetches and messages of their pictures, or all to those of ``url``."""
    urls = frame["picture"] if "picture" in frame else pd.Series(url, frame.index, object)
    columns = [c.astype(object).where(c.notna(), None) for c in (urls, *(frame[name] for name in EVENT))]
    for picture, micros, partition, offset, person, gender, source, attempt, label in zip(*columns, strict=True):
        fetches, held = pictures.setdefault(picture, ([], []))
        if label is None:
            held.append([int(partition), int(offset), int(micros), person, gender, "new"])
        elif (fetch := [int(micros), int(source), int(attempt), label]) not in fetches:
            fetches.append(fetch)


def answer(url: str | None, fetches: list, held: list, passed: int) -> tuple[list, list | None]:
    """New answers to the messages of one picture, and what to keep of it once the watermark is at ``passed``."""
    fetches.sort()
    answers, kept = [], []
    for message in held:
        *_, sent, person, gender, before = message
        found = picture_for(fetches, sent)
        if found != before:
            answers.append((*message[:2], person, gender, url, found and found[0], found and found[3]))
        if url is not None and (found is None or max(sent, found[0]) >= passed):
            kept.append([*message[:5], found])
    done = [f for f in fetches if f[0] < passed]
    fetches = done[-1:] + fetches[len(done):]
    return answers, [fetches, kept] if fetches or kept else None


def _finish(answers: list, left, state) -> pd.DataFrame:
    if left:
        state.update((json.dumps(left),))
    elif state.exists:
        state.remove()
    return pd.DataFrame(answers, columns=[c.split()[0] for c in ANSWER.split(", ")]).astype({"picture_at": "Int64"})


def follow(key: tuple, frames, state):
    """Answers that new messages and pictures of one URL, the first part of ``key``, bring about."""
    pictures = {key[0]: json.loads(state.get[0]) if state.exists else ([], [])}
    for frame in frames:
        take_in(frame, pictures, key[0])
    yield _finish(*answer(key[0], *pictures[key[0]], state.getCurrentWatermarkMs() * 1000), state)


def follow_group(key: tuple, frames, state):
    """Answers that new messages and pictures of a group of URLs bring about, each URL as by :func:`follow`."""
    pictures = json.loads(state.get[0]) if state.exists else {}
    for frame in frames:
        take_in(frame, pictures)
    passed, answers, left = state.getCurrentWatermarkMs() * 1000, [], {}
    for url, events in pictures.items():
        new, kept = answer(url, *events, passed)
        answers += new
        if kept:
            left[url] = kept
    yield _finish(answers, left, state)


def start_live_scoring(topic: DataFrame, pictures: DataFrame, sink: str, checkpoint: str, delay: str):
    """Answer every message of ``topic`` from scored ``pictures``, as both arrive."""
    ship_package(topic.sparkSession)
    nothing = {c: F.lit(None).cast(t) for c, t in (("kafka_partition", "int"), ("kafka_offset", "long"), ("id", "string"), ("gender", "string"),
                                                   ("source", "int"), ("attempt_id", "long"), ("label", "string"))}

    def group(picture: str, share):
        return F.pmod(F.xxhash64(picture, share), F.lit(GROUPS)).cast("int")

    def events(rows: DataFrame, at: str, picture: str, group) -> DataFrame:
        own = {c: F.col(c) for c in nothing if c in rows.columns}
        return rows.withWatermark(at, delay).select(
            F.col(picture).alias("picture"), group.alias("group"), F.col(at).alias("at"), F.unix_micros(at).alias("micros"),
            *[(own.get(c, empty)).alias(c) for c, empty in nothing.items()])

    messages = events(scorer_rows(topic, ("kafka_ts",)), "kafka_ts", "picture", group("picture", F.pmod(F.xxhash64(*POSITION), F.lit(SHARES)).cast("int")))
    fetched = events(pictures, "fetched_at", "url", F.explode(F.array_distinct(F.array(*[group("url", F.lit(i)) for i in range(SHARES)]))))
    answers = messages.unionByName(fetched).groupBy("group").applyInPandasWithState(
        follow_group, ANSWER, "held string", "update", GroupStateTimeout.NoTimeout)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    return (answers.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def last_answers(spark: SparkSession, sink: str) -> DataFrame:
    """The current answer to every message: the picture's time and label, or why there is none yet."""
    answers = spark.read.parquet(sink)
    rest = [c for c in answers.columns if c not in (*POSITION, "batch_id")]
    last = answers.groupBy(*POSITION).agg(F.max_by(F.struct(*rest), "batch_id").alias("a")).select(*POSITION, "a.*")
    error = F.when(F.col("picture").isNull(), "no_picture").when(F.col("picture_at").isNull(), "no_good_fetch")
    return last.withColumn("picture_at", F.timestamp_micros("picture_at")).withColumn("error", error)
