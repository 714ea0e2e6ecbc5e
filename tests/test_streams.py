"""Stream jobs: table creation, a time-budgeted producer run, and stream-versus-batch agreement."""

import os
import tempfile

from pyspark.sql import functions as F

from rosterline.plans import producer, streams, topic
from rosterline.sources.tables import read_table
from rosterline.sources.topic import land_segments
from rosterline.streaming.table import create_table


def test_create_on_empty_location_and_rerun(spark):
    location = tempfile.mkdtemp(prefix="table-")
    name = create_table(spark, "profiles_test", "empty_table", location)
    assert spark.table(name).count() == 0
    assert len(spark.table(name).columns) == 12
    create_table(spark, "profiles_test", "empty_table", location)
    assert spark.table(name).count() == 0


def test_table_create_keeps_rows(spark, sf001):
    rows = streams.table_create(spark, sf001)
    assert rows.count() == spark.read.parquet(os.path.join(sf001, "profile_store.parquet")).count()


def test_budgeted_producer_is_a_subset(spark, sf001):
    drained = {r["fetch_id"] for r in producer.profile_producer_run(spark, sf001).collect()}
    budgeted = producer.stream_bounded_run(spark, sf001, budget_seconds=20)
    ids = [r["fetch_id"] for r in budgeted.collect()]
    assert len(ids) == len(set(ids))
    assert set(ids) <= drained


def test_streamed_parse_equals_batch(spark, sf001):
    streamed = streams.stream_trigger_append(spark, sf001, interval="1 second")
    batch = topic.payload_parse_narrow(spark, sf001)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_scored_stream_covers_every_message(spark, sf001):
    scored = streams.stream_predict(spark, sf001)
    total = spark.read.parquet(os.path.join(sf001, "topic_messages.parquet")).count()
    assert scored.count() == total
    assert scored.filter(F.col("predicted_gender").isNull() & F.col("error").isNull()).count() == 0
    errors = streams.predict_error_capture(spark, sf001)
    assert errors.count() == scored.filter(F.col("error").isNotNull()).count()


def test_resume_reads_only_new_segments(spark, sf001):
    import glob

    from rosterline.session import fresh_location, local_path

    base = fresh_location(spark, "resume_test")
    table = streams.stream_resume(spark, sf001, segments=3, location=base)
    batches = glob.glob(os.path.join(local_path(base), "changes", "stream", "batch_id=*"))
    assert len(batches) == 3
    once = streams.profile_stream_ingest(spark, sf001)
    assert table.exceptAll(once).count() == 0 and once.exceptAll(table).count() == 0
    scored = spark.read.parquet(os.path.join(base, "scored"))
    assert scored.count() == spark.read.parquet(os.path.join(sf001, "topic_messages.parquet")).count()


def test_kafka_reader_options():
    from rosterline.sources.topic import kafka_options
    opts = kafka_options("broker:9092", "usercreated", fail_on_data_loss=False)
    assert opts == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "usercreated",
                    "startingOffsets": "earliest", "failOnDataLoss": "false"}


def test_connector_options():
    from rosterline.sources.connectors import cassandra_options, kafka_sink_options
    assert kafka_sink_options("b:9092", "usercreated") == {"kafka.bootstrap.servers": "b:9092", "topic": "usercreated"}
    assert cassandra_options("spark_streams", "created_users") == {"keyspace": "spark_streams",
                                                                   "table": "created_users"}


def test_producer_handles_copies_across_micro_batches(spark, sf001):
    from rosterline.session import fresh_location
    from rosterline.streaming.producer import start_producer

    base = fresh_location(spark, "producer_copies")
    responses = spark.read.parquet(os.path.join(sf001, "api_responses.parquet"))
    folder = f"{base}/in/api_responses.parquet"
    # The same responses land twice, as two files, so every fetch arrives again in a later micro-batch.
    responses.coalesce(1).write.mode("append").parquet(folder)
    responses.coalesce(1).write.mode("append").parquet(folder)
    start_producer(spark, f"{base}/in", f"{base}/topic", f"{base}/quarantine", f"{base}/checkpoint",
                   max_files_per_trigger=1).awaitTermination()
    published = spark.read.parquet(f"{base}/topic")
    from rosterline.session import local_path
    commits = [n for n in os.listdir(os.path.join(local_path(base), "checkpoint", "commits")) if n.isdigit()]
    assert len(commits) == 2
    ids = [r["fetch_id"] for r in published.select("fetch_id").collect()]
    assert len(ids) == len(set(ids))
    expected = {r["fetch_id"] for r in producer.profile_producer_run(spark, sf001).collect()}
    assert set(ids) == expected


def test_replayed_micro_batch_changes_nothing(spark, sf001):
    from rosterline.session import fresh_location
    from rosterline.streaming import ingest
    from rosterline.streaming.table import create_table, read_table_state

    from rosterline.plans import topic as topic_plan

    messages = spark.read.parquet(os.path.join(sf001, "topic_messages.parquet"))
    first, second = messages.randomSplit([0.5, 0.5], seed=1)
    states = []
    for replays in (1, 2):
        base = fresh_location(spark, "replay")
        name = create_table(spark, "profiles_test", f"replay_{replays}", base)
        for _ in range(replays):
            ingest.ingest_batch(first, 0, base, f"{base}/quarantine")
        ingest.ingest_batch(second, 1, base, f"{base}/quarantine")
        states.append(read_table_state(spark, name, base, [ingest.WRITER]))
    assert states[0].exceptAll(states[1]).count() == 0 and states[1].exceptAll(states[0]).count() == 0
    quarantined = spark.read.parquet(f"{base}/quarantine").count()
    assert quarantined == topic_plan.reject_quarantine_report(spark, sf001).count()


def test_compaction_leaves_the_table_as_it_was(spark, sf001):
    from rosterline.plans import store
    from rosterline.session import fresh_location
    from rosterline.streaming.compaction import compact, read_compacted

    base = fresh_location(spark, "compaction_test")
    log = f"{base}/log"
    expected = store.profile_store_refresh(spark, sf001)

    def same():
        rows = read_compacted(spark, base, log).drop("replayed")
        return rows.exceptAll(expected).count() == 0 and rows.count() == expected.count()

    store.table_compaction(spark, sf001, "2026-06-03", base)
    assert same()
    early = spark.read.parquet(log).where("batch_id = 20606").limit(50).drop("batch_id")  # 2026-06-02, already folded
    assert early.count() == 50
    early.write.parquet(f"{log}/batch_id=30000")  # the same changes again, in a much later batch
    assert same()
    compact(spark, base, log, 20612)
    compact(spark, base, log, 20612)
    assert same()
    compact(spark, base, log, 30000)
    assert same() and read_compacted(spark, base, log).where("replayed > 0").count() == 0


def test_large_topic_segments_have_several_files(spark, sf001, tmp_path):
    topic = read_table(spark, sf001, "topic_messages")
    segments = land_segments(topic, str(tmp_path / "landed"), 3, file_rows=100)
    assert len(segments) == 3 and min(map(len, segments)) > 1
    assert sum(spark.read.parquet(*files).count() for files in segments) == topic.count()
    assert max(spark.read.parquet(f).count() for files in segments for f in files) < 300
