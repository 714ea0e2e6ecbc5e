"""Jobs on empty tables, and producer runs that a short budget ends."""

import os

import pytest

from rosterline.plans import producer, store, topic
from rosterline.session import fresh_location

TABLES = ["topic_messages", "api_responses", "profile_store", "web_requests"]


@pytest.fixture(scope="module")
def nothing(spark, sf001):
    root = fresh_location(spark, "empty")
    for table in TABLES:
        spark.read.parquet(f"{sf001}/{table}.parquet").limit(0).write.parquet(f"{root}/{table}.parquet")
    return root


@pytest.mark.parametrize("job", [producer.skip_bad_records, producer.profile_producer_run, producer.stream_bounded_run, topic.uuid_key,
                                 topic.reject_quarantine_report, store.table_compaction, store.profile_store_refresh, store.profile_history])
def test_an_empty_table_gives_an_empty_result(spark, sf001, nothing, job):
    got = job(spark, nothing)
    assert got.count() == 0 and got.dtypes == job(spark, sf001).dtypes


def test_short_budgets_get_on_and_finish(spark, sf001):
    root, base = fresh_location(spark, "many-files"), fresh_location(spark, "bounded")
    spark.read.parquet(os.path.join(sf001, "api_responses.parquet")).repartition(7).write.parquet(f"{root}/api_responses.parquet")
    want, seen = {r.fetch_id for r in producer.profile_producer_run(spark, sf001).collect()}, [0]
    while seen[-1] < len(want) and len(seen) < 9:
        ids = [r.fetch_id for r in producer.stream_bounded_run(spark, root, 0.01, base, max_files=2).collect()]
        assert len(ids) == len(set(ids)) > seen[-1] and set(ids) <= want
        seen.append(len(ids))
    assert seen[-1] == len(want) and len(seen) > 2
