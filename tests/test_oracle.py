"""Each job compared with its DuckDB statement over the same tables, at sf0.01 and on the odd tables."""

import json

import pytest

from rosterline.plans import datasets, pictures, producer, reports, store, streams, topic, vectors
from tests.compare import assert_same, duck, rows_of

CASES = [
    (topic.bytes_to_text, topic.BYTES_TO_TEXT_SQL),
    (topic.payload_parse, topic.PAYLOAD_PARSE_SQL),
    (topic.payload_parse_narrow, topic.PAYLOAD_PARSE_NARROW_SQL),
    (topic.id_not_null, topic.ID_NOT_NULL_SQL),
    (topic.uuid_key, topic.UUID_KEY_SQL),
    (topic.reject_quarantine_report, topic.REJECT_QUARANTINE_SQL),
    (topic.replay_duplicate_audit, topic.REPLAY_DUPLICATE_AUDIT_SQL),
    (topic.hot_profile_topk, topic.HOT_PROFILE_TOPK_SQL),
    (store.table_scan, store.TABLE_SCAN_SQL),
    (store.bind_defaults, store.BIND_DEFAULTS_SQL),
    (store.time_uuid, store.TIME_UUID_SQL),
    (store.row_insert, store.ROW_INSERT_SQL),
    (store.row_update, store.ROW_UPDATE_SQL),
    (store.row_delete, store.ROW_DELETE_SQL),
    (store.last_write_wins, store.LAST_WRITE_WINS_SQL),
    (store.profile_store_refresh, store.PROFILE_STORE_REFRESH_SQL),
    (store.table_compaction, store.TABLE_COMPACTION_SQL),
    (store.web_write_audit, store.WEB_WRITE_AUDIT_SQL),
    (store.point_lookup, store.POINT_LOOKUP_SQL),
    (store.web_lookup_answers, store.WEB_LOOKUP_ANSWERS_SQL),
    (store.store_change_summary, store.STORE_CHANGE_SUMMARY_SQL),
    (producer.topic_publish, producer.TOPIC_PUBLISH_SQL),
    (producer.skip_bad_records, producer.SKIP_BAD_RECORDS_SQL),
    (producer.profile_flatten, producer.PROFILE_FLATTEN_SQL),
    (producer.address_format, producer.ADDRESS_FORMAT_SQL),
    (pictures.url_fetch, pictures.URL_FETCH_SQL),
    (datasets.label_encode, datasets.LABEL_ENCODE_SQL),
    (datasets.pair_images_labels, datasets.PAIR_IMAGES_LABELS_SQL),
    (datasets.split_sizes, datasets.SPLIT_SIZES_SQL),
    (datasets.training_sample, datasets.TRAINING_SAMPLE_SQL),
    (datasets.train_val_split, datasets.TRAIN_VAL_SPLIT_SQL),
    (datasets.batch_rows, datasets.BATCH_ROWS_SQL),
    (datasets.shuffle_rows, datasets.SHUFFLE_ROWS_SQL),
    (vectors.word_vectors_load, vectors.WORD_VECTORS_LOAD_SQL),
    (vectors.vector_file_audit, vectors.VECTOR_FILE_AUDIT_SQL),
    (vectors.word_vector_lookup, vectors.WORD_VECTOR_LOOKUP_SQL),
    (vectors.most_similar, vectors.MOST_SIMILAR_SQL),
    (vectors.word_neighbour_report, vectors.WORD_NEIGHBOUR_REPORT_SQL),
    (vectors.vocab_neighbour_index, vectors.VOCAB_NEIGHBOUR_INDEX_SQL),
    (streams.topic_subscribe, topic.TOPIC_SUBSCRIBE_SQL),
    (streams.profile_stream_ingest, store.PROFILE_STREAM_INGEST_SQL),
    (streams.stream_upsert_sink, store.STREAM_UPSERT_SINK_SQL),
    (streams.stream_resume, store.PROFILE_STREAM_INGEST_SQL),
    (streams.table_create, store.TABLE_SCAN_SQL),
    (streams.console_sink, topic.PAYLOAD_PARSE_NARROW_SQL),
    (streams.stream_trigger_append, topic.PAYLOAD_PARSE_NARROW_SQL),
    (reports.profile_completeness_report, reports.PROFILE_COMPLETENESS_REPORT_SQL),
    (reports.topic_health_report, reports.TOPIC_HEALTH_REPORT_SQL),
    (reports.duplicate_contact_report, reports.DUPLICATE_CONTACT_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_matches_duckdb(spark, job, sql, dataset, request):
    root = request.getfixturevalue("sf001" if dataset == "sf0.01" else "odd")
    assert_same(job(spark, root), sql, root) >= 0


def _json_rows(records, col):
    out = []
    for r in records:
        r = list(r)
        v = r[col]
        if isinstance(v, (bytes, bytearray, memoryview)):
            v = bytes(v).decode("utf-8")
        r[col] = None if v is None else json.loads(v)
        out.append(tuple(json.dumps(x, sort_keys=True, default=str) if i == col else x for i, x in enumerate(r)))
    return rows_of(out)


JSON_CASES = [
    (producer.api_profile_source, producer.API_PROFILE_SOURCE_SQL, 4),
    (producer.json_encode, producer.JSON_ENCODE_SQL, 1),
    (producer.profile_producer_run, producer.PROFILE_PRODUCER_RUN_SQL, 1),
    (producer.stream_bounded_run, producer.PROFILE_PRODUCER_RUN_SQL, 1),
]


@pytest.mark.parametrize("job,sql,col", JSON_CASES, ids=[c[0].__name__ for c in JSON_CASES])
@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_json_matches_duckdb(spark, job, sql, col, dataset, request):
    root = request.getfixturevalue("sf001" if dataset == "sf0.01" else "odd")
    actual = _json_rows(job(spark, root).collect(), col)
    expected = _json_rows(duck(root).execute(sql).fetchall(), col)
    assert actual == expected
