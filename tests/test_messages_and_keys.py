"""Hand cases for message parsing, key coercion, web forms and change resolution."""

import datetime as dt

from pyspark.sql import functions as F

from rosterline.functions.keys import time_uuid, uuid_key, uuid_time, uuid_version
from rosterline.operators import keyed as K
from rosterline.operators import messages as M
from rosterline.operators import web as W

UPPER = "5BD1AB0D-07A7-4091-AA3D-49A16A12E9D9"


def _topic(spark, values):
    rows = [(i, 0, dt.datetime(2026, 6, 1, 0, 0, i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "kafka_offset long, kafka_partition int, kafka_ts timestamp, msg_value binary")


def test_reject_reasons(spark):
    # Made-up messages covering each rejection rule.
    values = [None, b"\xff\xfe{}", b"", b'[{"id": "x"}]', b'{"id": "5bd1', b'{"ID": "' + UPPER.encode() + b'"}',
              b'{"id": null}', b'{"id": ""}', b'{"id": " ' + UPPER.encode() + b'"}', b'{"id": "' + UPPER.encode() + b'"}']
    got = {r["kafka_offset"]: (r["reason"], r["key"]) for r in
           M.classify_messages(_topic(spark, values), ["id"]).collect()}
    assert got[0][0] == "null_value"
    assert got[1][0] == "invalid_utf8"
    assert got[2][0] == "not_json_object"
    assert got[3][0] == "not_json_object"
    assert got[4][0] == "not_json_object"
    assert got[5][0] == "missing_id"
    assert got[6][0] == "missing_id"
    assert got[7][0] == "invalid_uuid"
    assert got[8][0] == "invalid_uuid"
    assert got[9] == (None, UPPER.lower())


def test_parse_keeps_json_text_of_numbers_and_objects(spark):
    values = [b'{"id": "a", "postcode": 123, "phone": {"x": [1, 2]}, "dob": "d", "extra": 1}']
    row = M.parse_payload(_topic(spark, values), M.STORED_FIELDS).first()
    assert row["postcode"] == "123"
    assert row["phone"] == '{"x":[1,2]}'
    assert row["firstname"] is None
    assert "dob" not in row.asDict()


def test_uuid_key_rules(spark):
    df = spark.createDataFrame([(UPPER,), (UPPER.lower(),), (UPPER[:-1],), (UPPER + "\n",), ("",), (None,)], "id string")
    keys = [r[0] for r in df.select(uuid_key(F.col("id"))).collect()]
    assert keys == [UPPER.lower(), UPPER.lower(), None, None, None, None]


def test_time_uuid_round_trip_and_uniqueness(spark):
    ts = dt.datetime(2026, 6, 3, 12, 30, 15, 123456)
    df = spark.createDataFrame([(1, ts), (2, ts), (3, dt.datetime(2026, 6, 14, 23, 59, 59, 999999))],
                               "request_id long, received_at timestamp")
    out = df.select("received_at", time_uuid(F.col("received_at"), F.col("request_id")).alias("id")) \
        .select("received_at", "id", uuid_time(F.col("id")).alias("t"), uuid_version(F.col("id")).alias("v")).collect()
    assert len({r["id"] for r in out}) == 3
    for r in out:
        assert r["t"] == r["received_at"]
        assert r["v"] == 1
        assert r["id"] == r["id"].lower() and r["id"][19] in "89ab"


def test_bind_form_first_exact_name(spark):
    # A made-up form post with a repeat, a capitalised name and unknown fields.
    form = [("Firstname", "X"), ("firstname", "Ann"), ("firstname", "Bob"), ("csrf_token", "t"), ("email", None)]
    df = spark.createDataFrame([(1, [{"name": n, "value": v} for n, v in form])],
                               "request_id long, form array<struct<name string, value string>>")
    row = df.select(*W.bind_form(F.col("form"))).first()
    assert row["firstname"] == "Ann"
    assert row["lastname"] == ""
    assert row["email"] == ""
    assert all(v is not None for v in row)


def _change(spark, rows):
    """Build change rows: (id, seq, kind, {column: value}) with kind in write/delete."""
    out = []
    for key, seq, kind, values in rows:
        ord_ = (1, dt.datetime(2026, 6, 1) + dt.timedelta(seconds=seq), 0, 0, seq)
        rec = {"id": key, "ord": ord_, "is_delete": kind == "delete"}
        for c in M.NON_KEY_COLUMNS:
            rec[c] = values.get(c)
            rec[f"w_{c}"] = c in values
        out.append(rec)
    schema = ("id string, ord struct<tier:int, ts:timestamp, src:int, major:long, minor:long>, is_delete boolean, "
              + ", ".join(f"{c} string, w_{c} boolean" for c in M.NON_KEY_COLUMNS))
    return spark.createDataFrame([(r["id"], r["ord"], r["is_delete"]) +
                                  tuple(x for c in M.NON_KEY_COLUMNS for x in (r[c], r[f"w_{c}"])) for r in out],
                                 schema)


def _replay(rows):
    """Brute force: apply changes in order to a dict table."""
    table = {}
    for key, seq, kind, values in sorted(rows, key=lambda r: r[1]):
        if kind == "delete":
            table.pop(key, None)
        else:
            row = table.setdefault(key, {c: None for c in M.NON_KEY_COLUMNS})
            row.update(values)
    return table


def test_resolution_matches_replay_and_is_idempotent(spark):
    rows = [
        ("a", 1, "write", {"firstname": "A1", "gender": "male"}),
        ("a", 2, "write", {"firstname": None}),
        ("a", 3, "delete", {}),
        ("a", 4, "write", {"prediction": "female"}),
        ("b", 1, "write", {c: f"b{c}" for c in M.NON_KEY_COLUMNS}),
        ("b", 5, "write", {"email": ""}),
        ("c", 1, "delete", {}),
        ("d", 2, "write", {"phone": "1"}),
        ("d", 3, "delete", {}),
    ]
    changes = _change(spark, rows)
    expected = _replay(rows)
    for frame in [changes, changes.unionByName(changes), changes.repartition(7)]:
        got = {r["id"]: {c: r[c] for c in M.NON_KEY_COLUMNS} for r in K.resolve_changes(frame).collect()}
        assert got == expected


def test_as_of_matches_replay(spark):
    rows = [("a", s, "write", {"firstname": f"v{s}"}) for s in range(1, 30)] + [("a", 12, "delete", {}),
                                                                                ("b", 3, "write", {"email": "e"})]
    changes = _change(spark, rows)
    probes = spark.createDataFrame(
        [(p, key, (1, dt.datetime(2026, 6, 1) + dt.timedelta(seconds=p, microseconds=500), 1, 0, p))
         for p, key in [(5, "a"), (12, "a"), (13, "a"), (29, "a"), (2, "b"), (4, "b"), (9, "zz")]],
        "probe_id long, id string, ord struct<tier:int, ts:timestamp, src:int, major:long, minor:long>")
    for bucket in [1_000_000, 7_000_000, 10**12]:
        got = {r["probe_id"]: (r["found"], r["firstname"], r["email"])
               for r in K.state_as_of(changes, probes, bucket).collect()}
        for pid, key in [(5, "a"), (12, "a"), (13, "a"), (29, "a"), (2, "b"), (4, "b"), (9, "zz")]:
            state = _replay([r for r in rows if r[1] <= pid])
            row = state.get(key)
            assert got[pid] == ((row is not None), row and row["firstname"], row and row["email"]), (bucket, pid)
