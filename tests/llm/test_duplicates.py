"""Copies, near copies, repeated lines and repeated strings against brute force."""

import re
from collections import Counter

import duckdb
import numpy as np
import pytest

from rosterline.llm import components as stars
from rosterline.llm import exact, frames, lines, near, repeats
from rosterline.llm.components import components
from rosterline.session import fresh_location

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def in_sql(sql, docs):
    con = duckdb.connect()
    con.register("documents", docs.select("doc_id", "text").toPandas())
    return sorted(con.execute(sql).fetchall())


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_exact_groups(docs, nothing):
    got = rows(exact.exact_groups(docs), "doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert got == in_sql(exact.EXACT_GROUPS_SQL, docs)
    kept = exact.drop_exact_copies(docs)
    assert kept.columns == docs.columns and kept.count() == sum(r[3] for r in got)
    assert exact.exact_groups(nothing).count() == 0


def test_exact_copies_among_rows_that_share_an_id(spark):
    given = [(1, "one"), (2, "two"), (2, "two"), (2, "Two"), (3, "three"), (3, "four"), (4, "three"), (5, None), (5, "")]
    kept = exact.drop_exact_copies(spark.createDataFrame(given, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, (r.text or "").lower()) for r in kept) == [(1, "one"), (2, "two"), (3, "four"), (4, "three"), (5, "")]


def test_index_takes_only_new_texts(spark, docs):
    exact.create_index(spark, "kept_digests", fresh_location(spark, "digests"), 4)
    first = exact.append_new(exact.digests(docs.where("doc_id < 20")), "kept_digests", 4).count()
    again = exact.append_new(exact.digests(docs.where("doc_id < 20")), "kept_digests", 4).count()
    every = exact.append_new(exact.digests(docs), "kept_digests", 4)
    assert first == again == 20 and every.count() == exact.digests(docs).select("digest").distinct().count()
    assert every.groupBy("digest").count().where("count > 1").count() == 0


def test_repeated_lines(docs, texts, nothing):
    got = lines.remove_repeated_lines(docs)
    assert rows(got, "doc_id", "n_lines", "n_removed") == in_sql(lines.REPEATED_LINES_SQL, docs)
    for r in got.collect():
        if not r.n_removed:
            assert r.text == (texts[r.doc_id] or "")
        elif r.n_removed < r.n_lines:
            assert len(r.text.split("\n")) == r.n_lines - r.n_removed
    assert lines.remove_repeated_lines(nothing).count() == 0


def test_repeated_sentences_in_any_layout(spark):
    """Made-up texts: passages inside long lines, over other line breaks, in one long sentence, and tiny sentences."""
    said = [" ".join(f"{w}{k}" for k in range(9)) + "." for w in ("red", "blue", "green", "grey")]
    tiny = [f"So {w} went." for w in "abcdefghijklmnopqrs"]
    long = " ".join(f"long{k}" for k in range(60)) + "."
    given = {1: " ".join(["Start here.", *said, "End."]), 2: " ".join(["Other start.", *said, "Other end."]),
             3: "\n".join(["Third start.", *said, "Third end."]), 4: f"Before. {long} After.", 5: f"{long} Behind.\nLast line.",
             6: "Yes. No. Well. One.", 7: "Yes. No. Well. Two.", 8: " ".join(tiny), 9: " ".join(["New.", *tiny, "Newer."])}
    docs = spark.createDataFrame(list(given.items()), "doc_id long, text string")
    got = lines.remove_repeated_lines(docs)
    assert rows(got, "doc_id", "n_lines", "n_removed") == in_sql(lines.REPEATED_LINES_SQL, docs)
    assert dict(rows(got, "doc_id", "text")) == given | {
        2: "Other start. Other end.", 3: "Third start.\nThird end.", 5: "Behind.\nLast line.", 9: "New. Newer."}


def test_a_run_of_equal_lines_keeps_its_first_passage(spark):
    """Made-up texts: equal lines in a row, and equal sentences in one line."""
    said = " ".join(f"word{k}" for k in range(30)) + "."
    given = {1: "\n".join("aaaa"), 2: "\n".join("xbbbbbby"), 3: " ".join([said] * 6), 4: "\n".join("aaa")}
    docs = spark.createDataFrame(list(given.items()), "doc_id long, text string")
    got = lines.remove_repeated_lines(docs)
    assert rows(got, "doc_id", "n_lines", "n_removed") == in_sql(lines.REPEATED_LINES_SQL, docs)
    assert dict(rows(got, "doc_id", "text")) == {1: "a\na\na", 2: "x\nb\nb\nb\ny", 3: " ".join([said] * 2), 4: ""}


def test_rows_of_passages_stay_narrow(docs):
    """Every passage is shuffled twice, so the bytes of its row decide how much disk that takes."""
    assert lines.passages(docs)._jdf.schema().defaultSize() < 30


@pytest.mark.parametrize("words", [2, 5])
def test_near_groups(docs, texts, words):
    sets = {}
    for i, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER))
        n = min(words, len(w))
        sets[i] = {tuple(w[k:k + n]) for k in range(len(w) - n + 1)} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    want = [(i, len(sets[i]), group[i], group[i] == i) for i in sorted(sets)]
    assert rows(near.near_groups(docs, words), "doc_id", "n_shingles", "component_id", "kept") == want


def test_near_groups_of_nothing(nothing):
    assert near.near_groups(nothing).count() == 0


def test_set_sketch_never_exceeds_the_true_difference():
    rng = np.random.default_rng(1)
    for n in (1, 30, 3000):
        a, b = rng.integers(0, 1 << 63, (2, n)).astype(np.uint64)
        b[n // 3:] = a[n // 3:]
        assert np.bitwise_count(near.parity(a) ^ near.parity(b)).sum() <= len(np.setxor1d(a, b))


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 30)] + [(50, 100 + i) for i in range(40)] + [(7, 7), (3, 2), (2, 3)]
    got = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 10 for i in range(10, 31)} | {50: 50} | {100 + i: 50 for i in range(40)} | {2: 2, 3: 2}


def test_components_broadcast_nothing(spark, monkeypatch):
    plans = []

    def stored(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return frames.stored(df, name)

    monkeypatch.setattr(stars, "stored", stored)
    assert dict(components(spark.createDataFrame([(1, 2), (2, 3)], "a long, b long")).collect()) == {1: 1, 2: 1, 3: 1}
    assert any("Join" in p for p in plans) and not any("Broadcast" in p for p in plans)


@pytest.mark.parametrize("group", [repeats.GROUP, 1])
def test_repeated_strings(docs, texts, monkeypatch, group):
    monkeypatch.setattr(repeats, "GROUP", group)
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(d[k:k + 400] for d in data.values() for k in range(len(d) - 399))
    for r in repeats.remove_repeats(docs).collect():
        d = data[r.doc_id]
        gone = np.zeros(len(d), bool)
        for k in range(len(d) - 399):
            if seen[d[k:k + 400]] > 1:
                gone[k:k + 400] = True
        kept = np.frombuffer(d, np.uint8)[~gone].tobytes()
        spans = int((np.diff(np.concatenate([[0], gone])) == 1).sum())
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == (len(d), int(gone.sum()), spans, kept)


def test_repeated_strings_of_nothing(nothing):
    assert repeats.remove_repeats(nothing).count() == 0


def test_suffix_sort_orders_like_python():
    rng = np.random.default_rng(3)
    data = rng.integers(97, 99, 400).astype(np.uint8)
    start = rng.integers(0, 390, 120)
    length = rng.integers(0, 10, 120)
    group = np.repeat([0, 1, 2], [1, 70, 49])
    order, shared = repeats.sort_suffixes(data, start, length, group)
    text = [data[s:s + n].tobytes() for s, n in zip(start, length)]
    want = [text[i] for g in range(3) for i in sorted(np.flatnonzero(group == g), key=lambda i: text[i])]
    assert [text[i] for i in order] == want
    assert shared[0] == shared[1] == shared[71] == -1
    for a, b, n in zip(want[1:], want[2:], shared[2:]):
        assert n == -1 or (a[:n] == b[:n] and (n == min(len(a), len(b)) or a[n] != b[n]))
