"""Tokens, packing, secrets, benchmark passages, and the two learned scores."""

import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from rosterline.llm import decontaminate, packing, quality, secrets, token_files, toxicity
from rosterline.llm.tokens import Encoder, read_tokenizer
from rosterline.session import fresh_location


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer(request):
    return read_tokenizer(request.param)


def whole(definition, text, end):
    from tokenizers import Tokenizer
    return np.array([*Tokenizer.from_str(definition).encode(text or "", add_special_tokens=False).ids, end], "<u4").tobytes()


def test_words_in_a_row_give_the_ids_of_the_text(tokenizer, texts):
    odd = [" lead", "trail ", "a\tb", "a \n b", "it's 'twas", "a\x1cb", " x", "end\n", "<|endoftext|> in a text"]
    every = [*texts.values(), *odd]
    assert [x + b"\1\0\0\0" for x in Encoder(tokenizer).encode(every)] == [whole(tokenizer, t, 1) for t in every]


def test_plain_words_are_not_prepared_like_whole_texts(tokenizer, monkeypatch):
    encoder, prepared = Encoder(tokenizer), []
    encode = encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda texts: prepared.extend(texts) or encode(texts))
    text = "Strasse, Straße (été)!\nÉlan $$ x=1 " + " ".join(f"{a}{b}ology{end}" for a in "AbÇdéf" for b in "uvwxyz" for end in ("", ".", "?!"))
    assert encoder.encode([text])[0] + b"\1\0\0\0" == whole(tokenizer, text, 1)
    assert len(prepared) < 10


def test_token_files_round_trip(spark, docs, texts, nothing):
    definition = read_tokenizer("word_bpe_49k.json")
    path = fresh_location(spark, "tokens")
    token_files.write_token_files(docs, path, definition, 2)
    start = 0
    for r in token_files.read_token_files(spark, path).orderBy("doc_id").collect():
        ids = whole(definition, texts[r.doc_id], 2)
        assert (r.start, r.n_tokens, bytes(r.ids)) == (start, len(ids) // 4, ids)
        start += r.n_tokens
    token_files.write_token_files(nothing, path + "-none", definition, 2)
    assert token_files.read_token_files(spark, path + "-none").count() == 0


def test_boundaries_select_every_value():
    rng = np.random.default_rng(2)
    for values in ([0], [0, 0, 0], [0, 1 << 40], np.cumsum(rng.integers(0, 900, 3000)), np.repeat(np.arange(40), 30)):
        marks = token_files.Boundaries.encode(np.array(values, np.int64))
        assert [marks.select(i) for i in range(len(values))] == marks.all().tolist() == list(values)


def test_packing_is_gapless_and_complete(docs, texts, nothing):
    definition = read_tokenizer("byte_bpe_50k.json")
    pieces = packing.pack(docs, definition, 1, length=128).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    for i, t in texts.items():
        parts = sorted(by_doc[i], key=lambda p: p.start)
        assert b"".join(bytes(p.ids) for p in parts) == whole(definition, t, 1)
        assert [p.start for p in parts] == [sum(q.length for q in parts[:k]) for k in range(len(parts))]
    for parts in by_sequence.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == [sum(q.length for q in parts[:k]) for k in range(len(parts))]
        assert sum(p.length for p in parts) <= 128
    assert packing.pack(nothing, definition, 1).count() == 0


def test_cuts_cost_no_more_than_any_other_choice():
    rng = np.random.default_rng(4)
    for _ in range(30):
        places = np.cumsum(rng.integers(1, 9, 9))
        penalties = rng.integers(0, 5, 9)

        def cost(cuts):
            padding = sum(12 - (b - a) for a, b in zip([0, *cuts], cuts))
            return padding + sum(penalties[np.searchsorted(places, c)] for c in cuts)

        options = [[int(p) for k, p in enumerate(places) if k == 8 or mask >> k & 1] for mask in range(256)]
        fit = [c for c in options if all(b - a <= 12 for a, b in zip([0, *c], c))]
        assert cost(packing.choose_cuts(places, penalties, 12)) == min(map(cost, fit))


# Made-up credentials.
SECRETS = {
    1: 'set PassWord = "hunter22" now', 2: "token:abc", 3: "AKIA" + "Q7" * 9, 4: "0123456789abcdef" * 2, 5: None, 6: "",
    7: "ſecret=abcdef12", 8: "é😀 api_key: " + "ab12" * 7 + " password=x password=longenough", 9: "-----BEGIN RSA PRIVATE KEY-----"}


def test_secrets_match_a_scan_without_index(spark):
    docs = spark.createDataFrame(list(SECRETS.items()), "doc_id long, text string")
    rules = (*secrets.BASE, *secrets.FURTHER)
    for r in secrets.find_secrets(docs).collect():
        want = sorted((a, o, b) for o, rule in enumerate(rules) for a, b in rule.spans(SECRETS[r.doc_id] or ""))
        assert [(s.kind, s.start, s.end) for s in r.spans] == [(rules[o].kind, a, b) for a, o, b in want]
        assert [s for s in r.spans if s.kind in ("assign", "access", "hex")] == r.base
        assert bool(r.spans) == (r.doc_id in (1, 3, 4, 8, 9))


def test_trigrams_are_mandatory():
    assert secrets.trigram_query("[0-9a-f]+") == []
    assert secrets.trigram_query("AKIA[A-Z0-9]+") == [[frozenset({"aki", "kia"})]]
    assert secrets.trigram_query("(abc|xyz)+") == []


def test_benchmark_windows(spark, docs, texts):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())

    passage = words(texts[30])[40:75]
    items = {0: " ".join(passage).upper(), 1: "one", 2: " ".join(words(texts[8])[2:6]), 3: None, 4: "?!", 5: "never seen words in any text at all here my friend ok"}
    benchmark = spark.createDataFrame([*items.items(), *items.items()], "item_id long, text string")
    windows = [(i, tuple(w[k:k + n])) for i, t in items.items() for w in [words(t)] if w for n in [min(10, len(w))] for k in range(len(w) - n + 1)]
    for r in decontaminate.contamination(docs, benchmark).collect():
        w, hit, found = words(texts[r.doc_id]), set(), set()
        for i, x in windows:
            for k in range(len(w) - len(x) + 1):
                if tuple(w[k:k + len(x)]) == x:
                    hit |= set(range(k, k + len(x)))
                    found.add(i)
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (len(w), len(hit), len(found), bool(hit)), r.doc_id
    assert decontaminate.drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()


def test_short_benchmark_items_condemn_no_document(spark):
    """Made-up texts and items: one common word, and a whole question."""
    question = "which river runs under the three old stone bridges"
    docs = spark.createDataFrame([(1, f"He asked {question} today."), (2, "The river is old."), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame([("a", "river"), ("b", question), ("c", None)], "item_id string, text string")
    assert {r.doc_id for r in decontaminate.drop_contaminated(docs, items).collect()} == {2, 3}


def test_quality_keeps_prose_and_rejects_noise(spark):
    rng = np.random.default_rng(6)
    good = [" ".join(rng.choice(["the", "river", "runs", "under", "old", "stone", "bridges"], 60)) + "." for _ in range(300)]
    noise = ["#$%&*@ QX9" * 30, "ZZKQ!! " * 50, None, ""]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(good + noise)], "doc_id long, text string, lang string")
    graded = quality.grade(docs, spark.range(250).withColumnRenamed("id", "doc_id"))
    rejected = {r.doc_id for r in graded.where("not kept").collect()}
    assert set(range(300, 304)) <= rejected and len(rejected) <= 8


def test_the_language_model_does_not_pass_through_the_driver(docs, monkeypatch):
    def refuse(self):
        raise AssertionError("a table was collected")

    monkeypatch.setattr(type(docs), "toPandas", refuse)
    assert quality.grade(docs, docs.select("doc_id")).count() == docs.count()


def test_thresholds_move_smoothly_with_the_number_of_texts(spark, monkeypatch):
    """Made-up perplexities: 10 for all English texts and 5 for all German ones."""
    monkeypatch.setattr(quality, "train", lambda trusted: ())
    monkeypatch.setattr(quality, "perplexities", lambda docs: docs.select("doc_id", "lang", F.col("text").cast("double").alias("perplexity")))

    def thresholds(german):
        docs = spark.range(20_000 + german).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 20_000, "10").otherwise("5").alias("text"),
                                                   F.when(F.col("id") < 20_000, "en").otherwise("de").alias("lang"))
        return dict(quality.grade(docs, docs.select("doc_id")).select("lang", "threshold").distinct().collect())

    few, more, many = (thresholds(n) for n in (900, 1_100, 20_000))  # a fifth of them sets the thresholds
    assert 10 <= few["en"] < 10.1
    assert 5 < many["de"] < 5.5 < more["de"] < few["de"] < 10 and few["de"] - more["de"] < 1


def test_language_model_is_a_distribution(docs):
    dense, model = quality.train(docs)
    rows = model.toPandas()
    assert np.allclose(dense.reshape(-1, quality.SYMBOLS).sum(1), 1, atol=1e-4)
    for context in (*rows["gram"][rows["size"] == 5].to_numpy()[:20] >> quality.BITS, 12345):
        grams = (int(context) << quality.BITS) + np.arange(quality.SYMBOLS)
        p = dense[grams & (1 << 21) - 1]
        for size, shares, spreads in quality.open_shard(rows):
            gram = grams & (1 << quality.BITS * size) - 1
            p = shares[gram] + spreads[gram >> quality.BITS] * p
        assert abs(p.sum() - 1) < 1e-3 and (p > 0).all()


def test_shards_of_the_language_model_add_up(docs, nothing, monkeypatch):
    model, twice = quality.train(docs), docs.unionAll(docs)

    def measured():
        return sorted((r.doc_id, round(r.perplexity or 0, 6)) for r in quality.perplexities(twice, *model).collect())

    whole = measured()
    monkeypatch.setattr(quality, "SHARD", 12_000)
    assert 1 < len(quality.shard_bounds(model[1])) < 10
    assert measured() == whole and len(whole) == twice.count()
    assert quality.grade(nothing, nothing.select("doc_id")).count() == 0
    assert quality.grade(docs, nothing.select("doc_id")).where("not kept").count() == 3  # the null and the empty texts


def test_toxicity_without_labels_and_with_disguised_words(spark):
    """Made-up texts with insults written in signs."""
    docs = spark.createDataFrame([(1, "You id1ot, you m0r0n."), (2, "Version 2 of b2b tools."), (3, None), (4, "a1" * 200_000 + "a")],
                                 "doc_id long, text string")
    got = {r.doc_id: r for r in toxicity.measures(docs, []).collect()}
    assert (got[1].insults, got[1].disguised > 0, got[2].insults, got[3].disguised, got[4].insults) == (2, True, 0, 0, 0)
    for labels in ([], [(1, 1)], [(2, 0), (3, None)]):
        lexicon, model = toxicity.train(docs, spark.createDataFrame(labels, "doc_id long, label int"))
        assert {r.score for r in toxicity.score(docs, lexicon, model).collect()} == {0.0}


def test_toxicity_on_held_out_texts(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = toxicity.toxicity_scores(spark, root)
    labels = spark.read.parquet(f"{root}/labels.parquet")
    held = scores.where("held_out").join(labels, "doc_id").agg(
        F.avg(F.when(F.col("toxic") == 1, F.col("predicted"))).alias("caught"), F.avg(F.when(F.col("toxic") == 0, F.col("predicted"))).alias("wrong")).first()
    assert held.caught > 0.8 and held.wrong < 0.02
    assert scores.where("score is null or score < 0 or score > 1").count() == 0
