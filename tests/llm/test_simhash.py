"""SimHash groups against fingerprints and pairs computed one by one."""

import random

import numpy as np
import pytest
import xxhash

from rosterline.llm import simhash

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_fingerprint(text):
    words = [w for w in "".join(" " if c in " \t\n\x0b\x0c\r" else c for c in (text or "").translate(LOWER)).split(" ") if w]
    runs = [words[i:i + 3] for i in range(len(words) - 2)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(" ".join(r), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """The smallest id reachable from each id over pairs of at most three differing bits."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            least = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3)
            changed |= least < group[a]
            group[a] = min(group[a], least)
    return group


def test_groups_equal_brute_force(docs, texts, nothing):
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    group = plain_groups(prints)
    got = sorted(tuple(r) for r in simhash.similar_groups(docs).collect())
    assert got == [(i, f"{prints[i]:016x}", group[i]) for i in sorted(texts)]
    assert len(set(group.values())) < len(texts)
    assert simhash.similar_groups(nothing).count() == 0


def test_a_long_text_is_hashed_in_parts(monkeypatch):
    text = " ".join(f"w{i * i % 977}" for i in range(5000))
    monkeypatch.setattr(simhash, "HASHES", 64)
    assert simhash.fingerprint(text.encode()) == plain_fingerprint(text)


@pytest.mark.parametrize("node_size", [16, 8192])
def test_search_finds_every_link_however_full_its_nodes_are(spark, node_size):
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(12)]
    prints = {0, (1 << 64) - 1} | {c ^ sum(1 << rng.randrange(40) for _ in range(rng.randint(0, 7))) & (1 << 64) - 1
                                  for c in centres for _ in range(40)}
    prints = dict(enumerate(sorted(prints, key=lambda p: p * 7919 % 1_000_003)))
    signed = [(int(np.uint64(p).view(np.int64)), i) for i, p in prints.items()]
    nodes = simhash.top_nodes(spark.createDataFrame(signed, "fingerprint long, id long"), 3, node_size)
    found = simhash.components(simhash.links(nodes, 3, rows=100)).collect()
    group = {i: i for i in prints} | {r.id: r.component for r in found}
    assert group == plain_groups(prints)


def test_repeated_rows_and_rows_without_an_id(spark):
    given = [(5, "one two three four"), (5, "one two three four"), (None, "One two  three four"), (3, None), (4, " "), (9, "other words")]
    got = simhash.similar_groups(spark.createDataFrame(given, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in got) == [
        ("3", "3"), ("4", "3"), ("5", "5"), ("5", "5"), ("9", "9"), ("None", "None")]
