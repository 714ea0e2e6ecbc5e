"""Spelling variants against every pair of words compared one by one."""

import random
import re
from collections import Counter

import pytest

from rosterline.llm.spelling import spelling_variants

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) - len(a) == 1 and any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def plain_variants(texts):
    runs = Counter(w.translate(LOWER) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in runs.items() if len(w) >= 7 and k >= 2}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 10 * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w] or "", root(w), n[w], len(near[w]), n.get(form[w]) or 0) for w in n)


def got(df):
    return sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in df.collect())


def misspelt(seed):
    """Made-up words in many made-up spellings, over few letters so that edits fall into runs of one letter."""
    rng = random.Random(seed)
    stems = ["".join(rng.choice("aabé") for _ in range(rng.randint(6, 12))) for _ in range(25)] + ["a" * 7, "a" * 8, "×aÿ" * 4]
    words = []
    for stem in stems:
        words += [stem] * rng.choice([2, 30, 400])
        for _ in range(12):
            at = rng.randrange(len(stem) + 1)
            words += [stem[:at] + rng.choice(["", "a", "b", "é"]) + stem[at + rng.randint(0, 1):]] * rng.choice([1, 2, 3, 30])
    rng.shuffle(words)
    return [rng.choice([" ", ", ", "\n", "1"]).join(words[i:i + 40]) for i in range(0, len(words), 40)]


@pytest.mark.parametrize("most", [5, 10_000])
def test_variants_equal_brute_force_however_partitions_are_cut(spark, most):
    texts = [*misspelt(most), None, "", "short words", "Capital CAPITAL capital Kapital kapital", "Étéétéété étéétéété",
             "wordchain " * 400 + "wordchai " * 40 + "wordcha " * 3, "x" * 40_000 + " " + "x" * 40_000, "x" * 40_001 + " " + "x" * 40_001]
    docs = spark.createDataFrame([(t, 1, "w") for t in texts], "text string, n long, word string").repartition(4)
    want = plain_variants(texts)
    assert got(spelling_variants(docs, most=most)) == want
    assert any(form and root != form for _, form, root, *_ in want)


def test_no_texts(nothing):
    assert spelling_variants(nothing).count() == 0
