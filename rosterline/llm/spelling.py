"""Spelling variants of a corpus: words that one edit turns into each other, by finite-state composition.

The vocabulary is an acceptor: an automaton whose paths spell its words.
Composed with a transducer that makes one edit, and with the acceptor again, it
accepts the pairs of words that differ in one inserted, deleted or replaced
letter.  A path through that composition is a pair of states: one and the same
state before the edit, then two states that must go on with the same letters.

The composition is split by initial states.  The letters of a word are cut in
two halves, and one edit leaves one of them whole.  So words with the same
other half are partitions of their own: their paths start in the state that
the letters before the cut lead to, and end where those after it begin.  Each
partition's acceptor is built, minimised and composed within one task.  Where a
partition holds too many words, its part of the letters is cut in halves again.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.llm.batches import group_starts, whole_groups
from rosterline.llm.frames import ascii_lower, broadcast_if_small, stored
from rosterline.llm.hashing import mixed
from rosterline.session import ship_package

LETTERS = "A-Za-z\\u00C0-\\u00FF"
#: Most words of one partition; a larger one is cut further.
PARTITION_SIZE = 10_000
PARTITION = ["size", "start", "before", "after"]
NO_LETTER = -1


def vocabulary(docs: DataFrame, letters: int = 7, occurrences: int = 2) -> DataFrame:
    """word and n: words of at least ``letters`` letters, with at least ``occurrences`` in all texts together.

    A word is a whole run of Latin letters; only A-Z are lower-cased.
    """
    runs = docs.select(F.explode(F.expr(f"regexp_extract_all(text, '[{LETTERS}]{{{letters},}}', 0)")).alias("word"))
    return (runs.groupBy("word").agg(F.count(F.lit(1)).alias("n")).groupBy(ascii_lower(F.col("word")).alias("word"))
            .agg(F.sum("n").alias("n")).where(F.col("n") >= occurrences))


class Acceptor(NamedTuple):
    """A minimised acyclic acceptor of many sets of words, one for each initial state.

    The words below a state are numbered in order, so a path also gives the
    number of the word that it spells: the sum of its edges' ``skipped``.
    """

    initial: np.ndarray  # state in which each set of words starts
    final: np.ndarray  # whether a word ends in the state
    words: np.ndarray  # number of words below the state
    first: np.ndarray  # first edge of the state
    degree: np.ndarray  # number of its edges
    label: np.ndarray  # letter of the edge
    target: np.ndarray  # state it leads to
    skipped: np.ndarray  # words of its source that come before those of its target
    key: np.ndarray  # source and letter of the edge in one ascending number


def acceptor(groups: np.ndarray, letters: np.ndarray, at: np.ndarray, size: np.ndarray) -> Acceptor:
    """Accept the distinct words ``letters[at:at + size]``, sorted by group and letters."""
    n_groups = int(groups[-1]) + 1
    rows, node, total, depth = np.arange(len(at)), groups, n_groups, 0
    begins = [np.flatnonzero(np.diff(groups, prepend=-1))]
    ends, levels = [], []
    while len(rows):
        ending = size[rows] == depth
        ends.append(node[ending])
        rows, source = rows[~ending], node[~ending]
        label = letters[at[rows] + depth]
        new = np.ones(len(rows), bool)
        new[1:] = (source[1:] != source[:-1]) | (label[1:] != label[:-1])
        node = total + np.cumsum(new) - 1
        levels.append((source[new], label[new].astype(np.int64), node[new]))
        begins.append(rows[new])
        total, depth = total + int(new.sum()), depth + 1
    final = np.zeros(total, bool)
    final[np.concatenate(ends)] = True
    words, language = final.astype(np.int64), final.astype(np.uint64)
    for source, label, target in reversed(levels):
        np.add.at(words, source, words[target])
        np.add.at(language, source, mixed(mixed(language[target]) + label.astype(np.uint64) + np.uint64(2)))
    # Nodes below which the same words end are one state.
    _, node_of, state = np.unique(language, return_index=True, return_inverse=True)
    source, label, target = (np.concatenate(column) for column in zip(*levels))
    begin = np.concatenate(begins)
    own = node_of[state[source]] == source
    source, label, target = source[own], label[own], target[own]
    key = state[source] * 256 + label
    order = np.argsort(key)
    source, label, target, key = source[order], label[order], target[order], key[order]
    degree = np.bincount(state[source], minlength=len(node_of))
    return Acceptor(state[:n_groups], final[node_of], words[node_of], np.cumsum(degree) - degree, degree, label,
                    state[target], begin[target] - begin[source], key)


def spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``counts`` things in a row: which row it belongs to, and its number there."""
    of = np.repeat(np.arange(len(counts)), counts)
    return of, np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)


def one_edit_pairs(fsa: Acceptor, begin: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all pairs of words, from the same initial state, that differ by exactly one edit.

    ``begin`` is the number of each set's first word.  Each pair comes once:
    an inserted letter counts where the two words first differ.  Where
    ``last`` is false, more letters follow, and one inserted behind the word
    belongs to them.
    """
    found = []
    state, word, open_end = fsa.initial, begin, last
    while len(state):
        of, k = spread(fsa.degree[state])
        edge = fsa.first[state][of] + k
        target, number = fsa.target[edge], word[of] + fsa.skipped[edge]
        # Replaced: two different letters from here.  Inserted: one word takes a letter that the other lacks here.
        one, later = spread(fsa.degree[state][of] - k - 1)
        two = one + later + 1
        a, i = np.concatenate([target[one], state[of]]), np.concatenate([number[one], word[of]])
        b, j = np.concatenate([target[two], target]), np.concatenate([number[two], number])
        barred = np.concatenate([np.full(len(one), NO_LETTER), fsa.label[edge]])
        ends_here = np.concatenate([np.ones(len(one), bool), open_end[of]])
        while len(a):
            same = (a == b) & (barred == NO_LETTER)
            of_same, k_same = spread(fsa.words[a[same]])
            found.append((i[same][of_same] + k_same, j[same][of_same] + k_same))
            both = ~same & fsa.final[a] & fsa.final[b] & ends_here
            found.append((i[both], j[both]))
            a, i, b, j, barred = (x[~same] for x in (a, i, b, j, barred))
            of_pair, k_pair = spread(fsa.degree[a])
            step = fsa.first[a][of_pair] + k_pair
            wanted = b[of_pair] * 256 + fsa.label[step]
            other = np.minimum(np.searchsorted(fsa.key, wanted), len(fsa.key) - 1)
            on = (fsa.key[other] == wanted) & (fsa.label[step] != barred[of_pair])
            of_pair, step, other = of_pair[on], step[on], other[on]
            a, i = fsa.target[step], i[of_pair] + fsa.skipped[step]
            b, j = fsa.target[other], j[of_pair] + fsa.skipped[other]
            barred, ends_here = np.full(len(a), NO_LETTER), np.ones(len(a), bool)
        state, word, open_end = target, number, open_end[of]
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def parts(words: DataFrame, size: str, start: str, stop: str) -> DataFrame:
    """The letters of each word before, in and after a part of it.

    ``size`` is the length of the shorter word of a pair; the part from
    ``start`` to ``stop`` of a word that is longer by one letter has that
    letter more.
    """
    return words.selectExpr("n", f"{size} AS size", f"{start} AS start", f"substring(word, 1, {start}) AS before",
                            f"substring(word, {start} + 1, length(word) - {start} - ({size} - {stop})) AS part",
                            f"substring(word, length(word) - ({size} - {stop}) + 1) AS after")


def partitions(words: DataFrame, letters: int, most: int) -> DataFrame:
    """Every word in each of its partitions, with at most ``most`` words in each.

    ``words`` holds binary words of ``letters`` letters or more.  A word meets
    those of its own length, and as the longer one those that lack a letter.
    A part of a single letter isn't cut; the alphabet bounds its partition.
    """
    sizes = words.withColumn("size", F.explode(F.expr(f"filter(array(length(word), length(word) - 1), s -> s >= {letters})")))
    halves = sizes.withColumn("half", F.explode(F.array(F.lit(0), F.lit(1))))
    rows = parts(halves, "size", "if(half = 0, 0, size div 2)", "if(half = 0, size div 2, size)")
    group, done = F.xxhash64(*PARTITION).alias("group"), rows.limit(0)
    while True:
        full = stored(rows.where("size - length(after) - start > 1").groupBy(group).agg(F.count(F.lit(1)).alias("words"))
                      .where(F.col("words") > most).select("group"), "full-partitions")
        if full.isEmpty():
            return done.unionByName(rows)
        full, marked = broadcast_if_small(full, 1_000_000), rows.withColumn("group", group)
        done = done.unionByName(marked.join(full, "group", "left_anti").drop("group"))
        cut = (marked.join(full, "group").selectExpr("concat(before, part, after) AS word", "n", "size", "start", "size - length(after) AS stop",
                                                     "explode(array(0, 1)) AS half"))
        middle = "(start + stop) div 2"
        rows = stored(parts(cut, "size", f"if(half = 0, start, {middle})", f"if(half = 0, {middle}, stop)"), "finer-partitions")


def near_words(rows: DataFrame, at_once: int = 20_000) -> DataFrame:
    """word, n_near and best (least of minus n, and near word) for words with near ones, by partition."""
    ship_package(rows.sparkSession)

    def compose(batches):
        import pyarrow as pa
        import pyarrow.compute as pc

        for table in whole_groups(batches, PARTITION, at_once):
            start = group_starts(table, PARTITION)
            size = np.diff(start, append=table.num_rows)
            table = table.filter(pa.array(np.repeat(size > 1, size)))
            if not table.num_rows:
                continue
            size = size[size > 1]
            begin, groups = np.cumsum(size) - size, np.repeat(np.arange(len(size)), size)
            part, after = (table.column(c).combine_chunks() for c in ("part", "after"))
            length = pc.binary_length(part).to_numpy().astype(np.int64)
            letters = np.frombuffer(b"".join(part.to_pylist()), np.uint8)
            last = pc.binary_length(after).to_numpy() == 0
            a, b = one_edit_pairs(acceptor(groups, letters, np.cumsum(length) - length, length), begin, last[begin])
            # Two longer words of a partition meet again among the words of their own length.
            shorter = table.column("size").to_numpy() - pc.binary_length(after).to_numpy() - table.column("start").to_numpy()
            own = (length[a] != length[b]) | (length[a] == shorter[a])
            a, b = np.concatenate([a[own], b[own]]), np.concatenate([b[own], a[own]])
            word = pc.binary_join_element_wise(*(table.column(c) for c in ("before", "part", "after")), b"").combine_chunks()
            order = pc.sort_indices(pa.table({"n": table.column("n"), "word": word}),
                                    [("n", "descending"), ("word", "ascending")]).to_numpy().astype(np.int64)
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order))
            near = np.bincount(a, minlength=len(order))
            best = np.full(len(order), len(order))
            np.minimum.at(best, a, rank[b])
            with_near = np.flatnonzero(near)
            form = pa.array(order[best[with_near]])
            yield pa.RecordBatch.from_arrays([word.take(pa.array(with_near)), pa.array(near[with_near]),
                                              word.take(form), table.column("n").take(form).combine_chunks()],
                                             ["word", "n_near", "form", "form_n"])

    pieces = (rows.repartition(*PARTITION).sortWithinPartitions(*PARTITION, "part")
              .mapInArrow(compose, "word binary, n_near bigint, form binary, form_n bigint"))
    return pieces.groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                      F.min(F.struct((-F.col("form_n")).alias("minus_n"), "form")).alias("best"))


def roots(forms: DataFrame) -> DataFrame:
    """word and root: the last of the forms that follow from each word of ``forms`` (word, form).

    Every round doubles the number of forms followed.
    """
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        on = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = stored(reached.join(on, "root", "left"), "spelling-roots")
        reached = step.select("word", F.coalesce("further", "root").alias("root"))
        if step.where("further is not null").isEmpty():
            return reached


def spelling_variants(docs: DataFrame, letters: int = 7, occurrences: int = 2, ratio: int = 10,
                      most: int = PARTITION_SIZE) -> DataFrame:
    """word, form, root, n, n_near and form_n for every word of the vocabulary.

    Two words are near if they differ by exactly one inserted, deleted or
    replaced letter.  ``form`` is the most frequent near word (of equals the
    first in code-point order) if it occurs at least ``ratio`` times as often,
    else null.  ``root`` is where following forms ends, the word itself without
    one.  ``n`` counts occurrences and ``n_near`` near words.

    Null and empty texts have no words, repeated rows count again, and an empty
    table gives an empty result.  Only ``text`` is read.
    """
    words = stored(vocabulary(docs, letters, occurrences).select(F.encode("word", "ISO-8859-1").alias("word"), "n"), "vocabulary")
    near = words.join(near_words(partitions(words, letters, most)), "word", "left")
    likelier = F.col("best.minus_n") <= -ratio * F.col("n")
    marked = stored(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(likelier, F.col("best.form")).alias("form"),
                                F.when(likelier, -F.col("best.minus_n")).alias("form_n")), "spelling-forms")
    ends = roots(marked.where("form is not null").select("word", "form"))
    text = [F.decode(c, "ISO-8859-1").alias(c) for c in ("word", "form", "root")]
    return (marked.join(ends, "word", "left").withColumn("root", F.coalesce("root", "word"))
            .select(*text, "n", "n_near", "form_n"))
