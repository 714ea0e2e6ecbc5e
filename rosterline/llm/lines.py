"""Remove passages that occur earlier in the corpus.

A passage is three consecutive lines, or a run of whole sentences: three or
more of at least 20 words together, or any number of at least 50 words.  The
second kind finds text that was laid out in other lines, or in a single one;
its word limits keep runs of tiny sentences from matching by chance.

A passage that occurs more than once stays only where it comes first (smallest
doc_id, then position).  Later occurrences are cut out; those that overlap
merge into runs.  One that overlaps the first, as in a run of equal lines, loses
only what lies behind it.  The shortest passages from each sentence on and up to each
sentence are compared, which together cover every longer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.llm.frames import documents

#: Sentences and words of a passage, and the words with which fewer sentences are one too.
SENTENCES, WORDS, MANY_WORDS = 3, 20, 50

#: Lines cut per document, in SQL over a view of the documents.
REPEATED_LINES_SQL = f"""
WITH d AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS l FROM documents),
s AS (SELECT doc_id, i, string_split(regexp_replace(l[i], '([.!?]["”)]?) ', '\\1' || chr(30), 'g'), chr(30)) AS s FROM (SELECT *, unnest(range(1, len(l) + 1)) AS i FROM d)),
t AS (SELECT doc_id, i, j, trim(s[j], ' ' || chr(9) || chr(13)) AS t FROM (SELECT *, unnest(range(1, len(s) + 1)) AS j FROM s)),
u AS (SELECT *, len(regexp_extract_all(t, '[^ \t]+')) AS n, row_number() OVER o AS k, sum(len(regexp_extract_all(t, '[^ \t]+'))) OVER o AS c
      FROM t WHERE t <> '' WINDOW o AS (PARTITION BY doc_id ORDER BY i, j)),
v AS (SELECT doc_id, list(t ORDER BY k) AS ts FROM u GROUP BY doc_id),
x AS (SELECT a.doc_id, a.i AS first, b.i AS last, a.k, b.k - a.k + 1 AS m, b.c - a.c + a.n AS w, a.n AS na, b.n AS nb
      FROM u a JOIN u b ON a.doc_id = b.doc_id AND b.k BETWEEN a.k AND a.k + {WORDS}),
y AS (SELECT * FROM x WHERE (w >= {MANY_WORDS} OR m >= {SENTENCES} AND w >= {WORDS})
      AND NOT ((w - na >= {MANY_WORDS} OR m > {SENTENCES} AND w - na >= {WORDS}) AND (w - nb >= {MANY_WORDS} OR m > {SENTENCES} AND w - nb >= {WORDS}))),
z AS (SELECT doc_id, last, k, m, 'sentences' AS kind, ts[k:k + m - 1] AS content FROM y JOIN v USING (doc_id)
      UNION ALL SELECT doc_id, i + 2, i, 3, 'lines', l[i:i + 2] FROM (SELECT *, unnest(range(1, len(l) - 1)) AS i FROM d WHERE len(l) >= 3)
      WHERE trim(concat(l[i], l[i + 1], l[i + 2]), ' ' || chr(9) || chr(13)) <> ''),
r AS (SELECT *, row_number() OVER o AS nth, CASE WHEN doc_id = first_value(doc_id) OVER o THEN greatest(k, first_value(k) OVER o + m) ELSE k END AS cut
      FROM z WINDOW o AS (PARTITION BY kind, content ORDER BY doc_id, k)),
p AS (SELECT DISTINCT r.doc_id, unnest(range(coalesce(u.i, cut), last + 1)) AS i
      FROM r LEFT JOIN u ON kind = 'sentences' AND u.doc_id = r.doc_id AND u.k = cut WHERE nth > 1)
SELECT d.doc_id, CAST(len(l) AS BIGINT) AS n_lines, count(p.i) AS n_removed
FROM d LEFT JOIN p USING (doc_id) GROUP BY d.doc_id, len(l)
"""

#: A blank after a full stop ends a sentence, as a line break does.
SENTENCE_END = ' (?<=[.!?]["”)]? )'


def shortest_passages() -> str:
    """SQL for the end, exclusive, of the shortest passage from each sentence on, given ``words``; past the last one if there is none."""
    enough = f"p.w >= {MANY_WORDS} or p.e - i >= {SENTENCES} and p.w >= {WORDS}"
    sums = [" + ".join(["n", *(f"get(words, i + {k})" for k in range(1, size))]) for size in range(1, SENTENCES + 3)]
    common = " ".join(f"when {total} >= {MANY_WORDS if size < SENTENCES else WORDS} then i + {size}" for size, total in enumerate(sums, 1))
    # No sentence is without a word, so WORDS of them suffice.
    return f"""transform(words, (n, i) -> case {common} else aggregate(
                 slice(words, i + 1, {WORDS}), struct(i as e, 0 as w), (p, m) -> if({enough}, p, struct(p.e + 1 as e, p.w + m as w)),
                 p -> if({enough}, p.e, size(words) + 1)) end)"""


def passages(docs: DataFrame) -> DataFrame:
    """(doc_id, whole, s, e, a, b) for every passage: lines if ``whole``, else sentences that are not blank, from ``s`` up to before ``e``.

    ``a`` and ``b`` are hashes of its text, of 64 and 32 bits.  Each line and
    sentence is hashed once, and a passage from the hashes of its parts.
    """
    found = (docs.select("doc_id", F.split(F.coalesce("text", F.lit("")), "\n", -1).alias("lines"))
             .select("doc_id", F.expr("transform(lines, l -> xxhash64(l))").alias("lines"),
                     F.expr("transform(lines, l -> btrim(l, ' \t\r') = '')").alias("blank"), F.expr(f"""
                 filter(transform(flatten(transform(lines, l -> split(l, '{SENTENCE_END}', -1))), t -> btrim(t, ' \t\r')), t -> t != '')""").alias("said"))
             .select("doc_id", "lines", "blank", F.expr("transform(said, t -> xxhash64(t))").alias("said"),
                     F.expr("""transform(said, t -> if(contains(t, '  ') or contains(t, '\t'), regexp_count(t, '[^ \t]+'),
                                                       octet_length(t) - octet_length(replace(t, ' ', '')) + 1))""").alias("words"))
             .select("doc_id", "lines", "blank", "said", F.expr(shortest_passages()).alias("ends")))
    # An end that the next sentence's shortest passage would pass over belongs to this one.
    # The outer form of explode keeps Spark from filtering on the array first, which would compute it twice.
    placed = found.select("doc_id", "lines", "said", F.explode_outer(F.expr("""
                concat(
                  flatten(transform(ends, (f, i) -> if(f > size(ends), array(), transform(
                    sequence(f, greatest(f, coalesce(get(ends, i + 1), f + 1) - 1)), e -> struct(false as whole, i as s, e as e))))),
                  if(size(lines) < 3, array(), transform(sequence(0, size(lines) - 3), i -> if(
                    blank[i] and blank[i + 1] and blank[i + 2], null, struct(true as whole, i as s, i + 3 as e)))))""")).alias("w"))
    parts = "slice(if(w.whole, lines, said), w.s + 1, w.e - w.s)"
    return placed.where("w is not null").select(
        "doc_id", "w.*", F.expr(f"xxhash64(w.whole, {parts})").alias("a"), F.expr(f"hash(w.whole, {parts})").alias("b"))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, whole, s, e) for every passage that occurs earlier in the corpus, without what the first occurrence covers.

    Passages are compared by 96 bits, made from 64-bit hashes of their parts.
    Counting merges within tasks before the shuffle, so a passage in a third of all documents arrives as one
    row per task.  Equal passages have equally many parts, so the start of the
    first one tells its end.
    """
    found = passages(docs)
    first = (found.groupBy("a", "b").agg(F.min(F.struct("doc_id", "s")).alias("first"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").select("a", "b", "first"))
    return found.join(first, ["a", "b"]).where("struct(doc_id, s) > first").select(
        "doc_id", "whole", F.expr("if(doc_id = first.doc_id, greatest(s, first.s + e - s), s)").alias("s"), "e")


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """doc_id, n_lines, n_removed and the text without later occurrences of passages.

    ``n_removed`` counts the lines that lost text, in whole or in part.  Null
    text counts as one empty line and comes back empty.  Blank lines alone never
    count as repeats.  Rows that share a ``doc_id`` lose the union of their
    removed positions.
    """
    covered = repeated_passages(docs).groupBy("doc_id").agg(F.collect_set(F.struct("whole", "s", "e")).alias("found"))
    parts = F.expr(f"""
        flatten(transform(split(text, '\n', -1), (l, i) -> transform(split(l, '{SENTENCE_END}', -1), (t, j) -> struct(i as line, j = 0 as opens, t as text))))""")
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(covered, "doc_id", "left")
            .select("doc_id", "text", "found", F.when(F.col("found").isNotNull(), parts).alias("parts"))
            .select("*", F.expr("filter(sequence(0, size(parts) - 1), k -> parts[k].opens)").alias("opens"),
                    F.expr("filter(sequence(0, size(parts) - 1), k -> btrim(parts[k].text, ' \t\r') != '')").alias("said"))
            .select("doc_id", "text", "parts", F.expr("""
                aggregate(
                  array_sort(filter(transform(found, f -> if(f.whole,
                    struct(get(opens, f.s) as s, coalesce(get(opens, f.e), size(parts)) as e),
                    struct(get(said, f.s) as s, coalesce(get(said, f.e - 1) + 1, size(parts)) as e))), p -> p.s is not null)),
                  cast(array() as array<struct<s: int, e: int>>), (runs, p) -> if(
                    size(runs) > 0 and runs[size(runs) - 1].e >= p.s,
                    concat(slice(runs, 1, size(runs) - 1), array(struct(runs[size(runs) - 1].s as s, greatest(runs[size(runs) - 1].e, p.e) as e))),
                    concat(runs, array(p))))""").alias("runs"))
            .select("doc_id", "text", F.expr("size(array_distinct(flatten(transform(runs, r -> slice(parts, r.s + 1, r.e - r.s).line))))").alias("cut"),
                    F.expr("""
                        flatten(transform(sequence(0, size(runs)), k -> slice(parts,
                          if(k = 0, 0, runs[k - 1].e) + 1,
                          if(k = size(runs), size(parts), runs[k].s) - if(k = 0, 0, runs[k - 1].e))))""").alias("left"))
            .select("doc_id", F.size(F.split("text", "\n", -1)).cast("long").alias("n_lines"),
                    F.when(F.col("left").isNull(), 0).otherwise(F.col("cut")).cast("long").alias("n_removed"),
                    F.when(F.col("left").isNull(), F.col("text")).otherwise(F.expr("""
                        array_join(transform(left, (p, k) -> concat(if(k = 0, '', if(left[k - 1].line = p.line, ' ', '\n')), p.text)), '')"""))
                    .alias("text")))


def line_copies(spark: SparkSession, root: str) -> DataFrame:
    """The documents table without repeated passages."""
    return remove_repeated_lines(documents(spark, root))
