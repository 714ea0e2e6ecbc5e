"""Find credentials in texts, testing each rule only where its letters can occur.

From every rule's regular expression a Boolean query over three-character
sequences is derived: sequences that any match must contain.  Each batch of
documents gets an inverted index of those sequences; intersecting and uniting
the postings gives the candidate documents, and only they are matched against
the expression.  A rule without mandatory sequences is matched everywhere.
"""

from __future__ import annotations

import re
import re._parser as patterns
from dataclasses import dataclass, field
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.llm.frames import documents
from rosterline.llm.tokens import slices
from rosterline.session import ship_package


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    compiled: re.Pattern = field(init=False, compare=False, repr=False)

    def __post_init__(self):
        object.__setattr__(self, "compiled", re.compile(self.pattern))

    def spans(self, text: str) -> list[tuple[int, int]]:
        return [m.span() for m in self.compiled.finditer(text) if len(m[self.group]) >= self.least]


#: The base kinds, in the order in which spans that start together are listed.
BASE = (
    Rule("assign", r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]+", 24),
)
#: Further well-known credential forms.
FURTHER = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)

#: Longest list of alternatives that is spelt out, and the most characters of a class.
MAX_STRINGS, MAX_CLASS = 64, 8


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """Lower-case trigrams that every match contains, as an AND of ORs of ANDs; empty if there are none."""
    clauses: list[list[frozenset[str]]] = []

    def close(strings: set[str] | None) -> None:
        if strings and all(len(s) >= 3 for s in strings):
            clauses.append([frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in sorted(strings)])

    def spelt(op, value) -> set[str] | None:
        """All lower-cased strings that one part of a pattern matches, if they are few."""
        name = str(op)
        if name == "LITERAL":
            return {chr(value).lower()} if value < 128 else None
        if name == "IN" and all(str(o) in ("LITERAL", "RANGE") for o, _ in value):
            chars = {c for o, v in value for c in (range(v[0], v[1] + 1) if str(o) == "RANGE" else [v])}
            return {chr(c).lower() for c in chars} if len(chars) <= MAX_CLASS and max(chars) < 128 else None
        if name == "SUBPATTERN":
            return sequence(value[3])
        if name == "BRANCH":
            each = [sequence(b) for b in value[1]]
            return None if None in each else set().union(*each)
        if name == "MAX_REPEAT" and value[1] == 1 and (once := sequence(value[2])) is not None:
            return once if value[0] else once | {""}
        return None

    def sequence(parts) -> set[str] | None:
        whole = {""}
        for op, value in parts:
            one = spelt(op, value)
            if one is None or len(whole) * len(one) > MAX_STRINGS:
                return None
            whole = {a + b for a, b in product(whole, one)}
        return whole

    run: set[str] = {""}
    for op, value in patterns.parse(pattern):
        one = spelt(op, value)
        if one is None or len(run) * len(one) > MAX_STRINGS:
            close(run)
            run = one or {""}
        else:
            run = {a + b for a, b in product(run, one)}
    close(run)
    return clauses


class Postings:
    """For each wanted trigram, the documents of one batch that hold it, letter case ignored."""

    def __init__(self, texts: list[str], wanted: set[str]):
        codes = np.array(sorted(int.from_bytes(w.encode(), "big") for w in wanted), np.uint32)
        data = np.frombuffer("\n".join(texts).encode("utf-8", "surrogatepass").lower(), np.uint8)
        ends = np.cumsum([len(t.encode("utf-8", "surrogatepass")) + 1 for t in texts])
        table = np.zeros(1 << 16, bool)
        table[codes >> 8] = True
        pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        at = np.flatnonzero(table[pairs[:-1]]) if len(pairs) > 1 else np.zeros(0, np.int64)
        found = pairs[at].astype(np.uint32) << 8 | data[at + 2]
        real = np.isin(found, codes)
        docs = np.searchsorted(ends, at[real], side="right")
        self.lists = {c: np.unique(docs[found[real] == c]) for c in codes.tolist()}

    def candidates(self, query: list[list[frozenset[str]]], n: int) -> np.ndarray:
        """Documents that can match: an intersection over clauses of a union of intersections."""
        left = np.arange(n)
        for clause in query:
            either = []
            for trigrams in clause:
                some = left
                for t in sorted(trigrams):
                    some = np.intersect1d(some, self.lists[int.from_bytes(t.encode(), "big")], assume_unique=True)
                either.append(some)
            left = np.unique(np.concatenate(either))
        return left


def find_secrets(docs: DataFrame, further: tuple[Rule, ...] = FURTHER) -> DataFrame:
    """doc_id, and arrays of (kind, start, end) for base rules alone and for all rules.

    Positions count code points, the end exclusive.  Spans are sorted by start,
    then by the order of the rules.  Null and empty texts have none.
    """
    ship_package(docs.sparkSession)

    def scan(batches):
        import pyarrow as pa

        rules = (*BASE, *further)
        queries = [trigram_query(r.pattern) for r in rules]
        wanted = {t for q in queries for clause in q for ts in clause for t in ts}
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for some in slices(batch):
                texts = [t or "" for t in some.column(1).to_pylist()]
                index = Postings(texts, wanted)
                spans: list[list[tuple[int, int, int]]] = [[] for _ in texts]
                for order, (rule, query) in enumerate(zip(rules, queries, strict=True)):
                    for i in index.candidates(query, len(texts)).tolist():
                        spans[i] += [(a, order, b) for a, b in rule.spans(texts[i])]
                rows = [[{"kind": rules[o].kind, "start": a, "end": b, "o": o} for a, o, b in sorted(s)] for s in spans]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": some.column(0),
                    "base": pa.array([[x for x in row if x["o"] < len(BASE)] for row in rows], kind),
                    "spans": pa.array(rows, kind)})

    spans = "array<struct<kind: string, start: bigint, end: bigint>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, f"doc_id bigint, base {spans}, spans {spans}")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in the documents table: counts per base kind, a digest of the base spans, and all spans."""
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    return find_secrets(documents(spark, root)).select(
        "doc_id", *[F.expr(f"cast(size(filter(base, s -> s.kind = '{r.kind}')) as bigint)").alias(f"n_{r.kind}") for r in BASE],
        F.sha2(F.expr(listed.format("base")), 256).alias("base_sha256"), F.expr(listed.format("spans")).alias("spans"))
