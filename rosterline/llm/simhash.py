"""Near-duplicate documents by SimHash, found in a hierarchical index in Gray order.

A fingerprint has a bit for each of the 64 bits of a shingle hash: 1 where over
half of the document's shingles have it set.  Similar texts get fingerprints
that differ in few bits.

The index is a tree of masked bit patterns.  A node fixes the bits in which all
fingerprints below it agree, and leaves the others to its children.  Going down
two branches, the differences between fixed bits only add up, so a pair of
branches is given up, with every fingerprint below, once they exceed the limit.
Fingerprints stand in Gray order, in which neighbours differ in few bits, so
that nodes have much in common.

The top nodes each fix one of the sections that the bits are cut into, one more
than may differ: a linked pair agrees in one of them.  Each top node is searched
within one task.  A top node that holds too many fingerprints is replaced by
finer ones, cut from the bits in which its own fingerprints still vary.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.llm.batches import group_starts, whole_groups
from rosterline.llm.components import components
from rosterline.llm.frames import broadcast_if_small, documents, stored
from rosterline.llm.tokens import slices
from rosterline.session import ship_package

#: Most fingerprints below a top node; a fuller one is replaced by finer ones.
NODE_SIZE = 8192
#: Children of each node below the top, and pairs of nodes that are followed at once.
FAN_OUT, AT_ONCE = 8, 1 << 14
#: Shingles hashed at once, so that a very long text needs little memory.
HASHES = 1 << 17
SEED = 42
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: bytes | None, words: int = 3) -> int:
    """The SimHash of a UTF-8 text over its shingles of ``words`` words, repeats included.

    A text of fewer words is one shingle; one without words has the
    fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    found = (text or b"").translate(LOWER).split()
    n = max(len(found) - words + 1, min(len(found), 1))
    ones = np.zeros(64, np.int64)
    for at in range(0, n, HASHES):
        some = found[at:at + HASHES + words - 1]
        runs = zip(*(some[k:] for k in range(words))) if len(found) > words else [some]
        hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, runs), repeat(SEED)), ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """doc_id and fingerprint (64 bits in a signed long) of every row."""
    ship_package(docs.sparkSession)

    def build(batches):
        import pyarrow as pa

        for batch in batches:
            for some in slices(batch, 200):
                bits = np.array([fingerprint(t.as_py(), words) for t in some.column(1)], np.uint64)
                yield pa.RecordBatch.from_arrays([some.column(0), pa.array(bits.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(
        build, "doc_id bigint, fingerprint bigint")


def gray_rank(bits: Column) -> Column:
    """Position of a 64-bit pattern in Gray order; ``rank ^ (rank >>> 1)`` gives the pattern back."""
    for step in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, step))
    return bits


def tree(groups: np.ndarray, bits: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Levels of the index over fingerprints sorted by group and Gray rank, leaves first.

    A level holds, for each node, the first of its children and their number,
    the bits that it fixes, and their values.  The last level has one node for
    each group.
    """
    one = np.ones(len(bits), np.int64)
    levels = [(np.arange(len(bits)), one, np.full(len(bits), ~np.uint64(0)), bits)]
    while True:
        _, _, fixed, values = levels[-1]
        start = np.flatnonzero(np.diff(groups, prepend=-1))
        within = np.arange(len(groups)) - np.repeat(start, np.diff(start, append=len(groups)))
        first = np.flatnonzero(within % FAN_OUT == 0)
        all_set, any_set = np.bitwise_and.reduceat(values, first), np.bitwise_or.reduceat(values, first)
        fixed = np.bitwise_and.reduceat(fixed, first) & ~(all_set ^ any_set)
        levels.append((first, np.diff(first, append=len(groups)), fixed, all_set & fixed))
        groups = groups[first]
        if len(first) == len(start):
            return levels


def joined(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``parent``, which gives the least member of each member's set, after linking ``a`` with ``b``."""
    while True:
        a, b = parent[a], parent[b]
        apart = a != b
        if not apart.any():
            return parent
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, up := parent[parent]):
            parent = up


def linked_sets(groups: np.ndarray, bits: np.ndarray, differing: int) -> np.ndarray:
    """For each fingerprint, the first one of its group reachable over pairs of at most ``differing`` bits."""
    levels = tree(groups, bits)
    parent = np.arange(len(bits))
    roots = np.arange(len(levels[-1][0]))
    open_ = [(len(levels) - 1, roots[at:at + AT_ONCE], roots[at:at + AT_ONCE]) for at in range(0, len(roots), AT_ONCE)]
    while open_:
        level, a, b = open_.pop()
        first, size, _, _ = levels[level]
        _, _, fixed, values = levels[level - 1]
        pairs = size[a] * size[b]
        of = np.repeat(np.arange(len(a)), pairs)
        k = np.arange(len(of)) - np.repeat(np.cumsum(pairs) - pairs, pairs)
        a, b, wide = first[a][of], first[b][of], size[b][of]
        a, b = a + k // wide, b + k % wide
        near = (a < b) if level == 1 else (a <= b)
        a, b = a[near], b[near]
        near = np.bitwise_count((values[a] ^ values[b]) & fixed[a] & fixed[b]) <= differing
        a, b = a[near], b[near]
        if level == 1:
            parent = joined(parent, a, b)
        else:
            open_ += [(level - 1, a[at:at + AT_ONCE], b[at:at + AT_ONCE]) for at in range(0, len(a), AT_ONCE)]
    return parent


def sections(free: str, n: int) -> str:
    """SQL for ``n`` masks that share out the set bits of ``free`` evenly."""
    places = f"filter(sequence(0, 63), i -> getbit({free}, i) = 1)"
    return (f"transform(sequence(0, {n - 1}), s -> "
            f"aggregate(filter({places}, (i, k) -> k % {n} = s), 0L, (m, i) -> m | shiftleft(1L, i)))")


def top_nodes(classes: DataFrame, differing: int, node_size: int) -> DataFrame:
    """(fixed, value, fingerprint, id): each fingerprint below every top node that it belongs to.

    Of two fingerprints that differ in at most ``differing`` bits, one more
    section of the bits than that leaves one on which they agree.
    """
    node, parts = ["fixed", "value"], differing + 1
    nodes = (classes.select(F.expr(f"explode({sections('-1L', parts)})").alias("fixed"), "fingerprint", "id")
             .withColumn("value", F.col("fixed").bitwiseAND(F.col("fingerprint"))))
    done = nodes.limit(0)
    while True:
        spread = F.expr("bit_or(fingerprint) ^ bit_and(fingerprint)").alias("free")
        full = stored(nodes.groupBy(node).agg(F.count(F.lit(1)).alias("n"), spread).where(F.col("n") > node_size), "full-nodes")
        if full.isEmpty():
            return done.unionByName(nodes)
        full = broadcast_if_small(full, 1_000_000)
        done = done.unionByName(nodes.join(full, node, "left_anti").select(nodes.columns))
        finer = f"explode(transform({sections('free', parts)}, s -> s | ~free))"
        nodes = stored(nodes.join(full, node).select(F.expr(finer).alias("fixed"), "fingerprint", "id")
                       .withColumn("value", F.col("fixed").bitwiseAND(F.col("fingerprint"))).distinct(), "finer-nodes")


def links(nodes: DataFrame, differing: int, rows: int = 50_000) -> DataFrame:
    """(a, b): links that join all fingerprints of a top node which the index finds connected."""
    ship_package(nodes.sparkSession)

    def search(batches):
        import pyarrow as pa

        for table in whole_groups(batches, ["fixed", "value"], rows):
            start = group_starts(table, ["fixed", "value"])
            groups = np.repeat(np.arange(len(start)), np.diff(start, append=table.num_rows))
            rank, ids = (table.column(c).to_numpy() for c in ("rank", "id"))
            rank = rank.view(np.uint64)
            first = linked_sets(groups, rank ^ (rank >> np.uint64(1)), differing)
            moved = np.flatnonzero(first != np.arange(len(first)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[first[moved]])], ["a", "b"])

    return (nodes.select("fixed", "value", gray_rank(F.col("fingerprint")).alias("rank"), "id")
            .repartition("fixed", "value").sortWithinPartitions("fixed", "value", "rank")
            .mapInArrow(search, "a bigint, b bigint"))


def similar_groups(docs: DataFrame, words: int = 3, differing: int = 3, node_size: int = NODE_SIZE) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id, for every row.

    Documents are linked when their fingerprints differ in at most
    ``differing`` bits.  component_id is the smallest doc_id reachable over
    links, itself included.  Null and blank texts have the fingerprint 0 and
    are linked like any other.  A row without a doc_id links nothing and has no
    component_id.  Repeated rows are each returned.  An empty table gives an
    empty result; other columns of ``docs`` are not read.
    """
    marked = stored(fingerprints(docs, words), "fingerprints")
    classes = stored(marked.where("doc_id is not null").groupBy("fingerprint").agg(
        F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("n")), "fingerprint-classes")
    found = components(links(top_nodes(classes.select("fingerprint", "id"), differing, node_size), differing))
    moved = (classes.join(found, "id", "left").where("n > 1 or component is not null")
             .select("fingerprint", F.coalesce("component", "id").alias("component")))
    return marked.join(moved, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))


def simhash_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most three bits, over the documents table."""
    return similar_groups(documents(spark, root))
