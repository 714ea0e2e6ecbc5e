"""Near-duplicate documents: banded MinHash candidates, checked by odd sketches, confirmed on full sets.

A document is the set of its word shingles.  MinHash samples, cut into bands,
bring similar sets together.  The samples are also folded into an odd sketch,
a bitmap in which every sample flips one bit; the set bits of two sketches'
exclusive or estimate a high similarity closely.  A second sketch, of the whole
set, bounds the members in which two sets differ, so it drops no true link.
Candidates that both sketches pass are compared on their full sets.

Equal sets form one class and are compared once.  In a band's bucket, each
class is first compared with one class alone.  That is the class whose hash is
least, so it mostly is the same one in all bands, and a group of thousands of
near copies is joined by a few links for each.  Buckets that still span several
components are compared with another class, and in the end pairs between their
components are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.llm.components import components
from rosterline.llm.frames import broadcast_if_small, documents, stored
from rosterline.llm.hashing import PrefixHash, mixed
from rosterline.llm.tokens import slices
from rosterline.session import ship_package

#: Bands and samples in each: a pair at similarity 0.8 shares no band once in eight million cases.
BANDS, ROWS = 40, 5
SKETCH_BITS = 512
#: How often every band's bucket is compared with one of its classes before pairs are formed.
HUB_ROUNDS = 2
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True


def shingles(texts: list[str | None], words: int) -> list[np.ndarray]:
    """The sorted distinct hashes of ``words`` consecutive words of each text.

    A-Z count as lower case.  A text of fewer words is one shingle, a text
    without words has none.
    """
    data = [(t or "").encode("utf-8", "replace") for t in texts]
    flat = LOWER[np.frombuffer(b" " + b" ".join(data) + b" ", np.uint8)]
    gap = BLANK[flat]
    start = np.flatnonzero(gap[:-1] & ~gap[1:]) + 1
    stop = np.flatnonzero(~gap[:-1] & gap[1:]) + 1
    word = mixed(PrefixHash(flat).part(start, stop - start) + (stop - start).astype(np.uint64))
    ends = np.searchsorted(start, np.cumsum([len(d) + 1 for d in data]) + 1)
    out, a = [], 0
    for b in ends.tolist():
        w = word[a:b]
        n = min(words, len(w))
        h = np.zeros(max(len(w) - n + 1, 0) if n else 0, np.uint64)
        for k in range(n):
            h = mixed(h + w[k:k + len(h)])
        out.append(np.unique(h))
        a = b
    return out


def samples(sets: list[np.ndarray], n: int) -> np.ndarray:
    """``n`` MinHash samples of each non-empty set."""
    flat = np.concatenate(sets)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    low, high = (flat & np.uint64(0xFFFFFFFF)).astype(np.uint32), (flat >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(sets), n), np.uint32)
    for i, (a, b) in enumerate(np.random.default_rng(11).integers(0, 1 << 32, (n, 2), np.uint32)):
        # Multiplying mixes upwards only, so the halves are joined by exclusive or and the product is compared.
        out[:, i] = np.minimum.reduceat(((low ^ a) * (b | np.uint32(1))) ^ high, starts)
    return out


def odd_sketch(signature: np.ndarray, bits: int = SKETCH_BITS) -> np.ndarray:
    """For each row, a bitmap that holds the parity of the samples hashed to each bit."""
    place = mixed(signature.astype(np.uint64) + (np.arange(signature.shape[1], dtype=np.uint64) << np.uint64(32))) % np.uint64(bits)
    counts = np.zeros((len(signature), bits), np.uint8)
    np.add.at(counts, (np.arange(len(signature))[:, None], place.astype(np.int64)), 1)
    return np.packbits(counts & 1, axis=1).view(">i8").astype(np.int64)


def parity(hashes: np.ndarray, bits: int = SKETCH_BITS) -> np.ndarray:
    """The odd sketch of a whole set; two of them never differ in more bits than the sets do in members."""
    return np.packbits(np.bincount((hashes % np.uint64(bits)).astype(np.int64), minlength=bits) & 1).view(">i8").astype(np.int64)


def most_set_bits(similarity: float, n: int = BANDS * ROWS, bits: int = SKETCH_BITS) -> int:
    """Differing bits that a pair at ``similarity`` stays below, but for once in some million cases."""
    differing = n * (1 - similarity) + 5.5 * (n * similarity * (1 - similarity)) ** 0.5
    return int(bits / 2 * (1 - (1 - 2 / bits) ** (2 * differing))) + 12


def _sets(docs: DataFrame, words: int, signed: bool) -> DataFrame:
    """doc_id, n, and either the sorted shingles or what stands for them: key, bands and sketch."""
    ship_package(docs.sparkSession)

    def build(batches):
        import pyarrow as pa

        longs = pa.list_(pa.int64())
        for batch in batches:
            for some in slices(batch, 500):
                sets = shingles(some.column(1).to_pylist(), words)
                row = {"doc_id": some.column(0), "n": pa.array([len(s) for s in sets], pa.int64())}
                if not signed:
                    yield pa.RecordBatch.from_pydict(row | {"hashes": pa.array([s.view(np.int64) for s in sets], longs)})
                    continue
                full = [i for i, s in enumerate(sets) if len(s)]
                key, bands, sketch = ([None] * len(sets) for _ in range(3))
                if full:
                    signature = samples([sets[i] for i in full], BANDS * ROWS)
                    band = np.zeros((len(full), BANDS), np.uint64)
                    for k in range(ROWS):
                        band = mixed(band + signature[:, k::ROWS] + np.uint64(1))
                    for i, b, o in zip(full, band.view(np.int64), odd_sketch(signature), strict=True):
                        s = sets[i]
                        key[i] = s.sum().tobytes() + np.bitwise_xor.reduce(mixed(s)).tobytes()
                        bands[i], sketch[i] = b, np.concatenate([o, parity(s)])
                yield pa.RecordBatch.from_pydict(row | {"key": pa.array(key, pa.binary()), "bands": pa.array(bands, longs),
                                                        "sketch": pa.array(sketch, longs)})

    more = "key binary, bands array<bigint>, sketch array<bigint>" if signed else "hashes array<bigint>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(build, f"doc_id bigint, n bigint, {more}")


def _confirmed(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = docs.select("doc_id", "text").join(broadcast_if_small(wanted, 2_000_000), "doc_id", "left_semi")
    sets = stored(_sets(texts, words, signed=False), "shingle-sets")
    one, two = (sets.select(F.col("doc_id").alias(x), F.col("hashes").alias(f"h{x}")) for x in "ab")
    shared = F.size(F.array_intersect("ha", "hb"))
    return (pairs.join(two, "b").join(one, "a").withColumn("shared", shared)
            .where(f"100 * shared >= {percent} * (size(ha) + size(hb) - shared)").select("a", "b"))


def near_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept, for every row.

    Documents are linked when their shingle sets share at least ``percent`` of
    their union.  component_id is the smallest doc_id reachable over links;
    that document is kept.  Texts without words, null included, are linked
    with nothing.
    """
    signed = stored(_sets(docs, words, signed=True), "signatures")
    classes = stored(signed.where("key is not null").groupBy("key").agg(
        F.min("doc_id").alias("id"), F.min_by("bands", "doc_id").alias("bands"), F.min_by("sketch", "doc_id").alias("sketch"),
        F.min_by("n", "doc_id").alias("n")), "shingle-classes")
    buckets = classes.select("id", F.posexplode("bands").alias("band", "value"))
    shared = buckets.groupBy("band", "value").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    members = stored(buckets.join(shared.select("band", "value"), ["band", "value"]), "band-members")

    limit = most_set_bits(percent / 100)
    sizes = f"100 * least(na, nb) >= {percent} * greatest(na, nb)"
    samples_differ, members_differ = (" + ".join(f"bit_count(sa[{i}] ^ sb[{i}])" for i in range(at, at + SKETCH_BITS // 64))
                                      for at in (0, SKETCH_BITS // 64))
    close = f"{samples_differ} <= {limit} and {100 + percent} * ({members_differ}) <= {100 - percent} * (na + nb)"

    def of(x: str) -> DataFrame:
        return classes.select(F.col("id").alias(x), F.col("n").alias(f"n{x}"), F.col("sketch").alias(f"s{x}"))

    def likely(pairs: DataFrame) -> DataFrame:
        return pairs.join(of("b"), "b").join(of("a"), "a").where(sizes).where(close).select("a", "b")

    open_, tested, links = members.withColumn("component", F.col("id")), None, None
    for salt in range(HUB_ROUNDS):
        hubs = open_.groupBy("band", "value").agg(
            F.min(F.struct(F.xxhash64("id", F.lit(salt)), F.col("id").alias("hub"), F.col("component").alias("of"))).alias("h"))
        pairs = (open_.join(hubs, ["band", "value"]).where("component != h.of")
                 .select(F.least("id", "h.hub").alias("a"), F.greatest("id", "h.hub").alias("b")).distinct())
        pairs = stored(likely(pairs if tested is None else pairs.join(tested, ["a", "b"], "left_anti")), "near-pairs")
        found = stored(_confirmed(pairs, docs, words, percent), "near-links")
        tested, links = (pairs, found) if tested is None else (tested.unionAll(pairs), links.unionAll(found))
        placed = members.join(components(links), "id", "left").withColumn("component", F.coalesce("component", "id"))
        split = (placed.groupBy("band", "value").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                 .where("low < high").select("band", "value"))
        open_ = stored(placed.join(split, ["band", "value"]), "open-buckets")
    # What is left are pairs between components that hubs did not join.  Similar sets share many
    # bands, and all buckets that they share are open, so a pair is formed in the first one alone.
    left, right = (open_.join(classes.select("id", "n", "sketch", "bands"), "id").select(
        "band", "value", F.col("id").alias(x), F.col("component").alias(f"c{x}"), F.col("n").alias(f"n{x}"),
        F.col("sketch").alias(f"s{x}"), F.col("bands").alias(f"b{x}")) for x in "ab")
    first = "array_position(zip_with(ba, bb, (x, y) -> x = y), true) = band + 1"
    across = (left.join(right, ["band", "value"]).where("ca < cb").where(sizes).where(close).where(first)
              .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
              .join(tested, ["a", "b"], "left_anti"))
    final = components(links.unionAll(_confirmed(stored(across, "near-pairs"), docs, words, percent)))
    return (signed.select("doc_id", "n", "key").join(classes.select("key", "id"), "key", "left").join(final, "id", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "id", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates."""
    return docs.join(near_groups(docs, words, percent).where("not kept").select("doc_id"), "doc_id", "left_anti")


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the documents table, on pairs of words."""
    return near_groups(documents(spark, root), words=2)
