"""Cut out byte strings that occur more than once in the corpus, by sorting suffixes.

Sorting every suffix of a large corpus would move many times its size.  Two
steps leave only suffixes that matter.  In each window of LENGTH bytes the
smallest hash of GRAM bytes marks an anchor, so equal windows have equal
anchors, and neighbouring windows share one.  Anchors that occur once are
dropped.  Of the fragments around the others, equal ones are kept once.

The fragments of one anchor are then sorted twice, by what follows it and by
what precedes it, with a mergesort that compares two suffixes by binary search
over prefix hashes.  Neighbours' common extensions, verified on the bytes, tell
which fragments agree on how many bytes to either side, and so which windows
occur again.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.llm.frames import documents, stored
from rosterline.llm.hashing import PrefixHash, mixed
from rosterline.llm.tokens import slices
from rosterline.session import ship_package

LENGTH, GRAM = 400, 64
REACH = LENGTH - GRAM + 1
#: Anchors with more different fragments than this compare hashes of single windows over all tasks.
GROUP = 20_000
#: Bytes of fragments sorted at once, beyond those of a single anchor; sorting takes some 40 times as much memory.
SORTED_BYTES = 3_000_000
PLACE = (1 << 28) - 1
RUNS = "array<struct<a: int, b: int>>"


def find_anchors(data: list[bytes]) -> dict[str, np.ndarray]:
    """For each run of windows with one anchor: its text, first window, window count, anchor offset, and hashes."""
    flat = np.frombuffer(b"".join(data), np.uint8)
    ends = np.cumsum([len(d) for d in data])
    begins = ends - [len(d) for d in data]
    if len(flat) < LENGTH:
        return {k: np.zeros(0, np.int64) for k in ("text", "lo", "n", "off", "key", "frag")}
    hashes = PrefixHash(flat)
    grams = mixed(hashes.part(np.arange(len(flat) - GRAM + 1), GRAM))
    # The upper bits order grams by hash, the lower ones equal grams by place.
    marked = (grams & ~np.uint64(PLACE)) | np.arange(len(grams), dtype=np.uint64)
    blocks = np.full(-(-len(marked) // REACH) * REACH, ~np.uint64(0))
    blocks[:len(marked)] = marked
    blocks = blocks.reshape(-1, REACH)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(flat) - LENGTH + 1
    least = np.minimum(behind[:n], ahead[REACH - 1:REACH - 1 + n])
    whole = np.zeros(n + 1, np.int32)
    long = ends - begins >= LENGTH
    whole[begins[long]] += 1
    whole[ends[long] - LENGTH + 1] -= 1
    start = np.flatnonzero(np.cumsum(whole[:n]))
    first = np.flatnonzero(np.concatenate([[True], (np.diff(start) > 1) | (least[start[1:]] != least[start[:-1]])])) if len(start) else start
    count = np.diff(np.append(first, len(start)))
    lo = start[first]
    at = (least[lo] & np.uint64(PLACE)).astype(np.int64)
    text = np.searchsorted(ends, lo, side="right")
    shape = ((at - lo) * 1009 + count).astype(np.uint64)
    return {"text": text, "lo": lo - begins[text], "n": count, "off": at - lo, "key": grams[at].view(np.int64),
            "frag": mixed(mixed(hashes.part(lo, count + LENGTH - 1)) + shape).view(np.int64)}


def common_extension(hashes: PrefixHash, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many bytes from ``a`` and ``b`` on are equal, up to ``most``: binary search over hashed lengths."""
    low, high = np.zeros_like(most), most.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = hashes.part(a, middle) == hashes.part(b, middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def sort_suffixes(data: np.ndarray, start: np.ndarray, length: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order suffixes within each group, and the bytes each shares with the one before it (-1 at a group's first).

    ``group`` holds consecutive numbers in ascending order.  A mergesort whose
    merges place every suffix by binary search in the neighbouring run.
    """
    hashes = PrefixHash(data)
    padded = np.append(data, 0).astype(np.int16)
    sizes = np.bincount(group)
    begin = np.repeat(np.cumsum(sizes) - sizes, sizes)
    end = begin + sizes[group]
    order, rank = np.arange(len(start)), np.arange(len(start)) - begin

    def precedes(a, b, ties):
        most = np.minimum(length[a], length[b])
        same = common_extension(hashes, start[a], start[b], most)
        ended = same == most
        return np.where(ended, (length[a] < length[b]) | (ties & (length[a] == length[b])),
                        padded[start[a] + np.where(ended, 0, same)] < padded[start[b] + np.where(ended, 0, same)])

    width = 1
    while width < sizes.max(initial=1):
        run = rank // width
        low = begin + (run ^ 1) * width
        moving = np.flatnonzero(low < end)
        low, high = low[moving], np.minimum(low[moving] + width, end[moving])
        base, right = low.copy(), run[moving] % 2 == 1
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            before = precedes(order[middle], order[moving[open_]], right[open_])
            low[open_] = np.where(before, middle + 1, low[open_])
            high[open_] = np.where(before, high[open_], middle)
        place = np.arange(len(order))
        place[moving] = begin[moving] + run[moving] // 2 * 2 * width + rank[moving] % width + low - base
        merged = np.empty_like(order)
        merged[place] = order
        order, width = merged, width * 2
    shared = np.full(len(order), -1)
    inner = np.flatnonzero(rank > 0)
    a, b = order[inner - 1], order[inner]
    shared[inner] = common_extension(hashes, start[a], start[b], np.minimum(length[a], length[b]))
    raw = data.tobytes()
    for x, y, n in zip(start[a].tolist(), start[b].tolist(), shared[inner].tolist(), strict=True):
        if raw[x:x + n] != raw[y:y + n]:
            raise ArithmeticError("two different strings have one hash; choose another hash base")
    return order, shared


def repeated_windows(texts: list[bytes], off: np.ndarray, n: np.ndarray, often: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Which windows of each fragment occur in another fragment of its group, or in copies of its own.

    Fragment i holds ``n[i]`` windows and its anchor at byte ``off[i]``;
    ``often`` tells that the fragment itself occurs more than once.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    size = np.array([len(t) for t in texts])
    anchor = np.cumsum(size) - size + off
    after, after_same = sort_suffixes(data, anchor, size - off, group)
    before, before_same = sort_suffixes(data[::-1].copy(), len(data) - anchor, off, group)
    again = np.zeros((len(texts), REACH), bool)
    left, right = np.empty(len(texts), np.int64), np.empty(len(texts), np.int64)
    for back in range(REACH):  # windows that begin so many bytes before the anchor
        held = np.flatnonzero((off >= back) & (off - back < n))
        if not len(held):
            continue
        left[before] = np.cumsum(before_same < back)
        right[after] = np.cumsum(after_same < LENGTH - back)
        both = left[held] * (len(texts) + 1) + right[held]
        order = np.argsort(both)
        equal = both[order][1:] == both[order][:-1]
        twice = np.zeros(len(held), bool)
        twice[order[1:]] |= equal
        twice[order[:-1]] |= equal
        again[held, off[held] - back] = twice | often[held]
    return again


def _runs(flags: np.ndarray) -> list[list[dict]]:
    """For each row, the ranges of set flags, both ends included."""
    edge = np.diff(np.pad(flags, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, a = np.nonzero(edge == 1)
    b = np.nonzero(edge == -1)[1] - 1
    out: list[list[dict]] = [[] for _ in flags]
    for i, x, y in zip(row.tolist(), a.tolist(), b.tolist(), strict=True):
        out[i].append({"a": x, "b": y})
    return out


def _anchors(docs: DataFrame) -> DataFrame:
    def find(batches):
        import pyarrow as pa

        for batch in batches:
            for some in slices(batch, 250):
                got = find_anchors([(t or "").encode("utf-8", "replace") for t in some.column(1).to_pylist()])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": some.column(0).take(pa.array(got["text"])), "key": pa.array(got["key"], pa.int64()),
                    "frag": pa.array(got["frag"], pa.int64()), "lo": pa.array(got["lo"], pa.int64()),
                    "n": pa.array(got["n"], pa.int32()), "off": pa.array(got["off"], pa.int32())})

    return (docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
            .mapInArrow(find, "doc_id bigint, key bigint, frag bigint, lo bigint, n int, off int"))


def _fragments(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes of the wanted fragments, each from one document that holds it."""
    def cut(batches):
        import pyarrow as pa

        for batch in batches:
            for some in slices(batch, 100):
                rows = [(w, d[w["lo"]:w["lo"] + w["n"] + LENGTH - 1]) for t, ws in zip(*(c.to_pylist() for c in some.columns), strict=True)
                        for d in [t.encode("utf-8", "replace")] for w in ws]
                yield pa.RecordBatch.from_pylist([{k: w[k] for k in ("key", "frag", "n", "off", "often", "hot")} | {"data": d} for w, d in rows],
                                                 schema=schema)

    import pyarrow as pa

    schema = pa.schema([("key", pa.int64()), ("frag", pa.int64()), ("n", pa.int32()), ("off", pa.int32()),
                        ("often", pa.bool_()), ("hot", pa.bool_()), ("data", pa.binary())])
    places = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("key", "frag", "lo", "n", "off", "often", "hot")).alias("places"))
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null").join(places, "doc_id").select("text", "places")
    return texts.mapInArrow(cut, "key bigint, frag bigint, n int, off int, often boolean, hot boolean, data binary")


def _sorted_apart(fragments: DataFrame) -> DataFrame:
    """(key, frag, runs) of windows found again by sorting each anchor's fragments."""
    def settle(batches):
        import pyarrow as pa

        def answer(rows):
            keys = np.array([r["key"] for r in rows])
            group = np.cumsum(np.concatenate([[0], keys[1:] != keys[:-1]]))
            off, n, often = (np.array([r[name] for r in rows]) for name in ("off", "n", "often"))
            runs = _runs(repeated_windows([r["data"] for r in rows], off.astype(np.int64), n, often, group))
            return pa.RecordBatch.from_pydict({
                "key": pa.array(keys, pa.int64()), "frag": pa.array([r["frag"] for r in rows], pa.int64()),
                "runs": pa.array(runs, pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32())])))})

        held: list[dict] = []
        for batch in batches:
            for some in slices(batch, 1000):
                held += some.to_pylist()
                if sum(len(r["data"]) for r in held) > SORTED_BYTES:  # answer for all but the last anchor, whose fragments may go on
                    cut = len(held) - 1
                    while cut and held[cut - 1]["key"] == held[-1]["key"]:
                        cut -= 1
                    if cut:
                        yield answer(held[:cut])
                        held = held[cut:]
        if held:
            yield answer(held)

    return (fragments.where("not hot").select("key", "frag", "n", "off", "often", "data").repartition("key")
            .sortWithinPartitions("key").mapInArrow(settle, f"key bigint, frag bigint, runs {RUNS}"))


def _counted_apart(fragments: DataFrame) -> DataFrame:
    """The same for anchors with very many fragments: single windows, counted by hash over all tasks."""
    def spread(batches):
        import pyarrow as pa

        for batch in batches:
            for some in slices(batch, 200):
                for r in some.to_pylist():
                    window = mixed(PrefixHash(np.frombuffer(r["data"], np.uint8)).part(np.arange(r["n"]), LENGTH))
                    yield pa.RecordBatch.from_pydict({
                        "key": pa.array([r["key"]] * r["n"], pa.int64()), "frag": pa.array([r["frag"]] * r["n"], pa.int64()),
                        "often": pa.array([r["often"]] * r["n"]), "at": pa.array(range(r["n"]), pa.int32()),
                        "window": pa.array(window.view(np.int64), pa.int64())})

    windows = stored(fragments.where("hot").select("key", "frag", "n", "often", "data").mapInArrow(
        spread, "key bigint, frag bigint, often boolean, at int, window bigint"), "hot-windows")
    again = windows.groupBy("key", "window").agg(F.count(F.lit(1)).alias("c"), F.max("often").alias("o")).where("c > 1 or o")
    return (windows.join(again, ["key", "window"]).groupBy("key", "frag")
            .agg(F.collect_list(F.struct(F.col("at").alias("a"), F.col("at").alias("b"))).alias("runs")))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept: each text's UTF-8 bytes without repeated strings.

    A byte goes when a string of LENGTH bytes that covers it also starts
    anywhere else in the corpus, the same document included; every occurrence
    goes.  Null counts as empty.  A row without ``doc_id`` stays whole and is
    not compared.  Rows that repeat a ``doc_id`` must repeat its text.
    """
    ship_package(docs.sparkSession)
    anchors = stored(_anchors(docs), "anchors")
    common = anchors.groupBy("key").agg(F.count(F.lit(1)).alias("c")).where("c > 1").select("key")
    anchors = stored(anchors.join(common, "key"), "common-anchors")
    fragments = stored(anchors.groupBy("key", "frag").agg(
        (F.count(F.lit(1)) > 1).alias("often"), F.min(F.struct("doc_id", "lo", "n", "off")).alias("p"))
        .select("key", "frag", "often", "p.*"), "fragments")
    groups = (fragments.groupBy("key").agg(F.count(F.lit(1)).alias("c"), F.min("often").alias("all_often"))
              .where("c > 1 and not all_often").select("key", (F.col("c") > GROUP).alias("hot")))
    data = stored(_fragments(docs, fragments.join(groups, "key")), "fragment-bytes")
    known = fragments.where("often").select("key", "frag", F.expr(f"cast(array(struct(0 as a, n - 1 as b)) as {RUNS})").alias("runs"))
    found = _sorted_apart(data).unionByName(_counted_apart(data)).join(known, ["key", "frag"], "left_anti").where("size(runs) > 0")
    covered = (anchors.select("doc_id", "key", "frag", "lo").join(known.unionByName(found), ["key", "frag"])
               .select("doc_id", F.expr("transform(runs, r -> struct(lo + r.a as a, lo + r.b as b))").alias("runs"))
               .groupBy("doc_id").agg(F.flatten(F.collect_list("runs")).alias("runs")))

    def cut(batches):
        import pyarrow as pa

        for batch in batches:
            for some in slices(batch):
                rows = []
                for text, runs in zip(some.column(1).to_pylist(), some.column(2).to_pylist(), strict=True):
                    data, spans = (text or "").encode("utf-8", "replace"), []
                    for a, b in sorted((r["a"], r["b"] + LENGTH) for r in runs or ()):
                        if spans and a <= spans[-1][1]:
                            spans[-1][1] = max(b, spans[-1][1])
                        else:
                            spans.append([a, b])
                    edges = [0, *(x for s in spans for x in s), len(data)]
                    rows.append((len(data), sum(b - a for a, b in spans), len(spans),
                                 b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))))
                size, removed, spans, kept = zip(*rows, strict=True)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": some.column(0), "n_bytes": pa.array(size, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                    "n_spans": pa.array(spans, pa.int64()), "kept": pa.array(kept, pa.binary())})

    return (docs.select(F.col("doc_id").cast("long"), "text").join(covered, "doc_id", "left")
            .mapInArrow(cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"))


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """What repeated strings take from each row of the documents table, and a digest of the rest."""
    return remove_repeats(documents(spark, root)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
