"""Grade texts by how well a language model trained on trusted texts predicts them.

The model predicts each character from the four before it: interpolated
modified Kneser-Ney over sequences of five characters, counted over all trusted
texts.  Tasks count their own texts, and the counts are summed and discounted
in shards.  The alphabet bounds the three lowest orders at 2,097,152
probabilities (8 MB); the two highest grow with the trusted texts.

Documents meet the two highest orders in shards.  All that is needed to predict
a character depends on the two before it, so a shard holds some of those pairs
and has a bounded size.  Shards are files in the shared folder, which
tasks read, while documents stay where they are, and the parts of each
document's sum are added up.  A document is rejected when its perplexity lies
above a high quantile of trusted texts that the model has not seen.  The more of
them its language has, the more that language's own quantile counts against the
one of all languages.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterline.llm.frames import broadcast_if_small, documents, stored
from rosterline.llm.tokens import forget_words, slices
from rosterline.session import fresh_location, ship_package

ORDER, DENSE = 5, 3
#: Texts taken apart at once; each character takes some 60 bytes meanwhile.
TEXTS = 250
BITS = 7
SYMBOLS = 1 << BITS
PAIRS = SYMBOLS ** 2
#: Sequences per shard (about 20 bytes each); one pair more can add at most 128 to the power of 3.
SHARD = 4_000_000
#: Of the unseen trusted texts of a language, the share whose perplexity a document may have at most.
QUANTILE = 0.995
#: What is added to that perplexity, as a share of it, if hardly any text sets it, since the highest of few is no firm bound.
MARGIN = 0.1
#: One in so many trusted texts is kept from the model and sets the threshold.
HELD_OUT = 5
#: With so many such texts, half of the margin is left, and a language's own quantile has half of the weight.
HALF_TEXTS = 200


def symbols(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as symbols, each after four line breaks, and the end of each.

    ASCII characters stand for themselves; other UTF-8 bytes share the 32
    places of the control characters.
    """
    data = [b"\n" * (ORDER - 1) + (t or "").encode("utf-8", "replace") for t in texts]
    flat = np.frombuffer(b"".join(data), np.uint8)
    return np.where(flat < SYMBOLS, flat, flat & 31), np.cumsum([len(d) for d in data])


def sequences(flat: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sequence that ends at each character of the texts, as one number, and the text that holds it."""
    grams = np.zeros(len(flat) - ORDER + 1, np.int64)
    for k in range(ORDER):
        grams = grams << BITS | flat[k:len(flat) - ORDER + 1 + k]
    size = np.diff(ends, prepend=0) - ORDER + 1
    text = np.repeat(np.arange(len(ends)), size)
    return grams[np.arange(len(text)) + text * (ORDER - 1)], text


def count_sequences(docs: DataFrame) -> DataFrame:
    """(gram, n) over all texts of ``docs``."""
    ship_package(docs.sparkSession)

    def count(batches):
        import pyarrow as pa

        forget_words()
        for batch in batches:
            for some in slices(batch, TEXTS):
                codes, seen = pd.factorize(sequences(*symbols(some.column(0).to_pylist()))[0])
                yield pa.RecordBatch.from_pydict({"gram": pa.array(seen, pa.int64()), "n": pa.array(np.bincount(codes, minlength=len(seen)), pa.int64())})

    return docs.select("text").mapInArrow(count, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))


def shorter(counts: DataFrame, order: int) -> DataFrame:
    """Sequences of ``order`` characters, counted by the different characters before them."""
    return counts.groupBy(F.col("gram").bitwiseAND((1 << BITS * order) - 1).alias("gram")).agg(F.count(F.lit(1)).alias("n"))


def discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and more, from how many sequences occur 1 to 4 times."""
    n1, n2, n3, n4 = (max(int(n or 0), 1) for n in (n1, n2, n3, n4))
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0, .1, .1, .1], [0, 1, 2, 3])


def discounted(counts: DataFrame) -> DataFrame:
    """gram, share (its discounted probability) and spread (what its context leaves to the shorter sequences)."""
    off = discounts(*counts.agg(*[F.count_if(F.col("n") == k) for k in (1, 2, 3, 4)]).first()).tolist()
    cut: Column = F.when(F.col("n") == 1, off[1]).when(F.col("n") == 2, off[2]).otherwise(off[3])
    context = Window.partitionBy(F.shiftright("gram", BITS))  # at most 128 rows
    return counts.select("gram", ((F.col("n") - cut) / F.sum("n").over(context)).cast("float").alias("share"),
                         (F.sum(cut).over(context) / F.sum("n").over(context)).cast("float").alias("spread"))


def dense_probabilities(grams: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Probability of the last symbol of every sequence of three, given the two before it."""
    three = np.zeros(SYMBOLS ** DENSE, np.int64)
    three[grams] = n
    three = three.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    two = (three > 0).sum(0)  # lower orders count in how many contexts a sequence occurs
    below = np.full(SYMBOLS, 1 / SYMBOLS)
    for counts in ((two > 0).sum(0), two, three):
        cut = discounts(*[(counts == k).sum() for k in (1, 2, 3, 4)])[np.minimum(counts, 3)]
        total = counts.sum(-1, keepdims=True)
        below = (counts - cut) / np.maximum(total, 1) + np.where(total > 0, cut.sum(-1, keepdims=True) / np.maximum(total, 1), 1) * below
    return below.astype(np.float32).ravel()


def dense_table(counts: DataFrame) -> np.ndarray:
    """:func:`dense_probabilities` of (gram, n), made by a task, since the driver need not hold what they come from.

    The alphabet bounds both sides.
    """
    def make(batches):
        import pyarrow as pa

        columns = [[c.to_numpy() for c in b.columns] for b in batches]
        grams, n = (np.concatenate([np.zeros(0, np.int64), *side]) for side in (zip(*columns, strict=True) if columns else ((), ())))
        yield pa.RecordBatch.from_pydict({"table": pa.array([dense_probabilities(grams, n).tobytes()], pa.binary())})

    made = counts.select("gram", "n").repartition(1).mapInArrow(make, "table binary").first()
    return np.frombuffer(made[0], np.float32) if made else dense_probabilities(np.zeros(0, np.int64), np.zeros(0, np.int64))


def train(trusted: DataFrame) -> tuple[np.ndarray, DataFrame]:
    """The probabilities of the low orders, and a table (size, pair, gram, share, spread) of the high ones."""
    five = stored(count_sequences(trusted), "sequences-of-five")
    four = stored(shorter(five, 4), "sequences-of-four")
    high = reduce(DataFrame.unionAll, [discounted(c).withColumn("size", F.lit(k)) for k, c in ((5, five), (4, four))])
    pair = F.shiftright("gram", BITS).bitwiseAND(PAIRS - 1).cast("int")
    return (dense_table(shorter(four, DENSE)),
            stored(high.select("size", pair.alias("pair"), "gram", "share", "spread"), "language-model"))


class Lookup:
    """Values by key; ``default`` for any other."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, default: float):
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.values = np.append(values[order], np.float32(default))
        self.default = np.float32(default)

    def __getitem__(self, wanted: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.keys, wanted)
        return np.where(self.keys[at] == wanted, self.values[at], self.default)


def open_shard(rows: pd.DataFrame) -> list[tuple[int, Lookup, Lookup]]:
    """For sequences of four and of five: their shares, and the spread of each context."""
    out = []
    for size in range(DENSE + 1, ORDER + 1):
        own = rows[rows["size"] == size]
        grams = own["gram"].to_numpy(np.int64)
        contexts, first = np.unique(grams >> BITS, return_index=True)
        out.append((size, Lookup(grams, own["share"].to_numpy(np.float32), 0), Lookup(contexts, own["spread"].to_numpy(np.float32)[first], 1)))
    return out


def shard_bounds(model: DataFrame) -> list[tuple[int, int]]:
    """Ranges of pairs, the end exclusive, that cover all pairs and hold about SHARD sequences each."""
    sizes = np.zeros(PAIRS, np.int64)
    for r in model.groupBy("pair").count().collect():  # at most 16,384 rows
        sizes[r["pair"]] = r["count"]
    cuts = [0, *(np.flatnonzero(np.diff(np.cumsum(sizes) // SHARD)) + 1).tolist(), PAIRS]
    return list(zip(cuts, cuts[1:]))


def write_shards(model: DataFrame, bounds: list[tuple[int, int]]) -> str:
    """Write the sequences of each range of pairs to a folder of its own, and return the folder that holds these."""
    path = fresh_location(model.sparkSession, "model-shards")
    number = F.size(F.filter(F.array(*[F.lit(end) for _, end in bounds]), lambda end: end <= F.col("pair")))
    (model.select(number.alias("shard"), "size", "gram", "share", "spread").repartition(len(bounds), "shard")
     .sortWithinPartitions("shard", "size", "gram").write.partitionBy("shard").parquet(path))
    return path


def read_shard(path: str, number: int) -> list[tuple[int, Lookup, Lookup]]:
    """:func:`open_shard` of what :func:`write_shards` has written for one range; one without sequences has no folder."""
    from pyarrow import parquet
    from pyarrow.fs import FileSelector, FileSystem

    store, folder = FileSystem.from_uri(f"{path}/shard={number}")
    files = [f.path for f in store.get_file_info(FileSelector(folder, allow_not_found=True)) if f.path.endswith(".parquet")]
    empty = pd.DataFrame({"size": np.zeros(0, np.int32), "gram": np.zeros(0, np.int64), "share": np.zeros(0, np.float32), "spread": np.zeros(0, np.float32)})
    return open_shard(pd.concat([parquet.ParquetFile(store.open_input_file(f)).read().to_pandas() for f in files]) if files else empty)


def perplexities(docs: DataFrame, low: np.ndarray, model: DataFrame) -> DataFrame:
    """doc_id, lang and perplexity per character, for every row; null for null and empty texts."""
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), "text")

    dense_shared, bounds = spark.sparkContext.broadcast(low), shard_bounds(model)
    path = write_shards(model, bounds)

    def part(number: int, first: int, end: int) -> DataFrame:
        """Each row's sum over the characters whose two predecessors lie in one shard."""
        def measure(batches):
            import pyarrow as pa

            forget_words()
            dense, high = dense_shared.value, read_shard(path, number)
            for batch in batches:
                for some in slices(batch, TEXTS):
                    texts = some.column(2).to_pylist()
                    grams, text = sequences(*symbols(texts))
                    size = np.bincount(text, minlength=len(texts))
                    pair = grams >> BITS & PAIRS - 1
                    own = (pair >= first) & (pair < end)
                    codes, seen = pd.factorize(grams[own])
                    p = dense[seen & (1 << BITS * DENSE) - 1]
                    for order, shares, spreads in high:
                        gram = seen & (1 << BITS * order) - 1
                        p = shares[gram] + spreads[gram >> BITS] * p
                    logs = np.bincount(text[own], np.log(p)[codes], len(texts))
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": some.column(0), "lang": some.column(1), "mark": some.column(3),
                        "size": pa.array(size, pa.int64()), "logs": pa.array(logs, pa.float64())})

        return docs.withColumn("mark", F.xxhash64("text")).mapInArrow(measure, "doc_id bigint, lang string, mark bigint, size bigint, logs double")

    parts = [stored(part(k, *ends), "perplexity-parts") for k, ends in enumerate(bounds)]
    # Repeated rows have equal sums, so they are added up together and then counted out again.
    sums = (reduce(DataFrame.unionAll, parts).groupBy("doc_id", "lang", "mark", "size")
            .agg(F.sum("logs").alias("logs"), (F.count(F.lit(1)) / len(parts)).cast("int").alias("rows")))
    return sums.select("doc_id", "lang", F.when(F.col("size") > 0, F.exp(-F.col("logs") / F.col("rows") / F.col("size"))).alias("perplexity"),
                       F.explode(F.sequence(F.lit(1), "rows")).alias("copy")).drop("copy")


def grade(docs: DataFrame, trusted_ids: DataFrame, quantile: float = QUANTILE) -> DataFrame:
    """doc_id, lang, perplexity, threshold of the language, and kept.

    ``trusted_ids`` holds the doc_id of trusted texts; four fifths train the
    model and the others set the thresholds.  Null and empty texts say nothing
    and are rejected.  Without any trusted text nothing else is rejected.
    """
    held = F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT)) == 0
    ids = trusted_ids.select(F.col("doc_id").cast("long")).distinct()
    seen, unseen = (broadcast_if_small(ids.where(c), 2_000_000) for c in (~held, held))
    scored = stored(perplexities(docs, *train(docs.join(seen, "doc_id", "left_semi"))), "perplexities")
    known = scored.join(unseen, "doc_id", "left_semi").where("perplexity is not null")
    # Squared, since such a quantile of few texts is only their maximum.
    weight = F.pow(F.count(F.lit(1)), 2) / (F.pow(F.count(F.lit(1)), 2) + HALF_TEXTS ** 2)
    at = F.percentile_approx("perplexity", quantile, 10_000) * (1 + MARGIN * (1 - weight))
    overall = known.agg(F.coalesce(at, F.lit(float("inf")))).first()[0]
    by_lang = known.groupBy(F.col("lang").alias("of_lang")).agg((F.pow(at, weight) * F.pow(F.lit(overall), 1 - weight)).alias("own"))
    by_lang = broadcast_if_small(by_lang, 100_000)
    return (scored.join(by_lang, F.col("lang").eqNullSafe(F.col("of_lang")), "left")
            .withColumn("threshold", F.coalesce("own", F.lit(overall)))
            .select("doc_id", "lang", "perplexity", "threshold",
                    F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(False)).alias("kept")))


def drop_low_quality(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """``docs`` without the documents that :func:`grade` rejects."""
    return docs.join(grade(docs, trusted_ids).where("not kept").select("doc_id"), "doc_id", "left_anti")


def trusted(spark: SparkSession, root: str) -> DataFrame:
    """The documents labelled as good."""
    return spark.read.parquet(f"{root.rstrip('/')}/labels.parquet").where("quality = 1").select("doc_id")


def quality_grades(spark: SparkSession, root: str) -> DataFrame:
    """Perplexity and verdict for every row of the documents table."""
    return grade(documents(spark, root), trusted(spark, root))
