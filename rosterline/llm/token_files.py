"""Binary token files: concatenated ids with Elias-Fano encoded document boundaries.

Documents are range-partitioned and sorted by ``doc_id``.  A block holds the
ids of consecutive documents in one array; where each document begins is a
non-decreasing sequence, kept as low bits in a packed array and high bits in
unary.  Looking up the i-th boundary selects the i-th set bit, starting from
a sample of every 256th.  Blocks are rows of a Parquet table, so a lost task
leaves no half-written file.
"""

from __future__ import annotations

import struct

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterline.llm.frames import broadcast_if_small, documents
from rosterline.llm.tokens import encoder, read_tokenizer, slices
from rosterline.session import fresh_location, ship_package

BLOCK_IDS = 4_000_000
BLOCK_DOCS = 50_000
SAMPLE = 256
HEAD = struct.Struct("<4sBBxxQQ")
BLOCK_SCHEMA = "part int, block int, n_ids bigint, doc_ids array<bigint>, payload binary"


class Boundaries:
    """A non-decreasing integer sequence in about two bits plus log2(range / length) bits per value."""

    def __init__(self, low_bits: int, low: np.ndarray, high: np.ndarray, n: int):
        self.low_bits, self.low, self.high, self.n = low_bits, low, high, n
        ones = np.cumsum(np.bitwise_count(high), dtype=np.int64)
        # For every 256th set bit, the byte that holds it and the set bits before that byte.
        self.sample = np.searchsorted(ones, np.arange(0, n, SAMPLE), side="right")
        self.before = np.where(self.sample > 0, ones[self.sample - 1], 0) if n else ones[:0]

    @classmethod
    def encode(cls, values: np.ndarray) -> Boundaries:
        n = len(values)
        low_bits = max(0, int(values[-1] // n).bit_length() - 1)
        low = np.packbits((values[:, None] >> np.arange(low_bits)) & 1, bitorder="little")
        bits = np.zeros(int(values[-1] >> low_bits) + n, np.uint8)
        bits[(values >> low_bits) + np.arange(n)] = 1
        return cls(low_bits, low, np.packbits(bits, bitorder="little"), n)

    def select(self, i: int) -> int:
        """The i-th value, reading a few bytes near its sample."""
        byte, seen = int(self.sample[i // SAMPLE]), int(self.before[i // SAMPLE])
        while seen + (count := int(self.high[byte]).bit_count()) <= i:
            seen, byte = seen + count, byte + 1
        bits = np.flatnonzero(np.unpackbits(self.high[byte:byte + 1], bitorder="little"))
        at = i * self.low_bits
        chunk = int.from_bytes(self.low[at // 8:(at + self.low_bits + 7) // 8].tobytes(), "little")
        low = chunk >> at % 8 & (1 << self.low_bits) - 1
        return (byte * 8 + int(bits[i - seen]) - i << self.low_bits) + low

    def all(self) -> np.ndarray:
        """Every value at once."""
        high = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[:self.n] - np.arange(self.n)
        low = np.unpackbits(self.low, bitorder="little", count=self.n * self.low_bits).reshape(self.n, self.low_bits)
        return (high << self.low_bits) + low.astype(np.int64) @ (1 << np.arange(self.low_bits))


def encode_block(ids: list[bytes]) -> bytes:
    """One block: head, boundaries, then all ids in 2 bytes each where they fit, else 4."""
    ends = np.cumsum([0] + [len(x) // 4 for x in ids], dtype=np.int64)
    flat = np.frombuffer(b"".join(ids), "<u4")
    width = 2 if not len(flat) or flat.max() < 1 << 16 else 4
    marks = Boundaries.encode(ends)
    return b"".join([HEAD.pack(b"EFT1", width, marks.low_bits, len(ends), len(marks.high)),
                     marks.low.tobytes(), marks.high.tobytes(), flat.astype(f"<u{width}").tobytes()])


def open_block(payload: bytes) -> tuple[Boundaries, np.ndarray]:
    """The boundaries and the id array of a block; document i has ids[select(i):select(i + 1)]."""
    magic, width, low_bits, n, high_bytes = HEAD.unpack_from(payload)
    if magic != b"EFT1":
        raise ValueError("not a token block")
    low_bytes = (n * low_bits + 7) // 8
    low = np.frombuffer(payload, np.uint8, low_bytes, HEAD.size)
    high = np.frombuffer(payload, np.uint8, high_bytes, HEAD.size + low_bytes)
    return Boundaries(low_bits, low, high, n), np.frombuffer(payload, f"<u{width}", -1, HEAD.size + low_bytes + high_bytes)


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int) -> None:
    """Encode every text, append ``end_id`` to each, and write the blocks to ``path`` in ascending ``doc_id`` order.

    Null and empty texts hold the end id alone.  Rows without ``doc_id`` come
    first; rows that share one stay next to each other.
    """
    ship_package(docs.sparkSession)
    end = np.array([end_id], "<u4").tobytes()

    def blocks(batches):
        import pyarrow as pa

        part, number, names, ids, size = TaskContext.get().partitionId(), 0, [], [], 0

        def row():
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "block": pa.array([number], pa.int32()),
                "n_ids": pa.array([size], pa.int64()), "doc_ids": pa.array([names], pa.list_(pa.int64())),
                "payload": pa.array([encode_block(ids)], pa.binary())})

        for batch in batches:
            for some in slices(batch):
                names += some.column(0).to_pylist()
                new = [x + end for x in encoder(definition).encode(some.column(1).to_pylist())]
                ids, size = ids + new, size + sum(map(len, new)) // 4
                if size >= BLOCK_IDS or len(ids) >= BLOCK_DOCS:
                    yield row()
                    number, names, ids, size = number + 1, [], [], 0
        if ids:
            yield row()

    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids (little-endian unsigned 32-bit)."""
    ship_package(spark)
    files = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # One narrow row per block of some million ids: small enough to number in one place.
    starts = files.select("part", "block", (F.sum("n_ids").over(Window.orderBy("part", "block")) - F.col("n_ids")).alias("first"))

    def rows(batches):
        import pyarrow as pa

        for batch in batches:
            for block in batch.to_pylist():
                marks, ids = open_block(block["payload"])
                for at in range(0, len(block["doc_ids"]), 2000):
                    some = range(at, min(at + 2000, len(block["doc_ids"])))
                    cuts = [marks.select(i) for i in [*some, some[-1] + 1]]
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(block["doc_ids"][at:at + 2000], pa.int64()),
                        "start": pa.array([block["first"] + c for c in cuts[:-1]], pa.int64()),
                        "n_tokens": pa.array(np.diff(cuts), pa.int64()),
                        "ids": pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())})

    return (files.join(broadcast_if_small(starts, 1_000_000), ["part", "block"]).select("first", "doc_ids", "payload")
            .mapInArrow(rows, "doc_id bigint, start bigint, n_tokens bigint, ids binary"))


def token_digests(spark: SparkSession, root: str, tokenizer: str = "word_bpe_49k.json", end_id: int = 2,
                  folder: str | None = None) -> DataFrame:
    """Write the documents table as token files, read them back, and check-sum each document's ids."""
    path = fresh_location(spark, "token-files")
    write_token_files(documents(spark, root), path, read_tokenizer(tokenizer, folder), end_id)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
