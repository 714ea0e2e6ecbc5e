"""Pack documents, in order, into training sequences of bounded length.

Documents are laid end to end.  Dynamic programming picks where to cut the
stream, at document or sentence ends where possible, so that padding plus
penalties for cuts inside documents is smallest.  The best earlier cut within
reach is the head of a monotone queue, so each candidate costs constant time.
"""

from __future__ import annotations

from collections import deque

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.llm.frames import documents
from rosterline.llm.tokens import encoder, read_tokenizer, slices
from rosterline.session import ship_package

LENGTH = 2048
#: What a cut costs, in tokens of padding: at a sentence end, and elsewhere inside a document.
SENTENCE_CUT, INNER_CUT = 4, 24
#: Between cut candidates further apart than this, more are put at this distance.
STRIDE = 64
CHUNK_IDS = 2_000_000
SCHEMA = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


def choose_cuts(places: np.ndarray, penalties: np.ndarray, length: int = LENGTH) -> list[int]:
    """The cut places of least total padding plus penalty; the last place is always one.

    ``places`` ascend, and neighbours are at most ``length`` apart, the first from 0.
    """
    best, came = [0], [0]
    where = [0, *places.tolist()]
    queue = deque([(0, 0)])  # (cost + place, index), costs rising
    for j, penalty in enumerate(penalties.tolist(), 1):
        at = where[j]
        while at - where[queue[0][1]] > length:
            queue.popleft()
        value, i = queue[0]
        cost = value + length - at + penalty
        best.append(cost)
        came.append(i)
        value = cost + at
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j))
    cuts, j = [], len(places)
    while j:
        cuts.append(where[j])
        j = came[j]
    return cuts[::-1]


def cut_candidates(ids: np.ndarray, doc_ends: np.ndarray, ends_sentence: np.ndarray,
                   length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Places where the stream may be cut, and the penalty of each."""
    stride = min(STRIDE, length)
    cost = np.full(len(ids) + 1, -1, np.int16)
    cost[1:][ends_sentence[ids]] = SENTENCE_CUT
    cost[doc_ends] = 0
    cost[0] = 0
    known = np.flatnonzero(cost >= 0)
    gaps = np.diff(known)
    wide = np.flatnonzero(gaps > stride)
    if len(wide):
        more = np.concatenate([np.arange(known[k] + stride, known[k + 1], stride) for k in wide])
        cost[more] = INNER_CUT
    places = np.flatnonzero(cost >= 0)[1:]
    return places, cost[places]


def sentence_ends(definition: str) -> np.ndarray:
    """For each token id, whether its text ends a sentence or a line."""
    tokenizer = encoder(definition).tokenizer
    ends = np.zeros(max(tokenizer.get_vocab().values()) + 1, bool)
    for token, number in tokenizer.get_vocab().items():
        ends[number] = token[-1] in ".!?\nĊ"  # the last is how byte-level vocabularies write a line break
    return ends


def pack(docs: DataFrame, definition: str, end_id: int, length: int = LENGTH) -> DataFrame:
    """Pieces of documents with their place in sequences of at most ``length`` ids.

    Each document is its text's ids and ``end_id``; each id lies in one piece.
    ``offset`` counts from 0 in a sequence without gaps.  A null or empty text
    is its end id alone.  Rows are taken in ``doc_id`` order, a null one first.
    """
    ship_package(docs.sparkSession)
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches):
        import pyarrow as pa

        first, names, texts, size = TaskContext.get().partitionId() << 40, [], [], 0
        ends_sentence = sentence_ends(definition)

        def packed():
            nonlocal first
            data = b"".join(texts)
            ends = np.cumsum([len(t) // 4 for t in texts])
            ids = np.minimum(np.frombuffer(data, "<u4"), len(ends_sentence) - 1)
            cuts = np.array(choose_cuts(*cut_candidates(ids, ends, ends_sentence, length), length))
            stops = np.union1d(ends, cuts)
            begins = np.concatenate([[0], stops[:-1]])
            doc, seq = np.searchsorted(ends, begins, side="right"), np.searchsorted(cuts, begins, side="right")
            doc_begins, seq_begins = np.concatenate([[0], ends[:-1]]), np.concatenate([[0], cuts[:-1]])
            held = pa.array(names, pa.int64())
            for at in range(0, len(stops), 5000):
                part = slice(at, at + 5000)
                b, s, d, q = begins[part], stops[part], doc[part], seq[part]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": held.take(pa.array(d)), "start": pa.array(b - doc_begins[d], pa.int64()),
                    "length": pa.array(s - b, pa.int64()),
                    "ids": pa.array([data[4 * x:4 * y] for x, y in zip(b.tolist(), s.tolist())], pa.binary()),
                    "doc_tokens": pa.array(ends[d] - doc_begins[d], pa.int64()),
                    "sequence_id": pa.array(first + q, pa.int64()), "offset": pa.array(b - seq_begins[q], pa.int64())})
            first += len(cuts)

        for batch in batches:
            for some in slices(batch):
                new = [x + end for x in encoder(definition).encode(some.column(1).to_pylist())]
                names += some.column(0).to_pylist()
                texts, size = texts + new, size + sum(map(len, new)) // 4
                if size >= CHUNK_IDS:
                    yield from packed()
                    names, texts, size = [], [], 0
        if texts:
            yield from packed()

    return (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
            .mapInArrow(pieces, SCHEMA))


def packed_documents(spark: SparkSession, root: str, tokenizer: str = "byte_bpe_50k.json", end_id: int = 1,
                     folder: str | None = None) -> DataFrame:
    """The documents table packed into sequences, with a check-sum of each piece."""
    return pack(documents(spark, root), read_tokenizer(tokenizer, folder), end_id).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
