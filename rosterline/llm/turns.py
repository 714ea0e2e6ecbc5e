"""Repair the structure of conversations: whose turn it is, lost, empty, repeated and cut-off turns.

A sound conversation may open with the system, and then user and assistant
alternate, the assistant last.  A repair keeps, deletes or reassigns each turn
and inserts missing ones.  The cheapest repair is a lightest derivation: an item
says which role spoke last after the first turns, edits derive items from
items, and each derivation weighs its cost and, among equals, the edits made, in
their alphabetical order.  No edit makes a derivation lighter, so items leave
the agenda in final order, until the whole conversation is derived.

A long conversation is repaired in blocks.  A block starts from the items that
the one before has derived, so only one block of turns is held at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import groupby, islice
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterline.session import ship_package

BLANKS = " \t\n\x0b\x0c\r"
#: What each edit costs; a turn that is cut off costs DOUBT more unless it is deleted.
DELETE, REASSIGN, INSERT, DOUBT = 4, 3, 3, 3
#: The item after which each role may speak, and what is then derived.
KEPT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}
COMPLETE = ("", "a")
LEGAL = {"su", "ua", "au"}
#: Turns repaired at once.
BLOCK = 500
REPORT = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
          "audit string, repaired_sha256 string")
TURNS = "conv_id bigint, position bigint, edit string, role string, text string"


class Turn(NamedTuple):
    """A turn with its fault: "blank", "duplicate", "truncated" or none."""

    role: str
    text: str
    fault: str


class Repair(NamedTuple):
    """The lightest derivation of an item: its cost, the repair it goes on from, and the edits since."""

    cost: int
    before: int
    edits: str


def fault(text: str, repeated: bool) -> str:
    """The first fault of a turn."""
    visible = text.rstrip(BLANKS)
    return "blank" if not visible else "duplicate" if repeated else "" if visible[-1] in ".!?" else "truncated"


def due(last: str) -> str:
    """The role that speaks after ``last``."""
    return "assistant" if last == "u" else "user"


def lightest(turns: list[Turn], start: dict[str, tuple[int, int]], complete: bool) -> dict[str, Repair]:
    """The lightest repair of ``turns`` for each role that may have spoken last.

    ``start`` gives cost and number of the repair that has led to each item so
    far; numbers follow the order of their edits.  With ``complete`` the
    conversation ends here, and only its lightest repair is returned.
    """
    agenda = [(cost, before, "", 0, last) for last, (cost, before) in start.items()]
    heapify(agenda)
    final, found = set(), {}
    while agenda:
        cost, before, edits, at, last = heappop(agenda)
        if (at, last) in final:
            continue
        final.add((at, last))
        if at == len(turns):
            if not complete:
                found[last] = Repair(cost, before, edits)
                continue
            if last in COMPLETE:
                return {last: Repair(cost, before, edits)}
        else:
            role, _, wrong = turns[at]
            heappush(agenda, (cost + DELETE, before, edits + "D", at + 1, last))
            if wrong in ("", "truncated"):
                doubt = DOUBT if wrong else 0
                heappush(agenda, (cost + REASSIGN + doubt, before, edits + "R", at + 1, due(last)[0]))
                kept = KEPT.get((last, role[:1]))
                if kept:
                    heappush(agenda, (cost + doubt, before, edits + "K", at + 1, kept))
        heappush(agenda, (cost + INSERT, before, edits + "I", at, due(last)[0]))
    return found


def edited(turns: Iterable[Turn], edits: str, last: str) -> Iterator[tuple[str, str, str]]:
    """(edit, role, text) of the turns that ``edits`` leave, where ``last`` spoke before."""
    turns = iter(turns)
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(turns)[:2]
        if edit != "D":
            role = role if edit == "K" else due(last)
            last = role[0]
            yield edit, role, text


def repair(turns: Iterator[Turn]) -> tuple[int, str, str]:
    """Cost, edits and digest of the lightest repair of a whole conversation."""
    from hashlib import sha256

    # For each item: cost, place among the edits of the others, edits by block, and the digest of what they leave.
    reached = {"": (0, 0, None, sha256(), True)}
    block = list(islice(turns, BLOCK))
    while True:
        following = list(islice(turns, BLOCK)) if len(block) == BLOCK else []
        origin = {place: last for last, (_, place, *_) in reached.items()}
        found = lightest(block, {last: (cost, place) for last, (cost, place, *_) in reached.items()}, not following)
        order = sorted(found, key=lambda last: found[last][1:])
        now = {}
        for last, (cost, before, edits) in found.items():
            _, _, earlier, digest, empty = reached[origin[before]]
            digest = digest.copy()
            for _, role, text in edited(block, edits, origin[before]):
                digest.update(f"{'' if empty else chr(10)}{role}:{text}".encode())
                empty = False
            now[last] = cost, order.index(last), (earlier, edits), digest, empty
        reached, block = now, following
        if not following:
            break
    (cost, _, path, digest, _), = reached.values()
    parts = []
    while path:
        path, edits = path
        parts.append(edits)
    return cost, "".join(reversed(parts)), digest.hexdigest()


def ordered(conversations: DataFrame) -> DataFrame:
    """conv_id, turn, role, text and repeated, with the turns of a conversation in a row and in order.

    A null role or text counts as one space.  Turns without a number come
    first; equal numbers go by role, then text.
    """
    text = [F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    return (conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *text).repartition("conv_id")
            .withColumn("repeated", seen > 1).sortWithinPartitions("conv_id", "turn", "role", "text"))


def rows(batches) -> Iterator[tuple]:
    """The rows of Arrow batches, some at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            yield from zip(*(c.to_pylist() for c in batch.slice(at, 1000).columns), strict=True)


def arrow(rows: list[tuple], schema: str):
    """An Arrow batch of ``rows``, whose ``schema`` has strings and long integers."""
    import pyarrow as pa

    names, types = zip(*(c.split() for c in schema.split(", ")), strict=True)
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, pa.string() if t == "string" else pa.int64()) for c, t in zip(columns, types, strict=True)], names)


def reported(conv_id: int | None, own: Iterator[tuple]) -> tuple:
    """The report of one conversation, whose rows are read once and in order."""
    counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
    numbers = []  # the first turn number, the last one so far, and how many there are

    def checked():
        before = None
        for _, turn, role, text, repeated in own:
            if turn is not None and (not numbers or turn != numbers[1]):
                numbers[:] = (numbers[0], turn, numbers[2] + 1) if numbers else (turn, turn, 1)
            wrong = fault(text, repeated)
            if wrong:
                counts[wrong] += 1
            if before is not None and before + role[:1] not in LEGAL:
                counts["illegal"] += 1
            before = role[:1]
            yield Turn(role, text, wrong)

    repaired = repair(checked())
    gaps = numbers[1] - numbers[0] + 1 - numbers[2] if numbers else 0
    return conv_id, gaps, *counts.values(), *repaired


def repair_reports(conversations: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """For each conversation its faults and its cheapest repair.

    gaps counts missing turn numbers between the first and the last; blank,
    duplicate and truncated count turns by their first fault; illegal counts
    neighbouring turns whose roles may not follow each other.  audit holds the
    initial of each edit (keep, reassign, delete, insert), and repaired_sha256
    the digest of the repaired ``role:text`` lines.

    ``expected`` lists conversations (conv_id) to report even if all their turns
    are lost; they get zeros, no edits and the digest of nothing.  Turns without
    a conv_id form one conversation.  An empty table gives an empty result.

    The turns of one conversation are hashed in order, so they pass one task,
    but as a stream: it holds one block of them.
    """
    ship_package(conversations.sparkSession)

    def report(batches):
        some = (reported(conv_id, own) for conv_id, own in groupby(rows(batches), lambda row: row[0]))
        while batch := list(islice(some, 1000)):
            yield arrow(batch, REPORT)

    found = ordered(conversations).mapInArrow(report, REPORT)
    if expected is None:
        return found
    ids = expected.select(F.col("conv_id").cast("long").alias("id")).distinct()
    nothing = dict.fromkeys(found.columns[1:7], F.lit(0)) | {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(""), 256)}
    return (ids.join(found, F.col("id").eqNullSafe(F.col("conv_id")), "left")
            .select(F.col("id").alias("conv_id"), *(F.coalesce(c, value).alias(c) for c, value in nothing.items())))


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, position (from 0), edit (K, R or I), role and text of each turn.

    Edits, order and odd rows are those of :func:`repair_reports`; a
    conversation of which nothing is left has no rows.
    """
    plans = repair_reports(conversations).selectExpr("conv_id", "CAST(NULL AS bigint) AS turn", "'' AS role", "audit AS text", "true AS plan")
    turns = ordered(conversations).drop("repeated").selectExpr("*", "false AS plan")

    def edit(batches):
        def left():
            for conv_id, own in groupby(rows(batches), lambda row: row[0]):
                plan = next(own)[3]
                turns = (Turn(role, text, "") for _, _, role, text, _ in own)
                yield from ((conv_id, at, *turn) for at, turn in enumerate(edited(turns, plan, "")))

        some = left()
        while batch := list(islice(some, 1000)):
            yield arrow(batch, TURNS)

    return (plans.unionByName(turns).repartition("conv_id").sortWithinPartitions("conv_id", F.desc("plan"), "turn", "role", "text")
            .mapInArrow(edit, TURNS))
