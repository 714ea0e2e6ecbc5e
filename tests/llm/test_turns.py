"""Conversation repair against the cheapest of all edit sequences."""

import random
import re
from hashlib import sha256

import pytest

from rosterline.llm import turns

BLANKS = " \t\n\x0b\x0c\r"


def plain_report(rows):
    """The report of one conversation by trying every edit of every turn, cheapest first."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows),
                  key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    faults, seen = [], set()
    for _, role, text in rows:
        left = text.strip(BLANKS)
        faults.append("blank" if not left else "duplicate" if (role, text) in seen else "truncated" if left[-1] not in ".!?" else "")
        seen.add((role, text))
    numbers = [t for t, *_ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    initials = [r[:1] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))

    best = {}  # for each number of turns done and roles left so far (as far as they matter): cost, audit, lines

    def offer(table, roles, cost, audit, lines):
        if re.fullmatch("(s?(ua)*u?)?", roles):
            key = roles[:1] * (roles == "s") or str(len(roles.lstrip("s")) % 2) + "s" * (roles == "")
            if key not in table or (cost, audit) < table[key][:2]:
                table[key] = (cost, audit, lines, roles)
                return True
        return False

    def with_inserts(table):
        for _ in range(3):
            for cost, audit, lines, roles in list(table.values()):
                for word in ("user", "assistant"):
                    offer(table, roles + word[0], cost + 3, audit + "I", [*lines, f"{word}:"])

    offer(best, "", 0, "", [])
    for (_, role, text), wrong in zip(rows, faults):
        with_inserts(best)
        table, extra = {}, 3 * (wrong == "truncated")
        for cost, audit, lines, roles in best.values():
            offer(table, roles, cost + 4, audit + "D", lines)
            if wrong in ("", "truncated"):
                offer(table, roles + (role[:1] or "?"), cost + extra, audit + "K", [*lines, f"{role}:{text}"])
                for word in ("user", "assistant"):
                    offer(table, roles + word[0], cost + 3 + extra, audit + "R", [*lines, f"{word}:{text}"])
        best = table
    with_inserts(best)
    cost, audit, lines, _ = min(v for v in best.values() if re.fullmatch("(s?(ua)+)?", v[3]))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit,
            sha256("\n".join(lines).encode()).hexdigest()), lines


def made_up_conversations():
    """Made-up chats with every kind of damage."""
    rng = random.Random(8)
    talks = {}
    for i in range(300):
        roles = rng.choice([["user", "assistant"], ["user", "assistant"], ["system", "user", "tool", "assistant", None, ""]])
        talks[i] = [(rng.choice([None, k, k, k, k + 1, k * 2]), roles[k % 2] if len(roles) == 2 and rng.random() < 0.8 else rng.choice(roles),
                     rng.choice(["Yes.", "No!", "So", "", None, f"Is {k} it? ", f"{k}.\n", f"{k},", f"{k}!"])) for k in range(rng.randint(1, 14))]
    return talks


@pytest.mark.parametrize("block", [3, 500])
def test_repairs_are_the_cheapest(monkeypatch, block):
    monkeypatch.setattr(turns, "BLOCK", block)
    for talk in made_up_conversations().values():
        ordered = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in talk),
                         key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
        seen, rows = set(), []
        for t, r, x in ordered:
            rows.append((1, t, r, x, (r, x) in seen))
            seen.add((r, x))
        assert turns.reported(1, iter(rows)) == (1, *plain_report(talk)[0])


def test_reports_and_turns_of_a_table(spark):
    talks = made_up_conversations()
    talks[None] = talks.pop(7)
    rows = [(c, t, r, x, 0, "m") for c, talk in talks.items() for t, r, x in talk]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, plan int, repeated string").repartition(4)
    lost = spark.createDataFrame([(c,) for c in [*talks, 9999, 9999]], "conv_id long")
    want = {c: plain_report(talk) for c, talk in talks.items()}
    got = {r[0]: tuple(r[1:]) for r in turns.repair_reports(table, lost).collect()}
    assert got == {c: w[0] for c, w in want.items()} | {9999: (0, 0, 0, 0, 0, 0, "", sha256(b"").hexdigest())}
    left = {}
    for r in sorted(turns.repaired_turns(table).collect(), key=lambda r: r.position):
        left.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert left == {c: w[1] for c, w in want.items() if w[1]}


def test_a_long_conversation_and_an_empty_table(spark):
    n = 20_000
    roles = ["user", "assistant"]
    talk = [(1, k, roles[k % 2], f"{k} " * 20 + ".") for k in range(n) if k != 777] + [(1, 5, "user", "word " * 400_000)]
    report, = turns.repair_reports(spark.createDataFrame(talk, "conv_id long, turn long, role string, text string")).collect()
    assert (report.gaps, report.truncated, len(report.audit)) == (1, 1, n + 1) and report.cost == 7
    assert turns.repair_reports(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
