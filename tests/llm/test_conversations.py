"""Conversation repair against a search over all edits.  All chat turns here are made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from wxverify.llm import conversations

TEXTS = ["Hello.", "How are you?", "Fine", "", " \n", "Go on!", "So it is. ", None]
ROLES = ["user", "assistant", "system", "tool", None]
AFTER = {"-s": "s", "-u": "u", "su": "u", "ua": "a", "au": "u"}
NAMES = {"u": "user", "a": "assistant"}


def repaired(rows: list[tuple[str, str]]) -> tuple:
    """Counts of faults and neighbours out of turn, cost, audit and digest, by trying every edit from every state."""
    faults, seen = [], set()
    for row in rows:
        text = row[1].strip(" \t\n\v\f\r")
        faults.append("blank" if not text else "duplicate" if row in seen else "truncated" if text[-1] not in ".!?" else None)
        seen.add(row)
    states = {"-": (0, "", ())}

    def offer(to: dict, state: str, cost: int, audit: str, out: tuple) -> None:
        to[state] = min(to.get(state, (1 << 30, "", ())), (cost, audit, out))

    def inserted() -> None:
        for _ in range(2):
            for state, (cost, audit, out) in list(states.items()):
                new = "a" if state == "u" else "u"
                offer(states, new, cost + 2, audit + "I", (*out, f"{NAMES[new]}:"))

    inserted()
    for (role, text), fault in zip(rows, faults):
        nexts: dict = {}
        for state, (cost, audit, out) in states.items():
            offer(nexts, state, cost + 3, audit + "D", out)
            if fault not in ("blank", "duplicate"):
                more = fault == "truncated"
                if kept := AFTER.get(state + role[0]):
                    offer(nexts, kept, cost + more, audit + "K", (*out, f"{role}:{text}"))
                new = "a" if state == "u" else "u"
                offer(nexts, new, cost + 2 + more, audit + "R", (*out, f"{NAMES[new]}:{text}"))
        states = nexts
        inserted()
    cost, audit, out = min(states[s] for s in "-a" if s in states)
    illegal = sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest()


def expected(turns: list[tuple]) -> set[tuple]:
    held = defaultdict(list)
    for conv_id, turn, role, text in turns:
        held[conv_id].append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text))
    out = set()
    for conv_id, rows in held.items():
        rows.sort()
        numbers = [r[1] for r in rows if r[0]]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        out.add((conv_id, gaps, *repaired([r[2:] for r in rows])))
    return out


@pytest.mark.parametrize("block", [4096, 4])
def test_equals_search_over_all_edits(spark, monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK", block)
    rng = random.Random(3)
    turns = [(c, rng.choice([None, *range(9)]), rng.choice(ROLES), rng.choice(TEXTS)) for c in range(60) for _ in range(rng.randint(1, 9))]
    # One conversation holds a third of all turns.
    turns += [(99, i, rng.choice(ROLES[:3]), f"{i % 70}{rng.choice('.?a')}") for i in range(150)]
    turns.append((100, 1, "user", "Long. " * 100_000))
    rows = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, at string")
    assert {tuple(r) for r in conversations.conversation_report(rows).collect()} == expected(turns)


def test_conversations_without_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.conversation_report(none).count() == 0
    ids = spark.createDataFrame([(7,), (7,), (None,)], "conv_id long")
    assert [tuple(r) for r in conversations.conversation_report(none, ids).collect()] == [(7, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())]
