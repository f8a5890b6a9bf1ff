"""Conversation repair against a plain search over role states, on made-up turns."""

from __future__ import annotations

import hashlib
import random

import pytest

from tidemark.llm import dialogue

TURNS = "conv_id long, turn long, role string, text string, place string, fault int"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def faults(rows: list[tuple[str, str]]) -> list[str | None]:
    seen, out = set(), []
    for role, text in rows:
        visible = text.strip(" \t\n\x0b\f\r")
        out.append("blank" if not visible else "duplicate" if (role, text) in seen else None if visible[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(rows: list[tuple[str, str]]) -> tuple[int, str, str]:
    """Cost, audit and repaired lines, from the best way to reach each role state."""
    best: dict[str, tuple] = {"": (0, "", ())}

    def offer(states, state, value):
        states[state] = min(value, states.get(state, value))

    def with_inserts(states):
        for _ in range(3):
            for state, (cost, audit, lines) in list(states.items()):
                for role in set(FOLLOWS[state]) - {"s"}:
                    offer(states, role, (cost + 2, audit + "I", (*lines, {"u": "user:", "a": "assistant:"}[role])))
        return states

    for (role, text), fault in zip(rows, faults(rows)):
        after: dict[str, tuple] = {}
        for state, (cost, audit, lines) in with_inserts(best).items():
            offer(after, state, (cost + 3, audit + "D", lines))
            for new in FOLLOWS[state] if fault in (None, "truncated") else "":
                extra = fault == "truncated"
                if role[:1] == new:
                    offer(after, new, (cost + extra, audit + "K", (*lines, f"{role}:{text}")))
                elif new != "s":
                    offer(after, new, (cost + 2 + extra, audit + "R", (*lines, {"u": "user:", "a": "assistant:"}[new] + text)))
        best = after
    cost, audit, lines = min(v for s, v in with_inserts(best).items() if s in ("", "a"))
    return cost, audit, "\n".join(lines)


@pytest.fixture(scope="module")
def conversations() -> list[tuple]:
    """Made-up turns: every fault, odd roles, nulls, repeated rows, and talks longer than a block."""
    rng = random.Random(5)
    rows = []
    for conv in range(150):
        for turn in range(rng.choice((1, 2, 4, 6, 9)) if conv else 150):
            role = rng.choice(("user", "assistant")) if rng.random() < 0.3 else ("user", "assistant")[turn % 2]
            role = rng.choice(("system", "tool", None, "")) if rng.random() < 0.1 else role
            text = rng.choice(("Yes.", "No!", "cut of", " \n", "", None, "é?\t", f"turn {turn}.", f"turn {turn}."))
            number = None if rng.random() < 0.05 else turn
            rows += [(conv if conv != 7 else None, number, role, text, "clash", 1)] * rng.choice((1, 1, 1, 2))
    return rows


def test_repairs_are_the_cheapest_and_first_in_order(spark, conversations):
    frame = spark.createDataFrame(conversations, TURNS).repartition(5)
    wanted = spark.createDataFrame([*{(r[0],) for r in conversations}, (999,), (999,)], "conv_id long")
    found = {r.conv_id: r for r in dialogue.repair_report(frame, wanted).collect()}
    by_conv: dict = {}
    for conv, turn, role, text, *_ in conversations:
        by_conv.setdefault(conv, []).append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text))
    assert found.keys() == by_conv.keys() | {999}
    for conv, keyed in by_conv.items():
        rows, own = [r[2:] for r in sorted(keyed, key=lambda r: (*r[:2], *(t.encode() for t in r[2:])))], found[conv]
        cost, audit, text = cheapest(rows)
        assert (own.cost, own.audit, own.repaired_sha256) == (cost, audit, hashlib.sha256(text.encode()).hexdigest()), (conv, rows)
        kinds = faults(rows)
        assert (own.blank, own.duplicate, own.truncated) == tuple(map(kinds.count, ("blank", "duplicate", "truncated")))
        assert own.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
        turns = {t for known, t, *_ in keyed if known}
        assert own.gaps == (max(turns) - min(turns) + 1 - len(turns) if turns else 0)
    assert tuple(found[999])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


def test_no_conversations(spark):
    assert dialogue.repair_report(spark.createDataFrame([], TURNS), spark.createDataFrame([], "conv_id long")).count() == 0
