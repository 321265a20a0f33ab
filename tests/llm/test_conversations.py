"""Conversation repair against a plain search over whole conversations."""

import hashlib
import random
import re

import pytest

from postrade.llm import conversation_repair
from postrade.llm.conversation_repair import conversation_digests, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost string, position int"
AFTER = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
NAMES = {"u": "user", "a": "assistant"}


def plain_repair(turns):
    """Faults, cost, letters and lines of the cheapest repair, from whole prefixes."""

    def put(reached, state, way):
        if state not in reached or way[:2] < reached[state][:2]:
            reached[state] = way
            return True

    def with_inserts(reached):
        while any(
            put(reached, AFTER[s][r], (cost + 3, letters + "I", (*lines, f"{name}:")))
            for s, (cost, letters, lines) in list(reached.items())
            for r, name in NAMES.items()
            if r in AFTER[s]
        ):
            pass
        return reached

    seen, faults, reached = set(), [], with_inserts({"": (0, "", ())})
    for role, text in turns:
        words = text.strip(" \t\n\x0b\f\r")
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None
        seen.add((role, text))
        faults.append(fault)
        then = {}
        for s, (cost, letters, lines) in reached.items():
            put(then, s, (cost + 4, letters + "D", lines))
            if fault in (None, "truncated"):
                cost += 3 * (fault == "truncated")
                if role[:1] in AFTER[s]:
                    put(then, AFTER[s][role[:1]], (cost, letters + "K", (*lines, f"{role}:{text}")))
                for r, name in NAMES.items():
                    if r in AFTER[s]:
                        put(then, AFTER[s][r], (cost + 3, letters + "R", (*lines, f"{name}:{text}")))
        reached = with_inserts(then)
    cost, letters, lines = min(reached[s] for s in ("", "a") if s in reached)
    return [faults.count(f) for f in ("blank", "duplicate", "truncated")], cost, letters, lines


# Chat turns made up for the tests: sound, cut off, blank and repeated ones in any order.
TEXTS = ["Yes.", "No!", "Why?  \n", "and then", "", " \t", None, "é 漢字.", "x" * 50_000 + "."]


def made_up_conversations():
    r = random.Random(5)
    rows = [(c, r.choice([None, i, i, i + 2]), r.choice(["system", "user", "assistant", "assistant", "tool", None]), r.choice(TEXTS)) for c in range(60) for i in range(r.randint(1, 12))]
    return rows + rows[:5] + [(99, i, "user" if i % 2 else "assistant", f"{i % 40}.") for i in range(700)]


@pytest.mark.parametrize("segment_bits", [8, 1])
def test_repairs_are_the_cheapest_ones(spark, monkeypatch, segment_bits):
    monkeypatch.setattr(conversation_repair, "SEGMENT_BITS", segment_bits)
    rows = made_up_conversations()
    repaired, summary = repair_conversations(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA))
    found = {r.conv_id: r for r in summary.collect()}
    digests = {r.conv_id: r.sha256 for r in conversation_digests(repaired).collect()}
    lines = {}
    for r in repaired.orderBy("conv_id", "position").collect():
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    conversations = {}
    for c, turn, role, text in rows:
        conversations.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    assert found.keys() == conversations.keys()
    for c, turns in conversations.items():
        turns = [t[2:] for t in sorted(turns)]
        faults, cost, letters, expected = plain_repair(turns)
        r = found[c]
        assert ([r.blank, r.duplicate, r.truncated], r.cost, r.audit, tuple(lines.get(c, []))) == (faults, cost, letters, expected)
        assert r.illegal == sum(a[:1] + b[:1] not in ("su", "ua", "au") for (a, _), (b, _) in zip(turns, turns[1:]))
        assert digests.get(c) == (hashlib.sha256("\n".join(expected).encode()).hexdigest() if expected else None)
        assert re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in expected))


def test_gaps_and_empty_tables(spark):
    # Chat turns made up for this test.
    rows = [(1, 3, "user", "a."), (1, 7, "assistant", "b."), (1, None, "system", "c."), (2, None, "user", "d.")]
    _, summary = repair_conversations(spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA))
    assert {r.conv_id: r.gaps for r in summary.collect()} == {1: 3, 2: 0}
    repaired, summary = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert repaired.collect() == summary.collect() == conversation_digests(repaired).collect() == []
