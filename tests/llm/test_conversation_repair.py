"""Conversation repair against a direct search over all edits.  All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from functools import lru_cache

import pytest

from pitchlake.llm.conversation_repair import audit_conversations, edited_turns, numbered_turns, repaired_turns

BLANK = re.compile(r"[\x20\x09-\x0D]*")


def cheapest(turns: list[tuple[str, str, str]]) -> tuple[int, str, str]:
    """(cost, letters, repaired lines) of the best edits for (role, text, fault) turns."""
    @lru_cache(maxsize=None)
    def best(i: int, said: str, inserts: int):
        answer = "assistant" if said == "u" else "user"
        found = [(0, "", ())] if i == len(turns) and said in ("", "a") else []

        def take(cost, letter, line, then):
            found.append((cost + then[0], letter + then[1], (line, *then[2]) if line is not None else then[2]))

        if inserts < 3:
            take(2, "I", answer + ":", best(i, answer[0], inserts + 1))
        if i < len(turns):
            role, text, fault = turns[i]
            take(3, "D", None, best(i + 1, said, 0))
            if fault not in ("blank", "duplicate"):
                extra = int(fault == "truncated")
                take(2 + extra, "R", f"{answer}:{text}", best(i + 1, answer[0], 0))
                if role[:1] == answer[0] or (role[:1] == "s" and said == ""):
                    take(extra, "K", f"{role}:{text}", best(i + 1, role[:1], 0))
        return min(found, default=(10**9, "", ()))

    cost, letters, lines = best(0, "", 0)
    return cost, letters, "\n".join(lines)


def expected(rows) -> dict:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is not None, turn or 0, (role or ""), (text or "")))
    out = {}
    for conv_id, turns in conversations.items():
        turns.sort()
        seen, faults = set(), []
        for _, _, role, text in turns:
            bare = text.rstrip(" \t\n\x0b\x0c\r")
            faults.append("blank" if BLANK.fullmatch(text) else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated")
            seen.add((role, text))
        numbers = [n for known, n, _, _ in turns if known]
        initials = [role[:1] for _, _, role, _ in turns]
        cost, letters, lines = cheapest([(role, text, f) for (_, _, role, text), f in zip(turns, faults)])
        out[conv_id] = (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
                        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, letters, hashlib.sha256(lines.encode()).hexdigest())
    return out


@pytest.fixture(scope="module")
def odd_turns():
    r = random.Random(5)
    texts = ["Yes.", "No!", "Why?  \n", "well", "and then", "", " \t", "é.", None]
    roles = ["user", "assistant"] * 4 + ["system", "tool", "", None]
    rows = [(conv_id or None, r.choice([None, *range(9)]), r.choice(roles), r.choice(texts) if r.random() < 0.5 else f"Text {r.random()}" + r.choice([".", "", "?"]))
            for conv_id in range(60) for _ in range(r.randrange(1, 14))]
    rows += [(100, n, ("user", "assistant")[n % 2], f"Turn {n}.") for n in range(40)]  # sound
    rows += [(101, n, "tool", f"Turn {n}.") for n in range(31)]  # costs never become alike by themselves
    rows += [(102, n, "assistant", "Same.") for n in range(25)] + [(103, 1, "user", "Again.")] * 30
    return rows


@pytest.mark.parametrize("chunk_turns", [2, 5, 1 << 16])
def test_repair_equals_direct_search(spark, odd_turns, chunk_turns):
    turns = spark.createDataFrame([(*row, 1, "x") for row in odd_turns], "conv_id long, turn long, role string, text string, place int, chunk string")
    found = audit_conversations(turns.repartition(5), chunk_turns).collect()
    assert {r.conv_id: tuple(r)[1:] for r in found} == expected(odd_turns)
    assert len(found) == len(expected(odd_turns))


def test_repaired_turns_alternate(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "assistant", "Hello."), (1, 2, "assistant", "Hello."), (1, 3, "user", "Thanks!")]
    turns = repaired_turns(edited_turns(numbered_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))))
    assert [(r.role, r.text) for r in turns.orderBy("place", "part").collect()] == [
        ("system", "Be kind."), ("user", ""), ("assistant", "Hello."), ("user", "Thanks!"), ("assistant", "")]


def test_no_turns(spark):
    assert audit_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
