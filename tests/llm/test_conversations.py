"""Conversation repair against a search that keeps every edit string whole. All turns are made up."""

from __future__ import annotations

import functools
import hashlib
import random

from ridelake.llm.conversations import (
    ASSISTANT,
    BLANK,
    DUE,
    DUPLICATE,
    ROLE,
    START,
    SYSTEM,
    TRUNCATED,
    USER,
    EditStrings,
    cheapest_edits,
    conversation_audits,
    repaired_turns,
    with_digests,
)

SCHEMA = "conv_id bigint, turn int, role string, text string, Audit string, cost string"


def searched(turns: bytes) -> tuple[int, str]:
    @functools.cache
    def rest(at, state, inserted):
        found = [(0, "")] if at == len(turns) and state in (START, ASSISTANT) else []

        def add(cost, letter, then):
            found.append((cost + then[0], letter + then[1]))

        if inserted < 3:
            add(3, "I", rest(at, DUE[state], inserted + 1))
        if at < len(turns):
            role, fault = turns[at] >> 2, turns[at] & 3
            add(4, "D", rest(at + 1, state, 0))
            if fault not in (BLANK, DUPLICATE):
                extra = 3 * (fault == TRUNCATED)
                add(3 + extra, "R", rest(at + 1, DUE[state], 0))
                if role == DUE[state] or (state, role) == (START, SYSTEM):
                    add(extra, "K", rest(at + 1, role, 0))
        return min(found, default=(1 << 60, ""))
    return rest(0, START, 0)


def test_cheapest_edits_equal_a_full_search():
    pick = random.Random(5)
    for _ in range(1500):
        turns = bytes(4 * pick.randrange(4) + pick.choice([0, 0, 0, 1, 2, 3]) for _ in range(pick.randrange(11)))
        assert cheapest_edits(turns) == searched(turns)


def test_long_conversations_take_few_steps_a_turn():
    cost, edits = cheapest_edits(bytes([4 * USER]) * 20_000)
    assert (cost, edits) == (30_000, "KR" * 10_000)


def test_edit_strings_compare_like_text():
    pick, strings, nodes = random.Random(2), EditStrings(), [0]
    for _ in range(400):
        nodes.append(strings.add(pick.choice(nodes[-20:]), pick.choice("DIKR")))
    for _ in range(2000):
        one, other = pick.choice(nodes), pick.choice(nodes)
        assert strings.less(one, other) == (strings.text(one) < strings.text(other))


def test_conversations_are_repaired(spark):
    rows = [
        (1, 0, "user", "Hi there."), (1, 1, "assistant", "Hello!"),
        (2, 0, "system", "Be kind."), (2, 1, "user", "Why?"), (2, 3, "user", "Why?"),
        (3, None, None, None), (3, 5, "robot", ""), (None, 0, "user", "a line.\r\n"),
        (4, 2, "assistant", "no stop"), (4, 2, "assistant", "no stop"), (4, 7, "tool", "x."),
        (5, 0, "user", "A."), (5, 1, "user", "B."),
    ]
    turns = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    audits = conversation_audits(turns)
    got = {r.conv_id: r for r in with_digests(turns, audits).collect()}
    assert {k: tuple(r)[1:8] for k, r in got.items()} == {
        1: (0, 0, 0, 0, 0, 0, "KK"),
        2: (1, 0, 1, 0, 1, 7, "KKDI"),
        3: (0, 2, 0, 0, 1, 8, "DD"),
        4: (4, 0, 1, 1, 2, 12, "DDD"),
        5: (0, 0, 0, 0, 1, 3, "KR"),
        None: (0, 0, 0, 0, 0, 3, "KI"),
    }
    repaired = {}
    for r in sorted(repaired_turns(turns, audits).collect(), key=lambda r: (str(r.conv_id), r.place)):
        repaired.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert repaired[5] == ["user:A.", "assistant:B."] and repaired[2][-1] == f"{ROLE[ASSISTANT]}:"
    assert all(r.repaired_sha256 == hashlib.sha256("\n".join(repaired.get(k, [])).encode()).hexdigest()
               for k, r in got.items())
    assert with_digests(turns.limit(0), conversation_audits(turns.limit(0))).count() == 0
