"""Conversation repair: the cheapest edits that make each conversation's roles take turns.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Edits are written as letters: K keeps a turn, R gives it the role that is due (user or
assistant), D deletes it, I inserts an empty turn of the role that is due. Of equally cheap edit
strings the least in ASCII order counts.

The search goes through a conversation once and keeps, for each state of the role pattern, its best edit
string so far. The strings share their beginnings as linked nodes, so a step adds a few nodes instead of
copying strings, and equally cheap strings are compared where they part.
"""

from __future__ import annotations

import functools
import hashlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.shared import named

INSERT, RELABEL, DELETE, CUT_OFF = 3, 3, 4, 3  # what each edit costs, and keeping a cut-off turn

#: Faults of a turn; the first that applies counts.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)

#: States of the role pattern: nothing yet, after a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
DUE = (USER, USER, ASSISTANT, USER)
ROLE = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}

_PRIME, _BASE = (1 << 61) - 1, 0x1F3D5B79A4C2E68
#: Conversations up to this many turns are remembered, as many have the same roles and faults.
REMEMBERED_TURNS = 64
_WHITE = " \t\n\x0b\f\r"

AUDIT = ("gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
         "cost bigint, audit string")
AUDIT_NAMES = [field.split()[0] for field in AUDIT.split(", ")]


class EditStrings:
    """Edit strings as nodes, each a letter after a shorter string. Node 0 is the empty string.

    ``above`` names an ancestor further up. Its distance is a power of two less one, or a sum of such,
    and depends on the node's length alone, so that two nodes of equal length climb side by side in a
    logarithmic number of steps.
    """

    def __init__(self) -> None:
        self.letter = bytearray(1)
        self.before, self.above, self.length = array("q", [0]), array("q", [0]), array("q", [0])
        self.code = array("q", [1])

    def add(self, node: int, letter: str) -> int:
        """The string of ``node`` with one more letter."""
        up = self.above[node]
        top = self.above[up]
        far = self.length[node] - self.length[up] == self.length[up] - self.length[top]
        self.above.append(top if far else node)
        self.before.append(node)
        self.length.append(self.length[node] + 1)
        self.letter.append(ord(letter))
        self.code.append((self.code[node] * _BASE + ord(letter)) % _PRIME)
        return len(self.before) - 1

    def text(self, node: int) -> str:
        letters = bytearray()
        while node:
            letters.append(self.letter[node])
            node = self.before[node]
        return letters[::-1].decode()

    def same(self, one: int, other: int) -> bool:
        """Whether two nodes of equal length spell the same; equal hash codes are checked."""
        while self.code[one] == self.code[other] and self.letter[one] == self.letter[other]:
            if one == other or self.before[one] == self.before[other]:
                return True
            one, other = self.before[one], self.before[other]
        return False

    def _shortened(self, node: int, length: int) -> int:
        while self.length[node] > length:
            up = self.above[node]
            node = up if self.length[up] >= length else self.before[node]
        return node

    def less(self, one: int, other: int) -> bool:
        """Whether ``one`` comes before ``other``, by the first letter after their common beginning."""
        shorter = self.length[one] < self.length[other]
        length = min(self.length[one], self.length[other])
        one, other = self._shortened(one, length), self._shortened(other, length)
        if self.same(one, other):
            return shorter
        while not self.same(self.before[one], self.before[other]):
            if self.same(self.above[one], self.above[other]):
                one, other = self.before[one], self.before[other]
            else:
                one, other = self.above[one], self.above[other]
        return self.letter[one] < self.letter[other]


def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """Cost and letters of the best edits; each turn is one byte, 4 * role state + fault.

    The role state is 0 for a role that the pattern doesn't know. Two strings that meet in one state
    have used up the same turns. Neither begins with the whole other one, as the letters left over would
    be insertions, which cost. So what follows never changes their order.
    """
    strings = EditStrings()
    best: list[tuple[int, int] | None] = [(0, 0), None, None, None]

    def offer(to: list, state: int, cost: int, node: int, letter: str) -> bool:
        held = to[state]
        if held is not None and held[0] < cost:
            return False
        new = strings.add(node, letter)
        if held is not None and held[0] == cost and not strings.less(new, held[1]):
            return False
        to[state] = (cost, new)
        return True

    def insert(at: list) -> None:
        changed = True
        while changed:
            changed = False
            for state, held in enumerate(list(at)):
                if held is not None and held == at[state]:
                    changed |= offer(at, DUE[state], held[0] + INSERT, held[1], "I")

    for turn in turns:
        role, fault = turn >> 2, turn & 3
        insert(best)
        after: list[tuple[int, int] | None] = [None] * 4
        for state, held in enumerate(best):
            if held is None:
                continue
            cost, node = held
            offer(after, state, cost + DELETE, node, "D")
            if fault in (BLANK, DUPLICATE):
                continue
            cost += CUT_OFF * (fault == TRUNCATED)
            if role == DUE[state] or (state == START and role == SYSTEM):
                offer(after, role, cost, node, "K")
            offer(after, DUE[state], cost + RELABEL, node, "R")
        best = after
    insert(best)
    ends = [best[state] for state in (START, ASSISTANT) if best[state] is not None]
    cost, node = ends[0]
    for other_cost, other in ends[1:]:
        if other_cost < cost or (other_cost == cost and strings.less(other, node)):
            cost, node = other_cost, other
    return cost, strings.text(node)


_remembered_edits = functools.lru_cache(1 << 16)(cheapest_edits)


def _edits(turns: bytes) -> tuple[int, str]:
    return (_remembered_edits if len(turns) <= REMEMBERED_TURNS else cheapest_edits)(turns)


def _illegal(turns: bytes) -> int:
    """Neighbouring turns whose roles don't follow each other."""
    follows = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
    return sum((a >> 2, b >> 2) not in follows for a, b in zip(turns, turns[1:], strict=False))


def _audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """An Arrow task over (conv_id, turn, code) in order that returns each conversation's audit."""
    done: list[tuple] = []
    kind = None

    def finished() -> pa.RecordBatch:
        columns = list(zip(*done, strict=True))
        done.clear()
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[0], kind), *[pa.array(c, pa.int64()) for c in columns[1:7]],
             pa.array(columns[7], pa.string())], ["conv_id", *AUDIT_NAMES])

    def close() -> None:
        cost, audit = _edits(bytes(codes))
        gaps = last - first + 1 - distinct if distinct else 0
        faults = [sum(code & 3 == f for code in codes) for f in (BLANK, DUPLICATE, TRUNCATED)]
        done.append((conv, gaps, *faults, _illegal(codes), cost, audit))

    conv, codes = None, bytearray()
    first = last = None
    distinct = 0
    for batch in batches:
        kind = batch.schema.field("conv_id").type
        for new, turn, code in zip(*[batch.column(i).to_pylist() for i in range(3)], strict=True):
            if codes and new != conv:
                close()
                codes, first, last, distinct = bytearray(), None, None, 0
            conv = new
            codes.append(code)
            if turn is not None and turn != last:
                first = turn if first is None else first
                last, distinct = turn, distinct + 1
        if len(done) >= 10_000:
            yield finished()
    if codes:
        close()
    if done:
        yield finished()


def _turns(turns: DataFrame) -> DataFrame:
    """The turns as the repair reads them, with a digest that orders turns of equal number."""
    return named(turns, "conv_id", "turn", "role", "text").select(
        "conv_id", F.col("turn").cast("bigint").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
    ).withColumn("digest", F.unhex(F.sha2("text", 256)))


#: Spark sorts nulls first.
ORDER = ["conv_id", "turn", "role", "digest"]


def conversation_audits(turns: DataFrame) -> DataFrame:
    """Faults, and the cheapest edits with their cost, of each conversation.

    ``turns`` needs conv_id, turn, role and text. Returns conv_id, gaps (missing turn numbers), blank,
    duplicate (role and text seen earlier) and truncated (no closing . ! or ?) turns by their first
    fault, illegal (neighbours whose roles don't follow each other), cost and audit (the edits).
    Turns go by number, null first, then by role and text. A null role or text counts as a space. Blank
    and duplicate turns are always deleted. Conversations with a null id are one. Texts aren't
    shuffled, only their digests; a conversation takes one byte a turn in its task besides the search's
    nodes.
    """
    rows = _turns(turns)
    ending = F.right(F.rtrim("text", F.lit(_WHITE)), F.lit(1))
    initial = F.substring("role", 1, 1)
    role = F.lit(0)
    for letter, state in INITIALS.items():
        role = F.when(initial == letter, state).otherwise(role)
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "digest")
                               .orderBy("turn"))
    fault = (F.when(F.col("ending") == "", BLANK).when(seen > 1, DUPLICATE)
             .when(F.col("ending").isin(".", "!", "?"), SOUND).otherwise(TRUNCATED))
    coded = (rows.select("conv_id", "turn", "role", "digest", ending.alias("ending"),
                         (role * 4).alias("state"))
             .select("conv_id", "turn", "role", "digest", (F.col("state") + fault).alias("code")))
    kind = dict(rows.dtypes)["conv_id"]
    return (coded.repartition("conv_id").sortWithinPartitions(*ORDER).select("conv_id", "turn", "code")
            .mapInArrow(_audited, f"conv_id {kind}, {AUDIT}"))


def _applied(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict | None, str, str]]:
    """Goes through audits, each followed by its turns, and yields the repaired turns.

    Each audit comes first with its row, then every repaired turn as (None, role, text).
    """
    letters, at, state = "", 0, START

    def inserted() -> Iterator[tuple[None, str, str]]:
        nonlocal at, state
        while at < len(letters) and letters[at] == "I":
            at, state = at + 1, DUE[state]
            yield None, ROLE[state], ""

    for batch in batches:
        audits = batch.column("audit").to_pylist()
        roles, texts = batch.column("role").to_pylist(), batch.column("text").to_pylist()
        for row, audit in enumerate(audits):
            if audit is not None:
                yield from inserted()
                letters, at, state = audit, 0, START
                yield {name: batch.column(name)[row].as_py() for name in ["conv_id", *AUDIT_NAMES]}, "", ""
                continue
            yield from inserted()
            letter, at = letters[at], at + 1
            if letter == "D":
                continue
            state = DUE[state] if letter == "R" else INITIALS[roles[row][0]]
            yield None, ROLE[state] if letter == "R" else roles[row], texts[row]
    yield from inserted()


def _in_order(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """Every audit followed by the turns of its conversation."""
    return (audits.unionByName(_turns(turns), allowMissingColumns=True).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER[1:]).drop("digest"))


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The conversations after repair: conv_id, place (from 0), role and text.

    ``audits`` is what ``conversation_audits`` gives for the same turns.
    """
    kind = dict(audits.dtypes)["conv_id"]

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, place, held, arrow = None, 0, [], None

        def first(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            nonlocal arrow
            for batch in source:
                arrow = batch.schema.field("conv_id").type
                yield batch

        def finished() -> pa.RecordBatch:
            columns = zip(*held, strict=True)
            types = [arrow, pa.int64(), pa.string(), pa.string()]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                ["conv_id", "place", "role", "text"])

        for audit, role, text in _applied(first(batches)):
            if audit is not None:
                conv, place = audit["conv_id"], 0
                continue
            held.append((conv, place, role, text))
            place += 1
            if len(held) >= 1000:
                yield finished()
                held = []
        if held:
            yield finished()

    return _in_order(turns, audits).mapInArrow(
        repaired, f"conv_id {kind}, place bigint, role string, text string")


def with_digests(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The audits with repaired_sha256, over the repaired ``role:text`` lines of each conversation.

    A digest takes one pass over a conversation in order. It is fed turn by turn, so no conversation is
    held in memory.
    """
    kind = dict(audits.dtypes)["conv_id"]

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None

        def first(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            nonlocal schema
            for batch in source:
                schema = pa.schema([*[batch.schema.field(n) for n in ["conv_id", *AUDIT_NAMES]],
                                    pa.field("repaired_sha256", pa.string())])
                yield batch

        held, digest, begun = [], hashlib.sha256(), False
        for audit, role, text in _applied(first(batches)):
            if audit is None:
                digest.update(f"{chr(10) if begun else ''}{role}:{text}".encode())
                begun = True
                continue
            if held:
                held[-1]["repaired_sha256"] = digest.hexdigest()
            if len(held) >= 10_000:
                yield pa.RecordBatch.from_pylist(held, schema)
                held = []
            held.append(audit)
            digest, begun = hashlib.sha256(), False
        if held:
            held[-1]["repaired_sha256"] = digest.hexdigest()
            yield pa.RecordBatch.from_pylist(held, schema)

    return _in_order(turns, audits).mapInArrow(
        digested, f"conv_id {kind}, {AUDIT}, repaired_sha256 string")
