"""Repair the order of roles in conversations at the least cost.

A well-formed conversation is an optional system turn followed by pairs of a user and an
assistant turn. Damaged ones are parsed with that grammar by a generalised LR parser that may
also delete a turn, give it another role or insert an empty one, each at a price.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

#: Prices of the edits; a cut-off turn that stays costs CUT_OFF more.
RENAME, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
#: Turns after which decided audits are set aside, so that comparing them stays short.
SETTLE = 1024
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
_REPAIRED = pa.schema([*((c, pa.int64()) for c in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                       ("audit", pa.string()), ("repaired_sha256", pa.string())])
_ROLES = {"u": "user", "a": "assistant"}
#: What may lie on the stack, and what each role's initial does to its top: a system turn opens a
#: conversation, a user turn an exchange; an assistant turn completes it, and the exchange is
#: reduced, together with the one before, to one symbol.
_SHIFT = {"": "su", "s": "u", "x": "u", "u": "a"}
_LETTER = re.compile(r"[^\x20\x09-\x0D]")
_LAST = re.compile(r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\Z")


def _push(stack: tuple, role: str) -> tuple:
    """The stack after shifting a role and reducing; stacks are linked (top, rest) and share their rests."""
    if role != "a":
        return role, stack
    rest = stack[1]  # below the user turn
    return rest if rest and rest[0] == "x" else ("x", rest)


class RoleParser:
    """The live stacks over one conversation, read turn by turn.

    Stacks with equal tops accept the same continuations, so only the cheapest of them lives on,
    and among equally cheap ones the one with the least audit. An audit has a letter per edit:
    K keep, R rename, D delete, I insert. Each stack carries the running digest of its repaired
    turns, so texts are never held.
    """

    def __init__(self) -> None:
        #: by top: (cost, (rank of the settled part, open part), settled parts, digest, stack)
        self._live = {"": (0, (0, ""), None, hashlib.sha256(), ())}
        self._turns = 0
        self._insert()

    @staticmethod
    def _offer(best: dict, top: str, cost: int, audit: tuple, source: tuple, role: str | None, stack: tuple) -> None:
        if top not in best or (cost, audit) < best[top][:2]:
            best[top] = (cost, audit, source, role, stack)

    def _take(self, best: dict, text: str) -> None:
        """Make the winning offers the live stacks; ``role`` None leaves the digest as it is."""
        live = {}
        for top, (cost, audit, source, role, stack) in best.items():
            digest = source[3]
            if role is not None:
                digest = digest.copy()
                digest.update(f"{'' if source[4] == () else chr(10)}{role}:{text}".encode("utf-8", "replace"))
            live[top] = (cost, audit, source[2], digest, stack)
        self._live = live

    def _insert(self) -> None:
        """Insert empty turns where that reaches a stack top more cheaply; two in a row reach every top."""
        for _ in range(2):
            best = {top: (s[0], s[1], s, None, s[4]) for top, s in self._live.items()}
            for top, s in self._live.items():
                for initial in set(_SHIFT[top]) & set(_ROLES):
                    stack = _push(s[4], initial)
                    self._offer(best, stack[0], s[0] + INSERT, (s[1][0], s[1][1] + "I"), s, _ROLES[initial], stack)
            self._take(best, "")

    def read(self, role: str, text: str, fault: int) -> None:
        best: dict = {}
        for top, s in self._live.items():
            cost, (rank, audit), stack = s[0], s[1], s[4]
            self._offer(best, top, cost + DELETE, (rank, audit + "D"), s, None, stack)
            if fault in (BLANK, DUPLICATE):
                continue
            extra = CUT_OFF if fault == TRUNCATED else 0
            for initial in _SHIFT[top]:
                new = _push(stack, initial)
                if role[:1] == initial:
                    self._offer(best, new[0], cost + extra, (rank, audit + "K"), s, role, new)
                elif initial in _ROLES:
                    self._offer(best, new[0], cost + extra + RENAME, (rank, audit + "R"), s, _ROLES[initial], new)
        self._take(best, text)
        self._turns += 1
        if self._turns % SETTLE == 0:
            self._settle()
        self._insert()

    def _settle(self) -> None:
        """Replace audits by their ranks. All end with an edit of the same turn here, so none is the
        beginning of another, and whatever follows leaves their order as it is."""
        ranks = {audit: i for i, audit in enumerate(sorted({s[1] for s in self._live.values()}))}
        self._live = {top: (s[0], (ranks[s[1]], ""), (s[2], s[1][1]), *s[3:]) for top, s in self._live.items()}

    def result(self) -> tuple[int, str, str]:
        """Cost, audit and SHA-256 of the cheapest well-formed conversation."""
        cost, (_, audit), settled, digest, _ = min((s for top, s in self._live.items() if top in ("", "x")), key=lambda s: s[:2])
        parts = [audit]
        while settled:
            settled, part = settled
            parts.append(part)
        return cost, "".join(reversed(parts)), digest.hexdigest()


def _fault(text: str, seen: bool) -> int:
    if not _LETTER.search(text):
        return BLANK
    last = _LAST.search(text)
    return DUPLICATE if seen else TRUNCATED if last[1] not in ".!?" else 0


class _Conversation:
    """Counts and parser of the conversation that is being read."""

    def __init__(self, conv_id: int) -> None:
        self.conv_id, self.parser, self.faults, self.illegal = conv_id, RoleParser(), [0] * 4, 0
        self.first = self.last = self.initial = None
        self.turns = 0

    def read(self, turn: int | None, role: str, text: str, seen: bool) -> None:
        if turn is not None and turn != self.last:
            self.first, self.last, self.turns = turn if self.first is None else self.first, turn, self.turns + 1
        self.illegal += self.initial is not None and self.initial + role[:1] not in ("su", "ua", "au")
        self.initial = role[:1]
        fault = _fault(text, seen)
        self.faults[fault] += 1
        self.parser.read(role, text, fault)

    def row(self) -> dict:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        values = (self.conv_id, gaps, *self.faults[1:], self.illegal, *self.parser.result())
        return dict(zip(_REPAIRED.names, values))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Faults, cheapest repair and digest of the repaired turns for every ``conv_id`` of ``turns``.

    Turns are read in order of ``turn`` (nulls first), ties by role and text; null roles and texts
    count as one space. A turn is blank, or a duplicate of an earlier role and text, or truncated
    (no full stop, question or exclamation mark at its end); the first of these counts. Blank turns and
    duplicates must go. ``illegal`` counts neighbours out of order before the repair, ``gaps`` the turn
    numbers missing between the first and the last. An empty table gives no rows.

    A conversation's digest runs over all of its text, so one task reads it from first to last, but it
    holds one turn at a time. Repeats are marked before, where equal turns meet.
    """
    turns = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"),
                         F.coalesce("text", F.lit(" ")).alias("text"))
    equal = Window.partitionBy("conv_id", F.xxhash64("role", "text"), "role", "text").orderBy("turn")
    marked = turns.withColumn("seen", F.row_number().over(equal) > 1)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, done = None, []
        for batch in batches:
            for conv, turn, role, text, seen in zip(*(c.to_pylist() for c in batch.columns)):
                if now is None or conv != now.conv_id:
                    done += [now.row()] if now else []
                    now = _Conversation(conv)
                now.read(turn, role, text, seen)
            yield pa.RecordBatch.from_pylist(done, schema=_REPAIRED)
            done = []
        yield pa.RecordBatch.from_pylist([now.row()] if now else [], schema=_REPAIRED)

    return (marked.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text", "seen")
            .select("conv_id", "turn", "role", "text", "seen").mapInArrow(repair, from_arrow_schema(_REPAIRED)))
