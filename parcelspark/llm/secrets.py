"""Find passwords, keys and tokens in texts with one automaton for all rules.

The regular expressions of all rules are compiled together: subset construction gives one
deterministic automaton over bytes, minimisation merges states that behave alike, and the
result is a plain array of transitions. A text is then read once, byte by byte, whatever the
number of rules.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Rule:
    """A match is ``head``, then the longest run of characters of ``tail``.

    Runs shorter than ``least`` are no secret, but use up their text all the same. ``head`` may
    hold characters, ``\\xHH``, classes, groups, ``|``, ``?``, ``{n}``, and ``*`` or ``+`` after single
    characters and classes, all ASCII.
    """

    kind: str
    head: str
    tail: str
    least: int
    any_case: bool = False


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", "[A-Za-z0-9+/_.=-]", 8, any_case=True),
    Rule("access", "AKIA", "[A-Z0-9]", 12),
    Rule("hex", "[0-9a-f]{31}", "[0-9a-f]", 1),
    Rule("hosting", "gh[opsru]_", "[A-Za-z0-9]", 36),
    Rule("chat", "xox[abprs]-", "[A-Za-z0-9-]", 24),
)
SPANS = "doc_id long, spans array<struct<start:int,kind:int,stop:int>>"


def _parse(pattern: str, any_case: bool) -> list:
    """Alternatives of a pattern; each is a list of (byte set or alternatives, least, most), most None without end."""
    at = 0

    def char() -> int:
        nonlocal at
        at += 1
        if pattern[at - 1] != "\\":
            return ord(pattern[at - 1])
        if pattern[at] == "x":
            at += 3
            return int(pattern[at - 2: at], 16)
        at += 1
        return ord(pattern[at - 1])

    def one_of() -> set[int]:
        nonlocal at
        found = set()
        while pattern[at] != "]":
            first = char()
            last = first
            if pattern[at] == "-" and pattern[at + 1] != "]":
                at += 1
                last = char()
            found |= set(range(first, last + 1))
        at += 1
        return found

    def alternatives() -> list:
        nonlocal at
        found = [[]]
        while at < len(pattern) and pattern[at] != ")":
            if pattern[at] == "|":
                at += 1
                found.append([])
                continue
            if pattern[at] == "(":
                at += 1
                atom = alternatives()
                at += 1
            elif pattern[at] == "[":
                at += 1
                atom = one_of()
            else:
                atom = {char()}
            if isinstance(atom, set):
                if any_case:
                    atom = {ord(x) for c in atom for x in (chr(c).lower(), chr(c).upper())}
                atom = frozenset(atom)
            least, most = 1, 1
            if at < len(pattern) and pattern[at] in "?*+":
                least, most = {"?": (0, 1), "*": (0, None), "+": (1, None)}[pattern[at]]
                at += 1
            elif at < len(pattern) and pattern[at] == "{":
                stop = pattern.index("}", at)
                least = most = int(pattern[at + 1: stop])
                at = stop + 1
            found[-1].append((atom, least, most))
        return found

    return alternatives()


class _Places:
    """A pattern as places in it: what may come next from a set of places, byte by byte."""

    END = 0

    def __init__(self, pattern: str, any_case: bool = False, backwards: bool = False) -> None:
        self.bytes, self.then, self.backwards = [frozenset()], [frozenset()], backwards
        self.start = self._before(_parse(pattern, any_case), frozenset([self.END]))

    def _place(self, chars: frozenset, then: frozenset) -> int:
        self.bytes.append(chars)
        self.then.append(then)
        return len(self.bytes) - 1

    def _once(self, atom: object, then: frozenset) -> frozenset:
        return frozenset([self._place(atom, then)]) if isinstance(atom, frozenset) else self._before(atom, then)

    def _before(self, alternatives: list, then: frozenset) -> frozenset:
        """Places that begin the alternatives, which lead on to ``then``."""
        found = frozenset()
        for parts in alternatives:
            here = then
            for atom, least, most in parts if self.backwards else reversed(parts):
                if most is None:
                    if not isinstance(atom, frozenset):
                        raise ValueError("only characters and classes may repeat without end")
                    first = self._once(atom, here)
                    for place in first:  # a class repeated without end: it may follow itself
                        self.then[place] = here | first
                    here = here | first if least == 0 else first
                else:
                    for i in range(most):
                        here = self._once(atom, here) | (here if i < most - least else frozenset())
            found |= here
        return found

    def step(self, places: frozenset, byte: int) -> frozenset:
        return frozenset(itertools.chain.from_iterable(self.then[p] for p in places if byte in self.bytes[p]))


_TAIL = ("tail",)


class SecretScanner:
    """The automaton of a set of rules; small enough to travel with every task.

    A state knows, for each rule, the heads that are under way, the earliest first, or that its tail
    has begun. Of two heads at the same place only the earlier counts, and a tail ends all others, so
    matches are leftmost and do not overlap within a rule. Rules overlap each other freely.
    """

    def __init__(self, rules: Sequence[Rule] = RULES) -> None:
        self.rules = tuple(rules)
        self._heads = [_Places(r.head, r.any_case) for r in rules]
        self._back = [_Places(r.head, r.any_case, backwards=True) for r in rules]
        self._tails = [next(iter(_parse(r.tail, False)))[0][0] for r in rules]
        self._compile(self._byte_classes())

    def _byte_classes(self) -> np.ndarray:
        """Number of each byte's class; bytes that no rule tells apart share one."""
        sets = {s for head in self._heads for s in head.bytes} | set(self._tails)
        member = np.array([[b in s for s in sets] for b in range(256)])
        return np.unique(member, axis=0, return_inverse=True)[1].reshape(-1)

    def _next(self, rule: int, under_way: tuple, byte: int) -> tuple:
        if under_way == _TAIL:
            if byte in self._tails[rule]:
                return _TAIL
            under_way = ()
        head, seen, found = self._heads[rule], set(), []
        for places in (*under_way, head.start):
            if head.END in places and byte in self._tails[rule]:
                if found or len(head.step(places, byte)):
                    raise ValueError(f"rule {self.rules[rule].kind}: where its tail begins is not certain")
                return _TAIL
            new = head.step(places, byte) - seen
            if new:
                seen |= new
                found.append(new)
        return tuple(found)

    def _compile(self, classes: np.ndarray) -> None:
        sample = [int(np.flatnonzero(classes == c)[0]) for c in range(classes.max() + 1)]
        start = ((),) * len(self.rules)
        number, todo, rows = {start: 0}, [start], []
        for state in todo:  # subset construction; the list grows while it is read
            row = []
            for byte in sample:
                new = tuple(self._next(r, s, byte) for r, s in enumerate(state))
                if new not in number:
                    number[new] = len(todo)
                    todo.append(new)
                row.append(number[new])
            rows.append(row)
        table = np.array(rows)
        masks = np.array([sum(1 << r for r, s in enumerate(state) if s == _TAIL) for state in todo])
        block, blocks = np.unique(masks, return_inverse=True)[1].reshape(-1), 0
        while block.max() + 1 > blocks:  # minimisation: split blocks whose states lead to different blocks
            blocks = block.max() + 1
            block = np.unique(np.column_stack([block, block[table]]), axis=0, return_inverse=True)[1].reshape(-1)
        one = np.unique(block, return_index=True)[1]  # a state of each block
        order = np.argsort(masks[one] != 0, kind="stable")  # states outside all tails come first
        place = np.argsort(order)
        self.states = len(order)
        self._table = (place[block[table[one[order]]]] << 8)[:, classes].reshape(-1).tolist()
        self._masks = masks[one[order]].tolist()
        self._loud = int((masks[one] == 0).sum()) << 8
        self._first = int(place[block[0]]) << 8

    def scan(self, data: bytes) -> list[tuple[int, int, int]]:
        """Matches in UTF-8 text as (start, number of the rule, stop), in bytes, sorted."""
        table, loud, state, held = self._table, self._loud, self._first, 0
        begun, free, found = [0] * len(self.rules), [0] * len(self.rules), []

        def change(mask: int, at: int) -> None:
            for r, rule in enumerate(self.rules):
                if mask >> r & 1 and not held >> r & 1:
                    begun[r] = at
                elif held >> r & 1 and not mask >> r & 1:
                    if at - begun[r] >= rule.least:
                        found.append((self._start(r, data, begun[r], free[r]), r, at))
                    free[r] = at

        for at, byte in enumerate(data):
            state = table[state + byte]
            if state >= loud or held:
                mask = self._masks[state >> 8]
                if mask != held:
                    change(mask, at)
                    held = mask
        change(0, len(data))
        return sorted(found)

    def _start(self, rule: int, data: bytes, at: int, free: int) -> int:
        """Where the head that ends at ``at`` begins, read backwards, not before ``free``."""
        back, found = self._back[rule], at
        places = back.start
        while at > free and places:
            at -= 1
            places = back.step(places, data[at])
            if back.END in places:
                found = at
        return found


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """All documents as ``doc_id`` and ``spans`` (start, kind, stop), sorted.

    Kinds number the rules; positions are code points from 0, stop exclusive. Whole texts are
    read. Null and empty texts have no spans, repeated rows each get their own.
    """
    scanner = SecretScanner(rules)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for text in batch.column(1):
                data = text.as_py() or b""
                hits, at, points = scanner.scan(data), 0, {0: 0}
                for edge in sorted({x for start, _, stop in hits for x in (start, stop)}):
                    points[edge] = points[at] + len(data[at:edge].decode("utf-8", "replace"))
                    at = edge
                spans.append([{"start": points[a], "kind": r, "stop": points[b]} for a, r, b in hits])
            kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("stop", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], names=["doc_id", "spans"])

    return docs.select(docs["doc_id"].cast("long"), docs["text"].cast("binary")).mapInArrow(scan, SPANS)
