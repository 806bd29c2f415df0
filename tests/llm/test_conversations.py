"""Repair and prefix tree of conversations against exhaustive searches.

All conversations here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest

from parcelspark.llm import dialogue, prefixtree

SCHEMA = "conv_id long, turn long, role string, text string, place long, owner string, seen string"


def table(spark, rows):
    """Turns with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(*r, 9, "x", "y") for r in rows], SCHEMA)


def faults_of(turns):
    found = []
    for i, (role, text) in enumerate(turns):
        body = re.sub(r"[\x20\x09-\x0D]", "", text)
        found.append("blank" if not body else "duplicate" if (role, text) in turns[:i] else "truncated" if body[-1] not in ".!?" else "")
    return found


def cheapest_repair(turns):
    """Try all edits, the cheapest and alphabetically first audits first."""
    faults, heap, tried = faults_of(turns), [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, i, roles, kept = heapq.heappop(heap)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, hashlib.sha256("\n".join(kept).encode()).hexdigest()
        if (i, roles, audit) in tried or not re.fullmatch("s?(ua)*u?", roles):
            continue
        tried.add((i, roles, audit))
        for role in ("user", "assistant"):
            if not audit.endswith("II"):
                heapq.heappush(heap, (cost + 3, audit + "I", i, roles + role[0], (*kept, role + ":")))
        if i < len(turns):
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, roles, kept))
            if faults[i] in ("blank", "duplicate"):
                continue
            own, text = turns[i]
            more = 3 * (faults[i] == "truncated")
            heapq.heappush(heap, (cost + more, audit + "K", i + 1, roles + (own[:1] or "-"), (*kept, f"{own}:{text}")))
            for role in ("user", "assistant"):
                heapq.heappush(heap, (cost + more + 3, audit + "R", i + 1, roles + role[0], (*kept, f"{role}:{text}")))


@pytest.mark.parametrize("settle", [1, 1024])
def test_repair_is_the_cheapest_one(spark, monkeypatch, settle):
    monkeypatch.setattr(dialogue, "SETTLE", settle)
    r, talks = random.Random(1), {}
    for c in range(150):
        talks[c] = [(r.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]),
                     r.choice(["Yes.", "no", "", " \n", "Why?", "Où !", None])) for _ in range(r.randrange(1, 6))]
    rows = [(c, i, *turn) for c, turns in talks.items() for i, turn in enumerate(turns)]
    r.shuffle(rows)
    got = {x["conv_id"]: x for x in dialogue.repair_conversations(table(spark, rows)).collect()}
    assert set(got) == set(talks)
    for c, turns in talks.items():
        turns = [(" " if a is None else a, " " if b is None else b) for a, b in turns]
        assert (got[c]["cost"], got[c]["audit"], got[c]["repaired_sha256"]) == cheapest_repair(turns)
        for kind in ("blank", "duplicate", "truncated"):
            assert got[c][kind] == faults_of(turns).count(kind)
        initials = [a[:1] for a, _ in turns]
        assert got[c]["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_repair_of_gaps_ties_long_and_missing_conversations(spark):
    long = [(7, i, ["user", "assistant"][i % 2], f"Turn {i}.") for i in range(5000)]
    rows = [(1, None, "user", "A."), (1, 4, "assistant", "B."), (1, 9, "user", "C."), (1, 9, "user", "C."), (2, None, "user", "x" * 200_000)]
    got = {x["conv_id"]: x for x in dialogue.repair_conversations(table(spark, rows + long)).collect()}
    assert (got[1]["gaps"], got[1]["duplicate"], got[1]["audit"]) == (4, 1, "KKKDI")
    assert (got[2]["gaps"], got[2]["truncated"], got[2]["audit"]) == (0, 1, "D")
    assert (got[7]["cost"], got[7]["audit"]) == (0, "K" * 5000)
    assert dialogue.repair_conversations(table(spark, [])).count() == 0


def tree_of(talks):
    members, children = defaultdict(list), defaultdict(list)
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        return [node] + [x for child in children[node] for x in below(child)]

    return {(min(m), len(node)): (
        min(members[node[:-1]]) if node else None, len(m), len(children[node]), sum(not children[x] for x in below(node)),
        sum((len(members[x]) - 1) * len(x[-1][1]) for x in below(node) if x),
        hashlib.sha256(",".join(str(c) for c in sorted(m) if len(talks[c]) == len(node)).encode()).hexdigest()) for node, m in members.items()}


@pytest.mark.parametrize("part", [4096, 5])
def test_prefix_tree_totals(spark, part):
    r, talks = random.Random(2), {50: [], 51: []}
    for c in range(100, 160):
        talks[c] = [("user", "go")] * (c % 3) + [(r.choice("ua"), r.choice(["", "é", "long text"])) for _ in range(r.randrange(5))]
    talks[200] = talks[201] = [("user", str(i)) for i in range(60)]  # a chain has no other cuts than along itself
    rows = [(c, None if i == 0 else i, a or None, b or None) for c, turns in talks.items() for i, (a, b) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    got = {(x[0], x[1]): tuple(x[2:]) for x in prefixtree.prefix_tree(table(spark, rows), ids, part=part).collect()}
    assert got == tree_of(talks)


def test_prefix_tree_of_nothing_and_of_long_conversations(spark, monkeypatch):
    assert prefixtree.prefix_tree(table(spark, [])).count() == 0
    monkeypatch.setattr(prefixtree, "_STRETCH", 10)
    talks = {c: [("user", str(i // (1 + c))) for i in range(45)] for c in range(3)}
    rows = [(c, i, *turn) for c, turns in talks.items() for i, turn in enumerate(turns)]
    got = {(x[0], x[1]): tuple(x[2:]) for x in prefixtree.prefix_tree(table(spark, rows)).collect()}
    assert got == tree_of(talks)
