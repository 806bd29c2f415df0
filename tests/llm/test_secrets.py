"""The automaton of all secret rules against one regular expression per rule.

All keys and passwords here are made up for the tests.
"""

from __future__ import annotations

import random
import re

import pytest

from parcelspark.llm import secrets

PATTERNS = [(re.compile(f"({r.head})({r.tail}+)", re.ASCII | (re.IGNORECASE if r.any_case else 0)), r.least) for r in secrets.RULES]
BITS = ["token", "TOKEN", "secret", "apikey", "api_key", "passwd", ":", "=", " ", '"', "'", "  ", "abcdefgh", "AKIA", "AKIA" * 4,
        "0123456789abcdef", "0123456789abcdef" * 2, "ghp_", "xoxb-", "x", "A", "-", "_", "é", "你", "."]


def by_patterns(text):
    """Leftmost matches of each rule; too short ones are dropped. A run of hex digits is one match however long."""
    found = []
    for kind, (pattern, least) in enumerate(PATTERNS):
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if len(m.groups()[-1]) >= least]
    return sorted(found)


def test_scanner_finds_what_the_patterns_find(spark):
    r = random.Random(1)
    texts = ["".join(r.choice(BITS) for _ in range(r.randrange(16))) for _ in range(4000)]
    texts += [None, "", "password: " + "x" * 300_000, "token=short", "token=abcdefgh"] * 2
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    got = {x["doc_id"]: [tuple(s) for s in x["spans"]] for x in secrets.find_secrets(rows).collect()}
    assert got == {i: by_patterns(t or "") for i, t in enumerate(texts)}
    assert secrets.find_secrets(rows.limit(0)).count() == 0


def test_states_are_merged_and_unclear_rules_refused():
    one, same = (secrets.SecretScanner([secrets.Rule("k", head, "[0-9]", 1)]).states for head in ("ab|cb|db", "[acd]b"))
    assert one == same
    with pytest.raises(ValueError, match="not certain"):
        secrets.SecretScanner([secrets.Rule("k", "a[0-9]*", "[0-9]", 1)])
