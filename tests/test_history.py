"""Price periods against an event-by-event replay, and the laws of the history jobs. Listings and events are made up."""

from __future__ import annotations

import datetime as dt
import json
import math
import random

import pytest
from pyspark.sql import functions as F

from parcelspark import jobs
from parcelspark.operators import history as hs
from parcelspark.operators.changes import apply_changes
from parcelspark.operators.prepare import with_basics
from parcelspark.schema import TABLES
from tests.conftest import data_dir
from tests.helpers import listings


def number(text):
    try:
        value = float(text)
    except (TypeError, ValueError):
        return None
    return None if math.isnan(value) else value


def replay(rows, events):
    """Periods per (id, field), one event after the other."""
    state = {r["_id"]: {f: number(r.get(f)) for f in ("lp", "lpr")} for r in rows}
    open_, done = {}, []

    def follow(i, token, ts):
        for f in ("lp", "lpr"):
            price = state.get(i, {}).get(f)
            held = open_.get((i, f))
            if held and held[0] != price:
                done.append((i, f, *held, token, ts))
                del open_[i, f]
            if price is not None and (i, f) not in open_:
                open_[i, f] = (price, token, ts)

    for i in state:
        follow(i, None, None)
    for token, ts, op, (i,), change, doc in sorted(events):
        if op == "delete":
            state.pop(i, None)
        elif op in ("insert", "replace"):
            state[i] = {f: number(json.loads(doc).get(f)) for f in ("lp", "lpr")}
        elif i in state:
            state[i] |= {f: number(v) for f, v in change[0].items() if f in ("lp", "lpr")} | dict.fromkeys(set(change[1]) & {"lp", "lpr"})
        follow(i, token, ts)
    done += [(i, f, *held, None, None) for (i, f), held in open_.items()]
    done.sort(key=lambda p: (p[0], p[1], p[3] or -1))
    out, last = [], None
    for i, f, price, start, since, end, until in done:
        version = version + 1 if last == (i, f) else 1
        last = (i, f)
        out.append((i, f, version, price, start, end, since, until))
    return sorted(out, key=str)


@pytest.mark.parametrize("tokens", [3, 1 << 20])
def test_price_periods_equal_a_replay(spark, monkeypatch, tokens):
    monkeypatch.setattr(hs, "TOKENS", tokens)
    r = random.Random(7)
    rows = [{"_id": f"L{i}", "lp": r.choice([None, 5.0, 6.0, float("nan")]), "lpr": r.choice([None, 1.0])} for i in range(12)]
    events = []
    for token in range(400):
        op = r.choice(["update"] * 6 + ["insert", "replace", "delete"])
        fields = {r.choice(["lp", "lpr", "city"]): r.choice(["5", "6", "6.0", "NaN", "x"]) for _ in range(r.randrange(3))}
        change = (fields, r.choice([[], ["lp"], ["lpr", "city"]]) if not fields else []) if op == "update" else None
        doc = json.dumps({"lp": r.choice([5, 6, None]), "rmks": "x"}) if op in ("insert", "replace") else None
        ts = r.choice([None, dt.datetime(2024, 1, 1 + token % 28)])
        events.append((token, ts, op, (f"L{r.randrange(15)}",), change, doc))
    got = hs.asking_price_history(listings(spark, rows), spark.createDataFrame(events, TABLES["listing_changes"]))
    assert sorted((tuple(x) for x in got.collect()), key=str) == replay(rows, events)


def test_price_periods_move_events_once_unless_a_history_is_long(spark, monkeypatch):
    changes = [(t, None, "update", (i,), ({"lp": price}, []), None) for t, (i, price) in enumerate(
        [("a", "1"), ("b", "2"), ("a", "3"), (None, "4"), ("a", "3"), ("a", "x"), ("a", "6")])]
    changes.append((7, None, "insert", (None,), None, '{"lp": 8}'))  # names no listing
    changes = spark.createDataFrame(changes, TABLES["listing_changes"])
    rows = listings(spark, [{"_id": "a", "lp": 5.0}, {"_id": "b", "lp": 2.0}, {"_id": "c", "lpr": 7.0}])
    found = []
    for tokens in (hs.TOKENS, 3):
        monkeypatch.setattr(hs, "TOKENS", tokens)
        got = hs.asking_price_history(rows, changes)
        found.append(sorted((r["_id"], r["field"], r["version"], r["price"], r["from_token"] or -1, r["to_token"] or -1) for r in got.collect()))
        if tokens > 3:
            assert got._jdf.queryExecution().sparkPlan().toString().count("Join") == 0
            assert got._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[2].count("Exchange hashpartitioning") == 1
    assert found[0] == found[1] == [("a", "lp", 1, 5.0, -1, -1), ("a", "lp", 2, 1.0, -1, 2), ("a", "lp", 3, 3.0, 2, 5), ("a", "lp", 4, 6.0, 6, -1),
                                    ("b", "lp", 1, 2.0, -1, -1), ("c", "lpr", 1, 7.0, -1, -1)]


def test_open_periods_are_the_current_prices(spark):
    base = data_dir("sf0.001")
    now = jobs.apply_listing_changes(spark, base).select("_id", F.expr("stack(2, 'lp', lp, 'lpr', lpr) AS (field, price)"))
    want = {tuple(r) for r in now.where("price IS NOT NULL AND NOT isnan(price)").collect()}
    still = jobs.asking_price_history(spark, base).where("to_token IS NULL").select("_id", "field", "price")
    assert {tuple(r) for r in still.collect()} == want and still.count() == len(want)


def sale(i, sold, **fields):
    return {"_id": i, "saletp": ["Sale"], "ptype2": ["Detached"], "lst": "Sld", "sp": 100.0, "lp": 1.0, "sldd": sold, **fields}


def test_later_estimates_do_not_count(spark):
    rows = with_basics(listings(spark, [sale("a", 20240110), sale("b", 20240120), sale("c", None)]))
    writes = [(1, "a", "value_m1", 90.0, 1.0, 1, dt.datetime(2024, 1, 9, 23, 59)), (2, "a", "value_m1", 500.0, 1.0, 1, dt.datetime(2024, 1, 10)),
              (3, "a", "value_m1", float("nan"), 1.0, 1, dt.datetime(2024, 1, 9, 23, 59)), (4, "c", "value_m1", 1.0, 1.0, 1, dt.datetime(2020, 1, 1))]
    got = hs.accuracy_at_sale(rows, spark.createDataFrame(writes, TABLES["estimate_writes"])).collect()
    assert [(r["target"], r["month"], r["n"], r["n_est"], round(r["bias"], 9), round(r["p90"], 9)) for r in got] == [
        ("value_m1", "2024-01", 2, 1, -0.1, 0.1)]


def test_relistings_ignore_case_and_padding(spark):
    home = {"prov": "ON", "city": "Town", "st": "Elm St", "st_num": "5", "saletp": ["Sale"]}
    rows = [{"_id": "a", **home, "onD": 20200101, "lp": 100.0}, {"_id": "b", **home, "city": " TOWN ", "unt": " ", "onD": 20230101, "lp": 150.0},
            {"_id": "c", **home, "unt": "7", "onD": 20230101}, {"_id": "d", **home, "st": "", "onD": 20230101},
            {"_id": "e", **home, "onD": 20230102, "lp": 0.0}]
    got = {r["_id"]: tuple(r[1:]) for r in hs.relisting_history(with_basics(listings(spark, rows))).collect()}
    assert got == {"a": (1, None, None, None), "b": (2, "a", 1096, 0.5), "c": (1, None, None, None), "e": (3, "b", 1, None)}


def test_empty_tables_have_no_history(spark):
    none = listings(spark, [])
    changes, writes = (spark.createDataFrame([], TABLES[t]) for t in ("listing_changes", "estimate_writes"))
    for result in (hs.asking_price_history(none, changes), hs.accuracy_at_sale(with_basics(none), writes), hs.relisting_history(with_basics(none))):
        assert result.count() == 0


def test_current_state_helper_agrees(spark):
    """A deleted and reinserted listing starts again at version 2."""
    rows = listings(spark, [{"_id": "a", "lp": 5.0}])
    events = spark.createDataFrame([(1, None, "delete", ("a",), None, None), (2, None, "update", ("a",), ({"lp": "9"}, []), None),
                                    (3, None, "insert", ("a",), None, '{"_id": "a", "lp": 5}')], TABLES["listing_changes"])
    got = [(r["version"], r["price"], r["from_token"], r["to_token"]) for r in hs.asking_price_history(rows, events).orderBy("version").collect()]
    assert got == [(1, 5.0, None, 1), (2, 5.0, 3, None)]
    assert apply_changes(rows, events).first()["lp"] == 5.0
