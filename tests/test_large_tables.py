"""Steps whose rows must not move, or pile up in a task, more than the work needs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from parcelspark import jobs
from parcelspark.operators import changes as chg
from parcelspark.operators.prepare import with_basics
from parcelspark.plans import market as mk
from parcelspark.plans import registry as rg
from parcelspark.schema import LISTING_CHANGES
from tests.helpers import listings


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_terms_are_counted_inside_their_document(spark):
    rows = spark.createDataFrame([("a", "Sun sun, THE sea"), ("b", "sea"), ("c", "the"), ("d", " ")], "_id string, rmks string")
    out = mk.text_tfidf(rows)
    assert "Aggregate [_id" not in plan(out)
    got = {(r["_id"], r["term"]): (r["tf"], r["idf"]) for r in out.collect()}
    assert got == {("a", "sun"): (pytest.approx(2 / 3), 3.0), ("a", "sea"): (pytest.approx(1 / 3), 1.5), ("b", "sea"): (1.0, 1.5)}


def test_replay_reads_the_listings_once(spark):
    rows = listings(spark, [{"_id": "a", "lp": 1.0}, {"_id": "b", "lp": 2.0, "rltr": "R"}])
    # made-up events: an update of a, a deletion of b, and one of an id that no listing has
    events = spark.createDataFrame([(1, None, "update", ("a",), ({"lp": "5"}, ["rltr"]), None), (2, None, "delete", ("b",), None, None),
                                    (3, None, "update", ("c",), ({"lp": "7"}, None), None)], LISTING_CHANGES)
    out = chg.apply_changes(rows, events)
    assert plan(out).count("LogicalRDD [_id") == 1
    assert [(r["_id"], r["lp"], r["rltr"]) for r in out.collect()] == [("a", 5.0, None)]


def test_unasked_listings_are_left_out_before_any_move(spark):
    rows = spark.range(20_000).select(F.col("id").cast("string").alias("_id"))
    ids = rows.where("_id % 100 = 0")
    marked = {r[0] for r in rg._marked(rows, ids).collect()}
    assert {r[0] for r in ids.collect()} <= marked and len(marked) < 210
    assert rg.fetch_by_ids(rows, ids).count() == 200


def test_feature_scores_of_no_rows(spark, tmp_path):
    listings(spark, []).write.parquet(f"{tmp_path}/listings.parquet")
    assert jobs.feature_scores(spark, str(tmp_path)).collect() == []


def test_valuation_keeps_the_rows_it_reads_again(spark):
    rows = with_basics(listings(spark, [
        {"_id": str(i), "prov": "ON", "city": "Town", "ptype2": ["Detached"], "saletp": ["Sale"], "sp": 1e5 + 1e4 * i, "sqft": str(1000 + 90 * i),
         "tax": str(900 + i * i), "onD": 20240101 + i} for i in range(20)]))
    estimates, _ = mk.additive_valuation(rows, rows)
    assert "LogicalRDD" not in plan(estimates)
    assert estimates.count() == 20


def test_replay_leaves_single_unchanged_listings_in_place(spark):
    """Made-up listings: b has a copy, c gets a new price, a and d are neither."""
    rows = listings(spark, [{"_id": i, "lp": 1.0} for i in "abbcd"])
    events = spark.createDataFrame([(1, None, "update", ("c",), ({"lp": "5"}, None), None), (2, None, "insert", ("e",), None, '{"lp": 7.0}')], LISTING_CHANGES)
    still, moved = plan(chg.replay(rows, events)).split("Join FullOuter")
    assert "LeftAnti" in still and "LeftSemi" in moved
    assert sorted((r["_id"], r["lp"]) for r in chg.replay(rows, events).collect()) == [("a", 1.0), ("b", 1.0), ("c", 5.0), ("d", 1.0), ("e", 7.0)]


def test_feature_scores_read_the_listings_once(spark, tmp_path, monkeypatch):
    listings(spark, []).write.parquet(f"{tmp_path}/listings.parquet")
    read, real = [], jobs.tb.listings
    monkeypatch.setattr(jobs.tb, "listings", lambda *a: read.append(a) or real(*a))
    jobs.feature_scores(spark, str(tmp_path))
    assert len(read) == 1
