"""Hand-worked cases and invariants of the table operators."""

from __future__ import annotations

import datetime as dt
import math
import tempfile

import numpy as np
from pyspark.sql import functions as F

from parcelspark.operators import baseline as bl
from parcelspark.operators import changes as chg
from parcelspark.operators import encode as en
from parcelspark.operators import estimates as es
from parcelspark.operators import filters as fl
from parcelspark.operators import profile as pf
from parcelspark.operators import windows as wn
from parcelspark.operators.prepare import with_basics
from parcelspark.schema import LISTING_CHANGES, ESTIMATE_WRITES
from tests.helpers import listings


def test_label_dictionary_order(spark):
    df = listings(spark, [{"_id": str(i), "pstyl": v} for i, v in enumerate("mnoonn")] + [{"_id": "x"}])
    d = en.label_dictionary(with_basics(df), ["pstyl"])
    assert {r["label"]: r["i"] for r in d.collect()} == {"n": 0, "o": 1, "m": 2}


def test_extend_dictionary_keeps_saved_codes(spark):
    state = spark.createDataFrame([("pstyl", "n", 0, 5), ("pstyl", "o", 1, 2)], "col string, label string, i int, cnt bigint")
    df = listings(spark, [{"_id": "1", "pstyl": "z"}, {"_id": "2", "pstyl": "b"}, {"_id": "3", "pstyl": "n"},
                          {"_id": "4"}])
    ext = en.extend_dictionary(state, with_basics(df), ["pstyl"])
    got = {r["label"]: r["i"] for r in ext.collect()}
    assert got == {"n": 0, "o": 1, "b": 2, "unknown": 3, "z": 4}
    again = en.extend_dictionary(ext, with_basics(df), ["pstyl"])
    assert again.count() == ext.count()


def test_numeric_profile_zero_to_nine(spark):
    df = listings(spark, [{"_id": str(i), "bdrms": float(i)} for i in range(10)])
    r = pf.numeric_profile(df, ["bdrms"]).first()
    assert r["count"] == 10 and r["mean"] == 4.5 and r["median"] == 4.5
    assert math.isclose(r["variance"], 9.1667, abs_tol=1e-4) and abs(r["skewness"]) < 1e-12
    assert math.isclose(r["kurtosis"], -1.2242, abs_tol=1e-4)


def test_synthesize_unseen(spark):
    keys = "deal int, prov string, city string, type string"
    stats = spark.createDataFrame([(0, "P", "C", "Condo", "bdrms", "1.0", 500.0, 50.0), (0, "P", "C", "Condo", "bdrms", "2.0", 700.0, 70.0)],
                                  f"{keys}, feature string, value string, mean double, median double")
    vals = spark.createDataFrame([(0, "P", "C", "Condo", v) for v in (3.0, 0.0, 1.5, 5.0, 1.0)], f"{keys}, v double")
    got = {r["value"]: (r["mean"], r["median"]) for r in bl.synthesize_unseen(vals, stats).collect()}
    assert got == {3.0: (900.0, 90.0), 0.0: (300.0, 30.0), 1.5: (600.0, 60.0), 5.0: (0.0, 0.0)}


def test_valid_price_boundaries(spark):
    df = listings(spark, [
        {"_id": "s1", "saletp": ["Sale"], "lp": 9999.0}, {"_id": "s2", "saletp": ["Sale"], "lp": 10000.0},
        {"_id": "l1", "saletp": ["Lease"], "lpr": 100000.0}, {"_id": "l2", "saletp": ["Lease"], "lpr": 100001.0},
        {"_id": "c1", "saletp": ["Sale"], "lp": 500000.0, "lst": "Sld"},
        {"_id": "n1", "lst": "New"},
    ])
    kept = {r["_id"] for r in fl.valid_prices(with_basics(df)).collect()}
    assert kept == {"s2", "l1", "n1"}


def test_interpolate_linear(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [(i, "L1", "value_m1", v, 1.0, 0, t0 + dt.timedelta(days=i)) for i, v in enumerate([None, 1.0, None, 4.0, None])]
    w = spark.createDataFrame(rows, ESTIMATE_WRITES)
    got = [r["value_i"] for r in wn.interpolate_linear(w).orderBy("write_id").collect()]
    assert got == [1.0, 1.0, 2.0, 4.0, 4.0]
    # cutting the history into daily chunks gives the same answer
    by_day = wn.interpolate_linear(w, chunk=F.date_trunc("day", "written_at"))
    assert [r["value_i"] for r in by_day.orderBy("write_id").collect()] == got


def test_fill_timestamps_across_chunks(spark):
    t = dt.datetime(2024, 1, 1)
    times = [None, t, None, None, t + dt.timedelta(hours=5), None]
    rows = [(i, times[i], "update", {"_id": "L1"}, None, None) for i in range(6)]
    ev = spark.createDataFrame(rows, LISTING_CHANGES).select("token", F.col("documentKey._id").alias("_id"), "clusterTime")
    whole = {r["token"]: r["ts_s"] for r in wn.fill_timestamps(ev).collect()}
    tiny = {r["token"]: r["ts_s"] for r in wn.fill_timestamps(ev, chunk_tokens=2).collect()}
    s0 = int(t.replace(tzinfo=dt.timezone.utc).timestamp())
    assert whole == tiny == {0: s0, 1: s0, 2: s0, 3: s0, 4: s0 + 5 * 3600, 5: s0 + 5 * 3600}


def test_usable_writes(spark):
    t = dt.datetime(2024, 1, 1)
    w = spark.createDataFrame([(1, "a", "value_m1", 650000.0, 9100.0, 0, t), (2, "b", "value_m1", 0.0, 9100.0, 0, t),
                               (3, "c", "value_m1", 650000.0, 0.0, 0, t), (1, "a", "value_m1", 650000.0, 9100.0, 0, t)],
                              ESTIMATE_WRITES)
    assert [r["_id"] for r in es.usable_writes(w).collect()] == ["a"]


def test_upsert_keeps_newer_and_replays_are_harmless(spark):
    t = dt.datetime(2024, 1, 1)
    new = spark.createDataFrame([(2, "a", "value_m1", 2.0, 1.0, 1, t + dt.timedelta(days=1))], ESTIMATE_WRITES)
    old = spark.createDataFrame([(1, "a", "value_m1", 1.0, 1.0, 0, t)], ESTIMATE_WRITES)
    store = es.EstimateStore(spark, tempfile.mkdtemp(prefix="estimates-") + "/store")
    assert store.read().count() == 0
    for writes in (old.limit(0), new, old, new):
        store.upsert(writes)
    assert [r["value"] for r in store.read().collect()] == [2.0]


def test_relevant_changes(spark):
    rows = [(1, None, "insert", {"_id": "a"}, None, "{}"),
            (2, None, "update", {"_id": "a"}, {"updatedFields": {"lp": "1"}, "removedFields": []}, None),
            (3, None, "update", {"_id": "a"}, {"updatedFields": {"value_m1": "1"}, "removedFields": []}, None),
            (4, None, "replace", {"_id": "a"}, None, "{}"), (5, None, "delete", {"_id": "a"}, None, None)]
    ch = spark.createDataFrame(rows, LISTING_CHANGES)
    assert sorted(r["token"] for r in chg.relevant_changes(ch).collect()) == [1, 2]
    assert sorted(r["token"] for r in chg.relevant_changes(ch, extra_ops=("replace", "delete")).collect()) == [1, 2, 4, 5]


def test_apply_changes_in_token_order(spark):
    base = listings(spark, [{"_id": "a", "lp": 1.0, "city": "X"}, {"_id": "b", "lp": 2.0}])
    t = dt.datetime(2024, 1, 1)
    rows = [
        (1, t, "update", {"_id": "a"}, {"updatedFields": {"lp": "5", "junk": "1"}, "removedFields": ["city"]}, None),
        (2, t, "delete", {"_id": "b"}, None, None),
        (3, t, "update", {"_id": "b"}, {"updatedFields": {"lp": "9"}, "removedFields": []}, None),
        (4, t, "update", {"_id": "z"}, {"updatedFields": {"lp": "9"}, "removedFields": []}, None),
        (5, t, "insert", {"_id": "c"}, None, '{"_id": "c", "lp": 3, "ptype2": ["Detached"]}'),
        (6, t + dt.timedelta(hours=1), "update", {"_id": "c"},
         {"updatedFields": {"ptype2": '["Condo Apt"]', "onD": "bad"}, "removedFields": []}, None),
    ]
    out = {r["_id"]: r for r in chg.apply_changes(base, spark.createDataFrame(rows, LISTING_CHANGES)).collect()}
    assert set(out) == {"a", "c"}
    assert out["a"]["lp"] == 5.0 and out["a"]["city"] is None
    assert out["c"]["lp"] == 3.0 and out["c"]["ptype2"] == ["Condo Apt"] and out["c"]["onD"] is None
    assert out["c"]["_mt"].replace(tzinfo=None) == t + dt.timedelta(hours=1)


def test_street_position(spark):
    codes = spark.createDataFrame([("a", "st", 3)], "_id string, col string, code int")
    d = listings(spark, [{"_id": "a", "st_num": "3"}, {"_id": "b", "st_num": "4"}])
    got = {r["_id"]: r["pos"] for r in en.street_position(codes, d).collect()}
    assert got == {"a": 300003, "b": None}


def test_sample_rows_repeatable(spark):
    df = listings(spark, [{"_id": f"L{i}"} for i in range(300)])
    a = sorted(r["_id"] for r in fl.sample_rows(df, 50, seed=3).collect())
    b = sorted(r["_id"] for r in fl.sample_rows(df.repartition(7), 50, seed=3).collect())
    assert a == b and len(a) == 50
    assert len(fl.sample_rows(df, 1000, seed=3).collect()) == 300


def test_bracketed_quantiles_match_percentile(spark):
    from parcelspark.operators.quantiles import exact_quantiles

    rows = spark.range(0, 5003).select((F.col("id") % 3).alias("g"),
                                       (F.pmod(F.xxhash64("id"), F.lit(997)) / 7.0).alias("x"))
    probs = [0.05, 0.25, 0.5, 0.75, 0.95]
    got = {r["g"]: [r[f"q{i}"] for i in range(5)] for r in exact_quantiles(rows, ["g"], "x", probs).collect()}
    want = {r["g"]: r["q"] for r in rows.groupBy("g").agg(F.percentile("x", F.array(*[F.lit(p) for p in probs])).alias("q")).collect()}
    assert got.keys() == want.keys()
    for g in want:
        assert np.allclose(got[g], want[g], rtol=0, atol=1e-9)


def test_unseen_values_of_markets_with_and_without_statistics(spark):
    """Town knows prices of one and two bedrooms; nothing was sold in Hamlet. The prices are made up for the test."""
    from parcelspark.operators.baseline import synthesize_unseen

    market = "deal int, prov string, city string, type string"
    stats = spark.createDataFrame([(0, "ON", "Town", None, "bdrms", "1.0", 500.0, 400.0), (0, "ON", "Town", None, "bdrms", "2.0", 700.0, 500.0)],
                                  f"{market}, feature string, value string, mean double, median double")
    seen = [("Town", v) for v in (0.0, 1.0, 1.5, 2.0, 3.0, 5.0)] + [("Hamlet", 2.0), ("Hamlet", 2.0), ("Hamlet", None)]
    values = spark.createDataFrame([(0, "ON", city, None, v) for city, v in seen], f"{market}, v double")
    got = {(r["city"], r["value"]): (r["mean"], r["median"]) for r in synthesize_unseen(values, stats).collect()}
    assert got == {("Town", 0.0): (300.0, 300.0), ("Town", 1.5): (600.0, 450.0), ("Town", 3.0): (900.0, 600.0),
                   ("Town", 5.0): (0.0, 0.0), ("Hamlet", 2.0): (0.0, 0.0)}
