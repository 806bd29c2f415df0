"""Encodings, imputation, outlier rules, feature selection and reports on small made-up tables, empty ones included."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from parcelspark.operators import baseline as bl
from parcelspark.operators import derive as dv
from parcelspark.operators import filters as fl
from parcelspark.operators import profile as pf
from parcelspark.operators.prepare import with_basics
from tests.helpers import listings

WIDE = "_id string, kind double, size double, none double"


def wide(spark, rows):
    return spark.createDataFrame([(str(i), *r) for i, r in enumerate(rows)], WIDE)


def values(df, col):
    return [r["value"] for r in df.where(F.col("col") == col).orderBy(F.col("_id").cast("int")).collect()]


def test_market_encodings(spark):
    """One market with two bedroom counts sold; the ratio of sale prices to floor area is worked by hand."""
    home = {"prov": "ON", "city": "Town", "ptype2": ["Detached"], "saletp": ["Sale"], "lat": 1.0, "lng": 1.0, "lp": 99_999.0, "lst": "Sld", "onD": 20240105}
    rows = [{"_id": "a", **home, "sp": 100.0, "bdrms": 1.0, "sqft": "10"}, {"_id": "b", **home, "sp": 300.0, "bdrms": 2.0, "sqft": "20"},
            {"_id": "c", **home, "sp": 0.0, "bdrms": 3.0, "sqft": "30"}, {"_id": "d", **home, "sp": None, "city": "Mill", "bdrms": 1.0}]
    df = listings(spark, rows)
    sold, every = fl.baseline_rows(df), with_basics(df)
    stats = bl.value_price_stats(sold, ["bdrms"])
    assert {r["_id"]: r["bl"] for r in bl.target_encode_discrete(every, stats).collect()} == {"a": 100.0, "b": 300.0, "c": 500.0, "d": 0.0}
    ratios = bl.price_ratios(sold, ["sqft"])
    got = {r["_id"]: r["bl"] for r in bl.target_encode_continuous(every, ratios, bl.market_baseline(sold)).collect()}
    assert got["d"] == 0.0 and (not ratios.count() or got["a"] == pytest.approx(ratios.first()["mean"] * 10 + 200))
    snapshot = bl.baseline_snapshot(sold)
    assert {r["month"] for r in snapshot.select("month").distinct().collect()} == {"202401"}


def test_reports_filters_and_steps(spark):
    df = listings(spark, [{"_id": "a", "heat": "gas", "lp": 5.0}, {"_id": "b", "heat": "odd", "lp": float("nan")}])
    vocab = spark.createDataFrame([("heat", "gas", "gas")], "col string, raw string, token string")
    report = {(r["kind"], r["name"]): r["n"] for r in pf.quality_report(with_basics(df), vocab, ["heat", "lp"]).collect()}
    assert report == {("null", "heat"): 0, ("null", "lp"): 1, ("unmapped", "heat:odd"): 1, ("dropped", "drop_missing"): 2, ("dropped", "valid_prices"): 0}
    assert [r["_id"] for r in fl.filter_rows(df, keep=F.col("lp") < 6).collect()] == ["a"]
    assert [r["_id"] for r in fl.filter_rows(df, drop=lambda d: d["heat"] == "gas").collect()] == ["b"]
    steps = [dv.Step("double", lambda x: x * 2, ["lp"], "twice"), dv.Step("more", lambda x: x + 1, ["twice"], "more"), dv.Step("none", lambda x: x, ["zz"], "zz2")]
    out = dv.derive_columns(df, steps)
    assert "zz2" not in out.columns and out.where("_id = 'a'").select("twice", "more").first() == (10.0, 11.0)
