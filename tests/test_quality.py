"""Checks of queries without an exact SQL statement: approximation bounds, a numeric
cross-check of the principal components, and held-out quality of model-based fills and
the additive valuation."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from parcelspark import jobs
from parcelspark.operators import filters as fl
from parcelspark.operators.prepare import with_basics
from parcelspark.plans import market as mk
from parcelspark.sources import tables as tb
from tests.conftest import data_dir


def test_approx_percentiles_within_one_percent_of_rank(spark):
    approx = {tuple(r[:4]): r for r in jobs.market_baseline_approx(spark, data_dir()).collect()}
    rows = fl.baseline_rows(tb.distinct_listings(spark, data_dir())).select("deal", "prov", "city", "type", "sp")
    prices = {}
    for r in rows.collect():
        prices.setdefault(tuple(r[:4]), []).append(r["sp"])
    for key, values in prices.items():
        values.sort()
        n = len(values)
        a = approx[key]
        assert a["n"] == n
        for p, col in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            exact_rank = p * (n - 1)
            ranks = [i for i, v in enumerate(values) if v == a[col]]
            assert ranks, "approximate percentile must be one of the prices"
            assert min(abs(i - exact_rank) for i in ranks) <= max(1, 0.01 * n) + 1


def test_distinct_street_counts_within_five_percent(spark):
    got = {r["city"]: r for r in jobs.street_count_approx(spark, data_dir()).collect()}
    d = tb.distinct_listings(spark, data_dir())
    exact = {r["city"]: r for r in d.groupBy("city").agg(
        F.count("*").alias("n"), F.count_distinct("st").alias("streets"), F.count_distinct("zip").alias("zips")).collect()}
    assert got.keys() == exact.keys()
    for city, e in exact.items():
        g = got[city]
        assert g["n"] == e["n"]
        for c in ("streets", "zips"):
            assert abs(g[c] - e[c]) <= max(1, 0.05 * e[c])


def test_principal_components_match_numpy(spark):
    d = tb.distinct_listings(spark, data_dir())
    got = [r["ratio"] for r in jobs.pca_features(spark, data_dir()).orderBy("c").collect()]
    x = np.array([[r[c] for c in mk.PCA_COLUMNS] for r in d.select(*mk.PCA_COLUMNS).collect()], dtype=float)
    x = x[~np.isnan(x).any(axis=1)]
    z = (x - x.mean(0)) / x.std(0)
    ev = np.sort(np.linalg.eigvalsh(np.cov(z, rowvar=False)))[::-1]
    assert np.allclose(got, ev / ev.sum(), atol=1e-6)


def test_additive_valuation_beats_market_mean(spark):
    # markets need enough sales for stable ratios, so this check runs on the larger tables
    d = tb.distinct_listings(spark, data_dir("sf0.1"))
    _, held = mk.additive_valuation(fl.baseline_rows(d), with_basics(d))
    r = held.agg(F.avg(F.pow(F.col("sp") - F.col("estimate"), 2)).alias("m"),
                 F.avg(F.pow(F.col("sp") - F.col("m_mean"), 2)).alias("b"), F.count("*").alias("n")).first()
    assert r["n"] > 0 and r["m"] < r["b"]


def test_features_have_an_area_and_one_row_per_listing(spark):
    f = jobs.featurize_listings(spark, data_dir("sf0.001")).select("_id", "area").collect()
    assert f and len({r["_id"] for r in f}) == len(f)
    assert all(r["area"] and r["area"].strip() for r in f)
