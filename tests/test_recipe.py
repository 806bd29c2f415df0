"""The saved recipe and fitted steps: what was fitted stays, and later rows change nothing. Listings are made up."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from parcelspark.operators import derive as dv
from parcelspark.operators import encode as en
from parcelspark.operators.prepare import with_basics
from parcelspark.plans.recipe import SavedRecipe
from tests.helpers import listings

VOCAB = [("heat", "gas", "gas"), ("heat", "gas/oil", "gas"), ("heat", "gas/oil", "oil"), ("heat", "-", "other")]


def features(df):
    return {(r["_id"], r["feature"]): r["value"] for r in df.collect()}


def test_saved_recipe_gives_the_same_features_later(spark):
    vocab = spark.createDataFrame(VOCAB, "col string, raw string, token string")
    day1 = with_basics(listings(spark, [{"_id": "a", "pstyl": "Loft", "heat": "gas", "bdrms": 2.0}, {"_id": "b", "pstyl": "Loft", "heat": "gas/oil", "bdrms": 4.0},
                                        {"_id": "c", "pstyl": "Barn", "heat": "gas"}]))
    recipe = SavedRecipe(spark, tempfile.mkdtemp(prefix="recipe-"), "1")
    assert not recipe.saved() and recipe.fit(day1, vocab).saved()
    first = features(recipe.apply(day1))
    assert [first[i, "pstyl"] for i in "abc"] == [0.0, 0.0, 1.0]
    assert [first[i, "heat"] for i in "abc"] == [0.0, 1.0, 0.0]  # gas is carried by all, oil by one
    assert [first[i, "bdrms"] for i in "abc"] == [2.0, 4.0, 3.0]
    assert first["a", "lp"] is None and first["a", "zone"] == 0.0  # no mean; a missing label reads 'unknown'
    later = with_basics(listings(spark, [{"_id": "a", "pstyl": "Loft", "heat": "gas", "bdrms": 2.0},
                                         *[{"_id": f"n{i}", "pstyl": s, "heat": "wood", "bdrms": 9.0} for i, s in enumerate(["Yurt", "Yurt", "Cave", None])]]))
    again = SavedRecipe(spark, recipe.path.rsplit("/", 1)[0], "1")
    got = features(again.apply(later))
    assert {k: v for k, v in got.items() if k[0] == "a"} == {k: v for k, v in first.items() if k[0] == "a"}
    assert [got[f"n{i}", "pstyl"] for i in range(4)] == [3.0, 3.0, 2.0, 4.0]  # new codes in order of label
    assert got["n0", "heat"] == 2.0 and got["n3", "bdrms"] == 9.0
    assert features(again.apply(later.where("_id = 'n0'"))) == {k: v for k, v in got.items() if k[0] == "n0"}
    assert again.apply(later.limit(0)).count() == 0


def test_tokens_and_their_codes_need_no_grouping_by_listing(spark, monkeypatch):
    vocab = spark.createDataFrame([*VOCAB, ("heat", "void", None), ("heat", None, "lost"), ("feat", "pool", "pool"), ("feat", "park", "park"),
                                   ("feat", "park", "green"), ("fce", None, "n")], "col string, raw string, token string")
    rows = listings(spark, [{"_id": "a", "heat": "gas/oil", "feat": ["park", None, "pool", "park"]}, {"_id": "b", "heat": "coal", "feat": ["mill"]},
                            {"_id": "c", "feat": []}, {"_id": "d", "heat": "void", "feat": [None], "fce": "N"}])
    codes = spark.createDataFrame([("heat", "gas", 0), ("heat", "oil", 1), ("feat", "pool", 4), ("feat", "pool", 2), ("feat", "park", 3), ("heat", None, 9)],
                                  "col string, label string, i int")
    found = []
    for most in (en.SEARCHED, 3, 0):  # all columns within the row, some, and none
        monkeypatch.setattr(en, "SEARCHED", most)
        tokens = en.listing_tokens(rows, vocab)
        rarest = en.rarest_token(tokens, codes)
        by_id = "keys=[_id" in rarest._jdf.queryExecution().executedPlan().toString()
        assert by_id == (most < 4)
        found.append(({(r["_id"], r["col"]): sorted(r["tokens"]) for r in tokens.collect()}, {(r["_id"], r["col"]): r["category"] for r in rarest.collect()}))
    assert found[0] == found[1] == found[2]
    sets, ranks = found[0]
    assert {k: v for k, v in sets.items() if v} == {("a", "heat"): ["gas", "oil"], ("b", "heat"): ["other"], ("a", "feat"): ["green", "park", "pool"]}
    assert len(sets) == len(ranks) == 12 and {k: v for k, v in ranks.items() if v is not None} == {("a", "heat"): 1, ("a", "feat"): 4}


def test_fitted_steps_read_earlier_results_and_share_passes(spark, monkeypatch):
    steps = [
        dv.FittedStep("mean", ["a_c"], lambda row, f: {"a_c": row["a"] - f["m"]}, source="a", fit=lambda row: {"m": F.avg(row["a"])}),
        dv.FittedStep("two", ["lo", "hi"], lambda row, _: {"lo": row["b"] - 1, "hi": row["b"] + 1}, source="b"),
        dv.FittedStep("gone", ["g"], lambda row, _: {"g": row["none"]}, source="none"),
        dv.FittedStep("top", ["t"], lambda row, f: {"t": row["hi"] / f["m"]}, fit=lambda row: {"m": F.max(row["hi"])}),
        dv.FittedStep("both", ["x"], lambda row, f: {"x": row["a_c"] * f["s"]}, fit=lambda row: {"s": F.sum(F.abs(row["a_c"]) + row["lo"])}),
    ]
    df = spark.createDataFrame([(1.0, 1.0), (3.0, 3.0), (None, 7.0)], "a double, b double")
    passes, agg = [], type(df).agg
    monkeypatch.setattr(type(df), "agg", lambda self, *c: passes.append(len(c)) or agg(self, *c))
    fitted = dv.fit_steps(df, steps)
    assert passes == [2, 1] and fitted == {"mean": {"m": 2.0}, "top": {"m": 8.0}, "both": {"s": 4.0}}
    path = tempfile.mkdtemp(prefix="steps-") + "/fit"
    dv.save_fit(spark, fitted, path)
    other = dv.apply_steps(spark.createDataFrame([(5.0, 3.0)], "a double, b double"), steps, dv.load_fit(spark, path))
    assert other.columns == ["a", "b", "a_c", "lo", "hi", "t", "x"] and tuple(other.first()) == (5.0, 3.0, 3.0, 2.0, 4.0, 0.5, 12.0)
    with pytest.raises(ValueError, match="without a fit"):
        dv.apply_steps(df, steps, {})
    assert dv.fit_steps(df.limit(0), steps)["top"] == {"m": None}
