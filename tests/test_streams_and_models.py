"""Streams equal their batch result across restarts; models beat the mean on a planted
signal."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from parcelspark.operators import changes as chg
from parcelspark.operators import estimates as es
from parcelspark.plans import scoring as sc
from parcelspark.schema import TABLES
from parcelspark.sources import tables as tb
from parcelspark.streaming import current as cu
from parcelspark.streaming import feeds as fd
from tests.conftest import data_dir
from tests.helpers import listings


def _split_source(spark, name: str, parts: int, tmp: str) -> list[str]:
    """Write ``name`` as ``parts`` parquet files, each in its own staging folder."""
    df = tb.read_table(spark, data_dir(), name)
    out = []
    for i in range(parts):
        p = os.path.join(tmp, f"part{i}")
        (df.where(F.pmod(F.col(df.columns[0]), F.lit(parts)) == i).coalesce(1)
         .write.mode("overwrite").parquet(p))
        out.append(p)
    return out


def _stage(spark, src_parts, upto: int, root: str, name: str):
    """Expose the first ``upto`` parts as ``<root>/<name>.parquet`` (a folder table)."""
    import shutil

    dest = os.path.join(root, f"{name}.parquet")
    os.makedirs(dest, exist_ok=True)
    for i, p in enumerate(src_parts[:upto]):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(p, f), os.path.join(dest, f"p{i}-{f}"))


def test_rescore_stream_restart_equals_batch(spark):
    tmp = tempfile.mkdtemp(prefix="stream-")
    parts = _split_source(spark, "listing_changes", 3, os.path.join(tmp, "src"))
    base, root = os.path.join(tmp, "base"), os.path.join(tmp, "state")
    ids = tb.distinct_listings(spark, data_dir()).select("_id")
    _stage(spark, parts, 1, base, "listing_changes")
    fd.rescore_queue(spark, base, root, ids, max_files_per_trigger=1)
    _stage(spark, parts, 3, base, "listing_changes")
    streamed = fd.rescore_queue(spark, base, root, ids, max_files_per_trigger=1)
    ch = tb.unique_changes(tb.listing_changes(spark, data_dir()))
    batch = (chg.relevant_changes(ch).select("token", F.col("documentKey._id").alias("_id"))
             .join(ids, "_id", "left_semi").groupBy("_id")
             .agg(F.min("token").alias("first_token"), F.max("token").alias("last_token"), F.count("*").alias("n_events")))
    assert sorted(streamed.collect()) == sorted(batch.collect())


def test_estimate_stream_equals_batch_write_back(spark):
    tmp = tempfile.mkdtemp(prefix="est-")
    parts = _split_source(spark, "estimate_writes", 4, os.path.join(tmp, "src"))
    base, root = os.path.join(tmp, "base"), os.path.join(tmp, "state")
    ids = tb.distinct_listings(spark, data_dir()).select("_id")
    # later writes arrive first: parts are staged in reverse
    parts = parts[::-1]
    _stage(spark, parts, 2, base, "estimate_writes")
    fd.estimate_upsert_stream(spark, base, root, ids, max_files_per_trigger=1)
    _stage(spark, parts, 4, base, "estimate_writes")
    streamed = fd.estimate_upsert_stream(spark, base, root, ids, max_files_per_trigger=1)
    batch = es.current_estimates(tb.estimate_writes(spark, data_dir()), ids).select(*streamed.columns)
    assert sorted(streamed.collect()) == sorted(batch.collect())


def test_resume_without_position_is_an_error(spark):
    tmp = tempfile.mkdtemp(prefix="follow-")
    ids = tb.distinct_listings(spark, data_dir()).select("_id")
    try:
        fd.backfill_then_follow(spark, data_dir(), tmp, ids, tb.listing_changes(spark, data_dir()), resume=True)
    except RuntimeError:
        return
    raise AssertionError("resume without a saved position must fail")


def _tree_scorer(spark):
    """Two trees for the value of detached homes in Plantville: 300,000, and by floor area
    0 or 50,000 or an absurd amount. The models are made up for the test."""
    key = {"segment": "D.ON.Central.Plantville.S", "accuracy": 9000, "ts": None, "path": ""}
    registry = spark.createDataFrame(
        [{"model_id": 1, "name": "value", "model_name": "gbt", "x_cols": ["sqft_n"], "x_means": {"sqft_n": 1500.0}, **key}],
        TABLES["model_registry"])
    trees = spark.createDataFrame(
        [(1, 0, 0, "", 0.0, -1, -1, 300000.0), (1, 1, 0, "sqft_n", 1000.0, 1, 2, 0.0), (1, 1, 1, "", 0.0, -1, -1, 0.0),
         (1, 1, 2, "sqft_n", 5000.0, 3, 4, 0.0), (1, 1, 3, "", 0.0, -1, -1, 50400.0), (1, 1, 4, "", 0.0, -1, -1, 9e9)],
        TABLES["model_trees"])
    return sc.load_scorer(registry, trees, None, spark.createDataFrame([], TABLES["label_state"]),
                          spark.createDataFrame([("heat", "-", "other")], TABLES["token_vocab"]),
                          spark.createDataFrame([("ON", "Plantville", "Central", 9)], TABLES["area_lookup"]))


def _home(i: str, **fields) -> dict:
    return {"_id": i, "onD": 20230101, "prov": "ON", "city": "Plantville", "ptype": "r", "ptype2": ["Detached"],
            "saletp": ["Sale"], "lp": 300000.0, **fields}


def test_tree_models_score_by_hand_worked_paths(spark):
    homes = [_home("a", sqft="1000"), _home("b", sqft="1001"), _home("c"), _home("d", sqft="9000"),
             _home("e", sqft="900", saletp=["Lease"]), _home("f", sqft="900", city="Elsewhere")]
    got = {r["_id"]: (r["target"], r["estimate"], r["acu"]) for r in sc.score(listings(spark, homes), _tree_scorer(spark)).collect()}
    # c has no floor area and takes the model's mean; d is out of range; e and f have no model
    assert got == {"a": ("value", 300000.0, 9000), "b": ("value", 350000.0, 9000), "c": ("value", 350000.0, 9000),
                   "d": ("value", 0.0, 9000)}


def test_changed_listing_is_scored_as_it_is_now(spark):
    """Only a has a relevant change; it arrives in two parts with a restart between, and the second part again."""
    base, root = tempfile.mkdtemp(prefix="changes-"), tempfile.mkdtemp(prefix="est-")
    store = es.EstimateStore(spark, root + "/estimates")
    rescorer = cu.Rescorer(listings(spark, [_home("a", sqft="900"), _home("b", sqft="900")]), _tree_scorer(spark), store, root)

    def estimates():
        return {r["_id"]: r["value"] for r in store.read().collect()}

    def arrive(*events):
        spark.createDataFrame(events, TABLES["listing_changes"]).write.mode("append").parquet(f"{base}/listing_changes.parquet")
        rescorer.follow(base)

    arrive((4, None, "update", ("b",), ({"value_m1": "5"}, []), None), (5, None, "update", ("a",), ({"sqft": "800"}, []), None))
    assert estimates() == {"a": 300000.0}
    rescorer.backfill()
    assert estimates() == {"a": 300000.0, "b": 300000.0}
    for _ in range(2):
        arrive((6, None, "update", ("a",), ({"sqft": "2000"}, []), None), (7, None, "insert", ("new",), None, "{}"))
        assert estimates() == {"a": 350000.0, "b": 300000.0}


def test_rescored_ids_are_written_back(spark):
    """Ids of relevant changes get estimates in the estimate log after the stream runs."""
    from parcelspark import jobs

    tmp = tempfile.mkdtemp(prefix="rescore-")
    queue = jobs.rescore_stream(spark, data_dir(), root=tmp)
    written = spark.read.parquet(os.path.join(tmp, "estimates"))
    assert written.count() > 0
    assert written.join(queue.select("_id"), "_id", "left_anti").count() == 0
