"""The live inventory equals the inventory of the listings after all changes, however the stream arrives."""

from __future__ import annotations

import os
import tempfile

from parcelspark import jobs
from parcelspark.schema import TABLES
from parcelspark.sources import tables as tb
from parcelspark.streaming import current as cu
from tests.conftest import data_dir
from tests.helpers import listings
from tests.test_streams_and_models import _split_source, _stage


def counts(df):
    return {tuple(r[:4]): (r["n"], r["n_priced"], r["ask_mean"] and round(r["ask_mean"], 4)) for r in df.collect()}


def test_inventory_after_restart_repeats_and_late_parts(spark):
    """Parts hold every third event, so events of a listing arrive out of order; the last part comes twice."""
    tmp = tempfile.mkdtemp(prefix="inventory-")
    parts = _split_source(spark, "listing_changes", 3, os.path.join(tmp, "src"))
    base, root, start = os.path.join(tmp, "base"), os.path.join(tmp, "state"), tb.distinct_listings(spark, data_dir())
    _stage(spark, parts, 1, base, "listing_changes")
    cu.live_inventory(spark, base, start, root)
    _stage(spark, [*parts, parts[2]], 4, base, "listing_changes")
    now = cu._counts(jobs.apply_listing_changes(spark, data_dir())).selectExpr("*", "cast(ask_sum as double) / nullif(n_priced, 0) as ask_mean")
    assert counts(cu.live_inventory(spark, base, start, root, max_files_per_trigger=2)) == counts(now)


def test_listing_moves_between_markets(spark):
    """Made-up homes: one is sold out of Town, one moves to Mill, one is deleted and comes back without a price."""
    home = {"prov": "ON", "city": "Town", "saletp": ["Sale"], "ptype2": ["Detached"], "status": "A", "lp": 100.0}
    rows = listings(spark, [{"_id": i, **home} for i in "abcd"])
    doc = '{"_id": "c", "prov": "ON", "city": "Town", "saletp": ["Sale"], "ptype2": ["Detached"], "status": "A"}'
    base = tempfile.mkdtemp(prefix="moves-")
    spark.createDataFrame([(1, None, "update", ("a",), ({"status": "U"}, []), None), (2, None, "update", ("b",), ({"city": "Mill", "lp": "300"}, []), None),
                           (3, None, "delete", ("c",), None, None), (5, None, "insert", ("c",), None, doc), (4, None, "update", ("c",), ({"lp": "7"}, []), None)],
                          TABLES["listing_changes"]).write.parquet(f"{base}/listing_changes.parquet")
    got = counts(cu.live_inventory(spark, base, rows, tempfile.mkdtemp(prefix="state-")))
    assert got == {(0, "ON", "Town", "Detached"): (2, 1, 100.0), (0, "ON", "Mill", "Detached"): (1, 1, 300.0)}


def test_changes_are_kept_once_per_field_over_many_batches(spark, monkeypatch):
    """Nine batches of made-up price changes: a restart in the middle and merged parts leave the last price, however often it came."""
    monkeypatch.setattr(cu, "MERGE_EVERY", 3)
    home = {"prov": "ON", "city": "Town", "saletp": ["Sale"], "ptype2": ["Detached"], "status": "A", "lp": 100.0}
    rows, base, root = listings(spark, [{"_id": i, **home} for i in "ab"]), tempfile.mkdtemp(prefix="prices-"), tempfile.mkdtemp(prefix="state-")

    def send(token, listing, price):
        spark.createDataFrame([(token, None, "update", (listing,), ({"lp": str(price)}, []), None)], TABLES["listing_changes"]).coalesce(1).write.mode("append").parquet(f"{base}/listing_changes.parquet")

    for token in (1, 5, 4, 2, 3):
        send(token, "a", 100 * token)
    assert counts(cu.live_inventory(spark, base, rows, root, max_files_per_trigger=1)) == {(0, "ON", "Town", "Detached"): (2, 2, 300.0)}
    for token in (6, 7, 9, 8):
        send(token, "b", 100 * token)
    assert counts(cu.live_inventory(spark, base, rows, root, max_files_per_trigger=1)) == {(0, "ON", "Town", "Detached"): (2, 2, 700.0)}
    kept = spark.read.parquet(f"{root}/_ck_inventory_changes/merged-3").select("_id", "field", "text").collect()
    assert list(map(tuple, kept)) == [("a", "lp", "500")]
