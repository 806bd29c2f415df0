"""The estimate store: usable writes, current estimates per (listing, target), upserts,
per-listing estimate columns, drift, staleness, coverage, accuracy and price gaps.

"Latest" is always an aggregation (``max_by`` over ``(written_at, write_id)``), which
combines map-side, so a listing with very many writes is not a hot task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelspark.functions.numbers import nan_null
from parcelspark.operators.filters import null_safe_join
from parcelspark.session import path_exists
from parcelspark.targets import STORED_TARGETS, round_estimate, targets

ORDER = ["written_at", "write_id"]
STORE_SCHEMA = "_id string, target string, value double, acu double, _mt timestamp, write_id bigint"


def usable(c: str) -> Column:
    v = nan_null(c)
    return v.isNotNull() & (v != 0)


def usable_writes(writes: DataFrame) -> DataFrame:
    """Writes whose estimate and accuracy are both usable numbers (not NULL, NaN or 0),
    one row per ``write_id``; an estimate and its accuracy land together."""
    return writes.dropDuplicates(["write_id"]).where(usable("value") & usable("acu"))


def latest_per_key(writes: DataFrame, keys=("_id", "target")) -> DataFrame:
    """The write with the latest ``written_at`` per key (ties to the larger write_id)."""
    w = F.max_by(F.struct("value", "acu", "written_at", "write_id"), F.struct(*ORDER))
    return (writes.groupBy(*keys).agg(w.alias("_w"))
            .select(*keys, "_w.value", "_w.acu", F.col("_w.written_at").alias("_mt"),
                    F.col("_w.write_id").alias("write_id")))


def current_estimates(writes: DataFrame, listing_ids: DataFrame | None = None) -> DataFrame:
    """Current estimate per (listing, target) from the write log; writes for ids absent
    from ``listing_ids`` are skipped."""
    u = usable_writes(writes)
    if listing_ids is not None:
        u = u.join(listing_ids.select("_id").distinct(), "_id", "left_semi")
    return latest_per_key(u).drop("write_id")


def as_writes(estimates: DataFrame, batch_id: int) -> DataFrame:
    """Estimates (``_id``, ``target``, ``estimate``, ``acu``) as writes of the estimate store."""
    stored = F.create_map(*[x for t in targets().values() for x in (F.lit(t.name), F.lit(t.stored))])
    return estimates.select(
        F.xxhash64(F.lit(batch_id), "_id", "target").alias("write_id"), "_id",
        F.try_element_at(stored, F.col("target")).alias("target"), F.col("estimate").alias("value"),
        F.col("acu").cast("double").alias("acu"), F.current_timestamp().alias("written_at"))


class EstimateStore:
    """The estimate table by listing and target, kept as a Parquet log of upserts.

    ``upsert`` only adds files, so a job that stops halfway loses nothing and a batch costs as much as it
    holds. The latest estimate of a key counts, so a replayed or late batch changes nothing."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def upsert(self, writes: DataFrame) -> None:
        """Add the latest usable write of every listing and target."""
        latest_per_key(usable_writes(writes)).write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        """Current estimates: ``_id``, ``target``, ``value``, ``acu``, ``_mt``."""
        log = (self.spark.read.schema(STORE_SCHEMA).parquet(self.path) if path_exists(self.spark, self.path)
               else self.spark.createDataFrame([], STORE_SCHEMA))
        return latest_per_key(log.withColumnRenamed("_mt", "written_at")).drop("write_id")


def merge_estimates(listing_ids: DataFrame, current: DataFrame, targets=STORED_TARGETS) -> DataFrame:
    """One row per listing with ``<target>`` and ``<target>_acu`` columns (NULL if none)."""
    wide = (current.where(F.col("target").isin(*targets)).groupBy("_id").pivot("target", list(targets))
            .agg(F.first("value").alias("v"), F.first("acu").alias("a")))
    cols = []
    for t in targets:
        cols += [F.col(f"{t}_v").alias(t), F.col(f"{t}_a").alias(f"{t}_acu")]
    return listing_ids.select("_id").join(wide, "_id", "left").select("_id", *cols)


def estimate_drift(writes: DataFrame) -> DataFrame:
    """Per (listing, target) with two or more usable writes: the previous and last
    values and ``last / prev − 1``. Two aggregations (last, then last of the rest)."""
    u = usable_writes(writes)
    last = latest_per_key(u).select("_id", "target", F.col("value").alias("last"),
                                    F.col("write_id").alias("_last_id"))
    rest = u.join(last.select("_id", "target", "_last_id"), ["_id", "target"]).where(
        F.col("write_id") != F.col("_last_id"))
    prev = latest_per_key(rest).select("_id", "target", F.col("value").alias("prev"))
    return prev.join(last, ["_id", "target"]).select(
        "_id", "target", "prev", "last", (F.col("last") / F.col("prev") - 1).alias("change"))


def stale_estimates(listing_ids: DataFrame, relevant: DataFrame, current: DataFrame,
                    target: str = "value_m1") -> DataFrame:
    """Listings never estimated for ``target``, or whose latest relevant change is newer
    than their current estimate."""
    last_change = relevant.groupBy("_id").agg(F.max("clusterTime").alias("last_change"))
    last_write = current.where(F.col("target") == target).select("_id", F.col("_mt").alias("last_write"))
    j = listing_ids.select("_id").join(last_change, "_id", "left").join(last_write, "_id", "left")
    reason = F.when(F.col("last_write").isNull(), "never").when(
        F.col("last_change") > F.col("last_write"), "changed")
    return j.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "_id", "last_change", "last_write", "reason")


def estimate_coverage(listings: DataFrame, current: DataFrame, targets=STORED_TARGETS,
                      keys=("deal", "type", "city")) -> DataFrame:
    """Per target and segment: listings, listings with a current estimate, their share
    and mean accuracy."""
    keys = list(keys)
    rows = listings.select("_id", *keys, F.explode(F.array(*[F.lit(t) for t in targets])).alias("target"))
    j = rows.join(current.select("_id", "target", "acu"), ["_id", "target"], "left")
    return (j.groupBy("target", *keys)
            .agg(F.count("*").alias("n"), F.count("acu").alias("n_est"), F.avg("acu").alias("mean_acu"))
            .withColumn("share", F.col("n_est") / F.col("n"))
            .select("target", *keys, "n", "n_est", "share", "mean_acu"))


def top_k_per_group(df: DataFrame, keys: list[str], order: list[Column], k: int,
                    salt_buckets: int = 64, salt_of: str = "_id") -> DataFrame:
    """The first ``k`` rows per group in ``order`` with a ``rank`` column (1..k).

    Two stages keep a hot group balanced: each (group, salt) keeps its own top k, then
    at most ``k · salt_buckets`` candidates per group are ranked."""
    salt = F.pmod(F.xxhash64(F.col(salt_of)), F.lit(salt_buckets))
    s = df.withColumn("_salt", salt)
    pre = s.withColumn("_r", F.row_number().over(Window.partitionBy(*keys, "_salt").orderBy(*order)))
    cand = pre.where(F.col("_r") <= k).drop("_r", "_salt")
    return cand.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("int")
                           ).where(F.col("rank") <= k)


def overpriced_listings(listings: DataFrame, current: DataFrame, k: int = 20) -> DataFrame:
    """Per city, the ``k`` active sale listings whose asking price most exceeds the
    current value estimate (gap = lp / estimate − 1; ties by id)."""
    est = current.where((F.col("target") == "value_m1") & (F.col("value") > 0)).select(
        "_id", F.col("value").alias("estimate"))
    rows = (listings.where((F.col("status") == "A") & (F.col("deal") == 0) & (nan_null("lp") > 0))
            .select("_id", "city", "lp").join(est, "_id")
            .withColumn("gap", F.col("lp") / F.col("estimate") - 1))
    top = top_k_per_group(rows, ["city"], [F.desc("gap"), F.asc("_id")], k)
    return top.select("city", "_id", "lp", "estimate", "gap", "rank")


def score_models(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """``round(10000 · (1 − SSE / SST))`` half to even per group (0 when SST is 0) over
    (``y``, ``pred``) pairs; SST comes from the population variance, which Spark
    accumulates stably."""
    g = pairs.groupBy(*keys).agg(
        F.count("*").alias("n"), F.sum(F.pow(F.col("y") - F.col("pred"), 2)).alias("_sse"),
        (F.var_pop("y") * F.count("y")).alias("_sst"))
    acc = F.when(F.col("_sst") == 0, F.lit(0)).otherwise(
        F.bround(10000 * (1 - F.col("_sse") / F.col("_sst")), 0))
    return g.select(*keys, "n", acc.cast("bigint").alias("accuracy"))


def estimate_pairs(listings: DataFrame, current: DataFrame, targets=("value_m1", "sp_m1"),
                   keys=("deal", "type", "prov", "area", "city")) -> DataFrame:
    """(target, segment, y = closing price, pred = rounded current estimate) for sale
    listings with a positive closing price."""
    sales = listings.where((F.col("deal") == 0) & (nan_null("sp") > 0)).select(
        "_id", *keys, nan_null("sp").alias("y"))
    est = current.where(F.col("target").isin(*targets)).select(
        "_id", "target", round_estimate("value", "target").alias("pred"))
    return sales.join(est, "_id")


__all__ = ["EstimateStore", "as_writes", "current_estimates", "estimate_coverage", "estimate_drift", "estimate_pairs",
           "latest_per_key", "merge_estimates", "null_safe_join", "overpriced_listings",
           "score_models", "stale_estimates", "top_k_per_group", "usable_writes"]
