"""The model registry: choosing the model to serve and ranking model features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelspark.functions.numbers import strip_ws
from parcelspark.operators.filters import marked as _marked

REGISTRY_KEYS = ["name", "model_name", "segment"]


def _order(policy: str) -> Column:
    orders = {"latest": ["ts", "model_id"], "best": ["accuracy", "ts", "model_id"]}
    if policy not in orders:
        raise ValueError("policy must be 'latest' or 'best'")
    return F.struct(*orders[policy])


def select_models(registry: DataFrame, policy: str = "latest") -> DataFrame:
    """One record per (name, model_name, segment): the latest (largest ts, ties to the
    larger model_id) or the best (largest accuracy, then ts, then model_id)."""
    rec = F.struct("model_id", "accuracy", "ts", "path")
    return (registry.groupBy(*REGISTRY_KEYS).agg(F.max_by(rec, _order(policy)).alias("_r"))
            .select(*REGISTRY_KEYS, "_r.model_id", "_r.accuracy", "_r.ts", "_r.path"))


def serving_models(registry: DataFrame, policy: str = "latest") -> DataFrame:
    """The registry row of the one model that serves each (name, segment), chosen as in
    ``select_models`` among all kinds of model."""
    return (registry.groupBy("name", "segment")
            .agg(F.max_by(F.struct(*registry.columns), _order(policy)).alias("_r")).select("_r.*"))


def feature_importance(registry: DataFrame) -> DataFrame:
    """One row per (model, feature) of its importance map, ranked per model (ties by
    feature name). The ranking window is per model over its few features."""
    e = registry.select("model_id", "name", "segment", F.explode("feature_importance").alias("feature", "importance"))
    w = Window.partitionBy("model_id").orderBy(F.desc("importance"), "feature")
    return e.withColumn("rank", F.row_number().over(w).cast("int"))


def requested_ids(requests: DataFrame, batch_id: int | None = None) -> DataFrame:
    """Distinct requested ids, trimmed of surrounding white space (case is kept)."""
    r = requests if batch_id is None else requests.where(F.col("batch_id") == batch_id)
    return r.select(strip_ws("_id").alias("_id")).distinct()


def fetch_by_ids(distinct: DataFrame, ids: DataFrame) -> DataFrame:
    """Current listing rows for a set of ids; unknown ids yield nothing. However many ids there are,
    hardly any other listing is moved to be compared with them."""
    return _marked(distinct, ids).join(ids, "_id", "left_semi")
