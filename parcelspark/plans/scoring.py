"""Estimates from saved models.

A saved model is a linear part (intercept and weights), boosted trees, or both. All of them
become one table row per target and segment, so scoring is one join on the segment key and
one expression per row; a listing gets the same estimate alone or in a batch."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelspark.functions.dates import DEFAULT_AS_OF
from parcelspark.operators.encode import Vocabulary
from parcelspark.plans import featurize as fz
from parcelspark.plans.registry import serving_models
from parcelspark.plans.training import SEGMENT, segment_key
from parcelspark.session import cut_lineage
from parcelspark.targets import round_estimate, targets


@dataclass
class Scorer:
    """The models to serve, the features they read (in the order of every vector) and the
    featuriser's saved state."""

    models: DataFrame
    features: list[str]
    recipe: fz.FeatureRecipe


def tree_vectors(trees: DataFrame, features: list[str]) -> DataFrame:
    """One row per model with its ``trees``, each an array of nodes ordered by node number.
    Nodes are numbered from 0 (the root) without gaps and name features by position."""
    position = F.array_position(F.array(*map(F.lit, features)).cast("array<string>"), F.col("feature")).cast("int") - 1
    node = F.struct("node", position.alias("f"), "threshold", "left", "right", "value")
    nodes = (trees.dropDuplicates(["model_id", "tree", "node"]).groupBy("model_id", "tree")
             .agg(F.sort_array(F.collect_list(node)).alias("nodes")))
    return nodes.groupBy("model_id").agg(F.collect_list("nodes").alias("trees"))


def load_scorer(registry: DataFrame, trees: DataFrame | None, weights: DataFrame | None, label_state: DataFrame,
                vocab: DataFrame, lookup: DataFrame, policy: str = "latest", as_of=DEFAULT_AS_OF) -> Scorer:
    """Choose the models to serve by ``policy`` and put them in the form that scoring joins.

    ``trees`` holds the nodes and ``weights`` the linear parts of the registered models; a
    model without either gives no estimates. Labels absent from ``label_state`` have no code
    and take the model's mean."""
    chosen = serving_models(registry, policy).select("model_id", "name", "segment", "accuracy", "x_cols", "x_means")
    features = sorted(r[0] for r in chosen.select(F.explode("x_cols")).distinct().collect())
    names = F.array(*map(F.lit, features)).cast("array<string>")

    def in_order(values: str) -> Column:
        return F.transform(names, lambda f: F.coalesce(F.try_element_at(F.col(values), f), F.lit(0.0)))

    models = chosen.withColumn("means", in_order("x_means"))
    if trees is not None:
        models = models.join(tree_vectors(trees.join(chosen, "model_id", "left_semi"), features), "model_id", "left")
    else:
        models = models.withColumn("trees", F.lit(None).cast(
            "array<array<struct<node:int,f:int,threshold:double,left:int,right:int,value:double>>>"))
    if weights is not None:
        models = models.join(weights.select("model_id", "intercept", "weights", "lo", "hi"), "model_id", "left").withColumn(
            "beta", F.when(F.col("weights").isNotNull(), in_order("weights")))
    else:
        models = models.withColumns({**{c: F.lit(None).cast("double") for c in ("intercept", "lo", "hi")},
                                     "beta": F.lit(None).cast("array<double>")})
    models = models.where(F.col("trees").isNotNull() | F.col("beta").isNotNull()).select(
        F.col("name").alias("target"), "segment", F.col("accuracy").alias("acu"), "means", "intercept", "beta", "trees", "lo", "hi")
    # Written once, the models' size is known: small ones are broadcast, large ones shuffled.
    recipe = fz.FeatureRecipe(dictionary=label_state.dropDuplicates(["col", "label"]), vocab=Vocabulary(vocab),
                              lookup=lookup, as_of=as_of)
    return Scorer(cut_lineage(models), features, recipe)


def _leaf_value(nodes: Column, x: Column) -> Column:
    """Walk from the root to a leaf. Half of a binary tree's nodes are leaves, so the
    other half bounds the steps; a leaf stays where it is."""

    def step(at: Column, _: Column) -> Column:
        node = F.get(nodes, at)
        return (F.when(node["left"] < 0, at)
                .when(F.get(x, node["f"]) <= node["threshold"], node["left"]).otherwise(node["right"]))

    steps = F.slice(nodes, F.lit(1), F.floor((F.size(nodes) + 1) / 2).cast("int"))
    return F.get(nodes, F.aggregate(steps, F.lit(0), step))["value"]


def predict() -> Column:
    """The estimate of a row that holds its features ``x`` and its model's columns; missing
    features take the model's training means. It stays within the model's bounds, if it has any."""

    def total(x: Column) -> Column:
        linear = F.col("intercept") + F.aggregate(F.zip_with(x, "beta", lambda v, b: v * b), F.lit(0.0), lambda a, v: a + v)
        trees = F.aggregate("trees", F.lit(0.0), lambda a, nodes: a + _leaf_value(nodes, x))
        return F.coalesce(linear, F.lit(0.0)) + F.coalesce(trees, F.lit(0.0))

    # The one-element array binds the filled vector, so it is built once per row.
    filled = F.zip_with("x", "means", lambda v, m: F.coalesce(v, m))
    return F.least(F.greatest(F.transform(F.array(filled), total)[0], "lo"), "hi")


def feature_rows(distinct: DataFrame, scorer: Scorer) -> DataFrame:
    """``_id``, the segment keys (area filled from the lookup) and the feature vector ``x``."""
    raw = fz.raw_features(distinct, scorer.recipe, fill_area_from_lookup=True,
                          coded=[c for c in fz.CODED if f"{c}_c" in scorer.features])
    x = F.array(*[F.col(c).cast("double") if c in raw.columns else F.lit(None).cast("double") for c in scorer.features])
    return raw.select("_id", *SEGMENT, x.cast("array<double>").alias("x"))


def score_rows(rows: DataFrame, scorer: Scorer, names: tuple[str, ...] | None = None) -> DataFrame:
    """(``_id``, ``target``, ``estimate``, ``acu``) of ``feature_rows`` whose segment has a model.

    Rent models, trained on leases, score both deals; value and sold price score sales;
    built year and floor area score the deal that they were trained on."""
    wanted = []
    for t in targets(scorer.recipe.as_of).values():
        if names is None or t.name in names:
            deal = F.col("deal") if t.train_deal is None else F.when(F.col("deal").isin(*t.score_deals), t.train_deal)
            wanted.append(F.struct(F.lit(t.name).alias("target"), F.lit(t.stored).alias("stored"), deal.cast("int").alias("deal")))
    due = rows.select("_id", "type", "prov", "area", "city", "x", F.inline(F.array(*wanted))).where(F.col("deal").isNotNull())
    scored = due.withColumn("segment", segment_key()).join(scorer.models, ["target", "segment"])
    return scored.select("_id", "target", round_estimate(predict(), "stored", scorer.recipe.as_of).alias("estimate"), "acu")


def score(distinct: DataFrame, scorer: Scorer) -> DataFrame:
    """Rounded estimates of every target for distinct listings; 0 when out of the target's range."""
    return score_rows(feature_rows(distinct, scorer), scorer)


def chained(distinct: DataFrame, scorer: Scorer) -> tuple[DataFrame, DataFrame]:
    """Built year and floor area first, then the other targets with those estimates in place
    of missing observations.

    Returns the values used (``_id``, ``bltYr_f``, ``sqft_f``: observed, else estimated, else
    null) and the estimates of all targets."""
    observed = distinct.select("_id", fz.built_year().alias("_b"), fz.floor_area().alias("_s"))
    rows = cut_lineage(feature_rows(distinct, scorer))
    first = score_rows(rows, scorer, ("bltYr", "sqft"))
    wide = first.where(F.col("estimate") > 0).groupBy("_id").pivot("target", ["bltYr", "sqft"]).agg(F.first("estimate"))
    values = cut_lineage(observed.join(wide, "_id", "left").select(
        "_id", F.coalesce("_b", "bltYr").alias("bltYr_f"), F.coalesce("_s", "sqft").alias("sqft_f")))
    known = {"bltYr_n": F.col("bltYr_f"), "sqft_n": F.col("sqft_f")}
    x = F.array(*[known.get(f, F.col("x")[i]) for i, f in enumerate(scorer.features)]).cast("array<double>")
    later = rows.join(values, "_id").withColumn("x", x)
    return values, first.unionByName(score_rows(later, scorer, ("rent", "value", "sp")))
