"""Area lookup: learn one area per (province, city), fill missing areas, find
conflicts, list the cities large enough to model and expand scopes into leaf segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelspark.functions.categories import PROPERTY_TYPES, TYPE_INITIAL
from parcelspark.functions.numbers import is_blank

DEFAULT_AREA = "Other"


def area_map(distinct: DataFrame) -> DataFrame:
    """Most frequent area per exact (prov, city) among listings carrying all three
    (ties to the smallest area), with the number of agreeing listings.

    Two aggregations: counts per (prov, city, area), then a min_by per (prov, city);
    both combine map-side, so a city holding a large share of rows is not a hot task."""
    rows = distinct.where(~is_blank("prov") & ~is_blank("city") & ~is_blank("area"))
    per_area = rows.groupBy("prov", "city", "area").count()
    return per_area.groupBy("prov", "city").agg(
        F.min_by("area", F.struct(-F.col("count"), F.col("area"))).alias("area"),
        F.max("count").alias("count"))


def eligible_cities(lookup: DataFrame, min_count: int = 1000) -> DataFrame:
    """Cities with more than ``min_count`` listings, ranked largest first (ties by prov,
    city). The ranking window runs over the city table, which is one row per city."""
    w = Window.orderBy(F.desc("count"), "prov", "city")
    return (lookup.where(F.col("count") > min_count)
            .withColumn("rank", F.row_number().over(w).cast("int")))


def fill_area(listings: DataFrame, lookup: DataFrame, overwrite: bool = False,
              default: str = DEFAULT_AREA) -> DataFrame:
    """Fill a blank area (every area with ``overwrite``) from the exact (prov, city)
    lookup, or ``default`` when the pair is absent. ``lookup`` is one row per pair."""
    lk = lookup.select("prov", "city", F.col("area").alias("_lk_area")).dropDuplicates(["prov", "city"])
    j = listings.join(lk, ["prov", "city"], "left")
    filled = F.coalesce(F.col("_lk_area"), F.lit(default))
    need = F.lit(True) if overwrite else is_blank("area")
    return j.withColumn("area", F.when(need, filled).otherwise(F.col("area"))).drop("_lk_area")


def area_conflicts(distinct: DataFrame, learned: DataFrame) -> DataFrame:
    """Listings whose non-blank area differs from the learned area of their city."""
    lk = learned.select("prov", "city", F.col("area").alias("learned"))
    return (distinct.where(~is_blank("area")).join(lk, ["prov", "city"])
            .where(F.col("area") != F.col("learned"))
            .select("_id", "prov", "city", "area", "learned"))


def leaf_segments(scopes: DataFrame, cities: DataFrame) -> DataFrame:
    """Expand each scope's wildcards into leaf segments: its type (or all four), every
    eligible city matching its set prov/area/city, and its deal (or both).

    Scopes and cities are small; they are joined on province (always set on a scope)."""
    c = cities.select(F.col("prov").alias("c_prov"), F.col("area").alias("c_area"),
                      F.col("city").alias("c_city"))
    j = scopes.join(c, scopes["prov"] == c["c_prov"]).where(
        (F.col("area").isNull() | (F.col("area") == F.col("c_area")))
        & (F.col("city").isNull() | (F.col("city") == F.col("c_city"))))
    types = F.when(F.col("propType").isNull(),
                   F.array(*[F.lit(t) for t in PROPERTY_TYPES])).otherwise(F.array("propType"))
    deals = (F.when(F.col("sale").isNull(), F.array(F.lit("S"), F.lit("R")))
             .when(F.col("sale"), F.array(F.lit("S"))).otherwise(F.array(F.lit("R"))))
    initials = F.create_map(*[x for t, i in TYPE_INITIAL.items() for x in (F.lit(t), F.lit(i))])
    out = (j.select("scope_id", "datePoint", F.explode(types).alias("type"),
                    F.col("c_prov").alias("prov"), F.col("c_area").alias("area"),
                    F.col("c_city").alias("city"), deals.alias("_deals"))
           .withColumn("deal", F.explode("_deals")).drop("_deals"))
    key = F.concat_ws(".", F.try_element_at(initials, F.col("type")), "prov", "area", "city", "deal",
                      F.date_format("datePoint", "yyyy-MM-dd"))
    return out.select("scope_id", "type", "prov", "area", "city", "deal", key.alias("key"))
