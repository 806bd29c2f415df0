"""Column profiles, grouped descriptions, data-quality reports and distinct values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelspark.functions.numbers import nan_null
from parcelspark.operators.filters import has_required_fields, has_valid_prices, null_safe_join
from parcelspark.operators.quantiles import named_quantiles
from parcelspark.schema import PROFILE_COLUMNS

# Columns whose values are vocabulary words (arrays hold several).
VOCAB_ARRAY_COLUMNS = ["bsmt", "feat", "constr", "laundry", "ptype2", "saletp"]
VOCAB_TEXT_COLUMNS = ["heat", "ac", "gatp", "lkr", "fce", "pstyl", "ptp", "balcony", "zone", "pets"]


def to_long(df: DataFrame, cols: list[str], id_col: str | None = "_id",
            value: str = "x", as_number: bool = True) -> DataFrame:
    """Unpivot ``cols`` into (``col``, ``value``) rows (NaN read as NULL when numeric)."""
    entries = [F.struct(F.lit(c).alias("col"),
                        (nan_null(c) if as_number else F.col(c)).alias(value)) for c in cols]
    keep = [id_col] if id_col else []
    return df.select(*keep, F.inline(F.array(*entries)))


def numeric_profile(distinct: DataFrame, cols=PROFILE_COLUMNS, approx: int | None = None) -> DataFrame:
    """Per column, ignoring NULL and NaN: count, mean, median, min, max, sample std and
    variance, population skewness and excess kurtosis. One aggregation over all columns."""
    long = to_long(distinct, cols, id_col=None)
    moments = long.groupBy("col").agg(
        F.count("x").alias("count"), F.avg("x").alias("mean"),
        F.min("x").alias("min"), F.max("x").alias("max"), F.stddev_samp("x").alias("std"),
        F.var_samp("x").alias("variance"), F.skewness("x").alias("skewness"),
        F.kurtosis("x").alias("kurtosis"))
    # each column is one group holding every row, so the exact median is located in two
    # passes instead of buffering the column's values in one task
    med = (long.groupBy("col").agg(F.percentile_approx("x", 0.5, approx).alias("median")) if approx
           else named_quantiles(long, ["col"], "x", {"median": 0.5}))
    return moments.join(med, "col").select("col", "count", "mean", "median", "min", "max", "std", "variance",
                                            "skewness", "kurtosis")


def describe_by(rows: DataFrame) -> DataFrame:
    """Closing prices described overall, per (deal, type, city) and per (deal, type,
    city, month). Each row is expanded to its three levels (as grouping sets would) and
    described by one keyed aggregation; quartiles use the two-pass exact method, since
    the overall level is a single group of every price. Expects ``with_basics`` columns."""
    price = F.when(nan_null("sp") != 0, nan_null("sp"))
    r = rows.where(F.col("deal").isNotNull() & F.col("type").isNotNull()).select(
        "deal", "type", "city", F.date_format("listed", "yyyyMM").alias("month"), price.alias("price"))
    none_i, none_s = F.lit(None).cast("int"), F.lit(None).cast("string")
    levels = r.select(F.inline(F.array(
        F.struct(F.lit("all").alias("level"), none_i.alias("deal"), none_s.alias("type"), none_s.alias("city"),
                 none_s.alias("month"), F.col("price")),
        F.struct(F.lit("segment").alias("level"), F.col("deal"), F.col("type"), F.col("city"),
                 none_s.alias("month"), F.col("price")),
        F.struct(F.lit("month").alias("level"), F.col("deal"), F.col("type"), F.col("city"), F.col("month"),
                 F.col("price")))))
    keys = ["level", "deal", "type", "city", "month"]
    moments = levels.groupBy(*keys).agg(
        F.count("price").alias("count"), F.avg("price").alias("mean"), F.stddev_samp("price").alias("std"),
        F.min("price").alias("min"), F.max("price").alias("max"))
    q = named_quantiles(levels, keys, "price", {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    return null_safe_join(moments, q, keys, "left").select(
        *keys, "count", "mean", "std", "min", "p25", "p50", "p75", "max")


def _null_count(df: DataFrame, c: str) -> Column:
    dtype = df.schema[c].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.count_if(F.col(c).isNull() | F.isnan(c))
    return F.count_if(F.col(c).isNull())


def vocab_elements(distinct: DataFrame, cols_array=VOCAB_ARRAY_COLUMNS,
                   cols_text=VOCAB_TEXT_COLUMNS) -> DataFrame:
    """(``_id``, ``col``, ``elem``, ``pos``) for every element of list fields and every
    text value of vocabulary fields; a text value is a one-element list."""
    present = set(distinct.columns)
    lists = [F.struct(F.lit(c).alias("col"), F.col(c).alias("elems"))
             for c in cols_array if c in present]
    lists += [F.struct(F.lit(c).alias("col"), F.when(F.col(c).isNotNull(), F.array(c)).alias("elems"))
              for c in cols_text if c in present]
    return (distinct.select("_id", F.inline(F.array(*lists)))
            .select("_id", "col", F.posexplode("elems").alias("pos", "elem")))


def quality_report(distinct_basics: DataFrame, vocab: DataFrame, columns: list[str]) -> DataFrame:
    """Nulls per column, unmapped vocabulary tokens with the number of listings holding
    them, and rows each drop rule removes (rules applied independently)."""
    nulls = distinct_basics.agg(*[_null_count(distinct_basics, c).alias(c) for c in columns])
    null_rows = nulls.select(F.inline(F.array(*[
        F.struct(F.lit("null").alias("kind"), F.lit(c).alias("name"), F.col(c).cast("bigint").alias("n"))
        for c in columns])))
    elems = vocab_elements(distinct_basics).where(F.col("elem").isNotNull())
    vocab_cols = vocab.select("col").distinct()
    raws = vocab.select("col", F.col("raw").alias("elem")).distinct()
    unmapped = (elems.join(vocab_cols, "col", "left_semi").join(raws, ["col", "elem"], "left_anti")
                .groupBy("col", "elem").agg(F.count_distinct("_id").alias("n"))
                .select(F.lit("unmapped").alias("kind"),
                        F.concat_ws(":", "col", "elem").alias("name"), "n"))
    dropped = distinct_basics.agg(
        F.count_if(~has_required_fields()).alias("drop_missing"),
        F.count_if(~has_valid_prices()).alias("valid_prices"))
    drop_rows = dropped.select(F.inline(F.array(*[
        F.struct(F.lit("dropped").alias("kind"), F.lit(r).alias("name"), F.col(r).cast("bigint").alias("n"))
        for r in ("drop_missing", "valid_prices")])))
    return null_rows.unionByName(unmapped).unionByName(drop_rows)


def distinct_values(distinct: DataFrame, col: str = "heat") -> DataFrame:
    """Distinct values of a column (elements for list columns), exact text."""
    if isinstance(distinct.schema[col].dataType, T.ArrayType):
        return distinct.select(F.explode(col).alias("value")).distinct()
    return distinct.select(F.col(col).alias("value")).distinct()
