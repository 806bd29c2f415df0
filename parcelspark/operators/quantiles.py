"""Exact, linearly interpolated quantiles per group in bounded memory.

``percentile`` keeps every distinct value of a group in one aggregation buffer. Here rows are first
counted per value, where they lie; then the counts run up in order of value, which streams (and
spills) instead of being held, and each quantile is the value at which its rank is passed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(df: DataFrame, keys: list[str], value: str, probs: list[float]) -> DataFrame:
    """Per group of ``keys``: one column ``q{i}`` per probability, equal to the linearly
    interpolated quantile of the non-null values (NULL for a group without any)."""
    counts = df.groupBy(*keys, F.col(value).alias("_v")).agg(F.count(value).alias("_m"))
    whole = Window.partitionBy(*keys)
    ranked = counts.select(*keys, "_v", F.sum("_m").over(whole).alias("_n"),
                           F.sum("_m").over(whole.orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)).alias("_upto"))

    def quantile(p: float):
        rank = F.lit(p) * (F.max("_n") - 1)
        below, above = (F.min(F.when(F.col("_upto") > r(F.lit(p) * (F.col("_n") - 1)), F.col("_v"))) for r in (F.floor, F.ceil))
        return below + (rank - F.floor(rank)) * (above - below)

    return ranked.groupBy(*keys).agg(*[quantile(p).alias(f"q{i}") for i, p in enumerate(probs)])


def named_quantiles(df: DataFrame, keys: list[str], value: str, named: dict[str, float]) -> DataFrame:
    """``exact_quantiles`` with the result columns named by ``named`` (name → prob)."""
    q = exact_quantiles(df, keys, value, list(named.values()))
    return q.select(*keys, *[F.col(f"q{i}").alias(n) for i, n in enumerate(named)])
