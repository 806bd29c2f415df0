"""How sale prices move once the mix of homes is taken out, and how fast listings sell."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelspark.functions.dates import DEFAULT_AS_OF, as_date
from parcelspark.functions.numbers import nan_null, resolve_range
from parcelspark.operators.filters import null_safe_join
from parcelspark.operators.prepare import MARKET
from parcelspark.operators.quantiles import named_quantiles

INDEX_FEATURES = ["bdrms", "bthrms", "gr", "sqft"]


def price_index(baseline: DataFrame) -> DataFrame:
    """Monthly price index of every market, 100 where prices are what the homes sold lead one to expect.

    Prices are logarithms, and prices and features are taken relative to their market means. One
    least-squares fit over all markets gives the worth of each feature (the smallest weights, if
    several fit equally well); what it leaves unexplained, averaged by month, is the index. Only the
    sums of products, a few numbers, leave the cluster. ``baseline`` are baseline rows."""
    market = ["prov", "city", "type"]
    number = {f: resolve_range(f) if f == "sqft" else nan_null(f) for f in INDEX_FEATURES}
    rows = (baseline.where((F.col("deal") == 0) & F.col("sold").isNotNull())
            .select(*market, F.date_format("sold", "yyyy-MM").alias("month"), F.log("sp").alias("price"), *[v.alias(f) for f, v in number.items()]))
    means = rows.groupBy(*market).agg(*[F.avg(c).alias(f"_{c}") for c in ("price", *INDEX_FEATURES)])
    centred = null_safe_join(rows, means, market, "inner").select(
        *market, "month", (F.col("price") - F.col("_price")).alias("price"), *[F.coalesce(F.col(f) - F.col(f"_{f}"), F.lit(0.0)).alias(f) for f in INDEX_FEATURES])
    pairs = [(a, b) for a in INDEX_FEATURES for b in (*INDEX_FEATURES, "price")]
    sums = np.array([[x or 0.0 for x in centred.agg(*[F.sum(F.col(a) * F.col(b)) for a, b in pairs]).first()]]).reshape(len(INDEX_FEATURES), -1)
    weights = np.linalg.pinv(sums[:, :-1], rcond=1e-10, hermitian=True) @ sums[:, -1]
    residual = F.col("price") - sum((F.lit(float(w)) * F.col(f) for w, f in zip(weights, INDEX_FEATURES)), F.lit(0.0))
    index = centred.groupBy(*market, "month").agg(F.count("*").alias("n"), (100 * F.exp(F.avg(residual))).alias("index"))
    out = index
    for lag in (1, 2):
        later = F.date_format(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), lag), "yyyy-MM")
        out = null_safe_join(out, index.select(*market, later.alias("month"), F.col("index").alias(f"_{lag}")), [*market, "month"], "left")
    return out.select(*market, "month", "n", "index", *[(F.col("index") / F.col(f"_{lag}") - 1).alias(f"chg_{lag}m") for lag in (1, 2)])


#: Days within which a sale is looked for.
HORIZONS = (30, 60, 90)


def _sold_within(days: int) -> Column:
    """Share sold up to a day, from ``days`` (per day: ``t``, ``sold``, ``gone``; sorted) and ``n`` rows at first.

    Each day's sales count by the share of listings that had neither sold nor been withdrawn before."""
    start = F.struct(F.col("n").alias("left"), F.lit(1.0).alias("still"), F.lit(0.0).alias("share"))

    def day(state: Column, d: Column) -> Column:
        return F.when(d["t"] > days, state).otherwise(F.struct(
            (state["left"] - d["all"]).alias("left"), (state["still"] * (1 - (d["sold"] + d["gone"]) / state["left"])).alias("still"),
            (state["share"] + state["still"] * d["sold"] / state["left"]).alias("share")))

    return F.aggregate("days", start, day, lambda state: state["share"])


def salability(usable: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Share of listings that sell within 30, 60 and 90 days, by deal, type and asking price relative to the market.

    Listings still open on ``as_of`` count for the days they have been observed, withdrawn ones until
    they were withdrawn. ``level`` is the asking price over its median in the market, in steps of 0.25.
    ``usable`` are usable listings."""
    today = F.lit(as_date(as_of))
    sold, gone = F.col("lst").isin("Sld", "Lsd"), F.col("lst").isin("Exp", "Ter", "Sus")
    end = F.when(sold, F.col("sold")).when(gone, F.col("delisted")).when(F.col("status") == "A", F.date_add(today, 1))
    ask = F.when(F.col("deal") == 0, nan_null("lp")).otherwise(nan_null("lpr"))
    rows = (usable.where(F.col("deal").isNotNull() & end.isNotNull())
            .select(*MARKET, ask.alias("ask"), F.coalesce(sold, F.lit(False)).alias("sold"), F.coalesce(gone, F.lit(False)).alias("gone"),
                    (end > today).alias("open"), F.datediff(F.least(end, today), "listed").alias("t")).where(F.col("t") >= 0))
    levels = null_safe_join(rows, named_quantiles(rows, MARKET, "ask", {"median": 0.5}), MARKET, "inner")
    level = F.floor(F.col("ask") / F.col("median") * 4) / 4
    keys, last = ["deal", "type", "level"], max(HORIZONS)
    # Days after the last horizon are alike, so a level has few of them however many its listings.
    days = (levels.withColumns({"level": level, "t": F.least("t", F.lit(last + 1))}).groupBy(*keys, "t")
            .agg(F.count("*").alias("all"), F.count_if(F.col("sold") & ~F.col("open")).alias("sold"), F.count_if(F.col("gone") & ~F.col("open")).alias("gone")))
    grouped = days.groupBy(*keys).agg(F.sum("all").alias("n"), F.sort_array(F.collect_list(F.struct("t", "all", "sold", "gone"))).alias("days"))
    return grouped.select(*keys, "n", *[_sold_within(h).alias(f"sold_{h}") for h in HORIZONS])
