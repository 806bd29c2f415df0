"""Market price baselines: closing-price statistics per market, per feature value, and
price-per-difference ratios, plus the encodings and snapshot built from them.

A market is (deal, prov, city, type). Every statistic of every market comes from one
aggregation keyed by the market (and feature, value), with partial aggregation before
the shuffle; per-feature work is unpivoted first so it is aggregated once, not once per
feature."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelspark.functions.numbers import float_from_text, nan_null, plain_int, plain_number
from parcelspark.operators.filters import null_safe_join
from parcelspark.operators.prepare import MARKET
from parcelspark.operators.quantiles import named_quantiles

BASELINE_PERCENTILES = [0.05, 0.32, 0.50, 0.68, 0.95]
PROFILE_FEATURES = ["bdrms", "br_plus", "bthrms", "kch", "gr", "mfee"]
DISCRETE_FEATURES = ["cmty", "gr", "bdrms", "br_plus", "bthrms", "kch", "month"]
CONTINUOUS_FEATURES = ["flt", "depth", "tax", "bltYr", "sqft"]


def _pct_name(p: float) -> str:
    return f"p{int(round(p * 100)):02d}"


def describe(x: Column, percentiles=(0.05, 0.5, 0.95), approx: int | None = None) -> list[Column]:
    """count, mean, sample std, min, max and percentiles of ``x`` as aggregate columns.

    Percentiles are exact and linearly interpolated; with ``approx`` set they come from
    ``percentile_approx`` with that accuracy (bounded memory per group)."""
    if approx:
        q = F.percentile_approx(x, list(percentiles), approx)
    else:
        q = F.percentile(x, F.array(*[F.lit(p) for p in percentiles]))
    cols = [F.count(x).alias("n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
            F.min(x).alias("min"), F.max(x).alias("max"), q.alias("_q")]
    return cols


def _unpack(df: DataFrame, percentiles) -> DataFrame:
    return df.withColumns({_pct_name(p): F.col("_q")[i] for i, p in enumerate(percentiles)}).drop("_q")


def price_stats(rows: DataFrame, keys=MARKET, percentiles=BASELINE_PERCENTILES,
                approx: int | None = None) -> DataFrame:
    """Closing-price statistics per group of ``keys``. Exact percentiles come from
    ``named_quantiles``, so a market holding a large share of all rows is not buffered
    in one task; ``approx`` switches to ``percentile_approx``."""
    if approx:
        agg = rows.groupBy(*keys).agg(*describe(nan_null("sp"), percentiles, approx))
        return _unpack(agg, percentiles)
    keys = list(keys)
    r = rows.select(*keys, nan_null("sp").alias("_sp"))
    moments = r.groupBy(*keys).agg(F.count("_sp").alias("n"), F.avg("_sp").alias("mean"),
                                   F.stddev_samp("_sp").alias("std"), F.min("_sp").alias("min"),
                                   F.max("_sp").alias("max"))
    q = named_quantiles(r, keys, "_sp", {_pct_name(p): p for p in percentiles})
    return null_safe_join(moments, q, keys, "left").select(
        *keys, "n", "mean", "std", "min", "max", *[_pct_name(p) for p in percentiles])


def market_baseline(rows: DataFrame, approx: int | None = None) -> DataFrame:
    return price_stats(rows, MARKET, BASELINE_PERCENTILES, approx)


def market_feature_profile(rows: DataFrame) -> DataFrame:
    """Each numeric baseline feature described per market, and the community text as
    count, distinct count, top value and its frequency. Every market gets every feature."""
    numeric = (rows
               .select(*MARKET, F.explode(F.array(*[
                   F.struct(F.lit(f).alias("feature"), nan_null(f).alias("x"))
                   for f in PROFILE_FEATURES])).alias("_f"))
               .select(*MARKET, "_f.feature", "_f.x"))
    fkeys = [*MARKET, "feature"]
    num = null_safe_join(
        numeric.groupBy(*fkeys).agg(F.count("x").alias("count"), F.avg("x").alias("mean"),
                                    F.stddev_samp("x").alias("std"), F.min("x").alias("min"),
                                    F.max("x").alias("max")),
        named_quantiles(numeric, fkeys, "x", {"p05": 0.05, "p50": 0.5, "p95": 0.95}), fkeys, "left")
    num = num.withColumns({
        "n_unique": F.lit(None).cast("bigint"), "top": F.lit(None).cast("string"),
        "freq": F.lit(None).cast("bigint")})
    per_value = rows.where(F.col("cmty").isNotNull()).groupBy(*MARKET, "cmty").count()
    text = (per_value.groupBy(*MARKET).agg(
        F.sum("count").alias("count"), F.count("*").alias("n_unique"),
        F.min_by("cmty", F.struct(-F.col("count"), F.col("cmty"))).alias("top"),
        F.max("count").alias("freq")))
    markets = rows.select(*MARKET).distinct()
    text = (null_safe_join(markets, text, MARKET, "left")
            .withColumns({"feature": F.lit("cmty"),
                          "count": F.coalesce("count", F.lit(0)).cast("bigint"),
                          "n_unique": F.coalesce("n_unique", F.lit(0)).cast("bigint")}))
    for c in ("mean", "std", "min", "max", "p05", "p50", "p95"):
        text = text.withColumn(c, F.lit(None).cast("double"))
    cols = [*MARKET, "feature", "count", "mean", "std", "min", "max", "p05", "p50", "p95",
            "n_unique", "top", "freq"]
    return num.select(*cols).unionByName(text.select(*cols))


def _feature_value(f: str) -> Column:
    if f == "cmty":
        return F.col("cmty")
    if f == "month":
        return F.month("listed").cast("string")
    return nan_null(f).cast("string")


def _feature_number(f: str) -> Column:
    if f == "cmty":
        return F.lit(None).cast("double")
    if f == "month":
        return F.month("listed").cast("double")
    return nan_null(f)


def value_price_stats(rows: DataFrame, features=DISCRETE_FEATURES) -> DataFrame:
    """Price statistics per market, feature and feature value, with the value's price lift
    over the market (``price_delta``) and its ratio to ``delta`` (value mean price − the
    market mean of the feature; for text the market mean price). ``*_m`` use medians."""
    sp = nan_null("sp")
    long = (rows
            .select(*MARKET, sp.alias("sp"), F.explode(F.array(*[
                F.struct(F.lit(f).alias("feature"), _feature_value(f).alias("value"),
                         _feature_number(f).alias("x")) for f in features])).alias("_f"))
            .select(*MARKET, "sp", "_f.feature", "_f.value", "_f.x"))
    valued = long.where(F.col("value").isNotNull())
    vkeys = [*MARKET, "feature", "value"]
    per_value = null_safe_join(
        valued.groupBy(*vkeys).agg(F.count("sp").alias("n"), F.avg("sp").alias("mean"),
                                   F.stddev_samp("sp").alias("std"), F.min("sp").alias("min"),
                                   F.max("sp").alias("max")),
        named_quantiles(valued, vkeys, "sp", {"median": 0.5}), vkeys, "left")
    priced = rows.select(*MARKET, sp.alias("_sp"))
    market = null_safe_join(priced.groupBy(*MARKET).agg(F.avg("_sp").alias("m_mean")),
                            named_quantiles(priced, MARKET, "_sp", {"m_median": 0.5}), MARKET, "left")
    fkeys = [*MARKET, "feature"]
    feat = null_safe_join(long.groupBy(*fkeys).agg(F.avg("x").alias("f_mean")),
                          named_quantiles(long, fkeys, "x", {"f_median": 0.5}), fkeys, "left")
    out = null_safe_join(null_safe_join(per_value, market, MARKET, "left"),
                         feat, [*MARKET, "feature"], "left")
    is_text = F.col("feature") == "cmty"
    f_mean = F.when(is_text, F.col("m_mean")).otherwise(F.col("f_mean"))
    f_median = F.when(is_text, F.col("m_median")).otherwise(F.col("f_median"))
    out = out.withColumns({
        "price_delta": F.col("mean") - F.col("m_mean"),
        "delta": F.col("mean") - f_mean,
        "_pd_m": F.col("median") - F.col("m_median"),
        "delta_m": F.col("median") - f_median,
    })
    out = out.withColumns({
        "ratio": F.when(F.col("delta") == 0, 0.0).otherwise(
            F.try_divide(F.col("price_delta"), F.col("delta"))),
        "ratio_m": F.when(F.col("delta_m") == 0, 0.0).otherwise(
            F.try_divide(F.col("_pd_m"), F.col("delta_m"))),
    })
    return out.select(*MARKET, "feature", "value", "n", "mean", "median", "std", "min", "max",
                      "price_delta", "delta", "ratio", "delta_m", "ratio_m")


def continuous_value(f: str) -> Column:
    """The number a continuous baseline feature is read as."""
    if f in ("flt", "depth", "tax"):
        return float_from_text(f)
    if f == "bltYr":
        return F.coalesce(plain_int("bltYr"), plain_int("rmBltYr")).cast("double")
    if f == "sqft":
        return F.coalesce(plain_number("sqft"), plain_number("rmSqft"))
    raise ValueError(f"not a continuous baseline feature: {f}")


def _sale_long(rows: DataFrame, features) -> DataFrame:
    sale = rows.where(F.col("deal") == 0)
    return (sale
            .select("_id", *MARKET, nan_null("sp").alias("sp"), F.explode(F.array(*[
                F.struct(F.lit(f).alias("feature"), continuous_value(f).alias("x"))
                for f in features])).alias("_f"))
            .select("_id", *MARKET, "sp", "_f.feature", "_f.x")
            .where(F.col("x").isNotNull()))


def row_price_ratios(rows: DataFrame, features=CONTINUOUS_FEATURES) -> DataFrame:
    """Per sale row and feature: (price − market mean price) / (x − market mean x), with
    both means over the market's rows that have x; 0 on a zero divisor."""
    long = _sale_long(rows, features)
    keys = [*MARKET, "feature"]
    means = long.groupBy(*keys).agg(F.avg("sp").alias("sp_mean"), F.avg("x").alias("x_mean"))
    j = null_safe_join(long, means, keys, "inner")
    div = F.col("x") - F.col("x_mean")
    return j.withColumn("ratio", F.when(div == 0, 0.0).otherwise(
        F.try_divide(F.col("sp") - F.col("sp_mean"), div)))


def price_ratios(rows: DataFrame, features=CONTINUOUS_FEATURES) -> DataFrame:
    """Ratios fenced at 1.5·IQR taken per feature over all markets (kept strictly
    inside), summarised per market and feature."""
    r = row_price_ratios(rows, features)
    # one group per feature spans every market: exact quartiles in two passes
    fences = named_quantiles(r, ["feature"], "ratio", {"q1": 0.25, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    kept = (r.join(fences, "feature")
            .where((F.col("ratio") > F.col("q1") - 1.5 * iqr) & (F.col("ratio") < F.col("q3") + 1.5 * iqr)))
    keys = ["prov", "city", "type", "feature"]
    moments = kept.groupBy(*keys).agg(F.count("ratio").alias("count"), F.avg("ratio").alias("mean"), F.min("ratio").alias("min"),
                                      F.max("ratio").alias("max"), F.stddev_samp("ratio").alias("std"))
    return null_safe_join(moments, named_quantiles(kept, keys, "ratio", {"median": 0.5}), keys, "inner").select(
        *keys, "count", "mean", "median", "min", "max", "std")


def baseline_summary(rows: DataFrame) -> DataFrame:
    """Per deal: rows used, first and last listing date, their span and month key."""
    return (rows.groupBy("deal")
            .agg(F.count("*").alias("n"), F.min("listed").alias("first_date"),
                 F.max("listed").alias("last_date"))
            .withColumns({"span_days": F.datediff("last_date", "first_date"),
                          "month": F.date_format("last_date", "yyyyMM")}))


def _market_value(stats: DataFrame, feature: str) -> DataFrame:
    return (stats.where(F.col("feature") == feature)
            .select(*MARKET, F.col("value").cast("double").alias("v"), "mean", "median"))


def synthesize_unseen(listing_values: DataFrame, stats: DataFrame, feature: str = "bdrms") -> DataFrame:
    """Statistics for values seen in a market's listings but absent from its baseline,
    from observed neighbours: 2f(v−1) − f(v−2) for integers v ≥ 2, 2f(1) − f(2) for 0,
    the mean of both neighbours for k + 0.5; 0 otherwise or when a neighbour is absent, as in
    markets without any statistics.

    ``listing_values`` has the market columns and ``v`` (double)."""
    known = _market_value(stats, feature)
    vals = listing_values.where(F.col("v").isNotNull()).select(*MARKET, "v").distinct()
    unseen = null_safe_join(vals, known.select(*MARKET, "v"), [*MARKET, "v"], "left_anti")
    is_int = F.col("v") == F.floor("v")
    is_half = (F.col("v") - F.floor("v")) == 0.5
    u = unseen.withColumns({
        "a": F.when(is_int & (F.col("v") >= 2), F.col("v") - 1).when(F.col("v") == 0, F.lit(1.0))
              .when(is_half, F.floor("v")),
        "b": F.when(is_int & (F.col("v") >= 2), F.col("v") - 2).when(F.col("v") == 0, F.lit(2.0))
              .when(is_half, F.floor("v") + 1),
    })
    ka = known.select(*MARKET, F.col("v").alias("a"), F.col("mean").alias("fa"), F.col("median").alias("ga"))
    kb = known.select(*MARKET, F.col("v").alias("b"), F.col("mean").alias("fb"), F.col("median").alias("gb"))
    j = null_safe_join(null_safe_join(u, ka, [*MARKET, "a"], "left"), kb, [*MARKET, "b"], "left")
    both = F.col("fa").isNotNull() & F.col("fb").isNotNull()
    mean = F.when(is_half, (F.col("fa") + F.col("fb")) / 2).otherwise(2 * F.col("fa") - F.col("fb"))
    median = F.when(is_half, (F.col("ga") + F.col("gb")) / 2).otherwise(2 * F.col("ga") - F.col("gb"))
    return j.select(*MARKET, "v", F.when(both, mean).otherwise(0.0).alias("mean"),
                    F.when(both, median).otherwise(0.0).alias("median")).withColumnRenamed("v", "value")


def target_encode_discrete(listings: DataFrame, stats: DataFrame, feature: str = "bdrms") -> DataFrame:
    """``bl`` / ``blm``: mean / median price of the listing's feature value in its market;
    synthesised for values unseen in a market with statistics; 0 without statistics.

    ``listings`` are distinct listings with basics (deal, type non-null)."""
    rows = listings.where(F.col("deal").isNotNull() & F.col("type").isNotNull())
    numeric = feature not in ("cmty",)
    val = _feature_value(feature)
    base = rows.select("_id", *MARKET, val.alias("value"),
                       (_feature_number(feature) if numeric else F.lit(None).cast("double")).alias("v"))
    known = stats.where(F.col("feature") == feature).select(*MARKET, "value", "mean", "median")
    j = null_safe_join(base, known, [*MARKET, "value"], "left")
    if numeric:
        synth = synthesize_unseen(base, stats, feature).select(
            *MARKET, F.col("value").alias("v"), F.col("mean").alias("s_mean"),
            F.col("median").alias("s_median"))
        j = null_safe_join(j, synth, [*MARKET, "v"], "left")
    else:
        j = j.withColumns({"s_mean": F.lit(None).cast("double"), "s_median": F.lit(None).cast("double")})
    return j.select("_id",
                    F.coalesce("mean", "s_mean", F.lit(0.0)).alias("bl"),
                    F.coalesce("median", "s_median", F.lit(0.0)).alias("blm"))


def target_encode_continuous(listings: DataFrame, ratios: DataFrame, baseline: DataFrame,
                             feature: str = "sqft") -> DataFrame:
    """For sales: ``ratio · x + market mean price`` with the mean (``bl``) and median
    (``blm``) ratio; 0 when x or the market's ratio is missing. x is not centred."""
    sales = listings.where((F.col("deal") == 0) & F.col("type").isNotNull())
    base = sales.select("_id", *MARKET, continuous_value(feature).alias("x"))
    r = ratios.where(F.col("feature") == feature).select(
        "prov", "city", "type", F.col("mean").alias("r_mean"), F.col("median").alias("r_median"))
    m = baseline.where(F.col("deal") == 0).select("prov", "city", "type", F.col("mean").alias("m_mean"))
    keys = ["prov", "city", "type"]
    j = null_safe_join(null_safe_join(base, r, keys, "left"), m, keys, "left")
    ok = F.col("x").isNotNull() & F.col("r_mean").isNotNull()
    return j.select("_id",
                    F.when(ok, F.col("r_mean") * F.col("x") + F.col("m_mean")).otherwise(0.0).alias("bl"),
                    F.when(ok, F.col("r_median") * F.col("x") + F.col("m_mean")).otherwise(0.0).alias("blm"))


def baseline_intervals(stats: DataFrame, z: float = 1.96) -> DataFrame:
    """Each value's price lift with the interval ± z·s/√n (NULL below two prices)."""
    half = F.when(F.col("n") >= 2, F.lit(z) * F.col("std") / F.sqrt("n"))
    return stats.select(*MARKET, "feature", "value", "price_delta",
                        (F.col("price_delta") - half).alias("lo"),
                        (F.col("price_delta") + half).alias("hi"))


def _stats_map(df: DataFrame, names: list[str]) -> Column:
    return F.map_from_arrays(F.array(*[F.lit(n) for n in names]),
                             F.array(*[F.col(n).cast("double") for n in names]))


def baseline_snapshot(rows: DataFrame) -> DataFrame:
    """All baseline records as one monthly snapshot keyed by
    ``month + s|r + ':' prov ':' city ':' type ':' feature``; ``stats`` holds each
    record's numeric statistics by name, ``kind`` the family it came from."""
    # The snapshot month is one scalar (the latest listing date); it is read once and
    # becomes a literal of every record.
    month = rows.agg(F.date_format(F.max("listed"), "yyyyMM").alias("m")).first()["m"]

    def keyed(df, kind, feature, names, deal=None):
        d = F.col("deal") if deal is None else F.lit(deal)
        key = F.concat(F.lit(month), F.when(d == 0, "s").otherwise("r"), F.lit(":"),
                       F.coalesce(F.col("prov"), F.lit("")), F.lit(":"),
                       F.coalesce(F.col("city"), F.lit("")), F.lit(":"),
                       F.coalesce(F.col("type"), F.lit("")), F.lit(":"),
                       F.coalesce(feature, F.lit("")))
        return df.select(
            key.alias("rec_key"), F.lit(month).alias("month"), d.cast("int").alias("deal"), F.lit(kind).alias("kind"),
            _stats_map(df, names).alias("stats"))

    mb = market_baseline(rows)
    fp = market_feature_profile(rows)
    vs = value_price_stats(rows)
    pr = price_ratios(rows)
    bs = baseline_summary(rows).withColumns({"prov": F.lit(None).cast("string"),
                                            "city": F.lit(None).cast("string"),
                                            "type": F.lit(None).cast("string"),
                                            "first_day": F.unix_date("first_date"),
                                            "last_day": F.unix_date("last_date")})
    bs = bs.drop("month")
    parts = [
        keyed(mb, "market_baseline", F.lit(""), ["n", "mean", "std", "min", "max", "p05", "p32", "p50", "p68", "p95"]),
        keyed(fp, "market_feature_profile", F.col("feature"),
              ["count", "mean", "std", "min", "max", "p05", "p50", "p95", "n_unique", "freq"]),
        keyed(vs.withColumn("feature", F.concat_ws("=", "feature", "value")), "value_price_stats",
              F.col("feature"), ["n", "mean", "median", "std", "min", "max", "price_delta", "delta",
                                 "ratio", "delta_m", "ratio_m"]),
        keyed(pr, "price_ratios", F.col("feature"), ["count", "mean", "median", "min", "max", "std"], deal=0),
        keyed(bs, "baseline_summary", F.lit(""), ["n", "first_day", "last_day", "span_days"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_baseline_snapshot(snapshot: DataFrame, path: str) -> None:
    """Write partitioned by month and deal; rewriting a month replaces only that month."""
    (snapshot.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month", "deal").parquet(path))


def price_per_area(rows: DataFrame) -> DataFrame:
    """Closing price per unit of floor area per market: count, mean and quartiles of
    sp / floor area over baseline rows with a plain floor-area number."""
    ppa = F.try_divide(nan_null("sp"), continuous_value("sqft"))
    r = rows.select(*MARKET, ppa.alias("ppa")).where(F.col("ppa").isNotNull())
    moments = r.groupBy(*MARKET).agg(F.count("ppa").alias("n"), F.avg("ppa").alias("mean"))
    quartiles = named_quantiles(r, MARKET, "ppa", {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    return null_safe_join(moments, quartiles, MARKET, "inner").select(*MARKET, "n", "mean", "p25", "p50", "p75")
