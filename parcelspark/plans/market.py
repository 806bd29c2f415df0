"""Market views: monthly activity trends, distinct street counts, remark term weights,
principal components of listing features and an additive baseline valuation."""

from __future__ import annotations

from pyspark.ml.feature import PCA, StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelspark.functions.dates import DEFAULT_AS_OF, month_index
from parcelspark.functions.numbers import blank_null, nan_null
from parcelspark.operators import baseline as bl
from parcelspark.operators.filters import null_safe_join
from parcelspark.operators.prepare import MARKET
from parcelspark.operators.quantiles import named_quantiles
from parcelspark.session import cut_lineage

# Tasks that the rows of one term spread over.
TERM_PARTS = 16
# Words dropped from remarks before term weighting.
STOP_WORDS = ["a", "an", "and", "at", "by", "for", "in", "is", "of", "on", "or", "the", "to", "with"]


def market_trends(listings: DataFrame) -> DataFrame:
    """Monthly activity per (deal, type, city): new, sold and expired listings, median
    asking and sold prices, median days on market, mean sold-to-ask ratio, and the
    change in new listings from the previous calendar month.

    Each listing contributes up to three dated events; all counts come from one aggregation,
    all medians from another, and the previous month is an equi-join on the month key."""
    keys = ["deal", "type", "city"]
    rows = listings.where(F.col("deal").isNotNull() & F.col("type").isNotNull())
    ask = F.when(F.col("deal") == 0, nan_null("lp")).otherwise(nan_null("lpr"))
    sold = F.col("lst").isin("Sld", "Lsd") & F.col("sold").isNotNull()
    expired = F.col("lst").isin("Exp", "Ter", "Sus") & F.col("delisted").isNotNull()
    events = F.array(
        F.struct(F.lit("new").alias("kind"), F.col("listed").alias("d")),
        F.struct(F.lit("sold").alias("kind"), F.when(sold, F.col("sold")).alias("d")),
        F.struct(F.lit("expired").alias("kind"), F.when(expired, F.col("delisted")).alias("d")))
    ev = (rows.select(*keys, ask.alias("ask"), nan_null("sp").alias("sp"), nan_null("lp").alias("lp"),
                      F.datediff("sold", "listed").alias("dom"), F.inline(events))
          .where(F.col("d").isNotNull()).withColumn("month", F.date_format("d", "yyyy-MM")))
    is_new, is_sold = F.col("kind") == "new", F.col("kind") == "sold"
    g = ev.groupBy(*keys, "month").agg(
        F.count_if(is_new).alias("new"), F.count_if(is_sold).alias("sold"),
        F.count_if(F.col("kind") == "expired").alias("expired"),
        F.avg(F.when(is_sold & (F.col("deal") == 0) & (F.col("lp") > 0), F.col("sp") / F.col("lp"))).alias("ratio"))
    measured = {"ask_p50": F.when(is_new, F.col("ask")), "sold_p50": F.when(is_sold & (F.col("sp") > 0), F.col("sp")),
                "dom_p50": F.when(is_sold, F.col("dom")).cast("double")}
    values = ev.select(*keys, "month", F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), v.alias("x")) for m, v in measured.items()])))
    medians = named_quantiles(values.where(F.col("x").isNotNull()), [*keys, "month", "measure"], "x", {"p50": 0.5})
    medians = medians.groupBy(*keys, "month").pivot("measure", list(measured)).agg(F.first("p50"))
    g = null_safe_join(g, medians, [*keys, "month"], "left")
    prev = g.select(*keys, F.date_format(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), 1), "yyyy-MM")
                    .alias("month"), F.col("new").alias("_prev_new"))
    out = null_safe_join(g, prev, [*keys, "month"], "left")
    return out.select(*keys, "month", "new", "sold", "expired", "ask_p50", "sold_p50", "dom_p50", "ratio",
                      (F.col("new") - F.col("_prev_new")).alias("new_chg"))


def street_count_approx(listings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per city: exact listing count and HyperLogLog++ estimates of distinct streets and
    postcodes (relative standard deviation ``rsd``), in one aggregation."""
    return listings.groupBy("city").agg(
        F.count("*").alias("n"), F.approx_count_distinct("st", rsd).alias("streets"),
        F.approx_count_distinct("zip", rsd).alias("zips"))


def _with_counts(docs: DataFrame) -> DataFrame:
    """Replace the sorted array ``terms`` by its distinct terms with their numbers, as structs ``term`` and ``cnt``, and add its length ``len``."""
    new = F.transform("terms", lambda t, i: F.when((i == 0) | (t != F.get("terms", i - 1)), i))
    # The places where a term begins are a column of their own: inside the next function they would be found again for every term.
    starts = docs.withColumns({"_starts": F.filter(new, lambda i: i.isNotNull()), "len": F.size("terms")})
    return starts.withColumn("terms", F.transform("_starts", lambda at, i: F.struct(
        F.get("terms", at).alias("term"), (F.coalesce(F.get("_starts", i + 1), F.col("len")) - at).cast("long").alias("cnt")))).drop("_starts")


def text_tfidf(listings: DataFrame, stop_words=STOP_WORDS) -> DataFrame:
    """Term weights of remarks: tf = count / terms in the document, idf = N / documents
    containing the term (no logarithm). Terms are lower-cased runs of letters or digits."""
    docs = listings.where(blank_null("rmks").isNotNull())
    terms = F.filter(F.split(F.lower("rmks"), r"[^\p{L}\p{N}]+"), lambda t: (F.length(t) > 0) & ~t.isin(*stop_words))
    # Terms are counted inside their document, so a task holds one document's terms at a time.
    docs = cut_lineage(_with_counts(docs.select("_id", F.sort_array(terms).alias("terms"))))
    n_docs = docs.count()
    counts = docs.select("_id", "len", F.inline("terms"))
    dfreq = counts.groupBy("term").agg(F.count("*").alias("df"))
    # A term may stand in most remarks: its rows go to several tasks, each with a copy of its count.
    part = F.pmod(F.xxhash64("_id"), F.lit(TERM_PARTS)).cast("int")
    copies = dfreq.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(TERM_PARTS - 1))))
    j = counts.withColumn("_part", part).join(copies, ["term", "_part"])
    tf = F.col("cnt") / F.col("len")
    idf = F.lit(float(n_docs)) / F.col("df")
    return j.select("_id", "term", tf.alias("tf"), idf.alias("idf"), (tf * idf).alias("tfidf"))


PCA_COLUMNS = ["bdrms", "bthrms", "gr", "kch", "lat", "lng", "lp"]


def pca_features(listings: DataFrame, cols=PCA_COLUMNS, keep: float = 0.95) -> DataFrame:
    """Share of variance of each principal component of the standardised columns, the
    running share, and which components are kept to reach ``keep``. The covariance is
    accumulated by MLlib in one distributed pass; constant columns are dropped first."""
    rows = listings.select(*[nan_null(c).alias(c) for c in cols]).dropna()
    spread = rows.agg(*[F.stddev_pop(c).alias(c) for c in cols]).first()
    live = [c for c in cols if spread[c] is not None and spread[c] > 0]
    spark = listings.sparkSession
    if not live:
        return spark.createDataFrame([], "c int, ratio double, cumulative double, kept boolean")
    vec = VectorAssembler(inputCols=live, outputCol="_v").transform(rows)
    z = StandardScaler(inputCol="_v", outputCol="_z", withMean=True, withStd=True).fit(vec).transform(vec)
    model = PCA(k=len(live), inputCol="_z", outputCol="_p").fit(z)
    ratios = [float(x) for x in model.explainedVariance.toArray()]
    total = sum(ratios) or 1.0
    out, cum, reached = [], 0.0, False
    for i, r in enumerate(ratios, 1):
        share = r / total
        cum += share
        out.append((i, share, cum, not reached))
        reached = reached or cum >= keep - 1e-12
    return spark.createDataFrame(out, "c int, ratio double, cumulative double, kept boolean")


# Listing columns that the continuous baseline features are read from.
VALUED_FROM = ["flt", "depth", "tax", "bltYr", "rmBltYr", "sqft", "rmSqft"]


def additive_valuation(rows: DataFrame, listings: DataFrame, as_of=DEFAULT_AS_OF, test_fraction: float = 0.15,
                       seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Value sales as market mean price + Σ weight · median ratio · (x − market mean x),
    with the listing month index, centred on its mean, as a further term. Market means and
    ratios come from all sale baseline rows, so every market among them is valued; the weights
    are a least-squares fit on training rows (a seeded hash split of the baseline rows).

    Returns ``(estimates, held_out)``: one estimate per sale listing with a known market,
    and the held-out rows with actual prices for checking."""
    # Each of these is read many times below.
    used = ["_id", *MARKET, "sp", "listed", *VALUED_FROM]
    sale_rows = cut_lineage(rows.where(F.col("deal") == 0).select(*used))
    h = F.xxhash64(F.col("_id"), F.lit(seed))
    test = F.pmod(h, F.lit(1000)) < int(test_fraction * 1000)
    train = sale_rows.where(~test)
    ratios = bl.price_ratios(sale_rows)
    base = sale_rows.groupBy(*MARKET).agg(F.avg(nan_null("sp")).alias("m_mean"))
    feats = bl.CONTINUOUS_FEATURES
    x_means = (sale_rows.select(*MARKET, F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), bl.continuous_value(f).alias("x")) for f in feats])))
        .groupBy(*MARKET, "feature").agg(F.avg("x").alias("x_mean")))
    sales = cut_lineage(listings.where((F.col("deal") == 0) & F.col("type").isNotNull()).select(*used))
    long = sales.select("_id", *MARKET, F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), bl.continuous_value(f).alias("x")) for f in feats])))
    r = ratios.select("prov", "city", "type", "feature", F.col("median").alias("r"))
    t = null_safe_join(null_safe_join(long, x_means, [*MARKET, "feature"], "left"), r,
                       ["prov", "city", "type", "feature"], "left")
    term = F.coalesce(F.col("r") * (F.col("x") - F.col("x_mean")), F.lit(0.0))
    wide = t.groupBy("_id").pivot("feature", feats).agg(F.first(term))
    priced = sales.select("_id", *MARKET, nan_null("sp").alias("sp"),
                          month_index("listed", as_of).cast("double").alias("month_idx"))
    data = null_safe_join(priced.join(wide, "_id"), base, MARKET, "inner").fillna(0.0, subset=feats)
    mean_month = (priced.join(train.select("_id"), "_id", "left_semi")
                  .agg(F.avg("month_idx")).first()[0]) or 0.0
    data = data.withColumn("month_idx", F.coalesce(F.col("month_idx") - F.lit(mean_month), F.lit(0.0)))
    data, inputs = cut_lineage(data), [*feats, "month_idx"]
    vec = VectorAssembler(inputCols=inputs, outputCol="_f").transform(data).withColumn(
        "_y", F.col("sp") - F.col("m_mean"))
    fit_rows = vec.join(train.select("_id"), "_id", "left_semi").where(F.col("sp") > 0)
    model = LinearRegression(featuresCol="_f", labelCol="_y", fitIntercept=False).fit(fit_rows)
    scored = model.transform(vec).withColumn("estimate", F.col("m_mean") + F.col("prediction"))
    est = scored.select("_id", "estimate")
    held = scored.join(sale_rows.where(test).select("_id"), "_id", "left_semi").select(
        "_id", "sp", "estimate", "m_mean")
    return est, held
