"""One function per named query. Each takes ``(spark, base)``, where ``base`` is the
folder holding the tables as ``<name>.parquet``, and returns a DataFrame; parameters
have the documented defaults and can be passed as keywords."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark.functions import categories as cat
from parcelspark.functions import dates as dt
from parcelspark.functions import numbers as num
from parcelspark.functions.rooms import baths_by_level as _baths, room_sizes as _rooms
from parcelspark.operators import areas as ar
from parcelspark.operators import baseline as bl
from parcelspark.operators import changes as chg
from parcelspark.operators import derive as dv
from parcelspark.operators import encode as en
from parcelspark.operators import estimates as es
from parcelspark.operators import filters as fl
from parcelspark.operators import history as hs
from parcelspark.operators import impute as im
from parcelspark.operators import outliers as ol
from parcelspark.operators import profile as pf
from parcelspark.operators import windows as wn
from parcelspark.operators.prepare import MARKET, SEGMENT, with_basics
from parcelspark.plans import comparables as cp
from parcelspark.plans import featurize as fz
from parcelspark.plans import market as mk
from parcelspark.plans import recipe as rc
from parcelspark.plans import registry as rg
from parcelspark.plans import sales as sa
from parcelspark.plans import scoring as sc
from parcelspark.plans import selection as sel
from parcelspark.plans import training as trn
from parcelspark.plans import valuation as val
from parcelspark.schema import LISTING_COLUMNS, PROFILE_COLUMNS
from parcelspark.session import cut_lineage, path_exists, scratch_path, written
from parcelspark.sources import listings as ls
from parcelspark.sources import tables as tb
from parcelspark.streaming import current as cu
from parcelspark.streaming import feeds as fd
from parcelspark.targets import round_estimate

AS_OF = dt.DEFAULT_AS_OF


def _distinct(spark, base) -> DataFrame:
    return tb.distinct_listings(spark, base)


def _basics(spark, base) -> DataFrame:
    return with_basics(_distinct(spark, base))


def _baseline_rows(spark, base) -> DataFrame:
    """Baseline rows. Copies of a document share its id and are identical, so the row
    filters run before the de-duplicating shuffle, which then moves only kept rows."""
    return tb.unique_listings(fl.baseline_rows(tb.listings(spark, base)))


# --- baselines -------------------------------------------------------------------

def city_type_prices(spark: SparkSession, base: str) -> DataFrame:
    """What each property type sells for in each city (closing-price statistics)."""
    rows = _baseline_rows(spark, base)
    return bl.price_stats(rows, MARKET, [0.05, 0.5, 0.95])


def market_baseline(spark, base) -> DataFrame:
    return bl.market_baseline(_baseline_rows(spark, base))


def market_baseline_approx(spark, base, accuracy: int = 1000) -> DataFrame:
    rows = _baseline_rows(spark, base)
    return bl.price_stats(rows, MARKET, [0.05, 0.5, 0.95], approx=accuracy).select(
        *MARKET, "n", "p05", "p50", "p95")


def market_feature_profile(spark, base) -> DataFrame:
    return bl.market_feature_profile(_baseline_rows(spark, base))


def value_price_stats(spark, base) -> DataFrame:
    return bl.value_price_stats(_baseline_rows(spark, base))


def price_ratios(spark, base) -> DataFrame:
    return bl.price_ratios(_baseline_rows(spark, base))


def baseline_summary(spark, base) -> DataFrame:
    return bl.baseline_summary(_baseline_rows(spark, base))


def baseline_intervals(spark, base, z: float = 1.96) -> DataFrame:
    return bl.baseline_intervals(value_price_stats(spark, base), z)


def baseline_snapshot(spark, base, out: str | None = None) -> DataFrame:
    """Write this month's baselines (default: under the checkpoint root) and return them as
    written; other months in ``out`` stay."""
    out = out or scratch_path(spark, "baselines")
    snap = bl.baseline_snapshot(_baseline_rows(spark, base))
    bl.write_baseline_snapshot(snap, out)
    month = snap.select("month").first()
    return spark.read.schema(snap.schema).parquet(out).where(F.col("month") == (month[0] if month else None)).select(*snap.columns)


def synthesize_unseen(spark, base, feature: str = "bdrms") -> DataFrame:
    d = _basics(spark, base)
    stats = bl.value_price_stats(_baseline_rows(spark, base), [feature])
    vals = (d.where(F.col("deal").isNotNull() & F.col("type").isNotNull())
            .select(*MARKET, bl._feature_number(feature).alias("v")))
    return bl.synthesize_unseen(vals, stats, feature)


def target_encode_discrete(spark, base, feature: str = "bdrms") -> DataFrame:
    stats = bl.value_price_stats(_baseline_rows(spark, base), [feature])
    return bl.target_encode_discrete(_basics(spark, base), stats, feature)


def target_encode_continuous(spark, base, feature: str = "sqft") -> DataFrame:
    rows = _baseline_rows(spark, base)
    ratios = bl.price_ratios(rows, [feature])
    return bl.target_encode_continuous(_basics(spark, base), ratios, bl.market_baseline(rows), feature)


# --- row filters -----------------------------------------------------------------

def drop_missing(spark, base) -> DataFrame:
    raw = tb.listings(spark, base)
    return tb.unique_listings(fl.drop_missing(with_basics(raw)).select(*raw.columns))


def valid_prices(spark, base) -> DataFrame:
    raw = tb.listings(spark, base)
    return tb.unique_listings(fl.valid_prices(with_basics(raw)).select(*raw.columns))


def scope_filter(spark, base, scope_id: int = 1) -> DataFrame:
    scopes = tb.read_table(spark, base, "train_scopes")
    return fl.scope_filter(tb.listings(spark, base), scopes, scope_id).select("_id")


def segment_slice(spark, base, deal="Both", type=None, prov=None, area=None,
                  city="Northbrook") -> DataFrame:
    rows = fl.segment_slice(with_basics(tb.listings(spark, base)), deal, type, prov, area, city)
    return tb.unique_listings(rows.select("_id", "deal", "type"))


def trailing_window(spark, base, as_of=AS_OF, span_days: int = 180) -> DataFrame:
    rows = fl.trailing_window(with_basics(tb.listings(spark, base)), as_of, span_days)
    return tb.unique_listings(rows.select("_id", "listed"))


def training_rows(spark, base, min_rows: int = 200, as_of=AS_OF) -> DataFrame:
    return fl.training_rows(tb.listings(spark, base), min_rows=min_rows, as_of=as_of).select(
        "target", "_id", "label", "deal", "type", "prov", "area", "city")


def sample_rows(spark, base, n: int = 1000, seed: int = 0) -> DataFrame:
    return fl.sample_rows(_distinct(spark, base), n, seed)


def filter_rows(spark, base, keep=None, drop=None) -> DataFrame:
    """Keep listings by a predicate; by default active listings with a list price."""
    if keep is None and drop is None:
        keep = (F.col("status") == "A") & (num.nan_null("lp") > 0)
    return fl.filter_rows(_distinct(spark, base), keep, drop)


# --- cleaning rules ----------------------------------------------------------------

def clean_numbers(spark, base, strip_thousands: bool = False) -> DataFrame:
    return _distinct(spark, base).select(
        "_id", num.float_from_text("tax", strip_thousands).alias("tax_n"),
        num.int_from_text("st_num").alias("st_num_n"))


def first_valid_number(spark, base) -> DataFrame:
    return _distinct(spark, base).select(
        "_id", F.coalesce(num.plain_int("bltYr"), num.plain_int("rmBltYr")).alias("bltYr_n"),
        F.coalesce(num.plain_number("sqft"), num.plain_number("rmSqft")).alias("sqft_n"))


def resolve_ranges(spark, base) -> DataFrame:
    return _distinct(spark, base).select(
        "_id", num.resolve_range("sqft").alias("sqft_r"),
        F.coalesce(num.plain_number("rmSqft"), num.resolve_range("sqft")).alias("rmsqft_f"))


def deal_type(spark, base) -> DataFrame:
    return _distinct(spark, base).select("_id", cat.deal_type().alias("deal"))


def property_type(spark, base) -> DataFrame:
    return _distinct(spark, base).select("_id", cat.property_type().alias("type"))


def binary_flags(spark, base) -> DataFrame:
    d = _distinct(spark, base)
    flags = F.array(*[F.struct(F.lit(c).alias("flag"), cat.flag(c, tok).alias("value"))
                      for c, tok in cat.FLAG_TOKENS.items()])
    return d.select("_id", F.inline(flags))


def ordinal_codes(spark, base) -> DataFrame:
    return _distinct(spark, base).select(
        "_id", cat.pets_code().alias("pets_o"), cat.balcony_code().alias("balcony_o"),
        F.transform("rms", lambda r: cat.level_of(r["l"])).alias("levels"))


def repair_dates(spark, base) -> DataFrame:
    return _distinct(spark, base).select(
        "_id", dt.repair_date("onD").alias("listed"), dt.repair_date("offD").alias("delisted"),
        dt.repair_date("sldd").alias("sold"))


def calendar_features(spark, base, as_of=AS_OF) -> DataFrame:
    d = _basics(spark, base).withColumn(
        "off", F.coalesce(F.col("delisted"), F.lit(dt.as_date(as_of))))
    return d.select(
        "_id", F.year("listed").alias("on_year"), dt.season("listed").alias("on_season"),
        dt.month_index("listed", as_of).alias("on_month_idx"),
        F.weekofyear("listed").alias("on_week"), F.year("off").alias("off_year"),
        dt.season("off").alias("off_season"), dt.month_index("off", as_of).alias("off_month_idx"))


def days_on_market(spark, base) -> DataFrame:
    return _basics(spark, base).select("_id", dt.days_between("sold", "listed").alias("dom"))


def repair_tax_year(spark, base, as_of=AS_OF) -> DataFrame:
    return _basics(spark, base).select(
        "_id", dt.repair_tax_year("taxyr", "listed", as_of).alias("taxyr_n"))


def room_sizes(spark, base, all_rooms: bool = False) -> DataFrame:
    return _distinct(spark, base).select("_id", _rooms("rms", all_rooms).alias("r")).select("_id", "r.*")


def baths_by_level(spark, base) -> DataFrame:
    return _distinct(spark, base).select("_id", _baths("bths").alias("b")).select("_id", "b.*")


def round_estimates(spark, base, as_of=AS_OF) -> DataFrame:
    w = tb.unique_writes(tb.estimate_writes(spark, base))
    return w.select("write_id", "target", round_estimate("value", "target", as_of).alias("rounded"))


def normalize_timestamps(spark, base, zone: str = "America/Toronto") -> DataFrame:
    from parcelspark.session import session_zone
    ch = tb.unique_changes(tb.listing_changes(spark, base))
    mt = F.col("updateDescription.updatedFields")["_mt"]
    ev = ch.where((F.col("operationType") == "update")
                  & F.array_contains(F.map_keys("updateDescription.updatedFields"), "_mt"))
    utc = dt.parse_utc_timestamp(mt)
    return ev.select("token", F.col("documentKey._id").alias("_id"), utc.alias("mt_utc"),
                     dt.local_wall_clock(utc, zone, session_zone(spark)).alias("mt_local"))


# --- areas and segments ------------------------------------------------------------



def area_map(spark, base, out: str | None = None) -> DataFrame:
    """Learn the area of every city and write the lookup (default: under the checkpoint root)."""
    return written(ar.area_map(_distinct(spark, base)), out or scratch_path(spark, "areas"))


def eligible_cities(spark, base, min_count: int = 1000) -> DataFrame:
    return ar.eligible_cities(ar.area_map(_distinct(spark, base)), min_count)


def fill_area(spark, base, overwrite: bool = False) -> DataFrame:
    lookup = tb.small_table(tb.read_table(spark, base, "area_lookup"))
    return ar.fill_area(_distinct(spark, base), lookup, overwrite).select("_id", "prov", "city", "area")


def area_conflicts(spark, base) -> DataFrame:
    d = _distinct(spark, base)
    return ar.area_conflicts(d, ar.area_map(d))


def leaf_segments(spark, base, min_count: int = 1000) -> DataFrame:
    scopes = tb.read_table(spark, base, "train_scopes")
    return ar.leaf_segments(scopes, eligible_cities(spark, base, min_count))


# --- profiles ---------------------------------------------------------------------

def numeric_profile(spark, base) -> DataFrame:
    return pf.numeric_profile(_distinct(spark, base), PROFILE_COLUMNS)


def describe_by(spark, base) -> DataFrame:
    return pf.describe_by(_basics(spark, base))


def quality_report(spark, base, out: str | None = None) -> DataFrame:
    vocab = tb.read_table(spark, base, "token_vocab")
    return written(pf.quality_report(_basics(spark, base), vocab, LISTING_COLUMNS), out or scratch_path(spark, "quality"))


def distinct_values(spark, base, col: str = "heat") -> DataFrame:
    return pf.distinct_values(_distinct(spark, base), col)


# --- encoders ---------------------------------------------------------------------

def label_dictionary(spark, base) -> DataFrame:
    return en.label_dictionary(_basics(spark, base))


def label_encode(spark, base, out: str | None = None) -> DataFrame:
    d = _basics(spark, base)
    extended = en.extend_dictionary(tb.read_table(spark, base, "label_state"), d)
    return en.label_encode(d, en.write_label_state(extended, out or scratch_path(spark, "labels")))


def refit_label_state(spark, base, cols=("pstyl", "zone"), out: str | None = None) -> DataFrame:
    """Refit the dictionaries of ``cols``. In ``out`` (default: a copy of the saved state under
    the checkpoint root) only those columns' partitions are replaced."""
    state = tb.read_table(spark, base, "label_state")
    if out is None:
        out = scratch_path(spark, "labels")
        en.write_label_state(state, out)
    return en.write_label_state(en.label_dictionary(_basics(spark, base), list(cols)), out)


def street_position(spark, base) -> DataFrame:
    d = _basics(spark, base)
    state = tb.read_table(spark, base, "label_state")
    codes = en.label_encode(d, en.extend_dictionary(state, d, ["st"]), ["st"])
    return en.street_position(codes, d)


def multi_hot(spark, base) -> DataFrame:
    return en.multi_hot(_distinct(spark, base), tb.read_table(spark, base, "token_vocab"))


def token_category(spark, base) -> DataFrame:
    return en.token_category(_distinct(spark, base), tb.read_table(spark, base, "token_vocab"))


def one_hot(spark, base, col: str = "pstyl") -> DataFrame:
    return en.one_hot_category(_distinct(spark, base), col)


def standardize(spark, base) -> DataFrame:
    return en.standardize(_basics(spark, base))


# --- imputation and outliers ------------------------------------------------------

def _numeric(spark, base) -> DataFrame:
    return im.numeric_frame(_distinct(spark, base))


def fill_numeric(spark, base, strategy="0") -> DataFrame:
    return im.fill_numeric(_numeric(spark, base), strategy)


def fill_mode(spark, base) -> DataFrame:
    return im.fill_mode(_distinct(spark, base))


def mean_or_drop(spark, base, keep=()) -> DataFrame:
    return im.mean_or_drop(_numeric(spark, base), keep=keep)


def correlated_impute(spark, base) -> DataFrame:
    return im.correlated_impute(_numeric(spark, base))


def model_impute(spark, base, boosted: bool = False) -> DataFrame:
    return im.model_impute(_numeric(spark, base), boosted=boosted)


def outliers_iqr(spark, base, skip=()) -> DataFrame:
    return ol.outliers_iqr(_numeric(spark, base), im.FILL_COLUMNS, skip)


def outliers_zscore(spark, base, skip=()) -> DataFrame:
    return ol.outliers_zscore(_numeric(spark, base), im.FILL_COLUMNS, skip)


def fit_distributions(spark, base, bins: int = 50) -> DataFrame:
    return ol.fit_distributions(_numeric(spark, base), im.FILL_COLUMNS, bins)


def outliers_distribution(spark, base, bins: int = 50) -> DataFrame:
    return ol.outliers_distribution(_numeric(spark, base), im.FILL_COLUMNS, bins)


def outliers_density(spark, base, share: float = 0.01) -> DataFrame:
    return ol.outliers_density(_numeric(spark, base), im.FILL_COLUMNS, share=share)


# --- ingest, estimates and changes ---------------------------------------------------



def ingest_listings(spark, base, out: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Write the clean listing table and the quarantined rows (default: under the checkpoint
    root) and return the clean table."""
    out = out or scratch_path(spark, "listings")
    clean, bad = ls.ingest(tb.listings(spark, base))
    written(bad, quarantine or f"{out.rstrip('/')}_quarantine")
    return written(clean, out)


def _current(spark, base) -> DataFrame:
    ids = _distinct(spark, base).select("_id")
    return es.current_estimates(tb.estimate_writes(spark, base), ids)


def write_back_estimates(spark, base, out: str | None = None) -> DataFrame:
    """Upsert the log of estimate writes into the estimate table ``out`` (default: a fresh one
    under the checkpoint root) and return the table."""
    store = es.EstimateStore(spark, out or scratch_path(spark, "estimates"))
    store.upsert(tb.estimate_writes(spark, base).join(_distinct(spark, base).select("_id"), "_id", "left_semi"))
    return store.read()


def merge_estimates(spark, base) -> DataFrame:
    return es.merge_estimates(_distinct(spark, base).select("_id"), _current(spark, base))


def estimate_drift(spark, base) -> DataFrame:
    return es.estimate_drift(tb.estimate_writes(spark, base))


def stale_estimates(spark, base, target: str = "value_m1") -> DataFrame:
    ch = tb.unique_changes(tb.listing_changes(spark, base))
    rel = chg.relevant_changes(ch).select(F.col("documentKey._id").alias("_id"), "clusterTime")
    return es.stale_estimates(_distinct(spark, base).select("_id"), rel, _current(spark, base), target)


def estimate_coverage(spark, base) -> DataFrame:
    return es.estimate_coverage(_basics(spark, base), _current(spark, base))


def overpriced_listings(spark, base, k: int = 20) -> DataFrame:
    return es.overpriced_listings(_basics(spark, base), _current(spark, base), k)


def score_models(spark, base) -> DataFrame:
    keys = ["target", "deal", "type", "prov", "area", "city"]
    pairs = es.estimate_pairs(_basics(spark, base), _current(spark, base))
    return es.score_models(pairs, keys)


def relevant_changes(spark, base, extra_ops=()) -> DataFrame:
    ch = tb.unique_changes(tb.listing_changes(spark, base))
    return chg.relevant_changes(ch, extra_ops=extra_ops).select(
        "token", F.col("documentKey._id").alias("_id"), F.col("operationType").alias("op"))


def append_inserts(spark, base) -> DataFrame:
    return chg.append_inserts(_distinct(spark, base), tb.listing_changes(spark, base))


def apply_listing_changes(spark, base, out: str | None = None) -> DataFrame:
    """Replay the change log and write the new version of the listing table (default: under the
    checkpoint root)."""
    ch = tb.unique_changes(tb.listing_changes(spark, base))
    return written(chg.replay(tb.listings(spark, base), ch), out or scratch_path(spark, "listings"))


def accuracy_at_sale(spark, base) -> DataFrame:
    """How close the estimates known at the time were to what listings sold for."""
    return hs.accuracy_at_sale(_basics(spark, base), tb.estimate_writes(spark, base))


def asking_price_history(spark, base) -> DataFrame:
    """Every listing's asking price and rent over time, one row per period with the same price."""
    return hs.asking_price_history(_distinct(spark, base), tb.unique_changes(tb.listing_changes(spark, base)))


def relisting_history(spark, base) -> DataFrame:
    """Relisted homes with their earlier listing, the days between and the change in asking price."""
    return hs.relisting_history(_basics(spark, base))


def fill_timestamps(spark, base) -> DataFrame:
    ch = tb.unique_changes(tb.listing_changes(spark, base)).select(
        "token", F.col("documentKey._id").alias("_id"), "clusterTime")
    return wn.fill_timestamps(ch)


def interpolate_linear(spark, base) -> DataFrame:
    return wn.interpolate_linear(tb.unique_writes(tb.estimate_writes(spark, base)))


def fetch_by_ids(spark, base, batch_id: int | None = None) -> DataFrame:
    ids = rg.requested_ids(tb.read_table(spark, base, "score_requests"), batch_id)
    return tb.unique_listings(rg.fetch_by_ids(tb.listings(spark, base), ids))


def select_models(spark, base, policy: str = "latest") -> DataFrame:
    return rg.select_models(tb.read_table(spark, base, "model_registry"), policy)


def feature_importance(spark, base) -> DataFrame:
    return rg.feature_importance(tb.read_table(spark, base, "model_registry"))


# --- features, models and scoring ----------------------------------------------------



def _state(spark, base):
    return (tb.read_table(spark, base, "label_state"), tb.read_table(spark, base, "token_vocab"),
            tb.read_table(spark, base, "train_scopes"))


def featurize_listings(spark, base) -> DataFrame:
    d = _distinct(spark, base)
    label_state, vocab, _ = _state(spark, base)
    lookup = tb.small_table(tb.read_table(spark, base, "area_lookup"))
    recipe = fz.fit_recipe(d, label_state, vocab, lookup)
    return fz.featurize_listings(d, recipe)


def apply_saved_recipe(spark, base, root: str | None = None, version: str = "1") -> DataFrame:
    """Fit the feature recipe on the listings, save it as ``version`` under ``root`` (default: a fresh folder in
    the checkpoint root), and code the listings as they are after all changes with what was saved.
    A version that exists is applied as it is."""
    root = root or scratch_path(spark, "recipe")
    recipe = rc.SavedRecipe(spark, root, version)
    if not recipe.saved():
        recipe.fit(_basics(spark, base), tb.read_table(spark, base, "token_vocab"))
    return recipe.apply(with_basics(apply_listing_changes(spark, base)))


def select_features(spark, base, target: str = "value") -> DataFrame:
    """The feature columns of a target's source fields that hold anything in the listings, in the order of the
    fields, with the share of listings that have a value. Columns that are empty or zero throughout are left out."""
    label_state, vocab, _ = _state(spark, base)
    recipe = fz.FeatureRecipe(dictionary=label_state.dropDuplicates(["col", "label"]), vocab=en.Vocabulary(vocab))
    return sel.filled_features(fz.raw_features(_distinct(spark, base), recipe), target, fz.TARGET_FIELDS[target], fz.LABEL_DERIVED[target])


def prune_features(spark, base) -> DataFrame:
    keys = ["deal", "type", "prov", "area", "city"]
    feats = ["lp", "lpr", "sp", "mfee", "bdrms", "tbdrms", "br_plus", "bthrms", "kch", "kch_plus", "gr", "tgr",
             "lat", "lng"]
    return sel.prune_features(_basics(spark, base), feats, keys)


def _score_rows(spark, base, target: str, min_rows: int) -> DataFrame:
    """Training rows of ``target`` with the feature set used for F scores, written from one pass over the listings."""
    rooms, baths = _rooms("rms"), _baths("bths")
    labelled = fl.with_target_labels(tb.unique_listings(fl.usable_listings(tb.listings(spark, base)).where(
        F.col("_id").isNotNull() & (F.size(fl.target_labels([target])) > 0))), [target])
    rows = cut_lineage(labelled.select(
        "target", *SEGMENT, "_id", "label", *[num.nan_null(c).alias(c) for c in ("bdrms", "bthrms", "gr", "kch", "lat", "lng", "mfee")],
        num.float_from_text("tax").alias("tax_n"),
        *[baths[f"{p}_{k}"].cast("double").alias(f"{p}_{k}") for p in ("baths", "pieces") for k in range(4)],
        *[rooms[c].alias(c) for c in ("p_size", "p_area", "t_size", "t_area")]))
    return fl.large_groups(rows, ["target", *SEGMENT], min_rows)


SCORE_FEATURES = ["bdrms", "bthrms", "gr", "kch", "lat", "lng", "mfee", "tax_n",
                  *[f"{p}_{k}" for p in ("baths", "pieces") for k in range(4)],
                  "p_size", "p_area", "t_size", "t_area"]


def feature_scores(spark, base, target: str = "value", min_rows: int = 200) -> DataFrame:
    """F scores of the features of ``target``, gaps filled with means; mostly empty features are left out."""
    rows = _score_rows(spark, base, target, min_rows)
    filled = im.mean_or_drop(rows, SCORE_FEATURES, beside=["target", "label"])
    return cut_lineage(sel.score_values(filled.select("target", F.col("label").alias("y"), F.col("col").alias("feature"), F.col("value").alias("x"))))


def rank_feature_groups(spark, base, target: str = "value") -> DataFrame:
    return sel.rank_feature_groups(feature_scores(spark, base, target))


def feature_tiers(spark, base, target: str = "value") -> DataFrame:
    return sel.feature_tiers(feature_scores(spark, base, target))


def holdout_split(spark, base, target: str = "value", seed: int = 0, min_rows: int = 200) -> DataFrame:
    rows = fl.training_rows(tb.listings(spark, base), [target], min_rows)
    keys = ["target", "deal", "type", "prov", "area", "city"]
    return trn.holdout_split(rows.select("_id", *keys), keys, 0.15, seed).select("target", "_id", "is_test")


def output_bounds(spark, base, min_rows: int = 200) -> DataFrame:
    from parcelspark.targets import targets as _targets
    rows = fl.training_rows(tb.listings(spark, base), min_rows=min_rows)
    tdefs = _targets(AS_OF)
    lo = F.col("target")
    hard_lo = hard_hi = None
    for n, t in tdefs.items():
        hard_lo = F.when(lo == n, t.lo) if hard_lo is None else hard_lo.when(lo == n, t.lo)
        hard_hi = F.when(lo == n, t.hi) if hard_hi is None else hard_hi.when(lo == n, t.hi)
    keys = ["target", "deal", "type", "prov", "area", "city"]
    return trn.output_bounds(rows, keys, hard_lo, hard_hi)


def _train(spark, base, cfg: val.TrainConfig, root: str) -> DataFrame:
    label_state, vocab, scopes = _state(spark, base)
    lookup = tb.small_table(tb.read_table(spark, base, "area_lookup"))
    return val.save_models(*val.train(tb.listings(spark, base), label_state, vocab, scopes, cfg, lookup), root)


def train_valuation_models(spark, base, cfg: val.TrainConfig | None = None, out: str | None = None) -> DataFrame:
    """Train every target on every scoped leaf segment and add the models and their records to
    the folder ``out`` (default: a fresh one in the checkpoint root); returns the new records.
    The default window of eight years suits small tables; ``TrainConfig()`` takes one year."""
    saved = _train(spark, base, cfg or val.TrainConfig(span_days=2922), out or scratch_path(spark, "valuation"))
    return saved.select("name", "segment", "n_train", "n_test", "accuracy", "x_cols", "ts")


def train_segments(spark, base, target: str = "value", cfg: val.TrainConfig | None = None,
                   out: str | None = None) -> DataFrame:
    """Train one target on every scoped leaf segment and save the models as above. The default
    window of eight years suits small tables; pass ``cfg`` for a shorter one."""
    cfg = cfg or val.TrainConfig(names=(target,), span_days=2922)
    saved = _train(spark, base, cfg, out or scratch_path(spark, f"segments-{target}"))
    return saved.select(F.col("name").alias("target"), "deal", "type", "prov", "area", "city", "n_train", "n_test", "accuracy")


def _table(spark, base, cfg):
    label_state, vocab, scopes = _state(spark, base)
    lookup = tb.small_table(tb.read_table(spark, base, "area_lookup"))
    return val.training_table(tb.listings(spark, base), label_state, vocab, scopes, cfg, lookup)


def cross_validate(spark, base, target: str = "value", folds: int = 10) -> DataFrame:
    cfg = val.TrainConfig(names=(target,), span_days=0)
    out = val.cross_validate(_table(spark, base, cfg), target, cfg, folds)
    return out.select("target", "deal", "type", "prov", "area", "city", F.col("fold").cast("int"),
                      F.col("n").cast("bigint"), "r2")


def tune_window(spark, base, target: str = "value") -> DataFrame:
    cfg = val.TrainConfig(names=(target,), span_days=2922)
    return val.tune_window(_table(spark, base, cfg), target, cfg)


def tune_params(spark, base, target: str = "value", grid=val.GRID) -> DataFrame:
    cfg = val.TrainConfig(names=(target,), span_days=0)
    return val.tune_params(_table(spark, base, cfg), target, cfg, grid)


def _scorer(spark, base, models: str | None = None, policy: str = "latest") -> sc.Scorer:
    """The saved models of the folder ``models`` (default: those registered in ``base``)."""
    folder = models or base

    def saved(name: str) -> DataFrame | None:
        return tb.read_table(spark, folder, name) if path_exists(spark, tb.table_path(folder, name)) else None

    return sc.load_scorer(tb.read_table(spark, folder, "model_registry"), saved("model_trees"), saved("model_weights"),
                          tb.read_table(spark, base, "label_state"), tb.read_table(spark, base, "token_vocab"),
                          tb.small_table(tb.read_table(spark, base, "area_lookup")), policy)


def score_listing_requests(spark, base, models: str | None = None, policy: str = "latest") -> DataFrame:
    """Score the requested listings with saved models."""
    ids = rg.requested_ids(tb.read_table(spark, base, "score_requests"))
    rows = tb.unique_listings(rg.fetch_by_ids(tb.listings(spark, base), ids))
    return sc.score(rows, _scorer(spark, base, models, policy))


def predict_segments(spark, base, scope_id: int = 1, models: str | None = None, policy: str = "latest") -> DataFrame:
    """Score every listing of a training scope with saved models."""
    rows = fl.scope_filter(tb.listings(spark, base), tb.read_table(spark, base, "train_scopes"), scope_id)
    return sc.score(rows, _scorer(spark, base, models, policy))


def chain_estimates(spark, base, scope_id: int = 1, models: str | None = None, policy: str = "latest") -> DataFrame:
    """Built year and floor area of every listing of a scope: observed, else estimated."""
    rows = fl.scope_filter(tb.listings(spark, base), tb.read_table(spark, base, "train_scopes"), scope_id)
    return sc.chained(rows, _scorer(spark, base, models, policy))[0]


def refresh_estimates(spark, base, models: str | None = None, policy: str = "latest", out: str | None = None) -> DataFrame:
    """Replay the change log, score the listings that a relevant change names from their current
    rows, and upsert the estimates.

    The current listings and the estimate table are written under ``out`` (default: a fresh
    folder in the checkpoint root). Estimates or accuracies of 0 are not usable and dropped."""
    root = out or scratch_path(spark, "refresh")
    changes = tb.unique_changes(tb.listing_changes(spark, base))
    current = written(chg.replay(tb.listings(spark, base), changes), f"{root}/listings.parquet")
    due = cut_lineage(chg.relevant_changes(changes).groupBy(F.col("documentKey._id").alias("_id"))
                      .agg(F.max("token").alias("last_token")))
    scored = sc.score(rg.fetch_by_ids(current, due.select("_id")), _scorer(spark, base, models, policy))
    fresh = cut_lineage(scored.where((F.col("estimate") != 0) & (F.col("acu") != 0)).join(due, "_id"))
    es.EstimateStore(spark, f"{root}/estimates").upsert(es.as_writes(fresh, 0))
    return fresh.select("_id", "target", "estimate", "acu", "last_token")


# --- streams -------------------------------------------------------------------------



def change_feed(spark, base, root: str | None = None) -> DataFrame:
    return fd.change_feed(spark, base, root or scratch_path(spark, "change-feed"))


def _rescorer(spark, base, listings: DataFrame, root: str, models: str | None) -> cu.Rescorer:
    return cu.Rescorer(listings, _scorer(spark, base, models), es.EstimateStore(spark, f"{root}/estimates"), root)


def rescore_stream(spark, base, root: str | None = None, models: str | None = None) -> DataFrame:
    """Follow the change stream; listings with relevant changes are rescored as they are after
    the change and their estimates upserted under ``root``."""
    root, listings = root or scratch_path(spark, "rescore"), _distinct(spark, base)
    queue = fd.rescore_queue(spark, base, root, listings.select("_id"))
    _rescorer(spark, base, listings, root, models).follow(base)
    return queue


def backfill_then_follow(spark, base, scope_id: int = 1, start_token: int | None = None, resume: bool = False,
                         root: str | None = None, models: str | None = None) -> DataFrame:
    """Score every listing of a scope, then follow the change stream from where it stood before."""
    root = root or scratch_path(spark, "follow")
    scoped = fl.scope_filter(tb.listings(spark, base), tb.read_table(spark, base, "train_scopes"), scope_id)
    return fd.backfill_then_follow(spark, base, root, scoped.select("_id"), tb.listing_changes(spark, base), start_token, resume,
                                   _rescorer(spark, base, scoped, root, models))


def live_inventory(spark, base, root: str | None = None) -> DataFrame:
    """Number and mean asking price of the listings on the market, kept current while changes stream in."""
    return cu.live_inventory(spark, base, _distinct(spark, base), root or scratch_path(spark, "inventory"))


def estimate_upsert_stream(spark, base, root: str | None = None) -> DataFrame:
    ids = _distinct(spark, base).select("_id")
    return fd.estimate_upsert_stream(spark, base, root or scratch_path(spark, "estimates"), ids)


# --- market views and user steps -----------------------------------------------------



def market_trends(spark, base) -> DataFrame:
    return mk.market_trends(_basics(spark, base))


def street_count_approx(spark, base) -> DataFrame:
    return mk.street_count_approx(_distinct(spark, base))


def text_tfidf(spark, base) -> DataFrame:
    return mk.text_tfidf(_distinct(spark, base))


def pca_features(spark, base) -> DataFrame:
    return mk.pca_features(_distinct(spark, base))


def additive_valuation(spark, base) -> DataFrame:
    d = _distinct(spark, base)
    est, _ = mk.additive_valuation(fl.baseline_rows(d), with_basics(d))
    return est


def derive_columns(spark, base, steps=None) -> DataFrame:
    out = dv.derive_columns(_distinct(spark, base), steps or dv.DEFAULT_STEPS)
    keep = ["_id", *[s.target for s in (steps or dv.DEFAULT_STEPS) if s.target in out.columns]]
    return out.select(*keep)


def fitted_steps(spark, base, steps=None, root: str | None = None) -> DataFrame:
    """Run ordered column steps over the listings, some of them first fitted on all rows. The fitted values
    are saved under ``root`` (default: a fresh folder in the checkpoint root) and applied as read back."""
    steps = steps or dv.LISTING_STEPS
    path = f"{root or scratch_path(spark, 'steps')}/fitted"
    listings = _distinct(spark, base)
    dv.save_fit(spark, dv.fit_steps(listings, steps), path)
    out = dv.apply_steps(listings, steps, dv.load_fit(spark, path))
    return out.select("_id", *[c for s in steps for c in s.gives if c in out.columns and c not in listings.columns])


def auto_impute(spark, base) -> DataFrame:
    return im.auto_impute(_numeric(spark, base))


def price_per_area(spark, base) -> DataFrame:
    """Closing price per unit of floor area per market."""
    return bl.price_per_area(_baseline_rows(spark, base))


def price_index(spark, base) -> DataFrame:
    """Monthly sale prices per market, adjusted for the mix of homes sold."""
    return sa.price_index(_baseline_rows(spark, base))


def salability(spark, base, as_of=AS_OF) -> DataFrame:
    """How likely listings are to sell within 30, 60 and 90 days at their asking price."""
    return sa.salability(_usable(spark, base), as_of)


def _usable(spark, base) -> DataFrame:
    return tb.unique_listings(fl.usable_listings(tb.listings(spark, base)))


def comparables(spark, base) -> DataFrame:
    """The sold and active listings of the same market that are most like each listing."""
    return cp.comparables(_usable(spark, base))


def comparable_trends(spark, base, as_of=AS_OF) -> DataFrame:
    """What each listing is worth by the price trends of its comparables."""
    usable = _usable(spark, base)
    return cp.comparable_trends(cp.comparables(usable), usable, as_of)
