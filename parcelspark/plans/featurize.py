"""The featurising recipe: clean listing rows → one numeric feature row per listing.

Fitting produces small state tables (label dictionaries, the synonym vocabulary, fill
means); transforming applies them row by row with no refit, so a listing gets the same
features alone or in a batch. All rules are built-in column expressions gathered into
a few wide ``select``s; dictionaries are joined by key."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelspark.functions import categories as cat
from parcelspark.functions import dates as dt
from parcelspark.functions import numbers as num
from parcelspark.functions.rooms import baths_by_level, room_sizes
from parcelspark.operators import encode as en
from parcelspark.operators.areas import fill_area
from parcelspark.operators.filters import drop_missing, valid_prices
from parcelspark.operators.prepare import SEGMENT, with_basics
from parcelspark.session import cut_lineage

# Label-coded text fields (code columns are ``<field>_c``).
CODED = ["lst", "cmty", "st", "zip", "rltr", "pstyl", "ptp", "zone"]
NUMERIC = ["lat", "lng", "bdrms", "tbdrms", "br_plus", "bthrms", "kch", "kch_plus", "gr", "tgr", "mfee",
           "lp", "lpr"]


@dataclass
class FeatureRecipe:
    """Fitted state of the featuriser."""

    dictionary: DataFrame
    vocab: en.Vocabulary
    lookup: DataFrame | None = None
    as_of: object = dt.DEFAULT_AS_OF
    means: dict[str, float] = field(default_factory=dict)


def fit_recipe(train_rows: DataFrame, label_state: DataFrame, vocab: DataFrame,
               lookup: DataFrame | None = None, as_of=dt.DEFAULT_AS_OF) -> FeatureRecipe:
    """Extend the saved label dictionaries with the training rows' labels and keep the
    vocabulary; fill means are fitted later on the training part (``fit_means``)."""
    # The extended dictionaries are small fitted state read by one join per coded
    # column; they are materialised once instead of being recomputed by each join.
    dictionary = cut_lineage(en.extend_dictionary(label_state, with_basics(train_rows), CODED))
    return FeatureRecipe(dictionary=dictionary, vocab=en.Vocabulary(vocab), lookup=lookup, as_of=as_of)


def built_year() -> Column:
    """The first plain integer of the two built-year fields."""
    return F.coalesce(num.plain_int("bltYr"), num.plain_int("rmBltYr")).cast("double")


def floor_area() -> Column:
    """The first plain number of the two floor-area fields."""
    return F.coalesce(num.plain_number("sqft"), num.plain_number("rmSqft"))


def raw_features(distinct: DataFrame, recipe: FeatureRecipe, fill_area_from_lookup: bool = False,
                 coded: list[str] = CODED, beside: tuple[str, ...] = ()) -> DataFrame:
    """Feature columns before filling, with codes for the ``coded`` text fields. Keeps
    ``_id``, the segment keys and the columns ``beside``.

    Expressions that several features read (room and bath structs, token arrays) are
    computed once in a first projection and only referenced by the second, so the
    generated code stays small and nothing is evaluated twice."""
    d = with_basics(distinct)
    if fill_area_from_lookup and recipe.lookup is not None:
        d = fill_area(d, recipe.lookup)
    vocab = recipe.vocab
    vocab_cols = [c for c in vocab.columns if c in d.columns]
    off = F.coalesce(F.col("delisted"), F.lit(dt.as_date(recipe.as_of)))
    first = {
        **{k: F.col(k) for k in ("_id", *SEGMENT, *beside)}, "sp": num.nan_null("sp"),
        **{f"{c}_n": num.nan_null(c) for c in NUMERIC},
        "tax_n": num.float_from_text("tax"),
        "taxyr_n": dt.repair_tax_year("taxyr", "listed", recipe.as_of).cast("double"),
        "st_num_n": num.int_from_text("st_num").cast("double"),
        "depth_n": num.float_from_text("depth"), "flt_n": num.float_from_text("flt"),
        "sqft_n": floor_area(),
        "rmSqft_n": F.coalesce(num.plain_number("rmSqft"), num.resolve_range("sqft")),
        "bltYr_n": built_year(),
        "onD_year_n": F.year("listed").cast("double"), "onD_season_n": dt.season("listed").cast("double"),
        "onD_month_n": dt.month_index("listed", recipe.as_of).cast("double"),
        "onD_week_n": F.weekofyear("listed").cast("double"),
        "offD_year_n": F.year(off).cast("double"), "offD_month_n": dt.month_index(off, recipe.as_of).cast("double"),
        "dom_n": dt.days_between("sold", "listed").cast("double"),
        "pets_n": cat.pets_code().cast("double"), "balcony_n": cat.balcony_code().cast("double"),
        **{f"{c}_b": cat.flag(c, tok).cast("double") for c, tok in cat.FLAG_TOKENS.items()},
        "_rooms": room_sizes("rms"), "_baths": baths_by_level("bths"),
        **{f"_tok_{c}": vocab.carried(d, c) for c in vocab_cols},
        **{f"_lbl_{c}": F.coalesce(F.col(c), F.lit(en.UNKNOWN_LABEL)) for c in coded},
    }
    staged = d.select(*[v.alias(k) for k, v in first.items()])
    plain = [k for k in first if not k.startswith(("_rooms", "_baths", "_tok_"))]
    second = [F.col(k) for k in plain]
    second += [F.col("_rooms")[f].alias(f"rms_{name}_n") for f, name in
               (("p_size", "p_size"), ("p_area", "p_area"), ("t_size", "size"), ("t_area", "area"))]
    second += [F.col("_baths")[f"baths_{k}"].cast("double").alias(f"bths_baths_l{k}_n") for k in range(4)]
    second += [F.col("_baths")[f"pieces_{k}"].cast("double").alias(f"bths_pieces_l{k}_n") for k in range(4)]
    second += [F.array_contains(f"_tok_{c}", t).cast("double").alias(f"{c}_{t}_b")
               for c in vocab_cols for t in vocab.tokens[c]]
    out = staged.select(*second)
    for c in coded:
        dic = recipe.dictionary.where(F.col("col") == c).select(
            F.col("label").alias(f"_lbl_{c}"), F.col("i").cast("double").alias(f"{c}_c"))
        out = out.join(dic, f"_lbl_{c}", "left").drop(f"_lbl_{c}")
    if "st" not in coded:
        return out
    return out.withColumn("st_pos_n", F.try_add(F.try_multiply(F.col("st_c"), F.lit(100000.0)), F.col("st_num_n")))


def feature_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.endswith(("_n", "_c", "_b"))]


def fit_means(features: DataFrame, cols: list[str]) -> dict[str, float]:
    """Mean of each feature column over the given (training) rows; 0 when all NULL.
    One aggregation returning one small row of fitted state."""
    row = features.agg(*[F.avg(c).alias(c) for c in cols]).first()
    return {c: (float(row[c]) if row[c] is not None else 0.0) for c in cols}


def fill_features(features: DataFrame, means: dict[str, float]) -> DataFrame:
    """Fill NULL features with the fitted means (training means at scoring time too)."""
    return features.fillna({c: v for c, v in means.items() if c in features.columns})


def featurize_listings(distinct: DataFrame, recipe: FeatureRecipe, cluster: bool = True) -> DataFrame:
    """Clean rows (``drop_missing`` and ``valid_prices``) with areas from the lookup, their features with NULLs
    filled by fitted means, clustered by segment for segment-wise reads."""
    kept = valid_prices(drop_missing(with_basics(distinct))).select(*distinct.columns)
    # Raw features are read by the mean fit, the fill and the range sampler: compute once.
    f = cut_lineage(raw_features(kept, recipe, fill_area_from_lookup=True))
    if not recipe.means:
        recipe.means = fit_means(f, feature_columns(f))
    f = fill_features(f, recipe.means)
    if cluster:
        f = f.repartitionByRange(*SEGMENT, "_id").sortWithinPartitions(*SEGMENT, "_id")
    return f


# Source fields of each target's features (``select_features`` expands them).
BUILT_YEAR_FIELDS = ["lat", "lng", "gatp", "zip", "st", "st_num", "st_pos", "bthrms", "pstyl", "ptp", "bsmt",
                     "heat", "rms", "bths"]
FLOOR_AREA_FIELDS = BUILT_YEAR_FIELDS + ["bdrms", "tbdrms", "br_plus", "kch", "kch_plus", "depth", "flt",
                                         "constr", "feat"]
RENT_FIELDS = [f for f in FLOOR_AREA_FIELDS if f != "zip"] + [
    "onD", "cmty", "zone", "gr", "tgr", "balcony", "ac", "den_fr", "ens_lndry", "fce", "sqft", "rmSqft", "bltYr"]
VALUE_FIELDS = RENT_FIELDS + ["tax", "taxyr"]
SOLD_PRICE_FIELDS = VALUE_FIELDS + ["lp"]
TARGET_FIELDS = {"bltYr": BUILT_YEAR_FIELDS, "sqft": FLOOR_AREA_FIELDS, "rent": RENT_FIELDS,
                 "value": VALUE_FIELDS, "sp": SOLD_PRICE_FIELDS}
# Columns derived from each target's label, never used as its features.
LABEL_DERIVED = {"bltYr": ["bltYr_n"], "sqft": ["sqft_n", "rmSqft_n"], "rent": ["sp"], "value": ["sp"],
                 "sp": ["sp"]}
