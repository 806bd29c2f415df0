"""Explicit schemas of the listing store, its change stream, the estimate log and the
small state tables. Readers always pass these, so no job depends on schema inference
and absent optional fields read as nulls."""

from __future__ import annotations

from pyspark.sql import types as T

S, D, I, L, B = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType(), T.BooleanType()
TS, DT = T.TimestampType(), T.DateType()


def _f(name, dtype, nullable=True):
    return T.StructField(name, dtype, nullable)


STRINGS = T.ArrayType(S)
BATH = T.StructType([_f("l", S), _f("t", I), _f("p", I)])
ROOM = T.StructType([_f("t", S), _f("l", S), _f("w", D), _f("h", D)])

LISTINGS = T.StructType([
    _f("_id", S), _f("onD", I), _f("offD", I), _f("sldd", I), _f("lst", S), _f("status", S),
    _f("prov", S), _f("area", S), _f("city", S), _f("cmty", S), _f("addr", S), _f("st", S),
    _f("st_num", S), _f("lat", D), _f("lng", D), _f("unt", S), _f("zip", S), _f("ptype", S),
    _f("ptype2", STRINGS), _f("saletp", STRINGS), _f("pstyl", S), _f("ptp", S),
    _f("lp", D), _f("lpr", D), _f("sp", D), _f("tax", S), _f("taxyr", S), _f("mfee", D),
    _f("bdrms", D), _f("tbdrms", D), _f("br_plus", D), _f("bthrms", D), _f("kch", D),
    _f("kch_plus", D), _f("bths", T.ArrayType(BATH)), _f("rms", T.ArrayType(ROOM)),
    _f("bsmt", STRINGS), _f("schools", S), _f("zone", S), _f("gr", D), _f("tgr", D),
    _f("gatp", S), _f("depth", S), _f("flt", S), _f("heat", S), _f("feat", STRINGS),
    _f("constr", STRINGS), _f("balcony", S), _f("ac", S), _f("fce", S), _f("lkr", S),
    _f("sqft", S), _f("rmSqft", S), _f("bltYr", S), _f("rmBltYr", S), _f("pets", S),
    _f("laundry", STRINGS), _f("rltr", S), _f("rmks", S), _f("_mt", TS),
    _f("cac_inc", S), _f("comel_inc", S), _f("heat_inc", S), _f("prkg_inc", S),
    _f("hydro_inc", S), _f("water_inc", S), _f("all_inc", S), _f("pvt_ent", S),
    _f("insur_bldg", S), _f("tv", S), _f("den_fr", S), _f("ens_lndry", S),
])

LISTING_CHANGES = T.StructType([
    _f("token", L), _f("clusterTime", TS), _f("operationType", S),
    _f("documentKey", T.StructType([_f("_id", S)])),
    _f("updateDescription", T.StructType([
        _f("updatedFields", T.MapType(S, S)), _f("removedFields", STRINGS)])),
    _f("fullDocument", S),
])

ESTIMATE_WRITES = T.StructType([
    _f("write_id", L), _f("_id", S), _f("target", S), _f("value", D), _f("acu", D),
    _f("batch_id", L), _f("written_at", TS),
])

SCORE_REQUESTS = T.StructType([
    _f("request_id", L), _f("batch_id", L), _f("_id", S), _f("requested_at", TS),
])

AREA_LOOKUP = T.StructType([_f("prov", S), _f("city", S), _f("area", S), _f("count", L)])

TOKEN_VOCAB = T.StructType([_f("col", S), _f("raw", S), _f("token", S)])

LABEL_STATE = T.StructType([_f("col", S), _f("label", S), _f("i", I), _f("cnt", L)])

MODEL_REGISTRY = T.StructType([
    _f("model_id", L), _f("name", S), _f("model_name", S), _f("segment", S),
    _f("prop_type", S), _f("prov", S), _f("area", S), _f("city", S), _f("sale", B),
    _f("accuracy", L), _f("x_cols", STRINGS), _f("x_means", T.MapType(S, D)),
    _f("feature_importance", T.MapType(S, D)), _f("ts", TS), _f("path", S),
])

MODEL_TREES = T.StructType([
    _f("model_id", L), _f("tree", I), _f("node", I), _f("feature", S), _f("threshold", D),
    _f("left", I), _f("right", I), _f("value", D),
])

# Linear parts of trained models and the bounds of their labels.
MODEL_WEIGHTS = T.StructType([
    _f("model_id", L), _f("intercept", D), _f("weights", T.MapType(S, D)), _f("lo", D), _f("hi", D),
])

TRAIN_SCOPES = T.StructType([
    _f("scope_id", L), _f("datePoint", DT), _f("propType", S), _f("prov", S), _f("area", S),
    _f("city", S), _f("sale", B), _f("span_days", I),
])

TABLES = {
    "listings": LISTINGS,
    "listing_changes": LISTING_CHANGES,
    "estimate_writes": ESTIMATE_WRITES,
    "score_requests": SCORE_REQUESTS,
    "area_lookup": AREA_LOOKUP,
    "token_vocab": TOKEN_VOCAB,
    "label_state": LABEL_STATE,
    "model_registry": MODEL_REGISTRY,
    "model_trees": MODEL_TREES,
    "model_weights": MODEL_WEIGHTS,
    "train_scopes": TRAIN_SCOPES,
}

DOUBLE_COLUMNS = [f.name for f in LISTINGS.fields if isinstance(f.dataType, T.DoubleType)]
STRING_COLUMNS = [f.name for f in LISTINGS.fields if isinstance(f.dataType, T.StringType)]
LISTING_COLUMNS = [f.name for f in LISTINGS.fields]

# Numeric listing fields profiled, filled and screened for outliers.
PROFILE_COLUMNS = ["lp", "lpr", "sp", "mfee", "bdrms", "tbdrms", "br_plus", "bthrms", "kch",
                   "kch_plus", "gr", "tgr", "lat", "lng"]
