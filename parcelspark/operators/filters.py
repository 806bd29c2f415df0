"""Row selection over listings: required fields, sane prices, scopes, segments, date
windows, training rows, samples and user predicates."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from parcelspark.functions.categories import PROPERTY_TYPES, type_contains
from parcelspark.functions.dates import DEFAULT_AS_OF, as_date
from parcelspark.functions.numbers import is_blank, nan_null
from parcelspark.operators.prepare import SEGMENT, with_basics
from parcelspark.targets import TARGET_ORDER, targets

MIN_SALE_PRICE = 10_000
MAX_RENT = 100_000


def has_required_fields() -> Column:
    """Province, city, property type and both coordinates present (zeros allowed)."""
    return (~is_blank("prov") & ~is_blank("city") & F.col("type").isNotNull()
            & nan_null("lat").isNotNull() & nan_null("lng").isNotNull())


def has_valid_prices() -> Column:
    """False for sales under the minimum list price, leases without a sane rent, and
    closed deals without a closing price. A NULL deal is checked by the last rule only."""
    lp, lpr, sp = nan_null("lp"), nan_null("lpr"), nan_null("sp")
    bad_sale = (F.col("deal") == 0) & (lp.isNull() | (lp < MIN_SALE_PRICE))
    bad_lease = (F.col("deal") == 1) & (lpr.isNull() | (lpr == 0) | (lpr > MAX_RENT))
    bad_closed = F.col("lst").isin("Sld", "Lsd") & (sp.isNull() | (sp == 0))
    return ~(F.coalesce(bad_sale, F.lit(False)) | F.coalesce(bad_lease, F.lit(False))
             | F.coalesce(bad_closed, F.lit(False)))


def drop_missing(df: DataFrame) -> DataFrame:
    """Drop listings missing a field every model needs. Expects ``with_basics`` columns."""
    return df.where(has_required_fields())


def valid_prices(df: DataFrame) -> DataFrame:
    """Drop listings whose prices cannot be right. Expects ``with_basics`` columns."""
    return df.where(has_valid_prices())


def usable_listings(distinct: DataFrame) -> DataFrame:
    """Distinct listings with basics, kept by both ``drop_missing`` and ``valid_prices``."""
    return valid_prices(drop_missing(with_basics(distinct)))


def baseline_rows(distinct: DataFrame) -> DataFrame:
    """Rows behind every market baseline: usable listings with a deal, a type and a
    positive closing price (closed prices only, for sales and leases alike)."""
    return (usable_listings(distinct)
            .where(F.col("deal").isNotNull() & F.col("type").isNotNull() & (nan_null("sp") > 0)))


def scope_predicate(scope: Row | dict) -> Column:
    """Predicate of one training scope on raw listings. Unset fields match everything.

    Residential only; the type test looks for the type's patterns anywhere in any
    ``ptype2`` element, so Semi-Detached rows also pass a Detached scope."""
    s = scope.asDict() if isinstance(scope, Row) else dict(scope)
    cond = F.col("ptype") == "r"
    for key in ("prov", "area", "city"):
        if s.get(key) is not None:
            cond = cond & (F.col(key) == s[key])
    if s.get("propType") is not None:
        cond = cond & type_contains("ptype2", s["propType"])
    if s.get("sale") is True:
        cond = cond & F.coalesce(F.array_contains("saletp", "Sale"), F.lit(False))
    elif s.get("sale") is False:
        cond = cond & F.coalesce(F.array_contains("saletp", "Lease")
                                 | F.array_contains("saletp", "Rent"), F.lit(False))
    return F.coalesce(cond, F.lit(False))


def scope_filter(listings: DataFrame, scopes: DataFrame, scope_id: int) -> DataFrame:
    """Raw listings inside one training scope, one row per id.

    The scope row is read as a parameter; its predicate is applied before the
    de-duplicating shuffle so it reaches the scan."""
    scope = scopes.where(F.col("scope_id") == scope_id).first()
    if scope is None:
        raise ValueError(f"unknown scope {scope_id}")
    return listings.where(scope_predicate(scope)).dropDuplicates(["_id"])


def segment_slice(df: DataFrame, deal=None, type=None, prov=None, area=None,
                  city=None) -> DataFrame:
    """Rows of one segment; an unset key matches all values. Deal 'Both' or None matches
    sales and leases but not an undecided deal. Expects ``with_basics`` columns."""
    cond = F.lit(True)
    if deal is None or deal == "Both":
        cond = cond & F.col("deal").isin(0, 1)
    else:
        cond = cond & (F.col("deal") == int(deal))
    for key, value in (("type", type), ("prov", prov), ("area", area), ("city", city)):
        if value is not None:
            cond = cond & (F.col(key) == value)
    return df.where(F.coalesce(cond, F.lit(False)))


def listed_scan_hint(start: _dt.date, end: _dt.date) -> Column:
    """A loose predicate on raw ``onD`` that the Parquet reader can use to skip row groups.

    A repaired date keeps the year of an eight-digit value, so rows outside the years
    of [start, end] cannot qualify; seven-digit values are kept for the exact test."""
    onD = F.col("onD")
    return (onD.between(start.year * 10_000, end.year * 10_000 + 9_999)
            | onD.between(1_000_000, 9_999_999))


def trailing_window(df: DataFrame, as_of=DEFAULT_AS_OF, span_days: int = 180,
                    date_col: str = "listed") -> DataFrame:
    """Rows whose date lies in [as_of − span, as_of], both ends inclusive. A span of 0
    or less keeps every dated row. Expects ``with_basics`` columns."""
    end = as_date(as_of)
    d = F.col(date_col)
    if span_days <= 0:
        return df.where(d.isNotNull())
    start = end - _dt.timedelta(days=span_days)
    hinted = df.where(listed_scan_hint(start, end)) if date_col == "listed" else df
    return hinted.where(d.between(F.lit(start), F.lit(end)))


def target_labels(names: Iterable[str] = TARGET_ORDER, as_of=DEFAULT_AS_OF) -> Column:
    """The targets that a usable listing can train, as an array of ``target`` and ``label``: label
    present, passing the target's predicate and inside its inclusive hard range, on the target's deal."""
    tdefs = targets(as_of)
    entries = []
    for name in names:
        t = tdefs[name]
        label = t.label()
        ok = t.label_ok(label) & label.between(t.lo, t.hi)
        if t.train_deal is not None:
            ok = ok & (F.col("deal") == t.train_deal)
        entries.append(F.struct(F.lit(name).alias("target"), label.alias("label"),
                                F.coalesce(ok, F.lit(False)).alias("ok")))
    return F.transform(F.filter(F.array(*entries), lambda e: e["ok"]), lambda e: F.struct(e["target"].alias("target"), e["label"].alias("label")))


def with_target_labels(usable: DataFrame, names: Iterable[str] = TARGET_ORDER,
                       as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per (target, listing) usable as a training row, with its ``label``.

    All targets come from one pass: each row carries its array of labels, which is
    exploded, so the listing rows are read and shuffled once."""
    return (usable
            .withColumn("_cand", F.explode(target_labels(names, as_of)))
            .withColumn("target", F.col("_cand.target"))
            .withColumn("label", F.col("_cand.label"))
            .drop("_cand"))


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on ``keys`` treating NULL keys as equal (a NULL segment key is a group)."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    out = left.join(r, cond, how)
    if how in ("left_semi", "left_anti"):
        return out
    return out.drop(*[f"_r_{k}" for k in keys])


#: Bits of the map that marks requested ids, and those in one of its rows: 8 MB in all.
MAP_BITS, ROW_BITS = 2**26, 2**15


def marked(rows: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows whose id may be among ``ids``: all that are, and few others. With ``how`` "left_anti", the rest.

    Each id marks one bit of a map of fixed size, which every task gets, so no row moves."""
    bit = F.pmod(F.xxhash64("_id"), F.lit(MAP_BITS))
    marks = ids.select(F.floor(bit / ROW_BITS).alias("_row"), (bit % ROW_BITS).alias("_bit")).groupBy("_row").agg(F.bitmap_construct_agg("_bit").alias("_map"))
    at = bit % ROW_BITS
    byte = F.conv(F.hex(F.substring(F.col("_map"), (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return rows.join(F.broadcast(marks), (F.floor(bit / ROW_BITS) == F.col("_row")) & (F.getbit(byte, (at % 8).cast("int")) == 1), how)


def training_rows(listings: DataFrame, names: Iterable[str] = TARGET_ORDER,
                  min_rows: int = 200, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Training rows per target, keeping only (target, segment) groups with at least
    ``min_rows`` rows. Group sizes come from an aggregate joined back, never a window
    over a (possibly huge) segment.

    ``listings`` may hold copies of a document: rows are filtered first and made
    unique by id afterwards, so only usable rows reach the de-duplicating shuffle."""
    usable = usable_listings(listings).dropDuplicates(["_id"])
    labelled = with_target_labels(usable, names, as_of)
    return large_groups(labelled, ["target", *SEGMENT], min_rows)


def large_groups(rows: DataFrame, keys: list[str], min_rows: int) -> DataFrame:
    """The rows of groups with at least ``min_rows`` rows."""
    big = rows.groupBy(*keys).count().where(F.col("count") >= min_rows).drop("count")
    return null_safe_join(rows, big, keys, "left_semi")


def sample_rows(distinct: DataFrame, n: int = 1000, seed: int = 0) -> DataFrame:
    """A repeatable sample of exactly min(n, rows) listings: the n smallest seeded hashes
    of the id (id breaks hash ties), independent of partitioning and row order."""
    h = F.xxhash64(F.col("_id"), F.lit(seed))
    return distinct.withColumn("_h", h).orderBy("_h", "_id").limit(n).drop("_h")


def filter_rows(df: DataFrame, keep: Column | Callable[[DataFrame], Column] | None = None,
                drop: Column | Callable[[DataFrame], Column] | None = None) -> DataFrame:
    """Keep rows where ``keep`` holds and drop rows where ``drop`` holds (NULL counts as
    false). Predicates are Columns, or callables given the frame that return one."""
    def resolve(p):
        return p(df) if callable(p) else p
    if keep is not None:
        df = df.where(F.coalesce(resolve(keep), F.lit(False)))
    if drop is not None:
        df = df.where(~F.coalesce(resolve(drop), F.lit(False)))
    return df


__all__ = [
    "PROPERTY_TYPES", "baseline_rows", "drop_missing", "filter_rows", "marked", "null_safe_join",
    "sample_rows", "scope_filter", "scope_predicate", "segment_slice", "trailing_window",
    "training_rows", "usable_listings", "valid_prices", "with_target_labels",
]
