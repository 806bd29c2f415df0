"""What happened to listings over time: estimates known at the sale, asking prices as they changed,
and earlier listings of the same property.

A listing or property may have a very long history; ordered steps run over chunks of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelspark.functions.numbers import is_blank, nan_null, strip_ws
from parcelspark.operators.changes import REMOVED, UPDATED, parse_document
from parcelspark.operators.estimates import latest_per_key, usable_writes
from parcelspark.operators.quantiles import named_quantiles
from parcelspark.operators.windows import chunked_fill, chunked_previous
from parcelspark.session import cut_lineage

#: Estimates that a sold listing of each deal is measured by.
SALE_TARGETS = {0: ["value_m1", "sp_m1"], 1: ["rent_m1"]}
#: A listing with more events than this has them ordered in chunks of so many stream positions.
TOKENS = 1 << 20


def accuracy_at_sale(listings: DataFrame, writes: DataFrame) -> DataFrame:
    """Error of the estimates that stood when listings sold, per target, type and month of sale.

    An estimate counts if it was written before the day of the sale; the last such write stands.
    ``error`` is estimate / closing price − 1. Expects ``with_basics`` columns."""
    closed = listings.where(F.col("lst").isin("Sld", "Lsd") & F.col("deal").isNotNull() & F.col("type").isNotNull()
                            & (nan_null("sp") > 0) & F.col("sold").isNotNull())
    wanted = F.create_map(*[x for deal, names in SALE_TARGETS.items() for x in (F.lit(deal), F.array(*map(F.lit, names)))])
    sales = closed.select("_id", "type", "sp", "sold", F.explode(wanted[F.col("deal")]).alias("target"))
    midnight = F.unix_date("sold").cast("long") * 86_400_000_000
    known = (usable_writes(writes).join(closed.select("_id", "sold"), "_id")
             .where(F.unix_micros("written_at") < midnight))
    rows = (sales.join(latest_per_key(known).select("_id", "target", "value"), ["_id", "target"], "left")
            .select("target", "type", F.date_format("sold", "yyyy-MM").alias("month"), (F.col("value") / F.col("sp") - 1).alias("error")))
    keys = ["target", "type", "month"]
    counts = rows.groupBy(*keys).agg(F.count("*").alias("n"), F.count("error").alias("n_est")).where(F.col("n_est") > 0)
    measured = rows.where(F.col("error").isNotNull())
    size = measured.withColumn("error", F.abs("error"))
    return (counts.join(named_quantiles(measured, keys, "error", {"bias": 0.5}), keys)
            .join(named_quantiles(size, keys, "error", {"p50": 0.5, "p90": 0.9}), keys))


def price_events(distinct: DataFrame, changes: DataFrame, fields=("lp", "lpr")) -> DataFrame:
    """Every event of a listing, with the prices it sets: ``_id``, ``token``, ``ts``, ``there``, ``prices``.

    Rows of the listing table come first, with token −1. A price is NULL where the event leaves none:
    missing, NaN, removed, or the listing deleted. ``there`` tells whether the listing exists from then
    on; it is NULL for updates, which do nothing while it is absent."""
    none = F.lit(None).cast("double")

    def prices(of: dict[str, Column]) -> Column:
        return F.array(*[F.struct(F.lit(f).alias("field"), F.lit(True).alias("set"), nan_null(of[f]).alias("price")) for f in fields])

    def has(names: Column, field: str) -> Column:
        return F.coalesce(F.array_contains(names, field), F.lit(False))

    doc = parse_document(F.col("fullDocument"), T.StructType([T.StructField(f, T.DoubleType()) for f in fields]))
    updated, removed, op = F.col(UPDATED), F.col(REMOVED), F.col("operationType")
    named = F.array(*[F.struct(
        F.lit(f).alias("field"),
        (has(F.map_keys(updated), f) | has(removed, f)).alias("set"),
        F.when(~has(removed, f), nan_null(F.try_element_at(updated, F.lit(f)).try_cast("double"))).alias("price"))
        for f in fields])
    rows = distinct.select("_id", F.lit(-1).cast("long").alias("token"), F.lit(None).cast("timestamp").alias("ts"),
                           F.lit(True).alias("there"), prices({f: F.col(f) for f in fields}).alias("prices"))
    events = changes.where(op.isin("insert", "replace", "delete", "update")).select(
        F.col("documentKey._id").alias("_id"), "token", F.col("clusterTime").alias("ts"),
        F.when(op != "update", op != "delete").alias("there"),
        F.when(op == "update", named).when(op == "delete", prices(dict.fromkeys(fields, none)))
        .otherwise(prices({f: doc[f] for f in fields})).alias("prices"))
    return rows.unionByName(events).where(F.col("_id").isNotNull() & F.col("token").isNotNull())


def asking_price_history(distinct: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per listing, price field and period with the same price, numbered from 1.

    ``changes`` has one row per token. A period ends with the event that sets another price or none;
    the last one is open (``to_token`` NULL) while its price still holds."""
    events = cut_lineage(price_events(distinct, changes))
    long = cut_lineage(events.where(F.col("token") >= 0).groupBy("_id").count().where(F.col("count") > TOKENS).select("_id"))
    if long.isEmpty():
        return _price_periods(events)
    # Each of these listings has more than TOKENS events, so there are few of them.
    return (_price_periods(events.join(F.broadcast(long), "_id", "left_anti"))
            .unionByName(_price_periods(events.join(F.broadcast(long), "_id"), chunks=True)))


def _price_periods(events: DataFrame, chunks: bool = False) -> DataFrame:
    """Periods with the same price out of ``price_events``, with each listing's events ordered as a whole or in ``chunks``."""
    keys = ["_id", "field"]

    def chunked(df: DataFrame, order: str) -> tuple[DataFrame, str | None]:
        return (cut_lineage(df.withColumn("chunk", F.floor(F.col(order) / TOKENS))), "chunk") if chunks else (df, None)

    def previous(df: DataFrame, order: str, value: Column) -> DataFrame:
        df, chunk = chunked(df, order)
        return chunked_previous(df, keys, chunk, [order], value)

    every, chunk = chunked(events, "token")
    present = chunked_fill(every, ["_id"], chunk, ["token"], "there").where(F.col("_prev") | F.col("there").isNotNull())
    # A listing that starts without a price has no period to end.
    prices = present.select("_id", "token", "ts", F.inline("prices")).where("set AND (price IS NOT NULL OR token >= 0)").drop("set")
    changed = (previous(prices, "token", F.struct("price")).where(~F.col("price").eqNullSafe(F.col("_before.price")))
               .select(*keys, "price", "token", "ts", (-F.col("token")).alias("back")))
    ended = (previous(changed, "back", F.struct("token", "ts")).where(F.col("price").isNotNull())
             .select(*keys, "price", "token", "ts", F.col("_before").alias("end")))
    return previous(ended, "token", F.lit(True)).select(
        *keys, F.col("_pos").cast("int").alias("version"), "price", F.when(F.col("token") >= 0, F.col("token")).alias("from_token"),
        F.col("end.token").alias("to_token"), F.col("ts").alias("valid_from"), F.col("end.ts").alias("valid_to"))


ADDRESS = ["prov", "city", "st", "st_num", "unt"]


def relisting_history(listings: DataFrame) -> DataFrame:
    """For every listing with an address, the listing of the same property and deal before it.

    Addresses agree when their parts do after trimming, whatever their case; a missing unit agrees only
    with another missing one. Expects ``with_basics`` columns."""
    complete = F.col("deal").isNotNull() & F.col("listed").isNotNull()
    for part in ADDRESS[:-1]:
        complete = complete & ~is_blank(part)
    ask = nan_null(F.when(F.col("deal") == 0, F.col("lp")).otherwise(F.col("lpr")))
    rows = listings.where(complete).select(
        "_id", "deal", "listed", F.year("listed").alias("year"), F.when(ask != 0, ask).alias("ask"),
        *[F.coalesce(F.lower(strip_ws(part)), F.lit("")).alias(part) for part in ADDRESS])
    linked = chunked_previous(rows, [*ADDRESS, "deal"], "year", ["listed", "_id"], F.struct("_id", "listed", "ask"))
    return linked.select(
        "_id", F.col("_pos").cast("int").alias("seq"), F.col("_before._id").alias("prev_id"),
        F.datediff("listed", F.col("_before.listed")).alias("gap_days"), (F.col("ask") / F.col("_before.ask") - 1).alias("ask_change"))
