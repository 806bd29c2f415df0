"""Listings as they are now, while changes stream in.

What the stream said about listings is kept as a table of changed fields, one part per micro-batch; what they were
before comes from the listing table. A micro-batch moves only the listings that its events name: their rows before
and after the batch come out. A restart goes on after the last finished batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelspark.functions.numbers import nan_null
from parcelspark.operators.changes import REMOVED, UPDATED, is_relevant, parse_document, text_as
from parcelspark.operators import estimates as es
from parcelspark.operators.filters import marked
from parcelspark.operators.prepare import MARKET, with_basics
from parcelspark.plans import scoring as sc
from parcelspark.schema import LISTING_COLUMNS, LISTINGS
from parcelspark.session import path_exists, written
from parcelspark.streaming.feeds import read_stream, run_available

#: Micro-batches after which the last change of every field is written together, so that later ones read few parts.
MERGE_EVERY = 32


def put(rows: DataFrame, path: str, number: int) -> None:
    """Add a micro-batch's rows to the table at ``path`` under its number, so that a repeated batch replaces itself."""
    (rows.withColumn("batch", F.lit(number).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path))


def changed_fields(events: DataFrame, schema: T.StructType, min_token: int | None = None) -> DataFrame:
    """One row per event and listing field that it changes, with the new ``text``. Under an empty ``field`` stands what sets the
    whole listing: its document as ``doc``, NULL for a delete. ``relevant`` events, from ``min_token`` on, call for a new estimate."""
    op, known = F.col("operationType"), F.array(*[F.lit(f.name) for f in schema.fields])
    removed = F.coalesce(F.array_intersect(F.col(REMOVED), known), F.array().cast("array<string>"))
    updated = F.map_entries(F.map_filter(UPDATED, lambda k, _: F.array_contains(known, k) & ~F.array_contains(removed, k)))

    def entry(field: Column, text: Column) -> Column:
        return F.struct(field.alias("field"), text.cast("string").alias("text"))

    fields = F.concat(F.coalesce(F.transform(updated, lambda e: entry(e["key"], e["value"])), F.array().cast("array<struct<field:string,text:string>>")),
                      F.transform(removed, lambda name: entry(name, F.lit(None))))
    empty = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    return events.where(op.isin("insert", "replace", "delete", "update")).select(
        F.col("documentKey._id").alias("_id"), "token", (is_relevant() & (F.col("token") >= (min_token or 0))).alias("relevant"),
        F.when(op.isin("insert", "replace"), F.coalesce(parse_document(F.col("fullDocument"), schema), empty)).alias("doc"),
        F.inline_outer(F.when(op == "update", fields).otherwise(F.array(entry(F.lit(""), F.lit(None))))))


class ChangedFields:
    """What a stream has said about listings so far. Of repeated and late events, the later stream position counts."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path = spark, path
        self.schema = T.StructType([T.StructField("_id", T.StringType()), T.StructField("token", T.LongType()), T.StructField("relevant", T.BooleanType()),
                                    T.StructField("doc", schema), T.StructField("field", T.StringType()), T.StructField("text", T.StringType()),
                                    T.StructField("batch", T.LongType())])

    def _read(self, first: int, last: int) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/changes").where(F.col("batch").between(first, last)).drop("batch")

    def add(self, rows: DataFrame, number: int) -> DataFrame:
        """Write a micro-batch's changes and return them."""
        put(rows, f"{self.path}/changes", number)
        return self._read(number, number)

    def before(self, number: int) -> DataFrame:
        """Changes of all micro-batches before ``number`` (1 or more); of older ones, the last change of each field."""
        start = (number - 1) // MERGE_EVERY * MERGE_EVERY
        later, merged = self._read(start, number - 1), f"{self.path}/merged-{start}"
        if not start:
            return later
        if path_exists(self.spark, f"{merged}/_SUCCESS"):
            return self.spark.read.schema(later.schema).parquet(merged).unionByName(later)
        last = F.max_by(F.struct("token", "relevant", "doc", "text"), "token").alias("last")
        return written(self.before(start).groupBy("_id", "field").agg(last).select("_id", "field", "last.*"), merged).unionByName(later)


def _touched(new: DataFrame, old: DataFrame | None) -> DataFrame:
    """Per listing of ``new``: whether a change is relevant, and as ``was`` and ``now`` its last whole setting and the last change of each
    field, without and with the new ones."""
    rows = new.withColumn("new", F.lit(True))
    if old is not None:
        rows = rows.unionByName(marked(old, new).withColumn("new", F.lit(False)))
    change = F.struct("token", "doc", "text")
    last = rows.groupBy("_id", "field").agg(
        F.max_by(change, "token").alias("now"), F.max_by(change, F.when(~F.col("new"), F.col("token"))).alias("was"),
        F.bool_or("new").alias("new"), F.bool_or(F.col("new") & F.col("relevant")).alias("relevant"))

    def state(side: str) -> list[Column]:
        held = F.col(side).isNotNull()
        return [F.first(F.when(held & (F.col("field") == ""), F.struct(f"{side}.token", f"{side}.doc")), ignorenulls=True).alias(f"{side}_set"),
                F.map_from_entries(F.collect_list(F.when(held & (F.col("field") != ""), F.struct("field", F.struct(f"{side}.token", f"{side}.text"))))).alias(f"{side}_fields")]

    each = last.groupBy("_id").agg(F.bool_or("new").alias("new"), F.bool_or("relevant").alias("relevant"), *state("was"), *state("now"))
    return each.where("new").drop("new")


def _row(side: str, schema: T.StructType) -> Column:
    """The listing columns of the last document, or of the exported row where the stream has set none, with the
    fields changed since in place; NULL without either."""
    whole, fields, exported = F.col(f"{side}_set"), F.col(f"{side}_fields"), F.col("exported")
    columns = []
    for f in schema.fields:
        change = F.try_element_at(fields, F.lit(f.name))
        columns.append(F.when(change["token"] > F.coalesce(whole["token"], F.lit(-1)), text_as(change["text"], f.dataType))
                       .when(whole.isNotNull(), whole["doc"][f.name]).otherwise(exported[f.name]).alias(f.name))
    return F.when(F.when(whole.isNotNull(), whole["doc"].isNotNull()).otherwise(exported.isNotNull()), F.struct(*columns))


def follow_listings(spark: SparkSession, base: str, distinct: DataFrame, columns: list[str], handler: Callable[[DataFrame, int], None],
                    checkpoint: str, min_token: int | None = None, max_files_per_trigger: int | None = None) -> None:
    """Apply all changes available now to ``distinct`` listings, in micro-batches.

    ``handler`` gets the listings that a batch touched, with the structs ``was`` and ``now`` of the given
    columns (NULL where the listing did not or does not exist), ``listed`` (whether ``distinct`` has it) and
    ``relevant`` (whether an event from ``min_token`` on calls for a new estimate), and the batch's number.
    What the stream said is kept beside the ``checkpoint``."""
    schema = T.StructType([f for f in LISTINGS.fields if f.name in columns])
    changes = ChangedFields(spark, f"{checkpoint}_changes", schema)

    def each(batch: DataFrame, number: int) -> None:
        new = changes.add(changed_fields(batch, schema, min_token), number)
        exported = marked(distinct.select("_id", F.struct(*columns).alias("exported")), new)
        handler(_touched(new, changes.before(number) if number else None).join(exported, "_id", "left").select(
            "_id", F.col("exported").isNotNull().alias("listed"), "relevant", _row("was", schema).alias("was"), _row("now", schema).alias("now")), number)

    run_available(read_stream(spark, base, "listing_changes", max_files_per_trigger), each, checkpoint)


#: What estimates are made from: all but the long texts.
SCORED_COLUMNS = [c for c in LISTING_COLUMNS if c not in ("rmks", "schools")]


class Rescorer:
    """Keeps the estimates of distinct ``listings`` current: each batch of changes scores the listings that it
    touched, as they are after it, and upserts their estimates."""

    def __init__(self, listings: DataFrame, scorer: sc.Scorer, store: es.EstimateStore, root: str):
        self.listings, self.scorer, self.store, self.root = listings, scorer, store, root

    def _score(self, rows: DataFrame, number: int) -> None:
        self.store.upsert(es.as_writes(sc.score(rows, self.scorer), number))

    def backfill(self) -> None:
        self._score(self.listings, -1)

    def follow(self, base: str, min_token: int | None = None, max_files_per_trigger: int | None = None) -> None:
        """Score after all changes available now; calling again goes on from the last finished batch."""
        def rescore(touched: DataFrame, number: int) -> None:
            self._score(touched.where(F.col("listed") & F.col("relevant") & F.col("now").isNotNull()).select("now.*"), number)

        follow_listings(self.store.spark, base, self.listings, SCORED_COLUMNS, rescore, f"{self.root}/_ck_rows", min_token, max_files_per_trigger)


INVENTORY_COLUMNS = ["status", "saletp", "ptype2", "lp", "lpr", "prov", "city", "onD", "offD", "sldd"]
_COUNTS = "deal int, prov string, city string, type string, n long, n_priced long, ask_sum decimal(38,4), batch long"


def _counts(rows: DataFrame, sign: Column | int = 1) -> DataFrame:
    """Listings on the market, those with an asking price, and the sum of these prices, per market."""
    ask = nan_null(F.when(F.col("deal") == 0, F.col("lp")).otherwise(F.col("lpr")))
    live = with_basics(rows).where((F.col("status") == "A") & F.col("deal").isNotNull() & F.col("type").isNotNull())
    sign = sign if isinstance(sign, Column) else F.lit(sign)
    priced = ask.isNotNull() & (ask != 0)
    return live.groupBy(*MARKET).agg(
        F.sum(sign).cast("long").alias("n"), F.coalesce(F.sum(F.when(priced, sign)), F.lit(0)).cast("long").alias("n_priced"),
        F.coalesce(F.sum(F.when(priced, ask.cast("decimal(28,4)") * sign)), F.lit(0)).cast("decimal(38,4)").alias("ask_sum"))


def live_inventory(spark: SparkSession, base: str, distinct: DataFrame, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Listings on the market and their mean asking price per market, after all changes so far.

    The counts at the start are written once; each micro-batch adds what its listings change, under its own
    number, so that a repeated batch replaces itself. Calling again with the same ``root`` goes on from there."""
    path = f"{root}/inventory"

    def count(touched: DataFrame, number: int) -> None:
        sides = touched.select(F.inline(F.array(F.struct(F.lit(-1).alias("sign"), F.col("was").alias("row")), F.struct(F.lit(1).alias("sign"), F.col("now").alias("row")))))
        put(_counts(sides.where(F.col("row").isNotNull()).select("row.*", "sign"), F.col("sign")), path, number)

    if not path_exists(spark, f"{path}/_SUCCESS"):
        put(_counts(distinct), path, -1)
    follow_listings(spark, base, distinct, INVENTORY_COLUMNS, count, f"{root}/_ck_inventory", max_files_per_trigger=max_files_per_trigger)
    total = spark.read.schema(_COUNTS).parquet(path).groupBy(*MARKET).agg(
        F.sum("n").alias("n"), F.sum("n_priced").alias("n_priced"), F.sum("ask_sum").alias("ask_sum"))
    return total.where(F.col("n") > 0).select(*MARKET, "n", "n_priced", F.when(F.col("n_priced") > 0, F.col("ask_sum").cast("double") / F.col("n_priced")).alias("ask_mean"))
