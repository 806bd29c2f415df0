"""The listing change stream: flattening, relevance for rescoring, appending inserted
documents, and replaying every change onto the listing table.

Replay is expressed as aggregations instead of a per-listing loop. For each listing,
the last row-setting event (the exported row, an insert, a replace or a delete) fixes
the base document; then, per field, the last update after that event decides the
field's value. This equals applying the events one by one in token order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelspark.operators.filters import marked
from parcelspark.schema import LISTINGS
from parcelspark.session import cut_lineage

# Fields whose change makes a listing's estimates stale. Estimate columns are not
# watched, so writing estimates back cannot trigger another rescore.
WATCH_FIELDS = ["addr", "lat", "lp", "lpr", "city", "onD", "bdrms", "br_plus", "bthrms", "kch",
                "kch_plus", "gr", "ptype2", "pstyl", "sqft", "age", "rmSqft", "rmBltYr"]

UPDATED = "updateDescription.updatedFields"
REMOVED = "updateDescription.removedFields"


def flatten_changes(changes: DataFrame) -> DataFrame:
    """One row per event: token, event time, op, listing id, sorted updated keys (NULL
    unless an update) and whether a full document is attached."""
    keys = F.when(F.col("operationType") == "update", F.array_sort(F.map_keys(UPDATED)))
    return changes.select("token", F.col("clusterTime").alias("ts"), F.col("operationType").alias("op"),
                          F.col("documentKey._id").alias("_id"), keys.alias("keys"),
                          F.col("fullDocument").isNotNull().alias("has_doc"))


def is_relevant(watched=WATCH_FIELDS, extra_ops=()) -> Column:
    """Inserts, updates touching a watched field, and any ``extra_ops``."""
    touched = F.arrays_overlap(F.coalesce(F.map_keys(UPDATED), F.array().cast("array<string>")),
                               F.array(*[F.lit(f) for f in watched]))
    op = F.col("operationType")
    cond = (op == "insert") | ((op == "update") & F.coalesce(touched, F.lit(False)))
    if extra_ops:
        cond = cond | op.isin(*extra_ops)
    return cond


def relevant_changes(changes: DataFrame, watched=WATCH_FIELDS, extra_ops=()) -> DataFrame:
    return changes.where(is_relevant(watched, extra_ops))


def parse_document(text: Column, schema: T.StructType = LISTINGS) -> Column:
    """A JSON listing document as a struct of the listing columns (unknown keys are
    ignored; absent or unparsable fields are NULL)."""
    return F.from_json(text, schema, {"mode": "PERMISSIVE"})


def text_as(text: Column, dtype: T.DataType) -> Column:
    """Update text cast to a column's type; lists and nested fields are JSON text."""
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, (T.ArrayType, T.StructType, T.MapType)):
        return F.from_json(text, dtype)
    return text.try_cast(dtype)


def append_inserts(distinct: DataFrame, changes: DataFrame) -> DataFrame:
    """Every listing row plus one row per distinct insert event, its document parsed
    into the listing columns by name. Nothing is de-duplicated across the two."""
    inserts = (changes.where(F.col("operationType") == "insert").dropDuplicates(["token"])
               .select(parse_document(F.col("fullDocument")).alias("d")).select("d.*"))
    return distinct.unionByName(inserts, allowMissingColumns=True)


def apply_changes(distinct: DataFrame, changes: DataFrame) -> DataFrame:
    """The listing table after replaying ``changes`` (one row per token) in token order.

    insert / replace set the whole row from the document, delete removes it, update
    sets its listing-column keys (cast to the column type) and nulls removed fields;
    updates and deletes of absent ids do nothing. ``_mt`` becomes the event time of the
    last applied event. The log is reduced to one row per listing first, so that the listings
    move once, to where their copies are dropped, and meet their changes there."""
    listed = distinct.select(*[f.name for f in LISTINGS.fields], F.lit(True).alias("_listed"))
    j = listed.join(_last_changes(changes), "_id", "full")
    was_set, since = F.col("_set").isNotNull(), F.coalesce(F.col("_set.token"), F.lit(-1))
    out = []
    for f in LISTINGS.fields:
        if f.name == "_id":
            out.append(F.col("_id"))
            continue
        update = F.try_element_at("_updates", F.lit(f.name))
        if f.name == "_mt":
            value, kept = update["ts"], F.when(was_set, F.col("_set.ts")).otherwise(F.col("_mt"))
        else:
            value, kept = text_as(update["text"], f.dataType), F.when(was_set, F.col("_doc")[f.name]).otherwise(F.col(f.name))
        out.append(F.when(update["token"] > since, value).otherwise(kept).cast(f.dataType).alias(f.name))
    return j.where(F.when(was_set, F.col("_set.op") != "delete").otherwise(F.col("_listed"))).select(*out)


def replay(listings: DataFrame, changes: DataFrame) -> DataFrame:
    """``apply_changes`` for ``listings`` that may hold copies of a document.

    Only listings that have a copy or that a change names move; the others stay where they are read."""
    repeated = listings.groupBy("_id").count().where(F.col("count") > 1).select("_id")
    moving = cut_lineage(repeated.unionByName(changes.select(F.col("documentKey._id").alias("_id"))))
    still = marked(listings, moving, "left_anti").select(*[f.name for f in LISTINGS.fields])
    return still.unionByName(apply_changes(marked(listings, moving).dropDuplicates(["_id"]), changes))


def _last_changes(changes: DataFrame) -> DataFrame:
    """Per listing id: ``_set``, its last event that sets or deletes the whole row, with the document as ``_doc``, and
    ``_updates``, the last update of each field. The time of the last update stands under ``_mt``."""
    op, none = F.col("operationType"), F.lit(None).cast("string")
    fields = F.array(*[F.lit(f.name) for f in LISTINGS.fields if f.name not in ("_id", "_mt")])

    def entry(field: Column, text: Column) -> Column:
        return F.struct(field.alias("field"), text.alias("text"))

    updated = F.transform(F.map_entries(UPDATED), lambda e: entry(e["key"], e["value"]))
    removed = F.transform(REMOVED, lambda name: entry(name, none))
    named = F.filter(F.concat(*[F.coalesce(x, F.array().cast("array<struct<field:string,text:string>>")) for x in (updated, removed)]),
                     lambda e: F.array_contains(fields, e["field"]))
    # The empty name stands for the whole row.
    entries = F.when(op == "update", F.concat(named, F.array(entry(F.lit("_mt"), none)))).otherwise(F.array(entry(F.lit(""), F.when(op != "delete", F.col("fullDocument")))))
    events = changes.where(op.isin("insert", "replace", "delete") | ((op == "update") & F.col("documentKey._id").isNotNull())).select(
        F.col("documentKey._id").alias("_id"), "token", op.alias("op"), F.col("clusterTime").alias("ts"), F.inline(entries))
    last = events.groupBy("_id", "field").agg(F.max_by(F.struct("token", "op", "ts", "text"), "token").alias("last"))
    whole = F.col("field") == ""
    each = last.groupBy("_id").agg(
        F.first(F.when(whole, F.col("last")), ignorenulls=True).alias("_set"),
        F.map_from_entries(F.collect_list(F.when(~whole, F.struct("field", F.struct("last.token", "last.ts", "last.text"))))).alias("_updates"))
    return each.select("_id", F.struct("_set.token", "_set.op", "_set.ts").alias("_s"), F.col("_set").isNotNull().alias("_is"), "_updates",
                       parse_document(F.col("_set.text")).alias("_doc")).select(
        "_id", F.when(F.col("_is"), F.col("_s")).alias("_set"), "_updates", "_doc")
