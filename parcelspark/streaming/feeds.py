"""Streaming jobs: the change feed, the rescore queue, backfill-then-follow, and the
estimate store kept current from a stream of writes.

Every job reads its source with an explicit schema, processes micro-batches in
``foreachBatch``, and writes idempotently: a replayed batch rewrites its own output
partition, and de-duplication against earlier batches only reads the token buckets the
batch touches. Checkpoints live under the shared checkpoint root."""

from __future__ import annotations

import os
from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelspark.operators import changes as chg
from parcelspark.operators import estimates as es
from parcelspark.schema import TABLES
from parcelspark.session import path_exists
from parcelspark.sources.tables import table_path

TOKEN_BUCKET = 1_000_000


class Rescorer(Protocol):
    """Keeps the estimates of its listings current."""

    def backfill(self) -> None: ...

    def follow(self, base: str, min_token: int | None = None, max_files_per_trigger: int | None = None) -> None: ...


def read_stream(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table as a stream with its declared schema. A table stored as one file is read
    through its folder with a file-name filter."""
    path = table_path(base, name)
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


class TokenStore:
    """Distinct change events by token, stored as Parquet partitioned by token bucket.

    ``add`` keeps the batch's first copy of each token and drops tokens already
    stored, reading only the buckets the batch touches; the batch's new rows are
    appended under ``batch=<id>`` so a replayed batch overwrites itself."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path = spark, path
        self.schema = T.StructType([*schema.fields, T.StructField("batch", T.LongType()), T.StructField("bucket", T.LongType())])

    def _stored(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def add(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Store the batch's new events and return them."""
        b = batch.dropDuplicates(["token"]).withColumn("bucket", F.floor(F.col("token") / TOKEN_BUCKET))
        buckets = [r["bucket"] for r in b.select("bucket").distinct().collect()]
        old = self._stored().where(F.col("bucket").isin(*buckets) & (F.col("batch") != batch_id)).select("token")
        (b.join(old, "token", "left_anti").withColumn("batch", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch", "bucket").parquet(self.path))
        return self._stored().where(F.col("batch") == batch_id).drop("batch", "bucket")

    def read(self) -> DataFrame:
        return self._stored().drop("batch", "bucket")


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop. Restarting with the
    same checkpoint resumes after the last committed batch."""
    q = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def change_feed(spark: SparkSession, base: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Flattened change events, one row per distinct token, maintained by a stream."""
    flat = chg.flatten_changes(spark.createDataFrame([], TABLES["listing_changes"]))
    store = TokenStore(spark, f"{root}/feed", flat.schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.add(chg.flatten_changes(batch), batch_id)

    run_available(read_stream(spark, base, "listing_changes", max_files_per_trigger), handle, f"{root}/_ck_feed")
    return store.read()


def rescore_queue(spark: SparkSession, base: str, root: str, listing_ids: DataFrame, min_token: int | None = None,
                  max_files_per_trigger: int | None = None, extra_ops=(),
                  after_batch: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Follow the change stream and log every event once. Returns, for the ids in ``listing_ids``
    with relevant events, the first and last relevant token and the number of distinct relevant
    events over the whole stream."""
    log = TokenStore(spark, f"{root}/changes", TABLES["listing_changes"])

    def due(changes: DataFrame) -> DataFrame:
        rel = chg.relevant_changes(changes, extra_ops=extra_ops)
        if min_token is not None:
            rel = rel.where(F.col("token") >= min_token)
        return rel.select("token", F.col("documentKey._id").alias("_id")).join(listing_ids, "_id", "left_semi")

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.add(batch, batch_id)
        if after_batch is not None:
            after_batch(batch)

    run_available(read_stream(spark, base, "listing_changes", max_files_per_trigger), handle, f"{root}/_ck_rescore")
    return (due(log.read()).groupBy("_id")
            .agg(F.min("token").alias("first_token"), F.max("token").alias("last_token"),
                 F.count("*").alias("n_events")))


class Position:
    """Saved stream positions: the token a job started from and the next one it expects.
    Positions are appended, so a stop while saving leaves the one before."""

    SCHEMA = "start bigint, next bigint"

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def save(self, start: int, following: int) -> None:
        self.spark.createDataFrame([(int(start), int(following))], self.SCHEMA).write.mode("append").parquet(self.path)

    def load(self) -> Row | None:
        if not path_exists(self.spark, self.path):
            return None
        return self.spark.read.schema(self.SCHEMA).parquet(self.path).orderBy(F.desc("next")).first()


def backfill_then_follow(spark: SparkSession, base: str, root: str, scoped_ids: DataFrame, changes: DataFrame,
                         start_token: int | None = None, resume: bool = False, rescorer: Rescorer | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Note the stream position, rescore every id in scope, then follow the stream from
    that position, rescoring changed ids in scope and saving the position after each batch.
    With ``resume`` the backfill is skipped and a saved position is required (an error
    otherwise); the stream goes on after its last finished batch.

    Returns one row per id with ``source`` 'backfill', 'change' or 'both'."""
    position = Position(spark, f"{root}/position")
    ids = scoped_ids.select("_id").distinct()
    if resume:
        saved = position.load()
        if saved is None:
            raise RuntimeError("resume requested but no saved stream position exists")
        start = saved["start"]
    else:
        start = start_token if start_token is not None else changes.agg(F.min("token")).first()[0] or 0
        position.save(start, start)
        if rescorer is not None:
            rescorer.backfill()

    def save_position(batch: DataFrame) -> None:
        last = batch.agg(F.max("token")).first()[0]
        if last is not None:
            position.save(start, last + 1)

    followed = rescore_queue(spark, base, root, ids, min_token=start, max_files_per_trigger=max_files_per_trigger,
                             after_batch=save_position)
    if rescorer is not None:
        rescorer.follow(base, start, max_files_per_trigger)
    change_ids = followed.select("_id", F.lit(True).alias("_c"))
    if resume:
        return change_ids.select("_id", F.lit("change").alias("source"))
    j = ids.withColumn("_b", F.lit(True)).join(change_ids, "_id", "full")
    src = F.when(F.col("_b") & F.col("_c"), "both").when(F.col("_b"), "backfill").otherwise("change")
    return j.select("_id", src.alias("source"))


def estimate_upsert_stream(spark: SparkSession, base: str, root: str, listing_ids: DataFrame | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the estimate table current from a stream of writes: each micro-batch upserts its
    usable writes, and a late or replayed write never replaces a newer estimate."""
    store = es.EstimateStore(spark, f"{root}/estimates")

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.upsert(batch if listing_ids is None else batch.join(listing_ids, "_id", "left_semi"))

    run_available(read_stream(spark, base, "estimate_writes", max_files_per_trigger), handle, f"{root}/_ck_est")
    return store.read()
