"""Intermediate tables and gapless numbering shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelspark.session import scratch_path


#: Rows of ids that are sent to every task; with 8 bytes a row, they stay within some tens of MB.
BROADCAST_IDS = 2_000_000


def store(df: DataFrame, name: str, row_group_bytes: int = 128 << 20) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Later steps start from these files, also after executors are lost, and read only the
    columns that they use. A writing task holds one row group, so tables of long texts
    take smaller ones.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("parquet.block.size", str(row_group_bytes)).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(docs: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """``docs`` without the documents of ``ids`` (integers).

    The ids are stored first, so that their number is known: up to ``BROADCAST_IDS`` they go to every
    task and the texts stay where they are; more of them are joined by shuffling.
    """
    gone = store(ids.select("doc_id").distinct(), name)
    gone = F.broadcast(gone) if gone.count() <= BROADCAST_IDS else gone
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def number_rows(df: DataFrame, key: str, order: Sequence[str], name: str, buckets: int = 256) -> DataFrame:
    """Number the rows of each ``key`` from 0 without gaps, in a repeatable order.

    A key's rows are split into hash buckets of their ``order`` columns, which together
    must tell rows apart. Bucket sizes give each bucket its first number, so no task sorts
    more than one bucket, however many rows share a key.
    """
    bucketed = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"))
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    first = (bucketed.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
             .select(key, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first")))
    within = Window.partitionBy(key, "_bucket").orderBy(*order)
    return (bucketed.join(first, [key, "_bucket"])
            .withColumn(name, F.col("_first") + F.row_number().over(within) - 1)
            .drop("_bucket", "_first"))
