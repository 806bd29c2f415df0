"""Read the listing store and its companion tables with explicit schemas.

Every table lives as ``<base>/<name>.parquet``; any Spark-readable location works.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark.schema import TABLES


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table with its declared schema (column pruning and filters reach the scan)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base, name))


def listings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "listings")


def unique_listings(df: DataFrame) -> DataFrame:
    """One row per ``_id``. Rows sharing an id are re-exported copies of one document,
    so keeping any one of them is exact; the shuffle is on ``_id`` alone and Catalyst
    prunes every column the caller does not use before it."""
    return df.dropDuplicates(["_id"])


def distinct_listings(spark: SparkSession, base: str) -> DataFrame:
    return unique_listings(listings(spark, base))


def listing_changes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "listing_changes")


def unique_changes(df: DataFrame) -> DataFrame:
    """Repeated deliveries of a change event carry the same token; keep one."""
    return df.dropDuplicates(["token"])


def estimate_writes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "estimate_writes")


def unique_writes(df: DataFrame) -> DataFrame:
    """Exact repeats of a write share its ``write_id``; keep one."""
    return df.dropDuplicates(["write_id"])


def small_table(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Mark a small lookup table for broadcast after checking its size.

    The count runs on the (small) table itself. Above ``max_rows`` the frame is
    returned unhinted and the planner chooses a shuffle join.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
